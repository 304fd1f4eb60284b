"""Regularised quadratic discriminant analysis for binary classification (Friedman, 1989).

Each class is modelled as a Gaussian with its own covariance matrix, shrunk towards the diagonal
matrix of overall variances. This keeps it invertible for classes with few rows or constant features.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col, count

from crosstally.functions.columns import ColumnOrName

SHRINKAGE = 0.1

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class ClassDensity:
    """A class's Gaussian density weighted by its prior, with a precomputed covariance factor."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_scale: float

    @classmethod
    def of(
        cls, prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> "ClassDensity":
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant shared by all classes."""
        squared_mahalanobis = np.square(
            (points - self.mean) @ self.inverse_cholesky.T
        ).sum(axis=1)
        return self.log_scale - squared_mahalanobis / 2


@dataclass(frozen=True)
class Discriminant:
    """A fitted binary classifier, with one density per label (0 or 1) seen in training."""

    classes: dict[int, ClassDensity]

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        """Return P(label = 1) per row: always 1 if no training row had label 0, 0 if all did."""
        if len(self.classes) < 2:
            return np.full(len(points), float(0 not in self.classes))
        log_odds = self.classes[1].log_density(points) - self.classes[0].log_density(
            points
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: ColumnOrName) -> Column:
        """Apply `probabilities` to a column of feature arrays."""

        @arrow_udf("double")
        def posterior(feature_arrays: pa.Array) -> pa.Array:
            points = (
                feature_arrays.flatten().to_numpy().reshape(len(feature_arrays), -1)
            )
            return pa.array(self.probabilities(points))

        return posterior(features)


def fit_discriminant(
    df: DataFrame, n_features: int, shrinkage: float = SHRINKAGE
) -> Discriminant:
    """Fit on all rows of `df` (`features`, `label`) with label 0 or 1, in a single aggregation."""
    if not 0 < shrinkage <= 1:
        raise ValueError("Shrinkage must be above 0 and at most 1")
    features = [col("features")[i] for i in range(n_features)]
    pairs = np.triu_indices(n_features)
    moments = (
        df.filter(col("label").isin(0, 1))
        .groupBy("label")
        .agg(
            count("*"),
            array(*map(avg, features)),
            array(*(avg(features[i] * features[j]) for i, j in zip(*pairs))),
        )
        .collect()
    )
    if not moments:
        return Discriminant({})
    labels, counts, means, upper_moments = map(np.array, zip(*moments))
    second_moments = np.empty((len(labels), n_features, n_features))
    second_moments[:, pairs[0], pairs[1]] = second_moments[:, pairs[1], pairs[0]] = (
        upper_moments
    )
    priors = counts / counts.sum()
    variances = (
        priors @ second_moments.diagonal(axis1=1, axis2=2) - (priors @ means) ** 2
    )
    shrinkage_target = np.diag(np.maximum(variances, _MIN_VARIANCE))
    empirical_covariances = second_moments - means[:, :, None] * means[:, None, :]
    covariances = (1 - shrinkage) * empirical_covariances + shrinkage * shrinkage_target
    densities = map(ClassDensity.of, priors, means, covariances)
    return Discriminant(dict(zip(labels.tolist(), densities)))
