"""Language-agnostic text quality features, transformed to be roughly normally distributed.

Counts are log-transformed and ratios are logit-transformed. Each ratio is first smoothed towards a
prior for ordinary prose, weighted as twenty extra words, to avoid extreme values for short texts.
"""

import unicodedata
from functools import cache
from math import log, log1p
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from crosstally.functions.columns import ColumnOrName
from crosstally.llm.corpus import coalesce_empty

# Expected proportion of each character class in ordinary prose.
_CHARACTER_RATIO_PRIORS = {
    "capitals": 0.02,
    "digits": 0.005,
    "stops": 0.025,
    "exclamations": 0.002,
    "symbols": 0.002,
}
STATISTICS = (
    "words",
    "word_length",
    *_CHARACTER_RATIO_PRIORS,
    "repeated_words",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
)

_CHARACTER_CLASSES = (*_CHARACTER_RATIO_PRIORS, "spaces", "others")
_PRIOR_WORDS = 20
_PRIOR_CHARACTERS = 120
_PRIOR_LINES = 4
# Keeps the logit from exaggerating differences between near-zero ratios.
_LOGIT_EPSILON = 0.005


def text_statistics(text: ColumnOrName) -> Column:
    """Return an array of finite features in `STATISTICS` order. Null text is treated as empty."""
    class_table = _build_character_class_table()

    @arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(text.as_py(), class_table) for text in texts],
            pa.list_(pa.float64()),
        )

    return statistics_udf(coalesce_empty(text).cast("binary"))


def _compute_statistics(text_bytes: bytes, class_table: np.ndarray) -> list[float]:
    code_points = np.frombuffer(
        text_bytes.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    histogram = np.bincount(
        class_table.take(code_points, mode="clip"), minlength=len(_CHARACTER_CLASSES)
    )
    counts = dict(zip(_CHARACTER_CLASSES, histogram.tolist()))
    words = text_bytes.split()
    n_trigrams = max(len(words) - 2, 0)
    lines = [line for line in text_bytes.split(b"\n") if line.strip()]
    smoothed_word_chars = (
        len(code_points) - counts["spaces"] + _PRIOR_CHARACTERS - _PRIOR_WORDS
    )
    return [
        log1p(len(words)),
        log(smoothed_word_chars / (len(words) + _PRIOR_WORDS)),
        *(
            _smoothed_logit(
                counts[char_class], len(code_points), prior_ratio, _PRIOR_CHARACTERS
            )
            for char_class, prior_ratio in _CHARACTER_RATIO_PRIORS.items()
        ),
        _smoothed_logit(len(words) - len(set(words)), len(words), usual=0.2),
        _smoothed_logit(sum(map(eq, words, words[1:])), len(words), usual=0.01),
        _smoothed_logit(
            n_trigrams - len(set(zip(words, words[1:], words[2:]))),
            n_trigrams,
            usual=0.02,
        ),
        _smoothed_logit(
            len(lines) - len(set(lines)), len(lines), usual=0.05, prior=_PRIOR_LINES
        ),
    ]


def _smoothed_logit(
    count: int, total: int, usual: float, prior: int = _PRIOR_WORDS
) -> float:
    ratio = (count + usual * prior) / (total + prior)
    return log((ratio + _LOGIT_EPSILON) / (1 - ratio + _LOGIT_EPSILON))


@cache
def _build_character_class_table() -> np.ndarray:
    return np.array(
        [
            _CHARACTER_CLASSES.index(_classify_character(chr(code_point)))
            for code_point in range(2**16)
        ],
        np.uint8,
    )


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "spaces"
    if character in ".,;:。，":
        return "stops"
    if character in "!?！？":
        return "exclamations"
    if category.startswith("S") or character in "#%&*/@\\_":
        return "symbols"
    return {"Lu": "capitals", "Nd": "digits"}.get(category, "others")
