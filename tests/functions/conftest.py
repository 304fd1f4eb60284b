import pytest


@pytest.fixture
def evaluate(rows):
    """Evaluate a column function on each input, given as a single value or a tuple of arguments."""

    def evaluate_column_fn(column_fn, inputs, *dtypes):
        columns = {
            f"argument_{index}": dtype
            for index, dtype in enumerate(dtypes or ["string"])
        }
        records = [value if isinstance(value, tuple) else (value,) for value in inputs]
        results = rows.of(columns, records).select(column_fn(*columns)).collect()
        return {value: result[0] for value, result in zip(inputs, results, strict=True)}

    return evaluate_column_fn
