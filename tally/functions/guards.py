"""Malformed-row handling shared by the jobs that take ``on_error``.

``'fail'`` stops the job on the first malformed row; ``'drop'`` leaves such rows
out. The check is attached to a column that the result keeps, so Spark cannot
prune it away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR_MODES = ("fail", "drop")


def check(on_error: str) -> str:
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, not {on_error!r}")
    return on_error


def apply_on_error(df: DataFrame, valid: Column, value_col: str, message: Column,
                   on_error: str) -> DataFrame:
    """Keep rows where ``valid``; for the rest fail or drop.

    In fail mode ``value_col`` is replaced by an expression that raises on a
    malformed row, so any action that produces the column raises.
    """
    check(on_error)
    if on_error == "drop":
        return df.where(valid)
    return df.withColumn(
        value_col,
        F.when(valid, F.col(value_col)).otherwise(F.raise_error(message)).cast(df.schema[value_col].dataType))


def require_positive_k(k: int) -> int:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be an integer >= 1, not {k!r}")
    return k
