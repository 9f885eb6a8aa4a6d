"""Grouping operators: counts, sums, histograms, value lists.

All use Spark's hash aggregation, which combines partial results inside each
task before the shuffle, so a hot key costs one partial row per task rather
than one shuffled row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str, out_key: str | None = None, n: str = "n") -> DataFrame:
    """Rows per distinct value of ``key``: (key, n)."""
    out_key = out_key or key
    return df.groupBy(F.col(key).alias(out_key)).agg(F.count(F.lit(1)).alias(n))


def sum_by_key(df: DataFrame, key: str, value: str, n: str = "n") -> DataFrame:
    """Sum of ``value`` per ``key``: (key, n)."""
    return df.groupBy(key).agg(F.sum(value).cast("bigint").alias(n))


def value_histogram(df: DataFrame, value: str, out_value: str = "n", freq: str = "freq") -> DataFrame:
    """Rows per exact value: one row per value that occurs, no empty bins."""
    return df.groupBy(F.col(value).alias(out_value)).agg(F.count(F.lit(1)).alias(freq))


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column."""
    return df.select(col).distinct()


def sorted_value_list(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per key, the array of its values sorted ascending, repeats kept.

    The list of one key is one row; its size is the key's group size. Partial
    lists are built inside each task before the shuffle.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))


def concat_by_key(df: DataFrame, key: str, value: str, out: str, sep: str = ",") -> DataFrame:
    """Per key, its non-empty values sorted by bytes and joined with ``sep``.

    A key whose values are all empty gets ''. Repeats are kept.
    """
    kept = F.nullif(F.col(value), F.lit(""))
    return df.groupBy(key).agg(
        F.array_join(F.sort_array(F.collect_list(kept)), sep).alias(out))
