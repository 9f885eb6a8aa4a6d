"""Exact top-k operators.

A global top-k compiles to ``TakeOrderedAndProject``: every task keeps a
bounded heap of k rows and only those reach the final merge, so no task or the
driver ever holds more than k rows per input partition. Grouped top-k uses a
window over an already aggregated table, one group per task slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.guards import require_positive_k


def top_k(df: DataFrame, order: list[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows by ``order``, optionally numbered 1..k in ``rank``.

    ``order`` must be total (end with a unique key) for the result to be exact.
    """
    require_positive_k(k)
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best.orderBy(*order)
    numbered = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank, *[c for c in df.columns]).orderBy(rank)


def top_k_by_count(df: DataFrame, key: str, k: int, n: str = "n",
                   rank: str | None = "rank") -> DataFrame:
    """The ``k`` keys with the highest ``n``, ties by key ascending, descending order."""
    return top_k(df.select(key, n), [F.col(n).desc(), F.col(key).asc()], k, rank)


def largest_k_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` largest distinct values of ``col``, returned in ascending order."""
    require_positive_k(k)
    return df.select(col).distinct().orderBy(F.col(col).desc()).limit(k).orderBy(col)


def top_k_per_group(df: DataFrame, group: str | list[Column], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Per ``group``, the first ``k`` rows by ``order``, numbered in ``rank``.

    Meant for an aggregated input (one row per group and candidate). Each
    group's rows are sorted within one task; the hot group of a skewed table
    therefore should be pre-aggregated to one row per candidate, as the jobs do.
    """
    require_positive_k(k)
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def sort_by_key(df: DataFrame, cols: list[str], total: bool = True) -> DataFrame:
    """Order rows by ``cols``; with ``total=False`` only within each partition."""
    return df.orderBy(*cols) if total else df.sortWithinPartitions(*cols)


def merge_top_k(df: DataFrame, key: str, n: str = "n", k: int = 10, rank: str | None = "rank") -> DataFrame:
    """Sum partial counts per key, then take the exact global top k.

    The sums are complete before ranking, so a key outside every part's own
    top k can still rank.
    """
    summed = df.groupBy(key).agg(F.sum(n).cast("bigint").alias(n))
    return top_k_by_count(summed, key, k, n, rank)
