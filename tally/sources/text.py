"""Text-file sources and sinks.

Lines are read and written with Spark's text format and an explicit newline
separator, so a carriage return inside a line survives a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import split_first

LINE_SEP = "\n"


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per text line: (line)."""
    return spark.read.option("lineSep", LINE_SEP).text(paths).withColumnRenamed("value", "line")


def read_kv(spark: SparkSession, paths: str | list[str], sep: str = "\t",
            key: str = "key", value: str = "value") -> DataFrame:
    """Key/value text lines split at the first ``sep``: (key, value)."""
    lines = read_lines(spark, paths)
    k, v = split_first(F.col("line"), sep)
    return lines.select(k.alias(key), v.alias(value))


def kv_lines(df: DataFrame, key: str, value: str, sep: str = "\t") -> DataFrame:
    """The ``key<sep>value`` text of each row; NULL parts become ''."""
    return df.select(F.concat(F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(sep),
                              F.coalesce(F.col(value).cast("string"), F.lit(""))).alias("value"))


def write_kv(df: DataFrame, path: str, key: str, value: str, sep: str = "\t") -> None:
    """Write ``key<sep>value`` part files to a new folder; an existing folder is refused."""
    kv_lines(df, key, value, sep).write.mode("errorifexists").option("lineSep", LINE_SEP).text(path)


def write_routed(df: DataFrame, path: str, route: str = "route", line: str = "line",
                 rebalance: bool = True) -> None:
    """Write each line unchanged under ``path/route=<value>/``.

    With ``rebalance`` (the default) the rows are first hash-distributed by
    route under Spark's rebalance hint: adaptive execution splits a route that
    holds a large share of the data into chunks of the advisory partition size
    and merges small ones, so each task writes few, evenly sized files. Without
    it the write is map-only and each task writes one file per route it holds.
    """
    out = df.select(F.col(line).alias("value"), F.col(route).alias("route"))
    if rebalance:
        out = out.hint("rebalance", "route")
    out.write.mode("errorifexists").option("lineSep", LINE_SEP).partitionBy("route").text(path)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read a routed folder back: (route, line), route kept as text; without any route there are no rows."""
    written = spark.read.text(path)
    if "route" not in written.columns:
        return written.select(F.lit(None).cast("string").alias("route"), F.col("value").alias("line"))
    return (spark.read.schema("value string, route string").option("lineSep", LINE_SEP)
            .text(path).select("route", F.col("value").alias("line")))
