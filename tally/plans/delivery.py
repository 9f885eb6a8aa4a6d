"""Completeness of shipped log files: which bytes never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.access_log import unique_deliveries
from tally.session import materialize, read_table

#: Lines are sorted within ranges of this many bytes of a file, so a large file is spread over tasks.
RANGE_BYTES = 1 << 24


def missing_ranges(log: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Byte ranges of each file that no delivered line covers: (file, gap_start, gap_end, lost_lines).

    A line covers its UTF-8 bytes and one for the newline; a null line covers
    none and counts as lost if it lies in a gap. gap_end is null where null lines
    follow the last byte covered.

    A range needs to know how far the lines before it reach. That is one number
    per range, carried forward over a table with a row for each.
    """
    size = F.octet_length("line") + F.lit(1)
    lines = unique_deliveries(log.select("seq", "file", F.col("byte_offset").alias("start"),
                                         (F.col("byte_offset") + size).alias("end")), "file", "start", "end")
    own = Window.partitionBy("file", "part").orderBy("start", F.col("end").isNull())
    lines = materialize(log.sparkSession, lines.withColumn("part", F.floor(F.col("start") / range_bytes)).withColumn(
        "reached", F.max("end").over(own.rowsBetween(Window.unboundedPreceding, -1))))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.max("end").alias("end")).select(
        "file", "part", F.coalesce(F.max("end").over(earlier), F.lit(0)).alias("carried"))
    open_ = lines.join(parts, ["file", "part"]).withColumn("gap_start", F.greatest("reached", "carried"))
    lost = F.col("end").isNull()
    open_ = open_.where(F.when(lost, F.col("start") >= F.col("gap_start")).otherwise(F.col("start") > F.col("gap_start")))
    return open_.groupBy("file", "gap_start").agg(F.min(F.when(~lost, F.col("start"))).alias("gap_end"), F.count_if(lost).alias("lost_lines"))


def log_shipping_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The byte ranges of each log file to ship again."""
    return missing_ranges(read_table(spark, tables_dir, "access_log"))


# Reference SQL (DuckDB dialect) over the raw table, stating what the job above returns.

LOG_SHIPPING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT seq, file, byte_offset AS s, line, byte_offset + strlen(line) + 1 AS e FROM access_log),
c AS (SELECT file, s, e, coalesce(max(e) OVER (PARTITION BY file ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
      FROM d WHERE line IS NOT NULL),
g AS (SELECT file, before AS gap_start, s AS gap_end FROM c WHERE s > before),
n AS (SELECT file, s FROM d WHERE line IS NULL),
last AS (SELECT n.file, coalesce(max(c.e), 0) AS gap_start FROM (SELECT DISTINCT file FROM n) n LEFT JOIN c USING (file) GROUP BY 1),
tail AS (SELECT file, gap_start, CAST(NULL AS BIGINT) AS gap_end, count(*) AS lost_lines
         FROM n JOIN last USING (file) WHERE s >= gap_start GROUP BY 1, 2)
SELECT g.file, gap_start, gap_end, count(n.s) AS lost_lines
FROM g LEFT JOIN n ON n.file = g.file AND n.s >= gap_start AND n.s < gap_end GROUP BY 1, 2, 3
UNION ALL SELECT * FROM tail
"""
