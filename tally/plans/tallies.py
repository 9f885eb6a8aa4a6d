"""Partial count files: strict parsing, merging, histograms and exact top keys.

Each line is ``key<TAB>count`` as left by earlier counting runs; the same key
appears in many shards and runs, and its partial counts are meant to be summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import SIGNED, signed_long, split_first
from tally.operators.aggregate import sum_by_key, value_histogram
from tally.operators.records import parse_counts
from tally.operators.topk import merge_top_k
from tally.session import fresh_path, materialize, read_table, write_table
from tally.sources.text import write_kv


def classify_count_lines(lines: DataFrame) -> DataFrame:
    """(shard, line_no, line, key, n, reason): reason is NULL for well-formed lines,
    else 'no tab', 'bad count' or 'out of range'."""
    line = F.col("line")
    key, count = split_first(line, "\t")
    n = signed_long(count)
    reason = (F.when(~line.contains("\t"), F.lit("no tab"))
              .when(~count.rlike(SIGNED), F.lit("bad count"))
              .when(n.isNull(), F.lit("out of range")))
    return lines.select("shard", "line_no", "line", key.alias("key"), n.alias("n"), reason.alias("reason"))


def count_rows(lines: DataFrame) -> DataFrame:
    """The well-formed lines: (shard, line_no, key, n)."""
    return (classify_count_lines(lines).where(F.col("reason").isNull())
            .select("shard", "line_no", "key", "n"))


def write_count_lines(lines: DataFrame, path: str) -> DataFrame:
    """One pass, one write: ``kind=count`` typed rows, ``kind=quarantine`` lines with a reason."""
    c = classify_count_lines(lines)
    kind = F.when(F.col("reason").isNull(), F.lit("count")).otherwise(F.lit("quarantine"))
    is_bad = F.col("reason").isNotNull()
    return write_table(c.select("shard", "line_no", "key", "n", F.when(is_bad, F.col("line")).alias("line"), "reason",
                                kind.alias("kind")), path, "kind")


def parse_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed partial counts, written with the quarantine and read back."""
    written = write_count_lines(read_table(spark, tables_dir, "tally_lines"), fresh_path(spark, "count-lines"))
    return written.where(F.col("kind") == "count").select("shard", "line_no", "key", "n")


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_rows(read_table(spark, tables_dir, "tally_lines"))


def count_value_histogram(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Lines per exact count value, read strictly from key<TAB>count lines: (n, freq)."""
    key, count = split_first(F.col("line"), "\t")
    counts = parse_counts(lines.select(key.alias("key"), count.alias("value")), on_error=on_error)
    return value_histogram(counts, "n")


def citation_histogram(spark: SparkSession, tables_dir: str, on_error: str = "fail", out: str | None = None) -> DataFrame:
    """Count-value histogram, written as n<TAB>freq text and returned."""
    result = materialize(spark, count_value_histogram(read_table(spark, tables_dir, "tally_lines"), on_error))
    write_kv(result, out or fresh_path(spark, "citation-histogram"), "n", "freq")
    return result


def merged_counts(counts: DataFrame) -> DataFrame:
    """Summed count per exact key text: (key, n). Sums are combined inside each
    task before the shuffle, so a hot key costs one row per task."""
    return sum_by_key(counts, "key", "n")


def merge_partial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum partial counts per key across all shards and runs."""
    return merged_counts(_counts(spark, tables_dir))


def merge_top_k_counts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top k keys by complete sums, in rank order."""
    return merge_top_k(_counts(spark, tables_dir).select("key", "n"), "key", "n", k)


def count_histogram_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per summed total."""
    return value_histogram(merged_counts(_counts(spark, tables_dir)), "n")


# Reference SQL (DuckDB dialect) over the raw tables, stating what the jobs
# above return; the tests compare each job with its statement.

COUNT_ROWS_SQL = r"""
WITH s AS (SELECT shard, line_no, line, strpos(line, chr(9)) AS p FROM tally_lines)
SELECT shard, line_no, line[:p - 1] AS key, TRY_CAST(line[p + 1:] AS BIGINT) AS n
FROM s WHERE p > 0 AND regexp_full_match(line[p + 1:], '[+-]?[0-9]+') AND TRY_CAST(line[p + 1:] AS BIGINT) IS NOT NULL
"""
CITATION_HISTOGRAM_SQL = f"SELECT n, count(*) AS freq FROM ({COUNT_ROWS_SQL}) GROUP BY n"
MERGE_PARTIAL_COUNTS_SQL = f"SELECT key, CAST(sum(n) AS BIGINT) AS n FROM ({COUNT_ROWS_SQL}) GROUP BY key"
MERGE_TOP_K_COUNTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, key) AS INTEGER) AS rank, key, n "
    f"FROM ({MERGE_PARTIAL_COUNTS_SQL}) ORDER BY n DESC, key LIMIT 10")
COUNT_HISTOGRAM_MERGED_SQL = f"SELECT n, count(*) AS freq FROM ({MERGE_PARTIAL_COUNTS_SQL}) GROUP BY n"
