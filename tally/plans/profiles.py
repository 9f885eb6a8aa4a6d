"""Reporting tables that bring the sources about patents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import words
from tally.plans.access_log import PARSED_REQUESTS_SQL, parsed_requests
from tally.plans.citations import IN_DEGREE_COUNTS_SQL, OUT_DEGREE_COUNTS_SQL, citation_edges, in_degree, out_degree
from tally.plans.claims import WORDS_SQL
from tally.plans.patents import PATENT_RECORDS_SQL, patent_records
from tally.session import fresh_path, read_table, write_table

CLAIM_FILE = r"\A/data/claims/([0-9]{1,18})\.txt\z"
PATENT_REQUEST = r"\A/api/v2/(?:patent|cites)/([0-9]{1,18})\z"


def _patent_in(text: Column, pattern: str) -> Column:
    """The patent number that a path names, null if it names none."""
    return F.regexp_extract(text, pattern, 1).try_cast("bigint").alias("patent_id")


def profiles(records: DataFrame, edges: DataFrame, claim_lines: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per patent record with its citations, claim words and requests.

    Each source is summed to one row per patent before it meets the records, so
    a patent that many cite or read is joined as a single row.
    """
    size = F.greatest(F.size(words(F.col("line"))), F.lit(0))
    claims = claim_lines.groupBy(_patent_in(F.col("file"), CLAIM_FILE)).agg(F.sum(size).alias("claim_words"))
    read = requests.groupBy(_patent_in(F.substring_index("path", "?", 1), PATENT_REQUEST)).agg(F.count("*").alias("requests"))
    counts = {"received": in_degree(edges).toDF("patent_id", "received"), "made": out_degree(edges).toDF("patent_id", "made"),
              "claim_words": claims, "requests": read}
    table = records.select("patent_id", "grant_year", "country", "assignee", "claims")
    for count in counts.values():
        table = table.join(count, "patent_id", "left")
    return table.fillna(0, list(counts))


def patent_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row per patent: its record, citations received and made, length of its claims, and
    readers' requests for it. Written as a table and read back."""
    table = profiles(patent_records(read_table(spark, tables_dir, "patent_lines")),
                     citation_edges(read_table(spark, tables_dir, "citation_lines")),
                     read_table(spark, tables_dir, "claim_text"), parsed_requests(read_table(spark, tables_dir, "access_log")))
    return write_table(table, fresh_path(spark, "patent-profiles"))


# Reference SQL (DuckDB dialect) over the raw tables, stating what the job above returns.

PATENT_PROFILES_SQL = rf"""
WITH w AS (SELECT CAST(nullif(regexp_extract(file, '^/data/claims/([0-9]{{1,18}})\.txt$', 1), '') AS BIGINT) AS id, count(*) AS n
           FROM ({WORDS_SQL}) GROUP BY 1),
q AS (SELECT CAST(nullif(regexp_extract(split_part(path, '?', 1), '^/api/v2/(patent|cites)/([0-9]{{1,18}})$', 2), '') AS BIGINT) AS id,
        count(*) AS n FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1)
SELECT patent_id, grant_year, country, assignee, claims, coalesce(r.n, 0) AS received, coalesce(m.n, 0) AS made,
  coalesce(w.n, 0) AS claim_words, coalesce(q.n, 0) AS requests
FROM ({PATENT_RECORDS_SQL}) p LEFT JOIN ({IN_DEGREE_COUNTS_SQL}) r ON r.cited = patent_id
LEFT JOIN ({OUT_DEGREE_COUNTS_SQL}) m ON m.citing = patent_id LEFT JOIN w ON w.id = patent_id LEFT JOIN q ON q.id = patent_id
"""
