"""What visitors do in the course of a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.plans.access_log import PARSED_REQUESTS_SQL, SESSION_GAP_SECONDS, parsed_requests
from tally.session import materialize, read_table

GAP = SESSION_GAP_SECONDS * 1_000_000
PATENT_PAGE = r"\A/api/v2/(?:patent|cites)/[0-9]{1,18}\z"


def _in_order(requests: DataFrame, **columns: Column) -> DataFrame:
    """client, bucket (30 minutes of event time), at (time and seq) and the given columns of each request."""
    micros = F.unix_micros("event_time")
    return requests.select("client", F.floor(micros / GAP).alias("bucket"), F.struct(micros.alias("t"), "seq").alias("at"),
                           *(column.alias(name) for name, column in columns.items()))


def next_routes(requests: DataFrame) -> DataFrame:
    """Each request's route and the one that follows in its session, null at the end: (from_route, to_route).

    Requests are sorted within half hours of a client, so a busy client is spread
    over tasks. What follows the last one of a half hour can only be in the same
    session if it is the first one of the next half hour.
    """
    own = Window.partitionBy("client", "bucket").orderBy("at")
    steps = _in_order(requests, route=F.substring_index("path", "?", 1))
    steps = materialize(requests.sparkSession, steps.select(
        "client", "bucket", "at.t", "route", F.lead("route").over(own).alias("next"), (F.row_number().over(own) == 1).alias("first")))
    inside = steps.where("next is not null").select(F.col("route").alias("from_route"), F.col("next").alias("to_route"))
    after = steps.where("first").select("client", (F.col("bucket") - 1).alias("bucket"), F.col("t").alias("then"), F.col("route").alias("next"))
    last = steps.where("next is null").drop("next").join(after, ["client", "bucket"], "left")
    return inside.union(last.select("route", F.when(F.col("then") - F.col("t") <= GAP, F.col("next"))))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which page visitors request next, and on which page their sessions end: (from_route, to_route, n)."""
    pairs = next_routes(parsed_requests(read_table(spark, tables_dir, "access_log")))
    return pairs.groupBy("from_route", "to_route").agg(F.count("*").alias("n"))


def credited_searches(requests: DataFrame) -> DataFrame:
    """Every search, and every patent page opened after one in the same session: (search, session, opened).

    session identifies the session; opened is 1 for a patent page, which goes to
    the latest search before it, and 0 for a search.

    Sorting happens within half hours of a client. From each, the start of its
    last session and the last search in that go on to the next ones, over a
    table with one row per active half hour.
    """
    query = F.filter(F.split(F.regexp_extract("path", r"(?s)\A/search\?(.*)\z", 1), "&", -1), lambda p: p.startswith("q="))
    rows = _in_order(requests, search=F.substring(F.get(query, 0), 3, 2**31 - 1),
                     page=F.substring_index("path", "?", 1).rlike(PATENT_PAGE))
    own = Window.partitionBy("client", "bucket").orderBy("at")
    before = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = materialize(requests.sparkSession, rows.withColumn("prior", F.lag("at.t").over(own)))

    halves = Window.partitionBy("client").orderBy("bucket")
    ends = rows.groupBy("client", "bucket").agg(F.max("at.t").alias("end")).select(
        "client", "bucket", F.lag("end").over(halves).alias("earlier"))
    prior = F.coalesce("prior", "earlier")
    starts = prior.isNull() | (F.col("at.t") - prior > GAP)
    rows = rows.join(ends, ["client", "bucket"]).withColumn("starts", starts).select(
        "client", "bucket", "at", "search", "page",
        F.max(F.when(F.col("starts"), F.col("at"))).over(before).alias("session"),
        F.max(F.when(F.col("search").isNotNull(), F.struct("at", "search"))).over(before).alias("latest"))
    rows = materialize(requests.sparkSession, rows)
    carried = halves.rowsBetween(Window.unboundedPreceding, -1)
    known = rows.groupBy("client", "bucket").agg(F.max("session").alias("session"), F.max("latest").alias("latest")).select(
        "client", "bucket", F.max("session").over(carried).alias("old_session"), F.max("latest").over(carried).alias("old_latest"))
    rows = rows.where("search is not null or page").join(known, ["client", "bucket"]).select(
        "client", "search", F.coalesce("session", "old_session").alias("session"), F.coalesce("latest", "old_latest").alias("latest"))
    credited = F.col("search").isNotNull() | (F.col("latest.at") >= F.col("session"))
    return rows.where(credited).select(F.coalesce("search", "latest.search").alias("search"), F.struct("client", "session").alias("session"),
                                       F.col("search").isNull().cast("long").alias("opened"))


def search_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which searches lead readers to a patent: (search, sessions, answered, opened).

    sessions had the search, answered are those of them that opened a patent
    after it, opened is the number of patent pages opened.
    """
    found = credited_searches(parsed_requests(read_table(spark, tables_dir, "access_log")))
    each = found.groupBy("search", "session").agg(F.sum("opened").alias("opened"))
    return each.groupBy("search").agg(F.count("*").alias("sessions"), F.count_if(F.col("opened") > 0).alias("answered"), F.sum("opened").alias("opened"))


# Reference SQL (DuckDB dialect) over the raw table, stating what the jobs above return.

_SESSIONS_SQL = f"""
e AS (SELECT *, split_part(path, '?', 1) AS route, lag(event_time) OVER (PARTITION BY client ORDER BY event_time, seq) AS prev
      FROM ({PARSED_REQUESTS_SQL})),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY client ORDER BY event_time, seq ROWS UNBOUNDED PRECEDING) AS sid FROM e)"""

PAGE_TRANSITIONS_SQL = f"""
WITH {_SESSIONS_SQL},
t AS (SELECT route AS from_route, lead(route) OVER (PARTITION BY client, sid ORDER BY event_time, seq) AS to_route FROM s)
SELECT from_route, to_route, count(*) AS n FROM t GROUP BY 1, 2
"""

SEARCH_SUCCESS_SQL = rf"""
WITH {_SESSIONS_SQL},
q AS (SELECT *, CASE WHEN route = '/search' AND strpos(path, '?') > 0 THEN
          substr(list_filter(string_split(substr(path, strpos(path, '?') + 1), '&'), lambda p: starts_with(p, 'q='))[1], 3) END AS search,
        regexp_full_match(route, '/api/v2/(patent|cites)/[0-9]{{1,18}}') AS page FROM s),
l AS (SELECT client, sid, search, page, last_value(search IGNORE NULLS) OVER (PARTITION BY client, sid ORDER BY event_time, seq
        ROWS UNBOUNDED PRECEDING) AS latest FROM q),
c AS (SELECT latest AS search, client, sid, count(*) FILTER (WHERE search IS NULL) AS opened
      FROM l WHERE latest IS NOT NULL AND (search IS NOT NULL OR page) GROUP BY ALL)
SELECT search, count(*) AS sessions, count(*) FILTER (WHERE opened > 0) AS answered, CAST(sum(opened) AS BIGINT) AS opened FROM c GROUP BY search
"""
