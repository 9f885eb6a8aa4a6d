"""Web access log jobs: deduplication, validation, splits, traffic reports.

A shipper may deliver a batch twice; rows sharing ``seq`` are copies of one
line and count once everywhere. Event times are computed from the line's own
local time and offset and reported in UTC, independent of the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.guards import apply_on_error, check, require_positive_k
from tally.functions.text import slice_chars, strip_final_cr
from tally.operators.aggregate import count_by_key
from tally.operators.records import drop_empty_lines, leading_key
from tally.operators.topk import top_k_by_count, top_k_per_group
from tally.session import fresh_path, materialize, read_table, write_table
from tally.sources.text import read_routed, write_kv, write_routed

# One access line: client ident user [dd/MMM/yyyy:HH:mm:ss +hhmm] "method path
# protocol" status bytes, optionally followed by "referer" "agent".
MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
ACCESS_LINE = (
    r'\A[^ "]+ [^ "]+ [^ "]+ \[[0-9]{2}/(?:' + MONTHS + r')/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\] '
    r'"[^ "]+ [^ "]+ [^ "]+" [0-9]{3} (?:[0-9]+|-)(?: "[^"]*" "[^"]*")?\z')
LOCAL_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

SESSION_GAP_SECONDS = 30 * 60


def unique_deliveries(log: DataFrame, *cols: str) -> DataFrame:
    """One row per ``seq`` with the given columns; copies of a seq are identical.

    Keyed on ``seq`` alone, the shuffle hashes one long per row; the kept
    columns ride along. (A ``distinct`` over the whole row hashes the full
    line text and measured three times slower.)
    """
    return log.select("seq", *cols).dropDuplicates(["seq"])


def dedupe_access_log_rows(log: DataFrame) -> DataFrame:
    """All five columns, one row per distinct seq."""
    return log.select("seq", "file", "byte_offset", "line", "received_at").dropDuplicates(["seq"])


def dedupe_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove redelivered rows; the result is written as a table and read back."""
    rows = dedupe_access_log_rows(read_table(spark, tables_dir, "access_log"))
    return write_table(rows, fresh_path(spark, "access-log-deduped"))


def request_columns(text: Column) -> list[Column]:
    """Typed request columns of a line already known to match ACCESS_LINE.

    With no spaces or quotes inside the simple fields, fixed splits replace a
    dozen regular-expression extractions per row.
    """
    quoted = F.split(text, '"', -1)
    head = F.split(F.get(quoted, 0), " ", -1)
    request = F.split(F.get(quoted, 1), " ", -1)
    tail = F.split(F.btrim(F.get(quoted, 2), F.lit(" ")), " ", -1)
    stamp = F.concat(F.substring(F.get(head, 3), 2, 20), F.lit(" "),
                     F.substring(F.get(head, 4), 1, 5))
    has_suffix = F.size(quoted) == 7
    user = F.get(head, 2)
    size = F.get(tail, 1)
    return [
        F.get(head, 0).alias("client"),
        F.when(user != "-", user).alias("auth_user"),
        F.try_to_timestamp(stamp, F.lit(LOCAL_TIME_FORMAT)).alias("event_time"),
        F.get(request, 0).alias("method"),
        F.get(request, 1).alias("path"),
        F.get(tail, 0).try_cast("int").alias("status"),
        F.when(size != "-", size.try_cast("bigint")).alias("bytes"),
        F.when(has_suffix, F.get(quoted, 3)).alias("referer"),
        F.when(has_suffix, F.get(quoted, 5)).alias("agent"),
    ]


PARSED_COLUMNS = ["seq", "client", "auth_user", "event_time", "method", "path", "status",
                  "bytes", "referer", "agent", "received_at"]


def _validated_lines(log: DataFrame) -> DataFrame:
    """Parsed columns of every row, redelivered ones included, plus ``line`` and ``ok``."""
    text = strip_final_cr(F.col("line"))
    matched = F.coalesce(text.rlike(ACCESS_LINE), F.lit(False))
    parsed = log.select("seq", "line", "received_at", matched.alias("matched"), *request_columns(text))
    ok = F.col("matched") & F.col("event_time").isNotNull()
    return parsed.select(*PARSED_COLUMNS, "line", ok.alias("ok"))


def classify_access_lines(log: DataFrame) -> DataFrame:
    """Deduplicate by seq and validate: parsed columns plus ``line`` and ``ok``.

    Null, empty and non-matching lines (and impossible calendar dates) have
    ``ok`` false and keep their text for the quarantine. As the text is needed
    anyway, copies go first, and each line is parsed once.
    """
    return _validated_lines(unique_deliveries(log, "line", "received_at"))


def parsed_requests(log: DataFrame) -> DataFrame:
    """The valid typed request records of an access log, one per seq.

    Lines are parsed before copies are removed, so only the columns that a
    report uses are shuffled, not the text of the lines.
    """
    return _validated_lines(log).where("ok").select(*PARSED_COLUMNS).dropDuplicates(["seq"])


def write_parsed_access_log(log: DataFrame, path: str) -> DataFrame:
    """One validation pass, one write: ``kind=record`` holds the typed records,
    ``kind=quarantine`` the seq and text of null, empty and non-matching lines."""
    classified = classify_access_lines(log)
    kind = F.when(F.col("ok"), F.lit("record")).otherwise(F.lit("quarantine"))
    out = classified.select(*PARSED_COLUMNS, F.when(~F.col("ok"), F.col("line")).alias("line"), kind.alias("kind"))
    return write_table(out, path, "kind")


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed request records, written with their quarantine and read back."""
    written = write_parsed_access_log(read_table(spark, tables_dir, "access_log"), fresh_path(spark, "access-log-parsed"))
    return written.where(F.col("kind") == "record").select(*PARSED_COLUMNS)


def access_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct delivery whose line is not a valid request: (seq, line, reason),
    reason being 'null line', 'empty line', 'no match' or 'bad date'."""
    rows = _validated_lines(read_table(spark, tables_dir, "access_log")).where(~F.col("ok")).select("seq", "line")
    rows = rows.dropDuplicates(["seq"])  # only the few bad lines are shuffled
    line = F.col("line")
    reason = (F.when(line.isNull(), F.lit("null line"))
              .when(strip_final_cr(line) == "", F.lit("empty line"))
              .when(F.coalesce(strip_final_cr(line).rlike(ACCESS_LINE), F.lit(False)), F.lit("bad date"))
              .otherwise(F.lit("no match")))
    return rows.select("seq", "line", reason.alias("reason"))


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_requests(read_table(spark, tables_dir, "access_log"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


# Top clients by line count: key = text before the first space.

def client_keys(log: DataFrame, on_error: str = "fail") -> DataFrame:
    """(seq, key) of each non-empty line; a line without a space is malformed."""
    rows = drop_empty_lines(log.select("seq", "line"))
    return leading_key(rows, "line", " ", on_error).select("seq", "key")


def client_line_counts(log: DataFrame, on_error: str = "fail") -> DataFrame:
    """Exact lines per key, each seq once: (key, n)."""
    return count_by_key(client_keys(log, on_error).distinct(), "key")


def top_k_records_rows(log: DataFrame, k: int = 10, on_error: str = "fail") -> DataFrame:
    """The k keys with most lines, by n descending then key bytes ascending."""
    return top_k_by_count(client_line_counts(log, on_error), "key", k, rank=None)


def top_k_records(spark: SparkSession, tables_dir: str, k: int = 10, on_error: str = "fail", out: str | None = None) -> DataFrame:
    """Ten busiest clients, written as key<TAB>n text and returned in rank order."""
    result = materialize(spark, top_k_records_rows(read_table(spark, tables_dir, "access_log"), k, on_error))
    write_kv(result.coalesce(1), out or fresh_path(spark, "top-k-records"), "key", "n")
    return result.orderBy(F.col("n").desc(), F.col("key"))


# Splitting the log into routed folders.

def with_route(df: DataFrame, sep: str, index: int = 3, start: int = 1, length: int = 11,
               on_error: str = "fail", line: str = "line") -> DataFrame:
    """Add ``route``: characters start..start+length-1 of field ``index`` (both 0-based)
    of the line split on every ``sep``.

    Null lines, too few fields and too short fields are malformed.
    """
    check(on_error)
    fields = F.split(F.col(line), re.escape(sep), -1)
    route = slice_chars(F.get(fields, index), start, length)
    out = df.withColumn("route", route)
    return apply_on_error(out, F.col("route").isNotNull(), "route",
                          F.lit(f"line without a route at field {index}"), on_error)


def routed_access_lines(log: DataFrame, sep: str, on_error: str = "fail") -> DataFrame:
    """(seq, route, line) of each distinct delivery, one final carriage return removed."""
    rows = log.select("seq", strip_final_cr(F.col("line")).alias("line"))
    return with_route(rows, sep, on_error=on_error).dropDuplicates(["seq"])


def split_access_log(log: DataFrame, path: str, sep: str, on_error: str = "fail") -> None:
    """Write every distinct line unchanged under ``path/route=<route>/``."""
    write_routed(routed_access_lines(log, sep, on_error), path)


def split_by_field(spark: SparkSession, tables_dir: str, on_error: str = "fail") -> DataFrame:
    """Split on '/': route = 11 characters of the fourth field; the written lines read back."""
    path = fresh_path(spark, "split-by-field")
    split_access_log(read_table(spark, tables_dir, "access_log"), path, "/", on_error)
    return read_routed(spark, path)


def split_by_day(spark: SparkSession, tables_dir: str, on_error: str = "fail") -> DataFrame:
    """Split on ' ': route = the local day dd/MMM/yyyy; the written lines read back."""
    path = fresh_path(spark, "split-by-day")
    split_access_log(read_table(spark, tables_dir, "access_log"), path, " ", on_error)
    return read_routed(spark, path)


def route_counts(log: DataFrame, sep: str) -> DataFrame:
    """Well-formed distinct lines per route: (route, n)."""
    rows = with_route(log.select("seq", strip_final_cr(F.col("line")).alias("line")), sep, on_error="drop")
    return count_by_key(rows.select("seq", "route").distinct(), "route")


def route_counts_slash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per route of the '/' split."""
    return route_counts(read_table(spark, tables_dir, "access_log"), "/")


def daily_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per local-day route of the ' ' split."""
    return route_counts(read_table(spark, tables_dir, "access_log"), " ")


# Reports over the typed records.

def hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC hour of event time: (hour, n)."""
    req = _requests(spark, tables_dir)
    return req.groupBy(utc_hour(F.col("event_time")).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def status_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per status code."""
    req = _requests(spark, tables_dir)
    return req.groupBy("status").agg(F.count(F.lit(1)).alias("n"),
                                     F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def bytes_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per exact client text."""
    req = _requests(spark, tables_dir)
    return req.groupBy("client").agg(F.count(F.lit(1)).alias("requests"),
                                     F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"))


def daily_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct clients and requests per UTC day."""
    req = _requests(spark, tables_dir).withColumn("day", utc_day(F.col("event_time")))
    per_client = req.groupBy("day", "client").agg(F.count(F.lit(1)).alias("n"))
    return per_client.groupBy("day").agg(F.count(F.lit(1)).alias("clients"),
                                         F.sum("n").cast("bigint").alias("requests"))


def approx_daily_distinct_clients(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per UTC day: a fixed-size
    sketch per day and task, merged after the shuffle."""
    req = _requests(spark, tables_dir)
    return (req.groupBy(utc_day(F.col("event_time")).alias("day"))
            .agg(F.approx_count_distinct("client", rsd).cast("double").alias("clients_estimate")))


def top_k_clients_per_day(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per UTC day, the k clients with most requests, ties by client bytes."""
    require_positive_k(k)
    req = _requests(spark, tables_dir)
    counts = req.groupBy(utc_day(F.col("event_time")).alias("day"), "client").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, "day", [F.col("n").desc(), F.col("client")], k)
    return ranked.select("day", "rank", "client", "n")


def top_k_clients_per_hour(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per UTC hour of event time, the k clients with most requests, ties by client bytes."""
    require_positive_k(k)
    req = _requests(spark, tables_dir)
    counts = req.groupBy(utc_hour(F.col("event_time")).alias("hour"), "client").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k_per_group(counts, "hour", [F.col("n").desc(), F.col("client")], k)
    return ranked.select("hour", "rank", "client", "n")


def late_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC event day: requests, late (> 1 hour), early (< 0) and the largest delay."""
    req = _requests(spark, tables_dir)
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (req.select(utc_day(F.col("event_time")).alias("day"), delay_us.alias("d"))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("requests"),
                F.count(F.when(F.col("d") > 3600 * 1_000_000, 1)).alias("late"),
                F.count(F.when(F.col("d") < 0, 1)).alias("early"),
                F.floor(F.max("d") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s")))


def top_request_paths(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most requested paths without query strings, in rank order."""
    req = _requests(spark, tables_dir)
    counts = count_by_key(req.select(F.substring_index("path", "?", 1).alias("route")), "route")
    return top_k_by_count(counts, "route", k)


def heavy_client_shares(req: DataFrame, min_share: float = 0.01, max_share_error: float = 0.001,
                        tracked: int = 100_000) -> DataFrame:
    """Clients sending at least ``min_share`` of all requests, with estimated shares.

    One pass with a frequent-items sketch (``approx_top_k``): each task keeps a
    sketch of at most ``tracked`` items and only the sketches are merged, so no
    per-client table is shuffled. The sketch's count error is a small fraction
    of all requests (about 3.5 / ``tracked``), far inside ``max_share_error``.
    Clients are kept when their estimated share is at least ``min_share``
    minus half the allowed error, so every client at ``min_share`` is listed
    and none below ``min_share - max_share_error`` is.
    """
    room = int(1 / (min_share - max_share_error / 2)) + 1
    sketch = req.agg(F.count(F.lit(1)).alias("total"),
                     F.expr(f"approx_top_k(client, {room}, {tracked})").alias("top"))
    items = sketch.select("total", F.explode("top").alias("t"))
    share = (F.col("t.count") / F.col("total")).cast("double")
    return (items.select(F.col("t.item").alias("client"), share.alias("share"))
            .where(F.col("share") >= min_share - max_share_error / 2))


def approx_heavy_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients sending at least one percent of all requests."""
    return heavy_client_shares(_requests(spark, tables_dir))


# Sessions.

def sessionize(events: DataFrame, key: str = "client", time: str = "event_time",
               gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each key's events into sessions separated by more than ``gap_seconds``.

    Returns (key, session_start, session_end, requests). Skew-safe: events are
    sorted only within (key, gap-sized time bucket) groups, so a key holding a
    large share of all events is spread over its buckets. An event's previous
    event within the gap always lies in its own bucket or the one before; the
    latest session start before each bucket is carried forward over a
    bucket-level table of one row per active (key, bucket).
    """
    micros = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(time))
    pts = (events.select(F.col(key).alias("k"), t.alias("t"))
           .groupBy("k", "t").agg(F.count(F.lit(1)).alias("cnt"))
           .withColumn("b", F.floor(F.col("t") / micros)))
    in_bucket = Window.partitionBy("k", "b").orderBy("t")
    # Each intermediate table feeds several branches; it is computed once
    # into the checkpoint folder instead of once per branch.
    pts = materialize(events.sparkSession, pts.withColumn("prev_in", F.lag("t").over(in_bucket)))

    buckets = pts.groupBy("k", "b").agg(F.max("t").alias("last_t"))
    by_bucket = Window.partitionBy("k").orderBy("b")
    buckets = buckets.select(
        "k", "b",
        F.when(F.lag("b").over(by_bucket) == F.col("b") - 1, F.lag("last_t").over(by_bucket)).alias("prev_last"))

    pts = pts.join(buckets, ["k", "b"])
    prev = F.coalesce(F.col("prev_in"), F.col("prev_last"))
    pts = pts.withColumn("is_start", prev.isNull() | (F.col("t") - prev > micros))
    pts = materialize(events.sparkSession, pts.withColumn(
        "local_start", F.max(F.when(F.col("is_start"), F.col("t"))).over(
            in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    starts = pts.groupBy("k", "b").agg(F.max(F.when(F.col("is_start"), F.col("t"))).alias("bucket_start"))
    starts = starts.select("k", "b", F.max("bucket_start").over(
        by_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))

    pts = pts.join(starts, ["k", "b"]).withColumn("s", F.coalesce("local_start", "carried"))
    sessions = pts.groupBy("k", "s").agg(F.max("t").alias("e"), F.sum("cnt").alias("requests"))
    return sessions.select(F.col("k").alias(key),
                           F.timestamp_micros("s").alias("session_start"),
                           F.timestamp_micros("e").alias("session_end"),
                           F.col("requests").cast("bigint").alias("requests"))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Client sessions with a thirty-minute inactivity gap."""
    return sessionize(_requests(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the raw tables, stating what the jobs
# above return; the tests compare each job with its statement.

ACCESS_LINE_GROUPS = (
    r'^([^ "]+) ([^ "]+) ([^ "]+) \[([0-9]{2}/(?:' + MONTHS + r')/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) '
    r'([+-][0-9]{4})\] "([^ "]+) ([^ "]+) ([^ "]+)" ([0-9]{3}) ([0-9]+|-)( "([^"]*)" "([^"]*)")?$')

PARSED_REQUESTS_SQL = r"""
WITH d AS (SELECT DISTINCT seq, line, received_at FROM access_log),
t AS (SELECT seq, regexp_replace(line, '\r$', '') AS text, received_at FROM d),
m AS (SELECT seq, received_at, regexp_extract(text, '""" + ACCESS_LINE_GROUPS + r"""',
        ['client', 'ident', 'usr', 'ts', 'off', 'method', 'path', 'proto', 'status', 'bytes', 'suffix', 'referer', 'agent']) AS g
      FROM t WHERE regexp_full_match(text, '""" + ACCESS_LINE_GROUPS + r"""')),
p AS (SELECT seq, g.client AS client, nullif(g.usr, '-') AS auth_user,
        try_strptime(g.ts || ' ' || g.off, '%d/%b/%Y:%H:%M:%S %z')::TIMESTAMP AS event_time,
        g.method AS method, g.path AS path, CAST(g.status AS INTEGER) AS status,
        CASE WHEN g.bytes = '-' THEN NULL ELSE TRY_CAST(g.bytes AS BIGINT) END AS bytes,
        CASE WHEN g.suffix <> '' THEN g.referer END AS referer,
        CASE WHEN g.suffix <> '' THEN g.agent END AS agent, received_at::TIMESTAMP AS received_at
      FROM m)
SELECT * FROM p WHERE event_time IS NOT NULL
"""

DEDUPE_ACCESS_LOG_SQL = "SELECT DISTINCT seq, file, byte_offset, line, received_at::TIMESTAMP AS received_at FROM access_log"

CLIENT_LINE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT seq, line FROM access_log WHERE line IS NOT NULL AND line <> '' AND strpos(line, ' ') > 0)
SELECT split_part(line, ' ', 1) AS key, count(*) AS n FROM d GROUP BY 1
"""

TOP_K_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT seq, line FROM access_log WHERE line IS NOT NULL AND line <> '' AND strpos(line, ' ') > 0)
SELECT split_part(line, ' ', 1) AS key, count(*) AS n FROM d GROUP BY 1 ORDER BY n DESC, key LIMIT 10
"""


def _route_sql(sep: str) -> str:
    return rf"""
WITH d AS (SELECT DISTINCT seq, regexp_replace(line, '\r$', '') AS text FROM access_log),
r AS (SELECT seq, text, string_split(text, '{sep}') AS f FROM d WHERE text IS NOT NULL)
SELECT substr(f[4], 2, 11) AS route, text AS line FROM r WHERE len(f) >= 4 AND length(f[4]) >= 12
"""


SPLIT_BY_FIELD_SQL = _route_sql("/")
SPLIT_BY_DAY_SQL = _route_sql(" ")
ROUTE_COUNTS_SLASH_SQL = f"SELECT route, count(*) AS n FROM ({SPLIT_BY_FIELD_SQL}) GROUP BY route"
DAILY_REQUEST_COUNTS_SQL = f"SELECT route, count(*) AS n FROM ({SPLIT_BY_DAY_SQL}) GROUP BY route"

HOURLY_REQUESTS_SQL = f"SELECT date_trunc('hour', event_time) AS hour, count(*) AS n FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1"
STATUS_CODE_COUNTS_SQL = (
    f"SELECT status, count(*) AS n, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes FROM ({PARSED_REQUESTS_SQL}) GROUP BY status")
BYTES_PER_CLIENT_SQL = (
    f"SELECT client, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes FROM ({PARSED_REQUESTS_SQL}) GROUP BY client")
DAILY_DISTINCT_CLIENTS_SQL = (
    f"SELECT CAST(event_time AS DATE) AS day, count(DISTINCT client) AS clients, count(*) AS requests "
    f"FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1")
TOP_K_CLIENTS_PER_DAY_SQL = f"""
WITH c AS (SELECT CAST(event_time AS DATE) AS day, client, count(*) AS n FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1, 2),
r AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n DESC, client) AS INTEGER) AS rank, client, n FROM c)
SELECT * FROM r WHERE rank <= 3
"""
LATE_ARRIVAL_COUNTS_SQL = f"""
WITH p AS (SELECT CAST(event_time AS DATE) AS day, epoch_us(received_at) - epoch_us(event_time) AS d FROM ({PARSED_REQUESTS_SQL}))
SELECT day, count(*) AS requests, count(*) FILTER (WHERE d > 3600000000) AS late, count(*) FILTER (WHERE d < 0) AS early,
       CAST(floor(max(d) / 1000000) AS BIGINT) AS max_delay_s
FROM p GROUP BY day
"""
TOP_REQUEST_PATHS_SQL = f"""
WITH c AS (SELECT split_part(path, '?', 1) AS route, count(*) AS n FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, route) AS INTEGER) AS rank, route, n FROM c ORDER BY n DESC, route LIMIT 10
"""
CLIENT_SESSIONS_SQL = f"""
WITH e AS (SELECT client, event_time, lag(event_time) OVER (PARTITION BY client ORDER BY event_time) AS prev
           FROM ({PARSED_REQUESTS_SQL})),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY client ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT client, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests
FROM s GROUP BY client, sid
"""
HOURLY_ON_TIME_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n
FROM ({PARSED_REQUESTS_SQL}) WHERE epoch(received_at) - epoch(event_time) <= 21600 GROUP BY 1, 2
"""
TOP_K_CLIENTS_PER_HOUR_SQL = f"""
WITH c AS (SELECT date_trunc('hour', event_time) AS hour, client, count(*) AS n FROM ({PARSED_REQUESTS_SQL}) GROUP BY 1, 2),
r AS (SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY n DESC, client) AS INTEGER) AS rank, client, n FROM c)
SELECT * FROM r WHERE rank <= 3
"""
ACCESS_LOG_QUARANTINE_SQL = f"""
WITH d AS (SELECT DISTINCT seq, line FROM access_log),
p AS (SELECT seq FROM ({PARSED_REQUESTS_SQL}))
SELECT d.seq, d.line,
  CASE WHEN d.line IS NULL THEN 'null line'
       WHEN regexp_replace(d.line, '\\r$', '') = '' THEN 'empty line'
       WHEN regexp_full_match(regexp_replace(d.line, '\\r$', ''), '{ACCESS_LINE_GROUPS}') THEN 'bad date'
       ELSE 'no match' END AS reason
FROM d LEFT JOIN p ON d.seq = p.seq WHERE p.seq IS NULL
"""
