"""Streaming jobs over arriving access log, citation and claim text files.

Sinks are exactly-once: file sinks commit through their own log, and
``foreachBatch`` sinks overwrite a folder named by the batch id, so a batch
replayed after a restart replaces its own output instead of adding to it.
Deduplication by ``seq`` keeps every seen seq in state, since a copy may
arrive at any later point; the RocksDB state store keeps that state on disk.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.text import strip_final_cr, words
from tally.operators.topk import top_k_by_count
from tally.plans.access_log import ACCESS_LINE, request_columns, routed_access_lines
from tally.plans.citations import EDGE, MALFORMED, classify_citation_lines

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"

LATE_LIMIT_SECONDS = 6 * 3600


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a store other than the default."""
    if not spark.conf.get(STATE_STORE_KEY, None) or spark.conf.get(STATE_STORE_KEY) == \
            "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider":
        spark.conf.set(STATE_STORE_KEY, ROCKSDB)


def read_arriving(spark: SparkSession, source: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A stream of the Parquet files that appear in ``source``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _start(df_writer, checkpoint: str, name: str, available_now: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", f"{checkpoint}/{name}")
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def _batch_writer(path: str, columns: list[str]):
    """foreachBatch function writing each batch under ``path/batch_id=<id>``, replacing a replay."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, schema: str, key: str, value: str) -> DataFrame:
    """Final state of an update-mode sink: each key's value from its latest batch."""
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    return rows.groupBy(key).agg(F.max_by(value, "batch_id").alias(value))


# Client line counts and the running top k.

def _client_keys(stream: DataFrame) -> DataFrame:
    """(seq, key) of each first delivery of a non-empty line with a space."""
    line = F.col("line")
    firsts = stream.select("seq", "line").dropDuplicates(["seq"])
    kept = firsts.where(line.isNotNull() & (line != "") & line.contains(" "))
    return kept.select("seq", F.substring_index(line, " ", 1).alias("key"))


def start_client_counts(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                        available_now: bool = False, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Running lines per client key; each seq counted once, even across restarts."""
    use_disk_state(spark)
    counts = _client_keys(read_arriving(spark, source, schema, files_per_batch)).groupBy("key").count()
    writer = (counts.select("key", F.col("count").alias("n")).writeStream.outputMode("update")
              .foreachBatch(_batch_writer(sink, ["key", "n"])))
    return [_start(writer, checkpoint, "client-counts", available_now)]


def client_counts_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, "key string, n bigint", "key", "n")


def start_top_k_clients(spark: SparkSession, source: str, schema, checkpoint: str, sink: str, k: int = 10,
                        available_now: bool = False, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """After every batch, the k busiest clients by exact counts so far.

    State holds every key's full count; each batch hands over only the keys
    whose counts changed. Counts never fall, so a key outside the previous top
    k that did not change cannot enter it: the new top k is the top k of the
    previous top k and the changed keys, and each batch costs its changes, not
    the whole key set. A key that leaves the top k keeps its count in state and
    can return.
    """
    use_disk_state(spark)
    counts = _client_keys(read_arriving(spark, source, schema, files_per_batch)).groupBy("key").count()

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("key", F.col("count").alias("n"))
        # Micro-batch ids run from 0 without gaps, and every batch writes its
        # folder, so batch b - 1 holds the previous top k.
        if batch_id > 0:
            previous = (batch.sparkSession.read.schema("key string, n bigint")
                        .parquet(f"{sink}/batch_id={batch_id - 1}"))
            changed = changed.unionByName(previous).groupBy("key").agg(F.max("n").alias("n"))
        top = top_k_by_count(changed, "key", k, rank=None)
        top.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write)
    return [_start(writer, checkpoint, "top-k-clients", available_now)]


def top_k_clients_result(spark: SparkSession, sink: str) -> DataFrame:
    """The top k after the latest batch, in rank order."""
    rows = spark.read.schema("key string, n bigint, batch_id bigint").parquet(sink)
    last = rows.select(F.max("batch_id")).scalar()
    return rows.where(F.col("batch_id") == last).select("key", "n").orderBy(F.col("n").desc(), F.col("key"))


# Deduplicated copy and day split of the log.

def start_dedupe_access_log(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                            available_now: bool = False, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Append each seq's first delivery to a Parquet table, exactly once."""
    use_disk_state(spark)
    firsts = (read_arriving(spark, source, schema, files_per_batch)
              .select("seq", "file", "byte_offset", "line", "received_at").dropDuplicates(["seq"]))
    writer = firsts.writeStream.outputMode("append").format("parquet").option("path", sink)
    return [_start(writer, checkpoint, "dedupe", available_now)]


def start_split_by_day(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                       available_now: bool = False, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """File each first delivery's line under its local-day folder, exactly once."""
    use_disk_state(spark)
    rows = routed_access_lines(read_arriving(spark, source, schema, files_per_batch), " ", on_error="drop")
    writer = (rows.select(F.col("line").alias("value"), "route").writeStream.outputMode("append")
              .format("text").option("path", sink).option("lineSep", "\n").partitionBy("route"))
    return [_start(writer, checkpoint, "split-by-day", available_now)]


# Hourly event-time windows with a late-data side output.

def _parsed(rows: DataFrame) -> DataFrame:
    text = strip_final_cr(F.col("line"))
    matched = F.coalesce(text.rlike(ACCESS_LINE), F.lit(False))
    parsed = rows.select("seq", "line", "received_at", matched.alias("matched"), *request_columns(text))
    ok = F.col("matched") & F.col("event_time").isNotNull()
    return parsed.withColumn("ok", ok)


HOUR_ROWS = "window_start timestamp, window_end timestamp, n bigint, clock timestamp, emitted_in bigint, batch_id bigint"


def _write_hours(requests: DataFrame, batch_id: int, sink: str) -> None:
    """Add a batch's requests to the counts of all hours so far, and write out the windows that became final.

    ``emitted_in`` is the batch that wrote an hour's window, null while it waits.
    """
    hours = (requests.groupBy(F.window("event_time", "1 hour"))
             .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("clock"))
             .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n", "clock",
                     F.lit(None).cast("bigint").alias("emitted_in")))
    stored = requests.sparkSession.read.schema(HOUR_ROWS)
    if batch_id > 0:
        hours = hours.unionByName(stored.parquet(f"{sink}/counts/batch_id={batch_id - 1}").drop("batch_id"))
    hours = hours.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("n"), F.max("clock").alias("clock"),
        # An hour with new requests waits again.
        F.when(F.every(F.col("emitted_in").isNotNull()), F.max("emitted_in")).alias("emitted_in"))
    hours = hours.join(F.broadcast(hours.agg(F.max("clock").alias("now"))))
    final = F.col("now") > F.col("window_end") + F.expr(f"interval {LATE_LIMIT_SECONDS} seconds")
    emitted_in = F.coalesce("emitted_in", F.when(final, F.lit(batch_id)))
    counts, windows = (f"{sink}/{name}/batch_id={batch_id}" for name in ("counts", "windows"))
    (hours.select("window_start", "window_end", "n", "clock", emitted_in.alias("emitted_in"))
     .write.mode("overwrite").parquet(counts))
    (stored.parquet(counts).where(F.col("emitted_in") == batch_id).select("window_start", "window_end", "n")
     .write.mode("overwrite").parquet(windows))


def start_hourly_requests(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                          available_now: bool = False, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """UTC hourly request counts, each window emitted once when final.

    A request counts when it arrives at most six hours after its event time;
    later ones go to ``sink/diverted`` and never touch a window, as do
    non-matching lines. Lines arrive in order of ``received_at``, so a window is
    final once that has passed its end by six hours; until then its count waits
    in ``sink/counts``. Clients' clocks play no part in this, so a line dated in
    the future closes no window.

    Lines are parsed before copies are removed, so that each is parsed once and
    only the text of diverted lines is shuffled.
    """
    use_disk_state(spark)
    # Microseconds: received_at carries fractions of a second, so a request
    # half a second past the limit is late.
    delay = F.unix_micros("received_at") - F.unix_micros("event_time")
    limit = LATE_LIMIT_SECONDS * 1_000_000
    kind = F.when(~F.col("ok"), "quarantine").when(delay > limit, "late").when(delay <= limit, "counted")
    lines = _parsed(read_arriving(spark, source, schema, files_per_batch)).withColumn("kind", kind)
    text = F.when(F.col("kind") != "counted", F.col("line"))
    firsts = lines.select("seq", text.alias("line"), "received_at", "event_time", "kind").dropDuplicates(["seq"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Kept on disk for both outputs, or copies would be looked up in the state once for each.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            (batch.where(F.col("kind") != "counted").write.mode("overwrite").partitionBy("kind")
             .parquet(f"{sink}/diverted/batch_id={batch_id}"))
            _write_hours(batch.where(F.col("kind") == "counted"), batch_id, sink)
        finally:
            batch.unpersist()

    return [_start(firsts.writeStream.outputMode("append").foreachBatch(write), checkpoint, "hourly-windows",
                   available_now)]


SESSION_ROWS = "client string, session_start timestamp, session_end timestamp, requests bigint, batch_id bigint"


def _merge_sessions(parts: DataFrame) -> DataFrame:
    """Join stretches (client, session_start, session_end, requests) at most thirty minutes apart."""
    order = Window.partitionBy("client").orderBy("session_start", "session_end")
    last = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = last.isNull() | (F.col("session_start") > last + F.expr("interval 30 minutes"))
    numbered = parts.withColumn("opens", opens.cast("int")).withColumn("number", F.sum("opens").over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("client", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("requests").alias("requests")).drop("number")


def start_sessions(spark: SparkSession, source: str, schema, checkpoint: str, sink: str, available_now: bool = False,
                   files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Client sessions with a thirty-minute gap, kept current however late a request arrives.

    Each batch merges its requests into the stored sessions of the clients that
    sent them, and writes those clients' sessions anew; a late request may extend
    a session or join two.
    """
    use_disk_state(spark)
    firsts = read_arriving(spark, source, schema, files_per_batch).select("seq", "line", "received_at").dropDuplicates(["seq"])
    parsed = _parsed(firsts).where("ok")

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy("client", F.col("event_time").alias("session_start")).agg(
            F.first("event_time").alias("session_end"), F.count(F.lit(1)).alias("requests"))
        if batch_id > 0:
            stored = sessions_result(batch.sparkSession, sink, before=batch_id)
            parts = parts.unionByName(stored.join(batch.select("client").distinct(), "client", "left_semi"))
        _merge_sessions(parts).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = parsed.select("client", "event_time").writeStream.outputMode("append").foreachBatch(write)
    return [_start(writer, checkpoint, "sessions", available_now)]


# Citation in-degree and claim word counts.

def start_in_degree(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                    available_now: bool = False, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Running citations received per patent; malformed lines to ``sink/quarantine``."""
    use_disk_state(spark)
    classified = classify_citation_lines(read_arriving(spark, source, schema, files_per_batch))
    counts = (classified.where(F.col("kind") == EDGE).groupBy("cited").count()
              .select("cited", F.col("count").alias("n")))
    counting = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(f"{sink}/counts", ["cited", "n"]))
    bad = (classified.where(F.col("kind") == MALFORMED).select("file", "line_no", "line")
           .writeStream.outputMode("append").format("parquet").option("path", f"{sink}/quarantine"))
    return [_start(counting, checkpoint, "in-degree", available_now),
            _start(bad, checkpoint, "in-degree-quarantine", available_now)]


def in_degree_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, f"{sink}/counts", "cited bigint, n bigint", "cited", "n")


def start_word_count(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                     available_now: bool = False, files_per_batch: int | None = 1) -> list[StreamingQuery]:
    """Running lower-cased word frequencies of arriving claim text."""
    use_disk_state(spark)
    lines = read_arriving(spark, source, schema, files_per_batch)
    counts = (lines.select(F.explode(words(F.lower(F.col("line")))).alias("word"))
              .groupBy("word").count().select("word", F.col("count").alias("n")))
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_writer(sink, ["word", "n"]))
    return [_start(writer, checkpoint, "word-count", available_now)]


def word_count_result(spark: SparkSession, sink: str) -> DataFrame:
    return latest_per_key(spark, sink, "word string, n bigint", "word", "n")


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to finish, raising any query's failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def hourly_requests_result(spark: SparkSession, sink: str) -> DataFrame:
    """Windows once the input has ended: those emitted, and those that still waited for late requests."""
    columns = ("window_start", "window_end", "n")
    counts = spark.read.schema(HOUR_ROWS).parquet(f"{sink}/counts")
    last = counts.select(F.max("batch_id")).scalar()
    waiting = counts.where((F.col("batch_id") == last) & F.col("emitted_in").isNull())
    emitted = spark.read.schema(HOUR_ROWS).parquet(f"{sink}/windows")
    return emitted.select(*columns).unionByName(waiting.select(*columns))


def sessions_result(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """All sessions as of the latest batch, or as they stood before a given one."""
    rows = spark.read.schema(SESSION_ROWS).parquet(sink)
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    latest = rows.groupBy("client").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["client", "batch_id"]).select("client", "session_start", "session_end", "requests")
