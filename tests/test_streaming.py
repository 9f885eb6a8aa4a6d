"""Streaming jobs resume from their checkpoint without losing or double
counting, and count a redelivered seq once even when the copy arrives in a
later batch. The log lines are made up for the test."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tally.plans import access_log
from tally.streaming import jobs as S
from tests.helpers import ACCESS_SCHEMA, assert_same_bag, rows_of, write_tables


def _line(client, minute, path="/a"):
    return f'{client} - - [01/Mar/2026:10:{minute:02d}:00 +0000] "GET {path} HTTP/1.1" 200 5'


def _rows(seqs):
    out = []
    for seq in seqs:
        client = ["10.0.0.1", "10.0.0.2", "host.example"][seq % 3]
        out.append((seq, "/var/log/x/access-20260301.log", seq * 10, _line(client, seq % 60),
                    datetime.datetime(2026, 3, 1, 10, seq % 60, 30)))
    return out


BATCHES = [list(range(0, 10)), list(range(10, 20)) + [3, 4], list(range(20, 30)) + [15], [29, 30, 31]]


def _land(spark, source, batch):
    spark.createDataFrame(_rows(batch), ACCESS_SCHEMA).coalesce(1).write.mode("append").parquet(source)


@pytest.fixture
def stream_dirs(tmp_path):
    return str(tmp_path / "source"), str(tmp_path / "checkpoint"), str(tmp_path / "sink")


def _all_rows():
    return _rows(sorted({s for b in BATCHES for s in b}))


def test_client_counts_survive_restart(spark, stream_dirs, tmp_path):
    source, checkpoint, sink = stream_dirs
    schema = spark.createDataFrame([], ACCESS_SCHEMA).schema
    for batch in BATCHES[:2]:
        _land(spark, source, batch)
    S.run_until_done(S.start_client_counts(spark, source, schema, checkpoint, sink, available_now=True))
    for batch in BATCHES[2:]:
        _land(spark, source, batch)
    S.run_until_done(S.start_client_counts(spark, source, schema, checkpoint, sink, available_now=True))
    got = rows_of(S.client_counts_result(spark, sink))
    folder = write_tables(spark, tmp_path / "tables", {"access_log": (ACCESS_SCHEMA, _all_rows())})
    expected = rows_of(access_log.client_line_counts(spark.read.parquet(f"{folder}/access_log.parquet")))
    assert_same_bag(got, expected)


def test_dedupe_and_split_write_each_seq_once(spark, stream_dirs):
    source, checkpoint, sink = stream_dirs
    schema = spark.createDataFrame([], ACCESS_SCHEMA).schema
    for batch in BATCHES[:2]:
        _land(spark, source, batch)
    S.run_until_done(S.start_dedupe_access_log(spark, source, schema, checkpoint, sink + "/dedupe", available_now=True))
    S.run_until_done(S.start_split_by_day(spark, source, schema, checkpoint, sink + "/days", available_now=True))
    for batch in BATCHES[2:]:
        _land(spark, source, batch)
    S.run_until_done(S.start_dedupe_access_log(spark, source, schema, checkpoint, sink + "/dedupe", available_now=True))
    S.run_until_done(S.start_split_by_day(spark, source, schema, checkpoint, sink + "/days", available_now=True))
    seqs = [r[0] for r in spark.read.schema(schema).parquet(sink + "/dedupe").select("seq").collect()]
    assert sorted(seqs) == list(range(32))
    from tally.sources.text import read_routed
    days = read_routed(spark, sink + "/days")
    assert days.count() == 32 and days.select("route").distinct().collect()[0][0] == "01/Mar/2026"


def test_hourly_windows_and_late_output(spark, stream_dirs):
    source, checkpoint, sink = stream_dirs
    schema = spark.createDataFrame([], ACCESS_SCHEMA).schema
    rows = _rows(range(10))
    late = (100, "/var/log/x/a.log", 0, _line("10.0.0.9", 5), datetime.datetime(2026, 3, 1, 17, 0, 0))
    # Six hours and half a second after its event: late by the fraction.
    just_late = (101, "/var/log/x/a.log", 0, _line("10.0.0.9", 6), datetime.datetime(2026, 3, 1, 16, 6, 0, 500000))
    spark.createDataFrame(rows + [late, just_late], ACCESS_SCHEMA).coalesce(1).write.parquet(source)
    S.run_until_done(S.start_hourly_requests(spark, source, schema, checkpoint, sink, available_now=True))
    windows = rows_of(S.hourly_requests_result(spark, sink))
    assert windows == [(datetime.datetime(2026, 3, 1, 10), datetime.datetime(2026, 3, 1, 11), 10)]
    diverted = spark.read.parquet(sink + "/diverted").where(F.col("kind") == "late").select("seq").collect()
    assert sorted(r[0] for r in diverted) == [100, 101]


def test_hourly_requests_read_and_remember_each_line_once(spark, stream_dirs):
    source, checkpoint, sink = stream_dirs
    schema = spark.createDataFrame([], ACCESS_SCHEMA).schema
    _land(spark, source, list(range(20)) + [3, 4])
    queries = S.start_hourly_requests(spark, source, schema, checkpoint, sink, available_now=True)
    S.run_until_done(queries)
    progress = [p for q in queries for p in q.recentProgress]
    assert sum(p.numInputRows for p in progress) == 22
    assert sum(state.numRowsTotal for p in progress for state in p.stateOperators) == 20


def test_odd_rows_of_the_hourly_stream(spark, stream_dirs):
    source, checkpoint, sink = stream_dirs
    schema = spark.createDataFrame([], ACCESS_SCHEMA).schema
    at = lambda hour, minute=0: datetime.datetime(2026, 3, 1, hour, minute)
    row = lambda seq, line, received: (seq, "/var/log/x/a.log", seq, line, received)
    bad_date = _line("10.0.0.1", 1).replace("01/Mar", "31/Feb")
    parts = [
        [row(1, _line("10.0.0.1", 1), at(10, 1)), row(2, None, at(10, 2)), row(3, "", at(10, 3)), row(4, bad_date, at(10, 4)),
         row(5, _line("10.0.0.1", 5), None), row(6, None, None), row(7, _line("10.0.0.1", 7) + "\r", at(10, 6))],
        # Copies of earlier rows, and a line that closes the first window.
        [row(1, _line("10.0.0.1", 1), at(10, 1)), row(2, None, at(10, 2)),
         row(8, _line("10.0.0.1", 8).replace(":10:", ":18:"), at(18, 8))],
        # Out of order: its window is emitted anew, with all its requests.
        [row(9, _line("10.0.0.1", 9), at(10, 9))],
    ]
    for rows in parts:
        spark.createDataFrame(rows, ACCESS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        S.run_until_done(S.start_hourly_requests(spark, source, schema, checkpoint, sink, available_now=True))
    diverted = spark.read.parquet(sink + "/diverted").select("seq", "line", "received_at", "event_time", "kind")
    assert_same_bag(rows_of(diverted), [
        (2, None, at(10, 2), None, "quarantine"), (3, "", at(10, 3), None, "quarantine"),
        (4, bad_date, at(10, 4), None, "quarantine"), (6, None, None, None, "quarantine")])
    assert_same_bag(rows_of(S.hourly_requests_result(spark, sink)),
                    [(at(10), at(11), 2), (at(10), at(11), 3), (at(18), at(19), 1)])


def test_top_k_clients_across_restart(spark, stream_dirs, tmp_path):
    source, checkpoint, sink = stream_dirs
    schema = spark.createDataFrame([], ACCESS_SCHEMA).schema
    for batch in BATCHES[:2]:
        _land(spark, source, batch)
    S.run_until_done(S.start_top_k_clients(spark, source, schema, checkpoint, sink, k=2, available_now=True))
    for batch in BATCHES[2:]:
        _land(spark, source, batch)
    S.run_until_done(S.start_top_k_clients(spark, source, schema, checkpoint, sink, k=2, available_now=True))
    folder = write_tables(spark, tmp_path / "tables", {"access_log": (ACCESS_SCHEMA, _all_rows())})
    expected = rows_of(access_log.top_k_records_rows(spark.read.parquet(f"{folder}/access_log.parquet"), k=2,
                                                     on_error="drop"))
    assert rows_of(S.top_k_clients_result(spark, sink)) == expected


def _hours_of_log(fast_clock: bool):
    """Ten hourly files of ten requests each; one line may be dated two days ahead."""
    files = []
    for hour in range(10):
        rows = []
        for i in range(10):
            seq = hour * 10 + i
            line = f'10.0.0.{i % 3} - - [01/Mar/2026:{hour:02d}:{i * 5:02d}:00 +0000] "GET /a HTTP/1.1" 200 5'
            rows.append((seq, "/var/log/x/a.log", seq, line, datetime.datetime(2026, 3, 1, hour, i * 5, 30)))
        files.append(rows)
    if fast_clock:
        line = '10.0.0.9 - - [03/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 5'
        files[1].append((1000, "/var/log/x/a.log", 0, line, datetime.datetime(2026, 3, 1, 1, 59, 0)))
    # A request of the first hour that arrives five hours late.
    late = '10.0.0.1 - - [01/Mar/2026:00:31:00 +0000] "GET /a HTTP/1.1" 200 5'
    files[5].append((1001, "/var/log/x/a.log", 0, late, datetime.datetime(2026, 3, 1, 5, 30, 0)))
    return files


@pytest.mark.parametrize("fast_clock", [False, True])
def test_no_request_is_lost_to_clocks_lateness_or_a_restart(spark, stream_dirs, tmp_path, fast_clock):
    source, checkpoint, sink = stream_dirs
    schema = spark.createDataFrame([], ACCESS_SCHEMA).schema
    files = _hours_of_log(fast_clock)
    for part in (files[:4], files[4:]):
        for rows in part:
            spark.createDataFrame(rows, ACCESS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        S.run_until_done(S.start_hourly_requests(spark, source, schema, checkpoint, sink + "/hours", available_now=True))
        S.run_until_done(S.start_sessions(spark, source, schema, checkpoint, sink + "/sessions", available_now=True))
    folder = write_tables(spark, tmp_path / "tables", {"access_log": (ACCESS_SCHEMA, [r for f in files for r in f])})
    assert_same_bag(rows_of(S.sessions_result(spark, sink + "/sessions")),
                    rows_of(access_log.client_sessions(spark, folder)))
    hourly = rows_of(access_log.hourly_requests(spark, folder))
    windows = rows_of(S.hourly_requests_result(spark, sink + "/hours"))
    assert sorted((row[0], row[2]) for row in windows) == sorted((row[0], row[-1]) for row in hourly)
    emitted = spark.read.parquet(sink + "/hours/windows")
    assert emitted.count() == emitted.select("window_start").distinct().count() == 3
