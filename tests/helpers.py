"""Comparison helpers: DuckDB over the same Parquet tables, bag and order checks."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = ["access_log", "citation_lines", "patent_lines", "claim_text", "tally_lines", "db_events"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def sql_rows(tables_dir: str, sql: str):
    return [tuple(norm(x) for x in r) for r in duck(tables_dir).sql(sql).fetchall()]


def assert_same_bag(got, expected):
    got_sorted = sorted(got, key=_sort_key)
    exp_sorted = sorted(expected, key=_sort_key)
    if got_sorted != exp_sorted:
        extra = [r for r in got_sorted if r not in set(exp_sorted)][:5]
        missing = [r for r in exp_sorted if r not in set(got_sorted)][:5]
        raise AssertionError(f"{len(got)} rows vs {len(expected)}; extra {extra}; missing {missing}")


ACCESS_SCHEMA = "seq bigint, file string, byte_offset bigint, line string, received_at timestamp"
LINES_SCHEMA = "file string, line_no bigint, line string"
TALLY_SCHEMA = "shard string, line_no bigint, line string"
EVENTS_SCHEMA = "id string, cc bigint"


def write_tables(spark, folder, tables: dict) -> str:
    """Write small test tables as ``<folder>/<name>.parquet``; each value is (schema, rows)."""
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


def numbered(file: str, lines: list) -> list:
    """(file, line_no, line) rows numbered from 1."""
    return [(file, i + 1, line) for i, line in enumerate(lines)]
