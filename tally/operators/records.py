"""Row-level operators on text records: edge reversal, positional fields,
strict integers, empty-line filtering, leading keys.

Malformed rows follow ``on_error``: 'fail' raises when the result is
produced, 'drop' leaves them out.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.guards import apply_on_error, check
from tally.functions.text import DIGITS, STRIP_CHARS, field_at, signed_long


def reverse_edges(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Swap the two ends of every edge: (src, dst) becomes (dst, src)."""
    return df.select(F.col(dst).alias(src), F.col(src).alias(dst))


def select_field(df: DataFrame, line: str = "line", index: int = 0, sep: str = ",",
                 on_error: str = "fail", out: str = "field") -> DataFrame:
    """Field ``index`` (0-based, negative from the end) of each fully stripped
    line split on every ``sep``; lines with too few fields are malformed."""
    check(on_error)
    fields = F.split(F.btrim(F.col(line), F.lit(STRIP_CHARS)), re.escape(sep), -1)
    rows = df.select(field_at(fields, index).alias(out))
    return apply_on_error(rows, F.col(out).isNotNull(), out,
                          F.lit(f"record without field {index}"), on_error)


def filter_digits(df: DataFrame, col: str = "field", out: str = "value", max_digits: int = 18,
                  on_error: str = "fail") -> DataFrame:
    """Keep values that are all ASCII digits, as integers; other values are skipped.

    All-digit values longer than ``max_digits`` do not fit a 64-bit integer
    safely and are malformed.
    """
    check(on_error)
    too_long = F.col(col).rlike(rf"\A[0-9]{{{max_digits + 1},}}\z")
    rows = apply_on_error(df.select(col), ~F.coalesce(too_long, F.lit(False)), col,
                          F.lit("integer field too long"), on_error)
    return rows.where(F.col(col).rlike(DIGITS)).select(F.col(col).cast("bigint").alias(out))


def drop_empty_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Drop NULL and zero-length lines; lines of white space stay."""
    return df.where(F.col(line).isNotNull() & (F.col(line) != ""))


def leading_key(df: DataFrame, line: str = "line", sep: str = " ", on_error: str = "fail",
                out: str = "key") -> DataFrame:
    """Add the text before the first ``sep``; a line without ``sep`` is malformed."""
    check(on_error)
    rows = df.withColumn(out, F.substring_index(F.col(line), sep, 1))
    return apply_on_error(rows, F.col(line).contains(sep), out,
                          F.lit("line without a separator"), on_error)


def parse_counts(df: DataFrame, key: str = "key", value: str = "value", on_error: str = "fail",
                 out: str = "n") -> DataFrame:
    """Turn count text into a signed 64-bit integer, strictly: (key, n).

    Only an optional sign and ASCII digits are accepted; padding, decimals and
    values beyond 64 bits are malformed.
    """
    check(on_error)
    rows = df.select(key, signed_long(F.col(value)).alias(out))
    return apply_on_error(rows, F.col(out).isNotNull(), out, F.lit("malformed count"), on_error)
