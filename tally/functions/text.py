"""Text column expressions: tokenizers, first-separator splits, strict integers.

Patterns are Java regular expressions, evaluated by Spark on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of characters other than space, tab, newline,
# carriage return and form feed. Vertical tab, no-break space and ideographic
# space are word characters; punctuation stays on the word.
WORD = r"[^ \t\n\r\f]+"

# A token: a maximal run of characters other than that white space and the
# punctuation , . : ; ? ! [ ] and the apostrophe.
TOKEN = r"[^ \t\n\r\f,.:;?!\[\]']+"

# Whole-value integer patterns. \A and \z anchor the entire text; '$' would
# also match before a final newline.
DIGITS = r"\A[0-9]+\z"
SIGNED = r"\A[+-]?[0-9]+\z"

# Characters removed by a full strip of a delimited record line:
# space, tab, newline, carriage return, vertical tab and form feed.
STRIP_CHARS = " \t\n\r\x0b\f"


def strip_final_cr(col: Column) -> Column:
    """Remove one final carriage return, as left by CRLF line endings."""
    return F.regexp_replace(col, r"\r\z", "")


def split_first(col: Column, sep: str) -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before, text after).

    A value without the separator gives (value, ''); later separators stay in
    the second part. NULL gives (NULL, NULL).
    """
    parts = F.split(col, re.escape(sep), 2)
    return parts.getItem(0), F.when(col.isNotNull(), F.coalesce(F.get(parts, 1), F.lit("")))


def words(col: Column) -> Column:
    """Array of the words of a text, in order; NULL text gives NULL (no words)."""
    return F.regexp_extract_all(col, F.lit(WORD), 0)


def tokens(col: Column) -> Column:
    """Array of the tokens of a text, in order; NULL text gives NULL (no tokens)."""
    return F.regexp_extract_all(col, F.lit(TOKEN), 0)


def signed_long(col: Column) -> Column:
    """Strict signed 64-bit integer: optional sign and ASCII digits, nothing else.

    Returns NULL for anything else, including padded text and values beyond the
    64-bit range (``try_cast`` gives NULL on overflow).
    """
    return F.when(col.rlike(SIGNED), col.try_cast("bigint"))


def digit_long(col: Column, max_digits: int = 18) -> Column:
    """Unsigned integer of 1 to ``max_digits`` ASCII digits, leading zeros allowed; else NULL."""
    return F.when(col.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), col.cast("bigint"))


def field_at(fields: Column, index: int) -> Column:
    """Field ``index`` of an array (0-based; negative counts from the end), NULL when absent."""
    position = index + 1 if index >= 0 else index
    return F.try_element_at(fields, F.lit(position))


def slice_chars(col: Column, start: int, length: int) -> Column:
    """``length`` characters from 0-based ``start``; NULL when the text is too short."""
    return F.when(F.length(col) >= start + length, F.substring(col, start + 1, length))
