"""Claim text jobs: word and token frequencies, document frequencies, the
inverted index and distinct-word summaries.

Words are runs of characters other than space, tab, newline, carriage return
and form feed, lower-cased by Spark's full Unicode case mapping. Lower-casing
the whole line first gives the same words, since none of those separators is
a cased or case-ignorable character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import tokens, words
from tally.operators.aggregate import count_by_key
from tally.operators.topk import top_k_by_count
from tally.session import fresh_path, materialize, read_table, write_table
from tally.sources.text import write_kv


def explode_words(df: DataFrame, text: str = "line", *keep: str) -> DataFrame:
    """One row per lower-cased word occurrence: (*keep, word)."""
    return df.select(*keep, F.explode(words(F.lower(F.col(text)))).alias("word"))


def explode_tokens(df: DataFrame, text: str = "line") -> DataFrame:
    """One row per token occurrence, case kept: (token)."""
    return df.select(F.explode(tokens(F.col(text))).alias("token"))


def word_counts(lines: DataFrame) -> DataFrame:
    """(word, n) over all lines."""
    return count_by_key(explode_words(lines), "word")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "claim_text")


def word_count(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Case-insensitive word frequencies, written as word<TAB>n text and returned."""
    result = materialize(spark, word_counts(_lines(spark, tables_dir)))
    write_kv(result, out or fresh_path(spark, "word-count"), "word", "n")
    return result


def claim_token_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-sensitive token frequencies split on white space and punctuation."""
    return count_by_key(explode_tokens(_lines(spark, tables_dir)), "token")


def top_k_words(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent words, in rank order."""
    return top_k_by_count(word_counts(_lines(spark, tables_dir)), "word", k)


def word_file_counts(lines: DataFrame) -> DataFrame:
    """(word, file, n): occurrences of each word per file."""
    return explode_words(lines, "line", "file").groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: files containing it and total occurrences."""
    per_file = word_file_counts(_lines(spark, tables_dir))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("n"))


def inverted_index(lines: DataFrame) -> DataFrame:
    """Per word, the sorted distinct files containing it. The pairs are made
    distinct first, so each list holds one entry per file."""
    pairs = explode_words(lines, "line", "file").select("word", "file").distinct()
    return pairs.groupBy("word").agg(F.sort_array(F.collect_list("file")).alias("files"))


def word_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inverted index, written as a table and read back."""
    return write_table(inverted_index(_lines(spark, tables_dir)), fresh_path(spark, "word-inverted-index"))


def distinct_word_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: lines, lines without words, word occurrences and distinct words."""
    lines = _lines(spark, tables_dir)
    size = F.coalesce(F.size(words(F.col("line"))), F.lit(0))
    distinct = word_counts(lines).select(F.count(F.lit(1))).scalar()
    return lines.select(size.alias("w")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("w") <= 0, 1)).alias("empty_lines"),
        F.sum(F.greatest("w", F.lit(0))).cast("bigint").alias("words"),
        distinct.alias("distinct_words"))


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.004) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct lower-cased words."""
    return explode_words(_lines(spark, tables_dir)).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("words_estimate"))


# Reference SQL (DuckDB dialect). DuckDB's lower() has neither the final-sigma
# rule nor the dotted capital I mapping (to i plus U+0307), so the statement
# applies both itself.

FULL_LOWER_SQL = (
    "regexp_replace(lower(replace(line, chr(304), 'i' || chr(775))), "
    "'(\\p{L})\u03c3($|[^\\p{L}])', '\\1\u03c2\\2', 'g')")
WORDS_SQL = (f"SELECT file, unnest(regexp_extract_all({FULL_LOWER_SQL}, '[^ \\t\\n\\r\\f]+')) AS word "
             "FROM claim_text")
WORD_COUNT_SQL = f"SELECT word, count(*) AS n FROM ({WORDS_SQL}) GROUP BY word"
CLAIM_TOKEN_COUNT_SQL = (
    r"SELECT token, count(*) AS n FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f,.:;?!\[\]'']+')) AS token "
    r"FROM claim_text) GROUP BY token")
TOP_K_WORDS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n "
    f"FROM ({WORD_COUNT_SQL}) ORDER BY n DESC, word LIMIT 20")
WORD_DOCUMENT_FREQUENCY_SQL = f"SELECT word, count(DISTINCT file) AS files, count(*) AS n FROM ({WORDS_SQL}) GROUP BY word"
WORD_INVERTED_INDEX_SQL = f"SELECT word, list_sort(list(DISTINCT file)) AS files FROM ({WORDS_SQL}) GROUP BY word"
DISTINCT_WORD_TOTAL_SQL = rf"""
SELECT count(*) AS lines,
  count(*) FILTER (WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0) AS empty_lines,
  CAST(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS BIGINT) AS words,
  (SELECT count(*) FROM ({WORD_COUNT_SQL})) AS distinct_words
FROM claim_text
"""
