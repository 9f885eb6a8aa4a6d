"""Finding claims by what they say: characteristic words of each text, and phrases."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.guards import require_positive_k
from tally.functions.text import DIGITS, TOKEN, tokens
from tally.operators.topk import top_k_per_group
from tally.plans.claims import FULL_LOWER_SQL
from tally.session import fresh_path, materialize, read_table, write_table

PHRASES = ("of the", "said first", "of a first", "at least one")
#: Word positions are counted within this many lines first.
LINES_COUNTED = 4096


def keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """The k words that best tell each file from all others: (file, rank, word, n, score).

    A word scores its occurrences in the file, times the logarithm of the number
    of files per file that has it. Numbers are no words.
    """
    require_positive_k(k)
    spark, token = lines.sparkSession, F.col("token")
    found = lines.select("file", F.explode(tokens(F.col("line"))).alias("token"))
    # Only tokens that sort before ':' can begin with a digit, so most need no pattern.
    found = found.where(~((token < ":") & token.rlike(DIGITS)))
    counts = materialize(spark, found.groupBy("file", F.lower("token").alias("word")).agg(F.count("*").alias("n")))
    files = counts.select("file").distinct().count()
    # A score depends on the word and its number only, so it is worked out once for all files.
    spread = counts.groupBy("word", "n").agg(F.count("*").alias("having")).withColumn(
        "having", F.sum("having").over(Window.partitionBy("word")))
    score = F.round(F.col("n") * F.log(F.lit(files) / F.col("having")), 6)
    scores = write_table(spread.select("word", "n", score.alias("score")), fresh_path(spark, "word-scores"))
    # Paths begin alike and are slow to sort by; their hashes differ at once.
    place = [F.xxhash64("file"), F.col("file")]
    return top_k_per_group(counts.join(scores, ["word", "n"]), place, [F.col("score").desc(), F.col("word")], k).select(
        "file", "rank", "word", "n", "score")


def claim_keywords(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k words that best characterise each patent's claim text."""
    return keywords(read_table(spark, tables_dir, "claim_text"), k)


def words_before(lines: DataFrame) -> DataFrame:
    """How many words of its file come before each line: (file, line_no, before).

    Lines are counted in stretches, so that only one row per stretch of a long
    file has to be summed in order.
    """
    part = F.floor(F.col("line_no") / LINES_COUNTED).alias("part")
    sizes = lines.select("file", "line_no", part, F.coalesce(F.size(tokens(F.col("line"))), F.lit(0)).alias("words"))
    sizes = sizes.where("words > 0")
    parts = sizes.groupBy("file", "part").agg(F.sum("words").alias("words"))
    parts = parts.select("file", "part", (F.sum("words").over(Window.partitionBy("file").orderBy("part")) - F.col("words")).alias("earlier"))
    inside = F.sum("words").over(Window.partitionBy("file", "part").orderBy("line_no")) - F.col("words")
    return sizes.withColumn("inside", inside).join(parts, ["file", "part"]).select("file", "line_no", (F.col("earlier") + F.col("inside")).alias("before"))


def find_phrases(lines: DataFrame, phrases: list[str] | tuple[str, ...]) -> DataFrame:
    """Where phrases occur: (phrase, file, hits, first_line).

    Case, punctuation and line ends don't matter. Each word of a phrase says where
    the phrase would begin; it does where all its words agree. So only words of
    the phrases leave their line, and no text is put together.
    """
    if not phrases or not all(re.search(TOKEN, phrase) for phrase in phrases):
        raise ValueError("phrases need at least one word each")
    spark = lines.sparkSession
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    asked = asked.select("phrase", F.size(tokens(F.col("phrase"))).alias("length"), F.posexplode(tokens(F.col("phrase"))).alias("place", "token"))
    asked = asked.select("phrase", "length", "place", F.lower("token").alias("word"))
    words = lines.select("file", "line_no", F.posexplode(tokens(F.col("line"))).alias("at", "token"))
    found = words.withColumn("word", F.lower("token")).join(F.broadcast(asked), "word")  # as small as the list given
    found = found.join(words_before(lines), ["file", "line_no"])
    starts = found.groupBy("phrase", "length", "file", (F.col("before") + F.col("at") - F.col("place")).alias("start")).agg(
        F.count("*").alias("agreeing"), F.min("line_no").alias("line_no")).where("agreeing = length")
    return starts.groupBy("phrase", "file").agg(F.count("*").alias("hits"), F.min("line_no").alias("first_line"))


def claim_phrase_search(spark: SparkSession, tables_dir: str, phrases: list[str] | tuple[str, ...] = PHRASES) -> DataFrame:
    """The claim files that contain given phrases, with how often and where first."""
    return find_phrases(read_table(spark, tables_dir, "claim_text"), phrases)


# Reference SQL (DuckDB dialect) over the raw table, stating what the jobs above return.

_TOKEN_SQL = r"[^ \t\n\r\f,.:;?!\[\]'']+"
_LOWER_TOKEN_SQL = FULL_LOWER_SQL.replace("line", "token")

CLAIM_KEYWORDS_SQL = rf"""
WITH t AS (SELECT file, unnest(regexp_extract_all(line, '{_TOKEN_SQL}')) AS token FROM claim_text),
c AS (SELECT file, {_LOWER_TOKEN_SQL} AS word, count(*) AS n FROM t WHERE NOT regexp_full_match(token, '[0-9]+') GROUP BY ALL),
s AS (SELECT file, word, n, round(n * ln((SELECT count(DISTINCT file) FROM c) / count(*) OVER (PARTITION BY word)), 6) AS score FROM c),
r AS (SELECT file, CAST(row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS INTEGER) AS rank, word, n, score FROM s)
SELECT * FROM r WHERE rank <= 5
"""

CLAIM_PHRASE_SEARCH_SQL = rf"""
WITH l AS (SELECT file, line_no, regexp_extract_all(line, '{_TOKEN_SQL}') AS tokens FROM claim_text),
t AS (SELECT file, line_no, unnest(tokens) AS token, unnest(range(len(tokens))) AS i FROM l),
w AS (SELECT file, line_no, {_LOWER_TOKEN_SQL} AS a, lead(a) OVER o AS b, lead(a, 2) OVER o AS c FROM t
      WINDOW o AS (PARTITION BY file ORDER BY line_no, i)),
p AS (SELECT unnest(['of the', 'said first', 'of a first', 'at least one']) AS phrase)
SELECT phrase, file, count(*) AS hits, min(line_no) AS first_line
FROM w JOIN p ON phrase = a || ' ' || b OR phrase = a || ' ' || b || ' ' || c GROUP BY 1, 2
"""
