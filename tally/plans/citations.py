"""Citation graph jobs: edge validation, degrees, inversion, histograms.

Citation files hold ``citing<sep>cited`` lines, comma-separated in ``.txt``
files and tab-separated in ``.tsv`` files, each starting with a header line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.text import split_first, strip_final_cr, tokens
from tally.operators.aggregate import concat_by_key, count_by_key, sorted_value_list, value_histogram
from tally.operators.records import reverse_edges
from tally.operators.topk import top_k_by_count
from tally.session import fresh_path, materialize, read_table, write_table
from tally.sources.text import write_kv


EDGE, HEADER, BLANK, MALFORMED = "edge", "header", "blank", "malformed"


# A well-formed edge line: two fields of 1 to 18 ASCII digits, each padded
# by spaces only, around the file's separator, and at most one final carriage
# return. Fields of digits and spaces cannot hold the separator, so a match
# also means exactly two fields.
EDGE_COMMA = r"\A *[0-9]{1,18} *, *[0-9]{1,18} *\r?\z"
EDGE_TAB = r"\A *[0-9]{1,18} *\t *[0-9]{1,18} *\r?\z"
HEADER_COMMA = r'\A"CITING"(?:,|\r?\z)'
HEADER_TAB = r'\A"CITING"(?:\t|\r?\z)'


def classify_citation_lines(lines: DataFrame) -> DataFrame:
    """Classify every citation line: (file, line_no, line, kind, citing, cited).

    kind is 'blank' (empty after removing one final carriage return), 'header'
    (first field '"CITING"'), 'edge' (exactly two fields, each 1 to 18 ASCII
    digits once spaces are trimmed) or 'malformed'. Files ending '.txt' are
    comma-separated and '.tsv' tab-separated; any other file has only blank or
    malformed lines. citing and cited are set for edges only.

    Validity is one anchored pattern test per line; the ids are then cut out
    with plain string functions, which keeps the per-row work small.
    """
    line, file = F.col("line"), F.col("file")
    comma, tab = file.endswith(".txt"), file.endswith(".tsv")
    is_edge = F.coalesce((comma & line.rlike(EDGE_COMMA)) | (tab & line.rlike(EDGE_TAB)), F.lit(False))
    is_header = (comma & line.rlike(HEADER_COMMA)) | (tab & line.rlike(HEADER_TAB))
    kind = (F.when(line.isNull(), F.lit(MALFORMED))
            .when((line == "") | (line == "\r"), F.lit(BLANK))
            .when(F.coalesce(is_header, F.lit(False)), F.lit(HEADER))
            .when(is_edge, F.lit(EDGE))
            .otherwise(F.lit(MALFORMED)))
    first = F.when(comma, F.substring_index(line, ",", 1)).otherwise(F.substring_index(line, "\t", 1))
    second = F.when(comma, F.substring_index(line, ",", -1)).otherwise(F.substring_index(line, "\t", -1))
    citing = F.btrim(first, F.lit(" ")).cast("bigint")
    cited = F.btrim(second, F.lit(" \r")).cast("bigint")
    return lines.select("file", "line_no", "line", kind.alias("kind"),
                        F.when(is_edge, citing).alias("citing"), F.when(is_edge, cited).alias("cited"))


def citation_edges(lines: DataFrame) -> DataFrame:
    """The well-formed edge lines: (file, line_no, citing, cited)."""
    return (classify_citation_lines(lines).where(F.col("citing").isNotNull())
            .select("file", "line_no", "citing", "cited"))


def write_citation_edges(lines: DataFrame, path: str) -> DataFrame:
    """Validate once and write one table partitioned by ``kind``.

    ``kind=edge`` holds the typed edges (file, line_no, citing, cited);
    ``kind=malformed`` is the quarantine with file, line_no and the line text.
    Header and blank lines are skipped. One scan, one write, no shuffle.
    """
    classified = classify_citation_lines(lines).where(F.col("kind").isin(EDGE, MALFORMED))
    out = classified.select("file", "line_no", "citing", "cited",
                            F.when(F.col("kind") == MALFORMED, F.col("line")).alias("line"), "kind")
    return write_table(out, path, "kind")


def parse_citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed edges of all citation files, written with their quarantine, read back."""
    written = write_citation_edges(read_table(spark, tables_dir, "citation_lines"), fresh_path(spark, "citation-edges"))
    return written.where(F.col("kind") == EDGE).select("file", "line_no", "citing", "cited")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return citation_edges(read_table(spark, tables_dir, "citation_lines"))


def in_degree(edges: DataFrame) -> DataFrame:
    """Edge lines per cited id: (cited, n)."""
    return count_by_key(edges, "cited")


def out_degree(edges: DataFrame) -> DataFrame:
    """Edge lines per citing id: (citing, n)."""
    return count_by_key(edges, "citing")


def in_degree_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations received per cited patent, over all well-formed edge lines."""
    return in_degree(_edges(spark, tables_dir))


def out_degree_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Citations made per citing patent, over all well-formed edge lines."""
    return out_degree(_edges(spark, tables_dir))


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cited patents receive exactly n citations: (n, freq)."""
    return value_histogram(in_degree(_edges(spark, tables_dir)), "n")


def top_cited_patents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most cited patents: (rank, cited, n), ties by id."""
    return top_k_by_count(in_degree(_edges(spark, tables_dir)), "cited", k)


def top_citing_patents(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k patents making the most citations: (rank, citing, n), ties by id."""
    return top_k_by_count(out_degree(_edges(spark, tables_dir)), "citing", k)


def self_citation_counts(edges: DataFrame) -> DataFrame:
    """Self-citation lines per patent: (patent, n)."""
    return count_by_key(edges.where(F.col("citing") == F.col("cited")), "citing", out_key="patent")


def self_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents citing themselves, with their number of such edge lines."""
    return self_citation_counts(_edges(spark, tables_dir))


def citing_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward adjacency lists: (citing, cited array sorted ascending, repeats kept)."""
    return sorted_value_list(_edges(spark, tables_dir), "citing", "cited", "cited")


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Distinct (citing, cited) pairs with their number of edge lines."""
    return edges.groupBy("citing", "cited").agg(F.count(F.lit(1)).alias("n"))


def distinct_citation_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of distinct citation pairs, with how many lines repeat each."""
    return distinct_edges(_edges(spark, tables_dir))


def audit_counts(classified: DataFrame) -> DataFrame:
    """Per file: separator, line counts by kind and whether line 1 is a header,
    from already classified lines (file, line_no, kind)."""
    kind = F.col("kind")
    sep = (F.when(F.col("file").endswith(".txt"), F.lit("comma"))
           .when(F.col("file").endswith(".tsv"), F.lit("tab")))

    def count_kind(name):
        return F.count(F.when(kind == name, F.lit(1)))

    return (classified.groupBy("file").agg(
        F.first(sep).alias("separator"),
        F.count(F.lit(1)).alias("lines"),
        count_kind(HEADER).alias("headers"),
        count_kind(BLANK).alias("blanks"),
        count_kind(EDGE).alias("edges"),
        count_kind(MALFORMED).alias("malformed"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, kind == HEADER)), F.lit(False)).alias("header_first")))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per file: separator, line counts by kind and whether line 1 is a header."""
    return audit_counts(classify_citation_lines(lines))


def write_citation_audit(lines: DataFrame, path: str) -> DataFrame:
    """One classification pass for both outputs.

    ``path/lines`` keeps every line's kind (and the text of malformed lines,
    partition ``kind=malformed`` being the quarantine); ``path/audit`` is
    aggregated from that table rather than from a second parse.
    """
    classified = classify_citation_lines(lines)
    typed = write_table(classified.select(
        "file", "line_no", F.when(F.col("kind") == MALFORMED, F.col("line")).alias("line"), "kind"), f"{path}/lines", "kind")
    return write_table(audit_counts(typed), f"{path}/audit")


def citation_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file validation summary, written as a table with the quarantine of
    malformed lines beside it; the audit is read back."""
    return write_citation_audit(read_table(spark, tables_dir, "citation_lines"), fresh_path(spark, "citation-audit"))


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Malformed citation lines with the first rule each one breaks:
    'unknown file type', 'null line', 'field count', 'citing id' or 'cited id'."""
    bad = classify_citation_lines(lines).where(F.col("kind") == MALFORMED)
    text = strip_final_cr(F.col("line"))
    comma, tab = F.col("file").endswith(".txt"), F.col("file").endswith(".tsv")
    fields = F.split(text, F.when(comma, F.lit(",")).otherwise(F.lit("\t")), -1)
    id_ok = r"\A *[0-9]{1,18} *\z"
    reason = (F.when(~(comma | tab), F.lit("unknown file type"))
              .when(F.col("line").isNull(), F.lit("null line"))
              .when(F.size(fields) != 2, F.lit("field count"))
              .when(~F.get(fields, 0).rlike(id_ok), F.lit("citing id"))
              .otherwise(F.lit("cited id")))
    return bad.select("file", "line_no", "line", reason.alias("reason"))


def citation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed citation line, with the rule it breaks."""
    return quarantine_reasons(read_table(spark, tables_dir, "citation_lines"))


# Text-based jobs: ids are text, nothing is trimmed.

def _kv_of_files(lines: DataFrame, suffix: str, sep: str) -> DataFrame:
    text = strip_final_cr(F.col("line"))
    key, value = split_first(text, sep)
    return lines.where(F.col("file").endswith(suffix)).select(key.alias("key"), value.alias("value"))


def invert_edges(edges: DataFrame, src: str = "key", dst: str = "value") -> DataFrame:
    """Per target text, the non-empty source texts sorted by bytes and joined with ','.

    Repeats are kept; a target whose sources are all empty gets ''.
    """
    flipped = reverse_edges(edges, src, dst)
    # After the swap, column ``src`` holds each edge's target and ``dst`` its source.
    return concat_by_key(flipped, src, dst, "srcs").withColumnRenamed(src, "dst")


def count_value_token_rows(kv: DataFrame, value: str) -> DataFrame:
    """Occurrences of each token of the value column: (token, n). The key is ignored."""
    return count_by_key(kv.select(F.explode(tokens(F.col(value))).alias("token")), "token")


def invert_citations(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Reverse adjacency lists of the comma-separated files, written as
    dst<TAB>srcs text and returned."""
    lines = read_table(spark, tables_dir, "citation_lines")
    result = materialize(spark, invert_edges(_kv_of_files(lines, ".txt", ",")))
    write_kv(result, out or fresh_path(spark, "invert-citations"), "dst", "srcs")
    return result


def count_value_tokens(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Token counts of the inverted lists' values: the out-degree per citing text.

    Tokenizing the joined lists gives the same bag of tokens as tokenizing each
    line's citing text, so the list is never built: one aggregation, one shuffle.
    """
    lines = read_table(spark, tables_dir, "citation_lines")
    result = materialize(spark, count_value_token_rows(_kv_of_files(lines, ".txt", ","), "key"))
    write_kv(result, out or fresh_path(spark, "count-value-tokens"), "token", "n")
    return result


def count_cited_tokens(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """In-degree by tokens: tokens of the value after each line's first tab, ids kept as text."""
    lines = read_table(spark, tables_dir, "citation_lines")
    _, value = split_first(strip_final_cr(F.col("line")), "\t")
    result = materialize(spark, count_value_token_rows(lines.select(value.alias("value")), "value"))
    write_kv(result, out or fresh_path(spark, "count-cited-tokens"), "token", "n")
    return result


def citation_chain_rows(lines: DataFrame) -> DataFrame:
    """Invert, count and histogram the tab-separated edges as one lazy plan: (n, freq).

    The inversion joins citing texts with commas and the count splits them
    again, so counting tokens of each line's citing text is the same bag.
    """
    kv = _kv_of_files(lines, ".tsv", "\t")
    return value_histogram(count_value_token_rows(kv, "key"), "n")


def citation_chain(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Out-degree distribution of the tab-separated citation files, written as
    n<TAB>freq text in one final folder with no intermediate folders."""
    result = materialize(spark, citation_chain_rows(read_table(spark, tables_dir, "citation_lines")))
    write_kv(result, out or fresh_path(spark, "citation-chain"), "n", "freq")
    return result


# Reference SQL (DuckDB dialect) over the raw tables, stating what the jobs
# above return; the tests compare each job with its statement.

CITATION_EDGES_SQL = r"""
WITH t AS (
  SELECT file, line_no, regexp_replace(line, '\r$', '') AS text,
         CASE WHEN suffix(file, '.txt') THEN ',' WHEN suffix(file, '.tsv') THEN chr(9) END AS sep
  FROM citation_lines),
f AS (SELECT *, string_split(text, sep) AS parts FROM t WHERE sep IS NOT NULL)
SELECT file, line_no, CAST(trim(parts[1], ' ') AS BIGINT) AS citing, CAST(trim(parts[2], ' ') AS BIGINT) AS cited
FROM f
WHERE text <> '' AND parts[1] <> '"CITING"' AND len(parts) = 2
  AND regexp_full_match(trim(parts[1], ' '), '[0-9]{1,18}')
  AND regexp_full_match(trim(parts[2], ' '), '[0-9]{1,18}')
"""

IN_DEGREE_COUNTS_SQL = f"SELECT cited, count(*) AS n FROM ({CITATION_EDGES_SQL}) GROUP BY cited"
OUT_DEGREE_COUNTS_SQL = f"SELECT citing, count(*) AS n FROM ({CITATION_EDGES_SQL}) GROUP BY citing"
IN_DEGREE_HISTOGRAM_SQL = f"SELECT n, count(*) AS freq FROM ({IN_DEGREE_COUNTS_SQL}) GROUP BY n"
TOP_CITED_PATENTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, cited) AS INTEGER) AS rank, cited, n "
    f"FROM ({IN_DEGREE_COUNTS_SQL}) ORDER BY n DESC, cited LIMIT 10")
TOP_CITING_PATENTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY n DESC, citing) AS INTEGER) AS rank, citing, n "
    f"FROM ({OUT_DEGREE_COUNTS_SQL}) ORDER BY n DESC, citing LIMIT 10")
SELF_CITATIONS_SQL = (
    f"SELECT citing AS patent, count(*) AS n FROM ({CITATION_EDGES_SQL}) WHERE citing = cited GROUP BY citing")
CITING_LISTS_SQL = f"SELECT citing, list_sort(list(cited)) AS cited FROM ({CITATION_EDGES_SQL}) GROUP BY citing"
DISTINCT_CITATION_EDGES_SQL = (
    f"SELECT citing, cited, count(*) AS n FROM ({CITATION_EDGES_SQL}) GROUP BY citing, cited")

INVERT_CITATIONS_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '\r$', '') AS text FROM citation_lines WHERE suffix(file, '.txt')),
kv AS (SELECT CASE WHEN strpos(text, ',') > 0 THEN text[:strpos(text, ',') - 1] ELSE text END AS src,
              CASE WHEN strpos(text, ',') > 0 THEN text[strpos(text, ',') + 1:] ELSE '' END AS dst FROM t)
SELECT dst, coalesce(array_to_string(list_sort(list(nullif(src, '')) FILTER (WHERE src <> '')), ','), '') AS srcs
FROM kv GROUP BY dst
"""

COUNT_VALUE_TOKENS_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '\r$', '') AS text FROM citation_lines WHERE suffix(file, '.txt')),
k AS (SELECT CASE WHEN strpos(text, ',') > 0 THEN text[:strpos(text, ',') - 1] ELSE text END AS src FROM t)
SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(src, '[^ \t\n\r\f,.:;?!\[\]'']+')) AS token FROM k)
GROUP BY token
"""

COUNT_CITED_TOKENS_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '\r$', '') AS text FROM citation_lines),
v AS (SELECT CASE WHEN strpos(text, chr(9)) > 0 THEN text[strpos(text, chr(9)) + 1:] ELSE '' END AS value FROM t)
SELECT token, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f,.:;?!\[\]'']+')) AS token FROM v)
GROUP BY token
"""

CITATION_CHAIN_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '\r$', '') AS text FROM citation_lines WHERE suffix(file, '.tsv')),
k AS (SELECT CASE WHEN strpos(text, chr(9)) > 0 THEN text[:strpos(text, chr(9)) - 1] ELSE text END AS src FROM t),
c AS (SELECT token, count(*) AS c
      FROM (SELECT unnest(regexp_extract_all(src, '[^ \t\n\r\f,.:;?!\[\]'']+')) AS token FROM k) GROUP BY token)
SELECT c AS n, count(*) AS freq FROM c GROUP BY c
"""

CITATION_FILE_AUDIT_SQL = f"""
WITH t AS (
  SELECT file, line_no, regexp_replace(line, '\\r$', '') AS text,
         CASE WHEN suffix(file, '.txt') THEN ',' WHEN suffix(file, '.tsv') THEN chr(9) END AS sep
  FROM citation_lines),
e AS (SELECT file, line_no FROM ({CITATION_EDGES_SQL})),
k AS (
  SELECT t.file, t.line_no, sep,
    CASE WHEN text = '' THEN 'blank'
         WHEN sep IS NOT NULL AND string_split(text, sep)[1] = '"CITING"' THEN 'header'
         WHEN e.file IS NOT NULL THEN 'edge' ELSE 'malformed' END AS kind
  FROM t LEFT JOIN e ON t.file = e.file AND t.line_no = e.line_no)
SELECT file,
  CASE WHEN suffix(file, '.txt') THEN 'comma' WHEN suffix(file, '.tsv') THEN 'tab' END AS separator,
  count(*) AS lines,
  count(*) FILTER (WHERE kind = 'header') AS headers,
  count(*) FILTER (WHERE kind = 'blank') AS blanks,
  count(*) FILTER (WHERE kind = 'edge') AS edges,
  count(*) FILTER (WHERE kind = 'malformed') AS malformed,
  coalesce(bool_or(line_no = 1 AND kind = 'header'), false) AS header_first
FROM k GROUP BY file
"""


# Graph algorithms over the distinct citation graph.

def _distinct_graph(spark: SparkSession, tables_dir: str):
    pairs = distinct_edges(_edges(spark, tables_dir))
    arcs = (pairs.where(F.col("citing") != F.col("cited"))
            .select(F.col("citing").alias("src"), F.col("cited").alias("dst")))
    nodes = (pairs.select(F.col("citing").alias("node"))
             .union(pairs.select(F.col("cited").alias("node"))).distinct())
    return arcs, nodes


def citation_pagerank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every patent in the distinct citation graph."""
    from tally.operators.graph import pagerank
    arcs, nodes = _distinct_graph(spark, tables_dir)
    return pagerank(arcs, nodes, damping)


def citation_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components, named by their smallest patent id."""
    from tally.operators.graph import connected_components
    arcs, nodes = _distinct_graph(spark, tables_dir)
    return connected_components(arcs, nodes)


def citation_reach_2hop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct citers and patents reaching each cited patent within two steps."""
    from tally.operators.graph import two_hop_reach
    arcs, _ = _distinct_graph(spark, tables_dir)
    return two_hop_reach(arcs)


def approx_in_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th, 99th and 99.9th percentiles of citations received."""
    from tally.operators.graph import rank_quantiles
    return rank_quantiles(in_degree(_edges(spark, tables_dir)), "n", (0.5, 0.9, 0.99, 0.999), 100_000, "n")


CITATION_REACH_2HOP_SQL = f"""
WITH a AS (SELECT DISTINCT citing AS q, cited AS p FROM ({CITATION_EDGES_SQL}) WHERE citing <> cited),
two AS (SELECT a1.q, a2.p FROM a a1 JOIN a a2 ON a1.p = a2.q WHERE a1.q <> a2.p),
r AS (SELECT p, count(*) AS reach2 FROM (SELECT q, p FROM a UNION SELECT q, p FROM two) GROUP BY p),
d AS (SELECT p, count(*) AS direct FROM a GROUP BY p)
SELECT d.p AS patent, direct, reach2 FROM d JOIN r USING (p)
"""

CITATION_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS text,
         CASE WHEN suffix(file, '.txt') THEN ',' WHEN suffix(file, '.tsv') THEN chr(9) END AS sep
  FROM citation_lines),
e AS (SELECT file, line_no FROM ({CITATION_EDGES_SQL})),
m AS (SELECT t.* FROM t LEFT JOIN e USING (file, line_no)
      WHERE e.file IS NULL AND coalesce(text, 'x') <> ''
        AND NOT (sep IS NOT NULL AND string_split(text, sep)[1] = '"CITING"'))
SELECT file, line_no, line,
  CASE WHEN sep IS NULL THEN 'unknown file type'
       WHEN line IS NULL THEN 'null line'
       WHEN len(string_split(text, sep)) <> 2 THEN 'field count'
       WHEN NOT regexp_full_match(string_split(text, sep)[1], ' *[0-9]{{1,18}} *') THEN 'citing id'
       ELSE 'cited id' END AS reason
FROM m
"""
