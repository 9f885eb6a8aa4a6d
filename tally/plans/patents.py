"""Patent attribute jobs: record validation, corrections, country and year
reports, and joins of citations with patent attributes.

Patent files hold comma-separated records with a header line. A patent may
appear again later with corrected fields; the record with the greatest
(file, line_no) is the current one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.csv import parse_csv_line
from tally.functions.guards import apply_on_error, check, require_positive_k
from tally.functions.text import digit_long, slice_chars, strip_final_cr
from tally.operators.aggregate import count_by_key, value_histogram
from tally.operators.records import filter_digits, select_field
from tally.operators.topk import largest_k_values, top_k_per_group
from tally.plans.citations import citation_edges, in_degree
from tally.session import fresh_path, materialize, read_table, write_table
from tally.sources.text import read_routed, write_routed

RECORD_FIELDS = 9
HEADER_FIELD = "PATENT"

RECORD_COLUMNS = ["patent_id", "grant_year", "app_year", "country", "state", "assignee",
                  "claims", "tech_class", "title"]


def classify_patent_lines(lines: DataFrame) -> DataFrame:
    """Every patent line with ``kind`` ('blank', 'header', 'record' or 'malformed')
    and, for records, the nine typed columns."""
    text = strip_final_cr(F.col("line"))
    # The parsed array comes out of a one-element explode: filters on columns
    # derived from it then stay above the generator instead of being pushed
    # below it with the whole parse inlined, so each line is parsed once.
    staged = lines.select("file", "line_no", "line", text.alias("text"),
                          F.explode(F.array(parse_csv_line(text))).alias("f"))
    f = F.col("f")
    text = F.col("text")

    def at(i):
        return F.get(f, i)

    well_formed = ((F.size(f) == RECORD_FIELDS)
                   & at(0).rlike(r"\A[0-9]{1,18}\z") & at(1).rlike(r"\A[0-9]{4}\z"))
    kind = (F.when(text == "", F.lit("blank"))
            .when(at(0) == HEADER_FIELD, F.lit("header"))
            .when(F.coalesce(well_formed, F.lit(False)), F.lit("record"))
            .otherwise(F.lit("malformed")))
    claims = F.btrim(at(6), F.lit(" "))
    return staged.select(
        "file", "line_no", "line", kind.alias("kind"), f.alias("fields"),
        at(0).try_cast("bigint").alias("patent_id"),
        at(1).try_cast("int").alias("grant_year"),
        F.when(at(2).rlike(r"\A[0-9]{4}\z"), at(2).cast("int")).alias("app_year"),
        F.when(at(3) != "", F.upper(at(3))).alias("country"),
        F.when(at(4) != "", at(4)).alias("state"),
        digit_long(at(5)).alias("assignee"),
        digit_long(claims).alias("claims"),
        at(7).alias("tech_class"),
        at(8).alias("title"))


def patent_record_rows(lines: DataFrame) -> DataFrame:
    """All well-formed records, repeats and corrections included, with file and line_no."""
    return (classify_patent_lines(lines).where(F.col("kind") == "record")
            .select("file", "line_no", *RECORD_COLUMNS))


def current_records(records: DataFrame) -> DataFrame:
    """One record per patent: the one with the greatest (file, line_no).

    A max over a struct led by (file, line_no) is an ordinary aggregate,
    combined inside each task before the shuffle; no window sort is needed.
    """
    latest = F.max(F.struct("file", "line_no", *RECORD_COLUMNS[1:])).alias("r")
    return records.groupBy("patent_id").agg(latest).select(
        "patent_id", *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS[1:]])


def patent_records(lines: DataFrame) -> DataFrame:
    """The current typed record of every patent."""
    return current_records(patent_record_rows(lines))


def write_patent_records(lines: DataFrame, path: str) -> DataFrame:
    """Validate once, then write the current records.

    ``path/lines`` holds every well-formed record (``kind=record``) and the
    quarantine (``kind=malformed``: file, line_no, line) from a single pass;
    ``path/records`` holds one current record per patent, built from the
    typed records rather than from a second parse.
    """
    classified = classify_patent_lines(lines).where(F.col("kind").isin("record", "malformed"))
    out = classified.select("file", "line_no", *RECORD_COLUMNS,
                            F.when(F.col("kind") == "malformed", F.col("line")).alias("line"), "kind")
    typed = write_table(out, f"{path}/lines", "kind").where(F.col("kind") == "record")
    return write_table(current_records(typed.select("file", "line_no", *RECORD_COLUMNS)), f"{path}/records")


def parse_patent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current patent records, written with the quarantine and read back."""
    return write_patent_records(read_table(spark, tables_dir, "patent_lines"), fresh_path(spark, "patent-records"))


def patent_quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Malformed patent lines with the first rule each breaks: 'unbalanced quotes',
    'field count', 'patent id' or 'grant year'."""
    bad = classify_patent_lines(lines).where(F.col("kind") == "malformed")
    f = F.col("fields")
    reason = (F.when(f.isNull(), F.lit("unbalanced quotes"))
              .when(F.size(f) != RECORD_FIELDS, F.lit("field count"))
              .when(~F.get(f, 0).rlike(r"\A[0-9]{1,18}\z"), F.lit("patent id"))
              .otherwise(F.lit("grant year")))
    return bad.select("file", "line_no", "line", reason.alias("reason"))


def patent_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed patent line, with the rule it breaks."""
    return patent_quarantine_reasons(read_table(spark, tables_dir, "patent_lines"))


def _patents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patent_records(read_table(spark, tables_dir, "patent_lines"))


def patent_record_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents with two or more well-formed records and how many distinct versions."""
    rows = patent_record_rows(read_table(spark, tables_dir, "patent_lines"))
    version = F.struct(*RECORD_COLUMNS)
    return (rows.groupBy("patent_id")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(version).alias("versions"))
            .where(F.col("records") >= 2))


def patents_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patents per upper-cased country; NULL is a group."""
    return count_by_key(_patents(spark, tables_dir), "country")


def grant_year_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patents per grant year."""
    return count_by_key(_patents(spark, tables_dir), "grant_year")


def claims_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patents per exact claim count; unknown claim counts left out."""
    known = _patents(spark, tables_dir).where(F.col("claims").isNotNull())
    return value_histogram(known, "claims", out_value="claims")


def max_k_claims_per_country(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Per country, its k largest distinct claim counts, rank 1 the largest."""
    require_positive_k(k)
    known = _patents(spark, tables_dir).where(F.col("country").isNotNull() & F.col("claims").isNotNull())
    values = known.select("country", "claims").distinct()
    return top_k_per_group(values, "country", [F.col("claims").desc()], k).select("country", "rank", "claims")


def claims_quantiles(patents: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the known claim counts: (p, claims).

    Greenwald-Khanna summaries per task, merged; the rank error is at most
    1/accuracy of the number of values.
    """
    qs = F.percentile_approx("claims", list(probabilities), accuracy)
    arr = patents.where(F.col("claims").isNotNull()).agg(qs.alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return arr.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias("claims"))).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.claims").cast("bigint").alias("claims"))


def approx_claims_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim counts."""
    return claims_quantiles(_patents(spark, tables_dir))


# Citations joined with patent attributes. Edges are first reduced to one row
# per cited id (or per citing country and cited id), so a patent cited by a
# large share of all edges meets the patent table as a handful of rows.

def _edges_and_patents(spark: SparkSession, tables_dir: str):
    edges = citation_edges(read_table(spark, tables_dir, "citation_lines"))
    return edges, _patents(spark, tables_dir)


def citations_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines per country of the cited patent; unknown cited ids left out."""
    edges, patents = _edges_and_patents(spark, tables_dir)
    received = in_degree(edges)
    joined = received.join(patents.select(F.col("patent_id").alias("cited"), "country"), "cited")
    return joined.groupBy("country").agg(F.sum("n").cast("bigint").alias("n"))


def _by_citing_then_cited(edges: DataFrame, patents: DataFrame, attr: str) -> DataFrame:
    """(citing_attr, cited_attr, n) over edges whose two ends are known patents.

    The (patent_id, attribute) table feeds both joins; it is computed once
    into the checkpoint folder instead of parsing the patent lines twice.
    """
    attrs = materialize(patents.sparkSession, patents.select("patent_id", F.col(attr).alias("a")))
    citing = attrs.select(F.col("patent_id").alias("citing"), F.col("a").alias("citing_attr"))
    cited = attrs.select(F.col("patent_id").alias("cited"), F.col("a").alias("cited_attr"))
    step = (edges.select("citing", "cited").join(citing, "citing")
            .groupBy("citing_attr", "cited").agg(F.count(F.lit(1)).alias("n")))
    return (step.join(cited, "cited")
            .groupBy("citing_attr", "cited_attr").agg(F.sum("n").cast("bigint").alias("n")))


def citing_country_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines between countries, citing country to cited country."""
    edges, patents = _edges_and_patents(spark, tables_dir)
    m = _by_citing_then_cited(edges, patents, "country")
    return m.select(F.col("citing_attr").alias("citing_country"),
                    F.col("cited_attr").alias("cited_country"), "n")


def citation_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge lines per grant-year gap, citing year minus cited year."""
    edges, patents = _edges_and_patents(spark, tables_dir)
    m = _by_citing_then_cited(edges, patents, "grant_year")
    lag = (F.col("citing_attr") - F.col("cited_attr")).cast("int")
    return m.groupBy(lag.alias("lag")).agg(F.sum("n").cast("bigint").alias("n"))


def dangling_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cited ids without a usable patent record, with their edge line counts."""
    edges, patents = _edges_and_patents(spark, tables_dir)
    known = patents.select(F.col("patent_id").alias("cited"))
    return in_degree(edges).join(known, "cited", "left_anti")


# Positional jobs over raw lines: fields split on every comma, no quote handling.

def field_integers(lines: DataFrame, index: int = 6, on_error: str = "fail") -> DataFrame:
    """The integer of field ``index`` of every stripped line split on ',': (value).

    Fields that are not all ASCII digits are skipped; lines with too few
    fields and all-digit fields of 19 or more digits are malformed.
    """
    fields = select_field(lines, "line", index, ",", on_error)
    return filter_digits(fields, "field", "value", on_error=on_error)


def attribute_max_k_rows(lines: DataFrame, index: int = 6, k: int = 10, on_error: str = "fail") -> DataFrame:
    """The k largest distinct integers of one field, ascending."""
    require_positive_k(k)
    return largest_k_values(field_integers(lines, index, on_error), "value", k)


def attribute_max_k(spark: SparkSession, tables_dir: str, index: int = 6, k: int = 10,
                    on_error: str = "fail") -> DataFrame:
    """The ten largest distinct claim counts found in the claims field."""
    return attribute_max_k_rows(read_table(spark, tables_dir, "patent_lines"), index, k, on_error)


def with_country_route(lines: DataFrame, index: int = 3, on_error: str = "fail") -> DataFrame:
    """(route, line): characters 1 and 2 of field ``index`` of the line split on ','."""
    check(on_error)
    text = strip_final_cr(F.col("line"))
    fields = F.split(text, re.escape(","), -1)
    rows = lines.select(slice_chars(F.get(fields, index), 1, 2).alias("route"), text.alias("line"))
    return apply_on_error(rows, F.col("route").isNotNull(), "route",
                          F.lit(f"record without a quoted two-letter field {index}"), on_error)


def split_by_country(spark: SparkSession, tables_dir: str, on_error: str = "fail") -> DataFrame:
    """Copy every record line under a folder per two-letter country; read back."""
    path = fresh_path(spark, "split-by-country")
    write_routed(with_country_route(read_table(spark, tables_dir, "patent_lines"), on_error=on_error), path)
    return read_routed(spark, path)


def country_route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per route of the country split."""
    return count_by_key(with_country_route(read_table(spark, tables_dir, "patent_lines"), on_error="drop"), "route")


# Reference SQL (DuckDB dialect) over the raw tables, stating what the jobs
# above return; the tests compare each job with its statement.

PATENT_RECORD_ROWS_SQL = r"""
WITH t AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM patent_lines),
r AS (SELECT file, line_no, text, regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*")*)', 1) AS raw FROM t),
c AS (SELECT file, line_no, text,
        CASE WHEN list_sum(list_transform(raw, lambda x: length(x) + 1)) = length(text) + 1 THEN
          list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                        THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS f
      FROM r),
w AS (SELECT * FROM c WHERE text <> '' AND f[1] IS DISTINCT FROM 'PATENT' AND len(f) = 9
        AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{4}'))
SELECT file, line_no, CAST(f[1] AS BIGINT) AS patent_id, CAST(f[2] AS INTEGER) AS grant_year,
  CASE WHEN regexp_full_match(f[3], '[0-9]{4}') THEN CAST(f[3] AS INTEGER) END AS app_year,
  CASE WHEN f[4] <> '' THEN upper(f[4]) END AS country,
  CASE WHEN f[5] <> '' THEN f[5] END AS state,
  CASE WHEN regexp_full_match(f[6], '[0-9]{1,18}') THEN CAST(f[6] AS BIGINT) END AS assignee,
  CASE WHEN regexp_full_match(trim(f[7], ' '), '[0-9]{1,18}') THEN CAST(trim(f[7], ' ') AS BIGINT) END AS claims,
  f[8] AS tech_class, f[9] AS title
FROM w
"""

PATENT_RECORDS_SQL = (
    "SELECT patent_id, grant_year, app_year, country, state, assignee, claims, tech_class, title "
    f"FROM ({PATENT_RECORD_ROWS_SQL}) "
    "QUALIFY row_number() OVER (PARTITION BY patent_id ORDER BY file DESC, line_no DESC) = 1")

PATENT_RECORD_CONFLICTS_SQL = f"""
SELECT patent_id, count(*) AS records,
  count(DISTINCT (patent_id, grant_year, app_year, country, state, assignee, claims, tech_class, title)) AS versions
FROM ({PATENT_RECORD_ROWS_SQL}) GROUP BY patent_id HAVING count(*) >= 2
"""
PATENTS_PER_COUNTRY_SQL = f"SELECT country, count(*) AS n FROM ({PATENT_RECORDS_SQL}) GROUP BY country"
GRANT_YEAR_HISTOGRAM_SQL = f"SELECT grant_year, count(*) AS n FROM ({PATENT_RECORDS_SQL}) GROUP BY grant_year"
CLAIMS_HISTOGRAM_SQL = (
    f"SELECT claims, count(*) AS freq FROM ({PATENT_RECORDS_SQL}) WHERE claims IS NOT NULL GROUP BY claims")
MAX_K_CLAIMS_PER_COUNTRY_SQL = f"""
WITH d AS (SELECT DISTINCT country, claims FROM ({PATENT_RECORDS_SQL}) WHERE country IS NOT NULL AND claims IS NOT NULL),
r AS (SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY claims DESC) AS INTEGER) AS rank, claims FROM d)
SELECT * FROM r WHERE rank <= 3
"""


def _with_edges(sql: str) -> str:
    from tally.plans.citations import CITATION_EDGES_SQL
    return f"WITH e AS ({CITATION_EDGES_SQL}), p AS ({PATENT_RECORDS_SQL}) {sql}"


CITATIONS_BY_COUNTRY_SQL = _with_edges(
    "SELECT p.country, count(*) AS n FROM e JOIN p ON e.cited = p.patent_id GROUP BY p.country")
CITING_COUNTRY_MATRIX_SQL = _with_edges(
    "SELECT a.country AS citing_country, b.country AS cited_country, count(*) AS n "
    "FROM e JOIN p a ON e.citing = a.patent_id JOIN p b ON e.cited = b.patent_id GROUP BY 1, 2")
CITATION_LAG_HISTOGRAM_SQL = _with_edges(
    "SELECT CAST(a.grant_year - b.grant_year AS INTEGER) AS lag, count(*) AS n "
    "FROM e JOIN p a ON e.citing = a.patent_id JOIN p b ON e.cited = b.patent_id GROUP BY 1")
DANGLING_CITATIONS_SQL = _with_edges(
    "SELECT cited, count(*) AS n FROM e WHERE cited NOT IN (SELECT patent_id FROM p) GROUP BY cited")

ATTRIBUTE_MAX_K_SQL = r"""
WITH f AS (SELECT string_split(trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), ',') AS parts
           FROM patent_lines),
v AS (SELECT parts[7] AS field FROM f WHERE len(parts) >= 7)
SELECT value FROM (
  SELECT DISTINCT CAST(field AS BIGINT) AS value FROM v
  WHERE regexp_full_match(field, '[0-9]{1,18}')
  ORDER BY value DESC LIMIT 10)
ORDER BY value
"""

SPLIT_BY_COUNTRY_SQL = r"""
WITH t AS (SELECT regexp_replace(line, '\r$', '') AS text FROM patent_lines),
f AS (SELECT text, string_split(text, ',') AS parts FROM t)
SELECT substr(parts[4], 2, 2) AS route, text AS line FROM f WHERE len(parts) >= 4 AND length(parts[4]) >= 3
"""
COUNTRY_ROUTE_COUNTS_SQL = f"SELECT route, count(*) AS n FROM ({SPLIT_BY_COUNTRY_SQL}) GROUP BY route"

PATENT_QUARANTINE_SQL = r"""
WITH t AS (SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS text FROM patent_lines),
r AS (SELECT *, regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*")*)', 1) AS raw FROM t),
c AS (SELECT *, CASE WHEN list_sum(list_transform(raw, lambda x: length(x) + 1)) = length(text) + 1 THEN
          list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                        THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) END AS f
      FROM r)
SELECT file, line_no, line,
  CASE WHEN f IS NULL THEN 'unbalanced quotes' WHEN len(f) <> 9 THEN 'field count'
       WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'patent id' ELSE 'grant year' END AS reason
FROM c
WHERE text <> '' AND f[1] IS DISTINCT FROM 'PATENT'
  AND NOT (len(f) = 9 AND regexp_full_match(f[1], '[0-9]{1,18}') AND regexp_full_match(f[2], '[0-9]{4}'))
"""
