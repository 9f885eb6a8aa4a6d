"""Hand-built inputs with their expected results worked out by hand, including
odd rows: blanks, padding, repeats, carriage returns and malformed lines.
All rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from tally.plans import access_log, citations, claims, patents, tallies
from tests.helpers import (ACCESS_SCHEMA, LINES_SCHEMA, TALLY_SCHEMA, numbered, rows_of, write_tables)

UTC = datetime.timezone.utc


def t(*args):
    return datetime.datetime(*args)


@pytest.fixture
def text_tables(spark, tmp_path):
    claim_lines = ["The cat  the", "", "\tCAT, cat", "a\u000bb É", "don't [x-y]", "ΟΔΟΣ İ"]
    cites = ["\"CITING\",\"CITED\"", "1,10", "2,10", "10,10", "1,20", "1,20\r", "3,9", "", " 4 , 007 ", "5,", "#x",
             "6,7,8"]
    tsv = ["\"CITING\"\t\"CITED\"", "1\t10", "2\t10", "1\t20", "x"]
    return write_tables(spark, tmp_path, {
        "claim_text": (LINES_SCHEMA, numbered("/c/1.txt", claim_lines[:3]) + numbered("/c/2.txt", claim_lines[3:])),
        "citation_lines": (LINES_SCHEMA, numbered("/d/a.txt", cites) + numbered("/d/b.tsv", tsv)),
        "tally_lines": (TALLY_SCHEMA, numbered("/r/a", ["a\t2", "b\t10", "c\t2", "a\t+9", "d\t 5", "e\t5.0", "f",
                                                         "g\t18446744073709551616", "a \t-1", "\t3"])),
    })


def test_word_count_lowercases_fully_and_keeps_punctuation(spark, text_tables):
    got = dict(rows_of(claims.word_count(spark, text_tables)))
    assert got == {"the": 2, "cat": 2, "cat,": 1, "a\u000bb": 1, "é": 1, "don't": 1, "[x-y]": 1,
                   "οδος": 1, "i̇": 1}


def test_claim_tokens_split_on_punctuation_and_keep_case(spark, text_tables):
    got = dict(rows_of(claims.claim_token_count(spark, text_tables)))
    assert got["cat"] == 2 and got["CAT"] == 1 and got["The"] == 1 and got["the"] == 1
    assert got["don"] == 1 and got["t"] == 1 and got["x-y"] == 1 and got["a\u000bb"] == 1


def test_distinct_word_total_counts_empty_lines(spark, text_tables):
    assert rows_of(claims.distinct_word_total(spark, text_tables)) == [(6, 1, 11, 9)]


def test_citation_edges_classification(spark, text_tables):
    edges = sorted(rows_of(citations.parse_citation_edges(spark, text_tables)))
    assert [(r[2], r[3]) for r in edges if r[0] == "/d/a.txt"] == [
        (1, 10), (2, 10), (10, 10), (1, 20), (1, 20), (3, 9), (4, 7)]
    assert [(r[2], r[3]) for r in edges if r[0] == "/d/b.tsv"] == [(1, 10), (2, 10), (1, 20)]
    audit = {r[0]: r[1:] for r in rows_of(citations.citation_file_audit(spark, text_tables))}
    assert audit["/d/a.txt"] == ("comma", 12, 1, 1, 7, 3, True)
    assert audit["/d/b.tsv"] == ("tab", 5, 1, 0, 3, 1, True)


def test_in_degree_and_histogram_laws(spark, text_tables):
    indeg = dict(rows_of(citations.in_degree_counts(spark, text_tables)))
    # Both files count: 10 is cited by three comma lines and two tab lines.
    assert indeg == {10: 5, 20: 3, 9: 1, 7: 1}
    hist = rows_of(citations.in_degree_histogram(spark, text_tables))
    assert sum(n * f for n, f in hist) == 10 and sum(f for _, f in hist) == 4
    assert rows_of(citations.top_cited_patents(spark, text_tables, k=2)) == [(1, 10, 5), (2, 20, 3)]
    with pytest.raises(ValueError):
        citations.top_cited_patents(spark, text_tables, k=0)


def test_invert_citations_text_semantics(spark, text_tables):
    got = dict(rows_of(citations.invert_citations(spark, text_tables)))
    assert got["10"] == "1,10,2"
    assert got["20"] == "1,1"
    assert got["\"CITED\""] == "\"CITING\""
    assert got[" 007 "] == " 4 "
    # '#x' and '5,' both have an empty cited text; the blank line's empty
    # citing text is dropped. '#' sorts before '5' by bytes.
    assert got[""] == "#x,5"
    assert got["7,8"] == "6"


def test_chain_equals_staged_jobs(spark, text_tables):
    chain = sorted(rows_of(citations.citation_chain(spark, text_tables)))
    # tsv citing texts: "CITING" once, 1 twice, 2 once, x once.
    assert chain == [(1, 3), (2, 1)]


def test_count_lines_strict_parse_and_merge(spark, text_tables):
    rows = rows_of(tallies.parse_count_lines(spark, text_tables))
    assert sorted((k, n) for _, _, k, n in rows) == [("", 3), ("a", 2), ("a", 9), ("a ", -1), ("b", 10), ("c", 2)]
    merged = dict(rows_of(tallies.merge_partial_counts(spark, text_tables)))
    assert merged == {"a": 11, "b": 10, "c": 2, "a ": -1, "": 3}
    assert rows_of(tallies.merge_top_k_counts(spark, text_tables, k=2)) == [(1, "a", 11), (2, "b", 10)]
    hist = dict(rows_of(tallies.citation_histogram(spark, text_tables, on_error="drop")))
    assert hist == {2: 2, 10: 1, 9: 1, -1: 1, 3: 1}


def test_count_histogram_fail_mode_raises(spark, text_tables):
    from tally.plans.tallies import count_value_histogram
    from tally.session import read_table
    df = count_value_histogram(read_table(spark, text_tables, "tally_lines"), on_error="fail")
    with pytest.raises(Exception):
        df.collect()


def test_top_k_beats_shard_local_truncation(spark, tmp_path):
    # Key z is never in any shard's local top 1 but has the largest total.
    lines = numbered("/r/s1", ["a\t5", "z\t4"]) + numbered("/r/s2", ["b\t5", "z\t4"]) + numbered("/r/s3", ["c\t5", "z\t4"])
    folder = write_tables(spark, tmp_path, {"tally_lines": (TALLY_SCHEMA, lines)})
    assert rows_of(tallies.merge_top_k_counts(spark, folder, k=1)) == [(1, "z", 12)]


def _access(rows):
    return [(seq, "/var/log/x/access-20260301.log", seq * 100, line, t(2026, 3, 1, 12, 0, 0)) for seq, line in rows]


@pytest.fixture
def log_tables(spark, tmp_path):
    lines = [
        (1, '192.0.2.1 - - [01/Mar/2026:00:00:07 +0000] "GET /catalog.html HTTP/1.1" 200 10'),
        (2, '192.0.2.9 - bob [01/Mar/2026:09:30:00 +0100] "GET /catalog.html?q=1 HTTP/1.1" 304 - "-" "Bot/1"'),
        (2, '192.0.2.9 - bob [01/Mar/2026:09:30:00 +0100] "GET /catalog.html?q=1 HTTP/1.1" 304 - "-" "Bot/1"'),
        (3, '192.0.2.1 - - [02/Mar/2026:10:00:00 -0500] "GET /contact.html HTTP/1.1" 404 0\r'),
        (4, '192.0.2.10 - - [01/Mar/2026:11:00:00 +0000] "GET /catalog.html HTTP/1.1" 200 10'),
        (5, None), (6, ""), (7, "nospace"), (8, ' 192.0.2.1 - - [01/Mar/2026:11:00:00 +0000] "GET / HTTP/1.1" 200 1'),
        (9, '192.0.2.1 - - [01/Mar/2026:00:20:07 +0000] "GET /catalog.html HTTP/1.1" 200 10'),
        (10, '192.0.2.1 - - [01/Mar/2026:00:50:07 +0000] "GET /a HTTP/1.1" 200 10'),
        (11, '192.0.2.1 - - [01/Mar/2026:01:20:08 +0000] "GET /a HTTP/1.1" 200 10'),
    ]
    return write_tables(spark, tmp_path, {"access_log": (ACCESS_SCHEMA, _access(lines))})


def test_top_k_records_counts_each_seq_once(spark, log_tables):
    got = rows_of(access_log.top_k_records(spark, log_tables, k=3, on_error="drop"))
    assert got == [("192.0.2.1", 5), ("", 1), ("192.0.2.10", 1)]
    with pytest.raises(Exception):
        rows_of(access_log.top_k_records(spark, log_tables, k=3, on_error="fail"))


def test_parse_access_log_fields(spark, log_tables):
    rows = {r[0]: r for r in rows_of(access_log.parse_access_log(spark, log_tables))}
    assert set(rows) == {1, 2, 3, 4, 9, 10, 11}
    seq2 = rows[2]
    assert seq2[1:] == ("192.0.2.9", "bob", t(2026, 3, 1, 8, 30), "GET", "/catalog.html?q=1", 304, None, "-", "Bot/1",
                        t(2026, 3, 1, 12, 0))
    assert rows[3][3] == t(2026, 3, 2, 15, 0) and rows[3][8] is None
    reasons = {r[0]: r[2] for r in rows_of(access_log.access_log_quarantine(spark, log_tables))}
    assert reasons == {5: "null line", 6: "empty line", 7: "no match", 8: "no match"}


def test_sessions_gap_rule(spark, log_tables):
    sessions = sorted(r for r in rows_of(access_log.client_sessions(spark, log_tables)) if r[0] == "192.0.2.1")
    # 00:00:07, 00:20:07, 00:50:07 are one session (gaps of 20 and 30 minutes);
    # 01:20:08 is 30 minutes and 1 second later, a new session; then 02/Mar 15:00.
    assert sessions == [("192.0.2.1", t(2026, 3, 1, 0, 0, 7), t(2026, 3, 1, 0, 50, 7), 3),
                        ("192.0.2.1", t(2026, 3, 1, 1, 20, 8), t(2026, 3, 1, 1, 20, 8), 1),
                        ("192.0.2.1", t(2026, 3, 2, 15, 0), t(2026, 3, 2, 15, 0), 1)]


def test_routes_of_both_splits(spark, log_tables):
    slash = dict(rows_of(access_log.route_counts_slash(spark, log_tables)))
    assert slash == {"atalog.html": 4, "ontact.html": 1}
    days = dict(rows_of(access_log.daily_request_counts(spark, log_tables)))
    assert days == {"01/Mar/2026": 6, "02/Mar/2026": 1}
    written = rows_of(access_log.split_by_day(spark, log_tables, on_error="drop"))
    assert sorted(r[0] for r in written) == sorted(["01/Mar/2026"] * 6 + ["02/Mar/2026"])
    assert all(not line.endswith("\r") for _, line in written)


@pytest.fixture
def patent_tables(spark, tmp_path):
    header = '"PATENT","GYEAR","APPYEAR","COUNTRY","STATE","ASSIGNEE","CLAIMS","CLASS","TITLE"'
    a = [header,
         '1,1990,1988,"US","CA",123,007,020,"A title, with ""quotes"""',
         '2,1991,,"be","",,7,021,"Plain"',
         '3,1991,1990,"US","",,-3,022,"Neg"',
         '4,1992,1991,US,"",,12.5,023,"Unquoted country"',
         '5,1992',
         '',
         '6,1993,1992,"JP","",, 40,024,"Padded"\r']
    b = ['2,1991,,"BE","",,9,021,"Corrected"', '7,1994,1993,"",,,99,025,"No country"', '8,1995,"bad quote']
    return write_tables(spark, tmp_path, {"patent_lines": (LINES_SCHEMA, numbered("/p/a.csv", a) +
                                                           numbered("/p/b.csv", b))})


def test_patent_records_latest_wins(spark, patent_tables):
    recs = {r[0]: r for r in rows_of(patents.parse_patent_records(spark, patent_tables))}
    assert set(recs) == {1, 2, 3, 4, 6, 7}
    assert recs[1] == (1, 1990, 1988, "US", "CA", 123, 7, "020", 'A title, with "quotes"')
    assert recs[2][6] == 9 and recs[2][3] == "BE" and recs[2][2] is None
    assert recs[3][6] is None and recs[4][6] is None and recs[4][3] == "US"
    assert recs[6][6] == 40 and recs[7][3] is None
    conflicts = rows_of(patents.patent_record_conflicts(spark, patent_tables))
    assert conflicts == [(2, 2, 2)]
    reasons = {(r[0], r[1]): r[3] for r in rows_of(patents.patent_quarantine(spark, patent_tables))}
    assert reasons == {("/p/a.csv", 6): "field count", ("/p/b.csv", 3): "unbalanced quotes"}


def test_attribute_max_k_positional(spark, patent_tables):
    # ' 40' is padded and '12.5' is a decimal, so both are skipped; 007 is 7.
    assert rows_of(patents.attribute_max_k(spark, patent_tables, index=6, k=3, on_error="drop")) == [(7,), (9,), (99,)]
    with pytest.raises(ValueError):
        patents.attribute_max_k(spark, patent_tables, k=0)
    with pytest.raises(Exception):
        rows_of(patents.attribute_max_k(spark, patent_tables, on_error="fail"))


def test_country_routes_include_header_and_case(spark, patent_tables):
    got = dict(rows_of(patents.country_route_counts(spark, patent_tables)))
    # Unquoted US, '""' and the short records are malformed and left out.
    assert got == {"CO": 1, "US": 2, "be": 1, "JP": 1, "BE": 1}


def test_record_operators(spark):
    from tally.operators.records import (drop_empty_lines, filter_digits, leading_key, parse_counts,
                                         reverse_edges, select_field)
    from tally.sources.text import read_kv
    edges = spark.createDataFrame([("1", "10"), ("2", "10")], "src string, dst string")
    assert sorted(rows_of(reverse_edges(edges))) == [("10", "1"), ("10", "2")]
    lines = spark.createDataFrame([(' 1,2007 ,x\t',), ("3,,",), ("4",), ("",), (None,)], "line string")
    fields = rows_of(select_field(lines, index=1, on_error="drop"))
    assert sorted(fields) == [("",), ("2007 ",)]
    assert rows_of(select_field(lines, index=-1, on_error="drop").where("field = 'x'")) == [("x",)]
    nums = spark.createDataFrame([("007",), ("7",), ("-3",), (" 4",), ("1" * 19,)], "field string")
    assert sorted(rows_of(filter_digits(nums, on_error="drop"))) == [(7,), (7,)]
    with pytest.raises(Exception):
        rows_of(filter_digits(nums, on_error="fail"))
    kept = rows_of(drop_empty_lines(lines))
    assert len(kept) == 3
    keyed = leading_key(spark.createDataFrame([("a b",), (" c",), ("nospace",)], "line string"), on_error="drop")
    assert sorted(r[1] for r in rows_of(keyed)) == ["", "a"]
    counts = spark.createDataFrame([("a", "+9"), ("b", " 5"), ("c", "-2")], "key string, value string")
    assert sorted(rows_of(parse_counts(counts, on_error="drop"))) == [("a", 9), ("c", -2)]


def test_key_value_text_round_trip(spark, tmp_path):
    from tally.sources.text import read_kv, read_lines, write_kv
    path = str(tmp_path / "kv")
    # Made-up irregular key/value lines, including a carriage return inside a value.
    (tmp_path / "in.txt").write_text("a,b,c\nsolo\n,x\ny,\n\nk,v\rw\n")
    kv = rows_of(read_kv(spark, str(tmp_path / "in.txt"), sep=","))
    assert kv == [("a", "b,c"), ("solo", ""), ("", "x"), ("y", ""), ("", ""), ("k", "v\rw")]
    df = spark.createDataFrame(kv, "key string, value string")
    write_kv(df, path, "key", "value")
    back = rows_of(read_lines(spark, path))
    assert sorted(back) == sorted((f"{k}\t{v}",) for k, v in kv)


def test_top_k_records_across_files(spark, tmp_path):
    # Two made-up log files: ten keys of their own three times each, and the
    # shared key x twice in each. A per-file top ten would miss x.
    rows, seq = [], 0
    for file, prefix in (("/var/log/a.log", "a"), ("/var/log/b.log", "b")):
        lines = [f"{prefix}{i} -" for i in range(10) for _ in range(3)] + ["x -", "x -"]
        for line in lines:
            rows.append((seq, file, seq, line, datetime.datetime(2026, 3, 1)))
            seq += 1
    folder = write_tables(spark, tmp_path, {"access_log": (ACCESS_SCHEMA, rows)})
    got = rows_of(access_log.top_k_records(spark, folder, on_error="drop"))
    assert got == [("x", 4)] + [(f"a{i}", 3) for i in range(9)]


def test_aggregate_and_sort_operators(spark):
    from tally.operators.aggregate import concat_by_key, distinct_values, sum_by_key, value_histogram
    from tally.operators.topk import largest_k_values, merge_top_k, sort_by_key
    df = spark.createDataFrame([("b", 2), ("a", 10), ("b", 3), ("9", 1), ("10", 1)], "key string, n bigint")
    assert sorted(rows_of(sum_by_key(df, "key", "n"))) == [("10", 1), ("9", 1), ("a", 10), ("b", 5)]
    assert sorted(rows_of(distinct_values(df, "n"))) == [(1,), (2,), (3,), (10,)]
    assert sorted(rows_of(value_histogram(df, "n"))) == [(1, 2), (2, 1), (3, 1), (10, 1)]
    # Text sorts by bytes: "10" before "9".
    assert [r[0] for r in rows_of(sort_by_key(df, ["key"]))] == ["10", "9", "a", "b", "b"]
    assert rows_of(largest_k_values(df, "n", 2)) == [(3,), (10,)]
    assert rows_of(merge_top_k(df, "key", "n", k=2)) == [(1, "a", 10), (2, "b", 5)]
    kv = spark.createDataFrame([("x", "b"), ("x", ""), ("x", "a"), ("y", "")], "k string, v string")
    assert sorted(rows_of(concat_by_key(kv, "k", "v", "joined"))) == [("x", "a,b"), ("y", "")]
    with pytest.raises(ValueError):
        largest_k_values(df, "n", 0)


def test_empty_tables_give_no_rows(spark, tmp_path):
    """Jobs that write a table or folders first can also read nothing back."""
    folder = write_tables(spark, tmp_path, {"access_log": (ACCESS_SCHEMA, []), "citation_lines": (LINES_SCHEMA, []),
                                            "patent_lines": (LINES_SCHEMA, []), "tally_lines": (TALLY_SCHEMA, [])})
    for job in (access_log.parse_access_log, access_log.dedupe_access_log, access_log.split_by_field, access_log.split_by_day,
                citations.parse_citation_edges, citations.citation_file_audit, patents.parse_patent_records,
                patents.split_by_country, tallies.parse_count_lines, tallies.citation_histogram):
        assert rows_of(job(spark, folder)) == [], job.__name__


def test_text_is_written_where_the_caller_says(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"tally_lines": (TALLY_SCHEMA, [("s", 1, "a\t2"), ("s", 2, "b\t2"), ("s", 3, "c\t5")])})
    tallies.citation_histogram(spark, folder, out=f"{tmp_path}/histogram")
    assert sorted(row.value for row in spark.read.text(f"{tmp_path}/histogram").collect()) == ["2\t2", "5\t1"]


def test_reports_shuffle_no_line_text(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"access_log": (ACCESS_SCHEMA, [])})
    plan = access_log.hourly_requests(spark, folder)._jdf.queryExecution().executedPlan().toString()
    below = plan.split("hashpartitioning(seq")[1].splitlines()[1]
    assert "line" not in below and "event_time" in below
