"""Physical plan checks: no Python evaluation, bounded top-k, pruned scans,
map-only splitting, and results independent of partitioning."""

from __future__ import annotations

import pytest

from tally.plans import access_log, citations, claim_search, claims, patents, tallies
from tests.helpers import assert_same_bag, rows_of


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    citations.in_degree_counts, citations.citing_lists, claims.claim_token_count, access_log.hourly_requests,
    access_log.client_sessions, patents.citing_country_matrix, tallies.merge_partial_counts,
    patents.max_k_claims_per_country,
])
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("job", [citations.top_cited_patents, tallies.merge_top_k_counts,
                                 access_log.top_request_paths, claims.top_k_words])
def test_top_k_uses_bounded_heap(spark, sf001, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(citations.in_degree_counts(spark, sf001))
    assert "ReadSchema: struct<file:string,line:string>" in text
    text = plan_text(access_log.top_request_paths(spark, sf001))
    assert "file:string" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_country_routing_is_map_only(spark, sf001):
    from tally.plans.patents import with_country_route
    df = with_country_route(spark.read.parquet(f"{sf001}/patent_lines.parquet"), on_error="drop")
    assert "Exchange" not in plan_text(df)


def test_quarantine_shuffles_only_bad_lines(spark, sf001):
    below = plan_text(access_log.access_log_quarantine(spark, sf001)).split("Exchange")[-1]
    assert "Filter" in below and "FileScan" in below


def test_results_do_not_depend_on_partitioning(spark, sf001):
    expected = rows_of(citations.in_degree_counts(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert_same_bag(rows_of(citations.in_degree_counts(spark, sf001)), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_keywords_are_ranked_by_hashes_of_paths(spark, sf001):
    # Whole paths begin alike, which makes sorting by them slow.
    assert "xxhash64(file" in plan_text(claim_search.claim_keywords(spark, sf001))
