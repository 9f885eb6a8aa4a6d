"""Every job with a reference SQL statement returns exactly the statement's rows
at sf0.01 (in order, for the ranked jobs)."""

from __future__ import annotations

import inspect

import pytest

from tally.plans import (access_log, citations, claim_search, claims, delivery, influence, journeys, patents, profiles, tallies,
                         traffic)
from tests.helpers import assert_same_bag, rows_of, sql_rows

CASES = [
    (citations.parse_citation_edges, citations.CITATION_EDGES_SQL, False),
    (citations.in_degree_counts, citations.IN_DEGREE_COUNTS_SQL, False),
    (citations.out_degree_counts, citations.OUT_DEGREE_COUNTS_SQL, False),
    (citations.in_degree_histogram, citations.IN_DEGREE_HISTOGRAM_SQL, False),
    (citations.top_cited_patents, citations.TOP_CITED_PATENTS_SQL, True),
    (citations.top_citing_patents, citations.TOP_CITING_PATENTS_SQL, True),
    (citations.self_citations, citations.SELF_CITATIONS_SQL, False),
    (citations.citing_lists, citations.CITING_LISTS_SQL, False),
    (citations.distinct_citation_edges, citations.DISTINCT_CITATION_EDGES_SQL, False),
    (citations.citation_file_audit, citations.CITATION_FILE_AUDIT_SQL, False),
    (citations.invert_citations, citations.INVERT_CITATIONS_SQL, False),
    (citations.count_value_tokens, citations.COUNT_VALUE_TOKENS_SQL, False),
    (citations.count_cited_tokens, citations.COUNT_CITED_TOKENS_SQL, False),
    (citations.citation_chain, citations.CITATION_CHAIN_SQL, False),
    (citations.citation_reach_2hop, citations.CITATION_REACH_2HOP_SQL, False),
    (citations.citation_quarantine, citations.CITATION_QUARANTINE_SQL, False),
    (patents.patent_quarantine, patents.PATENT_QUARANTINE_SQL, False),
    (access_log.top_k_clients_per_hour, access_log.TOP_K_CLIENTS_PER_HOUR_SQL, False),
    (access_log.access_log_quarantine, access_log.ACCESS_LOG_QUARANTINE_SQL, False),
    (access_log.dedupe_access_log, access_log.DEDUPE_ACCESS_LOG_SQL, False),
    (access_log.parse_access_log, access_log.PARSED_REQUESTS_SQL, False),
    (access_log.top_k_records, access_log.TOP_K_RECORDS_SQL, True),
    (access_log.split_by_field, access_log.SPLIT_BY_FIELD_SQL, False),
    (access_log.split_by_day, access_log.SPLIT_BY_DAY_SQL, False),
    (access_log.route_counts_slash, access_log.ROUTE_COUNTS_SLASH_SQL, False),
    (access_log.daily_request_counts, access_log.DAILY_REQUEST_COUNTS_SQL, False),
    (access_log.hourly_requests, access_log.HOURLY_REQUESTS_SQL, False),
    (access_log.status_code_counts, access_log.STATUS_CODE_COUNTS_SQL, False),
    (access_log.bytes_per_client, access_log.BYTES_PER_CLIENT_SQL, False),
    (access_log.daily_distinct_clients, access_log.DAILY_DISTINCT_CLIENTS_SQL, False),
    (access_log.top_k_clients_per_day, access_log.TOP_K_CLIENTS_PER_DAY_SQL, False),
    (access_log.late_arrival_counts, access_log.LATE_ARRIVAL_COUNTS_SQL, False),
    (access_log.top_request_paths, access_log.TOP_REQUEST_PATHS_SQL, True),
    (access_log.client_sessions, access_log.CLIENT_SESSIONS_SQL, False),
    (patents.parse_patent_records, patents.PATENT_RECORDS_SQL, False),
    (patents.patent_record_conflicts, patents.PATENT_RECORD_CONFLICTS_SQL, False),
    (patents.patents_per_country, patents.PATENTS_PER_COUNTRY_SQL, False),
    (patents.grant_year_histogram, patents.GRANT_YEAR_HISTOGRAM_SQL, False),
    (patents.claims_histogram, patents.CLAIMS_HISTOGRAM_SQL, False),
    (patents.max_k_claims_per_country, patents.MAX_K_CLAIMS_PER_COUNTRY_SQL, False),
    (patents.citations_by_country, patents.CITATIONS_BY_COUNTRY_SQL, False),
    (patents.citing_country_matrix, patents.CITING_COUNTRY_MATRIX_SQL, False),
    (patents.citation_lag_histogram, patents.CITATION_LAG_HISTOGRAM_SQL, False),
    (patents.dangling_citations, patents.DANGLING_CITATIONS_SQL, False),
    (patents.attribute_max_k, patents.ATTRIBUTE_MAX_K_SQL, True),
    (patents.split_by_country, patents.SPLIT_BY_COUNTRY_SQL, False),
    (patents.country_route_counts, patents.COUNTRY_ROUTE_COUNTS_SQL, False),
    (tallies.parse_count_lines, tallies.COUNT_ROWS_SQL, False),
    (tallies.citation_histogram, tallies.CITATION_HISTOGRAM_SQL, False),
    (tallies.merge_partial_counts, tallies.MERGE_PARTIAL_COUNTS_SQL, False),
    (tallies.merge_top_k_counts, tallies.MERGE_TOP_K_COUNTS_SQL, True),
    (tallies.count_histogram_merged, tallies.COUNT_HISTOGRAM_MERGED_SQL, False),
    (claims.word_count, claims.WORD_COUNT_SQL, False),
    (claims.claim_token_count, claims.CLAIM_TOKEN_COUNT_SQL, False),
    (claims.top_k_words, claims.TOP_K_WORDS_SQL, True),
    (claims.word_document_frequency, claims.WORD_DOCUMENT_FREQUENCY_SQL, False),
    (claims.word_inverted_index, claims.WORD_INVERTED_INDEX_SQL, False),
    (claims.distinct_word_total, claims.DISTINCT_WORD_TOTAL_SQL, False),
    (influence.related_patents, influence.RELATED_PATENTS_SQL, False),
    (influence.generality_originality, influence.GENERALITY_ORIGINALITY_SQL, False),
    (influence.citation_disruption, influence.CITATION_DISRUPTION_SQL, False),
    (delivery.log_shipping_gaps, delivery.LOG_SHIPPING_GAPS_SQL, False),
    (journeys.page_transitions, journeys.PAGE_TRANSITIONS_SQL, False),
    (journeys.search_success, journeys.SEARCH_SUCCESS_SQL, False),
    (traffic.traffic_anomalies, traffic.TRAFFIC_ANOMALIES_SQL, False),
    (profiles.patent_profiles, profiles.PATENT_PROFILES_SQL, False),
    (claim_search.claim_keywords, claim_search.CLAIM_KEYWORDS_SQL, False),
    (claim_search.claim_phrase_search, claim_search.CLAIM_PHRASE_SEARCH_SQL, False),
]


def result_rows(job, spark, tables_dir):
    """Rows of a job; the tables have malformed lines, which jobs with a choice are told to drop."""
    options = {"on_error": "drop"} if "on_error" in inspect.signature(job).parameters else {}
    return rows_of(job(spark, tables_dir, **options))


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql, ordered):
    got = result_rows(job, spark, sf001)
    expected = sql_rows(sf001, sql)
    if ordered:
        assert got == expected
    else:
        assert_same_bag(got, expected)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql, ordered):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = result_rows(job, spark, odd)
    expected = sql_rows(odd, sql)
    if ordered:
        assert got == expected
    else:
        assert_same_bag(got, expected)
