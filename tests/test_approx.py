"""Approximate jobs stay within their stated error against exact answers at sf0.01."""

from __future__ import annotations

import numpy as np

from tally.plans import access_log, citations, claims, patents
from tests.helpers import rows_of, sql_rows


def test_daily_distinct_clients_within_five_percent(spark, sf001):
    exact = {d: c for d, c, _ in rows_of(access_log.daily_distinct_clients(spark, sf001))}
    approx = dict(rows_of(access_log.approx_daily_distinct_clients(spark, sf001)))
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_words_within_two_percent(spark, sf001):
    exact = len(rows_of(claims.word_counts(spark.read.parquet(f"{sf001}/claim_text.parquet"))))
    [(estimate,)] = rows_of(claims.approx_distinct_words(spark, sf001))
    assert abs(estimate - exact) <= 0.02 * exact


def test_heavy_clients_shares(spark, sf001):
    counts = dict((c, n) for c, n, _ in rows_of(access_log.bytes_per_client(spark, sf001)))
    total = sum(counts.values())
    got = dict(rows_of(access_log.approx_heavy_clients(spark, sf001)))
    for client, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert client in got and abs(got[client] - share) <= 0.001
        if share < 0.009:
            assert client not in got


def _rank_ok(values, p, v, band):
    values = np.sort(values)
    n = len(values)
    lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
    return lo <= p * n + band * n and hi >= p * n - band * n


def test_in_degree_quantiles_rank_band(spark, sf001):
    values = np.array([n for _, n in sql_rows(sf001, citations.IN_DEGREE_COUNTS_SQL)])
    for p, v in rows_of(citations.approx_in_degree_quantiles(spark, sf001)):
        assert _rank_ok(values, p, v, 0.001)


def test_claims_quantiles_rank_band(spark, sf001):
    values = np.array([r[6] for r in sql_rows(sf001, patents.PATENT_RECORDS_SQL) if r[6] is not None])
    got = rows_of(patents.approx_claims_quantiles(spark, sf001))
    assert [p for p, _ in got] == [0.5, 0.9, 0.99]
    for p, v in got:
        assert _rank_ok(values, p, v, 0.01)
