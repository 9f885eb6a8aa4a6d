"""Graph algorithms against brute-force solutions on made-up graphs and on
the sf0.001 citation table."""

from __future__ import annotations

import numpy as np

from tally.operators.graph import connected_components, pagerank, two_hop_reach
from tally.plans import citations
from tests.helpers import rows_of, sql_rows


def exact_pagerank(nodes, arcs, d=0.85):
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in arcs:
        out[idx[a]] += 1
    m = np.zeros((n, n))
    for a, b in arcs:
        m[idx[b], idx[a]] += 1.0 / out[idx[a]]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        s = r[out == 0].sum()
        r = (1 - d) / n + d * (m @ r + s / n)
    return {node: r[idx[node]] for node in nodes}


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(groups[find(n)]) for n in nodes}


# A cycle (1-2-3), a chain into it, a dangling sink, a node seen only in a
# self-citation and a separate pair.
ARCS = [(1, 2), (2, 3), (3, 1), (4, 1), (5, 4), (3, 6), (7, 8), (2, 6)]
NODES = [1, 2, 3, 4, 5, 6, 7, 8, 9]


def test_pagerank_matches_exact_solution(spark):
    arcs = spark.createDataFrame(ARCS, "src bigint, dst bigint")
    nodes = spark.createDataFrame([(n,) for n in NODES], "node bigint")
    got = {r["node"]: r["rank"] for r in pagerank(arcs, nodes).collect()}
    exact = exact_pagerank(NODES, ARCS)
    assert set(got) == set(NODES)
    for n in NODES:
        assert abs(got[n] - exact[n]) / exact[n] < 1e-5
    assert abs(sum(got.values()) - 1) < 1e-6


def test_components_match_union_find(spark):
    edges = spark.createDataFrame(ARCS + [(9, 9)], "src bigint, dst bigint")
    nodes = spark.createDataFrame([(n,) for n in NODES], "node bigint")
    got = dict(rows_of(connected_components(edges, nodes)))
    assert got == union_find(NODES, ARCS)


def test_two_hop_reach_brute_force(spark):
    arcs = spark.createDataFrame(ARCS, "src bigint, dst bigint")
    got = {r[0]: r[1:] for r in rows_of(two_hop_reach(arcs))}
    for p in {b for _, b in ARCS}:
        direct = {a for a, b in ARCS if b == p}
        two = {a for a, m in ARCS for m2, b in ARCS if m == m2 and b == p}
        assert got[p] == (len(direct), len((direct | two) - {p}))


def test_citation_graph_jobs_on_table(spark, sf0001):
    edges = sql_rows(sf0001, f"SELECT DISTINCT citing, cited FROM ({citations.CITATION_EDGES_SQL})")
    nodes = sorted({x for e in edges for x in e})
    comps = dict(rows_of(citations.citation_components(spark, sf0001)))
    assert comps == union_find(nodes, edges)
    ranks = {r["node"]: r["rank"] for r in citations.citation_pagerank(spark, sf0001).collect()}
    exact = exact_pagerank(nodes, [(a, b) for a, b in edges if a != b])
    assert max(abs(ranks[n] - exact[n]) / exact[n] for n in nodes) < 1e-4
