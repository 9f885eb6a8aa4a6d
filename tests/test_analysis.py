"""Analyses of citations, claims and the log on small made-up tables."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import pytest

from tally.operators.communities import _moved, communities, modularity
from tally.plans import claim_search, delivery, influence, journeys, traffic
from tests.helpers import ACCESS_SCHEMA, LINES_SCHEMA, assert_same_bag


def test_communities_are_the_dense_groups(spark):
    cliques = [list(itertools.combinations(range(10 * g, 10 * g + 8), 2)) for g in range(5)]
    arcs = spark.createDataFrame([*itertools.chain(*cliques), *((10 * g, 10 * g - 10) for g in range(1, 5))], "src long, dst long")
    labels, reached = communities(arcs)
    assert {(row.node, row.label) for row in labels.collect()} == {(10 * g + i, 10 * g) for g in range(5) for i in range(8)}
    inside, total = 5 * 28, 5 * 28 + 4
    degrees = [56 + (1 if g in (0, 4) else 2) for g in range(5)]
    assert reached == pytest.approx(inside / total - sum(d * d for d in degrees) / (2 * total) ** 2)
    both = arcs.union(arcs.select("dst", "src")).selectExpr("src u", "dst v", "1D w")
    one_group = labels.selectExpr("node", "0L label")
    assert modularity(both, one_group) == pytest.approx(0)


def test_a_round_of_communities_leaves_the_edges_where_they_are(spark):
    """Only the groups that edges lead to are sent, once, to the nodes whose turn it is."""
    ring = spark.range(1000).selectExpr("id u", "(id + 1) % 1000 v", "1D w")
    edges = ring.union(ring.select("v", "u", "w")).repartition(8, "v").persist()
    state = spark.range(1000).selectExpr("id node", "2D degree", "id label", "2D total").repartition(8, "node").persist()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert edges.count() == 2000 and state.count() == 1000
        moved = _moved(edges, state, 2000.0, 0)
        plan = moved._jdf.queryExecution().executedPlan().toString().splitlines()
        assert moved.count() == 1000 and 300 < moved.where("moves").count() < 700
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        edges.unpersist()
        state.unpersist()
    sent, kept = 0, None
    for line in plan:
        depth = re.search(r"[A-Za-z(*]", line + "(").start()
        if kept is None or depth <= kept:
            kept = depth if "InMemoryRelation" in line else None
            sent += "Exchange" in line
    assert sent == 1


def test_communities_of_no_arcs(spark):
    labels, reached = communities(spark.createDataFrame([], "src long, dst long"))
    assert labels.collect() == [] and reached == 0


def test_long_citation_lists_are_paired_in_blocks(spark):
    arcs = [(1, c) for c in range(100, 160)] + [(2, 100), (2, 159), (3, 159)]
    pairs = influence.cited_together(spark.createDataFrame(arcs, "citing long, cited long"), block=7).collect()
    assert len(pairs) == 60 * 59 // 2
    assert {tuple(row) for row in pairs if row.together > 1} == {(100, 159, 2, 3, 2)}


def test_tasks_are_dealt_by_the_pairs_they_form(spark):
    arcs = spark.createDataFrame([(citing, cited) for citing in range(20) for cited in range(100, 110)], "citing long, cited long")
    pairs = influence.cited_together(arcs, task_pairs=100)
    # 20 lists of 10 patents: at most 20 * 10 * 10 / 2 pairs.
    assert re.search(r"hashpartitioning\(citing#\d+L, block#\d+L, 10\), REPARTITION_BY_NUM", pairs._jdf.queryExecution().toString())
    assert {row.together for row in pairs.collect()} == {20}


def test_pairs_of_patents_cited_once_are_not_shuffled_to_be_counted(spark):
    # Patent 0 is in every list, the others in one to four of them.
    cited = {citing: {0, *(100 + citing // n * n + n for n in range(1, 5)), 200 + citing} for citing in range(24)}
    arcs = [(citing, patent) for citing, patents in cited.items() for patent in patents]
    pairs = influence.cited_together(spark.createDataFrame(arcs, "citing long, cited long"))
    citers = Counter(patent for _, patent in arcs)
    together = Counter(pair for patents in cited.values() for pair in itertools.combinations(sorted(patents), 2))
    assert_same_bag([tuple(row) for row in pairs.collect()], [(a, b, citers[a], citers[b], n) for (a, b), n in together.items()])
    assert {1, 2} < set(together.values()) and min(citers.values()) == 1
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    counting = plan[plan.index("Aggregate [a#"):].splitlines()
    assert "NOT (least(a_citers" in "".join(counting[1:3])


def test_gaps_across_ranges_of_a_file(spark):
    def row(seq, start, line, file="f"):
        return (seq, file, start, line, None)

    log = [row(1, 0, "x" * 99), row(1, 0, "x" * 99), row(2, 100, None), row(3, 150, None), row(4, 200, "é" * 10),
           row(5, 210, "inside"), row(6, 221, ""), row(7, 500, "z\r"), row(8, 503, None), row(9, 40, None, "lost"), row(10, 5, "a", "late")]
    gaps = delivery.missing_ranges(spark.createDataFrame(log, ACCESS_SCHEMA), range_bytes=64)
    assert {tuple(r) for r in gaps.collect()} == {("f", 100, 200, 2), ("f", 222, 500, 0), ("f", 503, None, 1),
                                                  ("lost", 0, None, 1), ("late", 0, 5, 0)}


def test_phrases_run_across_lines(spark, monkeypatch):
    monkeypatch.setattr(claim_search, "LINES_COUNTED", 2)
    lines = [("a", 1, "one Two"), ("a", 2, None), ("a", 3, " , "), ("a", 4, "TWO two, one"), ("a", 9, "two"), ("b", 1, "two one")]
    found = claim_search.find_phrases(spark.createDataFrame(lines, LINES_SCHEMA), ["two two", "One two", "two two", "one"])
    assert {tuple(r) for r in found.collect()} == {("two two", "a", 2, 1), ("One two", "a", 2, 1), ("one", "a", 2, 1), ("one", "b", 1, 1)}
    with pytest.raises(ValueError):
        claim_search.find_phrases(spark.createDataFrame(lines, LINES_SCHEMA), ["one", " .,"])


def requests(spark, rows):
    return spark.createDataFrame(rows, "seq long, client string, minute long, path string").selectExpr(
        "seq", "client", "timestamp_seconds(cast(minute * 60 as long)) event_time", "path")


def test_sessions_go_on_from_one_half_hour_to_the_next(spark):
    log = requests(spark, [(1, "a", 29, "/search?x=1&q=bolt"), (2, "a", 31, "/p?x"), (3, "a", 61, "/api/v2/patent/7?y"), (4, "a", 92, "/api/v2/patent/8"),
                           (5, "b", 10, "/search?q=bolt"), (6, "b", 10, "/search?q="), (7, "b", 39, "/api/v2/cites/1")])
    assert {tuple(r) for r in journeys.next_routes(log).collect()} == {
        ("/search", "/p"), ("/p", "/api/v2/patent/7"), ("/api/v2/patent/7", None), ("/api/v2/patent/8", None),
        ("/search", "/search"), ("/search", "/api/v2/cites/1"), ("/api/v2/cites/1", None)}
    opened = {(r.search, r.session.client, r.opened) for r in journeys.credited_searches(log).collect()}
    assert opened == {("bolt", "a", 0), ("bolt", "a", 1), ("bolt", "b", 0), ("", "b", 0), ("", "b", 1)}


def test_a_burst_and_a_silent_hour_are_unusual(spark):
    week = 7 * 24
    rows = [(i, "c", 60 * (hour + week * w), "/") for w in range(5) for hour in (0, 1) for i in range(50 if (w, hour) != (3, 1) else 0)]
    rows += [(i, "c", 60 * week * 2, "/") for i in range(60)]
    hours = {r.hour.timestamp() // 3600: r for r in traffic.unusual_hours(requests(spark, rows)).collect()}
    assert len(hours) == 4 * week + 2
    assert {int(h) for h, r in hours.items() if r.unusual} == {2 * week, 3 * week + 1}
    assert hours[3 * week + 1].n == 0 and hours[3 * week + 1].expected == 50
