"""Nearest neighbours against all pairs. All vectors are random."""

from __future__ import annotations

import numpy as np
import pytest

from tally.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, shard int, id string"  # the last two clash with inner names


def exact(rows, queries, k):
    usable = {i: np.array(v, np.float32).astype(float) for i, v in rows
              if v and None not in v and np.isfinite(v).all() and np.any(v)}
    result = {}
    for q in queries & usable.keys():
        scores = sorted((-(usable[q] * v).sum(), i) for i, v in usable.items() if i != q and len(v) == len(usable[q]))
        result[q] = [(i, -s) for s, i in scores[:k]]
    return result


def found(spark, rows, k=20, **settings):
    vectors = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(3)
    index = neighbours.build_index(vectors, "vec_id", "embedding", same=k + 1, **settings)
    queries = neighbours.usable_vectors(vectors, "vec_id", "embedding").where("id % 20 = 0")
    result = {}
    for row in neighbours.nearest(index, queries, k).orderBy("query_id", "rank").collect():
        assert row["rank"] == len(result.setdefault(row.query_id, [])) + 1
        result[row.query_id].append((row.vec_id, row.score))
    return result


def test_neighbours_on_a_small_table_are_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(100)]
    rows += [(100 + i, rows[7][1]) for i in range(60)]  # copies of one vector
    rows += [(200, None), (220, [0.0] * 8), (240, [1.0, None] * 4), (260, [float("nan")] * 8), (280, [float("inf")] * 8),
             (300, []), (320, [1.0, 2.0]), (321, [3.0, 1.0])]
    expected, got = exact(rows, set(range(0, 400, 20)), 20), found(spark, rows, shard_rows=40)
    assert got.keys() == expected.keys()
    for query, best in expected.items():
        assert [i for i, _ in got[query]] == [i for i, _ in best]
        assert np.allclose([s for _, s in got[query]], [s for _, s in best], rtol=0, atol=1e-12)


@pytest.mark.parametrize("lengths", [False, True])
def test_recall(spark, lengths):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(6000, 32)) + rng.normal(size=(12, 32))[rng.integers(0, 12, 6000)]
    if not lengths:
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = list(enumerate(vectors.tolist()))
    expected, got = exact(rows, set(range(0, 6000, 20)), 20), found(spark, rows, shard_rows=3000)
    shared = [len({i for i, _ in best} & {i for i, _ in got[q]}) for q, best in expected.items()]
    assert np.mean(shared) / 20 >= 0.95


def test_empty_table_has_no_rows(spark):
    assert found(spark, []) == {}
