"""Large groups of near copies are linked without comparing all pairs. All texts are made up."""

from __future__ import annotations

import random

import pytest

from tally.llm import near


def edited_copies(n: int) -> list[tuple[int, str]]:
    """n copies that each differ from their original in one word, and the original under a random id."""
    rng = random.Random(n)
    original = [f"w{rng.randrange(5000)}" for _ in range(40)]
    texts = [" ".join([*original[: (at := rng.randrange(40))], f"x{i}", *original[at + 1 :]]) for i in range(n)]
    texts.insert(rng.randrange(n), " ".join(original))
    return list(enumerate(texts))


@pytest.mark.parametrize("n", [200, 400])
def test_pairs_grow_with_the_group(spark, monkeypatch, n):
    compared, reach = [], near._may_reach

    def counted(pairs):
        pairs = reach(pairs)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(near, "_may_reach", counted)
    found = near.near_duplicates(spark.createDataFrame(edited_copies(n), "doc_id long, text string"))
    assert {row.component_id for row in found.collect()} == {0}
    assert sum(compared) <= 2 * n
