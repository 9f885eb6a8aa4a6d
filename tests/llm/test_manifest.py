"""The manifest against a plain Merkle tree. All rows are made up."""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tally.llm import manifest

SCHEMA = "doc_id long, lang string, text string, tree string, leaf string"  # the last two clash with inner names


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, int]]]]:
    """The root, and for each leaf its siblings with their side (0 left, 1 right, -1 none)."""
    places, row = list(range(len(leaves))), leaves
    siblings = [[] for _ in leaves]
    while len(row) > 1:
        for leaf, at in enumerate(places):
            other = at ^ 1
            siblings[leaf].append((row[other], other % 2) if other < len(row) else ("", -1))
        row = [digest(*row[i : i + 2]) for i in range(0, len(row), 2)]
        places = [at // 2 for at in places]
    return row[0], siblings


def expected(rows, changed):
    def leaf(doc, lang, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, lang, text)))

    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf(*r[:3])))
    groups = [list(g) for _, g in groupby(rows, key=lambda r: r[1])]
    trees = [plain_tree([leaf(*r[:3]) for r in g]) for g in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    for group, (subroot, siblings), upper in zip(groups, trees, above):
        for row, own in zip(group, siblings):
            path = own + upper
            node = leaf(row[0], row[1], changed(row[0], row[2]))
            for sibling, side in path:
                node = digest(*{0: (sibling, node), 1: (node, sibling), -1: (node,)}[side])
            yield row[0], leaf(*row[:3]), subroot, root, digest(*(s for s, _ in path)), node, node == root


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 3, "": 1, "é": 2, "z": 7}, {"en": 2 * manifest.WIDTH + 1, None: 5, "de": 1024}])
def test_manifest_is_the_plain_tree(spark, sizes):
    rows = [(None if i == 3 else i * 5, lang, [None, "", f"text {i} ü", "x" * 3000][i % 4], "t", "l")
            for lang, n in sizes.items() for i in range(n)]
    rows.append(rows[-1])  # a repeated row
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    text = F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.audit(documents, "doc_id", "lang", manifest.row_digest("doc_id", "lang", "text"),
                           manifest.row_digest("doc_id", "lang", text))
    changed = lambda doc, value: value + "!" if doc is not None and doc % 3 == 0 and value is not None else value
    order = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows, changed), key=order)


def test_empty_table_has_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    leaf = manifest.row_digest("doc_id", "text")
    assert manifest.audit(empty, "doc_id", "lang", leaf, leaf).collect() == []


def test_every_node_has_its_own_place_and_subtrees_stay_together():
    levels = 11
    places = [int(manifest.address(levels, depth, i)) for depth in range(levels) for i in range(1 << depth)]
    assert sorted(places) == list(range((1 << levels) - 1))
    upper = levels // 2
    below = [manifest.address(levels, depth, 3 << (depth - upper)) for depth in range(upper, levels)]
    assert max(below) - min(below) < (1 << (levels - upper)) - 1
