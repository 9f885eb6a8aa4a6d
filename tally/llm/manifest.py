"""Merkle manifest of a data set: one digest for all rows, and for each row a path to it.

A tree is cut into aligned subtrees of 2**10 leaves. Each is stored as one row,
its digests in van Emde Boas order: the upper half of the levels first, then
every subtree below it, each laid out in the same way. The roots of these blocks
are the leaves of the next tier, until one block is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tally.llm.words import map_arrow
from tally.session import Workspace

BLOCK_LEVELS = 10
WIDTH = 1 << BLOCK_LEVELS
DIGEST = 32
#: A path has one of these bytes for each level, followed by the sibling's digest if there is one.
ALONE, SIBLING_RIGHT, SIBLING_LEFT = b"-<>"


def address(levels: int, depth: int, index):
    """Where node ``index`` of the row ``depth`` below the root lies among the digests of a block."""
    at = 0
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        depth, levels = depth - upper, levels - upper
        at = at + (1 << upper) - 1 + (index >> depth) * ((1 << levels) - 1)
        index = index & ((1 << depth) - 1)
    return at


@cache
def _offsets(levels: int) -> list[list[int]]:
    """Byte offsets of all nodes of a block, by depth and index."""
    return [(address(levels, depth, np.arange(1 << depth)) * DIGEST + np.zeros(1 << depth, int)).tolist()
            for depth in range(levels)]


def _levels(size: int) -> int:
    """Rows of nodes in a block of a tree with ``size`` leaves: a tree that fits one block is no higher than it needs."""
    return (min(size, WIDTH) - 1).bit_length() + 1


def _parent(digests: list[bytes]) -> bytes:
    return sha256("".join(map(bytes.hex, digests)).encode()).digest()


def build_block(leaves: list[bytes], levels: int) -> bytes:
    """The digests of a subtree; places of nodes that don't exist stay zero."""
    nodes = bytearray(DIGEST * ((1 << levels) - 1))
    for offsets in reversed(_offsets(levels)):
        for at, digest in zip(offsets, leaves):
            nodes[at : at + DIGEST] = digest
        leaves = [_parent(leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return bytes(nodes)


def block_paths(nodes: bytes, levels: int, n: int, above: bytes) -> list[bytes]:
    """The path of each of the ``n`` leaves of a block, ending with the path ``above`` its root."""
    paths = [above]
    for depth, offsets in enumerate(_offsets(levels)[1:], 1):
        width = -(-n >> (levels - 1 - depth))
        steps = [bytes([SIBLING_LEFT if i % 2 else SIBLING_RIGHT]) + nodes[offsets[i ^ 1] : offsets[i ^ 1] + DIGEST]
                 if i ^ 1 < width else bytes([ALONE]) for i in range(width)]
        paths = [step + paths[i >> 1] for i, step in enumerate(steps)]
    return paths


def fold(leaf: bytes, path: bytes) -> tuple[bytes, str]:
    """The root that a leaf leads to, and the hex digests of its siblings on the way."""
    at, siblings = 0, []
    while at < len(path):
        side = path[at]
        at += 1
        pair = [leaf]
        if side != ALONE:
            sibling = path[at : at + DIGEST]
            at += DIGEST
            siblings.append(sibling.hex())
            pair = [leaf, sibling] if side == SIBLING_RIGHT else [sibling, leaf]
        leaf = _parent(pair)
    return leaf, "".join(siblings)


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns of a row, in hex: ``-`` for a null, else byte count, colon and text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _ranked(rows: DataFrame, order: list[str], work: Workspace) -> DataFrame:
    """``rows`` with their position in their tree by ``order``, and the size of the tree.

    Rows are sorted in ranges, so a tree may hold any share of them. Positions
    come from the number of rows that each range has of a tree.
    """
    rows = work.save(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("row", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("range", F.shiftright("row", 33))
    own = Window.partitionBy("tree")
    starts = rows.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "range", F.sum("n").over(own).alias("size"),
        (F.sum("n").over(own.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(starts, ["tree", "range"]).withColumn("position", F.col("row") + F.col("shift"))


BLOCK = ("tree string, block long, size long, leaves array<struct<position: long, leaf: binary, id: long, shown: binary>>,"
         " nodes binary")
PATH = "tree string, position long, id long, leaf binary, shown binary, path binary, subroot binary, root binary"


def _built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = [build_block([leaf["leaf"] for leaf in leaves.as_py()], _levels(size.as_py()))
                 for leaves, size in zip(batch.column("leaves"), batch.column("size"))]
        yield batch.append_column("nodes", pa.array(nodes, pa.binary()))


def _tiers(leaves: DataFrame, work: Workspace) -> list[DataFrame]:
    """The blocks of all trees, from the leaves up; trees that fit one block end there."""
    tiers = []
    while not tiers or not leaves.isEmpty():
        grouped = leaves.groupBy("tree", F.shiftright("position", BLOCK_LEVELS).alias("block"), "size").agg(
            F.sort_array(F.collect_list(F.struct("position", "leaf", "id", "shown"))).alias("leaves"))
        tiers.append(work.save(map_arrow(grouped, _built, BLOCK), "blocks"))
        leaves = tiers[-1].where(F.col("size") > WIDTH).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("size") / WIDTH).alias("size"), _root().alias("leaf"),
            F.lit(None).cast("long").alias("id"), F.lit(None).cast("binary").alias("shown"))
    return tiers


def _root() -> Column:
    """The root of a block is the first of its digests."""
    return F.substring("nodes", 1, DIGEST)


def _tops(tiers: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    return reduce(DataFrame.union, (blocks.where(F.col("size") <= WIDTH).select("tree", _root().alias("leaf"))
                                    for blocks in tiers))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            leaves = block.column("leaves").flatten()
            size, nodes, above = (block.column(c)[0].as_py() for c in ("size", "nodes", "path"))
            paths = block_paths(nodes, _levels(size), len(leaves), above)
            same = [pa.repeat(block.column(c)[0], len(leaves)) for c in ("tree", "subroot", "root")]
            fields = dict(zip(("position", "leaf", "id", "shown"), leaves.flatten()))
            yield pa.record_batch([same[0], fields["position"], fields["id"], fields["leaf"], fields["shown"],
                                   pa.array(paths, pa.binary()), *same[1:]],
                                  ["tree", "position", "id", "leaf", "shown", "path", "subroot", "root"])


def _paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The path of every leaf. ``tops`` has the path above the root of each tree."""
    known = ["path", "subroot", "root"]
    above = None
    for blocks in reversed(tiers):
        ends = blocks.where(F.col("size") <= WIDTH).join(tops.select("tree", *known), "tree")
        if above is not None:
            higher = above.select("tree", F.col("position").alias("block"), *known)
            ends = ends.unionByName(blocks.where(F.col("size") > WIDTH).join(higher, ["tree", "block"]))
        above = map_arrow(ends, _placed, PATH)
    return above


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("leaf", "subroot", "root")]
        proofs, folded = [], []
        for shown, path in zip(batch.column("shown").to_pylist(), batch.column("path").to_pylist()):
            root, siblings = fold(shown, path)
            proofs.append(sha256(siblings.encode()).hexdigest())
            folded.append(root)
        yield pa.record_batch([batch.column("id"), *(pa.array(map(bytes.hex, c), pa.string()) for c in columns),
                               pa.array(proofs, pa.string()), pa.array(map(bytes.hex, folded), pa.string()),
                               pa.array(map(bytes.__eq__, folded, columns[2]), pa.bool_())],
                              ["id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])


def audit(rows: DataFrame, id_col: str, group_col: str, recorded: Column, found: Column) -> DataFrame:
    """Build the manifest of ``rows`` and check each row against it.

    ``recorded`` is the digest of a row as it was when the manifest was made,
    ``found`` as it is now (both from ``row_digest``). Rows of a group form one
    tree, ordered by id; the groups' roots, ordered by group with null first,
    form the tree above. Two neighbouring nodes give one parent; a node without a
    neighbour is hashed alone.

    Returns per row: id, leaf (its recorded digest), subroot (of its group),
    root, proof_sha256 (digest of all siblings on its way to the root),
    folded_root (where the digest found leads) and verified. A table without rows
    gives none. Repeated ids are ordered by digest, null ids come first.
    """
    work = Workspace(rows.sparkSession, "manifest")
    group = F.col(group_col).cast("string")
    digests = work.save(rows.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"), F.col(id_col).cast("long").alias("id"),
        F.unhex(recorded).alias("leaf"), F.unhex(found).alias("shown")), "digests")
    groups = _tiers(_ranked(digests, ["id", "leaf"], work), work)

    names = _ranked(_tops(groups).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "leaf",
                                         F.lit(None).cast("long").alias("id"), F.col("leaf").alias("shown")),
                    ["name"], work)
    whole = _tiers(names, work)
    root = F.col("leaf")
    tops = _paths(whole, _tops(whole).select("tree", F.lit(b"").alias("path"), root.alias("subroot"), root.alias("root")))
    tops = names.select("position", F.col("name").alias("tree")).join(
        tops.select("position", "path", F.col("leaf").alias("subroot"), "root"), "position")
    checked = map_arrow(_paths(groups, work.save(tops, "tops")), _checked,
                        "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string,"
                        " verified boolean")
    return checked.withColumnRenamed("id", id_col)
