"""Approximate nearest neighbours by inner product: a pruned, directed graph for each shard of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tally.llm.words import map_arrow
from tally.session import Workspace, read_table

SHARD_ROWS = 10_000
#: Edges of a node, and how much farther than the node itself a kept edge's end may be from what it makes superfluous.
DEGREE, RELAXED = 32, 1.2
#: Nodes that a search keeps in view: while the graph is built, and for queries.
BUILD_BEAM, BEAM = 48, 160
EXPANDED = 4
BLOCK = 256


def lifted(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes all equally long.

    Among those, the largest inner product is also the smallest distance.
    """
    lengths = np.einsum("ij,ij->i", vectors, vectors)
    return np.hstack([vectors, np.sqrt(lengths.max(initial=0) - lengths)[:, None]]).astype(np.float32)


def beam_search(vectors: np.ndarray, graph: np.ndarray, entry: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` nodes of largest inner product that are found for each query, best first; -1 where there are fewer.

    The best nodes in view that have not been expanded yet show their
    neighbours, until all nodes in view have.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors)), bool)
    seen[:, entry] = True
    beam = np.full((len(queries), max(width, len(entry))), -1)
    beam[:, : len(entry)] = entry
    score = np.full(beam.shape, -np.inf, np.float32)
    score[:, : len(entry)] = queries @ vectors[entry].T
    closed = beam < 0
    while len(active := np.flatnonzero(~closed.all(axis=1))):
        waiting = np.where(closed[active], -np.inf, score[active])
        chosen = np.argpartition(waiting, -EXPANDED, axis=1)[:, -EXPANDED:]
        usable = np.take_along_axis(waiting, chosen, axis=1) > -np.inf
        closed[active[:, None], chosen] = True
        found = np.where(usable[:, :, None], graph[beam[active[:, None], chosen]], -1)
        for step in range(EXPANDED):
            reached = found[:, step]
            reached[seen[active[:, None], reached]] = -1
            r, c = np.nonzero(reached >= 0)
            seen[active[r], reached[r, c]] = True
        found = found.reshape(len(active), -1)
        r, c = np.nonzero(found >= 0)
        new = np.full(found.shape, -np.inf, np.float32)
        new[r, c] = np.einsum("ij,ij->i", queries[active[r]], vectors[found[r, c]])
        everything = np.hstack([score[active], new])
        best = np.argpartition(everything, -beam.shape[1], axis=1)[:, -beam.shape[1]:]
        score[active] = np.take_along_axis(everything, best, axis=1)
        beam[active] = np.take_along_axis(np.hstack([beam[active], found]), best, axis=1)
        closed[active] = np.take_along_axis(np.hstack([closed[active], found < 0]), best, axis=1)
    order = np.argsort(-score, axis=1, kind="stable")[:, :width]
    return beam[rows, order]


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Choose up to DEGREE edges for each node: the nearest candidate first.

    A chosen one makes those superfluous that are nearer to it, by the factor
    RELAXED, than to the node. -1 marks missing candidates and edges.
    """
    length = np.float32(2) * np.einsum("j,j->", vectors[nodes[0]], vectors[nodes[0]])
    ends = vectors[candidates]
    near = length - 2 * np.einsum("bj,bcj->bc", vectors[nodes], ends)
    between = (length - 2 * ends @ ends.transpose(0, 2, 1)) * RELAXED**2
    near[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    left, rows = near.copy(), np.arange(len(nodes))
    edges = np.full((len(nodes), DEGREE), -1, np.int32)
    for place in range(DEGREE):
        best = left.argmin(axis=1)
        open_ = left[rows, best] < np.inf
        if not open_.any():
            break
        edges[open_, place] = candidates[rows, best][open_]
        left[between[rows, best] <= near] = np.inf
        left[rows, best] = np.inf
    return edges


def build_graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edges of all nodes, and the nodes where searches begin.

    Every node searches the graph as it stands and keeps diverse edges to what
    it finds; those nodes get an edge back, and are pruned when they are full.
    """
    n = len(vectors)
    random = np.random.default_rng(3)
    graph = random.integers(0, n, (n, DEGREE), dtype=np.int32)
    graph[:, DEGREE // 2 :] = -1
    entry = np.argsort(-(vectors @ vectors.mean(axis=0)), kind="stable")[:1]
    order = random.permutation(n)
    for at in range(0, n, BLOCK):
        nodes = order[at : at + BLOCK]
        found = beam_search(vectors, graph, entry, vectors[nodes], BUILD_BEAM)
        graph[nodes] = robust_prune(vectors, nodes, np.hstack([found, graph[nodes]]))
        _link_back(vectors, graph, nodes)
    return graph, entry


def _link_back(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray) -> None:
    """Give the ends of all edges of ``nodes`` an edge back."""
    row, place = np.nonzero(graph[nodes] >= 0)
    ends, origins = graph[nodes[row], place], nodes[row]
    order = np.argsort(ends, kind="stable")
    ends, origins = ends[order], origins[order]
    first = np.flatnonzero(np.diff(ends, prepend=-1))
    count = np.diff(np.append(first, len(ends)))
    number = np.arange(len(ends)) - np.repeat(first, count)
    incoming = np.full((len(first), count.max(initial=0)), -1)
    incoming[np.repeat(np.arange(len(first)), count), number] = origins
    if not len(ends):
        return
    ends = ends[first]
    incoming[(incoming[:, :, None] == graph[ends][:, None, :]).any(axis=2)] = -1
    both = np.hstack([graph[ends], incoming])
    full = (both >= 0).sum(axis=1) > DEGREE
    room = ~full
    packed = np.take_along_axis(both[room], np.argsort(both[room] < 0, axis=1, kind="stable"), axis=1)
    graph[ends[room]] = packed[:, :DEGREE]
    if full.any():
        graph[ends[full]] = robust_prune(vectors, ends[full], both[full])


def _matrix(column: pa.Array, dtype: type = np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _graph_of_shard(table: pa.Table) -> pa.Table:
    vectors = lifted(_matrix(table.column("vector").combine_chunks()))
    graph, entry = build_graph(vectors)
    graph = np.hstack([graph, np.full((len(graph), 1), -1, np.int32)])
    graph[entry, -1] = entry  # an edge to itself marks where searches begin
    edges = pa.ListArray.from_arrays(np.arange(0, graph.size + 1, graph.shape[1], dtype=np.int32), graph.ravel())
    return table.append_column("node", pa.array(np.arange(len(graph)), pa.int32())).append_column("edges", edges)


def build_index(vectors: DataFrame, id_col: str, vector_col: str, same: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A searchable table of all vectors: dims, shard, vector, ids, node and edges.

    Equal vectors are one node, which keeps the ``same`` smallest of their ids.
    Shards hold about ``shard_rows`` nodes each, dealt by a hash of the vector.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    equal = Window.partitionBy("vector").orderBy("id")
    usable = usable_vectors(vectors, id_col, vector_col).withColumn("place", F.row_number().over(equal))
    nodes = work.save(usable.where(F.col("place") <= same).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "nodes")
    shards = 1 + nodes.count() // shard_rows
    dealt = nodes.select(F.size("vector").alias("dims"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"),
                         "vector", "ids")
    return work.save(dealt.groupBy("dims", "shard").applyInArrow(
        _graph_of_shard, "dims int, shard int, vector array<double>, ids array<long>, node int, edges array<int>"), "index")


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector of the rows that can be compared: not null, only finite components, not all zero."""
    vector = F.col(vector_col).cast("array<double>")
    infinite = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & (x < infinite) & (x > -infinite))
    return vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        "id is not null and vector is not null").where(finite & F.exists(vector, lambda x: x != 0))


class _Shard:
    """The nodes of one shard, as they arrive, and searches among them."""

    def __init__(self) -> None:
        self.parts: list[pa.RecordBatch] = []
        self.vectors = None

    def _load(self) -> None:
        nodes = pa.Table.from_batches(self.parts).combine_chunks()
        self.exact = _matrix(nodes.column("vector").combine_chunks())
        graph = _matrix(nodes.column("edges").combine_chunks(), np.int32)
        self.entry, self.graph = np.flatnonzero(graph[:, -1] >= 0), np.ascontiguousarray(graph[:, :-1])
        ids = nodes.column("ids").combine_chunks()
        self.ids, self.first = ids.flatten().to_numpy(), ids.offsets.to_numpy() - ids.offsets[0].as_py()
        self.vectors = lifted(self.exact)

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the query, id and score of up to k neighbours each."""
        if self.vectors is None:
            self._load()
        level = np.hstack([queries, np.zeros((len(queries), 1))]).astype(np.float32)
        found = beam_search(self.vectors, self.graph, self.entry, level, max(BEAM, 2 * k))[:, : 2 * k]
        row, place = np.nonzero(found >= 0)
        node = found[row, place]
        score = (queries[row] * self.exact[node]).sum(axis=1)
        copies = self.first[node + 1] - self.first[node]
        start = np.repeat(self.first[node] - np.append(0, np.cumsum(copies)[:-1]), copies)
        ids = self.ids[start + np.arange(copies.sum())]
        row, score = np.repeat(row, copies), np.repeat(score, copies)
        other = ids != own[row]
        row, score, ids = row[other], score[other], ids[other]
        order = np.lexsort((ids, -score, row))
        row, score, ids = row[order], score[order], ids[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[kept], ids[kept], score[kept]


def _searched(k: int):
    """A function over the nodes of each shard followed by the queries to it."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, shard = None, _Shard()
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("dims", "shard")), batch.column("node").is_null().to_pylist()))
            cuts = [i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]]
            for a, b in zip(cuts, [*cuts[1:], len(keys)]):
                part, (*key, asks) = batch.slice(a, b - a), keys[a]
                if key != current:
                    current, shard = key, _Shard()
                if not asks:
                    shard.parts.append(part)
                elif shard.parts:
                    own = part.column("id").to_numpy()
                    row, ids, score = shard.nearest(_matrix(part.column("vector")), own, k)
                    yield pa.record_batch([own[row], ids, score], ["query_id", "vec_id", "score"])

    return over


def nearest(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest vectors of ``index`` that are found for each query (id, vector), except those of its own id.

    Every shard gets all queries, after its own nodes, and is searched with a
    beam; each gives k rows a query at most, the best of which stay. Scores are
    inner products of the original vectors in double precision. Returns query_id,
    rank, vec_id and score; equal scores are ranked by id.
    """
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    asked = queries.select(F.size("vector").alias("dims"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           "vector", F.lit(None).cast("array<long>").alias("ids"), F.lit(None).cast("int").alias("node"),
                           F.lit(None).cast("array<int>").alias("edges"), "id")
    rows = index.withColumn("id", F.lit(None).cast("long")).unionByName(asked)
    rows = rows.repartition("dims", "shard").sortWithinPartitions("dims", "shard", F.asc_nulls_last("node"))
    found = map_arrow(rows, _searched(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector of the table ``embeddings``."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    queries = usable_vectors(embeddings, "vec_id", "embedding").where("id % 20 = 0")
    return nearest(build_index(embeddings, "vec_id", "embedding", same=21), queries, k=20)
