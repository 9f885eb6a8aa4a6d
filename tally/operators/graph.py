"""Iterative graph algorithms over edge DataFrames.

Each round is a join of the edges with a per-node table followed by an
aggregation; the per-node table is checkpointed to the shared checkpoint
folder every round, which cuts the lineage and lets a lost executor resume
from the last round instead of from the start. Aggregations combine partial
results inside each task, so a node with a large share of all edges does not
land whole in one task; adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tally.session import checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _checkpoint_observed(df: DataFrame, metric) -> tuple[DataFrame, object]:
    """Checkpoint ``df`` and return one aggregate over it, computed by the same job."""
    obs = Observation()
    saved = _checkpoint(df.observe(obs, metric.alias("m")))
    return saved, obs.get["m"]


def pagerank(arcs: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 2.5e-5,
             max_rounds: int = 500) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly.

    ``arcs`` holds distinct (src, dst) pairs with src != dst; ``nodes`` holds
    every node once in column ``node``. Returns (node, rank), ranks summing to 1.

    The teleport and dangling terms add the same amount ``a`` to every node,
    so the ranks are ``a * y`` with ``y = 1 + d * P^T y`` and ``a = 1 / sum(y)``.
    ``y`` is the sum of the deltas ``δ0 = 1``, ``δk+1 = d * P^T δk``; only
    nodes with a non-zero delta take part in a round, so on a near-acyclic
    citation graph the frontier empties after a few rounds. Each remaining
    term is bounded by ``|δk|_1 / (1 - d)``; rounds stop once that bound is
    below ``tolerance``. Since every ``y`` is at least 1, this bounds the
    relative error of every rank by about ``2 * tolerance``.
    """
    out_degree = arcs.groupBy("src").agg((F.lit(1.0) / F.count(F.lit(1))).alias("w"))
    weighted = _checkpoint(arcs.join(out_degree, "src"))
    delta = _checkpoint(nodes.select("node", F.lit(1.0).alias("delta")))
    parts = [delta]
    for _ in range(max_rounds):
        spread = (weighted.join(delta.withColumnRenamed("node", "src"), "src")
                  .groupBy(F.col("dst").alias("node"))
                  .agg((F.sum(F.col("w") * F.col("delta")) * damping).alias("delta")))
        delta, mass = _checkpoint_observed(spread.where(F.col("delta") > 0), F.sum("delta"))
        parts.append(delta)
        if mass is None or mass / (1.0 - damping) < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_rounds} rounds")
    y = reduce(DataFrame.unionAll, parts).groupBy("node").agg(F.sum("delta").alias("y"))
    total = y.select(F.sum("y")).scalar()
    return y.select("node", (F.col("y") / total).alias("rank"))


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Weakly connected components, each labelled by its smallest node.

    ``edges`` holds (src, dst) pairs in either direction; ``nodes`` every node
    once in ``node``. Min-label propagation with pointer jumping: each round a
    node takes the smallest label among itself and its neighbours, then the
    label of that label. Labels only fall and stop when no label changes;
    every component then carries its minimum node. Returns (node, component).
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adjacency = _checkpoint(both.where(F.col("src") != F.col("dst")).distinct())
    labels = _checkpoint(nodes.select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        heard = (adjacency.join(labels.withColumnRenamed("node", "src"), "src")
                 .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("heard")))
        lowest = (labels.join(heard, "node", "left")
                  .select("node", F.col("label").alias("old"),
                          F.least("label", F.coalesce("heard", "label")).alias("label")))
        parent = lowest.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = (lowest.join(parent, "label", "left")
                  .select("node", "old", F.least(F.col("label"), F.coalesce("grand", "label")).alias("label")))
        changed_rows = F.count(F.when(F.col("label") != F.col("old"), 1))
        jumped, changed = _checkpoint_observed(jumped, changed_rows)
        labels = jumped.select("node", "label")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def two_hop_reach(arcs: DataFrame) -> DataFrame:
    """For each node p with an incoming arc: direct = distinct q with q->p;
    reach2 = distinct q != p with q->p or q->m->p.

    ``arcs`` holds distinct (src, dst) pairs with src != dst. Every two-step
    path is formed once by joining arcs on their middle node, then pairs are
    made distinct; counts per target are combined inside each task.
    """
    first = arcs.select(F.col("src").alias("q"), F.col("dst").alias("m"))
    second = arcs.select(F.col("src").alias("m"), F.col("dst").alias("p"))
    two = first.join(second, "m").select("q", "p").where(F.col("q") != F.col("p"))
    one = arcs.select(F.col("src").alias("q"), F.col("dst").alias("p"))
    reach = one.unionAll(two).distinct().groupBy("p").agg(F.count(F.lit(1)).alias("reach2"))
    direct = one.groupBy("p").agg(F.count(F.lit(1)).alias("direct"))
    return direct.join(reach, "p").select(F.col("p").alias("patent"), "direct", "reach2")


def rank_quantiles(values: DataFrame, col: str, probabilities, accuracy: int, out: str) -> DataFrame:
    """Approximate quantiles of one column as rows (p, out); rank error <= 1/accuracy."""
    qs = values.agg(F.percentile_approx(col, list(probabilities), accuracy).alias("q"))
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return qs.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("q").alias(out))).alias("z")).select(
        F.col("z.p").alias("p"), F.col(f"z.{out}").cast("bigint").alias(out))
