"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tally.session import Workspace


def _least_neighbour(arcs: DataFrame) -> DataFrame:
    """Each arc (u, v) with the smallest of u and all its neighbours as ``low``."""
    least = arcs.groupBy("u").agg(F.min("v").alias("low"))
    return arcs.join(least, "u").withColumn("low", F.least("u", "low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = links.union(links.select("v", "u"))
    return (_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    near = _least_neighbour(links)
    return (near.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
            .where("u != v").distinct())


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Label nodes with the smallest node of their component.

    ``links`` has two integer columns; order, repeats, self-links and nulls do
    not matter. Returns (node, component) for every node that is not the
    smallest of its component; nodes without links and smallest nodes are their
    own component. Each step only needs minima per node, which combine before
    the shuffle, and joins that adaptive execution can split, so a component may
    hold any share of all nodes. Steps repeat until the links stay the same,
    about log(nodes) times; each is saved, and the one before it deleted.
    """
    a, b = (F.col(c).cast("long") for c in links.columns)
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    links, before = work.save(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.col("v") % 1000003)).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        stars = work.save(_small_star(_large_star(links)), "links")
        work.drop(links)
        links, before = stars, state
