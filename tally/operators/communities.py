"""Communities of a graph by modularity, optimised in rounds of joins and aggregations."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import Workspace


def _both_ways(pairs: DataFrame) -> DataFrame:
    """(u, v, w) in both directions, from one row per pair (low, high, w)."""
    ways = F.array(F.struct(F.col("low").alias("u"), F.col("high").alias("v")), F.struct(F.col("high").alias("u"), F.col("low").alias("v")))
    return pairs.select(F.explode(F.array_distinct(ways)).alias("way"), "w").select("way.u", "way.v", "w")


def merged(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The graph whose nodes are the groups; what lies inside a group leads from it to itself.

    ``edges`` holds (u, v, w) in both directions, ``labels`` (node, label) for every node.
    """
    labels = labels.select("node", "label")
    # One direction tells all; inside a group both count.
    placed = edges.where("u <= v").join(labels.toDF("u", "from"), "u").join(labels.toDF("v", "to"), "v")
    w = F.when((F.col("from") == F.col("to")) & (F.col("u") != F.col("v")), 2 * F.col("w")).otherwise(F.col("w"))
    return _both_ways(placed.groupBy(F.least("from", "to").alias("low"), F.greatest("from", "to").alias("high")).agg(F.sum(w).alias("w")))


def _inside(groups: DataFrame) -> float:
    """The modularity of a graph's nodes, each taken as a group."""
    sums = groups.groupBy("u").agg(F.sum("w").alias("total"), F.sum(F.when(F.col("u") == F.col("v"), F.col("w")).otherwise(0.0)).alias("inside"))
    whole = sums.agg(F.sum("total"), F.sum("inside"), F.sum(F.col("total") * F.col("total"))).first()
    return whole[1] / whole[0] - whole[2] / whole[0] ** 2 if whole[0] else 0.0


def modularity(edges: DataFrame, labels: DataFrame) -> float:
    """How much more of the edges' weight lies inside groups than by chance, -0.5 to 1.

    ``edges`` holds (u, v, w) in both directions, ``labels`` (node, label) for every node.
    """
    return _inside(merged(edges, labels))


def _moved(edges: DataFrame, state: DataFrame, weight: float, turn: int) -> DataFrame:
    """One round: half of the nodes go to the neighbouring group that they gain most by.

    ``state`` holds (node, degree, label, total), the last being the degrees of
    the label's group. Were all nodes to move at once, neighbours would only
    change places. So only edges of nodes whose turn it is are looked at.
    """
    def has_turn(node: str) -> Column:
        return F.pmod(F.xxhash64(node, F.lit(turn)), F.lit(2)) == 0

    def gain(w: Column, others: Column) -> Column:
        return F.round(w - F.col("degree") * others / weight, 9)

    around = state.select(F.col("node").alias("v"), F.col("label").alias("group"), F.col("total").alias("reached"))
    linked = edges.where(has_turn("u") & (F.col("u") != F.col("v"))).join(around, "v").select(F.col("u").alias("node"), "group", "reached", "w")
    offers = state.where(has_turn("node")).join(linked, "node", "left").groupBy("node", "degree", "label", "total", "group", "reached").agg(
        F.sum("w").alias("w"))
    own = F.col("group") == F.col("label")
    offered = gain(F.col("w"), F.col("reached") - F.when(own, F.col("degree")).otherwise(0.0))
    best = offers.groupBy("node", "degree", "label", "total").agg(
        F.max(F.struct(offered.alias("gain"), (-F.col("group")).alias("group"))).alias("best"), F.max(F.when(own, offered)).alias("linked"))
    stays = F.coalesce("linked", gain(F.lit(0.0), F.col("total") - F.col("degree")))
    moves = F.coalesce(F.col("best.gain") > stays, F.lit(False))
    return best.select("node", "degree", F.when(moves, -F.col("best.group")).otherwise(F.col("label")).alias("label"), moves.alias("moves")).union(
        state.where(~has_turn("node")).select("node", "degree", "label", F.lit(False)))


def communities(arcs: DataFrame, rounds: int = 8, settled: float = 0.01, least_gain: float = 0.005) -> tuple[DataFrame, float]:
    """Group the nodes of a graph so that most arcs stay inside groups: (node, label), and the modularity.

    ``arcs`` holds distinct (src, dst) pairs with src != dst; their direction
    doesn't matter. Nodes start alone and move to neighbouring groups, for at
    most ``rounds`` rounds or until less than the share ``settled`` moves. The
    groups then become the nodes of a smaller graph, and so on until a level adds
    less than ``least_gain``. A group is named by its smallest node.

    The edges of a level are dealt to tasks once, by the node they lead to, and
    kept on disk like that. A round then only sends the groups found there to the
    nodes whose turn it is. Rounds are saved as tables, whose true size Spark
    knows when it plans the next one.
    """
    spark = arcs.sparkSession
    work = Workspace(spark, "communities")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def dealt(rows: DataFrame, key: str) -> DataFrame:
        return rows.repartition(tasks, key).persist(StorageLevel.DISK_ONLY)

    edges = work.save(_both_ways(arcs.groupBy(F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")).agg(
        F.count("*").cast("double").alias("w"))), "edges")
    weight = edges.agg(F.sum("w")).first()[0]
    if not weight:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("label")), 0.0
    labels, reached = None, _inside(edges)
    while True:
        links = dealt(edges, "v")
        state = links.groupBy(F.col("v").alias("node")).agg(F.sum("w").alias("degree")).select(
            "node", "degree", F.col("node").alias("label"), F.col("degree").alias("total")).persist(StorageLevel.DISK_ONLY)
        size = state.count()
        for turn in range(rounds):
            moved = work.save(_moved(links, state, weight, turn), "state")
            state.unpersist()
            if turn == rounds - 1 or moved.where("moves").count() < settled * size:
                break
            totals = moved.groupBy("label").agg(F.sum("degree").alias("total"))
            state = dealt(moved.join(totals, "label").select("node", "degree", "label", "total"), "node")
        links.unpersist()
        step = moved.select("node", "label")
        better = step if labels is None else labels.join(step.toDF("label", "next"), "label").select("node", F.col("next").alias("label"))
        better = work.save(better, "labels")
        edges = work.save(merged(edges, step), "edges")
        now = _inside(edges)
        if now > reached:
            labels = better
        elif labels is None:
            labels = step.select("node", F.col("node").alias("label"))
        if now < reached + least_gain:
            break
        reached = now
    names = labels.groupBy("label").agg(F.min("node").alias("name"))
    return labels.join(names, "label").select("node", F.col("name").alias("label")), max(now, reached)
