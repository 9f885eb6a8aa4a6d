"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tally.session import Workspace, read_table

#: Documents of a source are ordered in this many groups, of which only one has to be sorted.
GROUPS = 4096
#: Documents above this share of their source are chosen one by one; a source has fewer than 100 of them.
LARGE = 1 / 100
#: Newton steps end when the words of each source are this close to its target.
TOLERANCE = 1e-4
#: Rates are whole numbers if they are this close to one.
ROUNDING = 1e-9


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, total: Column, most: float) -> DataFrame:
    """Share ``total`` words among sources by weight, at most ``most`` times the size of each.

    ``sources`` has source, size and weight. What a source can't take is shared
    among the others, again and again until none is above its limit. One row of
    sums reaches the driver each time.
    """
    limit = F.col("size") * most
    level, before = 0.0, -1
    goal = sources.agg((total * 1.0).alias("goal")).first()["goal"] or 0.0
    while True:
        full = F.col("weight") * level >= limit
        state = sources.agg(F.count_if(full).alias("n"), F.sum(F.when(full, limit)).alias("taken"),
                            F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if state["n"] == before or not state["weight"]:
            return sources.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * level))
        level, before = (goal - (state["taken"] or 0.0)) / state["weight"], state["n"]


def _with_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """``rows`` with what ``facts`` has on their source; null is a source like any other."""
    return rows.join(facts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def _rate(most: float) -> Column:
    """How often a document of ``size`` words is due: the exponential of its source's tilt times its size."""
    return F.when((F.col("target") <= 0) & (F.col("size") > 0), 0.0).otherwise(
        F.least(F.lit(float(most)), F.exp(F.col("tilt") * F.col("size"))))


def source_tilts(sizes: DataFrame, targets: DataFrame, most: float, work: Workspace) -> DataFrame:
    """``targets`` with the ``tilt`` at which the documents of each source have its target of words.

    ``sizes`` has source, size and n, the number of documents of that size. Of all
    rates up to ``most`` that meet the target, exp(tilt * size) are the closest to
    one in entropy. The tilt minimises the convex dual, whose slope is the words at
    these rates less the target. All sources take a Newton step at once, from sums
    over their documents; a step that leaves the range known to hold the minimum is
    replaced by the middle of that range.
    """
    highest = math.log(max(most, 1.0))
    documents = sizes.where("size > 0").groupBy("source").agg(F.sum("n").alias("documents"))
    full = F.col("target") >= F.col("source_size") * most * (1 - ROUNDING)
    state = _with_source(targets.where("target > 0"), documents).select(
        "source", "source_size", "target", F.when(full, highest).otherwise(0.0).alias("tilt"),
        (-F.col("documents") / F.col("target")).alias("low"), F.lit(highest).alias("high"))
    rate, tilt = _rate(most), F.col("tilt")
    words = F.col("n") * F.col("size")
    while True:
        state = work.save(state, "tilts")
        sums = _with_source(sizes.where("size > 0"), state.select("source", "target", "tilt")).groupBy("source").agg(
            F.sum(words * rate).alias("words"),
            F.sum(F.when(rate < most, words * F.col("size") * rate).otherwise(0.0)).alias("slope"))
        found = work.save(_with_source(state, sums), "sums")
        worst = found.agg(F.max(F.abs(F.col("words") / F.col("target") - 1))).first()[0]
        if worst is None or worst <= TOLERANCE:
            return targets.join(state.select(F.col("source").alias("of"), "tilt"), F.col("source").eqNullSafe(F.col("of")),
                                "left").drop("of").withColumn("tilt", F.coalesce("tilt", F.lit(0.0)))
        below = F.col("words") < F.col("target")
        found = found.withColumn("low", F.when(below, tilt).otherwise(F.col("low"))).withColumn(
            "high", F.when(below, F.col("high")).otherwise(tilt))
        # The step is that of the logarithm of the words, which is nearly straight.
        step = tilt - F.log(F.col("words") / F.col("target")) * F.col("words") / F.nullif(F.col("slope"), F.lit(0.0))
        there = F.abs(F.col("words") / F.col("target") - 1) <= TOLERANCE
        state = found.withColumn("tilt", F.when(there, tilt).when((step > F.col("low")) & (step < F.col("high")), step)
                                 .otherwise((F.col("low") + F.col("high")) / 2)).drop("words", "slope")


def mix(documents: DataFrame, weights: DataFrame, total_share: float = 1.5, most: float = 2.0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many copies of each document a mixture takes.

    ``weights`` has source and weight, one row per source; the mixture has
    ``total_share`` times all words, and no source counts more than ``most``
    times. Returns id, size (words), source_size, target (words of its source in
    the mixture), rate and copies. Null is a source like any other; null texts
    have size 0 and stay once. Runs agree, since choices follow from ids and sizes
    alone.

    Rates follow from ``source_tilts``: where a source has to grow, its longer
    documents are repeated first, and where it has to shrink, they go first. The
    whole part of a rate is what the document gets. For the rest, a source's few
    largest documents are chosen one by one, by what their rates have added up to,
    unless the others could then no longer meet the target. Those follow in the order of a number drawn from their ids
    and divided by what is left of their rate, until the target is reached.
    """
    work = Workspace(documents.sparkSession, "mixing")
    sized = work.save(documents.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
                                       word_count(F.col(text_col)).alias("size")), "documents")
    sizes = work.save(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("size"))
    weighed = work.save(_with_source(sources, weights.select("source", "weight")), "sources")
    targets = work.save(source_targets(weighed, total_share * F.sum("size"), most).select(
        "source", F.col("size").alias("source_size"), "target"), "targets")
    tilts = work.save(source_tilts(sizes, targets, most, work), "rates")

    def rated(rows: DataFrame, facts: DataFrame) -> DataFrame:
        rows = _with_source(rows, facts).withColumn("rate", _rate(most))
        rows = rows.withColumn("base", F.floor(F.col("rate") + ROUNDING))
        return rows.withColumn("part", F.greatest(F.col("rate") - F.col("base"), F.lit(0.0)))

    words = F.col("n") * F.col("size")
    due = rated(sizes, tilts).groupBy("source").agg(
        (F.first("target") - F.sum(words * F.col("base"))).alias("due"),
        F.sum(F.when(F.col("part") > ROUNDING, words).otherwise(0)).alias("spare"))
    is_large = F.col("size") > F.col("source_size") * LARGE
    large = rated(sized, tilts).where(is_large).groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("size", "id", "part")), asc=False).alias("all"))
    start = F.struct(F.lit(0.0).alias("owed"), F.col("due").alias("left"), F.col("spare").cast("double").alias("spare"),
                     F.array().cast("array<bigint>").alias("ids"))

    def choose(state: Column, document: Column) -> Column:
        size, open_ = document["size"], document["part"] > ROUNDING
        owed = state["owed"] + size * document["part"]
        spare = state["spare"] - F.when(open_, size).otherwise(0)
        excess, missing = F.greatest(size - state["left"], F.lit(0.0)), F.greatest(state["left"] - spare, F.lit(0.0))
        takes = open_ & ((excess < missing) | ((excess == missing) & (owed * 2 >= size)))
        words = F.when(takes, size).otherwise(0)
        return F.struct((owed - words).alias("owed"), (state["left"] - words).alias("left"), spare.alias("spare"),
                        F.when(takes, F.array_append(state["ids"], document["id"])).otherwise(state["ids"]).alias("ids"))

    facts = _with_source(tilts, due).join(large.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left")
    facts = facts.withColumn("chosen", F.aggregate("all", start, choose)).select(
        "source", "source_size", "target", "tilt", "chosen.ids", F.coalesce("chosen.left", "due").alias("left"))
    facts = work.save(facts, "facts")

    drawn = (F.pmod(F.xxhash64("id"), F.lit(1 << 52)) + 1) / float(1 << 52)
    turn = F.when(F.col("part") > ROUNDING, drawn / F.col("part"))
    group = F.floor(GROUPS * turn / (1 + turn))
    small = rated(sized, facts).where(~is_large & (F.col("size") > 0)).withColumn("turn", turn).where(
        "turn is not null").withColumn("group", group)
    groups = small.groupBy("source", "group").agg(F.sum("size").alias("words"), F.first("left").alias("left"))
    in_order = Window.partitionBy("source").orderBy("group")
    last = groups.withColumn("sum", F.sum("words").over(in_order)).where("sum > left").groupBy("source").agg(
        F.min(F.struct("group", (F.col("sum") - F.col("words")).alias("before"))).alias("last"))
    running = Window.partitionBy("source").orderBy("turn", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The document that reaches what is due, and whether it is taken itself; without one, all are.
    ends = (_with_source(small, last).where("group = last.group").withColumn("sum", F.sum("size").over(running))
            .withColumn("over", F.col("last.before") + F.col("sum") - F.col("left")).where("over > 0")
            .groupBy(F.col("source").alias("of")).agg(
                F.min(F.struct("turn", "id", (F.col("over") * 2 <= F.col("size")).alias("taken"))).alias("end")))
    facts = work.save(facts.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"), "ends")

    extra = F.when(F.col("size") == 0, False).when(is_large, F.array_contains("ids", F.col("id"))).otherwise(
        turn.isNotNull() & (F.col("end").isNull() | (F.struct(turn.alias("turn"), "id") < F.struct("end.turn", "end.id")) |
                            (F.col("end.taken") & (F.col("id") == F.col("end.id")))))
    return rated(sized, facts).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "rate",
        (F.col("base") + F.coalesce(extra, F.lit(False)).cast("int")).cast("int").alias("copies"))


def cycled_weights(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                   source_col: str = "source") -> DataFrame:
    """Weights given to the sources in turn, by code point, null last; one row per source is ranked."""
    names = documents.select(F.col(source_col).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    return names.select("source", F.get(cycle, F.pmod(place, F.lit(len(weights)))).alias("weight"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` a mixture with weights 5, 2, 1 takes."""
    documents = read_table(spark, tables_dir, "documents")
    return mix(documents, cycled_weights(documents)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def repeated(documents: DataFrame, copies: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``documents``, each as often as ``copies`` (of ``mix``) says."""
    times = "_".join(["copies", *documents.columns])  # no column has this name
    taken = copies.where("copies > 0").select(id_col, F.col("copies").alias(times)).hint("shuffle_hash")
    return documents.join(taken, id_col).select(*documents.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(
        times)).drop(times)
