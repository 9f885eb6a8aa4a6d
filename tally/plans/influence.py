"""How patents relate through citations: co-citation, communities, spread over classes, disruption."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.guards import require_positive_k
from tally.operators.communities import communities
from tally.operators.topk import top_k_per_group
from tally.plans.citations import CITATION_EDGES_SQL, citation_edges
from tally.plans.patents import PATENT_RECORDS_SQL, patent_records
from tally.session import materialize, read_table

#: Pairs of a longer citation list are formed in blocks of this many patents against the whole list.
LIST_BLOCK = 500
#: A task forms about this many pairs, few enough to be counted in memory.
TASK_PAIRS = 1_000_000


def citation_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (citing, cited) pairs of different patents."""
    edges = citation_edges(read_table(spark, tables_dir, "citation_lines"))
    return edges.where("citing != cited").select("citing", "cited").distinct()


def cited_together(arcs: DataFrame, block: int = LIST_BLOCK, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """How many patents cite both: (a, b, a_citers, b_citers, together) for every pair a < b with any.

    Citers are counted before pairs are formed, so the much larger table of
    pairs is only summed. A long citation list is cut into blocks, each of which
    meets the whole list, so that no task forms all pairs of one. Tasks are dealt
    by the number of pairs: the lists themselves are small, and would be put into
    few tasks, whose pairs would have to be counted on disk.

    Two patents are cited together at most as often as the rarer one is cited.
    Pairs with a patent that has a single citer occur once, so they are not
    shuffled to be counted.
    """
    citers = arcs.groupBy("cited").agg(F.count("*").alias("citers"))
    lists = arcs.groupBy("citing").agg(F.count("*").alias("length")).where("length > 1")
    rows = materialize(arcs.sparkSession, arcs.join(citers, "cited").join(lists, "citing"))
    tasks = math.ceil((rows.agg(F.sum("length")).first()[0] or 1) / 2 / task_pairs)
    blocks = F.ceil(F.col("length") / block)
    a = rows.select("citing", F.pmod(F.xxhash64("cited"), blocks).alias("block"), F.col("cited").alias("a"), F.col("citers").alias("a_citers"))
    b = rows.select("citing", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("cited").alias("b"), F.col("citers").alias("b_citers"))
    a, b = (side.repartition(tasks, "citing", "block") for side in (a, b))
    pairs = a.join(b, ["citing", "block"]).where("a < b")
    columns, once = ["a", "b", "a_citers", "b_citers"], F.least("a_citers", "b_citers") == 1
    counted = pairs.where(~once).groupBy(*columns).agg(F.count("*").alias("together"))
    return counted.unionByName(pairs.where(once).select(*columns, F.lit(1).cast("bigint").alias("together")))


def related_patents(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """For each cited patent, the k patents most often cited together with it.

    similarity is the number of patents citing both, divided by the number
    citing at least one of the two; ties go to the larger number, then the
    smaller patent.
    """
    require_positive_k(k)
    pairs = cited_together(citation_arcs(spark, tables_dir))
    similarity = F.col("together") / (F.col("a_citers") + F.col("b_citers") - F.col("together"))
    ways = F.array(F.struct(F.col("a").alias("patent"), F.col("b").alias("related")), F.struct(F.col("b").alias("patent"), F.col("a").alias("related")))
    both = pairs.select(F.explode(ways).alias("way"), "together", similarity.alias("similarity")).select("way.*", "together", "similarity")
    order = [F.col("similarity").desc(), F.col("together").desc(), F.col("related")]
    return top_k_per_group(both, "patent", order, k).select("patent", "rank", "related", "together", "similarity")


def citation_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of patents that cite each other far more than they cite outsiders.

    One row per patent that cites or is cited by another: patent, community (its
    smallest patent), members (patents in it) and modularity (of the whole
    grouping: 0 is no better than chance, from about 0.3 groups are distinct).
    """
    arcs = citation_arcs(spark, tables_dir).toDF("src", "dst")
    labels, reached = communities(arcs)
    labels = materialize(spark, labels)
    sizes = labels.groupBy("label").agg(F.count("*").alias("members"))
    return labels.join(sizes, "label").select(F.col("node").alias("patent"), F.col("label").alias("community"), "members",
                                              F.lit(reached).alias("modularity"))


def _spread(arcs: DataFrame, patent: str, classes: DataFrame, other: str, count: str, measure: str) -> DataFrame:
    """Per ``patent``, the arcs whose ``other`` end has a class, and 1 minus the squared shares of the classes."""
    shares = (arcs.join(classes.withColumnRenamed("patent_id", other), other).groupBy(F.col(patent).alias("patent"), "tech_class")
              .agg(F.count("*").alias("n")))
    n, squares = F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n"))
    return shares.groupBy("patent").agg(n.alias(count), (1 - squares / (n.cast("double") * n)).alias(measure))


def generality_originality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How widely each patent's citations spread over technology classes.

    generality looks at the classes of the patents citing it, originality at
    those of the patents it cites: 0 if all are of one class, close to 1 if they
    are many and even. Only citations whose other end has a record count;
    patents without any are left out.
    """
    arcs = materialize(spark, citation_arcs(spark, tables_dir))
    classes = materialize(spark, patent_records(read_table(spark, tables_dir, "patent_lines")).select("patent_id", "tech_class"))
    received = _spread(arcs, "cited", classes, "citing", "received", "generality")
    made = _spread(arcs, "citing", classes, "cited", "made", "originality")
    return received.join(made, "patent", "full").select(
        "patent", F.coalesce("received", F.lit(0)).alias("received"), "generality", F.coalesce("made", F.lit(0)).alias("made"), "originality")


def citation_disruption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether later patents cite a patent instead of its references, or along with them.

    disruption is 1 if none of its citers cites any of its references, and -1 if
    all do; null without references.
    """
    arcs = materialize(spark, citation_arcs(spark, tables_dir))
    citers = arcs.groupBy(F.col("cited").alias("patent")).agg(F.count("*").alias("citers"))
    referring = arcs.select(F.col("citing").alias("patent")).distinct().withColumn("refers", F.lit(True))
    # A citer is consolidating if one of the patents it cites cites another one that it cites as well.
    step = arcs.toDF("patent", "reference").join(arcs.toDF("citer", "patent"), "patent").select("citer", "reference", "patent")
    both = step.join(arcs.toDF("citer", "reference"), ["citer", "reference"], "left_semi").select("patent", "citer").distinct()
    consolidating = both.groupBy("patent").agg(F.count("*").alias("consolidating"))
    n, c = F.col("citers"), F.coalesce("consolidating", F.lit(0))
    return (citers.join(consolidating, "patent", "left").join(referring, "patent", "left")
            .select("patent", "citers", c.alias("consolidating"), F.when(F.col("refers"), (n - 2 * c) / n).alias("disruption")))


# Reference SQL (DuckDB dialect) over the raw tables, stating what the jobs above return.

_ARCS_SQL = f"SELECT DISTINCT citing, cited FROM ({CITATION_EDGES_SQL}) WHERE citing <> cited"

RELATED_PATENTS_SQL = f"""
WITH a AS ({_ARCS_SQL}), d AS (SELECT cited, count(*) AS n FROM a GROUP BY cited),
t AS (SELECT x.cited AS patent, y.cited AS related, count(*) AS together
      FROM a x JOIN a y ON x.citing = y.citing AND x.cited <> y.cited GROUP BY 1, 2),
s AS (SELECT patent, related, together, together / (p.n + q.n - together) AS similarity
      FROM t JOIN d p ON p.cited = patent JOIN d q ON q.cited = related),
r AS (SELECT patent, CAST(row_number() OVER (PARTITION BY patent ORDER BY similarity DESC, together DESC, related) AS INTEGER) AS rank,
        related, together, similarity FROM s)
SELECT * FROM r WHERE rank <= 5
"""

GENERALITY_ORIGINALITY_SQL = f"""
WITH a AS ({_ARCS_SQL}), p AS (SELECT patent_id, tech_class FROM ({PATENT_RECORDS_SQL})),
r AS (SELECT cited AS patent, tech_class, count(*) AS n FROM a JOIN p ON citing = patent_id GROUP BY ALL),
m AS (SELECT citing AS patent, tech_class, count(*) AS n FROM a JOIN p ON cited = patent_id GROUP BY ALL),
g AS (SELECT patent, CAST(sum(n) AS BIGINT) AS received, 1 - sum(n * n) / (sum(n) * sum(n)) AS generality FROM r GROUP BY patent),
o AS (SELECT patent, CAST(sum(n) AS BIGINT) AS made, 1 - sum(n * n) / (sum(n) * sum(n)) AS originality FROM m GROUP BY patent)
SELECT patent, coalesce(received, 0) AS received, generality, coalesce(made, 0) AS made, originality
FROM g FULL JOIN o USING (patent)
"""

CITATION_DISRUPTION_SQL = f"""
WITH a AS ({_ARCS_SQL}),
c AS (SELECT cited AS patent, citing AS citer, EXISTS (SELECT 1 FROM a r JOIN a s ON r.cited = s.cited
        WHERE r.citing = x.cited AND s.citing = x.citing) AS follows FROM a x)
SELECT patent, count(*) AS citers, count(*) FILTER (WHERE follows) AS consolidating,
  CASE WHEN patent IN (SELECT citing FROM a) THEN (count(*) - 2 * count(*) FILTER (WHERE follows)) / count(*) END AS disruption
FROM c GROUP BY patent
"""
