"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, tables_dir) and works on all that the stage
before it kept; ``run`` stores every stage's result and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.llm import exact, mixing, near, packing, toxicity
from tally.session import Workspace, read_table


def _without(documents: DataFrame, decisions: DataFrame, dropped: str) -> DataFrame:
    """Documents but for those that ``decisions`` marks."""
    gone = decisions.where(dropped).select("doc_id").hint("shuffle_hash")
    return documents.join(gone, "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    grades = read_table(spark, tables_dir, "labels").withColumnRenamed("toxic", "grade")
    return _without(documents, toxicity.score_severity(documents, toxicity.fit_severity(documents, grades)), "rejected")


def drop_exact_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return _without(documents, exact.exact_duplicates(documents), "not kept")


def drop_near_copies(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return _without(documents, near.near_duplicates(documents), "not kept")


def mix_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixing.repeated(documents, mixing.mix(documents, mixing.cycled_weights(documents)))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return packing.pack(documents, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    work = Workspace(spark, "corpus")
    documents = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        documents = work.save(stage(spark, documents, tables_dir), name.replace(" ", "-"))
    return documents
