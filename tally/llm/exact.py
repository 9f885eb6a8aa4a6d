"""Exact duplicates, found by comparing lists of chunk identifiers instead of texts."""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from tally.llm.words import map_batches, text_bytes
from tally.session import Workspace, read_table

#: Chunks have 8 KB on average. A cut depends on the 16 bytes before it, so it moves with its surroundings.
SHORTEST, LONGEST, CUT_BITS = 2048, 65536, 13
_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Where the content-defined chunks of a text end."""
    if len(data) <= SHORTEST:
        return [len(data)] if data else []
    cuts, last = [], 0
    for at in range(0, len(data), 1 << 20):
        before = min(at, 15)
        rolled = _GEAR.take(np.frombuffer(data, np.uint8, min(len(data) - at, 1 << 20) + before, at - before))
        for shift in (1, 2, 4, 8):
            rolled[shift:] += rolled[:-shift] << np.uint32(shift)
        ends = np.flatnonzero(rolled[before:] >> np.uint32(32 - CUT_BITS) == 0) + at + 1
        for end in [*ends.tolist(), min(len(data), at + (1 << 20))]:
            while end - last > LONGEST:
                last += LONGEST
                cuts.append(last)
            if end - last >= SHORTEST and end in ends:
                last = end
                cuts.append(end)
    return cuts if last == len(data) else [*cuts, len(data)]


def _chunks(data: bytes) -> list[bytes]:
    ends = cut_points(data)
    return [data[a:b] for a, b in zip([0, *ends], ends)]


def _digest(chunk: bytes, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(chunk, seed) - (1 << 63)


def _verified_seed(texts: DataFrame) -> int:
    """A digest seed under which no two different chunks of ``texts`` share a digest.

    Equal chunks combine inside each task, so a passage repeated in many
    documents crosses the network once per task.
    """
    for seed in count():
        def chunks(batch: pa.RecordBatch, seed: int = seed) -> pa.RecordBatch:
            found = {chunk for data in text_bytes(batch.column("text")) for chunk in _chunks(data)}
            return pa.record_batch([pa.array([_digest(chunk, seed) for chunk in found], pa.int64()),
                                    pa.array(list(found), pa.binary())], ["digest", "chunk"])

        different = map_batches(texts.select("text"), chunks, "digest long, chunk binary").distinct()
        if different.groupBy("digest").count().where("count > 1").isEmpty():
            return seed


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents with identical texts; the one with the largest id stays.

    Returns one row per document: id, keep_id (the id that stays), group_size,
    kept, and text_sha256 (lower-case hex of the UTF-8 text). Null counts as
    empty; nothing is normalised.

    Texts are cut into content-defined chunks. A first pass brings equal chunks
    together and proves that their 64-bit digests identify them; should two
    different chunks collide, it starts again with other digests. Documents are
    then compared by their ordered lists of identifiers, about 8 bytes for 8 KB.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    seed = _verified_seed(texts)

    def recipes(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = list(text_bytes(batch.column("text")))
        return pa.record_batch([batch.column("id"), pa.array([hashlib.sha256(text).hexdigest() for text in data]),
                                pa.array([[_digest(chunk, seed) for chunk in _chunks(text)] for text in data],
                                         pa.list_(pa.int64()))], ["id", "text_sha256", "recipe"])

    work = Workspace(documents.sparkSession, "exact-duplicates")
    listed = work.save(map_batches(texts, recipes, "id long, text_sha256 string, recipe array<long>"), "recipes")
    groups = (listed.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1"))
    keep = F.coalesce("keep_id", "id")
    return listed.join(groups, "recipe", "left").select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep == F.col("id")).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-duplicate groups of the table ``documents``."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
