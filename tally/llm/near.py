"""Near-duplicate documents: MinHash signatures, banding, and verified links."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tally.llm.components import connected_components
from tally.llm.words import map_batches, shingles, text_bytes, word_hashes
from tally.session import Workspace, read_table

BANDS, ROWS = 32, 4
SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: A signature of two sets at SIMILARITY agrees in fewer places with a chance under one in a million.
AGREEMENT = 0.54


def _universal_family(n: int) -> tuple[np.ndarray, np.ndarray]:
    """n hash functions x -> a * x + b over 32-bit words, as columns a and b."""
    random = np.random.default_rng(11)
    return (random.integers(0, 2**31, (n, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            random.integers(0, 2**32, (n, 1), dtype=np.uint32))


FACTORS, TERMS = _universal_family(BANDS * ROWS)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The minimum of every hash function over a set, in blocks that fit the CPU's cache."""
    keys = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 2**32 - 1, np.uint32)
    room = np.empty((len(FACTORS), min(len(keys), 1024)), np.uint32)
    for at in range(0, len(keys), 1024):
        block = keys[at : at + 1024]
        values = np.multiply(FACTORS, block, out=room[:, : len(block)])
        values += TERMS
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _signed(batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes, sets, signatures = [], [], []
    for data in text_bytes(batch.column("text")):
        found = shingles(word_hashes(data)[0], SHINGLE_WORDS)
        sizes.append(len(found))
        sets.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
        signatures.append(signature(found).tobytes() if len(found) else None)
    return pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                            pa.array(signatures, pa.binary())], ["id", "n_shingles", "same_set", "signature"])


def _agreeing(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """Pairs with how many places of their signatures agree, without those that hardly do."""
    if not batch.num_rows:
        return None
    a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1)
            for c in ("signature_a", "signature_b"))
    same = (a == b).sum(axis=1)
    kept = pa.array(same >= AGREEMENT * a.shape[1])
    return pa.record_batch([batch.column("a"), batch.column("b"), pa.array(same, pa.int64())],
                           ["a", "b", "agreement"]).filter(kept)


def _similar(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pairs whose full shingle sets are similar enough."""
    kept = []
    for one, other in zip(text_bytes(batch.column("text_a")), text_bytes(batch.column("text_b"))):
        x, y = (shingles(word_hashes(data)[0], SHINGLE_WORDS) for data in (one, other))
        common = len(np.intersect1d(x, y, assume_unique=True))
        kept.append(100 * common >= round(100 * SIMILARITY) * (len(x) + len(y) - common))
    return batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row per shingle of each text, with the size of its set."""
    sets = [shingles(word_hashes(data)[0], SHINGLE_WORDS) for data in text_bytes(batch.column("text"))]
    sizes = np.array([len(found) for found in sets], np.int64)
    ids = batch.column("id").to_numpy()
    return pa.record_batch([np.repeat(ids, sizes), np.repeat(sizes, sizes),
                            np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)], ["id", "n", "key"])


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Pairs (a, b) with ``column`` of both their rows."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(F.col("id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by 75% or more.

    Words are split at ASCII white space, A-Z in lower case. A text with fewer
    than five words counts as one shingle; one without words (or null) is linked
    with nothing. Returns one row per document: id, n_shingles, component_id (the
    smallest id that links lead to) and kept (whether it is that id).

    Each text is read once for its signature of 128 universal hash minima. Equal
    sets are represented by their smallest id. The minima are cut into 32 bands;
    two sets at 75% share none of them with a chance of 5 in a million. Sets that
    share a band are candidates. Not all pairs of a band are formed: its members
    are compared with the one that shares its bands with the most sets, which is
    the original of a group of edited copies, and afterwards only members that are
    still in different components with each other. Signatures sort out most
    candidates, and full sets decide on the others.
    """
    work = Workspace(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = work.save(map_batches(texts, _signed, "id long, n_shingles long, same_set binary, signature binary"),
                       "signed")
    classes = work.save(signed.where("same_set is not null").groupBy("same_set")
                        .agg(F.min("id").alias("first"), F.count("*").alias("n")), "classes")
    firsts = work.save(signed.select("id", "signature").join(
        classes.select(F.col("first").alias("id")), "id", "left_semi"), "firsts")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.substring("signature", i * (4 * ROWS) + 1, F.lit(4 * ROWS))))
    members = firsts.select("id", F.explode(bands).alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = work.save(members.join(sizes, "band"), "shared")
    involved = work.save(texts.join(shared.select("id").distinct().hint("shuffle_hash"), "id", "left_semi"),
                         "involved")

    def verified(pairs: DataFrame) -> DataFrame:
        return work.save(map_batches(_with_both(pairs.select("a", "b"), involved, "text"), _similar,
                                     "a long, b long"), "verified")

    def agreeing(pairs: DataFrame) -> DataFrame:
        return map_batches(_with_both(pairs, firsts, "signature"), _agreeing, "a long, b long, agreement long")

    # Each set is first compared with the hub that is most like it and with the one that leads the most sets.
    standing = shared.groupBy("id").agg(F.sum("n").alias("standing"))
    hubs = shared.join(standing, "id").groupBy("band").agg(F.max(F.struct("standing", "id"))["id"].alias("hub"))
    stars = work.save(agreeing(shared.join(hubs, "band").where("id != hub").select(
        F.col("id").alias("a"), F.col("hub").alias("b")).distinct()), "stars")
    best = stars.join(standing.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.array_distinct(F.array(
        F.max(F.struct("agreement", "b"))["b"], F.max(F.struct("standing", "b"))["b"])).alias("b"))
    best = best.select("a", F.explode("b").alias("b"))
    links = verified(best)
    labels = connected_components(links, work)

    # Members of one band that are still apart mostly share a widespread passage. Their rarest shingles sort that out.
    apart = _mixed(shared, labels).select("id").distinct()
    rare = work.save(_rarest_shingles(involved.join(apart, "id", "left_semi"), work), "rare")
    smallest = rare.groupBy("key").agg(F.min(F.struct("n", "id", "place")).alias("b"))
    stars = rare.select("key", F.struct("n", "id", "place").alias("a")).join(smallest, "key")
    links = links.union(verified(_may_reach(stars)))
    labels = connected_components(links, work)
    left = _mixed(rare.withColumnRenamed("key", "band"), labels)
    a, b = (left.select("band", F.struct("n", "id", "place", "component").alias(side)) for side in "ab")
    pairs = _may_reach(a.join(b, "band").where("a.id < b.id and a.component != b.component"))
    labels = connected_components(links.union(verified(pairs)), work)
    for table in (firsts, shared, involved, rare):
        work.drop(table)

    named = classes.join(labels, classes["first"] == labels["node"], "left").select(
        "same_set", "n", F.coalesce("component", "first").alias("component_id"))
    named = named.join(signed.select("id", "n_shingles", "same_set"), "same_set", "right")
    component = F.coalesce("component_id", "id")
    return named.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        (component == F.col("id")).alias("kept"))


def _mixed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of bands that hold several components, with their component."""
    placed = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    mixed = (placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("band"))
    return placed.join(mixed, "band")


def _may_reach(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) whose sets can still be similar enough.

    Both sets are sorted alike. If the shared shingle is their first one in
    common, they have at most the shorter rest in common.
    """
    most = 1 + F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    enough = most * (1 + SIMILARITY) >= (F.col("a.n") + F.col("b.n")) * SIMILARITY
    return pairs.where(enough & (F.col("a.id") != F.col("b.id"))).select(
        F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def _rarest_shingles(texts: DataFrame, work: Workspace) -> DataFrame:
    """The rarest quarter of each set and one more: similar sets must share one of these.

    Shingles are ordered by the number of ``texts`` that have them. A text that
    shares only a widespread passage has enough shingles of its own to keep that
    passage out of its rarest quarter.
    """
    sets = work.save(map_batches(texts, _sets, "id long, n long, key long"), "sets")
    spread = sets.groupBy("key").agg(F.count("*").alias("spread")).where("spread > 1")
    own = Window.partitionBy("id")
    place = F.col("n") - F.count("*").over(own) + F.row_number().over(own.orderBy("spread", "key"))
    return (sets.join(spread, "key").withColumn("place", place)
            .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * SIMILARITY) + 1).select("id", "n", "key", "place"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the table ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
