"""Removing lines that documents share, also when they differ a little."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tally.llm.components import connected_components
from tally.llm.words import WHITE, folding, map_arrow, map_batches, mix, text_bytes, word_hashes
from tally.session import Workspace, read_table

#: Lines are compared in lower case, without punctuation and with all digits alike.
NORMALISED = folding(bytes(b for b in range(128) if not chr(b).isalnum()) + WHITE, digits=True)
#: Similar lines differ in at most one of so many words of the longer one.
WORDS_PER_EDIT = 10
#: Lines of similar length have the same number of blocks; lengths are parted at these numbers of words.
BORDERS = np.unique((9 * 1.25 ** np.arange(120)).astype(np.int64))
#: Most edits between two lines of which the shorter one is below the next border.
_EDITS = (np.append(BORDERS, BORDERS[-1]) - 1) // (WORDS_PER_EDIT - 1)
#: An edit changes at most two blocks. Of so many, one stays the same, or all change in under one of twenty pairs.
BLOCKS = np.minimum(2 * _EDITS + 1, _EDITS + 3)
#: Blocks of fewer words are left out: unlike lines share them by chance, ever more of them in a larger corpus.
BLOCK_WORDS = 3
#: For each byte, its eight bits as the bytes of an integer, so that one addition counts eight bits.
_COUNTERS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).view(np.uint64).ravel()
#: A task remembers so many lines that it need not key again.
REMEMBERED = 1_000_000
#: Words of a line are dealt to the bits of this many integers; a bit says whether their number is odd.
PARITIES = [f"parity{i}" for i in range(4)]


def _split(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words; for each line with words its number, first word, length and a hash of its words in order."""
    words, starts = word_hashes(data, NORMALISED)
    if not len(words):
        return words, starts, starts, starts, words
    line = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)
    first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
    lengths = np.diff(np.append(first, len(words)))
    place = (np.arange(len(words)) - np.repeat(first, lengths)).astype(np.uint64)
    ordered = mix(np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), first))
    return words, line[first], first, lengths, ordered


def _parities(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each line, which of 256 classes of words it has an odd number of. One edit changes at most two of them."""
    bits = np.zeros((len(words), len(PARITIES)), np.uint64)
    bits[np.arange(len(words)), (words >> np.uint64(6)) % np.uint64(len(PARITIES))] = np.uint64(1) << (words & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, first, axis=0) if len(words) else bits


def _lines(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [_split(data) for data in text_bytes(batch.column("text"))]
    ids = np.repeat(batch.column("id").to_numpy(), [len(numbers) for _, numbers, *_ in found])
    numbers, lengths = (np.concatenate([np.empty(0, np.int64), *(x[i] for x in found)]).astype(np.int64) for i in (1, 3))
    content = np.concatenate([np.empty(0, np.uint64), *(x[4] for x in found)])
    parities = np.concatenate([np.empty((0, len(PARITIES)), np.uint64), *(_parities(x[0], x[2]) for x in found)])
    return pa.record_batch([ids, numbers, content.view(np.int64), lengths, *(
        np.ascontiguousarray(column).view(np.int64) for column in parities.T)], ["id", "line", "content", "n", *PARITIES])


def simhashes(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The 64-bit SimHash of each stretch of word hashes: the bits that most of its words have.

    Stretches of over 255 words repeat some; their counts run over, alike for equal stretches.
    """
    sizes, found = np.diff(np.append(starts, len(words))), np.empty((len(starts), 8), np.uint8)
    for column, part in enumerate(words.view(np.uint8).reshape(-1, 8).T):
        counts = np.add.reduceat(_COUNTERS[part], starts).view(np.uint8).reshape(-1, 8)
        found[:, column] = np.packbits(2 * counts.astype(np.int64) > sizes[:, None], axis=1).ravel()
    return found.view(np.uint64).ravel()


def tell_repeats(words: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The word hashes, with a hash of its own for the second, third ... time that a group has a word."""
    named = mix(words ^ mix(groups.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(named)
    named = named[order]
    starts = np.flatnonzero(np.concatenate(([True], named[1:] != named[:-1])))[: len(named)]
    times = np.arange(len(named)) - np.repeat(starts, np.diff(np.append(starts, len(named))))
    again = times > 0
    told, places = words.copy(), order[again]
    told[places] = mix(words[places] + times[again].astype(np.uint64))
    return told


def block_keys(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which similar lines share one, and the number of the line each belongs to.

    The words of a line are dealt to blocks by their hashes, and each block has the
    SimHash of its own words. So an edit changes the blocks of the old and the new
    word only. Lines that may differ in one edit have two blocks instead, their
    first and their last words, of which an edit leaves one as it is. A line just
    above a border also gets the blocks of lines below it.

    A repeated word counts as a new one each time. Otherwise a common word that
    makes up most of a block would be its whole SimHash, shared by unlike lines.
    """
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    own, lower = (np.searchsorted(BORDERS, n, "right") for n in (lengths, lengths - lengths // WORDS_PER_EDIT))
    for level, chosen in (own, own > 0), (lower, (lower > 0) & (lower < own)):
        line = np.flatnonzero(chosen)
        if not len(line):
            continue
        blocks = BLOCKS[level[line]]
        first, of = np.cumsum(blocks) - blocks, np.repeat(np.arange(len(line)), lengths[line])
        said = words[np.repeat(chosen, lengths)]
        once, size = _EDITS[level[line]] == 1, lengths[line]
        half = BORDERS[level[line] - 1] // 2
        at = np.arange(len(said)) - np.repeat(np.cumsum(size) - size, size)
        ends = np.where(at < half[of], 0, np.where(at >= (size - half)[of], 1, 2))
        said = tell_repeats(said, np.where(once[of], 3 * of + ends, 3 * of))
        block = (said >> np.uint64(32)).astype(np.int64) % blocks[of]
        place = first[of] + np.where(once[of], ends, block)
        order = np.argsort(place, kind="stable")
        place = place[order]
        starts = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        of, sizes = of[order[starts]], np.diff(np.append(starts, len(place)))
        block = place[starts] - first[of]
        telling = np.where(once[of], block < 2, sizes >= BLOCK_WORDS)
        number = block * len(BLOCKS) + level[line[of]]
        keys.append(mix(simhashes(said[order], starts) + mix(number.astype(np.uint64) + np.uint64(1)))[telling])
        owners.append(line[of][telling])
    return np.concatenate(keys), np.concatenate(owners)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of each line, but for lines that the task has lately met."""
    met: set[int] = set()
    for batch in batches:
        found = [_split(data) for data in text_bytes(batch.column("text"))]
        words, lengths, contents = (np.concatenate([x[i] for x in found]) for i in (0, 3, 4))
        new = np.zeros(len(contents), bool)
        for i, content in enumerate(contents.tolist()):
            if content not in met:
                met.add(content)
                new[i] = True
        if len(met) > REMEMBERED:
            met.clear()
        keys, owners = block_keys(words[np.repeat(new, lengths.astype(np.int64))], lengths[new].astype(np.int64))
        yield pa.record_batch([x.view(np.int64) for x in (keys, contents[new][owners])], ["key", "content"])


def word_edits(a: list[bytes], b: list[bytes]) -> int:
    """How many words must be put in, left out or replaced to turn ``a`` into ``b``.

    A column of the table of distances is held as the bits of two integers: where
    it rises and where it falls from one word of ``a`` to the next.
    """
    if not a:
        return len(b)
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    every, last, edits = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    rises, falls = every, 0
    for word in b:
        equal = places.get(word, 0)
        level = (((equal & rises) + rises) ^ rises) | equal
        more, less = falls | (every & ~(level | rises)), rises & level
        edits += bool(more & last) - bool(less & last)
        more, less = more << 1 | 1, less << 1
        rises, falls = every & (less | ~(equal | falls | more)), every & more & (equal | falls)
    return edits


def _similar(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pairs of lines that differ in few enough words."""
    kept = []
    for pair in zip(text_bytes(batch.column("said_a")), text_bytes(batch.column("said_b"))):
        a, b = (line.translate(NORMALISED).split() for line in pair)
        kept.append(WORDS_PER_EDIT * word_edits(a, b) <= max(len(a), len(b)))
    return batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def repeated_lines(documents: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All lines to be removed, as (id, line): every occurrence in a group of similar lines but the first.

    Lines with the same normalised words are one content. Contents are similar if
    at most a tenth of the words must be edited to turn one into the other, so
    those under ten words have to be equal. Contents are compared if one of their
    SimHash blocks is the same: first with the smallest that has this block, then
    those still in different groups with each other. Lengths and parities sort out
    pairs that cannot be similar. Some lines of many edits share no block with a
    similar one, and stay; at least nine of ten are found.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    lines = work.save(map_batches(texts, _lines, ", ".join(f"{c} long" for c in ("id", "line", "content", "n", *PARITIES))), "lines")
    contents = work.save(lines.groupBy("content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "line")).alias("first"),
        F.min(F.struct("content", F.col("n").alias("words"), *PARITIES)).alias("own")), "contents")
    # Both uses of the blocks read one shuffle.
    blocks = map_arrow(texts, _blocks, "key long, content long").repartition("key")
    shared = blocks.groupBy("key").agg(F.min("content").alias("hub"), F.max("content").alias("high")).where("hub != high")
    members = work.save(blocks.join(shared.select("key", "hub"), "key").distinct(), "members")

    located = members.select("content").distinct().join(contents, "content")
    wanted = located.groupBy("first.id").agg(F.collect_list(F.struct(
        "content", F.col("first.line").cast("int").alias("line"))).alias("wanted"))
    # Each text is split once for all its lines that are wanted.
    said = F.transform(F.array(F.split("text", "\n")), lambda own: F.transform("wanted", lambda w: F.struct(
        w["content"].alias("content"), F.get(own, w["line"]).alias("said"))))[0]
    read = work.save(texts.join(wanted.hint("shuffle_hash"), "id").select(F.inline(said)), "read")
    most = F.floor(F.greatest("a.words", "b.words") / WORDS_PER_EDIT)
    odd = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in PARITIES)
    close = (F.abs(F.col("a.words") - F.col("b.words")) <= most) & (odd <= 2 * most)

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = candidates = work.save(pairs.select(F.col("a.content").alias("a"), F.col("b.content").alias("b")).distinct(), "pairs")
        for side in "ab":
            pairs = pairs.join(read.select(F.col("content").alias(side), F.col("said").alias(f"said_{side}")), side)
        links = work.save(map_batches(pairs, _similar, "a long, b long"), "similar")
        work.drop(candidates)
        return links

    hubs = contents.select(F.col("content").alias("hub"), F.col("own").alias("b"))
    stars = members.where("content != hub").select("content", "hub").distinct().join(
        contents.select("content", F.col("own").alias("a")), "content")
    links = similar(stars.join(hubs, "hub").where(close))
    groups = connected_components(links, work)

    placed = members.join(groups.withColumnRenamed("node", "content"), "content", "left").withColumn(
        "component", F.coalesce("component", "content"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = work.save(placed.join(mixed.where("low != high").select("key"), "key").join(
        contents.select("content", "own"), "content"), "left")
    work.drop(members)
    a, b = (left.select("key", F.struct("own.*", "component").alias(side)) for side in "ab")
    apart = a.join(b, "key").where(
        close & F.expr("a.content < b.content and a.component != b.component"))
    groups = connected_components(links.union(similar(apart)), work)
    work.drop(left)

    grouped = contents.join(groups, F.col("content") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "content"))
    keepers = grouped.groupBy("component").agg(F.min("first").alias("keep"), F.sum("n").alias("all")).where("all > 1")
    repeats = grouped.join(keepers, "component").select("content", "keep")
    return lines.join(repeats, "content").where(F.struct("id", "line") != F.col("keep")).select("id", "line")


def dedupe_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the lines that an earlier document, or an earlier line, already has in similar words.

    Returns id, text and removed_lines. Of each connected group of similar lines
    the occurrence with the smallest id and line number stays. Lines without words
    are never removed; a null text stays null.
    """
    work = Workspace(documents.sparkSession, "lines")
    gone = repeated_lines(documents, work, id_col, text_col).groupBy(F.col("id").alias(id_col)).agg(
        F.collect_list(F.col("line").cast("int")).alias("gone"))
    rows = documents.select(id_col, F.col(text_col).alias("text")).join(gone.hint("shuffle_hash"), id_col, "left")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    return rows.select(id_col, F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(
        "text"), F.coalesce(F.size("gone"), F.lit(0)).alias("removed_lines"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``documents`` without repeated lines."""
    return dedupe_lines(read_table(spark, tables_dir, "documents"))
