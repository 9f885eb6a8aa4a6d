"""Collocations: phrases whose words keep company, counted with weighted acyclic automata.

An automaton reads phrases word by word; the weight of a state is how often the
phrase that leads to it occurs. Tasks build one for every stretch of text and
range of phrases, automata of one range are united, and parts of phrases are
looked up by joining the united weights.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tally.llm.words import distinct, folding, map_arrow, mix, word_hashes
from tally.session import Workspace, read_table

#: Fewer than 2**21 different words fit into this many bytes, so three of them fit into one 64-bit number.
STRETCH = 4_000_000
#: Texts waiting in one task, and the text whose phrases one range takes, in bytes.
WAITING, RANGE = 12_000_000, 8_000_000
SPACE, BREAK = b" ", b"\n"
_FOLD = folding(b"\t").translate(bytes.maketrans(b".,;:!?\x0b\x0c\r", BREAK * 9))
_GAP = re.compile(rb"[ \n]")
AUTOMATON = "lang string, part int, words binary, starts int, labels array<int>, arcs array<int>, weights array<int>"


def tokens(data: bytes) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of folded bytes, and the number of breaks before each."""
    symbols = np.frombuffer(data, np.uint8)
    breaks = symbols == BREAK[0]
    inside = np.zeros(len(symbols) + 2, bool)
    np.not_equal(symbols, SPACE[0], out=inside[1:-1])
    inside[1:-1] &= ~breaks
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(symbols[inside[1:-1]])])
    return words, np.cumsum(breaks, dtype=np.int32)[starts]


def stretches(text: bytes) -> Iterator[tuple[bytes, int]]:
    """Cut a long text at breaks, or else between words.

    A stretch that continues a piece begins with the last two words before it;
    the number says how many words are such a repetition.
    """
    carried = lead = 0
    while len(text) - carried > STRETCH:
        end = text.rfind(BREAK, carried, carried + STRETCH) + 1
        broken = end > 0
        if not broken:
            end = text.rfind(SPACE, carried, carried + STRETCH) + 1
        if not end:  # one word of that length
            gap = _GAP.search(text, carried + STRETCH)
            end = gap.start() if gap else len(text)
        yield text[:end], lead
        last = [] if broken else text[:end].rsplit(BREAK, 1)[-1].rsplit(None, 2)[-2:]
        text = b"".join(word + SPACE for word in last) + text[end:]
        carried, lead = sum(map(len, last)) + len(last), len(last)
    yield text, lead


def _keys(a: np.ndarray, b: np.ndarray, c: np.ndarray, base: int) -> np.ndarray:
    """One number for each phrase, in the order of its words."""
    prefix = a.astype(np.int64) * base + b
    if base >= 1 << 21:
        prefix = np.unique(prefix, return_inverse=True)[1]
    return prefix * base + c


def _split(phrases: tuple[np.ndarray, ...], weights: np.ndarray) -> tuple:
    """The automaton of sorted phrases: a state is new where its prefix differs from the phrase before.

    Word 0 ends a phrase. States are listed by depth. Returns the number of
    states after one word, then the last word, the number of arcs that leave
    (for the first two depths), and the weight of every state.
    """
    a, b, c = phrases
    first = np.append(True, a[1:] != a[:-1])
    second = (b > 0) & (first | np.append(True, b[1:] != b[:-1]))
    third = c > 0
    arcs = [np.bincount(np.cumsum(outer)[inner] - 1, minlength=outer.sum()) for outer, inner in ((first, second), (second, third))]
    return (int(first.sum()), np.concatenate([a[first], b[second], c[third]]), np.concatenate(arcs), np.concatenate(
        [np.where(b[first] == 0, weights[first], 0), np.where(c[second] == 0, weights[second], 0), weights[third]]))


def _phrases(starts: int, labels: np.ndarray, arcs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All phrases that an automaton accepts, as three rows of words, and their weights."""
    seconds = int(arcs[:starts].sum())
    a, b, c = np.split(labels, [starts, starts + seconds])
    parent = np.repeat(np.arange(starts), arcs[:starts])
    grand = np.repeat(np.arange(seconds), arcs[starts:])
    none = np.zeros(len(labels), labels.dtype)
    phrases = np.stack([np.concatenate([a, a[parent], a[parent][grand]]), np.concatenate([none[:starts], b, b[grand]]),
                        np.concatenate([none[: starts + seconds], c])])
    return phrases[:, weights > 0], weights[weights > 0]


def automata(data: bytes, lead: int, parts: int) -> Iterator[tuple]:
    """Count all phrases of one to three words, and build an automaton for each range of them.

    Ranges are those of the hashed first two words. What follows them is spread
    over a thousandth of all ranges, so that a prefix with very many
    continuations fills none.
    """
    words, piece = tokens(data)
    coded = words.dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int64) + 1
    base = len(coded.dictionary) + 1
    pairs, triples = piece[:-1] == piece[1:], piece[:-2] == piece[2:]
    pairs[: max(lead - 1, 0)] = False
    keys, weights = np.unique(np.concatenate([
        ids[lead:] * base * base, ((ids[:-1] * base + ids[1:]) * base)[pairs],
        ((ids[:-2] * base + ids[1:-1]) * base + ids[2:])[triples]]), return_counts=True)
    if not len(keys):
        return
    phrases = np.stack([keys // (base * base), keys // base % base, keys % base])
    hashes = np.append(np.uint64(0), word_hashes(SPACE.join(coded.dictionary.to_pylist()))[0])
    a, b, c = (hashes[row] for row in phrases)
    part = (mix(a * np.uint64(3) + b) + c % np.uint64(1 + parts // 1000)) % np.uint64(parts)
    order = np.argsort(part, kind="stable")
    part, local = part[order], np.zeros(base, np.int32)
    cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    for chosen in np.split(order, cuts[1:]):
        own = phrases[:, chosen]
        used = distinct(own.ravel())
        used = used[used > 0]
        local[used] = np.arange(1, len(used) + 1)
        yield (int(part[cuts[0]]), SPACE.join(coded.dictionary.take(pa.array(used - 1)).to_pylist()),
               *_split(tuple(local[own]), weights[chosen]))
        cuts = cuts[1:]


def _counted(texts: DataFrame, parts: int) -> DataFrame:
    """Automata of all texts, one row for each stretch and range."""

    def built(lang: str, data: bytes, lead: int = 0) -> Iterator[pa.RecordBatch]:
        rows = list(automata(data, lead, parts))
        if rows:
            part, words, starts, *lists = zip(*rows)
            yield pa.record_batch([pa.array([lang] * len(rows)), pa.array(part, pa.int32()), pa.array(words, pa.binary()),
                                   pa.array(starts, pa.int32()), *(pa.array(x, pa.list_(pa.int32())) for x in lists)],
                                  ["lang", "part", "words", "starts", "labels", "arcs", "weights"])

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = defaultdict(list), defaultdict(int)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                text = text.translate(_FOLD)
                if size[lang] + len(text) >= STRETCH or sum(size.values()) > WAITING:
                    most = lang if size[lang] + len(text) >= STRETCH else max(size, key=size.get)
                    yield from built(most, BREAK.join(waiting.pop(most, [])))
                    del size[most]
                if len(text) >= STRETCH:
                    for stretch, lead in stretches(text):
                        yield from built(lang, stretch, lead)
                else:
                    waiting[lang].append(text)
                    size[lang] += len(text) + 1
        for lang, texts in waiting.items():
            yield from built(lang, BREAK.join(texts))

    return map_arrow(texts, over, AUTOMATON)


def _united(least: int):
    """A function that unites the automata of one range; phrases below ``least`` go, and a row without words counts all."""

    def unite(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words = table.column("words").to_pylist()
        coded = tokens(SPACE.join(words))[0].dictionary_encode()
        places = np.append(np.int32(0), coded.indices.to_numpy() + np.int32(1))
        phrases, weights, before = [], [], 0
        for data, starts, *lists in zip(words, *(table.column(c) for c in ("starts", "labels", "arcs", "weights"))):
            found, weight = _phrases(starts.as_py(), *(x.values.to_numpy() for x in lists))
            phrases.append(places[np.where(found > 0, found + before, 0)])
            weights.append(weight)
            before += data.count(SPACE) + 1
        phrases, weights = np.concatenate(phrases, axis=1), np.concatenate(weights).astype(np.int64)
        keys = _keys(*phrases, len(coded.dictionary) + 1)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sums, phrases = np.add.reduceat(weights[order], first), phrases[:, order[first]]
        total = int(sums[phrases[1] == 0].sum())
        phrases, sums = phrases[:, sums >= least], sums[sums >= least]
        texts = pc.binary_join_element_wise(*(coded.dictionary.take(pa.array(row - 1, mask=row == 0)) for row in phrases),
                                            SPACE, null_handling="skip").cast(pa.string())
        size = (phrases > 0).sum(axis=0)
        return pa.table([pa.array([key[0].as_py()] * (len(texts) + 1), pa.string()), pa.concat_arrays([texts, pa.array([""])]),
                         pa.array([*size.tolist(), 0], pa.int32()), pa.array([*sums.tolist(), total], pa.int64())],
                        ["lang", "phrase", "size", "n"])

    return unite


def phrase_counts(documents: DataFrame, least: int = 10, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """How often each phrase of one to three words occurs in each language: lang, phrase, size, n.

    Phrases that occur fewer than ``least`` times are left out; the rows with
    size 0 add up to the number of all words.
    """
    texts = documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                             F.col(text_col).alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    counted = _counted(texts, 1 + size // RANGE)
    return counted.groupBy("lang", "part").applyInArrow(_united(least), "lang string, phrase string, size int, n long")


def collocations(documents: DataFrame, least: int = 10, top: int = 2000, absorbed: int = 50,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two or three words in each language whose words belong together.

    A-Z count as lower case; ``. , ; : ! ?`` and line breaks end a piece, which
    no phrase crosses; spaces and tabs part words. A phrase with a occurrences
    (at least ``least``), cut into parts with l and r, scores
    floor(1000000 * a * a / (l * r)) at its worst cut. It is left out if a longer
    phrase around it has ``absorbed`` percent of its occurrences or more.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    Null texts count as empty, a null language as ``und``; languages without such
    phrases have no rows.
    """
    work = Workspace(documents.sparkSession, "collocations")
    counts = work.save(phrase_counts(documents, least, text_col, lang_col), "counts")
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    found = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.split("phrase", " ").alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = found.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
                       part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    for side, name in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * wide["a"] * wide["a"], wide["l"] * wide["r"])
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select("lang", "phrase", "cut.*"))

    inner = found.where("size = 3").select("lang", "a", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed * F.col("a")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the table ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
