"""Packing tokenised documents into sequences of fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tally.llm.words import map_arrow
from tally.session import Workspace, read_table

SEQUENCE = 4096
#: Tokens are remembered for the last so many different words, and for as many before them.
REMEMBERED_WORDS = 300_000
#: Unknown words are encoded this many at a time, with a mark between them.
JOINED_WORDS, BETWEEN = 200, "|"
#: Texts are encoded in batches of about this many bytes, each different word of a batch being looked up once.
ENCODED_BYTES = 4 << 20
#: A mark after a letter is a word of its own, or each word would come with every mark. An apostrophe may begin an ending.
_CLOSED = r"([a-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"


class WordTokenizer:
    """Token ids of texts, each different word being encoded once.

    For tokenizers that lower-case, drop white space, split letters from
    punctuation, and leave words of the letters a to z as they are. Ids are
    32-bit little-endian integers in a byte string.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_file(path)
        #: For words of plain letters, which need no normalising.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.between, = self._ids(self.tokenizer, [BETWEEN])[0]

    @staticmethod
    def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        return [np.array(encoded.ids, "<u4") for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        recalled = {word: self.before[word] for word in words & self.before.keys()}
        self.known |= recalled
        plain, mixed, others = [], [], []
        for word in words - recalled.keys():
            (plain if word.isascii() and word.isalpha() else others if BETWEEN in word else mixed).append(word)
        for tokenizer, chosen in (self.plain, plain), (self.tokenizer, mixed):
            groups = [chosen[at : at + JOINED_WORDS] for at in range(0, len(chosen), JOINED_WORDS)]
            for group, ids in zip(groups, self._ids(tokenizer, [f" {BETWEEN} ".join(group) for group in groups])):
                ends = np.flatnonzero(ids == self.between) * 4
                data = ids.tobytes()
                for word, start, end in zip(group, [0, *(ends + 4).tolist()], [*ends.tolist(), len(data)]):
                    self.known[word] = data[start:end]
        self.known.update(zip(others, (ids.tobytes() for ids in self._ids(self.tokenizer, others))))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; a null has none. Texts that spell out a special token are encoded as they are."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.before = {}, self.known
        texts = pc.fill_null(texts, "")
        marked = pa.array(np.zeros(len(texts), bool))
        for mark in self.marks:
            marked = pc.or_(marked, pc.match_substring(texts, mark))
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(
            pc.ascii_lower(pc.if_else(marked, "", texts)), _CLOSED, r"\1 \2"))
        words = split.values.dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(set(different) - self.known.keys())
        ids = pa.array([self.known[word] for word in different], pa.binary())
        found = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), b"")
        whole = self._ids(self.tokenizer, texts.filter(marked).to_pylist())
        return pc.replace_with_mask(found, marked, pa.array([ids.tobytes() for ids in whole], pa.binary()))


def gathered(batches: Iterator[pa.RecordBatch], size: int = ENCODED_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, each closed once it has ``size`` bytes."""
    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield pa.concat_batches(held)
            held, total = [], 0
    if held:
        yield pa.concat_batches(held)


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, which keeps its words from task to task."""
    return WordTokenizer(path)


def tokenized(documents: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Token ids of each document, closed by ``end_id``, and its place among those of the same task.

    Returns id, part (the task), start (tokens before it in that task), tokens
    and ids (32-bit little-endian).
    """
    end = np.array([end_id], "<u4").tobytes()

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, total = word_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch in gathered(batches):
            ids = pc.binary_join_element_wise(words.encode(batch.column("text")), end, b"")
            sizes = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            starts = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.record_batch([batch.column("id"), pa.array(np.full(len(ids), part)), pa.array(starts),
                                   pa.array(sizes), ids],
                                  ["id", "part", "start", "tokens", "ids"])

    return map_arrow(documents, over, "id long, part long, start long, tokens long, ids binary")


def pack(documents: DataFrame, tokenizer_path: str, end_id: int = 2, length: int = SEQUENCE,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join all documents into one run of tokens and cut it every ``length`` tokens.

    Null texts count as empty and give the end token only. Returns one row per
    piece of a document: id, start (tokens of the document before it), length,
    doc_tokens, sequence_id, offset (where it starts in its sequence) and ids
    (32-bit little-endian). All sequences but the last are full.

    Texts are tokenised once, into a table that also has each document's place
    within its task. Running sums over the tasks' totals then give every document
    its place in the whole, from which its pieces follow without a shuffle. The
    only rows brought together are the totals, one per task.
    """
    work = Workspace(documents.sparkSession, "packing")
    table = work.save(tokenized(documents.select(F.col(id_col).cast("long").alias("id"),
                                                 F.col(text_col).alias("text")), tokenizer_path, end_id), "tokens")
    totals = table.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    # A part has at least one file of the table, so this side is small beside it.
    placed = table.join(F.broadcast(bases), "part").withColumn("begin", F.col("base") + F.col("start"))
    first, last = (F.floor(at / length).cast("long") for at in (
        F.col("begin"), F.col("begin") + F.col("tokens") - 1))
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(first, last)))
    since = F.greatest(F.col("sequence_id") * length, F.col("begin"))
    until = F.least((F.col("sequence_id") + 1) * length, F.col("begin") + F.col("tokens"))
    pieces = pieces.withColumns({"from": since - F.col("begin"), "length": until - since})
    return pieces.select(
        F.col("id").alias(id_col), F.col("from").alias("start"), "length", F.col("tokens").alias("doc_tokens"),
        "sequence_id", (since - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (F.col("from") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of the table ``documents`` in sequences of 4096 tokens, with a checksum of their ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
