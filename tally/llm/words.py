"""Vectorised hashing of words and shingles, used inside Arrow-batched tasks.

Texts are handled as UTF-8 bytes in numpy arrays. A byte table says which bytes
separate words and how the others are folded, so all words of a text are hashed
in a few array operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = 32
WHITE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Texts are hashed in stretches of about this many bytes, cut at separators.
STRETCH = 1 << 16
BATCH_ROWS = 100
_RANDOM = np.random.default_rng(7)
_SYMBOL = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_ORDER = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Powers of an odd base modulo 2**64, and their inverses.
_POWER, _INVERSE = (np.cumprod(np.full(STRETCH + 1, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64)))


def folding(separators: bytes = WHITE, digits: bool = False) -> bytes:
    """A byte table: A-Z to lower case, separators to a space, digits to 0 if asked."""
    table = bytearray(range(256))
    table[65:91] = bytes(range(97, 123))
    if digits:
        table[48:58] = b"0" * 10
    for byte in separators:
        table[byte] = SPACE
    return bytes(table)


#: Lower-cases A-Z and splits at ASCII white space only.
PLAIN = folding()
#: Also splits at ASCII punctuation, so that "word," and "word" are one word.
LETTERS = folding(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text; a null gives none."""
    return (value or b"" for value in column.cast(pa.binary()).to_pylist())


def _stretches(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Cut folded bytes at separators, so that no piece is much longer than STRETCH or splits a word."""
    at = 0
    while len(data) - at > STRETCH:
        end = data.rfind(b" ", at, at + STRETCH) + 1 or data.find(b" ", at + STRETCH) + 1 or len(data)
        yield at, data[at:end]
        at = end
    yield at, data[at:]


def _hash_stretch(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(symbols) + 2, bool)
    np.not_equal(symbols, SPACE, out=inside[1:-1])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if len(symbols) > STRETCH:  # one word, longer than the tables of powers
        words = [hashlib.blake2b(data[a:b], digest_size=8).digest() for a, b in zip(starts, ends)]
        return np.frombuffer(b"".join(words), np.uint64), starts
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(_SYMBOL.take(symbols) * _POWER[: len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _INVERSE[starts]), starts


def word_hashes(data: bytes, table: bytes = PLAIN) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the byte offset where the word starts."""
    parts = [(at, *_hash_stretch(piece)) for at, piece in _stretches(data.translate(table))]
    if len(parts) == 1:
        return parts[0][1:]
    return np.concatenate([h for _, h, _ in parts]), np.concatenate([at + starts for at, _, starts in parts])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of runs of ``size`` words.

    Fewer words count as one run; without words there is none.
    """
    if not len(words):
        return words
    size = min(size, len(words))
    runs = len(words) - size + 1
    total = np.full(runs, size, np.uint64)
    for i in range(size):
        total += words[i : i + runs] * _ORDER[i]
    return distinct(mix(total))


def map_arrow(df: DataFrame, over: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``df.mapInArrow``, with texts in smaller batches than Spark's default of 10,000 rows.

    The setting belongs to the session and stays; one made by the user is kept.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if df.sparkSession.conf.get(setting) == "10000":
        df.sparkSession.conf.set(setting, str(BATCH_ROWS))
    return df.mapInArrow(over, schema)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``df`` with each Arrow batch replaced by what ``function`` makes of it."""

    def over(batches):
        for batch in batches:
            made = function(batch)
            if made is not None:
                yield made

    return map_arrow(df, over, schema)
