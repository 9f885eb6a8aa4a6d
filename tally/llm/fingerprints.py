"""Fingerprints of texts that show how much two versions have in common."""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tally.llm.words import map_arrow

#: Paragraphs end at line breaks and sentence ends; long ones are cut every so many words.
PARAGRAPH = re.compile(r"[^\n.!?]+[\n.!?]*|[\n.!?]+")
LONGEST_WORDS = 8
#: Cells of a stored fingerprint; a comparison that can't be read from so many starts again with four times as many.
CELLS = 24
PLACES = 3
_FACTORS = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9]], np.uint64)
_THIRDS = np.arange(PLACES, dtype=np.uint64)[:, None]


def paragraph_digests(text: str) -> np.ndarray:
    """A 64-bit digest of each paragraph; the n-th repeat of a paragraph has its own."""
    seen: dict[str, int] = {}
    digests = []
    for found in PARAGRAPH.findall(text):
        words = found.split(" ")
        for at in range(0, len(words), LONGEST_WORDS):
            part = " ".join(words[at : at + LONGEST_WORDS])
            seen[part] = seen.get(part, 0) + 1
            digests.append(xxhash.xxh3_64_intdigest(f"{seen[part]} {part}".encode()))
    return np.array(digests, np.uint64)


def _check(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)


def _cells(keys: np.ndarray, size: int) -> np.ndarray:
    """The cells of all keys in the first third of the table, then those in the second and the last."""
    third = np.uint64(size // PLACES)
    return (((keys * _FACTORS) >> np.uint64(33)) % third + _THIRDS * third).astype(np.intp).ravel()


class Sketch:
    """An invertible Bloom lookup table: cells with a count, keys and checks combined by exclusive or."""

    def __init__(self, keys: np.ndarray, size: int = CELLS):
        self.counts, self.keys, self.checks = np.zeros(size, np.int64), np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        if len(keys):
            self._put(keys, np.ones(len(keys), np.int64))

    def _put(self, keys: np.ndarray, signs: np.ndarray) -> None:
        at = _cells(keys, len(self.counts))
        np.add.at(self.counts, at, np.concatenate((signs,) * PLACES))
        np.bitwise_xor.at(self.keys, at, np.concatenate((keys,) * PLACES))
        np.bitwise_xor.at(self.checks, at, np.concatenate((_check(keys),) * PLACES))

    def minus(self, other: Sketch) -> Sketch:
        """What the two tables don't have in common."""
        left = Sketch(np.empty(0, np.uint64), len(self.counts))
        left.counts, left.keys, left.checks = (self.counts - other.counts, self.keys ^ other.keys,
                                               self.checks ^ other.checks)
        return left

    def estimate(self) -> float:
        """About how many keys the table holds, from how much the counts of its cells vary."""
        third, surplus = len(self.counts) / PLACES, self.counts.sum() / PLACES
        return max(0.0, (np.square(self.counts).sum() / PLACES - surplus**2 / third) / (1 - 1 / third))

    def peel(self) -> tuple[np.ndarray, np.ndarray] | None:
        """The keys only in the first and only in the second table, or None if there are too many to tell."""
        found: tuple[list, list] = ([], [])
        while True:
            single = np.flatnonzero((np.abs(self.counts) == 1) & (self.checks == _check(self.keys)))
            if not len(single):
                empty = not (self.counts.any() or self.keys.any() or self.checks.any())
                return tuple(np.array(side, np.uint64) for side in found) if empty else None
            keys, first = np.unique(self.keys[single], return_index=True)
            signs = self.counts[single][first]
            for side, sign in zip(found, (1, -1)):
                side.extend(keys[signs == sign])
            if len(found[0]) + len(found[1]) > 2 * len(self.counts):
                return None
            self._put(keys, -signs)

    def text(self) -> str:
        """The table as base64, 14 bytes a cell; counts and checks keep their lower 16 and 32 bits."""
        return base64.b64encode(self.counts.astype("<u2").tobytes() + self.keys.astype("<u8").tobytes()
                                + self.checks.astype("<u4").tobytes()).decode()


def difference(a: np.ndarray, b: np.ndarray, left: Sketch | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The digests only in a and only in b, peeled from tables that grow until it succeeds.

    ``left`` is what two tables made before don't have in common, if there are any.
    """
    left = left or Sketch(a).minus(Sketch(b))
    while True:
        size, expected = len(left.counts), left.estimate()
        if expected <= size and (found := left.peel()) is not None:
            return found
        size = PLACES * int(max(4 * size, 2 * expected) / PLACES + 1)
        left = Sketch(a, size).minus(Sketch(b, size))


def likeness(a: np.ndarray, b: np.ndarray, left: Sketch | None = None) -> float:
    """The share of the paragraphs of both texts that they have in common; 1 for two empty texts."""
    if not len(a) and not len(b):
        return 1.0
    return 1 - sum(map(len, difference(a, b, left))) / (len(a) + len(b))


def compare_versions(versions: DataFrame, base: str, others: list[str]) -> DataFrame:
    """Fingerprint the text in column ``base`` and those in ``others``, and compare them.

    Adds fingerprint_<column> for every one of them and near_<column> (0 to 1) for
    the others; the text columns themselves are not returned. Null counts as
    empty. Equal texts have equal fingerprints. Each fingerprint has 24 cells,
    which suffice to recover about 18 paragraphs that differ; for more, larger
    tables are made from the texts, so the likeness is exact whatever the number.
    """
    texts = [base, *others]
    kept = [name for name in versions.columns if name not in texts]
    added = [f"fingerprint_{name} string" for name in texts] + [f"near_{name} double" for name in others]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in versions.schema if f.name in kept), *added])

    def over(batches):
        for batch in batches:
            digests = {name: [paragraph_digests(text or "") for text in batch.column(name).to_pylist()]
                       for name in texts}
            tables = {name: [Sketch(keys) for keys in digests[name]] for name in texts}
            columns = [pa.array([table.text() for table in tables[name]], pa.string()) for name in texts]
            columns += [pa.array([likeness(a, b, x.minus(y)) for a, b, x, y in zip(
                digests[base], digests[name], tables[base], tables[name])], pa.float64()) for name in others]
            yield pa.record_batch([*(batch.column(name) for name in kept), *columns],
                                  [*kept, *(entry.split(" ")[0] for entry in added)])

    return map_arrow(versions.select(*kept, *texts), over, schema)
