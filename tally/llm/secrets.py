"""Finding credentials: known notations, and formats inferred from them."""

from __future__ import annotations

import re
from collections import defaultdict
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tally.llm.words import map_batches
from tally.session import Workspace, read_table

ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")
#: What can hold an assigned secret; texts without any of these are not searched for one.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Strings that are scored, whole and in parts: characters of the alphabet of credentials.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
#: These belong to credentials, but also part them from names, paths and hosts.
SEPARATORS = "=/."
PIECE = re.compile(r"[^=/.]{12,}")
LEAST_LENGTH = 12
#: Automata are inferred from at most this many credentials of a kind, those that hash lowest.
EXAMPLES = 1000
END = ""
#: Chance given to a symbol that no example has at that point.
UNSEEN = 1e-4
SLACK = 0.2


class Automaton:
    """A probabilistic automaton: states with counts of what follows, and where it leads."""

    def __init__(self, examples: list[str]):
        self.counts: list[dict[str, int]] = [defaultdict(int)]
        self.next: list[dict[str, int]] = [{}]
        for text in examples:
            state = 0
            for symbol in text:
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.counts.append(defaultdict(int))
                    self.next.append({})
                state = self.next[state][symbol]
            self.counts[state][END] += 1

    def _compatible(self, a: int, b: int, certainty: float) -> bool:
        """Whether two states, and those they lead to, may have the same chances (Hoeffding's bound)."""
        stack = [(a, b)]
        while stack:
            a, b = stack.pop()
            n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
            bound = sqrt(0.5 * log(2 / certainty)) * (1 / sqrt(n) + 1 / sqrt(m))
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a].get(symbol, 0) / n - self.counts[b].get(symbol, 0) / m) > bound:
                    return False
            stack += [(self.next[a][x], self.next[b][x]) for x in self.next[a].keys() & self.next[b].keys()
                      if self.next[a][x] != self.next[b][x]]
        return True

    def _distance(self, a: int, b: int) -> float:
        """How much the chances of what follows differ between two states."""
        n, m = sum(self.counts[a].values()), sum(self.counts[b].values())
        return sum(abs(self.counts[a].get(x, 0) / n - self.counts[b].get(x, 0) / m)
                   for x in self.counts[a].keys() | self.counts[b].keys())

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and those it leads to."""
        stack = [(into, tree)]
        while stack:
            into, tree = stack.pop()
            for symbol, n in self.counts[tree].items():
                self.counts[into][symbol] += n
            for symbol, child in self.next[tree].items():
                if symbol in self.next[into]:
                    stack.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def merge(self, certainty: float = 0.05) -> Automaton:
        """Merge each state of the prefix tree with the closest settled state it is compatible with, or settle it."""
        settled = [0]
        while True:
            open_arcs = [(state, symbol, child) for state in settled for symbol, child in self.next[state].items()
                         if child not in settled]
            if not open_arcs:
                return self
            state, symbol, child = max(open_arcs, key=lambda arc: (sum(self.counts[arc[2]].values()), -arc[2]))
            alike = [other for other in settled if self._compatible(other, child, certainty)]
            if alike:
                closest = min(alike, key=lambda other: self._distance(other, child))
                self.next[state][symbol] = closest
                self._fold(closest, child)
            else:
                settled.append(child)

    def _log_chance(self, state: int, symbol: str) -> float:
        counts = self.counts[state]
        n = sum(counts.values())
        return log(max(counts.get(symbol, 0) / n, UNSEEN)) if n else log(UNSEEN)

    def log_likelihood(self, text: str) -> float:
        """Mean logarithm of the chance of each symbol, the end included."""
        state, total = 0, 0.0
        for symbol in [*text, END]:
            total += self._log_chance(state, symbol)
            state = self.next[state].get(symbol, 0)
        return total / (len(text) + 1)

    def reach(self, text: str, start: int, ends: set[int], limit: float) -> int:
        """The last of ``ends`` up to which ``text`` from ``start`` is as likely as ``limit``; 0 if there is none."""
        state, total, found = 0, 0.0, 0
        for at in range(start, len(text) + 1):
            if at in ends and at - start >= LEAST_LENGTH and (
                    total + self._log_chance(state, END)) / (at - start + 1) >= limit:
                found = at
            # Even if all that follows were certain, the mean would stay under the limit.
            if at == len(text) or total < limit * (len(text) - start + 1):
                break
            total += self._log_chance(state, text[at])
            state = self.next[state].get(text[at], 0)
        return found


def formatted_parts(text: str, formats: list[tuple[Automaton, float]], ordinary: Automaton | None) -> list[tuple[int, int]]:
    """Where ``text``, or parts of it between separators, have one of the formats: the first and longest, without overlaps.

    Words are as likely as random letters in a format that takes any letter, so a
    part without a digit must also be likelier there than among ``ordinary`` strings.
    """
    ends = {i for i in range(1, len(text) + 1) if i == len(text) or text[i] in SEPARATORS or text[i - 1] in SEPARATORS}
    starts = [0, *(i for i in range(1, len(text) - LEAST_LENGTH + 1) if text[i - 1] in SEPARATORS and text[i] != text[i - 1])]
    found, free = [], 0
    for start in starts:
        if start < free:
            continue
        reached = 0
        for automaton, limit in formats:
            end = automaton.reach(text, start, ends, limit)
            part = text[start:end]
            if end > reached and (ordinary is None or any("0" <= c <= "9" for c in part)
                                  or automaton.log_likelihood(part) > ordinary.log_likelihood(part)):
                reached = end
        if reached:
            found.append((start, reached))
            free = reached
    return found


def known_spans(text: str) -> list[tuple[int, str, int, str]]:
    """Credentials in known notations: start, kind, end and the secret itself, in order."""
    found = []
    folded = text.lower()
    if any(name in folded for name in NAMES):
        found += [(m.start(), "assign", m.end(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end(), m[0]) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), "hex", m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


SPAN = "struct<kind:string,start:long,end:long,secret:string>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string())]))


def _candidates(text: str, spans: list[tuple[int, str, int, str]]) -> list[tuple[int, int]]:
    """Strings to be scored; of one that holds a known credential, the other pieces between separators."""
    def free(start: int, end: int) -> bool:
        return not any(a < end and start < b for a, _, b, _ in spans)

    found = []
    for m in CANDIDATE.finditer(text):
        if free(*m.span()):
            found.append(m.span())
        else:
            found += [piece.span() for piece in PIECE.finditer(text, *m.span()) if free(*piece.span())]
    return found


def _scan(batch: pa.RecordBatch) -> pa.RecordBatch:
    known, candidates = [], []
    for text in batch.column("text").to_pylist():
        spans = known_spans(text or "")
        known.append([{"kind": kind, "start": start, "end": end, "secret": secret} for start, kind, end, secret in spans])
        candidates.append([{"kind": "format", "start": start, "end": end, "secret": text[start:end]}
                           for start, end in _candidates(text or "", spans)])
    return pa.record_batch([batch.column("id"), pa.array(known, _SPAN), pa.array(candidates, _SPAN)],
                           ["id", "known", "candidates"])


def _examples(strings: DataFrame, most: int) -> list[str]:
    """At most ``most`` different secrets, those that hash lowest."""
    rows = strings.select("secret").distinct().orderBy(F.xxhash64("secret"), "secret").limit(most).collect()
    return [row["secret"] for row in rows]


def infer_formats(credentials: DataFrame, examples: int = EXAMPLES) -> list[tuple[Automaton, float]]:
    """An automaton for each kind in ``credentials`` (kind, secret), and the likelihood that its strings reach.

    At most ``examples`` different secrets of each kind are used. The limit is a
    little under what all the secrets reach that were held back from the inference.
    """
    formats = []
    for kind in KINDS:
        secrets = _examples(credentials.where(F.col("kind") == kind), examples)
        if len(secrets) < 20:
            continue
        held_back, used = secrets[::5], [s for i, s in enumerate(secrets) if i % 5]
        automaton = Automaton(used).merge()
        formats.append((automaton, min(map(automaton.log_likelihood, held_back)) - SLACK))
    return formats


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials in each text: id and spans (kind, start, end, secret), in code points, end exclusive.

    Known notations are assigned secrets ("assign"), access keys ("access") and
    long hexadecimal strings ("hex"). They serve as labelled examples: for each
    kind a prefix tree is built and its statistically compatible states are
    merged, which gives a probabilistic automaton of the format. Every other
    string that could be a credential is scored by all automata, whole and from
    and to each = / and . in it, and added as "format" if one of them finds it as
    likely as its own examples. Nulls are empty texts. Kinds with under 20 different examples give no automaton.
    """
    work = Workspace(documents.sparkSession, "secrets")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scanned = work.save(map_batches(texts, _scan, f"id long, known array<{SPAN}>, candidates array<{SPAN}>"), "scanned")
    formats = infer_formats(scanned.select(F.explode("known").alias("span")).select("span.kind", "span.secret"))
    words = _examples(scanned.select(F.explode("candidates.secret").alias("secret")).where(
        ~F.col("secret").rlike("[0-9]")), EXAMPLES) if formats else []
    ordinary = Automaton(words).merge() if len(words) >= 20 else None

    def parts(candidate: dict) -> list[dict]:
        at, text = candidate["start"], candidate["secret"]
        return [{"kind": "format", "start": at + start, "end": at + end, "secret": text[start:end]}
                for start, end in formatted_parts(text, formats, ordinary)]

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [sorted([*known, *(part for c in candidates for part in parts(c))], key=lambda span: span["start"])
                 for known, candidates in zip(batch.column("known").to_pylist(), batch.column("candidates").to_pylist())]
        return pa.record_batch([batch.column("id"), pa.array(spans, _SPAN)], ["id", "spans"])

    return map_batches(scanned, judge, f"id long, spans array<{SPAN}>").withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in the table ``documents``: counts, a digest of those in known notations, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "format")
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(known), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
