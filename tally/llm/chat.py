"""Conversations as training texts, with token masks for the assistant's turns."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import AddedToken, Tokenizer, processors

from tally.llm.words import map_batches

#: A turn is [INST]role[/INST]text</s>.
OPEN, CLOSE, STOP = "[INST]", "[/INST]", "</s>"
MARKS = (OPEN, CLOSE, STOP)
#: A control string in a text gets a backslash after its first character; one that has some gets one more.
_ESCAPE = re.compile(r"([\[<])(\\*)(?=/?INST\]|/s>|\|endoftext\|>)")
_UNESCAPE = re.compile(r"([\[<])\\(\\*)(?=/?INST\]|/s>|\|endoftext\|>)")
_TURN = re.compile(re.escape(OPEN) + "(.*?)" + re.escape(CLOSE) + "(.*?)" + re.escape(STOP), re.DOTALL)


def escape(text: str) -> str:
    """A text without control strings, from which ``unescape`` gives the original."""
    return _ESCAPE.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def render(turns: list[tuple[str, str]], trained_role: str) -> tuple[str, np.ndarray]:
    """The formatted conversation, and where the texts of ``trained_role`` start and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{escape(role)}{CLOSE}", escape(text)
        if role == trained_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, STOP]
        at += len(head) + len(body) + len(STOP)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def load_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer that never joins a mark with its surroundings."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in MARKS])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def format_conversations(conversations: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation, from rows (conv_id, turn, role, text).

    Returns conv_id, formatted, token_ids, loss_mask (1 for tokens to learn from)
    and loss_spans: the stretches of ``formatted``, in code points, that the
    masked tokens cover, one for each turn of ``trained_role`` with any text.
    Turns are ordered by turn, then role and text; nulls come first and count as
    empty, and repeated rows are repeated turns. A conversation becomes one row, so
    its turns have to fit into one task together.

    The whole conversation is encoded once, with the offsets of its tokens. Both
    the tokens and the turns are in order, so a binary search finds the tokens of
    each turn.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-(2**62))).alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    whole = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    loaded: list[Tokenizer] = []

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not loaded:
            loaded.append(load_tokenizer(tokenizer_path))
        texts, ids, masks, covered = [], [], [], []
        for rows in batch.column("turns").to_pylist():
            text, spans = render([(row["role"], row["text"]) for row in rows], trained_role)
            encoded = loaded[0].encode(text, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
            spans = spans[spans[:, 0] < spans[:, 1]]
            first, last = np.searchsorted(ends, spans[:, 0], "right"), np.searchsorted(starts, spans[:, 1], "left")
            mask = np.zeros(len(starts) + 1, np.int8)
            np.add.at(mask, first, 1)
            np.add.at(mask, last, -1)
            texts.append(text)
            ids.append(encoded.ids)
            masks.append(np.cumsum(mask, dtype=np.int8)[:-1])
            covered.append([{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(first, last)])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.record_batch([batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(ids, pa.list_(pa.int32())),
                                pa.array(masks, pa.list_(pa.int8())), pa.array(covered, pa.list_(span))],
                               ["conv_id", "formatted", "token_ids", "loss_mask", "loss_spans"])

    return map_batches(whole, over, "conv_id long, formatted string, token_ids array<int>, loss_mask array<tinyint>, "
                                    "loss_spans array<struct<start:long,end:long>>")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations say, read back from them.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break
    per turn), loss_chars and loss_sha256 (of the unescaped text under the loss
    mask) and formatted_chars.
    """
    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
            turns = parse(text)
            learned = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
            said = "".join(f"{role}\n{own}\n" for role, own in turns)
            rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.record_batch([batch.column("conv_id"), *(pa.array([row[i] for row in rows], kind)
                                                           for i, kind in enumerate(kinds))],
                               ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return map_batches(formatted.select("conv_id", "formatted", "loss_spans"), over,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")
