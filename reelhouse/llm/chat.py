"""Conversations as token ids with a loss mask, put together from separately encoded parts.

A turn becomes ``[INST] role [/INST] text </s>``, where the three control strings are ids
of their own, beyond the vocabulary, and role and text are encoded apart.  Text can
therefore never turn into a control id.  Control strings that occur inside a text are also
escaped, by one backslash after their first character, so that the decoded conversation
can be split into its turns again, and unescaped without loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.token_counts import Encoder, read_vocabulary

CONTROLS = ("[INST]", "[/INST]", "</s>")
_ESCAPE = re.compile(r"([<\[])(\\*)(/s>|/?INST\])")
_UNESCAPE = re.compile(r"([<\[])\\(\\*)(/s>|/?INST\])")


def escape(text: str) -> str:
    """Add a backslash inside every control string, also where some are there already."""
    return _ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2\3", text)


class Codec:
    """A byte-level vocabulary plus the three control ids that follow it."""

    def __init__(self, vocabulary: tuple[dict[bytes, int], dict[str, int]]):
        ranks, special = vocabulary
        self.encoder = Encoder(ranks)
        self.first = max([*ranks.values(), *special.values()]) + 1
        self.open, self.shut, self.end = range(self.first, self.first + len(CONTROLS))

    def encode(self, text: str | None) -> list[int]:
        return self.encoder.encode(escape(text or ""))

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ids between control ids, still escaped."""
        return self.encoder.codec.decode_bytes(ids).decode("utf-8")


def views(lists: pa.ListArray) -> list[np.ndarray]:
    """The values of each list, without a Python object for every id."""
    values, at = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
    return [values[a:b] for a, b in pairwise(at)]


def encode_turns(conversations: DataFrame, vocabulary) -> DataFrame:
    """conv_id, turn, role, text, role_ids and text_ids of every row, each part encoded alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            ids = [pa.array([codec.encode(t.as_py()) for t in batch[c]], pa.list_(pa.int32())) for c in ("role", "text")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("conv_id", "turn", "role", "text")), *ids], ["conv_id", "turn", "role", "text", "role_ids", "text_ids"]
            )

    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.mapInArrow(run, "conv_id long, turn long, role string, text string, role_ids array<int>, text_ids array<int>")


def assemble(codec: Codec, turns: list[dict], trained_role: str) -> tuple[np.ndarray, np.ndarray]:
    """Splice the parts of one conversation; mark the text ids of ``trained_role``.

    Each part's place is a prefix sum of the lengths before it, and so is the mask: +1
    where a trained text begins, -1 behind its end, summed from left to right.
    """
    start, shut, end = (np.array([i], np.int32) for i in (codec.open, codec.shut, codec.end))
    parts = []
    for turn in turns:
        parts += [start, turn["role_ids"], shut, turn["text_ids"], end]
    ends = np.cumsum([len(p) for p in parts])
    ids = np.concatenate([np.empty(0, np.int32), *parts])
    steps = np.zeros(len(ids) + 1, np.int32)
    for k, turn in enumerate(turns):
        if turn["role"] == trained_role:
            steps[ends[5 * k + 2]] += 1
            steps[ends[5 * k + 3]] -= 1
    return ids, np.cumsum(steps[:-1]) > 0


def format_conversations(conversations: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """conv_id, n_turns, input_ids and loss_mask, one row for each conversation.

    Turns follow ``turn``, then role and text where turns repeat; a null role or text is
    empty, and rows without a conv_id form one conversation.  The mask covers the texts of
    ``trained_role`` and no control id.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    turns = encode_turns(conversations, vocabulary)
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "text_ids", "role_ids")))
    gathered = turns.groupBy("conv_id").agg(F.transform(in_order, lambda t: t.dropFields("turn", "text")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            stored = batch["turns"].values
            columns = stored.field("role").to_pylist(), views(stored.field("role_ids")), views(stored.field("text_ids"))
            turns = [{"role": role, "role_ids": role_ids, "text_ids": text_ids} for role, role_ids, text_ids in zip(*columns, strict=True)]
            made = [assemble(codec, turns[a:b], trained_role) for a, b in pairwise(batch["turns"].offsets.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"],
                    pa.array([len(t) for t in batch["turns"]], pa.int32()),
                    pa.array([ids for ids, _ in made], pa.list_(pa.int32())),
                    pa.array([mask for _, mask in made], pa.list_(pa.bool_())),
                ],
                ["conv_id", "n_turns", "input_ids", "loss_mask"],
            )

    return gathered.mapInArrow(run, "conv_id long, n_turns int, input_ids array<int>, loss_mask array<boolean>")


def read_back(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """conv_id, turns (role, text), trained texts and the whole escaped text, from the ids alone."""
    vocabulary = read_vocabulary(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for batch in batches:
            rows = []
            for conv, ids, mask in zip(batch["conv_id"], views(batch["input_ids"]), views(batch["loss_mask"]), strict=True):
                marks = np.flatnonzero(ids >= codec.first)
                between = [codec.decode(p[1:].tolist()) for p in np.split(ids, marks)[1:]]
                turns = [{"role": unescape(r), "text": unescape(t)} for r, t in zip(between[::3], between[1::3], strict=True)]
                edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
                trained = [unescape(codec.decode(ids[a:b].tolist())) for a, b in edges.reshape(-1, 2)]
                whole = "".join(CONTROLS[ids[m] - codec.first] + t for m, t in zip(marks, between, strict=True))
                rows.append({"conv_id": conv.as_py(), "turns": turns, "trained": trained, "formatted": whole})
            yield pa.RecordBatch.from_pylist(rows, schema)

    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema(
        [("conv_id", pa.int64()), ("turns", pa.list_(turn)), ("trained", pa.list_(pa.string())), ("formatted", pa.string())]
    )
    return formatted.mapInArrow(
        run, "conv_id long, turns array<struct<role:string,text:string>>, trained array<string>, formatted string"
    )
