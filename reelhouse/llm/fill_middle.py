"""Fill-in-the-middle training texts: prefix, middle and suffix of a document in another order.

A text is cut at line ends into three parts, which are put behind their marks in prefix-suffix-middle
or suffix-prefix-middle order.  The parts travel as pieces of bounded length, keyed by
document and place in the output; ``repartitionAndSortWithinPartitions`` brings them into order,
so a task reads each output as a stream.  The text is restored from the output alone: the marks in
it say which part a piece belongs to, and its pieces are sorted back into the order of the text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
PIECE_CHARS = 32_768
TASK_BYTES = 64 << 20  # of texts that one task puts in order
PERCENT = 100  # of the texts that are rearranged
SPM_PERCENT = 50  # of those, suffix first
SEED = 7


class Plan(NamedTuple):
    """How one text is rearranged; ``prefix_chars`` and ``middle_chars`` are null for a plain text."""

    doc_id: int | None
    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


_PLAN = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
])


def plan(doc_id: int | None, text: str, percent: int = PERCENT, spm_percent: int = SPM_PERCENT, seed: int = SEED) -> Plan:
    """Where a text is cut and in which order its parts go, decided by its id alone.

    Empty texts and those that contain a mark stay plain.
    """
    ends = [m.end() for m in re.finditer("\n", text)]
    if text and not text.endswith("\n"):
        ends.append(len(text))
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, rate, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    n = len(ends)
    if not text or any(mark in text for mark in MARKS) or rate % 100 >= percent:
        return Plan(doc_id, n, "plain", None, None)
    low, high = sorted((first % (n + 1), second % (n + 1)))
    begin, end = (ends[k - 1] if k else 0 for k in (low, high))
    return Plan(doc_id, n, "spm" if order % 100 < spm_percent else "psm", begin, end - begin)


def _parts(planned: Plan, text: str) -> list[str]:
    """The parts of the output in order, each led by its mark."""
    if planned.form == "plain":
        return [text]
    begin = planned.prefix_chars
    end = begin + planned.middle_chars
    of = {PREFIX: text[:begin], SUFFIX: text[end:], MIDDLE: text[begin:end]}
    order = (PREFIX, SUFFIX, MIDDLE) if planned.form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    return [mark + of[mark] for mark in order]


def _pack(text: str) -> bytes:
    return zlib.compress(text.encode("utf-8", "surrogatepass"), 1)


def _unpack(piece: bytes) -> str:
    return zlib.decompress(piece).decode("utf-8", "surrogatepass")


def _rows(records: Iterable[tuple]) -> Iterator[tuple[bytes, Iterator]]:
    """Each row of a sorted stream with its values; the first one is its plan."""
    for row, own in groupby(records, key=lambda record: record[0][0]):
        yield row, (value for _, value in own)


def arrange(docs: DataFrame, **settings: int) -> RDD:
    """The pieces of every output in order: ((row, place), value), with the plan at place 0.

    Only ``doc_id`` and ``text`` are read; a null text is an empty one.  Every row is a document of
    its own, also when its id or its text occurs again.
    """

    def cut(part: int, rows: Iterable) -> Iterator[tuple]:
        seen: Counter[bytes] = Counter()
        for doc_id, text in rows:
            text = text or ""
            content = hashlib.sha256(f"{doc_id}:".encode() + text.encode("utf-8", "surrogatepass")).digest()[:12]
            # Equal rows are told apart by their number, not their place: a task that runs again may read them in another order.
            row = hashlib.sha256(content + f"{part}:{seen[content]}".encode()).digest()[:16]
            seen[content] += 1
            planned, place = plan(doc_id, text, **settings), 0
            yield (row, place), tuple(planned)
            for piece in _parts(planned, text):
                for a in range(0, len(piece), PIECE_CHARS):
                    place += 1
                    yield (row, place), _pack(piece[a : a + PIECE_CHARS])

    pieces = docs.select("doc_id", "text").rdd.mapPartitionsWithIndex(cut)
    tasks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TASK_BYTES
    return pieces.repartitionAndSortWithinPartitions(tasks, lambda key: int.from_bytes(key[0][:4]))


def transform(docs: DataFrame, **settings: int) -> DataFrame:
    """doc_id, n (lines), form, prefix_chars, middle_chars and output, the rearranged text, of every row."""

    def join(records: Iterable[tuple]) -> Iterator[tuple]:
        for _, values in _rows(records):
            planned = next(values)
            yield (*planned, "".join(map(_unpack, values)))

    schema = T.StructType([*_PLAN.fields, T.StructField("output", T.StringType())])
    return docs.sparkSession.createDataFrame(arrange(docs, **settings).mapPartitions(join), schema)


def digests(docs: DataFrame, **settings: int) -> DataFrame:
    """The plan of every row with output_sha256 and restored_sha256, the digests of its output and of the text restored from that.

    Texts pass as streams of pieces; at most the packed pieces of one document are held, to be sorted.
    """

    def read(records: Iterable[tuple]) -> Iterator[tuple]:
        for _, values in _rows(records):
            planned, output, text = next(values), hashlib.sha256(), hashlib.sha256()
            part, found = 0, []
            for place, packed in enumerate(values):
                piece = _unpack(packed)
                output.update(piece.encode("utf-8", "surrogatepass"))
                if planned[2] != "plain" and piece.startswith(MARKS):
                    part = (PREFIX, MIDDLE, SUFFIX).index(piece[: len(PREFIX)])
                    packed = _pack(piece[len(PREFIX) :])
                found.append((part, place, packed))
            for _, _, packed in sorted(found):
                text.update(zlib.decompress(packed))
            yield (*planned, output.hexdigest(), text.hexdigest())

    schema = T.StructType([*_PLAN.fields, *(T.StructField(c, T.StringType()) for c in ("output_sha256", "restored_sha256"))])
    return docs.sparkSession.createDataFrame(arrange(docs, **settings).mapPartitions(read), schema)
