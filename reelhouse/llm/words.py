"""Whole texts as numpy arrays of words, a block of rows at a time.

Spark hands a task its texts as Arrow columns.  The functions here find the words
of many texts at once in the column's UTF-8 bytes and give each word a 64-bit hash,
so counting, shingling and scoring work on arrays and never on one Python string per
word.  Blocks hold about ``BLOCK_BYTES`` of text (a single longer text makes a block of
its own), which bounds a task's memory whatever the number of rows.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_VALUE_LOWER = _BYTE_VALUE[LOWER]
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size-1) modulo 2**64, kept for the next block."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        steps = np.full(1 << size.bit_length(), base, dtype=np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size <= 2 * BLOCK_BYTES:
            _powers[base] = table
    return table


@dataclass
class Block:
    """Texts ``first`` .. ``first + n - 1`` of a column: their bytes and their words."""

    first: int
    raw: np.ndarray  # uint8, the texts one after another
    bounds: np.ndarray  # int64, n + 1 byte offsets of the texts in raw
    starts: np.ndarray  # int64, first byte of each word
    ends: np.ndarray  # int64, byte after each word
    word_bounds: np.ndarray  # int64, n + 1 offsets of the texts in the word arrays

    @property
    def n(self) -> int:
        return len(self.bounds) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.word_bounds))


def utf8_columns(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last positions of the runs of True, cut at every text bound."""
    if len(inside) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = bounds[(bounds > 0) & (bounds < len(inside))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[cut] = inside[cut]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    finishes[cut - 1] = inside[cut - 1]
    return np.flatnonzero(begins), np.flatnonzero(finishes) + 1


def row_blocks(bounds: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts together stay under ``limit`` bytes, or hold one text."""
    row, rows = 0, len(bounds) - 1
    while row < rows:
        last = int(np.searchsorted(bounds, bounds[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), rows)
        yield row, last
        row = last


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's texts in blocks, with words parted by space, tab and line-break bytes."""
    raw, bounds = utf8_columns(column)
    for row, last in row_blocks(bounds, limit):
        part = raw[bounds[row] : bounds[last]]
        own = bounds[row : last + 1] - bounds[row]
        starts, ends = spans(~_SPACE[part], own)
        yield Block(row, part, own, starts, ends, np.searchsorted(starts, own))


def hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte range; ``lower`` treats A-Z as a-z.

    Ranges must be in order and not overlap.  Each is a polynomial over random byte
    values, taken as a difference of running sums, so the cost is per byte and not per
    range; long inputs go through in pieces to keep the tables small.
    """
    values = _BYTE_VALUE_LOWER if lower else _BYTE_VALUE
    inverse = pow(_BASE, -1, 1 << 64)
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = int(starts[first])
        last = max(int(np.searchsorted(ends, origin + BLOCK_BYTES, side="right")), first + 1)
        size = int(ends[last - 1]) - origin
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[raw[origin : origin + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
        s, e = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[e] - sums[s]) * _power_table(inverse, size)[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` consecutive words of one array (none if it is shorter)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def window_starts(word_bounds: np.ndarray, size: int) -> np.ndarray:
    """Marks, per word, whether ``size`` words from it on lie within its text."""
    fits = np.ones(int(word_bounds[-1]), dtype=bool)
    lengths = np.diff(word_bounds)
    for back in range(1, size):
        fits[word_bounds[1:][lengths >= back] - back] = False
    return fits


def schema_with(docs: DataFrame, added: str) -> StructType:
    """The columns of ``docs`` followed by those of a schema string."""
    return StructType([*docs.schema.fields, *StructType.fromDDL(added).fields])


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run``, handing the memory that it freed back to the system when a task ends.

    Spark keeps Python workers for later tasks, and without this an idle one keeps a few hundred MB.
    """

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
        if trim:
            trim(0)

    return wrapped
