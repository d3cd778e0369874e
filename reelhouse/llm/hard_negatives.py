"""Hard negatives: rows of other labels that come close to an anchor, but not as close as its positives.

Every vector is turned by one random rotation and written as a few codes of one bit per dimension:
sign vectors that count 1, 2, 4 and so on.  Stored beside them is their alignment, the factor that
brings their sum closest to the vector.  Counting the bits in which codes differ estimates an inner
product, and what the codes leave out bounds the error by the Cauchy-Schwarz inequality.  Only
rows whose interval can reach the result are scored, on the integers themselves, so it is exact.

No task holds more than one shard of rows and one block of anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm import vectors as V
from reelhouse.operators.ids import ensure_checkpoint_dir

SCALE = 256
CODES = 6  # one-bit codes of a vector; each further one halves what they leave out
SHARD_ROWS = 8_192
ANCHOR_ROWS = 4_096
_BLOCK = 64
_ROUNDING = 1e-9  # of the product of two lengths: more than the estimates lose to rounding

_ENCODED = "id long, dim int, label long, whole array<long>, bits array<long>, alignment double, rest double, length double"


@lru_cache(4)
def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))[0]


def codes(whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of every code in words of 64, their alignment, and the length of what they leave out."""
    n, dim = whole.shape
    turned = whole @ rotation(dim)
    step = np.abs(turned).max(1, keepdims=True) / 2 ** (CODES - 1)
    level = np.clip(np.floor(turned / np.where(step > 0, step, 1)), -(2 ** (CODES - 1)), 2 ** (CODES - 1) - 1).astype(np.int64) + 2 ** (CODES - 1)
    bits = np.zeros((n, CODES, -(-dim // 64) * 8), np.uint8)
    for k in range(CODES):
        packed = np.packbits((level >> k) & 1 == 1, axis=1)
        bits[:, k, : packed.shape[1]] = packed
    summed = 2 * level - (2**CODES - 1)
    alignment = (turned * summed).sum(1) / (summed**2).sum(1)
    return bits.view(np.uint64), alignment, np.linalg.norm(turned - alignment[:, None] * summed, axis=1)


def encode(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Every usable row with its vector in whole steps of 1 / ``SCALE``, and its codes.

    Rows without id or label are left out, and so are vectors that are null, empty or hold null or
    non-finite components.  Of rows that share an id, one stays.  Scores must fit into a long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                own = batch.filter(pa.array(dims == dim))
                whole = np.floor(V.matrix(own["vector"]).astype(np.float64) * SCALE)
                bits, alignment, rest = codes(whole)
                columns = [own["id"], pa.repeat(pa.scalar(dim, pa.int32()), len(own)), own["label"], V.lists(whole.astype(np.int64))]
                columns += [V.lists(bits.reshape(len(own), -1).view(np.int64)), pa.array(alignment), pa.array(rest), pa.array(np.linalg.norm(whole, axis=1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "dim", "label", "whole", "bits", "alignment", "rest", "length"])

    usable = rows.where(V.is_finite(F.col(vector_col)) & F.col(label_col).isNotNull())
    return V.one_per_id(usable, id_col, vector_col, F.col(label_col).cast("long").alias("label")).mapInArrow(run, _ENCODED)


class _Side:
    """The encoded rows of one side of a task."""

    def __init__(self, table: pa.Table) -> None:
        self.id, self.label = (table[c].to_numpy() for c in ("id", "label"))
        self.whole = V.matrix(table["whole"])
        self.bits = V.matrix(table["bits"]).view(np.uint64).reshape(len(self.id), CODES, -1)
        self.alignment, self.rest, self.length = (table[c].to_numpy() for c in ("alignment", "rest", "length"))


def bounds(a: _Side, part: slice, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product that rows ``part`` of ``a`` can have with each row of ``b``."""
    differ = np.zeros((len(a.id[part]), len(b.id)), np.int64)
    for j in range(CODES):
        for k in range(CODES):
            for word in range(a.bits.shape[2]):
                apart = np.bitwise_count(a.bits[part, j, word, None] ^ b.bits[None, :, k, word])
                differ += apart.astype(np.int64) << (j + k)
    summed = a.whole.shape[1] * (2**CODES - 1) ** 2 - 2 * differ
    about = a.alignment[part, None] * b.alignment * summed
    error = a.length[part, None] * b.rest + a.rest[part, None] * b.length + _ROUNDING * a.length[part, None] * b.length
    return about - error, about + error


def _least(low: np.ndarray, counted: np.ndarray, count: int) -> np.ndarray:
    """Per row, a value that ``count`` of the ``counted`` columns reach for certain; -inf if there are fewer."""
    if low.shape[1] < count:
        return np.full((len(low), 1), -np.inf)
    return -np.partition(np.where(counted, -low, np.inf), count - 1, axis=1)[:, count - 1 : count]


def _ranked(anchor: np.ndarray, score: np.ndarray, found: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best of each anchor: higher scores first, ties by smaller id."""
    order = np.lexsort((found, -score, anchor))
    return order[V.first_of_each(anchor[order], count)]


def _positives(count: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(3)]
        if rows.num_rows and anchors.num_rows:
            a, b = _Side(anchors), _Side(rows)
            for first in range(0, len(a.id), _BLOCK):
                part = slice(first, first + _BLOCK)
                low, high = bounds(a, part, b)
                same = (a.label[part, None] == b.label) & (a.id[part, None] != b.id)
                row, column = np.nonzero(same & (high >= _least(low, same, count)))
                score = np.einsum("nd,nd->n", a.whole[part][row], b.whole[column])
                best = _ranked(row, score, b.id[column], count)
                for values, more in zip(out, (a.id[part][row[best]], b.id[column[best]], score[best]), strict=True):
                    values.append(more)
        return pa.table([np.concatenate(v) for v in out], ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(count: int, least: int, most: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[np.zeros(0, np.int64)] for _ in range(5)]
        if rows.num_rows and anchors.num_rows:
            a, b = _Side(anchors), _Side(rows)
            positives = anchors["positives"].combine_chunks()
            sizes, each = positives.value_lengths().to_numpy(), positives.flatten()
            starts = np.cumsum(sizes) - sizes
            ids, scores = (each.field(c).to_numpy() for c in ("positive_id", "positive_score"))
            for first in range(0, len(a.id), _BLOCK):
                part = slice(first, first + _BLOCK)
                low, high = bounds(a, part, b)
                other = a.label[part, None] != b.label
                for nth in range(sizes[part].max()):
                    has = np.flatnonzero(sizes[part] > nth)
                    of = starts[part][has] + nth
                    floor, top = (x * scores[of, None] / 100 for x in (least, most))
                    within = other[has] & (high[has] >= floor) & (low[has] <= top)
                    certain = within & (low[has] >= floor) & (high[has] <= top)
                    row, column = np.nonzero(within & (high[has] >= _least(low[has], certain, count)))
                    score, limit = np.einsum("nd,nd->n", a.whole[part][has[row]], b.whole[column]), scores[of[row]]
                    fits = (least * limit <= 100 * score) & (100 * score <= most * limit)
                    row, column, score = row[fits], column[fits], score[fits]
                    best = _ranked(row, score, b.id[column], count)
                    row = row[best]
                    for values, more in zip(out, (a.id[part][has[row]], ids[of[row]], b.id[column[best]], scores[of[row]], score[best]), strict=True):
                        values.append(more)
        return pa.table([np.concatenate(v) for v in out], ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return run


def _first(rows: DataFrame, count: int, keys: tuple[str, ...], score: str, found: str) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), found)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def mine(
    rows: DataFrame, folder: str, is_anchor: Column, id_col: str = "id", vector_col: str = "vector", label_col: str = "label",
    positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``is_anchor`` is a condition on the column id.  An anchor's positives are the other rows of
    its label with the highest scores.  For each of them, the negatives are the highest-scoring rows
    of other labels whose score is ``least`` to ``most`` per cent of the positive's.  Ties go
    to the smaller id.  ``encode`` says which rows take part; they are stored in ``folder``.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    encode(rows, id_col, vector_col, label_col).write.parquet(f"{folder}/encoded")
    stored, anchors = (spark.read.parquet(f"{folder}/encoded") for _ in range(2))
    anchors = anchors.where(is_anchor)
    blocks = -(-anchors.count() // ANCHOR_ROWS)
    shards = stored.withColumn("shard", V.bucket_of("id", -(-stored.count() // SHARD_ROWS)))
    anchors = anchors.withColumn("block", V.bucket_of("id", blocks, 1))
    near = V.meet(shards, anchors, blocks).applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    of_anchor = _first(near, positives, ("anchor_id",), "positive_score", "positive_id").groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives")
    ).checkpoint()
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = V.meet(shards, anchors.join(of_anchor, "id"), blocks).applyInArrow(_negatives(negatives, least, most), schema)
    ranked = _first(found, negatives, ("anchor_id", "positive_id"), "negative_score", "negative_id")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
