"""Training rows within a stated number of bytes, chosen the same way on every run."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ids import ensure_checkpoint_dir

_PARTS = 256
_BROADCAST_ROWS = 500_000  # ids and labels of 12 bytes each
_LONG = 16  # a row above this fraction of the bound is taken only when shorter rows leave room


def within(rows: DataFrame, key: str, size_col: str, max_bytes: int) -> Column:
    """A condition on ``key`` and ``size_col`` under which the sizes of ``rows`` add up to nearly ``max_bytes``, never more.

    Rows fall into buckets by a hash of ``key``.  Each level of buckets gets twice the rows of
    the level before it, so at every size of ``rows`` some buckets are small against the
    bound.  Buckets are taken from the smallest level on; one that does not fit is passed over.
    The choice depends on the rows alone, and only one sum per bucket reaches the driver.
    Every row fulfils the condition when everything fits.
    """
    size, hashed = F.coalesce(F.col(size_col), F.lit(0)), F.xxhash64(F.col(key))
    level = F.length(F.bin(F.shiftrightunsigned(hashed, 8))) + F.when(size * _LONG > max_bytes, 64).otherwise(0)
    bucket = level * _PARTS + F.pmod(hashed, F.lit(_PARTS))
    sums = rows.where(size <= max_bytes).groupBy(bucket.alias("b")).agg(F.sum(size).alias("s")).orderBy("b").collect()
    total, runs, follows = 0, [], False
    for row in sums:
        fits = total + row["s"] <= max_bytes
        if fits:
            total += row["s"]
            first = runs.pop()[0] if follows else row["b"]
            runs.append((first, row["b"]))
        follows = fits
    return (size <= max_bytes) & reduce(or_, [bucket.between(*run) for run in runs], F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, max_bytes: int) -> DataFrame:
    """doc_id, text and the label of labelled texts of ``max_bytes`` in all, chosen by ``within``.

    ``labels`` has one row per doc_id, with one more column.  Labels meet only the ids and sizes of the
    texts; then the few chosen ids go to the texts, so that these are never shuffled.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.octet_length("text").alias("_rh_size")).where("_rh_size > 0")
    labelled = texts.select("doc_id", "_rh_size").join(labels, "doc_id").checkpoint()
    chosen = within(labelled, "doc_id", "_rh_size", max_bytes)
    ids = labelled.where(chosen).drop("_rh_size").distinct()
    if ids.count() <= _BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return texts.where(chosen).join(ids, "doc_id").drop("_rh_size")
