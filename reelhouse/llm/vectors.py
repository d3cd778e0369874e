"""Embedding tables: which vectors take part, how tasks see them, and how all rows meet all queries."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def is_finite(vector: Column) -> Column:
    """Whether a vector is there, is not empty, and holds finite numbers only."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def one_per_id(rows: DataFrame, id_col: str, vector_col: str, *others: Column) -> DataFrame:
    """id, vector and ``others`` of the rows with an id; of rows that share one, the largest in vector, then others, stays."""
    one = F.struct(F.col(vector_col).alias("vector"), *others)
    return rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(one).alias("one")).select("id", "one.*")


def bucket_of(column: str, buckets: int, seed: int = 0) -> Column:
    """A bucket from 0 to ``buckets`` - 1 by a hash of ``column``."""
    return F.pmod(F.xxhash64(F.lit(seed), column), F.lit(max(1, buckets))).cast("int")


def meet(shards: DataFrame, asked: DataFrame, blocks: int):
    """Every shard of stored rows beside every block of ``asked`` rows whose vectors are as long.

    ``shards`` has the columns dim and shard, ``asked`` has dim and block.  The work of one pair
    is bounded by the size of a shard and a block, so a large table only makes more pairs.
    """
    every_block = F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1))).alias("block")
    every_shard = shards.select(F.col("dim").alias("of_dim"), F.col("shard").alias("of_shard")).distinct()
    spread = asked.join(every_shard, F.col("dim") == F.col("of_dim"))
    return shards.select("*", every_block).groupBy("dim", "shard", "block").cogroup(spread.groupBy("of_dim", "of_shard", "block"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """An Arrow column of equally long lists as rows of a matrix."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1 if len(rows) else 0)


def lists(rows: np.ndarray) -> pa.Array:
    """Rows of a matrix as an Arrow column of lists."""
    edges = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(rows.ravel()))


def first_of_each(groups: np.ndarray, count: int) -> np.ndarray:
    """Which entries of sorted ``groups`` are among the first ``count`` of their group."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups) < count
