"""Dense surrogate ids and dense ranks in a total order, without one-task windows.

A global ``row_number()`` puts every row in one task.  Here the rows are
range-partitioned on the order (Spark samples the boundaries), sorted within
each partition, and numbered there by ``monotonically_increasing_id``, whose
low 33 bits count rows within the partition in the order they leave the sort.
Because the sampled boundaries differ between evaluations, the numbered rows
are checkpointed once (to the cluster's shared ``spark.checkpoint.dir``)
before anything else reads them; the per-partition counts are then summed into
offsets over a table with one row per partition, a size bounded by the
partition count, and broadcast back.

Rows with equal order keys land in one partition, so the ids are unique and
gap-free; only fully equal keys (repeated rows) may swap ids, which cannot be
told apart.  Lost executors are harmless: the checkpoint is reliable storage,
and everything after it is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; fail clearly without one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can "
            "reach (HDFS, S3, a shared mount) before assigning ids"
        )
    sc.setCheckpointDir(configured)
    return configured


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "new_id",
    start_after: int | Column = 0,
) -> DataFrame:
    """Add ``id_col`` = start_after + 1, 2, ... n following ``order_by`` (ascending).

    ``start_after`` may be a literal or a one-row scalar Column (for example the
    largest id already in a table).  Order keys should be a total order; rows
    equal in every key receive consecutive ids in unspecified order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = _order_columns(order_by)
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rh_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rh_pos"), _LOCAL_BITS)
    local = F.col("_rh_pos").bitwiseAND(F.lit(_LOCAL_MASK))
    sizes = numbered.groupBy(part.alias("_rh_part")).agg(F.count("*").alias("_rh_rows"))
    offsets = sizes.select(
        "_rh_part",
        F.coalesce(
            F.sum("_rh_rows").over(
                Window.orderBy("_rh_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_rh_offset"),
    )
    start = start_after if isinstance(start_after, Column) else F.lit(int(start_after))
    return (
        numbered.withColumn("_rh_part", part)
        .join(F.broadcast(offsets), "_rh_part")
        .withColumn(id_col, (start + F.col("_rh_offset") + local + 1).cast("long"))
        .drop("_rh_part", "_rh_offset", "_rh_pos")
    )


def assign_ids(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "new_id",
    existing: DataFrame | None = None,
    existing_id: str | None = None,
) -> DataFrame:
    """Surrogate ids continuing after the largest id of ``existing`` (0 if empty)."""
    start: int | Column = 0
    if existing is not None:
        key = existing_id or existing.columns[0]
        start = F.coalesce(existing.agg(F.max(key).alias("m")).scalar(), F.lit(0))
    return number_rows(rows, order_by, id_col, start)


def dense_rank_by(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Dense rank (1 = smallest, ties share, no gaps) of ``value_col`` over all rows.

    Distinct values are numbered with ``number_rows`` and joined back, so no
    stage holds every row.  Nulls rank last, as in an ascending window.
    """
    values = df.select(value_col).distinct()
    ranked = number_rows(values, [F.col(value_col).asc_nulls_last()], rank_col)
    return df.join(ranked, df[value_col].eqNullSafe(ranked[value_col])).drop(ranked[value_col])


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` inside the session's shared checkpoint folder."""
    import uuid

    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/reelhouse-{job}/{uuid.uuid4().hex}"


def running_sums(df: DataFrame, order_by: Sequence[str | Column], sums: dict[str, Column]) -> DataFrame:
    """Add a column for each of ``sums``: its total over all rows up to and including this one.

    Like ``number_rows``, no task sees more than one range of the order.  Order keys
    should be unique; rows equal in all of them are summed in unspecified order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = _order_columns(order_by)
    ranged = (
        df.withColumns({f"_rh_{name}": value.cast("long") for name, value in sums.items()})
        .repartitionByRange(*order)
        .withColumn("_rh_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_rh_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_rh_part").agg(*[F.sum(f"_rh_{name}").alias(name) for name in sums])
    offsets = totals.select("_rh_part", *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_rh_before_{name}") for name in sums])
    inside = Window.partitionBy("_rh_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({name: F.coalesce(F.sum(f"_rh_{name}").over(inside), F.lit(0)) for name in sums})
    joined = summed.join(F.broadcast(offsets), "_rh_part")
    return joined.withColumns({name: F.col(name) + F.col(f"_rh_before_{name}") for name in sums}).select(*df.columns, *sums)


def rank_by(df: DataFrame, value_col: str, rank_col: str = "rank") -> DataFrame:
    """Rank (1 = smallest; ties share; gaps follow) of ``value_col`` over all rows.

    Rows are counted per value, with partial counts before the shuffle, and a running
    sum over the distinct values gives how many rows come before each.  A value that
    most rows share is one row of that sum, and the join back can split its rows.
    Nulls rank last.
    """
    counts = df.groupBy(value_col).agg(F.count("*").alias("_rh_rows"))
    ranked = running_sums(counts, [F.col(value_col).asc_nulls_last()], {"_rh_upto": F.col("_rh_rows")}).select(
        F.col(value_col).alias("_rh_value"), (F.col("_rh_upto") - F.col("_rh_rows") + 1).alias(rank_col)
    )
    return df.join(ranked, df[value_col].eqNullSafe(F.col("_rh_value"))).drop("_rh_value")


def prior_max(df: DataFrame, order_col: str, value_col: str, out_col: str = "prior_max") -> DataFrame:
    """Add the largest ``value_col`` among rows with a smaller ``order_col`` (null if none).

    A running maximum over the whole table without a one-task window: rows are
    range-partitioned on the order and checkpointed with their partition number,
    each partition's maximum is carried forward over the small per-partition
    table (one row per partition), and inside a partition a range frame takes
    the maximum of strictly smaller order values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(order_col)
        .withColumn("_rh_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_rh_part").agg(F.max(value_col).alias("_rh_pmax"))
    carried = per_part.select(
        "_rh_part",
        F.max("_rh_pmax").over(Window.orderBy("_rh_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_rh_carry"),
    )
    inside = Window.partitionBy("_rh_part").orderBy(order_col).rangeBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_rh_local", F.max(value_col).over(inside))
        .join(F.broadcast(carried), "_rh_part")
        .withColumn(out_col, F.greatest("_rh_local", "_rh_carry"))
        .drop("_rh_part", "_rh_local", "_rh_carry")
    )
