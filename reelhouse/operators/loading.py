"""The validated bulk load: fit, check, resolve, number, append.

A batch is a DataFrame of candidate rows, each with a unique ``seq`` standing
for its place in the batch.  The pipeline:

1. fit text to its parameter width (cut, or pad a fixed-width code);
2. check required fields in order: the first null gives ``null:<field>``;
3. resolve each named parent in order: ``unknown:<dim>`` or ``ambiguous:<dim>``;
4. number the accepted rows after the target's largest id, in ``seq`` order,
   with the distributed id assigner (rejected rows use up no ids);
5. return every batch row with its new id or its ``reject_reason``.

Nothing is deduplicated: the same row twice is loaded twice.  ``write_load``
stores the outcome once and derives the accepted and rejected tables from it,
each in a partition named by the batch id, so rerunning a batch after a stop
replaces its partition instead of appending it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.ids import ensure_checkpoint_dir, number_rows
from reelhouse.operators.resolve import KeyPart, resolve


@dataclass(frozen=True)
class Lookup:
    """Resolve a named parent: ``keys`` of the batch against ``dim``; id lands in ``out``."""

    dim_name: str
    dim: DataFrame
    keys: Sequence[KeyPart]
    dim_id: str
    out: str


@dataclass
class LoadSpec:
    target_id: str
    required: Sequence[str]
    cuts: dict[str, int] = field(default_factory=dict)
    pads: dict[str, int] = field(default_factory=dict)
    lookups: Sequence[Lookup] = ()
    labels: dict[str, str] = field(default_factory=dict)


def fit_text(batch: DataFrame, cuts: dict[str, int], pads: dict[str, int]) -> DataFrame:
    """Cut strings to their widths; right-pad fixed-width fields with spaces."""
    out = batch
    for column, width in cuts.items():
        out = out.withColumn(column, F.substring(F.col(column), 1, width))
    for column, width in pads.items():
        out = out.withColumn(column, F.rpad(F.col(column), width, " "))
    return out


def first_null_reason(required: Sequence[str], labels: dict[str, str] | None = None) -> Column:
    """'null:<field>' for the first required field that is null, else null.

    ``labels`` names a field in the reason when its column name differs (a
    batch column ``cust_fname`` reported as the field ``fname``).
    """
    labels = labels or {}
    reason = F.lit(None).cast("string")
    for column in reversed(list(required)):
        label = labels.get(column, column)
        reason = F.when(F.col(column).isNull(), F.lit(f"null:{label}")).otherwise(reason)
    return reason


def validate(batch: DataFrame, spec: LoadSpec) -> DataFrame:
    """Fitted batch with resolved parent ids and ``reject_reason`` (no ids yet)."""
    out = fit_text(batch, spec.cuts, spec.pads)
    reasons = [first_null_reason(spec.required, spec.labels)]
    for i, lk in enumerate(spec.lookups):
        out = resolve(out, lk.dim, lk.keys, lk.dim_id, id_col=lk.out, status_col=f"_st{i}")
        st = F.col(f"_st{i}")
        reasons.append(
            F.when(st == "missing", F.lit(f"unknown:{lk.dim_name}"))
            .when(st == "ambiguous", F.lit(f"ambiguous:{lk.dim_name}"))
        )
    out = out.withColumn("reject_reason", F.coalesce(*reasons))
    for i, lk in enumerate(spec.lookups):
        out = out.withColumn(lk.out, F.when(F.col("reject_reason").isNull(), F.col(lk.out))).drop(f"_st{i}")
    return out


def load(
    batch: DataFrame,
    spec: LoadSpec,
    target: DataFrame,
    new_id: str,
    rule_check: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every batch row with ``new_id`` (accepted) or ``reject_reason`` (rejected).

    ``rule_check`` receives the rows that passed validation and returns
    (seq, rule_reason) for those a business rule refuses; they are rejected
    with that reason before ids are assigned, so they use up no ids.
    """
    checked = validate(batch, spec)
    if rule_check is not None:
        refused = rule_check(checked.filter(F.col("reject_reason").isNull())).groupBy("seq").agg(
            F.min("rule_reason").alias("_rule_reason")
        )
        checked = (
            checked.join(refused, "seq", "left")
            .withColumn("reject_reason", F.coalesce("reject_reason", "_rule_reason"))
            .drop("_rule_reason")
        )
        for lk in spec.lookups:
            checked = checked.withColumn(lk.out, F.when(F.col("reject_reason").isNull(), F.col(lk.out)))
    # Stored once: numbering samples and sorts the accepted rows, and would join them again each time.
    ensure_checkpoint_dir(batch.sparkSession)
    checked = checked.checkpoint()
    accepted = checked.filter(F.col("reject_reason").isNull())
    rejected = checked.filter(F.col("reject_reason").isNotNull()).withColumn(new_id, F.lit(None).cast("long"))
    start = F.coalesce(target.agg(F.max(spec.target_id)).scalar(), F.lit(0))
    numbered = number_rows(accepted, ["seq"], new_id, start)
    return numbered.unionByName(rejected)


def put_batch(rows: DataFrame, path: str, batch_id: str) -> None:
    """Write ``rows`` as the partition of ``batch_id`` in the table at ``path``, replacing only that."""
    (
        rows.withColumn("load_batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("load_batch")
        .parquet(path)
    )


def put_runs(tables: dict[str, DataFrame]) -> None:
    """Write rows to the tables at these paths, replacing the partitions of the runs that ``load_batch`` names.

    The tables are written side by side.
    """
    def put(path: str) -> None:
        rows = tables[path].write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        rows.partitionBy("load_batch").parquet(path)

    with ThreadPoolExecutor(len(tables)) as pool:
        list(pool.map(inheritable_thread_target(put), tables))


def read_runs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table that ``put_runs`` writes at ``path``, with ``load_batch``; empty while nothing is there."""
    partitioned = T.StructType([*[f for f in schema.fields if f.name != "load_batch"], T.StructField("load_batch", T.StringType())])
    try:
        return spark.read.schema(partitioned).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], partitioned)


def runs_in(rows: DataFrame) -> list[str]:
    """The runs that ``rows`` belong to, in order: one name per run reaches the driver."""
    return sorted(r[0] for r in rows.select("load_batch").distinct().collect())


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, computed once for everything inside that reads them, and held on the executors' disks meanwhile."""
    held = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield held
    finally:
        held.unpersist()


def stored_batch(spark: SparkSession, path: str, batch_id: str) -> DataFrame | None:
    """The rows that ``put_batch`` stored for ``batch_id``, or None when there are none."""
    try:
        rows = spark.read.parquet(path).filter(F.col("load_batch") == batch_id).drop("load_batch")
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    return None if rows.isEmpty() else rows


def other_batches(spark: SparkSession, path: str, schema: T.StructType, batch_id: str) -> DataFrame:
    """Rows of the table at ``path`` that batches other than ``batch_id`` loaded."""
    partitioned = T.StructType([*schema.fields, T.StructField("load_batch", T.StringType())])
    try:
        rows = spark.read.schema(partitioned).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return rows.filter(~F.col("load_batch").eqNullSafe(F.lit(batch_id))).drop("load_batch")


class BatchRejected(ValueError):
    """An all-or-nothing load found rejected rows; nothing was written."""


def write_load(
    outcome: DataFrame,
    out_dir: str,
    table: str,
    batch_id: str,
    accepted_cols: Sequence[str],
    on_error: str = "quarantine",
) -> DataFrame:
    """Store a load's outcome; append accepted rows to ``table`` and rejects aside.

    ``on_error="quarantine"`` writes the accepted rows and keeps the rejected
    ones in ``<table>_rejects``; ``on_error="abort"`` writes nothing at all when
    any row is rejected and raises ``BatchRejected`` (the check reads one row).
    Each write replaces only the partition of ``batch_id`` (dynamic partition
    overwrite), so a rerun of the same batch is idempotent.  Returns the stored
    outcome, read back, so callers see exactly what was written.
    """
    if on_error not in ("quarantine", "abort"):
        raise ValueError(f"on_error must be 'quarantine' or 'abort', not {on_error!r}")
    if on_error == "abort":
        first = outcome.filter(F.col("reject_reason").isNotNull()).select("seq", "reject_reason").limit(1).collect()
        if first:
            raise BatchRejected(f"batch {batch_id} refused: seq {first[0].seq} {first[0].reject_reason}")
    base = out_dir.rstrip("/")

    put_batch(outcome, f"{base}/{table}_outcome", batch_id)
    stored = outcome.sparkSession.read.parquet(f"{base}/{table}_outcome").filter(F.col("load_batch") == batch_id)
    put_batch(stored.filter(F.col("reject_reason").isNull()).select(*accepted_cols), f"{base}/{table}", batch_id)
    put_batch(stored.filter(F.col("reject_reason").isNotNull()).drop("load_batch"), f"{base}/{table}_rejects", batch_id)
    return stored.drop("load_batch")


def append_with_ids(rows: DataFrame, target: DataFrame, target_id: str, order_by: Sequence[str]) -> DataFrame:
    """Rows numbered after the largest id of ``target`` in ``order_by`` order, ready to append.

    Used for multi-row inserts of dimension members (seeding), where every row
    is valid; the id column comes first, the other columns follow as given.
    """
    start = F.coalesce(target.agg(F.max(target_id)).scalar(), F.lit(0))
    numbered = number_rows(rows, order_by, target_id, start)
    return numbered.select(target_id, *[c for c in rows.columns if c != target_id])


def seed_table(batches: Sequence[DataFrame], table_path: str, schema: T.StructType, target_id: str, order_by: Sequence[str]) -> DataFrame:
    """Append each batch in turn to the table at ``table_path``, ids continuing across batches.

    A batch is known by its place in ``batches``.  One that is stored already is left as it is, so
    seeding again appends nothing, and seeding that stopped goes on.  Returns the table as written.
    """
    spark = batches[0].sparkSession
    for place, batch in enumerate(batches):
        name, stored = f"seed-{place}", read_runs(spark, table_path, schema)
        if stored.where(F.col("load_batch") == name).isEmpty():
            numbered = append_with_ids(batch, stored.drop("load_batch"), target_id, order_by)
            put_batch(numbered.select(*schema.fieldNames()), table_path, name)
    return read_runs(spark, table_path, schema).drop("load_batch")
