"""Session settings the jobs are written for.

On a cluster the platform supplies the session; these are the settings the
jobs rely on, for local runs and tests:

* adaptive execution on, so join strategies, partition counts and skew splits
  are decided from measured shuffle sizes rather than guesses;
* broadcast only below a size threshold that Spark measures, never by hint on
  tables that grow with the data;
* the UI off (no listening port);
* UTC session zone, so nothing depends on the machine's clock zone;
* shuffle partitions sized by adaptive coalescing toward 128 MB each (on a
  cluster set ``spark.sql.shuffle.partitions`` high, e.g. total shuffle bytes
  / 128 MB, and let coalescing merge small ones); scan splits of 256 MB;
* Arrow batches of at most 1,000 rows, since a row of the page table carries a
  whole HTML page;
* checkpoint files removed once nothing references them (id assignment
  checkpoints the rows it numbers).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A local session with the recommended settings.

    ``checkpoint_dir`` is only applied when the session has none configured;
    on a cluster, ``spark.checkpoint.dir`` names the shared folder to use.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("reelhouse")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(configured or checkpoint_dir)
    return spark


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs that start inside hand at most ``rows`` rows at once to Python.

    A batch is held several times over, by Spark and by Python, so long rows need short batches.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    known = int(before)
    spark.conf.set(name, min(rows, known) if known > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
