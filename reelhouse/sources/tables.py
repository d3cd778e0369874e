"""Typed scans of a data set: one Parquet table per name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.schemas import SCHEMAS, WRITTEN_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference, no sampling pass)."""
    schema = SCHEMAS.get(name) or WRITTEN_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy mapping of table name to DataFrame for one data set.

    Attribute access (``db.viewer``) and item access (``db["viewer"]``) both
    scan on first use; a DataFrame is only a plan, so nothing is read until an
    action runs.  ``with_table`` swaps one table, which is how a batch stands in
    for its table when rules are checked against new rows.
    """

    def __init__(self, spark: SparkSession, root: str | None, overrides: dict | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = scan_table(self.spark, self.root, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = frame
        return Tables(self.spark, self.root, frames)


def open_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def from_frames(spark: SparkSession, frames: dict[str, DataFrame]) -> Tables:
    """A data set made of given DataFrames, e.g. small hand-built tables in tests."""
    return Tables(spark, None, frames)
