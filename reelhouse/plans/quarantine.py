"""Downloads that arrive before their membership wait, and load once it is stored.

Memberships and downloads come in runs, one per month.  After each load the downloads that still
wait are stored as a snapshot of their own, so the next one joins only these and the new
downloads with the memberships, not everything that ever arrived.  A load that is repeated starts
from the same snapshot and writes the same partitions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.loading import kept, put_runs, read_runs, runs_in
from reelhouse.sources.schemas import RUN_SCHEMAS, SCHEMAS

MONTH = "yyyy-MM"


def load_months(memberships: DataFrame, downloads: DataFrame, listings: DataFrame, out_dir: str) -> None:
    """Store the rows of one or several months in the tables under ``out_dir``.

    ``memberships`` and ``downloads`` name their month as ``load_batch``; months are loaded in order, after
    those stored before.  A download loads in the first month, from its own on, in which its
    membership is stored, if its listing exists.  Repeated rows of a download are one download.

    ``membership`` and ``download_episode`` hold what is loaded, by the month that loaded it, and ``waiting``
    the downloads that waited after each load, by its last month.  Only one load may run at a time.
    """
    spark, base = downloads.sparkSession, out_dir.rstrip("/")
    columns = SCHEMAS["download_episode"].fieldNames()
    with kept(downloads.dropDuplicates(["download_episode_id"]).select(*columns, "load_batch")) as new:
        due = sorted({*runs_in(memberships), *runs_in(new)})
        if not due:
            return
        put_runs({f"{base}/membership": memberships.select(*SCHEMAS["membership"].fieldNames(), "load_batch")})
        known = read_runs(spark, f"{base}/membership", SCHEMAS["membership"]).where(F.col("load_batch") <= due[-1])
        begun = known.groupBy("membership_id").agg(F.min("load_batch").alias("begun"))
        waiting = read_runs(spark, f"{base}/waiting", RUN_SCHEMAS["waiting"])
        before = max((run for run in runs_in(waiting) if run < due[0]), default=None)
        still = waiting.where(F.col("load_batch") == F.lit(before)).select(*columns, "arrived")
        taken = new.select(*columns, F.col("load_batch").alias("arrived")).unionByName(still)
        listed = listings.select("platform_episode_id", F.lit(True).alias("listed")).distinct()
        decided = taken.join(begun, "membership_id", "left").join(listed, "platform_episode_id", "left").select(
            *columns, "arrived",
            F.when(F.col("begun").isNull(), "membership").when(F.col("listed").isNull(), "listing").alias("waiting_for"),
            F.greatest("arrived", "begun", F.lit(due[0])).alias("loaded"),
        )
        with kept(decided) as placed:
            # ``waiting`` comes last: Spark drops kept rows once a table that they were read from is written.
            put_runs({f"{base}/download_episode": placed.where("waiting_for is null").select(*columns, "arrived", F.col("loaded").alias("load_batch"))})
            put_runs({f"{base}/waiting": placed.where("waiting_for is not null").select(*columns, "arrived", "waiting_for", F.lit(due[-1]).alias("load_batch"))})


def arrivals(spark, out_dir: str) -> DataFrame:
    """download_episode_id, arrived_month, loaded_month and waiting_for of every download so far."""
    base = out_dir.rstrip("/")
    month = lambda c: F.to_date(F.concat(F.col(c), F.lit("-01")))
    loaded = read_runs(spark, f"{base}/download_episode", RUN_SCHEMAS["loaded_download"])
    waiting = read_runs(spark, f"{base}/waiting", RUN_SCHEMAS["waiting"])
    still = waiting.where(F.col("load_batch") == F.lit(max(runs_in(waiting), default=None)))
    return loaded.select(
        "download_episode_id", month("arrived").alias("arrived_month"), month("load_batch").alias("loaded_month"), F.lit(None).cast("string").alias("waiting_for")
    ).unionByName(still.select(
        "download_episode_id", month("arrived").alias("arrived_month"), F.lit(None).cast("date").alias("loaded_month"), "waiting_for"
    ))
