"""How late downloads arrive in the feed.

Downloads arrive roughly in id order, but some carry a time well before the
rows delivered around them.  A download is late when an earlier-delivered row
(smaller id) already carries a later time; how late it is (the gap to that
high-water mark) tells the streaming ingest how far back its data reaches,
which is what sizes the dedup state it must keep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.ids import prior_max
from reelhouse.sources.tables import Tables, open_tables


def late_downloads(db: Tables) -> DataFrame:
    """(download_episode_id, download_date_time, high_water_mark, late_seconds) of every
    download whose time is before the latest time among downloads with smaller ids."""
    rows = db.download_episode.select("download_episode_id", "download_date_time")
    marked = prior_max(rows, "download_episode_id", "download_date_time", "high_water_mark")
    # Zone-free difference of two zone-free times, so no session zone or DST shift enters.
    late = F.timestamp_diff("MICROSECOND", F.col("download_date_time"), F.col("high_water_mark")) / 1e6
    return marked.filter(F.col("high_water_mark") > F.col("download_date_time")).select(
        "download_episode_id", "download_date_time", "high_water_mark", late.alias("late_seconds")
    )


def late_downloads_job(spark: SparkSession, root: str) -> DataFrame:
    return late_downloads(open_tables(spark, root))


LATE_DOWNLOADS_SQL = """
SELECT download_episode_id, download_date_time, high_water_mark,
       (epoch_us(high_water_mark) - epoch_us(download_date_time)) / 1e6 AS late_seconds
FROM (
  SELECT download_episode_id, download_date_time,
         max(download_date_time) OVER (ORDER BY download_episode_id
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water_mark
  FROM download_episode)
WHERE high_water_mark > download_date_time
"""
