"""Exact audiences of any combination, from stored sets of viewers.

Distinct viewers cannot be added up: one who watches two genres counts once in both together.
``viewer_sets`` therefore keeps, for each combination of values, the viewers themselves, as
bitmaps of 32,768 neighbouring ids.  Bitmaps merge, so every subtotal and every union comes from
this table, and the downloads are read only once, when it is built.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.plans.paths import genre_tags, listings
from reelhouse.sources.tables import Tables, open_tables

CUBE = ("country", "platform_id", "language_id")
TASK_ROWS = 1_000_000  # downloads for each task


def viewer_sets(db: Tables, by: Sequence[str]) -> DataFrame:
    """``by``, genre_id, bucket, viewers (a bitmap of customer ids) and downloads.

    ``by`` names columns among country and state (as keys without case and trailing spaces),
    platform_id, series_id, language_id and episode_id.  Each combination has a row per genre, for
    the downloads tagged with it, and one with a null genre_id for all of its downloads.
    Repeated download rows count once; a download without its parents does not count.
    The number of tasks follows that of the downloads, so that a task's share stays the same.
    """
    genres = genre_tags(db).groupBy("episode_id").agg(F.collect_set("genre_id").alias("genres"))
    shown = listings(db).join(genres, "episode_id", "left")
    people = db.membership.select("membership_id", "customer_id").join(
        db.viewer.select("customer_id", name_key("country").alias("country"), name_key("state").alias("state")), "customer_id"
    )
    fact = db.download_episode.select("platform_episode_id", "membership_id", "download_episode_id")
    tasks = 1 + fact.count() // TASK_ROWS
    downloads = (
        fact.repartition(tasks, "platform_episode_id", "membership_id").distinct()  # counted where they are
        .groupBy("platform_episode_id", "membership_id").agg(F.count("*").alias("downloads"))
    )
    any_genre = F.array(F.lit(None).cast("long"))
    return (
        downloads.join(people.hint("shuffle_hash"), "membership_id").join(shown.hint("shuffle_hash"), "platform_episode_id")
        .repartitionByRange(tasks, "customer_id")  # neighbouring viewers share bitmaps
        .groupBy(*by, "genres", "customer_id").agg(F.sum("downloads").alias("downloads"))
        .withColumn("genre_id", F.explode(F.concat(any_genre, F.coalesce("genres", F.array().cast("array<bigint>")))))
        .groupBy(*by, "genre_id", F.bitmap_bucket_number("customer_id").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("viewers"), F.sum("downloads").alias("downloads"))
    )


def audiences(sets: DataFrame, *by: str) -> DataFrame:
    """``by``, viewers and downloads: the viewers in any of the ``sets`` rows with these values.

    Restrict ``sets`` first: to the genres that are wanted, or to ``genre_id is null`` for all downloads.
    Downloads add up over rows, so one that is tagged with two of the wanted genres counts twice.
    """
    merged = sets.groupBy(*by, "bucket").agg(F.bitmap_or_agg("viewers").alias("viewers"), F.sum("downloads").alias("downloads"))
    return merged.groupBy(*by).agg(F.sum(F.bitmap_count("viewers")).alias("viewers"), F.sum("downloads").alias("downloads"))


def audience_cube(sets: DataFrame) -> DataFrame:
    """Viewers and downloads for every combination of country, platform, genre and language.

    Each of the four is a value, or null for any.  ``sets`` are the viewer sets by ``CUBE``.
    """
    subtotals = [[*some, "genre_id", "bucket"] for n in range(len(CUBE) + 1) for some in combinations(CUBE, n)]
    merged = sets.groupingSets([[F.col(c) for c in some] for some in subtotals], *CUBE, "genre_id", "bucket").agg(
        F.bitmap_or_agg("viewers").alias("viewers"), F.sum("downloads").alias("downloads"), F.grouping("country").alias("any_country")
    )
    # A country that is not known counts in the subtotals only.
    known = merged.where("any_country = 1 or country is not null")
    return known.groupBy("country", "platform_id", "genre_id", "language_id").agg(
        F.sum(F.bitmap_count("viewers")).alias("viewers"), F.sum("downloads").alias("downloads")
    )


def audience_cube_job(spark: SparkSession, root: str) -> DataFrame:
    return audience_cube(viewer_sets(open_tables(spark, root), CUBE))


AUDIENCE_CUBE_SQL = """
WITH seen AS (
  SELECT DISTINCT download_episode_id, customer_id, lower(rtrim(country, ' ')) AS country, platform_id, language_id, episode_id
  FROM download_episode JOIN platform_episode USING (platform_episode_id) JOIN tv_platform USING (platform_id)
  JOIN tv_episode USING (episode_id) JOIN tv_series USING (series_id) JOIN tv_language USING (language_id)
  JOIN membership USING (membership_id) JOIN viewer USING (customer_id)
), tagged AS (
  SELECT *, NULL::BIGINT AS genre_id FROM seen
  UNION ALL
  SELECT seen.*, genre_id FROM seen JOIN (SELECT DISTINCT episode_id, genre_id FROM episode_genre JOIN tv_genre USING (genre_id)) USING (episode_id)
)
SELECT country, platform_id, genre_id, language_id, count(DISTINCT customer_id), count(DISTINCT download_episode_id)
FROM tagged GROUP BY genre_id, CUBE (country, platform_id, language_id)
HAVING grouping(country) = 1 OR country IS NOT NULL
"""
