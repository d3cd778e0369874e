"""Per-viewer download metrics, global totals and approximate audiences.

Two shapes:

* keyed: every viewer row with its own count, 0 when it has none;
* global: one value computed over the viewing path, the same on every viewer
  row (or returned as a one-row table by the ``total_*`` jobs).

Counting jobs never carry download rows past the listing join: the fact is
weighted by listing (1, or its episode's number of matching genre tags),
reduced per membership with a map-side partial sum, and only then joined to
memberships and viewers.  That keeps the shuffles proportional to memberships,
not downloads, and collapses hot listings and memberships before they move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import age_cutoff, as_midnight
from reelhouse.functions.names import name_eq
from reelhouse.plans.paths import (
    downloads_per_customer,
    downloads_per_membership,
    genre_tags,
    listings,
    members,
    per_viewer,
    viewing,
    watched_ids,
)
from reelhouse.sources.tables import Tables, open_tables


def _global_per_viewer(db: Tables, value: Column) -> DataFrame:
    """Every viewer row with one scalar value (an uncorrelated scalar subquery)."""
    return db.viewer.select(
        "customer_id", F.coalesce(value, F.lit(0)).cast("long").alias("n")
    )


def _state_filter(state: str | None) -> Column | None:
    return None if state is None else name_eq("state", state)


# ----------------------------------------------------------------------------
# Keyed per-viewer counts.


def customer_platform_downloads(db: Tables, platform: str = "Streamora") -> DataFrame:
    """Each viewer's downloads from one platform, over all their memberships."""
    counts = downloads_per_customer(db, listing_filter=name_eq("platform_name", platform))
    return per_viewer(db, counts)


def customer_platform_breadth(db: Tables, state: str = "Texas", mode: str = "as_written") -> DataFrame:
    """Viewers of a state: downloads on any platform (as written) or distinct platforms.

    Viewers of other states get 0.
    """
    if mode == "as_written":
        counts = downloads_per_customer(db, member_filter=_state_filter(state))
        return per_viewer(db, counts)
    platforms = (
        db.download_episode.select("platform_episode_id", "membership_id")
        .join(listings(db).select("platform_episode_id", "platform_id"), "platform_episode_id")
        .select("membership_id", "platform_id")
        .distinct()
        .join(members(db).filter(_state_filter(state)).select("membership_id", "customer_id"), "membership_id")
        .groupBy("customer_id")
        .agg(F.countDistinct("platform_id").alias("n"))
    )
    return per_viewer(db, platforms)


def customer_series_downloads(
    db: Tables, series: str = "Harbor Lights", state: str = "Pennsylvania"
) -> DataFrame:
    """Viewers of a state: downloads of one series; others 0."""
    counts = downloads_per_customer(
        db, listing_filter=name_eq("series_name", series), member_filter=_state_filter(state)
    )
    return per_viewer(db, counts)


def customer_language_downloads(
    db: Tables, language: str = "Swedish", state: str = "Hawaii"
) -> DataFrame:
    """Viewers of a state: downloads of episodes in one language; others 0."""
    counts = downloads_per_customer(
        db, listing_filter=name_eq("language_name", language), member_filter=_state_filter(state)
    )
    return per_viewer(db, counts)


def customer_genre_downloads(db: Tables, genre: str = "Horror") -> DataFrame:
    """Each viewer's downloads of episodes of a genre; a repeated tag counts twice."""
    return per_viewer(db, downloads_per_customer(db, genre=genre))


def language_episode_count(db: Tables) -> DataFrame:
    """Episodes per language id, 0 for languages without any."""
    counts = (
        db.tv_episode.select("series_id")
        .join(db.tv_series.select("series_id", "language_id"), "series_id")
        .groupBy("language_id")
        .agg(F.count("*").alias("n"))
    )
    return db.tv_language.select("language_id").join(counts, "language_id", "left").select(
        "language_id", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def viewer_computed_columns(
    db: Tables,
    platform: str = "Streamora",
    breadth_state: str = "Texas",
    series: str = "Harbor Lights",
    series_state: str = "Pennsylvania",
    language: str = "Swedish",
    language_state: str = "Hawaii",
    genre: str = "Horror",
) -> DataFrame:
    """The viewer table's five computed download columns, in one pass over the fact.

    Each listing carries 0/1 flags for the platform, series and language tests
    and its genre-tag weight; the fact is summed per membership once, then per
    viewer under each column's state test.  Same numbers as the five keyed
    metrics, one scan and two small shuffles instead of five.
    """
    tag_weight = genre_tags(db, genre).groupBy("episode_id").agg(F.count("*").alias("horror_w"))
    flags = (
        listings(db)
        .join(tag_weight, "episode_id", "left")
        .select(
            "platform_episode_id",
            name_eq("platform_name", platform).cast("long").alias("f_platform"),
            name_eq("series_name", series).cast("long").alias("f_series"),
            name_eq("language_name", language).cast("long").alias("f_language"),
            F.coalesce("horror_w", F.lit(0)).cast("long").alias("f_genre"),
        )
    )
    per_membership = (
        db.download_episode.select("platform_episode_id", "membership_id")
        .join(flags, "platform_episode_id")
        .groupBy("membership_id")
        .agg(
            F.count("*").alias("m_all"),
            F.sum("f_platform").alias("m_platform"),
            F.sum("f_series").alias("m_series"),
            F.sum("f_language").alias("m_language"),
            F.sum("f_genre").alias("m_genre"),
        )
    )
    mem = members(db).select(
        "membership_id",
        "customer_id",
        name_eq("state", breadth_state).alias("s_breadth"),
        name_eq("state", series_state).alias("s_series"),
        name_eq("state", language_state).alias("s_language"),
    )
    per_customer = (
        per_membership.join(mem, "membership_id")
        .groupBy("customer_id")
        .agg(
            F.sum("m_platform").alias("platform_downloads"),
            F.sum(F.when(F.col("s_breadth"), F.col("m_all")).otherwise(0)).alias("texas_downloads"),
            F.sum(F.when(F.col("s_series"), F.col("m_series")).otherwise(0)).alias("series_downloads"),
            F.sum(F.when(F.col("s_language"), F.col("m_language")).otherwise(0)).alias(
                "language_downloads"
            ),
            F.sum("m_genre").alias("horror_downloads"),
        )
    )
    cols = ["platform_downloads", "texas_downloads", "series_downloads", "language_downloads", "horror_downloads"]
    return (
        db.viewer.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .select("customer_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])
    )


# ----------------------------------------------------------------------------
# Global values on every viewer row.


def _audience(
    db: Tables, listing_filter: Column | None = None, member_filter: Column | None = None, genre: str | None = None
) -> DataFrame:
    """(customer_id, n): the joined download rows of each membership, with its viewer.

    Downloads are counted per membership before they meet the memberships, so that a
    listing that everyone watches is a partial count in each task and not a hot key.
    """
    people = members(db) if member_filter is None else members(db).filter(member_filter)
    counts = downloads_per_membership(db, listing_filter, genre)
    return counts.join(people.select("membership_id", "customer_id"), "membership_id").select("customer_id", "n")


def title_genre_downloads(
    db: Tables,
    title: str = "Harbor Lights: Pilot",
    genre: str = "Comedy",
    mode: str = "as_written",
    series: str = "Harbor Lights",
) -> DataFrame:
    """as_written: joined (download, tag) rows of an episode title and genre, on every
    viewer.  intended: distinct viewers who downloaded an episode of ``series``
    tagged with the genre, on every viewer."""
    if mode == "as_written":
        rows = _audience(db, name_eq("episode_name", title), genre=genre)
        return _global_per_viewer(db, rows.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar())
    rows = _audience(db, name_eq("series_name", series), genre=genre)
    return _global_per_viewer(db, rows.agg(F.countDistinct("customer_id")).scalar())


def _both_platform_memberships(db: Tables, first: str, second: str) -> DataFrame:
    """Distinct memberships with downloads from each of two platforms.

    Only the listing and platform joins apply; the membership need not exist.
    """
    on_either = (
        db.download_episode.select("platform_episode_id", "membership_id")
        .join(db.platform_episode.select("platform_episode_id", "platform_id"), "platform_episode_id")
        .join(db.tv_platform.select("platform_id", "platform_name"), "platform_id")
        .select(
            "membership_id",
            name_eq("platform_name", first).alias("a"),
            name_eq("platform_name", second).alias("b"),
        )
        .filter(F.col("a") | F.col("b"))
    )
    return (
        on_either.groupBy("membership_id")
        .agg(F.max(F.col("a").cast("int")).alias("a"), F.max(F.col("b").cast("int")).alias("b"))
        .filter((F.col("a") == 1) & (F.col("b") == 1))
    )


def memberships_on_both_platforms(
    db: Tables, first: str = "Streamora", second: str = "Velvet Box", mode: str = "as_written"
) -> DataFrame:
    """as_written: downloads whose one platform name equals both names (0 for two
    different names).  intended: memberships that used both platforms."""
    if mode == "as_written":
        rows = viewing(
            db, listing_filter=name_eq("platform_name", first) & name_eq("platform_name", second)
        )
        return _global_per_viewer(db, rows.agg(F.count("*")).scalar())
    both = _both_platform_memberships(db, first, second)
    return _global_per_viewer(db, both.agg(F.count("*")).scalar())


# ----------------------------------------------------------------------------
# One-row totals.


def _one_row(value: DataFrame) -> DataFrame:
    return value.select(F.col(value.columns[0]).cast("long").alias("value"))


def total_memberships_by_age(
    db: Tables, age: int = 18, as_of: dt.datetime | None = None, mode: str = "as_written"
) -> DataFrame:
    """as_written: sum of viewer ids over memberships of viewers born on or before
    cutoff(age), i.e. the adults.  intended: memberships of viewers aged ``age`` or
    under (born after cutoff(age + 1))."""
    joined = db.membership.select("customer_id").join(
        db.viewer.select("customer_id", "cust_dob"), "customer_id"
    )
    dob = as_midnight("cust_dob")
    if mode == "as_written":
        return _one_row(joined.filter(dob <= age_cutoff(as_of, age)).agg(F.sum("customer_id")))
    return _one_row(joined.filter(dob > age_cutoff(as_of, age + 1)).agg(F.count("*")))


def _sum_or_distinct(rows: DataFrame, mode: str) -> DataFrame:
    if mode == "as_written":
        return _one_row(rows.agg(F.sum(F.col("customer_id") * F.col("n"))))
    return _one_row(rows.agg(F.countDistinct("customer_id")))


def total_state_platform_audience(
    db: Tables, state: str = "Texas", platform: str = "Streamora", mode: str = "as_written"
) -> DataFrame:
    """Sum of viewer ids (as written) or distinct viewers (intended) over a state's
    downloads from a platform."""
    rows = _audience(db, name_eq("platform_name", platform), name_eq("state", state))
    return _sum_or_distinct(rows, mode)


def total_series_audience(db: Tables, series: str = "Harbor Lights", mode: str = "as_written") -> DataFrame:
    """Sum of viewer ids (as written) or distinct viewers (intended) over a series' downloads."""
    return _sum_or_distinct(_audience(db, name_eq("series_name", series)), mode)


def total_genre_audience(db: Tables, genre: str = "Horror", mode: str = "as_written") -> DataFrame:
    """Sum of viewer ids once per (download, tag) (as written) or distinct viewers of a genre."""
    return _sum_or_distinct(_audience(db, genre=genre), mode)


def total_title_genre_ids(
    db: Tables, title: str = "Harbor Lights: Pilot", genre: str = "Comedy"
) -> DataFrame:
    """Sum of viewer ids over (download, tag) rows of an episode title and a genre."""
    return _sum_or_distinct(_audience(db, name_eq("episode_name", title), genre=genre), "as_written")


def total_both_platform_ids(db: Tables, first: str = "Streamora", second: str = "Velvet Box") -> DataFrame:
    """Sum of membership ids over downloads whose platform equals both names: null for
    two different names."""
    rows = viewing(
        db, listing_filter=name_eq("platform_name", first) & name_eq("platform_name", second)
    )
    return _one_row(rows.agg(F.sum("membership_id")))


# ----------------------------------------------------------------------------
# Approximate audiences.

# Relative standard deviation of the HyperLogLog++ sketch; errors beyond five
# of these are practically impossible, which keeps every row within 5%.
APPROX_RSD = 0.01


def approx_series_audience(db: Tables, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct viewers per series, over all downloads.

    Each viewer's series are gathered first.  The pairs then go to their series, so
    that a task holds the sketches of its own series and not one of every series.
    """
    pairs = watched_ids(db, listings(db), "series_id")
    return pairs.repartition("series_id").groupBy("series_id").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("viewers")
    )


def approx_genre_audience(db: Tables, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct viewers per genre, over all downloads of tagged episodes.

    Each viewer's genres are gathered first; there are few genres, so their sketches
    aggregate partially per task.
    """
    tags = genre_tags(db).select("episode_id", "genre_id")
    pairs = watched_ids(db, listings(db).select("platform_episode_id", "episode_id").join(tags, "episode_id"), "genre_id")
    return pairs.groupBy("genre_id").agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("viewers"))


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.


def _job(fn, **kwargs):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(open_tables(spark, root), **kwargs)

    run.__name__ = fn.__name__ + ("_intended" if kwargs.get("mode") == "intended" else "") + "_job"
    run.__doc__ = fn.__doc__
    return run


customer_platform_downloads_job = _job(customer_platform_downloads)
customer_platform_breadth_job = _job(customer_platform_breadth)
customer_platform_breadth_intended_job = _job(customer_platform_breadth, mode="intended")
customer_series_downloads_job = _job(customer_series_downloads)
customer_language_downloads_job = _job(customer_language_downloads)
customer_genre_downloads_job = _job(customer_genre_downloads)
language_episode_count_job = _job(language_episode_count)
title_genre_downloads_job = _job(title_genre_downloads)
title_genre_downloads_intended_job = _job(title_genre_downloads, mode="intended")
memberships_on_both_platforms_job = _job(memberships_on_both_platforms)
memberships_on_both_platforms_intended_job = _job(memberships_on_both_platforms, mode="intended")
total_memberships_by_age_job = _job(total_memberships_by_age)
total_memberships_by_age_intended_job = _job(total_memberships_by_age, mode="intended")
total_state_platform_audience_job = _job(total_state_platform_audience)
total_state_platform_audience_intended_job = _job(total_state_platform_audience, mode="intended")
total_series_audience_job = _job(total_series_audience)
total_series_audience_intended_job = _job(total_series_audience, mode="intended")
total_genre_audience_job = _job(total_genre_audience)
total_genre_audience_intended_job = _job(total_genre_audience, mode="intended")
total_title_genre_ids_job = _job(total_title_genre_ids)
total_both_platform_ids_job = _job(total_both_platform_ids)
approx_series_audience_job = _job(approx_series_audience)
approx_genre_audience_job = _job(approx_genre_audience)


def viewer_computed_columns_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the viewer table with its computed columns (to ``out``, or a new run
    folder under the session's checkpoint folder) and return what was written."""
    from reelhouse.operators.ids import run_folder

    db = open_tables(spark, root)
    result = db.viewer.join(viewer_computed_columns(db), "customer_id")
    out = out or f"{run_folder(spark, 'viewer-computed')}/viewer"
    result.write.mode("overwrite").parquet(out)
    result = spark.read.parquet(out)
    return result.select(
        "customer_id", "platform_downloads", "texas_downloads", "series_downloads",
        "language_downloads", "horror_downloads",
    )


# ----------------------------------------------------------------------------
# DuckDB statements over views named like the tables.

_PATH = """
FROM download_episode d
JOIN platform_episode pe ON pe.platform_episode_id = d.platform_episode_id
JOIN tv_platform p ON p.platform_id = pe.platform_id
JOIN tv_episode e ON e.episode_id = pe.episode_id
JOIN tv_series s ON s.series_id = e.series_id
JOIN tv_language l ON l.language_id = s.language_id
JOIN membership m ON m.membership_id = d.membership_id
JOIN viewer v ON v.customer_id = m.customer_id
"""

_TAGS = """
JOIN episode_genre eg ON eg.episode_id = e.episode_id
JOIN tv_genre g ON g.genre_id = eg.genre_id
"""


def _keyed_sql(inner: str) -> str:
    return f"""
SELECT v0.customer_id, CAST(coalesce(k.n, 0) AS BIGINT) AS n
FROM viewer v0 LEFT JOIN ({inner}) k ON k.customer_id = v0.customer_id
"""


def _global_sql(value: str) -> str:
    return f"SELECT customer_id, CAST(coalesce(({value}), 0) AS BIGINT) AS n FROM viewer"


CUSTOMER_PLATFORM_DOWNLOADS_SQL = _keyed_sql(
    f"SELECT v.customer_id, count(*) AS n {_PATH} "
    "WHERE lower(rtrim(p.platform_name)) = 'streamora' GROUP BY v.customer_id"
)
CUSTOMER_PLATFORM_BREADTH_SQL = _keyed_sql(
    f"SELECT v.customer_id, count(*) AS n {_PATH} "
    "WHERE lower(rtrim(v.state)) = 'texas' GROUP BY v.customer_id"
)
CUSTOMER_PLATFORM_BREADTH_INTENDED_SQL = _keyed_sql(
    f"SELECT v.customer_id, count(DISTINCT p.platform_id) AS n {_PATH} "
    "WHERE lower(rtrim(v.state)) = 'texas' GROUP BY v.customer_id"
)
CUSTOMER_SERIES_DOWNLOADS_SQL = _keyed_sql(
    f"SELECT v.customer_id, count(*) AS n {_PATH} "
    "WHERE lower(rtrim(v.state)) = 'pennsylvania' AND lower(rtrim(s.series_name)) = 'harbor lights' "
    "GROUP BY v.customer_id"
)
CUSTOMER_LANGUAGE_DOWNLOADS_SQL = _keyed_sql(
    f"SELECT v.customer_id, count(*) AS n {_PATH} "
    "WHERE lower(rtrim(v.state)) = 'hawaii' AND lower(rtrim(l.language_name)) = 'swedish' "
    "GROUP BY v.customer_id"
)
CUSTOMER_GENRE_DOWNLOADS_SQL = _keyed_sql(
    f"SELECT v.customer_id, count(*) AS n {_PATH} {_TAGS} "
    "WHERE lower(rtrim(g.genre_name)) = 'horror' GROUP BY v.customer_id"
)
LANGUAGE_EPISODE_COUNT_SQL = """
SELECT l.language_id, CAST(count(e.episode_id) AS BIGINT) AS n
FROM tv_language l
LEFT JOIN tv_series s ON s.language_id = l.language_id
LEFT JOIN tv_episode e ON e.series_id = s.series_id
GROUP BY l.language_id
"""
TITLE_GENRE_DOWNLOADS_SQL = _global_sql(
    f"SELECT count(*) {_PATH} {_TAGS} WHERE lower(rtrim(e.episode_name)) = 'harbor lights: pilot' "
    "AND lower(rtrim(g.genre_name)) = 'comedy'"
)
TITLE_GENRE_DOWNLOADS_INTENDED_SQL = _global_sql(
    f"SELECT count(DISTINCT v.customer_id) {_PATH} {_TAGS} "
    "WHERE lower(rtrim(s.series_name)) = 'harbor lights' AND lower(rtrim(g.genre_name)) = 'comedy'"
)
MEMBERSHIPS_ON_BOTH_PLATFORMS_SQL = _global_sql(
    f"SELECT count(*) {_PATH} WHERE lower(rtrim(p.platform_name)) = 'streamora' "
    "AND lower(rtrim(p.platform_name)) = 'velvet box'"
)
MEMBERSHIPS_ON_BOTH_PLATFORMS_INTENDED_SQL = _global_sql(
    """SELECT count(*) FROM (
      SELECT d.membership_id
      FROM download_episode d
      JOIN platform_episode pe ON pe.platform_episode_id = d.platform_episode_id
      JOIN tv_platform p ON p.platform_id = pe.platform_id
      GROUP BY d.membership_id
      HAVING bool_or(lower(rtrim(p.platform_name)) = 'streamora')
         AND bool_or(lower(rtrim(p.platform_name)) = 'velvet box'))"""
)
_CUTOFF = "TIMESTAMP '2024-02-01' - INTERVAL ({n} * 8766) HOUR"
TOTAL_MEMBERSHIPS_BY_AGE_SQL = f"""
SELECT CAST(sum(v.customer_id) AS BIGINT) AS value
FROM membership m JOIN viewer v ON v.customer_id = m.customer_id
WHERE CAST(v.cust_dob AS TIMESTAMP) <= {_CUTOFF.format(n=18)}
"""
TOTAL_MEMBERSHIPS_BY_AGE_INTENDED_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS value
FROM membership m JOIN viewer v ON v.customer_id = m.customer_id
WHERE CAST(v.cust_dob AS TIMESTAMP) > {_CUTOFF.format(n=19)}
"""
TOTAL_STATE_PLATFORM_AUDIENCE_SQL = (
    f"SELECT CAST(sum(v.customer_id) AS BIGINT) AS value {_PATH} "
    "WHERE lower(rtrim(v.state)) = 'texas' AND lower(rtrim(p.platform_name)) = 'streamora'"
)
TOTAL_STATE_PLATFORM_AUDIENCE_INTENDED_SQL = (
    f"SELECT CAST(count(DISTINCT v.customer_id) AS BIGINT) AS value {_PATH} "
    "WHERE lower(rtrim(v.state)) = 'texas' AND lower(rtrim(p.platform_name)) = 'streamora'"
)
TOTAL_SERIES_AUDIENCE_SQL = (
    f"SELECT CAST(sum(v.customer_id) AS BIGINT) AS value {_PATH} "
    "WHERE lower(rtrim(s.series_name)) = 'harbor lights'"
)
TOTAL_SERIES_AUDIENCE_INTENDED_SQL = (
    f"SELECT CAST(count(DISTINCT v.customer_id) AS BIGINT) AS value {_PATH} "
    "WHERE lower(rtrim(s.series_name)) = 'harbor lights'"
)
TOTAL_GENRE_AUDIENCE_SQL = (
    f"SELECT CAST(sum(v.customer_id) AS BIGINT) AS value {_PATH} {_TAGS} "
    "WHERE lower(rtrim(g.genre_name)) = 'horror'"
)
TOTAL_GENRE_AUDIENCE_INTENDED_SQL = (
    f"SELECT CAST(count(DISTINCT v.customer_id) AS BIGINT) AS value {_PATH} {_TAGS} "
    "WHERE lower(rtrim(g.genre_name)) = 'horror'"
)
TOTAL_TITLE_GENRE_IDS_SQL = (
    f"SELECT CAST(sum(v.customer_id) AS BIGINT) AS value {_PATH} {_TAGS} "
    "WHERE lower(rtrim(e.episode_name)) = 'harbor lights: pilot' AND lower(rtrim(g.genre_name)) = 'comedy'"
)
TOTAL_BOTH_PLATFORM_IDS_SQL = (
    f"SELECT CAST(sum(m.membership_id) AS BIGINT) AS value {_PATH} "
    "WHERE lower(rtrim(p.platform_name)) = 'streamora' AND lower(rtrim(p.platform_name)) = 'velvet box'"
)
VIEWER_COMPUTED_COLUMNS_SQL = f"""
SELECT a.customer_id, a.n AS platform_downloads, b.n AS texas_downloads, c.n AS series_downloads,
       d.n AS language_downloads, e.n AS horror_downloads
FROM ({CUSTOMER_PLATFORM_DOWNLOADS_SQL}) a
JOIN ({CUSTOMER_PLATFORM_BREADTH_SQL}) b ON b.customer_id = a.customer_id
JOIN ({CUSTOMER_SERIES_DOWNLOADS_SQL}) c ON c.customer_id = a.customer_id
JOIN ({CUSTOMER_LANGUAGE_DOWNLOADS_SQL}) d ON d.customer_id = a.customer_id
JOIN ({CUSTOMER_GENRE_DOWNLOADS_SQL}) e ON e.customer_id = a.customer_id
"""

# Exact distinct audiences, the figures the approximate jobs must stay within 5% of.
EXACT_SERIES_AUDIENCE_SQL = (
    f"SELECT s.series_id, CAST(count(DISTINCT v.customer_id) AS BIGINT) AS viewers {_PATH} "
    "GROUP BY s.series_id"
)
EXACT_GENRE_AUDIENCE_SQL = (
    f"SELECT g.genre_id, CAST(count(DISTINCT v.customer_id) AS BIGINT) AS viewers {_PATH} {_TAGS} "
    "GROUP BY g.genre_id"
)
