"""Catalogue and audience reports.

Each report is a function of a ``Tables`` data set returning a DataFrame, with
a ``*_job(spark, root)`` twin that opens the tables under ``root``.  Reports
keep bag semantics: a repeated download, credit or tag gives a repeated row.
Most reports exist in two modes: ``as_written`` computes the report exactly as
it is defined, slips included, so existing numbers stay comparable;
``intended`` computes what its description promises.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import age_cutoff, as_midnight
from reelhouse.functions.names import name_eq
from reelhouse.plans.paths import genre_tags, viewing
from reelhouse.sources.tables import Tables, open_tables


def series_audience(
    db: Tables,
    country: str = "United Kingdom",
    series: str = "Harbor Lights",
    platform: str = "Streamora",
) -> DataFrame:
    """Customers of a country who downloaded a series from a platform.

    One row per matching download: a viewer who downloaded three episodes
    appears three times.
    """
    rows = viewing(
        db,
        listing_filter=name_eq("series_name", series) & name_eq("platform_name", platform),
        member_filter=name_eq("country", country),
    )
    return rows.select("customer_id", "cust_fname", "cust_lname")


def _cast_on_episodes(db: Tables, fname: str, lname: str) -> DataFrame:
    return db.cast_credit.filter(
        name_eq("person_fname", fname) & name_eq("person_lname", lname)
    )


def episodes_by_person_genre_language(
    db: Tables,
    fname: str = "Orla",
    lname: str = "Venn",
    genre: str = "Comedy",
    language: str = "English",
) -> DataFrame:
    """Episodes where a person has any credit, tagged with a genre, in a language.

    One row per (credit row, matching tag).
    """
    episodes = (
        db.tv_episode.select("episode_id", "series_id", "episode_name")
        .join(db.tv_series.select("series_id", "language_id"), "series_id")
        .join(
            db.tv_language.select("language_id", "language_name").filter(
                name_eq("language_name", language)
            ),
            "language_id",
        )
    )
    return (
        _cast_on_episodes(db, fname, lname)
        .select("episode_id")
        .join(episodes, "episode_id")
        .join(genre_tags(db, genre).select("episode_id"), "episode_id")
        .select("episode_id", "episode_name")
    )


def episodes_by_person(
    db: Tables, fname: str = "Tamsin", lname: str = "Rook", genre: str | None = None
) -> DataFrame:
    """Episode names of every credit of a person (not a character), optionally in a genre."""
    credits = _cast_on_episodes(db, fname, lname).select("episode_id")
    if genre is not None:
        credits = credits.join(genre_tags(db, genre).select("episode_id"), "episode_id")
    return credits.join(db.tv_episode.select("episode_id", "episode_name"), "episode_id").select(
        "episode_name"
    )


def person_genre_credits(
    db: Tables,
    fname: str = "Dov",
    lname: str = "Marlow",
    genre: str = "Romance",
    as_of: dt.datetime | None = None,
    mode: str = "as_written",
) -> DataFrame:
    """Fans of a performer's genre work.

    as_written: the performer's own row once per credit on an episode of the
    genre.  intended: distinct viewers aged 20 (born after cutoff(21), on or
    before cutoff(20)) who downloaded such an episode.
    """
    credits = _cast_on_episodes(db, fname, lname)
    tags = genre_tags(db, genre).select("episode_id")
    if mode == "as_written":
        return credits.join(tags, "episode_id").select("person_id", "person_fname", "person_lname")
    episodes = credits.select("episode_id").join(tags, "episode_id").distinct()
    watched = (
        db.download_episode.select("platform_episode_id", "membership_id")
        .join(
            db.platform_episode.select("platform_episode_id", "episode_id").join(
                episodes, "episode_id", "left_semi"
            ),
            "platform_episode_id",
            "left_semi",
        )
        .join(db.membership.select("membership_id", "customer_id"), "membership_id")
        .select("customer_id")
    )
    dob = as_midnight("cust_dob")
    young = db.viewer.filter((dob > age_cutoff(as_of, 21)) & (dob <= age_cutoff(as_of, 20)))
    return young.join(watched, "customer_id", "left_semi").select(
        "customer_id", "cust_fname", "cust_lname"
    )


def episodes_by_language(db: Tables, language: str = "Spanish") -> DataFrame:
    """Episodes of series in one language."""
    return (
        db.tv_episode.select("episode_id", "series_id", "episode_name")
        .join(db.tv_series.select("series_id", "language_id"), "series_id")
        .join(
            db.tv_language.filter(name_eq("language_name", language)).select("language_id"),
            "language_id",
        )
        .select("episode_id", "episode_name")
    )


def person_platform_credits(
    db: Tables,
    fname: str = "Orla",
    lname: str = "Venn",
    platform: str = "Velvet Box",
    mode: str = "as_written",
) -> DataFrame:
    """A person's work on a platform.

    as_written: the person's row once per credit and per listing of the
    credited episode on the platform.  intended: the distinct episodes.
    """
    credits = _cast_on_episodes(db, fname, lname)
    on_platform = db.platform_episode.select("platform_id", "episode_id").join(
        db.tv_platform.filter(name_eq("platform_name", platform)).select("platform_id"),
        "platform_id",
    )
    if mode == "as_written":
        return credits.join(on_platform.select("episode_id"), "episode_id").select(
            "person_id", "person_fname", "person_lname"
        )
    return (
        db.tv_episode.select("episode_id", "episode_name")
        .join(credits.select("episode_id"), "episode_id", "left_semi")
        .join(on_platform.select("episode_id"), "episode_id", "left_semi")
    )


def rank_languages_by_episodes(db: Tables) -> DataFrame:
    """Rank language names by episode count, ascending (1 = fewest), gaps after ties.

    Grouped by the name as stored, after a partial+final aggregation of the
    episode join.  The rank comes from the distributed ranker, so no stage holds
    every group even if the language list grows.
    """
    from reelhouse.operators.ids import rank_by

    counts = (
        db.tv_episode.select("series_id")
        .join(db.tv_series.select("series_id", "language_id"), "series_id")
        .join(db.tv_language.select("language_id", "language_name"), "language_id")
        .groupBy("language_name")
        .agg(F.count("*").alias("n"))
    )
    return rank_by(counts, "n", "rank").select(F.col("rank").cast("long"), "language_name")


def rank_series_by_runtime(db: Tables, mode: str = "as_written") -> DataFrame:
    """Dense rank of series by total runtime, ascending.

    as_written: each integer runtime is read as a datetime (that many whole
    days after 1900-01-01) and its hours, minutes and seconds are summed, so
    every total is 0 and every ranking 1.  intended: rank by summed minutes.

    The ranking is computed without a single-partition window: distinct totals
    get dense ordinal ids from the distributed id assigner and are joined back.
    """
    from reelhouse.operators.ids import dense_rank_by

    joined = db.tv_episode.select("series_id", "episode_runtime").join(
        db.tv_series.select("series_id", "series_name"), "series_id"
    )
    if mode == "as_written":
        as_datetime = F.date_add(F.lit(dt.date(1900, 1, 1)), F.col("episode_runtime")).cast(
            "timestamp_ntz"
        )
        value = F.hour(as_datetime) * 3600 + F.minute(as_datetime) * 60 + F.second(as_datetime)
    else:
        value = F.col("episode_runtime").cast("long")
    totals = joined.groupBy("series_id", "series_name").agg(F.sum(value).alias("total"))
    ranked = dense_rank_by(totals, "total", "ranking")
    if mode == "as_written":
        return ranked.select("ranking", "series_name")
    return ranked.select("series_id", "ranking", "series_name")


def monthly_platform_downloads(db: Tables) -> DataFrame:
    """Downloads and distinct viewers per platform and calendar month, for trend reports.

    Only downloads whose whole chain exists count.  Listings and memberships are
    hashed and the downloads stream past them, so no task sorts or holds its
    downloads.  A viewer's months on a platform are the bits of one number until
    all their downloads have met.
    """
    from reelhouse.plans.paths import listings, members

    day, no_month = F.to_date("download_date_time"), -1
    seen = (
        db.download_episode.select("platform_episode_id", "membership_id", "download_date_time")
        .join(listings(db).select("platform_episode_id", "platform_id").hint("shuffle_hash"), "platform_episode_id")
        .select("membership_id", "platform_id", F.coalesce(12 * F.year(day) + F.month(day) - 1, F.lit(no_month)).alias("number"))
        .join(members(db).select("membership_id", "customer_id").hint("shuffle_hash"), "membership_id")
    )
    downloads = seen.groupBy("platform_id", "number").agg(F.count("*").alias("downloads"))
    place = F.pmod("number", F.lit(64))
    months = seen.withColumns({"first": F.col("number") - place, "bit": place}).groupBy("customer_id", "platform_id", "first").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("months")
    )
    bits = F.explode(F.expr("filter(sequence(0, 63), k -> getbit(months, k) = 1)"))
    viewers = (
        months.select("platform_id", "first", bits.alias("bit"))
        .groupBy("platform_id", (F.col("first") + F.col("bit")).alias("number")).agg(F.count("*").alias("viewers"))
    )
    month = F.when(F.col("number") != no_month, F.make_date(F.floor(F.col("number") / 12).cast("int"), F.pmod("number", F.lit(12)) + 1, F.lit(1)))
    return (
        downloads.join(viewers, ["platform_id", "number"])
        .join(db.tv_platform.select("platform_id", "platform_name"), "platform_id")
        .select("platform_id", "platform_name", month.alias("month"), "downloads", "viewers")
    )


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.


def series_audience_job(spark: SparkSession, root: str) -> DataFrame:
    return series_audience(open_tables(spark, root))


def episodes_by_person_genre_language_job(spark: SparkSession, root: str) -> DataFrame:
    return episodes_by_person_genre_language(open_tables(spark, root))


def episodes_by_person_job(spark: SparkSession, root: str) -> DataFrame:
    return episodes_by_person(open_tables(spark, root))


def person_genre_credits_job(spark: SparkSession, root: str) -> DataFrame:
    return person_genre_credits(open_tables(spark, root))


def person_genre_credits_intended_job(spark: SparkSession, root: str) -> DataFrame:
    return person_genre_credits(open_tables(spark, root), mode="intended")


def episodes_by_language_job(spark: SparkSession, root: str) -> DataFrame:
    return episodes_by_language(open_tables(spark, root))


def person_platform_credits_job(spark: SparkSession, root: str) -> DataFrame:
    return person_platform_credits(open_tables(spark, root))


def person_platform_credits_intended_job(spark: SparkSession, root: str) -> DataFrame:
    return person_platform_credits(open_tables(spark, root), mode="intended")


def rank_languages_by_episodes_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_languages_by_episodes(open_tables(spark, root))


def rank_series_by_runtime_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_series_by_runtime(open_tables(spark, root))


def rank_series_by_runtime_intended_job(spark: SparkSession, root: str) -> DataFrame:
    return rank_series_by_runtime(open_tables(spark, root), mode="intended")


def monthly_platform_downloads_job(spark: SparkSession, root: str) -> DataFrame:
    return monthly_platform_downloads(open_tables(spark, root))


# ----------------------------------------------------------------------------
# The same reports in DuckDB SQL over views named like the tables; tests
# compare each report with its statement.

_VIEWING_FROM = """
FROM download_episode d
JOIN platform_episode pe ON pe.platform_episode_id = d.platform_episode_id
JOIN tv_platform p ON p.platform_id = pe.platform_id
JOIN tv_episode e ON e.episode_id = pe.episode_id
JOIN tv_series s ON s.series_id = e.series_id
JOIN tv_language l ON l.language_id = s.language_id
JOIN membership m ON m.membership_id = d.membership_id
JOIN viewer v ON v.customer_id = m.customer_id
"""

SERIES_AUDIENCE_SQL = f"""
SELECT v.customer_id, v.cust_fname, v.cust_lname
{_VIEWING_FROM}
WHERE lower(rtrim(v.country)) = 'united kingdom'
  AND lower(rtrim(s.series_name)) = 'harbor lights'
  AND lower(rtrim(p.platform_name)) = 'streamora'
"""

EPISODES_BY_PERSON_GENRE_LANGUAGE_SQL = """
SELECT e.episode_id, e.episode_name
FROM cast_credit c
JOIN tv_episode e ON e.episode_id = c.episode_id
JOIN tv_series s ON s.series_id = e.series_id
JOIN tv_language l ON l.language_id = s.language_id
JOIN episode_genre eg ON eg.episode_id = e.episode_id
JOIN tv_genre g ON g.genre_id = eg.genre_id
WHERE lower(rtrim(c.person_fname)) = 'orla' AND lower(rtrim(c.person_lname)) = 'venn'
  AND lower(rtrim(g.genre_name)) = 'comedy' AND lower(rtrim(l.language_name)) = 'english'
"""

EPISODES_BY_PERSON_SQL = """
SELECT e.episode_name
FROM cast_credit c JOIN tv_episode e ON e.episode_id = c.episode_id
WHERE lower(rtrim(c.person_fname)) = 'tamsin' AND lower(rtrim(c.person_lname)) = 'rook'
"""

PERSON_GENRE_CREDITS_SQL = """
SELECT c.person_id, c.person_fname, c.person_lname
FROM cast_credit c
JOIN episode_genre eg ON eg.episode_id = c.episode_id
JOIN tv_genre g ON g.genre_id = eg.genre_id
WHERE lower(rtrim(c.person_fname)) = 'dov' AND lower(rtrim(c.person_lname)) = 'marlow'
  AND lower(rtrim(g.genre_name)) = 'romance'
"""

PERSON_GENRE_CREDITS_INTENDED_SQL = """
WITH eps AS (
  SELECT DISTINCT c.episode_id
  FROM cast_credit c
  JOIN episode_genre eg ON eg.episode_id = c.episode_id
  JOIN tv_genre g ON g.genre_id = eg.genre_id
  WHERE lower(rtrim(c.person_fname)) = 'dov' AND lower(rtrim(c.person_lname)) = 'marlow'
    AND lower(rtrim(g.genre_name)) = 'romance'
)
SELECT v.customer_id, v.cust_fname, v.cust_lname
FROM viewer v
WHERE CAST(v.cust_dob AS TIMESTAMP) > TIMESTAMP '2024-02-01' - INTERVAL (21 * 8766) HOUR
  AND CAST(v.cust_dob AS TIMESTAMP) <= TIMESTAMP '2024-02-01' - INTERVAL (20 * 8766) HOUR
  AND EXISTS (
    SELECT 1 FROM download_episode d
    JOIN platform_episode pe ON pe.platform_episode_id = d.platform_episode_id
    JOIN membership m ON m.membership_id = d.membership_id
    WHERE m.customer_id = v.customer_id AND pe.episode_id IN (SELECT episode_id FROM eps)
  )
"""

EPISODES_BY_LANGUAGE_SQL = """
SELECT e.episode_id, e.episode_name
FROM tv_episode e
JOIN tv_series s ON s.series_id = e.series_id
JOIN tv_language l ON l.language_id = s.language_id
WHERE lower(rtrim(l.language_name)) = 'spanish'
"""

PERSON_PLATFORM_CREDITS_SQL = """
SELECT c.person_id, c.person_fname, c.person_lname
FROM cast_credit c
JOIN platform_episode pe ON pe.episode_id = c.episode_id
JOIN tv_platform p ON p.platform_id = pe.platform_id
WHERE lower(rtrim(c.person_fname)) = 'orla' AND lower(rtrim(c.person_lname)) = 'venn'
  AND lower(rtrim(p.platform_name)) = 'velvet box'
"""

PERSON_PLATFORM_CREDITS_INTENDED_SQL = """
SELECT e.episode_id, e.episode_name
FROM tv_episode e
WHERE e.episode_id IN (
    SELECT episode_id FROM cast_credit
    WHERE lower(rtrim(person_fname)) = 'orla' AND lower(rtrim(person_lname)) = 'venn')
  AND e.episode_id IN (
    SELECT pe.episode_id FROM platform_episode pe
    JOIN tv_platform p ON p.platform_id = pe.platform_id
    WHERE lower(rtrim(p.platform_name)) = 'velvet box')
"""

RANK_LANGUAGES_BY_EPISODES_SQL = """
SELECT CAST(rank() OVER (ORDER BY n) AS BIGINT) AS rank, language_name
FROM (
  SELECT l.language_name, count(*) AS n
  FROM tv_episode e
  JOIN tv_series s ON s.series_id = e.series_id
  JOIN tv_language l ON l.language_id = s.language_id
  GROUP BY l.language_name
)
"""

RANK_SERIES_BY_RUNTIME_SQL = """
SELECT CAST(dense_rank() OVER (ORDER BY total) AS BIGINT) AS ranking, series_name
FROM (
  SELECT s.series_id, s.series_name,
         sum(hour(t) * 3600 + minute(t) * 60 + second(t)) AS total
  FROM (SELECT series_id, CAST(DATE '1900-01-01' + episode_runtime AS TIMESTAMP) AS t
        FROM tv_episode) e
  JOIN tv_series s ON s.series_id = e.series_id
  GROUP BY s.series_id, s.series_name
)
"""

RANK_SERIES_BY_RUNTIME_INTENDED_SQL = """
SELECT series_id, CAST(dense_rank() OVER (ORDER BY total) AS BIGINT) AS ranking, series_name
FROM (
  SELECT s.series_id, s.series_name, sum(e.episode_runtime) AS total
  FROM tv_episode e JOIN tv_series s ON s.series_id = e.series_id
  GROUP BY s.series_id, s.series_name
)
"""

MONTHLY_PLATFORM_DOWNLOADS_SQL = f"""
SELECT p.platform_id, p.platform_name, CAST(date_trunc('month', d.download_date_time) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS downloads, CAST(count(DISTINCT v.customer_id) AS BIGINT) AS viewers
{_VIEWING_FROM}
GROUP BY p.platform_id, p.platform_name, CAST(date_trunc('month', d.download_date_time) AS DATE)
"""
