"""The two join paths nearly every report, metric and rule walks.

viewing: viewer - membership - download_episode - platform_episode -+- tv_platform
                                                                    +- tv_episode - tv_series - tv_language
                                                                                  +- episode_genre - tv_genre
cast:    cast_credit - tv_episode - (series, genre or platform, as above)

A download counts only when its whole chain exists: every join is inner, so a
row with a missing parent drops out, and repeated download rows, repeated
listings and repeated tags each multiply rows.

Shape of the plans at scale.  ``download_episode`` is the only table that
grows without bound relative to the rest (about 375 downloads per listing and
30 per membership).  So the small sides are assembled first and filtered by
the query's name parameters, and the fact joins them last:

* ``listings`` pre-joins platform, episode, series and language into one
  listing-keyed table (about 1/375 of the fact);
* ``members`` pre-joins membership and viewer (about 1/30 of the fact).

Filters on names land on these small sides before the fact is touched, and
Spark decides at run time (adaptive execution, measured shuffle sizes) whether
a filtered side is small enough to broadcast; no side that grows with the data
is hinted.  Hot keys (one listing takes a tenth of all downloads) are handled
by adaptive skew-join splitting, and the counting jobs pre-aggregate the fact
per membership before it meets the membership side at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import name_eq
from reelhouse.sources.tables import Tables


def listings(db: Tables) -> DataFrame:
    """Listings whose platform, episode, series and language all exist."""
    return (
        db.platform_episode.select("platform_episode_id", "platform_id", "episode_id")
        .join(db.tv_platform.select("platform_id", "platform_name"), "platform_id")
        .join(db.tv_episode.select("episode_id", "series_id", "episode_name"), "episode_id")
        .join(db.tv_series.select("series_id", "language_id", "series_name"), "series_id")
        .join(db.tv_language.select("language_id", "language_name"), "language_id")
    )


def members(db: Tables) -> DataFrame:
    """Memberships joined to their viewer (both must exist)."""
    return db.membership.select("membership_id", "customer_id", "begin_date", "end_date").join(
        db.viewer.select(
            "customer_id", "cust_fname", "cust_lname", "cust_dob", "state", "country"
        ),
        "customer_id",
    )


def genre_tags(db: Tables, genre: str | None = None, on: str = "genre_name") -> DataFrame:
    """(episode_id, genre_id, genre_name, genre_descr) per tag, optionally one genre.

    ``on`` picks the column the genre parameter is matched against; one rule
    matches on the description instead of the name.
    """
    tags = db.episode_genre.select("episode_id", "genre_id").join(
        db.tv_genre.select("genre_id", "genre_name", "genre_descr"), "genre_id"
    )
    if genre is not None:
        tags = tags.filter(name_eq(on, genre))
    return tags


def viewing(
    db: Tables,
    listing_filter: Column | None = None,
    member_filter: Column | None = None,
    genre: str | None = None,
    listing_side: DataFrame | None = None,
) -> DataFrame:
    """One row per download (per matching tag when a genre is named) with its chain.

    The fact keeps only the columns a query uses: Catalyst prunes the Parquet
    scan to them and pushes each filter to the side it names.  ``listing_side``
    replaces ``listings(db)``, e.g. with per-listing weights already attached.
    """
    lst = listings(db) if listing_side is None else listing_side
    if listing_filter is not None:
        lst = lst.filter(listing_filter)
    if genre is not None:
        lst = lst.join(genre_tags(db, genre).select("episode_id", "genre_id", "genre_name"), "episode_id")
    mem = members(db)
    if member_filter is not None:
        mem = mem.filter(member_filter)
    fact = db.download_episode.select(
        "download_episode_id", "platform_episode_id", "membership_id", "download_date_time"
    )
    return fact.join(lst, "platform_episode_id").join(mem, "membership_id")


def listing_weights(
    db: Tables, listing_filter: Column | None = None, genre: str | None = None
) -> DataFrame:
    """(platform_episode_id, w): how many joined rows one download of a listing makes.

    Without a genre every valid listing weighs 1; with a genre, a listing weighs
    the number of its episode's matching tags (a repeated tag counts twice).
    Listings that weigh nothing are absent.
    """
    lst = listings(db)
    if listing_filter is not None:
        lst = lst.filter(listing_filter)
    lst = lst.select("platform_episode_id", "episode_id")
    if genre is None:
        return lst.select("platform_episode_id", F.lit(1).cast("long").alias("w"))
    per_episode = genre_tags(db, genre).groupBy("episode_id").agg(F.count("*").alias("w"))
    return lst.join(per_episode, "episode_id").select("platform_episode_id", "w")


def watched_ids(db: Tables, places: DataFrame, column: str) -> DataFrame:
    """(customer_id, ``column``): each id once for every viewer with a download at one of its places.

    ``places`` has platform_episode_id and ``column``.  64 neighbouring ids are the bits of one number
    until all downloads of a viewer have met, so tasks hold, sort and send far fewer rows than pairs.
    """
    downloads = db.download_episode.select("platform_episode_id", "membership_id")
    place = F.pmod(F.col(column), F.lit(64))
    people = db.membership.select("membership_id", "customer_id").join(
        db.viewer.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    held = (
        downloads.join(places.select("platform_episode_id", column), "platform_episode_id")
        .withColumns({"first": F.col(column) - place, "bit": place.cast("int")})
        .groupBy("membership_id", "first").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("ids"))
        .join(people, "membership_id").groupBy("customer_id", "first").agg(F.bit_or("ids").alias("ids"))
    )
    bits = F.explode(F.expr("filter(sequence(0, 63), k -> getbit(ids, k) = 1)"))
    return held.select("customer_id", "first", bits.alias("bit")).select("customer_id", (F.col("first") + F.col("bit")).alias(column))


def downloads_per_membership(
    db: Tables, listing_filter: Column | None = None, genre: str | None = None
) -> DataFrame:
    """(membership_id, n): joined download rows per membership, before viewers.

    The fact is reduced to one row per membership right after the listing join,
    with a map-side partial count, so the hot memberships and listings are
    collapsed before any shuffle on membership_id.  Listings are hashed, so that
    no task sorts its downloads to find theirs.
    """
    weights = listing_weights(db, listing_filter, genre).hint("shuffle_hash")
    fact = db.download_episode.select("platform_episode_id", "membership_id")
    return fact.join(weights, "platform_episode_id").groupBy("membership_id").agg(
        F.sum("w").alias("n")
    )


def downloads_per_customer(
    db: Tables,
    listing_filter: Column | None = None,
    member_filter: Column | None = None,
    genre: str | None = None,
) -> DataFrame:
    """(customer_id, n) for customers with at least one joined download row."""
    mem = members(db)
    if member_filter is not None:
        mem = mem.filter(member_filter)
    per_membership = downloads_per_membership(db, listing_filter, genre)
    return (
        per_membership.join(mem.select("membership_id", "customer_id"), "membership_id")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("n"))
    )


def per_viewer(db: Tables, counts: DataFrame, column: str = "n") -> DataFrame:
    """Every viewer row with its count, 0 where it has none (a keyed metric)."""
    return (
        db.viewer.select("customer_id")
        .join(counts, "customer_id", "left")
        .select(
            F.col("customer_id"),
            F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column),
        )
    )

