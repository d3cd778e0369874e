"""Audience reports against their SQL statements on whole tables, plus literal answers."""

from __future__ import annotations

import datetime as dt

import pytest

from tablehelp import  spark_rows
from reelhouse.plans import audience_sets
from reelhouse.sources.tables import from_frames


def test_cube_with_repeated_and_incomplete_downloads(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, ", ".join(f"{c} {'string' if 'name' in c or 'descr' in c or c in ('country', 'state') else 'long'}" for c in schema.split()))
    # Made up: download 1 comes twice as it is and once for another membership; three have a missing or null parent.
    db = from_frames(spark, {
        "download_episode": table(
            [(1, 1, 5), (1, 1, 5), (1, 1, 6), (2, 1, 5), (3, 2, 6), (4, None, 5), (5, 1, None), (6, 9, 5)], "download_episode_id platform_episode_id membership_id"
        ),
        "platform_episode": table([(1, 1, 1), (2, 1, 2)], "platform_episode_id platform_id episode_id"),
        "tv_platform": table([(1, "P")], "platform_id platform_name"),
        "tv_episode": table([(1, 1, "A"), (2, 1, None)], "episode_id series_id episode_name"),
        "tv_series": table([(1, 1, "S")], "series_id language_id series_name"),
        "tv_language": table([(1, "L")], "language_id language_name"),
        "membership": table([(5, 1), (6, 2)], "membership_id customer_id"),
        "viewer": table([(1, "Peru ", "x"), (2, None, None)], "customer_id country state"),
        "episode_genre": table([(1, 3), (1, 3), (1, 4)], "episode_id genre_id"),
        "tv_genre": table([(3, "G", None), (4, "H", None)], "genre_id genre_name genre_descr"),
    })
    cube = audience_sets.audience_cube(audience_sets.viewer_sets(db, audience_sets.CUBE))
    got = cube.where("platform_id is null and language_id is null").select("country", "genre_id", "viewers", "downloads")
    assert spark_rows(got) == [("peru", 3, 1, 2), ("peru", 4, 1, 2), ("peru", None, 1, 2), (None, 3, 2, 3), (None, 4, 2, 3), (None, None, 2, 4)]
