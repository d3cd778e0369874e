"""Per-viewer metrics and totals against SQL; approximate audiences against exact counts."""

from __future__ import annotations

import pytest

from tablehelp import duck, duck_rows, sf_dir, spark_rows
from reelhouse.plans import metrics as M
from reelhouse.plans.paths import watched_ids
from reelhouse.sources.tables import from_frames

CASES = [
    (M.customer_platform_downloads_job, M.CUSTOMER_PLATFORM_DOWNLOADS_SQL),
    (M.customer_platform_breadth_job, M.CUSTOMER_PLATFORM_BREADTH_SQL),
    (M.customer_platform_breadth_intended_job, M.CUSTOMER_PLATFORM_BREADTH_INTENDED_SQL),
    (M.customer_series_downloads_job, M.CUSTOMER_SERIES_DOWNLOADS_SQL),
    (M.customer_language_downloads_job, M.CUSTOMER_LANGUAGE_DOWNLOADS_SQL),
    (M.customer_genre_downloads_job, M.CUSTOMER_GENRE_DOWNLOADS_SQL),
    (M.language_episode_count_job, M.LANGUAGE_EPISODE_COUNT_SQL),
    (M.title_genre_downloads_job, M.TITLE_GENRE_DOWNLOADS_SQL),
    (M.title_genre_downloads_intended_job, M.TITLE_GENRE_DOWNLOADS_INTENDED_SQL),
    (M.memberships_on_both_platforms_job, M.MEMBERSHIPS_ON_BOTH_PLATFORMS_SQL),
    (M.memberships_on_both_platforms_intended_job, M.MEMBERSHIPS_ON_BOTH_PLATFORMS_INTENDED_SQL),
    (M.total_memberships_by_age_job, M.TOTAL_MEMBERSHIPS_BY_AGE_SQL),
    (M.total_memberships_by_age_intended_job, M.TOTAL_MEMBERSHIPS_BY_AGE_INTENDED_SQL),
    (M.total_state_platform_audience_job, M.TOTAL_STATE_PLATFORM_AUDIENCE_SQL),
    (M.total_state_platform_audience_intended_job, M.TOTAL_STATE_PLATFORM_AUDIENCE_INTENDED_SQL),
    (M.total_series_audience_job, M.TOTAL_SERIES_AUDIENCE_SQL),
    (M.total_series_audience_intended_job, M.TOTAL_SERIES_AUDIENCE_INTENDED_SQL),
    (M.total_genre_audience_job, M.TOTAL_GENRE_AUDIENCE_SQL),
    (M.total_genre_audience_intended_job, M.TOTAL_GENRE_AUDIENCE_INTENDED_SQL),
    (M.total_title_genre_ids_job, M.TOTAL_TITLE_GENRE_IDS_SQL),
    (M.total_both_platform_ids_job, M.TOTAL_BOTH_PLATFORM_IDS_SQL),
    (M.viewer_computed_columns_job, M.VIEWER_COMPUTED_COLUMNS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_metric_matches_sql(spark, scale, job, sql):
    root = sf_dir(scale)
    assert spark_rows(job(spark, root)) == duck_rows(root, sql)


def test_keyed_metrics_are_not_all_zero(spark):
    root = sf_dir("sf0.01")
    for job in (M.customer_platform_downloads_job, M.customer_genre_downloads_job):
        assert job(spark, root).agg({"n": "sum"}).first()[0] > 0


def test_computed_columns_written(spark, scratch_dir):
    out = f"{scratch_dir}/viewer_computed"
    df = M.viewer_computed_columns_job(spark, sf_dir("sf0.001"), out=out)
    assert df.count() == spark.read.parquet(out).count()
    assert "cust_fname" in spark.read.parquet(out).columns


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql,key",
    [
        (M.approx_series_audience_job, M.EXACT_SERIES_AUDIENCE_SQL, "series_id"),
        (M.approx_genre_audience_job, M.EXACT_GENRE_AUDIENCE_SQL, "genre_id"),
    ],
)
def test_approx_audience_within_five_percent(spark, scale, job, sql, key):
    root = sf_dir(scale)
    got = {r[key]: r["viewers"] for r in job(spark, root).collect()}
    exact = dict(duck(root).execute(sql).fetchall())
    assert set(got) == set(exact)
    for k, e in exact.items():
        assert abs(got[k] - e) <= 0.05 * e, (k, got[k], e)


def test_watched_ids_are_each_viewers_own_once(spark):
    big = 10**15
    series = {1: -1, 2: 0, 3: 63, 4: 64, 5: big}
    db = from_frames(spark, {
        "download_episode": spark.createDataFrame(
            [(p, m) for p in (1, 2, 3, 4, 5, 5, 9) for m in (1, 2)] + [(3, 3), (4, 4), (4, 5)], "platform_episode_id long, membership_id long"
        ),
        "membership": spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, 99)], "membership_id long, customer_id long"),
        "viewer": spark.createDataFrame([(7,), (8,)], "customer_id long"),
    })
    found = watched_ids(db, spark.createDataFrame(list(series.items()), "platform_episode_id long, series_id long"), "series_id")
    assert sorted(map(tuple, found.collect())) == [*((7, s) for s in series.values()), (8, 63)]
