"""Reports against their SQL statements on whole tables, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from tablehelp import duck_rows, sf_dir, spark_rows
from reelhouse.plans import reports as R

CASES = [
    (R.series_audience_job, R.SERIES_AUDIENCE_SQL),
    (R.episodes_by_person_genre_language_job, R.EPISODES_BY_PERSON_GENRE_LANGUAGE_SQL),
    (R.episodes_by_person_job, R.EPISODES_BY_PERSON_SQL),
    (R.person_genre_credits_job, R.PERSON_GENRE_CREDITS_SQL),
    (R.person_genre_credits_intended_job, R.PERSON_GENRE_CREDITS_INTENDED_SQL),
    (R.episodes_by_language_job, R.EPISODES_BY_LANGUAGE_SQL),
    (R.person_platform_credits_job, R.PERSON_PLATFORM_CREDITS_SQL),
    (R.person_platform_credits_intended_job, R.PERSON_PLATFORM_CREDITS_INTENDED_SQL),
    (R.rank_languages_by_episodes_job, R.RANK_LANGUAGES_BY_EPISODES_SQL),
    (R.rank_series_by_runtime_job, R.RANK_SERIES_BY_RUNTIME_SQL),
    (R.rank_series_by_runtime_intended_job, R.RANK_SERIES_BY_RUNTIME_INTENDED_SQL),
    (R.monthly_platform_downloads_job, R.MONTHLY_PLATFORM_DOWNLOADS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql):
    root = sf_dir(scale)
    got = spark_rows(job(spark, root))
    want = duck_rows(root, sql)
    assert got == want


def test_series_audience_not_empty(spark):
    assert R.series_audience_job(spark, sf_dir("sf0.01")).count() > 0
