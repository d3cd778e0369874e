"""Business rules against SQL, the audit against per-rule counts, and the gates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablehelp import duck_rows, sf_dir, spark_rows
from reelhouse.plans import rules as R
from reelhouse.sources.tables import from_frames, open_tables

JOBS = {
    "rule_platform_territory": R.rule_platform_territory_job,
    "rule_platform_territory_intended": R.rule_platform_territory_intended_job,
    "rule_state_genre_age": R.rule_state_genre_age_job,
    "rule_state_genre_age_intended": R.rule_state_genre_age_intended_job,
    "rule_platform_allowlist": R.rule_platform_allowlist_job,
    "rule_platform_allowlist_intended": R.rule_platform_allowlist_intended_job,
    "rule_membership_cutoff": R.rule_membership_cutoff_job,
    "rule_membership_cutoff_intended": R.rule_membership_cutoff_intended_job,
    "rule_genre_min_age": R.rule_genre_min_age_job,
    "rule_genre_min_age_intended": R.rule_genre_min_age_intended_job,
    "rule_membership_min_age": R.rule_membership_min_age_job,
    "rule_membership_min_age_intended": R.rule_membership_min_age_intended_job,
    "rule_download_curfew": R.rule_download_curfew_job,
    "rule_download_curfew_intended": R.rule_download_curfew_intended_job,
    "rule_survey_tenure": R.rule_survey_tenure_job,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_rule_matches_sql(spark, scale, name):
    root = sf_dir(scale)
    assert spark_rows(JOBS[name](spark, root)) == duck_rows(root, R.RULE_SQL[name])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intended_tenure_rule_returns_responses(spark, scale):
    root = sf_dir(scale)
    got = spark_rows(R.rule_survey_tenure_intended_job(spark, root))
    assert got == duck_rows(root, R.SURVEY_TENURE_RESPONSES_SQL) and got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_matches_sql(spark, scale):
    root = sf_dir(scale)
    assert spark_rows(R.audit_rules_job(spark, root)) == duck_rows(root, R.AUDIT_RULES_SQL)


def test_most_rules_fire_on_sf001(spark):
    rows = R.audit_rules_job(spark, sf_dir("sf0.01")).collect()
    fired = {(r.rule, r.mode) for r in rows if r.violated}
    assert len(rows) == 15
    assert ("rule_download_curfew", "as_written") in fired
    assert ("rule_state_genre_age", "as_written") not in fired
    assert len(fired) >= 10


def _curfew_tables(spark):
    """Two downloads by a 20-year-old, at 04:00:00 and 04:00:00.5 (made up for the test)."""
    viewer = spark.createDataFrame(
        [(1, "Ann", "Lee", dt.date(2004, 5, 1), "1 St", "WA", "Town", "12345", "United States")],
        "customer_id long, cust_fname string, cust_lname string, cust_dob date, address string,"
        " state string, city string, postal_code string, country string",
    )
    membership = spark.createDataFrame(
        [(10, 1, "Basic", "d", 4.99, dt.date(2023, 1, 1), None)],
        "membership_id long, customer_id long, membership_name string, membership_descr string,"
        " membership_price double, begin_date date, end_date date",
    ).withColumn("membership_price", F.col("membership_price").cast("decimal(8,2)"))
    downloads = spark.createDataFrame(
        [(100, 5, 10, dt.datetime(2024, 1, 2, 4, 0, 0)), (101, 5, 10, dt.datetime(2024, 1, 2, 4, 0, 0, 500000))],
        "download_episode_id long, platform_episode_id long, membership_id long, download_date_time timestamp_ntz",
    )
    return from_frames(
        spark,
        {
            "viewer": viewer,
            "membership": membership,
            "download_episode": downloads,
            "platform_episode": spark.createDataFrame([(5, 1, 7)], "platform_episode_id long, platform_id long, episode_id long"),
            "tv_platform": spark.createDataFrame([(1, "Streamora", "x")], "platform_id long, platform_name string, platform_descr string"),
            "tv_episode": spark.createDataFrame([(7, 3, "Pilot")], "episode_id long, series_id long, episode_name string"),
            "tv_series": spark.createDataFrame([(3, 2, "Show")], "series_id long, language_id long, series_name string"),
            "tv_language": spark.createDataFrame([(2, "English")], "language_id long, language_name string"),
            "episode_genre": spark.createDataFrame([], "episode_genre_id long, episode_id long, genre_id long"),
            "tv_genre": spark.createDataFrame([], "genre_id long, genre_name string, genre_descr string"),
        },
    )


def test_curfew_excludes_half_second_after_four(spark):
    db = _curfew_tables(spark)
    got = [r.download_episode_id for r in R.violations(db, R.download_curfew(mode="intended")).collect()]
    assert got == [100]


def test_gate_rejects_by_first_rule(spark):
    db = _curfew_tables(spark)
    gated = R.gate_downloads(db, db.download_episode).collect()
    by_id = {r.download_episode_id: r.rejected_by for r in gated}
    # US viewer on Streamora breaks the territory rule first, for both downloads.
    assert by_id == {100: "rule_platform_territory", 101: "rule_platform_territory"}


def test_gate_keeps_every_batch_row(spark):
    db = open_tables(spark, sf_dir("sf0.001"))
    batch = db.download_episode.filter(F.col("download_date_time") >= F.lit("2024-12-01").cast("timestamp_ntz"))
    gated = R.gate_downloads(db, batch)
    assert gated.count() == batch.count()
    assert gated.filter(F.col("rejected_by").isNotNull()).count() > 0
