"""Plan shapes: no cartesian or nested-loop joins, no row-at-a-time Python, pruned scans."""

from __future__ import annotations

import pytest

from tablehelp import sf_dir
from reelhouse.plans import audience_sets, metrics, paths, quality, reports, rules
from reelhouse.sources.tables import open_tables

JOBS = [
    reports.series_audience_job,
    reports.person_genre_credits_intended_job,
    reports.rank_languages_by_episodes_job,
    metrics.customer_genre_downloads_job,
    metrics.customer_platform_breadth_intended_job,
    metrics.title_genre_downloads_job,
    metrics.memberships_on_both_platforms_intended_job,
    metrics.total_genre_audience_intended_job,
    metrics.approx_genre_audience_job,
    rules.rule_download_curfew_intended_job,
    rules.audit_rules_job,
    quality.check_foreign_keys_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_or_python(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_fact_scan_reads_only_needed_columns(spark):
    plan = _plan(metrics.customer_genre_downloads_job(spark, sf_dir("sf0.001")))
    assert "download_date_time" not in plan
    assert "ReadSchema: struct<platform_episode_id:bigint,membership_id:bigint>" in plan or (
        "platform_episode_id" in plan and "download_episode_id" not in plan
    )


def test_downloads_are_not_sorted_to_find_their_listing(spark):
    plan = _plan(paths.downloads_per_membership(open_tables(spark, sf_dir("sf0.001"))))
    assert "ShuffledHashJoin [platform_episode_id" in plan


def test_monthly_downloads_are_neither_sorted_nor_grouped_by_membership(spark):
    plan = _plan(reports.monthly_platform_downloads_job(spark, sf_dir("sf0.001")))
    assert "ShuffledHashJoin [platform_episode_id" in plan and "ShuffledHashJoin [membership_id" in plan
    assert not any("HashAggregate(keys=" in line and "membership_id" in line for line in plan.splitlines())


def test_tasks_of_viewer_sets_follow_the_number_of_downloads(spark, monkeypatch):
    db = open_tables(spark, sf_dir("sf0.001"))
    monkeypatch.setattr(audience_sets, "TASK_ROWS", 1000)
    tasks = 1 + db.download_episode.count() // 1000
    plan = _plan(audience_sets.viewer_sets(db, audience_sets.CUBE))
    assert tasks > 1 and plan.count(f", {tasks}), REPARTITION_BY_NUM") == 2


def test_viewer_sets_count_downloads_in_the_tasks_that_drop_repeats(spark, monkeypatch):
    monkeypatch.setattr(audience_sets, "TASK_ROWS", 1000)
    plan = _plan(audience_sets.viewer_sets(open_tables(spark, sf_dir("sf0.001")), audience_sets.CUBE))
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(platform_episode_id" in line and "membership_id" in line]
    assert len(dealt) == 1 and "REPARTITION_BY_NUM" in dealt[0]
