"""The validated load pipeline on rows made up for the test: reasons, ids, reruns, abort."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators.loading import BatchRejected
from reelhouse.plans import loaders as L
from reelhouse.sources.schemas import SCHEMAS
from reelhouse.sources.tables import from_frames


def _db(spark):
    series = spark.createDataFrame(
        [(1, 1, "Harbor Lights"), (2, 1, "Twin"), (3, 1, "twin ")],
        "series_id long, language_id long, series_name string",
    )
    episodes = spark.createDataFrame(
        [(40, 1, "Pilot", "o", 30, None)],
        "episode_id long, series_id long, episode_name string, episode_overview string,"
        " episode_runtime int, broadcast_date date",
    )
    return from_frames(spark, {"tv_series": series, "tv_episode": episodes})


def _batch(spark):
    return spark.createDataFrame(
        [
            (1, "A name longer than thirty characters!", "o", 30, dt.date(2020, 1, 1), "harbor lights  "),
            (2, "B", None, 30, None, "Harbor Lights"),
            (3, "C", "o", 30, None, "Twin"),
            (4, "D", "o", 30, None, "Nowhere"),
            (5, "D", "o", 30, None, "Nowhere"),
            (6, "E", "o", 45, None, "HARBOR LIGHTS"),
        ],
        "seq long, episode_name string, episode_overview string, episode_runtime int,"
        " broadcast_date date, series_name string",
    )


def test_reasons_ids_and_cuts(spark):
    rows = {r.seq: r for r in L.load_episodes(_db(spark), _batch(spark)).collect()}
    assert rows[1].episode_name == "A name longer than thirty char"
    assert (rows[1].new_episode_id, rows[1].series_id) == (41, 1)
    assert rows[2].reject_reason == "null:episode_overview"
    assert rows[3].reject_reason == "ambiguous:series"
    assert rows[4].reject_reason == rows[5].reject_reason == "unknown:series"
    assert (rows[6].new_episode_id, rows[6].series_id) == (42, 1)
    assert all(rows[s].new_episode_id is None and rows[s].series_id is None for s in (2, 3, 4, 5))


def test_rerun_of_a_batch_is_not_appended_twice(spark, scratch_dir):
    out = os.path.join(scratch_dir, "episodes-rerun")
    outcome = L.load_episodes(_db(spark), _batch(spark))
    L.store(outcome, "tv_episode", out, "b1")
    L.store(outcome, "tv_episode", out, "b1")
    assert spark.read.parquet(f"{out}/tv_episode").count() == 2
    assert spark.read.parquet(f"{out}/tv_episode_rejects").count() == 4


def test_ids_continue_over_batches_and_a_rerun_keeps_them(spark, scratch_dir):
    batch = _languages(spark, ["Dutch", "Danish"])
    db = from_frames(spark, {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()})
    first = L.load_into(db, L.load_languages, "tv_language", batch, scratch_dir, "b1")
    ids = [sorted(r.new_language_id for r in first.collect())]
    for name, rows in (("b2", _languages(spark, ["Czech"])), ("b1", batch), ("b3", _languages(spark, ["Greek"]))):
        done = L.load_into(db, L.load_languages, "tv_language", rows, scratch_dir, name)
        ids.append(sorted(r.new_language_id for r in done.collect()))
    assert ids == [[1, 2], [3], [1, 2], [4]]
    assert spark.read.parquet(f"{scratch_dir}/tv_language").count() == 4


def test_each_batch_row_is_evaluated_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(name):
        seen.add(1)
        return name

    counted = F.udf(count, "string").asNondeterministic()
    batch = _batch(spark).withColumn("series_name", counted("series_name"))
    assert L.load_episodes(_db(spark), batch).count() == 6
    assert seen.value == 6


def _languages(spark, names):
    rows = [(i, "xx", name) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "seq long, language_code string, language_name string")


def test_abort_writes_nothing(spark, scratch_dir):
    out = os.path.join(scratch_dir, "episodes-abort")
    outcome = L.load_episodes(_db(spark), _batch(spark))
    with pytest.raises(BatchRejected):
        L.store(outcome, "tv_episode", out, "b1", on_error="abort")
    assert not os.path.exists(out)



@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["Harbor Lights", "twin", "Nowhere", None])),
        max_size=25,
    )
)
def test_every_row_once_and_ids_dense_in_seq_order(spark, rows):
    batch = spark.createDataFrame(
        [(i + 1, name, "o", 30, None, series) for i, (name, series) in enumerate(rows)],
        "seq long, episode_name string, episode_overview string, episode_runtime int,"
        " broadcast_date date, series_name string",
    )
    out = {r.seq: r for r in L.load_episodes(_db(spark), batch).collect()}
    assert sorted(out) == list(range(1, len(rows) + 1))
    next_id = 41
    for seq in sorted(out):
        name, series = rows[seq - 1]
        key = None if series is None else series.rstrip(" ").lower()
        if name is None:
            want = "null:episode_name"
        elif series is None:
            want = "null:series_name"
        elif key == "twin":
            want = "ambiguous:series"
        elif key != "harbor lights":
            want = "unknown:series"
        else:
            want = None
        assert out[seq].reject_reason == want
        if want is None:
            assert out[seq].new_episode_id == next_id
            next_id += 1
        else:
            assert out[seq].new_episode_id is None
