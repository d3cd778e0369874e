"""The late-arrival report against SQL, and the running maximum against brute force."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablehelp import duck_rows, sf_dir, spark_rows
from reelhouse.operators.ids import prior_max
from reelhouse.plans import arrivals as A


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_downloads_match_sql(spark, scale):
    root = sf_dir(scale)
    assert spark_rows(A.late_downloads_job(spark, root)) == duck_rows(root, A.LATE_DOWNLOADS_SQL)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.integers(0, 20), st.integers(0, 100)), min_size=1, max_size=40), parts=st.integers(1, 5))
def test_prior_max_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k long, v long").repartition(parts)
    got = sorted((r.k, r.v, r.pm) for r in prior_max(df, "k", "v", "pm").collect())
    want = sorted((k, v, max((w for j, w in rows if j < k), default=None)) for k, v in rows)
    assert got == want
