"""Constraint checks against SQL, and the planted faults of the odd tables."""

from __future__ import annotations

import pytest

from tablehelp import duck_rows, sf_dir, spark_rows
from reelhouse.plans import quality as Q

CASES = [
    (Q.check_columns_job, Q.CHECK_COLUMNS_SQL),
    (Q.check_primary_key_job, Q.CHECK_PRIMARY_KEY_SQL),
    (Q.check_foreign_keys_job, Q.CHECK_FOREIGN_KEYS_SQL),
    (Q.table_counts_job, Q.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, scale, job, sql):
    root = sf_dir(scale)
    assert spark_rows(job(spark, root)) == duck_rows(root, sql)


def test_checks_find_planted_faults(spark):
    root = sf_dir("sf0.01")
    keys = {r.table_name for r in Q.check_primary_key_job(spark, root).collect()}
    assert "download_episode" in keys  # rows delivered twice
    refs = {(r.table_name, r.column_name) for r in Q.check_foreign_keys_job(spark, root).collect()}
    assert ("membership", "customer_id") in refs
    widths = {
        (r.table_name, r.column_name): r.violations
        for r in Q.check_columns_job(spark, root).collect()
        if r.check == "max_length"
    }
    assert widths[("viewer", "address")] > 0
