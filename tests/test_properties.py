"""Properties of the id assigner and key resolution, against brute-force answers."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.operators.ids import dense_rank_by, number_rows
from reelhouse.operators.resolve import KeyPart, resolve

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(
    keys=st.lists(st.tuples(st.integers(0, 5), st.integers(0, 3)), min_size=0, max_size=40),
    parts=st.integers(1, 6),
    start=st.integers(0, 100),
)
def test_ids_dense_ordered_and_split_independent(spark, keys, parts, start):
    df = spark.createDataFrame(keys, "a int, b int").repartition(parts)
    got = [(r.a, r.b, r.new_id) for r in number_rows(df, ["a", "b"], "new_id", start).collect()]
    assert sorted(i for _, _, i in got) == list(range(start + 1, start + len(keys) + 1))
    by_id = [(a, b) for a, b, _ in sorted(got, key=lambda t: t[2])]
    assert by_id == sorted(keys)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=30))
def test_dense_rank_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: r.rank for r in dense_rank_by(df, "v", "rank").collect()}
    distinct = sorted({v for v in values if v is not None})
    if any(v is None for v in values):
        distinct.append(None)
    want = {i: distinct.index(v) + 1 for i, v in enumerate(values)}
    assert got == want


NAMES = st.sampled_from(["Comedy", "comedy ", " Comedy", "Drama", "Café", "cafe", None])


@SETTINGS
@given(
    dim=st.lists(st.tuples(NAMES, st.sampled_from([dt.date(2000, 1, 1), dt.date(2001, 1, 1)])), max_size=8),
    probes=st.lists(st.tuples(NAMES, st.sampled_from([dt.date(2000, 1, 1), None])), max_size=10),
)
def test_resolve_matches_brute_force(spark, dim, probes):
    dim_rows = [(i + 1, n, d) for i, (n, d) in enumerate(dim)]
    probe_rows = [(i, n, d) for i, (n, d) in enumerate(probes)]
    dim_df = spark.createDataFrame(dim_rows, "id long, name string, day date")
    probe_df = spark.createDataFrame(probe_rows, "seq long, name string, day date")
    out = resolve(probe_df, dim_df, [KeyPart("name", "name", True), KeyPart("day", "day", False)], "id")
    got = {r.seq: (r.resolved_id, r.status) for r in out.collect()}

    def key(n):
        return None if n is None else n.rstrip(" ").lower()

    want = {}
    for seq, n, d in probe_rows:
        hits = [i for i, dn, dd in dim_rows if n is not None and d is not None and key(dn) == key(n) and dd == d]
        if len(hits) == 1:
            want[seq] = (hits[0], "ok")
        elif len(hits) > 1:
            want[seq] = (None, "ambiguous")
        else:
            want[seq] = (None, "missing")
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(0, 4), min_size=1, max_size=30))
def test_rank_matches_brute_force(spark, values):
    from reelhouse.operators.ids import rank_by

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    got = {r.i: r.rank for r in rank_by(df, "v", "rank").collect()}
    want = {i: 1 + sum(1 for w in values if w < v) for i, v in enumerate(values)}
    assert got == want
