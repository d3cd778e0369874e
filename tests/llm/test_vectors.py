"""Vector search and hard negatives against all pairs, on small made-up vectors with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import graph_index, hard_negatives
from reelhouse.operators.ids import run_folder

SCHEMA = "vec_id long, embedding array<float>, label int, id string, shard string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: clusters, copies, near copies, other lengths, and unusable ones."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 24))
    points = centres[rng.integers(0, 12, 700)] + rng.standard_normal((700, 24)) * rng.choice([0.01, 0.5, 2], 700)[:, None]
    points[:90] = points[0]
    points[100:160] = points[100] + rng.standard_normal((60, 24)) * 1e-4
    rows = [(k, [float(v) for v in np.float32(p)], int(rng.integers(0, 4))) for k, p in enumerate(points)]
    odd = [None, [], [0.0] * 24, [None] * 24, [math.nan] * 24, [math.inf] * 24, [1.0, None] * 12]
    rows += [(1000 + 20 * k, v, 1) for k, v in enumerate(odd)]
    rows += [(2000 + 10 * k, [float(k), 1.0], k % 2) for k in range(30)]
    rows += [(None, rows[3][1], 1), (100_000, rows[3][1], None), rows[5], rows[5]]
    return [(*r, "clash", None) for r in rows]


def usable(rows, zeros):
    found = {}
    for key, vector, label, *_ in rows:
        if key is not None and vector and all(v is not None and math.isfinite(v) for v in vector) and (zeros or any(vector)):
            found[key] = np.array(vector), label
    return found


def test_search_finds_nearly_all_nearest(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    index = graph_index.build(table, run_folder(spark, "graph-index"), "vec_id", "embedding", shard_rows=300)
    got = {}
    for r in graph_index.search(index, table.where("vec_id % 5 = 0"), 20, "vec_id", "embedding").orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    known, hits, total = usable(rows, False), 0, 0
    for key in (k for k in known if k % 5 == 0):
        query = known[key][0]
        pairs = sorted((-float(query @ v), k) for k, (v, _) in known.items() if k != key and len(v) == len(query))[:20]
        found = got.pop(key)
        assert [r for r, _, _ in found] == list(range(1, len(pairs) + 1))
        assert [(-s, k) for _, k, s in found] == sorted((-s, k) for _, k, s in found)
        assert all(math.isclose(s, float(query @ known[k][0]), abs_tol=1e-9) for _, k, s in found)
        hits, total = hits + len({k for _, k in pairs} & {k for _, k, _ in found}), total + len(pairs)
    assert not got and hits >= 0.95 * total


def test_copies_answer_by_smallest_id(spark):
    table = spark.createDataFrame([(k, [1.0, 2.0]) for k in range(200)], "id long, vector array<double>")
    index = graph_index.build(table, run_folder(spark, "graph-index"), shard_rows=50)
    found = graph_index.search(index, table.where("id = 3"), 4).orderBy("rank").collect()
    assert [r["id"] for r in found] == [0, 1, 2, 4]


def test_empty_tables_have_no_answers(spark):
    none = spark.createDataFrame([], SCHEMA)
    index = graph_index.build(none, run_folder(spark, "graph-index"), "vec_id", "embedding")
    assert graph_index.search(index, none, 20, "vec_id", "embedding").count() == 0
    assert hard_negatives.mine(none, run_folder(spark, "hard-negatives"), F.col("id") % 5 == 0, "vec_id", "embedding").count() == 0


def test_hard_negatives_equal_all_pairs(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine(table, run_folder(spark, "hard-negatives"), F.col("id") % 5 == 0, "vec_id", "embedding")
    known = {k: (np.floor(v * 256).astype(np.int64), label) for k, (v, label) in usable(rows, True).items() if label is not None}
    want = []
    for anchor in (k for k in known if k % 5 == 0):
        query, label = known[anchor]
        scored = sorted((-int(query @ v), k, other) for k, (v, other) in known.items() if k != anchor and len(v) == len(query))
        for best, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(-s, k) for s, k, other in scored if other != label and 30 * -best <= 100 * -s <= 90 * -best][:10]
            want += [(anchor, positive, rank, k, -best, s) for rank, (s, k) in enumerate(fitting, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


@pytest.mark.parametrize("dim", [1, 3, 64, 100])
def test_intervals_hold_every_product(dim):
    rng = np.random.default_rng(dim)
    whole = np.floor(rng.standard_normal((50, dim)) * rng.choice([0, 1, 300], (50, 1)))
    side = hard_negatives._Side.__new__(hard_negatives._Side)
    side.id, side.whole, side.length = np.arange(50), whole.astype(np.int64), np.linalg.norm(whole, axis=1)
    side.bits, side.alignment, side.rest = hard_negatives.codes(whole)
    low, high = hard_negatives.bounds(side, slice(0, 50), side)
    assert (low <= whole @ whole.T).all() and (whole @ whole.T <= high).all()
