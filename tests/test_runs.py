"""Loads that build on earlier runs: made-up rows with literal answers, repeated and interrupted runs."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.ids import rank_by, running_sums
from reelhouse.operators.loading import put_runs
from reelhouse.plans import audience_sets, book_updates, quarantine, rules, signups
from reelhouse.sources.schemas import SCHEMAS
from reelhouse.sources.tables import open_tables
from tablehelp import duck_rows, sf_dir, spark_rows

BORN = dt.date(1990, 1, 1)
SIGNUPS = "seq long, load_batch string, cust_fname string, cust_lname string, cust_dob date"


@pytest.fixture
def out(scratch_dir):
    return os.path.join(scratch_dir, uuid.uuid4().hex)


def signup_rows(spark):
    # Made-up people: one signs up three times under other spellings, one has no name.
    rows = [
        (5, "2020-01", "Ann", "Lee", BORN), (2, "2020-01", "Bo", "Ek", BORN), (9, "2020-01", "ANN ", "lee", BORN),
        (3, "2020-02", None, "Lee", BORN), (1, "2020-02", " Ann", "Lee", BORN), (4, "2020-02", "ann", "Lee", BORN),
        (7, "2020-03", "Cy", "Ott", BORN), (8, "2020-03", "Bo", "Ek", dt.date(1991, 1, 1)), (6, "2020-03", "Bo", "Ek", BORN),
    ]
    details = {c: F.lit("x") for c in ("address", "state", "city", "postal_code", "country", "membership_name", "membership_descr")}
    money = {"membership_price": F.lit(Decimal("9.99")).cast("decimal(8,2)"), "begin_date": F.lit(BORN), "end_date": F.lit(None).cast("date")}
    return spark.createDataFrame(rows, SIGNUPS).withColumns(details | money)


SIGNED_UP = [
    (1, 3, 4, None), (2, 1, 1, None), (3, None, None, "null:fname"), (4, 2, 5, None), (5, 2, 2, None),
    (6, 1, 6, None), (7, 4, 7, None), (8, 5, 8, None), (9, 2, 3, None),
]


def stored(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=str)


@pytest.mark.parametrize("passes", [[["2020-01", "2020-02", "2020-03"]], [["2020-01"], ["2020-02"], ["2020-02", "2020-03"], ["2020-03"]]])
def test_signups_get_the_same_ids_together_and_one_by_one(spark, out, passes):
    rows = signup_rows(spark)
    for months in passes:
        signups.load_signups(rows.where(F.col("load_batch").isin(months)), out)
    got = spark.read.parquet(f"{out}/signup_outcome").select("seq", "new_customer_id", "new_membership_id", "reject_reason")
    assert sorted(map(tuple, got.collect())) == SIGNED_UP
    viewers = {r.customer_id: r.cust_fname for r in spark.read.parquet(f"{out}/viewer").collect()}
    assert viewers == {1: "Bo", 2: "Ann", 3: " Ann", 4: "Cy", 5: "Bo"}
    assert [r[0] for r in spark.read.parquet(f"{out}/membership").select("membership_id").orderBy("membership_id").collect()] == list(range(1, 9))


def test_a_run_that_stopped_early_is_completed_with_its_ids(spark, out):
    rows = signup_rows(spark)
    signups.load_signups(rows.where("load_batch = '2020-01'"), out)
    known = spark.read.parquet(f"{out}/viewer_keys").drop("load_batch")
    put_runs({f"{out}/signup_outcome": signups.decide(rows.where("load_batch = '2020-02'"), known, 3)})  # and stops here
    returned = signups.load_signups(rows.where("load_batch > '2020-01'"), out).drop("load_batch")
    assert sorted(map(tuple, returned.collect())) == [r for r in SIGNED_UP if r[0] in (1, 3, 4, 6, 7, 8)]
    before = stored(spark, f"{out}/membership"), stored(spark, f"{out}/viewer")
    signups.load_signups(rows, out)
    assert (stored(spark, f"{out}/membership"), stored(spark, f"{out}/viewer")) == before


def page(title, price, genre):
    """A made-up detail page."""
    parts = "".join(f"<li><a>{g}</a></li>" for g in ("Home", "Books", genre) if g)
    price = f'<p class="price_color">{price}</p>' if price else ""
    return f'<ul class="breadcrumb">{parts}</ul><h1>{title}</h1>{price}'


def test_books_follow_their_latest_accepted_page(spark, out):
    at = lambda day, hour=0: dt.datetime(2024, 11, day, hour)
    rows = [
        (1, "u/a", at(1), page("A", "£1", "Art")), (2, "u/b", at(1), page("B", "£1,000.50", "art ")), (3, "u/c", at(1), page("C", None, "New")),
        (4, "u/a", at(2, 5), page("A2", "2", "Poetry")), (5, "u/a", at(2, 4), page("A1", "3", "Art")), (6, "u/b", at(2), page("B2", None, "Art")),
        (7, "u/c", at(3), page("C", "$4", "New")), (8, "u/x", at(3), "<p>no title</p>"), (9, "u/y", at(3), None), (10, "U/a", at(3), page("Other", "5", " Art")),
    ]
    pages = book_updates.daily_pages(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, html string"))
    want = [
        (1, "u/a", "A2", Decimal("2.0000"), 2, 4), (2, "u/b", "B", Decimal("1000.5000"), 1, 2),
        (3, "u/c", "C", Decimal("4.0000"), 3, 7), (4, "U/a", "Other", Decimal("5.0000"), 4, 10),
    ]
    columns = ["book_id", "url", "book_title", "book_price", "book_genre_id", "last_page_id"]
    current = lambda: sorted(map(tuple, book_updates.current_books(spark, out).select(*columns).collect()))
    book_updates.refresh_books(pages.where("load_batch = '2024-11-01'"), out)
    book_updates.compact(spark, out)
    assert current() == [(1, "u/a", "A", Decimal("1.0000"), 1, 1), want[1]]
    book_updates.refresh_books(pages, out)
    assert current() == want
    book_updates.refresh_books(pages.where("load_batch = '2024-11-03'"), out)
    book_updates.compact(spark, out)
    assert current() == want
    genres = spark.read.parquet(f"{out}/book_genre").select("book_genre_id", "genre_name")
    assert sorted(map(tuple, genres.collect())) == [(1, "Art"), (2, "Poetry"), (3, "New"), (4, " Art")]
    assert {r.page_id: r.reject_reason for r in spark.read.parquet(f"{out}/book_rejects").collect()} == {3: "null:book_price", 6: "null:book_price"}


def test_running_sums_and_ranks_with_heavy_ties(spark):
    rows = spark.range(5_000).select("id", F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id") % 3).alias("v")).repartition(5)
    summed = {r.id: r.upto for r in running_sums(rows, ["id"], {"upto": F.col("v")}).collect()}
    total = 0
    for k in range(5_000):
        total += 7 if k % 10 else k % 3
        assert summed[k] == total
    ranks = {(r.v, r.rank) for r in rank_by(rows, "v").collect()}
    assert ranks == {(0, 1), (1, 168), (2, 335), (7, 501)}


def test_waiting_downloads_load_once_their_membership_is_stored(spark, out):
    at = lambda month: dt.datetime(2024, month, 5)
    listings = spark.createDataFrame([(1,)], "platform_episode_id long")
    # Made up: download 3 is delivered twice, 4 has no listing, 5 no membership at all.
    downloads = spark.createDataFrame(
        [(1, 1, 10, at(1)), (2, 1, 20, at(1)), (3, 1, 30, at(2)), (3, 1, 30, at(2)), (4, 9, 10, at(2)), (5, 1, 99, at(2)), (6, 1, 10, at(3))],
        SCHEMAS["download_episode"],
    ).withColumn("load_batch", F.date_format("download_date_time", quarantine.MONTH))
    memberships = spark.createDataFrame(
        [(10, 1, None, None, None, dt.date(2024, 1, 9), None), (20, 1, None, None, None, dt.date(2024, 2, 1), None), (30, 2, None, None, None, dt.date(2024, 4, 1), None)],
        SCHEMAS["membership"],
    ).withColumn("load_batch", F.date_format("begin_date", quarantine.MONTH))
    first = lambda month: dt.date(2024, month, 1)
    states = []
    for months in (["2024-01"], ["2024-02"], ["2024-02"], ["2024-03", "2024-04"], ["2024-03", "2024-04"]):
        due = F.col("load_batch").isin(months)
        quarantine.load_months(memberships.where(due), downloads.where(due), listings, out)
        states.append({r[0]: tuple(r)[1:] for r in quarantine.arrivals(spark, out).collect()})
    assert states[0] == {1: (first(1), first(1), None), 2: (first(1), None, "membership")}
    assert states[1] == states[2] and states[1][2] == (first(1), first(2), None)
    assert states[3] == states[4] == states[2] | {3: (first(2), first(4), None), 6: (first(3), first(3), None)}
    assert states[4][4] == (first(2), None, "listing") and states[4][5] == (first(2), None, "membership")
    loaded = [r[0] for r in spark.read.parquet(f"{out}/download_episode").select("download_episode_id").collect()]
    assert sorted(loaded) == [1, 2, 3, 6]


def test_a_load_computes_each_download_once(spark, out):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    # Made up: every other download names no membership and waits, and download 0 is delivered twice.
    rows = spark.range(100).union(spark.range(1)).selectExpr(
        "id as download_episode_id", "1L as platform_episode_id", "nullif(id % 2, 0) as membership_id", "timestamp_ntz'2024-01-05' as download_date_time", "'2024-01' as load_batch"
    )
    memberships = spark.createDataFrame([(1, 1, None, None, None, dt.date(2024, 1, 1), None)], SCHEMAS["membership"]).withColumn("load_batch", F.lit("2024-01"))
    listings = spark.createDataFrame([(1,)], "platform_episode_id long")
    quarantine.load_months(memberships, rows.mapInArrow(counted, rows.schema), listings, out)
    assert computed.value == 101
    quarantine.load_months(memberships.limit(0), rows.limit(0), listings, out)
    states = quarantine.arrivals(spark, out).groupBy("waiting_for").count().collect()
    assert {r[0]: r[1] for r in states} == {None: 50, "membership": 50}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_violations_counted_by_batch_equal_an_audit(spark, out, scale):
    db = open_tables(spark, sf_dir(scale))
    rules_of = lambda rows: sorted(map(tuple, rows.collect()))
    rules.add_rule_counts(db, "cast_credit", db.cast_credit, out, "all")
    for part in (0, 1, 2, 1):
        rules.add_rule_counts(db, "download_episode", db.download_episode.where(F.col("download_episode_id") % 3 == part), out, str(part))
        rules.add_rule_counts(db, "membership", db.membership.where(F.col("membership_id") % 3 == part), out, str(part))
    assert rules_of(rules.stored_audit(spark, out)) == rules_of(rules.audit_rules(db))
    batch, written = db.download_episode.where("download_episode_id < 500"), [r for r in rules.default_rules() if r.mode == "as_written"]
    gates = [rules.enforce_rules_as_written(db, "download_episode", batch, written, audit) for audit in (None, rules.stored_audit(spark, out))]
    assert rules_of(gates[0].select("download_episode_id", "rejected_by").fillna("")) == rules_of(gates[1].select("download_episode_id", "rejected_by").fillna(""))


def test_a_gated_batch_that_runs_again_is_stored_once(spark, out):
    db = open_tables(spark, sf_dir("sf0.001"))
    batch = db.download_episode.where("download_episode_id < 900")
    for _ in range(2):
        rules.enforce_download_rules(db, batch, out, "first")
    stored = [spark.read.parquet(f"{out}/{name}").count() for name in ("download_episode", "download_rejects")]
    assert min(stored) > 0 and sum(stored) == batch.count()


def test_audience_sets_answer_any_union(spark):
    root = sf_dir("sf0.001")
    sets = audience_sets.viewer_sets(open_tables(spark, root), ["platform_id", "series_id"]).cache()
    path = """FROM download_episode JOIN platform_episode USING (platform_episode_id) JOIN tv_platform USING (platform_id)
      JOIN tv_episode USING (episode_id) JOIN tv_series USING (series_id) JOIN tv_language USING (language_id)
      JOIN membership USING (membership_id) JOIN viewer USING (customer_id)"""
    some = sets.where("platform_id in (2, 3) and series_id in (1, 2, 5) and genre_id is null")
    want = duck_rows(root, f"SELECT series_id, count(DISTINCT customer_id), count(DISTINCT download_episode_id) {path} WHERE platform_id IN (2, 3) AND series_id IN (1, 2, 5) GROUP BY 1")
    assert spark_rows(audience_sets.audiences(some, "series_id")) == want and want
    tagged = audience_sets.audiences(sets.where("genre_id in (1, 2, 3)")).first()["viewers"]
    assert [(tagged,)] == duck_rows(root, f"SELECT count(DISTINCT customer_id) {path} JOIN episode_genre USING (episode_id) WHERE genre_id IN (1, 2, 3)")
    assert spark_rows(audience_sets.audience_cube_job(spark, root)) == duck_rows(root, audience_sets.AUDIENCE_CUBE_SQL)
