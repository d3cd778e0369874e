"""Hand-built edge cases with literal answers, on a tiny catalogue made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.plans import loaders as L
from reelhouse.plans import metrics as M
from reelhouse.plans import reports as V
from reelhouse.plans import rules as R
from reelhouse.plans.lookups import resolve_names
from reelhouse.sources.tables import from_frames

T = dt.datetime


@pytest.fixture(scope="module")
def db(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    frames = {
        # English 1 episode, Spanish 1, Swedish 2, German none.
        "tv_language": df(
            [(1, "en", "English"), (2, "es", "Spanish"), (3, "sv", "Swedish"), (4, "de", "German")],
            "language_id long, language_code string, language_name string",
        ),
        "tv_series": df(
            [(10, 1, "Harbor Lights"), (11, 2, "Dos"), (12, 3, "Tre"), (13, 3, "Fyra")],
            "series_id long, language_id long, series_name string",
        ),
        # Two episodes share the title "Pilot"; runtimes 30, 30, 60, 60.
        "tv_episode": df(
            [(100, 10, "Pilot", 30), (101, 11, "Pilot", 30), (102, 12, "Uno", 60), (103, 13, "Ett", 60)],
            "episode_id long, series_id long, episode_name string, episode_runtime int",
        ),
        "tv_genre": df([(1, "Horror", None), (2, "Comedy", None)], "genre_id long, genre_name string, genre_descr string"),
        # Episode 100 is tagged Horror twice.
        "episode_genre": df([(1, 100, 1), (2, 100, 1)], "episode_genre_id long, episode_id long, genre_id long"),
        "tv_platform": df([(1, "Streamora", "d"), (2, "Velvet Box", "d")], "platform_id long, platform_name string, platform_descr string"),
        "platform_episode": df([(500, 1, 100), (501, 2, 100), (502, 1, 102)], "platform_episode_id long, platform_id long, episode_id long"),
        "viewer": df(
            [
                (1, "Tex", "As", dt.date(1990, 1, 1), "Texas", "United States"),
                (2, "Wa", "Shing", dt.date(1980, 1, 1), "WA", "United States"),
            ],
            "customer_id long, cust_fname string, cust_lname string, cust_dob date, state string, country string",
        ),
        "membership": df(
            [
                (900, 1, "Basic", dt.date(2022, 1, 1), None),
                (901, 2, "Basic", dt.date(2015, 1, 1), dt.date(2020, 1, 1)),
                (902, 2, "Plus", dt.date(2021, 1, 1), None),
            ],
            "membership_id long, customer_id long, membership_name string, begin_date date, end_date date",
        ),
        # Download 1 is delivered twice; the Texan downloads on both platforms.
        "download_episode": df(
            [(1, 500, 900, T(2024, 1, 1, 10)), (1, 500, 900, T(2024, 1, 1, 10)), (2, 501, 900, T(2024, 1, 2, 10)), (3, 502, 900, T(2024, 1, 3, 10))],
            "download_episode_id long, platform_episode_id long, membership_id long, download_date_time timestamp_ntz",
        ),
        "cast_credit": df(
            [(7000, 100, "Actor", 70, "Orla", "Venn", dt.date(1970, 1, 1), 1, "Lead")],
            "person_credit_episode_id long, episode_id long, credit_name string, person_id long, person_fname string,"
            " person_lname string, person_dob date, gender_id long, character_name string",
        ),
    }
    return from_frames(spark, frames)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_delivery_gives_two_identical_rows(db):
    got = _rows(V.series_audience(db, country="United States", series="Harbor Lights", platform="Streamora"))
    assert got == [(1, "Tex", "As"), (1, "Tex", "As")]


def test_language_ranks_tie_and_gap_and_empty_language(db):
    assert _rows(V.rank_languages_by_episodes(db)) == [(1, "English"), (1, "Spanish"), (3, "Swedish")]
    assert _rows(M.language_episode_count(db)) == [(1, 1), (2, 1), (3, 2), (4, 0)]


def test_runtime_ranks_both_modes(db):
    assert _rows(V.rank_series_by_runtime(db)) == [(1, "Dos"), (1, "Fyra"), (1, "Harbor Lights"), (1, "Tre")]
    assert _rows(V.rank_series_by_runtime(db, mode="intended")) == [
        (10, 1, "Harbor Lights"), (11, 1, "Dos"), (12, 2, "Tre"), (13, 2, "Fyra")
    ]


def test_double_tag_counts_twice(db):
    # Three download rows of the twice-tagged episode (one delivered twice): 3 x 2.
    assert _rows(M.customer_genre_downloads(db, "Horror")) == [(1, 6), (2, 0)]


def test_platform_breadth_both_modes(db):
    assert _rows(M.customer_platform_breadth(db, "texas ")) == [(1, 4), (2, 0)]
    assert _rows(M.customer_platform_breadth(db, "Texas", mode="intended")) == [(1, 2), (2, 0)]


def test_both_platforms_metrics(db):
    assert _rows(M.memberships_on_both_platforms(db)) == [(1, 0), (2, 0)]
    assert _rows(M.memberships_on_both_platforms(db, mode="intended")) == [(1, 1), (2, 1)]
    assert _rows(M.total_both_platform_ids(db)) == [(None,)]


def test_totals_have_literal_answers(db):
    value = lambda total: total.first()[0]
    # The Texan (id 1) made all four download rows: three of the twice-tagged pilot, one of Uno.
    assert (value(M.total_series_audience(db)), value(M.total_series_audience(db, mode="intended"))) == (3, 1)
    assert (value(M.total_genre_audience(db)), value(M.total_genre_audience(db, mode="intended"))) == (6, 1)
    assert (value(M.total_state_platform_audience(db)), value(M.total_state_platform_audience(db, mode="intended"))) == (3, 1)
    assert value(M.total_title_genre_ids(db, "pilot", "Horror")) == 6
    assert value(M.total_title_genre_ids(db, "pilot", "Comedy")) is None
    assert _rows(M.title_genre_downloads(db, "Pilot", "Horror")) == [(1, 6), (2, 6)]
    assert _rows(M.title_genre_downloads(db, genre="Horror", mode="intended")) == [(1, 1), (2, 1)]
    # Adults: one membership of viewer 1 and two of viewer 2.
    assert (value(M.total_memberships_by_age(db)), value(M.total_memberships_by_age(db, mode="intended"))) == (5, 0)


def test_shared_title_is_ambiguous(db, spark):
    probes = spark.createDataFrame([(1, "Pilot"), (2, "uno "), (3, None)], "seq long, episode_name string")
    assert _rows(resolve_names(db, "episode", probes)) == [(1, None, "ambiguous"), (2, 102, "ok"), (3, None, "missing")]


def test_first_failing_lookup_names_the_reason(db, spark):
    batch = spark.createDataFrame(
        [(1, "Nope", "Nobody", "Here", dt.date(1970, 1, 1), "Actor", "x"), (2, "Uno", "orla", "VENN ", dt.date(1970, 1, 1), "actor ", "y")],
        "seq long, episode_name string, person_fname string, person_lname string, person_dob date,"
        " credit_name string, character_name string",
    )
    got = {r.seq: (r.reject_reason, r.new_id, r.episode_id, r.person_id, r.credit_id) for r in L.load_cast_credits(db, batch).collect()}
    assert got == {1: ("unknown:episode", None, None, None, None), 2: (None, 7001, 102, 70, 1)}


def test_tenure_rule_both_modes(db):
    assert _rows(R.violations(db, R.survey_tenure(mode="as_written"))) == [(901, 2)]
    assert _rows(R.violations(db, R.survey_tenure(mode="intended"))) == []


def test_exact_cutoff_rule_fires_when_clock_lands_on_a_birth_date(db):
    # 18 x 365.25 days after the Texan's birth, the cutoff is exactly that midnight.
    as_of = dt.datetime(1990, 1, 1) + dt.timedelta(days=18 * 365.25)
    rule = R.state_genre_age(state="Texas", genre="Horror", age=18, as_of=as_of, mode="as_written")
    assert _rows(R.violations(db, rule)) == [(1, 1)] * 4 + [(2, 1)] * 2
    assert _rows(R.violations(db, R.state_genre_age(state="Texas", genre="Horror", mode="as_written"))) == []


def test_broken_check_refuses_every_new_host_row(db, spark):
    new_platforms = spark.createDataFrame(
        [(3, "Cinelux", "d"), (4, "Reelbox", "d")], "platform_id long, platform_name string, platform_descr string"
    )
    rules = [R.platform_territory(mode="intended")]
    got = _rows(R.enforce_rules_as_written(db, "tv_platform", new_platforms, rules).select("platform_id", "rejected_by"))
    assert got == [(3, "rule_platform_territory"), (4, "rule_platform_territory")]
    clean = [R.platform_territory(mode="as_written")]
    got = _rows(R.enforce_rules_as_written(db, "tv_platform", new_platforms, clean).select("platform_id", "rejected_by"))
    assert got == [(3, None), (4, None)]


def test_membership_rule_refuses_new_membership_before_ids(db, spark):
    batch = spark.createDataFrame(
        [
            (1, "Tex", "As", dt.date(1990, 1, 1), "Basic", "d", 4.99, dt.date(2024, 1, 1), dt.date(2024, 6, 1)),
            (2, "Kid", "Do", dt.date(2020, 1, 1), "Basic", "d", 4.99, dt.date(2024, 1, 1), dt.date(2024, 6, 1)),
        ],
        "seq long, cust_fname string, cust_lname string, cust_dob date, membership_name string,"
        " membership_descr string, membership_price double, begin_date date, end_date date",
    )
    kid = spark.createDataFrame(
        [(3, "Kid", "Do", dt.date(2020, 1, 1), "Ohio", "United States")],
        "customer_id long, cust_fname string, cust_lname string, cust_dob date, state string, country string",
    )
    scoped = db.with_table("viewer", db.viewer.unionByName(kid))
    rule = R.membership_min_age(mode="intended")
    got = {r.seq: (r.new_membership_id, r.customer_id, r.reject_reason) for r in L.load_memberships(scoped, batch, [rule]).collect()}
    assert got == {1: (903, 1, None), 2: (None, None, "rule:rule_membership_min_age")}


def test_survey_responses_of_short_closed_memberships(db, spark):
    # Made-up survey responses: viewer 2's closed membership lasted five years, viewer 1 has none closed.
    responses = spark.createDataFrame(
        [(1, 1, 5, "Weekly"), (2, 2, 5, "Daily")],
        "customer_survey_response_id long, customer_id long, survey_question_id long, response string",
    )
    assert _rows(R.survey_tenure_responses(db, responses, state="WA")) == []
    short = db.with_table(
        "membership",
        db.membership.unionByName(
            spark.createDataFrame(
                [(904, 2, "Trial", dt.date(2023, 1, 1), dt.date(2023, 6, 1))],
                "membership_id long, customer_id long, membership_name string, begin_date date, end_date date",
            )
        ),
    )
    assert _rows(R.survey_tenure_responses(short, responses, state="WA")) == [(2, 2, 5, "Daily")]
