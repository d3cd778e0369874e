"""Business rules: find violating rows, audit all rules at once, gate new rows.

Every rule is a predicate over one of four row sets:

* ``viewing``: one row per download with its whole chain;
* ``viewing_genre``: the same, once per matching genre tag of the episode;
* ``cast_genre``: one row per (cast credit, genre tag) of the credited episode;
* ``membership``: one row per membership with its viewer.

A rule's violations are the rows of its set that satisfy its predicate,
projected to the ids along the path.  ``audit_rules`` counts every rule
without listing its rows: all download rules in one pass over the fact (a
per-tag rule adds its episode's matching-tag count instead of multiplying
rows), the cast and membership rules in one pass each, so auditing fifteen
rules costs three passes.

Each rule has two modes: ``as_written`` computes the check exactly as it is
defined, slips included, so existing results stay comparable; ``intended``
computes what its name and description promise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.dates import age_cutoff, as_midnight, as_of_literal, clock_seconds, seconds_of_day
from reelhouse.functions.names import name_eq, name_in
from reelhouse.operators.ids import ensure_checkpoint_dir
from reelhouse.operators.loading import put_runs, read_runs
from reelhouse.plans.paths import genre_tags, listings, members, viewing
from reelhouse.sources.schemas import RUN_SCHEMAS
from reelhouse.sources.tables import Tables, open_tables

VIEWING_IDS = ["download_episode_id", "customer_id"]
CAST_IDS = ["person_credit_episode_id", "person_id", "episode_id"]
MEMBERSHIP_IDS = ["membership_id", "customer_id"]

# Clock of the as-written curfew rule: an early date makes its reversed year
# arithmetic fire on ordinary birth dates.
CURFEW_AS_WRITTEN_AS_OF = dt.datetime(1960, 1, 1)


@dataclass(frozen=True)
class Rule:
    """A named violation test over one row set."""

    name: str
    mode: str
    row_set: str
    predicate: Callable[[], Column]
    output: list[str]
    genre: str | None = None
    genre_on: str = "genre_name"
    host: str = "download_episode"


def row_set(db: Tables, rule: Rule) -> DataFrame:
    """The rows a rule is evaluated over."""
    if rule.row_set == "viewing":
        return viewing(db)
    if rule.row_set == "viewing_genre":
        return viewing(db, genre=rule.genre)
    if rule.row_set == "cast_genre":
        return db.cast_credit.join(
            genre_tags(db, rule.genre, on=rule.genre_on).select("episode_id", "genre_name", "genre_descr"),
            "episode_id",
        )
    if rule.row_set == "membership":
        return members(db)
    raise ValueError(f"unknown row set {rule.row_set}")


def violations(db: Tables, rule: Rule) -> DataFrame:
    """Rows breaking ``rule``, one per matching joined row (repeats kept)."""
    return row_set(db, rule).filter(rule.predicate()).select(*rule.output)


# ----------------------------------------------------------------------------
# The rules.


def platform_territory(platform: str = "Streamora", country: str = "United States", mode: str = "as_written") -> Rule:
    """as_written: downloads from the platform by viewers outside the country;
    intended: by viewers inside it."""

    def pred() -> Column:
        inside = name_eq("country", country)
        return name_eq("platform_name", platform) & (~inside if mode == "as_written" else inside)

    return Rule("rule_platform_territory", mode, "viewing", pred, VIEWING_IDS, host="tv_platform")


def state_genre_age(
    state: str = "FL", genre: str = "Horror", age: int = 18, as_of=None, mode: str = "as_written"
) -> Rule:
    """Downloads of a genre by viewers of a state: born exactly at cutoff(age) as
    written (the cutoff falls at noon, so only a shifted clock fires it), born after
    it as intended."""

    def pred() -> Column:
        dob = as_midnight("cust_dob")
        cut = age_cutoff(as_of, age)
        young = dob == cut if mode == "as_written" else dob > cut
        return name_eq("state", state) & young

    return Rule("rule_state_genre_age", mode, "viewing_genre", pred, VIEWING_IDS, genre=genre)


def platform_allowlist(
    country: str = "Spain", platforms: Sequence[str] = ("Streamora", "Velvet Box"), mode: str = "as_written"
) -> Rule:
    """Downloads by viewers of a country from a listed platform (as written) or from
    any platform not on the list (intended)."""

    def pred() -> Column:
        listed = name_in("platform_name", platforms)
        return name_eq("country", country) & (listed if mode == "as_written" else ~listed)

    return Rule("rule_platform_allowlist", mode, "viewing", pred, VIEWING_IDS, host="tv_platform")


def membership_cutoff(
    country: str = "Germany", date: dt.date = dt.date(2021, 1, 1), mode: str = "as_written"
) -> Rule:
    """Downloads by viewers of a country on memberships begun before the date (as
    written) or on or after it (intended)."""

    def pred() -> Column:
        day = F.lit(date)
        begun = F.col("begin_date") < day if mode == "as_written" else F.col("begin_date") >= day
        return name_eq("country", country) & begun

    return Rule("rule_membership_cutoff", mode, "viewing", pred, VIEWING_IDS, host="tv_platform")


def genre_min_age(genre: str = "Horror", age: int = 16, as_of=None, mode: str = "as_written") -> Rule:
    """as_written: cast members younger than ``age`` on episodes whose genre
    description equals the genre; intended: downloads of the genre by viewers
    younger than ``age``."""
    if mode == "as_written":
        return Rule(
            "rule_genre_min_age", mode, "cast_genre",
            lambda: as_midnight("person_dob") > age_cutoff(as_of, age),
            CAST_IDS, genre=genre, genre_on="genre_descr", host="tv_genre",
        )
    return Rule(
        "rule_genre_min_age", mode, "viewing_genre",
        lambda: as_midnight("cust_dob") > age_cutoff(as_of, age),
        VIEWING_IDS, genre=genre, host="tv_genre",
    )


def membership_min_age(age: int = 13, as_of=None, mode: str = "as_written", genre_descr: str = "Horror") -> Rule:
    """as_written: cast members older than ``age`` on episodes whose genre
    description is 'Horror'; intended: memberships of viewers younger than ``age``."""
    if mode == "as_written":
        return Rule(
            "rule_membership_min_age", mode, "cast_genre",
            lambda: as_midnight("person_dob") < age_cutoff(as_of, age),
            CAST_IDS, genre=genre_descr, genre_on="genre_descr", host="membership",
        )
    return Rule(
        "rule_membership_min_age", mode, "membership",
        lambda: as_midnight("cust_dob") > age_cutoff(as_of, age),
        MEMBERSHIP_IDS, host="membership",
    )


def download_curfew(
    youngest: int = 18, oldest: int = 25, start: str = "00:00:00", end: str = "04:00:00",
    as_of=None, mode: str = "as_written",
) -> Rule:
    """Early-morning downloads by viewers aged ``youngest``..``oldest`` in calendar
    years.  As written the years are subtracted the wrong way round (birth year
    minus current year), so only a clock before the births fires it."""
    if as_of is None and mode == "as_written":
        as_of = CURFEW_AS_WRITTEN_AS_OF

    def pred() -> Column:
        now_year = F.year(as_of_literal(as_of))
        years = F.year("cust_dob") - now_year if mode == "as_written" else now_year - F.year("cust_dob")
        tod = seconds_of_day("download_date_time")
        return years.between(youngest, oldest) & tod.between(clock_seconds(start), clock_seconds(end))

    return Rule("rule_download_curfew", mode, "viewing", pred, VIEWING_IDS)


def survey_tenure(state: str = "WA", years: int = 1, mode: str = "as_written") -> Rule:
    """Closed memberships of a state's viewers that lasted under ``years`` years.

    As written it subtracts the end year from the begin year, so every closed,
    well-ordered membership matches.  Intended: the membership ended less than
    12 x ``years`` months after it began; the responses of those viewers are then
    picked by ``survey_tenure_responses``.
    """

    def pred() -> Column:
        closed = F.col("end_date").isNotNull() & name_eq("state", state)
        if mode == "as_written":
            return closed & ((F.year("begin_date") - F.year("end_date")) < years)
        return closed & (F.col("end_date") < F.add_months(F.col("begin_date"), 12 * years))

    return Rule("rule_survey_tenure", mode, "membership", pred, MEMBERSHIP_IDS, host="customer_survey_response")


def survey_tenure_responses(db: Tables, responses: DataFrame, state: str = "WA", years: int = 1) -> DataFrame:
    """Survey responses (customer_survey_response rows) from viewers flagged by the
    intended tenure rule."""
    flagged = violations(db, survey_tenure(state, years, "intended")).select("customer_id")
    return responses.join(flagged, "customer_id", "left_semi")


def default_rules() -> list[Rule]:
    """The fifteen audited rules: eight as written, seven intended."""
    rules = []
    for mode in ("as_written", "intended"):
        rules += [
            platform_territory(mode=mode),
            state_genre_age(mode=mode),
            platform_allowlist(mode=mode),
            membership_cutoff(mode=mode),
            genre_min_age(mode=mode),
            membership_min_age(mode=mode),
            download_curfew(mode=mode),
        ]
    rules.append(survey_tenure(mode="as_written"))
    return rules


# ----------------------------------------------------------------------------
# Audit and gate.


DOWNLOAD_SETS = ("viewing", "viewing_genre")

# The table whose new rows can add violations of a rule, by the rule's row set.
GROWS_WITH = {"viewing": "download_episode", "viewing_genre": "download_episode", "cast_genre": "cast_credit", "membership": "membership"}


def download_rows(db: Tables, rules: Sequence[Rule]) -> tuple[DataFrame, list[Column]]:
    """Downloads with their chain, joined once for all ``rules``, and the violations of each that a row adds.

    A rule over the per-tag row set counts a matching download once per matching tag of its
    episode, so the number of tags joins the listing side and rows are not multiplied.
    This holds because those rules' predicates read no tag column.
    """
    genres = sorted({r.genre for r in rules if r.row_set == "viewing_genre"})
    side = listings(db)
    for k, genre in enumerate(genres):
        side = side.join(genre_tags(db, genre).groupBy("episode_id").agg(F.count("*").alias(f"_gw{k}")), "episode_id", "left")
    added = []
    for rule in rules:
        tags = F.lit(1) if rule.row_set == "viewing" else F.coalesce(F.col(f"_gw{genres.index(rule.genre)}"), F.lit(0))
        added.append(F.when(rule.predicate(), tags).otherwise(0))
    return viewing(db, listing_side=side), added


def audit_rules(db: Tables, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per rule: rule, mode, violated, violations.

    All download-path rules are counted in one pass over the fact
    (``download_rows``).  Cast and membership rules get one aggregation per row
    set.  Each pass yields one row; the rows are unioned.
    """
    rules = list(rules or default_rules())
    parts = []
    download_rules = [r for r in rules if r.row_set in DOWNLOAD_SETS]
    if download_rules:
        rows, added = download_rows(db, download_rules)
        terms = [F.coalesce(F.sum(n), F.lit(0)).alias(f"c{i}") for i, n in enumerate(added)]
        parts.append(_stack_counts(rows.agg(*terms), download_rules))
    groups: dict[tuple, list[Rule]] = {}
    for r in rules:
        if r not in download_rules:
            groups.setdefault((r.row_set, r.genre, r.genre_on), []).append(r)
    for members_ in groups.values():
        counts = row_set(db, members_[0]).agg(
            *[F.count_if(r.predicate()).alias(f"c{i}") for i, r in enumerate(members_)]
        )
        parts.append(_stack_counts(counts, members_))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule", "mode", (F.col("violations") > 0).alias("violated"), "violations")


def _stack_counts(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One-row counts c0, c1, ... to one row per rule."""
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(r.name).alias("rule"), F.lit(r.mode).alias("mode"),
                    F.col(f"c{i}").cast("long").alias("violations"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(stack.alias("r")).select("r.*")


def intended_download_rules() -> list[Rule]:
    """The six download rules in their intended form, in gating order."""
    return [
        platform_territory(mode="intended"),
        state_genre_age(mode="intended"),
        platform_allowlist(mode="intended"),
        membership_cutoff(mode="intended"),
        genre_min_age(mode="intended"),
        download_curfew(mode="intended"),
    ]


def first_broken(db: Tables, table: str, batch: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(key, _pos): the position of the first of ``rules`` that each offending batch row breaks.

    The batch takes the place of ``table``, so stored rows are not read again, and it is
    joined to listings and members once for all download rules.
    """
    key, scoped = batch.columns[0], db.with_table(table, batch)
    own = [(i, r) for i, r in enumerate(rules) if key in r.output]
    downloads = [(i, r) for i, r in own if r.row_set in DOWNLOAD_SETS]
    parts = [batch.select(key, F.lit(None).cast("int").alias("_pos")).limit(0)]
    if downloads:
        rows, added = download_rows(scoped, [r for _, r in downloads])
        position = F.coalesce(*[F.when(n > 0, F.lit(i)) for (i, _), n in zip(downloads, added, strict=True)])
        parts.append(rows.select(key, position.alias("_pos")).where("_pos is not null"))
    parts += [violations(scoped, r).select(key, F.lit(i).alias("_pos")) for i, r in own if r.row_set not in DOWNLOAD_SETS]
    return reduce(DataFrame.unionByName, parts).groupBy(key).agg(F.min("_pos").alias("_pos"))


def gate_downloads(db: Tables, batch: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Reject each new download by the first rule it breaks (intended gate).

    One row per batch row: the batch columns and rejected_by (null when accepted).
    """
    rules = list(rules or intended_download_rules())
    first = first_broken(db, "download_episode", batch, rules)
    return batch.join(first, "download_episode_id", "left").withColumn("rejected_by", _rule_name(rules)).drop("_pos")


def enforce_download_rules(
    db: Tables, batch: DataFrame, out_dir: str, batch_id: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Gate a download batch, append the accepted rows to ``download_episode`` under ``out_dir`` and keep
    the rejected rows with the rule name in ``download_rejects``.

    A batch that is run again replaces its own rows.  Returns download_episode_id, rejected_by per
    batch row.
    """
    ensure_checkpoint_dir(db.spark)
    gated = gate_downloads(db, batch, rules).withColumn("load_batch", F.lit(batch_id)).checkpoint()
    put_runs({
        f"{out_dir}/download_episode": gated.where("rejected_by is null").select(*batch.columns, "load_batch"),
        f"{out_dir}/download_rejects": gated.where("rejected_by is not null"),
    })
    return gated.select("download_episode_id", "rejected_by")


def add_rule_counts(db: Tables, table: str, batch: DataFrame, path: str, batch_id: str, rules: Sequence[Rule] | None = None) -> None:
    """Count the violations that new rows of ``table`` add, and store them at ``path`` under ``batch_id``.

    Only the batch is joined to the other tables, which must hold its parents.  A batch that is
    counted again replaces its own counts.
    """
    own = [r for r in rules or default_rules() if GROWS_WITH[r.row_set] == table]
    counts = audit_rules(db.with_table(table, batch), own).drop("violated")
    put_runs({path: counts.withColumn("load_batch", F.concat_ws("-", F.lit(table), F.lit(batch_id)))})


def stored_audit(spark: SparkSession, path: str) -> DataFrame:
    """What ``audit_rules`` returns, added up from the stored counts of every batch."""
    counts = read_runs(spark, path, RUN_SCHEMAS["rule_counts"]).groupBy("rule", "mode").agg(F.sum("violations").alias("violations"))
    return counts.select("rule", "mode", (F.col("violations") > 0).alias("violated"), "violations")


def enforce_rules_as_written(
    db: Tables, host: str, batch: DataFrame, rules: Sequence[Rule], audit: DataFrame | None = None
) -> DataFrame:
    """Gate inserts into ``host`` the way a table check constraint does.

    A rule whose check already fails anywhere in the database rejects every row
    of the batch; otherwise only rows that create a violation are rejected.  The
    first such rule (in the given order) names the rejection.  ``audit`` is the state of
    the rules so far (``stored_audit``); without it the whole database is audited.
    Returns the batch with ``rejected_by``.
    """
    hosted = [r for r in rules if r.host == host]
    if not hosted:
        return batch.withColumn("rejected_by", F.lit(None).cast("string"))
    state = audit_rules(db, hosted) if audit is None else audit
    broken = {(r["rule"], r["mode"]) for r in state.where("violated").select("rule", "mode").collect()}  # one row per rule
    last = next((i for i, r in enumerate(hosted) if (r.name, r.mode) in broken), None)
    # Rules behind one that rejects everything cannot come first.
    first = first_broken(db, host, batch, hosted[:last])
    position = F.coalesce("_pos", F.lit(last).cast("int"))
    return batch.join(first, batch.columns[0], "left").withColumn("_pos", position).withColumn("rejected_by", _rule_name(hosted)).drop("_pos")


def _rule_name(rules: Sequence[Rule]) -> Column:
    """The name of the rule at position ``_pos``; null when no rule matched."""
    name = F.lit(None).cast("string")
    for i, rule in reversed(list(enumerate(rules))):
        name = F.when(F.col("_pos") == i, F.lit(rule.name)).otherwise(name)
    return name


# ----------------------------------------------------------------------------
# Jobs over a folder of tables.


def _rule_job(factory, mode):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return violations(open_tables(spark, root), factory(mode=mode))

    run.__name__ = f"{factory.__name__}_{mode}_job"
    run.__doc__ = factory.__doc__
    return run


rule_platform_territory_job = _rule_job(platform_territory, "as_written")
rule_platform_territory_intended_job = _rule_job(platform_territory, "intended")
rule_state_genre_age_job = _rule_job(state_genre_age, "as_written")
rule_state_genre_age_intended_job = _rule_job(state_genre_age, "intended")
rule_platform_allowlist_job = _rule_job(platform_allowlist, "as_written")
rule_platform_allowlist_intended_job = _rule_job(platform_allowlist, "intended")
rule_membership_cutoff_job = _rule_job(membership_cutoff, "as_written")
rule_membership_cutoff_intended_job = _rule_job(membership_cutoff, "intended")
rule_genre_min_age_job = _rule_job(genre_min_age, "as_written")
rule_genre_min_age_intended_job = _rule_job(genre_min_age, "intended")
rule_membership_min_age_job = _rule_job(membership_min_age, "as_written")
rule_membership_min_age_intended_job = _rule_job(membership_min_age, "intended")
rule_download_curfew_job = _rule_job(download_curfew, "as_written")
rule_download_curfew_intended_job = _rule_job(download_curfew, "intended")
rule_survey_tenure_job = _rule_job(survey_tenure, "as_written")


def rule_survey_tenure_intended_job(spark: SparkSession, root: str) -> DataFrame:
    """Survey responses of a state's viewers whose closed membership lasted under twelve months."""
    db = open_tables(spark, root)
    return survey_tenure_responses(db, db.customer_survey_response).select("customer_survey_response_id", "customer_id")


def audit_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return audit_rules(open_tables(spark, root))


# ----------------------------------------------------------------------------
# DuckDB statements.

_PATH = """
FROM download_episode d
JOIN platform_episode pe ON pe.platform_episode_id = d.platform_episode_id
JOIN tv_platform p ON p.platform_id = pe.platform_id
JOIN tv_episode e ON e.episode_id = pe.episode_id
JOIN tv_series s ON s.series_id = e.series_id
JOIN tv_language l ON l.language_id = s.language_id
JOIN membership m ON m.membership_id = d.membership_id
JOIN viewer v ON v.customer_id = m.customer_id
"""
_TAGS = """
JOIN episode_genre eg ON eg.episode_id = e.episode_id
JOIN tv_genre g ON g.genre_id = eg.genre_id
"""
_CAST = """
FROM cast_credit c
JOIN episode_genre eg ON eg.episode_id = c.episode_id
JOIN tv_genre g ON g.genre_id = eg.genre_id
"""
_MEM = "FROM membership m JOIN viewer v ON v.customer_id = m.customer_id"


def _cut(n: int) -> str:
    return f"(TIMESTAMP '2024-02-01' - INTERVAL ({n} * 8766) HOUR)"


_TOD = "(hour(d.download_date_time) * 3600 + minute(d.download_date_time) * 60 + date_part('microsecond', d.download_date_time) / 1e6)"

RULE_SQL = {
    "rule_platform_territory": f"SELECT d.download_episode_id, v.customer_id {_PATH} WHERE lower(rtrim(p.platform_name)) = 'streamora' AND lower(rtrim(v.country)) <> 'united states'",
    "rule_platform_territory_intended": f"SELECT d.download_episode_id, v.customer_id {_PATH} WHERE lower(rtrim(p.platform_name)) = 'streamora' AND lower(rtrim(v.country)) = 'united states'",
    "rule_state_genre_age": f"SELECT d.download_episode_id, v.customer_id {_PATH} {_TAGS} WHERE lower(rtrim(v.state)) = 'fl' AND lower(rtrim(g.genre_name)) = 'horror' AND CAST(v.cust_dob AS TIMESTAMP) = {_cut(18)}",
    "rule_state_genre_age_intended": f"SELECT d.download_episode_id, v.customer_id {_PATH} {_TAGS} WHERE lower(rtrim(v.state)) = 'fl' AND lower(rtrim(g.genre_name)) = 'horror' AND CAST(v.cust_dob AS TIMESTAMP) > {_cut(18)}",
    "rule_platform_allowlist": f"SELECT d.download_episode_id, v.customer_id {_PATH} WHERE lower(rtrim(v.country)) = 'spain' AND lower(rtrim(p.platform_name)) IN ('streamora', 'velvet box')",
    "rule_platform_allowlist_intended": f"SELECT d.download_episode_id, v.customer_id {_PATH} WHERE lower(rtrim(v.country)) = 'spain' AND lower(rtrim(p.platform_name)) NOT IN ('streamora', 'velvet box')",
    "rule_membership_cutoff": f"SELECT d.download_episode_id, v.customer_id {_PATH} WHERE lower(rtrim(v.country)) = 'germany' AND m.begin_date < DATE '2021-01-01'",
    "rule_membership_cutoff_intended": f"SELECT d.download_episode_id, v.customer_id {_PATH} WHERE lower(rtrim(v.country)) = 'germany' AND m.begin_date >= DATE '2021-01-01'",
    "rule_genre_min_age": f"SELECT c.person_credit_episode_id, c.person_id, c.episode_id {_CAST} WHERE lower(rtrim(g.genre_descr)) = 'horror' AND CAST(c.person_dob AS TIMESTAMP) > {_cut(16)}",
    "rule_genre_min_age_intended": f"SELECT d.download_episode_id, v.customer_id {_PATH} {_TAGS} WHERE lower(rtrim(g.genre_name)) = 'horror' AND CAST(v.cust_dob AS TIMESTAMP) > {_cut(16)}",
    "rule_membership_min_age": f"SELECT c.person_credit_episode_id, c.person_id, c.episode_id {_CAST} WHERE lower(rtrim(g.genre_descr)) = 'horror' AND CAST(c.person_dob AS TIMESTAMP) < {_cut(13)}",
    "rule_membership_min_age_intended": f"SELECT m.membership_id, v.customer_id {_MEM} WHERE CAST(v.cust_dob AS TIMESTAMP) > {_cut(13)}",
    "rule_download_curfew": f"SELECT d.download_episode_id, v.customer_id {_PATH} WHERE year(v.cust_dob) - 1960 BETWEEN 18 AND 25 AND {_TOD} BETWEEN 0 AND 14400",
    "rule_download_curfew_intended": f"SELECT d.download_episode_id, v.customer_id {_PATH} WHERE 2024 - year(v.cust_dob) BETWEEN 18 AND 25 AND {_TOD} BETWEEN 0 AND 14400",
    "rule_survey_tenure": f"SELECT m.membership_id, v.customer_id {_MEM} WHERE m.end_date IS NOT NULL AND lower(rtrim(v.state)) = 'wa' AND year(m.begin_date) - year(m.end_date) < 1",
}

_AUDITED = [k for k in RULE_SQL]

AUDIT_RULES_SQL = " UNION ALL ".join(
    f"SELECT '{k.removesuffix('_intended')}' AS rule, "
    f"'{'intended' if k.endswith('_intended') else 'as_written'}' AS mode, "
    f"count(*) > 0 AS violated, CAST(count(*) AS BIGINT) AS violations FROM ({RULE_SQL[k]})"
    for k in _AUDITED
)

# Responses, not memberships, so the audit above does not count them.
SURVEY_TENURE_RESPONSES_SQL = f"""
SELECT customer_survey_response_id, customer_id
FROM customer_survey_response WHERE customer_id IN (SELECT v.customer_id {_MEM} WHERE lower(rtrim(v.state)) = 'wa' AND m.end_date < m.begin_date + INTERVAL 12 MONTH)
"""
