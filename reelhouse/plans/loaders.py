"""Validated loaders of the catalogue tables.

Each loader takes a batch DataFrame of candidate rows named by natural keys
(a series by name, a customer by name and birth date, ...) plus a unique
``seq``, and returns one row per batch row: the new id and resolved parent ids
of accepted rows, or the reason of the first failure.  Text is cut to the
width of the loader's parameters, which are sometimes narrower than the
columns (episode names are loaded at 30 characters into a 100-character
column).  ``store`` writes the outcome and appends accepted rows to the target
table and rejects aside, idempotently per batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.loading import LoadSpec, Lookup, load, other_batches, stored_batch, write_load
from reelhouse.plans.lookups import dimension
from reelhouse.sources.schemas import SCHEMAS
from reelhouse.sources.tables import Tables


def _lookup(db: Tables, dim_name: str, out: str, probe_cols: list[str] | None = None) -> Lookup:
    dim, keys, dim_id = dimension(db, dim_name)
    if probe_cols is not None:
        keys = [type(k)(p, k.dim, k.is_name) for p, k in zip(probe_cols, keys)]
    return Lookup(dim_name, dim, keys, dim_id, out)


def load_episodes(db: Tables, batch: DataFrame) -> DataFrame:
    """Episodes named by series: seq, new_episode_id, series_id, episode_name, reject_reason,
    plus the fitted episode columns."""
    spec = LoadSpec(
        target_id="episode_id",
        required=["episode_name", "episode_overview", "episode_runtime", "series_name"],
        cuts={"episode_name": 30, "episode_overview": 30, "series_name": 50},
        lookups=[_lookup(db, "series", "series_id")],
    )
    return load(batch, spec, db.tv_episode, "new_episode_id")


def load_languages(db: Tables, batch: DataFrame) -> DataFrame:
    """Languages (code, name): seq, new_language_id, language_code, language_name, reject_reason."""
    spec = LoadSpec(
        target_id="language_id",
        required=["language_code", "language_name"],
        cuts={"language_code": 5, "language_name": 50},
    )
    return load(batch, spec, db.tv_language, "new_language_id")


VIEWER_FIELDS = ["cust_fname", "cust_lname", "cust_dob", "address", "state", "city", "postal_code", "country"]

# The customer's name and birth date are reported by their field names in reject reasons.
CUSTOMER_LABELS = {"cust_fname": "fname", "cust_lname": "lname", "cust_dob": "dob"}


def load_viewers(db: Tables, batch: DataFrame) -> DataFrame:
    """Customers: names cut to 30, address, state, city, country to 50, postal code
    padded or cut to exactly 9; all fields required."""
    spec = LoadSpec(
        target_id="customer_id",
        required=VIEWER_FIELDS,
        cuts={"cust_fname": 30, "cust_lname": 30, "address": 50, "state": 50, "city": 50, "country": 50},
        pads={"postal_code": 9},
        labels=CUSTOMER_LABELS,
    )
    return load(batch, spec, db.viewer, "new_customer_id")


def load_memberships(db: Tables, batch: DataFrame, rules=None) -> DataFrame:
    """Memberships named by customer (first, last, birth date); an end date is required
    and date order is not checked.

    ``rules`` (membership-row rules, e.g. ``rules.membership_min_age(mode="intended")``)
    refuse new memberships that would break them, reason ``rule:<name>``.
    """
    spec = LoadSpec(
        target_id="membership_id",
        required=[
            "cust_fname", "cust_lname", "cust_dob", "membership_name", "membership_descr",
            "membership_price", "begin_date", "end_date",
        ],
        cuts={"cust_fname": 30, "cust_lname": 30, "membership_name": 50, "membership_descr": 150},
        lookups=[_lookup(db, "customer", "customer_id")],
        labels=CUSTOMER_LABELS,
    )
    check = None
    if rules:
        def check(valid: DataFrame) -> DataFrame:
            from reelhouse.plans.rules import violations

            candidates = valid.select(
                F.col("seq").alias("membership_id"), "customer_id", "begin_date", "end_date",
                "membership_name", "membership_descr", "membership_price",
            )
            scoped = db.with_table("membership", candidates)
            refused = None
            for rule in rules:
                hits = violations(scoped, rule).select(
                    F.col("membership_id").alias("seq"), F.lit(f"rule:{rule.name}").alias("rule_reason")
                )
                refused = hits if refused is None else refused.unionByName(hits)
            return refused
    return load(batch, spec, db.membership, "new_membership_id", check)


def load_series(db: Tables, batch: DataFrame) -> DataFrame:
    """Series named by language; popularity is required; the end year stays empty."""
    spec = LoadSpec(
        target_id="series_id",
        required=[
            "series_name", "series_popularity", "season_total", "series_overview",
            "series_begin_date", "language_name",
        ],
        cuts={"series_name": 50, "series_overview": 50, "language_name": 50},
        lookups=[_lookup(db, "language", "language_id")],
    )
    out = load(batch, spec, db.tv_series, "new_series_id")
    return out.withColumn("series_end_date", F.lit(None).cast("int"))


def load_cast_credits(db: Tables, batch: DataFrame) -> DataFrame:
    """Appearances named by episode title, person (first, last, birth date) and credit
    name, resolved in that order."""
    spec = LoadSpec(
        target_id="person_credit_episode_id",
        required=["episode_name", "person_fname", "person_lname", "person_dob", "credit_name", "character_name"],
        cuts={
            "episode_name": 100, "person_fname": 30, "person_lname": 30,
            "credit_name": 50, "character_name": 50,
        },
        lookups=[
            _lookup(db, "episode", "episode_id"),
            _lookup(db, "person", "person_id"),
            _lookup(db, "credit", "credit_id"),
        ],
    )
    genders = db.cast_credit.groupBy("person_id").agg(F.max("gender_id").alias("gender_id"))
    return load(batch, spec, db.cast_credit, "new_id").drop("gender_id").join(genders, "person_id", "left")


def load_episode_genres(db: Tables, batch: DataFrame) -> DataFrame:
    """Genre tags named by genre and episode name, resolving the episode, then the genre."""
    spec = LoadSpec(
        target_id="episode_genre_id",
        required=["genre_name", "episode_name"],
        cuts={"genre_name": 100, "episode_name": 100},
        lookups=[_lookup(db, "episode", "episode_id"), _lookup(db, "genre", "genre_id")],
    )
    return load(batch, spec, db.episode_genre, "new_episode_genre_id")


# Columns each loaded table receives from an accepted outcome row; (outcome, table) pairs rename.
TABLE_COLUMNS = {
    "tv_episode": [
        ("new_episode_id", "episode_id"), "series_id", "episode_name", "episode_overview",
        "episode_runtime", "broadcast_date",
    ],
    "tv_language": [("new_language_id", "language_id"), "language_code", "language_name"],
    "viewer": [("new_customer_id", "customer_id"), *VIEWER_FIELDS],
    "membership": [
        ("new_membership_id", "membership_id"), "customer_id", "membership_name",
        "membership_descr", "membership_price", "begin_date", "end_date",
    ],
    "tv_series": [
        ("new_series_id", "series_id"), "language_id", "series_name", "series_overview",
        "series_popularity", "season_total", "series_begin_date", "series_end_date",
    ],
    "cast_credit": [
        ("new_id", "person_credit_episode_id"), "episode_id", "credit_name", "person_id",
        "person_fname", "person_lname", "person_dob", "gender_id", "character_name",
    ],
    "episode_genre": [("new_episode_genre_id", "episode_genre_id"), "episode_id", "genre_id"],
}


def store(outcome: DataFrame, table: str, out_dir: str, batch_id: str, on_error: str = "quarantine") -> DataFrame:
    """Write a loader's outcome: accepted rows to ``table``, rejects aside (or, with
    ``on_error="abort"``, nothing when any row is rejected); idempotent per batch."""
    columns = [F.col(c[0]).alias(c[1]) if isinstance(c, tuple) else F.col(c) for c in TABLE_COLUMNS[table]]
    return write_load(outcome, out_dir, table, batch_id, columns, on_error)


def load_into(
    db: Tables, loader: Callable[[Tables, DataFrame], DataFrame], table: str, batch: DataFrame, out_dir: str,
    batch_id: str, on_error: str = "quarantine",
) -> DataFrame:
    """Load a batch into ``table`` under ``out_dir``, after ``db`` and all batches loaded there before.

    Ids continue after the largest one of both, and parents that earlier batches
    loaded are found.  A batch that is run again keeps its ids: its stored outcome
    is written again instead of being numbered anew.  Run one batch at a time.
    """
    outcome = stored_batch(db.spark, f"{out_dir.rstrip('/')}/{table}_outcome", batch_id)
    if outcome is None:
        known = db
        for name in TABLE_COLUMNS:
            # Another table's batches may share this id, so only this table leaves its own out.
            loaded = other_batches(
                db.spark, f"{out_dir.rstrip('/')}/{name}", SCHEMAS[name], batch_id if name == table else ""
            )
            known = known.with_table(name, db[name].unionByName(loaded, allowMissingColumns=True))
        outcome = loader(known, batch)
    else:
        outcome = outcome.checkpoint()
    return store(outcome, table, out_dir, batch_id, on_error)
