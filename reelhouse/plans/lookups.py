"""Natural-key lookups of the catalogue: which dimension, which key, which id.

Each lookup resolves rows of names (probes) against one dimension with
``resolve``; the probes carry a ``seq`` that identifies them in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.resolve import KeyPart, resolve
from reelhouse.sources.tables import Tables

# The kinds of credit a person can have on an episode, by credit id.
CREDITS = [(1, "Actor"), (2, "Director"), (3, "Writer"), (4, "Producer")]

# Gender codes by gender id: one character each, so a full word never matches.
GENDERS = [(1, "F"), (2, "M")]


def credit_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CREDITS, "credit_id long, credit_name string")


def gender_dim(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(GENDERS, "gender_id long, gender_name string")


def person_dim(db: Tables) -> DataFrame:
    """One row per distinct person as credited: (person_id, first, last, birth date)."""
    return db.cast_credit.select("person_id", "person_fname", "person_lname", "person_dob").distinct()


def dimension(db: Tables, name: str) -> tuple[DataFrame, list[KeyPart], str]:
    """(dimension rows, its key parts with the probe column named like the dim's, id column)."""
    spark = db.spark

    def n(column: str) -> KeyPart:
        return KeyPart(column, column, True)

    def exact(column: str) -> KeyPart:
        return KeyPart(column, column, False)

    builders = {
        "credit": lambda: (credit_dim(spark), [n("credit_name")], "credit_id"),
        "episode": lambda: (db.tv_episode, [n("episode_name")], "episode_id"),
        "membership": lambda: (db.membership, [n("membership_name"), exact("begin_date")], "membership_id"),
        "customer": lambda: (db.viewer, [n("cust_fname"), n("cust_lname"), exact("cust_dob")], "customer_id"),
        "genre": lambda: (db.tv_genre, [n("genre_name")], "genre_id"),
        "language": lambda: (db.tv_language, [n("language_name")], "language_id"),
        "gender": lambda: (gender_dim(spark), [n("gender_name")], "gender_id"),
        "person": lambda: (
            person_dim(db), [n("person_fname"), n("person_lname"), exact("person_dob")], "person_id"
        ),
        "series": lambda: (db.tv_series, [n("series_name")], "series_id"),
        "platform": lambda: (db.tv_platform, [n("platform_name")], "platform_id"),
    }
    return builders[name]()


def resolve_names(db: Tables, name: str, probes: DataFrame, probe_cols: Sequence[str] | None = None) -> DataFrame:
    """Resolve probes against dimension ``name``: seq, resolved_id, status per probe row.

    ``probe_cols`` names the probe columns in key order; by default they are
    named like the dimension's key columns.
    """
    dim, keys, dim_id = dimension(db, name)
    if probe_cols is not None:
        keys = [KeyPart(p, k.dim, k.is_name) for p, k in zip(probe_cols, keys)]
    return resolve(probes, dim, keys, dim_id).select("seq", "resolved_id", "status")
