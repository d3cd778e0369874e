"""Declared schemas of the catalogue, viewing and book-shop tables.

Every table is read with its declared schema, never inferred, so a file that
drifts from the model fails at the scan instead of deep inside a join.  Text
widths are the declared column widths; they drive the length checks and the
loaders' string fitting.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "tv_language": _schema(("language_id", L), ("language_code", S), ("language_name", S)),
    "tv_genre": _schema(("genre_id", L), ("genre_name", S), ("genre_descr", S)),
    "tv_platform": _schema(("platform_id", L), ("platform_name", S), ("platform_descr", S)),
    "tv_series": _schema(
        ("series_id", L), ("language_id", L), ("series_name", S), ("series_overview", S),
        ("series_popularity", I), ("season_total", I), ("series_begin_date", I),
        ("series_end_date", I),
    ),
    "tv_episode": _schema(
        ("episode_id", L), ("series_id", L), ("episode_name", S), ("episode_overview", S),
        ("episode_runtime", I), ("broadcast_date", D),
    ),
    "episode_genre": _schema(("episode_genre_id", L), ("episode_id", L), ("genre_id", L)),
    "platform_episode": _schema(("platform_episode_id", L), ("platform_id", L), ("episode_id", L)),
    "viewer": _schema(
        ("customer_id", L), ("cust_fname", S), ("cust_lname", S), ("cust_dob", D),
        ("address", S), ("state", S), ("city", S), ("postal_code", S), ("country", S),
    ),
    "membership": _schema(
        ("membership_id", L), ("customer_id", L), ("membership_name", S),
        ("membership_descr", S), ("membership_price", T.DecimalType(8, 2)),
        ("begin_date", D), ("end_date", D),
    ),
    "download_episode": _schema(
        ("download_episode_id", L), ("platform_episode_id", L), ("membership_id", L),
        ("download_date_time", TS),
    ),
    "cast_credit": _schema(
        ("person_credit_episode_id", L), ("episode_id", L), ("credit_name", S),
        ("person_id", L), ("person_fname", S), ("person_lname", S), ("person_dob", D),
        ("gender_id", L), ("character_name", S),
    ),
    "book_page": _schema(
        ("page_id", L), ("url", S), ("fetched_at", TS), ("http_status", I), ("html", S),
    ),
}

# Tables this library writes: the book shop's two tables and the survey tables.
WRITTEN_SCHEMAS: dict[str, T.StructType] = {
    "book_genre": _schema(("book_genre_id", L), ("genre_name", S)),
    "book": _schema(
        ("book_id", L), ("book_title", S), ("book_price", T.DecimalType(10, 4)),
        ("book_desc", S), ("book_genre_id", L),
    ),
    "survey": _schema(("survey_id", L), ("survey_name", S), ("survey_date", TS)),
    "question_type": _schema(("question_type_id", L), ("question_type_name", S)),
    "question": _schema(("question_id", L), ("question_type_id", L), ("question_name", S), ("question_date", TS)),
    "customer_survey_response": _schema(
        ("customer_survey_response_id", L), ("customer_id", L), ("survey_question_id", L),
        ("survey_id", L), ("question_id", L), ("response", S),
    ),
}

_DOWNLOAD = tuple((f.name, f.dataType) for f in SCHEMAS["download_episode"].fields)
_BOOK_VERSION = (
    ("book_id", L), ("url", S), ("book_title", S), ("book_price", T.DecimalType(10, 4)), ("book_desc", S),
    ("book_genre_id", L), ("fetched_at", TS),
)

# Tables that loads build up run by run; each also has the partition column load_batch.
RUN_SCHEMAS: dict[str, T.StructType] = {
    "signup_outcome": _schema(
        ("seq", L), ("new_customer_id", L), ("new_membership_id", L), ("reject_reason", S), ("creates", T.BooleanType()),
        ("fname_key", S), ("lname_key", S), ("cust_fname", S), ("cust_lname", S), ("cust_dob", D), ("address", S),
        ("state", S), ("city", S), ("postal_code", S), ("country", S), ("membership_name", S), ("membership_descr", S),
        ("membership_price", T.DecimalType(8, 2)), ("begin_date", D), ("end_date", D),
    ),
    "viewer_keys": _schema(("fname_key", S), ("lname_key", S), ("cust_dob", D), ("customer_id", L)),
    "book_outcome": _schema(
        ("page_id", L), *_BOOK_VERSION, ("genre_name", S), ("genre_key", S), ("reject_reason", S),
        ("creates_book_id", T.BooleanType()), ("creates_book_genre_id", T.BooleanType()),
    ),
    "book_keys": _schema(("url", S), ("book_id", L)),
    "book_genre": _schema(("book_genre_id", L), ("genre_name", S), ("genre_key", S)),
    "book_versions": _schema(*_BOOK_VERSION, ("last_page_id", L)),
    "rule_counts": _schema(("rule", S), ("mode", S), ("violations", L)),
    "loaded_download": _schema(*_DOWNLOAD, ("arrived", S)),
    "waiting": _schema(*_DOWNLOAD, ("arrived", S), ("waiting_for", S)),
}

# The identity key of each table is its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# Declared widths (characters) of the text columns, per table.
WIDTHS: dict[str, dict[str, int]] = {
    "tv_language": {"language_code": 5, "language_name": 50},
    "tv_series": {"series_name": 100, "series_overview": 500},
    "tv_episode": {"episode_name": 100, "episode_overview": 500},
    "tv_genre": {"genre_name": 100, "genre_descr": 150},
    "tv_platform": {"platform_name": 50, "platform_descr": 150},
    "viewer": {
        "cust_fname": 30, "cust_lname": 30, "address": 50, "state": 50, "city": 50,
        "postal_code": 9, "country": 50,
    },
    "membership": {"membership_name": 50, "membership_descr": 150},
    "cast_credit": {
        "credit_name": 50, "person_fname": 30, "person_lname": 30, "character_name": 50,
    },
}

# Columns the model allows to be empty; every other column is NOT NULL.
NULLABLE: dict[str, set[str]] = {
    "tv_genre": {"genre_descr"},
    "tv_series": {"series_popularity", "series_end_date"},
    "tv_episode": {"broadcast_date"},
    "membership": {"end_date"},
    "cast_credit": {"gender_id"},
}

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("tv_series", "language_id", "tv_language", "language_id"),
    ("tv_episode", "series_id", "tv_series", "series_id"),
    ("episode_genre", "episode_id", "tv_episode", "episode_id"),
    ("platform_episode", "episode_id", "tv_episode", "episode_id"),
    ("cast_credit", "episode_id", "tv_episode", "episode_id"),
    ("episode_genre", "genre_id", "tv_genre", "genre_id"),
    ("platform_episode", "platform_id", "tv_platform", "platform_id"),
    ("membership", "customer_id", "viewer", "customer_id"),
    ("download_episode", "platform_episode_id", "platform_episode", "platform_episode_id"),
    ("download_episode", "membership_id", "membership", "membership_id"),
]

# The tables of one data set, in load order (parents before children).
TABLE_NAMES: list[str] = [
    "tv_language", "tv_genre", "tv_platform", "tv_series", "tv_episode", "episode_genre",
    "platform_episode", "viewer", "membership", "download_episode", "cast_credit", "book_page",
]
