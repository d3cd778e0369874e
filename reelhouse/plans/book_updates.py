"""Books kept current over repeated fetches of their pages.

Each run takes the pages of one day.  A url that is seen first adds a book; a later page replaces
its title, price, description and genre.  Runs append versions and never rewrite stored rows:

* ``book_keys`` finds a book's id by its url, so that no run reads earlier versions;
* ``book_versions`` holds what each run accepted;
* ``book`` holds snapshots of all books.  ``compact`` writes a new one, and ``current_books`` adds the
  versions since the newest.  Older snapshots and the versions before them can then be expired.

A repeated run replaces its own part of each table with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.operators.creating import Named, find_or_create
from reelhouse.operators.ids import run_folder
from reelhouse.operators.loading import first_null_reason, put_runs, read_runs, runs_in
from reelhouse.plans.books import book_batch, parsed_pages
from reelhouse.sources.schemas import RUN_SCHEMAS
from reelhouse.sources.tables import scan_table

DAYS_AT_ONCE = 10
OUTCOME_SCHEMA, VERSION_SCHEMA = RUN_SCHEMAS["book_outcome"], RUN_SCHEMAS["book_versions"]
KEYS_SCHEMA, GENRE_SCHEMA = RUN_SCHEMAS["book_keys"], RUN_SCHEMAS["book_genre"]


def daily_pages(pages: DataFrame) -> DataFrame:
    """Detail pages (those with an h1) with their fields, each in the run of the day on which it was fetched."""
    detail = parsed_pages(pages).where("f.has_h1")
    fields = detail.select(
        "page_id", "url", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "f.title", "f.price_text", "f.descr", "f.genre_name"
    )
    return book_batch(fields, ["page_id", "url", "fetched_at"]).withColumn("load_batch", F.date_format("fetched_at", "yyyy-MM-dd"))


def decide(pages: DataFrame, books: DataFrame, genres: DataFrame) -> DataFrame:
    """Every page with the book and genre it stands for, or the reason why it is rejected.

    Title, price and genre are required.  A rejected page creates neither a book nor a genre.
    """
    checked = pages.withColumn("genre_key", name_key("genre_name")).withColumn(
        "reject_reason", first_null_reason(["book_title", "book_price", "genre_name"])
    )
    things = [Named("book_id", ["url"], books), Named("book_genre_id", ["genre_key"], genres)]
    placed = find_or_create(checked, ["load_batch", "fetched_at", "page_id"], F.col("reject_reason").isNull(), things)
    return placed.select(*OUTCOME_SCHEMA.fieldNames(), "load_batch")


def _publish(outcome: DataFrame, base: str) -> None:
    """Write what the stored outcome of some runs adds to each table."""
    accepted = outcome.where("reject_reason is null").withColumn("last_page_id", F.col("page_id"))
    put_runs({
        f"{base}/book_genre": outcome.where("creates_book_genre_id").select(*GENRE_SCHEMA.fieldNames(), "load_batch"),
        f"{base}/book_keys": outcome.where("creates_book_id").select(*KEYS_SCHEMA.fieldNames(), "load_batch"),
        f"{base}/book_versions": accepted.select(*VERSION_SCHEMA.fieldNames(), "load_batch"),
        f"{base}/book_rejects": outcome.where("reject_reason is not null"),
    })


def refresh_books(pages: DataFrame, out_dir: str) -> None:
    """Bring the book tables under ``out_dir`` up to date with ``pages``, the rows of ``daily_pages``.

    Runs that are due together are loaded in one pass and get the ids they would get one by
    one.  A run that was stored before keeps its ids.  Only one refresh may run at a time.
    """
    spark, base = pages.sparkSession, out_dir.rstrip("/")
    due, path = runs_in(pages), f"{base}/book_outcome"
    done = runs_in(read_runs(spark, path, OUTCOME_SCHEMA).where(F.col("load_batch").isin(due)))
    fresh = [run for run in due if run not in done]
    if done:
        _publish(read_runs(spark, path, OUTCOME_SCHEMA).where(F.col("load_batch").isin(done)), base)
    if fresh:
        books, genres = (read_runs(spark, f"{base}/{name}", schema).drop("load_batch") for name, schema in (("book_keys", KEYS_SCHEMA), ("book_genre", GENRE_SCHEMA)))
        put_runs({path: decide(pages.where(F.col("load_batch").isin(fresh)), books, genres)})
        _publish(read_runs(spark, path, OUTCOME_SCHEMA).where(F.col("load_batch").isin(fresh)), base)


def current_books(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every book as its latest accepted page describes it, with that page's id."""
    base = out_dir.rstrip("/")
    snapshots = read_runs(spark, f"{base}/book", VERSION_SCHEMA)
    newest = max(runs_in(snapshots), default="")
    later = read_runs(spark, f"{base}/book_versions", VERSION_SCHEMA).where(F.col("load_batch") > newest)
    rows = snapshots.where(F.col("load_batch") == newest).unionByName(later)
    version = F.struct(*[c for c in VERSION_SCHEMA.fieldNames() if c != "book_id"])
    latest = rows.groupBy("book_id").agg(F.max_by(version, F.struct("fetched_at", "last_page_id")).alias("v"))
    return latest.select("book_id", "v.*")


def compact(spark: SparkSession, out_dir: str) -> None:
    """Write all books as of the last run into the table ``book``, so that readers merge no older versions."""
    base = out_dir.rstrip("/")
    last = max(runs_in(read_runs(spark, f"{base}/book_versions", VERSION_SCHEMA)), default=None)
    if last is not None and last not in runs_in(read_runs(spark, f"{base}/book", VERSION_SCHEMA)):
        put_runs({f"{base}/book": current_books(spark, base).withColumn("load_batch", F.lit(last))})


def refresh_books_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All stored pages taken in by day, ten days at a time: one row per book as it stands after the last."""
    out = out_dir or run_folder(spark, "refresh-books")
    pages = daily_pages(scan_table(spark, root, "book_page")).checkpoint()
    days = runs_in(pages)
    for first in range(0, len(days), DAYS_AT_ONCE):
        refresh_books(pages.where(F.col("load_batch").isin(days[first : first + DAYS_AT_ONCE])), out)
    compact(spark, out)
    return current_books(spark, out).select("book_id", "url", "book_title", "book_price", "book_genre_id", "last_page_id")
