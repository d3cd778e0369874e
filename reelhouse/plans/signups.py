"""Sign-ups: each row names a viewer and the membership that the viewer takes.

A viewer is found again by name and birth date, or created.  Runs build on each
other through ``viewer_keys``, a narrow table from a person's key to the id, which every
run extends; earlier sign-ups themselves are not read again.  Each run is one partition of every
table it writes, so that a run that is repeated changes nothing.  Runs that are due together are
loaded in one pass, with the ids that they would get one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key
from reelhouse.operators.creating import Named, find_or_create
from reelhouse.operators.loading import first_null_reason, fit_text, put_runs, read_runs, runs_in
from reelhouse.plans.loaders import CUSTOMER_LABELS, VIEWER_FIELDS
from reelhouse.sources.schemas import RUN_SCHEMAS, SCHEMAS

MEMBERSHIP_FIELDS = ["membership_name", "membership_descr", "membership_price", "begin_date", "end_date"]
CUTS = {
    "cust_fname": 30, "cust_lname": 30, "address": 50, "state": 50, "city": 50, "country": 50,
    "membership_name": 50, "membership_descr": 150,
}
PERSON = ["fname_key", "lname_key", "cust_dob"]
KEYS_SCHEMA, OUTCOME_SCHEMA = RUN_SCHEMAS["viewer_keys"], RUN_SCHEMAS["signup_outcome"]


def decide(batch: DataFrame, known: DataFrame, last_membership: int) -> DataFrame:
    """Every sign-up with its ids or the reason why it is rejected.

    Rows are taken by run, then by seq.  ``known`` has the key and id of every viewer so far.  A person
    who is not among them becomes a viewer with the details of their first row, marked ``creates``.
    """
    fitted = fit_text(batch, CUTS, {"postal_code": 9}).withColumns({
        "fname_key": name_key("cust_fname"), "lname_key": name_key("cust_lname"),
        "reject_reason": first_null_reason(["cust_fname", "cust_lname", "cust_dob"], CUSTOMER_LABELS),
    })
    accepted = F.col("reject_reason").isNull()
    placed = find_or_create(fitted, ["load_batch", "seq"], accepted, [Named("customer_id", PERSON, known)], "number")
    return placed.select(
        *batch.columns, "reject_reason", "fname_key", "lname_key", F.col("customer_id").alias("new_customer_id"),
        F.when(accepted, F.lit(last_membership) + F.col("number")).alias("new_membership_id"), F.col("creates_customer_id").alias("creates"),
    ).select(*OUTCOME_SCHEMA.fieldNames(), "load_batch")


def _publish(outcome: DataFrame, base: str) -> None:
    """Write what the stored outcome of some runs adds to each table."""
    customer, accepted = F.col("new_customer_id").alias("customer_id"), outcome.where("reject_reason is null")
    new = outcome.where("creates")
    put_runs({
        f"{base}/viewer": new.select(customer, *VIEWER_FIELDS, "load_batch"),
        f"{base}/viewer_keys": new.select(*PERSON, customer, "load_batch"),
        f"{base}/membership": accepted.select(F.col("new_membership_id").alias("membership_id"), customer, *MEMBERSHIP_FIELDS, "load_batch"),
        f"{base}/signup_rejects": outcome.where("reject_reason is not null").drop("creates", "fname_key", "lname_key"),
    })


def load_signups(batch: DataFrame, out_dir: str) -> DataFrame:
    """Load sign-ups into the viewer and membership tables under ``out_dir``.

    ``batch`` has a ``seq`` that is unique in its run, the run as ``load_batch``, and the fields of the viewer
    and the membership.  Runs are taken in the order of their names, after those stored before; both ids
    continue without gaps.  A missing end date is fine, a missing name or birth date is not.

    Returns seq, new_customer_id, new_membership_id, reject_reason and load_batch of the runs in ``batch``.
    A run that was stored before keeps its ids, also when it stopped before its last table was
    written.  Only one load may run at a time.
    """
    spark, base = batch.sparkSession, out_dir.rstrip("/")
    due, path = runs_in(batch), f"{base}/signup_outcome"
    stored = read_runs(spark, path, OUTCOME_SCHEMA).where(F.col("load_batch").isin(due))
    done = runs_in(stored)
    if done:
        _publish(stored, base)
    fresh = [run for run in due if run not in done]
    if fresh:
        known = read_runs(spark, f"{base}/viewer_keys", KEYS_SCHEMA).drop("load_batch")
        # Ids have no gaps, so their number is the last one; the file footers hold it.
        last = read_runs(spark, f"{base}/membership", SCHEMAS["membership"]).count()
        put_runs({path: decide(batch.where(F.col("load_batch").isin(fresh)), known, last)})
        _publish(read_runs(spark, path, OUTCOME_SCHEMA).where(F.col("load_batch").isin(fresh)), base)
    outcome = read_runs(spark, path, OUTCOME_SCHEMA).where(F.col("load_batch").isin(due))
    return outcome.select("seq", "new_customer_id", "new_membership_id", "reject_reason", "load_batch")
