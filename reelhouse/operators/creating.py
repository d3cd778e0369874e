"""Find or create: ids for things that rows name, continuing over runs.

A row names a thing (a viewer by name and birth date, a book by its url) that may be known from
an earlier run, may come up first in this row, or in an earlier row of the same run.  All
rows get their ids in one pass: whoever comes first creates the thing, and new ids follow the
order of these first rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ids import running_sums


@dataclass(frozen=True)
class Named:
    """Things named by ``keys``; ``known`` has one row per thing so far: its keys and ``id_col``, from 1."""

    id_col: str
    keys: Sequence[str]
    known: DataFrame


def find_or_create(rows: DataFrame, order_by: Sequence[str], accepted: Column, things: Sequence[Named], number_col: str | None = None) -> DataFrame:
    """Add each thing's id, and ``creates_<id_col>`` where a row is the first to name it.

    ``order_by`` puts the rows in a unique order.  Rows that are not ``accepted`` create nothing, and
    may still name a known thing.  A null key names nothing.  ``number_col``, if given, numbers
    the accepted rows from 1.
    """
    turn = F.struct(*order_by)
    placed = rows.withColumn("_rh_accepted", accepted)
    for thing in things:
        first = f"_rh_first_{thing.id_col}"
        named = F.col("_rh_accepted") & F.col(thing.id_col).isNull()
        for key in thing.keys:
            named &= F.col(key).isNotNull()
        placed = placed.join(thing.known.select(*thing.keys, thing.id_col), list(thing.keys), "left")
        placed = placed.join(placed.where(named).groupBy(*thing.keys).agg(F.min(turn).alias(first)), list(thing.keys), "left")
        placed = placed.withColumn(f"creates_{thing.id_col}", F.coalesce(turn == F.col(first), F.lit(False)))
    sums = {f"_rh_new_{t.id_col}": F.col(f"creates_{t.id_col}").cast("int") for t in things}
    if number_col:
        sums[number_col] = F.col("_rh_accepted").cast("int")
    summed = running_sums(placed, order_by, sums)
    out = summed
    for thing in things:
        first, last = f"_rh_first_{thing.id_col}", thing.known.agg(F.coalesce(F.max(thing.id_col), F.lit(0))).scalar()
        new = summed.where(f"creates_{thing.id_col}").select(first, (last + F.col(f"_rh_new_{thing.id_col}")).alias("_rh_created"))
        out = out.join(new, first, "left").withColumn(thing.id_col, F.coalesce(thing.id_col, "_rh_created")).drop("_rh_created")
    return out.drop(*[c for c in out.columns if c.startswith("_rh_")])
