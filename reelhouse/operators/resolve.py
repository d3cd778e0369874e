"""Natural-key resolution in bulk: names to ids, flagging missing and ambiguous keys.

A lookup by name can find no row, one row or several.  ``resolve`` keeps one
output row per input row and adds the id and a status:

* ``ok``: exactly one dimension row matches; the id is that row's;
* ``missing``: none matches, or a key part is null;
* ``ambiguous``: several match; the id stays null.

The dimension is first reduced to one row per key (its smallest id and its row
count), so the probe side joins a unique key and can never be multiplied.
Names compare under the catalogue's name rule; other key parts (dates, codes)
compare exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.names import name_key


@dataclass(frozen=True)
class KeyPart:
    """One key column: the probe's column, the dimension's column, and whether it is a name."""

    probe: str
    dim: str
    is_name: bool = True


def _key_expr(column: str, is_name: bool) -> Column:
    return name_key(column) if is_name else F.col(column)


def resolve(
    probes: DataFrame,
    dim: DataFrame,
    keys: Sequence[KeyPart],
    dim_id: str,
    id_col: str = "resolved_id",
    status_col: str = "status",
) -> DataFrame:
    """Every probe row with ``id_col`` and ``status_col`` added."""
    grouped = dim.groupBy(
        *[_key_expr(k.dim, k.is_name).alias(f"_rk{i}") for i, k in enumerate(keys)]
    ).agg(F.min(dim_id).alias("_rid"), F.count("*").alias("_rn"))
    keyed = probes.select("*", *[_key_expr(k.probe, k.is_name).alias(f"_pk{i}") for i, k in enumerate(keys)])
    cond = [keyed[f"_pk{i}"] == grouped[f"_rk{i}"] for i in range(len(keys))]
    joined = keyed.join(grouped, cond, "left")
    status = (
        F.when(F.col("_rn") == 1, F.lit("ok"))
        .when(F.col("_rn") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("missing"))
    )
    out = joined.withColumn(status_col, status).withColumn(
        id_col, F.when(F.col("_rn") == 1, F.col("_rid").cast("long"))
    )
    helper = [f"_pk{i}" for i in range(len(keys))] + [f"_rk{i}" for i in range(len(keys))] + ["_rid", "_rn"]
    return out.drop(*helper)
