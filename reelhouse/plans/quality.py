"""Declared-constraint checks: nulls and widths, identity keys, references, row counts.

Parquet tables cannot enforce NOT NULL widths, keys or references, so these
jobs audit them after the fact.  Each table is read once per check family: all
of a table's column checks are ``count_if`` terms of one aggregation, then
unpivoted to one row per (table, column, check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.sources.schemas import FOREIGN_KEYS, NULLABLE, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES, WIDTHS
from reelhouse.sources.tables import Tables, open_tables

# The tables whose declared column constraints are audited.
CHECKED_TABLES = [t for t in TABLE_NAMES if t != "book_page"]


def column_checks(table: str) -> list[tuple[str, str]]:
    """(column, check) pairs declared for a table, in column order."""
    out = []
    for field in SCHEMAS[table].fields:
        if field.name not in NULLABLE.get(table, set()):
            out.append((field.name, "not_null"))
    for column in WIDTHS.get(table, {}):
        out.append((column, "max_length"))
    return out


def check_columns(db: Tables, tables: list[str] | None = None) -> DataFrame:
    """Violations per (table_name, column_name, check), zero rows included.

    'not_null' counts nulls; 'max_length' counts values longer than the declared
    width in characters (trailing spaces count, a null never breaks it).
    """
    parts = []
    for table in tables or CHECKED_TABLES:
        checks = column_checks(table)
        widths = WIDTHS.get(table, {})
        terms = []
        for i, (column, check) in enumerate(checks):
            if check == "not_null":
                cond = F.col(column).isNull()
            else:
                cond = F.char_length(F.col(column)) > widths[column]
            terms.append(F.count_if(cond).alias(f"c{i}"))
        counts = db[table].agg(*terms)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        F.lit(check).alias("check"), F.col(f"c{i}").cast("long").alias("violations"),
                    )
                    for i, (column, check) in enumerate(checks)
                ]
            )
        )
        parts.append(counts.select(rows.alias("r")).select("r.*"))
    return _union(parts)


def check_primary_key(db: Tables, tables: list[str] | None = None) -> DataFrame:
    """Identity keys that are null or repeated: (table_name, id, copies)."""
    parts = []
    for table in tables or TABLE_NAMES:
        key = PRIMARY_KEYS[table]
        parts.append(
            db[table]
            .groupBy(F.col(key).alias("id"))
            .agg(F.count("*").alias("copies"))
            .filter(F.col("id").isNull() | (F.col("copies") > 1))
            .select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"), "copies")
        )
    return _union(parts)


def check_foreign_keys(db: Tables, keys=None) -> DataFrame:
    """References without a parent: distinct (table_name, column_name, row_id, value).

    An anti join per reference; null references are not violations.
    """
    parts = []
    for child, column, parent, parent_column in keys or FOREIGN_KEYS:
        row_id = PRIMARY_KEYS[child]
        parents = db[parent].select(F.col(parent_column).alias(column))
        parts.append(
            db[child]
            .select(row_id, column)
            .filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(
                F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                F.col(row_id).cast("long").alias("row_id"), F.col(column).cast("long").alias("value"),
            )
            .distinct()
        )
    return _union(parts)


def table_counts(db: Tables, tables: list[str] | None = None) -> DataFrame:
    """Row count of every table, repeated rows included."""
    parts = [
        db[t].agg(F.count("*").cast("long").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in tables or TABLE_NAMES
    ]
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return check_columns(open_tables(spark, root))


def check_primary_key_job(spark: SparkSession, root: str) -> DataFrame:
    return check_primary_key(open_tables(spark, root))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return check_foreign_keys(open_tables(spark, root))


def table_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return table_counts(open_tables(spark, root))


# ----------------------------------------------------------------------------
# DuckDB statements.


def _check_columns_sql() -> str:
    parts = []
    for table in CHECKED_TABLES:
        for column, check in column_checks(table):
            if check == "not_null":
                cond = f"{column} IS NULL"
            else:
                cond = f"length({column}) > {WIDTHS[table][column]}"
            parts.append(
                f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS \"check\", "
                f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS violations FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMNS_SQL = _check_columns_sql()

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS id, CAST(count(*) AS BIGINT) AS copies "
    f"FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in PRIMARY_KEYS.items()
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, CAST({PRIMARY_KEYS[c]} AS BIGINT) AS row_id, "
    f"CAST({col} AS BIGINT) AS value FROM {c} WHERE {col} IS NOT NULL "
    f"AND {col} NOT IN (SELECT {pcol} FROM {p} WHERE {pcol} IS NOT NULL)"
    for c, col, p, pcol in FOREIGN_KEYS
)

TABLE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in TABLE_NAMES
)
