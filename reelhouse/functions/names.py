"""Name matching as the catalogue defines it.

Names entered by people differ in case and trailing blanks ("Basic" and
"basic ").  The catalogue treats those as equal, while leading blanks and
accents still count.  Every comparison and grouping on a name goes through
``name_key`` so the rule lives in one place and stays a plain JVM expression
(codegen-friendly, no Python).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(c: Column | str) -> Column:
    """Comparison key of a name: trailing spaces removed, case folded."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(col))


def literal_key(value: str) -> str:
    """The same key for a Python string parameter."""
    return value.rstrip(" ").lower()


def name_eq(c: Column | str, value: str) -> Column:
    """True where the name column matches ``value`` under the name rule."""
    return name_key(c) == F.lit(literal_key(value))


def name_in(c: Column | str, values: Iterable[str]) -> Column:
    return name_key(c).isin([literal_key(v) for v in values])
