"""Numeric and conditional helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp_min(c: Column | str, floor) -> Column:
    """Values below ``floor`` become ``floor``; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col < floor, F.lit(floor)).otherwise(col)


def flag(condition: Column) -> Column:
    """1 when the condition is true, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def label_missing(c: Column | str, label: str = "Data Unrecorded") -> Column:
    """A number rendered as text, or ``label`` when it is missing."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(label))
