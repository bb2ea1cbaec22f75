"""Joins with pandas-like NULL key matching, key lookups and nearest-mode imputation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.operators.aggregates import group_mode
from academart.operators.numbering import exclusive_prefix_max


def null_safe_join(left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keys appear once.

    Spark plans ``<=>`` as an ordinary equi-join (hash or sort-merge), so
    this costs the same as a plain join.
    """
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def lookup_key(df: DataFrame, dim: DataFrame, on: str, dim_on: str, key: str) -> DataFrame:
    """Attach ``dim[key]`` by matching ``df[on]`` to ``dim[dim_on]``; no match gives NULL.

    ``dim`` must be small and unique on ``dim_on`` (a calendar-bounded
    dimension); it is broadcast so the large side is not shuffled.
    """
    d = dim.select(F.col(dim_on).alias("__lk"), F.col(key))
    return df.join(F.broadcast(d), df[on] == d["__lk"], "left").drop("__lk")


def impute_by_nearest_mode(df: DataFrame, label: str, value: str) -> DataFrame:
    """Fill NULL ``label`` with the label whose modal ``value`` is nearest.

    Modes are taken per non-NULL label (ties to the smallest value).  A row
    with NULL label and non-NULL value gets the label with the smallest
    absolute difference, ties to the label that sorts first; with NULL value
    or no modes at all it stays NULL.  The nearest mode at or below and at or
    above each distinct value is a prefix maximum in value order, from below and
    from above.
    """
    modes = group_mode(df, label, value, "__mode")
    known = modes.groupBy(F.col("__mode").alias("__v")).agg(F.min(label).alias("__l"))
    asked = df.filter(F.col(label).isNull() & F.col(value).isNotNull()).select(F.col(value).alias("__v")).distinct()
    points = known.unionByName(asked.withColumn("__l", F.lit(None).cast("string"))).groupBy("__v").agg(F.min("__l").alias("__l"))
    points = points.withColumn("__up", F.when(F.col("__l").isNotNull(), F.struct("__v", "__l")))
    points = points.withColumn("__down", F.when(F.col("__l").isNotNull(), F.struct((-F.col("__v")).alias("__v"), "__l")))
    points = exclusive_prefix_max(points, "__v", "__up", "__below")
    points = exclusive_prefix_max(points.withColumn("__neg", -F.col("__v")), "__neg", "__down", "__above")
    v = F.col("__v")
    candidates = (
        F.when(F.col("__l").isNotNull(), F.struct((v - v).alias("d"), F.col("__l").alias("l"))),
        F.when(F.col("__below").isNotNull(), F.struct((v - F.col("__below.__v")).alias("d"), F.col("__below.__l").alias("l"))),
        F.when(F.col("__above").isNotNull(), F.struct((-F.col("__above.__v") - v).alias("d"), F.col("__above.__l").alias("l"))),
    )
    near = points.select(v.alias("__q"), F.array_min(F.array_compact(F.array(*candidates)))["l"].alias("__near"))
    joined = df.join(near, F.col(label).isNull() & (F.col(value) == F.col("__q")), "left")
    return joined.withColumn(label, F.coalesce(F.col(label), F.col("__near"))).drop("__q", "__near")
