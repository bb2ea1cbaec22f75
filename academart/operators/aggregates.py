"""Group aggregates: mode, exact median imputation, means and rates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _keys(keys: str | Iterable[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _non_null(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def group_mode(df: DataFrame, key: str, value: str, name: str = "mode") -> DataFrame:
    """Most frequent non-NULL value per non-NULL key; ties go to the smallest.

    Keys whose values are all NULL have no mode and are left out.
    """
    return (
        df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.mode(value, deterministic=True).alias(name))
    )


def impute_median(df: DataFrame, col: str, sentinel, cast: str = "double") -> DataFrame:
    """Replace ``sentinel`` with the exact median of the other non-NULL values.

    The median interpolates between the two middle values for an even
    count.  It is computed once as a scalar subquery; NULL stays NULL.
    """
    c = F.col(col)
    median = df.select(F.median(F.when(c != sentinel, c)).cast(cast)).scalar()
    return df.withColumn(col, F.when(c == sentinel, median).otherwise(c.cast(cast)))


def group_mean(df: DataFrame, keys: str | Iterable[str], value: str, name: str) -> DataFrame:
    """Mean of non-NULL values per group of non-NULL keys."""
    ks = _keys(keys)
    return df.filter(_non_null(ks)).groupBy(*ks).agg(F.avg(value).alias(name))


def conditional_rate(
    df: DataFrame, keys: str | Iterable[str], col: str, hits: Iterable[str], name: str
) -> DataFrame:
    """Share of rows whose ``col`` is in ``hits`` among rows with non-NULL ``col``.

    Groups with NULL in a key are left out; a group with no non-NULL value
    gets NULL rather than a division error.
    """
    ks = _keys(keys)
    hit = F.when(F.col(col).isin(*list(hits)), 1).otherwise(0)
    return (
        df.filter(_non_null(ks))
        .groupBy(*ks)
        .agg(F.try_divide(F.sum(hit).cast("double"), F.count(col).cast("double")).alias(name))
    )


def with_group_mean(df: DataFrame, keys: str | Iterable[str], value: str, name: str) -> DataFrame:
    """Every row with the mean ``value`` of its group; a NULL key gives NULL.

    Computed as a partial/final aggregate joined back on the keys (NULL keys
    matching each other), not as a whole-group window, so a group holding a
    large share of the rows is never buffered in one task.
    """
    ks = _keys(keys)
    means = df.groupBy(*ks).agg(F.when(_non_null(ks), F.avg(value)).alias(name))
    renamed = means.select(*[F.col(k).alias(f"__g_{k}") for k in ks], name)
    cond = None
    for k in ks:
        term = df[k].eqNullSafe(renamed[f"__g_{k}"])
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, "left").drop(*[f"__g_{k}" for k in ks])


def with_deviation(df: DataFrame, keys: str | Iterable[str], value: str, name: str) -> DataFrame:
    """Every row with ``value`` minus its group mean (the row itself included)."""
    out = with_group_mean(df, keys, value, "__group_mean")
    return out.withColumn(name, F.col(value) - F.col("__group_mean")).drop("__group_mean")
