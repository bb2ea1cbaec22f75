"""Gapless 1..N numbering in a global sort order, without a one-partition window.

``row_number()`` over an unpartitioned window pulls every row into a
single task.  Instead rows are range-partitioned and sorted, tagged with
``monotonically_increasing_id`` (partition index in the high bits, local
position in the low 33 bits) and materialised in the shared folder so
the range bounds are fixed.  Per-partition row counts, one row per
partition, give each partition its starting offset.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from academart.operators.dedup import more_partitions
from academart.session import materialize

_LOW_BITS = 33


def with_sequence_id(df: DataFrame, order: Iterable[Column], name: str) -> DataFrame:
    """Prepend ``name`` = 1..N following ``order`` (ascending sort expressions).

    Rows tied in ``order`` get consecutive numbers in an unspecified order,
    so callers sort on every column when ties must be indistinguishable.
    """
    order = list(order)
    tagged = materialize(df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("__mid"), _LOW_BITS)
    counts = tagged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded, tiny table.
    offsets = counts.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"),
    )
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    out = tagged.join(F.broadcast(offsets), part == F.col("__part"))
    cols = [c for c in df.columns]
    return out.select((F.col("__offset") + local + 1).alias(name), *cols)


# Largest number of rows one generated array may hold when expanding weights.
EXPAND_CHUNK = 4096


def number_weighted(df: DataFrame, order: Iterable[Column], weight: str, name: str) -> DataFrame:
    """Give each row a block of ``weight`` consecutive numbers following ``order``.

    ``name`` is the first number of the row's block; blocks tile 1..sum(weight)
    with no gaps.  Only the (usually much smaller) weighted rows are sorted.
    """
    tagged = materialize(df.orderBy(*list(order)).withColumn("__mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("__part", F.shiftright(F.col("__mid"), _LOW_BITS))
    totals = tagged.groupBy("__part").agg(F.sum(weight).alias("__w"))
    # One row per partition: a bounded, tiny table.
    offsets = totals.select("__part", (F.sum("__w").over(Window.orderBy("__part")) - F.col("__w")).alias("__offset"))
    running = F.sum(weight).over(
        Window.partitionBy("__part").orderBy("__mid").rowsBetween(Window.unboundedPreceding, 0)
    )
    out = tagged.join(F.broadcast(offsets), "__part").withColumn(
        name, F.col("__offset") + running - F.col(weight) + 1
    )
    return out.drop("__part", "__mid", "__offset")


def expand_weighted(df: DataFrame, start: str, weight: str, name: str) -> DataFrame:
    """Replace each row by ``weight`` copies numbered ``start``, ``start``+1, ...

    Copies are generated in chunks of at most ``EXPAND_CHUNK`` so a row with
    a huge weight never materialises one huge array.
    """
    chunk = F.lit(EXPAND_CHUNK)
    n_chunks = F.floor((F.col(weight) + chunk - 1) / chunk).cast("long")
    chunks = df.withColumn("__c", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
    lo = F.col(start) + F.col("__c") * chunk
    hi = F.least(F.col(start) + F.col(weight), lo + chunk) - 1
    rows = chunks.withColumn(name, F.explode(F.sequence(lo, hi)))
    return rows.drop("__c")


def exclusive_prefix_max(df: DataFrame, order: str, value: str, name: str, rows: int = 0) -> DataFrame:
    """Add ``name`` = the largest ``value`` among rows strictly earlier by ``order``.

    Rows are range-partitioned by ``order`` and materialised; each
    partition then only needs the maxima of the partitions before it (one
    row per partition, broadcast) and a running maximum of its own rows.
    NULL values are ignored; with no earlier value the result is NULL.
    Large tables, of so many ``rows``, are spread over more partitions.
    """
    parts = more_partitions(df.sparkSession, rows)
    ranged = materialize(df.repartitionByRange(*parts, F.col(order)).withColumn("__part", F.spark_partition_id()))
    part_max = ranged.groupBy("__part").agg(F.max(value).alias("__pmax"))
    # One row per partition: a bounded, tiny table.
    before = part_max.select(
        "__part",
        F.max("__pmax").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)).alias("__before"),
    )
    running = F.max(value).over(Window.partitionBy("__part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    out = ranged.join(F.broadcast(before), "__part").repartition(*parts, "__part").withColumn(name, F.greatest(F.col("__before"), running))
    return out.drop("__part", "__before")
