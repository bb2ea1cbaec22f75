"""De-duplication: whole-row and first-in-source-order per key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academart.sources.raw import ORDER

#: Rows that a task is given to sort, however large the table is.
PARTITION_ROWS = 1_000_000


def dedupe(df: DataFrame, order: str = ORDER) -> DataFrame:
    """Rows identical in every column (NULLs equal) are reduced to one.

    Runs as a partial + final hash aggregate, so repeats collapse on the
    map side before the shuffle.
    """
    cols = [c for c in df.columns if c != order]
    return df.select(*cols).distinct()


def more_partitions(spark: SparkSession, rows: int) -> list[int]:
    """The number of partitions to ask for, or nothing where the session's usual number leaves at most ``PARTITION_ROWS`` in each."""
    parts = -(-rows // PARTITION_ROWS)
    return [parts] if parts > int(spark.conf.get("spark.sql.shuffle.partitions")) else []


def keep_first(df: DataFrame, keys: Iterable[str | Column], order: str = ORDER, rows: int | None = None) -> DataFrame:
    """One row per key: the earliest by ``order``; NULL keys form one group.

    Rows are dealt out by key before they are sorted.  Otherwise each task that
    reads the source would sort all it reads, and compact files unfold to many
    times their size.  ``rows`` saves the count of ``df`` where it is known.
    """
    keys = list(keys)
    df = df.repartition(*more_partitions(df.sparkSession, df.count() if rows is None else rows), *keys)
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
