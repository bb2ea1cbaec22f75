"""Batch-partitioned tables that streaming sinks update idempotently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class BatchTable:
    """Rows appended per batch; rewriting a batch replaces only that batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema + f", {BATCH} long")
        # The declared schema lets a table be read whose first batch was cut short.
        df = self.spark.read.schema(self.schema + f", {BATCH} long").parquet(self.path)
        return df.filter(F.col(BATCH) < before) if before is not None else df


class KeyedTable(BatchTable):
    """One live row per key: each batch writes the new rows of the keys it touched.

    Reading keeps, per key, the row of the latest batch.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str):
        super().__init__(spark, path, schema)
        self.keys = list(keys)

    def current(self, before: int | None = None) -> DataFrame:
        rows = self.read(before)
        w = Window.partitionBy(*self.keys).orderBy(F.col(BATCH).desc())
        # Dealt out before they are sorted, so that no task sorts all it reads.
        rows = rows.repartition(*self.keys)
        return rows.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn", BATCH)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the rows of the keys in ``rows``."""
        self.write(rows, batch_id)

    def add(self, delta: DataFrame, batch_id: int, values: Sequence[str]) -> None:
        """Add ``delta``'s numeric ``values`` to the keys' current values."""
        old = self.current(before=batch_id).select(*self.keys, *[F.col(v).alias(f"__old_{v}") for v in values])
        merged = delta.join(old, self.keys, "left").select(
            *self.keys, *[(F.col(v) + F.coalesce(F.col(f"__old_{v}"), F.lit(0))).alias(v) for v in values]
        )
        self.write(merged, batch_id)
