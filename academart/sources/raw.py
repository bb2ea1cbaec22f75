"""Raw-table ingest with declared schemas and explicit source order.

Each table lives in ``<root>/<name>.parquet`` (a file or a folder of part
files).  Reading applies the table's declared schema, turns text cells
holding a missing-value token into NULL and attaches ``_ord``, the row's
position in the source: file path first, then row index inside the file.
The row index comes from the Parquet reader's ``_metadata.row_index``, so
the order does not depend on how the files are split into tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from academart.functions.text import null_tokens
from academart.schemas import RAW

ORDER = "_ord"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def with_source_order(scan: DataFrame, name: str = ORDER) -> DataFrame:
    """Add an orderable struct (file path, row index) from the scan's metadata."""
    return scan.select(
        "*",
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(name),
    )


def tokens_to_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Missing-value tokens in every string column become NULL."""
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        cols.append(null_tokens(c).alias(field.name) if isinstance(field.dataType, StringType) else c)
    rest = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *rest)


def read_raw_table(
    spark: SparkSession, root: str, name: str, schema: StructType | None = None, stored_text: str | None = None
) -> DataFrame:
    """One raw table, typed, tokens as NULL, with ``_ord``.

    ``stored_text`` names a column that keeps each row as stored, as JSON.
    """
    schema = schema or RAW[name]
    scan = spark.read.schema(schema).parquet(table_path(root, name))
    if stored_text:
        scan = scan.withColumn(stored_text, F.to_json(F.struct(*schema.fieldNames())))
    return tokens_to_null(with_source_order(scan), schema)


def missing_tables(spark: SparkSession, root: str, tables: Iterable[str]) -> list[str]:
    """Names of tables whose files are absent under ``root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
        if not path.getFileSystem(conf).exists(path):
            missing.append(name)
    return missing
