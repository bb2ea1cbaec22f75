"""Streaming reads of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from academart.schemas import RAW
from academart.sources.raw import table_path, tokens_to_null, with_source_order


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def raw_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream raw table ``name`` from ``root``: typed, tokens as NULL, with ``_ord``.

    A table stored as a folder streams its part files as they arrive; a
    table stored as one file streams from its parent folder, filtered to
    that file.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(RAW[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        scan = reader.option("recursiveFileLookup", "true").parquet(path)
    else:
        scan = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return tokens_to_null(with_source_order(scan), RAW[name])
