"""Turns raw documents into token ids for training, one stage after another.

Each stage takes (spark, docs, source_dir) and returns what it keeps; all but
the last return the columns of ``documents`` and ``ROW``, which the first one
adds.  ``run`` writes each stage's result to the shared folder and hands the
stored table to the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academart.llm import bpe, contamination, near_duplicates, queries, repeats, toxicity
from academart.llm.common import table
from academart.session import shared_root

#: A key of each row's own, as rows may share an id or have none.
ROW = "_row"


def number_rows(docs: DataFrame) -> DataFrame:
    """Add ``ROW``, which rises with the id; rows without an id come last.  It holds once the result is stored."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text").asc()]
    return docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(ROW, F.monotonically_increasing_id())


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Number the rows and reject documents that the toxicity model scores 0.3 or more."""
    return toxicity.drop_toxic(number_rows(docs), queries.toxicity_model(spark, source_dir), queries.TOXIC_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of rows linked by near-duplicate texts keep the one with the smallest id."""
    copies = near_duplicates.similar_groups(docs, id_col=ROW).filter(F.col("component_id") != F.col(ROW)).select(ROW)
    return docs.join(copies, ROW, "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out every 100-byte string seen earlier; ``n_chars`` follows, other columns stay.

    Characters that a cut would split go whole.  A document may end up empty;
    it keeps its row.
    """
    left = repeats.remove_repeats(docs, id_col=ROW, whole_characters=True).filter("n_removed > 0")
    changed = docs.join(left.select(ROW, F.col("kept").cast("string").alias("_left")), ROW, "left")
    changed = changed.withColumns({"n_chars": F.when(F.col("_left").isNull(), F.col("n_chars")).otherwise(F.char_length("_left")), "text": F.coalesce("_left", "text")})
    return changed.select([F.col(c).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark item."""
    return contamination.drop_leaks(docs, table(spark, source_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, token_ids (little-endian unsigned 32-bit integers)."""
    return bpe.encode_documents(docs, queries.byte_bpe_ranks())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = table(spark, source_dir, "documents")
    folder = f"{shared_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, source_dir)
        path = f"{folder}/{number}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
