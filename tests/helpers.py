"""Raw tables made up by tests, and their rows in a comparable order."""

from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from academart.schemas import RAW
from academart.sources.raw import tokens_to_null


def raw_frame(spark, table, rows):
    """A raw table as ingest yields it: typed, tokens as NULL, ``_ord`` in row order."""
    schema = RAW[table]
    with_index = StructType(schema.fields + [StructField("__i", LongType())])
    df = spark.createDataFrame([tuple(r) + (i,) for i, r in enumerate(rows)], with_index)
    df = df.withColumn("_ord", F.struct(F.lit("f").alias("file"), F.col("__i").alias("row"))).drop("__i")
    return tokens_to_null(df, schema)


def collect(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
