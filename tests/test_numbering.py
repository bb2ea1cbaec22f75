"""Gapless numbering and weighted expansion do not depend on partitioning."""

from pyspark.sql import functions as F

from academart.operators.numbering import exclusive_prefix_max, expand_weighted, number_weighted, with_sequence_id


def test_sequence_id_is_gapless_and_ordered(spark):
    for parts in (1, 3, 17):
        df = spark.range(0, 5000, 1, parts).select((F.col("id") * 7919 % 5000).alias("v"))
        out = with_sequence_id(df, [F.col("v").asc()], "n").collect()
        pairs = sorted((r["n"], r["v"]) for r in out)
        assert [n for n, _ in pairs] == list(range(1, 5001))
        assert [v for _, v in pairs] == sorted(v for _, v in pairs)


def test_weighted_numbering_and_expansion(spark):
    rows = [("a", 1), ("b", 3), ("c", 10000), ("d", 2)]
    df = spark.createDataFrame(rows, "k string, w long").repartition(3)
    numbered = number_weighted(df, [F.col("k").asc()], "w", "start")
    starts = {r["k"]: r["start"] for r in numbered.collect()}
    assert starts == {"a": 1, "b": 2, "c": 5, "d": 10005}
    expanded = expand_weighted(numbered, "start", "w", "id")
    ids = sorted(r["id"] for r in expanded.collect())
    assert ids == list(range(1, 10007))


def test_exclusive_prefix_max(spark):
    vals = [5, None, 3, 9, 1, 9, 2, None, 12, 4]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "o long, v long").repartition(4)
    out = {r["o"]: r["m"] for r in exclusive_prefix_max(df, "o", "v", "m").collect()}
    best, expect = None, {}
    for i, v in enumerate(vals):
        expect[i] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert out == expect
