"""Plan shape: built-in expressions only, pruned scans, pushed filters."""

import os

from pyspark.sql import functions as F

from academart import jobs
from academart.operators import dedup
from academart.plans import star
from academart.plans.cleaning import clean_table
from academart.sources.raw import read_raw_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaners_run_without_python(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for name in ["attendance_records", "students", "feedback_responses", "courses"]:
        text = plan(clean_table(name, read_raw_table(spark, folder, name)))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_unrated_answers_are_skipped_by_the_scan(spark, data_root):
    df = jobs.course_feedback_summary(spark, os.path.join(data_root, "sf0.001"))
    pushed = [line.split("PushedFilters")[1] for line in plan(df).split("\n") if "PushedFilters" in line]
    assert pushed and all("IsNotNull(Rating)" in filters for filters in pushed)


def _depth(line):
    for marker in ("+- ", ":- "):
        if marker in line:
            return line.index(marker)
    return -1


def test_fact_rows_never_pass_through_one_partition(spark, data_root):
    """Single-partition exchanges only gather per-partition counts, which are then broadcast."""
    folder = os.path.join(data_root, "sf0.001")
    c = {n: jobs.clean(spark, folder, n) for n in jobs.STAR_INPUTS}
    lines = plan(star.fact_weighted(c, star.date_keys(c["students"]))).split("\n")
    for i, line in enumerate(lines):
        if "SinglePartition" not in line:
            continue
        depth, ancestors = _depth(line), []
        for prev in reversed(lines[:i]):
            d = _depth(prev)
            if 0 <= d < depth:
                ancestors.append(prev)
                depth = d
        assert any("BroadcastExchange" in a for a in ancestors), line


def test_attendance_is_dealt_out_before_it_is_sorted(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    text = plan(clean_table("attendance_records", read_raw_table(spark, folder, "attendance_records")))
    above, below = text.split("Exchange hashpartitioning")
    assert "Sort [" in above and "Sort [" not in below


def test_large_tables_are_dealt_out_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dedup, "PARTITION_ROWS", 10)
    rows = spark.range(300).select((F.col("id") % 100).alias("key"), F.col("id").alias("_ord"))
    firsts = dedup.keep_first(rows, ["key"])
    assert firsts.rdd.getNumPartitions() == 30
    assert sorted(r["_ord"] for r in firsts.collect()) == list(range(100))


def test_references_of_a_table_are_counted_in_one_scan(spark, data_root):
    scans = [line for line in plan(jobs.orphan_reference_report(spark, os.path.join(data_root, "sf0.001"))).split("\n") if "FileScan" in line]
    assert sum("CourseID#" in line and "Date#" in line and ",Status#" in line for line in scans) == 1
