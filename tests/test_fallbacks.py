"""Nearest-mode search, scan settings and missing input."""

import os
import random
import shutil
from collections import Counter

import pytest

from academart import jobs
from academart.operators import joins


def test_nearest_mode_matches_a_plain_search(spark):
    rng = random.Random(5)
    # Made-up rooms: a few typed capacities per label and untyped rooms to fill.
    rows = []
    for i in range(400):
        label = rng.choice(["Lab", "Hall", "Class", " Lab", "Studio", None, None])
        cap = rng.choice([None, 10, 20, 25, 30, 40, 50, 60, 75, 100, 120, -5])
        rows.append((f"r{i}", label, cap))
    df = spark.createDataFrame(rows, "RoomID string, ResourceType string, Capacity int")
    got = {r["RoomID"]: r["ResourceType"] for r in joins.impute_by_nearest_mode(df, "ResourceType", "Capacity").collect()}
    modes = {}
    for label in {x[1] for x in rows if x[1]}:
        caps = Counter(c for _, x, c in rows if x == label and c is not None)
        modes[label] = min(caps, key=lambda c: (-caps[c], c))
    for room, label, cap in rows:
        want = label or (None if cap is None else min(modes, key=lambda x: (abs(modes[x] - cap), x)))
        assert got[room] == want


def test_scan_accepts_split_sizes_with_units(spark, data_root):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256m")
    try:
        assert jobs.clean_courses(spark, os.path.join(data_root, "sf0.001")).count() > 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_layer_jobs_stop_when_a_table_is_missing(spark, data_root, scratch):
    src = os.path.join(scratch, "partial")
    os.makedirs(src)
    for name in ["semesters", "students", "courses"]:
        shutil.copy(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(src, f"{name}.parquet"))
    with pytest.raises(FileNotFoundError, match="attendance_records"):
        jobs.clean_all_tables(spark, src)
    with pytest.raises(FileNotFoundError, match="faculties"):
        jobs.warehouse_refresh(spark, src)
