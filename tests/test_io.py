"""Round trips and tolerant loading for the CSV, workbook and warehouse edges."""

import datetime as dt
import io
import os
import subprocess
import sys
import zipfile

import pytest

from academart import jobs
from academart.schemas import RAW
from academart.sources.raw import read_raw_table
from workbooks import write_xlsx


def test_workbooks_and_csv_become_a_source_folder(spark, scratch):
    raw = [["CourseID", "Title"], *[[f"C{i % 50}", f"name {i}"] for i in range(200)]]  # every id four times
    book, text = os.path.join(scratch, "registry.xlsx"), os.path.join(scratch, "courses.csv")
    with open(book, "wb") as fh:
        fh.write(write_xlsx({" Courses": raw}))
    with open(text, "w") as fh:
        fh.writelines(",".join([r[0], r[1], *[""] * (len(RAW["courses"]) - 2)]) + "\n" for r in [RAW["courses"].fieldNames(), *raw[1:]])
    assert jobs.ingest_workbooks(spark, [book, scratch + "/none.xlsx"], scratch + "/from_books") == [scratch + "/none.xlsx"]
    jobs.ingest_csv(spark, {"courses": text}, scratch + "/from_csv")
    for folder in ("from_books", "from_csv"):
        assert os.listdir(f"{scratch}/{folder}") == ["courses.parquet"]
        rows = read_raw_table(spark, f"{scratch}/{folder}", "courses").orderBy("_ord").select("CourseID", "Title").collect()
        assert [list(r) for r in rows] == raw[1:]
