"""Helpers that compare Spark results with reference SQL answers as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = (
    "semesters", "students", "faculties", "courses", "classrooms", "student_course_enrollments",
    "faculty_course_assignments", "attendance_records", "exam_results", "feedback_responses",
    "student_dropout_log", "course_prerequisites",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()[:10]
    if hasattr(v, "is_integer") or isinstance(v, int):
        return float(v) if not isinstance(v, bool) else v
    return v


def rows_of(values, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in values)


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, ref_rows, digits: int = 9, show: int = 5) -> str:
    a, b = rows_of(spark_rows, digits), rows_of(ref_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (
        f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
        f"  only in spark: {only_a}\n  only in reference: {only_b}"
    )
