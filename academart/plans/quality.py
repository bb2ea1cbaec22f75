"""Data-quality reports: raw profiles, rejected rows, orphans, duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from academart.functions.text import MISSING_TOKENS, is_padded
from academart.plans.cleaning import audit_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(name: str, scan: DataFrame, schema: StructType) -> DataFrame:
    """One row per column of a raw table read *without* token conversion.

    The table is unpivoted to (column, value) so a single aggregate with
    one shuffle profiles every column, instead of one distinct count per
    column.
    """
    rows = scan.select(F.count(F.lit(1)).alias("rows"))
    cells = []
    for f in schema.fields:
        c = F.col(f.name)
        text = isinstance(f.dataType, StringType)
        missing = c.isNull() | c.isin(*MISSING_TOKENS) if text else c.isNull()
        padded = F.coalesce(is_padded(c), F.lit(False)) if text else F.lit(False)
        cells.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.when(~missing, c.cast("string")).alias("value"),
                missing.alias("missing"),
                (padded & ~missing).alias("padded"),
            )
        )
    long = scan.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")
    per_col = long.groupBy("column_name").agg(
        F.count(F.when(F.col("missing"), 1)).alias("missing"),
        F.count(F.when(F.col("padded"), 1)).alias("padded"),
        F.count_distinct("value").alias("distinct_values"),
    )
    names = scan.sparkSession.createDataFrame([(f.name,) for f in schema.fields], "column_name string")
    prof = names.join(per_col, "column_name", "left")
    total = rows.scalar()
    return prof.select(
        F.lit(name).alias("table_name"),
        "column_name",
        total.cast("long").alias("rows"),
        F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.col("padded"), F.lit(0)).cast("long").alias("padded"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("long").alias("distinct_values"),
    )


def raw_quality_profile(scans: Mapping[str, tuple[DataFrame, StructType]]) -> DataFrame:
    return _union([column_profile(name, scan, schema) for name, (scan, schema) in scans.items()])


def rejected_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every raw row a cleaner drops: table_name, reason, raw_row (JSON)."""
    parts = [
        audit_table(name, df).select(F.lit(name).alias("table_name"), "reason", F.col("_raw").alias("raw_row"))
        for name, df in raw.items()
    ]
    return _union(parts)


def rejected_rows_report(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


# (table, column, key set) of every reference the activity tables make.
REFERENCES = (
    ("student_course_enrollments", "StudentID", "student"),
    ("student_course_enrollments", "CourseID", "course"),
    ("student_course_enrollments", "SemesterID", "semester"),
    ("faculty_course_assignments", "FacultyID", "faculty"),
    ("faculty_course_assignments", "CourseID", "course"),
    ("faculty_course_assignments", "SemesterID", "semester"),
    ("attendance_records", "StudentID", "student"),
    ("attendance_records", "CourseID", "course"),
    ("exam_results", "StudentID", "student"),
    ("exam_results", "CourseID", "course"),
    ("feedback_responses", "StudentID", "student"),
    ("feedback_responses", "CourseID", "course"),
    ("feedback_responses", "FacultyID", "faculty"),
    ("feedback_responses", "SemesterID", "semester"),
    ("student_dropout_log", "StudentID", "student"),
    ("student_dropout_log", "LastSemester", "semester"),
)

# Key sets: (clean table, key column) per kind.
KEY_SETS = {
    "student": ("students", "StudentID"),
    "course": ("courses", "CourseID"),
    "faculty": ("faculties", "FacultyID"),
    "semester": ("semesters", "SemesterID"),
}


def orphan_reference_report(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Per reference column: rows and distinct values matching no key.

    Each table is read once for all its references.  They are counted by
    (reference, value) first, so that a frequent value is one row, and then
    checked with a single anti-join against the union of the four key sets.
    Until the end a reference is its number in ``REFERENCES``, as its names
    would be most of each row that is moved.
    """
    spark: SparkSession = next(iter(clean.values())).sparkSession
    kinds = list(KEY_SETS)
    cells: dict[str, list[Column]] = {}
    for i, (table, column, kind) in enumerate(REFERENCES):
        cell = F.struct(F.lit(i).alias("reference"), F.lit(kinds.index(kind)).alias("kind"), F.col(column).alias("value"))
        cells.setdefault(table, []).append(cell)
    refs = _union([clean[t].select(F.inline(F.array(*of_table))) for t, of_table in cells.items()]).filter(F.col("value").isNotNull())
    refs = refs.groupBy("reference", "kind", "value").agg(F.count(F.lit(1)).alias("rows"))
    keys = _union(
        [clean[t].select(F.lit(kinds.index(k)).alias("kind"), F.col(c).alias("value")).distinct() for k, (t, c) in KEY_SETS.items()]
    ).filter(F.col("value").isNotNull())
    orphans = refs.join(keys, ["kind", "value"], "left_anti")
    counts = orphans.groupBy("reference").agg(F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))
    names = spark.createDataFrame([(i, t, c) for i, (t, c, _) in enumerate(REFERENCES)], "reference int, table_name string, column_name string")
    out = names.join(counts, "reference", "left")
    return out.select(
        "table_name", "column_name",
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
        F.coalesce(F.col("orphan_values"), F.lit(0)).cast("long").alias("orphan_values"),
    )


# Dimension-like tables and the column that should identify a row.
DIMENSION_KEYS = (
    ("students", "StudentID"),
    ("faculties", "FacultyID"),
    ("courses", "CourseID"),
    ("classrooms", "RoomID"),
    ("semesters", "SemesterID"),
)


def duplicate_dimension_keys(clean: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for table, key in DIMENSION_KEYS:
        df = clean[table]
        row = F.struct(*[F.col(c) for c in df.columns])
        parts.append(
            df.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("distinct_rows"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(table).alias("table_name"), "key_value", "rows", "distinct_rows")
        )
    return _union(parts)
