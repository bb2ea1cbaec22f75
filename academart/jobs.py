"""End-to-end jobs, one per deliverable, each taking ``(spark, source_dir)``.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that
produce a layer write it under the session's shared folder (see
:mod:`academart.session`) in a place derived from ``source_dir``, each run as
a new version, and return the written table read back, so the returned
DataFrame has short lineage and outlives later runs.  Report jobs return lazy
DataFrames.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from academart.functions.text import strip
from academart.operators import sketches
from academart.plans import prerequisites as prq
from academart.plans import dependencies, exams, labels, quality, registry, reports, scores, star, timelines
from academart.plans.cleaning import RAW_ROW, clean_table
from academart.schemas import CLEAN, CORE_TABLES, RAW, STAR, STAR_LOAD_ORDER
from academart.session import work_dir
from academart.sources import csv as csvio
from academart.sources.raw import ORDER, missing_tables, read_raw_table, table_path, tokens_to_null
from academart.sources.warehouse import CatalogTarget, publish
from academart.sources.workbook import extract

log = logging.getLogger(__name__)

# Clean tables the star schema reads.
STAR_INPUTS = (
    "semesters", "students", "faculties", "courses", "student_course_enrollments",
    "faculty_course_assignments", "attendance_records", "exam_results",
    "feedback_responses", "student_dropout_log",
)


# ------------------------------------------------------------------ helpers

# Independent table writes submitted at once; Spark schedules their jobs side by side.
PARALLEL_WRITES = 6


def _new_version(path: str) -> str:
    return f"{path}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"


def _write_parquet(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a new version of a table below ``path``; results of earlier runs stay readable."""
    version = _new_version(path)
    df.write.parquet(version)
    return spark.read.schema(df.schema).parquet(version)


def _in_parallel[T](tasks: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent tasks concurrently; results keep the input order."""
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: futures[name].result() for name in tasks}


def clean(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Lazy cleaned table ``name`` straight from the raw source."""
    return clean_table(name, read_raw_table(spark, source_dir, name))


def _clean_many(spark: SparkSession, source_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: clean(spark, source_dir, n) for n in names}


def _require_tables(spark: SparkSession, source_dir: str, names: Iterable[str]) -> None:
    missing = missing_tables(spark, source_dir, names)
    if missing:
        raise FileNotFoundError(f"raw tables missing under {source_dir}: {', '.join(missing)}")


# ------------------------------------------------------------------ ingest and cleaning

def ingest_raw_tables(spark: SparkSession, source_dir: str, tables: Iterable[str] = CORE_TABLES) -> DataFrame:
    """Write the typed raw layer (tokens as NULL, ``_ord`` kept); report rows and NULL cells."""
    tables = list(tables)
    _require_tables(spark, source_dir, tables)
    stored_all = _in_parallel({
        name: (lambda n=name: _write_parquet(spark, read_raw_table(spark, source_dir, n), work_dir(spark, source_dir, "raw", n)))
        for name in tables
    })
    parts = []
    for name in tables:
        stored = stored_all[name]
        nulls = sum((F.col(f.name).isNull().cast("long") for f in RAW[name].fields), F.lit(0).cast("long"))
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells"))
            .select(F.lit(name).alias("table_name"), "row_count", F.col("null_cells").cast("long"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _store_raw(tables: dict[str, DataFrame], folder: str) -> None:
    """Write tables with ``_ord`` as ``<folder>/<name>.parquet`` in that order; they must not exist yet."""
    for name, df in tables.items():
        df.orderBy(ORDER).drop(ORDER).write.parquet(table_path(folder, name))


def ingest_workbooks(spark: SparkSession, workbooks: list[str], folder: str) -> list[str]:
    """Turn workbooks into a new source folder for the other jobs; returns the workbooks that were missing.

    A later listed workbook replaces the sheets of an earlier one.
    """
    tables, missing = extract(spark, workbooks, RAW)
    _store_raw(tables, folder)
    return missing


def ingest_csv(spark: SparkSession, csv_files: dict[str, str], folder: str) -> None:
    """Turn CSV files, given by table name, into a source folder for the other jobs."""
    _store_raw({name: csvio.read_csv(spark, path, RAW[name], ordered=True) for name, path in csv_files.items()}, folder)


def _clean_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _write_parquet(spark, clean(spark, source_dir, name), work_dir(spark, source_dir, "clean", name))

    job.__name__ = f"clean_{name}"
    job.__doc__ = f"Clean the raw ``{name}`` table and write it to the clean layer."
    return job


clean_semesters = _clean_job("semesters")
clean_students = _clean_job("students")
clean_faculties = _clean_job("faculties")
clean_courses = _clean_job("courses")
clean_classrooms = _clean_job("classrooms")
clean_student_course_enrollments = _clean_job("student_course_enrollments")
clean_faculty_course_assignments = _clean_job("faculty_course_assignments")
clean_attendance_records = _clean_job("attendance_records")
clean_exam_results = _clean_job("exam_results")
clean_feedback_responses = _clean_job("feedback_responses")
clean_student_dropout_log = _clean_job("student_dropout_log")
clean_course_prerequisites = _clean_job("course_prerequisites")
clean_departments = _clean_job("departments")
clean_exam_schedule = _clean_job("exam_schedule")
clean_grades = _clean_job("grades")


def write_clean_layer(spark: SparkSession, source_dir: str, tables: Iterable[str] = CORE_TABLES) -> dict[str, DataFrame]:
    """Clean every table and write the clean layer; returns the stored tables."""
    tables = list(tables)
    _require_tables(spark, source_dir, tables)
    return _in_parallel({
        n: (lambda n=n: _write_parquet(spark, clean(spark, source_dir, n), work_dir(spark, source_dir, "clean", n)))
        for n in tables
    })


def clean_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the twelve cleaners, write the clean layer, report raw and clean rows."""
    stored = write_clean_layer(spark, source_dir)
    parts = []
    for name, df in stored.items():
        raw_rows = spark.read.parquet(table_path(source_dir, name)).select(F.count(F.lit(1))).scalar()
        parts.append(
            df.agg(F.count(F.lit(1)).alias("clean_rows")).select(
                F.lit(name).alias("table_name"), raw_rows.alias("raw_rows"), "clean_rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_clean_layer_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each cleaned table as CSV and report the records that read back."""
    stored = write_clean_layer(spark, source_dir)

    def export(name: str, df: DataFrame) -> DataFrame:
        path = _new_version(work_dir(spark, source_dir, "csv", name))
        csvio.write_csv(df, path)
        return csvio.read_csv(spark, path, CLEAN[name])

    written = _in_parallel({name: (lambda n=name, d=df: export(n, d)) for name, df in stored.items()})
    counts = []
    for name, back in written.items():
        counts.append(back.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written"))
    out = counts[0]
    for p in counts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ measures and star

def attendance_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.attendance_rate(clean(spark, source_dir, "attendance_records"))


def exam_score_avg(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.exam_score_avg(clean(spark, source_dir, "exam_results"))


def feedback_deviation(spark: SparkSession, source_dir: str) -> DataFrame:
    return star.feedback_deviation(clean(spark, source_dir, "feedback_responses"))


def engagement_base(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean_many(spark, source_dir, ["student_course_enrollments", "faculty_course_assignments", "students"])
    keys = star.date_keys(c["students"])
    return star.engagement_base(c["student_course_enrollments"], c["faculty_course_assignments"], c["students"], keys)


def _dim_job(name: str, source: str, build):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _write_parquet(spark, build(clean(spark, source_dir, source)), work_dir(spark, source_dir, "star", name))

    job.__name__ = name
    job.__doc__ = f"Build and write ``{name}`` from the cleaned ``{source}`` table."
    return job


dim_students = _dim_job("dim_students", "students", star.dim_students)
dim_courses = _dim_job("dim_courses", "courses", star.dim_courses)
dim_faculty = _dim_job("dim_faculty", "faculties", star.dim_faculty)
dim_semesters = _dim_job("dim_semesters", "semesters", star.dim_semesters)
dim_date = _dim_job("dim_date", "students", star.dim_date)


def fact_academic_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    c = _clean_many(spark, source_dir, STAR_INPUTS)
    fact = star.fact_academic_engagement(c)
    return _write_parquet(spark, fact, work_dir(spark, source_dir, "star", "fact_academic_engagement"))


def _export_fact(spark: SparkSession, source_dir: str) -> tuple[DataFrame, str]:
    """The fact in export form, and the path of a CSV copy of it."""
    text = star.fact_export_text(fact_academic_engagement(spark, source_dir))
    path = _new_version(work_dir(spark, source_dir, "export", "fact_academic_engagement"))
    csvio.write_csv(text, path)
    return text, path


def fact_export_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact in export form, also written as CSV with a header."""
    return _export_fact(spark, source_dir)[0]


def write_star(spark: SparkSession, clean_tables: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Build the six star tables from clean tables and write them under ``out_dir``."""
    built = star.build_star(clean_tables)
    return _in_parallel({
        name: (lambda n=name: _write_parquet(spark, built[n], f"{out_dir}/{n}")) for name in STAR_LOAD_ORDER
    })


def _star_report(stored: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n, df in stored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the five dimensions and the fact; report their row counts."""
    c = _clean_many(spark, source_dir, STAR_INPUTS)
    return _star_report(write_star(spark, c, work_dir(spark, source_dir, "star")))


def _typed_star(stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {n: df.select(*[F.col(f.name).cast(f.dataType) for f in STAR[n].fields]) for n, df in stored.items()}


def _warehouse_target(spark: SparkSession, source_dir: str) -> CatalogTarget:
    return CatalogTarget(database="academart_dw", location=work_dir(spark, source_dir, "warehouse"))


def publish_star_schema(spark: SparkSession, source_dir: str, target=None, mode: str = "overwrite") -> DataFrame:
    """Publish the six star tables, dimensions first; report loaded and rejected rows."""
    c = _clean_many(spark, source_dir, STAR_INPUTS)
    stored = write_star(spark, c, work_dir(spark, source_dir, "star"))
    return publish(spark, _typed_star(stored), target or _warehouse_target(spark, source_dir), mode)


def warehouse_refresh(spark: SparkSession, source_dir: str, target=None) -> DataFrame:
    """Raw tables -> raw layer -> clean layer -> star -> published tables, in replace mode.

    Stops before writing anything if a raw table is missing.  Every run
    writes its layers anew and replaces the published tables, so a run
    restarted after a failure publishes the same tables as one clean run.
    """
    _require_tables(spark, source_dir, CORE_TABLES)
    ingest_raw_tables(spark, source_dir).collect()
    stored = write_clean_layer(spark, source_dir)
    star_tables = write_star(spark, {n: stored[n] for n in STAR_INPUTS}, work_dir(spark, source_dir, "star"))
    return publish(spark, _typed_star(star_tables), target or _warehouse_target(spark, source_dir), "overwrite")


def _store_raw_csv(spark: SparkSession, name: str, df: DataFrame, folder: str) -> DataFrame:
    """Write a raw table as CSV in source order and return it as the cleaners read it."""
    path = _new_version(f"{folder}/raw/{name}")
    csvio.write_csv(df.orderBy(ORDER).drop(ORDER), path)
    return csvio.read_csv(spark, path, RAW[name], ordered=True)


def workbooks_to_warehouse(spark: SparkSession, workbooks: list[str], folder: str, target: CatalogTarget) -> DataFrame:
    """Workbooks -> raw CSV -> clean layer -> star -> published tables, in replace mode.

    Reports the rows of every table at the stages ``raw``, ``clean`` and
    ``published``.  A missing workbook is logged and skipped; if then a table
    that the star needs has no sheet, the run stops before it writes anything.
    Layers go below ``folder``, each run's as new versions.
    """
    tables, missing = extract(spark, workbooks, RAW)
    for path in missing:
        log.warning("skipped missing workbook %s", path)
    absent = [name for name in STAR_INPUTS if name not in tables]
    if absent:
        raise FileNotFoundError(f"nothing published: no sheet for {', '.join(absent)}")
    raw = _in_parallel({n: (lambda n=n, df=df: _store_raw_csv(spark, n, df, folder)) for n, df in tables.items()})
    clean_layer = _in_parallel({n: (lambda n=n, df=df: _write_parquet(spark, clean_table(n, df), f"{folder}/clean/{n}")) for n, df in raw.items()})
    star_tables = write_star(spark, {n: clean_layer[n] for n in STAR_INPUTS}, f"{folder}/star")
    published = publish(spark, _typed_star(star_tables), target)
    counts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "rows")
        for stage, layer in (("raw", raw), ("clean", clean_layer)) for name, df in layer.items()
    ]
    return reduce(DataFrame.unionAll, counts).unionAll(published.select(F.lit("published"), "table_name", "loaded"))


def tolerant_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the exported fact text into a typed table, setting aside lines that do not fit."""
    _, path = _export_fact(spark, source_dir)
    loaded, rejected = csvio.tolerant_load(spark, path, STAR["fact_academic_engagement"])
    done = _write_parquet(spark, loaded, work_dir(spark, source_dir, "loaded", "fact_academic_engagement"))
    refused = _write_parquet(spark, rejected, work_dir(spark, source_dir, "loaded", "fact_academic_engagement_rejected"))
    rejected_rows = refused.select(F.count(F.lit(1))).scalar()
    return done.agg(F.count(F.lit(1)).alias("loaded")).select("loaded", rejected_rows.alias("rejected"))


# ------------------------------------------------------------------ reports

def admission_cohort_summary(spark, source_dir):
    c = _clean_many(spark, source_dir, ["students", "student_course_enrollments", "student_dropout_log"])
    return reports.admission_cohort_summary(c["students"], c["student_course_enrollments"], c["student_dropout_log"])


def student_term_credit_load(spark, source_dir):
    return reports.student_term_credit_load(
        clean(spark, source_dir, "student_course_enrollments"), star.dim_courses(clean(spark, source_dir, "courses"))
    )


def student_activity_profile(spark, source_dir):
    c = _clean_many(
        spark, source_dir,
        ["students", "student_course_enrollments", "exam_results", "attendance_records", "feedback_responses", "student_dropout_log"],
    )
    return reports.student_activity_profile(
        c["students"], c["student_course_enrollments"], c["exam_results"], c["attendance_records"],
        c["feedback_responses"], c["student_dropout_log"],
    )


def room_capacity_by_type(spark, source_dir):
    return reports.room_capacity_by_type(clean(spark, source_dir, "classrooms"))


def course_attendance_summary(spark, source_dir):
    return reports.course_attendance_summary(clean(spark, source_dir, "attendance_records"))


def student_course_scorecard(spark, source_dir):
    c = _clean_many(spark, source_dir, ["exam_results", "attendance_records", "feedback_responses"])
    return reports.student_course_scorecard(c["exam_results"], c["attendance_records"], c["feedback_responses"])


def faculty_feedback_summary(spark, source_dir):
    return reports.faculty_feedback_summary(clean(spark, source_dir, "feedback_responses"))


def course_feedback_summary(spark, source_dir):
    return reports.course_feedback_summary(clean(spark, source_dir, "feedback_responses"))


def semester_enrollment_counts(spark, source_dir):
    return reports.semester_enrollment_counts(clean(spark, source_dir, "student_course_enrollments"))


def semester_dropout_share(spark, source_dir):
    c = _clean_many(spark, source_dir, ["semesters", "student_course_enrollments", "student_dropout_log"])
    return reports.semester_dropout_share(c["semesters"], c["student_course_enrollments"], c["student_dropout_log"])


def dropout_reasons_by_semester(spark, source_dir):
    return reports.dropout_reasons_by_semester(clean(spark, source_dir, "student_dropout_log"))


def exam_type_score_stats(spark, source_dir):
    return reports.exam_type_score_stats(clean(spark, source_dir, "exam_results"))


def exam_score_anomalies(spark, source_dir):
    return reports.exam_score_anomalies(clean(spark, source_dir, "exam_results"))


def at_risk_students(spark, source_dir, max_share: float = 0.6, max_score: float = 50):
    c = _clean_many(spark, source_dir, ["attendance_records", "exam_results"])
    return reports.at_risk_students(c["attendance_records"], c["exam_results"], max_share, max_score)


def faculty_teaching_load(spark, source_dir):
    return reports.faculty_teaching_load(clean(spark, source_dir, "faculty_course_assignments"))


def course_term_fanout(spark, source_dir):
    c = _clean_many(spark, source_dir, ["student_course_enrollments", "faculty_course_assignments"])
    return reports.course_term_fanout(c["student_course_enrollments"], c["faculty_course_assignments"])


def fact_course_term_rollup(spark, source_dir):
    c = _clean_many(spark, source_dir, STAR_INPUTS)
    return reports.fact_course_term_rollup(star.fact_weighted(c, star.date_keys(c["students"])))


def monthly_course_attendance(spark, source_dir):
    return reports.monthly_course_attendance(clean(spark, source_dir, "attendance_records"))


def top_courses_by_sessions(spark, source_dir):
    return reports.top_courses_by_sessions(clean(spark, source_dir, "attendance_records"))


def attendance_streaks(spark, source_dir):
    return reports.attendance_streaks(clean(spark, source_dir, "attendance_records"))


def course_prerequisite_readiness(spark, source_dir):
    c = _clean_many(spark, source_dir, ["student_course_enrollments", "course_prerequisites", "semesters"])
    return registry.course_prerequisite_readiness(*c.values())


def department_scorecard(spark, source_dir):
    names = ["departments", "students", "faculties", "courses", "attendance_records", "exam_results", "student_dropout_log"]
    return registry.department_scorecard(*_clean_many(spark, source_dir, names).values())


def student_transcripts(spark, source_dir):
    c = _clean_many(spark, source_dir, ["exam_results", "grades", "courses"])
    return registry.student_transcripts(c["exam_results"], c["grades"], star.dim_courses(c["courses"]))


def retention_curves(spark, source_dir):
    return timelines.retention_curves(*_clean_many(spark, source_dir, ["students", "student_dropout_log", "semesters"]).values())


def exam_features_as_of(spark, source_dir):
    return timelines.exam_features_as_of(*_clean_many(spark, source_dir, ["exam_results", "attendance_records"]).values())


# Columns whose values are labels typed by staff.
LABEL_COLUMNS = (
    ("departments", "DepartmentName"), ("faculties", "Specialization"), ("student_course_enrollments", "EnrollmentStatus"),
    ("faculty_course_assignments", "Role"), ("student_dropout_log", "Reason"), ("courses", "Type"), ("exam_schedule", "Type"),
)


def label_variants(spark, source_dir):
    return labels.label_variants({(table, column): clean(spark, source_dir, table) for table, column in LABEL_COLUMNS})


def exam_timetable_review(spark, source_dir):
    names = ["exam_schedule", "semesters", "student_course_enrollments", "classrooms"]
    return registry.exam_timetable_review(*_clean_many(spark, source_dir, names).values())


def exam_plan(spark, source_dir):
    """Plan a slot and a room for every course of each term; the plan is written only if no student sits two exams at once."""
    enrollments, classrooms = _clean_many(spark, source_dir, ["student_course_enrollments", "classrooms"]).values()
    plan = exams.exam_plan(enrollments, classrooms)
    if not exams.double_bookings(plan, enrollments).isEmpty():
        raise RuntimeError("the exam plan books students twice; nothing was written")
    return _write_parquet(spark, plan, work_dir(spark, source_dir, "exam_plan"))


def adjusted_course_scores(spark, source_dir, penalty: float = 1.0):
    return scores.adjusted_course_scores(clean(spark, source_dir, "exam_results"), penalty)


# ------------------------------------------------------------------ quality

def raw_quality_profile(spark, source_dir):
    scans = {n: (spark.read.schema(RAW[n]).parquet(table_path(source_dir, n)), RAW[n]) for n in CORE_TABLES}
    return quality.raw_quality_profile(scans)


def column_dependencies(spark, source_dir, max_percent: float = 1.0):
    """For each column of every raw table, the smallest sets of columns that determine it."""

    def search(name: str):
        raw = read_raw_table(spark, source_dir, name)
        text = [strip(f.name).alias(f.name) if f.dataType == StringType() else F.col(f.name) for f in RAW[name].fields]
        return dependencies.column_dependencies(tokens_to_null(raw.select(*text), RAW[name]), max_percent)

    found = _in_parallel({name: (lambda n=name: search(n)) for name in RAW})
    rows = [(name, *row) for name, part in found.items() for row in part]
    return spark.createDataFrame(rows, "table_name string, dependent string, determinant string, exceptions long, groups long")


def rejected_rows_report(spark, source_dir):
    """Count dropped raw rows by table and reason; the rows go to a quarantine table."""
    names = [n for n in CORE_TABLES if n != "semesters"]
    raw = {n: read_raw_table(spark, source_dir, n, stored_text=RAW_ROW) for n in names}
    stored = _write_parquet(spark, quality.rejected_rows(raw), work_dir(spark, source_dir, "quarantine"))
    return quality.rejected_rows_report(stored)


def orphan_reference_report(spark, source_dir):
    names = ["students", "courses", "faculties", "semesters", "student_course_enrollments", "faculty_course_assignments",
             "attendance_records", "exam_results", "feedback_responses", "student_dropout_log"]
    return quality.orphan_reference_report(_clean_many(spark, source_dir, names))


def duplicate_dimension_keys(spark, source_dir):
    return quality.duplicate_dimension_keys(
        _clean_many(spark, source_dir, ["students", "faculties", "courses", "classrooms", "semesters"])
    )


# ------------------------------------------------------------------ prerequisite graph

def _edges(spark, source_dir):
    return prq.prerequisite_edges(clean(spark, source_dir, "course_prerequisites"))


def prerequisite_closure(spark, source_dir):
    return prq.prerequisite_closure(_edges(spark, source_dir))


def prerequisite_cycles(spark, source_dir):
    return prq.prerequisite_cycles(_edges(spark, source_dir))


def course_prerequisite_depth(spark, source_dir):
    return prq.course_prerequisite_depth(_edges(spark, source_dir))


def prerequisite_components(spark, source_dir):
    return prq.prerequisite_components(_edges(spark, source_dir))


def prerequisite_gaps(spark, source_dir):
    c = _clean_many(spark, source_dir, ["student_course_enrollments", "course_prerequisites", "semesters"])
    return prq.prerequisite_gaps(c["student_course_enrollments"], c["course_prerequisites"], c["semesters"])


# ------------------------------------------------------------------ sketches

def approx_distinct_students_per_course(spark, source_dir):
    att = clean(spark, source_dir, "attendance_records").filter(F.col("CourseID").isNotNull())
    return att.groupBy("CourseID").agg(
        F.count(F.lit(1)).alias("sessions"),
        sketches.approx_distinct("StudentID", rsd=0.01).cast("double").alias("students_estimate"),
    )


def approx_course_score_quantiles(spark, source_dir):
    ex = clean(spark, source_dir, "exam_results").filter(F.col("CourseID").isNotNull() & F.col("Score").isNotNull())
    q = ex.groupBy("CourseID").agg(
        F.count(F.lit(1)).alias("scores"), sketches.approx_quantiles("Score", [0.5, 0.9]).alias("__q")
    )
    return q.select("CourseID", "scores", F.col("__q")[0].alias("median_score"), F.col("__q")[1].alias("p90_score"))


def approx_heavy_courses(spark, source_dir, share: float = 0.01, counters: int = 2000):
    """Courses with at least ``share`` of attendance rows, from Misra-Gries summaries.

    Estimates are at most N / (counters + 1) below the truth, so reporting
    estimates of at least 0.75 x share x N keeps every course at the share
    and none below half of it.
    """
    att = clean(spark, source_dir, "attendance_records").filter(F.col("CourseID").isNotNull())
    n = att.select(F.count(F.lit(1))).scalar()
    hh = sketches.heavy_hitters(att, "CourseID", counters)
    return hh.filter(F.col("count") >= n * F.lit(0.75 * share)).select(
        F.col("key").alias("CourseID"), F.col("count").alias("sessions_estimate")
    )


# ------------------------------------------------------------------ streaming

def _stream_dir(spark, source_dir, name):
    """The stream's own folder for this source: a stopped run resumes there, and rows already read are not read again."""
    return work_dir(spark, source_dir, "stream", name)


def stream_clean_attendance(spark, source_dir):
    """Clean attendance as it streams in; the first record per key wins across batches."""
    from academart.streaming import jobs as sj

    return sj.stream_clean_attendance(spark, source_dir, _stream_dir(spark, source_dir, "clean_attendance"))


def stream_attendance_rate(spark, source_dir):
    from academart.streaming import jobs as sj

    return sj.stream_attendance_rate(spark, source_dir, _stream_dir(spark, source_dir, "attendance_rate"))


def stream_daily_course_attendance(spark, source_dir):
    from academart.streaming import jobs as sj

    return sj.stream_daily_course_attendance(spark, source_dir, _stream_dir(spark, source_dir, "daily_course_attendance"))


def stream_absence_alerts(spark, source_dir):
    """Students who miss several sessions of a course in a row, as attendance streams in."""
    from academart.streaming import jobs as sj

    return sj.stream_absence_alerts(spark, source_dir, _stream_dir(spark, source_dir, "absence_alerts"))


def stream_exam_score_avg(spark, source_dir):
    from academart.streaming import jobs as sj

    return sj.stream_exam_score_avg(spark, source_dir, _stream_dir(spark, source_dir, "exam_score_avg"))


def stream_course_rating(spark, source_dir):
    from academart.streaming import jobs as sj

    return sj.stream_course_rating(spark, source_dir, _stream_dir(spark, source_dir, "course_rating"))


def stream_enrollment_upsert(spark, source_dir):
    from academart.streaming import jobs as sj

    return sj.stream_enrollment_upsert(spark, source_dir, _stream_dir(spark, source_dir, "enrollment_upsert"))


# ------------------------------------------------------------------ model

def dropout_risk_scores(spark, source_dir):
    """Withdrawal-risk score for every known student from a model trained on recorded withdrawals."""
    from academart.plans import risk

    c = _clean_many(
        spark, source_dir, ["students", "attendance_records", "exam_results", "feedback_responses", "student_dropout_log"]
    )
    feats = risk.student_features(
        c["students"], c["attendance_records"], c["exam_results"], c["feedback_responses"], c["student_dropout_log"]
    )
    feats = _write_parquet(spark, feats, work_dir(spark, source_dir, "model", "features"))
    scores = risk.dropout_risk_scores(feats)
    return _write_parquet(spark, scores, work_dir(spark, source_dir, "model", "risk_scores"))
