"""Streaming jobs: each runs a query over the raw table until all arrived files are processed.

Each job keeps its checkpoint and output under ``out_dir``.  Running a job
again with the same folder resumes from the recorded progress: only files
that arrived since are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from academart.plans.cleaning import clean_table
from academart.streaming.attendance import AbsenceAlerts, AttendanceLog, AttendanceRates, DailyCourseAttendance
from academart.streaming.sources import raw_stream
from academart.streaming.tables import KeyedTable


def _run(stream: DataFrame, out_dir: str, handler, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_attendance(
    spark: SparkSession, source_dir: str, out_dir: str, files_per_batch: int | None = None,
    rates: bool = False, daily: bool = False,
) -> tuple[AttendanceLog, AttendanceRates | None, DailyCourseAttendance | None]:
    """Clean streamed attendance on arrival; optionally keep rates and daily counts."""
    log = AttendanceLog(spark, f"{out_dir}/clean")
    rate_table = AttendanceRates(spark, f"{out_dir}/rates") if rates else None
    daily_table = DailyCourseAttendance(spark, f"{out_dir}/daily") if daily else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        survivors = log.merge(batch, batch_id)
        if rate_table is not None:
            rate_table.update(survivors, batch_id)
        if daily_table is not None:
            daily_table.update(survivors, batch_id)

    _run(raw_stream(spark, source_dir, "attendance_records", files_per_batch), out_dir, handle)
    return log, rate_table, daily_table


def stream_clean_attendance(spark, source_dir, out_dir, files_per_batch=None) -> DataFrame:
    log, _, _ = stream_attendance(spark, source_dir, out_dir, files_per_batch)
    return log.rows()


def stream_attendance_rate(spark, source_dir, out_dir, files_per_batch=None) -> DataFrame:
    _, rates, _ = stream_attendance(spark, source_dir, out_dir, files_per_batch, rates=True)
    return rates.rates()


def stream_daily_course_attendance(spark, source_dir, out_dir, files_per_batch=None) -> DataFrame:
    _, _, daily = stream_attendance(spark, source_dir, out_dir, files_per_batch, daily=True)
    return daily.counts()


def stream_absence_alerts(spark, source_dir, out_dir, files_per_batch=None, min_missed: int = 3) -> DataFrame:
    """Runs of at least ``min_missed`` missed dates per student and course; every batch updates them."""
    log, alerts = AttendanceLog(spark, f"{out_dir}/clean"), AbsenceAlerts(spark, f"{out_dir}/alerts", min_missed)
    stream = raw_stream(spark, source_dir, "attendance_records", files_per_batch)
    _run(stream, out_dir, lambda batch, batch_id: alerts.update(log.merge(batch, batch_id), batch_id))
    return alerts.alerts()


def _keyed_aggregate(spark, stream: DataFrame, out_dir: str, keys: list[str], schema: str) -> KeyedTable:
    """Run a streaming aggregation in update mode into a keyed table."""
    table = KeyedTable(spark, f"{out_dir}/table", keys, schema)
    _run(stream, out_dir, lambda df, batch_id: table.put(df, batch_id), mode="update")
    return table


def stream_exam_score_avg(spark, source_dir, out_dir, files_per_batch=None) -> DataFrame:
    """Exam count and mean score per (StudentID, CourseID), repeats removed across the stream."""
    cleaned = clean_table("exam_results", raw_stream(spark, source_dir, "exam_results", files_per_batch))
    agg = (
        cleaned.filter(F.col("StudentID").isNotNull() & F.col("CourseID").isNotNull())
        .groupBy("StudentID", "CourseID")
        .agg(F.count(F.lit(1)).alias("exams"), F.avg("Score").alias("mean_score"))
    )
    table = _keyed_aggregate(
        spark, agg, out_dir, ["StudentID", "CourseID"], "StudentID string, CourseID string, exams long, mean_score double"
    )
    return table.current()


def stream_course_rating(spark, source_dir, out_dir, files_per_batch=None) -> DataFrame:
    """Answer count and mean rating per course, repeats removed across the stream."""
    cleaned = clean_table("feedback_responses", raw_stream(spark, source_dir, "feedback_responses", files_per_batch))
    agg = (
        cleaned.filter(F.col("CourseID").isNotNull())
        .groupBy("CourseID")
        .agg(F.count(F.lit(1)).alias("responses"), F.avg("Rating").alias("mean_rating"))
    )
    table = _keyed_aggregate(spark, agg, out_dir, ["CourseID"], "CourseID string, responses long, mean_rating double")
    return table.current()


def stream_enrollment_upsert(spark, source_dir, out_dir, files_per_batch=None) -> DataFrame:
    """Cleaned enrollments merged into a table; a row already present is never added again.

    De-duplication state lives in the query's state store, and the file
    sink's commit log makes a replayed batch a no-op.
    """
    cleaned = clean_table(
        "student_course_enrollments", raw_stream(spark, source_dir, "student_course_enrollments", files_per_batch)
    )
    query = (
        cleaned.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/table")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/table")
