"""Streams in several files, with a restart, end in the batch results."""

import os
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from academart import jobs
from academart.operators import dedup
from academart.streaming import jobs as sj
from academart.streaming.attendance import AbsenceAlerts


def split_table(data_root, scratch, table, files, upto=None):
    src = pq.read_table(os.path.join(data_root, "sf0.001", f"{table}.parquet"))
    folder = os.path.join(scratch, "src", f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (src.num_rows + files - 1) // files
    for i in range(files if upto is None else upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(src.slice(i * step, step), path)
    return os.path.join(scratch, "src")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_attendance_resumes_after_restart(spark, data_root, scratch):
    src = split_table(data_root, scratch, "attendance_records", 4, upto=2)
    out = os.path.join(scratch, "out")
    sj.stream_clean_attendance(spark, src, out, files_per_batch=1)
    split_table(data_root, scratch, "attendance_records", 4)
    final = sj.stream_clean_attendance(spark, src, out, files_per_batch=1)
    expect = jobs.clean_attendance_records(spark, os.path.join(data_root, "sf0.001"))
    assert rows(final) == rows(expect)


def test_rates_and_daily_match_batch(spark, data_root, scratch):
    src = split_table(data_root, scratch, "attendance_records", 3)
    rates = sj.stream_attendance_rate(spark, src, os.path.join(scratch, "r"), files_per_batch=1)
    assert rows(rates) == rows(jobs.attendance_rate(spark, os.path.join(data_root, "sf0.001")))
    daily = sj.stream_daily_course_attendance(spark, src, os.path.join(scratch, "d"), files_per_batch=1)
    late = spark.read.parquet(os.path.join(scratch, "d", "daily", "late")).filter("Date IS NOT NULL AND CourseID IS NOT NULL")
    clean = jobs.clean_attendance_records(spark, os.path.join(data_root, "sf0.001")).filter("Date IS NOT NULL AND CourseID IS NOT NULL")
    assert daily.agg(F.sum("sessions")).collect()[0][0] + late.count() == clean.count()


def test_late_rule_against_sequential_scan(spark, data_root, scratch):
    src = split_table(data_root, scratch, "attendance_records", 2)
    out = os.path.join(scratch, "late")
    daily = sj.stream_daily_course_attendance(spark, src, out, files_per_batch=1)
    log = spark.read.parquet(os.path.join(out, "clean", "rows")).orderBy("batch", "_ord").collect()
    latest, expect = None, Counter()
    for r in log:
        late = latest is not None and r["Date"] is not None and (latest - r["Date"]).days > 30
        if not late and r["Date"] is not None and r["CourseID"] is not None:
            expect[(r["CourseID"], r["Date"])] += 1
        if r["Date"] is not None:
            latest = r["Date"] if latest is None else max(latest, r["Date"])
    assert {(r["CourseID"], r["Date"]): r["sessions"] for r in daily.collect()} == dict(expect)


def test_enrollment_upsert_replay_is_noop(spark, data_root, scratch):
    src = split_table(data_root, scratch, "student_course_enrollments", 3)
    out = os.path.join(scratch, "e")
    first = rows(sj.stream_enrollment_upsert(spark, src, out, files_per_batch=1))
    again = rows(sj.stream_enrollment_upsert(spark, src, out, files_per_batch=1))
    assert first == again == rows(jobs.clean_student_course_enrollments(spark, os.path.join(data_root, "sf0.001")))


def test_exam_and_rating_streams(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    src = split_table(data_root, scratch, "exam_results", 3)
    exams = sj.stream_exam_score_avg(spark, src, os.path.join(scratch, "x"), files_per_batch=1)
    clean = jobs.clean(spark, base, "exam_results").filter("StudentID IS NOT NULL AND CourseID IS NOT NULL")
    expect = clean.groupBy("StudentID", "CourseID").agg(F.count(F.lit(1)), F.avg("Score"))
    assert rows(exams) == rows(expect)
    src = split_table(data_root, scratch, "feedback_responses", 3)
    rating = sj.stream_course_rating(spark, src, os.path.join(scratch, "f"), files_per_batch=1)
    assert rows(rating) == rows(jobs.course_feedback_summary(spark, base).select("CourseID", "responses", "mean_rating"))


def missed_runs(spark, source, least):
    """Alerts from the cleaned table, date by date."""
    days = {}
    for r in jobs.clean_attendance_records(spark, source).collect():
        if r["StudentID"] and r["CourseID"] and r["Date"]:
            seen = days.setdefault((r["StudentID"], r["CourseID"]), {})
            seen[r["Date"]] = seen.get(r["Date"], False) or r["Status"] in ("PRESENT", "LATE")
    found = Counter()
    for pair, seen in days.items():
        run = []
        for day in [*sorted(seen), None]:
            if day and not seen[day]:
                run.append(day)
                continue
            if len(run) >= least:
                found[(*pair, run[0], run[-1], len(run))] += 1
            run = []
    return found


def test_absence_alerts_after_a_restart(spark, data_root, scratch):
    src = split_table(data_root, scratch, "attendance_records", 4, upto=2)
    out = os.path.join(scratch, "alerts")
    early = rows(sj.stream_absence_alerts(spark, src, out, files_per_batch=1, min_missed=2))
    assert early == missed_runs(spark, src, 2)
    split_table(data_root, scratch, "attendance_records", 4)
    final = rows(sj.stream_absence_alerts(spark, src, out, files_per_batch=1, min_missed=2))
    assert final == missed_runs(spark, os.path.join(data_root, "sf0.001"), 2)


def test_late_records_lengthen_join_and_withdraw_alerts(spark, scratch):
    def batch(*seen):
        return spark.createDataFrame([("s", "c", date(2024, 5, day), status) for day, status in seen], "StudentID string, CourseID string, Date date, Status string")

    def lengths():
        return sorted((r["first_missed"].day, r["last_missed"].day, r["missed_days"]) for r in alerts.alerts().collect())

    alerts = AbsenceAlerts(spark, os.path.join(scratch, "late"))
    alerts.update(batch((1, "ABSENT"), (3, None), (5, "ABSENT"), (8, "LATE"), (9, "ABSENT"), (11, "ABSENT")), 0)
    assert lengths() == [(1, 5, 3)]
    for _ in range(2):  # a batch that runs again changes nothing
        alerts.update(batch((10, "ABSENT"), (6, "ABSENT")), 1)
        assert lengths() == [(1, 6, 4), (9, 11, 3)]
    alerts.update(batch((3, "PRESENT"), (10, "PRESENT")), 2)
    assert lengths() == []


def test_alerts_of_a_large_batch_are_found_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(dedup, "PARTITION_ROWS", 10)
    alerts, tasks = AbsenceAlerts(spark, os.path.join(scratch, "large")), []
    monkeypatch.setattr(alerts.table, "put", lambda rows, batch_id: tasks.append(rows.rdd.getNumPartitions()))
    batch = spark.range(300).select(F.col("id").cast("string").alias("StudentID"), F.lit("c").alias("CourseID"), F.lit(date(2024, 5, 1)).alias("Date"), F.lit("ABSENT").alias("Status"))
    alerts.update(batch, 0)
    assert tasks == [30]
