"""Analytic reports over the clean layer and the star.

Each report is one lazy plan.  Where a report combines several activity
tables per key, the tables are tagged and unioned and a single
``groupBy`` does the work: one shuffle with map-side partial aggregation,
instead of a chain of full outer joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academart.functions import strip
from academart.operators import null_safe_join
from academart.plans.star import ATTENDED, FACT_COLUMNS

INSTRUCTOR = "Instructor"
ASSISTANT = "Teaching Assistant"


def _attended(status: str = "Status"):
    return F.upper(strip(status)).isin(*ATTENDED)


def _share(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def admission_cohort_summary(students: DataFrame, enrollments: DataFrame, dropouts: DataFrame) -> DataFrame:
    cohort = (
        students.filter(F.col("AdmissionDate").isNotNull() & F.col("StudentID").isNotNull())
        .select("StudentID", F.year("AdmissionDate").alias("AdmissionYear"))
        .distinct()
    )
    enrolled = enrollments.select("StudentID").distinct().withColumn("__e", F.lit(1))
    withdrawn = dropouts.select("StudentID").distinct().withColumn("__d", F.lit(1))
    df = cohort.join(enrolled, "StudentID", "left").join(withdrawn, "StudentID", "left")
    return df.groupBy("AdmissionYear").agg(
        F.count("StudentID").alias("students"),
        F.count("__e").alias("enrolled"),
        F.count("__d").alias("withdrawn"),
    )


def student_term_credit_load(enrollments: DataFrame, dim_courses: DataFrame) -> DataFrame:
    pairs = (
        enrollments.filter(F.col("StudentID").isNotNull() & F.col("SemesterID").isNotNull())
        .select("StudentID", "SemesterID", "CourseID")
        .distinct()
    )
    catalogue = dim_courses.select("CourseID", "Credits", F.lit(1).alias("__known"))
    df = pairs.join(catalogue, "CourseID", "left")
    return df.groupBy("StudentID", "SemesterID").agg(
        F.count("CourseID").alias("courses"),
        F.coalesce(F.sum(F.when(F.col("__known") == 1, F.col("Credits"))), F.lit(0.0)).alias("credits"),
        F.count(F.when(F.col("CourseID").isNotNull() & F.col("__known").isNull(), 1)).alias("unknown_courses"),
    )


def student_activity_profile(
    students: DataFrame,
    enrollments: DataFrame,
    exams: DataFrame,
    attendance: DataFrame,
    feedback: DataFrame,
    dropouts: DataFrame,
) -> DataFrame:
    kinds = {
        "enrollments": enrollments, "exams": exams, "sessions": attendance,
        "responses": feedback, "withdrawals": dropouts,
    }
    tagged = None
    for kind, df in kinds.items():
        part = df.select("StudentID", F.lit(kind).alias("__k"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.filter(F.col("StudentID").isNotNull()).groupBy("StudentID").agg(
        *[F.count(F.when(F.col("__k") == k, 1)).alias(k) for k in kinds]
    )
    known = students.filter(F.col("StudentID").isNotNull()).select("StudentID").distinct()
    df = known.join(counts, "StudentID", "left")
    return df.select("StudentID", *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in kinds])


def room_capacity_by_type(classrooms: DataFrame) -> DataFrame:
    return classrooms.groupBy("ResourceType").agg(
        F.count_distinct("RoomID").alias("rooms"),
        F.sum("Capacity").cast("long").alias("total_capacity"),
        F.avg("Capacity").alias("mean_capacity"),
    )


def course_attendance_summary(attendance: DataFrame) -> DataFrame:
    df = attendance.filter(F.col("CourseID").isNotNull())
    agg = df.groupBy("CourseID").agg(
        F.count_distinct("StudentID").alias("students"),
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(_attended(), 1)).alias("attended"),
    )
    return agg.withColumn("attendance_share", _share(F.col("attended"), F.col("sessions")))


def student_course_scorecard(exams: DataFrame, attendance: DataFrame, feedback: DataFrame) -> DataFrame:
    e = exams.select("StudentID", "CourseID", F.lit("e").alias("__k"), F.col("Score").alias("__v"), F.lit(None).cast("string").alias("__s"))
    a = attendance.select("StudentID", "CourseID", F.lit("a").alias("__k"), F.lit(None).cast("int").alias("__v"), F.col("Status").alias("__s"))
    f = feedback.select("StudentID", "CourseID", F.lit("f").alias("__k"), F.col("Rating").alias("__v"), F.lit(None).cast("string").alias("__s"))
    df = e.unionByName(a).unionByName(f).filter(F.col("StudentID").isNotNull() & F.col("CourseID").isNotNull())
    is_e, is_a, is_f = (F.col("__k") == "e"), (F.col("__k") == "a"), (F.col("__k") == "f")
    return df.groupBy("StudentID", "CourseID").agg(
        F.count(F.when(is_e, 1)).alias("exams"),
        F.avg(F.when(is_e, F.col("__v"))).alias("mean_score"),
        _share(F.count(F.when(is_a & _attended("__s"), 1)), F.count(F.when(is_a, F.col("__s")))).alias("attendance_rate"),
        F.count(F.when(is_f, 1)).alias("responses"),
        F.avg(F.when(is_f, F.col("__v"))).alias("mean_rating"),
    )


def faculty_feedback_summary(feedback: DataFrame) -> DataFrame:
    return (
        feedback.filter(F.col("FacultyID").isNotNull())
        .groupBy("FacultyID")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.count_distinct("CourseID").alias("courses"),
            F.avg("Rating").alias("mean_rating"),
            F.count(F.when(F.col("Rating") <= 2, 1)).alias("low_ratings"),
        )
    )


def course_feedback_summary(feedback: DataFrame) -> DataFrame:
    r = F.col("Rating")
    return (
        feedback.filter(F.col("CourseID").isNotNull())
        .groupBy("CourseID")
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.avg(r).alias("mean_rating"),
            F.min(r).alias("min_rating"),
            F.max(r).alias("max_rating"),
            F.count(F.when((r < 1) | (r > 5), 1)).alias("out_of_scale"),
        )
    )


def semester_enrollment_counts(enrollments: DataFrame) -> DataFrame:
    return enrollments.groupBy("SemesterID", "EnrollmentStatus").agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_distinct("StudentID").alias("students"),
    )


def semester_dropout_share(semesters: DataFrame, enrollments: DataFrame, dropouts: DataFrame) -> DataFrame:
    # The term calendar: a handful of rows per academic year.
    terms = F.broadcast(semesters.groupBy("SemesterID").agg(F.min("EndDate").alias("EndDate")))
    enrolled = enrollments.filter(F.col("StudentID").isNotNull()).select("StudentID", "SemesterID").distinct()
    last_drop = dropouts.groupBy("StudentID").agg(F.max("DropoutDate").alias("__last"))
    df = enrolled.join(terms, "SemesterID").join(last_drop, "StudentID", "left")
    per_term = df.groupBy("SemesterID").agg(
        F.count(F.lit(1)).alias("enrolled_students"),
        F.count(F.when(F.col("__last") > F.col("EndDate"), 1)).alias("withdrawn_after_end"),
    )
    out = terms.select("SemesterID").join(per_term, "SemesterID", "left")
    return out.select(
        "SemesterID",
        F.coalesce(F.col("enrolled_students"), F.lit(0)).alias("enrolled_students"),
        F.coalesce(F.col("withdrawn_after_end"), F.lit(0)).alias("withdrawn_after_end"),
        _share(F.col("withdrawn_after_end"), F.col("enrolled_students")).alias("withdrawn_share"),
    )


def dropout_reasons_by_semester(dropouts: DataFrame) -> DataFrame:
    return dropouts.groupBy("LastSemester", "Reason").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("StudentID").alias("students"),
    )


def exam_type_score_stats(exams: DataFrame) -> DataFrame:
    s = F.col("Score")
    return exams.groupBy("ExamType").agg(
        F.count(F.lit(1)).alias("exams"),
        F.avg(s).alias("mean_score"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
        F.count(F.when(s > F.col("MaxScore"), 1)).alias("above_max"),
    )


def exam_score_anomalies(exams: DataFrame) -> DataFrame:
    s, m = F.col("Score"), F.col("MaxScore")
    anomaly = F.when(m == 0, F.lit("zero_max")).when(s > m, F.lit("above_max"))
    df = exams.filter(s.isNotNull() & m.isNotNull()).withColumn("anomaly", anomaly)
    return df.filter(F.col("anomaly").isNotNull())


def at_risk_students(attendance: DataFrame, exams: DataFrame, max_share: float = 0.6, max_score: float = 50) -> DataFrame:
    a = attendance.select("StudentID", F.lit(1).alias("__a"), F.when(_attended(), 1).otherwise(0).alias("__hit"), F.lit(None).cast("int").alias("__v"))
    e = exams.select("StudentID", F.lit(0).alias("__a"), F.lit(0).alias("__hit"), F.col("Score").alias("__v"))
    df = a.unionByName(e).filter(F.col("StudentID").isNotNull())
    agg = df.groupBy("StudentID").agg(
        F.sum("__a").cast("long").alias("sessions"),
        F.sum("__hit").alias("__hits"),
        F.count(F.when(F.col("__a") == 0, 1)).alias("exams"),
        F.avg("__v").alias("mean_score"),
    )
    agg = agg.withColumn("attended_share", _share(F.col("__hits"), F.col("sessions")))
    risky = agg.filter(
        (F.col("sessions") > 0)
        & F.col("mean_score").isNotNull()
        & (F.col("attended_share") < max_share)
        & (F.col("mean_score") < max_score)
    )
    return risky.select("StudentID", "sessions", "attended_share", "exams", "mean_score")


def faculty_teaching_load(assignments: DataFrame) -> DataFrame:
    role, course = F.col("Role"), F.col("CourseID")
    return assignments.groupBy("FacultyID", "SemesterID").agg(
        F.count_distinct(course).alias("courses"),
        F.count_distinct(F.when(role == INSTRUCTOR, course)).alias("instructor_courses"),
        F.count_distinct(F.when(role == ASSISTANT, course)).alias("assistant_courses"),
    )


def course_term_fanout(enrollments: DataFrame, assignments: DataFrame) -> DataFrame:
    keys = ["CourseID", "SemesterID"]
    e = enrollments.groupBy(*keys).agg(F.count(F.lit(1)).alias("enrollments"))
    a = assignments.groupBy(*keys).agg(F.count(F.lit(1)).alias("assignments"))
    df = null_safe_join(e, a, keys, "inner")
    return df.withColumn("pairs", F.col("enrollments") * F.col("assignments"))


def fact_course_term_rollup(weighted_fact: DataFrame) -> DataFrame:
    """Roll-up of the fact, computed from its distinct rows and their multiplicity ``__w``."""
    w = F.col("__w")
    return weighted_fact.groupBy("CourseID", "SemesterID").agg(
        F.sum(w).cast("long").alias("fact_rows"),
        F.count_distinct("StudentID").alias("students"),
        F.count_distinct("FacultyID").alias("faculty"),
        (F.sum(F.col("ExamScoreAvg") * w) / F.sum(w)).alias("mean_exam_score_avg"),
        F.sum(F.col("DropoutFlag") * w).cast("long").alias("flagged_rows"),
        F.sum(F.when(F.col("AttendanceRate").isNotNull(), w).otherwise(0)).cast("long").alias("recorded_attendance_rows"),
    )


def monthly_course_attendance(attendance: DataFrame) -> DataFrame:
    df = attendance.filter(F.col("CourseID").isNotNull() & F.col("Date").isNotNull())
    agg = df.groupBy("CourseID", F.trunc("Date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(_attended(), 1)).alias("attended"),
    )
    return agg.withColumn("attendance_share", _share(F.col("attended"), F.col("sessions")))


def top_courses_by_sessions(attendance: DataFrame, k: int = 10) -> DataFrame:
    counts = attendance.filter(F.col("CourseID").isNotNull()).groupBy("CourseID").agg(F.count(F.lit(1)).alias("sessions"))
    order = [F.col("sessions").desc(), F.col("CourseID").asc()]
    # Per-partition top-k then a merge of k rows per partition.
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "CourseID", "sessions")


def attendance_streaks(attendance: DataFrame) -> DataFrame:
    df = attendance.filter(F.col("StudentID").isNotNull() & F.col("CourseID").isNotNull() & F.col("Date").isNotNull())
    days = df.groupBy("StudentID", "CourseID", "Date").agg(F.max(F.when(_attended(), 1).otherwise(0)).alias("__hit"))
    pair = Window.partitionBy("StudentID", "CourseID").orderBy("Date")
    # Islands: attended days sharing the same count of earlier missed days form one run.
    days = days.withColumn("__misses", F.sum(1 - F.col("__hit")).over(pair.rowsBetween(Window.unboundedPreceding, 0)))
    runs = days.filter(F.col("__hit") == 1).groupBy("StudentID", "CourseID", "__misses").agg(F.count(F.lit(1)).alias("__len"))
    best = runs.groupBy("StudentID", "CourseID").agg(F.max("__len").alias("longest_streak"))
    per_pair = days.groupBy("StudentID", "CourseID").agg(
        F.count(F.lit(1)).alias("session_days"), F.max("Date").alias("last_date")
    )
    out = per_pair.join(best, ["StudentID", "CourseID"], "left")
    return out.select(
        "StudentID", "CourseID", "session_days",
        F.coalesce(F.col("longest_streak"), F.lit(0)).cast("long").alias("longest_streak"),
        "last_date",
    )
