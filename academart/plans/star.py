"""Measures, dimensions and the engagement fact.

Inputs are cleaned tables.  The fact is not one row per enrollment: each
base row (enrollment x teaching assignment x student row) is repeated once
per matching exam, survey answer, withdrawal entry and semester row.  To
keep that fan-out cheap the plan joins *aggregated* measure tables that
carry a multiplicity, numbers the compressed rows, and only then expands
them; identical fact rows differ only by FactID, so this gives the same
multiset as joining the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academart.functions import flag, label_missing, strip
from academart.operators import conditional_rate, lookup_key, null_safe_join, with_deviation, with_group_mean
from academart.operators.numbering import expand_weighted, number_weighted

ATTENDED = ("PRESENT", "LATE")

FACT_COLUMNS = (
    "StudentID", "CourseID", "FacultyID", "SemesterID", "DateID",
    "ExamScoreAvg", "AttendanceRate", "FeedbackDeviation", "DropoutFlag",
)


def _both(a: str, b: str):
    return F.col(a).isNotNull() & F.col(b).isNotNull()


# ---------------------------------------------------------------- measures

def attendance_rate(attendance: DataFrame) -> DataFrame:
    """Share of a student's sessions in a course that were PRESENT or LATE."""
    df = attendance.withColumn("Status", F.upper(strip("Status")))
    return conditional_rate(df, ["StudentID", "CourseID"], "Status", ATTENDED, "AttendanceRate")


def exam_score_stats(exams: DataFrame) -> DataFrame:
    """Per (StudentID, CourseID), NULL keys included: mean Score and exam rows.

    The mean is NULL when either key is NULL, as those rows form no group.
    """
    return exams.groupBy("StudentID", "CourseID").agg(
        F.when(_both("StudentID", "CourseID"), F.avg("Score")).alias("ExamScoreAvg"),
        F.count(F.lit(1)).alias("exams"),
    )


def exam_score_avg(exams: DataFrame) -> DataFrame:
    """One row per exam row with the mean Score of its student and course."""
    out = with_group_mean(exams.select("StudentID", "CourseID", "Score"), ["StudentID", "CourseID"], "Score", "ExamScoreAvg")
    return out.select("StudentID", "CourseID", "ExamScoreAvg")


def feedback_deviation(feedback: DataFrame) -> DataFrame:
    """One row per answer: its Rating minus its course's mean Rating.

    The per-course mean is a partial/final aggregate joined back, so a
    popular course never has to fit in one window partition.
    """
    out = with_deviation(feedback.select("StudentID", "CourseID", "Rating"), "CourseID", "Rating", "FeedbackDeviation")
    return out.select("StudentID", "CourseID", "FeedbackDeviation")


# ---------------------------------------------------------------- dimensions

def date_keys(students: DataFrame) -> DataFrame:
    """(DateID, AdmissionDate): distinct admission dates numbered in date order.

    There is at most one key per calendar day (tens of thousands for a
    century of admissions), so the distinct dates are numbered by an ordered
    window in a single small task rather than by the general numbering.
    """
    dates = students.select("AdmissionDate").filter(F.col("AdmissionDate").isNotNull()).distinct()
    return dates.select(F.row_number().over(Window.orderBy("AdmissionDate")).cast("long").alias("DateID"), "AdmissionDate")


def dim_date(students: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    keys = keys if keys is not None else date_keys(students)
    d = F.col("AdmissionDate")
    return keys.select(
        F.col("DateID").cast("long"),
        F.dayofmonth(d).alias("AdmissionDay"),
        F.month(d).alias("AdmissionMonth"),
        F.year(d).alias("AdmissionYear"),
    )


def dim_students(students: DataFrame) -> DataFrame:
    return students.drop("AdmissionDate", "DepartmentID")


def dim_courses(courses: DataFrame) -> DataFrame:
    return courses.drop("DepartmentID")


def dim_faculty(faculties: DataFrame) -> DataFrame:
    return faculties.drop("DepartmentID")


def dim_semesters(semesters: DataFrame) -> DataFrame:
    return semesters.select("SemesterID", "AcademicYear", "Term", "StartDate", "EndDate")


# ---------------------------------------------------------------- base and fact

def _weighted_base(enrollments: DataFrame, assignments: DataFrame, students: DataFrame, keys: DataFrame) -> DataFrame:
    """Distinct base rows with ``__w``, the number of identical base rows.

    Each input is first collapsed to the columns the base keeps, with a
    count, so the many-to-many join multiplies counts instead of rows.
    """
    enr = enrollments.groupBy("StudentID", "CourseID", "SemesterID").agg(F.count(F.lit(1)).alias("__we"))
    asg = assignments.groupBy("CourseID", "SemesterID", "FacultyID").agg(F.count(F.lit(1)).alias("__wa"))
    stu = lookup_key(students.select("StudentID", "AdmissionDate"), keys, "AdmissionDate", "AdmissionDate", "DateID")
    stu = stu.groupBy("StudentID", "DateID").agg(F.count(F.lit(1)).alias("__ws"))
    pairs = null_safe_join(enr, asg, ["CourseID", "SemesterID"], "inner")
    base = null_safe_join(pairs, stu, ["StudentID"], "inner")
    return base.select(
        "StudentID", "CourseID", "SemesterID", "FacultyID", F.col("DateID").cast("long"),
        (F.col("__we") * F.col("__wa") * F.col("__ws")).alias("__w"),
    )


def engagement_base(enrollments: DataFrame, assignments: DataFrame, students: DataFrame, keys: DataFrame) -> DataFrame:
    """Every enrollment x assignment of its course and term x matching student row."""
    w = _weighted_base(enrollments, assignments, students, keys)
    rows = expand_weighted(w.withColumn("__s", F.lit(1).cast("long")), "__s", "__w", "__i")
    return rows.select("StudentID", "CourseID", "SemesterID", "FacultyID", "DateID")


def fact_weighted(clean: dict[str, DataFrame], keys: DataFrame) -> DataFrame:
    """Distinct fact rows (without FactID) and ``__w``, how many times each occurs."""
    base = _weighted_base(
        clean["student_course_enrollments"], clean["faculty_course_assignments"], clean["students"], keys
    )
    exams = exam_score_stats(clean["exam_results"]).withColumnRenamed("exams", "__wx")
    rates = attendance_rate(clean["attendance_records"])
    answers = (
        feedback_deviation(clean["feedback_responses"])
        .groupBy("StudentID", "CourseID", "FeedbackDeviation")
        .agg(F.count(F.lit(1)).alias("__wf"))
    )
    drops = clean["student_dropout_log"].groupBy("StudentID", "DropoutDate").agg(F.count(F.lit(1)).alias("__wd"))
    # The term calendar: a handful of rows per academic year.
    terms = F.broadcast(
        clean["semesters"].groupBy("SemesterID", "EndDate").agg(F.count(F.lit(1)).alias("__wt"))
    )
    pair = ["StudentID", "CourseID"]
    df = null_safe_join(base, exams, pair, "left")
    df = null_safe_join(df, rates, pair, "left")
    df = null_safe_join(df, answers, pair, "left")
    df = null_safe_join(df, drops, ["StudentID"], "left")
    df = null_safe_join(df, terms, ["SemesterID"], "left")
    weight = F.col("__w")
    for w in ("__wx", "__wf", "__wd", "__wt"):
        weight = weight * F.coalesce(F.col(w), F.lit(1))
    rows = df.select(
        "StudentID", "CourseID", "FacultyID", "SemesterID", "DateID",
        F.coalesce(F.col("ExamScoreAvg"), F.lit(0.0)).alias("ExamScoreAvg"),
        "AttendanceRate", "FeedbackDeviation",
        flag(F.col("DropoutDate") > F.col("EndDate")).alias("DropoutFlag"),
        weight.alias("__w"),
    )
    return rows.groupBy(*FACT_COLUMNS).agg(F.sum("__w").alias("__w"))


def fact_academic_engagement(clean: dict[str, DataFrame], keys: DataFrame | None = None) -> DataFrame:
    """The engagement fact with FactID 1..N in ascending order of its other columns."""
    keys = keys if keys is not None else date_keys(clean["students"])
    weighted = fact_weighted(clean, keys)
    order = [F.col(c).asc_nulls_last() for c in FACT_COLUMNS]
    numbered = number_weighted(weighted, order, "__w", "__start")
    rows = expand_weighted(numbered, "__start", "__w", "FactID")
    return rows.select(F.col("FactID").cast("long"), *FACT_COLUMNS)


def fact_export_text(fact: DataFrame) -> DataFrame:
    """The fact with missing AttendanceRate / FeedbackDeviation as 'Data Unrecorded'."""
    return fact.withColumns(
        {
            "AttendanceRate": label_missing("AttendanceRate"),
            "FeedbackDeviation": label_missing("FeedbackDeviation"),
        }
    )


def build_star(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions and the fact as lazy plans over the clean layer."""
    keys = date_keys(clean["students"])
    return {
        "dim_students": dim_students(clean["students"]),
        "dim_courses": dim_courses(clean["courses"]),
        "dim_faculty": dim_faculty(clean["faculties"]),
        "dim_semesters": dim_semesters(clean["semesters"]),
        "dim_date": dim_date(clean["students"], keys),
        "fact_academic_engagement": fact_academic_engagement(clean, keys),
    }
