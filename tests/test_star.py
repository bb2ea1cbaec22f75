"""The engagement fact on a small hand-worked example (made-up rows)."""

import datetime as dt

from academart.schemas import CLEAN
from academart.plans import star

D = dt.date


def clean_tables(spark):
    def df(table, rows):
        return spark.createDataFrame(rows, CLEAN[table])

    return {
        "students": df("students", [
            ("s1", "A", "Male", None, "X", D(2020, 9, 1), "d"),
            ("s2", "B", "Male", None, "X", None, "d"),
            ("s3", "C", "Male", None, "X", D(2019, 9, 1), "d"),
        ]),
        "semesters": df("semesters", [("SEM1", 2021, "Spring", D(2021, 1, 10), D(2021, 5, 10))]),
        "student_course_enrollments": df("student_course_enrollments", [
            ("s1", "c1", "SEM1", "Active"), ("s2", "c1", "SEM1", "Active"), ("s9", "c1", "SEM1", "Active"),
            ("s3", "c2", "SEM1", "Active"),
        ]),
        "faculty_course_assignments": df("faculty_course_assignments", [("f1", "c1", "SEM1", "Instructor")]),
        "exam_results": df("exam_results", [
            ("s1", "c1", "Final", 80, 100, D(2021, 5, 1)), ("s1", "c1", "Quiz", 60, 100, D(2021, 4, 1)),
        ]),
        "attendance_records": df("attendance_records", [
            ("s1", "c1", D(2021, 2, d), s) for d, s in [(1, "PRESENT"), (2, "LATE"), (3, "PRESENT"), (4, "ABSENT")]
        ]),
        "feedback_responses": df("feedback_responses", [
            ("s1", "c1", "f1", "SEM1", 5, "x"), ("s3", "c1", "f1", "SEM1", 2, "y"),
        ]),
        "student_dropout_log": df("student_dropout_log", [
            ("s1", D(2021, 5, 10), "Unknown", "SEM1"), ("s1", D(2021, 6, 1), "Unknown", "SEM1"),
        ]),
        "courses": df("courses", [("c1", "T", 3.0, "Lab", "d")]),
        "faculties": df("faculties", [("f1", "F", None, "AI", "d")]),
    }


def test_dim_date(spark):
    c = clean_tables(spark)
    rows = [tuple(r) for r in star.dim_date(c["students"]).orderBy("DateID").collect()]
    assert rows == [(1, 1, 9, 2019), (2, 1, 9, 2020)]


def test_worked_fact(spark):
    c = clean_tables(spark)
    fact = star.fact_academic_engagement(c).orderBy("FactID")
    rows = [tuple(r) for r in fact.collect()]
    base = ("s1", "c1", "f1", "SEM1", 2, 70.0, 0.75, 1.5)
    assert rows == [
        (1, *base, 0), (2, *base, 0), (3, *base, 1), (4, *base, 1),
        (5, "s2", "c1", "f1", "SEM1", None, 0.0, None, None, 0),
    ]


def test_fact_export_labels_missing_measures(spark):
    c = clean_tables(spark)
    text = star.fact_export_text(star.fact_academic_engagement(c)).filter("StudentID = 's2'").collect()[0]
    assert text["AttendanceRate"] == "Data Unrecorded" and text["FeedbackDeviation"] == "Data Unrecorded"
    assert text["ExamScoreAvg"] == 0.0


def test_null_keys_join_each_other(spark):
    c = clean_tables(spark)
    c["student_course_enrollments"] = spark.createDataFrame([("s1", None, "SEM1", "Active")], CLEAN["student_course_enrollments"])
    c["faculty_course_assignments"] = spark.createDataFrame([("f1", None, "SEM1", "TA")], CLEAN["faculty_course_assignments"])
    c["exam_results"] = spark.createDataFrame([("s1", None, "Final", 50, 100, None)], CLEAN["exam_results"])
    base = star.engagement_base(c["student_course_enrollments"], c["faculty_course_assignments"], c["students"],
                                star.date_keys(c["students"])).collect()
    assert len(base) == 1 and base[0]["CourseID"] is None
    avg = star.exam_score_avg(c["exam_results"]).collect()
    assert len(avg) == 1 and avg[0]["ExamScoreAvg"] is None


def test_build_star_has_six_tables(spark):
    built = star.build_star(clean_tables(spark))
    assert sorted(built) == sorted(["dim_students", "dim_courses", "dim_faculty", "dim_semesters", "dim_date", "fact_academic_engagement"])
    assert built["fact_academic_engagement"].count() == 5
