"""Registry reports on small made-up tables with repeats, NULLs and orphans."""

import datetime as dt

from academart.plans import registry
from helpers import collect

DAY = dt.date


def terms(spark):
    rows = [("SEM1", DAY(2021, 1, 10)), ("SEM2", DAY(2021, 9, 1)), ("SEM2", DAY(2021, 9, 5)), ("SEM3", None)]
    return spark.createDataFrame(rows, "SemesterID string, StartDate date")


def test_readiness_needs_every_prerequisite_in_an_earlier_term(spark):
    enrolled = spark.createDataFrame(
        [("a", "c1", "SEM1"), ("a", "c2", "SEM1"), ("a", "c3", "SEM2"), ("a", "c3", "SEM2"), ("b", "c1", "SEM2"), ("b", "c3", "SEM2"), (None, "c3", "SEM2"), ("b", "c3", "SEM3")],
        "StudentID string, CourseID string, SemesterID string",
    )
    edges = spark.createDataFrame([("c3", "c1"), ("c3", "c2"), ("c3", "c1"), ("c3", None)], "CourseID string, PrerequisiteCourseID string")
    got = collect(registry.course_prerequisite_readiness(enrolled, edges, terms(spark)))
    assert got == sorted([("c1", "SEM1", 0, 1, 1, 1.0), ("c2", "SEM1", 0, 1, 1, 1.0), ("c1", "SEM2", 0, 1, 1, 1.0), ("c3", "SEM2", 2, 2, 1, 0.5)], key=repr)


def test_transcripts_pick_the_best_band_and_weigh_by_credits(spark):
    exams = spark.createDataFrame([("a", "c1", 80), ("a", "c1", 91), ("a", "c2", 40), ("a", "c3", None), ("b", "c9", 500)], "StudentID string, CourseID string, Score int")
    bands = spark.createDataFrame([("80-100", "A", 4.0), ("85-89", "A+", 4.3), ("٣٠-٥٠", "D", 1.0), ("90-10", "X", 9.0)], "ScoreRange string, Grade string, GPA double")
    courses = spark.createDataFrame([("c1", 3), ("c2", 1)], "CourseID string, Credits int")
    gpa = (4.3 * 3 + 1.0) / 4
    got = registry.student_transcripts(exams, bands, courses).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([("a", "c1", 85.5, "A+", 4.3, 3.0, gpa), ("a", "c2", 40.0, "D", 1.0, 1.0, gpa), ("b", "c9", 500.0, None, None, None, None)], key=repr)


def test_timetable_counts_clashes_and_missing_seats(spark):
    plan = spark.createDataFrame(
        [("e1", "c1", "r1", DAY(2021, 10, 1)), ("e2", "c2", "r2", DAY(2021, 10, 1)), ("e3", "c1", None, None), ("e1", "c1", "r1", DAY(2021, 10, 1))],
        "ExamID string, CourseID string, RoomID string, ScheduledDate date",
    )
    enrolled = spark.createDataFrame(
        [("a", "c1", "SEM2", "Active"), ("b", "c1", "SEM2", "ACTIVE"), ("a", "c2", "SEM2", None), ("b", "c2", "SEM2", "DROPPED"), ("c", "c1", "SEM1", "Active")],
        "StudentID string, CourseID string, SemesterID string, EnrollmentStatus string",
    )
    rooms = spark.createDataFrame([("r1", 1), ("r1", None)], "RoomID string, Capacity int")
    got = collect(registry.exam_timetable_review(plan, terms(spark), enrolled, rooms))
    first = ("e1", "c1", "r1", DAY(2021, 10, 1), "SEM2", 2, 1, 1, 1)
    assert got == sorted([first, first, ("e2", "c2", "r2", DAY(2021, 10, 1), "SEM2", 1, 1, None, None), ("e3", "c1", None, None, None, 0, 0, None, None)], key=repr)


def test_scorecard_lists_unlisted_departments(spark):
    def rows(data, schema):
        return spark.createDataFrame(data, schema)

    got = registry.department_scorecard(
        rows([("D1", "Maths"), ("D1", "Applied maths"), (None, "x")], "DepartmentID string, DepartmentName string"),
        rows([("a", "D1"), ("a", "D1"), ("b", "D2")], "StudentID string, DepartmentID string"),
        rows([("f", "D1")], "FacultyID string, DepartmentID string"),
        rows([("c1", " D3 "), ("c2", None)], "CourseID string, DepartmentID string"),
        rows([("a", "PRESENT"), ("a", "ABSENT"), ("a", None), ("z", "PRESENT")], "StudentID string, Status string"),
        rows([("a", 10), ("a", 20), ("a", None)], "StudentID string, Score int"),
        rows([("b",), ("b",)], "StudentID string"),
    )
    assert collect(got) == sorted(
        [("D1", "Applied maths", 1, 1, 0, 0.5, 15.0, 0), ("D2", None, 1, 0, 0, None, None, 1), ("D3", None, 0, 0, 1, None, None, 0)], key=repr
    )
