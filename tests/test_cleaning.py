"""Edge cases of the cleaners with hand-derived answers (made-up rows)."""

import datetime as dt

from helpers import collect, raw_frame

from academart.plans.cleaning import audit_table, clean_table


def test_attendance_first_status_then_strip(spark):
    raw = raw_frame(spark, "attendance_records", [
        ("s1", "c1", "2023-01-05", None),
        ("s1", "c1", "2023-01-05", " p"),
        ("s1", "c1", "2023-01-05", "Absent"),
        (" s1", "c1", "2023-01-05", "A"),
        ("s2", "c1", "junk", "L"),
        ("s2", "c1", "TBD", "present"),
    ])
    out = collect(clean_table("attendance_records", raw))
    assert out == sorted([
        ("s1", "c1", dt.date(2023, 1, 5), "PRESENT"),
        ("s1", "c1", dt.date(2023, 1, 5), "ABSENT"),
        ("s2", "c1", None, "L"),
    ], key=repr)


def test_classrooms_nearest_mode(spark):
    raw = raw_frame(spark, "classrooms", [
        ("r1", "b", 50, "Lab"), ("r2", "b", 20, "Lab"), ("r3", "b", 40, "Class"),
        ("r4", "b", 30, None), ("r5", "b", 25, None), ("r6", "b", 0, "Lab"),
        ("r7", "b", -5, "Hall"), ("r8", "b", None, "Lab"), ("r9", "b", None, None),
    ])
    out = {r["RoomID"]: (r["Capacity"], r["ResourceType"]) for r in clean_table("classrooms", raw).collect()}
    assert out["r4"] == (30, "Class")
    assert out["r5"] == (25, "Lab")
    assert "r6" not in out
    assert out["r7"] == (-5, "Hall") and out["r8"] == (None, "Lab") and out["r9"] == (None, None)


def test_prerequisites_dedupe_before_strip(spark):
    raw = raw_frame(spark, "course_prerequisites", [
        ("c1", "c2"), ("c1", "c2"), ("c1 ", "c2"), ("c3", " c3"), (None, None), ("c4", "C4"),
    ])
    out = collect(clean_table("course_prerequisites", raw))
    assert out == sorted([("c1", "c2"), ("c1", "c2"), (None, None), ("c4", "C4")], key=repr)


def test_courses_median_and_first_row(spark):
    raw = raw_frame(spark, "courses", [
        ("c1", "A", 2, "lecture", "d"), ("c1", "B", 5, "Lab", "d"),
        ("c2", None, -1, None, "d"), ("c3", "  ", None, "Theory ", "d"),
    ])
    out = {r["CourseID"]: r for r in clean_table("courses", raw).collect()}
    assert out["c1"]["Credits"] == 2.0 and out["c1"]["Title"] == "A"
    assert out["c2"]["Credits"] == 3.5 and out["c2"]["Title"] == "Unknown Title" and out["c2"]["Type"] == "Unknown Type"
    assert out["c3"]["Credits"] is None and out["c3"]["Title"] is None and out["c3"]["Type"] == "Theory"


def test_exam_results(spark):
    raw = raw_frame(spark, "exam_results", [
        ("s1", "c1", " MID", -3, 100, "2023-01-01"),
        ("s1", "c1", "oral", 109, 100, "2023-01-02"),
        ("s1 ", "c1", None, None, 0, "x"),
        ("s1", "c1", "oral", 109, 100, "2023-01-02"),
    ])
    out = collect(clean_table("exam_results", raw), "ExamType", "Score")
    assert out == sorted([("Midterm", 0), ("Unknown", 109), ("Unknown", None)], key=repr)


def test_faculties_and_assignments(spark):
    fac = raw_frame(spark, "faculties", [("f1", "Dr. X\t", "2020-01-01", None, "d"), ("f1", "Dr. X", "2020-01-01", None, "d"),
                                         ("f2", "Y", "2020-01-01", "A.I", "d")])
    out = collect(clean_table("faculties", fac), "FacultyID", "Name", "Specialization")
    assert out == sorted([("f1", "Dr. X", "Unknown"), ("f2", "Y", "A.I")], key=repr)
    asg = raw_frame(spark, "faculty_course_assignments", [
        ("f1", "c1", "SEM1", "TA"), ("f1", "c1", "SEM1", "Ta"), ("f1", "c1", "SEM1", "INSTRUCTOR"), ("f1", "c1", "SEM1", None),
        ("f1", "c1", "INVALID", " teaching assistant"),
    ])
    roles = collect(clean_table("faculty_course_assignments", asg), "SemesterID", "Role")
    assert roles == sorted([("SEM1", "Teaching Assistant"), ("SEM1", "Ta"), ("SEM1", "Instructor"), ("SEM1", "Unknown"),
                            ("INVALID", "Teaching Assistant")], key=repr)


def test_feedback_semesters_and_ratings(spark):
    raw = raw_frame(spark, "feedback_responses", [
        ("s1", "c1", "f1", "SEM12", 0, None), ("s1", "c1", "f1", "SEM999", 3, "x"), ("s1", "c1", "f1", "xSEM1", 3, "x"),
        ("s1", "c1", "f1", None, 3, "x"), ("s1", "c1", "f1", "SEM٤", 6, ' "line one,\nline two" '),
        ("s1", "c1", "f1", "SEM1", None, "x"), ("s1", "c1", "f1", "SEM2", 4, "   "),
    ])
    out = collect(clean_table("feedback_responses", raw), "SemesterID", "Rating", "Comments")
    assert out == sorted([("SEM12", 0, "No Comment"), ("SEM٤", 6, '"line one,\nline two"'), ("SEM2", 4, None)], key=repr)


def test_semesters_keep_repeats(spark):
    raw = raw_frame(spark, "semesters", [
        (" SEM1", 2021, " Sprng", "2021-01-10", "2021-05-10"),
        ("SEM2", 2021, "LATE FALL", "9/1/2021", None),
        ("SEM2", 2021, "LATE FALL", "9/1/2021", None),
    ])
    out = collect(clean_table("semesters", raw))
    assert out == sorted([
        ("SEM1", 2021, "Spring", dt.date(2021, 1, 10), dt.date(2021, 5, 10)),
        ("SEM2", 2021, "Late fall", dt.date(2021, 9, 1), None),
        ("SEM2", 2021, "Late fall", dt.date(2021, 9, 1), None),
    ], key=repr)


def test_enrollments_and_dropouts(spark):
    enr = raw_frame(spark, "student_course_enrollments", [
        ("s1", "c1", "SEM1", "Active"), ("s1", "c1", "SEM1", "active"), ("s1", "c1", "SEM1", None),
        ("s1", "c1", "SEM999", "Active"), ("s1", "c1", "INVALID", "Active"), ("s1", "c1", "SEM 2", "Active"),
        ("s1 ", "c1", " SEM1", "Active"),
    ])
    out = collect(clean_table("student_course_enrollments", enr), "SemesterID", "EnrollmentStatus")
    assert out == sorted([("SEM1", "Active"), ("SEM1", "active"), ("SEM1", "Unknown"), ("SEM999", "Active")], key=repr)
    drp = raw_frame(spark, "student_dropout_log", [
        ("s1", "2023-01-01", None, "SEM000"), ("s1", "2023-01-01", " financial", "sem1"), ("s1", "x", "ACADEMIC", None),
    ])
    assert collect(clean_table("student_dropout_log", drp), "Reason", "LastSemester") == [("Unknown", "SEM000")]


def test_students_gender_and_dob(spark):
    raw = raw_frame(spark, "students", [
        ("s1", "A", " F", "31/02/2000", "X", "2020-09-01", "D1"),
        ("s2", "B", "f", "03/02/2000", "X", "9/1/2020", "D9999"),
        ("s3", "C", "O", "2000-01-02 00:00:00", "X", None, "D1"),
    ])
    out = {r["StudentID"]: r for r in clean_table("students", raw).collect()}
    assert out["s1"]["Gender"] == "Female" and out["s1"]["DOB"] is None
    assert out["s2"]["Gender"] == "Unknown" and out["s2"]["DOB"] == dt.date(2000, 2, 3)
    assert out["s2"]["AdmissionDate"] == dt.date(2020, 9, 1)
    assert out["s3"]["Gender"] == "Other" and out["s3"]["DOB"] == dt.date(2000, 1, 2)


def test_unread_tables(spark):
    grades = raw_frame(spark, "grades", [("g1", " 0-9", "F", 0.0), ("g2", "99-1", "A", 4.0), ("g3", "80 - 89", "B", 3.0),
                                         ("g4", "1000-1", "C", 2.0), ("g5", None, "D", 1.0)])
    assert collect(clean_table("grades", grades), "ScoreRange") == [("0-9",), ("99-1",)]
    sched = raw_frame(spark, "exam_schedule", [("e1", "c1", "f1", " INVALID_ROOM", "2023-01-01", "mid-term"),
                                               ("e2", "c1", "f1", None, "2023-01-01", None)])
    assert collect(clean_table("exam_schedule", sched), "ExamID", "Type") == [("e2", "Unknown Type")]
    dept = raw_frame(spark, "departments", [("D1", None, " x"), ("D2", " CS", "y")])
    assert collect(clean_table("departments", dept), "DepartmentName") == [("CS",), ("Unknown",)]


def test_audit_accounts_for_every_dropped_row(spark):
    raw = raw_frame(spark, "feedback_responses", [
        ("s1", "c1", "f1", "SEM1", None, "x"), ("s1", "c1", "f1", "SEM100", 3, "x"),
        ("s1", "c1", "f1", "SEM1", 3, "x"), ("s1", "c1", "f1", "SEM1", 3, "x"), ("s1", "c1", "f1", "SEM1 ", 3, "x"),
    ])
    reasons = sorted(r["reason"] for r in audit_table("feedback_responses", raw).collect())
    assert reasons == ["duplicate_row", "duplicate_row", "invalid_semester", "missing_rating"]
    assert clean_table("feedback_responses", raw).count() == 1
