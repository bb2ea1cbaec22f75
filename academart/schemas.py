"""Declared schemas for the raw, clean and star layers.

Raw tables keep dates as text (they are typed by hand); the clean layer
holds parsed dates; cleaned ``Credits`` is a double because the median
used for imputation can fall between two integers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

S, I, D, F, L = StringType(), IntegerType(), DateType(), DoubleType(), LongType()


def _schema(*fields) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


RAW = {
    "semesters": _schema(("SemesterID", S), ("AcademicYear", I), ("Term", S), ("StartDate", S), ("EndDate", S)),
    "students": _schema(
        ("StudentID", S), ("Name", S), ("Gender", S), ("DOB", S), ("Nationality", S),
        ("AdmissionDate", S), ("DepartmentID", S),
    ),
    "faculties": _schema(("FacultyID", S), ("Name", S), ("HireDate", S), ("Specialization", S), ("DepartmentID", S)),
    "courses": _schema(("CourseID", S), ("Title", S), ("Credits", I), ("Type", S), ("DepartmentID", S)),
    "classrooms": _schema(("RoomID", S), ("BuildingName", S), ("Capacity", I), ("ResourceType", S)),
    "student_course_enrollments": _schema(("StudentID", S), ("CourseID", S), ("SemesterID", S), ("EnrollmentStatus", S)),
    "faculty_course_assignments": _schema(("FacultyID", S), ("CourseID", S), ("SemesterID", S), ("Role", S)),
    "attendance_records": _schema(("StudentID", S), ("CourseID", S), ("Date", S), ("Status", S)),
    "exam_results": _schema(
        ("StudentID", S), ("CourseID", S), ("ExamType", S), ("Score", I), ("MaxScore", I), ("Date", S),
    ),
    "feedback_responses": _schema(
        ("StudentID", S), ("CourseID", S), ("FacultyID", S), ("SemesterID", S), ("Rating", I), ("Comments", S),
    ),
    "student_dropout_log": _schema(("StudentID", S), ("DropoutDate", S), ("Reason", S), ("LastSemester", S)),
    "course_prerequisites": _schema(("CourseID", S), ("PrerequisiteCourseID", S)),
    # Tables of the full registry export that the analytics do not read.
    "departments": _schema(("DepartmentID", S), ("DepartmentName", S), ("Location", S)),
    "exam_schedule": _schema(
        ("ExamID", S), ("CourseID", S), ("FacultyID", S), ("RoomID", S), ("ScheduledDate", S), ("Type", S),
    ),
    "grades": _schema(("GradeID", S), ("ScoreRange", S), ("Grade", S), ("GPA", F)),
}

# The twelve tables a registry export always carries.
CORE_TABLES = (
    "semesters", "students", "faculties", "courses", "classrooms",
    "student_course_enrollments", "faculty_course_assignments", "attendance_records",
    "exam_results", "feedback_responses", "student_dropout_log", "course_prerequisites",
)

CLEAN = {
    "semesters": _schema(("SemesterID", S), ("AcademicYear", I), ("Term", S), ("StartDate", D), ("EndDate", D)),
    "students": _schema(
        ("StudentID", S), ("Name", S), ("Gender", S), ("DOB", D), ("Nationality", S),
        ("AdmissionDate", D), ("DepartmentID", S),
    ),
    "faculties": _schema(("FacultyID", S), ("Name", S), ("HireDate", D), ("Specialization", S), ("DepartmentID", S)),
    "courses": _schema(("CourseID", S), ("Title", S), ("Credits", F), ("Type", S), ("DepartmentID", S)),
    "classrooms": RAW["classrooms"],
    "student_course_enrollments": RAW["student_course_enrollments"],
    "faculty_course_assignments": RAW["faculty_course_assignments"],
    "attendance_records": _schema(("StudentID", S), ("CourseID", S), ("Date", D), ("Status", S)),
    "exam_results": _schema(
        ("StudentID", S), ("CourseID", S), ("ExamType", S), ("Score", I), ("MaxScore", I), ("Date", D),
    ),
    "feedback_responses": RAW["feedback_responses"],
    "student_dropout_log": _schema(("StudentID", S), ("DropoutDate", D), ("Reason", S), ("LastSemester", S)),
    "course_prerequisites": RAW["course_prerequisites"],
    "departments": RAW["departments"],
    "exam_schedule": _schema(
        ("ExamID", S), ("CourseID", S), ("FacultyID", S), ("RoomID", S), ("ScheduledDate", D), ("Type", S),
    ),
    "grades": RAW["grades"],
}

STAR = {
    "dim_students": _schema(("StudentID", S), ("Name", S), ("Gender", S), ("DOB", D), ("Nationality", S)),
    "dim_courses": _schema(("CourseID", S), ("Title", S), ("Credits", F), ("Type", S)),
    "dim_faculty": _schema(("FacultyID", S), ("Name", S), ("HireDate", D), ("Specialization", S)),
    "dim_semesters": CLEAN["semesters"],
    "dim_date": _schema(("DateID", L), ("AdmissionDay", I), ("AdmissionMonth", I), ("AdmissionYear", I)),
    "fact_academic_engagement": _schema(
        ("FactID", L), ("StudentID", S), ("CourseID", S), ("FacultyID", S), ("SemesterID", S),
        ("DateID", L), ("ExamScoreAvg", F), ("AttendanceRate", F), ("FeedbackDeviation", F),
        ("DropoutFlag", I),
    ),
}

# Publishing order: dimensions first, the fact last.
STAR_LOAD_ORDER = (
    "dim_students", "dim_courses", "dim_faculty", "dim_semesters", "dim_date",
    "fact_academic_engagement",
)
