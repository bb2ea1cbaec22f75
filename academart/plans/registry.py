"""Reports for the registry office: readiness, departments, transcripts and the exam timetable.

All take cleaned tables.  IDs compare exactly, and NULL matches nothing.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academart.functions.text import null_tokens, strip
from academart.plans.star import ATTENDED

_DIGITS = [chr(i) for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i)) == "Nd"]


def course_prerequisite_readiness(enrollments: DataFrame, prerequisites: DataFrame, semesters: DataFrame) -> DataFrame:
    """Per course and term, how many students took every direct prerequisite in an earlier term.

    Only a student's first term in a course matters, so repeated enrollments
    change nothing.
    """
    starts = semesters.groupBy("SemesterID").agg(F.min("StartDate").alias("start")).filter("start is not null")
    taken = enrollments.select("StudentID", "CourseID", "SemesterID").na.drop().distinct().join(starts, "SemesterID")
    edges = prerequisites.select("CourseID", "PrerequisiteCourseID").na.drop().distinct()
    first = taken.groupBy("StudentID", F.col("CourseID").alias("PrerequisiteCourseID")).agg(F.min("start").alias("first"))
    met = (
        taken.join(edges, "CourseID").join(first, ["StudentID", "PrerequisiteCourseID"]).filter("first < start")
        .groupBy("StudentID", "CourseID", "SemesterID").agg(F.count("*").alias("met"))
    )
    needed = edges.groupBy("CourseID").agg(F.count("*").alias("needed"))
    rows = taken.join(met, ["StudentID", "CourseID", "SemesterID"], "left").join(needed, "CourseID", "left").na.fill(0, ["met", "needed"])
    counts = rows.groupBy("CourseID", "SemesterID").agg(
        F.max("needed").alias("prerequisites"), F.count("*").alias("students"), F.count_if(F.col("met") == F.col("needed")).alias("ready_students")
    )
    return counts.withColumn("ready_share", F.col("ready_students") / F.col("students"))


def department_scorecard(
    departments: DataFrame, students: DataFrame, faculties: DataFrame, courses: DataFrame, attendance: DataFrame, exams: DataFrame, dropouts: DataFrame
) -> DataFrame:
    """Per department: its size, and its students' attendance, scores and withdrawals.

    Activity is summed per student first, so a busy course is no hot spot.
    """
    courses = courses.withColumn("DepartmentID", null_tokens(strip("DepartmentID")))
    status = F.upper(strip("Status"))
    sessions = attendance.groupBy("StudentID").agg(F.count_if(status.isin(*ATTENDED)).alias("attended"), F.count("Status").alias("known"))
    scores = exams.groupBy("StudentID").agg(F.sum("Score").alias("score"), F.count("Score").alias("exams"))
    left = dropouts.select("StudentID").distinct().withColumn("left", F.lit(1))
    members = students.select("DepartmentID", "StudentID").filter("DepartmentID is not null").distinct()
    for part in (sessions, scores, left):
        members = members.join(part, "StudentID", "left")
    names = departments.filter("DepartmentID is not null").groupBy("DepartmentID").agg(F.min("DepartmentName").alias("DepartmentName"))
    own = members.groupBy("DepartmentID").agg(
        F.count("StudentID").alias("students"),
        F.try_divide(F.sum("attended"), F.sum("known")).alias("attended_share"),
        F.try_divide(F.sum("score"), F.sum("exams")).alias("mean_score"),
        F.count("left").alias("withdrawn_students"),
    )
    staff, taught = (
        df.filter("DepartmentID is not null").groupBy("DepartmentID").agg(F.count_distinct(key).alias(name))
        for df, key, name in ((faculties, "FacultyID", "staff"), (courses, "CourseID", "courses"))
    )
    rows = names
    for part in (own, staff, taught):
        rows = rows.join(part, "DepartmentID", "full")
    return rows.na.fill(0, ["students", "staff", "courses", "withdrawn_students"]).select(
        "DepartmentID", "DepartmentName", "students", "staff", "courses", "attended_share", "mean_score", "withdrawn_students"
    )


def student_transcripts(exams: DataFrame, grades: DataFrame, courses: DataFrame) -> DataFrame:
    """Each student's mean score per course with its grade, and the credit-weighted grade point average.

    A grade band is written out as one row per whole score it covers, so the
    bands join on equality.
    """
    means = exams.filter("StudentID is not null and CourseID is not null").groupBy("StudentID", "CourseID").agg(F.avg("Score").alias("mean_score"))
    ascii_range = F.translate("ScoreRange", "".join(_DIGITS), "".join(str(unicodedata.digit(d)) for d in _DIGITS))
    low, high = (F.split_part(ascii_range, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2))
    bands = grades.select(low.alias("low"), high.alias("high"), "Grade", "GPA").filter("low <= high")
    best = Window.partitionBy("points").orderBy(F.desc("low"), F.desc_nulls_last("GPA"), F.asc_nulls_last("Grade"))
    bands = bands.withColumn("points", F.explode(F.sequence("low", "high"))).withColumn("place", F.row_number().over(best)).filter("place = 1")
    rows = means.filter("mean_score is not null").withColumn("points", F.floor("mean_score").cast("int"))
    rows = rows.join(bands.select("points", "Grade", "GPA"), "points", "left")
    rows = rows.join(courses.select("CourseID", F.col("Credits").cast("double").alias("Credits")), "CourseID", "left")
    weight = F.when(F.col("GPA").isNotNull() & (F.col("Credits") > 0), F.col("Credits"))
    student = Window.partitionBy("StudentID")
    average = F.try_divide(F.sum(weight * F.col("GPA")).over(student), F.sum(weight).over(student))
    return rows.select("StudentID", "CourseID", "mean_score", "Grade", "GPA", "Credits", average.alias("student_gpa"))


def exam_timetable_review(schedule: DataFrame, semesters: DataFrame, enrollments: DataFrame, classrooms: DataFrame) -> DataFrame:
    """Per scheduled exam: students expected, seats missing, and students with another course's exam that day.

    The term calendar has one row per term and is broadcast to the exam dates.
    """
    terms = semesters.select("SemesterID", "StartDate").na.drop()
    dates = schedule.select("ScheduledDate").na.drop().distinct()
    latest = F.min_by("SemesterID", F.struct(-F.unix_date("StartDate"), "SemesterID")).alias("SemesterID")
    dates = dates.join(F.broadcast(terms), F.col("StartDate") <= F.col("ScheduledDate")).groupBy("ScheduledDate").agg(latest)
    exams = schedule.join(dates, "ScheduledDate", "left")
    active = enrollments.filter(F.coalesce(F.lower("EnrollmentStatus") != "dropped", F.lit(True)))
    sittings = exams.select("ScheduledDate", "CourseID", "SemesterID").distinct()
    expected = sittings.join(active.select("StudentID", "CourseID", "SemesterID").na.drop().distinct(), ["CourseID", "SemesterID"])
    busy = expected.groupBy("StudentID", "ScheduledDate").agg(F.count("*").alias("exams"))
    counts = expected.join(busy, ["StudentID", "ScheduledDate"]).groupBy("CourseID", "ScheduledDate").agg(
        F.count("*").alias("candidates"), F.count_if(F.col("exams") > 1).alias("clashing_candidates")
    )
    rooms = classrooms.groupBy("RoomID").agg(F.max("Capacity").alias("capacity"))
    rows = exams.join(counts, ["CourseID", "ScheduledDate"], "left").join(rooms, "RoomID", "left").na.fill(0, ["candidates", "clashing_candidates"])
    missing = F.when(F.col("capacity").isNotNull(), F.greatest(F.col("candidates") - F.col("capacity"), F.lit(0)))
    return rows.select(
        "ExamID", "CourseID", "RoomID", "ScheduledDate", "SemesterID", "candidates", "clashing_candidates", "capacity", missing.cast("long").alias("missing_seats")
    )
