"""One cleaner per raw table.

Each ``clean_<table>(raw)`` takes the raw table as ingested (typed, tokens
already NULL, with the ``_ord`` source-order column) and returns the clean
table with the clean-layer schema.  The steps run in a fixed order because
the order changes results: for example attendance keeps the first row per
key *before* trimming IDs, so two rows that differ only by padding both
survive.  Every cleaner ends by turning strings that equal a missing-value
token into NULL, so no cleaned table stores a literal ``nan``.

Each cleaner is a single lazy plan: one fused project/filter stage, plus
at most one shuffle for the de-duplication.

A cleaner is written once as a sequence of steps on a :class:`Steps`
recorder.  In the default mode the filters drop rows; in audit mode every
row a step would drop is set aside with the step's reason instead, with
its raw values, which is how the rejected-rows report stays exactly in
line with the cleaners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from academart.functions import (
    capitalize,
    clamp_min,
    fill,
    null_tokens,
    parse_date,
    parse_date_dayfirst,
    recode,
    strip,
    title_case,
)
from academart.operators import dedupe, impute_by_nearest_mode, impute_median, keep_first
from academart.schemas import CLEAN
from academart.sources.raw import ORDER

# Semester IDs: "SEM" and Unicode decimal digits; survey answers allow at most two.
SEMESTER_ID = r"SEM\d+"
SHORT_SEMESTER_ID = r"SEM\d{1,2}"
SCORE_RANGE = r"\d{1,3}-\d{1,3}"

# Attendance status codes and their long forms.
STATUS_CODES = {"P": "PRESENT", "A": "ABSENT"}

# Exam type spellings, lower-cased and stripped, and their labels.
EXAM_TYPES = {"mid": "Midterm", "midterm": "Midterm", "final": "Final", "quiz": "Quiz", "assessment": "Assessment"}

# Teaching-role spellings (case-sensitive) and their labels.
ROLES = {
    "instructor": "Instructor",
    "Instructor": "Instructor",
    "INSTRUCTOR": "Instructor",
    "ta": "Teaching Assistant",
    "TA": "Teaching Assistant",
    "Teaching Assistant": "Teaching Assistant",
    "teaching assistant": "Teaching Assistant",
}

# Gender codes (case-sensitive) and their labels; anything else is Unknown.
GENDERS = {"F": "Female", "Female": "Female", "M": "Male", "Male": "Male", "O": "Other", "Other": "Other"}

# Term spelling fixes, applied to the stripped lower-case term.
TERMS = {"sprng": "spring"}

# Sentinel IDs that mark an exam-schedule row as invalid, per column.
SCHEDULE_SENTINELS = {"CourseID": ["INVALID_COURSE"], "FacultyID": ["INVALID_FAC"], "RoomID": ["INVALID_ROOM"]}


RAW_ROW = "_raw"
REASON = "reason"


def finish(df: DataFrame, table: str) -> DataFrame:
    """Project to the clean schema and turn token strings into NULL."""
    schema = CLEAN[table]
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = null_tokens(c)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Steps:
    """Runs a cleaner's steps, either dropping rows or auditing the drops."""

    def __init__(self, raw: DataFrame, audit: bool = False):
        self.audit = audit
        self.dropped: list[DataFrame] = []
        if audit:
            data = [c for c in raw.columns if c != ORDER]
            if RAW_ROW not in raw.columns:
                raw = raw.withColumn(RAW_ROW, F.to_json(F.struct(*data)))
        self._df = raw
        self._pending: dict[str, Column] = {}

    @property
    def df(self) -> DataFrame:
        """The frame so far, with pending column assignments applied in one projection."""
        if self._pending:
            self._df = self._df.withColumns(self._pending)
            self._pending = {}
        return self._df

    @df.setter
    def df(self, value: DataFrame) -> None:
        self._pending = {}
        self._df = value

    def _hidden(self) -> list[str]:
        return [ORDER, RAW_ROW] if self.audit else [ORDER]

    def apply(self, fn) -> "Steps":
        self.df = fn(self.df)
        return self

    def set(self, **cols: Column) -> "Steps":
        """Assign columns.  Assignments are collected into one projection; one
        that rewrites a column already pending starts a new projection, so it
        sees the earlier value.  Expressions may read only columns that are not
        pending (every cleaner assigns each column from its own previous value)."""
        if any(name in self._pending for name in cols):
            self._df = self.df
        self._pending.update(cols)
        return self

    def strip(self, *cols: str) -> "Steps":
        return self.set(**{c: strip(c) for c in cols})

    def keep(self, reason: str, cond: Column) -> "Steps":
        """Keep rows where ``cond`` is true; others are dropped for ``reason``."""
        cond = F.coalesce(cond, F.lit(False))
        if self.audit:
            self.dropped.append(self.df.filter(~cond).withColumn(REASON, F.lit(reason)))
        self.df = self.df.filter(cond)
        return self

    def _rank_out(self, keys: list, reason: str) -> None:
        w = Window.partitionBy(*keys).orderBy(F.col(ORDER))
        ranked = self.df.withColumn("__rn", F.row_number().over(w))
        self.dropped.append(ranked.filter(F.col("__rn") > 1).drop("__rn").withColumn(REASON, F.lit(reason)))
        self.df = ranked.filter(F.col("__rn") == 1).drop("__rn")

    def dedupe(self, reason: str = "duplicate_row") -> "Steps":
        """Rows identical in every data column are reduced to one."""
        if self.audit:
            self._rank_out([c for c in self.df.columns if c not in self._hidden()], reason)
        else:
            self.df = dedupe(self.df)
        return self

    def keep_first(self, keys: list[str], reason: str = "repeated_key") -> "Steps":
        """One row per key, the first in source order."""
        if self.audit:
            self._rank_out(keys, reason)
        else:
            self.df = keep_first(self.df, keys)
        return self

    def result(self, table: str) -> DataFrame:
        return finish(self.df, table)


def _not_null(col: str) -> Column:
    return F.col(col).isNotNull()


def _matches(col: str, pattern: str) -> Column:
    return F.col(col).rlike(rf"(?U)\A(?:{pattern})\z")


def _attendance(s: Steps) -> Steps:
    s.set(Date=parse_date("Date"))
    s.keep("missing_status", _not_null("Status"))
    s.set(Status=recode(F.upper(strip("Status")), STATUS_CODES))
    s.keep_first(["StudentID", "CourseID", "Date"])
    return s.strip("StudentID", "CourseID")


def _classrooms(s: Steps) -> Steps:
    cap = F.col("Capacity")
    s.keep("zero_capacity", cap.isNull() | (cap != 0))
    s.apply(lambda df: impute_by_nearest_mode(df, "ResourceType", "Capacity"))
    s.strip("RoomID", "BuildingName", "ResourceType")
    return s.dedupe()


def _course_prerequisites(s: Steps) -> Steps:
    s.dedupe()
    s.strip("CourseID", "PrerequisiteCourseID")
    a, b = F.col("CourseID"), F.col("PrerequisiteCourseID")
    return s.keep("self_reference", F.coalesce(a != b, F.lit(True)))


def _courses(s: Steps) -> Steps:
    s.set(Title=strip(fill("Title", "Unknown Title")), Type=strip(fill("Type", "Unknown Type")))
    s.apply(lambda df: impute_median(df, "Credits", -1))
    return s.keep_first(["CourseID"])


def _departments(s: Steps) -> Steps:
    s.set(DepartmentName=strip(fill("DepartmentName", "Unknown")))
    s.strip("DepartmentID", "Location")
    return s.dedupe()


def _exam_results(s: Steps) -> Steps:
    s.set(Date=parse_date("Date"), Score=clamp_min("Score", 0))
    s.set(ExamType=recode(F.lower(strip("ExamType")), EXAM_TYPES, default="Unknown"))
    s.strip("StudentID", "CourseID")
    return s.dedupe()


def _exam_schedule(s: Steps) -> Steps:
    s.set(ScheduledDate=parse_date("ScheduledDate"))
    s.set(Type=title_case(strip(fill("Type", "Unknown Type"))))
    s.strip("CourseID", "FacultyID", "RoomID")
    ok = F.lit(True)
    for col, values in SCHEDULE_SENTINELS.items():
        ok = ok & (F.col(col).isNull() | ~F.col(col).isin(*values))
    s.keep("invalid_reference", ok)
    return s.dedupe()


def _faculties(s: Steps) -> Steps:
    s.set(HireDate=parse_date("HireDate"))
    s.set(Specialization=strip(fill("Specialization", "Unknown")))
    s.strip("FacultyID", "Name", "DepartmentID")
    return s.dedupe()


def _faculty_course_assignments(s: Steps) -> Steps:
    s.strip("FacultyID", "CourseID", "SemesterID", "Role")
    s.set(Role=recode(fill("Role", "Unknown"), ROLES))
    return s.dedupe()


def _feedback_responses(s: Steps) -> Steps:
    s.keep("missing_rating", _not_null("Rating"))
    s.set(Comments=strip(fill("Comments", "No Comment")))
    s.strip("StudentID", "CourseID", "FacultyID", "SemesterID")
    s.keep("invalid_semester", _matches("SemesterID", SHORT_SEMESTER_ID))
    return s.dedupe()


def _grades(s: Steps) -> Steps:
    s.strip("ScoreRange")
    s.keep("invalid_range", _matches("ScoreRange", SCORE_RANGE))
    s.strip("GradeID", "Grade")
    return s.dedupe()


def _semesters(s: Steps) -> Steps:
    s.set(Term=capitalize(recode(F.lower(strip("Term")), TERMS)))
    s.set(StartDate=parse_date("StartDate"), EndDate=parse_date("EndDate"))
    return s.strip("SemesterID")


def _student_course_enrollments(s: Steps) -> Steps:
    s.strip("StudentID", "CourseID", "SemesterID", "EnrollmentStatus")
    s.keep("invalid_semester", _matches("SemesterID", SEMESTER_ID))
    s.set(EnrollmentStatus=fill("EnrollmentStatus", "Unknown"))
    return s.dedupe()


def _student_dropout_log(s: Steps) -> Steps:
    s.set(DropoutDate=parse_date("DropoutDate"), Reason=fill("Reason", "Unknown"))
    s.strip("StudentID", "Reason", "LastSemester")
    s.keep("invalid_semester", _matches("LastSemester", SEMESTER_ID))
    return s.dedupe()


def _students(s: Steps) -> Steps:
    s.set(
        DOB=parse_date_dayfirst("DOB"),
        AdmissionDate=parse_date("AdmissionDate"),
        Gender=recode(strip("Gender"), GENDERS, default="Unknown"),
    )
    s.strip("StudentID", "Name", "Nationality", "DepartmentID")
    return s.dedupe()


STEPS = {
    "semesters": _semesters,
    "students": _students,
    "faculties": _faculties,
    "courses": _courses,
    "classrooms": _classrooms,
    "student_course_enrollments": _student_course_enrollments,
    "faculty_course_assignments": _faculty_course_assignments,
    "attendance_records": _attendance,
    "exam_results": _exam_results,
    "feedback_responses": _feedback_responses,
    "student_dropout_log": _student_dropout_log,
    "course_prerequisites": _course_prerequisites,
    "departments": _departments,
    "exam_schedule": _exam_schedule,
    "grades": _grades,
}


def clean_table(name: str, raw: DataFrame) -> DataFrame:
    """Clean raw table ``name`` (as ingested, with ``_ord``)."""
    return STEPS[name](Steps(raw)).result(name)


def audit_table(name: str, raw: DataFrame) -> DataFrame:
    """Raw rows the cleaner of ``name`` drops: ``_raw`` (JSON of the raw row), ``reason``."""
    steps = STEPS[name](Steps(raw, audit=True))
    parts = [d.select(F.col(RAW_ROW), F.col(REASON)) for d in steps.dropped]
    if not parts:
        return raw.sparkSession.createDataFrame([], "_raw string, reason string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every table present; the cleaners are independent lazy plans."""
    return {name: clean_table(name, df) for name, df in raw.items()}
