"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is one self-contained statement over the raw tables,
registered as views under their own names.  The tests run them in DuckDB
and compare the answers with the Spark jobs.  Cleaned tables are spelt
out as common table expressions built from the helpers below, so each
cleaning rule is written once.
"""

from __future__ import annotations

from academart.functions.text import MISSING_TOKENS, WHITESPACE

_WS = WHITESPACE.replace("'", "''")
_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"
_ISO = r"\d{4}-\d{2}-\d{2}( \d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"trim({c}, '{_WS}')"


def _date(c: str, slash: str = "%m/%d/%Y") -> str:
    return (
        f"COALESCE(CASE WHEN regexp_full_match({c}, '{_ISO}') THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE END, "
        f"try_strptime({c}, '{slash}')::DATE)"
    )


_RAW_COLUMNS = {
    "semesters": ["SemesterID", "AcademicYear:int", "Term", "StartDate", "EndDate"],
    "students": ["StudentID", "Name", "Gender", "DOB", "Nationality", "AdmissionDate", "DepartmentID"],
    "faculties": ["FacultyID", "Name", "HireDate", "Specialization", "DepartmentID"],
    "courses": ["CourseID", "Title", "Credits:int", "Type", "DepartmentID"],
    "classrooms": ["RoomID", "BuildingName", "Capacity:int", "ResourceType"],
    "student_course_enrollments": ["StudentID", "CourseID", "SemesterID", "EnrollmentStatus"],
    "faculty_course_assignments": ["FacultyID", "CourseID", "SemesterID", "Role"],
    "attendance_records": ["StudentID", "CourseID", "Date", "Status"],
    "exam_results": ["StudentID", "CourseID", "ExamType", "Score:int", "MaxScore:int", "Date"],
    "feedback_responses": ["StudentID", "CourseID", "FacultyID", "SemesterID", "Rating:int", "Comments"],
    "student_dropout_log": ["StudentID", "DropoutDate", "Reason", "LastSemester"],
    "course_prerequisites": ["CourseID", "PrerequisiteCourseID"],
}


def _raw(table: str) -> str:
    cols = []
    for spec in _RAW_COLUMNS[table]:
        name, _, kind = spec.partition(":")
        cols.append(name if kind else f"{_tok(name)} AS {name}")
    return f"raw_{table} AS (SELECT {', '.join(cols)}, row_number() OVER () AS _ord FROM {table})"


def _final(cols: list[str], string_cols: set[str]) -> str:
    return ", ".join(f"{_tok(c)} AS {c}" if c in string_cols else c for c in cols)


_CLEAN = {
    "attendance_records": f"""clean_attendance_records AS (
  SELECT {_tok(_strip('StudentID'))} AS StudentID, {_tok(_strip('CourseID'))} AS CourseID, Date, {_tok('Status')} AS Status
  FROM (
    SELECT *, row_number() OVER (PARTITION BY StudentID, CourseID, Date ORDER BY _ord) AS _rn
    FROM (
      SELECT StudentID, CourseID, {_date('Date')} AS Date,
             CASE upper({_strip('Status')}) WHEN 'P' THEN 'PRESENT' WHEN 'A' THEN 'ABSENT' ELSE upper({_strip('Status')}) END AS Status,
             _ord
      FROM raw_attendance_records WHERE Status IS NOT NULL))
  WHERE _rn = 1)""",
    "classrooms": f"""cls0 AS (SELECT * FROM raw_classrooms WHERE Capacity IS NULL OR Capacity <> 0),
cls_modes AS (
  SELECT ResourceType, Capacity AS m FROM (
    SELECT ResourceType, Capacity, row_number() OVER (PARTITION BY ResourceType ORDER BY count(*) DESC, Capacity) AS _rn
    FROM cls0 WHERE ResourceType IS NOT NULL AND Capacity IS NOT NULL GROUP BY ResourceType, Capacity)
  WHERE _rn = 1),
clean_classrooms AS (
  SELECT {_tok('RoomID')} AS RoomID, {_tok('BuildingName')} AS BuildingName, Capacity, {_tok('ResourceType')} AS ResourceType FROM (
    SELECT DISTINCT {_strip('RoomID')} AS RoomID, {_strip('BuildingName')} AS BuildingName, Capacity,
           {_strip("COALESCE(c.ResourceType, CASE WHEN c.Capacity IS NOT NULL THEN (SELECT x.ResourceType FROM cls_modes x ORDER BY abs(x.m - c.Capacity), x.ResourceType LIMIT 1) END)")} AS ResourceType
    FROM cls0 c))""",
    "course_prerequisites": f"""clean_course_prerequisites AS (
  SELECT {_tok('CourseID')} AS CourseID, {_tok('PrerequisiteCourseID')} AS PrerequisiteCourseID FROM (
    SELECT {_strip('CourseID')} AS CourseID, {_strip('PrerequisiteCourseID')} AS PrerequisiteCourseID
    FROM (SELECT DISTINCT CourseID, PrerequisiteCourseID FROM raw_course_prerequisites))
  WHERE CourseID IS NULL OR PrerequisiteCourseID IS NULL OR CourseID <> PrerequisiteCourseID)""",
    "courses": f"""clean_courses AS (
  SELECT {_final(['CourseID', 'Title', 'Credits', 'Type', 'DepartmentID'], {'CourseID', 'Title', 'Type', 'DepartmentID'})} FROM (
    SELECT *, row_number() OVER (PARTITION BY CourseID ORDER BY _ord) AS _rn FROM (
      SELECT CourseID, {_strip("COALESCE(Title, 'Unknown Title')")} AS Title,
             CASE WHEN Credits = -1 THEN (SELECT median(Credits::DOUBLE) FROM raw_courses WHERE Credits <> -1) ELSE Credits::DOUBLE END AS Credits,
             {_strip("COALESCE(Type, 'Unknown Type')")} AS Type, DepartmentID, _ord
      FROM raw_courses))
  WHERE _rn = 1)""",
    "exam_results": f"""clean_exam_results AS (
  SELECT {_final(['StudentID', 'CourseID', 'ExamType', 'Score', 'MaxScore', 'Date'], {'StudentID', 'CourseID', 'ExamType'})} FROM (
    SELECT DISTINCT {_strip('StudentID')} AS StudentID, {_strip('CourseID')} AS CourseID,
           CASE lower({_strip('ExamType')}) WHEN 'mid' THEN 'Midterm' WHEN 'midterm' THEN 'Midterm' WHEN 'final' THEN 'Final'
                WHEN 'quiz' THEN 'Quiz' WHEN 'assessment' THEN 'Assessment' ELSE 'Unknown' END AS ExamType,
           CASE WHEN Score < 0 THEN 0 ELSE Score END AS Score, MaxScore, {_date('Date')} AS Date
    FROM raw_exam_results))""",
    "faculties": f"""clean_faculties AS (
  SELECT {_final(['FacultyID', 'Name', 'HireDate', 'Specialization', 'DepartmentID'], {'FacultyID', 'Name', 'Specialization', 'DepartmentID'})} FROM (
    SELECT DISTINCT {_strip('FacultyID')} AS FacultyID, {_strip('Name')} AS Name, {_date('HireDate')} AS HireDate,
           {_strip("COALESCE(Specialization, 'Unknown')")} AS Specialization, {_strip('DepartmentID')} AS DepartmentID
    FROM raw_faculties))""",
    "faculty_course_assignments": f"""clean_faculty_course_assignments AS (
  SELECT {_final(['FacultyID', 'CourseID', 'SemesterID', 'Role'], {'FacultyID', 'CourseID', 'SemesterID', 'Role'})} FROM (
    SELECT DISTINCT FacultyID, CourseID, SemesterID,
           CASE WHEN Role IN ('instructor', 'Instructor', 'INSTRUCTOR') THEN 'Instructor'
                WHEN Role IN ('ta', 'TA', 'Teaching Assistant', 'teaching assistant') THEN 'Teaching Assistant'
                ELSE Role END AS Role
    FROM (SELECT {_strip('FacultyID')} AS FacultyID, {_strip('CourseID')} AS CourseID, {_strip('SemesterID')} AS SemesterID,
                 COALESCE({_strip('Role')}, 'Unknown') AS Role FROM raw_faculty_course_assignments)))""",
    "feedback_responses": f"""clean_feedback_responses AS (
  SELECT {_final(['StudentID', 'CourseID', 'FacultyID', 'SemesterID', 'Rating', 'Comments'], {'StudentID', 'CourseID', 'FacultyID', 'SemesterID', 'Comments'})} FROM (
    SELECT DISTINCT * FROM (
      SELECT {_strip('StudentID')} AS StudentID, {_strip('CourseID')} AS CourseID, {_strip('FacultyID')} AS FacultyID,
             {_strip('SemesterID')} AS SemesterID, Rating, {_strip("COALESCE(Comments, 'No Comment')")} AS Comments
      FROM raw_feedback_responses WHERE Rating IS NOT NULL)
    WHERE regexp_full_match(SemesterID, 'SEM\\p{{Nd}}{{1,2}}')))""",
    "semesters": f"""clean_semesters AS (
  SELECT {_tok(_strip('SemesterID'))} AS SemesterID, AcademicYear,
         {_tok("upper(substr(t, 1, 1)) || lower(substr(t, 2))")} AS Term,
         {_date('StartDate')} AS StartDate, {_date('EndDate')} AS EndDate
  FROM (SELECT *, CASE lower({_strip('Term')}) WHEN 'sprng' THEN 'spring' ELSE lower({_strip('Term')}) END AS t FROM raw_semesters))""",
    "student_course_enrollments": f"""clean_student_course_enrollments AS (
  SELECT {_final(['StudentID', 'CourseID', 'SemesterID', 'EnrollmentStatus'], {'StudentID', 'CourseID', 'SemesterID', 'EnrollmentStatus'})} FROM (
    SELECT DISTINCT StudentID, CourseID, SemesterID, COALESCE(EnrollmentStatus, 'Unknown') AS EnrollmentStatus FROM (
      SELECT {_strip('StudentID')} AS StudentID, {_strip('CourseID')} AS CourseID, {_strip('SemesterID')} AS SemesterID,
             {_strip('EnrollmentStatus')} AS EnrollmentStatus FROM raw_student_course_enrollments)
    WHERE regexp_full_match(SemesterID, 'SEM\\p{{Nd}}+')))""",
    "student_dropout_log": f"""clean_student_dropout_log AS (
  SELECT {_final(['StudentID', 'DropoutDate', 'Reason', 'LastSemester'], {'StudentID', 'Reason', 'LastSemester'})} FROM (
    SELECT DISTINCT * FROM (
      SELECT {_strip('StudentID')} AS StudentID, {_date('DropoutDate')} AS DropoutDate,
             {_strip("COALESCE(Reason, 'Unknown')")} AS Reason, {_strip('LastSemester')} AS LastSemester
      FROM raw_student_dropout_log)
    WHERE regexp_full_match(LastSemester, 'SEM\\p{{Nd}}+')))""",
    "students": f"""clean_students AS (
  SELECT {_final(['StudentID', 'Name', 'Gender', 'DOB', 'Nationality', 'AdmissionDate', 'DepartmentID'], {'StudentID', 'Name', 'Gender', 'Nationality', 'DepartmentID'})} FROM (
    SELECT DISTINCT {_strip('StudentID')} AS StudentID, {_strip('Name')} AS Name,
           CASE {_strip('Gender')} WHEN 'F' THEN 'Female' WHEN 'Female' THEN 'Female' WHEN 'M' THEN 'Male' WHEN 'Male' THEN 'Male'
                WHEN 'O' THEN 'Other' WHEN 'Other' THEN 'Other' ELSE 'Unknown' END AS Gender,
           {_date('DOB', '%d/%m/%Y')} AS DOB, {_strip('Nationality')} AS Nationality,
           {_date('AdmissionDate')} AS AdmissionDate, {_strip('DepartmentID')} AS DepartmentID
    FROM raw_students))""",
}


def with_clean(tables: list[str], body: str, extra: str = "") -> str:
    """A statement whose WITH clause defines raw_<t> and clean_<t> for ``tables``."""
    ctes = [_raw(t) for t in tables] + [_CLEAN[t] for t in tables]
    if extra:
        ctes.append(extra)
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _clean_query(table: str) -> str:
    return with_clean([table], f"SELECT * FROM clean_{table}")


_ATT = "upper(" + _strip("Status") + ") IN ('PRESENT', 'LATE')"

_DATE_KEYS = """date_keys AS (
  SELECT row_number() OVER (ORDER BY d) AS DateID, d FROM (SELECT DISTINCT AdmissionDate AS d FROM clean_students WHERE AdmissionDate IS NOT NULL))"""

_BASE = _DATE_KEYS + """,
base AS (
  SELECT e.StudentID, e.CourseID, e.SemesterID, a.FacultyID, k.DateID
  FROM clean_student_course_enrollments e
  JOIN clean_faculty_course_assignments a ON e.CourseID IS NOT DISTINCT FROM a.CourseID AND e.SemesterID IS NOT DISTINCT FROM a.SemesterID
  JOIN clean_students s ON e.StudentID IS NOT DISTINCT FROM s.StudentID
  LEFT JOIN date_keys k ON s.AdmissionDate = k.d)"""

_STAR_TABLES = [
    "semesters", "students", "student_course_enrollments", "faculty_course_assignments", "attendance_records",
    "exam_results", "feedback_responses", "student_dropout_log",
]

_FACT = _BASE + f""",
exam_avg AS (
  SELECT StudentID, CourseID,
         CASE WHEN StudentID IS NOT NULL AND CourseID IS NOT NULL THEN avg(Score) OVER (PARTITION BY StudentID, CourseID) END AS ExamScoreAvg
  FROM clean_exam_results),
att_rate AS (
  SELECT StudentID, CourseID, sum(CASE WHEN {_ATT} THEN 1 ELSE 0 END)::DOUBLE / nullif(count(Status), 0) AS AttendanceRate
  FROM clean_attendance_records WHERE StudentID IS NOT NULL AND CourseID IS NOT NULL GROUP BY StudentID, CourseID),
fb_dev AS (
  SELECT StudentID, CourseID, CASE WHEN CourseID IS NOT NULL THEN Rating - avg(Rating) OVER (PARTITION BY CourseID) END AS FeedbackDeviation
  FROM clean_feedback_responses),
fact_rows AS (
  SELECT b.StudentID, b.CourseID, b.FacultyID, b.SemesterID, b.DateID,
         COALESCE(x.ExamScoreAvg, 0.0) AS ExamScoreAvg, r.AttendanceRate, f.FeedbackDeviation,
         CASE WHEN d.DropoutDate > t.EndDate THEN 1 ELSE 0 END AS DropoutFlag
  FROM base b
  LEFT JOIN exam_avg x ON b.StudentID IS NOT DISTINCT FROM x.StudentID AND b.CourseID IS NOT DISTINCT FROM x.CourseID
  LEFT JOIN att_rate r ON b.StudentID IS NOT DISTINCT FROM r.StudentID AND b.CourseID IS NOT DISTINCT FROM r.CourseID
  LEFT JOIN fb_dev f ON b.StudentID IS NOT DISTINCT FROM f.StudentID AND b.CourseID IS NOT DISTINCT FROM f.CourseID
  LEFT JOIN clean_student_dropout_log d ON b.StudentID IS NOT DISTINCT FROM d.StudentID
  LEFT JOIN clean_semesters t ON b.SemesterID IS NOT DISTINCT FROM t.SemesterID),
fact AS (
  SELECT row_number() OVER (ORDER BY StudentID NULLS LAST, CourseID NULLS LAST, FacultyID NULLS LAST, SemesterID NULLS LAST,
         DateID NULLS LAST, ExamScoreAvg NULLS LAST, AttendanceRate NULLS LAST, FeedbackDeviation NULLS LAST, DropoutFlag NULLS LAST) AS FactID, *
  FROM fact_rows)"""

QUERIES: dict[str, str] = {}

for _t in _CLEAN:
    QUERIES[f"clean_{_t}"] = _clean_query(_t)

ATTENDANCE_RATE = with_clean(
    ["attendance_records"],
    f"""SELECT StudentID, CourseID, sum(CASE WHEN {_ATT} THEN 1 ELSE 0 END)::DOUBLE / nullif(count(Status), 0) AS AttendanceRate
FROM clean_attendance_records WHERE StudentID IS NOT NULL AND CourseID IS NOT NULL GROUP BY StudentID, CourseID""",
)

EXAM_SCORE_AVG = with_clean(
    ["exam_results"],
    """SELECT StudentID, CourseID,
       CASE WHEN StudentID IS NOT NULL AND CourseID IS NOT NULL THEN avg(Score) OVER (PARTITION BY StudentID, CourseID) END AS ExamScoreAvg
FROM clean_exam_results""",
)

FEEDBACK_DEVIATION = with_clean(
    ["feedback_responses"],
    """SELECT StudentID, CourseID, CASE WHEN CourseID IS NOT NULL THEN Rating - avg(Rating) OVER (PARTITION BY CourseID) END AS FeedbackDeviation
FROM clean_feedback_responses""",
)

DIM_DATE = with_clean(
    ["students"],
    "SELECT DateID, day(d) AS AdmissionDay, month(d) AS AdmissionMonth, year(d) AS AdmissionYear FROM date_keys",
    _DATE_KEYS,
)

DIM_STUDENTS = with_clean(["students"], "SELECT StudentID, Name, Gender, DOB, Nationality FROM clean_students")
DIM_COURSES = with_clean(["courses"], "SELECT CourseID, Title, Credits, Type FROM clean_courses")
DIM_FACULTY = with_clean(["faculties"], "SELECT FacultyID, Name, HireDate, Specialization FROM clean_faculties")
DIM_SEMESTERS = with_clean(["semesters"], "SELECT * FROM clean_semesters")

ENGAGEMENT_BASE = with_clean(
    ["students", "student_course_enrollments", "faculty_course_assignments"],
    "SELECT StudentID, CourseID, SemesterID, FacultyID, DateID FROM base",
    _BASE,
)

FACT_ACADEMIC_ENGAGEMENT = with_clean(_STAR_TABLES, "SELECT * FROM fact", _FACT)

FACT_EXPORT_TEXT = with_clean(
    _STAR_TABLES,
    """SELECT FactID, StudentID, CourseID, FacultyID, SemesterID, DateID, ExamScoreAvg,
       COALESCE(CAST(AttendanceRate AS VARCHAR), 'Data Unrecorded') AS AttendanceRate,
       COALESCE(CAST(FeedbackDeviation AS VARCHAR), 'Data Unrecorded') AS FeedbackDeviation, DropoutFlag
FROM fact""",
    _FACT,
)

FACT_COURSE_TERM_ROLLUP = with_clean(
    _STAR_TABLES,
    """SELECT CourseID, SemesterID, count(*) AS fact_rows, count(DISTINCT StudentID) AS students, count(DISTINCT FacultyID) AS faculty,
       avg(ExamScoreAvg) AS mean_exam_score_avg, CAST(sum(DropoutFlag) AS BIGINT) AS flagged_rows,
       count(AttendanceRate) AS recorded_attendance_rows
FROM fact GROUP BY CourseID, SemesterID""",
    _FACT,
)

TOLERANT_CSV_LOAD = with_clean(
    _STAR_TABLES,
    """SELECT count(*) FILTER (WHERE AttendanceRate IS NOT NULL AND FeedbackDeviation IS NOT NULL) AS loaded,
       count(*) FILTER (WHERE AttendanceRate IS NULL OR FeedbackDeviation IS NULL) AS rejected
FROM fact""",
    _FACT,
)

RETENTION_CURVES = with_clean(
    ["students", "student_dropout_log", "semesters"],
    """SELECT r.admission_year, r.days, r.at_risk, r.withdrawals,
       (SELECT product(1 - p.withdrawals / p.at_risk) FROM risk p WHERE p.admission_year = r.admission_year AND p.days <= r.days) AS retained_share
FROM risk r""",
    """observed AS (
  SELECT a.StudentID, a.admitted, min(d.DropoutDate) AS gone, (SELECT max(EndDate) FROM clean_semesters) AS stop
  FROM (SELECT StudentID, min(AdmissionDate) AS admitted FROM clean_students WHERE StudentID IS NOT NULL GROUP BY StudentID) a
  LEFT JOIN clean_student_dropout_log d ON d.StudentID = a.StudentID AND d.DropoutDate >= a.admitted AND d.DropoutDate <= (SELECT max(EndDate) FROM clean_semesters)
  WHERE a.admitted <= (SELECT max(EndDate) FROM clean_semesters) GROUP BY ALL),
spans AS (SELECT CAST(year(admitted) AS INTEGER) AS admission_year, CAST(coalesce(gone, stop) - admitted AS INTEGER) AS days, gone FROM observed),
risk AS (
  SELECT d.admission_year, d.days, count(*) AS at_risk, count(*) FILTER (WHERE s.gone IS NOT NULL AND s.days = d.days) AS withdrawals
  FROM (SELECT DISTINCT admission_year, days FROM spans WHERE gone IS NOT NULL) d
  JOIN spans s ON s.admission_year = d.admission_year AND s.days >= d.days GROUP BY ALL)""",
)

EXAM_FEATURES_AS_OF = with_clean(
    ["exam_results", "attendance_records"],
    """SELECT x.StudentID, x.CourseID, x.ExamType, x.Date, x.Score, coalesce(s.sessions, 0) AS sessions, s.attended_share,
       CAST(x.Date - s.latest AS INTEGER) AS days_since_session, coalesce(e.earlier, 0) AS earlier_exams, e.mean AS earlier_mean_score
FROM clean_exam_results x
LEFT JOIN (
  SELECT k.StudentID, k.CourseID, k.Date, count(*) AS sessions, max(a.Date) AS latest,
         count(*) FILTER (WHERE a.Status IN ('PRESENT', 'LATE')) / nullif(count(a.Status), 0) AS attended_share
  FROM (SELECT DISTINCT StudentID, CourseID, Date FROM clean_exam_results) k
  JOIN clean_attendance_records a ON a.StudentID = k.StudentID AND a.CourseID = k.CourseID AND a.Date < k.Date GROUP BY ALL
) s ON s.StudentID = x.StudentID AND s.CourseID = x.CourseID AND s.Date = x.Date
LEFT JOIN (
  SELECT k.StudentID, k.Date, count(*) AS earlier, avg(p.Score) AS mean
  FROM (SELECT DISTINCT StudentID, Date FROM clean_exam_results) k
  JOIN clean_exam_results p ON p.StudentID = k.StudentID AND p.Date < k.Date AND p.Score IS NOT NULL GROUP BY ALL
) e ON e.StudentID = x.StudentID AND e.Date = x.Date""",
)

_STAR_COUNTS = """SELECT 'dim_students' AS table_name, (SELECT count(*) FROM clean_students) AS row_count
UNION ALL SELECT 'dim_courses', (SELECT count(*) FROM clean_courses)
UNION ALL SELECT 'dim_faculty', (SELECT count(*) FROM clean_faculties)
UNION ALL SELECT 'dim_semesters', (SELECT count(*) FROM clean_semesters)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM date_keys)
UNION ALL SELECT 'fact_academic_engagement', (SELECT count(*) FROM fact)"""

BUILD_STAR_SCHEMA = with_clean(_STAR_TABLES + ["courses", "faculties"], _STAR_COUNTS, _FACT)

PUBLISH_STAR_SCHEMA = with_clean(
    _STAR_TABLES + ["courses", "faculties"],
    f"""SELECT table_name, CAST(CASE table_name WHEN 'dim_students' THEN 1 WHEN 'dim_courses' THEN 2 WHEN 'dim_faculty' THEN 3
       WHEN 'dim_semesters' THEN 4 WHEN 'dim_date' THEN 5 ELSE 6 END AS INTEGER) AS load_order, row_count AS loaded, CAST(0 AS BIGINT) AS rejected
FROM ({_STAR_COUNTS})""",
    _FACT,
)

QUERIES.update(
    {
        "attendance_rate": ATTENDANCE_RATE,
        "exam_score_avg": EXAM_SCORE_AVG,
        "feedback_deviation": FEEDBACK_DEVIATION,
        "dim_date": DIM_DATE,
        "dim_students": DIM_STUDENTS,
        "dim_courses": DIM_COURSES,
        "dim_faculty": DIM_FACULTY,
        "dim_semesters": DIM_SEMESTERS,
        "engagement_base": ENGAGEMENT_BASE,
        "fact_academic_engagement": FACT_ACADEMIC_ENGAGEMENT,
        "fact_export_text": FACT_EXPORT_TEXT,
        "fact_course_term_rollup": FACT_COURSE_TERM_ROLLUP,
        "tolerant_csv_load": TOLERANT_CSV_LOAD,
        "build_star_schema": BUILD_STAR_SCHEMA,
        "publish_star_schema": PUBLISH_STAR_SCHEMA,
        "warehouse_refresh": PUBLISH_STAR_SCHEMA,
        "retention_curves": RETENTION_CURVES,
        "exam_features_as_of": EXAM_FEATURES_AS_OF,
    }
)


# ---------------------------------------------------------------- layers and quality

def _cols(table: str) -> list[tuple[str, bool]]:
    out = []
    for spec in _RAW_COLUMNS[table]:
        name, _, kind = spec.partition(":")
        out.append((name, not kind))
    return out


_ALL = list(_RAW_COLUMNS)

INGEST_RAW_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST(COALESCE(sum("
    + " + ".join(f"CASE WHEN {(_tok(c) if text else c)} IS NULL THEN 1 ELSE 0 END" for c, text in _cols(t))
    + f"), 0) AS BIGINT) AS null_cells FROM {t}"
    for t in _ALL
)

CLEAN_ALL_TABLES = with_clean(
    _ALL,
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS raw_rows, (SELECT count(*) FROM clean_{t}) AS clean_rows"
        for t in _ALL
    ),
)

EXPORT_CLEAN_LAYER_CSV = with_clean(
    _ALL,
    "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, (SELECT count(*) FROM clean_{t}) AS rows_written" for t in _ALL),
)

_WS_CLASS = "[" + "".join(ch for ch in WHITESPACE).replace("'", "''") + "]"


def _profile(table: str) -> str:
    parts = []
    for c, text in _cols(table):
        missing = f"({c} IS NULL OR {c} IN {_TOKENS})" if text else f"{c} IS NULL"
        padded = (
            f"count(*) FILTER (WHERE NOT {missing} AND regexp_matches({c}, '^{_WS_CLASS}|{_WS_CLASS}$'))"
            if text else "CAST(0 AS BIGINT)"
        )
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {missing}) AS missing, "
            f"{padded} AS padded, count(DISTINCT CASE WHEN NOT {missing} THEN {c} END) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


RAW_QUALITY_PROFILE = "\nUNION ALL\n".join(_profile(t) for t in _ALL)

_SEM_OK = "regexp_full_match({c}, 'SEM\\p{{Nd}}+')"
_SHORT_SEM_OK = "regexp_full_match({c}, 'SEM\\p{{Nd}}{{1,2}}')"

_REJECTS = f"""
SELECT 'attendance_records' AS table_name, 'missing_status' AS reason, (SELECT count(*) FROM raw_attendance_records WHERE Status IS NULL) AS rows
UNION ALL SELECT 'attendance_records', 'repeated_key', (SELECT count(*) FROM raw_attendance_records WHERE Status IS NOT NULL) - (SELECT count(*) FROM clean_attendance_records)
UNION ALL SELECT 'classrooms', 'zero_capacity', (SELECT count(*) FROM raw_classrooms WHERE Capacity = 0)
UNION ALL SELECT 'classrooms', 'duplicate_row', (SELECT count(*) FROM cls0) - (SELECT count(*) FROM clean_classrooms)
UNION ALL SELECT 'course_prerequisites', 'duplicate_row', (SELECT count(*) FROM raw_course_prerequisites) - (SELECT count(*) FROM (SELECT DISTINCT CourseID, PrerequisiteCourseID FROM raw_course_prerequisites))
UNION ALL SELECT 'course_prerequisites', 'self_reference', (SELECT count(*) FROM (SELECT DISTINCT CourseID, PrerequisiteCourseID FROM raw_course_prerequisites)) - (SELECT count(*) FROM clean_course_prerequisites)
UNION ALL SELECT 'courses', 'repeated_key', (SELECT count(*) FROM raw_courses) - (SELECT count(*) FROM clean_courses)
UNION ALL SELECT 'feedback_responses', 'missing_rating', (SELECT count(*) FROM raw_feedback_responses WHERE Rating IS NULL)
UNION ALL SELECT 'feedback_responses', 'invalid_semester', (SELECT count(*) FROM raw_feedback_responses WHERE Rating IS NOT NULL AND NOT COALESCE({_SHORT_SEM_OK.format(c=_strip('SemesterID'))}, false))
UNION ALL SELECT 'feedback_responses', 'duplicate_row', (SELECT count(*) FROM raw_feedback_responses WHERE Rating IS NOT NULL AND COALESCE({_SHORT_SEM_OK.format(c=_strip('SemesterID'))}, false)) - (SELECT count(*) FROM clean_feedback_responses)
UNION ALL SELECT 'student_course_enrollments', 'invalid_semester', (SELECT count(*) FROM raw_student_course_enrollments WHERE NOT COALESCE({_SEM_OK.format(c=_strip('SemesterID'))}, false))
UNION ALL SELECT 'student_course_enrollments', 'duplicate_row', (SELECT count(*) FROM raw_student_course_enrollments WHERE COALESCE({_SEM_OK.format(c=_strip('SemesterID'))}, false)) - (SELECT count(*) FROM clean_student_course_enrollments)
UNION ALL SELECT 'student_dropout_log', 'invalid_semester', (SELECT count(*) FROM raw_student_dropout_log WHERE NOT COALESCE({_SEM_OK.format(c=_strip('LastSemester'))}, false))
UNION ALL SELECT 'student_dropout_log', 'duplicate_row', (SELECT count(*) FROM raw_student_dropout_log WHERE COALESCE({_SEM_OK.format(c=_strip('LastSemester'))}, false)) - (SELECT count(*) FROM clean_student_dropout_log)
UNION ALL SELECT 'exam_results', 'duplicate_row', (SELECT count(*) FROM raw_exam_results) - (SELECT count(*) FROM clean_exam_results)
UNION ALL SELECT 'faculties', 'duplicate_row', (SELECT count(*) FROM raw_faculties) - (SELECT count(*) FROM clean_faculties)
UNION ALL SELECT 'faculty_course_assignments', 'duplicate_row', (SELECT count(*) FROM raw_faculty_course_assignments) - (SELECT count(*) FROM clean_faculty_course_assignments)
UNION ALL SELECT 'students', 'duplicate_row', (SELECT count(*) FROM raw_students) - (SELECT count(*) FROM clean_students)"""

REJECTED_ROWS_REPORT = with_clean(
    [t for t in _ALL if t != "semesters"], f"SELECT * FROM ({_REJECTS}) WHERE rows >= 1"
)

_REFS = [
    ("student_course_enrollments", "StudentID", "students", "StudentID"),
    ("student_course_enrollments", "CourseID", "courses", "CourseID"),
    ("student_course_enrollments", "SemesterID", "semesters", "SemesterID"),
    ("faculty_course_assignments", "FacultyID", "faculties", "FacultyID"),
    ("faculty_course_assignments", "CourseID", "courses", "CourseID"),
    ("faculty_course_assignments", "SemesterID", "semesters", "SemesterID"),
    ("attendance_records", "StudentID", "students", "StudentID"),
    ("attendance_records", "CourseID", "courses", "CourseID"),
    ("exam_results", "StudentID", "students", "StudentID"),
    ("exam_results", "CourseID", "courses", "CourseID"),
    ("feedback_responses", "StudentID", "students", "StudentID"),
    ("feedback_responses", "CourseID", "courses", "CourseID"),
    ("feedback_responses", "FacultyID", "faculties", "FacultyID"),
    ("feedback_responses", "SemesterID", "semesters", "SemesterID"),
    ("student_dropout_log", "StudentID", "students", "StudentID"),
    ("student_dropout_log", "LastSemester", "semesters", "SemesterID"),
]

ORPHAN_REFERENCE_REPORT = with_clean(
    ["students", "courses", "faculties", "semesters", "student_course_enrollments", "faculty_course_assignments",
     "attendance_records", "exam_results", "feedback_responses", "student_dropout_log"],
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS orphan_rows, count(DISTINCT {c}) AS orphan_values "
        f"FROM clean_{t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {kc} FROM clean_{kt} WHERE {kc} IS NOT NULL)"
        for t, c, kt, kc in _REFS
    ),
)

_DIM_KEYS = [("students", "StudentID"), ("faculties", "FacultyID"), ("courses", "CourseID"), ("classrooms", "RoomID"), ("semesters", "SemesterID")]
_CLEAN_COLS = {
    "students": ["StudentID", "Name", "Gender", "DOB", "Nationality", "AdmissionDate", "DepartmentID"],
    "faculties": ["FacultyID", "Name", "HireDate", "Specialization", "DepartmentID"],
    "courses": ["CourseID", "Title", "Credits", "Type", "DepartmentID"],
    "classrooms": ["RoomID", "BuildingName", "Capacity", "ResourceType"],
    "semesters": ["SemesterID", "AcademicYear", "Term", "StartDate", "EndDate"],
}

DUPLICATE_DIMENSION_KEYS = with_clean(
    [t for t, _ in _DIM_KEYS],
    "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS rows, count(DISTINCT ({', '.join(_CLEAN_COLS[t])})) AS distinct_rows "
        f"FROM clean_{t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) >= 2"
        for t, k in _DIM_KEYS
    ),
)

# ---------------------------------------------------------------- reports

ADMISSION_COHORT_SUMMARY = with_clean(
    ["students", "student_course_enrollments", "student_dropout_log"],
    """SELECT year(AdmissionDate) AS AdmissionYear, count(DISTINCT StudentID) AS students,
       count(DISTINCT StudentID) FILTER (WHERE StudentID IN (SELECT StudentID FROM clean_student_course_enrollments)) AS enrolled,
       count(DISTINCT StudentID) FILTER (WHERE StudentID IN (SELECT StudentID FROM clean_student_dropout_log)) AS withdrawn
FROM clean_students WHERE AdmissionDate IS NOT NULL GROUP BY 1""",
)

STUDENT_TERM_CREDIT_LOAD = with_clean(
    ["student_course_enrollments", "courses"],
    """SELECT p.StudentID, p.SemesterID, count(p.CourseID) AS courses, COALESCE(sum(c.Credits), 0.0) AS credits,
       count(*) FILTER (WHERE p.CourseID IS NOT NULL AND c.CourseID IS NULL) AS unknown_courses
FROM (SELECT DISTINCT StudentID, SemesterID, CourseID FROM clean_student_course_enrollments WHERE StudentID IS NOT NULL AND SemesterID IS NOT NULL) p
LEFT JOIN clean_courses c ON p.CourseID = c.CourseID
GROUP BY p.StudentID, p.SemesterID""",
)

STUDENT_ACTIVITY_PROFILE = with_clean(
    ["students", "student_course_enrollments", "exam_results", "attendance_records", "feedback_responses", "student_dropout_log"],
    """SELECT s.StudentID,
       (SELECT count(*) FROM clean_student_course_enrollments x WHERE x.StudentID = s.StudentID) AS enrollments,
       (SELECT count(*) FROM clean_exam_results x WHERE x.StudentID = s.StudentID) AS exams,
       (SELECT count(*) FROM clean_attendance_records x WHERE x.StudentID = s.StudentID) AS sessions,
       (SELECT count(*) FROM clean_feedback_responses x WHERE x.StudentID = s.StudentID) AS responses,
       (SELECT count(*) FROM clean_student_dropout_log x WHERE x.StudentID = s.StudentID) AS withdrawals
FROM (SELECT DISTINCT StudentID FROM clean_students WHERE StudentID IS NOT NULL) s""",
)

ROOM_CAPACITY_BY_TYPE = with_clean(
    ["classrooms"],
    """SELECT ResourceType, count(DISTINCT RoomID) AS rooms, CAST(sum(Capacity) AS BIGINT) AS total_capacity, avg(Capacity) AS mean_capacity
FROM clean_classrooms GROUP BY ResourceType""",
)

EXAM_SCORE_ANOMALIES = with_clean(
    ["exam_results"],
    """SELECT *, CASE WHEN MaxScore = 0 THEN 'zero_max' ELSE 'above_max' END AS anomaly FROM clean_exam_results
WHERE Score IS NOT NULL AND MaxScore IS NOT NULL AND (MaxScore = 0 OR Score > MaxScore)""",
)

COURSE_ATTENDANCE_SUMMARY = with_clean(
    ["attendance_records"],
    f"""SELECT CourseID, count(DISTINCT StudentID) AS students, count(*) AS sessions, count(*) FILTER (WHERE {_ATT}) AS attended,
       (count(*) FILTER (WHERE {_ATT}))::DOUBLE / count(*) AS attendance_share
FROM clean_attendance_records WHERE CourseID IS NOT NULL GROUP BY CourseID""",
)

STUDENT_COURSE_SCORECARD = with_clean(
    ["exam_results", "attendance_records", "feedback_responses"],
    f"""SELECT k.StudentID, k.CourseID, COALESCE(e.n, 0) AS exams, e.mean_score, a.rate AS attendance_rate,
       COALESCE(f.n, 0) AS responses, f.mean_rating
FROM (SELECT StudentID, CourseID FROM clean_exam_results UNION SELECT StudentID, CourseID FROM clean_attendance_records
      UNION SELECT StudentID, CourseID FROM clean_feedback_responses) k
LEFT JOIN (SELECT StudentID, CourseID, count(*) AS n, avg(Score) AS mean_score FROM clean_exam_results GROUP BY 1, 2) e
  ON k.StudentID = e.StudentID AND k.CourseID = e.CourseID
LEFT JOIN (SELECT StudentID, CourseID, (count(*) FILTER (WHERE {_ATT}))::DOUBLE / nullif(count(Status), 0) AS rate FROM clean_attendance_records GROUP BY 1, 2) a
  ON k.StudentID = a.StudentID AND k.CourseID = a.CourseID
LEFT JOIN (SELECT StudentID, CourseID, count(*) AS n, avg(Rating) AS mean_rating FROM clean_feedback_responses GROUP BY 1, 2) f
  ON k.StudentID = f.StudentID AND k.CourseID = f.CourseID
WHERE k.StudentID IS NOT NULL AND k.CourseID IS NOT NULL""",
)

FACULTY_FEEDBACK_SUMMARY = with_clean(
    ["feedback_responses"],
    """SELECT FacultyID, count(*) AS responses, count(DISTINCT CourseID) AS courses, avg(Rating) AS mean_rating,
       count(*) FILTER (WHERE Rating <= 2) AS low_ratings
FROM clean_feedback_responses WHERE FacultyID IS NOT NULL GROUP BY FacultyID""",
)

COURSE_FEEDBACK_SUMMARY = with_clean(
    ["feedback_responses"],
    """SELECT CourseID, count(*) AS responses, avg(Rating) AS mean_rating, min(Rating) AS min_rating, max(Rating) AS max_rating,
       count(*) FILTER (WHERE Rating < 1 OR Rating > 5) AS out_of_scale
FROM clean_feedback_responses WHERE CourseID IS NOT NULL GROUP BY CourseID""",
)

SEMESTER_ENROLLMENT_COUNTS = with_clean(
    ["student_course_enrollments"],
    """SELECT SemesterID, EnrollmentStatus, count(*) AS enrollments, count(DISTINCT StudentID) AS students
FROM clean_student_course_enrollments GROUP BY SemesterID, EnrollmentStatus""",
)

SEMESTER_DROPOUT_SHARE = with_clean(
    ["semesters", "student_course_enrollments", "student_dropout_log"],
    """SELECT t.SemesterID, count(DISTINCT e.StudentID) AS enrolled_students,
       count(DISTINCT e.StudentID) FILTER (WHERE EXISTS (SELECT 1 FROM clean_student_dropout_log d
           WHERE d.StudentID = e.StudentID AND d.DropoutDate > t.EndDate)) AS withdrawn_after_end,
       (count(DISTINCT e.StudentID) FILTER (WHERE EXISTS (SELECT 1 FROM clean_student_dropout_log d
           WHERE d.StudentID = e.StudentID AND d.DropoutDate > t.EndDate)))::DOUBLE / nullif(count(DISTINCT e.StudentID), 0) AS withdrawn_share
FROM (SELECT SemesterID, min(EndDate) AS EndDate FROM clean_semesters GROUP BY SemesterID) t
LEFT JOIN clean_student_course_enrollments e ON e.SemesterID = t.SemesterID
GROUP BY t.SemesterID""",
)

DROPOUT_REASONS_BY_SEMESTER = with_clean(
    ["student_dropout_log"],
    """SELECT LastSemester, Reason, count(*) AS entries, count(DISTINCT StudentID) AS students
FROM clean_student_dropout_log GROUP BY LastSemester, Reason""",
)

EXAM_TYPE_SCORE_STATS = with_clean(
    ["exam_results"],
    """SELECT ExamType, count(*) AS exams, avg(Score) AS mean_score, min(Score) AS min_score, max(Score) AS max_score,
       count(*) FILTER (WHERE Score > MaxScore) AS above_max
FROM clean_exam_results GROUP BY ExamType""",
)

AT_RISK_STUDENTS = with_clean(
    ["attendance_records", "exam_results"],
    f"""SELECT a.StudentID, a.sessions, a.attended_share, e.exams, e.mean_score
FROM (SELECT StudentID, count(*) AS sessions, (count(*) FILTER (WHERE {_ATT}))::DOUBLE / count(*) AS attended_share
      FROM clean_attendance_records WHERE StudentID IS NOT NULL GROUP BY StudentID) a
JOIN (SELECT StudentID, count(*) AS exams, avg(Score) AS mean_score FROM clean_exam_results WHERE StudentID IS NOT NULL GROUP BY StudentID) e
  ON a.StudentID = e.StudentID
WHERE e.mean_score IS NOT NULL AND a.attended_share < 0.6 AND e.mean_score < 50""",
)

FACULTY_TEACHING_LOAD = with_clean(
    ["faculty_course_assignments"],
    """SELECT FacultyID, SemesterID, count(DISTINCT CourseID) AS courses,
       count(DISTINCT CourseID) FILTER (WHERE Role = 'Instructor') AS instructor_courses,
       count(DISTINCT CourseID) FILTER (WHERE Role = 'Teaching Assistant') AS assistant_courses
FROM clean_faculty_course_assignments GROUP BY FacultyID, SemesterID""",
)

COURSE_TERM_FANOUT = with_clean(
    ["student_course_enrollments", "faculty_course_assignments"],
    """SELECT e.CourseID, e.SemesterID, e.n AS enrollments, a.n AS assignments, e.n * a.n AS pairs
FROM (SELECT CourseID, SemesterID, count(*) AS n FROM clean_student_course_enrollments GROUP BY 1, 2) e
JOIN (SELECT CourseID, SemesterID, count(*) AS n FROM clean_faculty_course_assignments GROUP BY 1, 2) a
  ON e.CourseID IS NOT DISTINCT FROM a.CourseID AND e.SemesterID IS NOT DISTINCT FROM a.SemesterID""",
)

MONTHLY_COURSE_ATTENDANCE = with_clean(
    ["attendance_records"],
    f"""SELECT CourseID, CAST(date_trunc('month', Date) AS DATE) AS month, count(*) AS sessions,
       count(*) FILTER (WHERE {_ATT}) AS attended, (count(*) FILTER (WHERE {_ATT}))::DOUBLE / count(*) AS attendance_share
FROM clean_attendance_records WHERE CourseID IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2""",
)

TOP_COURSES_BY_SESSIONS = with_clean(
    ["attendance_records"],
    """SELECT CAST(row_number() OVER (ORDER BY sessions DESC, CourseID) AS INTEGER) AS rank, CourseID, sessions
FROM (SELECT CourseID, count(*) AS sessions FROM clean_attendance_records WHERE CourseID IS NOT NULL GROUP BY CourseID)
QUALIFY rank <= 10""",
)

ATTENDANCE_STREAKS = with_clean(
    ["attendance_records"],
    f"""SELECT StudentID, CourseID, count(*) AS session_days, COALESCE(max(run) FILTER (WHERE hit = 1), 0) AS longest_streak, max(Date) AS last_date
FROM (
  SELECT *, count(*) OVER (PARTITION BY StudentID, CourseID, hit, grp) AS run FROM (
    SELECT *, row_number() OVER (PARTITION BY StudentID, CourseID ORDER BY Date)
              - row_number() OVER (PARTITION BY StudentID, CourseID, hit ORDER BY Date) AS grp
    FROM (SELECT StudentID, CourseID, Date, max(CASE WHEN {_ATT} THEN 1 ELSE 0 END) AS hit
          FROM clean_attendance_records WHERE StudentID IS NOT NULL AND CourseID IS NOT NULL AND Date IS NOT NULL GROUP BY 1, 2, 3)))
GROUP BY StudentID, CourseID""",
)

# ---------------------------------------------------------------- prerequisite graph

_EDGES = """edges AS (
  SELECT DISTINCT CourseID AS src, PrerequisiteCourseID AS dst FROM clean_course_prerequisites
  WHERE CourseID IS NOT NULL AND PrerequisiteCourseID IS NOT NULL AND CourseID <> PrerequisiteCourseID),
nodes AS (SELECT src AS node FROM edges UNION SELECT dst FROM edges),
reach AS (SELECT * FROM (WITH RECURSIVE r(src, dst, depth) AS (
    SELECT src, dst, 1 FROM edges
    UNION SELECT r.src, e.dst, r.depth + 1 FROM r JOIN edges e ON r.dst = e.src WHERE r.depth < (SELECT count(*) FROM nodes))
  SELECT src, dst, min(depth) AS depth FROM r GROUP BY src, dst))"""

PREREQUISITE_CLOSURE = with_clean(
    ["course_prerequisites"],
    "SELECT src AS CourseID, dst AS AncestorCourseID, CAST(depth AS INTEGER) AS min_depth FROM reach",
    _EDGES,
)

PREREQUISITE_CYCLES = with_clean(
    ["course_prerequisites"],
    "SELECT src AS CourseID, CAST(depth AS INTEGER) AS cycle_length FROM reach WHERE src = dst",
    _EDGES,
)

COURSE_PREREQUISITE_DEPTH = with_clean(
    ["course_prerequisites"],
    """SELECT n.node AS CourseID, CAST(CASE WHEN n.node IN (SELECT node FROM bad) THEN NULL ELSE COALESCE(p.len, 0) END AS INTEGER) AS depth
FROM nodes n LEFT JOIN (SELECT src, max(len) AS len FROM paths GROUP BY src) p ON n.node = p.src""",
    _EDGES + """,
bad AS (SELECT src AS node FROM reach WHERE dst IN (SELECT src FROM reach WHERE src = dst) UNION SELECT src FROM reach WHERE src = dst),
good_edges AS (SELECT * FROM edges WHERE src NOT IN (SELECT node FROM bad)),
paths AS (SELECT * FROM (WITH RECURSIVE q(src, dst, len) AS (
    SELECT src, dst, 1 FROM good_edges
    UNION SELECT q.src, e.dst, q.len + 1 FROM q JOIN good_edges e ON q.dst = e.src)
  SELECT * FROM q))""",
)

PREREQUISITE_COMPONENTS = with_clean(
    ["course_prerequisites"],
    """SELECT node AS CourseID, component, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT a AS node, min(b) AS component FROM conn GROUP BY a)""",
    _EDGES + """,
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges UNION SELECT node, node FROM nodes),
conn AS (SELECT * FROM (WITH RECURSIVE c(a, b) AS (
    SELECT a, b FROM und UNION SELECT c.a, u.b FROM c JOIN und u ON c.b = u.a)
  SELECT * FROM c))""",
)

PREREQUISITE_GAPS = with_clean(
    ["student_course_enrollments", "course_prerequisites", "semesters"],
    """SELECT DISTINCT e.StudentID, e.CourseID, e.SemesterID, p.PrerequisiteCourseID
FROM clean_student_course_enrollments e
JOIN (SELECT DISTINCT SemesterID, StartDate FROM clean_semesters WHERE StartDate IS NOT NULL) s ON e.SemesterID = s.SemesterID
JOIN (SELECT DISTINCT CourseID, PrerequisiteCourseID FROM clean_course_prerequisites
      WHERE CourseID IS NOT NULL AND PrerequisiteCourseID IS NOT NULL AND CourseID <> PrerequisiteCourseID) p ON e.CourseID = p.CourseID
WHERE NOT EXISTS (
  SELECT 1 FROM clean_student_course_enrollments e2 JOIN clean_semesters s2 ON e2.SemesterID = s2.SemesterID
  WHERE e2.StudentID = e.StudentID AND e2.CourseID = p.PrerequisiteCourseID AND s2.StartDate < s.StartDate)""",
)

QUERIES.update(
    {
        "ingest_raw_tables": INGEST_RAW_TABLES,
        "clean_all_tables": CLEAN_ALL_TABLES,
        "export_clean_layer_csv": EXPORT_CLEAN_LAYER_CSV,
        "raw_quality_profile": RAW_QUALITY_PROFILE,
        "rejected_rows_report": REJECTED_ROWS_REPORT,
        "orphan_reference_report": ORPHAN_REFERENCE_REPORT,
        "duplicate_dimension_keys": DUPLICATE_DIMENSION_KEYS,
        "admission_cohort_summary": ADMISSION_COHORT_SUMMARY,
        "student_term_credit_load": STUDENT_TERM_CREDIT_LOAD,
        "student_activity_profile": STUDENT_ACTIVITY_PROFILE,
        "room_capacity_by_type": ROOM_CAPACITY_BY_TYPE,
        "exam_score_anomalies": EXAM_SCORE_ANOMALIES,
        "course_attendance_summary": COURSE_ATTENDANCE_SUMMARY,
        "student_course_scorecard": STUDENT_COURSE_SCORECARD,
        "faculty_feedback_summary": FACULTY_FEEDBACK_SUMMARY,
        "course_feedback_summary": COURSE_FEEDBACK_SUMMARY,
        "semester_enrollment_counts": SEMESTER_ENROLLMENT_COUNTS,
        "semester_dropout_share": SEMESTER_DROPOUT_SHARE,
        "dropout_reasons_by_semester": DROPOUT_REASONS_BY_SEMESTER,
        "exam_type_score_stats": EXAM_TYPE_SCORE_STATS,
        "at_risk_students": AT_RISK_STUDENTS,
        "faculty_teaching_load": FACULTY_TEACHING_LOAD,
        "course_term_fanout": COURSE_TERM_FANOUT,
        "monthly_course_attendance": MONTHLY_COURSE_ATTENDANCE,
        "top_courses_by_sessions": TOP_COURSES_BY_SESSIONS,
        "attendance_streaks": ATTENDANCE_STREAKS,
        "prerequisite_closure": PREREQUISITE_CLOSURE,
        "prerequisite_cycles": PREREQUISITE_CYCLES,
        "course_prerequisite_depth": COURSE_PREREQUISITE_DEPTH,
        "prerequisite_components": PREREQUISITE_COMPONENTS,
        "prerequisite_gaps": PREREQUISITE_GAPS,
    }
)


# Streaming jobs end in the same tables as their batch counterparts.
STREAM_CLEAN_ATTENDANCE = QUERIES["clean_attendance_records"]
STREAM_ATTENDANCE_RATE = ATTENDANCE_RATE
STREAM_ENROLLMENT_UPSERT = QUERIES["clean_student_course_enrollments"]
INCREMENTAL_ATTENDANCE_MERGE = QUERIES["clean_attendance_records"]
STREAM_COURSE_RATING = with_clean(
    ["feedback_responses"],
    "SELECT CourseID, count(*) AS responses, avg(Rating) AS mean_rating FROM clean_feedback_responses WHERE CourseID IS NOT NULL GROUP BY CourseID",
)
STREAM_EXAM_SCORE_AVG = with_clean(
    ["exam_results"],
    """SELECT StudentID, CourseID, count(*) AS exams, avg(Score) AS mean_score FROM clean_exam_results
WHERE StudentID IS NOT NULL AND CourseID IS NOT NULL GROUP BY StudentID, CourseID""",
)
STREAM_DAILY_COURSE_ATTENDANCE = with_clean(
    ["attendance_records"],
    f"""SELECT CourseID, Date, count(*) AS sessions, count(*) FILTER (WHERE {_ATT}) AS attended FROM (
  SELECT *, max(Date) OVER (ORDER BY _ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM (
    SELECT {_tok(_strip('StudentID'))} AS StudentID, {_tok(_strip('CourseID'))} AS CourseID, Date, {_tok('Status')} AS Status, _ord
    FROM (
      SELECT *, row_number() OVER (PARTITION BY StudentID, CourseID, Date ORDER BY _ord) AS _rn
      FROM (
        SELECT StudentID, CourseID, {_date('Date')} AS Date,
               CASE upper({_strip('Status')}) WHEN 'P' THEN 'PRESENT' WHEN 'A' THEN 'ABSENT' ELSE upper({_strip('Status')}) END AS Status,
               _ord
        FROM raw_attendance_records WHERE Status IS NOT NULL))
    WHERE _rn = 1))
WHERE CourseID IS NOT NULL AND Date IS NOT NULL AND NOT COALESCE(Date < earlier - INTERVAL 30 DAY, false)
GROUP BY CourseID, Date""",
)

QUERIES.update(
    {
        "stream_clean_attendance": STREAM_CLEAN_ATTENDANCE,
        "stream_attendance_rate": STREAM_ATTENDANCE_RATE,
        "stream_enrollment_upsert": STREAM_ENROLLMENT_UPSERT,
        "incremental_attendance_merge": INCREMENTAL_ATTENDANCE_MERGE,
        "stream_course_rating": STREAM_COURSE_RATING,
        "stream_exam_score_avg": STREAM_EXAM_SCORE_AVG,
        "stream_daily_course_attendance": STREAM_DAILY_COURSE_ATTENDANCE,
    }
)
