"""What was known, or still true, on a given day: student retention and exam features.

All take cleaned tables.  IDs compare exactly, and NULL matches nothing.
Rows are summed per calendar day before any ordered window, so a window
never holds more rows than there are days, however busy a course is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academart.plans.star import ATTENDED


def retention_curves(students: DataFrame, dropouts: DataFrame, semesters: DataFrame) -> DataFrame:
    """Per admission year, the share of students still enrolled after each number of days.

    This is the product-limit estimate: students who have not withdrawn are
    observed until the last term ends, and count among those at risk until then.
    """
    end = semesters.select(F.max("EndDate")).scalar()
    admitted = students.filter("StudentID is not null").groupBy("StudentID").agg(F.min("AdmissionDate").alias("admitted")).filter(F.col("admitted") <= end)
    left = (
        dropouts.join(admitted, "StudentID").filter(F.col("DropoutDate").between(F.col("admitted"), end))
        .groupBy("StudentID").agg(F.min("DropoutDate").alias("left"))
    )
    observed = admitted.join(left, "StudentID", "left").select(
        F.year("admitted").alias("admission_year"), F.datediff(F.coalesce("left", end), "admitted").alias("days"), "left"
    )
    by_day = observed.groupBy("admission_year", "days").agg(F.count("*").alias("students"), F.count("left").alias("withdrawals"))
    year = Window.partitionBy("admission_year").orderBy("days")
    at_risk = F.sum("students").over(year.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = by_day.withColumn("at_risk", at_risk).filter("withdrawals > 0")
    retained = F.product(1 - F.col("withdrawals") / F.col("at_risk")).over(year.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return steps.select("admission_year", "days", "at_risk", "withdrawals", retained.alias("retained_share"))


def _totals_before(rows: DataFrame, exams: DataFrame, keys: list[str], measures: list[str], last: str | None = None) -> DataFrame:
    """Per key and exam day, the sums of ``measures`` over all earlier days, and the latest day with rows as ``last``.

    The exam days join the daily sums as rows of their own, so one ordered
    pass per key answers them all.
    """
    daily = rows.na.drop(subset=[*keys, "Date"]).groupBy(*keys, "Date").agg(*[F.sum(m).alias(m) for m in measures]).withColumn("seen", F.col("Date"))
    asked = exams.select(*keys, "Date").na.drop().distinct()
    days = daily.unionByName(asked, allowMissingColumns=True).groupBy(*keys, "Date")
    merged = days.agg(*[F.sum(m).alias(m) for m in measures], F.max("seen").alias("seen"))
    before = Window.partitionBy(*keys).orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    out = [F.sum(m).over(before).alias(m) for m in measures]
    return merged.select(*keys, "Date", *out, *([F.max("seen").over(before).alias(last)] if last else []))


def exam_features_as_of(exams: DataFrame, attendance: DataFrame) -> DataFrame:
    """Every exam result with the student's attendance in the course and exam scores before that day."""
    sessions = attendance.select(
        "StudentID", "CourseID", "Date", F.lit(1).alias("sessions"), F.col("Status").isin(*ATTENDED).cast("int").alias("attended"), F.col("Status").isNotNull().cast("int").alias("known")
    )
    scores = exams.filter("Score is not null").select("StudentID", "Date", F.lit(1).alias("earlier_exams"), F.col("Score").cast("long").alias("points"))
    course = ["StudentID", "CourseID"]
    parts = [
        (_totals_before(sessions, exams, course, ["sessions", "attended", "known"], last="last_session"), [*course, "Date"]),
        (_totals_before(scores, exams, ["StudentID"], ["earlier_exams", "points"]), ["StudentID", "Date"]),
    ]
    rows = reduce(lambda out, part: out.join(part[0], part[1], "left"), parts, exams)
    return rows.select(
        "StudentID", "CourseID", "ExamType", "Date", "Score",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        F.try_divide("attended", "known").alias("attended_share"),
        F.datediff("Date", "last_session").alias("days_since_session"),
        F.coalesce("earlier_exams", F.lit(0)).alias("earlier_exams"),
        F.try_divide("points", "earlier_exams").alias("earlier_mean_score"),
    )
