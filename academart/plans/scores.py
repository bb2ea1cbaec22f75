"""Course scores adjusted for how strong the students of each course are.

Every score is taken as the overall mean plus an effect of its student plus
an effect of its course.  The effects minimise the squared errors plus a
penalty on their own squares.  Given the course effects, each student's best
effect is a plain sum, so only a linear system over courses remains.
Conjugate gradients solve it: each step sends one number per course to the
students and back, in a single shuffle of the (student, course) totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academart.session import materialize

#: Steps end when the error's norm has fallen by this factor.
TOLERANCE = 1e-8
#: More steps than this mean that rounding errors stop all progress.
MOST_STEPS = 200


def _through_students(cells: DataFrame, value: str, penalty: float) -> DataFrame:
    """Per course, the sum over its exams of each student's mean ``value``, shrunk by the penalty.

    ``cells`` has one row per student and course, so a student never has more rows than there are courses.
    """
    student = Window.partitionBy("StudentID")
    mean = F.sum(value).over(student) / (F.sum("n").over(student) + penalty)
    return cells.select("CourseID", (F.col("n") * mean).alias("back")).groupBy("CourseID").agg(F.sum("back").alias("back"))


def adjusted_course_scores(exams: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Per course: exams, students, the plain mean score, and the score expected of an average student.

    Takes cleaned exam results; rows without student, course or score are left out.
    A larger ``penalty`` draws courses and students with few exams closer to the mean.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    scores = exams.select("StudentID", "CourseID", F.col("Score").cast("double").alias("score")).na.drop()
    cells = materialize(scores.groupBy("StudentID", "CourseID").agg(F.count("*").alias("n"), F.sum("score").alias("total")))
    mean = cells.select(F.try_divide(F.sum("total"), F.sum("n"))).first()[0] or 0.0
    cells = cells.withColumn("above", F.col("total") - F.col("n") * mean)

    courses = cells.groupBy("CourseID").agg(
        F.sum("n").alias("exams"), F.count("*").alias("students"), F.sum("total").alias("total"), F.sum("above").alias("above")
    )
    weight = F.col("exams") + penalty
    start = courses.join(_through_students(cells, "above", penalty), "CourseID").withColumn("error", F.col("above") - F.col("back"))
    state = start.select("CourseID", "exams", "students", "total", F.lit(0.0).alias("effect"), "error", (F.col("error") / weight).alias("step"))
    first = None
    for _ in range(MOST_STEPS):
        sent = cells.join(state.select("CourseID", "step"), "CourseID").withColumn("sent", F.col("n") * F.col("step"))
        state = state.join(_through_students(sent, "sent", penalty), "CourseID")
        state = materialize(state.withColumn("change", weight * F.col("step") - F.col("back")).drop("back"))
        size, along, mixed, squared = state.select(
            F.sum(F.col("error") ** 2 / weight), F.sum(F.col("step") * F.col("change")),
            F.sum(F.col("error") * F.col("change") / weight), F.sum(F.col("change") ** 2 / weight),
        ).first()
        first = first or size
        if not size or not along or size <= first * TOLERANCE**2:
            break
        length = size / along
        left = max(0.0, size - 2 * length * mixed + length**2 * squared)
        state = state.withColumns({"effect": F.col("effect") + length * F.col("step"), "error": F.col("error") - length * F.col("change")})
        state = state.withColumn("step", F.col("error") / weight + left / size * F.col("step")).drop("change")
    return state.select("CourseID", "exams", "students", (F.col("total") / F.col("exams")).alias("mean_score"), (mean + F.col("effect")).alias("adjusted_score"))
