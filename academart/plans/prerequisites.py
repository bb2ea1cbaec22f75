"""Prerequisite graph: closure, cycles, longest chains, clusters, gaps.

An edge runs from a course to a course it requires.  Edges come from the
cleaned prerequisite table with both ends present and different; repeats
count once and IDs compare exactly, so ``TBA`` is an ordinary node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.operators.graph import connected_components, peel, shortest_cycles, transitive_closure


def prerequisite_edges(prereqs: DataFrame) -> DataFrame:
    c, p = F.col("CourseID"), F.col("PrerequisiteCourseID")
    return prereqs.filter(c.isNotNull() & p.isNotNull() & (c != p)).select(
        c.alias("src"), p.alias("dst")
    ).distinct()


def prerequisite_closure(edges: DataFrame) -> DataFrame:
    closure = transitive_closure(edges)
    return closure.select(
        F.col("src").alias("CourseID"), F.col("dst").alias("AncestorCourseID"), F.col("depth").cast("int").alias("min_depth")
    )


def prerequisite_cycles(edges: DataFrame) -> DataFrame:
    """Courses that require themselves through others, with their shortest cycle.

    Paths are searched only among courses that reach a cycle and are reached from one.
    """
    _, reaching = peel(edges)
    _, core = peel(reaching, "dst", "src")
    return shortest_cycles(core, "dst", "src").toDF("CourseID", "cycle_length")


def course_prerequisite_depth(edges: DataFrame) -> DataFrame:
    """Longest chain per course; NULL when a chain reaches a course on a cycle."""
    settled, reaching = peel(edges)
    endless = reaching.select(F.col("src").alias("node")).distinct().withColumn("depth", F.lit(None).cast("int"))
    return settled.unionByName(endless).select(F.col("node").alias("CourseID"), "depth")


def prerequisite_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("CourseID"), "component", "component_size")


def prerequisite_gaps(enrollments: DataFrame, prereqs: DataFrame, semesters: DataFrame) -> DataFrame:
    """Enrollments with a direct prerequisite the student never took in an earlier term."""
    # The term calendar: a handful of rows per academic year.
    starts = F.broadcast(
        semesters.filter(F.col("StartDate").isNotNull()).select("SemesterID", "StartDate").distinct()
    )
    enr = enrollments.select("StudentID", "CourseID", "SemesterID").distinct()
    dated = enr.join(starts, "SemesterID")
    edges = prerequisite_edges(prereqs).select(F.col("src").alias("CourseID"), F.col("dst").alias("PrerequisiteCourseID"))
    # Earliest start of any term in which the student took each course.
    first_taken = dated.groupBy("StudentID", F.col("CourseID").alias("PrerequisiteCourseID")).agg(
        F.min("StartDate").alias("__first")
    )
    need = dated.join(edges, "CourseID")
    df = need.join(first_taken, ["StudentID", "PrerequisiteCourseID"], "left")
    gaps = df.filter(F.col("__first").isNull() | (F.col("__first") >= F.col("StartDate")))
    return gaps.select("StudentID", "CourseID", "SemesterID", "PrerequisiteCourseID").distinct()
