"""Exam planning: a slot and a room for every course of a term.

Courses of a term that share a candidate conflict and need different slots.
They get slots one after another, those with most conflicts first, each the
first slot that no conflicting course has.  That order is kept in blocks: a
block's courses learn from a join which slots earlier blocks took from them,
and one task per term settles the block, so its memory is bounded however
many courses conflict.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academart.operators.numbering import exclusive_prefix_max, with_sequence_id
from academart.session import materialize

#: Courses of one term that get their slots in one task.
BLOCK = 1024
_TERM, _COURSE = ["SemesterID"], ["SemesterID", "CourseID"]


def sittings(enrollments: DataFrame) -> DataFrame:
    """The distinct (SemesterID, CourseID, StudentID) of enrollments that were not dropped."""
    active = F.coalesce(F.lower("EnrollmentStatus") != "dropped", F.lit(True))
    return enrollments.filter(active).select(*_COURSE, "StudentID").na.drop().distinct()


def conflicts(sat: DataFrame) -> DataFrame:
    """Pairs of a term's courses that share a candidate, both ways round: SemesterID, CourseID, other.

    Students with the same courses count once, before any pairs are made.
    """
    choices = sat.groupBy("SemesterID", "StudentID").agg(F.sort_array(F.collect_set("CourseID")).alias("courses")).filter(F.size("courses") > 1)
    pairs = choices.select("SemesterID", "courses").distinct().withColumn("CourseID", F.explode("courses")).withColumn("other", F.explode("courses"))
    return pairs.filter("CourseID != other").select(*_COURSE, "other").distinct()


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(SemesterID, place, taken slots, earlier places in the block) rows in order to (SemesterID, place, slot) rows."""
    term, slots = None, {}
    for batch in batches:
        found = []
        for semester, place, taken, near in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if semester != term:
                term, slots = semester, {}
            used = {*(taken or ()), *(slots[x] for x in near or ())}
            slots[place] = next(s for s in range(1, len(used) + 2) if s not in used)
            found.append(slots[place])
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.int32())], names=["SemesterID", "place", "slot"])


def assign_slots(courses: DataFrame, pairs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Add ``conflicts`` and ``slot`` to (SemesterID, CourseID, candidates) rows."""
    degree = pairs.groupBy(*_COURSE).agg(F.count("*").alias("conflicts"))
    order = Window.partitionBy("SemesterID").orderBy(F.desc("conflicts"), F.desc("candidates"), "CourseID")
    placed = courses.join(degree, _COURSE, "left").na.fill(0, ["conflicts"]).withColumn("place", F.row_number().over(order) - 1)
    placed = materialize(placed)
    places = placed.select(*_COURSE, "place")
    before = pairs.join(places, _COURSE).join(places.toDF("SemesterID", "other", "earlier"), ["SemesterID", "other"]).filter("earlier < place")
    before = materialize(before.select("SemesterID", "place", "earlier", F.floor(F.col("place") / block).alias("block")), by="block")
    last = placed.agg(F.max("place")).first()[0] or 0
    done = placed.select("SemesterID", "place", F.lit(0).alias("slot")).limit(0)
    for number in range(last // block + 1):
        near = before.filter(F.col("block") == number).join(done.select("SemesterID", F.col("place").alias("earlier"), "slot"), ["SemesterID", "earlier"], "left")
        near = near.groupBy("SemesterID", "place").agg(
            F.collect_set("slot").alias("taken"), F.collect_list(F.when(F.col("slot").isNull(), F.col("earlier"))).alias("near")
        )
        members = placed.filter(F.floor(F.col("place") / block) == number).select("SemesterID", "place").join(near, ["SemesterID", "place"], "left")
        settled = members.repartition("SemesterID").sortWithinPartitions("SemesterID", "place").mapInArrow(_settle, "SemesterID string, place int, slot int")
        done = done.unionByName(materialize(settled))
    return placed.join(done, ["SemesterID", "place"]).drop("place")


def assign_rooms(courses: DataFrame, classrooms: DataFrame) -> DataFrame:
    """Add ``RoomID`` to (SemesterID, slot, CourseID, candidates) rows, for as many courses of a slot as possible.

    Taking courses from the largest down, each gets the largest room left, or
    none if that is too small.  After course i the number of used rooms is the
    smaller of one more than before and of the rooms that seat course i; a
    running minimum gives it without a loop.
    """
    rooms = classrooms.filter("RoomID is not null").groupBy("RoomID").agg(F.max("Capacity").alias("capacity")).filter("capacity is not null")
    rooms = materialize(with_sequence_id(rooms, [F.desc("capacity"), F.asc("RoomID")], "room"))
    sizes = courses.select("candidates").distinct()
    points = rooms.select((-2 * F.col("capacity").cast("long")).alias("at"), "room", F.lit(None).cast("long").alias("candidates"))
    points = points.unionByName(sizes.withColumn("at", 1 - 2 * F.col("candidates")), allowMissingColumns=True)
    seating = exclusive_prefix_max(points, "at", "room", "fitting").filter("candidates is not null").select("candidates", F.coalesce("fitting", F.lit(0)).alias("fitting"))

    slot = Window.partitionBy("SemesterID", "slot").orderBy(F.desc("candidates"), "CourseID")
    rows = courses.join(seating, "candidates").withColumn("i", F.row_number().over(slot))
    rows = rows.withColumn("used", F.col("i") + F.least(F.lit(0), F.min(F.col("fitting") - F.col("i")).over(slot.rowsBetween(Window.unboundedPreceding, 0))))
    rows = rows.withColumn("room", F.when(F.col("used") > F.lag("used", 1, 0).over(slot), F.col("used")))
    return rows.join(rooms.select("room", "RoomID"), "room", "left").select(*courses.columns, "RoomID")


def exam_plan(enrollments: DataFrame, classrooms: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per term and course: candidates, conflicts, slot (from 1) and RoomID, from cleaned tables.

    No course could simply move to an earlier slot.  Courses without a fitting
    free room have a NULL RoomID.  Equal input gives an equal plan.
    """
    sat = materialize(sittings(enrollments))
    sizes = sat.groupBy(*_COURSE).agg(F.count("*").alias("candidates"))
    courses = enrollments.select(*_COURSE).na.drop().distinct().join(sizes, _COURSE, "left").na.fill(0, ["candidates"])
    planned = assign_rooms(assign_slots(courses, materialize(conflicts(sat)), block), classrooms)
    return planned.select(*_COURSE, "candidates", "conflicts", "slot", "RoomID")


def double_bookings(plan: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Students with several exams in one slot: SemesterID, slot, StudentID, exams.  A right plan has none."""
    taken = sittings(enrollments).join(plan.select(*_COURSE, "slot"), _COURSE)
    return taken.groupBy("SemesterID", "slot", "StudentID").agg(F.count("*").alias("exams")).filter("exams > 1")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
