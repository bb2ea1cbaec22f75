"""Attendance merged batch by batch: first record per key across all batches.

The stored cleaned table keeps, next to the cleaned columns, the raw
(unstripped) student and course IDs of each row, because the first-record
rule compares raw IDs.  Merging a batch:

1. drop rows without Status, parse dates, normalise Status;
2. keep the first row per (raw StudentID, raw CourseID, Date) inside the
   batch, by source order;
3. drop rows whose key is already stored from an earlier batch (a
   null-safe anti-join against the stored keys, read only for the batch's
   date range so the Parquet scan can skip older files);
4. trim IDs, turn token strings into NULL and write the survivors as the
   batch's own folder.

Because step 3 only looks at *earlier* batches and step 4 overwrites the
batch's folder, re-running a batch gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from academart.functions import null_tokens, parse_date, recode, strip
from academart.operators import keep_first
from academart.operators.dedup import more_partitions
from academart.operators.numbering import exclusive_prefix_max
from academart.plans.cleaning import STATUS_CODES
from academart.plans.star import ATTENDED
from academart.session import materialize
from academart.sources.raw import ORDER
from academart.streaming.tables import BATCH, BatchTable, KeyedTable

CLEAN_COLUMNS = ("StudentID", "CourseID", "Date", "Status")
_STORED = "StudentID string, CourseID string, Date date, Status string, raw_student string, raw_course string"

# Rows whose Date is more than this many days before the latest earlier Date are late.
LATE_AFTER_DAYS = 30


class AttendanceLog:
    """A stored cleaned attendance table that raw batches are merged into."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = BatchTable(spark, f"{path.rstrip('/')}/rows", _STORED)

    def merge(self, raw: DataFrame, batch_id: int) -> DataFrame:
        """Merge raw rows (with ``_ord``) as batch ``batch_id``; returns the survivors."""
        df = raw.filter(F.col("Status").isNotNull()).withColumns(
            {"Date": parse_date("Date"), "Status": recode(F.upper(strip("Status")), STATUS_CODES)}
        )
        # Only stored rows dated inside this batch's date range (or undated) can
        # match.  The bounds are literals, so the filter reaches the Parquet scan
        # and skips files of earlier batches whose dates lie outside the range.
        # (Taken before de-duplication, which removes no dates, to skip the window.)
        lo, hi, rows = df.agg(F.min("Date"), F.max("Date"), F.count("*")).first()
        firsts = keep_first(df, ["StudentID", "CourseID", "Date"], rows=rows)
        stored = self.table.read(before=batch_id)
        in_range = F.col("Date").isNull()
        if lo is not None:
            in_range = in_range | F.col("Date").between(F.lit(lo), F.lit(hi))
        seen = stored.filter(in_range).select("raw_student", "raw_course", F.col("Date").alias("__d"))
        cond = (
            firsts["StudentID"].eqNullSafe(seen["raw_student"])
            & firsts["CourseID"].eqNullSafe(seen["raw_course"])
            & firsts["Date"].eqNullSafe(seen["__d"])
        )
        new = firsts.join(seen, cond, "left_anti")
        out = new.select(
            null_tokens(strip("StudentID")).alias("StudentID"),
            null_tokens(strip("CourseID")).alias("CourseID"),
            "Date",
            null_tokens("Status").alias("Status"),
            F.col("StudentID").alias("raw_student"),
            F.col("CourseID").alias("raw_course"),
            ORDER,
        )
        out.write.mode("overwrite").parquet(f"{self.table.path}/{BATCH}={batch_id}")
        return self.spark.read.parquet(f"{self.table.path}/{BATCH}={batch_id}")

    def rows(self) -> DataFrame:
        return self.table.read().select(*CLEAN_COLUMNS)


def _attended() -> F.Column:
    return F.when(F.col("Status").isin(*ATTENDED), 1).otherwise(0)


class AttendanceRates:
    """Attended and counted sessions per (StudentID, CourseID), kept up to date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["StudentID", "CourseID"], "StudentID string, CourseID string, attended long, counted long")

    def update(self, survivors: DataFrame, batch_id: int) -> None:
        delta = (
            survivors.filter(F.col("StudentID").isNotNull() & F.col("CourseID").isNotNull())
            .groupBy("StudentID", "CourseID")
            .agg(F.sum(_attended()).cast("long").alias("attended"), F.count("Status").alias("counted"))
        )
        self.table.add(delta, batch_id, ["attended", "counted"])

    def rates(self) -> DataFrame:
        cur = self.table.current()
        return cur.select(
            "StudentID", "CourseID",
            F.try_divide(F.col("attended").cast("double"), F.col("counted").cast("double")).alias("AttendanceRate"),
        )


class DailyCourseAttendance:
    """Sessions and attended sessions per (CourseID, Date), with late rows set aside."""

    def __init__(self, spark: SparkSession, path: str):
        root = path.rstrip("/")
        self.spark = spark
        self.table = KeyedTable(spark, f"{root}/daily", ["CourseID", "Date"], "CourseID string, Date date, sessions long, attended long")
        self.late = BatchTable(spark, f"{root}/late", "StudentID string, CourseID string, Date date, Status string")
        self.progress = BatchTable(spark, f"{root}/progress", "max_date date")

    def update(self, survivors: DataFrame, batch_id: int) -> None:
        prev = self.progress.read(before=batch_id).select(F.max("max_date")).scalar()
        ranked = exclusive_prefix_max(survivors, ORDER, "Date", "__earlier", rows=survivors.count())
        latest = F.greatest(F.col("__earlier"), prev)
        tagged = ranked.withColumn("__late", F.coalesce(F.col("Date") < F.date_sub(latest, LATE_AFTER_DAYS), F.lit(False)))
        tagged = materialize(tagged)
        self.late.write(tagged.filter("__late").select(*CLEAN_COLUMNS), batch_id)
        on_time = tagged.filter(~F.col("__late") & F.col("Date").isNotNull() & F.col("CourseID").isNotNull())
        delta = on_time.groupBy("CourseID", "Date").agg(
            F.count(F.lit(1)).alias("sessions"), F.sum(_attended()).cast("long").alias("attended")
        )
        self.table.add(delta, batch_id, ["sessions", "attended"])
        self.progress.write(survivors.agg(F.max("Date").alias("max_date")), batch_id)

    def counts(self) -> DataFrame:
        return self.table.current()


class AbsenceAlerts:
    """Runs of missed dates per (StudentID, CourseID), kept up to date.

    A pair's dates are stored in one row, so a batch joins them with its own
    pairs only, and a late record can lengthen, join, split or withdraw alerts.
    """

    def __init__(self, spark: SparkSession, path: str, min_missed: int = 3):
        self.min_missed = min_missed
        alert = "first_missed: date, last_missed: date, missed_days: bigint"
        schema = f"StudentID string, CourseID string, days array<struct<Date: date, attended: int>>, alerts array<struct<{alert}>>"
        self.table = KeyedTable(spark, path, ["StudentID", "CourseID"], schema)

    def update(self, survivors: DataFrame, batch_id: int) -> None:
        pair = self.table.keys
        new = survivors.select(*pair, "Date", _attended().alias("attended")).na.drop()
        old = self.table.current(before=batch_id).join(new.select(*pair).distinct(), pair, "left_semi").select(*pair, F.inline("days"))
        days = new.unionByName(old)
        # Dealt out by pair once for all steps, to so many tasks that none gets more of a larger batch.
        days = days.repartition(*more_partitions(days.sparkSession, days.count()), *pair)
        days = days.groupBy(*pair, "Date").agg(F.max("attended").alias("attended"))
        # Missed dates with equally many attended ones before them are neighbours.
        days = days.withColumn("run", F.sum("attended").over(Window.partitionBy(*pair).orderBy("Date")))
        missed = F.when(F.col("attended") == 0, F.col("Date"))
        alert = F.struct(F.min(missed).alias("first_missed"), F.max(missed).alias("last_missed"), F.count(missed).alias("missed_days"))
        runs = days.groupBy(*pair, "run").agg(F.collect_list(F.struct("Date", "attended")).alias("days"), alert.alias("alert"))
        alerts = F.collect_list(F.when(F.col("alert.missed_days") >= self.min_missed, F.col("alert")))
        self.table.put(runs.groupBy(*pair).agg(F.flatten(F.collect_list("days")).alias("days"), alerts.alias("alerts")), batch_id)

    def alerts(self) -> DataFrame:
        return self.table.current().select("StudentID", "CourseID", F.inline("alerts"))
