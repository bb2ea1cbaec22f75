"""Withdrawal risk: a logistic-regression model over per-student activity features.

Features per known student come from the cleaned activity tables in one
union + ``groupBy`` pass: attendance sessions and attended share, exam
count and mean score, survey answers and mean rating.  The label is
whether the student has any recorded withdrawal.  Students are split into
training and held-out sets by a hash of their ID, so the split does not
depend on partitioning.  Training runs on Spark ML (distributed L-BFGS);
every student, held-out ones included, gets a risk score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.functions import strip
from academart.plans.star import ATTENDED

FEATURES = ("sessions", "attended_share", "exams", "mean_score", "responses", "mean_rating")
HELD_OUT_PERCENT = 20


def student_features(
    students: DataFrame, attendance: DataFrame, exams: DataFrame, feedback: DataFrame, dropouts: DataFrame
) -> DataFrame:
    att = attendance.select(
        "StudentID", F.lit("a").alias("__k"),
        F.when(F.upper(strip("Status")).isin(*ATTENDED), 1.0).otherwise(0.0).alias("__v"),
    )
    ex = exams.select("StudentID", F.lit("e").alias("__k"), F.col("Score").cast("double").alias("__v"))
    fb = feedback.select("StudentID", F.lit("f").alias("__k"), F.col("Rating").cast("double").alias("__v"))
    dr = dropouts.select("StudentID", F.lit("d").alias("__k"), F.lit(None).cast("double").alias("__v"))
    rows = att.unionByName(ex).unionByName(fb).unionByName(dr).filter(F.col("StudentID").isNotNull())
    k = F.col("__k")
    agg = rows.groupBy("StudentID").agg(
        F.count(F.when(k == "a", 1)).cast("double").alias("sessions"),
        F.avg(F.when(k == "a", F.col("__v"))).alias("attended_share"),
        F.count(F.when(k == "e", 1)).cast("double").alias("exams"),
        F.avg(F.when(k == "e", F.col("__v"))).alias("mean_score"),
        F.count(F.when(k == "f", 1)).cast("double").alias("responses"),
        F.avg(F.when(k == "f", F.col("__v"))).alias("mean_rating"),
        F.max(F.when(k == "d", 1.0).otherwise(0.0)).alias("label"),
    )
    known = students.filter(F.col("StudentID").isNotNull()).select("StudentID").distinct()
    df = known.join(agg, "StudentID", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("sessions", "exams", "responses", "label")}
    df = df.select("StudentID", *[counts.get(c, F.col(c)) for c in FEATURES], counts["label"])
    held_out = F.pmod(F.xxhash64("StudentID"), F.lit(100)) < HELD_OUT_PERCENT
    return df.withColumn("split", F.when(held_out, F.lit("test")).otherwise(F.lit("train")))


def dropout_risk_scores(features: DataFrame, max_iter: int = 50) -> DataFrame:
    """Fit on the training split and score every student: StudentID, features, label, split, risk_score."""
    imputer = Imputer(inputCols=list(FEATURES), outputCols=[f"__i_{c}" for c in FEATURES], strategy="mean")
    assemble = VectorAssembler(inputCols=imputer.getOutputCols(), outputCol="__raw")
    scale = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="__features", labelCol="label", maxIter=max_iter, regParam=0.01)
    fitted = Pipeline(stages=[imputer, assemble, scale, model]).fit(features.filter(F.col("split") == "train"))
    scored = fitted.transform(features)
    return scored.select(
        "StudentID", *FEATURES, "label", "split",
        vector_to_array("probability")[1].alias("risk_score"),
    )
