"""Properties the jobs promise, checked on the sample tables."""

import os

from pyspark.sql import functions as F

from academart import jobs


def test_rejections_account_for_all_dropped_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    report = jobs.rejected_rows_report(spark, folder).collect()
    counts = {r["table_name"]: r for r in jobs.clean_all_tables(spark, folder).collect()}
    dropped = {}
    for r in report:
        dropped[r["table_name"]] = dropped.get(r["table_name"], 0) + r["rows"]
    for name, r in counts.items():
        assert r["raw_rows"] - dropped.get(name, 0) == r["clean_rows"], name
    assert counts["semesters"]["raw_rows"] == counts["semesters"]["clean_rows"]


def test_fact_ids_and_ranges(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    fact = jobs.fact_academic_engagement(spark, folder)
    n = fact.count()
    agg = fact.agg(F.min("FactID"), F.max("FactID"), F.count_distinct("FactID"),
                   F.min("AttendanceRate"), F.max("AttendanceRate")).collect()[0]
    assert (agg[0], agg[1], agg[2]) == (1, n, n)
    assert agg[3] is None or (0 <= agg[3] and agg[4] <= 1)
    fanout = jobs.course_term_fanout(spark, folder).agg(F.sum("pairs")).collect()[0][0]
    c = {n: jobs.clean(spark, folder, n) for n in ["student_course_enrollments", "faculty_course_assignments"]}
    joined = c["student_course_enrollments"].join(c["faculty_course_assignments"], ["CourseID", "SemesterID"]).count()
    assert fanout == joined


def test_deviation_sums_to_zero(spark, data_root):
    dev = jobs.feedback_deviation(spark, os.path.join(data_root, "sf0.01"))
    worst = dev.filter("CourseID IS NOT NULL").groupBy("CourseID").agg(F.abs(F.sum("FeedbackDeviation")).alias("s")).agg(F.max("s"))
    assert worst.collect()[0][0] < 1e-6


def test_approximate_reports_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    att = jobs.clean(spark, folder, "attendance_records").filter("CourseID IS NOT NULL")
    exact = {r["CourseID"]: (r["n"], r["s"]) for r in att.groupBy("CourseID").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("StudentID").alias("s")).collect()}
    for r in jobs.approx_distinct_students_per_course(spark, folder).collect():
        n, s = exact[r["CourseID"]]
        assert r["sessions"] == n and abs(r["students_estimate"] - s) <= 0.05 * s
    total = sum(n for n, _ in exact.values())
    heavy = {r["CourseID"]: r["sessions_estimate"] for r in jobs.approx_heavy_courses(spark, folder).collect()}
    for course, (n, _) in exact.items():
        if n >= 0.01 * total:
            assert course in heavy
        if course in heavy:
            assert n >= 0.005 * total and abs(heavy[course] - n) <= 0.001 * total


def test_quantiles_are_course_scores(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ex = jobs.clean(spark, folder, "exam_results").filter("CourseID IS NOT NULL AND Score IS NOT NULL")
    scores = {}
    for r in ex.select("CourseID", "Score").collect():
        scores.setdefault(r["CourseID"], []).append(r["Score"])
    import math
    for r in jobs.approx_course_score_quantiles(spark, folder).collect():
        vals = sorted(scores[r["CourseID"]])
        n = len(vals)
        assert r["scores"] == n
        for q, got in ((0.5, r["median_score"]), (0.9, r["p90_score"])):
            t, tol = math.ceil(q * n), max(1, int(0.01 * n))
            assert got in vals[max(0, t - 1 - tol): t + tol]


def test_risk_model_beats_chance_on_held_out_students(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scores = jobs.dropout_risk_scores(spark, os.path.join(data_root, "sf0.01"))
    test = scores.filter("split = 'test'")
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk_score", labelCol="label").evaluate(test)
    assert auc > 0.6
    assert scores.count() == jobs.clean(spark, os.path.join(data_root, "sf0.01"), "students").select("StudentID").distinct().count()
