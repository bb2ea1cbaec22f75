"""Every job with reference SQL gives the same multiset of rows as DuckDB does."""

import os

import pytest

from academart import jobs
from academart.plans import reference_sql
from compare import diff, duck, sql_rows

FAST = sorted(n for n in reference_sql.QUERIES if n.startswith(("clean_", "dim_")) or n in {
    "attendance_rate", "exam_score_avg", "feedback_deviation", "engagement_base", "fact_academic_engagement",
    "prerequisite_closure", "prerequisite_cycles", "course_prerequisite_depth", "prerequisite_components",
    "prerequisite_gaps", "attendance_streaks", "student_course_scorecard", "semester_dropout_share",
})
# Jobs whose stand-in input is built elsewhere are compared by their own tests.
SLOW = sorted(n for n in set(reference_sql.QUERIES) - set(FAST) if hasattr(jobs, n))


def check(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    cols, ref = sql_rows(duck(folder), reference_sql.QUERIES[name])
    assert list(df.columns) == cols
    problem = diff(got, ref)
    assert not problem, problem


@pytest.mark.parametrize("name", FAST)
def test_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd sample next to the size folders")
    check(spark, folder, name)


@pytest.mark.parametrize("name", FAST + SLOW)
def test_sf0001(spark, data_root, name):
    check(spark, os.path.join(data_root, "sf0.001"), name)
