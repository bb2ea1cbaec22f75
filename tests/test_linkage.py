"""Linkage of made-up students with typing errors."""

import datetime as dt
import random

from academart.plans.linkage import duplicate_students
from academart.schemas import CLEAN


def test_second_registrations_are_linked(spark):
    rng = random.Random(1)

    def day(first):
        return dt.date(first, 1, 1) + dt.timedelta(days=rng.randrange(1500))

    names = ["".join(rng.choice("abcdeo") for _ in range(6)).title() for _ in range(60)]
    rows = [(f"s{i:04}", rng.choice(names), rng.choice(["Female", "Male"]), day(1998), rng.choice("PQ"), day(2018), f"D{rng.randrange(9)}") for i in range(1500)]
    copies, want = [], set()
    for n, (i, name, gender, born, *rest) in enumerate(rows[:300]):
        wrong = (name[:-1], born) if n % 2 else (name, born + dt.timedelta(days=1))
        copies.append((f"t{i}", wrong[0], gender, wrong[1], *rest))
        want.add((i, f"t{i}"))
    rows += [("u1", None, None, None, None, None, None), ("u2", None, None, None, None, None, None)]
    table = spark.createDataFrame(rows + copies, CLEAN["students"])
    found = duplicate_students(table).collect()
    pairs = {(r.StudentID, r.OtherStudentID) for r in found}
    assert len(pairs) == len(found) and all(0.9 <= r.match_probability <= 1 for r in found)
    assert len(pairs & want) >= 0.98 * len(want) and len(pairs & want) >= 0.98 * len(pairs)
    assert duplicate_students(table.limit(0)).count() == 0
