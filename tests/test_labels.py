"""Label variants on made-up labels, against the linking rules applied to all pairs."""

import re

from academart.plans.labels import label_variants, linked_labels
from helpers import collect


def words(label):
    return re.findall(r"[^\W_]+", re.sub(r"([a-zäöüß])([A-ZÄÖÜ])", r"\1 \2", label).lower())


def within_one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)) :] == b[i + 1 :] for i in range(len(b))) and len(b) - len(a) < 2


def shortens(a, b):
    def one(x, y):
        rest = iter(y[1:])
        return x[0] == y[0] and all(c in rest for c in x[1:])

    return len(a) == len(b) > 1 and all(map(one, a, b))


def linked(a, b):
    u, v = words(a), words(b)
    x, y = "".join(u), "".join(v)
    if x == y or (min(len(x), len(y)) >= 5 and within_one_edit(x, y)) or shortens(u, v) or shortens(v, u):
        return True
    return any(len(p) > 1 and "".join(w[0] for w in p) == q for p, q in ((u, y), (v, x)))


LABELS = [
    "CS", "CompSci", "Computer Science", "computer-science", "AI", "A.I", "Artificial Intelligence", "Physics", "Phisics", "Physic", "Phys", "Math",
    "Maths", "Data Scence", "Data Science", "DtaSc", "Größe", "Grösse", "grosse", "Lab 1", "Lab 2", "Lab 12", "--", "!", "ee", "ÉcoleNormale", "x.[y", "Xa[ Yb",
]


def test_links_equal_the_rules_on_all_pairs(spark):
    rows = [(f"{place}{i}", place, label) for place in "pq" for i, label in enumerate(LABELS[: 12 if place == "q" else None])]
    got = {frozenset(r) for r in linked_labels(spark.createDataFrame(rows, "id string, place string, label string")).select("a", "b").collect()}
    assert got == {frozenset((x[0], y[0])) for x in rows for y in rows if x < y and x[1] == y[1] and linked(x[2], y[2])}


def test_the_most_used_label_of_a_group_is_suggested(spark):
    said = ["CS"] * 2 + ["CompSci"] + ["Computer Science"] * 3 + ["Physics"] * 4 + [None] + ["AI", "A.I"]
    table = spark.createDataFrame([(x,) for x in said], "Specialization string")
    got = collect(label_variants({("faculties", "Specialization"): table}))
    want = [("CS", 2, "Computer Science"), ("CompSci", 1, "Computer Science"), ("Computer Science", 3, "Computer Science"), ("AI", 1, "A.I"), ("A.I", 1, "A.I")]
    assert got == sorted((("faculties", "Specialization", *w) for w in want), key=repr)
