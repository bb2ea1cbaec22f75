"""Exam plans, adjusted scores and column dependencies on made-up tables, against plain Python versions."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from academart.plans.exams import double_bookings, exam_plan
from academart.plans.scores import adjusted_course_scores
from helpers import collect


def most_seated(sizes, capacities):
    """How many courses can have a room at once, by augmenting paths."""
    holder = {}

    def place(course, seen):
        for room, capacity in enumerate(capacities):
            if capacity >= sizes[course] and room not in seen:
                seen.add(room)
                if room not in holder or place(holder[room], seen):
                    holder[room] = course
                    return True
        return False

    return sum(place(course, set()) for course in range(len(sizes)))


@pytest.fixture(scope="module")
def enrolled():
    random.seed(4)
    rows = [(f"s{random.randrange(60)}", f"c{random.randrange(25)}", f"SEM{random.randrange(1, 3)}", random.choice(["active", None, "Dropped"])) for _ in range(260)]
    return [*rows, *rows[:20], (None, "c1", "SEM1", "active"), ("s1", None, "SEM1", "active"), ("s1", "c1", None, "active"), ("s1", "alone", "SEM3", "DROPPED")]


@pytest.mark.parametrize("block", [4, 1024])
def test_an_exam_plan_keeps_its_laws(spark, enrolled, block):
    rooms = [("r1", 9), ("r1", 3), ("r2", 4), ("r3", 2), ("r4", None), ("r5", 7)]
    enrollments = spark.createDataFrame(enrolled, "StudentID string, CourseID string, SemesterID string, EnrollmentStatus string")
    plan = exam_plan(enrollments, spark.createDataFrame(rooms, "RoomID string, Capacity int"), block)
    assert double_bookings(plan, enrollments).isEmpty()
    candidates = {(term, course): set() for _, course, term, _ in enrolled if course and term}
    for student, course, term, status in enrolled:
        if student and course and term and (status or "").lower() != "dropped":
            candidates[term, course].add(student)
    rows = {(r["SemesterID"], r["CourseID"]): r for r in plan.collect()}
    assert {k: r["candidates"] for k, r in rows.items()} == {k: len(v) for k, v in candidates.items()}
    slots = defaultdict(list)
    for key, row in rows.items():
        against = [rows[k]["slot"] for k in rows if k != key and k[0] == key[0] and candidates[k] & candidates[key]]
        assert row["conflicts"] == len(against)
        assert row["slot"] not in against and set(range(1, row["slot"])) <= set(against)
        slots[key[0], row["slot"]].append(row)
    capacity = {"r1": 9, "r2": 4, "r3": 2, "r5": 7}
    for held in slots.values():
        used = [r["RoomID"] for r in held if r["RoomID"]]
        assert len(used) == len(set(used)) == most_seated([r["candidates"] for r in held], list(capacity.values()))
        assert all(capacity[r["RoomID"]] >= r["candidates"] for r in held if r["RoomID"])


def test_an_exam_plan_of_nothing_is_empty(spark):
    enrollments = spark.createDataFrame([], "StudentID string, CourseID string, SemesterID string, EnrollmentStatus string")
    assert exam_plan(enrollments, spark.createDataFrame([], "RoomID string, Capacity int")).collect() == []


@pytest.mark.parametrize("penalty", [1.0, 0.01])
def test_adjusted_scores_solve_the_penalised_least_squares(spark, penalty):
    random.seed(9)
    rows = [(f"s{i}", f"c{random.randrange(12) if i % 3 else 0}", random.randrange(101)) for i in [random.randrange(40) for _ in range(400)]]
    got = {r["CourseID"]: r for r in adjusted_course_scores(spark.createDataFrame([*rows, ("s1", None, 3), ("s1", "c1", None)], "StudentID string, CourseID string, Score int"), penalty).collect()}
    names = sorted({r[0] for r in rows}) + sorted({r[1] for r in rows})
    design = np.array([[float(n in row[:2]) for n in names] for row in rows])
    scores = np.array([r[2] for r in rows], float)
    effects = dict(zip(names, np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), design.T @ (scores - scores.mean())), strict=True))
    for course, row in got.items():
        own = [r for r in rows if r[1] == course]
        assert (row["exams"], row["students"]) == (len(own), len({r[0] for r in own}))
        assert row["mean_score"] == pytest.approx(np.mean([r[2] for r in own]))
        assert row["adjusted_score"] == pytest.approx(scores.mean() + effects[course], rel=1e-6)
    assert got.keys() == {r[1] for r in rows}


def test_adjusted_scores_of_equal_or_no_exams(spark):
    kind = "StudentID string, CourseID string, Score int"
    assert collect(adjusted_course_scores(spark.createDataFrame([("a", "c", 5), ("b", "c", 5)], kind))) == [("c", 2, 2, 5.0, 5.0)]
    assert collect(adjusted_course_scores(spark.createDataFrame([], kind))) == []


def plain_dependencies(names, rows, max_percent):
    found = []
    for size in range(len(names)):
        for dependent in range(len(names)):
            for of in combinations([i for i in range(len(names)) if i != dependent], size):
                if any(d == dependent and set(smaller) <= set(of) for d, smaller, *_ in found):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    groups[tuple(row[i] for i in of)][row[dependent]] += 1
                exceptions = sum(g.total() - max(g.values()) for g in groups.values())
                if 100 * exceptions <= max_percent * len(rows):
                    found.append((dependent, of, exceptions, len(groups)))
    return sorted((names[d], ",".join(names[i] for i in of), e, g) for d, of, e, g in found)
