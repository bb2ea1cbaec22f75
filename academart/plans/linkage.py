"""Students registered twice under different IDs, found by probabilistic record linkage.

Two registrations are compared only if they share a key: the same name and
nationality with the same birth year or the same birthday, or the same birth
date and nationality with names that begin alike.  A typing error in name or
birth date leaves at least one key.

Each pair is summed up by how well five columns agree.  How often they agree
by chance is counted on random pairs, one for each student or so.  How often
they agree for one person is learned by expectation maximisation from the
pairs that share a key.  There are a few hundred patterns of agreement at
most, so only their counts reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Levels of agreement per column: differs, unknown or close, equal.
LEVELS = 3
COMPARED = ("name", "born", "gender", "admitted", "department")


def _keys() -> Column:
    same_name = [F.col("Name"), F.col("Nationality")]
    day = F.date_format("DOB", "MM-dd")
    return F.array(
        F.to_json(F.struct(F.lit("year").alias("kind"), *same_name, F.year("DOB").alias("at"))),
        F.to_json(F.struct(F.lit("day").alias("kind"), *same_name, day.alias("at"))),
        F.to_json(F.struct(F.lit("date").alias("kind"), F.substring("Name", 1, 1).alias("initial"), F.col("Nationality"), F.col("DOB").alias("at"))),
    )


def _agreement(equal: Column, close: Column) -> Column:
    return F.when(equal, 2).when(F.coalesce(close, F.lit(True)), 1).otherwise(0)


def _levels(pairs: DataFrame) -> DataFrame:
    """StudentIDs of a pair of structs (a, b), and a level of agreement per column."""
    levels = {
        "name": _agreement(F.col("a.Name") == F.col("b.Name"), F.levenshtein("a.Name", "b.Name") <= 2),
        "born": _agreement(F.col("a.DOB") == F.col("b.DOB"), F.abs(F.datediff("a.DOB", "b.DOB")) <= 31),
    }
    for name, column in (("gender", "Gender"), ("admitted", "AdmissionDate"), ("department", "DepartmentID")):
        equal = F.col(f"a.{column}") == F.col(f"b.{column}")
        levels[name] = _agreement(equal, equal)  # unknown if either is NULL
    return pairs.select(F.col("a.StudentID").alias("a"), F.col("b.StudentID").alias("b"), *[level.alias(name) for name, level in levels.items()])


def _sides(rows: DataFrame, key_a: Column, key_b: Column) -> DataFrame:
    """Pairs of rows as structs (a, b) where ``key_a`` of one equals ``key_b`` of the other."""
    whole = F.struct(*rows.columns)
    return rows.select(key_a.alias("key"), whole.alias("a")).join(rows.select(key_b.alias("key"), whole.alias("b")), "key")


def compared_pairs(rows: DataFrame) -> DataFrame:
    """Levels of agreement for all pairs of different StudentIDs (a, b) that share a key."""
    return _levels(_sides(rows, F.explode(_keys()), F.explode(_keys())).filter("a.StudentID < b.StudentID").select("a", "b").distinct())


def random_pairs(rows: DataFrame, count: int) -> DataFrame:
    """Levels of agreement for about ``count`` pairs that have nothing to do with each other."""
    places = [F.pmod(F.xxhash64("StudentID", F.lit(seed)), F.lit(max(1, count))) for seed in (1, 2)]
    return _levels(_sides(rows, *places).filter("a.StudentID != b.StudentID"))


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The patterns of levels among pairs, and how many pairs have each."""
    rows = pairs.groupBy(*COMPARED).agg(F.count("*").alias("pairs")).collect()
    return np.array([r[:-1] for r in rows], int).reshape(-1, len(COMPARED)), np.array([r["pairs"] for r in rows], float)


def _rates(patterns: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Share of each level in each column; half a pair more at each keeps all above 0."""
    return ((np.eye(LEVELS)[patterns] * weights[:, None, None]).sum(axis=0) + 0.5) / (weights.sum() + 0.5 * LEVELS)


def match_probabilities(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, all_pairs: float, rounds: int = 50) -> np.ndarray:
    """For each pattern, the probability that its pairs are one person.

    ``chance`` has the rates of each level among random pairs; ``all_pairs``
    is the number of pairs there are, compared or not.
    """
    hot = np.eye(LEVELS)[patterns]
    same, share = np.tile([0.02, 0.08, 0.9], (len(COMPARED), 1)), 1 / np.sqrt(all_pairs)
    found = np.zeros(len(patterns))
    for _ in range(rounds):
        odds = share / (1 - share) * np.exp((hot * np.log(same / chance)).sum(axis=(1, 2)))
        found = odds / (1 + odds)
        same, share = _rates(patterns, found * counts), np.clip((found * counts).sum() / all_pairs, 1e-15, 0.5)
    return found


def duplicate_students(students: DataFrame, min_probability: float = 0.9) -> DataFrame:
    """Pairs of StudentIDs that are one person with at least ``min_probability``.

    Takes the cleaned student table.  Registrations without name, birth date
    or nationality are left out.
    """
    rows = students.na.drop(subset=["StudentID", "Name", "DOB", "Nationality"]).distinct()
    pairs, count = compared_pairs(rows), rows.count()
    levels, counts = _patterns(pairs)
    found = match_probabilities(levels, counts, _rates(*_patterns(random_pairs(rows, count))), max(2, count * (count - 1) / 2))
    known = [(*map(int, pattern), float(p)) for pattern, p in zip(levels, found, strict=True) if p >= min_probability]
    table = students.sparkSession.createDataFrame(known, ", ".join(f"{c} int" for c in COMPARED) + ", probability double")
    matched = pairs.join(F.broadcast(table), list(COMPARED)).groupBy("a", "b").agg(F.max("probability").alias("match_probability"))
    return matched.select(F.col("a").alias("StudentID"), F.col("b").alias("OtherStudentID"), "match_probability")
