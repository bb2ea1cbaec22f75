"""Vector codes against whole-number arithmetic in plain Python, on made-up vectors."""

import hashlib
import math
import random

import numpy as np

from academart.llm import queries, vector_codes


def by_hand(rows, parts, entries, rounds):
    """Codes and errors by Python's unbounded integers."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in kept]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), j) for j, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v in cut:
                groups.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for j, members in groups.items():
                books[p][j] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = {i: [nearest(p, v[p]) for p in range(parts)] for i, v in cut}
    return {i: ("".join(f"{j:02x}" for _, j in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_those_by_hand(spark):
    rng = random.Random(1)
    rows = [(i, [float(np.float32(rng.gauss(rng.choice([-1, 1]), 0.3))) for _ in range(16)]) for i in range(200)]
    rows += [(200, None), (201, [1.0, None] * 8), (202, [math.nan] * 16), (203, [math.inf] * 16), (204, rows[3][1]), (205, []), (206, [7e4] * 16)]
    table = spark.createDataFrame([(i, v, i % 3 or None) for i, v in rows], "vec_id long, embedding array<float>, label int").repartition(5)
    want, books = by_hand([(i, v) for i, v in rows if i < 206], 8, 16, 6)
    got = queries.compressed(table).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in want.items() if i % 3 == r.vec_id % 3)
    digits = ",".join(str(x) for part in books for entry in part for x in entry)
    assert {r.codebooks_sha256 for r in got} == {hashlib.sha256(digits.encode()).hexdigest()}
    assert queries.compressed(table.limit(0)).count() == 0
    assert queries.compressed(table.filter("vec_id > 199")).count() == 1


def test_limbs_keep_products_exact():
    rng = np.random.default_rng(2)
    a, b = (rng.integers(-(2**29), 2**29, (50, 16)) for _ in range(2))
    want = [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]
    assert vector_codes.exact_products(a, b).tolist() == want
