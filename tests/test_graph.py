"""Prerequisite graph queries against brute-force searches on a small graph with cycles."""

from collections import deque

from academart.operators.graph import _first_reached, shortest_cycles, transitive_closure
from academart.plans import prerequisites as prq

# Made-up edges: a chain, a 2-cycle, a 3-cycle, a node leading into a cycle and a separate pair.
EDGES = [
    ("A", "B"), ("B", "C"), ("C", "D"), ("A", "D"),
    ("X", "Y"), ("Y", "X"),
    ("P", "Q"), ("Q", "R"), ("R", "P"), ("S", "P"),
    ("M", "N"), ("N", "A"),
    ("K", "L"), ("K", "L"),
]


def bfs(src, adj):
    dist, q = {}, deque([(src, 0)])
    seen = set()
    while q:
        node, d = q.popleft()
        for nxt in adj.get(node, ()):
            if nxt not in dist:
                dist[nxt] = d + 1
            if (nxt, d + 1) not in seen and nxt not in seen:
                seen.add(nxt)
                q.append((nxt, d + 1))
    return dist


def adjacency(edges):
    adj = {}
    for a, b in set(edges):
        adj.setdefault(a, set()).add(b)
    return adj


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string").distinct()


def test_closure_and_cycles(spark):
    adj = adjacency(EDGES)
    nodes = {n for e in EDGES for n in e}
    expect = {(s, d): k for s in nodes for d, k in bfs(s, adj).items()}
    closure = prq.prerequisite_closure(edges_df(spark, EDGES))
    got = {(r["CourseID"], r["AncestorCourseID"]): r["min_depth"] for r in closure.collect()}
    assert got == expect
    cycles = {r["CourseID"]: r["cycle_length"] for r in prq.prerequisite_cycles(edges_df(spark, EDGES)).collect()}
    assert cycles == {"X": 2, "Y": 2, "P": 3, "Q": 3, "R": 3}


def test_depth_and_components(spark):
    e = edges_df(spark, EDGES)
    depth = {r["CourseID"]: r["depth"] for r in prq.course_prerequisite_depth(e).collect()}
    assert depth == {"A": 3, "B": 2, "C": 1, "D": 0, "M": 5, "N": 4, "X": None, "Y": None, "P": None, "Q": None,
                     "R": None, "S": None, "K": 1, "L": 0}
    comp = {r["CourseID"]: (r["component"], r["component_size"]) for r in prq.prerequisite_components(e).collect()}
    assert comp["D"] == ("A", 6) and comp["M"] == ("A", 6)
    assert comp["S"] == ("P", 4) and comp["Y"] == ("X", 2) and comp["L"] == ("K", 2)


def test_long_chain_components(spark):
    chain = [(f"N{i:03d}", f"N{i + 1:03d}") for i in range(60)]
    comp = {r["CourseID"]: r["component"] for r in prq.prerequisite_components(edges_df(spark, chain)).collect()}
    assert set(comp.values()) == {"N000"} and len(comp) == 61


def test_closure_follows_many_start_nodes_as_one_row(spark):
    # Made-up courses: 150 form a ring, and each also requires the one seven further on.
    ring = [(f"N{i:03d}", f"N{(i + step) % 150:03d}") for i in range(150) for step in (1, 7)]
    adj = adjacency(ring)
    got = {(r["src"], r["dst"]): r["depth"] for r in transitive_closure(edges_df(spark, ring)).collect()}
    assert got == {(s, d): k for s in adj for d, k in bfs(s, adj).items()}
    assert {r["length"] for r in shortest_cycles(edges_df(spark, ring)).collect()} == {got["N000", "N000"]}
    numbered = spark.createDataFrame([(int(a[1:]), int(b[1:])) for a, b in ring], "src long, dst long")
    assert 3 * _first_reached(numbered).count() < len(got)


def test_nothing_is_reached_without_edges(spark):
    assert transitive_closure(spark.createDataFrame([], "src string, dst string")).collect() == []
