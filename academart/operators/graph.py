"""Fixpoint computations over edge lists: reachability, components, longest paths.

Every algorithm is a loop of joins and aggregates whose per-step output is
checkpointed to the shared folder, so lineage stays short and a lost
executor only costs the current step.  Loop counts are bounded by the
graph's depth or diameter, not by its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.operators.numbering import with_sequence_id
from academart.session import ensure_checkpoint_dir, materialize


def _materialize(df: DataFrame) -> DataFrame:
    """Cut lineage: each round's small result goes to the reliable checkpoint folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Start nodes that share one row while paths are followed, a bit each.
_BLOCK = 64


def _first_reached(edges: DataFrame) -> DataFrame:
    """From numbered edges (src, dst): (node, block, starts, depth), where paths of ``depth`` edges first reach ``node``.

    Breadth-first from all nodes at once.  ``starts`` has a bit for each start
    node of the block, so a round handles up to 64 pairs as one row.
    """
    edges = edges.select(F.col("src").alias("from"), F.col("dst").alias("to"))
    bit = F.expr(f"shiftleft(1L, cast(`from` % {_BLOCK} as int))")
    fresh = edges.select(F.col("to").alias("node"), F.floor(F.col("from") / _BLOCK).alias("block"), bit.alias("bits")).groupBy("node", "block").agg(F.bit_or("bits").alias("new"))
    state = materialize(fresh.withColumn("seen", F.col("new")))
    rounds: list[DataFrame] = []
    while True:
        front = state.filter("new != 0")
        if front.isEmpty():
            break
        rounds.append(front.select("node", "block", F.col("new").alias("starts"), F.lit(len(rounds) + 1).alias("depth")))
        step = front.join(edges, F.col("node") == F.col("from")).select(F.col("to").alias("node"), "block", F.col("new").alias("next"), F.lit(0).cast("long").alias("seen"))
        merged = step.unionByName(state.select("node", "block", F.lit(0).cast("long").alias("next"), "seen"))
        merged = merged.groupBy("node", "block").agg(F.bit_or("next").alias("next"), F.bit_or("seen").alias("seen"))
        state = materialize(merged.select("node", "block", F.expr("next & ~seen").alias("new"), F.expr("next | seen").alias("seen")))
    return reduce(DataFrame.unionAll, rounds) if rounds else state.select("node", "block", F.col("new").alias("starts"), F.lit(0).alias("depth"))


def _numbered(edges: DataFrame, src: str, dst: str) -> tuple[DataFrame, DataFrame]:
    """The nodes as (number, node), and the distinct edges between their numbers."""
    e = _materialize(edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).distinct())
    nodes = materialize(with_sequence_id(e.select(F.col("a").alias("node")).union(e.select("b")).distinct(), [F.col("node")], "number"))
    starts, ends = nodes.toDF("src", "a"), nodes.toDF("dst", "b")
    return nodes, materialize(e.join(starts, "a").join(ends, "b").select("src", "dst"))


def transitive_closure(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """All pairs (src, dst) joined by a path of one or more edges, with the fewest edges.

    A node on a cycle is reachable from itself.  Output columns: src, dst, depth.
    """
    nodes, numbered = _numbered(edges, src, dst)
    bits = F.filter(F.sequence(F.lit(0), F.lit(_BLOCK - 1)), lambda i: F.getbit("starts", i) == 1)
    # Names join before the blocks are taken apart, so the join moves few rows.
    reached = _first_reached(numbered).join(nodes.toDF("node", "dst"), "node")
    pairs = reached.select("block", F.explode(bits).alias("bit"), "dst", "depth").withColumn("number", F.col("block") * _BLOCK + F.col("bit"))
    return pairs.join(nodes.toDF("number", "src"), "number").select("src", "dst", "depth")


def shortest_cycles(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Nodes that reach themselves, with the fewest edges of such a path.  Output columns: node, length."""
    nodes, numbered = _numbered(edges, src, dst)
    own = (F.col("block") == F.floor(F.col("number") / _BLOCK)) & (F.getbit("starts", F.col("number") % _BLOCK) == 1)
    return _first_reached(numbered).withColumnRenamed("node", "number").filter(own).join(nodes, "number").select("node", F.col("depth").alias("length"))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label each node with the smallest node of its undirected component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label.  Output columns: node, component.
    """
    und = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    und = _materialize(und.unionByName(und.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    lowest = F.when(F.col("u").isNotNull(), F.least("u", "v"))
    labels = _materialize(und.groupBy(F.col("u").alias("node")).agg(F.min(lowest).alias("label")))
    while True:
        proposed = (
            und.join(labels, und["v"] == labels["node"])
            .select(und["u"].alias("node"), labels["label"].alias("cand"))
            .groupBy("node")
            .agg(F.min("cand").alias("cand"))
        )
        step = labels.join(proposed, "node", "left").select(
            "node", F.col("label").alias("old"), F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label")
        )
        hop = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"),
            F.col("s.old").alias("old"),
            F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"),
        )
        hop = _materialize(hop)
        labels = hop.select("node", "label")
        if hop.filter("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def peel(edges: DataFrame, src: str = "src", dst: str = "dst") -> tuple[DataFrame, DataFrame]:
    """Settle nodes whose successors are all settled, round by round.

    Returns (node, depth) of the settled nodes, depth being the edges on the
    longest path out of the node, and the edges (src, dst) between the others:
    exactly the nodes that reach a cycle.  Each round reads only the edges
    that are still open, and there is one round for each depth.
    """
    left = _materialize(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct())
    nodes = left.select(F.col("src").alias("node")).union(left.select("dst")).distinct()
    done = _materialize(nodes.join(left.select(F.col("src").alias("node")), "node", "left_anti").withColumn("depth", F.lit(0)))
    depths, depth = done, 0
    while not done.isEmpty():
        depth += 1
        rest = _materialize(left.join(done.select(F.col("node").alias("dst")), "dst", "left_anti").select("src", "dst"))
        open_nodes = left.select(F.col("src").alias("node")).distinct()
        done = _materialize(open_nodes.join(rest.select(F.col("src").alias("node")), "node", "left_anti").withColumn("depth", F.lit(depth)))
        depths = depths.unionByName(done)
        left = rest
    return depths, left
