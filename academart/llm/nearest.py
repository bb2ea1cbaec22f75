"""Nearest neighbours along shifted space-filling curves.

Vectors are turned onto their main axes; each curve is a Hilbert ordering of
some of these axes after a shift of its own.  Spark range-partitions the
vectors by curve position, and each query meets the vectors in a window
around it; the windows of all curves merge, and the nearest by true distance
are kept.

That gives each query a radius.  In data without structure to follow, close
vectors may lie anywhere on a curve, so the search ends with a check that
makes it exact: neighbouring vectors of a curve form blocks with a bounding
box on the main axes, and a block is compared again only if its box reaches
into the query's radius.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academart.llm.common import cut_lineage, per_batch, ship_by_value

#: Most vectors that the axes and cell bounds are fitted on; every vector is indexed.
FIT_ROWS = 4096
CURVES = 4
AXES = 7
BITS = 8
WINDOW = 200
BLOCK = 256
#: Most queries sent to all blocks in one pass.
PASS_QUERIES = 1 << 14


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on a Hilbert curve of points with whole coordinates below 2^bits, one row each."""
    x = cells.T.astype(np.int64).copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:  # undo the turns of each sub-cube, from the largest
        for i in range(n):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(turned, q - 1, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    carry = np.zeros_like(x[0])
    q = top
    while q > 1:
        carry ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= carry
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            keys = (keys << 1) | ((x[i] >> bit) & 1)
    return keys


class Curves:
    """Main axes of a sample and the cells of each curve."""

    def __init__(self, sample: np.ndarray, seed: int = 3):
        size = sample.shape[1]
        self.center = sample.mean(axis=0)
        self.axes = np.linalg.svd(sample - self.center, full_matrices=True)[2].T
        turned = (sample - self.center) @ self.axes
        random = np.random.default_rng(seed)
        used = min(size, AXES)
        self.picked = [np.arange(c * used, c * used + used) % size for c in range(CURVES)]
        spread = np.maximum(turned.max(axis=0) - turned.min(axis=0), 1e-9)
        self.low = turned.min(axis=0) - random.uniform(0, 0.5, (CURVES, size)) * spread
        self.scale = (1 << BITS) / (1.5 * spread)

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.center) @ self.axes

    def keys(self, vectors: np.ndarray, curve: int) -> np.ndarray:
        axes = self.picked[curve]
        cells = (self.turn(vectors)[:, axes] - self.low[curve][axes]) * self.scale[axes]
        return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64), BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _pairs(queries: np.ndarray, vectors: np.ndarray, q: np.ndarray, v: np.ndarray) -> np.ndarray:
    out = np.empty(len(q))
    for a in range(0, len(q), 1 << 14):
        part = slice(a, a + (1 << 14))
        out[part] = np.sqrt(((queries[q[part]] - vectors[v[part]]) ** 2).sum(axis=1))
    return out


def _best(query: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the k nearest others of each query, ties to the smaller id; repeated pairs count once."""
    order = np.lexsort((other, score, query))
    query, other = query[order], other[order]
    new = np.ones(len(order), bool)
    new[1:] = (query[1:] != query[:-1]) | (other[1:] != other[:-1])
    order, query = order[new], query[new]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


def _result(query, other, score) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(other), pa.array(score)], names=["query", "id", "score"])


_FOUND = "query long, id long, score double"


def _search_windows(k: int):
    """(curve, key, id, vector, is_query) rows in curve order to each query's nearest within its windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            done = held.num_rows - WINDOW
            if done > fresh:
                yield search(held.combine_chunks(), fresh, done)
                cut = max(0, done - WINDOW)
                held, fresh = held.slice(cut), done - cut
        if held is not None and held.num_rows > fresh:
            yield search(held.combine_chunks(), fresh, held.num_rows)

    def search(rows: pa.Table, start: int, stop: int) -> pa.RecordBatch:
        curve, ids = rows["curve"].to_numpy(), rows["id"].to_numpy()
        vectors = _matrix(rows["vector"].combine_chunks()).astype(float)
        asks = np.flatnonzero(rows["is_query"].to_numpy(zero_copy_only=False)[start:stop]) + start
        near = asks[:, None] + np.arange(-WINDOW, WINDOW + 1)
        q, v = np.broadcast_to(asks[:, None], near.shape).ravel(), np.clip(near, 0, len(ids) - 1).ravel()
        real = (near.ravel() == v) & (curve[v] == curve[q]) & (ids[v] != ids[q])
        q, v = q[real], v[real]
        score = _pairs(vectors, vectors, q, v)
        best = _best(ids[q], ids[v], score, k)
        return _result(ids[q][best], ids[v][best], score[best])

    return run


def _search_blocks(curves: Curves, ids: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int):
    """Vectors in curve order to those that lie within the radius of a query."""
    turned = curves.turn(queries)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, vectors = batch.column(0).to_numpy(), _matrix(batch.column(1)).astype(float)
        place = curves.turn(vectors)
        found = []
        for a in range(0, len(own), BLOCK):
            part = place[a : a + BLOCK]
            low, high = part.min(axis=0), part.max(axis=0)
            gap = np.maximum(np.maximum(low - turned, turned - high), 0)
            near = np.flatnonzero((gap**2).sum(axis=1) <= (radius * (1 + 1e-9)) ** 2 + 1e-9)
            square = (turned[near] ** 2).sum(axis=1)[:, None] + (part**2).sum(axis=1) - 2 * turned[near] @ part.T
            q, v = np.nonzero(square <= ((radius[near] * (1 + 1e-9)) ** 2 + 1e-9)[:, None])
            q, v = near[q], v + a
            other = own[v] != ids[q]
            q, v = q[other], v[other]
            score = _pairs(queries, vectors, q, v)
            best = _best(ids[q], own[v], score, k)
            found.append((ids[q][best], own[v][best], score[best]))
        query, other, score = (np.concatenate(x) for x in zip(*found, strict=True))
        best = _best(query, other, score, k)
        yield _result(query[best], other[best], score[best])

    return per_batch(work)


def nearest(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest other rows of each query row: query_id, rank, the id column, score (Euclidean distance).

    ``is_query`` is a condition on the columns of ``vectors``.  Rows without an id,
    and vectors that are null, all zero, or hold a null or non-finite
    component take no part, nor do vectors of another length than most.
    """
    number = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), number.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    empty = rows.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return empty
    rows = rows.filter(F.size("vector") == sizes["size"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).select("vector").toArrow().combine_chunks()
    curves = Curves(_matrix(sample["vector"].combine_chunks()))

    def place(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        points = _matrix(batch.column(1))
        for curve in range(CURVES):
            columns = [pa.array(np.full(len(points), curve, np.int32)), pa.array(curves.keys(points, curve)), *batch.columns]
            yield pa.RecordBatch.from_arrays(columns, names=["curve", "key", "id", "vector", "is_query"])

    placed = rows.mapInArrow(per_batch(place), "curve int, key long, id long, vector array<double>, is_query boolean")
    order = ["curve", "key", "id"]
    seen = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_search_windows(k), _FOUND)
    by_score = Window.partitionBy("query").orderBy("score", "id")
    seen = cut_lineage(seen.distinct().withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k))
    reach = seen.groupBy("query").agg(F.when(F.count("*") == k, F.max("score")).alias("radius"))
    asks = cut_lineage(rows.filter("is_query").join(reach, F.col("id") == F.col("query"), "left").select("id", "vector", "radius"))

    line = placed.filter("curve = 0").repartitionByRange("key", "id").sortWithinPartitions("key", "id").select("id", "vector")
    parts = asks.count() // PASS_QUERIES + 1
    found = seen.select("query", "id", "score")
    for part in range(parts):
        some = asks.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        if some.num_rows:
            radius = some["radius"].fill_null(float("inf")).to_numpy()
            search = _search_blocks(curves, some["id"].to_numpy(), _matrix(some["vector"].combine_chunks()), radius, k)
            found = found.unionByName(line.mapInArrow(search, _FOUND))
    found = found.groupBy("query", "id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(by_score))
    return found.filter(F.col("rank") <= k).select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")


ship_by_value(sys.modules[__name__])
