"""Short codes for vectors: product quantisation in exact whole numbers.

Vectors are scaled to integers and cut into equal parts, and each part is
replaced by the number of the nearest entry of its codebook.  All arithmetic
is exact, so the codes do not depend on the order of rows, on partitions or
on the processor: integers are split into limbs so small that a float64
matrix product of limbs stays below 2^53, and the products are put together
again in int64.  The nearest entry is the first of the smallest distances.

Each round of training reads the table once.  Tasks send sums and counts per
codebook entry, whose number the parameters bound.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from academart.llm.common import per_batch, ship_by_value

#: Scaled components stay below this, so that distances fit 64 bits for parts of up to 16 components.
LARGEST = 1 << 28


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Float64 matrices whose sum, the i-th times 2^(i * bits), is ``x``; all but the last are not negative."""
    out = []
    while len(x) and max(-int(x.min()), int(x.max())) >= 1 << bits:
        out.append((x & ((1 << bits) - 1)).astype(np.float64))
        x = x >> bits
    return [*out, x.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of int64 matrices, exact wherever the result fits 64 bits."""
    bits = (53 - a.shape[1].bit_length()) // 2
    out = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            out += (x @ y.T).astype(np.int64) << ((i + j) * bits)
    return out


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of every part, and its squared distance."""
    distances = (parts**2).sum(axis=1)[:, None] - 2 * exact_products(parts, entries) + (entries**2).sum(axis=1)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(parts)), chosen]


@dataclass
class Codebooks:
    """``entries`` of shape (parts, entries, components) for vectors of ``size`` components times ``scale``."""

    entries: np.ndarray
    size: int
    scale: int

    def parts(self, column: pa.Array) -> np.ndarray:
        """Vectors as scaled integers, by part; a last part that falls short ends in zeros."""
        count, _, width = self.entries.shape
        values = column.flatten().to_numpy().astype(np.float64).reshape(-1, self.size)
        out = np.zeros((len(values), count * width), np.int64)
        out[:, : self.size] = np.floor(values * self.scale)
        return out.reshape(-1, count, width).swapaxes(0, 1)


def _usable(vector: str, scale: int) -> Column:
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False))), F.lit(False))


def _sum_parts(books: Codebooks):
    """(vector,) rows to the sum and count of the parts nearest to each codebook entry."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for part, (values, entries) in enumerate(zip(books.parts(batch.column(0)), books.entries, strict=True)):
            chosen, _ = nearest_entries(values, entries)
            for entry in np.unique(chosen).tolist():
                mine = values[chosen == entry]
                rows += [(part, entry, i, total, len(mine)) for i, total in enumerate(mine.sum(axis=0).tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], names=["part", "entry", "component", "total", "members"])

    return per_batch(work)


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> Codebooks:
    """Codebooks that start as the parts of the vectors with the smallest ids.

    In each round every part goes to its nearest entry, and an entry becomes
    the mean of its parts, rounded down; one without parts stays.  Of equal
    ids the smaller vector comes first, and null ids come last.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(_usable("vector", scale))
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    size = len(first[0]) if len(first) else 0
    width = -(-size // parts)
    first = first.filter(pa.compute.equal(pa.compute.list_value_length(first), size))
    books = Codebooks(np.zeros((parts, 0, width), np.int64), size, scale)
    if not size:
        return books
    books.entries = books.parts(first).copy()
    rows = usable.filter(F.size("vector") == size).select("vector")
    for _ in range(rounds):
        sums = (
            rows.mapInArrow(_sum_parts(books), "part long, entry long, component long, total long, members long")
            .groupBy("part", "entry", "component")
            .agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
            .toArrow()
        )
        part, entry, component, total, members = (sums[name].to_numpy() for name in sums.column_names)
        books.entries = books.entries.copy()
        books.entries[part, entry, component] = total // members
    return books


def _code_parts(books: Codebooks):
    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chosen, distances = zip(*(nearest_entries(v, e) for v, e in zip(books.parts(batch.column(1)), books.entries, strict=True)), strict=True)
        codes = np.stack(chosen, axis=1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(np.sum(distances, axis=0)), batch.column(2)],
            names=["id", "codes", "error", "kept"],
        )

    return per_batch(work)


def encode(vectors: DataFrame, books: Codebooks, keep: str, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Codes of every vector: its id, ``codes`` (an entry number for each part), ``error`` (squared distance) and column ``keep``.

    Vectors are left out if they are null or empty, hold a component that is
    null, not finite or ``LARGEST`` and more when scaled, or are not as long
    as those the codebooks were made for.
    """
    kind = vectors.schema[keep].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(keep).alias("kept"))
    rows = rows.filter(_usable("vector", books.scale) & (F.size("vector") == books.size) & F.lit(books.size > 0))
    coded = rows.mapInArrow(_code_parts(books), f"id long, codes array<int>, error long, kept {kind}")
    return coded.select(F.col("id").alias(id_col), "codes", "error", F.col("kept").alias(keep))


ship_by_value(sys.modules[__name__])
