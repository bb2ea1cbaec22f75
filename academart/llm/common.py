"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from academart.session import ensure_checkpoint_dir

_U64 = np.uint64


def ship_by_value(module) -> None:
    """Send a module's functions to executors by value, so they need not have it installed."""
    cloudpickle.register_pickle_by_value(module)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder; a table may be a file or a folder of files."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, computing it once, and return it read back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the n + 1 row offsets into them (null: empty)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    x = x ^ (x >> _U64(32))
    x = x * _U64(0xD6E8FEB86659FD93)
    x ^= x >> _U64(32)
    x *= _U64(0xD6E8FEB86659FD93)
    x ^= x >> _U64(32)
    return x


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base and of its inverse modulo 2^64."""
    base = 0x9E3779B97F4A7C15
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, b, _U64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=_U64))
    return out[0], out[1]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = [mixed(np.arange(1, 257, dtype=_U64) * _U64(k)) | _U64(1) for k in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


class SpanHash:
    """64-bit hashes of any byte spans of one array, each in constant time.

    Spans with the same bytes have the same hash wherever they stand.
    ``kind`` picks one of two independent hash functions.
    """

    def __init__(self, data: np.ndarray, kind: int = 0):
        up, self._down = _powers(1 << max(16, int(len(data)).bit_length()))
        self._sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(_CODES[kind][data] * up[: len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mixed((self._sums[stops] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position that has so many."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, _U64)
        return mixed((self._sums[length:] - self._sums[:n]) * self._down[:n])


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes that are no separator, within rows: starts, stops, and the row of each.

    ``separators`` is a table of 256 flags.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return starts, stops, np.searchsorted(offsets, starts, side="right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


def row_blocks(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes each, or of one row that is longer."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        stop = min(rows, max(stop, start + 1))
        yield start, stop
        start = stop


def per_batch(work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]):
    """Wrap a function of one Arrow batch for ``DataFrame.mapInArrow``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)

    return run


ship_by_value(sys.modules[__name__])
