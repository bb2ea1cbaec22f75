"""Finds benchmark items inside documents, small edits included.

Texts are compared in lower case with every run of ASCII punctuation and
white space as one space.  By the q-gram lemma a copy of an item of m bytes
with at most e edits shares m + 1 - q - q * e of its q-grams with the
document, all on diagonals no further than e apart.  Shared q-grams are
counted in diagonal bands that overlap by half, so one band holds them all.
Bands that reach the bound are regions, and a banded alignment then
tells the true number of edits.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.llm.common import SpanHash, per_batch, row_blocks, ship_by_value, text_bytes

GRAM = 10
#: Edits allowed per byte of an item.
EDIT_SHARE = 0.08
BLOCK_BYTES = 1 << 21
#: Bytes of items searched in one pass over the documents; a larger benchmark takes more passes.
ITEM_BYTES = 1 << 24
_FILTER = np.uint64((1 << 22) - 1)
_PLAIN = np.full(256, 32, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _PLAIN[_low:_high] = np.arange(_low, _high)
_PLAIN[65:91] = np.arange(97, 123)


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in the form they are compared in, without space at their start."""
    data = _PLAIN[data]
    space = data == 32
    kept = np.ones(len(data), bool)
    kept[1:] = ~(space[1:] & space[:-1])
    edges = offsets[:-1][np.diff(offsets) > 0]
    kept[edges] = ~space[edges]
    return data[kept], np.append(0, np.cumsum(kept))[offsets]


@dataclass(frozen=True)
class Items:
    """Benchmark items and an index of their q-grams."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    edits: np.ndarray
    bound: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @classmethod
    def build(cls, ids: list[int], texts: list[str]) -> Items:
        data, offsets = plain(*text_bytes(pa.array(texts, pa.string())))
        sizes = np.diff(offsets)
        edits = np.maximum(0, np.minimum((sizes * EDIT_SHARE).astype(np.int64), (sizes - GRAM) // GRAM))
        at = np.concatenate([np.arange(a, max(a, b - GRAM + 1)) for a, b in zip(offsets, offsets[1:], strict=False)] or [np.zeros(0, np.int64)]).astype(np.int64)
        hashes = SpanHash(data).windows(GRAM)[at] if len(at) else np.zeros(0, np.uint64)
        order = np.argsort(hashes, kind="stable")
        grams, first = np.unique(hashes[order], return_index=True)
        owner = np.searchsorted(offsets, at[order], side="right") - 1
        bound = sizes + 1 - GRAM - GRAM * edits
        return cls(np.array(ids), data, offsets, edits, bound, grams, np.append(first, len(order)), owner, at[order] - offsets[owner])


def align(regions: np.ndarray, patterns: np.ndarray, sizes: np.ndarray, widths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each pattern into a stretch of its region within its band, and where the first such stretch ends.

    Row i of the band after k pattern bytes holds the stretches that end k
    bytes after one of the region's first ``widths[i]`` positions.
    """
    n, longest = patterns.shape
    width = regions.shape[1] - longest
    steps = np.arange(width, dtype=np.int32)
    outside = steps >= widths[:, None]
    costs = np.where(outside, np.int32(1 << 29), np.int32(0))
    best, ends = np.full(n, np.iinfo(np.int32).max, np.int32), np.zeros(n, np.int64)
    for k in range(longest):
        new = costs + (regions[:, k : k + width] != patterns[:, k, None])
        new[:, :-1] = np.minimum(new[:, :-1], costs[:, 1:] + 1)
        costs = np.minimum.accumulate(new - steps, axis=1) + steps
        ended = sizes == k + 1
        if ended.any():
            last = np.where(outside[ended], np.int32(1 << 29), costs[ended])
            best[ended], ends[ended] = last.min(axis=1), last.argmin(axis=1) + k + 1
    return best, ends


def find(data: np.ndarray, offsets: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows with an item in them: row, item number and edits, once for each pair."""
    none = np.zeros(0, np.int64)
    data, offsets = plain(data, offsets)
    if len(data) < GRAM or not len(items.grams):
        return none, none, none
    known = np.zeros(int(_FILTER) + 1, bool)
    known[(items.grams & _FILTER).astype(np.int64)] = True
    hashes = SpanHash(data).windows(GRAM)
    at = np.flatnonzero(known[(hashes & _FILTER).astype(np.int64)])
    gram = np.searchsorted(items.grams, hashes[at])
    gram[gram == len(items.grams)] = 0
    hit = items.grams[gram] == hashes[at]
    at, gram = at[hit], gram[hit]
    counts = items.first[gram + 1] - items.first[gram]
    posting = np.repeat(items.first[gram] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    at, item = np.repeat(at, counts), items.owner[posting]
    # Each item has bands of its own width, so that no band holds copies in two documents.
    half, lengths = items.edits + 1, np.diff(items.offsets)
    longest, widest = int(lengths.max()), 4 * int(half.max())
    diagonal = at - items.place[posting] + longest
    band = diagonal // half[item]
    keys = np.concatenate([band, band - 1]) * len(items.ids) + np.tile(item, 2)
    keys, shared = np.unique(keys, return_counts=True)
    band, item = keys // len(items.ids), keys % len(items.ids)
    enough = shared >= items.bound[item]
    band, item = band[enough], item[enough]
    by_size = np.argsort(lengths[item], kind="stable")
    band, item = band[by_size], item[by_size]
    before = longest + 2 * int(half.max())
    padded = np.concatenate([np.zeros(before, np.uint8), data, np.zeros(longest + widest, np.uint8)])
    found = []
    for a in range(0, len(item), 512):
        some = item[a : a + 512]
        sizes, widths = lengths[some], 4 * half[some]
        start = band[a : a + 512] * half[some] - half[some] - longest  # the region's place in the data
        reach = np.arange(int(sizes.max()))
        patterns = items.data[np.minimum(items.offsets[some][:, None] + reach, len(items.data) - 1)]
        places = start[:, None] + np.arange(len(reach) + int(widths.max()))
        regions = padded[np.minimum(places + before, len(padded) - 1)]
        edits, ends = align(regions, patterns, sizes, widths)
        row = np.searchsorted(offsets, np.clip(start + ends - sizes // 2, 0, len(data) - 1), side="right") - 1
        low, high = offsets[row], offsets[row + 1]
        good = edits <= items.edits[some]
        # A stretch that may reach into a neighbour is compared again with its own document alone.
        over = np.flatnonzero(good & ((start + ends - sizes - items.edits[some] < low) | (start + ends > high)))
        if len(over):
            own = (places[over] >= low[over, None]) & (places[over] < high[over, None])
            edits[over] = align(np.where(own, regions[over], 0), patterns[over], sizes[over], widths[over])[0]
            good = edits <= items.edits[some]
        found.append(np.stack([row[good], some[good], edits[good]], 1))
    if not found:
        return none, none, none
    found = np.concatenate(found)
    found = found[np.lexsort(found.T[::-1])]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    return tuple(found[new].T)


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The benchmark in parts of a bounded size."""
    rows = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // ITEM_BYTES + 1
    for part in range(parts):
        found = rows.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        if found:
            yield Items.build([-1 if r.id is None else r.id for r in found], [r.text for r in found])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The benchmark items each document holds: its id, item_id, edits; one row for each pair found.

    Clean, null and empty texts have no row.  Items shorter than ``GRAM``
    bytes match nothing; an item without an id is reported as -1.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, item_id long, edits int"

    def search(items: Items):
        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            data, offsets = text_bytes(batch.column(1))
            for a, b in row_blocks(offsets, BLOCK_BYTES):
                rows, item, edits = find(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], items)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(a + rows)), pa.array(items.ids[item]), pa.array(edits.astype(np.int32))], names=[id_col, "item_id", "edits"]
                )

        return per_batch(work)

    texts = docs.select(id_col, F.col(text_col).cast("string"))
    found = [texts.mapInArrow(search(items), schema) for items in _passes(benchmark, item_id_col, item_text_col)]
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all columns stay as they are."""
    place = docs.columns.index(text_col)

    def search(items: Items):
        def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            data, offsets = text_bytes(batch.column(place))
            clean = np.ones(batch.num_rows, bool)
            for a, b in row_blocks(offsets, BLOCK_BYTES):
                clean[a + find(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], items)[0]] = False
            yield batch.filter(pa.array(clean))

        return per_batch(work)

    for items in _passes(benchmark, item_id_col, item_text_col):
        docs = docs.mapInArrow(search(items), docs.schema)
    return docs


ship_by_value(sys.modules[__name__])
