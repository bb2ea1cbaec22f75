"""Removal of passages of whole words that already occur earlier in the corpus.

A word goes when it lies in a window of ``width`` words that also starts at
an earlier place (smaller document id, or the same document and an earlier
start).  All windows are judged on the input, so the first copy stays whole.

Every window gets a Rabin-Karp hash, rolled over the hashes of its words,
and equal hashes are counted in Spark:

1. A window belongs to the smallest hash among its word groups, its *anchor*.
   Neighbouring windows mostly share it, so they travel as one row with one
   hash each, and equal windows meet at their anchor.  A window seen before
   in the same block of text is settled there and never travels as a hash,
   so a passage in a third of all documents arrives once a block.
2. Anchors that very many runs share, as with a common line among varying
   text, are counted first; their windows travel alone, by their own hash.
3. Per anchor, all but the earliest of equal windows are repeats.  Their
   runs merge into maximal intervals of words, which are cut out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.llm.common import SpanHash, cut_lineage, mixed, per_batch, row_blocks, ship_by_value, text_bytes, words
from academart.llm.repeats import merge_spans

BLOCK_BYTES = 1 << 22
#: Bytes of runs that are compared at once; the runs of one anchor always stay together.
CHUNK_BYTES = 1 << 24
#: An anchor with more runs than this is crowded: its windows are dealt out one by one.
CROWDED = 1_000
#: At most so many anchors count as crowded.  The others then hold under a millionth of all runs each.
CROWDED_ANCHORS = 1_000_000
#: Bytes of a window's hash that travel; the anchor tells windows apart as well.
HASH_BYTES = 6

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BASE = 0x9E3779B97F4A7C15
_RUNS = "anchor long, doc long, start long, size long, hashes binary"


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """The Rabin-Karp hash of every ``width`` consecutive codes, modulo 2^64."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = np.full(len(codes), _BASE, np.uint64)
    powers[0] = 1
    back = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(codes * np.cumprod(powers), dtype=np.uint64))
    return mixed((sums[width:] - sums[:n]) * np.cumprod(back))


def _pieces(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks of rows: first row, number of its first word, bytes and offsets.

    A text longer than a block comes in pieces that share ``width - 1`` words.
    """
    for a, b in row_blocks(offsets, BLOCK_BYTES):
        low, high = int(offsets[a]), int(offsets[b])
        if high - low <= BLOCK_BYTES:
            yield a, 0, data[low:high], offsets[a : b + 1] - low
            continue
        word, size = 0, BLOCK_BYTES
        while low + size < high:
            starts, stops, _ = words(data[low : low + size], np.array([0, size]), _SPACE)
            whole = int(np.count_nonzero(stops < size))
            if whole < 2 * width:
                size *= 2
                continue
            yield a, word, data[low : low + stops[whole - 1]], np.array([0, stops[whole - 1]])
            word += whole - width + 1
            low += int(starts[whole - width + 1])
            size = BLOCK_BYTES
        yield a, word, data[low:high], np.array([0, high - low])


def _windows(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Row, first word, hash and anchor of every window that lies in one row."""
    starts, stops, rows = words(data, offsets, _SPACE)
    if len(starts) < width:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    codes = SpanHash(data).spans(starts, stops)
    group = max(1, width // 4)
    at = np.flatnonzero(rows[: len(rows) - width + 1] == rows[width - 1 :])
    anchors = np.lib.stride_tricks.sliding_window_view(rolling_hashes(codes, group), width - group + 1).min(axis=1)
    first_word = np.searchsorted(rows, np.arange(len(offsets)))
    return rows[at], at - first_word[rows[at]], rolling_hashes(codes, width)[at], anchors[at]


def _run_starts(rows: np.ndarray, starts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Where a new run of neighbouring windows with one anchor begins."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (starts[1:] != starts[:-1] + 1) | (anchors[1:] != anchors[:-1])
    return np.flatnonzero(new)


def _count_runs(width: int):
    """(doc, text) rows to the number of runs of every anchor in a block."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        data, offsets = text_bytes(batch.column(1))
        for _, _, piece, bounds in _pieces(data, offsets, width):
            rows, starts, _, anchors = _windows(piece, bounds, width)
            found, runs = np.unique(anchors[_run_starts(rows, starts, anchors)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(runs.astype(np.int64))], names=["anchor", "runs"])

    return per_batch(work)


def _deal_runs(width: int, crowded: np.ndarray):
    """(doc, text) rows to runs of windows.  Runs without hashes are known repeats."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = batch.take(pc.sort_indices(batch.column(0)))
        docs = batch.column(0).to_numpy()
        data, offsets = text_bytes(batch.column(1))
        for row, word, piece, bounds in _pieces(data, offsets, width):
            rows, starts, keys, anchors = _windows(piece, bounds, width)
            if not len(rows):
                continue
            starts = starts + word
            order = np.argsort(keys, kind="stable")
            again = np.zeros(len(keys), bool)
            again[order[1:]] = keys[order[1:]] == keys[order[:-1]]
            places = mixed(docs[row + rows].astype(np.uint64) ^ mixed((starts >> 6).astype(np.uint64)))
            anchors = np.where(again, places, np.where(np.isin(anchors, crowded), mixed(keys), anchors))
            for repeats in (False, True):
                at = np.flatnonzero(again == repeats)
                first = _run_starts(rows[at], starts[at], anchors[at])
                sizes = np.diff(np.append(first, len(at)))
                hashes = pa.nulls(len(first), pa.binary())
                if not repeats:
                    cut = keys[at].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                    ends = np.append(first, len(at)).astype(np.int32) * HASH_BYTES
                    hashes = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(cut))])
                at = at[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[at].view(np.int64)), pa.array(docs[row + rows[at]]), pa.array(starts[at]), pa.array(sizes.astype(np.int64)), hashes],
                    names=["anchor", "doc", "start", "size", "hashes"],
                )

    return per_batch(work)


def _find_repeats(width: int):
    """Runs in order of (anchor, doc, start) to the intervals of words that windows repeat."""

    def intervals(part: pa.Table) -> pa.RecordBatch:
        docs, starts, sizes = (part[name].to_numpy() for name in ("doc", "start", "size"))
        known = part["hashes"].is_null().to_numpy()
        runs = np.flatnonzero(~known)
        data, _ = text_bytes(part["hashes"].combine_chunks())
        keys = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
        keys[:, 2:] = data.reshape(-1, HASH_BYTES)
        runs = np.repeat(runs, sizes[runs])
        keys = keys.view(np.uint64)[:, 0] | (mixed(part["anchor"].to_numpy().view(np.uint64)) & np.uint64(0xFFFF))[runs]
        order = np.argsort(keys, kind="stable")
        again = np.sort(order[1:][keys[order[1:]] == keys[order[:-1]]])
        first = np.append(0, np.cumsum(np.where(known, 0, sizes)))
        rows, at = runs[again], again - first[runs[again]]
        rows, at, stops = merge_spans(np.append(rows, np.flatnonzero(known)), np.append(at, np.zeros(known.sum(), np.int64)), np.append(at + width, sizes[known] + width - 1))
        return pa.RecordBatch.from_arrays([pa.array(docs[rows]), pa.array(starts[rows] + at), pa.array(starts[rows] + stops)], names=["doc", "start", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) < CHUNK_BYTES:
                continue
            whole = pa.Table.from_batches(held)
            anchors = whole["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield intervals(whole.slice(0, cut))
                held = whole.slice(cut).combine_chunks().to_batches()
        if held:
            yield intervals(pa.Table.from_batches(held))

    return run


def _cut_words(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(doc, text, intervals) rows to the kept words of every text."""
    _, sizes = text_bytes(batch.column(1))
    for a, b in row_blocks(sizes, BLOCK_BYTES):
        part = batch.slice(a, b - a)
        data, offsets = text_bytes(part.column(1))
        starts, stops, rows = words(data, offsets, _SPACE)
        first = np.searchsorted(rows, np.arange(part.num_rows + 1))
        spans = part.column(2)
        owner = np.repeat(np.arange(part.num_rows), spans.value_lengths().fill_null(0).to_numpy())
        low, high = (x.to_numpy() for x in spans.flatten().flatten())
        change = np.zeros(len(rows) + 1, np.int64)
        np.add.at(change, first[owner] + low, 1)
        np.add.at(change, first[owner] + high, -1)
        kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
        joined = np.append(rows[kept][1:] == rows[kept][:-1], False)[: len(kept)]
        out = data.copy()  # a kept word with another after it keeps one separator, as a space
        out[stops[kept[joined]]] = 32
        mask = np.zeros(len(data) + 1, np.int8)
        np.add.at(mask, starts[kept], 1)
        np.add.at(mask, stops[kept] + joined, -1)
        inside = np.cumsum(mask[:-1], dtype=np.int8) > 0
        lengths = np.bincount(rows[kept], weights=stops[kept] + joined - starts[kept], minlength=part.num_rows).astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(np.append(0, np.cumsum(lengths))), pa.py_buffer(out[inside])])
        total = np.diff(first)
        left = np.bincount(rows[kept], minlength=part.num_rows)
        yield pa.RecordBatch.from_arrays(
            [part.column(0), pa.array(total.astype(np.int64)), pa.array((total - left).astype(np.int64)), texts.cast(pa.binary())],
            names=["id", "n_words", "n_removed", "kept"],
        )


def _with_places(docs: DataFrame) -> DataFrame:
    """Add ``doc``, a number of each row's own in the order of ``id``; mostly the id itself."""
    shared = docs.groupBy("id").count().filter("count > 1 or id is null")
    if shared.isEmpty():
        return docs.withColumn("doc", F.col("id"))
    order = [F.col("id").asc_nulls_last(), F.xxhash64("text").asc(), F.monotonically_increasing_id().asc()]
    return cut_lineage(docs.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("doc", F.monotonically_increasing_id()))


def remove_repeated_windows(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut earlier-seen windows of ``width`` words out of every text.

    One row per row of ``docs``: its id, n_words, n_removed and ``kept``, the
    other words joined by one space.  Words are what ASCII white space
    separates, compared exactly.  ``id_col`` is a whole number that orders
    the documents.  Rows that share an id are documents of their own, in an
    order that their text decides; rows without an id come last.  A null
    text has no words.
    """
    texts = _with_places(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")))
    read = texts.select("doc", "text")
    counted = read.mapInArrow(_count_runs(width), "anchor long, runs long").groupBy("anchor").agg(F.sum("runs").alias("runs"))
    crowded = counted.filter(F.col("runs") > CROWDED).orderBy(F.desc("runs"), "anchor").limit(CROWDED_ANCHORS).select("anchor").toArrow()
    repeats = (
        read.mapInArrow(_deal_runs(width, crowded["anchor"].to_numpy().view(np.uint64)), _RUNS)
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc", "start")
        .mapInArrow(_find_repeats(width), "doc long, start long, stop long")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    left = texts.join(repeats, "doc", "left").select("id", "text", "spans").mapInArrow(per_batch(_cut_words), "id long, n_words long, n_removed long, kept binary")
    return left.select(F.col("id").alias(id_col), "n_words", "n_removed", F.col("kept").cast("string").alias("kept"))


ship_by_value(sys.modules[__name__])
