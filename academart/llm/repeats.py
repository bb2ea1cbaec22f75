"""Removal of passages that already occur earlier in the corpus, to the byte.

A byte goes when it lies in a string of ``length`` bytes that also starts at
an earlier position (smaller document id, or the same document and an
earlier start).  All strings are judged on the input, so the first copy of a
passage stays whole.

That is the test "longest previous factor >= length" on the suffix order of
the whole corpus.  Strings of ``length`` bytes can only be equal if they
hold the same minimal fingerprint, their *anchor*; so the corpus is cut into
overlapping segments, each holding the strings of one anchor, and suffixes
are compared per anchor:

1. Each text gives its segments as (anchor, fingerprint, place).  Of equal
   segments all but the first are removed without comparing bytes, first
   inside a batch, so that a passage in a third of all documents reaches the
   shuffle once per batch, then per anchor.
2. Where one anchor has several different segments, as at the ends of copied
   passages, their bytes are fetched and put in suffix order, and the
   longest-previous-factor test finds the repeated strings.
3. The removed spans of a document are merged and cut out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from academart.llm.common import SpanHash, cut_lineage, mixed, per_batch, row_blocks, ship_by_value, text_bytes

ANCHOR_BYTES = 32
BLOCK_BYTES = 1 << 20
_PLACE = np.uint64((1 << 22) - 1)
#: Bytes of segments that are put in suffix order at once; one anchor's segments always stay together.
SUFFIX_BYTES = 1 << 20


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    rest = width - size
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def segments(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut rows into segments: first byte, end, anchor hash and fingerprint of each.

    Every string of ``length`` bytes within a row lies in exactly one
    segment, chosen by the string's content alone.
    """
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    grams = SpanHash(data).windows(ANCHOR_BYTES)
    keys = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    owner = (_sliding_min(keys, length - ANCHOR_BYTES + 1) & _PLACE).astype(np.int64)
    crossing = np.zeros(len(owner) + 1, np.int64)
    np.add.at(crossing, np.clip(offsets[1:-1] - length + 1, 0, len(owner)), 1)
    np.add.at(crossing, np.clip(offsets[1:-1], 0, len(owner)), -1)
    inside = np.cumsum(crossing[:-1]) == 0
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | ~inside[:-1]
    begins = np.flatnonzero(new & inside)
    last = np.ones(len(owner), bool)
    last[:-1] = new[1:] | ~inside[1:]
    ends = np.flatnonzero(last & inside) + length
    return begins, ends, grams[owner[begins]], SpanHash(data, 1).spans(begins, ends)


def merge_spans(rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of a row that overlap or touch."""
    if not len(rows):
        return rows, starts, stops
    order = np.lexsort((starts, rows))
    rows, starts, stops = rows[order], starts[order], stops[order]
    shift = rows.astype(np.int64) * (int(stops.max()) + 1)
    reach = np.maximum.accumulate(stops + shift)
    new = np.ones(len(rows), bool)
    new[1:] = (starts[1:] + shift[1:] > reach[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    return rows[first], starts[first], (reach - shift)[np.append(first[1:], len(rows)) - 1]


def _mark_segments(length: int):
    """Documents to (anchor, segment, doc, start, size, repeated) rows."""

    def pieces(data, offsets):
        for a, b in row_blocks(offsets, BLOCK_BYTES):
            low, high = offsets[a], offsets[b]
            if high - low <= BLOCK_BYTES:
                yield a, 0, data[low:high], offsets[a : b + 1] - low
                continue
            for at in range(low, high, BLOCK_BYTES):  # one long text: pieces overlap, so that no string is missed
                piece = data[at : min(high, at + BLOCK_BYTES + length - 1)]
                yield a, at - low, piece, np.array([0, len(piece)])

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        docs = batch.column(0).to_numpy()
        data, offsets = text_bytes(batch.column(1))
        for row, shift, piece, bounds in pieces(data, offsets):
            begins, ends, anchors, prints = segments(piece, bounds, length)
            rows = np.searchsorted(bounds, begins, side="right") - 1
            starts, sizes, ids = begins - bounds[rows] + shift, ends - begins, docs[row + rows]
            order = np.lexsort((starts, ids, prints, anchors))
            same = (anchors[order][1:] == anchors[order][:-1]) & (prints[order][1:] == prints[order][:-1])
            first = np.maximum.accumulate(np.where(np.append(True, ~same)[: len(order)], np.arange(len(order)), 0))
            later = np.zeros(len(order), bool)
            later[order] = (ids[order] != ids[order][first]) | (starts[order] != starts[order][first])
            gone, from_, to = merge_spans(rows[later], starts[later], (starts + sizes)[later])
            spread = mixed(docs[row + gone].astype(np.uint64) ^ mixed(from_.astype(np.uint64)))
            kept = ~later
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([anchors[kept], spread]).view(np.int64)),
                    pa.array(np.concatenate([prints[kept], spread]).view(np.int64)),
                    pa.array(np.concatenate([ids[kept], docs[row + gone]])),
                    pa.array(np.concatenate([starts[kept], from_])),
                    pa.array(np.concatenate([sizes[kept], to - from_]).astype(np.int64)),
                    pa.array(np.repeat([False, True], [kept.sum(), len(gone)])),
                ],
                names=["anchor", "segment", "doc", "start", "size", "repeated"],
            )

    return per_batch(work)


def repeated_strings(data: np.ndarray, lefts: np.ndarray, length: int) -> np.ndarray:
    """Positions whose longest previous factor is at least ``length``.

    ``lefts`` holds for each byte how many bytes its segment has from there;
    earlier segments stand first.  Suffixes are ordered by their first
    ``length`` bytes, by doubling the compared prefix, and equal ones by
    position.  In that order the previous smaller position of a suffix that
    repeats is its neighbour, which shares all ``length`` bytes; the first of
    its kind shares fewer with its previous and next smaller positions.
    """
    word = min(8, length)
    ranks = np.zeros(len(data), np.uint64)
    for i in range(word):
        ranks[: len(data) - i] = (ranks[: len(data) - i] << np.uint64(8)) | data[i:]
    size = word
    at = np.flatnonzero(lefts >= size)
    while size < length:
        step = min(size, length - size)
        if size == word:
            _, found = np.unique(ranks[at], return_inverse=True)
            ranks = np.zeros(len(data), np.uint64)
            ranks[at] = found
        at = np.flatnonzero(lefts >= size + step)
        _, found = np.unique((ranks[at] << np.uint64(32)) | ranks[at + step], return_inverse=True)
        ranks = np.zeros(len(data), np.uint64)
        ranks[at] = found
        size += step
    order = np.argsort(ranks[at], kind="stable")
    suffixes = at[order]
    return np.sort(suffixes[1:][ranks[suffixes[1:]] == ranks[suffixes[:-1]]])


def _compare_segments(length: int):
    """(anchor, doc, start, bytes) rows, sorted, to the spans of repeated strings."""

    def spans(part: pa.Table) -> pa.RecordBatch:
        data, offsets = text_bytes(part["bytes"].combine_chunks())
        sizes = np.diff(offsets)
        lefts = np.repeat(offsets[1:], sizes) - np.arange(len(data))
        found = repeated_strings(data, lefts, length)
        rows = np.searchsorted(offsets, found, side="right") - 1
        docs, starts = part["doc"].to_numpy(), part["start"].to_numpy()
        begin = found - offsets[rows]
        rows, a, b = merge_spans(rows, begin, begin + length)
        return pa.RecordBatch.from_arrays(
            [pa.array(docs[rows]), pa.array(starts[rows] + a), pa.array((b - a).astype(np.int64))], names=["doc", "start", "size"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size < SUFFIX_BYTES:
                continue
            whole = pa.Table.from_batches(held)
            anchors = whole["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield spans(whole.slice(0, cut))
                held = whole.slice(cut).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield spans(pa.Table.from_batches(held))

    return run


def _per_block(work):
    """Like ``per_batch``, in blocks of ``BLOCK_BYTES`` of text (the second column)."""

    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        offsets = np.append(0, np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64))
        for a, b in row_blocks(offsets, BLOCK_BYTES):
            yield from work(batch.slice(a, b - a))

    return per_batch(blocks)


def _fetch_bytes(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(doc, text, wanted segments) rows to one row per segment, with its bytes."""
    data, offsets = text_bytes(batch.column(1))
    wanted = batch.column(2)
    rows = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().fill_null(0).to_numpy())
    if not len(rows):
        return
    anchors, starts, sizes = (x.to_numpy() for x in wanted.flatten().flatten())
    stops = np.minimum(offsets[rows] + starts + sizes, offsets[rows + 1])
    cut = data.tobytes()
    for a in range(0, len(rows), 50_000):
        part = slice(a, a + 50_000)
        texts = [cut[i:j] for i, j in zip((offsets[rows] + starts)[part].tolist(), stops[part].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors[part]), batch.column(0).take(pa.array(rows[part])), pa.array(starts[part]), pa.array(texts, pa.binary())],
            names=["anchor", "doc", "start", "bytes"],
        )


def _cut_out(batch: pa.RecordBatch, whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """(doc, text, spans) rows to what is left of each text."""
    data, offsets = text_bytes(batch.column(1))
    found = batch.column(2)
    rows = np.repeat(np.arange(batch.num_rows), found.value_lengths().fill_null(0).to_numpy())
    starts, sizes = (x.to_numpy() for x in found.flatten().flatten())
    lengths = np.diff(offsets)
    stops = np.minimum(starts + sizes, lengths[rows])
    within = starts < stops  # another row of the same id may be longer
    rows, starts, stops = rows[within], starts[within], stops[within]
    if whole_characters:
        inner = np.append((data & 0xC0) == 0x80, False)  # bytes after the first of their character
        for _ in range(3):
            starts = starts - (inner[offsets[rows] + starts] & (starts > 0))
            stops = stops + (inner[offsets[rows] + stops] & (stops < lengths[rows]))
    rows, starts, stops = merge_spans(rows, starts, stops)
    removed = np.bincount(rows, weights=stops - starts, minlength=batch.num_rows).astype(np.int64)
    change = np.zeros(len(data) + 1, np.int8)
    change[offsets[rows] + starts] += 1
    change[offsets[rows] + stops] -= 1
    kept = np.cumsum(change[:-1], dtype=np.int8) == 0
    left = np.append(0, np.cumsum(lengths - removed))
    texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[kept])])
    yield pa.RecordBatch.from_arrays(
        [
            batch.column(0),
            pa.array(lengths),
            pa.array(removed),
            pa.array(np.bincount(rows, minlength=batch.num_rows).astype(np.int64)),
            texts.cast(pa.binary()),
        ],
        names=["doc", "n_bytes", "n_removed", "n_spans", "kept"],
    )


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False) -> DataFrame:
    """Cut earlier-seen strings of ``length`` bytes out of every text.

    One row per row of ``docs``: its id, n_bytes, n_removed, n_spans (maximal
    removed runs) and ``kept``, the remaining bytes joined.  They may split a
    character; with ``whole_characters`` a character goes if any of its bytes
    does.  ``id_col`` is a whole number that orders the documents.  A
    null text counts as empty; rows with a null id are kept whole and are no
    one's earlier copy; rows that repeat an id are one document, so they do
    not remove each other.
    """
    if length <= ANCHOR_BYTES:
        raise ValueError(f"length must be over {ANCHOR_BYTES}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    marked = (
        texts.filter(F.col("doc").isNotNull())
        .mapInArrow(_mark_segments(length), "anchor long, segment long, doc long, start long, size long, repeated boolean")
        .repartition("anchor")
    )
    first = F.first(F.struct("doc", "start")).over(Window.partitionBy("anchor", "segment").orderBy("doc", "start"))
    anchor = Window.partitionBy("anchor")
    places = cut_lineage(
        marked.withColumn("later", F.col("repeated") | (F.struct("doc", "start") != first))
        .withColumn("compare", F.min("segment").over(anchor) != F.max("segment").over(anchor))
        .filter("later or compare")
        .select("anchor", "doc", "start", "size", "later")
    )
    by_doc = texts.repartition("doc")
    wanted = places.filter(~F.col("later")).groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("wanted"))
    compared = (
        by_doc.join(wanted, "doc", "left")
        .select("doc", "text", "wanted")
        .mapInArrow(_per_block(_fetch_bytes), "anchor long, doc long, start long, bytes binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "doc", "start")
        .mapInArrow(_compare_segments(length), "doc long, start long, size long")
    )
    spans = places.filter("later").select("doc", "start", "size").unionByName(compared)
    spans = spans.groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    return (
        by_doc.join(spans, "doc", "left")
        .select("doc", "text", "spans")
        .mapInArrow(_per_block(partial(_cut_out, whole_characters=whole_characters)), "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("doc", id_col)
    )


ship_by_value(sys.modules[__name__])
