"""Exact Jaccard join of documents on word shingles, by token-combination prefixes.

Shingles are ordered from rare to frequent.  If two sets are similar enough,
the beginnings of both hold a common *signature*: a rare shingle, or two
frequent ones of one class together.  One frequent shingle proves little and
would bring together every document that quotes a common passage, so the
prefix runs on a little further and pairs of frequent shingles are indexed
instead.  Hashing the frequent shingles into classes keeps such pairs few.

Documents with equal sets are one node from the start.  Each node is checked
against the hub it shares most signatures with, and then, round after round,
against some neighbours in the shuffled members of its signatures, which joins
groups of copies with a few checks for each.  What is left are
members of one signature that are not connected yet.  They are compared in
blocks of limited size, and only pairs that pass the bound below leave a
block.  Every pair above the threshold is thus either checked or already in
one component.

Whole sets travel only for pairs that pass a bound first: a set's *parity*
has one bit per hash value, set if an odd number of its shingles fall there, and
two sets differ in at least as many shingles as their parities in bits.  Long
texts have wider parities, or all of theirs would look alike.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from academart.llm.common import (
    SpanHash,
    cut_lineage,
    lower_ascii,
    mixed,
    per_batch,
    row_blocks,
    ship_by_value,
    text_bytes,
    words,
)
from academart.operators.graph import connected_components

BLOCK_BYTES = 1 << 21
#: Counters of the shingle frequency table, which has this fixed size whatever the corpus.
SLOTS = 1 << 21
PARTS = 64
#: Bits of the filter that tells which documents' sets to fetch; a full filter fetches more, never fewer.
FILTER_BITS = 1 << 23
#: Rounds that look for partners of each node before all other pairs are compared.
ROUNDS = 2
#: Partners that a node is checked against in a round after the first.
PARTNERS = 4
#: Up to so many members of a signature are paired by a join; more are compared in blocks.
FEW_SETS = 32
#: Members of a signature that are compared at once with as many others.
BLOCK_SETS = 1024
#: Bits of a parity; sets of so many shingles or more have twice as many, and so on.
PARITY_BITS = 2048
_HASH_BITS = np.uint64(6)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word shingles of each row: sorted row numbers, and 58-bit hashes in rising order."""
    data = lower_ascii(data)
    starts, stops, rows = words(data, offsets, _WHITE)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = SpanHash(data).spans(starts, stops)
    factors = mixed(np.arange(1, width + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
    sums = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        sums += hashes[i : i + len(sums)] * factors[i]
    whole = rows[: len(sums)] == rows[width - 1 :] if len(sums) else np.zeros(0, bool)
    found, owners = [sums[whole]], [rows[: len(sums)][whole]]
    counts = np.bincount(rows, minlength=len(offsets) - 1)
    first = np.cumsum(counts) - counts
    for short in range(1, width):
        row = np.flatnonzero(counts == short)
        found.append(sum((hashes[first[row] + i] * factors[i] for i in range(short)), np.full(len(row), short, np.uint64)))
        owners.append(row)
    tokens, owner = mixed(np.concatenate(found)) >> _HASH_BITS, np.concatenate(owners)
    order = np.argsort(tokens)
    order = order[np.argsort(owner[order], kind="stable")]
    tokens, owner = tokens[order], owner[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], tokens[new]


def _set_ids(owner: np.ndarray, tokens: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit identity of each row's set."""
    sizes = np.bincount(owner, minlength=n_rows)
    sums = np.append(np.zeros(1, np.uint64), np.cumsum(mixed(tokens + np.uint64(1)), dtype=np.uint64))
    stops = np.cumsum(sizes)
    return sizes, mixed((sums[stops] - sums[stops - sizes]) ^ mixed(sizes.astype(np.uint64))).view(np.int64)


def _parities(owner: np.ndarray, tokens: np.ndarray, n_rows: int) -> pa.Array:
    """Each row's parity as a list of 64-bit words, with more bits than the row has shingles."""
    doublings = np.maximum(np.frexp(np.bincount(owner, minlength=n_rows) / PARITY_BITS)[1], 0)
    widths = PARITY_BITS << doublings.astype(np.int64)
    cuts = np.append(0, np.cumsum(widths))
    bits = cuts[owner] + (tokens >> np.uint64(30)).astype(np.int64) % widths[owner]
    words64 = np.zeros(cuts[-1] >> 6, np.uint64)
    np.bitwise_xor.at(words64, bits >> 6, np.uint64(1) << (bits & 63).astype(np.uint64))
    return pa.ListArray.from_arrays(pa.array((cuts >> 6).astype(np.int32)), pa.array(words64.view(np.int64)))


def _xor(x: Column, y: Column) -> Column:
    return x.bitwiseXOR(y)


def _folded(parity: Column, other: Column) -> Column:
    """A parity at the width of ``other``, where that is half as wide."""
    width = F.size(other)
    halves = F.zip_with(F.slice(parity, 1, width), F.slice(parity, width + 1, width), _xor)
    return F.when(F.size(parity) > width, halves).otherwise(parity)


def _may_be_similar(share: tuple[int, int]) -> Column:
    """Whether sizes and parities of a pair allow a similarity of ``share``; parities more than one doubling apart say nothing."""
    a, b, total = F.col("parity_a"), F.col("parity_b"), F.col("size_a") + F.col("size_b")
    apart = F.greatest(F.size(a), F.size(b)) > 2 * F.least(F.size(a), F.size(b))
    differ = F.aggregate(F.zip_with(_folded(a, b), _folded(b, a), _xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    sizes = share[1] * F.least("size_a", "size_b") >= share[0] * F.greatest("size_a", "size_b")
    return sizes & (apart | (share[1] * (total - differ) >= share[0] * (total + differ)))


def _blocks(batch: pa.RecordBatch, width: int):
    data, offsets = text_bytes(batch.column(1))
    for a, b in row_blocks(offsets, BLOCK_BYTES):
        yield a, b, *shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], width)


def _measure(width: int):
    """(doc, text) rows to one (doc, n_shingles, set) row each, and the task's shingle counts in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        names = ["doc", "n_shingles", "set", "parity", "part", "counts"]
        for batch in batches:
            for a, b, owner, tokens in _blocks(batch, width):
                sizes, sets = _set_ids(owner, tokens, b - a)
                counts += np.bincount((tokens & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
                parities = _parities(owner, tokens, b - a)
                nulls = [pa.nulls(b - a, pa.int32()), pa.nulls(b - a, pa.binary())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(sizes.astype(np.int64)), pa.array(sets), parities, *nulls], names=names)
        if counts.any():
            blobs = [zlib.compress(x.tobytes(), 1) for x in np.split(counts, PARTS)]
            nulls = [*[pa.nulls(PARTS, pa.int64())] * 3, pa.nulls(PARTS, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*nulls, pa.array(range(PARTS), pa.int32()), pa.array(blobs, pa.binary())], names=names)

    return run


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the count blobs of each part; a byte per counter is returned, its binary logarithm, and the part's total."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, blob in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(blob), np.int64)
    for part, counts in sums.items():
        logs = np.log2(counts + 1).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([logs.tobytes()], pa.binary()), pa.array([int(counts.sum())])], names=["part", "logs", "total"])


def frequency_classes(measured: DataFrame) -> tuple[np.ndarray, int]:
    """For each slot the binary logarithm of its count, and the class from which shingles are frequent."""
    parts = measured.filter("part is not null").select("part", "counts").repartition("part").mapInArrow(_sum_counts, "part int, logs binary, total long")
    classes, shingles_in_all = np.zeros((PARTS, SLOTS // PARTS), np.uint8), 0
    for part, logs, total in parts.collect():
        classes[part] = np.frombuffer(logs, np.uint8)
        shingles_in_all += total
    return classes.ravel(), int(np.log2(64 + 8 * shingles_in_all / SLOTS))


def _level(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes.astype(float))[1] - 1


def signatures(
    owner: np.ndarray, tokens: np.ndarray, n_rows: int, classes: np.ndarray, frequent: int, share: tuple[int, int] = (3, 4)
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and signatures such that rows with a Jaccard similarity of ``share`` or more have one in common.

    A set of n shingles misses at most n - ceil(n * share) of a partner's.
    The prefix ends where more than so many misses would be needed to leave
    no common signature: a rare shingle counts one, and a frequent one counts
    one unless it is the first of its class.  Classes depend on set size, so a set
    whose partner may fall into the next size level is indexed in both.
    """
    up, down = share
    rank = classes[(tokens & np.uint64(SLOTS - 1)).astype(np.int64)]
    order = np.argsort((rank.astype(np.uint64) << np.uint64(58)) | tokens)
    order = order[np.argsort(owner[order], kind="stable")]
    owner, tokens, rare = owner[order], tokens[order], rank[order] < frequent
    sizes = np.bincount(owner, minlength=n_rows)
    need = sizes + (-sizes * up // down) + 1
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(owner)) - begin[owner]
    single = rare & (place < need[owner])
    rows, found = [owner[single]], [tokens[single]]
    rest = need - np.bincount(owner[single], minlength=n_rows)
    open_ = (~rare) & (rest[owner] > 0)
    owner, tokens = owner[open_], tokens[open_]
    low, high = _level(np.maximum(sizes, 1)), _level(np.maximum(sizes * down // up, 1))
    for again, level in ((False, low), (True, high)):
        use = (level != low)[owner] if again else np.ones(len(owner), bool)
        who, what = owner[use], tokens[use]
        if not len(who):
            continue
        tiny = level[who] < 4
        groups = np.maximum(1 << level >> 3, 1)
        kind = np.where(tiny, 0, (what >> np.uint64(24)).astype(np.int64) % groups[who])
        key = who * (int(groups.max()) + 1) + kind
        _, first = np.unique(key, return_index=True)
        counts = np.ones(len(who), np.int64)
        counts[first] = 0
        counts[tiny] = 1
        total = np.cumsum(counts)
        starts = np.searchsorted(who, np.arange(n_rows))
        before = np.append(0, total)[starts]
        kept = total - counts - before[who] < rest[who]
        alone = kept & tiny
        rows.append(who[alone])
        found.append(what[alone])
        pairs = kept & ~tiny
        by_key = np.argsort(key[pairs], kind="stable")
        key, who, what = key[pairs][by_key], who[pairs][by_key], what[pairs][by_key]
        lag = 1
        while lag < len(key) and (same := np.flatnonzero(key[lag:] == key[:-lag])).size:
            rows.append(who[same])
            found.append(mixed(what[same] * np.uint64(0x9E3779B97F4A7C15) + what[same + lag]) ^ level[who[same]].astype(np.uint64))
            lag += 1
    return np.concatenate(rows), np.concatenate(found)


def _index(width: int, classes: np.ndarray, frequent: int, share: tuple[int, int]):
    """(doc, text) rows to (signature, set) rows; of equal sets in a block only one is indexed."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a, b, owner, tokens in _blocks(batch, width):
            sizes, sets = _set_ids(owner, tokens, b - a)
            _, first = np.unique(sets, return_index=True)
            chosen = np.zeros(b - a, bool)
            chosen[first] = sizes[first] > 0
            use = chosen[owner]
            rows, found = signatures(owner[use], tokens[use], b - a, classes, frequent, share)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(sets[rows])], names=["signature", "set"])

    return per_batch(work)


def _fetch_sets(width: int, bits: np.ndarray):
    """The shingle sets of the documents that ``bits`` marks."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        marked = pa.array(np.unpackbits(bits, bitorder="little")[_filter_bit(batch.column(0).fill_null(0).to_numpy())].astype(bool))
        for a, b, owner, tokens in _blocks(batch.filter(marked), width):
            sizes, sets = _set_ids(owner, tokens, b - a)
            cuts = np.append(0, np.cumsum(sizes)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(marked).slice(a, b - a), pa.array(sets), lists], names=["doc", "set", "shingles"])

    return per_batch(work)


def _filter_bit(docs: np.ndarray) -> np.ndarray:
    """The bit of each id; ids from ``monotonically_increasing_id`` hold a partition number from bit 33, which is mixed in."""
    docs = docs.astype(np.int64)
    return (docs ^ ((docs >> 33) * 104_729)) % FILTER_BITS


def _marked(docs: DataFrame) -> np.ndarray:
    """A bit filter of fixed size over document ids (null as 0), built by Spark's bitmap aggregate."""
    doc = F.coalesce("doc", F.lit(0))
    bit = F.pmod(doc.bitwiseXOR(F.shiftright(doc, 33) * 104_729), F.lit(FILTER_BITS)) + 1
    rows = docs.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for bucket, part in rows.collect():
        bits[bucket - 1] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def _halved(parities: np.ndarray, width: int) -> np.ndarray:
    """Parities (a row each) at a width of fewer words."""
    while parities.shape[1] > width:
        parities = parities[:, : parities.shape[1] // 2] ^ parities[:, parities.shape[1] // 2 :]
    return parities


def _similar_members(part: pa.Table, share: tuple[int, int]) -> list[np.ndarray]:
    """Pairs of unconnected sets in one block whose sizes and parities allow a similarity of ``share``."""
    up, down = share
    part = part.take(pa.compute.sort_indices(part["size"]))
    sets, labels, sizes, own = (part[name].to_numpy() for name in ("set", "label", "size", "own"))
    across = part["one"][0].as_py() != part["two"][0].as_py()
    parity = part["parity"].combine_chunks()
    widths, values = parity.value_lengths().to_numpy(), parity.flatten().to_numpy().view(np.uint64)
    begin = np.cumsum(widths) - widths
    low, high = np.searchsorted(sizes * down, sizes * up), np.searchsorted(sizes * up, sizes * down, side="right")
    # Most members are connected by now, so only those outside the largest group are held against the others.
    names, members = np.unique(labels, return_counts=True)
    outside = labels != names[members.argmax()]
    found = []
    # Rows are in order of size, so those of one width stand together and no later row has a narrower one.
    for width in np.unique(widths):
        first, last = np.searchsorted(widths, width), np.searchsorted(widths, width, side="right")
        at = np.arange(first, len(widths))
        same = np.concatenate([_halved(values[begin[at[widths[at] == w]][:, None] + np.arange(w)], width) for w in np.unique(widths[at])])
        for i in at[outside[at]].tolist():
            others = np.arange(max(low[i], first), high[i] if i < last else min(high[i], last))
            others = others[(labels[others] != labels[i]) & (~outside[others] | (others > i) | (i >= last)) & ((own[others] != own[i]) | (not across))]
            if len(others):
                differ = np.bitwise_count(same[others - first] ^ same[i - first]).sum(axis=1, dtype=np.int64)
                total = sizes[others] + sizes[i]
                others = others[down * (total - differ) >= up * (total + differ)]
                found.append(np.stack([np.minimum(sets[i], sets[others]), np.maximum(sets[i], sets[others])]))
    return found


def _compare_blocks(share: tuple[int, int]):
    """Members in order of (signature, one, two) to the pairs of each block that are worth a check."""

    def pairs(part: pa.Table) -> pa.RecordBatch:
        keys = np.stack([part[name].to_numpy() for name in ("signature", "one", "two")])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), part.num_rows]
        found = [x for a, b in zip(cuts, cuts[1:], strict=False) for x in _similar_members(part.slice(a, b - a), share)]
        a, b = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if held.num_rows <= 4 * BLOCK_SETS:
                continue
            ends = [held[name].to_numpy() for name in ("signature", "one", "two")]
            cut = int(np.flatnonzero(np.any([x != x[-1] for x in ends], axis=0)).max(initial=-1)) + 1
            if cut:
                yield pairs(held.slice(0, cut))
                held = held.slice(cut).combine_chunks()
        if held is not None and held.num_rows:
            yield pairs(held)

    return run


def _bounded(pairs: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """The pairs (a, b, ...) whose sizes and parities allow a similarity of ``share``."""
    side_a, side_b = (sets.select(F.col("set").alias(x), F.col("size").alias(f"size_{x}"), F.col("parity").alias(f"parity_{x}")) for x in "ab")
    return pairs.join(side_a, "a").join(side_b, "b").filter(_may_be_similar(share))


def _unconnected_pairs(rest: DataFrame, sets: DataFrame, share: tuple[int, int]) -> DataFrame:
    """All (a, b) pairs of (signature, set, label) rows with one signature and two labels that pass the bound."""
    counted = rest.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("signature")))
    few = counted.filter(F.col("members") <= FEW_SETS).drop("members")
    other = few.select("signature", F.col("set").alias("other"), F.col("label").alias("other_label"))
    joined = few.join(other, "signature").filter("set < other and label != other_label").select(F.col("set").alias("a"), F.col("other").alias("b"))
    blocks = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    own = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    many = counted.filter(F.col("members") > FEW_SETS).withColumn("blocks", blocks).withColumn("own", own).join(sets.select("set", "size", "parity"), "set")
    many = many.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = many.select("signature", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "own", "set", "label", "size", "parity")
    key = ["signature", "one", "two"]
    compared = dealt.repartition(*key).sortWithinPartitions(*key).mapInArrow(_compare_blocks(share), "a long, b long")
    return _bounded(joined.distinct(), sets, share).select("a", "b").union(compared).distinct()


def _joined_groups(group: DataFrame, links: DataFrame) -> DataFrame:
    """(set, label) rows after more links; only labels are followed, so a round costs what it joins."""
    for end in "ab":
        links = links.join(group.select(F.col("set").alias(end), F.col("label").alias(f"label_{end}")), end, "left").withColumn(end, F.coalesce(f"label_{end}", end))
    found = connected_components(links.select("a", "b"), "a", "b")
    fresh = found.join(group, found["node"] == group["set"], "left_anti").select("node", F.col("node").alias("label"))
    labelled = group.union(fresh)
    joined = labelled.join(found, F.col("label") == F.col("node"), "left")
    return cut_lineage(joined.select("set", F.coalesce("component", "label").alias("label")))


class _Checker:
    """Counts common shingles of candidate pairs of sets."""

    def __init__(self, texts: DataFrame, sets: DataFrame, width: int, share: tuple[int, int]):
        self.texts, self.sets, self.width, self.share = texts, sets, width, share

    def links(self, pairs: DataFrame) -> DataFrame:
        """The (a, b) pairs of set ids whose similarity reaches the threshold."""
        nodes = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
        wanted = nodes.join(self.sets, "set").select("set", "doc")
        known = self.texts.mapInArrow(_fetch_sets(self.width, _marked(wanted)), "doc long, set long, shingles array<long>")
        wanted = wanted.select(F.col("set").alias("wanted_set"), F.col("doc").alias("wanted_doc"))
        # Only the set is a join key, so that the sets are dealt out by it once for all joins.
        # A set that only rows without an id hold has no wanted document; any of its rows will do.
        same = (F.col("set") == F.col("wanted_set")) & (F.coalesce(F.col("doc") - F.col("wanted_doc"), F.lit(0)) == 0)
        known = known.join(wanted, same, "left_semi").dropDuplicates(["set"]).select("set", "shingles")
        a, b = (known.select(F.col("set").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
        common, up, down = F.size(F.array_intersect("of_a", "of_b")), *self.share
        similar = down * common >= up * (F.size("of_a") + F.size("of_b") - common)
        return pairs.join(b, "b").join(a, "a").filter(similar).select("a", "b")


def similar_groups(docs: DataFrame, width: int = 5, share: tuple[int, int] = (3, 4), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets are connected by similarities of ``share`` (a fraction) or more.

    One row per row of ``docs``: its id, n_shingles and component_id, the
    smallest id of its group.  A text of fewer than ``width`` words is one
    shingle.  A null text, or one without words, has none and stays alone.
    ``id_col`` is a whole number; a row with a null id may link others but
    does not name a group.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    measured = cut_lineage(texts.mapInArrow(_measure(width), "doc long, n_shingles long, set long, parity array<long>, part int, counts binary"))
    per_doc = measured.filter("part is null").select("doc", "n_shingles", "set")
    sets = measured.filter("n_shingles > 0").groupBy("set")
    sets = sets.agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("size"), F.first("parity").alias("parity"))
    classes, frequent = frequency_classes(measured)

    found = texts.mapInArrow(_index(width, classes, frequent, share), "signature long, set long").repartition("signature")
    hub = F.first("set").over(Window.partitionBy("signature").orderBy("set"))
    last = F.lag("set").over(Window.partitionBy("signature").orderBy("set"))
    after = F.lead("set").over(Window.partitionBy("signature").orderBy("set"))
    shared = cut_lineage(
        found.select("signature", "set", hub.alias("hub"), last.alias("last"), after.alias("next"))
        .filter("(last is null or last != set) and (hub != set or next is not null)")
        .select("signature", "set", "hub")
    )

    check = _Checker(texts, sets, width, share)
    group = per_doc.select(F.lit(None).cast("long").alias("set"), F.lit(None).cast("long").alias("label")).limit(0)
    settled = False
    whole = Window.partitionBy("signature")
    undecided = shared.select("signature", "set")
    for attempt in range(ROUNDS + 1):
        if attempt < ROUNDS and settled:
            continue
        if attempt == 0:
            pairs = shared.filter("hub != set").select(F.col("hub").alias("a"), F.col("set").alias("b"))
        else:
            # Signatures whose sets are all connected need no further look; only the others stay.
            label = F.coalesce("label", "set").alias("label")
            labelled = undecided.join(group, "set", "left").select("signature", "set", label)
            ends = labelled.withColumns({"low": F.min("label").over(whole), "high": F.max("label").over(whole)})
            rest = cut_lineage(ends.filter("low != high").select("signature", "set", "label"))
            undecided = rest.select("signature", "set")
            shuffled = whole.orderBy(F.xxhash64("signature", "set", F.lit(attempt)))
            beside = rest.withColumns({"other": F.lead("set").over(shuffled), "other_label": F.lead("label").over(shuffled)})
            pairs = beside.filter("label != other_label").select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b"))
        if attempt < ROUNDS:
            best = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), F.desc("a")))
            pairs = _bounded(pairs.groupBy("a", "b").count(), sets, share).withColumn("best", best).filter(F.col("best") <= (PARTNERS if attempt else 1))
        else:
            pairs = _unconnected_pairs(rest, sets, share)
        pairs = cut_lineage(pairs.select("a", "b"))
        new = None if pairs.isEmpty() else cut_lineage(check.links(pairs))
        settled = new is None or new.isEmpty()
        if settled:
            continue
        group = _joined_groups(group, new)

    named = per_doc.join(group, "set", "left").select(
        "doc", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("label", "set")).alias("label")
    )
    names = named.filter("label is not null").groupBy("label").agg(F.min("doc").alias("component"))
    return named.join(names, "label", "left").select(
        F.col("doc").alias(id_col), "n_shingles", F.coalesce("component", "doc").alias("component_id")
    )


ship_by_value(sys.modules[__name__])
