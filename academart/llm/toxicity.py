"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its lower-cased words and their first bytes, each hashed
to an id, so that inflected insults share a term.  The score adds a weight
for each term present and, for every pair of terms present, the inner
product of their factor vectors; the pair part learns that two terms mean
more together than apart, such as an insult beside the name of a group.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.llm.common import SpanHash, lower_ascii, per_batch, row_blocks, ship_by_value, text_bytes, words

TERM_BITS = 22
#: Bytes from the start of a word that make a term of their own.
STEMS = (4, 5, 6)
BLOCK_BYTES = 1 << 21
LEAST_CHI = 20
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[97:123] = _SEPARATORS[128:] = False


@dataclass(frozen=True)
class FactorizationMachine:
    """``terms`` are the sorted ids with parameters; others count as zero."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, slots: np.ndarray, n_rows: int) -> np.ndarray:
        """Probability of label 1 for rows 0..n_rows-1, given distinct (row, parameter slot) pairs."""
        linear = np.bincount(rows, self.weights[slots], n_rows)
        pairs = np.zeros(n_rows)
        for f in range(self.factors.shape[1]):
            v = self.factors[slots, f]
            pairs += np.bincount(rows, v, n_rows) ** 2 - np.bincount(rows, v * v, n_rows)
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + pairs / 2, -30, 30)))


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of all rows: row numbers and term ids, with repeats."""
    data = lower_ascii(data)
    starts, stops, rows = words(data, offsets, _SEPARATORS)
    spans = SpanHash(data)
    ids = [spans.spans(starts, stops)]
    ids += [spans.spans(starts, np.minimum(starts + k, stops)) ^ np.uint64(k) for k in STEMS]
    return np.tile(rows, len(ids)), (np.concatenate(ids) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def distinct_pairs(rows: np.ndarray, ids: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(rows * span + ids)
    return keys // span, keys % span


def select_terms(rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, most: int, least_rows: int) -> np.ndarray:
    """The ``most`` terms whose presence tells most about the label, by the chi-square statistic.

    Terms below ``LEAST_CHI`` are left out: among so many, chance alone gives some a weaker link.
    """
    span = 1 << TERM_BITS
    n, positives = len(labels), labels.sum()
    present = np.bincount(ids, minlength=span)
    terms = np.flatnonzero(present >= least_rows)
    present = present[terms].astype(float)
    toxic = np.bincount(ids[(labels == 1)[rows]], minlength=span)[terms]
    expected = present * positives / n
    chi = (toxic - expected) ** 2 / np.maximum(expected * (1 - positives / n) * (1 - present / n), 1e-9)
    best = np.argsort(-chi, kind="stable")[:most]
    return terms[np.sort(best[chi[best] > LEAST_CHI])]


def train(
    rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, *, n_terms=4096, n_factors=4, least_rows=3, epochs=60, rate=0.1, decay=1e-4, seed=7
) -> FactorizationMachine:
    """Fit by AdaGrad on the logistic loss, over distinct (row, term id) pairs.

    With one class only, or no rows, the model returns that class's smoothed share.
    """
    n = len(labels)
    share = (labels.sum() + 0.5) / (n + 1)
    bias = float(np.log(share / (1 - share)))
    if n == 0 or labels.min() == labels.max():
        return FactorizationMachine(np.zeros(0, np.int64), bias, np.zeros(0), np.zeros((0, n_factors)))
    terms = select_terms(rows, ids, labels, n_terms, least_rows)
    rows, slots = _known(terms, rows, ids)
    random = np.random.default_rng(seed)
    model = FactorizationMachine(terms, bias, np.zeros(len(terms)), random.normal(0, 0.01, (len(terms), n_factors)))
    starts = np.searchsorted(rows, np.arange(n + 1))
    g_bias, g_weights, g_factors = 1e-6, np.full(len(terms), 1e-6), np.full((len(terms), n_factors), 1e-6)
    for _ in range(epochs):
        order = random.permutation(n)
        for chunk in np.array_split(order, max(1, n // 256)):
            sizes = starts[chunk + 1] - starts[chunk]
            at = np.repeat(starts[chunk] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            row, slot = np.repeat(np.arange(len(chunk)), sizes), slots[at]
            error = model.scores(row, slot, len(chunk)) - labels[chunk]
            v = model.factors[slot]
            sums = np.stack([np.bincount(row, v[:, f], len(chunk)) for f in range(n_factors)], 1)
            grad_w = np.bincount(slot, error[row], len(terms)) / len(chunk) + decay * model.weights
            by_pair = error[row, None] * (sums[row] - v)
            grad_v = np.stack([np.bincount(slot, by_pair[:, f], len(terms)) for f in range(n_factors)], 1) / len(chunk)
            grad_v += decay * model.factors
            grad_b = error.mean()
            g_bias += grad_b**2
            g_weights += grad_w**2
            g_factors += grad_v**2
            bias -= rate * grad_b / np.sqrt(g_bias)
            model.weights[:] -= rate * grad_w / np.sqrt(g_weights)
            model.factors[:] -= 0.3 * rate * grad_v / np.sqrt(g_factors)
            model = FactorizationMachine(terms, float(bias), model.weights, model.factors)
    return model


def _known(terms: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, slot in ``terms``) pairs, without ids that have no parameters."""
    table = np.full(1 << TERM_BITS, -1, np.int32)
    table[terms] = np.arange(len(terms))
    slots = table[ids]
    kept = slots >= 0
    return distinct_pairs(rows[kept].astype(np.int64), slots[kept].astype(np.int64), max(1, len(terms)))


def fit(examples: DataFrame, text_col: str = "text", label_col: str = "label", **settings) -> FactorizationMachine:
    """Train on labelled texts; the caller bounds their number.

    Executors hash the texts; only term ids reach the driver.  Rows whose
    label is neither 0 nor 1 are left out.
    """

    def work(batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column(0))
        for a, b in row_blocks(offsets, BLOCK_BYTES):
            rows, ids = distinct_pairs(*text_terms(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), 1 << TERM_BITS)
            cuts = np.searchsorted(rows, np.arange(b - a + 1)).astype(np.int32)
            terms = pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(1).slice(a, b - a), terms], names=["label", "terms"])

    labelled = examples.filter(F.col(label_col).isin(0, 1)).select(text_col, F.col(label_col).cast("int").alias("label"))
    found = labelled.mapInArrow(per_batch(work), "label int, terms array<int>").toArrow().combine_chunks()
    labels = found["label"].to_numpy().astype(float)
    terms = found["terms"].combine_chunks() if len(labels) else pa.array([], pa.list_(pa.int32()))
    # There are millions of pairs, so they stay in 32 bits.
    rows = np.repeat(np.arange(len(labels), dtype=np.int32), terms.value_lengths().to_numpy())
    return train(rows, terms.flatten().to_numpy(), labels, **settings)


def _text_scores(model: FactorizationMachine, texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    scores = [
        model.scores(*_known(model.terms, *text_terms(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])), b - a)
        for a, b in row_blocks(offsets, BLOCK_BYTES)
    ]
    return np.concatenate(scores)


def score(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, from 0 to 1, over the whole text.

    Null and empty texts have no terms and get the score of the bias alone.
    """

    def work(batch: pa.RecordBatch):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_text_scores(model, batch.column(1)))], names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(per_batch(work), f"`{id_col}` {kind}, score double")


def drop_toxic(docs: DataFrame, model: FactorizationMachine, limit: float, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more; all columns stay as they are."""
    place = docs.columns.index(text_col)

    def work(batch: pa.RecordBatch):
        yield batch.filter(pa.array(_text_scores(model, batch.column(place)) < limit))

    return docs.mapInArrow(per_batch(work), docs.schema)


ship_by_value(sys.modules[__name__])
