"""Language identification by a small convolutional network over bytes.

Texts are read as windows of a fixed number of bytes.  Filters of several
widths slide over a window; each keeps its strongest response, and a softmax
layer turns the responses into language probabilities, averaged over all
windows of a text.  A filter is a table of one weight per place and symbol (a
common byte, or any other byte), so a convolution is a few table look-ups and
sums; for prediction two places at a time share one table.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.llm.common import lower_ascii, per_batch, ship_by_value, text_bytes

WINDOW = 128
#: Filter widths; even, so that pairs of places cover them.
WIDTHS = (2, 4)
FILTERS = 16
SYMBOLS = 64
#: Training goes over all windows as often as it takes to make at least so many steps.
TRAINING_STEPS = 640
TRAINING_BATCH = 128
BATCH_WINDOWS = 512


@dataclass
class ByteNetwork:
    """``tables[i]`` has shape (width, symbols, filters) for the i-th filter width; ``symbols`` maps each byte."""

    languages: list[str]
    symbols: np.ndarray
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each filter's strongest response in each window of symbols, at least 0, and where it is."""
        pooled, places = [], []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            response = table[0][windows[:, :n]]
            for j in range(1, len(table)):
                response += table[j][windows[:, j : j + n]]
            places.append(response.argmax(axis=1))
            pooled.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(pooled, 1), 0), places

    def pair_tables(self) -> list[list[np.ndarray]]:
        """The filters as tables over two neighbouring symbols."""
        flat = (SYMBOLS * SYMBOLS, -1)
        return [[(t[j][:, None] + t[j + 1][None]).reshape(flat) for j in range(0, len(t), 2)] for t in self.tables]

    def responses(self, windows: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """The same features as ``features``, by pair tables."""
        symbols = self.symbols[windows.T]
        pairs = symbols[:-1] * SYMBOLS + symbols[1:]
        pooled = []
        for parts in tables:
            n = len(pairs) - 2 * len(parts) + 2
            response = parts[0].take(pairs[:n], axis=0)
            for j, part in enumerate(parts[1:], 1):
                response += part.take(pairs[2 * j : 2 * j + n], axis=0)
            pooled.append(response.max(axis=0))
        return np.maximum(np.concatenate(pooled, 1), 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The window from each start, with zero bytes after its stop."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where(at < stops[:, None], data[np.minimum(at, max(0, len(data) - 1))], 0).astype(np.uint8)


def whole_texts(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The row and the first byte of each window when texts are cut end to end."""
    counts = -(-np.diff(offsets) // WINDOW)
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, offsets[rows] + (np.arange(len(rows)) - (np.cumsum(counts) - counts)[rows]) * WINDOW


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit by Adam on the cross-entropy; only the strongest place of each filter has a gradient."""
    random = np.random.default_rng(seed)
    common = np.argsort(-np.bincount(windows.ravel(), minlength=256), kind="stable")[: SYMBOLS - 1]
    symbols = np.zeros(256, np.int64)
    symbols[common] = np.arange(1, SYMBOLS)
    tables = [random.normal(0, 0.1, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, symbols, tables, random.normal(0, 0.1, (size, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))
    values = [*net.tables, net.dense, net.bias]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    batches = max(1, len(windows) // TRAINING_BATCH)
    for _ in range(-(-TRAINING_STEPS // batches)):
        for part in np.array_split(random.permutation(len(windows)), batches):
            x, y = symbols[windows[part]], labels[part]
            features, places = net.features(x)
            error = net.probabilities(features)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * (features > 0)
            grads = []
            for i, table in enumerate(net.tables):
                grad = np.zeros_like(table)
                own = back[:, i * FILTERS : (i + 1) * FILTERS]
                for j in range(len(table)):
                    np.add.at(grad[j], (np.take_along_axis(x, places[i] + j, 1), np.arange(FILTERS)), own)
                grads.append(grad)
            step += 1
            for k, grad in enumerate([*grads, features.T @ error, error.sum(axis=0)]):
                means[k] += 0.1 * (grad - means[k])
                squares[k] += 0.001 * (grad * grad - squares[k])
                values[k] -= (rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step) * means[k] / (np.sqrt(squares[k]) + 1e-8)).astype(np.float32)
    return net


def fit(examples: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork:
    """Train on whole texts with a known language; the caller bounds their number.

    Executors cut the windows; the driver holds them all, as many bytes as the texts have.  Rows without a
    language or without text are left out; if none remains, every text is
    later predicted as ``und``.
    """

    def work(batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column(0))
        data = lower_ascii(data)
        rows, starts = whole_texts(offsets)
        windows = cut_windows(data, starts, offsets[1:][rows])
        yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(rows)), pa.array([w.tobytes() for w in windows], pa.binary())], names=["lang", "bytes"])

    known = examples.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(text_col, F.col(lang_col).alias("lang"))
    rows = known.mapInArrow(per_batch(work), "lang string, bytes binary").toArrow()
    if not rows.num_rows:
        return train(np.zeros((1, WINDOW), np.uint8), np.zeros(1, np.int64), ["und"])
    languages = sorted(set(rows["lang"].to_pylist()))
    windows = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(windows, np.array([languages.index(x) for x in rows["lang"].to_pylist()]), languages)


def predict(docs: DataFrame, net: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, lang_pred and score, the mean probability over all windows.

    A text that is null or has no letter is ``und`` with score 0.
    """

    def work(batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column(1))
        data = lower_ascii(data)
        rows, starts = whole_texts(offsets)
        sums = np.zeros((batch.num_rows, len(net.languages)))
        tables = net.pair_tables()
        for a in range(0, len(rows), BATCH_WINDOWS):
            some = rows[a : a + BATCH_WINDOWS]
            found = net.probabilities(net.responses(cut_windows(data, starts[a : a + BATCH_WINDOWS], offsets[1:][some]), tables))
            edges = np.flatnonzero(np.append(True, some[1:] != some[:-1]))
            sums[some[edges]] += np.add.reduceat(found, edges)
        best = sums.argmax(axis=1)
        score = sums[np.arange(len(best)), best] / np.maximum(np.bincount(rows, minlength=batch.num_rows), 1)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.array(net.languages, object)[best], pa.string()), pa.array(score)], names=["id", "letters", "lang", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.select(id_col, text_col, letters.alias("_letters")).mapInArrow(per_batch(work), f"id {kind}, letters boolean, lang string, score double")
    return found.select(
        F.col("id").alias(id_col), F.when(F.col("letters"), F.col("lang")).otherwise("und").alias("lang_pred"), F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score")
    )


ship_by_value(sys.modules[__name__])
