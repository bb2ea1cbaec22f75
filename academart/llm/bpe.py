"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved down to leaves.  A leaf is encoded from its first to its
last *firm* boundary, a place where a printable ASCII character meets a space
or line end.  No match of the split pattern spans such a place whatever
surrounds it, so tokens between firm boundaries are final.  The open ends
stay text.  Joining two neighbours encodes the window between them: the left
one's open tail and the right one's open head.  A half without any firm
boundary is open as a whole, so the window grows with it until a boundary
closes it.  The join is associative and gives exactly the tokens of encoding
the text in one piece; decoding joins the bytes of the id sequence's halves.
"""

from __future__ import annotations

import base64
import re
import sys
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from academart.llm.common import per_batch, ship_by_value

#: Split pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 14
LEAF_IDS = 1 << 16
#: Longer pieces without a firm boundary are split outside the tokenizer's own regex engine, whose stack they could exhaust.
LONG_PIECE = 1 << 16
_FIRM = re.compile(r"(?<=[!-~])(?=[ \n])")
_FIRM_BACKWARDS = regex.compile(r"(?r)(?<=[!-~])(?=[ \n])")


class Part(NamedTuple):
    """A stretch of text: open text before its first and after its last firm boundary, final ids between.

    ``ids`` is None while the stretch has no firm boundary; ``head`` then holds all of it.
    """

    head: str
    ids: list[np.ndarray] | None
    tail: str


@lru_cache(maxsize=4)
def load_encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoding without special tokens from the lines of a rank file."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines()) if a}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def encode_piece(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a text taken whole."""
    if len(text) <= LONG_PIECE:
        return np.asarray(encoding.encode_ordinary(text), np.uint32)
    ids = [encoding._encode_single_piece(m.group()) for m in regex.finditer(encoding._pat_str, text)]
    return np.concatenate([np.asarray(x, np.uint32) for x in ids])


def count_piece(encoding: tiktoken.Encoding, text: str) -> int:
    """How many ids a text taken whole has."""
    return len(encoding.encode_ordinary(text) if len(text) <= LONG_PIECE else encode_piece(encoding, text))


def leaf(encoding: tiktoken.Encoding, text: str) -> Part:
    first = _FIRM.search(text)
    if first is None:
        return Part(text, None, "")
    a, b = first.start(), _FIRM_BACKWARDS.search(text).start()
    return Part(text[:a], [encode_piece(encoding, text[a:b])], text[b:])


def join(encoding: tiktoken.Encoding, left: Part, right: Part) -> Part:
    """The part that covers both; a boundary exactly at the seam is found by looking at the window again."""
    if left.ids is None and right.ids is None:
        both = left.head + right.head
        seam = len(left.head)
        if 0 < seam < len(both) and _FIRM.match(both, seam):
            return Part(left.head, [], right.head)
        return Part(both, None, "")
    if left.ids is None:
        return Part(left.head + right.head, right.ids, right.tail)
    if right.ids is None:
        return Part(left.head, left.ids, left.tail + right.head)
    return Part(left.head, [*left.ids, encode_piece(encoding, left.tail + right.head), *right.ids], right.tail)


def _reduce(encoding: tiktoken.Encoding, text: str, start: int, stop: int, leaf_chars: int) -> Part:
    if stop - start <= leaf_chars:
        return leaf(encoding, text[start:stop])
    middle = (start + stop) // 2
    return join(
        encoding,
        _reduce(encoding, text, start, middle, leaf_chars),
        _reduce(encoding, text, middle, stop, leaf_chars),
    )


def encode_text(encoding: tiktoken.Encoding, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """The ids of ``text``, the same as encoding it in one piece."""
    if len(text) <= leaf_chars:
        return encode_piece(encoding, text)
    whole = _reduce(encoding, text, 0, len(text), leaf_chars)
    if whole.ids is None:
        return encode_piece(encoding, whole.head)
    return np.concatenate([encode_piece(encoding, whole.head), *whole.ids, encode_piece(encoding, whole.tail)])


def decode_ids(encoding: tiktoken.Encoding, ids: np.ndarray, leaf_ids: int = LEAF_IDS) -> bytes:
    """The bytes that ``ids`` stand for; halves are decoded apart and joined."""
    if len(ids) <= leaf_ids:
        return encoding.decode_bytes(ids.tolist())
    middle = len(ids) // 2
    return decode_ids(encoding, ids[:middle], leaf_ids) + decode_ids(encoding, ids[middle:], leaf_ids)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text; one row per row of ``docs``: its id, n_tokens, token_ids.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers.  A
    null text counts as empty and has no tokens.  ``ranks`` is the content of
    a rank file, so executors need no access to it.
    """

    def work(batch: pa.RecordBatch):
        encoding = load_encoding(ranks)
        ids = [encode_text(encoding, text or "").astype("<u4") for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(x) for x in ids], pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary())],
            names=[id_col, "n_tokens", "token_ids"],
        )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(per_batch(work), f"`{id_col}` {kind}, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id") -> DataFrame:
    """Decode ``token_ids``; one row per row of ``encoded``: its id, n_tokens, token_ids, decoded (binary)."""

    def work(batch: pa.RecordBatch):
        encoding = load_encoding(ranks)
        texts = [decode_ids(encoding, np.frombuffer(x or b"", "<u4")) for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    kind = encoded.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens long, token_ids binary, decoded binary"
    return encoded.select(id_col, "n_tokens", "token_ids").mapInArrow(per_batch(work), schema)


ship_by_value(sys.modules[__name__])
