"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves at firm token boundaries, and a segment tree holds
how many characters and tokens each stretch of leaves has.  An edit descends
the tree to the leaves it touches, encodes these again, takes in a neighbour
where a cut is no longer a boundary, and updates the sums above them.
"""

from __future__ import annotations

import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.llm.bpe import count_piece, load_encoding
from academart.llm.common import per_batch, ship_by_value

LEAF_CHARS = 128
EDITS = "array<struct<start:int,removed:int,inserted:string>>"


def firm(before: str, after: str) -> bool:
    """Whether tokens never span the place between two characters."""
    return "!" <= before <= "~" and after in (" ", "\n")


def cut_leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """The text in leaves of ``size`` characters or more, cut at firm boundaries only."""
    leaves, start, at = [], 0, size
    while at < len(text):
        if firm(text[at - 1], text[at]):
            leaves.append(text[start:at])
            start, at = at, at + size
        else:
            at += 1
    return [*leaves, text[start:]]


class CountTree:
    """Character and token sums over the leaves of one text, as a binary tree in two arrays.

    Node 1 is the root, node i has the children 2i and 2i + 1, and leaf k is node ``width`` + k.
    """

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2, 2 * self.width), np.int64)
        self.sums[:, self.width : self.width + len(chars)] = chars, tokens
        for node in range(self.width - 1, 0, -1):
            self.sums[:, node] = self.sums[:, 2 * node] + self.sums[:, 2 * node + 1]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def find(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it; the end of the text lies in its last leaf."""
        char, node = min(char, int(self.sums[0, 1]) - 1), 1
        if char < 0:
            return 0, 0
        while node < self.width:
            node *= 2
            if char >= self.sums[0, node]:
                char -= int(self.sums[0, node])
                node += 1
        return node - self.width, char

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = self.width + leaf
        change = np.array([chars, tokens]) - self.sums[:, node]
        while node:
            self.sums[:, node] += change
            node //= 2


def apply_edit(encoding, leaves: list[str], tree: CountTree, start: int, removed: int, inserted: str) -> int:
    """Replace ``removed`` characters from ``start`` by ``inserted``; returns how many characters were encoded again."""
    total = int(tree.sums[0, 1])
    start = min(max(start, 0), total)
    stop = min(start + max(removed, 0), total)
    first, place = tree.find(start)
    place += start == total and total > 0
    last = tree.find(max(start, stop - 1))[0]
    touched = "".join(leaves[first : last + 1])
    text = touched[:place] + inserted + touched[place + stop - start :]
    left = first - 1
    while left >= 0 and not (leaves[left] and text and firm(leaves[left][-1], text[0])):
        text, left = leaves[left] + text, left - 1
    right = last + 1
    while right < len(leaves) and not (leaves[right] and text and firm(text[-1], leaves[right][0])):
        text, right = text + leaves[right], right + 1
    for leaf in range(left + 1, right):
        if leaf == left + 1:
            leaves[leaf] = text
            tree.put(leaf, len(text), count_piece(encoding, text))
        else:
            leaves[leaf] = ""
            tree.put(leaf, 0, 0)
    return len(text)


def build_trees(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Count tokens leaf by leaf: id, text, leaf_chars, leaf_tokens and the columns in ``keep``.

    A null text counts as empty.
    """

    def work(batch: pa.RecordBatch):
        encoding = load_encoding(ranks)
        texts = [t or "" for t in batch.column(1).to_pylist()]
        leaves = [cut_leaves(t) for t in texts]
        chars = [[len(x) for x in row] for row in leaves]
        tokens = [[count_piece(encoding, x) for x in row] for row in leaves]
        kind = pa.list_(pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(texts, pa.string()), pa.array(chars, kind), pa.array(tokens, kind), *batch.columns[2:]], names=names
        )

    names = [id_col, "text", "leaf_chars", "leaf_tokens", *keep]
    kinds = [docs.schema[id_col].dataType.simpleString(), "string", "array<int>", "array<int>", *(docs.schema[c].dataType.simpleString() for c in keep)]
    return docs.select(id_col, text_col, *keep).mapInArrow(per_batch(work), ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))


def count_after_edits(trees: DataFrame, ranks: bytes, id_col: str = "doc_id", edits_col: str = "edits") -> DataFrame:
    """Apply each row's edits in turn: id, n_tokens_before, n_tokens, n_chars, recoded_chars.

    An edit (start, removed, inserted) refers to the text as the edits before
    it left it; places beyond the end mean the end, nulls mean zero or no
    text.  ``recoded_chars`` is how much text was encoded again.
    """

    def work(batch: pa.RecordBatch):
        encoding = load_encoding(ranks)
        rows = []
        for text, chars, tokens, edits in zip(*(batch.column(i).to_pylist() for i in range(1, 5)), strict=True):
            stops = list(accumulate(chars))
            leaves = [text[b - n : b] for b, n in zip(stops, chars, strict=True)]
            tree = CountTree(chars, tokens)
            before = tree.tokens
            recoded = sum(apply_edit(encoding, leaves, tree, e["start"] or 0, e["removed"] or 0, e["inserted"] or "") for e in edits or () if e)
            rows.append((before, tree.tokens, int(tree.sums[0, 1]), recoded))
        columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "n_tokens_before", "n_tokens", "n_chars", "recoded_chars"])

    kind = trees.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, n_tokens_before long, n_tokens long, n_chars long, recoded_chars long"
    return trees.select(id_col, "text", "leaf_chars", "leaf_tokens", F.col(edits_col).cast(EDITS)).mapInArrow(per_batch(work), schema)


ship_by_value(sys.modules[__name__])
