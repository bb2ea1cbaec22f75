"""Removal of repeated word windows against a brute-force version, on made-up texts."""

import random
import re

import pytest

from academart.llm import repeated_windows


def by_hand(texts, width):
    """Per text in order: words, removed words, what is left."""
    seen, out = set(), []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(found)
        for a in range(len(found) - width + 1):
            window = tuple(found[a : a + width])
            if window in seen:
                gone[a : a + width] = [True] * width
            seen.add(window)
        out.append((len(found), sum(gone), " ".join(w for w, x in zip(found, gone, strict=True) if not x)))
    return out


def made_up(rng, lexicon):
    passages = [[rng.choice(lexicon) for _ in range(60)] for _ in range(5)]
    texts = [None, "", " \t\n", "one", "a " * 300]
    for _ in range(120):
        pieces = [rng.choice(passages)[rng.randrange(30) :][: rng.randrange(40)] for _ in range(rng.randrange(5))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(w for piece in pieces for w in [*piece, rng.choice(lexicon)]))
    return [*texts, texts[9], texts[9]]


@pytest.mark.parametrize("crowded, block", [(1000, 1 << 22), (2, 1 << 22), (1000, 300)])
def test_windows_are_removed_as_by_hand(spark, monkeypatch, crowded, block):
    monkeypatch.setattr(repeated_windows, "CROWDED", crowded)
    monkeypatch.setattr(repeated_windows, "BLOCK_BYTES", block)  # small blocks cut long texts into pieces
    texts = made_up(random.Random(block + crowded), ["é", "漢字", "B", "b", " ", "x y", "it's", *map(str, range(30))])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(4)
    got = repeated_windows.remove_repeated_windows(docs, width=8).collect()
    want = by_hand(texts, 8)
    assert sum(n for _, n, _ in want) > 500
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == dict(enumerate(want))


def test_rows_that_share_an_id_or_have_none_keep_their_own_words(spark):
    a, b = " ".join(map(str, range(30))), " ".join(map(str, range(10, 50)))
    docs = spark.createDataFrame([(None, a), (7, a), (7, "other words"), (9, b), (None, None), (7, a)], "doc_id long, text string")
    got = sorted((r.doc_id or 99, r.n_words, r.n_removed) for r in repeated_windows.remove_repeated_windows(docs).collect())
    assert got == [(7, 2, 0), (7, 30, 0), (7, 30, 30), (9, 40, 20), (99, 0, 0), (99, 30, 30)]
    assert repeated_windows.remove_repeated_windows(docs.limit(0)).count() == 0
