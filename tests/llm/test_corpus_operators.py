"""Corpus operators against brute-force versions and round trips, on small rows made up here."""

import base64
import hashlib
import itertools
import json
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from academart.llm import archive, bpe, contamination, language, main_text, near_duplicates, nearest, repeats, token_counts, toxicity

PIECES = ["a", "B", " ", "  ", "\n", "é", "漢", "1", "'s", "!", "x'll", "\t", ".", "foo ", "bar"]
DOC = "doc_id long, text string, score string, n_tokens string"


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return lines.read()


def documents(spark, texts):
    """Texts with ids from 0, and extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOC).repartition(3)


def made_up(rng, most=60):
    return "".join(rng.choice(PIECES) for _ in range(rng.randrange(most)))


def test_tree_encoding_equals_whole_encoding(spark, ranks):
    rng, encoding = random.Random(1), bpe.load_encoding(ranks)
    for text, size in itertools.product([made_up(rng) for _ in range(300)], (1, 3, 16)):
        assert bpe.encode_text(encoding, text, size).tolist() == encoding.encode_ordinary(text)
    texts = [None, "", "a" * 100_000, " " * 70_000, "word " * 20_000, "twice", "twice"]
    rows = bpe.decode_documents(bpe.encode_documents(documents(spark, texts), ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert bpe.encode_documents(documents(spark, texts).limit(0), ranks).count() == 0


def test_counts_follow_edits(spark, ranks):
    rng, encoding = random.Random(2), bpe.load_encoding(ranks)
    for _ in range(300):
        text = made_up(rng)
        leaves = token_counts.cut_leaves(text, rng.choice([1, 3, 10]))
        tree = token_counts.CountTree([len(x) for x in leaves], [len(encoding.encode_ordinary(x)) for x in leaves])
        for _ in range(5):
            start, removed, inserted = rng.randrange(len(text) + 2), rng.randrange(9), made_up(rng, 5)
            token_counts.apply_edit(encoding, leaves, tree, start, removed, inserted)
            text = text[:start] + inserted + text[start + removed :]
            assert "".join(leaves) == text and tree.tokens == len(encoding.encode_ordinary(text))
    rows = spark.createDataFrame([(1, None, None), (2, "a b", [(9, 1, None), None]), (3, "", [(0, 0, "new text")])], f"doc_id long, text string, edits {token_counts.EDITS}")
    got = token_counts.count_after_edits(token_counts.build_trees(rows, ranks, keep=("edits",)), ranks)
    assert {r.doc_id: (r.n_tokens_before, r.n_tokens) for r in got.collect()} == {1: (0, 0), 2: (2, 2), 3: (0, 2)}


def test_repeats_are_cut_to_the_byte(spark):
    rng, length = random.Random(3), 40
    passages = ["".join(rng.choice("abc é") for _ in range(150)) for _ in range(4)]
    texts = ["".join(rng.choice(passages)[rng.randrange(80) :][: rng.randrange(150)] for _ in range(rng.randrange(4))) for _ in range(60)]
    texts += [None, "", "a" * 500, "ab" * 200, texts[5]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - length + 1):
            if data[a : a + length] in seen:
                gone[a : a + length] = True
            seen.add(data[a : a + length])
        runs = int(np.sum(gone[1:] & ~gone[:-1]) + gone[:1].sum())
        want[i] = (len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = repeats.remove_repeats(documents(spark, texts), length).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want


def test_groups_equal_a_full_comparison(spark, monkeypatch):
    rng, texts = random.Random(4), [None, "", " \n", "A b", "a\tB", "a b c d e"]
    for _ in range(15):
        base = [f"w{rng.randrange(2000)}" for _ in range(rng.choice([3, 9, 20, 60, 200]))]
        for _ in range(rng.choice([1, 3, 15])):
            copy = list(base)
            for _ in range(rng.randrange(len(base) // 20 + 2)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(2000)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    want = {i: (len(s), label[i]) for i, s in enumerate(sets)}
    counted = near_duplicates.frequency_classes
    for frequent in (None, 1):  # as counted, and with every shingle taken as frequent
        if frequent:
            monkeypatch.setattr(near_duplicates, "frequency_classes", lambda rows: (counted(rows)[0], 1))
        got = near_duplicates.similar_groups(documents(spark, texts)).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_long_texts_are_compared_at_equal_parity_widths(spark):
    rng = np.random.default_rng(9)
    base = [f"w{x}" for x in rng.integers(0, 10**9, 2300)]
    texts = [" ".join(base[:size]) for size in (2300, 1900, 1500, 1100)] + [" ".join(base[::-1])]
    got = near_duplicates.similar_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4}  # 1100 / 1500 is below 0.75
    loose = near_duplicates.similar_groups(documents(spark, [texts[0], " ".join(base[:600])]), share=(1, 4)).collect()
    assert {r.component_id for r in loose} == {0}


def test_leaks_are_found_despite_edits(spark):
    rng = random.Random(5)
    items = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(25)) for _ in range(5)]
    filler = " ".join("".join(rng.choice("mnopqrst") for _ in range(6)) for _ in range(200))
    edited = items[2][:50] + "zz" + items[2][55:120].upper() + items[2][121:]
    texts = [None, "", filler, f"{filler} {items[0]}", items[1].replace(" ", ",\n"), f"{filler} {edited} {filler}", items[3][:60]]
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "tiny")], "item_id long, text string")
    got = contamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(3, 0), (4, 1), (5, 2)]
    kept = contamination.drop_leaks(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 6] and kept.columns == ["doc_id", "text", "score", "n_tokens"]
    assert contamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_toxic_words_are_learned_and_clean_texts_left(spark):
    rng = random.Random(6)

    def text(bad):  # made-up words, with two made-up insults
        words = [f"word{chr(97 + rng.randrange(26))}{chr(97 + rng.randrange(26))}" for _ in range(30)]
        return " ".join([*words, rng.choice(["grumblefoot", "snarkwit"])] if bad else words)

    examples = spark.createDataFrame([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)], "text string, label int")
    model = toxicity.fit(examples)
    scores = {r.doc_id: r.score for r in toxicity.score(documents(spark, [text(True), text(False), None, ""]), model).collect()}
    assert scores[0] > 0.5 and max(scores[1], scores[2], scores[3]) < 0.3
    assert toxicity.drop_toxic(documents(spark, [text(True), None]), model, 0.3).count() == 1
    assert 0 < toxicity.fit(examples.filter("label = 0")).scores(np.zeros(0, int), np.zeros(0, int), 1)[0] < 0.1


def peak_mb(work):
    """What Python allocates at most at once while ``work`` runs, and its result."""
    tracemalloc.start()
    try:
        result = work()
        return tracemalloc.get_traced_memory()[1] / 1e6, result
    finally:
        tracemalloc.stop()


def test_terms_are_selected_in_little_memory():
    # Every second row has label 1 and term 7; all rows have term 5, and term 9 is rare.
    labels = np.tile([0.0, 1.0], 100)
    rows = np.concatenate([np.arange(200), np.arange(1, 200, 2), [1, 3]])
    ids = np.repeat([5, 7, 9], [200, 100, 2])
    peak, terms = peak_mb(lambda: toxicity.select_terms(rows, ids, labels, 10, 3))
    assert terms.tolist() == [7] and peak < 3 * 8 * (1 << toxicity.TERM_BITS) / 1e6


def test_shingle_frequencies_are_gathered_as_a_byte_each(spark):
    texts = documents(spark, ["one two three four five six"] * 40 + ["seven eight nine ten eleven"]).select("doc_id", "text")
    measured = texts.mapInArrow(near_duplicates._measure(5), "doc long, n_shingles long, set long, parity array<long>, part int, counts binary")
    peak, (classes, frequent) = peak_mb(lambda: near_duplicates.frequency_classes(measured))
    assert np.bincount(classes).tolist() == [near_duplicates.SLOTS - 3, 1, 0, 0, 0, 2] and frequent == 6
    assert peak < 5 * near_duplicates.SLOTS / 1e6


def test_languages_by_held_out_texts(spark):
    rng = random.Random(7)
    sounds = {"xx": ["ka", "lo", "mi"], "yy": ["sch", "ung", "tz"], "zz": ["é", "ou", "ç"]}  # made-up languages

    def text(lang):
        return " ".join("".join(rng.choice(sounds[lang]) for _ in range(3)) for _ in range(40))

    examples = spark.createDataFrame([(text(x), x) for x in list(sounds) * 60] + [("?", None), (None, "xx")], "text string, lang string")
    got = language.predict(documents(spark, [text("xx"), text("yy"), text("zz"), None, "12 !", ""]), language.fit(examples)).collect()
    assert [r.lang_pred for r in sorted(got)] == ["xx", "yy", "zz", "und", "und", "und"]
    nothing = language.fit(examples.limit(0))
    assert [r.lang_pred for r in language.predict(documents(spark, [text("xx")]), nothing).collect()] == ["und"]
    assert language.predict(documents(spark, ["x"]).limit(0), nothing).count() == 0


def test_archives_read_back_through_the_index(spark, scratch):
    pages = [(1, "http://a.example/x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a.example/x", None), (4, "", ""), (5, "http://[bad", "b" * 100_000), (None, "u", "u")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = archive.build_index(archive.write_archives(rows, scratch), scratch)
    got = {r.page: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archive.look_up(rows, index, scratch).collect()}
    last = {html or "": page for page, _, html in pages[:5]}
    for page, _, html in pages[:5]:
        data, first = (html or "").encode(), last[html or ""]
        kind = ("response", None) if first == page else ("revisit", first)
        assert got[page] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind)
    unknown = spark.createDataFrame([(9, "http://a.example/x")], "page_id long, url string")
    assert len(got) == 5 and archive.look_up(unknown, index, scratch).count() == 0


def test_main_text_without_its_surroundings(spark):
    pages = [
        "<nav><ul><li>menu</ul></nav><article><h1>T &amp; x</h1><p>one  two<br>three <b>fo</b>ur</p></article><footer>f</footer>",
        "<nav><ul><li>menu<li>more</ul></nav><article><h1>T2</h1><p>six</p><div class='related'>r</div></article><div id=comments>c</div>",
        "<div class=content><p>x<p>y</div><div class='sidebar'>z</div><script>1 < 2</script>", "plain &lt;", None, "",
    ]
    rows = spark.createDataFrame([(i, "http://a.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(rows).collect()}
    assert got == {i: (t, len(t)) for i, t in enumerate(["T & x one two three four", "T2 six", "x y", "plain <", "", ""])}


def test_text_that_a_site_repeats_is_no_main_text(spark):
    def page(i, notice=""):  # a made-up site that marks neither its menu nor its article
        story = "".join(f"<p>Story {i} part {j}</p>" for j in range(i + 1))
        return f"<div><div>Home</div><div>About us</div></div>{notice}<div>{story}</div><div>All rights reserved</div>"

    pages = [page(i, "<div>We use cookies</div>" if i > 1 else "") for i in range(6)]
    rows = [(i, "http://a.example/", p) for i, p in enumerate(pages)]
    rows += [(i, "http://b.example/", pages[0]) for i in (6, 7, 8)]  # copies of one page tell nothing about its template
    got = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = "Home About us Story 0 part 0 All rights reserved"
    for i in range(6):
        assert got[i] == " ".join(f"Story {i} part {j}" for j in range(i + 1))
    assert [got[i] for i in (6, 7, 8)] == [whole] * 3


def test_names_around_an_article_do_not_drop_it(spark):
    article = "<article><p>one</p><p>two</p></article>"
    pages = [
        f"<div class='content no-sidebar'>{article}</div>", f"<div id=page class='has-header'>{article}</div>",
        f"<div class='elementor-widget-container'>{article}</div>", f"<div class=widget>{article}</div><div class=footer>f</div>",
        "<div class=widget><p>one</p><p>two</p></div><div class='site-footer'>f</div>",
        f"{article}<div class='related-posts'><article>card</article></div>",
        "<div class='main-menu'><a href=/>Home, news and more</a></div><div class='no-sidebar'>one two</div>",
    ]
    rows = spark.createDataFrame([(i, f"http://{i}.example/", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract(rows).collect()} == dict.fromkeys(range(len(pages)), "one two")


def test_captions_buttons_and_named_headings_of_an_article_stay(spark):
    page = "<article><h2 class=banner>one</h2><figure><figcaption>two</figcaption></figure><button>three</button><div class=banner>advert</div></article>"
    rows = spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")
    assert main_text.extract(rows).first().text == "one two three"


@pytest.mark.parametrize("piece", ["<a ", "<! ", '<a "', "<a '\"", "<div>", "</p>", "<div class=ad>x", "<script "])
def test_broken_tags_are_read_once(piece):
    start = time.process_time()
    main_text.tokens("<div>" * 20_000 + piece * 100_000)
    assert time.process_time() - start < 10  # well below what trying every tag to the page's end takes


def test_wrappers_fill_slots_as_their_pattern_does():
    random.seed(1)
    letters = {"#": "s", "#main": "m", "p": "p", "/p": "q"}

    def tree(depth=0):
        return [random.choice([*letters]) if depth > 2 or random.random() < 0.5 else (random.choice("?+"), tuple(tree(depth + 1))) for _ in range(random.randrange(1, 4))]

    def page(items):
        return [name for x in items for _ in range(1 if isinstance(x, str) else random.randrange(x[0] == "+", 3 - (x[0] == "?"))) for name in ([x] if isinstance(x, str) else page(x[1]))]

    def pattern(items):
        return "".join((f"({letters[x]})" if x == "#" else letters[x]) if isinstance(x, str) else f"(?:{pattern(x[1])}){x[0]}" for x in items)

    matched = 0
    for _ in range(500):
        wrapper = tree()
        names = page(wrapper)
        if names and random.random() < 0.3:
            names[random.randrange(len(names))] = "p"
        match = regex.fullmatch(pattern(wrapper), "".join(letters[n] for n in names))
        slots = [i for i, name in enumerate(main_text.compile_wrapper(json.dumps(wrapper))[0]) if name == "#"]
        want = {i: slots[g] for g in range(len(slots)) for i in match.starts(g + 1)} if match else {}
        assert main_text.filled_slots(json.dumps(wrapper), names) == want
        matched += bool(want)
    assert matched > 100


def test_cuts_take_split_characters_whole(spark):
    passage = "".join(random.Random(3).choices("àáâãäåæçèéêëìíîï", k=80))
    texts = ["\ufffd à" + passage + "é", "\ufffdĠ" + passage + "è\ufffd"]  # the last byte of à and Ġ is the same, and the first of é and è
    rows = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(documents(spark, texts), whole_characters=True).collect()}
    assert rows == {0: texts[0], 1: "\ufffd\ufffd"}


def test_short_items_are_found_next_to_long_ones(spark):
    rng = random.Random(10)
    words = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(900)]
    short, edited, long = " ".join(words[:12]), " ".join(words[20:32]), " ".join(words[40:])
    clean = ["".join(rng.choice("mnopqrst") for _ in range(70)) for _ in range(8)]
    texts = [*clean[:3], short, clean[3], edited[2:], clean[4], edited[:-2], short, clean[5], short[:40], short[40:], clean[6], long, clean[7]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(0, short), (1, edited), (2, long)], "item_id long, text string")
    got = contamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(3, 0, 0), (5, 1, 2), (7, 1, 2), (8, 0, 0), (13, 2, 0)]
    kept = {r.doc_id for r in contamination.drop_leaks(docs, benchmark).collect()}
    assert kept == set(range(len(texts))) - {3, 5, 7, 8, 13}


def test_texts_without_an_id_link_near_copies(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join([*words[:-1], "x"]), " ".join([*words, "y"]), "something else"]
    rows = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (8, texts[3]), (None, None)], "doc_id long, text string")
    got = near_duplicates.similar_groups(rows).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 56, 7), (0, 56, 7), (7, 57, 7), (8, 1, 8)]


def test_rows_that_share_an_id_keep_their_own_texts(spark, scratch):
    rng = random.Random(11)
    a, b, c, d, e = (" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60)) for _ in range(5))
    rows = [(1, a), (1, b), (2, a), (3, c), (3, f"{d} {a[:200]}"), (3, c), (None, e), (None, b), (None, None)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    for number, stage in enumerate([lambda _, docs, __: corpus_pipeline.number_rows(docs), corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages]):
        stage(spark, docs, "").write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
    want = [(1, a), (1, b), (3, c), (3, f"{d} "), (None, e), (None, None)]
    assert sorted((r.doc_id or 0, r.text or "", r.n_chars) for r in docs.collect()) == sorted((i or 0, t or "", len(t or "")) for i, t in want)


def test_neighbours_equal_a_full_search(spark):
    rng = np.random.default_rng(8)
    vectors = [v.tolist() for v in rng.normal(size=(300, 6))]
    vectors[10:60] = [vectors[10]] * 50  # many rows share one vector
    rows = [*enumerate(vectors), (300, None), (301, [0.0] * 6), (302, [float("nan")] * 6), (303, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest(table, F.col("vec_id") % 10 == 0, k=5).collect()}
    data = np.array(vectors)
    for query in range(0, 300, 10):
        distance = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        for rank, other in enumerate(np.lexsort((np.arange(300), distance))[:5], 1):
            assert got[query, rank][0] == other and got[query, rank][1] == pytest.approx(distance[other], abs=1e-12)
    assert len(got) == 150 and nearest.nearest(table.limit(0), F.lit(True)).count() == 0


def test_blocks_give_every_unconnected_pair_that_may_be_similar(spark, monkeypatch):
    rng = np.random.default_rng(11)
    base = rng.integers(0, 2**58, 9000, dtype=np.uint64)
    sets = []
    for size in (5, 6, 7, 40, 45, 52, 60, 2000, 2100, 2500, 4000, 5000):
        for _ in range(4):
            keep = rng.random(size) < 0.93
            sets.append(np.unique(np.where(keep, base[:size], rng.integers(0, 2**58, size, dtype=np.uint64))))
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    parity = near_duplicates._parities(owner, np.concatenate(sets), len(sets)).to_pylist()
    labels = [i if i % 3 else 0 for i in range(len(sets))]
    table = spark.createDataFrame([(i, len(x), p) for i, (x, p) in enumerate(zip(sets, parity, strict=True))], "set long, size long, parity array<long>")
    rest = spark.createDataFrame([(s, i, labels[i]) for s in (1, 2) for i in range(len(sets))], "signature long, set long, label long")
    similar = {
        (i, j)
        for i, j in itertools.combinations(range(len(sets)), 2)
        if labels[i] != labels[j] and 4 * len(np.intersect1d(sets[i], sets[j])) >= 3 * len(np.union1d(sets[i], sets[j]))
    }
    for size, few in ((1024, 0), (7, 0), (7, 100)):
        monkeypatch.setattr(near_duplicates, "BLOCK_SETS", size)
        monkeypatch.setattr(near_duplicates, "FEW_SETS", few)
        found = [tuple(r) for r in near_duplicates._unconnected_pairs(rest, table, (3, 4)).collect()]
        assert similar <= set(found) and len(found) == len(set(found)) and len(similar) > 20
        assert len(found) < 3 * len(similar) and all(labels[i] != labels[j] for i, j in found)
