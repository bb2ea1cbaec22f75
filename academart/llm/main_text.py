"""Main text of web pages by wrappers inferred per site.

A wrapper is a regular expression without unions that matches all pages of a
host: tags, text slots, groups that repeat and groups that may be missing.
It grows by aligning one page's token stream after another with the wrapper
so far.  Repeats inside a stream fold into one group first; what only one
side has becomes optional.  As pages of a site fold to few distinct streams,
these are counted out before any alignment, and partial wrappers merge the
same way, so no task sees all pages of a large site.

Slots are of three kinds by the elements around them: those in menus,
headers, footers, sidebars, notices, adverts, forms and comments; those in a
marked article; and others.  A marked article is the main text.  In a page
that marks none it is what varies in the other slots: a text that most pages
of the host have in the same slot of their wrapper belongs to the template.
"""

from __future__ import annotations

import hashlib
import html
import json
import sys
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from academart.llm.common import cut_lineage, per_batch, ship_by_value

#: Slots outside and inside a marked article, and slots that hold no main text.
SLOT, MAIN_SLOT, ASIDE_SLOT = "#", "#main", "#aside"
#: Longest group of tokens that is looked for as a repeat.
LONGEST_REPEAT = 12
#: Different pages that must share a text before it can belong to the template; two may just be copies.
TEMPLATE_PAGES = 3
SALTS = 16
#: A tag's attributes and its end.  It ends at the page's end if nothing closes it, and a quote that stays open is none,
#: so every ``<name`` is read once.
_REST = r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?:[\"'][^>]*+)?)(?:>|\Z)"
_TOKEN = regex.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select)\b{_REST}.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9-]*){_REST}|<[!?/][^>]*+(?:>|\Z)",
    regex.IGNORECASE | regex.DOTALL,
)
_NAMES = regex.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", regex.IGNORECASE)
#: Elements that do not end a block of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no main text.
_ASIDE = frozenset("head title nav header footer aside form menu dialog".split())
_MAIN = frozenset("article main".split())
#: Elements whose text stays, whatever their class, id or role.
_NAMELESS = frozenset("html body article main h1 h2 h3 h4 h5 h6".split())
#: Names in a class, id or role that mark an element as no main text, alone or joined with each other and ``_PLACES``.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo promoted recommended related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say where or in what form something stands, as in ``site-footer`` or ``comment-list``.
_PLACES = frozenset(
    "area articles bar block bottom box buttons column container desktop fixed global icons inner items left links list main mobile outer page posts primary right row secondary section site slot sticky top unit wrap wrapper".split()
)


@lru_cache(maxsize=1 << 14)
def _aside_names(attributes: str) -> list[str]:
    """The listed words of those class, id and role names that mark an element as no main text."""
    found = set()
    for value in _NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            words = {w for w in regex.split(r"[-_]+", name) if w and not w.isdigit()}
            if words <= _ASIDE_NAMES | _PLACES:
                found |= words & _ASIDE_NAMES
    return sorted(found)


def _slot_kinds(elements: list[tuple[int, bool, bool, bool]], blocks: list[tuple[int, int, int]]) -> list[str]:
    """The kind of slot in each element, from (parent, aside by tag, aside by name, marks the article) rows.

    A name does not count on an element that encloses the page's only marked
    articles or over half of its text.  ``blocks`` are (token number, element, length
    outside links) rows.
    """

    def inside(flags: list[bool]) -> list[bool]:
        out: list[bool] = []
        for (parent, *_), flag in zip(elements, flags, strict=True):
            out.append(flag or parent >= 0 and out[parent])
        return out

    def held(sizes: list[int]) -> list[int]:
        for i in range(len(elements) - 1, 0, -1):  # elements come after those around them
            sizes[elements[i][0]] += sizes[i]
        return sizes

    by_tag, main = inside([x[1] for x in elements]), inside([x[3] for x in elements])
    named = [x[2] for x in elements]
    if any(named):
        articles = [x[3] and not tag for x, tag in zip(elements, by_tag, strict=True)]
        if all(name for name, article in zip(inside(named), articles, strict=True) if article):
            named = [name and not n for name, n in zip(named, held([int(x) for x in articles]), strict=True)]
        texts = [(element, size) for _, element, size in blocks if not by_tag[element]]
        texts = [x for x in texts if main[x[0]]] or texts
        sizes = [0] * len(elements)
        for element, size in texts:
            sizes[element] += size
        sizes = held(sizes)
        named = [name and not 2 * size > sizes[0] for name, size in zip(named, sizes, strict=True)]
    by_name = inside(named)
    return [ASIDE_SLOT if a or b else MAIN_SLOT if c else SLOT for a, b, c in zip(by_tag, by_name, main, strict=True)]


def tokens(page: str) -> list[tuple[str, str]]:
    """A page as (token, text) pairs: block tags with an empty text, and slots with a block's text."""
    found, text, at = [], [], 0
    linked, in_link = 0, False
    elements = [(-1, False, False, False)]
    blocks: list[tuple[int, int, int]] = []
    open_: list[tuple[str, int]] = []
    depth: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            blocks.append((len(found), open_[-1][1] if open_ else 0, max(0, len(block) - linked)))
            found.append((SLOT, block))
        text.clear()
        linked = 0

    for match in _TOKEN.finditer(page):
        text.append(page[at : match.start()])
        if in_link:
            linked += match.start() - at
        at = match.end()
        if (name := match.group(4)) is None:
            continue
        name = name.lower()
        if name == "a":
            in_link = not match.group(3)
        names = _aside_names(match.group(5)) if match.group(5) else []
        ends = bool(match.group(3)) and depth[name] > 0
        if name in _INLINE and not names and not ends:
            continue
        close()
        if name in _VOID:
            continue
        found.append((f"{match.group(3)}{name}{''.join('.' + n for n in names)}", ""))
        if ends:
            closed = None
            while closed != name:
                closed = open_.pop()[0]
                depth[closed] -= 1
        elif not match.group(3):
            aside = name in _ASIDE and not (name == "header" and any(depth[x] for x in _MAIN))
            elements.append((open_[-1][1] if open_ else 0, aside, bool(names) and name not in _NAMELESS, name in _MAIN))
            open_.append((name, len(elements) - 1))
            depth[name] += 1
    text.append(page[at:])
    close()
    kinds = _slot_kinds(elements, blocks)
    for i, element, _ in blocks:
        found[i] = (kinds[element], found[i][1])
    return found


def fold(items: list) -> list:
    """Write stretches that repeat back to back as one group, from the shortest period."""
    for period in range(1, LONGEST_REPEAT + 1):
        out, i = [], 0
        while i < len(items):
            group = items[i : i + period]
            n = 1
            while items[i + n * period : i + (n + 1) * period] == group and len(group) == period:
                n += 1
            if n > 1:
                out.append(group[0] if period == 1 and isinstance(group[0], tuple) and group[0][0] == "+" else ("+", tuple(group)))
                i += n * period
            else:
                out.append(items[i])
                i += 1
        items = out
    return items


def _adopt(items: list, groups: set) -> list:
    """Write single occurrences of the other side's repeated groups as that group."""
    for group in sorted(groups, key=lambda g: -len(g[1])):
        body, out, i = list(group[1]), [], 0
        while i < len(items):
            if items[i : i + len(body)] == body:
                out.append(group)
                i += len(body)
            else:
                out.append(items[i])
                i += 1
        items = fold(out)
    return items


def _repeats(items: list) -> set:
    found = set()
    for item in items:
        if isinstance(item, tuple):
            found |= _repeats(list(item[1])) | ({item} if item[0] == "+" else set())
    return found


def merge(a: list, b: list) -> list:
    """The wrapper that matches what either wrapper matches."""
    if a == b:
        return a
    a, b = _adopt(a, _repeats(b)), _adopt(b, _repeats(a))
    plain_a, plain_b = ([x[1] if isinstance(x, tuple) and x[0] == "?" else x for x in side] for side in (a, b))
    out = []
    for kind, i, j, k, m in SequenceMatcher(None, plain_a, plain_b, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [x if isinstance(x, tuple) and x[0] == "?" else y for x, y in zip(a[i:j], b[k:m], strict=True)]
            continue
        for side in (a[i:j], b[k:m]):
            run = []
            for item in [*side, None]:
                if item is None or isinstance(item, tuple) and item[0] == "?":
                    if run:
                        out.append(("?", tuple(run)))
                    run = []
                    if item:
                        out.append(item)
                else:
                    run.append(item)
    return out


def _lists_to_items(value):
    return value if isinstance(value, str) else (value[0], tuple(map(_lists_to_items, value[1])))


def load(wrapper: str) -> list:
    return [_lists_to_items(x) for x in json.loads(wrapper)]


@lru_cache(maxsize=1024)
def compile_wrapper(wrapper: str) -> tuple[list[str | None], list[tuple[int, ...]]]:
    """A wrapper as numbered states: the token each one reads, if any, and the states that may follow, the preferred one first.

    The last state is the end of the page.
    """
    reads: list[str | None] = []
    follow: list[tuple[int, ...]] = []

    def write(items) -> None:
        for item in items:
            at = len(reads)
            if isinstance(item, str) or item[0] == "?":
                reads.append(item if isinstance(item, str) else None)
                follow.append((at + 1,))
            if isinstance(item, tuple):
                write(item[1])
                if item[0] == "?":
                    follow[at] = (at + 1, len(reads))
                else:
                    reads.append(None)
                    follow.append((at, len(reads)))

    write(load(wrapper))
    return [*reads, None], [*follow, ()]


def filled_slots(wrapper: str, names: list[str]) -> dict[int, int]:
    """For each ``SLOT`` token of a page the wrapper's state that reads it; empty if the wrapper does not match the page.

    Optional and repeated groups are taken where they can be.  No state is
    tried twice at one token, so the work is at most tokens times states.
    """
    reads, follow = compile_wrapper(wrapper)
    tried: set[tuple[int, int]] = set()
    path: list[tuple[int, int]] = []  # (token, state) of the slots filled so far
    open_ = [(0, 0, 0)]
    while open_:
        at, state, filled = open_.pop()
        del path[filled:]
        while True:
            if state == len(reads) - 1:
                if at == len(names):
                    return dict(path)
                break
            if reads[state] is not None:
                if at == len(names) or names[at] != reads[state]:
                    break
                if names[at] == SLOT:
                    path.append((at, state))
                at, state = at + 1, state + 1
                continue
            if (at, state) in tried:
                break
            tried.add((at, state))
            state, other = follow[state]
            open_.append((at, other, len(path)))
    return {}


def text_hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


@lru_cache(maxsize=1024)
def _template(texts: str) -> frozenset[tuple[int, int]]:
    return frozenset((x["slot"], x["text"]) for x in json.loads(texts))


def apply_wrapper(wrapper: str | None, template: str | None, found: list[tuple[str, str]]) -> str:
    """The main text of a page's tokens, blocks in page order joined by a space.

    ``template`` holds the slots and hashes of the host's constant texts (as
    JSON).  If nothing else is left of a page, they stay.
    """
    marked = [text for name, text in found if name == MAIN_SLOT]
    if marked:
        return " ".join(marked)
    blocks = [(i, text) for i, (name, text) in enumerate(found) if name == SLOT]
    varying = []
    if blocks and wrapper and template:
        slots, constant = filled_slots(wrapper, [name for name, _ in found]), _template(template)
        varying = [text for i, text in blocks if (slots.get(i), text_hash(text)) not in constant]
    return " ".join(varying or [text for _, text in blocks])


def _outlines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(host, html) rows to the distinct outlines of a host's pages in the batch.

    An outline is a page's token names, the hashes of its ``SLOT`` texts and,
    if it has any, a hash of all its text, which tells pages from copies.
    """
    seen = set()
    for host, page in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        found = tokens(page or "")
        texts = tuple(text_hash(text) for name, text in found if name == SLOT)
        seen.add((host, json.dumps([name for name, _ in found]), texts, text_hash("\n".join(text for _, text in found)) if texts else 0))
    kinds = {"host": pa.string(), "names": pa.string(), "texts": pa.list_(pa.int64()), "page": pa.int64()}
    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*sorted(seen), strict=True), kinds.values(), strict=True)], names=list(kinds))


def _streams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(host, names) rows to each distinct folded token stream of a host in the batch."""
    seen = {(host, json.dumps(fold(json.loads(names)))) for host, names in set(zip(*(c.to_pylist() for c in batch.columns), strict=True))}
    hosts, found = zip(*sorted(seen), strict=True)
    yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(found, pa.string())], names=["host", "wrapper"])


def _fillings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """(host, names, texts, wrapper) rows to the texts in each slot of a page, once each, and a null text for the slot itself."""
    rows = []
    for host, names, texts, wrapper in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        names = json.loads(names)
        slots = filled_slots(wrapper, names)
        places = [i for i, name in enumerate(names) if name == SLOT]
        if slots:
            found = {(slots[i], text) for i, text in zip(places, texts, strict=True)}
            rows += [(host, slot, text) for slot, text in found | {(slot, None) for slot, _ in found}]
    if rows:
        kinds = {"host": pa.string(), "slot": pa.int32(), "text": pa.int64()}
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)], names=list(kinds))


def _merge_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (host, wrapper) rows to one wrapper for each host."""
    at, merged = None, None
    for batch in batches:
        done = []
        for host, wrapper in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if host == at:
                merged = merge(merged, load(wrapper))
                continue
            if at is not None:
                done.append((at, json.dumps(merged)))
            at, merged = host, load(wrapper)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], names=["host", "wrapper"])
    if at is not None:
        yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([json.dumps(merged)])], names=["host", "wrapper"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One wrapper for each host of (host, html) rows: host, wrapper and template (both as JSON).

    The template lists the texts that more than half of the different pages
    with a slot have in it, each with the slot's number; it is null if there are none.
    """
    kind = "host string, wrapper string"
    outlines = pages.select("host", "html").mapInArrow(per_batch(_outlines), "host string, names string, texts array<long>, page long")
    outlines = cut_lineage(outlines.distinct())
    streams = outlines.select("host", "names").mapInArrow(per_batch(_streams), kind).distinct()
    salt = F.pmod(F.xxhash64("wrapper"), F.lit(SALTS))
    parts = streams.repartition("host", salt).sortWithinPartitions("host", salt, "wrapper").mapInArrow(_merge_all, kind)
    wrappers = cut_lineage(parts.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(_merge_all, kind))

    unmarked = outlines.filter(F.size("texts") > 0).join(wrappers, "host").select("host", "names", "texts", "wrapper")
    counts = unmarked.mapInArrow(per_batch(_fillings), "host string, slot int, text long").groupBy("host", "slot", "text").agg(F.count("*").alias("n"))
    counts = cut_lineage(counts.filter(F.col("n") >= TEMPLATE_PAGES))
    slots = counts.filter("text is null").select("host", "slot", F.col("n").alias("pages"))
    constant = counts.filter("text is not null").join(slots, ["host", "slot"]).filter("2 * n > pages")
    template = constant.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("slot", "text")))).alias("template"))
    return wrappers.join(template, "host", "left")


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its id, url, text, n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space.  A null or empty page has an
    empty text; pages without a host share a wrapper.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[^:/]*://([^/?#:]*)", 1), F.lit("")))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).cast("string").alias("html"), host.alias("host"))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pages = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)), strict=True)
        texts = [apply_wrapper(wrapper, template, tokens(page or "")) for page, wrapper, template in pages]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    joined = rows.join(infer_wrappers(rows), "host", "left").select("id", "url", "html", "wrapper", "template")
    found = joined.mapInArrow(per_batch(work), f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.char_length("text").cast("long").alias("n_chars"))


ship_by_value(sys.modules[__name__])
