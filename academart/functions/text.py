"""String cleaning expressions.

All helpers build JVM-side expressions, so they stay inside whole-stage
codegen; none of them evaluates Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: tab to carriage return,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Text cells that spreadsheet and CSV exports use for "no value"; matched
# exactly and case-sensitively against the whole unstripped cell.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

_WS_CLASS = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in WHITESPACE) + "]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (not only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_padded(c: Column | str) -> Column:
    """True when the first or last character is whitespace; NULL for NULL."""
    return _col(c).rlike(f"^{_WS_CLASS}|{_WS_CLASS}$")


def null_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Turn cells whose whole text is a missing-value token into NULL."""
    col = _col(c)
    return F.when(~col.isin(*tokens), col)


def fill(c: Column | str, value) -> Column:
    """Replace NULL with a constant."""
    return F.coalesce(_col(c), F.lit(value))


def recode(c: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Exact-match replacement.

    Without ``default`` unmapped values (and NULL) pass through unchanged;
    with it, the vocabulary is closed and everything unmapped becomes the
    default.
    """
    col = _col(c)
    pairs = []
    for key, val in mapping.items():
        pairs += [F.lit(key), F.lit(val)]
    hit = F.try_element_at(F.create_map(*pairs), col)
    return F.coalesce(hit, F.lit(default) if default is not None else col)


def capitalize(c: Column | str) -> Column:
    """First character upper-cased, the rest lower-cased."""
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.lower(F.substring(col, 2, 1 << 30)))


def title_case(c: Column | str) -> Column:
    """Capitalise every run of letters, as Python's str.title() does.

    Unlike ``initcap`` a letter after a hyphen or digit starts a new word,
    so ``mid-term`` gives ``Mid-Term``.
    """
    col = _col(c)
    parts = F.split(col, r"(?<=\P{L})(?=\p{L})")
    return F.when(col.isNotNull(), F.array_join(F.transform(parts, capitalize), ""))
