"""Column-level helpers: every function takes and returns a ``Column``."""

from academart.functions.text import (
    MISSING_TOKENS,
    WHITESPACE,
    capitalize,
    fill,
    is_padded,
    null_tokens,
    recode,
    strip,
    title_case,
)
from academart.functions.dates import parse_date, parse_date_dayfirst
from academart.functions.logic import clamp_min, flag, label_missing

__all__ = [
    "MISSING_TOKENS",
    "WHITESPACE",
    "capitalize",
    "clamp_min",
    "fill",
    "flag",
    "is_padded",
    "label_missing",
    "null_tokens",
    "parse_date",
    "parse_date_dayfirst",
    "recode",
    "strip",
    "title_case",
]
