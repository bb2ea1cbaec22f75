"""Lenient date parsing for hand-typed text dates.

Values are read as ``yyyy-MM-dd`` (an optional `` hh:mm[:ss]`` suffix is
dropped), else as a slash form.  Anything else, impossible calendar dates
included, becomes NULL without failing the row or the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_WITH_TIME = r"\A\d{4}-\d{2}-\d{2}(?: (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?\z"
_SLASH = r"\A\d{1,2}/\d{1,2}/\d{4}\z"


def _parse(c: Column | str, slash_format: str) -> Column:
    # Each format is only tried on text of its shape: a failed parse is far
    # more expensive than a regular-expression test.  A cast reads ISO dates
    # many times faster than a format does.
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.rlike(_ISO_WITH_TIME), F.substring(col, 1, 10).try_cast("date"))
        .when(col.rlike(_SLASH), F.try_to_date(col, slash_format))
    )


def parse_date(c: Column | str) -> Column:
    """ISO date, else month-first ``M/d/yyyy``."""
    return _parse(c, "M/d/yyyy")


def parse_date_dayfirst(c: Column | str) -> Column:
    """ISO date, else day-first ``d/M/yyyy`` (05/03/2003 is 5 March)."""
    return _parse(c, "d/M/yyyy")
