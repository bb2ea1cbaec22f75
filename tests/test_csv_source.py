"""Raw tables that arrive as CSV are cleaned like stored ones."""

import datetime as dt
import os

from academart.functions.dates import parse_date
from helpers import collect


def test_dates_with_trailing_text_are_no_dates(spark):
    texts = ["2023-01-05", "2023-01-05 23:59:59", "2023-01-05\n", "2023-01-05 99:99", "1/5/2023\n"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_date("t")).collect()
    assert [r[0] for r in found] == [dt.date(2023, 1, 5)] * 2 + [None] * 3
