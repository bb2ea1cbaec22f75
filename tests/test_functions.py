import datetime as dt

from pyspark.sql import functions as F

from academart.functions import (
    WHITESPACE,
    capitalize,
    clamp_min,
    flag,
    is_padded,
    label_missing,
    null_tokens,
    parse_date,
    parse_date_dayfirst,
    recode,
    strip,
    title_case,
)


def one(spark, value, expr, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).collect()[0]["r"]


def test_whitespace_matches_python_strip():
    every = {chr(c) for c in range(0x110000) if chr(c).strip() == ""}
    assert set(WHITESPACE) == every


def test_strip_removes_unicode_padding(spark):
    assert one(spark, "　  S0001\t \u0085", strip) == "S0001"
    assert one(spark, "a b", strip) == "a b"
    assert one(spark, None, strip) is None


def test_is_padded(spark):
    assert one(spark, " x", is_padded) is True
    assert one(spark, "x ", is_padded) is True
    assert one(spark, "x y", is_padded) is False


def test_null_tokens_exact_and_case_sensitive(spark):
    for token in ["", "NA", "N/A", "n/a", "null", "NULL", "nan", "NaN", "None", "#N/A", "<NA>", "-nan", "1.#QNAN"]:
        assert one(spark, token, null_tokens) is None
    for text in [" NA", "Null", "na ", "none"]:
        assert one(spark, text, null_tokens) == text


def test_parse_date_forms(spark):
    assert one(spark, "2023-03-15", parse_date) == dt.date(2023, 3, 15)
    assert one(spark, "2023-03-15 00:00:00", parse_date) == dt.date(2023, 3, 15)
    assert one(spark, "3/5/2023", parse_date) == dt.date(2023, 3, 5)
    for junk in ["31/02/2023", "TBD", "15.03.2023", "2023-02-30", None]:
        assert one(spark, junk, parse_date) is None


def test_parse_date_dayfirst(spark):
    assert one(spark, "05/03/2003", parse_date_dayfirst) == dt.date(2003, 3, 5)
    assert one(spark, "30/02/2001", parse_date_dayfirst) is None
    assert one(spark, "2001-02-03", parse_date_dayfirst) == dt.date(2001, 2, 3)


def test_title_case_and_capitalize(spark):
    assert one(spark, "mid-term", title_case) == "Mid-Term"
    assert one(spark, "unknown type", title_case) == "Unknown Type"
    assert one(spark, "late fall", capitalize) == "Late fall"
    assert one(spark, "SPRING", capitalize) == "Spring"


def test_recode_open_and_closed(spark):
    m = {"P": "PRESENT"}
    assert one(spark, "P", lambda c: recode(c, m)) == "PRESENT"
    assert one(spark, "LATE", lambda c: recode(c, m)) == "LATE"
    assert one(spark, None, lambda c: recode(c, m)) is None
    assert one(spark, None, lambda c: recode(c, m, "Unknown")) == "Unknown"
    assert one(spark, "x", lambda c: recode(c, m, "Unknown")) == "Unknown"


def test_clamp_flag_label(spark):
    assert one(spark, -3, lambda c: clamp_min(c, 0), "int") == 0
    assert one(spark, None, lambda c: clamp_min(c, 0), "int") is None
    assert one(spark, None, lambda c: flag(c > 1), "int") == 0
    assert one(spark, None, label_missing, "double") == "Data Unrecorded"
    assert float(one(spark, 0.75, label_missing, "double")) == 0.75


def test_iso_dates_are_read_without_a_format(spark):
    """Reading by format costs several times as much, and most dates are ISO dates."""
    dates = spark.createDataFrame([("2023-03-15",)], "v string").select(parse_date("v"), parse_date_dayfirst("v"))
    assert "yyyy-MM-dd" not in dates._jdf.queryExecution().optimizedPlan().toString()
