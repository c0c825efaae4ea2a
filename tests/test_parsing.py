"""Numbers written as text: whole numbers, grouped decimals and years with a marker."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidytables.functions.parsing import parse_grouped_double, parse_int, parse_suffixed_int


def _parse(spark, values, parser):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    p = parser(F.col("t"))
    return {r["t"]: (r["v"], r["ok"]) for r in df.select("t", p.value.alias("v"), p.ok.alias("ok")).collect()}


def test_parse_int(spark):
    got = _parse(spark, [" 12 ", "+7", "-3", "185.5", "1,200", "unknown", "3000000000", "", None, "2147483647"],
                 lambda c: parse_int(c, "null"))
    assert got[" 12 "] == (12, True)
    assert got["+7"] == (7, True)
    assert got["-3"] == (-3, True)
    assert got["2147483647"] == (2147483647, True)
    for bad in ("185.5", "1,200", "unknown", "3000000000", ""):
        assert got[bad] == (None, False), bad
    assert got[None] == (None, True)


def test_parse_int_raises(spark):
    df = spark.createDataFrame([("12",), ("unknown",)], "t string")
    with pytest.raises(Exception, match="cannot parse"):
        df.select(parse_int(F.col("t"), "raise").value).collect()


def test_parse_grouped_double(spark):
    got = _parse(spark, ["1,250", "1,234,567.5", "1,5", "78.2", " 80 ", "1e3", "abc", "n/a", "1.2.3"],
                 lambda c: parse_grouped_double(c, ",", "null"))
    assert got["1,250"] == (1250.0, True)
    assert got["1,234,567.5"] == (1234567.5, True)
    assert got["1,5"] == (15.0, True)
    assert got["78.2"] == (78.2, True)
    assert got[" 80 "] == (80.0, True)
    assert got["1e3"] == (1000.0, True)
    for bad in ("abc", "n/a", "1.2.3"):
        assert got[bad] == (None, False)


def test_parse_suffixed_int(spark):
    got = _parse(spark, ["41.9BBY", "-41.9BBY", "19", "4ABY", "19BBYBBY", "unknown", "0.5BBY"],
                 lambda c: parse_suffixed_int(c, "BBY", "null"))
    assert got["41.9BBY"] == (41, True)
    assert got["-41.9BBY"] == (-41, True)
    assert got["19"] == (19, True)
    assert got["19BBYBBY"] == (19, True)
    assert got["0.5BBY"] == (0, True)
    assert got["4ABY"] == (None, False)
    assert got["unknown"] == (None, False)


def test_on_error_is_checked(spark):
    with pytest.raises(ValueError):
        parse_int(F.col("t"), "ignore")
