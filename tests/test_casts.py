import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from boletim.functions.casts import (
    blank_to_zero,
    cast_int_strict,
    parse_iso_date,
    parse_mixed_date,
    split_expand,
)
from boletim.functions.dates import age_flag, age_years


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "s string")
    return df.select(expr(F.col("s")).alias("o")).first().o


def test_cast_int_strict(spark):
    assert _one(spark, cast_int_strict, "48") == 48
    for bad in ("x", "", None, "4.5"):
        with pytest.raises(PySparkException):
            _one(spark, cast_int_strict, bad)


def test_blank_to_zero(spark):
    assert [_one(spark, blank_to_zero, v) for v in ("3", "", None, " ")] == [3, 0, 0, 0]
    with pytest.raises(PySparkException):
        _one(spark, blank_to_zero, "tres")


def test_parse_iso_date(spark):
    assert _one(spark, parse_iso_date, "2022-02-28") == dt.date(2022, 2, 28)
    assert _one(spark, parse_iso_date, "") is None
    assert _one(spark, parse_iso_date, None) is None
    for bad in ("2022-02-30", "20220228", "28/02/2022"):
        with pytest.raises(PySparkException):
            _one(spark, parse_iso_date, bad)


def test_parse_mixed_date(spark):
    assert _one(spark, parse_mixed_date, "1975-04-12") == dt.date(1975, 4, 12)
    assert _one(spark, parse_mixed_date, "19750412") == dt.date(1975, 4, 12)
    assert _one(spark, parse_mixed_date, None) is None
    assert _one(spark, parse_mixed_date, "1900-01-01") == dt.date(1900, 1, 1)
    with pytest.raises(PySparkException):
        _one(spark, parse_mixed_date, "12/04/1975")


def test_split_expand_pads_with_null(spark):
    df = spark.createDataFrame([("a;b;",), ("a;b",)], "line string")
    rows = split_expand(df, "line", ["x", "y", "z"]).collect()
    assert [tuple(r) for r in rows] == [("a", "b", ""), ("a", "b", None)]


def test_age_rule_at_boundaries(spark):
    births = [dt.date(2007, 1, 2), dt.date(2007, 1, 1), dt.date(1934, 1, 2), dt.date(1934, 1, 1), None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(births)], "i int, b date")
    age = age_years(F.col("b"), "2025-01-01")
    rows = df.select("i", age.alias("a"), age_flag(age).alias("f")).orderBy("i").collect()
    assert [(r.a, r.f) for r in rows] == [(17, "não"), (18, "sim"), (90, "sim"), (91, "não"), (None, "não")]
