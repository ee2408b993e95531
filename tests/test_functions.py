"""Cleaning expressions on rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedlake import functions as fn
from deedlake.operators import ingest
from deedlake.session import METHOD_LIMIT, keep_methods_compiled


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, t {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


def test_clean_numeric(spark):
    values = ["1,250,000.50", "1e3", "-5", "0", " 12 ", "abc", "", "NaN", "12d", "١٢٣", "inf",
              "1e999", None, "0x1p3", ".5", "1.", "+7", "1, 000"]
    expected = [1250000.5, 1000.0, -5.0, 0.0, 12.0, None, None, None, None, None, None,
                None, None, None, 0.5, 1.0, 7.0, None]
    assert _eval(spark, values, fn.clean_numeric) == expected


def test_property_count_default(spark):
    values = ["2.9", "0", "1,000", None, "x", " 3 ", "-2.5", "1e20", "NaN"]
    assert _eval(spark, values, fn.property_count_default) == [2, 0, 1, 1, 1, 3, -2, 1, 1]


def test_parse_deal_date(spark):
    values = ["2020/01/05", "2020/1/5", "3/4/2023", "2025-04-01", "2025-04-01 10:20:30",
              "2020/02/30", "13/4/2023", "45748", "1441/05/10", " 2021/7/9\t", "2025-04-01 25:00:00",
              "12020/1/5", None, "2020/02/29"]
    d = dt.date
    expected = [d(2020, 1, 5), d(2020, 1, 5), d(2023, 3, 4), d(2025, 4, 1), d(2025, 4, 1),
                None, None, None, None, d(2021, 7, 9), None, None, None, d(2020, 2, 29)]
    assert _eval(spark, values, fn.parse_deal_date) == expected


def test_strip_text_unicode(spark):
    nbsp, rlm, bom = " ", "‏", "﻿"
    values = [" a b ", f"\t{nbsp}x{nbsp}\n", f"x{rlm}", f"{bom}x", "   ", None, "　y "]
    assert _eval(spark, values, fn.strip_text) == ["a b", "x", f"x{rlm}", f"{bom}x", "", None, "y"]


def test_null_tokens(spark):
    values = ["", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None", "<NA>", "#N/A", " NA", "x"]
    assert _eval(spark, values, fn.null_tokens) == [None] * 11 + [" NA", "x"]


def test_calendar_keys(spark):
    df = spark.createDataFrame([(dt.date(2023, 3, 31),), (dt.date(2023, 4, 1),), (None,)], "d date")
    rows = df.select(*[c.alias(k) for k, c in fn.calendar_keys(F.col("d")).items()]).collect()
    assert [tuple(r) for r in rows] == [(2023, 1, 202301), (2023, 2, 202302), (None, None, None)]


def test_classify_property_is_exact(spark):
    values = ["سكني", "تجاري", "زراعي", "صناعي", " سكني", "سكني ", "أخرى", None]
    assert _eval(spark, values, fn.classify_property) == [
        "Residential", "Commercial", "Agricultural", "Industrial", "Other", "Other", "Other", "Other"]


@pytest.mark.parametrize("x,places,expected", [(2.5, 0, 3.0), (-2.5, 0, -3.0), (0.12345, 4, 0.1235),
                                                (1.25, 1, 1.3), (-0.17805, 4, -0.1781)])
def test_round_half_away(spark, x, places, expected):
    assert _eval(spark, [x], lambda c: fn.round_half_away(c, places), "double") == [pytest.approx(expected)]


def test_cagr(spark):
    df = spark.createDataFrame([(331, 40, 5), (121, 323, 3), (5, 0, 2)], "l long, b long, s int")
    out = [r[0] for r in df.select(fn.cagr(F.col("l"), F.col("b"), F.col("s"))).collect()]
    assert out[0] == pytest.approx(0.526, abs=5e-4)
    assert out[1] == pytest.approx(-0.2791, abs=5e-5)
    assert out[2] is None


def test_filters_of_clean_sales_read_parsed_values(spark, capsys):
    texts = spark.range(3).select(F.col("id").cast("string").alias("text"))
    parsed = texts.select(*[fn.clean_numeric(F.concat("text", F.lit(c))).alias(n) for c, n in (("00", "price"), ("0", "area"))])
    clean = ingest.clean_sales(parsed)
    parsed.explain()
    once = capsys.readouterr().out.count("RLIKE")
    clean.where("price > 100").explain()
    assert capsys.readouterr().out.count("RLIKE") == once > 0
    assert sorted(map(tuple, clean.collect())) == [(100.0, 10.0), (200.0, 20.0)]


def test_any_session_cleans_with_compiled_methods(spark, request):
    before = spark.conf.get(METHOD_LIMIT)
    request.addfinalizer(lambda: spark.conf.set(METHOD_LIMIT, before))
    for limit, kept in (("65535", "8000"), ("4000", "4000")):
        spark.conf.set(METHOD_LIMIT, limit)
        keep_methods_compiled(spark)
        assert spark.conf.get(METHOD_LIMIT) == kept
