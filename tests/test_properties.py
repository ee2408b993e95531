"""Properties: the cleaning rules against plain-Python statements of them on generated texts,
and invariants of the marts."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deedlake import functions as fn
from deedlake import jobs
from deedlake.functions.text import WHITESPACE_CHARS
from deedlake.operators import marts
from deedlake.testing import bag_difference

WS = "".join(WHITESPACE_CHARS)
NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def py_strip(s):
    return None if s is None else s.strip(WS)


def py_number(s):
    if s is None:
        return None
    t = py_strip(s).replace(",", "")
    if not NUMBER.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def py_date(s):
    if s is None:
        return None
    t = py_strip(s)
    shapes = [(r"\d{4}/\d{1,2}/\d{1,2}", "%Y/%m/%d"), (r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
              (r"\d{4}-\d{1,2}-\d{1,2}", "%Y-%m-%d"), (r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S")]
    for shape, fmt in shapes:
        if re.fullmatch(shape, t, re.ASCII):
            try:
                d = dt.datetime.strptime(t, fmt).date()
            except ValueError:
                continue
            return d if 1678 <= d.year <= 2261 else None
    return None


pads = st.text(alphabet=WS, max_size=2)
numbers = st.one_of(
    st.integers(-10**12, 10**12).map(str),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(0, 10**9).map(lambda n: f"{n:,}"),
    st.text(alphabet="0123456789.,+-eEd ", max_size=8),
    st.sampled_from(["NaN", "inf", "-inf", "1e999", "١٢٣", "", ".", "1.", ".5", "0x1p3", "12d"]),
)
padded_numbers = st.tuples(pads, numbers, pads).map("".join)
dates = st.one_of(
    st.dates(dt.date(1500, 1, 1), dt.date(2300, 12, 31)).map(lambda d: f"{d.year}/{d.month}/{d.day}"),
    st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: f"{d.month}/{d.day}/{d.year}"),
    st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: f"{d:%Y-%m-%d} 1:2:3"),
    st.tuples(st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)).map(lambda t: f"{t[0]}/{t[1]:02d}/{t[2]:02d}"),
    st.text(alphabet="0123456789/- :", max_size=12),
)
padded_dates = st.tuples(pads, dates, pads).map("".join)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), padded_numbers), min_size=50, max_size=200))
def test_clean_numeric_matches_rule(spark, values):
    got = _apply(spark, values, fn.clean_numeric)
    for v, g in zip(values, got):
        e = py_number(v)
        assert (g is None and e is None) or g == e, (v, g, e)


@SETTINGS
@given(st.lists(st.one_of(st.none(), padded_numbers), min_size=50, max_size=200))
def test_property_count_matches_rule(spark, values):
    got = _apply(spark, values, fn.property_count_default)
    for v, g in zip(values, got):
        t = None if v is None else py_strip(v)
        e = None
        if t is not None and NUMBER.fullmatch(t):
            f = float(t)
            if math.isfinite(f) and -2**31 <= math.trunc(f) < 2**31:
                e = math.trunc(f)
        assert g == (1 if e is None else e), (v, g)


@SETTINGS
@given(st.lists(st.one_of(st.none(), padded_dates), min_size=50, max_size=200))
def test_parse_deal_date_matches_rule(spark, values):
    got = _apply(spark, values, fn.parse_deal_date)
    for v, g in zip(values, got):
        assert g == py_date(v), (v, g)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.tuples(pads, st.text(max_size=6), pads).map("".join)), min_size=50, max_size=200))
def test_strip_matches_rule(spark, values):
    got = _apply(spark, values, fn.strip_text)
    assert got == [py_strip(v) for v in values]


def test_mart_invariants(spark, sf_small):
    staged = marts.stage_sales(jobs.ingest(spark, sf_small).clean)
    n = staged.count()
    seasonal = marts.seasonal_patterns(staged)
    assert seasonal.agg(F.sum("transaction_count")).first()[0] == n
    # the result does not depend on how the input is partitioned
    again = marts.seasonal_patterns(staged.repartition(3, "price"))
    assert bag_difference(seasonal, again) == []
    growth = marts.emerging_cities(staged)
    ranks = sorted(r.growth_rank for r in growth.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    deal = marts.deal_size_trends(staged)
    known = staged.where(F.col("classification_en") != "Other").count()
    assert deal.agg(F.sum("transaction_count")).first()[0] == known
