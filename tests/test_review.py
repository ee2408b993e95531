"""Reviews of the clean sales on rows built here."""

import datetime as dt

import pytest

from deedlake.operators import ingest, marts, review
from deedlake.schemas import CLEAN_SCHEMA
from deedlake.testing import rows_of

REFERENCED = "transaction_ref string"


def _sale(city="c", price=100.0, area=10.0, day=dt.date(2021, 2, 3), file="a.csv", region="R", **other):
    quarter = day and (day.month + 2) // 3
    row = dict.fromkeys(CLEAN_SCHEMA.names) | {
        "region_en": region, "city": city, "date_gregorian": day, "year": day and day.year, "quarter": quarter,
        "year_quarter": day and day.year * 100 + quarter, "area": area, "price": price, "source_file": file, "property_count": 1}
    return row | other


def _clean(spark, rows):
    schema = CLEAN_SCHEMA if "transaction_ref" not in rows[0] else CLEAN_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", " + REFERENCED
    names = CLEAN_SCHEMA.names + ["transaction_ref"] * ("transaction_ref" in rows[0])
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def test_spellings_of_one_city_meet(spark):
    names = ["مكة", "مكه", "مكه", " مكّـة", "أحد  رفيدة", "احد رفيده", "جدة", None, None]
    rows = [_sale(c) for c in names] + [_sale("جده", region="Other")]
    got = {r.city: r for r in review.city_spellings(marts.stage_sales(_clean(spark, rows))).collect()}
    assert set(got) == set(names[:6])
    assert {got[c].main_city for c in names[:4]} == {"مكه"} and got["مكه"].transaction_count == 2
    # Each has one sale: the first by code point is the main one.
    assert {got[c].main_city for c in names[4:6]} == {min(names[4:6])}
    assert got[names[4]].city_key == "احد رفيده"


def test_implausible_prices_lie_far_from_their_peers(spark):
    rows = [_sale(price=p, transaction_ref=str(p)) for p in (90.0, 100.0, 100.0, 110.0, 1.0, 1.1, 10_000.0, 9_999.0)]
    rows += [_sale(price=1e9, region="Alone", transaction_ref="alone")]
    staged = marts.stage_sales(_clean(spark, rows), ["transaction_ref"])
    got = {r.transaction_ref: r for r in review.implausible_prices(staged).collect()}
    assert set(got) == {"1.0", "10000.0"}
    assert (got["1.0"].peer_count, got["1.0"].peer_median, got["1.0"].ratio) == (8, 10.0, pytest.approx(0.01))


def test_repeated_lines_count_once(spark):
    line = _sale(transaction_ref="t1")
    rows = [line, line, _sale(price=101.0, transaction_ref="t1"), _sale(file="b.csv", transaction_ref="t1"),
            _sale("c ", transaction_ref="t1"), _sale(transaction_ref="t2"), _sale(transaction_ref=None), _sale(transaction_ref=None)]
    out = ingest.deduplicate_sales(_clean(spark, rows))
    assert out.columns == CLEAN_SCHEMA.names
    assert rows_of(out) == rows_of(_clean(spark, [{k: v for k, v in r.items() if k != "transaction_ref"} for r in rows[1:]]))


def test_completeness_follows_landing_days(spark):
    late = dt.date(2021, 3, 31)
    rows = [_sale(), _sale(day=late), _sale(file="b.csv"), _sale(file="c.csv"), _sale(file="unlisted.csv"), _sale(day=None),
            _sale(day=dt.date(2021, 12, 1), file="b.csv")]
    files = spark.createDataFrame([("a.csv", dt.datetime(2021, 3, 30, 23, 59)), ("b.csv", dt.datetime(2021, 4, 10)),
                                   ("c.csv", dt.datetime(2021, 4, 10, 12)), ("empty.csv", dt.datetime(2021, 5, 1))],
                                  "file_name string, landed_at timestamp_ntz")
    got = sorted(map(tuple, review.quarter_completeness(_clean(spark, rows), files).collect()))
    assert got == [(202101, dt.date(2021, 3, 30), -1, 2, 2, 0.5), (202101, dt.date(2021, 4, 10), 10, 2, 4, 1.0),
                   (202104, dt.date(2021, 4, 10), -265, 1, 1, 1.0)]


def test_repeated_lines_are_found_in_one_pass(spark):
    passes = spark.sparkContext.accumulator(0)

    def read(rows):
        for batch in rows:
            passes.add(batch.num_rows)
            yield batch

    # Two equal sales without a reference both stay.
    rows = [_sale(transaction_ref="t1")] * 2 + [_sale(transaction_ref=None)] * 2
    sales = _clean(spark, rows)
    assert ingest.deduplicate_sales(sales.mapInArrow(read, sales.schema)).count() == 3
    assert passes.value == len(rows)
