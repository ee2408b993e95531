"""Marts and reports on staged rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedlake.operators import marts, reports
from deedlake.schemas import CLEAN_SCHEMA


def _clean(spark, rows):
    """rows: (city, region_en, region_ar, year, quarter, price, area, class)."""
    out = []
    for city, ren, rar, year, q, price, area, cls in rows:
        d = dt.date(year, 3 * q - 2, 1) if year else None
        out.append((rar, ren, city, None, d, year, q if year else None, year * 100 + q if year else None,
                    cls, None, 1, area, price, "MOJ-Sales-x.csv"))
    return spark.createDataFrame(out, CLEAN_SCHEMA)


def _growth_rows():
    plan = {"A": {2020: 10, 2022: 40}, "B": {2020: 9, 2021: 50, 2023: 90}, "C": {2020: 20, 2021: 80},
            "D": {2020: 16, 2025: 6}, "E": {2020: 136, 2025: 51}, None: {2020: 10, 2022: 90}}
    rows = []
    for city, years in plan.items():
        for y, n in years.items():
            rows += [(city, "R", "ر", y, 1, 100.0, 10.0, "سكني")] * n
    return rows


def test_emerging_cities_cases(spark):
    staged = marts.stage_sales(_clean(spark, _growth_rows()))
    got = {r.city: r for r in marts.emerging_cities(staged).collect()}
    assert set(got) == {"A", "D", "E"}
    assert (got["A"].year_span, got["A"].transaction_cagr, got["A"].growth_rank) == (2, 1.0, 1)
    assert got["D"].transaction_cagr == pytest.approx(-0.1781) and got["D"].growth_rank == 2
    assert got["E"].transaction_cagr == pytest.approx(-0.1781) and got["E"].growth_rank == 3


def test_stage_filters_and_labels(spark):
    rows = [("c", "R", "ر", 2021, 1, 10.0, 2.0, " سكني"), ("c", "R", "ر", None, 1, 10.0, 2.0, "سكني"),
            ("c", "R", "ر", 2021, 1, 0.0, 2.0, "سكني"), ("c", "R", "ر", 2021, 2, 9.0, 3.0, None)]
    staged = marts.stage_sales(_clean(spark, rows)).collect()
    assert len(staged) == 2
    assert {r.classification_en for r in staged} == {"Other"}
    assert sorted(r.price_per_m2 for r in staged) == [3.0, 5.0]


def test_seasonal_and_deal_size(spark):
    rows = [("c", "R", None, 2021, 1, p, 10.0, "سكني") for p in (1.0, 2.0, 3.0, 10.0)]
    rows += [("c", "R", None, 2021, 1, 5.0, 1.0, " سكني")]
    staged = marts.stage_sales(_clean(spark, rows))
    s = marts.seasonal_patterns(staged).collect()
    assert len(s) == 1 and s[0].transaction_count == 5 and s[0].median_price == 3.0
    d = marts.deal_size_trends(staged).collect()
    assert len(d) == 1 and d[0].transaction_count == 4 and d[0].median_price == 3.0   # round(2.5) half away
    assert d[0].classification_en == "Residential" and d[0].region_ar is None


def _deal_rows(spark):
    schema = ("year_quarter int, year int, quarter int, region_en string, region_ar string, classification_ar string, "
              "classification_en string, transaction_count bigint, median_price double, median_area double, "
              "median_price_per_m2 double, avg_price double, avg_area double, total_value double")
    base = (202101, 2021, 1)
    rows = [(*base, r, "ر", "سكني", "Residential", 1, p, 1.0, 1.0, p, 1.0, p) for r, p in
            (("R1", 100.0), ("R2", 200.0), ("R3", 1000.0))]
    return spark.createDataFrame(rows, schema)


def test_deal_size_series_median_of_medians(spark):
    out = reports.deal_size_series(_deal_rows(spark)).collect()
    assert out[0].median_price == 200.0 and out[0].q_label == "2021-Q1" and out[0].transaction_count == 3
    assert reports.deal_size_series(_deal_rows(spark), regions=[]).count() == 0


def _seasonal(spark):
    rows = [(2020, 1, "Baha", "الباحة", 10), (2021, 1, "Baha", "الباحة", 20), (2021, 2, "Baha", "الباحة", 7),
            (2021, 3, "Other", None, 5)]
    schema = "year int, quarter int, region_en string, region_ar string, transaction_count bigint"
    return spark.createDataFrame(rows, schema)


def test_heatmap_and_average(spark):
    hm = {r.region: r for r in reports.seasonal_heatmap(_seasonal(spark)).collect()}
    assert (hm["Baha"].q1, hm["Baha"].q2, hm["Baha"].q3, hm["Baha"].q4) == (15.0, 7.0, 0.0, 0.0)
    ar = {r.region for r in reports.seasonal_heatmap(_seasonal(spark), lang="ar").collect()}
    assert ar == {"الباحة"}
    assert reports.seasonal_heatmap(_seasonal(spark), regions=[]).count() == 0
    assert reports.seasonal_heatmap(_seasonal(spark), years=[2021]).where(F.col("region") == "Baha").first().q1 == 20.0
    avg = {(r.region, r.quarter): r.avg_quarterly_transactions for r in reports.seasonal_average(_seasonal(spark), lang="ar").collect()}
    assert avg[("الباحة", 1)] == 15.0 and avg[(None, 3)] == 5.0


def test_filter_domains_translate_and_kpis(spark):
    seasonal = _seasonal(spark)
    dom = [(r.domain, r.value, r.position) for r in reports.filter_domains(seasonal).collect()]
    assert dom == [("region", "Baha", 1), ("region", "Other", 2), ("year", "2020", 1), ("year", "2021", 2)]
    tr = {r.region_en: r.region_ar for r in reports.translate_region(seasonal).collect()}
    assert tr == {"Baha": "الباحة", "Other": None}
    back = reports.translate_labels(spark.createDataFrame([("الباحة",), ("?",)], "r string"), "r", seasonal, to="en")
    assert sorted(r.r for r in back.collect()) == ["?", "Baha"]


def test_top_emerging_cities_keeps_ranks(spark):
    schema = "growth_rank bigint, city string, region_en string, region_ar string, transaction_cagr double"
    growth = spark.createDataFrame([(i, f"c{i}", "R1" if i == 1 else "R2", "ر", 0.5 - i / 100) for i in range(1, 40)], schema)
    labels = spark.createDataFrame([("c2", "Two")], "city_ar string, city_en string")
    top = reports.top_emerging_cities(growth, labels, regions=["R2"], n=5).collect()
    assert [r.growth_rank for r in top] == [2, 3, 4, 5, 6]
    assert top[0].city_display == "Two" and top[1].city_display == "c3"
    assert top[0].cagr_pct == pytest.approx(48.0)
    with pytest.raises(ValueError):
        reports.top_emerging_cities(growth, labels, n=31)


def test_sums_take_values_of_any_size(spark):
    from deedlake.functions import measures

    rows = [("huge", 1e30), ("huge", 5.0), ("tiny", 4e-11), ("tiny", 4e-11), ("half", 1.0), ("half", 2.0), ("null", None)]
    out = spark.createDataFrame(rows, "g string, x double").groupBy("g").agg(
        measures.total(F.col("x")).alias("total"), F.count("*").alias("n"),
        measures.exact_sum(F.col("x")).alias("e"), measures.sum_beyond_exact(F.col("x")).alias("b"))
    got = {r.g: (r.total, r.mean) for r in out.withColumn("mean", measures.round_mean(F.col("e"), F.col("b"), F.col("n"), 0)).collect()}
    assert got["huge"] == (1e30, 5e29) and got["tiny"] == (8e-11, 0.0) and got["half"] == (3.0, 2.0)
