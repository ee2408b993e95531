"""Declared data checks on tables built here."""

import pytest
from pyspark.sql import functions as F

from deedlake.operators import quality


def _models(spark, quarters):
    staged = spark.createDataFrame(
        [("R", 1.0, 1.0, 2021, "Residential"), ("R", 2.0, 3.0, 2021, "Other")],
        "region_en string, price double, area double, year int, classification_en string")
    seasonal = spark.createDataFrame([(q, "R") for q in quarters], "quarter int, region_en string")
    growth = spark.createDataFrame([("c", 0.1)], "city string, transaction_cagr double")
    deal = spark.createDataFrame([(202101, "Residential")], "year_quarter int, classification_en string")
    return {"stage_sales": staged, "seasonal_patterns": seasonal, "emerging_cities": growth,
            "deal_size_trends": deal}


def test_report_counts_rows_and_values(spark):
    report = quality.quality_report(_models(spark, [1, 5, 5, None]))
    rows = {(r.model, r.column_name, r.test): r for r in report.collect()}
    assert len(rows) == 13
    nn = rows[("seasonal_patterns", "quarter", "not_null")]
    av = rows[("seasonal_patterns", "quarter", "accepted_values")]
    assert (nn.failing_rows, nn.failing_values, nn.passed) == (1, 0, False)
    assert (av.failing_rows, av.failing_values, av.passed) == (2, 1, False)
    with pytest.raises(quality.DataCheckFailed, match="seasonal_patterns.quarter"):
        quality.enforce(report)


def test_report_passes(spark):
    rows = quality.enforce(quality.quality_report(_models(spark, [1, 2, 3, 4])))
    assert all(r.passed for r in rows)


def test_column_checks(spark):
    df = spark.createDataFrame([("سكني", None), (" سكني", "x"), (" سكني", "x"), (None, "y")],
                               "property_classification string, city string")
    nulls = {r.column_name: (r.null_rows, r.total_rows)
             for r in quality.check_not_null(df, ["property_classification", "city"]).collect()}
    assert nulls == {"property_classification": (1, 4), "city": (1, 4)}
    bad = quality.check_accepted_values(df).collect()
    assert [(r.value, r.failing_rows) for r in bad] == [(" سكني", 2)]
    assert quality.check_accepted_values(df.where(F.col("property_classification") == "سكني")).count() == 0
