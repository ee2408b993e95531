"""Lake, warehouse table and CSV exports."""

import pytest
from pyspark.sql import functions as F

from deedlake import jobs
from deedlake.operators import marts
from deedlake.schemas import CLEAN_COLUMNS
from deedlake.sources import lake, marts_csv, warehouse
from deedlake.testing import bag_difference


@pytest.fixture(scope="module")
def ingested(spark, sf_small):
    return jobs.ingest(spark, sf_small, f"{jobs.new_run_dir(spark)}/lake")


def test_audit_adds_up(ingested):
    audit = ingested.audit()
    assert audit["rows_read"] == audit["rows_kept"] + audit["rows_rejected"]
    assert ingested.clean.count() == audit["rows_kept"]


def test_lake_roundtrip_and_overwrite(spark, ingested):
    assert ingested.clean.columns == CLEAN_COLUMNS
    path = f"{jobs.new_run_dir(spark)}/lake2"
    lake.write_sales_lake(ingested.clean, path)
    assert bag_difference(lake.read_sales_lake(spark, path), ingested.clean) == []
    lake.write_sales_lake(ingested.clean.where(F.col("year") == 2021), path)
    assert lake.read_sales_lake(spark, path).where(F.col("year") != 2021).count() == 0


def test_quarter_read_prunes_partitions(spark, ingested):
    q = lake.sales_for_quarter(spark, ingested.lake_path, 202302)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year_quarter" in plan and "202302" in plan
    assert q.where(F.col("year_quarter") != 202302).count() == 0
    undated = lake.sales_for_quarter(spark, ingested.lake_path, None)
    assert undated.where(F.col("date_gregorian").isNotNull()).count() == 0


@pytest.mark.parametrize("copy", [False, True])
def test_warehouse_rerun_is_identical(spark, ingested, copy):
    wdir = f"{jobs.new_run_dir(spark)}/warehouse"
    first = warehouse.load_sales_warehouse(spark, ingested.lake_path, wdir, copy=copy)
    rows1 = first.collect()
    second = warehouse.load_sales_warehouse(spark, ingested.lake_path, wdir, copy=copy)
    assert second.columns == CLEAN_COLUMNS
    assert bag_difference(second, rows1) == []
    assert bag_difference(second, ingested.clean) == []
    assert [f.dataType for f in second.schema.fields] == [f.dataType for f in ingested.clean.schema.fields]


def test_csv_roundtrip(spark, ingested):
    staged = marts.stage_sales(ingested.clean)
    mart = marts.seasonal_patterns(staged)
    out = f"{jobs.new_run_dir(spark)}/export"
    summary = marts_csv.export_marts_csv(spark, {"seasonal_patterns": mart}, out).first()
    assert summary.data_rows == mart.count() and list(summary.header) == mart.columns
    back = marts_csv.read_mart_csv(spark, out, "seasonal_patterns")
    assert bag_difference(back, mart) == []
    lines = spark.read.text(marts_csv.mart_csv_path(out, "seasonal_patterns")).collect()
    regions = [l.value.split(",")[2] for l in lines[1:]]
    assert regions == sorted(regions)


def test_csv_export_keeps_names_as_they_are(spark, tmp_path):
    names = [" X ", "X", "X\t", "a\nb", "a\r\nb", "a\rb", 'say "X"', '"', "a,b", "\\", "\n"]
    rows = [(2021, q, r, r, 1, 5.0, 5.0, 1.0, 5.0) for q, r in enumerate(names, 1)]
    schema = marts_csv.MART_SCHEMAS["seasonal_patterns"]
    df = spark.createDataFrame(rows, ["year", "quarter", "region_en", "region_ar", "transaction_count", "total_value",
                                                   "median_price", "median_price_per_m2", "avg_deal_value"])
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    assert marts_csv.export_marts_csv(spark, {"seasonal_patterns": df}, str(tmp_path)).first().data_rows == len(names)
    back = marts_csv.read_mart_csv(spark, str(tmp_path), "seasonal_patterns")
    assert sorted(r.region_en for r in back.collect()) == sorted(names)
