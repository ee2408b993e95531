"""The incremental ingest and the streamed seasonal mart, on sales made up here."""

import datetime as dt
import glob

from deedlake.operators.marts import seasonal_patterns, stage_sales
from deedlake.schemas import CLEAN_SCHEMA, SEASONAL_SCHEMA
from deedlake.sources.lake import read_sales_lake
from deedlake.streaming import incremental, seasonal
from deedlake.testing import bag_difference


def _deliver(spark, lake, prices, year, region_ar="ر", file="MOJ-Sales-x.csv"):
    day = year and dt.date(year, 5, 1)
    rows = [(region_ar, "R", "c", None, day, year, year and 2, year and year * 100 + 2, "سكني", None, 1, 7.0, float(p), file) for p in prices]
    spark.createDataFrame(rows, CLEAN_SCHEMA).write.mode("append").partitionBy("year_quarter").parquet(lake)


def test_mart_follows_deliveries(spark, tmp_path):
    lake, mart, checkpoint = (f"{tmp_path}/{name}" for name in ("lake", "mart", "checkpoint"))

    def refresh():
        seasonal.start_seasonal_stream(spark, lake, mart, checkpoint).awaitTermination()
        return seasonal.read_seasonal_mart(spark, mart)

    def whole():
        return seasonal_patterns(stage_sales(read_sales_lake(spark, lake)))

    _deliver(spark, lake, [5, 5, 9], None)
    assert refresh().count() == 0
    _deliver(spark, lake, [1, 2, 2, 50], 2021)
    _deliver(spark, lake, [3, 4.5], 2022, region_ar=None)
    mart_rows = refresh()
    assert mart_rows.schema == SEASONAL_SCHEMA and bag_difference(mart_rows, whole()) == []
    # A file lands late, with prices that its quarter already has; a restart without news changes nothing.
    _deliver(spark, lake, [2, 60, 70, 0.1], 2021)
    assert bag_difference(refresh(), whole()) == []
    assert bag_difference(refresh(), whole()) == []


def test_repeated_batch_counts_once(spark, tmp_path):
    lake, counts, mart = (f"{tmp_path}/{name}" for name in ("lake", "counts", "mart"))
    _deliver(spark, lake, [1, 2, 9], 2021)
    sales = read_sales_lake(spark, lake)
    for batch in (0, 1, 1):
        seasonal.update_mart(sales, batch, counts, mart)
    assert bag_difference(seasonal.read_seasonal_mart(spark, mart), seasonal_patterns(stage_sales(sales.union(sales)))) == []


def test_one_landed_file_is_cleaned_by_many_tasks(spark, tmp_path):
    landing, lake = f"{tmp_path}/landing", f"{tmp_path}/lake"
    rows = spark.range(400).selectExpr("'MOJ-Sales-x.csv' source_file", "string(id) transaction_ref", "'2021/05/01' deal_date",
                                       "string(id + 1) price", "'7' area")
    rows.coalesce(1).write.parquet(f"{landing}/standard")
    rows.limit(0).write.parquet(f"{landing}/alternate")
    streams = [incremental.landed_rows(spark, f"{landing}/{layout}", rows.schema) for layout in ("standard", "alternate")]
    catalog = spark.createDataFrame([], "file_name string, header array<string>")
    mapping = spark.createDataFrame([], "variant string, canonical_ar string, canonical_en string")
    clean = incremental.clean_sales_stream(*streams, catalog, mapping)
    incremental.start_incremental_ingest(clean, lake, f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(r.price for r in read_sales_lake(spark, lake).collect()) == [float(i) for i in range(1, 401)]
    # every task adds a file of its own to the quarter
    assert len(glob.glob(f"{lake}/year_quarter=202102/*.parquet")) > 1
