"""Physical plans: no Python in the hot path, broadcast lookups, pushed-down scans."""

from deedlake import jobs
from deedlake.operators import ingest, marts
from deedlake.sources.csv_files import scan_file_texts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan(spark, sf_small):
    plan = _plan(jobs.conform_schema(spark, sf_small))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
    assert "StartsWith(source_file" in plan or "PushedFilters: [IsNotNull(source_file), StringStartsWith" in plan


def test_mart_reads_only_needed_columns(spark, sf_small):
    staged = marts.stage_sales(jobs.ingest(spark, sf_small).clean)
    plan = _plan(marts.seasonal_patterns(staged))
    assert "PythonUDF" not in plan
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and all("district" not in s and "source_file" not in s for s in read_schemas)


def test_median_bounds_are_broadcast(spark, sf_small):
    staged = marts.stage_sales(jobs.ingest(spark, sf_small).clean)
    df = marts.seasonal_patterns(staged)
    df.collect()
    # sales meet their group's bounds without a shuffle; only one row per group is sorted and merged
    joins = [line for line in _plan(df).split("== Initial Plan ==")[0].splitlines() if "_of_part" in line and "Join" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_rows_of_one_row_group_are_spread(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    rows, limit = spark.range(20_000).selectExpr("string(id) id"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows.coalesce(1).write.parquet(f"{tmp_path}/one")
    rows.repartition(2 * cores).write.parquet(f"{tmp_path}/many")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        one, many = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("one", "many"))
        # the file has many splits, but one of them has all its rows
        assert one.rdd.getNumPartitions() >= cores
        assert ingest.tasks_to_spread_over(one) == cores
        assert ingest.tasks_to_spread_over(one, rows_per_task=100) == 200
        assert ingest.tasks_to_spread_over(many) is None
        assert ingest.tasks_to_spread_over(one.limit(0)) is None
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_csv_records_are_split_once(spark):
    texts = spark.createDataFrame([("MOJ-Sales-2021-Q1.csv", "a\nb")], "file_name string, content string")
    plan = _plan(scan_file_texts(texts)).split("== Initial Plan ==")[0]
    assert not any("split(" in line or "regexp_extract_all(" in line for line in plan.splitlines() if "Filter" in line)
