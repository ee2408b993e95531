"""Replacing deliveries in the lake, and relations that outlive the session."""

import datetime as dt
import glob
import os

import pytest

from deedlake import jobs
from deedlake.operators.quality import DataCheckFailed
from deedlake.schemas import CLEAN_SCHEMA, RELATION_NAMES
from deedlake.sources import lake


def sales(spark, rows):
    """Clean sales from (source_file, year, quarter, price); a sale without a year is undated."""
    return spark.createDataFrame([
        ("ر", "R", "c", None, dt.date(y, 3 * q, 1) if y else None, y, q, y and y * 100 + q, "سكني", None, 1, 10.0, float(price), f)
        for f, y, q, price in rows], CLEAN_SCHEMA)


def test_a_file_replaces_its_rows_in_every_quarter(spark):
    path = f"{jobs.new_run_dir(spark)}/lake"
    stored = [("a", 2021, 1, 1), ("a", 2021, 2, 2), ("a", None, None, 3), ("b", 2021, 1, 4), ("b", 2022, 3, 5), ("c", 2020, 4, 6), ("d", 2020, 1, 7)]
    lake.write_sales_lake(sales(spark, stored), path)

    def files(quarter):
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path.removeprefix('file:')}/year_quarter={quarter}/*.parquet")}

    untouched = files(202203) | files(202001)
    names = spark.createDataFrame([("a",), ("c",), ("new",)], "source_file string")
    for _ in range(2):  # taking in the same files again changes nothing
        lake.replace_deliveries(spark, path, sales(spark, [("a", 2021, 1, 10), ("a", 2021, 1, 10), ("new", 2023, 1, 11)]), names)
        got = sorted((r.source_file, r.year_quarter, r.price) for r in lake.read_sales_lake(spark, path).collect())
        assert got == [("a", 202101, 10.0), ("a", 202101, 10.0), ("b", 202101, 4.0), ("b", 202203, 5.0), ("d", 202001, 7.0), ("new", 202301, 11.0)]
    assert files(202203) | files(202001) == untouched


def test_relations_last_and_switch_only_after_the_checks(spark, sf_small, monkeypatch):
    found = {r.relation: r for r in jobs.build_warehouse(spark, sf_small).collect()}
    later = spark.newSession()
    assert list(found) == ["region_mapping", "raw.moj_sales", *RELATION_NAMES.values()]
    assert [r.column_count for r in found.values()] == [3, 14, 17, 9, 15, 14]
    assert {name: later.table(name).count() for name in found} == {name: r.row_count for name, r in found.items()}

    path = f"{jobs.new_run_dir(spark)}/lake"
    lake.write_sales_lake(sales(spark, [("a", 2021, 1, 1)]), path)
    monkeypatch.setitem(jobs.quality.DECLARED_CHECKS, "stage_sales", [("district", "not_null", None)])
    with pytest.raises(DataCheckFailed):
        jobs.build_warehouse(spark, sf_small, path)
    assert all(later.table(name).count() == found[name].row_count for name in RELATION_NAMES.values())
