"""File routing, header cleaning and header-aware binding on catalog rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from deedlake.operators import ingest as ing
from deedlake.operators import layout
from deedlake.schemas import SOURCE_FILES_SCHEMA

STD10 = ["﻿المنطقة", "المدينة", "المدينة / الحي ", "الرقم المرجعي للصفقة", "تاريخ الصفقة ميلادي",
         "تاريخ الصفقة هجري", "تصنيف العقار", "عدد العقارات", "السعر ", "المساحة"]
STD9 = [h for h in STD10 if h.strip() != "المدينة / الحي"]


def _catalog(spark, rows):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(n, h, t, False) for n, h in rows], SOURCE_FILES_SCHEMA)


def test_route_layout(spark):
    cat = _catalog(spark, [("MOJ-Sales-2023-Q1-000.csv", []), ("MOJ-Sales-2021-Q3.csv", []),
                           ("MOJ-Index-000.csv", []), ("moj-sales-2021-Q3.csv", []), ("MOJ-Sales-2021.CSV", [])])
    got = {r.file_name: r.layout for r in layout.route_layout(cat).collect()}
    assert got == {"MOJ-Sales-2023-Q1-000.csv": "alternate", "MOJ-Sales-2021-Q3.csv": "standard",
                   "MOJ-Index-000.csv": "skipped", "moj-sales-2021-Q3.csv": "skipped",
                   "MOJ-Sales-2021.CSV": "skipped"}


def test_normalize_and_rename(spark):
    cat = _catalog(spark, [("MOJ-Sales-2021-Q3.csv", STD10), ("MOJ-Index-1.csv", ["رقم"])])
    heads = layout.normalize_headers(cat).where(F.col("file_name") == "MOJ-Sales-2021-Q3.csv").orderBy("position")
    cleaned = [r.header_clean for r in heads.collect()]
    assert cleaned[0] == "المنطقة" and cleaned[2] == "المدينة / الحي" and cleaned[8] == "السعر"
    names = [r.column_name for r in layout.rename_columns(cat).orderBy("position").collect()]
    assert names == ["region_ar", "city_raw", "city_district", "transaction_ref", "date_gregorian",
                     "date_hijri", "property_classification", "property_count", "price", "area"]


def test_split_city_district_follows_header(spark):
    cat = _catalog(spark, [("MOJ-Sales-2021-Q3.csv", STD10), ("MOJ-Sales-2020-Q1.csv", STD9)])
    scan_schema = "source_file string, layout string, transaction_ref string, city_raw string, city_district string, district string"
    rows = [
        ("MOJ-Sales-2021-Q3.csv", "standard", "1", "x", " a / b/c ", None),
        ("MOJ-Sales-2021-Q3.csv", "standard", "2", "x", "a／b", None),
        ("MOJ-Sales-2021-Q3.csv", "standard", "3", "x", " a ", None),
        ("MOJ-Sales-2021-Q3.csv", "standard", "4", "x", None, None),
        # a file without the combined header: its stray combined values are not read
        ("MOJ-Sales-2020-Q1.csv", "standard", "5", "town ", "p/q", None),
        ("MOJ-Sales-2023-Q1.csv", "alternate", "6", " c ", None, " d "),
    ]
    scan = spark.createDataFrame(rows, scan_schema)
    got = {r.transaction_ref: (r.city, r.district) for r in ing.split_city_district(scan, cat).collect()}
    assert got == {"1": ("a", "b/c"), "2": ("a", "b"), "3": ("a", None), "4": (None, None),
                   "5": ("town ", None), "6": ("c", "d")}
