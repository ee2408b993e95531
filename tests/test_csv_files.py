"""Raw CSV extracts with drifting headers, written here, read and cleaned like the stored tables."""

import csv
import datetime as dt
import io
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from deedlake import jobs
from deedlake.operators import ingest as ing
from deedlake.operators.regions import load_region_mapping
from deedlake.schemas import LAYOUT_HEADERS, NULL_TOKENS, RAW_COLUMNS
from deedlake.sources.csv_files import malformed_records, read_file_texts, scan_file_texts
from deedlake.testing import bag_difference

# Invented deed lines for the test; the place names are made up.
STD_A = ["﻿المنطقة", "المدينة", "المدينة / الحي", "الرقم المرجعي للصفقة", "تاريخ الصفقة ميلادي",
         "تاريخ الصفقة هجري", "تصنيف العقار", "عدد العقارات", "السعر ", "المساحة"]
STD_B = ["عدد العقارات", "المدينة", "المدينة / الحي", "الرقم المرجعي للصفقة", "تاريخ الصفقة ميلادي",
         "تاريخ الصفقة هجري", "تصنيف العقار", "المنطقة", "السعر", "المساحة", "نوع العقار"]
STD_C = ["المنطقة", "المدينة", "الرقم المرجعي للصفقة", "تاريخ الصفقة ميلادي", "تاريخ الصفقة هجري",
         "تصنيف العقار", "عدد العقارات", "السعر", "المساحة"]
ALT = ["رقم مرجعي", "المنطقة", "المدينة", "الحي", "المخطط", "رقم القطعة", "التاريخ", "تصنيف العقار",
       "نوع العقار", "عدد العقارات", "السعر بالريال السعودي", "المساحة ", "سعر المتر المربع"]

FILES = {
    "MOJ-Sales-2021-Q1.csv": (STD_A, ['الواحة,عين,"عين/ حي ""ب""",1,2021/1/5,1442/05/21,سكني,1,"1,250,000",500.5',
                                      'الواحة,عين,"عين/ حي ب",1,2021/1/5,1442/05/21,سكني,1,"1,250,000",500.5']),
    "MOJ-Sales-2021-Q2.csv": (STD_B, ["2.9,تل ,تل / حي ج,2,2021-04-02,x,تجاري,منطقة الواحة,900,20,شقة"]),
    "MOJ-Sales-2020-Q1.csv": (STD_C, ["الواحة,قرية ,3,3/4/2020,x,زراعي,NA,abc,10"]),
    "MOJ-Sales-2023-Q1.csv": (ALT, ["4,الواحه, مدينة , حي د ,1,2,2/1/2023,صناعي,أرض,1,700,35,20"]),
    "MOJ-Index-000.csv": (["رقم", "الملف"], ["1,x"]),
}


def _write(tmp):
    for name, (header, lines) in FILES.items():
        with open(os.path.join(tmp, name), "w", encoding="utf-8") as fh:
            fh.write(",".join(header) + "\n" + "\n".join(lines) + "\n")


def test_read_and_clean_csv(spark):
    tmp = tempfile.mkdtemp(prefix="deedlake-csv-")
    _write(tmp)
    scan = scan_file_texts(read_file_texts(spark, tmp))
    assert scan.count() == 5
    mapping = load_region_mapping(spark.createDataFrame(
        [("منطقة الواحة", "Al Waha", v) for v in ("منطقة الواحة", "الواحة", "الواحه")],
        "canonical_ar string, canonical_en string, variant string"))
    clean = ing.clean_bound_rows(scan, mapping)
    rows = {r.source_file: r for r in clean.collect()}
    a = [r for r in clean.where(F.col("source_file") == "MOJ-Sales-2021-Q1.csv").collect()]
    assert len(a) == 2 and {r.district for r in a} == {'حي "ب"', "حي ب"}
    assert a[0].price == 1250000.0 and a[0].area == 500.5 and a[0].region_en == "Al Waha"
    b = rows["MOJ-Sales-2021-Q2.csv"]
    assert (b.city, b.district, b.property_count, b.property_type, b.year_quarter) == ("تل", "حي ج", 2, "شقة", 202102)
    c = rows["MOJ-Sales-2020-Q1.csv"]
    assert (c.city, c.district, c.price, c.date_gregorian) == ("قرية ", None, None, dt.date(2020, 3, 4))
    d = rows["MOJ-Sales-2023-Q1.csv"]
    assert (d.city, d.district, d.region_ar, d.date_gregorian) == ("مدينة", "حي د", "منطقة الواحة", dt.date(2023, 2, 1))
    assert "MOJ-Index-000.csv" not in rows


HEADER = ",".join(STD_C)
TEXTS = "file_name string, content string"


def test_records_end_at_line_ends_outside_quotes(spark):
    # Invented lines: quoted line breaks, both line ends, empty lines, and records that don't fit their header.
    lines = [HEADER, '"a\nb","c ""d""\r\n",1,2021/1/5,x,y,1,"1,000",20', "", "a,b,2,2021/1/5,x,y,1,1,000,20", "a,b,3", " ", "a,b,4,d,x,y,1,5,"]
    for end in ("\n", "\r\n"):
        texts = spark.createDataFrame([("MOJ-Sales-2021-Q1.csv", end.join(lines)), ("MOJ-Sales-2021-Q2.csv", ""), ("MOJ-Index-1.csv", "a\nb,c")], TEXTS)
        got = {r.transaction_ref: r for r in scan_file_texts(texts).collect()}
        assert set(got) == {"1", "3", "4", None}
        assert (got["1"].region_ar, got["1"].city_raw, got["1"].price) == ("a\nb", 'c "d"\r\n', "1,000")
        assert got["3"].price is None and got["4"].area is None and got["4"].price == "5"
        assert [tuple(r) for r in malformed_records(texts).orderBy("record_number").collect()] == [
            ("MOJ-Sales-2021-Q1.csv", 3, 9, 10, lines[3]), ("MOJ-Sales-2021-Q1.csv", 4, 9, 3, lines[4]), ("MOJ-Sales-2021-Q1.csv", 5, 9, 1, " ")]


def test_delivered_files_read_as_a_csv_library_reads_them(spark, sf_small):
    expected = []
    for name, content in zip(*pq.read_table(f"{sf_small}/csv_files.parquet").to_pydict().values()):
        if name.startswith("MOJ-Sales-"):
            layout = "alternate" if "2023-Q1" in name else "standard"
            header, *rows = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
            names = [LAYOUT_HEADERS[layout].get(cell.strip().replace("\ufeff", "")) for cell in header]
            for row in (r for r in rows if len(r) <= len(header)):
                cells = {n: None if v in NULL_TOKENS else v for n, v in zip(names, row)}
                expected.append((name, layout, *(cells.get(c) for c in RAW_COLUMNS)))
    texts = spark.read.parquet(f"{sf_small}/csv_files.parquet")
    assert len(expected) > 500 and bag_difference(scan_file_texts(texts).drop("_fc_columns"), expected) == []


def test_a_folder_is_ingested_without_a_catalog(spark):
    tmp = tempfile.mkdtemp(prefix="deedlake-csv-")
    _write(tmp)
    with open(f"{tmp}/MOJ-Sales-2022-Q1.csv", "w", encoding="utf-8") as fh:
        fh.write(f"{HEADER}\nالواحة,قرية,5,2022/1/2,x,زراعي,1,10,10\nالواحة,قرية,6,2022/1/2,x,زراعي,1,1,000,10\n")
    with open(f"{tmp}/regions.csv", "w", encoding="utf-8") as fh:
        fh.write("variant,canonical_en,canonical_ar\nالواحة,Al Waha,منطقة الواحة\nالواحه,Al Waha,منطقة الواحة\n")
    run = jobs.ingest_csv_folder(spark, tmp, f"{tmp}/regions.csv")
    assert run.audit() == {"rows_read": 6, "rows_rejected": 1, "rows_kept": 5, "records_left_out": 1, "records_cut_short": 0}
    assert {(r.source_file, r.region_en) for r in run.clean.collect()} == {
        ("MOJ-Sales-2021-Q1.csv", "Al Waha"), ("MOJ-Sales-2021-Q2.csv", "Al Waha"), ("MOJ-Sales-2023-Q1.csv", "Al Waha"), ("MOJ-Sales-2022-Q1.csv", "Al Waha")}
    assert os.path.isdir(f"{run.lake_path.removeprefix('file:')}/year_quarter=202201")
    assert jobs.malformed_csv_records(spark, tmp).first().record_text.endswith(",6,2022/1/2,x,زراعي,1,1,000,10")
