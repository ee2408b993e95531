"""Fixed vocabulary of the deed extracts: header maps, null tokens, labels and table schemas.

Everything the cleaning rules must match exactly lives here, stated once, so the operators and
the SQL checks read the same values.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Cell texts that a plain string read of an extract treats as missing (matched exactly, untrimmed).
NULL_TOKENS = ["", "NULL", "null", "NA", "N/A", "n/a", "NaN", "nan", "None", "<NA>", "#N/A"]

# File names of quarterly sales extracts: MOJ-Sales-*.csv (case-sensitive); others are skipped.
SALES_FILE_PREFIX = "MOJ-Sales-"
SALES_FILE_SUFFIX = ".csv"
# A sales file whose name contains this marker uses the alternate layout.
ALTERNATE_LAYOUT_MARKER = "2023-Q1"

LAYOUT_STANDARD = "standard"
LAYOUT_ALTERNATE = "alternate"
LAYOUT_SKIPPED = "skipped"

# Standard layout: cleaned Arabic header -> column name.
STANDARD_HEADERS = {
    "المنطقة": "region_ar",
    "المدينة": "city_raw",
    "المدينة / الحي": "city_district",
    "الرقم المرجعي للصفقة": "transaction_ref",
    "تاريخ الصفقة ميلادي": "date_gregorian",
    "تاريخ الصفقة هجري": "date_hijri",
    "تصنيف العقار": "property_classification",
    "عدد العقارات": "property_count",
    "السعر": "price",
    "المساحة": "area",
    "نوع العقار": "property_type",
}

# Alternate layout: cleaned Arabic header -> column name.
ALTERNATE_HEADERS = {
    "رقم مرجعي": "transaction_ref",
    "المنطقة": "region_ar",
    "المدينة": "city_raw",
    "الحي": "district",
    "المخطط": "plat",
    "رقم القطعة": "parcel",
    "التاريخ": "date_gregorian",
    "تصنيف العقار": "property_classification",
    "نوع العقار": "property_type",
    "عدد العقارات": "property_count",
    "السعر بالريال السعودي": "price",
    "المساحة": "area",
    "سعر المتر المربع": "price_per_m2_original",
}

LAYOUT_HEADERS = {LAYOUT_STANDARD: STANDARD_HEADERS, LAYOUT_ALTERNATE: ALTERNATE_HEADERS}

# Columns of the stored raw-row tables that carry a different name than the header map gives.
STANDARD_TABLE_RENAMES = {
    "region_text": "region_ar",
    "deal_date": "date_gregorian",
    "deal_date_hijri": "date_hijri",
}
ALTERNATE_TABLE_RENAMES = {
    "region_text": "region_ar",
    "city_text": "city_raw",
    "district_text": "district",
    "plat_no": "plat",
    "parcel_no": "parcel",
    "deal_date": "date_gregorian",
    "price_sar": "price",
    "price_per_m2_source": "price_per_m2_original",
}

# Raw text columns after the scan, in output order (after source_file and layout).
RAW_COLUMNS = [
    "transaction_ref", "region_ar", "city_raw", "city_district", "district",
    "date_gregorian", "date_hijri", "property_classification", "property_type",
    "property_count", "price", "area", "plat", "parcel", "price_per_m2_original",
]
SCAN_COLUMNS = ["source_file", "layout", *RAW_COLUMNS]

# Property classes: exact Arabic text -> English label. Anything else is "Other".
CLASS_LABELS = {
    "سكني": "Residential",
    "تجاري": "Commercial",
    "زراعي": "Agricultural",
    "صناعي": "Industrial",
}
OTHER_CLASS = "Other"
UNKNOWN_REGION = "Unknown"

CLEAN_SCHEMA = T.StructType([
    T.StructField("region_ar", T.StringType()),
    T.StructField("region_en", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("date_gregorian", T.DateType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year_quarter", T.IntegerType()),
    T.StructField("property_classification", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("property_count", T.IntegerType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("source_file", T.StringType()),
])
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]
STAGED_EXTRA_COLUMNS = ["classification_en", "classification_ar", "price_per_m2"]

SOURCE_FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("has_bom", T.BooleanType()),
])

SEASONAL_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("region_en", T.StringType()),
    T.StructField("region_ar", T.StringType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_value", T.DoubleType()),
    T.StructField("median_price", T.DoubleType()),
    T.StructField("median_price_per_m2", T.DoubleType()),
    T.StructField("avg_deal_value", T.DoubleType()),
])

GROWTH_SCHEMA = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("region_en", T.StringType()),
    T.StructField("region_ar", T.StringType()),
    T.StructField("base_year", T.IntegerType()),
    T.StructField("latest_year", T.IntegerType()),
    T.StructField("year_span", T.IntegerType()),
    T.StructField("base_transactions", T.LongType()),
    T.StructField("latest_transactions", T.LongType()),
    T.StructField("base_value", T.DoubleType()),
    T.StructField("latest_value", T.DoubleType()),
    T.StructField("latest_median_price", T.DoubleType()),
    T.StructField("latest_median_price_per_m2", T.DoubleType()),
    T.StructField("transaction_cagr", T.DoubleType()),
    T.StructField("value_cagr", T.DoubleType()),
    T.StructField("growth_rank", T.LongType()),
])

DEAL_SIZE_SCHEMA = T.StructType([
    T.StructField("year_quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("region_en", T.StringType()),
    T.StructField("region_ar", T.StringType()),
    T.StructField("classification_ar", T.StringType()),
    T.StructField("classification_en", T.StringType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("median_price", T.DoubleType()),
    T.StructField("median_area", T.DoubleType()),
    T.StructField("median_price_per_m2", T.DoubleType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("avg_area", T.DoubleType()),
    T.StructField("total_value", T.DoubleType()),
])

MART_SCHEMAS = {
    "seasonal_patterns": SEASONAL_SCHEMA,
    "emerging_cities": GROWTH_SCHEMA,
    "deal_size_trends": DEAL_SIZE_SCHEMA,
}

# Relation names under which the staged table and the marts are published.
RELATION_NAMES = {
    "stage_sales": "stg_moj_sales",
    "seasonal_patterns": "fct_seasonal_patterns",
    "emerging_cities": "fct_emerging_cities",
    "deal_size_trends": "fct_deal_size_trends",
}

# Lasting table of the region spellings.
REGION_TABLE = "region_mapping"

# Warehouse location of the clean sales table.
WAREHOUSE_SCHEMA = "raw"
WAREHOUSE_TABLE = "moj_sales"
