"""Cleaning the raw extract rows into the 14-column clean sales table.

The whole chain is narrow: the raw rows are scanned once, every cleaning rule is a native column
expression, and the only joins are lookups in the file catalog and the region mapping, which the
planner broadcasts as long as they are small. There is no shuffle until the data is written, unless the
raw files leave most rows to a few tasks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from deedlake.functions.dates import calendar_keys, in_year_range, read_date
from deedlake.functions.numbers import count_or_default, finite, numeric_text, read_number
from deedlake.functions.text import null_tokens, strip_text
from deedlake.operators.layout import column_bit, column_bits, file_columns, is_sales_file, layout_of
from deedlake.operators.regions import canonicalize_region
from deedlake.schemas import (
    ALTERNATE_TABLE_RENAMES,
    CLEAN_SCHEMA,
    LAYOUT_STANDARD,
    RAW_COLUMNS,
    SCAN_COLUMNS,
    STANDARD_TABLE_RENAMES,
    UNKNOWN_REGION,
)
from deedlake.session import keep_methods_compiled, keep_tasks_small

# Separators between city and district in the combined standard-layout column.
SEPARATOR, WIDE_SEPARATOR = "/", "／"


def _raw_select(table: DataFrame, renames: dict[str, str]) -> DataFrame:
    present = {renames.get(c, c): c for c in table.columns}
    cols = [F.col("source_file")]
    for name in RAW_COLUMNS:
        src = present.get(name)
        cols.append(F.col(src).alias(name) if src else F.lit(None).cast("string").alias(name))
    return table.select(*cols)


# Columns hashed to spread raw rows: deterministic (a retried task gets the same rows)
# and varied enough that only identical lines share a task.
SPREAD_COLUMNS = ["source_file", "transaction_ref", "date_gregorian", "price", "area"]
# Rows that one task should clean.
ROWS_PER_TASK = 500_000


def tasks_to_spread_over(table: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """How many tasks should clean the rows of ``table``; None if its files already deal them about evenly to so many.

    A Parquet row group is read by one task, however many splits its file has. So the rows of each split are
    counted, which reads no more than the files' footers.
    """
    splits = table.groupBy(F.spark_partition_id().alias("split")).count()
    rows, largest = splits.agg(F.sum("count"), F.max("count")).first()
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-(rows or 0) // rows_per_task))
    return tasks if (largest or 0) * tasks > 2 * (rows or 0) else None


def scan_raw_table(table: DataFrame, renames: dict[str, str], spread_input: bool = True) -> DataFrame:
    """Sales-file rows of one raw-row table as text, null tokens as null, in the scan columns.

    Rows of files not named MOJ-Sales-*.csv are left out (the filter reaches the Parquet scan).
    ``spread_input`` redistributes an input whose files leave its rows to a few tasks (see :func:`tasks_to_spread_over`).
    """
    keep_tasks_small(table.sparkSession)
    rows = _raw_select(table, renames).where(is_sales_file(F.col("source_file")))
    tasks = tasks_to_spread_over(table) if spread_input else None
    return (rows.repartition(tasks, *SPREAD_COLUMNS) if tasks else rows).select(
        "source_file",
        layout_of(F.col("source_file")).alias("layout"),
        *[null_tokens(F.col(c)).alias(c) for c in RAW_COLUMNS],
    ).select(*SCAN_COLUMNS)


def scan_sales_files(deed_rows: DataFrame, deed_rows_alt: DataFrame) -> DataFrame:
    """Every row of a sales file of either layout as text, with null tokens turned to null.

    Columns are bound by name; a column a table lacks is null. Repeats are kept.
    """
    return scan_raw_table(deed_rows, STANDARD_TABLE_RENAMES).unionByName(
        scan_raw_table(deed_rows_alt, ALTERNATE_TABLE_RENAMES))


def header_columns(source_files: DataFrame) -> DataFrame:
    """Catalog rows of sales files as (_fc_file, _fc_columns): the columns each file's header has, as bits.

    Works on a batch or a streaming catalog (no aggregation, no shuffle).
    """
    return file_columns(source_files).select(
        F.col("file_name").alias("_fc_file"), column_bits(F.col("columns")).alias("_fc_columns"))


def bind_to_headers(scan: DataFrame, catalog_columns: DataFrame) -> DataFrame:
    """Attach each row's file header columns (left join; files missing from the catalog keep all)."""
    joined = scan.join(catalog_columns, F.col("source_file") == F.col("_fc_file"), "left")
    return joined.drop("_fc_file")


def _with_file_columns(scan: DataFrame, source_files: DataFrame) -> DataFrame:
    return bind_to_headers(scan, header_columns(source_files))


def _has(name: str) -> Column:
    # A file missing from the catalog has no known header: all its stored columns count.
    return F.coalesce(F.col("_fc_columns").bitwiseAND(column_bit(name)) != 0, F.lit(True))


def _bound(name: str) -> Column:
    """The value of a column when the row's file header provides it, else null."""
    return F.when(_has(name), F.col(name))


def split_once(city_district: Column) -> tuple[Column, Column]:
    """The texts before and after the first separator; without one, the whole text and null."""
    before = F.substring_index(F.replace(city_district, F.lit(WIDE_SEPARATOR), F.lit(SEPARATOR)), SEPARATOR, 1)
    rest = F.length(before) + 1
    return before, F.when(F.length(city_district) >= rest, F.substr(city_district, rest + 1))


def city_district_columns(layout: Column) -> tuple[Column, Column]:
    """(city, district) of a bound row.

    Standard files with the combined column split it once at '/' or '／' and strip both parts
    (no separator: district null); standard files without it take city_raw unstripped and a null
    district. Alternate files strip their own city and district columns.
    """
    before, after = split_once(_bound("city_district"))
    standard = layout == LAYOUT_STANDARD
    combined = _has("city_district")
    city = (
        F.when(standard & combined, strip_text(before))
        .when(standard, _bound("city_raw"))
        .otherwise(strip_text(_bound("city_raw")))
    )
    district = (
        F.when(standard & combined, strip_text(after))
        .when(standard, F.lit(None).cast("string"))
        .otherwise(strip_text(_bound("district")))
    )
    return city, district


def conform_schema(scan: DataFrame, source_files: DataFrame, mapping: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """All sales-file rows in the 14 clean columns, before invalid prices and areas are removed."""
    return clean_bound_rows(_with_file_columns(scan, source_files), mapping, carried)


def clean_bound_rows(bound: DataFrame, mapping: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Apply every cleaning rule to scanned rows that carry their file's header columns.

    The scan columns named in ``carried`` follow the clean ones as they are.

    The rules run as successive projections (bind, normalise text, parse, validate), so each
    parsed value is computed once even where a rule reads it several times.
    """
    keep_methods_compiled(bound.sparkSession)
    standard = F.col("layout") == LAYOUT_STANDARD
    texts = bound.select(
        *carried, "source_file", standard.alias("_std"), _has("city_district").alias("_has_cd"),
        _bound("region_ar").alias("region_ar"),
        _bound("city_raw").alias("_city_raw"),
        _bound("city_district").alias("_city_district"),
        _bound("district").alias("_district"),
        _bound("date_gregorian").alias("_date"),
        _bound("property_classification").alias("property_classification"),
        _bound("property_type").alias("property_type"),
        _bound("property_count").alias("_count"),
        _bound("price").alias("_price"),
        _bound("area").alias("_area"),
    )
    before, after = split_once(F.col("_city_district"))
    normal = texts.select(
        *carried,
        "source_file", "_std", "_has_cd", "region_ar", "property_classification", "property_type",
        "_city_raw", "_district", before.alias("_before"), after.alias("_after"),
        strip_text(F.col("_date")).alias("_date"),
        strip_text(F.col("_count")).alias("_count"),
        numeric_text(F.col("_price")).alias("_price"),
        numeric_text(F.col("_area")).alias("_area"),
    )
    std, has_cd = F.col("_std"), F.col("_has_cd")
    parsed = normal.select(
        *carried,
        "source_file", "region_ar", "property_classification", "property_type",
        F.when(std & has_cd, strip_text(F.col("_before")))
         .when(std, F.col("_city_raw"))
         .otherwise(strip_text(F.col("_city_raw"))).alias("city"),
        F.when(std & has_cd, strip_text(F.col("_after")))
         .when(std, F.lit(None).cast("string"))
         .otherwise(strip_text(F.col("_district"))).alias("district"),
        read_date(F.col("_date")).alias("_date"),
        read_number(F.col("_count")).alias("_count"),
        read_number(F.col("_price")).alias("_price"),
        read_number(F.col("_area")).alias("_area"),
    )
    valid = parsed.select(
        *carried,
        "source_file", "region_ar", "property_classification", "property_type", "city", "district",
        in_year_range(F.col("_date")).alias("date_gregorian"),
        count_or_default(F.col("_count")).alias("property_count"),
        finite(F.col("_price")).alias("price"),
        finite(F.col("_area")).alias("area"),
    ).withColumns(calendar_keys(F.col("date_gregorian")))
    regions = canonicalize_region(valid, mapping)
    return regions.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in CLEAN_SCHEMA.fields], *carried)


def is_valid_sale(price: Column | None = None, area: Column | None = None) -> Column:
    """price > 0 and area > 0; a null price or area is not valid."""
    price = F.col("price") if price is None else price
    area = F.col("area") if area is None else area
    return F.coalesce((price > 0) & (area > 0), F.lit(False))


def _observed(conformed: DataFrame, observation: Observation | str) -> DataFrame:
    """``conformed`` with its read and rejected rows counted on the way through (no extra pass)."""
    return conformed.observe(
        observation,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~is_valid_sale()).alias("rows_rejected"),
    )


def clean_sales(conformed: DataFrame) -> DataFrame:
    """Rows with a positive price and area; undated rows stay; no de-duplication.

    Rows are counted before they are filtered, for listeners of the query. So filters, here and in what follows,
    see parsed values; otherwise the planner has each filter parse the texts again.
    """
    return _observed(conformed, f"clean_sales-{uuid.uuid4().hex}").where(is_valid_sale())


def rejected_sales(conformed: DataFrame) -> DataFrame:
    """Rows left out of the clean table for a missing, zero or negative price or area."""
    return conformed.where(~is_valid_sale())


def ingest_audit(conformed: DataFrame) -> DataFrame:
    """One row: rows_read, rows_rejected, rows_kept."""
    return conformed.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~is_valid_sale()).alias("rows_rejected"),
    ).withColumn("rows_kept", F.col("rows_read") - F.col("rows_rejected"))


def observe_audit(conformed: DataFrame) -> tuple[DataFrame, Observation]:
    """The clean rows, with read and rejected counts observed on the way through (no extra pass)."""
    obs = Observation("ingest_audit")
    return _observed(conformed, obs).where(is_valid_sale()), obs


def ingest_profile(clean: DataFrame) -> DataFrame:
    """One row: row_count, distinct regions and cities (exact text), min_year, max_year."""
    return clean.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("region_en").alias("regions"),
        F.count_distinct("city").alias("cities"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def audit_deliveries(conformed: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per sales file: its rows read, rejected and kept, and how its kept rows fit the quarter it is named for.

    A catalogued file without rows counts 0. Rows are counted by file and quarter first, so a large
    file never gathers in one task.
    """
    kept = is_valid_sale()
    counts = conformed.groupBy("source_file", "year_quarter").agg(
        F.count("*").alias("rows"), F.count_if(kept).alias("kept"),
        F.count_if(kept & (F.col("region_en") == UNKNOWN_REGION)).alias("unmapped"))
    none = F.lit(0).cast("long")
    listed = source_files.where(is_sales_file(F.col("file_name"))).select(
        F.col("file_name").alias("source_file"), F.lit(None).cast("int").alias("year_quarter"),
        none.alias("rows"), none.alias("kept"), none.alias("unmapped"))
    named = F.regexp_replace(F.regexp_extract("source_file", "[0-9]{4}-Q[1-4]", 0), "-Q", "0").try_cast("int")
    quarter = F.col("year_quarter")
    dated = quarter.isNotNull() & (F.col("kept") > 0)
    return counts.unionByName(listed).withColumn("named_year_quarter", named).groupBy("source_file", "named_year_quarter").agg(
        F.sum("rows").alias("rows_read"), F.sum(F.col("rows") - F.col("kept")).alias("rows_rejected"),
        F.sum("kept").alias("rows_kept"),
        F.sum(F.when(quarter.isNull(), F.col("kept")).otherwise(0)).alias("undated_rows"),
        F.sum("unmapped").alias("unmapped_rows"),
        F.sum(F.when(quarter == F.col("named_year_quarter"), F.col("kept")).otherwise(0)).alias("matching_rows"),
        F.max_by(quarter, F.when(dated, F.struct("kept", -quarter))).alias("main_year_quarter"))


def duplicate_references(referenced: DataFrame) -> DataFrame:
    """Transaction references that several clean sales share, with the files and values they span.

    ``referenced`` holds clean sales with their transaction_ref. A sale's values are compared through
    a digest of all clean columns but the file, which keeps the shuffled rows narrow.
    """
    values = F.struct(*[f.name for f in CLEAN_SCHEMA.fields if f.name != "source_file"])
    digest = F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256))
    lines = referenced.where("transaction_ref is not null").groupBy(
        "transaction_ref", "source_file", digest.alias("sale")).agg(F.count("*").alias("rows"))
    return lines.groupBy("transaction_ref").agg(
        F.sum("rows").alias("row_count"), F.count_distinct("source_file").alias("file_count"),
        F.count_distinct("sale").alias("value_count"), F.sum(F.col("rows") - 1).alias("repeated_rows"),
    ).where("row_count > 1")


def deduplicate_sales(referenced: DataFrame) -> DataFrame:
    """Clean sales in which a line that was delivered more than once counts once.

    ``referenced`` holds clean sales with their transaction_ref. Rows that agree in the reference and in
    every clean column are one sale; rows without a reference all stay. Rows are compared by all their
    columns, so a reference that many sales share is spread like any other.
    """
    columns = [f.name for f in CLEAN_SCHEMA.fields]
    lines = referenced.groupBy(*columns, "transaction_ref").agg(F.count("*").cast("int").alias("_lines"))
    kept = F.when(F.col("transaction_ref").isNull(), F.col("_lines")).otherwise(1)
    return lines.select(*columns, F.explode(F.sequence(F.lit(1), kept)).alias("_line")).drop("_line")


@dataclass
class CleaningInputs:
    """The raw rows of both layouts, the file catalog and the validated region mapping."""

    deed_rows: DataFrame
    deed_rows_alt: DataFrame
    source_files: DataFrame
    mapping: DataFrame

    def scan(self) -> DataFrame:
        return scan_sales_files(self.deed_rows, self.deed_rows_alt)

    def conformed(self, carried: Sequence[str] = ()) -> DataFrame:
        return conform_schema(self.scan(), self.source_files, self.mapping, carried)


def split_city_district(scan: DataFrame, source_files: DataFrame) -> DataFrame:
    """source_file, transaction_ref, city, district of every sales-file row (header-aware)."""
    bound = _with_file_columns(scan, source_files)
    city, district = city_district_columns(F.col("layout"))
    return bound.select("source_file", "transaction_ref", city.alias("city"), district.alias("district"))
