"""File routing and header binding.

Each delivered file is routed by name to the standard layout, the alternate layout or skipped.
Its header cells are cleaned and mapped to column names by the layout's header map; a column
whose header is missing from a file does not exist in that file.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedlake.functions.text import normalize_header
from deedlake.schemas import (
    ALTERNATE_LAYOUT_MARKER,
    LAYOUT_ALTERNATE,
    LAYOUT_HEADERS,
    LAYOUT_SKIPPED,
    LAYOUT_STANDARD,
    RAW_COLUMNS,
    SALES_FILE_PREFIX,
    SALES_FILE_SUFFIX,
)


def is_sales_file(name: Column) -> Column:
    """True for base names matching MOJ-Sales-*.csv (case-sensitive)."""
    return name.startswith(SALES_FILE_PREFIX) & name.endswith(SALES_FILE_SUFFIX)


def layout_of(name: Column) -> Column:
    """'skipped', 'alternate' (name contains the alternate marker) or 'standard'."""
    return (
        F.when(~is_sales_file(name), F.lit(LAYOUT_SKIPPED))
        .when(name.contains(ALTERNATE_LAYOUT_MARKER), F.lit(LAYOUT_ALTERNATE))
        .otherwise(F.lit(LAYOUT_STANDARD))
    )


def route_layout(source_files: DataFrame) -> DataFrame:
    """file_name, layout for every catalogued file."""
    return source_files.select("file_name", layout_of(F.col("file_name")).alias("layout"))


def normalize_headers(source_files: DataFrame) -> DataFrame:
    """One row per header cell: file_name, position (1-based), header, header_clean."""
    cells = source_files.select("file_name", F.posexplode("header").alias("pos", "header"))
    return cells.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "header",
        normalize_header(F.col("header")).alias("header_clean"),
    )


def _header_map(layout: str) -> Column:
    pairs = LAYOUT_HEADERS[layout]
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in pairs.items()))


def header_column_name(layout: Column, header_clean: Column) -> Column:
    """Column name of a cleaned header cell in the file's layout map; null when absent."""
    return (
        F.when(layout == LAYOUT_STANDARD, F.try_element_at(_header_map(LAYOUT_STANDARD), header_clean))
        .when(layout == LAYOUT_ALTERNATE, F.try_element_at(_header_map(LAYOUT_ALTERNATE), header_clean))
    )


def column_bit(name: str) -> int:
    """The bit that stands for a raw column in :func:`column_bits`."""
    return 1 << RAW_COLUMNS.index(name)


def column_bits(names: Column) -> Column:
    """The raw columns in the array ``names`` as the bits of one number, which costs little to carry on every row."""
    return reduce(add, [F.when(F.array_contains(names, c), column_bit(c)).otherwise(0) for c in RAW_COLUMNS])


def rename_columns(source_files: DataFrame) -> DataFrame:
    """One row per header cell of a sales file: file_name, position, column_name (null if unmapped)."""
    cells = normalize_headers(source_files).withColumn("layout", layout_of(F.col("file_name")))
    return cells.where(F.col("layout") != LAYOUT_SKIPPED).select(
        "file_name", "position",
        header_column_name(F.col("layout"), F.col("header_clean")).alias("column_name"),
    )


def file_columns(source_files: DataFrame) -> DataFrame:
    """Per sales file: file_name, layout and the array of column names its header provides.

    Computed per catalog row with array functions, so it needs no shuffle.
    """
    layout = layout_of(F.col("file_name"))
    names = F.transform(F.col("header"), lambda h: header_column_name(layout, normalize_header(h)))
    return (
        source_files.where(is_sales_file(F.col("file_name")))
        .select(
            "file_name",
            layout.alias("layout"),
            F.filter(names, lambda n: n.isNotNull()).alias("columns"),
        )
    )
