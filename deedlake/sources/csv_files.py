"""Reading delivered CSV files as text, each by its own header.

The extracts' headers drift: columns are added, dropped and reordered between quarters. Every file is read
whole, and its first record names its columns, so no list of files or headers is needed beforehand and
files of all headers go through one plan. A delivered file holds one quarter's extract; many files are read
in parallel, one file by one task; what follows is dealt to all tasks by the record.

Files are split into records here, not by the line: a cell in double quotes may hold commas, line
breaks and doubled quotes. Empty lines are no records. A record with fewer cells than its header lacks the
last columns; one with more cannot be read safely and is left out. :func:`malformed_records` lists both.

The result has the shape of the scan (source_file, layout and the raw text columns, null tokens turned to
null) with the columns of the file's header, so the cleaning that follows is the same as for stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.functions.text import normalize_header, null_tokens
from deedlake.operators.layout import column_bits, header_column_name, is_sales_file, layout_of
from deedlake.schemas import RAW_COLUMNS, SALES_FILE_PREFIX, SALES_FILE_SUFFIX, SCAN_COLUMNS

# A cell: in quotes up to the quote that closes it, or up to the next comma or line end.
CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"?+[^,\n]*+|[^,\n]*+)'
RECORD = rf"(?!\r?(?:\n|\z)){CELL}(?:,{CELL})*+"


def read_file_texts(spark: SparkSession, folder: str) -> DataFrame:
    """file_name and content of every sales file in ``folder``; other files are not opened."""
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=f"{SALES_FILE_PREFIX}*{SALES_FILE_SUFFIX}")
    return files.select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))


def _without_line_end(record: Column) -> Column:
    """A record without the carriage return of the line end that closes it."""
    return F.when(record.endswith("\r"), F.left(record, F.length(record) - 1)).otherwise(record)


def _unquoted(cell: Column) -> Column:
    """The value of a cell: quotes around it dropped, doubled ones inside it single."""
    value = F.substr(cell, F.lit(2))
    single = F.when(value.contains('""'), F.regexp_replace(value, '"("?)', "$1")).otherwise(F.replace(value, F.lit('"'), F.lit("")))
    return F.when(cell.startswith('"'), single).otherwise(cell)


def split_cells(record: Column) -> Column:
    """The values of a record's cells; empty cells are empty texts."""
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CELL})"), 1), _unquoted)
    return F.when(record.contains('"'), quoted).otherwise(F.split(record, ","))


def _records(texts: DataFrame) -> DataFrame:
    """Every record after the header of the sales files among ``texts`` (file_name, content).

    Columns: file_name, header (column name of each header cell, null for an unknown one), pos (from 0 for the
    header), record and cells.
    """
    files = texts.where(is_sales_file(F.col("file_name"))).select(
        "file_name", F.regexp_extract_all("content", F.lit(RECORD), 0).alias("records"))
    layout = layout_of(F.col("file_name"))
    header = F.transform(split_cells(_without_line_end(F.get("records", F.lit(0)))),
                         lambda cell: header_column_name(layout, normalize_header(cell)))
    # The header comes before the rows in a step of its own, so that no row carries the records of its file. An outer
    # explode keeps the planner from splitting each file again to see whether it has records.
    files = files.withColumn("header", header)
    rows = files.select("file_name", "header", F.posexplode_outer("records").alias("pos", "record")).where("pos > 0")
    # A large file's records are split into cells, and then cleaned, by many tasks.
    rows = rows.repartition("file_name", "pos").withColumn("record", _without_line_end(F.col("record")))
    # The outer explode of one value, again, keeps filters on the cells from splitting each record a second time.
    return rows.select("*", F.explode_outer(F.array(split_cells(F.col("record")))).alias("cells"))


def scan_file_texts(texts: DataFrame) -> DataFrame:
    """Every readable record of the sales files among ``texts`` (file_name, content) in the scan shape.

    ``_fc_columns`` has the columns that the file's header provides. If a header names a column
    twice, the first counts.
    """
    rows = _records(texts).where(F.size("cells") <= F.size("header"))
    value = {c: F.get("cells", F.array_position("header", c).cast("int") - 1) for c in RAW_COLUMNS}
    return rows.select(
        F.col("file_name").alias("source_file"), layout_of(F.col("file_name")).alias("layout"),
        *[null_tokens(v).alias(c) for c, v in value.items()], column_bits(F.array_compact("header")).alias("_fc_columns"),
    ).select(*SCAN_COLUMNS, "_fc_columns")


def malformed_records(texts: DataFrame) -> DataFrame:
    """Records of the sales files among ``texts`` that have more or fewer cells than their header.

    Columns: source_file, record_number (the header is record 1; empty lines don't count), header_cells,
    record_cells, and record_text as it stands in the file, without the line end that closes it.
    """
    return _records(texts).where(F.size("cells") != F.size("header")).select(
        F.col("file_name").alias("source_file"), (F.col("pos") + 1).cast("long").alias("record_number"),
        F.size("header").alias("header_cells"), F.size("cells").alias("record_cells"), F.col("record").alias("record_text"))
