"""CSV exports of the marts for the report layer, and reading them back with their types."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.operators.marts import mart_order
from deedlake.schemas import MART_SCHEMAS

# White space around values is kept, and so are line breaks inside them: names are compared exactly.
READ_OPTIONS = {"multiLine": "true"}
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def mart_csv_path(out_dir: str, mart: str) -> str:
    return posixpath.join(out_dir, mart)


def write_mart_csv(mart_df: DataFrame, path: str, mart: str) -> None:
    """Write one mart as a single headed CSV file in mart order.

    Marts hold one row per group, so one file is bounded.
    """
    mart_df.coalesce(1).sortWithinPartitions(*mart_order(mart)).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_mart_csv(spark: SparkSession, out_dir: str, mart: str = "seasonal_patterns") -> DataFrame:
    """An exported mart read back with its column names and types; empty fields are null."""
    schema = MART_SCHEMAS[mart]
    return spark.read.schema(schema).options(**CSV_OPTIONS, **READ_OPTIONS).csv(mart_csv_path(out_dir, mart))


def export_marts_csv(spark: SparkSession, marts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each mart as one headed CSV; return mart, data_rows, header as read back from the files."""
    parts = []
    for name, df in marts.items():
        path = mart_csv_path(out_dir, name)
        write_mart_csv(df, path, name)
        back = spark.read.options(**CSV_OPTIONS, **READ_OPTIONS).csv(path)
        header = F.array(*[F.lit(c) for c in back.columns])
        parts.append(back.agg(F.count(F.lit(1)).alias("data_rows"))
                     .select(F.lit(name).alias("mart"), "data_rows", header.alias("header")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
