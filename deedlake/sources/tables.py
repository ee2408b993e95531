"""Readers for the stored extract tables.

The raw-row tables hold every CSV line of the delivered extracts as text, one table per layout;
the file catalog holds one row per delivered file with its raw header cells.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

RAW_STANDARD = "deed_rows"
RAW_ALTERNATE = "deed_rows_alt"
FILE_CATALOG = "source_files"
REGION_VARIANTS = "region_variants"
CITY_LABELS = "city_labels"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


class ExtractTables:
    """The input tables of one extract set, read lazily from a folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @property
    def deed_rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, RAW_STANDARD)

    @property
    def deed_rows_alt(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, RAW_ALTERNATE)

    @property
    def source_files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, FILE_CATALOG)

    @property
    def region_variants(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, REGION_VARIANTS)

    @property
    def city_labels(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, CITY_LABELS)
