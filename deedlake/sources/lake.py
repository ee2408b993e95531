"""The clean sales lake: Parquet partitioned by quarter key.

Partitioning by ``year_quarter`` (not by region) spreads the dominant region over every
partition and lets a quarter filter read only its own folder.

Rows are rebalanced by quarter before the write (Spark's ``rebalance`` hint): adaptive execution
splits a quarter that holds many rows into several tasks and merges small ones, so each quarter
folder gets a few files of about the advisory partition size instead of one small file per input
task (a delivered file's rows spread over up to nine quarters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.schemas import CLEAN_COLUMNS, CLEAN_SCHEMA
from deedlake.sources.steps import written

PARTITION_COLUMN = "year_quarter"


def write_sales_lake(clean: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the clean sales, partitioned by year_quarter (undated rows in the
    null partition)."""
    (clean.select(*CLEAN_COLUMNS).hint("rebalance", PARTITION_COLUMN)
     .write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(path))


def read_sales_lake(spark: SparkSession, path: str) -> DataFrame:
    """The lake read back with the clean column order and types."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)


def sales_for_quarter(spark: SparkSession, path: str, year_quarter: int | None) -> DataFrame:
    """Rows of one quarter key (year*100+quarter); ``None`` gives the undated rows.

    The filter is on the partition column, so only that folder is listed and read.
    """
    lake = read_sales_lake(spark, path)
    pc = F.col(PARTITION_COLUMN)
    return lake.where(pc.isNull() if year_quarter is None else pc == F.lit(int(year_quarter)))


def replace_deliveries(spark: SparkSession, path: str, arriving: DataFrame, files: DataFrame) -> list[int | None]:
    """Put the clean sales ``arriving`` in place of all rows of ``files`` (source_file) in the lake at ``path``.

    Only the quarters that lose or gain rows are written anew, and returned; the files of the others stay as they are.
    The new quarters are complete in the shared folder before the first one is replaced, and running the
    replacement again gives the same table.
    """
    arriving = written(arriving.select(*CLEAN_COLUMNS), "arriving-sales")
    files = written(files.select("source_file").distinct(), "arriving-files")
    stored, quarter = read_sales_lake(spark, path), F.col(PARTITION_COLUMN)
    leaving = stored.join(files, "source_file", "left_semi")
    touched = [r[0] for r in leaving.select(quarter).union(arriving.select(quarter)).distinct().collect()]
    in_touched = quarter.isin([q for q in touched if q is not None]) | (quarter.isNull() if None in touched else F.lit(False))
    kept = stored.where(F.coalesce(in_touched, F.lit(False))).join(files, "source_file", "left_anti")
    renewed = written(kept.unionByName(arriving), "renewed-quarters")
    (renewed.select(*CLEAN_COLUMNS).hint("rebalance", PARTITION_COLUMN).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(path))
    filled = {r[0] for r in renewed.select(quarter).distinct().collect()}
    for emptied in set(touched) - filled:
        folder = f"{PARTITION_COLUMN}={'__HIVE_DEFAULT_PARTITION__' if emptied is None else emptied}"
        renewed.limit(0).drop(PARTITION_COLUMN).write.mode("overwrite").parquet(f"{path}/{folder}")
    return touched
