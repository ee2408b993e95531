"""The seasonal mart kept current while clean sales arrive.

The stream source is the lake that the incremental ingest writes; its metadata log shows each
committed file exactly once. Each batch counts how often every price occurs in the groups of its new
rows, and the counts stay with the stream's checkpoint. Counts add up, and exact medians follow from
them, so a batch reads no sale twice, and a row of a file delivered a year late updates its group
like any other. Groups of quarters without new rows are taken over from the mart's current version.

Each batch writes a new version of the mart and then makes it current, so readers always find a whole
mart. A batch that is repeated after a failure replaces its own counts and so counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedlake.operators.marts import mart_order, seasonal_counts, seasonal_patterns_of_counts, stage_sales
from deedlake.schemas import CLEAN_SCHEMA, SEASONAL_SCHEMA
from deedlake.sources.steps import current_version, new_version, publish_version

COUNTS_TYPE = ("region_en string, region_ar string, measure string, value double, rows long, "
               "batch long, year int, quarter int")


def read_seasonal_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The current version of the mart at ``mart_path``; empty before the first one."""
    version = current_version(spark, mart_path)
    if version is None:
        return spark.createDataFrame([], SEASONAL_SCHEMA)
    return spark.read.schema(SEASONAL_SCHEMA).parquet(version).orderBy(*mart_order("seasonal_patterns"))


def update_mart(batch: DataFrame, batch_id: int, counts_path: str, mart_path: str) -> None:
    """Add the sales of ``batch`` to the counts and publish the mart with the quarters they belong to."""
    spark = batch.sparkSession
    seasonal_counts(stage_sales(batch)).write.mode("overwrite").partitionBy("year", "quarter").parquet(f"{counts_path}/batch={batch_id}")
    counts = spark.read.schema(COUNTS_TYPE).parquet(counts_path).where(F.col("batch") <= batch_id)
    quarters = [tuple(r) for r in counts.where(F.col("batch") == batch_id).select("year", "quarter").distinct().collect()]
    if not quarters:
        return
    touched = F.lit(False)
    for year, quarter in quarters:
        touched |= (F.col("year") == year) & (F.col("quarter") == quarter)
    version = new_version(mart_path)
    renewed = seasonal_patterns_of_counts(counts.where(touched))
    read_seasonal_mart(spark, mart_path).where(~touched).unionByName(renewed).write.parquet(version)
    publish_version(spark, mart_path, version)


def start_seasonal_stream(spark: SparkSession, lake_path: str, mart_path: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Bring the mart at ``mart_path`` up to date with the lake; unless ``available_now``, keep doing so."""
    def refresh(batch: DataFrame, batch_id: int) -> None:
        update_mart(batch, batch_id, f"{checkpoint_dir}/value-counts", mart_path)

    writer = (spark.readStream.schema(CLEAN_SCHEMA).parquet(lake_path).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(refresh))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
