"""Incremental ingest: clean the rows of each delivered file as they land.

Delivered rows land as Parquet files, one folder per layout. The stream reads every landed file once,
cleans its rows with exactly the batch rules and appends them to the lake, partitioned by
year_quarter, so a run's work follows what is new and not what was ingested before.

Progress lives in the checkpoint folder: the source remembers which files it has read and the sink
commits each batch's files in its metadata log, so a stop and restart neither loses nor repeats a
file. A file that lands late is cleaned when it lands; its rows go to the quarters of their own deal
dates. Rows of index files add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deedlake.operators import ingest as ing
from deedlake.schemas import ALTERNATE_TABLE_RENAMES, STANDARD_TABLE_RENAMES
from deedlake.sources.lake import PARTITION_COLUMN

# The source remembers a read file this long after newer ones: for as long as the stream lives.
REMEMBERED = "36500d"
# Each task adds a file to every quarter it has rows of, so they are few.
TASKS_PER_CORE = 2


def landed_rows(spark: SparkSession, landing_dir: str, schema: StructType, max_files_per_trigger: int = 1000) -> DataFrame:
    """The rows landing under ``landing_dir`` as a stream, oldest file first.

    A path is read once: a file delivered again under its old path adds nothing.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("maxFileAge", REMEMBERED)
            .parquet(landing_dir))


def clean_sales_stream(deed_rows: DataFrame, deed_rows_alt: DataFrame, source_files: DataFrame,
                       mapping: DataFrame) -> DataFrame:
    """Clean sales of the landing rows of both layouts.

    ``source_files`` is the catalog of delivered files as it is when the stream starts; it must list a
    file by the time its rows land.

    Landed rows are dealt anew to TASKS_PER_CORE tasks a core, as a large landed file may hold them in one row group.
    """
    scan = ing.scan_raw_table(deed_rows, STANDARD_TABLE_RENAMES, spread_input=False).unionByName(
        ing.scan_raw_table(deed_rows_alt, ALTERNATE_TABLE_RENAMES, spread_input=False))
    tasks = TASKS_PER_CORE * scan.sparkSession.sparkContext.defaultParallelism
    dealt = scan.repartition(tasks, *ing.SPREAD_COLUMNS)
    return ing.clean_sales(ing.conform_schema(dealt, source_files, mapping))


def start_incremental_ingest(clean_stream: DataFrame, lake_path: str, checkpoint_dir: str) -> StreamingQuery:
    """Append everything that has landed since the last run to the lake, then stop.

    Start it again, with the catalog read anew, whenever files have landed.
    """
    return (clean_stream.writeStream.format("parquet")
            .partitionBy(PARTITION_COLUMN)
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(lake_path))
