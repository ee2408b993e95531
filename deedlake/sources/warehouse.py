"""Named relations that outlive the session: tables and views of the session's catalog over written files.

Replacing a relation is a catalog operation. The files of earlier rows stay, so nobody who reads them is disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlake.schemas import CLASS_LABELS, CLEAN_COLUMNS, CLEAN_SCHEMA, OTHER_CLASS, RELATION_NAMES, WAREHOUSE_SCHEMA, WAREHOUSE_TABLE
from deedlake.sources.lake import PARTITION_COLUMN, read_sales_lake
from deedlake.sources.steps import written


def _ddl_columns() -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in CLEAN_SCHEMA.fields)


def load_sales_warehouse(spark: SparkSession, lake_path: str, warehouse_dir: str,
                         schema: str = WAREHOUSE_SCHEMA, table: str = WAREHOUSE_TABLE,
                         copy: bool = False) -> DataFrame:
    """Create ``schema`` if absent, drop ``schema.table`` and create it again from the lake files.

    By default the table is defined over the lake's own files (partitioned by year_quarter), so
    recreating it is a catalog operation whatever the data size; dropping it never deletes the
    lake. ``copy=True`` instead writes a partitioned copy under ``warehouse_dir``. Either way the
    table is returned in the clean column order, and a rerun gives the same table.
    """
    name = f"{schema}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{warehouse_dir}/{schema}.db'")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if copy:
        (read_sales_lake(spark, lake_path).write.mode("overwrite")
         .partitionBy(PARTITION_COLUMN)
         .option("path", f"{warehouse_dir}/{schema}.db/{table}")
         .saveAsTable(name))
    else:
        spark.sql(f"CREATE TABLE {name} ({_ddl_columns()}) USING parquet "
                  f"PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{lake_path}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return spark.table(name).select(*CLEAN_COLUMNS)


def replace_table(df: DataFrame, name: str) -> None:
    """Write ``df`` and make ``name`` a table of its rows."""
    spark = df.sparkSession
    path = written(df, name).inputFiles()[0].rsplit("/", 1)[0]
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=df.schema)


def staged_sales_sql(lake_path: str) -> str:
    """The staged table over the clean sales at ``lake_path``, as a view's definition (see ``marts.stage_sales``)."""
    labels = " ".join(f"WHEN '{ar}' THEN '{en}'" for ar, en in CLASS_LABELS.items())
    return f"""
        SELECT {", ".join(CLEAN_COLUMNS)},
               CASE property_classification {labels} ELSE '{OTHER_CLASS}' END AS classification_en,
               property_classification AS classification_ar, price / area AS price_per_m2
        FROM parquet.`{lake_path}` WHERE price > 0 AND area > 0 AND year IS NOT NULL"""


def publish_relations(lake_path: str, marts: dict[str, DataFrame]) -> None:
    """Make the staged table over ``lake_path`` and the written ``marts`` (relation name -> mart) lasting views."""
    spark = next(iter(marts.values())).sparkSession
    views = {RELATION_NAMES["stage_sales"]: staged_sales_sql(lake_path)}
    for name, mart in marts.items():
        folder = mart.inputFiles()[0].rsplit("/", 1)[0]
        views[name] = f"SELECT {', '.join(mart.columns)} FROM parquet.`{folder}`"
    # Temporary views of these names would hide the lasting ones from this session alone, so a new one defines them.
    later = spark.newSession()
    for name, definition in views.items():
        later.sql(f"CREATE OR REPLACE VIEW {name} AS {definition}")
