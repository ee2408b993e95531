"""Intermediate results and table versions in shared storage."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedlake.session import shared_path


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    It is computed once for all its uses, survives lost executors, and the planner knows its true
    size when it chooses a join.
    """
    path = shared_path(df.sparkSession, "deedlake-steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(root: str) -> str:
    """A fresh folder for the next version of the table at ``root``."""
    return f"{root}/versions/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, root: str, path: str) -> None:
    """Make the completely written folder ``path`` the current version of the table at ``root``.

    Readers switch in one step, and those of an earlier version keep their files. Earlier versions
    stay until their owner deletes them.
    """
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("published_at"))
    entry.write.mode("append").parquet(f"{root}/published")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the table's current version; None before the first one."""
    try:
        published = spark.read.schema("path string, published_at timestamp").parquet(f"{root}/published")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = published.agg(F.max_by("path", "published_at").alias("path")).first()
    return row.path
