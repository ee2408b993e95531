"""Spark session defaults and the shared work folder.

Jobs that write (the lake, the warehouse table, CSV exports, streaming progress) put their output
under the folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so a lost executor never takes written results with it.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import SparkSession

# The cleaning stage fuses many text rules into one generated method; above 8000 bytes of
# bytecode the JVM never compiles a method, so such a stage is run operator by operator
# instead (each operator's code stays small enough to be compiled).
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_BYTES = 8000

# Extracts compress to a tenth or less, so a task with Spark's default of 128 MB of files has millions of rows to clean.
SPLIT_LIMIT = "spark.sql.files.maxPartitionBytes"
DEFAULT_SPLIT = "134217728b"
SMALL_SPLIT = "16m"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    METHOD_LIMIT: str(COMPILED_BYTES),
}


def build_session(master: str | None = None, app_name: str = "deedlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def keep_methods_compiled(spark: SparkSession) -> None:
    """Have ``spark``, whoever created it, run no generated method that the JVM would only interpret.

    Interpreted cleaning takes several times as long. A lower limit that the session has already stays.
    """
    if int(spark.conf.get(METHOD_LIMIT)) > COMPILED_BYTES:
        spark.conf.set(METHOD_LIMIT, COMPILED_BYTES)


def keep_tasks_small(spark: SparkSession) -> None:
    """Have each task of ``spark`` read fewer bytes of files, unless the session has a limit of its own."""
    if spark.conf.get(SPLIT_LIMIT) == DEFAULT_SPLIT:
        spark.conf.set(SPLIT_LIMIT, SMALL_SPLIT)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session.

    A cluster session must name one (``spark.checkpoint.dir``). A local session without one
    (all executors on this machine) gets a fresh temporary folder, set as its checkpoint folder.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedlake-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return posixpath.join(shared_dir(spark), *parts)
