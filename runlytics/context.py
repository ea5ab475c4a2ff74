"""Session settings and the shared work folder.

Every job runs with the session time zone pinned to UTC, because UTC dates, hours and the
ISO-8601 texts written to history are part of the data model. Intermediate tables, saved
models and streaming checkpoints live under the folder that the cluster names in
``spark.checkpoint.dir``; only a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}

# Session settings for batch jobs on a large cluster. Adaptive execution starts full-data
# shuffles (the point side of the environment joins) at 100,000 partitions, about 1 GB each
# for 100 TB, and coalesces the small shuffles that follow partial aggregation down to 256 MB
# partitions. It converts a join to a broadcast join only when the measured size of a side
# is under 64 MB, and splits skewed join partitions (a session that holds a large share of
# all points) across several tasks.
SCALE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "100000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# Settings for the streaming pipeline. The shuffle partition count is fixed into each query's
# checkpoint at its first start and becomes its number of state-store partitions, which
# adaptive execution does not coalesce, so it is sized for the live state (one row per
# session and open window) rather than for a backfill.
STREAMING_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.shuffle.partitions": "800",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(builder: SparkSession.Builder, conf: dict | None = None) -> SparkSession.Builder:
    """Apply the scale settings (or ``conf``) to a session builder."""
    for key, value in (SCALE_CONF if conf is None else conf).items():
        builder = builder.config(key, value)
    return builder


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (dates, hours and texts are UTC by definition)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, models and intermediate tables.

    The folder comes from the session's checkpoint directory (``spark.checkpoint.dir``). A
    local session without one gets a fresh private folder under the system temporary
    directory; a cluster session without one is an error, because machine-local folders are
    not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    key = id(sc)
    if key not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[key] = tempfile.mkdtemp(prefix="runlytics-")
        sc.setCheckpointDir(_LOCAL_WORK_DIRS[key])
    return sc.getCheckpointDir().rstrip("/")


def model_dir(spark: SparkSession) -> str:
    """The folder of saved models, which later applications find again.

    It is named by ``spark.runlytics.models``, or lies below the configured
    ``spark.checkpoint.dir``. A local session without either keeps models in its work folder.
    """
    named = spark.conf.get("spark.runlytics.models", None)
    if named:
        return named.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return f"{(configured or work_dir(spark)).rstrip('/')}/models"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the work folder for one run of one job."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else (
        f"{data_dir.rstrip('/')}/{name}.parquet"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame that several branches of one job read into the checkpoint folder,
    cutting its lineage so that it is computed once and survives the loss of an executor."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _file_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def files_version(spark: SparkSession, path: str) -> str:
    """A text that changes when files are added to a table folder, removed or written again."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return re.sub(r"access_time=\d+", "", jvm.org.apache.commons.lang3.ArrayUtils.toString(files))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the cluster can reach."""
    return _file_status(spark, path) is not None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, so that a stream can watch it before its first file lands."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    status = _file_status(spark, path)
    return status is not None and status.isDirectory()
