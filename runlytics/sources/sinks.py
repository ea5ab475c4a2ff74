"""Sinks: keyed revision logs, the partitioned history store, feeds and exports.

Micro-batch sinks are idempotent by batch id. Every batch writes its rows into partitions
tagged with that batch id using dynamic partition overwrite, so a retried batch replaces
exactly what its first attempt wrote and never duplicates rows. Keyed tables (summaries by
``document_id``, environment state and feeds by ``session_id``) are logs of revisions; the
current table is the newest revision of each key, read with one partial aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlytics.context import make_folder, path_exists

BATCH_COLUMN = "batch_id"
# A keyed log writes a snapshot of its current view every this many batches, so that readers
# never scan more than one snapshot plus the revisions written since.
SNAPSHOT_EVERY = 50


def write_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write one batch's rows under its batch id; a retry replaces the first attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, BATCH_COLUMN)
        .parquet(path)
    )


def write_once(spark: SparkSession, records: str, batch_id: int, write: Callable[[], None]) -> None:
    """Run ``write`` unless an earlier attempt at the batch has finished it.

    The record is made after the write. Only a stop between the two repeats a write, which is
    harmless for tables written by batch id.
    """
    record = f"{records}/{BATCH_COLUMN}={int(batch_id)}"
    if not path_exists(spark, record):
        write()
        make_folder(spark, record)


def by_date(df: DataFrame) -> DataFrame:
    """The rows with those of each ``date`` brought together, and large dates split.

    A table partitioned by date then gets files by its dates and size, not one for each date from
    every task.
    """
    return df.hint("rebalance", "date")


def append_history(scored: DataFrame, path: str, batch_id: int, time_col: str = "ts") -> None:
    """Append scored points to the history store, partitioned by UTC event date.

    Points without a readable time go to the null-date partition. ``point_id`` numbers the points
    of a batch, with gaps.
    """
    dated = by_date(scored.withColumn("date", F.to_date(F.col(time_col))).drop(time_col))
    numbered = dated.withColumn("point_id", F.monotonically_increasing_id())
    write_batch(numbered, path, batch_id, partition_by=("date",))


def read_dated_batch(
    spark: SparkSession, path: str, batch_id: int, schema: str | T.StructType
) -> DataFrame:
    """The rows that one batch wrote to a table partitioned by date.

    Only the folders of that batch are listed, however many batches the table holds.
    """
    folders = f"{path}/date=*/{BATCH_COLUMN}={int(batch_id)}"
    return spark.read.schema(schema).option("basePath", path).parquet(folders)


def upsert_revisions(df: DataFrame, path: str, batch_id: int) -> None:
    """Record the changed rows of a keyed table as one revision batch."""
    write_batch(df, path, batch_id)


def latest_by_key(log: DataFrame, keys: Sequence[str], order: str = BATCH_COLUMN) -> DataFrame:
    """The newest revision of every key (one row per key)."""
    values = [c for c in log.columns if c not in keys and c != order]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def write_holdout(holdout: DataFrame, path: str) -> None:
    """Overwrite the validation set as CSV with a header."""
    holdout.write.mode("overwrite").option("header", True).csv(path)


def write_topics(messages: DataFrame, path: str, batch_id: int) -> None:
    """Write routed JSON messages into one folder per topic for this batch."""
    write_batch(messages, path, batch_id, partition_by=("topic",))


def post_in_order(readings: DataFrame, points: DataFrame, path: str) -> None:
    """Write JSON bodies (``session_id``, ``event_time``, ``body``) as text files, hour by hour.

    Within each hour of a session, its readings stand before its points. Bodies without a time
    come last.
    """
    hour = F.date_trunc("hour", "event_time").asc_nulls_last()
    both = readings.withColumn("kind", F.lit(0)).unionByName(points.withColumn("kind", F.lit(1)))
    ordered = both.orderBy(hour, "session_id", "kind", "event_time")
    ordered.select("body").write.text(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish routed messages (``topic``, ``key``, ``value``) to Kafka topics."""
    (
        messages.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def compact_revisions(spark: SparkSession, path: str, keys: Sequence[str], out_path: str) -> None:
    """Write the current view of a revision log as the first batch of a new log.

    Readers then switch to ``out_path``; the old log stays in place until its owner removes it.
    """
    log = spark.read.parquet(path)
    newest = log.agg(F.max(BATCH_COLUMN)).first()[0]
    write_batch(latest_by_key(log, keys), out_path, 0 if newest is None else int(newest))


def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def latest_snapshot_id(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    """Batch id of the newest completed snapshot of a keyed log (before ``below``), if any."""
    root = _snapshot_root(path)
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(f"{BATCH_COLUMN}=")):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        batch = int(name.split("=", 1)[1])
        if below is not None and batch >= below:
            continue
        best = batch if best is None or batch > best else best
    return best


def read_recent(
    spark: SparkSession, path: str, schema: str | T.StructType | None = None, below: int | None = None
) -> DataFrame:
    """The newest snapshot of a log and the batches written after it, each row with its batch.

    Only the batch partitions written since the snapshot are read (partition pruning on
    ``batch_id``). ``below`` ignores batches from that id on (a batch that is being written
    or retried). ``schema`` (DDL, including ``batch_id``) gives an empty frame before the
    first batch lands.
    """
    log = None
    if path_exists(spark, path):
        try:
            log = spark.read.parquet(path)
        except Exception as exc:
            # A log folder with no data file yet (its first batch is still being written).
            if "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
    if log is None:
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    if below is not None:
        log = log.filter(F.col(BATCH_COLUMN) < below)
    snap = latest_snapshot_id(spark, path, below)
    if snap is None:
        return log
    snapshot = spark.read.parquet(f"{_snapshot_root(path)}/{BATCH_COLUMN}={snap}").withColumn(
        BATCH_COLUMN, F.lit(snap).cast("bigint")
    )
    recent = log.filter(F.col(BATCH_COLUMN) > snap)
    return snapshot.unionByName(recent.select(*snapshot.columns))


def read_current(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    schema: str | T.StructType | None = None,
    below: int | None = None,
) -> DataFrame:
    """The newest revision of every key (arguments as in ``read_recent``)."""
    return latest_by_key(read_recent(spark, path, schema, below), keys)


def snapshot_due(batch_id: int, every: int = SNAPSHOT_EVERY) -> bool:
    """Whether a log writes a snapshot with this batch."""
    return every > 0 and batch_id > 0 and batch_id % every == 0


def write_snapshot(current: DataFrame, path: str, batch_id: int) -> None:
    """Store the view of a log up to a batch; a retried batch writes the same one again."""
    target = f"{_snapshot_root(path)}/{BATCH_COLUMN}={int(batch_id)}"
    current.write.mode("overwrite").parquet(target)


def upsert_keyed(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    batch_id: int,
    keys: Sequence[str],
    every: int = SNAPSHOT_EVERY,
) -> None:
    """Record a batch of changed keys, and every ``every`` batches a snapshot of the whole
    current view (a retried batch rewrites the same snapshot)."""
    upsert_revisions(df, path, batch_id)
    if snapshot_due(batch_id, every):
        schema = T.StructType([*df.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        write_snapshot(read_current(spark, path, keys, schema, below=batch_id + 1), path, batch_id)
