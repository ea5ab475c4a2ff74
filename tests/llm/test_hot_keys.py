"""Frequent texts are spread over tasks, where adaptive execution may split joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlytics.llm.exact_dedup import exact_duplicates

ROWS = 60_000
SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
}


@pytest.fixture()
def small_partitions(spark):
    for key, value in SPLIT_EARLY.items():
        spark.conf.set(key, value)
    yield spark
    for key in SPLIT_EARLY:
        spark.conf.unset(key)


def test_copies_of_a_frequent_text_are_spread(small_partitions):
    text = F.when(F.col("id") % 3 == 0, "the same text in a third of all rows").otherwise(
        F.concat_ws(" ", F.lit("text"), F.col("id"), F.lit("of"), F.col("id") * 7)
    )
    docs = small_partitions.range(0, ROWS, 1, 8).select(F.col("id").alias("doc_id"), text.alias("text"))
    kept = F.sum(F.col("kept").cast("int")).alias("kept")
    found = exact_duplicates(docs).groupBy(F.spark_partition_id())
    tasks = found.agg(F.count("doc_id").alias("rows"), kept).collect()
    assert sum(task.kept for task in tasks) == ROWS - ROWS // 3 + 1
    assert max(task.rows for task in tasks) < ROWS / 3  # no task holds all copies
