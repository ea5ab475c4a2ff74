"""Plan shapes that keep the jobs scalable: no Python in the hot path, no cross joins,
partial aggregation and group limits before shuffles, filters pushed into the scans."""

from __future__ import annotations

import pytest

from runlytics.plans import JOBS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feeds_limit_each_session_before_the_shuffle(spark, sf0001):
    plan = plan_of(JOBS["tracking_feed"](spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_summaries_aggregate_partially(spark, sf0001):
    plan = plan_of(JOBS["session_summaries"](spark, sf0001))
    assert "partial_avg" in plan and "partial_count" in plan


def test_asof_join_never_windows_the_points(spark, sf0001):
    plan = plan_of(JOBS["environment_asof_points"](spark, sf0001))
    # The only window is the one over the per-session reading timeline.
    assert plan.count("Window [") == 1


def test_scans_read_only_needed_columns_and_push_filters(spark, sf0001):
    plan = plan_of(JOBS["summary_bands"](spark, sf0001))
    assert "ReadSchema: struct<session_id:string,heart_rate:int,cadence:int>" in plan
    clean = plan_of(JOBS["clean_points"](spark, sf0001))
    assert "PushedFilters: [IsNotNull(heart_rate), IsNotNull(latitude)" in clean


def _nodes(node, out):
    out.append(node)
    if "QueryStage" in node.nodeName():
        _nodes(node.plan(), out)
        return out
    children = node.children()
    for i in range(children.size()):
        _nodes(children.apply(i), out)
    return out


def test_hot_session_is_pre_aggregated_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from runlytics.operators import summaries
    from runlytics.operators.cleaning import with_event_time

    tasks = 8
    # A made-up point stream where one session holds nine tenths of 40,000 rows.
    rows = spark.range(40000).select(
        F.when(F.col("id") % 10 < 9, F.lit("hot"))
        .otherwise(F.concat(F.lit("s"), (F.col("id") % 50).cast("string")))
        .alias("session_id"),
        F.format_string("2026-01-01T10:00:00.%06dZ", F.col("id").cast("int")).alias("timestamp"),
        F.lit(150).alias("heart_rate"),
        F.lit(160).alias("cadence"),
    ).repartition(tasks)
    summary = summaries.session_summary(with_event_time(rows))
    sessions = len(summary.collect())
    assert sessions == 6
    plan = summary._jdf.queryExecution().executedPlan()
    final = plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    written = [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _nodes(final, [])
        if node.nodeName() == "Exchange" and node.metrics().contains("shuffleRecordsWritten")
    ]
    # One partial row per session and task, not one row per point.
    assert min(written) <= tasks * sessions


def test_asof_join_splits_a_hot_session_when_not_broadcast(spark):
    from pyspark.sql import functions as F

    from runlytics.operators import environment as env
    from runlytics.operators.cleaning import with_event_time

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        # Made-up points: one session holds nine tenths of them, within one hour.
        pts = spark.range(60000).select(
            F.when(F.col("id") % 10 < 9, F.lit("hot"))
            .otherwise(F.concat(F.lit("s"), (F.col("id") % 50).cast("string")))
            .alias("session_id"),
            F.format_string(
                "2026-01-01T10:%02d:%02d.000000Z",
                (F.col("id") / 1000 % 60).cast("int"),
                (F.col("id") % 60).cast("int"),
            ).alias("timestamp"),
            F.lit(150).alias("heart_rate"),
        ).repartition(8)
        weather = spark.createDataFrame(
            [("weather", "hot", "2026-01-01T10:00:00Z", 18.0, 60.0)],
            "stream_type string, session_id string, timestamp string, temperature double, humidity double",
        )
        air = spark.createDataFrame(
            [("airquality", "hot", "2026-01-01T10:05:00Z", 30.0)],
            "stream_type string, session_id string, time string, aqi double",
        )
        out = env.with_environment_asof(with_event_time(pts), weather, air)
        rows = out.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"), F.max("temperature").alias("t"))
        got = {r.session_id: (r.n, r.t) for r in rows.collect()}
        assert got["hot"] == (54000, 18.0)
        out.collect()
        assert "SortMergeJoin(skew=true)" in out._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
