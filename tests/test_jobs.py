"""Jobs without an exact reference: checked by properties, round trips and brute force."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from runlytics.functions.time import event_time
from runlytics.operators import model as m
from runlytics.plans import feeds, model, scoring, summaries
from runlytics.plans.model import fatigue_model


def test_split_is_repeatable_and_keeps_repeats_together(spark, sf001):
    split = model.split_training_runs(spark, sf001)
    again = model.split_training_runs(spark, sf001).repartition(7)
    cols = m.TRAINING_COLUMNS
    a = split.groupBy(*cols).agg(F.collect_set("subset").alias("s"))
    assert a.filter(F.size("s") > 1).count() == 0
    diff = split.exceptAll(again).count() + again.exceptAll(split).count()
    assert diff == 0
    counts = {r.subset: r["count"] for r in split.groupBy("subset").count().collect()}
    share = counts["holdout"] / (counts["holdout"] + counts["train"])
    assert abs(share - 0.3) <= 0.05
    assert split.count() == model.training_rows_clean(spark, sf001).count()


def test_model_beats_the_mean_and_round_trips(spark, sf001, tmp_folder):
    fitted = fatigue_model(spark, sf001)
    holdout = fitted.holdout
    metrics = m.regression_metrics(m.predict(holdout, fitted.model)).first()
    mean_label = fitted.train.agg(F.avg("heart_rate")).first()[0]
    baseline = m.regression_metrics(holdout.withColumn("prediction", F.lit(mean_label))).first()
    assert metrics.rmse < baseline.rmse
    assert metrics.rmse >= metrics.mae
    imp = model.feature_importances(spark, sf001).collect()
    assert [r.feature for r in sorted(imp, key=lambda r: r.position)] == m.FEATURE_COLUMNS
    assert math.isclose(sum(r.importance for r in imp), 1.0, rel_tol=1e-9)
    assert all(r.importance >= 0 for r in imp)
    m.save_model(fitted.model, fitted.threshold, tmp_folder)
    loaded = m.load_model(spark, tmp_folder)
    a = m.predict(holdout, fitted.model).select("prediction").collect()
    b = m.predict(holdout, loaded).select("prediction").collect()
    assert a == b
    stored = m.load_threshold(spark, tmp_folder, 15.0).first()[0]
    assert stored == fitted.threshold == round(metrics.rmse + 1e-12, 2)


def test_a_later_application_finds_the_model_until_the_data_change(spark, sf0001, tmp_folder):
    import subprocess
    import sys

    data, models = os.path.join(tmp_folder, "data"), os.path.join(tmp_folder, "models")
    runs = spark.read.parquet(os.path.join(sf0001, "historical_runs.parquet"))
    runs.write.parquet(os.path.join(data, "historical_runs.parquet"))
    spark.conf.set("spark.runlytics.models", models)
    try:
        assert model.saved_model(spark, data) is None
        fitted = fatigue_model(spark, data)
        code = (
            "import sys; from pyspark.sql import SparkSession; from runlytics.plans.model import saved_model\n"
            "build = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')\n"
            "spark = build.config('spark.runlytics.models', sys.argv[2]).getOrCreate()\n"
            "found = saved_model(spark, sys.argv[1]); print(found.path, found.threshold)"
        )
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        other = subprocess.run(
            [sys.executable, "-c", code, data, models], cwd=root, capture_output=True, text=True, check=True
        )
        assert other.stdout.split() == [fitted.path, str(fitted.threshold)]
        runs.limit(5).write.mode("append").parquet(os.path.join(data, "historical_runs.parquet"))
        assert model.saved_model(spark, data) is None
    finally:
        spark.conf.unset("spark.runlytics.models")


def test_missing_model_loads_as_none(spark, tmp_folder):
    assert m.load_model(spark, tmp_folder + "/nothing") is None
    assert m.load_threshold(spark, tmp_folder + "/nothing", 15.0).first()[0] == 15.0


def test_prediction_report_takes_the_first_holdout_rows(spark, sf001):
    report = model.prediction_report(spark, sf001).toPandas()
    assert len(report) == 20
    first = fatigue_model(spark, sf001).holdout.orderBy("heart_rate", *m.FEATURE_COLUMNS).limit(20)
    assert sorted(report["heart_rate"]) == sorted(r.heart_rate for r in first.collect())
    lo, hi = fatigue_model(spark, sf001).train.agg(F.min("heart_rate"), F.max("heart_rate")).first()
    assert report["predicted_heart_rate"].between(lo, hi).all()


def test_scoring_columns_follow_from_the_prediction(spark, sf001):
    scored = scoring.live_fatigue_scoring(spark, sf001)
    bad = scored.filter(
        (F.abs(F.col("fatigue_delta") - (F.col("heart_rate") - F.col("expected_hr"))) > 1e-9)
        | (F.abs(F.col("fatigue_margin") - (F.col("fatigue_delta") - F.col("fatigue_threshold"))) > 1e-9)
        | (F.col("fatigue_alert") != (F.col("fatigue_delta") > F.col("fatigue_threshold")))
        | (F.col("fatigue_alert_value") != F.col("fatigue_alert").cast("int"))
    )
    assert bad.count() == 0
    assert scored.select("fatigue_threshold").distinct().count() == 1
    assert scored.count() == feeds.clean_points(spark, sf001).count()


def test_metrics_feed_holds_the_same_entries_as_the_tracking_feed(spark, sf001):
    metrics = scoring.metrics_feed(spark, sf001).select("session_id", "timestamp")
    tracking = feeds.tracking_feed(spark, sf001).select("session_id", "timestamp")
    assert metrics.exceptAll(tracking).count() == 0
    assert tracking.exceptAll(metrics).count() == 0
    assert metrics.groupBy("session_id").count().agg(F.max("count")).first()[0] <= 1000


def test_heart_rate_panel_is_the_oldest_half_of_the_feed(spark, sf001):
    panel = scoring.heart_rate_panel(spark, sf001)
    route = feeds.route_panel(spark, sf001).filter("rank <= 500")
    assert panel.count() == route.count()
    joined = panel.join(route, ["session_id", "rank"]).filter(panel.timestamp != route.timestamp)
    assert joined.count() == 0


def test_latest_label_agrees_with_its_delta(spark, sf001):
    rows = scoring.latest_alert_label(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.label == ("AFFATICAMENTO" if r.fatigue_delta > r.fatigue_threshold else "OK")
    newest = feeds.newest_tracking_entries(spark, sf001).filter("rank = 1").collect()
    assert {(r.session_id, r.timestamp) for r in rows} == {(r.session_id, r.timestamp) for r in newest}


def test_alert_status_counts_match_a_brute_force_count(spark, sf001):
    scored = scoring.live_fatigue_scoring(spark, sf001).withColumn("ts", event_time("timestamp"))
    flagged = [
        (r.session_id, r.ts)
        for r in scored.filter("fatigue_alert AND ts IS NOT NULL AND session_id IS NOT NULL").collect()
    ]
    status = scoring.alert_status_at(spark, sf001, now="2025-10-12T06:30:00Z").collect()
    import datetime as dt

    now = dt.datetime(2025, 10, 12, 6, 30)
    for r in status:
        n = sum(1 for s, t in flagged if s == r.session_id and now - dt.timedelta(seconds=15) <= t < now)
        assert r.flagged_count == n
        assert r.state == ("firing" if n > 8 else "OK")


def test_episodes_and_report_agree_with_ticks(spark, sf001):
    ticks = scoring.sustained_fatigue_ticks(spark, sf001)
    episodes = scoring.fatigue_alert_episodes(spark, sf001)
    assert episodes.agg(F.sum("ticks")).first()[0] == ticks.count() or ticks.count() == 0
    for r in episodes.collect():
        assert r.ticks == (r.last_tick - r.first_tick).total_seconds() / 10 + 1
    report = scoring.session_fatigue_report(spark, sf001)
    per_session = {r.session_id: r["count"] for r in ticks.groupBy("session_id").count().collect()}
    for r in report.collect():
        assert 0 <= r.flagged_points <= r.scored_points
        assert r.firing_ticks == per_session.get(r.session_id, 0)


def test_history_index_holds_points_and_summaries(spark, sf001):
    idx = scoring.history_index(spark, sf001)
    n_points = scoring.live_fatigue_scoring(spark, sf001).count()
    n_summaries = summaries.session_summaries(spark, sf001).count()
    assert idx.count() == n_points + n_summaries
    assert idx.filter("event_type = 'session_summary'").count() == n_summaries


def test_history_store_backfill_is_idempotent(spark, sf001, tmp_folder):
    path = tmp_folder + "/history"
    scoring.write_history_store(spark, sf001, path, 0)
    scoring.write_history_store(spark, sf001, path, 0)
    stored = scoring.read_history_store(spark, path)
    direct = scoring.history_index(spark, sf001)
    assert stored.count() == direct.count()
    dates = spark.read.parquet(path + "/points").select("date").distinct().count()
    assert dates > 1
    assert stored.exceptAll(direct).count() == 0


def test_split_share_and_model_quality_on_ten_thousand_rows(spark, data_root):
    import os

    sf01 = os.path.join(data_root, "sf0.1")
    clean = model.training_rows_clean(spark, sf01).count()
    assert clean >= 10_000
    trained = model.train_fatigue_model(spark, sf01).first()
    assert trained.train_rows + trained.holdout_rows == clean
    assert abs(trained.holdout_rows / clean - 0.3) <= 0.01
    assert trained.rmse <= 8.0 and trained.mae <= 6.5 and trained.r2 >= 0.6
    assert trained.threshold == model.fatigue_threshold(spark, sf01).first()[0]
    importances = {r.feature: r.importance for r in model.feature_importances(spark, sf01).collect()}
    assert max(importances, key=importances.get) == "distance"
