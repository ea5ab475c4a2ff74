"""Thresholds per runner, and the choice between an old and a new model."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from runlytics.operators import model as m
from runlytics.plans import model
from runlytics.sources import tables


def test_no_training_task_holds_a_large_part_of_the_rows(spark):
    rows = spark.range(5000).coalesce(1)
    sizes = m.in_even_parts(rows, 500).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in sizes) == 5000 and max(row["count"] for row in sizes) <= 600
    assert m.in_even_parts(rows, 5000) is rows


def test_whole_keys_are_held_out(spark):
    for keys in (0, 1, 2, 3, 2000):
        rows = spark.range(keys * 3).select((F.col("id") % max(1, keys)).alias("run"))
        sides = defaultdict(set)
        for row in m.hold_out_keys(rows, "run").distinct().collect():
            sides[row.subset].add(row.run)
        assert not sides["train"] & sides["holdout"]
        assert len(sides["train"]) + len(sides["holdout"]) == keys
        assert keys == 0 or sides["train"]
        assert keys < 2 or sides["holdout"]
    assert 0.25 < len(sides["holdout"]) / 2000 < 0.35


def test_runner_thresholds_follow_from_held_out_runs(spark, sf001):
    found = {r.athlete_id: r for r in model.runner_fatigue_thresholds(spark, sf001).collect()}
    clean = tables.athlete_runs(spark, sf001).dropna()
    counts = clean.groupBy("athlete_id").agg(F.count_distinct("run_id").alias("runs"), F.count("*").alias("n"))
    assert {i: (r.runs, r.clean_rows) for i, r in found.items()} == {
        r.athlete_id: (r.runs, r.n) for r in counts.collect()
    }
    assert any(r.holdout_rows for r in found.values())
    for r in found.values():
        if r.holdout_rows:
            assert abs(r.threshold - r.rmse) <= 0.005 + 1e-9
        else:
            assert (r.rmse, r.threshold) == (None, 15.0)
    rows = sum(r.holdout_rows for r in found.values())
    error = math.sqrt(sum(r.holdout_rows * r.rmse**2 for r in found.values() if r.holdout_rows) / rows)
    assert error < 1.15 * clean.agg(F.stddev_pop("heart_rate")).first()[0]


def test_the_better_model_is_kept_for_the_live_pipeline(spark, sf001):
    found = {r.model: r for r in model.retrain_on_recorded_runs(spark, sf001).collect()}
    old, new = found["historical"], found["recorded"]
    assert old.holdout_rows == new.holdout_rows > 0
    assert old.kept is (old.rmse <= new.rmse) and new.kept is not old.kept
    live, trained = model.live_model(spark, sf001), model.saved_model(spark, sf001)
    assert (live.path == trained.path) is old.kept
    if new.kept:
        assert abs(live.threshold - new.rmse) <= 0.005 + 1e-9
        error = m.regression_metrics(m.predict(live.holdout, live.model)).first()
        assert math.isclose(error.rmse, new.rmse, rel_tol=1e-9)
