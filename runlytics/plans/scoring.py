"""Live fatigue scoring and the jobs that read scored points.

Scoring cleans the points, attaches the environment last reported for the session at the
point's time, predicts the expected heart rate and flags points whose heart rate exceeds it
by more than the calibrated threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlytics.operators import fatigue, feeds
from runlytics.operators import history as hist
from runlytics.operators import model as m
from runlytics.plans.environment import asof_enriched_points, clean_points_with_time
from runlytics.plans.model import fatigue_model
from runlytics.plans.summaries import session_summaries
from runlytics.schemas import SCORED_COLUMNS
from runlytics.sources import sinks
from runlytics.functions.bands import alert_label

ALERT_EVALUATION_TIME = "2025-10-12T09:00:00Z"


def score_points(enriched: DataFrame, model, threshold: float) -> DataFrame:
    """Predict and score enriched clean points; keeps the parsed event time ``ts``."""
    predicted = m.predict(enriched, model).withColumn(
        "fatigue_threshold", F.lit(float(threshold))
    )
    return fatigue.score_fatigue(predicted)


def scored_with_time(
    spark: SparkSession, data_dir: str, points: DataFrame | None = None
) -> DataFrame:
    """Score all clean points, or only those in ``points``."""
    fitted = fatigue_model(spark, data_dir)
    enriched = asof_enriched_points(spark, data_dir, points)
    return score_points(enriched, fitted.model, fitted.threshold)


def _session_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_points_with_time(spark, data_dir).filter(F.col("session_id").isNotNull())


def live_fatigue_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point scored against the learned expected heart rate."""
    return scored_with_time(spark, data_dir).select(*SCORED_COLUMNS)


def score_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring when no model exists: expected equals observed, so nothing fires."""
    scored = score_points(asof_enriched_points(spark, data_dir), None, fatigue.DEFAULT_THRESHOLD)
    return scored.select(*SCORED_COLUMNS)


def metrics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's newest 1000 heart-rate and fatigue entries."""
    newest = feeds.keep_newest(_session_points(spark, data_dir), feeds.METRICS_FEED_SIZE)
    return feeds.metrics_entries(scored_with_time(spark, data_dir, newest))


def heart_rate_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against expected heart rate: the first 500 metrics-feed entries, oldest first."""
    newest = feeds.keep_newest(_session_points(spark, data_dir), feeds.METRICS_FEED_SIZE)
    shown = feeds.oldest_first_rank(newest).filter(F.col("rank") <= feeds.HEART_RATE_PANEL_SIZE)
    return scored_with_time(spark, data_dir, shown).select(
        "session_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("heart_rate").alias("hr"),
        "expected_hr",
        "timestamp",
    )


def latest_alert_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's newest fatigue flag as the live label."""
    latest = feeds.latest_by_arrival(_session_points(spark, data_dir))
    return scored_with_time(spark, data_dir, latest).select(
        "session_id",
        "timestamp",
        "fatigue_delta",
        "fatigue_threshold",
        alert_label("fatigue_alert").alias("label"),
    )


def _ticks(scored: DataFrame) -> DataFrame:
    return fatigue.sustained_ticks(fatigue.flagged_points(scored))


def sustained_fatigue_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10-second tick at which a session had more than 8 flagged points in 15 s."""
    return _ticks(scored_with_time(spark, data_dir))


def alert_status_at(spark: SparkSession, data_dir: str, now: str = ALERT_EVALUATION_TIME):
    """The sustained-fatigue alert rule for every session at one moment."""
    moment, points = hist.parse_instant(now), _session_points(spark, data_dir)
    end = F.lit(moment).cast("timestamp")
    start = end - F.make_interval(secs=F.lit(fatigue.LOOKBACK_SECONDS))
    recent = scored_with_time(spark, data_dir, points.filter((F.col("ts") >= start) & (F.col("ts") < end)))
    # Sessions without a recent point count as well, with nothing flagged.
    sessions = points.select("session_id").distinct()
    rows = recent.select("session_id", "ts", "fatigue_alert").unionByName(sessions, allowMissingColumns=True)
    return fatigue.alert_status(rows, moment)


def fatigue_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When sustained fatigue started and stopped firing, per session."""
    return fatigue.alert_episodes(_ticks(scored_with_time(spark, data_dir)))


def session_fatigue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: scored and flagged points, peak delta and firing ticks."""
    return fatigue.fatigue_report(scored_with_time(spark, data_dir))


def history_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One history store of every scored point and every session summary."""
    points = live_fatigue_scoring(spark, data_dir)
    return hist.history(points, session_summaries(spark, data_dir)).select(*HISTORY_COLUMNS)


def write_history_store(spark: SparkSession, data_dir: str, path: str, run_id: int) -> None:
    """Backfill the history store: scored points appended under the run id and partitioned by
    UTC date, summaries recorded as a revision keyed by ``document_id``."""
    sinks.append_history(scored_with_time(spark, data_dir), f"{path}/points", run_id)
    sinks.upsert_revisions(session_summaries(spark, data_dir), f"{path}/summaries", run_id)


def read_history_store(spark: SparkSession, path: str) -> DataFrame:
    """The history store as one table: every stored point and the current summaries."""
    points = spark.read.parquet(f"{path}/points").drop("date", sinks.BATCH_COLUMN)
    summaries = sinks.latest_by_key(spark.read.parquet(f"{path}/summaries"), ["document_id"])
    return hist.history(points, summaries).select(*HISTORY_COLUMNS)


HISTORY_COLUMNS = [
    "session_id",
    "avg_hr",
    "avg_cadence",
    "points_count",
    "timestamp",
    "event_type",
    "session_status",
    "document_id",
    "latitude",
    "longitude",
    "elevation",
    "ingestion_timestamp",
    "heart_rate",
    "cadence",
    "distance",
    "temperature",
    "humidity",
    "aqi",
    "expected_hr",
    "fatigue_delta",
    "fatigue_margin",
    "fatigue_alert",
    "fatigue_alert_value",
    "fatigue_threshold",
]
