"""Sliding-minute efficiency jobs over the point topic.

Windows are 60 seconds long every 30 seconds, aligned to the epoch; rows without a readable
event time are left out and nothing else is cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlytics.operators import efficiency as eff
from runlytics.operators import feeds
from runlytics.operators.cleaning import with_event_time
from runlytics.sources.tables import track_points


def _session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    points = with_event_time(track_points(spark, data_dir))
    return eff.efficiency_windows(points, keys=["session_id"])


def session_efficiency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency of each session in each sliding minute, with its colour band."""
    return eff.with_efficiency_band(_session_windows(spark, data_dir))


def global_efficiency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-minute efficiency over all sessions mixed, as a single-runner setup sees it."""
    points = with_event_time(track_points(spark, data_dir))
    return eff.with_efficiency_band(eff.efficiency_windows(points, keys=[]))


def session_band_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sliding minutes of each session fell in each efficiency band."""
    banded = session_efficiency_windows(spark, data_dir)
    return eff.band_overview(banded.filter("session_id IS NOT NULL"))


def latest_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's latest non-null efficiency factor and its colour (the live tile)."""
    windows = _session_windows(spark, data_dir).filter("session_id IS NOT NULL")
    return eff.latest_efficiency(windows)


def efficiency_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's newest 100 non-null efficiency values with their window bounds."""
    entries = feeds.non_null_efficiency(_session_windows(spark, data_dir))
    newest = feeds.keep_newest(
        entries, feeds.EFFICIENCY_FEED_SIZE, order=[F.col("window_start").desc()]
    )
    return newest.drop("newest_rank")


def cardiac_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each session's cadence per heartbeat falls from its first half to its second."""
    return eff.cardiac_drift(with_event_time(track_points(spark, data_dir)))
