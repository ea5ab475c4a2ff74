"""Clean points and the live tracking feed with the panels that read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlytics.operators import feeds
from runlytics.operators.cleaning import clean_points as clean
from runlytics.schemas import POINT_COLUMNS
from runlytics.sources.tables import track_points


def clean_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoreable points with missing optional measures filled with zero."""
    return clean(track_points(spark, data_dir)).select(*POINT_COLUMNS)


def _tracking_newest(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    points = clean(track_points(spark, data_dir)).filter("session_id IS NOT NULL")
    return feeds.keep_newest(points, n)


def tracking_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's newest 1000 positions for the live route map."""
    kept = _tracking_newest(spark, data_dir, feeds.TRACKING_FEED_SIZE)
    return feeds.tracking_entries(kept)


def route_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tracking feed of each session in arrival order, rank 1 the oldest entry."""
    kept = _tracking_newest(spark, data_dir, feeds.TRACKING_FEED_SIZE)
    ranked = feeds.oldest_first_rank(kept)
    return ranked.select(
        "session_id", "rank", "latitude", "longitude", ranked["distance"].alias("dist"),
        "timestamp",
    )


def newest_tracking_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five newest tracking entries of each session, newest first."""
    kept = _tracking_newest(spark, data_dir, feeds.INSPECT_SIZE)
    return kept.select(
        "session_id",
        kept["newest_rank"].alias("rank"),
        "latitude",
        "longitude",
        kept["distance"].alias("dist"),
        "timestamp",
    )
