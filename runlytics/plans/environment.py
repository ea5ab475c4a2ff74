"""Environment jobs: current state, as-of and hourly enrichment of clean points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlytics.operators import environment as env
from runlytics.operators.cleaning import clean_points, with_event_time
from runlytics.schemas import POINT_COLUMNS
from runlytics.sources import tables

ENRICHED_COLUMNS = POINT_COLUMNS + env.ENVIRONMENT_COLUMNS


def current_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest weather and air reading of each session, the state used for scoring."""
    return env.latest_environment(
        tables.weather_events(spark, data_dir), tables.air_events(spark, data_dir)
    )


def clean_points_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_event_time(clean_points(tables.track_points(spark, data_dir)))


def points_with_current_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point with its session's current environment, or the defaults."""
    points = clean_points(tables.track_points(spark, data_dir))
    return env.with_current_environment(points, current_environment(spark, data_dir)).select(
        *ENRICHED_COLUMNS
    )


def asof_enriched_points(
    spark: SparkSession, data_dir: str, points: DataFrame | None = None
) -> DataFrame:
    """Clean points (all, or those in ``points``) with the environment last reported at or
    before their time, and ``ts``."""
    return env.with_environment_asof(
        clean_points_with_time(spark, data_dir) if points is None else points,
        tables.weather_events(spark, data_dir),
        tables.air_events(spark, data_dir),
    )


def environment_asof_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point with the weather and air quality last reported for its session at
    its own time."""
    return asof_enriched_points(spark, data_dir).select(*ENRICHED_COLUMNS)


def hourly_environment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hourly weather and air payloads as one row per session, day and hour."""
    return env.hourly_rows(tables.weather_days(spark, data_dir), tables.air_days(spark, data_dir))


def hourly_environment_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean point with the hourly values of its session, UTC date and hour."""
    return env.with_hourly_environment(
        clean_points_with_time(spark, data_dir), hourly_environment_rows(spark, data_dir)
    ).select(*ENRICHED_COLUMNS)


def replay_environment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather and one air reading per session at its first point and each new hour."""
    points = with_event_time(tables.track_points(spark, data_dir))
    return env.environment_events(points, hourly_environment_rows(spark, data_dir))


def environment_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather and air JSON bodies a replay posts for each environment event."""
    return env.environment_event_bodies(replay_environment_events(spark, data_dir))
