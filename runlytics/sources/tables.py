"""Readers for the landed telemetry tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside one data folder. Readers
return lazy DataFrames, so filters and column selections of the jobs reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlytics.context import table_path, use_utc
from runlytics.schemas import (
    ACTIVITY_SCHEMA,
    ACTIVITY_STREAM_SCHEMA,
    AIR_DAY_SCHEMA,
    TRAINING_SCHEMA,
    WEATHER_DAY_SCHEMA,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of a data folder."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_points")


def weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_events")


def air_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_events")


def weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_days")


def air_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_days")


def wire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wire_events")


def activities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities")


def activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_days")


def athlete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "athlete_runs")


def activity_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_streams")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def historical_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "historical_runs")


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Training or holdout rows from CSV files with a header, in any order of columns.

    Empty fields and text that is no number read as null. Other columns are left out.
    """
    use_utc(spark)
    rows = spark.read.csv(path, header=True)
    return rows.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in TRAINING_SCHEMA.fields])


def read_activities_json(spark: SparkSession, list_path: str, payload_path: str):
    """Activity lists and array payloads landed as JSON by the activity-service fetcher.

    Returns ``(activities, activity_streams)`` with the same schemas as the Parquet tables;
    payload files carry the activity id next to the six ``{"data": [...]}`` series.
    """
    use_utc(spark)
    acts = spark.read.schema(ACTIVITY_SCHEMA).json(list_path)
    payloads = spark.read.schema(ACTIVITY_STREAM_SCHEMA).json(payload_path)
    return acts, payloads


def read_hourly_json(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Daily hourly payloads landed as JSON (``kind`` is ``weather`` or ``air``), one object
    per session and UTC day with the arrays under ``hourly``."""
    use_utc(spark)
    schema = WEATHER_DAY_SCHEMA if kind == "weather" else AIR_DAY_SCHEMA
    return spark.read.schema(schema).json(path)
