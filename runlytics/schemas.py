"""Schemas of the telemetry topics, payloads and outputs (all fields nullable, times UTC)."""

from __future__ import annotations

from pyspark.sql import types as T

# Point topic as decoded by the stream jobs.
POINT_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("ingestion_timestamp", T.StringType()),
        T.StructField("heart_rate", T.IntegerType()),
        T.StructField("cadence", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ]
)
POINT_COLUMNS = [f.name for f in POINT_SCHEMA.fields]

# Weather and air topics.
WEATHER_SCHEMA = T.StructType(
    [
        T.StructField("stream_type", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
    ]
)
AIR_SCHEMA = T.StructType(
    [
        T.StructField("stream_type", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("aqi", T.DoubleType()),
    ]
)

# Raw intake bodies before routing.
WIRE_SCHEMA = T.StructType(
    [T.StructField("received_at", T.TimestampType()), T.StructField("body", T.StringType())]
)

# Every field an intake body may carry, read as text so that numbers and numeric strings
# both survive until they are cast.
WIRE_BODY_FIELDS = [
    "stream_type",
    "session_id",
    "ingestion_timestamp",
    "time",
    "timestamp",
    "lat",
    "lon",
    "ele",
    "hr",
    "cad",
    "dist",
    "latitude",
    "longitude",
    "elevation",
    "heart_rate",
    "cadence",
    "distance",
    "temp",
    "hum",
    "temperature",
    "humidity",
    "aqi",
]
WIRE_BODY_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in WIRE_BODY_FIELDS])

# Activity list and per-activity payload of parallel arrays.
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("athlete_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("start_date", T.StringType()),
    ]
)


def _series(element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("data", T.ArrayType(element))])


ACTIVITY_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("time", _series(T.LongType())),
        T.StructField("latlng", _series(T.ArrayType(T.DoubleType()))),
        T.StructField("altitude", _series(T.DoubleType())),
        T.StructField("heartrate", _series(T.IntegerType())),
        T.StructField("cadence", _series(T.IntegerType())),
        T.StructField("distance", _series(T.DoubleType())),
    ]
)

# Hourly payloads per session and UTC day; array index = hour.
WEATHER_DAY_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField(
            "hourly",
            T.StructType(
                [
                    T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
                    T.StructField("relative_humidity_2m", T.ArrayType(T.DoubleType())),
                ]
            ),
        ),
    ]
)
AIR_DAY_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField(
            "hourly", T.StructType([T.StructField("european_aqi", T.ArrayType(T.DoubleType()))])
        ),
    ]
)

PLACE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]
)

# Training table of the expected-heart-rate model: six features and the label.
FEATURE_COLUMNS = ["cadence", "elevation", "distance", "temperature", "humidity", "aqi"]
LABEL_COLUMN = "heart_rate"
TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("cadence", T.IntegerType()),
        T.StructField("elevation", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("aqi", T.IntegerType()),
        T.StructField("heart_rate", T.IntegerType()),
    ]
)

# Columns that scoring adds to a clean point.
SCORED_COLUMNS = POINT_COLUMNS + [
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

SUMMARY_COLUMNS = [
    "session_id",
    "avg_hr",
    "avg_cadence",
    "points_count",
    "timestamp",
    "event_type",
    "session_status",
    "document_id",
]
