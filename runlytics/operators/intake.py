"""Raw intake bodies: decode, route, rename and type.

The intake receives one JSON body per event. A body is routed by its ``stream_type`` tag
(exact text): ``weather`` to the weather topic, ``airquality`` to the air topic, anything
else, including a missing tag or a body that is not a JSON object, to the point topic.

Point bodies use short names (``lat``, ``lon``, ``ele``, ``time``, ``hr``, ``cad``,
``dist``), weather bodies may use ``time``, ``temp`` and ``hum``. A short name that is present
counts before the long one, also with a null value. Other types rename nothing, so an air reading
keeps its ``time``. Values arrive as JSON numbers or numeric text; heart rate, cadence and AQI
truncate toward zero and anything else reads as null.

Bodies are parsed once per row with ``from_json`` against a fixed all-text schema. Bodies that are
not one JSON object are told apart there and quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runlytics.schemas import WIRE_BODY_FIELDS

WEATHER_TYPE = "weather"
AIR_TYPE = "airquality"
POINT_TYPE = "strava"
# Output topics of the intake router.
WEATHER_TOPIC = "weatherdata"
AIR_TOPIC = "airquality"
POINT_TOPIC = "running-live-data"

_PARSE_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType()) for n in WIRE_BODY_FIELDS]))
_NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"

INGESTED_COLUMNS = [
    "received_at",
    "topic",
    "stream_type",
    "session_id",
    "timestamp",
    "time",
    "ingestion_timestamp",
    "latitude",
    "longitude",
    "elevation",
    "heart_rate",
    "cadence",
    "distance",
    "temperature",
    "humidity",
    "aqi",
]
# The types of the routed rows, as topics carry them in JSON.
ROUTED_FIELDS = (
    "stream_type string, session_id string, timestamp string, time string, ingestion_timestamp string, "
    "latitude double, longitude double, elevation double, heart_rate int, cadence int, distance double, "
    "temperature double, humidity double, aqi int"
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_bodies(wire: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse each body once; adds the struct ``j`` and the flag ``is_object``.

    A body is read as the first of two array elements. Text after its object then either breaks
    the array or changes the number of elements, while the parser ignores text after a bare object.
    """
    body = F.col(body_col)
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), _PARSE_SCHEMA, _STRICT)
    whole = (F.size(parsed) == 2) & body.rlike(r"\}\s*$")
    decoded = wire.withColumn("j", F.when(whole, F.get(parsed, F.lit(0))))
    return decoded.withColumn("is_object", F.col("j").isNotNull())


def topic_of(stream_type: Column, is_object: Column) -> Column:
    """Output topic for a body's type tag; exact, case-sensitive matches only."""
    return (
        F.when(is_object & (stream_type == WEATHER_TYPE), F.lit(WEATHER_TOPIC))
        .when(is_object & (stream_type == AIR_TYPE), F.lit(AIR_TOPIC))
        .otherwise(F.lit(POINT_TOPIC))
    )


def route_bodies(wire: DataFrame) -> DataFrame:
    """Every body with its topic; non-objects go to the point topic unchanged."""
    decoded = decode_bodies(wire)
    return decoded.select(
        "received_at", "body", topic_of(F.col("j.stream_type"), F.col("is_object")).alias("topic")
    )


def to_double(text: Column) -> Column:
    """JSON number or numeric text to double; other text gives null."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def to_truncated_int(text: Column) -> Column:
    """JSON number or numeric text truncated toward zero; other text gives null."""
    return to_double(text).try_cast("int")


def normalize_events(decoded: DataFrame, body_col: str = "body") -> DataFrame:
    """Typed, renamed rows of the JSON-object bodies, each with its topic."""
    def j(name: str) -> Column:
        return F.col(f"j.{name}")

    st = j("stream_type")
    is_point = st == POINT_TYPE
    is_weather = st == WEATHER_TYPE

    def renamed(short: str, long: str, when: Column) -> Column:
        # Only a body with a long name and no value under the short one is searched for its keys.
        is_null = j(long).isNotNull() & F.array_contains(F.json_object_keys(body_col), short)
        return F.when(when & (j(short).isNotNull() | is_null), j(short)).otherwise(j(long))

    objects = decoded.filter(F.col("is_object"))
    return objects.select(
        "received_at",
        topic_of(st, F.lit(True)).alias("topic"),
        st.alias("stream_type"),
        j("session_id").alias("session_id"),
        renamed("time", "timestamp", is_point | is_weather).alias("timestamp"),
        F.when(is_point | is_weather, None).otherwise(j("time")).alias("time"),
        j("ingestion_timestamp").alias("ingestion_timestamp"),
        to_double(renamed("lat", "latitude", is_point)).alias("latitude"),
        to_double(renamed("lon", "longitude", is_point)).alias("longitude"),
        to_double(renamed("ele", "elevation", is_point)).alias("elevation"),
        to_truncated_int(renamed("hr", "heart_rate", is_point)).alias("heart_rate"),
        to_truncated_int(renamed("cad", "cadence", is_point)).alias("cadence"),
        to_double(renamed("dist", "distance", is_point)).alias("distance"),
        to_double(renamed("temp", "temperature", is_weather)).alias("temperature"),
        to_double(renamed("hum", "humidity", is_weather)).alias("humidity"),
        to_truncated_int(j("aqi")).alias("aqi"),
    )


def ingest(wire: DataFrame) -> DataFrame:
    """Raw bodies to typed, renamed, routed telemetry rows (non-objects give no row)."""
    return normalize_events(decode_bodies(wire))


def quarantine(decoded: DataFrame) -> DataFrame:
    """Bodies that are not JSON objects, with the time they were received."""
    return decoded.filter(~F.col("is_object")).select("received_at", "body")


def points_from_ingested(ingested: DataFrame) -> DataFrame:
    """Rows of the point topic in the decoded point layout."""
    return ingested.filter(F.col("topic") == POINT_TOPIC).select(
        "latitude",
        "longitude",
        "elevation",
        "timestamp",
        "session_id",
        "ingestion_timestamp",
        "heart_rate",
        "cadence",
        "distance",
    )


def topic_messages(ingested: DataFrame) -> DataFrame:
    """Each routed row as a JSON message with its topic and arrival time, for a topic sink."""
    payload = [c for c in INGESTED_COLUMNS if c not in ("topic", "received_at")]
    return ingested.select(
        "topic",
        F.col("session_id").alias("key"),
        F.to_json(F.struct(*payload)).alias("value"),
        "received_at",
    )


def weather_from_ingested(ingested: DataFrame) -> DataFrame:
    """Rows of the weather topic in the decoded weather layout."""
    return ingested.filter(F.col("topic") == WEATHER_TOPIC).select(
        "stream_type", "session_id", "timestamp", "temperature", "humidity"
    )


def air_from_ingested(ingested: DataFrame) -> DataFrame:
    """Rows of the air topic in the decoded air layout."""
    return ingested.filter(F.col("topic") == AIR_TOPIC).select(
        "stream_type", "session_id", "time", F.col("aqi").cast("double").alias("aqi")
    )


def merge_channels(points: DataFrame, weather: DataFrame, air: DataFrame) -> DataFrame:
    """Points, weather readings and air readings in one tagged channel."""
    def d(type_name: str) -> Column:
        return F.lit(None).cast(type_name)

    p = points.select(
        F.lit(POINT_TYPE).alias("stream_type"),
        "session_id",
        F.col("timestamp").alias("time"),
        "latitude",
        "longitude",
        "elevation",
        "heart_rate",
        "cadence",
        "distance",
        "ingestion_timestamp",
        d("double").alias("temperature"),
        d("double").alias("humidity"),
        d("double").alias("aqi"),
    )
    w = weather.select(
        "stream_type",
        "session_id",
        F.col("timestamp").alias("time"),
        "temperature",
        "humidity",
    )
    a = air.select("stream_type", "session_id", "time", F.col("aqi").cast("double").alias("aqi"))
    return p.unionByName(w, allowMissingColumns=True).unionByName(a, allowMissingColumns=True)
