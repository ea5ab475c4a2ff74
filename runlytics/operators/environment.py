"""Weather and air-quality enrichment of points.

Three ways to attach an environment to a point:

- ``with_current_environment``: the latest reading of the session, whatever the point's time
  (what a live scorer sees).
- ``with_environment_asof``: the last reading of the session at or before the point's time.
- ``with_hourly_environment``: the hourly payload value for the point's UTC date and hour.

Missing values take the defaults temperature 20.0, humidity 50.0 and AQI 50, each on its own.

Scale notes. Readings arrive about once per session and hour, so reading tables are small
next to the points; points are never sorted per session. The as-of join turns the readings
into a timeline of non-overlapping pieces cut at UTC hour boundaries, so every point finds
its piece with an equi-join on (session, hour) and one range check. Adaptive execution
broadcasts the piece table when its measured size allows it and otherwise splits skewed
(session, hour) partitions of the points side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlytics.functions.time import day_and_hour, event_time, point_time_text, utc_hour_start

# Defaults used when a point has no environment value.
DEFAULT_TEMPERATURE = 20.0
DEFAULT_HUMIDITY = 50.0
DEFAULT_AQI = 50
HOURS_PER_DAY = 24
ENVIRONMENT_COLUMNS = ["temperature", "humidity", "aqi"]


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero; values outside the int range give null."""
    return value.try_cast("int")


def weather_readings(weather_events: DataFrame) -> DataFrame:
    """Weather rows with the parsed event time ``ts`` and a usable flag."""
    ts = event_time("timestamp")
    return weather_events.select(
        "session_id",
        ts.alias("ts"),
        "temperature",
        "humidity",
        (
            ts.isNotNull() & F.col("temperature").isNotNull() & F.col("humidity").isNotNull()
        ).alias("usable"),
    )


def air_readings(air_events: DataFrame) -> DataFrame:
    """Air rows with the parsed event time ``ts``, the AQI as given and a usable flag."""
    ts = event_time("time")
    return air_events.select(
        "session_id",
        ts.alias("ts"),
        F.col("aqi").alias("aqi_value"),
        (ts.isNotNull() & F.col("aqi").isNotNull()).alias("usable"),
    )


def _tagged_readings(weather_events: DataFrame, air_events: DataFrame) -> DataFrame:
    """Weather and air rows in one frame: ``w`` holds a usable weather reading as a struct
    (time, temperature, humidity), ``a`` a usable air reading (time, aqi); the other is null.
    """
    w = weather_readings(weather_events).select(
        "session_id",
        "ts",
        F.when(F.col("usable"), F.struct("ts", "temperature", "humidity")).alias("w"),
        F.lit(None).cast("struct<ts:timestamp,aqi_value:double>").alias("a"),
    )
    a = air_readings(air_events).select(
        "session_id",
        "ts",
        F.lit(None).cast("struct<ts:timestamp,temperature:double,humidity:double>").alias("w"),
        F.when(F.col("usable"), F.struct("ts", "aqi_value")).alias("a"),
    )
    return w.unionByName(a).filter(F.col("session_id").isNotNull())


def latest_environment(weather_events: DataFrame, air_events: DataFrame) -> DataFrame:
    """Latest usable weather and air reading per session (the environment state).

    Ties in time go to the greatest (temperature, humidity) pair or the greatest AQI. Every
    non-null session of either table gets a row; a kind without usable readings is null.
    One aggregate with a partial stage over both topics.
    """
    latest = _tagged_readings(weather_events, air_events).groupBy("session_id").agg(
        F.max("w").alias("w"), F.max("a").alias("a")
    )
    return latest.select(
        "session_id",
        F.col("w.temperature").alias("temperature"),
        F.col("w.humidity").alias("humidity"),
        F.col("w.ts").alias("weather_time"),
        truncate_to_int(F.col("a.aqi_value")).alias("aqi"),
        F.col("a.ts").alias("air_time"),
    )


def with_defaults(df: DataFrame) -> DataFrame:
    """Fill missing environment values with the defaults, each on its own."""
    return df.withColumns(
        {
            "temperature": F.coalesce(F.col("temperature"), F.lit(DEFAULT_TEMPERATURE)),
            "humidity": F.coalesce(F.col("humidity"), F.lit(DEFAULT_HUMIDITY)),
            "aqi": F.coalesce(F.col("aqi"), F.lit(DEFAULT_AQI)),
        }
    )


def with_current_environment(points: DataFrame, state: DataFrame) -> DataFrame:
    """Attach each session's current environment (or the defaults) to every point."""
    env = state.select("session_id", *ENVIRONMENT_COLUMNS)
    joined = points.join(env, "session_id", "left")
    return with_defaults(joined).select(*points.columns, *ENVIRONMENT_COLUMNS)


def environment_timeline(
    weather_events: DataFrame, air_events: DataFrame, hours: DataFrame
) -> DataFrame:
    """Per session, the environment in force from each reading, and from the start of each of
    ``hours`` (``session_id, hour``), until the next.

    Returns ``session_id, hour, from_ts, to_ts, temperature, humidity, aqi``; ``hour`` is the
    hour of ``from_ts``, and ``to_ts`` is null for the last piece. An hour in ``hours`` is
    covered by its own pieces alone, however far it lies from any other, so the number of
    pieces follows the readings and the occupied hours, not the time between them.
    """
    return _timeline_pieces(_tagged_readings(weather_events, air_events), hours)


def _timeline_pieces(readings: DataFrame, hours: DataFrame) -> DataFrame:
    changes = (
        readings.filter(F.col("w").isNotNull() | F.col("a").isNotNull())
        .select("session_id", "ts", "w", "a")
        .unionByName(hours.select("session_id", F.col("hour").alias("ts")), allowMissingColumns=True)
        .groupBy("session_id", "ts")
        .agg(
            F.max(F.struct("w.temperature", "w.humidity")).alias("w"),
            F.max("a.aqi_value").alias("a"),
        )
        .withColumn(
            "w", F.when(F.col("w.temperature").isNotNull(), F.col("w"))
        )
    )
    order = Window.partitionBy("session_id").orderBy("ts")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "session_id",
        F.col("ts").alias("from_ts"),
        F.lead("ts").over(order).alias("to_ts"),
        F.last("w", ignorenulls=True).over(upto).alias("w"),
        F.last("a", ignorenulls=True).over(upto).alias("a"),
    ).select(
        "session_id",
        utc_hour_start("from_ts").alias("hour"),
        "from_ts",
        "to_ts",
        F.col("w.temperature").alias("temperature"),
        F.col("w.humidity").alias("humidity"),
        truncate_to_int(F.col("a")).alias("aqi"),
    )


def with_environment_asof(
    points: DataFrame,
    weather_events: DataFrame,
    air_events: DataFrame,
    time_col: str = "ts",
) -> DataFrame:
    """Attach to every point the last weather and air reading of its session at or before
    its own time (a reading at the same time counts); defaults otherwise.

    ``points`` must carry the parsed event time in ``time_col``.
    """
    return _with_readings_asof(points, _tagged_readings(weather_events, air_events), time_col)


def _with_readings_asof(points: DataFrame, readings: DataFrame, time_col: str) -> DataFrame:
    hours = points.filter(F.col("session_id").isNotNull() & F.col(time_col).isNotNull()).select(
        "session_id", utc_hour_start(time_col).alias("hour")
    )
    pieces = _timeline_pieces(readings, hours.distinct())
    p = points.withColumn("_hour", utc_hour_start(time_col)).alias("p")
    e = pieces.alias("e")
    cond = (
        (F.col("p.session_id") == F.col("e.session_id"))
        & (F.col("p._hour") == F.col("e.hour"))
        & (F.col(f"p.{time_col}") >= F.col("e.from_ts"))
        & (F.col("e.to_ts").isNull() | (F.col(f"p.{time_col}") < F.col("e.to_ts")))
    )
    joined = p.join(e, cond, "left").select(
        *[F.col(f"p.{c}") for c in points.columns],
        *[F.col(f"e.{c}") for c in ENVIRONMENT_COLUMNS],
    )
    return with_defaults(joined)


def reading_timelines(weather_events: DataFrame, air_events: DataFrame) -> DataFrame:
    """Every usable reading of each session, as one array of weather (``w``) and one of air (``a``).

    Repeated readings count once. A session gets a row also without any usable reading.
    """
    return _tagged_readings(weather_events, air_events).groupBy("session_id").agg(
        F.collect_set("w").alias("w"), F.collect_set("a").alias("a")
    )


def merge_timelines(timelines: DataFrame) -> DataFrame:
    """One row per session from several with parts of its readings."""
    w, a = (timelines.select("session_id", F.explode_outer(kind).alias(kind)) for kind in ("w", "a"))
    return w.unionByName(a, allowMissingColumns=True).groupBy("session_id").agg(
        F.collect_set("w").alias("w"), F.collect_set("a").alias("a")
    )


def current_of_timelines(timelines: DataFrame) -> DataFrame:
    """The latest weather and air reading of each timeline; ties as in ``latest_environment``."""
    w, a = F.array_max("w"), F.array_max("a")
    return timelines.select(
        "session_id",
        w["temperature"].alias("temperature"),
        w["humidity"].alias("humidity"),
        w["ts"].alias("weather_time"),
        truncate_to_int(a["aqi_value"]).alias("aqi"),
        a["ts"].alias("air_time"),
    )


def with_environment_from_timelines(
    points: DataFrame, timelines: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Attach to every point the readings in force at its own time, as ``with_environment_asof``
    does, from timelines that are already at hand. ``points`` is read twice.

    Points never meet a whole timeline, so a session may have any number of readings.
    """
    w, a = (
        timelines.select("session_id", F.explode(kind).alias(kind)).withColumn("ts", F.col(f"{kind}.ts"))
        for kind in ("w", "a")
    )
    return _with_readings_asof(points, w.unionByName(a, allowMissingColumns=True), time_col)


def _array_hours(arrays: list[Column]) -> Column:
    """Hour indexes 0..23 that exist in any of the arrays (empty when all are null/empty)."""
    sizes = [F.coalesce(F.size(a), F.lit(0)) for a in arrays]
    longest = sizes[0] if len(sizes) == 1 else F.greatest(*sizes)
    n = F.least(longest, F.lit(HOURS_PER_DAY))
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def hourly_rows(weather_days: DataFrame, air_days: DataFrame) -> DataFrame:
    """One row per (session, UTC date, hour) present in either hourly payload.

    Several payload rows for one session and date give the largest non-null value; a short
    array or null element gives null. Indexes past 23 are ignored. Both payloads are
    exploded into one frame and combined with a single aggregate.
    """
    t = F.col("hourly.temperature_2m")
    h = F.col("hourly.relative_humidity_2m")
    q = F.col("hourly.european_aqi")
    hour = F.col("hour")
    weather = weather_days.select(
        "session_id", "date", t.alias("t"), h.alias("h"), F.explode(_array_hours([t, h])).alias("hour")
    ).select(
        "session_id",
        "date",
        "hour",
        F.get(F.col("t"), hour).alias("temperature"),
        F.get(F.col("h"), hour).alias("humidity"),
        F.lit(None).cast("double").alias("aqi"),
    )
    air = air_days.select(
        "session_id", "date", q.alias("q"), F.explode(_array_hours([q])).alias("hour")
    ).select(
        "session_id",
        "date",
        "hour",
        F.lit(None).cast("double").alias("temperature"),
        F.lit(None).cast("double").alias("humidity"),
        F.get(F.col("q"), hour).alias("aqi"),
    )
    both = weather.unionByName(air).groupBy("session_id", "date", "hour").agg(
        F.max("temperature").alias("temperature"),
        F.max("humidity").alias("humidity"),
        F.max("aqi").alias("aqi"),
    )
    day = F.try_to_date(F.col("date"), "yyyy-MM-dd")
    return both.select(
        "session_id",
        day.alias("date"),
        F.col("hour").cast("int").alias("hour"),
        F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 + F.col("hour") * 3600).alias(
            "hour_start"
        ),
        "temperature",
        "humidity",
        "aqi",
    )


def with_hourly_environment(
    points: DataFrame, hourly: DataFrame, time_col: str = "ts"
) -> DataFrame:
    """Attach the hourly values of the point's session, UTC date and hour; defaults
    otherwise, each on its own. AQI is truncated toward zero."""
    day, hour = day_and_hour(time_col)
    p = points.withColumns({"_date": day, "_hour": hour}).alias("p")
    hv = hourly.select(
        "session_id", "date", "hour", "temperature", "humidity",
        truncate_to_int(F.col("aqi")).alias("aqi"),
    ).alias("h")
    cond = (
        (F.col("p.session_id") == F.col("h.session_id"))
        & (F.col("p._date") == F.col("h.date"))
        & (F.col("p._hour") == F.col("h.hour"))
    )
    joined = p.join(hv, cond, "left").select(
        *[F.col(f"p.{c}") for c in points.columns],
        *[F.col(f"h.{c}") for c in ENVIRONMENT_COLUMNS],
    )
    return with_defaults(joined)


def environment_events(points: DataFrame, hourly: DataFrame, time_col: str = "ts") -> DataFrame:
    """One weather and air reading per session at its first point and each new UTC hour.

    In time order, the date and hour change exactly at the first point of each hour, so an
    event is the earliest point time per (session, hour): a partial aggregate, no sort.
    """
    due = (
        points.filter(F.col("session_id").isNotNull() & F.col(time_col).isNotNull())
        .groupBy("session_id", utc_hour_start(time_col).alias("hour_start"))
        .agg(F.min(time_col).alias("event_time"))
    )
    e = due.alias("e")
    hv = hourly.alias("h")
    cond = (
        (F.col("e.session_id") == F.col("h.session_id"))
        & (F.col("e.hour_start") == F.col("h.hour_start"))
    )
    joined = e.join(hv, cond, "left")
    return joined.select(
        F.col("e.session_id").alias("session_id"),
        "event_time",
        F.coalesce(F.col("h.temperature"), F.lit(DEFAULT_TEMPERATURE)).alias("temperature"),
        F.coalesce(F.col("h.humidity"), F.lit(DEFAULT_HUMIDITY)).alias("humidity"),
        F.coalesce(F.col("h.aqi"), F.lit(float(DEFAULT_AQI))).alias("aqi"),
    )


def environment_event_bodies(events: DataFrame) -> DataFrame:
    """Each replayed environment event as the weather and the air JSON body posted to the
    intake (two bodies per event), stamped with the event's time as ``+00:00`` text."""
    time_text = point_time_text("event_time")
    weather = events.select(
        "session_id",
        "event_time",
        F.lit("weather").alias("stream_type"),
        F.to_json(
            F.struct(
                F.lit("weather").alias("stream_type"),
                F.col("session_id"),
                time_text.alias("time"),
                F.col("temperature"),
                F.col("humidity"),
            )
        ).alias("body"),
    )
    air = events.select(
        "session_id",
        "event_time",
        F.lit("airquality").alias("stream_type"),
        F.to_json(
            F.struct(
                F.lit("airquality").alias("stream_type"),
                F.col("session_id"),
                time_text.alias("time"),
                F.col("aqi"),
            )
        ).alias("body"),
    )
    return weather.unionByName(air)
