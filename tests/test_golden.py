"""Small hand-built cases with known answers, one or more per operator."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from runlytics.functions.time import event_time, summary_time_text
from runlytics.operators import environment as env
from runlytics.operators import fatigue
from runlytics.operators import history as hist
from runlytics.operators import intake
from runlytics.operators import model as m
from runlytics.operators import summaries as summ
from runlytics.operators.cleaning import clean_points, with_event_time
from runlytics.schemas import (
    ACTIVITY_STREAM_SCHEMA,
    AIR_SCHEMA,
    POINT_SCHEMA,
    WEATHER_SCHEMA,
)

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC).replace(tzinfo=None)


def points(spark, rows):
    """Rows of (timestamp text, session, heart rate, cadence) with a valid position."""
    data = [
        (37.5, 15.0, 10.0, t, s, t, hr, cad, 1.0)
        for (t, s, hr, cad) in rows
    ]
    return spark.createDataFrame(data, POINT_SCHEMA)


def test_event_time_accepts_only_iso_instants(spark):
    texts = [
        ("2026-01-01T10:00:00Z", ts("2026-01-01T10:00:00Z")),
        ("2026-01-01T10:00:00.123456+00:00", ts("2026-01-01T10:00:00.123456+00:00")),
        ("2026-01-01T12:00:00+02:00", ts("2026-01-01T10:00:00Z")),
        ("2026-01-01", None),
        ("1760250000", None),
        ("01/01/2026 10:00:00", None),
        ("2026-02-30T10:00:00Z", None),
        ("", None),
        ("n/a", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(event_time("t")).collect()]
    assert got == [want for _, want in texts]


def test_summary_counts_rows_without_heart_rate_or_time(spark):
    pts = points(
        spark,
        [("2026-01-01T10:00:00Z", "s", None, None), ("garbage", "s", 120, 160), (None, None, 99, 1)],
    )
    s = summ.summary_documents(summ.session_summary(with_event_time(pts))).collect()
    assert len(s) == 1
    assert (s[0].points_count, s[0].avg_hr, s[0].avg_cadence) == (2, 120.0, 160.0)


def test_scoring_is_strict_and_falls_back_without_model(spark):
    rows = [(155, 140.0), (156, 140.0), (120, 140.0)]
    df = spark.createDataFrame(rows, "heart_rate int, prediction double").withColumn(
        "fatigue_threshold", F.lit(15.0)
    )
    got = fatigue.score_fatigue(df).orderBy("heart_rate").collect()
    assert [(r.heart_rate, r.fatigue_delta, r.fatigue_margin, r.fatigue_alert, r.fatigue_alert_value) for r in got] == [
        (120, -20.0, -35.0, False, 0),
        (155, 15.0, 0.0, False, 0),
        (156, 16.0, 1.0, True, 1),
    ]
    no_model = m.predict(spark.createDataFrame([(190,)], "heart_rate int"), None)
    scored = fatigue.score_fatigue(no_model.withColumn("fatigue_threshold", F.lit(15.0))).first()
    assert (scored.expected_hr, scored.fatigue_delta, scored.fatigue_margin, scored.fatigue_alert) == (
        190.0, 0.0, -15.0, False,
    )


def test_clean_points_fills_optional_measures(spark):
    raw = spark.createDataFrame(
        [
            (1.0, 2.0, None, "t", "s", "i", 150, None, None),
            (1.0, 2.0, 5.0, "t", "s", "i", None, 10, 3.0),
            (0.0, 0.0, 5.0, "bad time", "s", "i", 0, 10, 3.0),
        ],
        POINT_SCHEMA,
    )
    got = sorted(clean_points(raw).collect(), key=lambda r: r.heart_rate)
    assert len(got) == 2
    assert (got[0].heart_rate, got[0].timestamp) == (0, "bad time")
    assert (got[1].cadence, got[1].elevation, got[1].distance) == (0, 0.0, 0.0)


def test_intake_casts_and_routes(spark):
    # Bodies made up for the test: numeric text, a fraction, junk text, bad JSON.
    bodies = [
        '{"stream_type": "strava", "hr": "150", "cad": 171.9, "lat": "37.5", "time": "t1", "session_id": "s"}',
        '{"stream_type": "strava", "hr": "n/a", "session_id": "s"}',
        '{"stream_type": "airquality", "aqi": 42.7, "time": "t2"}',
        '{"stream_type": "weather", "temp": 19.5, "hum": "60", "time": "t3"}',
        '{"stream_type": "Weather", "temperature": 1.0}',
        '{"stream_type": "other", "lat": 1.0, "latitude": 2.0}',
        '{"lat": 1.0}',
        '{"stream_type": "strava", "hr": null, "heart_rate": 150, "cadence": 80}',
        '{"stream_type": "strava", "lat": 37.',
        "",
    ]
    wire = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), b) for b in bodies], "received_at timestamp, body string"
    )
    routed = [r.topic for r in intake.route_bodies(wire).collect()]
    assert routed == [
        "running-live-data", "running-live-data", "airquality", "weatherdata",
        "running-live-data", "running-live-data", "running-live-data",
        "running-live-data", "running-live-data", "running-live-data",
    ]
    rows = intake.ingest(wire).collect()
    assert len(rows) == 8
    assert (rows[0].heart_rate, rows[0].cadence, rows[0].latitude, rows[0].timestamp) == (150, 171, 37.5, "t1")
    assert rows[1].heart_rate is None
    assert (rows[2].aqi, rows[2].timestamp, rows[2].time) == (42, None, "t2")
    assert (rows[3].temperature, rows[3].humidity, rows[3].timestamp) == (19.5, 60.0, "t3")
    assert rows[4].temperature == 1.0
    assert rows[5].latitude == 2.0
    assert rows[6].latitude is None
    assert (rows[7].heart_rate, rows[7].cadence) == (None, 80)
    bad = intake.quarantine(intake.decode_bodies(wire)).collect()
    assert [r.body for r in bad] == ['{"stream_type": "strava", "lat": 37.', ""]


def _streams(spark, rows):
    return spark.createDataFrame(rows, ACTIVITY_STREAM_SCHEMA)


# The nine places of the original single-runner setup, longitude then latitude.
NINE_PLACES = [
    ("palermo", 13.3615, 38.1157),
    ("catania", 15.0873, 37.5079),
    ("messina", 15.5561, 38.1938),
    ("siracusa", 15.2866, 37.0755),
    ("trapani", 12.5372, 38.0176),
    ("agrigento", 13.5765, 37.3111),
    ("ragusa", 14.7324, 36.9276),
    ("caltanissetta", 14.0620, 37.4902),
    ("enna", 14.2818, 37.5674),
]


def test_environment_events_at_first_point_and_each_new_hour(spark):
    pts = points(
        spark,
        [
            ("2026-01-01T10:59:58Z", "s", 120, 150),
            ("2026-01-01T10:59:59Z", "s", 120, 150),
            ("2026-01-01T11:00:00Z", "s", 120, 150),
            ("2026-01-01T11:00:00Z", "s", 120, 150),
        ],
    )
    hourly = spark.createDataFrame(
        [], "session_id string, date date, hour int, hour_start timestamp, temperature double, humidity double, aqi double"
    )
    got = env.environment_events(with_event_time(pts), hourly).orderBy("event_time").collect()
    assert [r.event_time for r in got] == [ts("2026-01-01T10:59:58Z"), ts("2026-01-01T11:00:00Z")]
    assert (got[0].temperature, got[0].humidity, got[0].aqi) == (20.0, 50.0, 50.0)


def test_asof_environment_takes_last_reading_at_or_before(spark):
    pts = points(
        spark,
        [("2026-01-01T09:59:00Z", "s", 120, 150), ("2026-01-01T10:30:00Z", "s", 120, 150),
         ("2026-01-01T11:00:00Z", "s", 120, 150), ("2026-01-01T13:20:00Z", "s", 120, 150),
         ("2026-01-01T10:30:00Z", "other", 120, 150)],
    )
    weather = spark.createDataFrame(
        [("weather", "s", "2026-01-01T10:00:00Z", 18.0, 60.0),
         ("weather", "s", "2026-01-01T11:00:00Z", 22.0, 40.0),
         ("weather", "s", "2026-01-01T11:00:00Z", 21.0, 90.0),
         ("weather", "s", "2026-01-01T10:10:00Z", None, 10.0)],
        WEATHER_SCHEMA,
    )
    air = spark.createDataFrame([("airquality", "s", "2026-01-01T10:45:00Z", 33.9)], AIR_SCHEMA)
    got = env.with_environment_asof(with_event_time(clean_points(pts)), weather, air)
    rows = sorted((r.session_id, r.timestamp, r.temperature, r.humidity, r.aqi) for r in got.collect())
    assert rows == [
        ("other", "2026-01-01T10:30:00Z", 20.0, 50.0, 50),
        ("s", "2026-01-01T09:59:00Z", 20.0, 50.0, 50),
        ("s", "2026-01-01T10:30:00Z", 18.0, 60.0, 50),
        ("s", "2026-01-01T11:00:00Z", 22.0, 40.0, 33),
        ("s", "2026-01-01T13:20:00Z", 22.0, 40.0, 33),
    ]


def _flagged(spark, epochs, session="s"):
    rows = [(session, dt.datetime.fromtimestamp(e, UTC).replace(tzinfo=None), True) for e in epochs]
    return spark.createDataFrame(rows, "session_id string, ts timestamp, fatigue_alert boolean")


def test_alert_fires_only_above_eight_points(spark):
    base = 1_767_261_600  # 2026-01-01T10:00:00Z
    eight = _flagged(spark, [base + i for i in range(8)])
    nine = _flagged(spark, [base + i for i in range(9)], "t")
    quiet = spark.createDataFrame([("u", None, False)], "session_id string, ts timestamp, fatigue_alert boolean")
    scored = eight.unionByName(nine).unionByName(quiet)
    now = dt.datetime.fromtimestamp(base + 10, UTC)
    status = {r.session_id: (r.flagged_count, r.state, r.severity) for r in fatigue.alert_status(scored, now).collect()}
    assert status == {"s": (8, "OK", None), "t": (9, "firing", "critical"), "u": (0, "OK", None)}
    ticks = fatigue.sustained_ticks(fatigue.flagged_points(scored)).collect()
    assert [(r.session_id, r.tick, r.flagged_count) for r in ticks] == [
        ("t", dt.datetime.fromtimestamp(base + 10, UTC).replace(tzinfo=None), 9)
    ]


def test_ticks_follow_the_half_open_lookback(spark):
    base = 1_767_261_600
    epochs = [base + 0.5 * i for i in range(40)]  # 20 seconds of points, two per second
    got = fatigue.sustained_ticks(fatigue.flagged_points(_flagged(spark, epochs))).collect()
    brute = {}
    for tick in range(base - 20, base + 60, 10):
        n = sum(1 for e in epochs if tick - 15 <= e < tick)
        if n > 8:
            brute[tick] = n
    assert {int(r.tick.replace(tzinfo=UTC).timestamp()): r.flagged_count for r in got} == brute


def test_episodes_split_on_gaps(spark):
    base = 1_767_261_600
    ticks = spark.createDataFrame(
        [("s", dt.datetime.fromtimestamp(base + k, UTC).replace(tzinfo=None), c)
         for k, c in [(0, 9), (10, 12), (20, 10), (40, 9)]],
        "session_id string, tick timestamp, flagged_count bigint",
    )
    got = sorted((r.ticks, r.peak_count) for r in fatigue.alert_episodes(ticks).collect())
    assert got == [(1, 9), (3, 12)]


def test_history_buckets_and_means(spark):
    b0 = 20000 * hist.BUCKET_SECONDS
    rows = [
        ("a", 140.0, 150.0, dt.datetime.fromtimestamp(b0 + 10, UTC).replace(tzinfo=None)),
        ("b", 160.0, None, dt.datetime.fromtimestamp(b0 + 20, UTC).replace(tzinfo=None)),
        ("c", 170.0, 170.0, dt.datetime.fromtimestamp(b0 + hist.BUCKET_SECONDS + 5, UTC).replace(tzinfo=None)),
    ]
    s = spark.createDataFrame(rows, "session_id string, avg_hr double, avg_cadence double, last_ts timestamp")
    start = dt.datetime.fromtimestamp(b0, UTC)
    end = dt.datetime.fromtimestamp(b0 + 3 * hist.BUCKET_SECONDS, UTC)
    buckets = hist.history_buckets(spark, s, end=end, start=start).orderBy("bucket_start").collect()
    assert [(r.avg_hr, r.avg_cadence) for r in buckets] == [(150.0, 150.0), (170.0, 170.0), (None, None)]
    means = hist.history_means(hist.history_buckets(spark, s, end=end, start=start)).first()
    assert (means.avg_hr, means.avg_cadence, means.hr_band, means.cadence_band) == (160.0, 160.0, "yellow", "yellow")


def test_regression_metrics_and_threshold(spark):
    df = spark.createDataFrame([(140, 142.0), (150, 150.0), (160, 156.0)], "heart_rate int, prediction double")
    r = m.regression_metrics(df).first()
    assert math.isclose(r.rmse, math.sqrt(20 / 3))
    assert math.isclose(r.mae, 2.0)
    assert math.isclose(r.r2, 0.9)
    t = spark.range(1).select(m.calibrated_threshold(F.lit(r.rmse)), m.calibrated_threshold(F.lit(2.675))).first()
    assert (t[0], t[1]) == (2.58, 2.68)


def test_summary_time_text_truncates_milliseconds(spark):
    df = spark.createDataFrame([(ts("2026-01-01T10:00:30.123999Z"),)], "t timestamp")
    assert df.select(summary_time_text("t")).first()[0] == "2026-01-01T10:00:30.123Z"


@pytest.mark.parametrize("value,band", [(0.79, "red"), (0.8, "amber"), (1.19, "amber"), (1.2, "green"), (None, None)])
def test_efficiency_band_bounds(spark, value, band):
    from runlytics.functions.bands import efficiency_band

    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(efficiency_band("v")).first()[0] == band


def _ts_text(epoch: int) -> str:
    return dt.datetime.fromtimestamp(epoch, UTC).strftime("%Y-%m-%dT%H:%M:%S+00:00")


def test_session_list_stops_at_one_thousand(spark):
    t = ts("2026-01-20T10:00:00Z")
    rows = [(f"s{i:05d}", 140.0, 160.0, t) for i in range(1200)]
    s = spark.createDataFrame(rows, "session_id string, avg_hr double, avg_cadence double, last_ts timestamp")
    got = [r.session_id for r in hist.list_sessions(s).collect()]
    assert got == [f"s{i:05d}" for i in range(1000)]


def test_json_payload_readers_match_the_tables(spark, sf0001, tmp_folder):
    from runlytics.sources import tables

    acts = tables.activities(spark, sf0001)
    streams = tables.activity_streams(spark, sf0001)
    acts.write.json(tmp_folder + "/acts")
    streams.write.json(tmp_folder + "/streams")
    got_acts, got_streams = tables.read_activities_json(spark, tmp_folder + "/acts", tmp_folder + "/streams")
    assert got_acts.exceptAll(acts).count() == 0 and acts.exceptAll(got_acts).count() == 0
    assert got_streams.count() == streams.count()
    days = tables.weather_days(spark, sf0001)
    days.write.json(tmp_folder + "/days")
    assert tables.read_hourly_json(spark, tmp_folder + "/days", "weather").exceptAll(days).count() == 0
