"""Inputs that real producers send now and then: odd bodies, far-off times, tied rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from runlytics.functions.time import event_time
from runlytics.operators import environment, intake, model

READING = "stream_type string, session_id string, {0} string, {1}"


def test_far_off_times_need_no_pieces_between_them(spark):
    times = ["2026-01-01T10:30:00Z", "2026-01-01T10:59:00Z", "9999-01-01T00:10:00Z", None]
    points = spark.createDataFrame([("s", t) for t in times], "session_id string, timestamp string")
    points = points.withColumn("ts", event_time("timestamp"))
    weather = spark.createDataFrame(
        [("weather", "s", "2026-01-01T10:45:00Z", 7.0, 60.0)],
        READING.format("timestamp", "temperature double, humidity double"),
    )
    air = spark.createDataFrame([], READING.format("time", "aqi double"))
    rows = environment.with_environment_asof(points, weather, air).collect()
    assert {r.timestamp: r.temperature for r in rows} == dict(zip(times, [20.0, 7.0, 7.0, 20.0], strict=True))
    hours = points.where("ts is not null").select("session_id", F.date_trunc("hour", "ts").alias("hour"))
    assert environment.environment_timeline(weather, air, hours.distinct()).count() == 3


@pytest.mark.parametrize(
    ("body", "is_object"),
    [
        ('{"hr": 1}', True),
        ('\n\t {"hr": 1}\r\n', True),
        ('{"hr": 1} more', False),
        ('{"hr": 1}, {"hr": 2}', False),
        ('{"hr": 1}]', False),
        ('{"stream_type":"weather"}] {}', False),
        ('{"hr": 1}, {}', False),
        ("{'hr': 1}", False),
        ('{"hr": NaN}', False),
        ("[1]", False),
        ("", False),
        (None, False),
    ],
)
def test_only_whole_json_objects_count(spark, body, is_object):
    wire = spark.createDataFrame([(body,)], "body string")
    assert intake.decode_bodies(wire).first()["is_object"] is is_object


def test_only_numbers_become_numbers(spark):
    texts = ["150", " 15.5 ", "-1e2", "150d", "NaN", "Infinity", "0x1F", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(intake.to_double(F.col("t")))
    assert [r[0] for r in rows.collect()] == [150.0, 15.5, -100.0, None, None, None, None, None]


def test_split_does_not_depend_on_partitioning(spark):
    columns = [(F.xxhash64("id", F.lit(c)) % 1000).cast("int").alias(c) for c in model.TRAINING_COLUMNS]
    rows = spark.range(20_000).select(*columns)
    splits = [
        model.split_rows(rows.repartition(n)).groupBy("subset").agg(F.count("*"), F.sum(F.xxhash64(*rows.columns) % 10**9))
        for n in (2, 7, 31)
    ]
    first, *others = [sorted(map(tuple, s.collect())) for s in splits]
    assert others == [first, first]
    assert abs(dict((s, n) for s, n, _ in first)["holdout"] / 20_000 - 0.3) < 0.001
