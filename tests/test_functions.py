"""Distance, time and point functions on boundary values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from berthwatch.functions import (
    equirectangular_m,
    haversine_m,
    minute_gap,
    parse_event_time,
    round_metres,
    utc_text,
    wkt_point,
)
from berthwatch.functions.geo import equirectangular_candidate_radius
from berthwatch.functions.time import max_gap_seconds

CASES = [
    ((0.0, 0.0, 0.0, 1.0), 111319.5),
    ((0.0, 0.0, 0.0, 180.0), 20037508.3),
    ((0.0, 179.9998, 0.0, -179.9998), 44.5),
    ((89.9998, 0.0, 89.9998, 180.0), 44.5),
    ((0.0, 0.0, 0.0, 0.0006285), 70.0),
    ((0.0, 0.0, 0.0, 0.000629), 70.0),
]


@pytest.mark.parametrize("points,expected", CASES)
def test_haversine_boundaries(spark, points, expected):
    df = spark.createDataFrame([points], "a double, b double, c double, d double")
    got = df.select(round_metres(haversine_m("a", "b", "c", "d"))).first()[0]
    assert got == expected


def test_haversine_strict_threshold_edges(spark):
    df = spark.createDataFrame([(0.0006285,), (0.000629,)], "lon double")
    d = df.select(haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.col("lon")).alias("d"))
    inside, outside = [r.d for r in d.collect()]
    assert inside < 70.0 < outside


def test_haversine_null_and_nan(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0)], "lat double, lon double")
    got = df.select(haversine_m("lat", "lon", F.lit(0.0), F.lit(0.0)).alias("d")).collect()
    assert [r.d for r in got] == [None, None]


def test_equirectangular_crosses_antimeridian_short_way(spark):
    df = spark.createDataFrame([(0.0, 179.9998, 0.0, -179.9998)], "a double, b double, c double, d double")
    got = df.select(round_metres(equirectangular_m("a", "b", "c", "d"))).first()[0]
    assert got == 44.5


def test_equirectangular_bound_is_a_great_circle_radius():
    assert 100.0 <= equirectangular_candidate_radius(100.0) < 100.001


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-05-04T00:00:05", dt.datetime(2026, 5, 4, 0, 0, 5)),
        ("  2026-05-04T00:00:05\t", dt.datetime(2026, 5, 4, 0, 0, 5)),
        ("2026-05-04 00:00:05", dt.datetime(2026, 5, 4, 0, 0, 5)),
        ("2026-05-04 25:61:07", None),
        ("2026-02-30T00:00:00", None),
        ("2026-5-04T00:00:05", None),
        ("2026-05-04T00:00:05.5", None),
        ("junk", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_event_time("s").alias("t")).first().t
    assert got == expected


def test_parse_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2026-05-04T00:00:05",)], "s string")
        secs = df.select(F.unix_seconds(parse_event_time("s"))).first()[0]
        text = df.select(utc_text(parse_event_time("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == int(dt.datetime(2026, 5, 4, 0, 0, 5, tzinfo=dt.timezone.utc).timestamp())
    assert text == "2026-05-04T00:00:05"


def test_minute_gap_rounds_half_up(spark):
    df = spark.createDataFrame([("2026-05-04T00:00:00", "2026-05-04T00:29:29"), ("2026-05-04T00:00:00", "2026-05-04T00:29:30")], "a string, b string")
    got = [r[0] for r in df.select(minute_gap(parse_event_time("a"), parse_event_time("b"))).collect()]
    assert got == [29.0, 30.0]
    assert max_gap_seconds(30) == 1769 and max_gap_seconds(2) == 89


def test_wkt_point(spark):
    df = spark.createDataFrame([(179.6, -37.5), (None, 1.0)], "lon double, lat double")
    got = [r[0] for r in df.select(wkt_point("lon", "lat")).collect()]
    assert got == ["POINT(179.60000000 -37.50000000)", None]
