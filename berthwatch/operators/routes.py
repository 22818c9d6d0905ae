"""Feed preparation: waypoint routes become timed reports for the report topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import haversine_m, round_metres
from berthwatch.functions.time import utc_text
from berthwatch.schema import REPORT_FIELDS


def assign_vessels(waypoints: DataFrame, plans: DataFrame) -> DataFrame:
    """Give each route its planned vessel id as MMSI; routes without a plan drop out.

    An inner equi-join on route: AQE broadcasts the plans when they are small.
    """
    p = plans.select("route", F.col("mmsi").cast("int").alias("MMSI"), "start_time", "duration_s")
    return waypoints.join(p, "route")


def report_columns(points: DataFrame) -> list:
    """All 17 report columns in schema order: those present kept, the others typed NULLs."""
    return [
        (F.col(n) if n in points.columns else F.lit(None)).cast(t).alias(n) for n, t in REPORT_FIELDS
    ]


def widen_to_reports(points: DataFrame) -> DataFrame:
    """The 17 report columns of ``points``, missing fields as typed NULLs."""
    return points.select(*report_columns(points))


def stamp_times(routed: DataFrame) -> DataFrame:
    """BaseDateTime for each point: its route's points spread evenly over the planned period.

    With n points on a route, point seq (from 0) is at start_time + floor(seq * duration_s *
    1e6 / n) microseconds, written yyyy-MM-dd'T'HH:mm:ss in UTC with the fraction dropped.
    n comes from a per-route count joined back (one small row per route), not a window over a
    whole route.
    """
    n = routed.groupBy("route").agg(F.count(F.lit(1)).alias("_n"))
    start_us = F.unix_micros(F.col("start_time").cast("timestamp"))
    # Integer division: exact where a double quotient could round an integer down by one.
    step_us = F.expr("(seq * CAST(duration_s AS BIGINT) * 1000000) div _n")
    ts = F.timestamp_micros(start_us + step_us)
    return routed.join(n, "route").withColumn("BaseDateTime", utc_text(ts)).drop("_n")


def route_lengths(waypoints: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per route file: valid points, rejected lines and the length along its waypoints (m).

    Consecutive waypoints are paired by an equi-join on (route, seq + 1), so even a very long
    route is summed in parallel.  Length is summed unrounded, then rounded to one decimal;
    routes with fewer than two points have length 0.
    """
    nxt = waypoints.select(
        "route", (F.col("seq") - 1).alias("seq"), F.col("LAT").alias("LAT2"), F.col("LON").alias("LON2")
    )
    legs = waypoints.join(nxt, ["route", "seq"]).select(
        "route", haversine_m("LAT", "LON", "LAT2", "LON2").alias("_leg")
    )
    length = legs.groupBy("route").agg(F.sum("_leg").alias("_len"))
    points = waypoints.groupBy("route").agg(F.count(F.lit(1)).alias("points"))
    bad = rejected.select(F.regexp_replace("file_name", r"\.csv$", "").alias("route")).groupBy(
        "route"
    ).agg(F.count(F.lit(1)).alias("rejected"))
    routes = points.join(bad, "route", "full")
    return routes.join(length, "route", "left").select(
        "route",
        F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce(round_metres("_len"), F.lit(0.0)).alias("length_m"),
    )
