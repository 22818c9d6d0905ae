"""Collision warning: vessels that will pass close to each other if they keep speed and course.

Comparing all vessels of a minute with each other would not scale, and neither would a search around
where they are now, since they may meet kilometres away.  In the time ahead a vessel sweeps a strip of
sea, and is entered in the cells that the strip touches.  Two vessels that meet share the cell in which
they meet.  Most vessels lie still or sail less than a cell, so they are entered once or twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import EARTH_RADIUS_M, short_way, valid_position
from berthwatch.functions.time import parse_event_time

KNOT = 1852 / 3600
# SOG and COG from here on mean "not available".
NO_SPEED, NO_COURSE = 102.3, 360.0
# Height of a cell in degrees of latitude, about four kilometres.
CELL_DEG = 0.04
# Added to every strip so that rounding loses no meeting.
_MARGIN_DEG = 1e-9
_DEG_PER_M = math.degrees(1 / EARTH_RADIUS_M)


def moving_vessels(reports: DataFrame, max_age_s: int = 180) -> DataFrame:
    """minute, MMSI, LAT, LON, age (seconds) and speed north and east, from each vessel's latest report.

    At every full minute (as minutes since 1970) the latest report counts that is less than
    ``max_age_s`` old and has a valid position, speed and course.  A vessel with several different
    ones at that time is left out.
    """
    usable = (
        F.col("MMSI").isNotNull() & valid_position()
        & (F.col("SOG") >= 0) & (F.col("SOG") < NO_SPEED) & (F.col("COG") >= 0) & (F.col("COG") < NO_COURSE)
    )
    state = F.struct("LAT", "LON", "SOG", "COG")
    timed = reports.where(usable).select("MMSI", F.unix_seconds(parse_event_time("BaseDateTime")).alias("t"), state.alias("state"))
    minutes = F.sequence(F.ceil(F.col("t") / 60), F.ceil((F.col("t") + max_age_s) / 60) - 1)
    # Both find the latest time; the states then are the largest and the smallest of that time.
    latest = (
        timed.where("t IS NOT NULL").select("MMSI", "t", "state", F.explode(minutes).alias("minute"))
        .groupBy("minute", "MMSI")
        .agg(F.max(F.struct("t", "state")).alias("last"), F.min(F.struct(-F.col("t"), "state")).alias("other"))
        .where(F.col("last.state") == F.col("other.state"))
    )
    speed, course = F.col("last.state.SOG") * KNOT, F.radians("last.state.COG")
    return latest.select(
        "minute", "MMSI", "last.state.LAT", "last.state.LON", (F.col("minute") * 60 - F.col("last.t")).alias("age"),
        (speed * F.cos(course)).alias("north"), (speed * F.sin(course)).alias("east"),
    )


def _columns_in_band(band: Column) -> Column:
    """How many cells make up a band around the globe, so that they are about as wide as high."""
    around = F.cos(F.radians((band + 0.5) * CELL_DEG)) * (360 / CELL_DEG)
    return F.greatest(F.floor(around), F.lit(1))


def _column(lon: Column, band: Column) -> Column:
    return F.floor((lon + 180) / 360 * _columns_in_band(band))


def _swept_cells(vessels: DataFrame, meters: float, ahead_s: int, max_age_s: int) -> DataFrame:
    """Every vessel once per band and cell that it comes within ``meters`` of."""
    times = [F.col("age"), F.col("age") + ahead_s]
    # Lengths in longitude are taken at the mean latitude of two vessels, which is at most so far off.
    off = math.degrees((2 * NO_SPEED * KNOT * (ahead_s + max_age_s) + meters) / EARTH_RADIUS_M) / 2
    away = F.abs("LAT")
    narrow = F.greatest(F.cos(F.radians(F.least(away + off, F.lit(90.0)))), F.lit(1e-6))
    wide = F.cos(F.radians(F.greatest(away - off, F.lit(0.0))))
    lats = [F.col("LAT") + F.col("north") * t * _DEG_PER_M for t in times]
    lons = [F.col("LON") + F.col("east") * t * _DEG_PER_M / c for t in times for c in (narrow, wide)]
    tall = meters * _DEG_PER_M + _MARGIN_DEG
    broad = F.lit(meters * _DEG_PER_M) / narrow + _MARGIN_DEG
    strips = vessels.select(
        *vessels.columns,
        (F.least(*lons) - broad).alias("west"), (F.greatest(*lons) + broad).alias("east_end"),
        F.explode(F.sequence(F.floor((F.least(*lats) - tall) / CELL_DEG), F.floor((F.greatest(*lats) + tall) / CELL_DEG))).alias("band"),
    )
    around, first = _columns_in_band(F.col("band")), _column(F.col("west"), F.col("band"))
    last = F.least(_column(F.col("east_end"), F.col("band")), first + around - 1)
    return strips.select(
        *vessels.columns, "band", around.alias("around"), F.explode(F.sequence(first, last)).alias("column")
    ).select(*vessels.columns, "band", F.pmod("column", "around").alias("column"))


def collision_forecast(reports: DataFrame, meters: float = 200.0, ahead_s: int = 600, max_age_s: int = 180) -> DataFrame:
    """Pairs of vessels that will come closer than ``meters`` within ``ahead_s`` seconds, at each minute.

    Every vessel moves on from its latest report, at most ``max_age_s`` old, with its speed and
    course.  Pairs that are already so close at the minute are not forecast.
    """
    vessels = moving_vessels(reports, max_age_s)
    moving = vessels.where("north <> 0 OR east <> 0")
    a = _swept_cells(moving, 0.0, ahead_s, max_age_s)
    b = _swept_cells(vessels, meters, ahead_s, max_age_s)
    keys = ["minute", "band", "column"]
    a = a.select(*keys, *[F.col(c).alias(f"{c}_a") for c in vessels.columns if c != "minute"])
    b = b.select(*keys, *[F.col(c).alias(f"{c}_b") for c in vessels.columns if c != "minute"])
    # Two moving vessels find each other once; one that lies still is only found.
    once = (F.col("MMSI_a") < F.col("MMSI_b")) | ((F.col("MMSI_a") != F.col("MMSI_b")) & (F.col("north_b") == 0) & (F.col("east_b") == 0))
    # The strips multiply the rows, which the planner cannot foresee, so it must not broadcast a side.
    met = a.join(b.hint("merge"), keys).where(once)

    flat = F.cos(F.radians((F.col("LAT_a") + F.col("LAT_b")) / 2))
    x = F.radians(short_way(F.col("LON_b") - F.col("LON_a"))) * flat * EARTH_RADIUS_M + F.col("east_b") * F.col("age_b") - F.col("east_a") * F.col("age_a")
    y = F.radians(F.col("LAT_b") - F.col("LAT_a")) * EARTH_RADIUS_M + F.col("north_b") * F.col("age_b") - F.col("north_a") * F.col("age_a")
    apart = met.select(
        *keys, "MMSI_a", "MMSI_b", "LAT_a", "LON_a", "age_a", "north_a", "east_a", flat.alias("flat"), x.alias("x"), y.alias("y"),
        (F.col("east_b") - F.col("east_a")).alias("dx"), (F.col("north_b") - F.col("north_a")).alias("dy"),
    )
    speed2 = F.expr("dx * dx + dy * dy")
    soonest = F.when(speed2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(float(ahead_s)), -F.expr("x * dx + y * dy") / speed2))).otherwise(0.0)
    closest = apart.withColumn("soon", soonest).withColumn("least", F.expr("sqrt(pow(x + soon * dx, 2) + pow(y + soon * dy, 2))"))
    near = closest.where((F.sqrt(F.expr("x * x + y * y")) >= meters) & (F.col("least") < meters))
    # Strips may share several cells.  The one where vessel a is at the closest moment counts.
    moved = F.col("age_a") + F.col("soon")
    lat = F.col("LAT_a") + F.col("north_a") * moved * _DEG_PER_M
    lon = F.col("LON_a") + F.col("east_a") * moved * _DEG_PER_M / F.col("flat")
    here = (
        (F.col("band") == F.floor(lat / CELL_DEG))
        & (F.col("column") == F.pmod(_column(lon, F.col("band")), _columns_in_band(F.col("band"))))
    )
    return near.where(here).select(
        F.timestamp_seconds(F.col("minute") * 60).alias("minute"),
        F.least("MMSI_a", "MMSI_b").alias("vessel_a"),
        F.greatest("MMSI_a", "MMSI_b").alias("vessel_b"),
        F.round("soon", 1).alias("closest_in_s"),
        F.round("least", 1).alias("distance_m"),
    )
