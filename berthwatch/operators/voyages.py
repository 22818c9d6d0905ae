"""Vessels on planned voyages: where they leave their route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import EARTH_RADIUS_M, short_way, valid_position
from berthwatch.operators.runs import numbered, runs
from berthwatch.operators.steps import usable_positions


def route_segments(waypoints: Column | str) -> Column:
    """The straight pieces between neighbouring usable waypoints, as structs ``a`` and ``b``.

    A single usable waypoint gives one piece without length, none an empty array.
    """
    usable = F.filter(waypoints, lambda w: w.isNotNull() & valid_position(w["LAT"], w["LON"]))
    n = F.size(usable)
    pairs = F.zip_with(usable, F.slice(usable, 2, F.greatest(n, F.lit(1))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.when(n == 1, F.transform(usable, lambda w: F.struct(w.alias("a"), w.alias("b")))).otherwise(
        F.filter(pairs, lambda s: s["b"].isNotNull())
    )


def offset_m(segments: Column | str, lat: Column | str = "LAT", lon: Column | str = "LON") -> Column:
    """Smallest distance in metres from a position to any of the segments, on a plane at its latitude."""
    lat, lon = (F.col(c) if isinstance(c, str) else c for c in (lat, lon))
    metres = EARTH_RADIUS_M

    def distance(s: Column) -> Column:
        x = F.radians(short_way(s["a"]["LON"] - lon)) * F.cos(F.radians(lat)) * metres
        y = F.radians(s["a"]["LAT"] - lat) * metres
        dx = F.radians(short_way(s["b"]["LON"] - s["a"]["LON"])) * F.cos(F.radians(lat)) * metres
        dy = F.radians(s["b"]["LAT"] - s["a"]["LAT"]) * metres
        length = dx * dx + dy * dy
        part = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(x * dx + y * dy) / length))).otherwise(0.0)
        return F.sqrt(F.pow(x + part * dx, 2) + F.pow(y + part * dy, 2))

    return F.array_min(F.transform(segments, distance))


def route_deviations(plans: DataFrame, reports: DataFrame, allowed_m: float = 1000.0) -> DataFrame:
    """Excursions: runs of reports of a voyage more than ``allowed_m`` away from its planned route.

    A voyage's reports are its vessel's from departure to arrival.  They are found by vessel and day,
    so a vessel with many voyages is not joined in one piece.
    """
    depart, arrive = F.unix_seconds("depart_time"), F.unix_seconds("arrive_time")
    planned = plans.select(
        "voyage_id", "MMSI", "depart_time", "arrive_time", route_segments("waypoints").alias("segments"),
        F.explode(F.sequence(F.floor(depart / 86400), F.floor(arrive / 86400))).alias("day"),
    ).where(F.size("segments") > 0)
    positions = usable_positions(reports).withColumn("day", F.floor(F.unix_seconds("event_time") / 86400))
    sailed = positions.join(planned, ["MMSI", "day"]).where(F.col("event_time").between(F.col("depart_time"), F.col("arrive_time")))
    track = numbered(sailed, "voyage_id")
    routes = plans.select("voyage_id", F.col("MMSI").alias("mmsi"), route_segments("waypoints").alias("segments"))
    away = track.join(routes, "voyage_id").withColumn("offset", offset_m("segments")).where(F.col("offset") > allowed_m)
    return runs(away, ["voyage_id", "mmsi"], "offset").withColumnRenamed("most", "max_offset_m")
