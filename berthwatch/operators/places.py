"""Places where vessels stop and gather, found as dense groups of stops (DBSCAN).

A quay holds thousands of stops within a few hundred metres, so stops are not compared one by one.
They are put into small cubes.  From the places of two cubes alone it mostly follows that all their
stops are near enough to each other, or that none are.  How many cubes there are depends on the area,
not on the number of reports.  Only where cubes leave the answer open are single stops compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwatch import session
from berthwatch.functions.geo import haversine_m, unit_sphere_xyz, valid_position
from berthwatch.operators.graph import connected_components

# Cubes along the search radius.
FINENESS = 15
# Room for rounding, and for the arc being longer than the chord.
_MARGIN_M = 0.001
_AXES = ("cx", "cy", "cz")
# More than the cubes from the earth's centre to its surface.
_HALF = 1 << 20


def _cube_id() -> Column:
    """One number for a cube; cubes must be at least 7 m wide for it to fit."""
    x, y, z = (F.col(c) + _HALF for c in _AXES)
    return F.shiftleft(x, 42).bitwiseOR(F.shiftleft(y, 21)).bitwiseOR(z)


def stops(reports: DataFrame, side_m: float, top_speed: float = 0.5) -> DataFrame:
    """Distinct MMSI, LAT and LON of vessels lying still, with their cube and place on the sphere."""
    still = F.col("MMSI").isNotNull() & valid_position() & F.col("SOG").between(0.0, top_speed)
    placed = reports.where(still).select("MMSI", "LAT", "LON").distinct()
    xyz = unit_sphere_xyz()
    with_cube = placed.select("*", *[a.alias(n) for a, n in zip(xyz, "xyz")], *[F.floor(a / side_m).alias(n) for a, n in zip(xyz, _AXES)])
    return with_cube.withColumn("cube", _cube_id())


def _neighbours(cubes: DataFrame, side_m: float, radius_m: float) -> DataFrame:
    """cube, other and ``sure`` for cubes that may hold stops within the radius of each other.

    ``sure`` tells that all their stops are.  Every cube is its own neighbour.
    """
    reach, block = int(radius_m / side_m) + 2, 2 * (int(radius_m / side_m) + 2)
    left, right = cubes, cubes.select(F.col("cube").alias("other"), *[F.col(c).alias(f"o{c}") for c in _AXES])
    for c in _AXES:
        left = left.withColumn(f"b{c}", F.explode(F.sequence(F.floor((F.col(c) - reach) / block), F.floor((F.col(c) + reach) / block))))
        right = right.withColumn(f"b{c}", F.floor(F.col(f"o{c}") / block))
    apart = [F.abs(F.col(c) - F.col(f"o{c}")) for c in _AXES]
    least = sum(F.pow(F.greatest(d - 1, F.lit(0)) * side_m, 2) for d in apart)
    most = sum(F.pow((d + 1) * side_m, 2) for d in apart)
    return (
        left.join(right.hint("merge"), [f"b{c}" for c in _AXES])
        .where(least <= (radius_m + _MARGIN_M) ** 2)
        .select("cube", "other", (most <= (radius_m - _MARGIN_M) ** 2).alias("sure"))
    )


def _dense(found: DataFrame, near: DataFrame, radius_m: float, vessels: int) -> DataFrame:
    """The stops with stops of at least ``vessels`` vessels around them, their own included."""
    # More vessels of one cube than are asked for change nothing.
    first = Window.partitionBy("cube").orderBy("MMSI")
    some = found.select("cube", "MMSI").distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= vessels)
    around = near.join(some.select(F.col("cube").alias("other"), "MMSI"), "other").groupBy("cube").agg(
        F.count_distinct(F.when(F.col("sure"), F.col("MMSI"))).alias("sure"), F.count_distinct("MMSI").alias("possible")
    )
    whole = found.join(around.where(F.col("sure") >= vessels).select("cube"), "cube", "left_semi")
    unclear = around.where((F.col("sure") < vessels) & (F.col("possible") >= vessels)).select("cube")
    others = found.select(F.col("cube").alias("other"), F.col("MMSI").alias("m"), F.col("LAT").alias("lat2"), F.col("LON").alias("lon2"))
    single = (
        found.join(unclear, "cube", "left_semi")
        .join(near.select("cube", "other"), "cube")
        .join(others, "other")
        .where(haversine_m("LAT", "LON", "lat2", "lon2") <= radius_m)
        .groupBy(*found.columns)
        .agg(F.count_distinct("m").alias("around"))
        .where(F.col("around") >= vessels)
    )
    return whole.select(*found.columns).unionByName(single.select(*found.columns))


def _labelled(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes, those without an edge included."""
    linked = connected_components(edges)
    return nodes.join(linked, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def gathering_places(reports: DataFrame, radius_m: float = 300.0, vessels: int = 3, top_speed: float = 0.5) -> DataFrame:
    """One row per place: vessels, stops, south, north, and its middle as lat and lon.

    A stop is a distinct position at which a vessel lay still (SOG up to ``top_speed``).  It is dense
    when stops of at least ``vessels`` vessels lie within ``radius_m``.  Dense stops within
    ``radius_m`` of each other belong to one place, also through others.
    """
    session.shared_root(reports.sparkSession)
    side = radius_m / FINENESS
    found = stops(reports, side, top_speed).checkpoint()
    near = _neighbours(found.select("cube", *_AXES).distinct(), side, radius_m).checkpoint()
    dense = _dense(found, near, radius_m, vessels).checkpoint()

    cubes = dense.select(F.col("cube").alias("node")).distinct()
    between = near.where("cube < other").join(cubes.withColumnRenamed("node", "cube"), "cube", "left_semi").join(
        cubes.withColumnRenamed("node", "other"), "other", "left_semi"
    )
    part = _labelled(cubes, between.where("sure").select(F.col("cube").alias("src"), F.col("other").alias("dst"))).checkpoint()
    # Single stops matter only between parts that no sure link has joined.
    parts = (
        between.where("NOT sure")
        .join(part.select(F.col("node").alias("cube"), F.col("component").alias("src")), "cube")
        .join(part.select(F.col("node").alias("other"), F.col("component").alias("dst")), "other")
        .where("src <> dst")
    )
    one = dense.select("cube", F.col("LAT").alias("lat1"), F.col("LON").alias("lon1"))
    two = dense.select(F.col("cube").alias("other"), F.col("LAT").alias("lat2"), F.col("LON").alias("lon2"))
    links = parts.join(one, "cube").join(two, "other").where(haversine_m("lat1", "lon1", "lat2", "lon2") <= radius_m)
    joined = _labelled(part.select(F.col("component").alias("node")).distinct(), links.select("src", "dst").distinct())
    places = part.select(F.col("node").alias("cube"), F.col("component").alias("node")).join(
        joined.select("node", F.col("component").alias("place")), "node"
    )
    x, y, z = (F.sum(a) for a in "xyz")
    return (
        dense.join(places, "cube")
        .groupBy("place")
        .agg(
            F.count_distinct("MMSI").alias("vessels"), F.count(F.lit(1)).alias("stops"),
            F.min("LAT").alias("south"), F.max("LAT").alias("north"), x.alias("x"), y.alias("y"), z.alias("z"),
        )
        .select(
            "vessels", "stops", "south", "north",
            F.degrees(F.atan2(F.col("z"), F.expr("sqrt(x * x + y * y)"))).alias("lat"),
            F.degrees(F.atan2("y", "x")).alias("lon"),
        )
    )
