"""Visits of vessels to sea areas given as polygons.

Every area is covered with small cells.  Cells that no edge comes near lie wholly inside or outside;
positions in an inside cell need no further test.  Only in cells along the outline is a position
tested against the polygon itself.  Large areas get larger cells, so none has more than a few
thousand.  A cell along the outline carries the few edges that decide about its positions, other cells
none, so that the cells stay small and can be joined without ever being held as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import short_way, valid_position
from berthwatch.operators.runs import numbered, runs
from berthwatch.operators.steps import usable_positions

# The smallest cells are 360 / 2^16 degrees wide and high, and twice as large with every level.
FINEST = 16
# Cells along the longer side of an area, at most.
ACROSS = 64
# Areas that one task covers with cells.
AREAS_AT_ONCE = 64


def polygon_edges(outline: Column | str) -> Column:
    """Edges of a closed outline as structs ``a`` and ``b``; NULL if it is no polygon.

    An outline needs three corners, all of them with a valid position.
    """
    corners = F.col(outline) if isinstance(outline, str) else outline
    sound = (F.size(corners) >= 3) & F.forall(corners, lambda c: c.isNotNull() & valid_position(c["LAT"], c["LON"]))
    turned = F.concat(F.slice(corners, 2, F.greatest(F.size(corners), F.lit(1))), F.slice(corners, 1, 1))
    return F.when(sound, F.zip_with(corners, turned, lambda a, b: F.struct(a.alias("a"), b.alias("b"))))


def inside(edges: Column | str, lat: Column, lon: Column) -> Column:
    """Whether a position lies in the polygon (even-odd rule) or on its outline.

    Counts the edges that the meridian crosses on its way north from the position.
    """

    def crossing(e: Column) -> tuple[Column, Column, Column]:
        west, east = short_way(e["a"]["LON"] - lon), short_way(e["b"]["LON"] - lon)
        at = e["a"]["LAT"] + (e["b"]["LAT"] - e["a"]["LAT"]) * (-west / F.nullif(east - west, F.lit(0.0)))
        return west, east, at

    def crosses(e: Column) -> Column:
        west, east, at = crossing(e)
        return ((west > 0) != (east > 0)) & (F.abs(east - west) < 180) & (at > lat)

    def touches(e: Column) -> Column:
        west, east, at = crossing(e)
        low, high = F.least(e["a"]["LAT"], e["b"]["LAT"]), F.greatest(e["a"]["LAT"], e["b"]["LAT"])
        on_meridian = (west == 0) & (east == 0) & lat.between(low, high)
        return on_meridian | ((west * east <= 0) & (F.abs(east - west) < 180) & F.coalesce(at == lat, F.lit(False)))

    return F.exists(edges, touches) | (F.size(F.filter(edges, crosses)) % 2 == 1)


def _cell(degrees: Column, level: Column) -> Column:
    return F.floor(degrees / 360 * F.pow(F.lit(2.0), FINEST - level))


def _around(column: Column, level: Column) -> Column:
    """The same cell counted from the meridian of Greenwich, once around the globe."""
    return F.pmod(column, F.pow(F.lit(2.0), FINEST - level).cast("long"))


def area_boxes(areas: DataFrame) -> DataFrame:
    """area_id, name, edges, extent (reach, south, north) and level of the cells of every sound area."""
    first = F.col("outline")[0]["LON"]

    def follow(seen: Column, e: Column) -> Column:
        at = seen["at"] + short_way(e["b"]["LON"] - e["a"]["LON"])
        return F.struct(at.alias("at"), F.least(seen["west"], at).alias("west"), F.greatest(seen["east"], at).alias("east"))

    reach = F.aggregate("edges", F.struct(first.alias("at"), first.alias("west"), first.alias("east")), follow)
    lats = F.transform("edges", lambda e: e["a"]["LAT"])
    boxes = (
        areas.select("area_id", "name", "outline", polygon_edges("outline").alias("edges"))
        .where("edges IS NOT NULL")
        .distinct()
        .select("area_id", "name", "edges", reach.alias("reach"), F.array_min(lats).alias("south"), F.array_max(lats).alias("north"))
    )
    longer = F.greatest(F.col("north") - F.col("south"), F.col("reach.east") - F.col("reach.west"))
    cells = longer / 360 * (1 << FINEST) / ACROSS
    level = F.least(F.greatest(F.ceil(F.log2(F.greatest(cells, F.lit(1.0)))), F.lit(0)), F.lit(FINEST)).cast("int")
    return boxes.withColumn("level", level)


def area_cells(boxes: DataFrame) -> DataFrame:
    """area_id, name, level, cell_lat, cell_lon and whether the cell is ``whole`` inside the area.

    In other cells ``edges`` holds those that ``inside`` needs for positions in the cell.
    """
    at = F.col("level")
    first_column, last_column = (_cell(F.col(f"reach.{side}"), at) for side in ("west", "east"))
    around = F.pow(F.lit(2.0), FINEST - at).cast("long")
    half = 180.0 / F.pow(F.lit(2.0), FINEST - at)
    # A little more than half a cell, so that rounding leaves no edge out.
    margin = F.col("half") * 1.001

    def east_of(lon: Column) -> Column:
        return F.pmod(lon + 180, F.lit(360.0)) - 180

    def beside(e: Column) -> Column:
        """Whether an edge shares no meridian with the column of cells."""
        width = east_of(e["b"]["LON"] - e["a"]["LON"])
        return F.abs(east_of(e["a"]["LON"] + width / 2 - F.col("lon"))) > F.abs(width) / 2 + margin

    # The edges are sorted out for a column of cells first and then for the few that are left in each cell.
    columns = (
        boxes.withColumn("column", F.explode(F.sequence(first_column, F.least(last_column, first_column + around - 1))))
        .select("area_id", "name", "edges", "south", "north", "level", _around(F.col("column"), at).alias("cell_lon"), half.alias("half"))
        .withColumn("lon", short_way((2 * F.col("cell_lon") + 1) * F.col("half")))
        .withColumn("edges", F.filter("edges", lambda e: ~beside(e)))
    )
    covered = columns.withColumn(
        "cell_lat", F.explode(F.sequence(_cell(F.col("south"), at), _cell(F.col("north"), at)))
    ).withColumn("lat", (2 * F.col("cell_lat") + 1) * F.col("half"))

    def north_of(e: Column, lat: Column) -> Column:
        return F.greatest(e["a"]["LAT"], e["b"]["LAT"]) >= lat

    def near(e: Column) -> Column:
        return north_of(e, F.col("lat") - margin) & (F.least(e["a"]["LAT"], e["b"]["LAT"]) <= F.col("lat") + margin)

    judged = covered.withColumn("whole", ~F.exists("edges", near))
    needed = F.when(~F.col("whole"), F.filter("edges", lambda e: north_of(e, F.col("lat") - margin)))
    return judged.where(~F.col("whole") | inside("edges", F.col("lat"), F.col("lon"))).select(
        "area_id", "name", needed.alias("edges"), "level", "cell_lat", "cell_lon", "whole"
    )


def area_visits(reports: DataFrame, areas: DataFrame) -> DataFrame:
    """Visits: runs of a vessel's neighbouring positions inside an area, for every area on its own.

    Areas whose outline is NULL, has fewer than three corners or a corner without a valid position
    have no visits.
    """
    boxes = area_boxes(areas)
    found = boxes.groupBy("level").count().collect()
    levels, tasks = [r["level"] for r in found], sum(r["count"] for r in found) // AREAS_AT_ONCE + 1
    cells = area_cells(boxes.repartition(tasks, "area_id"))
    at = F.col("level")
    track = numbered(usable_positions(reports)).withColumn("level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).select(
        "*", _cell(F.col("LAT"), at).alias("cell_lat"), _around(_cell(F.col("LON"), at), at).alias("cell_lon")
    )
    # A few areas become many cells, which the planner cannot foresee, so it must not broadcast them.
    there = track.join(cells.hint("merge"), ["level", "cell_lat", "cell_lon"]).where(
        F.col("whole") | inside("edges", F.col("LAT"), F.col("LON"))
    )
    visits = runs(there, ["area_id", "name", "MMSI"])
    return visits.select(
        "area_id", "name", F.col("MMSI").alias("mmsi"), F.col("start_time").alias("enter_time"), "LAT", "LON",
        F.col("end_time").alias("exit_time"), "reports",
    )
