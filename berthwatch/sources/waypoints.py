"""Waypoint files: one headerless lat,lon file per route, in route order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.operators.sequence import dense_sequence
from berthwatch.sources.report_csv import route_name

# A finite decimal number: optional sign, digits, optional fraction.
_NUMBER = r"[+-]?\d+(\.\d+)?"
_WAYPOINT = rf"^{_NUMBER},{_NUMBER}$"


def parse_waypoints(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered waypoint lines -> (waypoints, rejected lines).

    Valid lines hold exactly two comma-separated decimal numbers.  Waypoints carry route (file
    name without .csv), seq (rank among the file's valid lines, from 0), line_no, LAT and LON;
    coordinates are not range-checked.  Rejects carry file_name, line_no and line.
    """
    valid = F.coalesce(F.col("line").rlike(_WAYPOINT), F.lit(False))
    marked = lines.withColumn("_ok", valid)
    good = marked.where("_ok").select(
        route_name().alias("route"),
        "line_no",
        F.split("line", ",").getItem(0).cast("double").alias("LAT"),
        F.split("line", ",").getItem(1).cast("double").alias("LON"),
    )
    waypoints = dense_sequence(good, "route", "line_no").select("route", "seq", "line_no", "LAT", "LON")
    rejected = marked.where(~F.col("_ok")).select("file_name", "line_no", "line")
    return waypoints, rejected
