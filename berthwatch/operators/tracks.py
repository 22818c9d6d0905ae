"""Vessel tracks: the map layer of flagged vessels and single-vessel tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import wkt_point


def flagged_ids(alert_rows: DataFrame, id_col: str = "MMSI1") -> DataFrame:
    """Distinct non-NULL ids named first in alert rows (mirrored alerts name every vessel)."""
    return alert_rows.select(F.col(id_col).alias("_flagged")).where("_flagged IS NOT NULL").distinct()


def flagged_tracks(reports: DataFrame, alert_rows: DataFrame, id_col: str = "MMSI1") -> DataFrame:
    """Every report, at any time and position, of each vessel flagged in ``alert_rows``.

    A left-semi join keeps repeated reports as they are; AQE broadcasts the flagged ids at run
    time when they turn out small and shuffles otherwise.  Columns: mmsi and loc (WKT point).
    """
    ids = flagged_ids(alert_rows, id_col)
    tracks = reports.join(ids, reports["MMSI"] == ids["_flagged"], "left_semi")
    return tracks.select(F.col("MMSI").alias("mmsi"), wkt_point("LON", "LAT").alias("loc"))


def vessel_track(reports: DataFrame, mmsi: int) -> DataFrame:
    """One vessel's reports as LAT, LON and VesselName, exactly as stored."""
    return reports.where(F.col("MMSI") == F.lit(mmsi)).select("LAT", "LON", "VesselName")
