"""Traffic density over any period, from a stored summary per sea cell and hour.

The summary holds the number of reports and a HyperLogLog sketch of the vessels.  Sketches of several
hours merge into one that counts each vessel once, which plain counts cannot do.  New reports are
summed up on their own and appended, so older ones are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwatch.functions.geo import valid_position
from berthwatch.functions.time import parse_event_time, utc_wall_clock
from berthwatch.operators.cells import SKETCH_BITS
from berthwatch.sinks.writers import write_partitioned_by


def hourly_summary(reports: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """day, hour, cell_lat, cell_lon, reports and vessels (a sketch) of all usable reports.

    Sketches are built before the shuffle, so a harbour or an id with many reports sends few rows.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(parse_event_time("BaseDateTime")) / 3600) * 3600)
    scale = 1.0 / cell_deg
    placed = reports.where(F.col("MMSI").isNotNull() & valid_position()).select(
        F.floor(F.col("LAT") * scale).cast("int").alias("cell_lat"),
        F.floor(F.col("LON") * scale).cast("int").alias("cell_lon"),
        hour.alias("hour"),
        "MMSI",
    )
    summed = placed.where("hour IS NOT NULL").groupBy("hour", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("reports"), F.hll_sketch_agg("MMSI", SKETCH_BITS).alias("vessels")
    )
    return summed.select(F.to_date(utc_wall_clock("hour")).alias("day"), "*")


def add_to_summary(reports: DataFrame, path: str) -> None:
    """Append the summary of new reports to the table at ``path``, which is created if need be."""
    write_partitioned_by(hourly_summary(reports), path, "day", mode="append")


def density(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Reports and distinct vessels (approximate, within about 3%) per cell, from the summary alone.

    The period runs from ``start`` (included) to ``end`` (excluded), both UTC report times on a full
    hour.  Only the days it touches are read.
    """
    first, last = (parse_event_time(F.lit(t)) for t in (start, end))
    on_days = F.col("day").between(start[:10], end[:10])
    return (
        spark.read.parquet(path)
        .where(on_days & (F.col("hour") >= first) & (F.col("hour") < last))
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.sum("reports").alias("reports"),
            F.hll_sketch_estimate(F.hll_union_agg("vessels")).alias("vessels"),
        )
    )
