"""Traffic density: busy small sea cells per hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import valid_position
from berthwatch.functions.time import parse_event_time

# Size of the vessel sketches, as a power of two.
SKETCH_BITS = 14

_KEYS = ["cell_lat", "cell_lon", "hour"]


def crowded_cells(
    reports: DataFrame, top: int = 100, cell_deg: float = 0.01, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """The ``top`` (cell, hour) groups with most reports, with an approximate vessel count.

    Cells are ``cell_deg`` squares (floor of degrees / cell_deg); hours are UTC.  Groups are
    ranked on their exact report count (a plain count, combined map-side), ties to the smaller
    cell_lat, cell_lon, hour.  Distinct vessels are then sketched with HyperLogLog (2^sketch_bits
    registers; an error of about 0.8% at 14 bits) for the chosen groups only: their keys, at most ``top`` rows, are broadcast to
    pick out the reports, and sketches merge map-side, so even a harbour holding a third of all
    reports never sends its vessel ids through one task.
    """
    scale = 1.0 / cell_deg
    base = reports.select("MMSI", "LAT", "LON", "BaseDateTime")
    t = parse_event_time("BaseDateTime")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)
    keyed = base.where(F.col("MMSI").isNotNull() & valid_position()).select(
        F.floor(F.col("LAT") * scale).cast("int").alias("cell_lat"),
        F.floor(F.col("LON") * scale).cast("int").alias("cell_lon"),
        hour.alias("hour"),
        "MMSI",
    )
    keyed = keyed.where(F.col("hour").isNotNull())
    counts = keyed.groupBy(*_KEYS).agg(F.count(F.lit(1)).alias("reports"))
    chosen = counts.orderBy(F.col("reports").desc(), *_KEYS).limit(top)
    picked = keyed.join(F.broadcast(chosen.select(*_KEYS)), _KEYS, "left_semi")
    # The picked rows are exactly the chosen groups' rows, so their count is the exact total.
    result = picked.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("reports"),
        F.hll_sketch_estimate(F.hll_sketch_agg("MMSI", sketch_bits)).alias("vessels"),
    )
    return result.orderBy(F.col("reports").desc(), *_KEYS)
