"""Per-vessel static profiles: the latest known name, identifiers and size of each vessel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.time import parse_event_time

# Static report fields carried into a profile.
STATIC_FIELDS = ["VesselName", "IMO", "CallSign", "VesselType", "Length", "Width", "TransceiverClass"]


def vessel_profiles(reports: DataFrame) -> DataFrame:
    """One row per vessel id: report count, first and last report time, latest static fields.

    Only reports with a valid time count.  Each static field is the value of the latest report
    where it is not NULL (ties broken by the larger value), taken as max(struct(time, value)):
    a mergeable aggregate, so a vessel id with a very large share of the reports is combined
    map-side rather than gathered in one task.
    """
    t = parse_event_time("BaseDateTime")
    timed = reports.select("MMSI", t.alias("_t"), *STATIC_FIELDS).where(
        F.col("MMSI").isNotNull() & F.col("_t").isNotNull()
    )
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("_t"), F.col(c).alias("v")))).alias(f"_{c}")
        for c in STATIC_FIELDS
    ]
    agg = timed.groupBy(F.col("MMSI").alias("mmsi")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("_t").alias("first_seen"),
        F.max("_t").alias("last_seen"),
        *latest,
    )
    return agg.select(
        "mmsi", "reports", "first_seen", "last_seen", *[F.col(f"_{c}.v").alias(c) for c in STATIC_FIELDS]
    )


def latest_names(reports: DataFrame) -> DataFrame:
    """mmsi and name: the name in each vessel's latest timed report that has one.

    Of several names at that time, the smallest in code point order counts.
    """
    t = parse_event_time("BaseDateTime")
    named = reports.where(F.col("MMSI").isNotNull() & F.col("VesselName").isNotNull()).select(
        "MMSI", (-F.unix_seconds(t)).alias("_age"), "VesselName"
    )
    newest = F.min(F.struct("_age", "VesselName"))
    return (
        named.where(F.col("_age").isNotNull())
        .groupBy(F.col("MMSI").alias("mmsi"))
        .agg(newest.alias("_newest"))
        .select("mmsi", F.col("_newest.VesselName").alias("name"))
    )
