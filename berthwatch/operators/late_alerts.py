"""Close approaches that live detection missed because a report reached the broker too late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import round_metres
from berthwatch.functions.time import later_window_end, parse_event_time, window_starts
from berthwatch.operators import proximity
from berthwatch.sources.messages import decode_reports


def missed_alerts(messages: DataFrame, meters: float = 70.0, lateness_s: int = 600, **metric) -> DataFrame:
    """Windowed alerts over all messages in which at least one position was missed.

    A position is missed when every message that gave it came more than ``lateness_s`` after the
    end of its later window.  Together with the detailed alerts of live detection, these are all
    alerts over all messages, and none is in both.  ``metric`` is passed on to the grid join.
    """
    fields = ("MMSI", "BaseDateTime", "LAT", "LON")
    decoded = decode_reports(messages, keep=("broker_ts",), fields=fields).withColumn(
        "event_time", parse_event_time("BaseDateTime")
    )
    deadline_us = (later_window_end("event_time") + lateness_s) * 1_000_000
    in_time = F.coalesce(F.unix_micros("broker_ts") <= deadline_us, F.lit(False))
    positions = (
        decoded.where(F.col("event_time").isNotNull())
        .groupBy("MMSI", "LAT", "LON", "event_time")
        .agg((~F.max(in_time)).alias("missed"))
    )
    windowed = positions.select(
        F.explode(window_starts("event_time")).alias("start"), "MMSI", "LAT", "LON", "event_time", "missed"
    ).withColumn("window_start", F.timestamp_seconds("start"))
    pairs = proximity.proximity_pairs(
        windowed,
        meters,
        carry=["event_time", "missed"],
        equal_keys=["window_start"],
        cell_factor=proximity.KEYED_CELL_FACTOR,
        **metric,
    )
    return pairs.where("missed1 OR missed2").select(
        "window_start",
        "MMSI1", "LAT1", "LON1", "event_time1",
        "MMSI2", "LAT2", "LON2", "event_time2",
        round_metres("distance").alias("haversine"),
    )
