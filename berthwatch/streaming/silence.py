"""Live alerts for vessels that stop reporting.

A vessel's reports form a session for as long as each follows the last within the allowed silence.
Spark closes a session once the watermark has passed its end, whether or not the vessel ever reports
again, and forgets it.  So the state holds one small row per vessel that is reporting.  The watermark
follows the broker time of all messages, readable or not: any vessel's message shows that time has
passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from berthwatch.functions.time import parse_event_time
from berthwatch.sources.messages import decode_reports
from berthwatch.streaming.detection import DETECTION_FIELDS, LATENESS_S, shuffle_partitions


def silent_vessels(messages: DataFrame, silence_s: int = 600, lateness_s: int = LATENESS_S) -> DataFrame:
    """mmsi, last_time, LAT and LON of each report after which a vessel was silent for ``silence_s``.

    Reports that reach the broker more than ``lateness_s`` after their time do not count.  A row is
    given out once the stream has reached ``silence_s`` + ``lateness_s`` after the report, when none
    that counts can still arrive.  Of several positions at that time, the one with the smallest LAT,
    then LON, is shown.
    """
    clocked = messages.withWatermark("broker_ts", f"{lateness_s + 1} seconds")
    decoded = decode_reports(clocked, keep=("broker_ts",), fields=DETECTION_FIELDS).withColumn(
        "event_time", parse_event_time("BaseDateTime")
    )
    in_time = F.unix_micros("broker_ts") - F.unix_micros("event_time") <= lateness_s * 1_000_000
    counting = decoded.where(F.col("MMSI").isNotNull() & in_time).select(
        "MMSI", "LAT", "LON",
        # Sessions close by the clock of the broker, whose mark event_time takes over.
        F.col("event_time").alias("event_time", metadata=clocked.schema["broker_ts"].metadata),
        F.unix_seconds("event_time").alias("second"),
    )
    # Sessions that touch are one, and a report exactly silence_s later comes after a silence.
    session = F.session_window("event_time", f"{silence_s - 1} seconds")
    last = F.max(F.struct("second", (-F.col("LAT")).alias("south"), (-F.col("LON")).alias("west"), "LAT", "LON"))
    return counting.groupBy(session, "MMSI").agg(last.alias("last")).select(
        F.col("MMSI").alias("mmsi"), F.timestamp_seconds("last.second").alias("last_time"), "last.LAT", "last.LON"
    )


def start_silence_alerts(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    *,
    silence_s: int = 600,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append each silence once to the Parquet table at ``path``, also across restarts."""
    writer = (
        silent_vessels(messages, silence_s)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    with shuffle_partitions(messages.sparkSession, state_partitions):
        return writer.start(path)
