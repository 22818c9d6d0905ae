"""Streaming close-approach detection.

Lateness is decided per message from its broker time: a report is late when its broker time is
more than ``lateness_s`` after the end of the later of its two windows.  That rule is applied as
an explicit filter, so what is dropped does not depend on how the stream is cut into
micro-batches.  Spark's watermark then only bounds state: its delay is the lateness allowance
plus one slide (and a second), enough that no on-time report is ever dropped from its earlier
window.  The watermark follows the report time or the broker time, whichever is earlier.  A vessel
whose clock runs ahead so cannot close other vessels' windows early; its own reports wait for
their window like any other.

Windowed positions are aggregated in append mode, so each window's distinct positions are
released together, once, when the watermark passes the window's end.  Each micro-batch then runs
the same grid join as batch detection on exactly the windows it closed, and writes its alerts to
``<folder>/batch_id=<n>``, once even if the batch is run again, so every alert lands once over
the life of the job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from berthwatch.functions.geo import round_metres, valid_position
from berthwatch.functions.time import later_window_end, parse_event_time
from berthwatch.operators import encounters, proximity
from berthwatch.sinks import writers
from berthwatch.sources.messages import decode_reports

# Detection windows are 60 s long and start every 30 s; a report reaching the broker more than
# 10 minutes after its later window ends is late.
SIZE_S = 60
SLIDE_S = 30
LATENESS_S = 600
# What detection needs of a report.
DETECTION_FIELDS = ("MMSI", "BaseDateTime", "LAT", "LON")


def archive_rows(messages: DataFrame) -> DataFrame:
    """Every message decoded to the 17 report columns; nothing filtered, cleaned or deduplicated."""
    return decode_reports(messages)


def ingest_rows(messages: DataFrame) -> DataFrame:
    """partition_id, msg_offset, broker_ts, msg_key (text) and the decoded MMSI, time and position."""
    decoded = decode_reports(
        messages, keep=("partition_id", "msg_offset", "broker_ts", "msg_key"), fields=DETECTION_FIELDS
    )
    return decoded.select(
        "partition_id",
        "msg_offset",
        "broker_ts",
        F.col("msg_key").cast("string").alias("msg_key"),
        "MMSI",
        "BaseDateTime",
        "LAT",
        "LON",
    )


def on_time_reports(
    messages: DataFrame,
    lateness_s: int = LATENESS_S,
    size_s: int = SIZE_S,
    slide_s: int = SLIDE_S,
    usable_only: bool = False,
) -> DataFrame:
    """MMSI, LAT, LON and event_time of reports with a valid time that are not late, watermarked."""
    decoded = decode_reports(messages, keep=("broker_ts",), fields=DETECTION_FIELDS).withColumn(
        "event_time", parse_event_time("BaseDateTime")
    )
    timed = decoded.where(F.col("event_time").isNotNull())
    deadline_us = (later_window_end("event_time", size_s, slide_s) + lateness_s) * 1_000_000
    on_time = timed.where(F.unix_micros("broker_ts") <= deadline_us)
    if usable_only:
        on_time = on_time.where(F.col("MMSI").isNotNull() & valid_position())
    # The watermark follows a clock that a report cannot put ahead of its broker time.
    clocked = on_time.withColumn("clock", F.least("event_time", "broker_ts")).withWatermark(
        "clock", f"{lateness_s + slide_s + 1} seconds"
    )
    # Spark marks the watermarked column in its metadata; event_time takes the mark over, so that
    # windows of event_time close by the clock.
    marked = F.col("event_time").alias("event_time", metadata=clocked.schema["clock"].metadata)
    return clocked.select("MMSI", "LAT", "LON", marked)


def window_state(
    reports: DataFrame, size_s: int = SIZE_S, slide_s: int = SLIDE_S
) -> DataFrame:
    """Windowed positions of a report stream: one row per window and distinct position.

    The time is grouped as microseconds (grouping on the watermarked column itself next to the
    window is refused in append mode) and turned back into a timestamp afterwards.
    """
    win = F.window("event_time", f"{size_s} seconds", f"{slide_s} seconds")
    grouped = reports.groupBy(
        win.alias("window"), "MMSI", "LAT", "LON", F.unix_micros("event_time").alias("_t_us")
    ).count()
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "MMSI",
        "LAT",
        "LON",
        F.timestamp_micros("_t_us").alias("BaseDateTime"),
        "count",
    )


def closed_window_alerts(positions: DataFrame, meters: float, detailed: bool) -> DataFrame:
    """Alerts among windowed positions of closed windows (a micro-batch or a snapshot)."""
    pairs = proximity.window_pairs(positions, meters, carry_time=detailed)
    if detailed:
        return pairs.select(
            "window_start",
            "MMSI1", "LAT1", "LON1", F.col("BaseDateTime1").alias("event_time1"),
            "MMSI2", "LAT2", "LON2", F.col("BaseDateTime2").alias("event_time2"),
            round_metres("distance").alias("haversine"),
        )
    return pairs.select(
        "window_start", "MMSI1", "MMSI2", round_metres("distance").alias("haversine")
    )


BatchWriter = Callable[[DataFrame, int], None]


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Start a query with ``n`` shuffle (and so state) partitions, leaving the session as it was.

    A streaming query copies the session's settings when it starts and records its state
    partition count in the checkpoint, so the setting is needed only around ``start()``.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def _finished(spark: SparkSession, folder: str) -> bool:
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def batch_folder_writer(folder: str) -> BatchWriter:
    """Write a micro-batch's rows to folder/batch_id=<n>, once.

    A replayed batch leaves a finished folder as it is, since another stream may be reading it;
    the files of an unfinished attempt are replaced.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        path = f"{folder}/batch_id={batch_id}"
        if not _finished(rows.sparkSession, path):
            rows.write.mode("overwrite").parquet(path)

    return write


def console_writer(n: int = 20) -> BatchWriter:
    def write(rows: DataFrame, batch_id: int) -> None:
        print(f"alerts of micro-batch {batch_id}")
        rows.show(n, truncate=False)

    return write


def jdbc_writer(target: writers.JdbcTarget, columns: Sequence[str]) -> BatchWriter:
    """Append a micro-batch to a JDBC table with its batch id.

    Rows of an earlier attempt at the same batch are deleted first, so a replay leaves each once.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        writers.jdbc_delete(rows.sparkSession, target, "batch_id", batch_id)
        writers.jdbc_append(rows.select(*columns, F.lit(batch_id).alias("batch_id")), target)

    return write


def fan_out(
    compute: Callable[[DataFrame], DataFrame], sinks: Sequence[BatchWriter]
) -> Callable[[DataFrame, int], None]:
    """foreachBatch body: compute a batch's rows once, hand them to every sink, then release."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # The self-join reads the batch twice; the state store must be read only once.
        batch.persist()
        try:
            if batch.isEmpty():
                # No window closed in this micro-batch, so there is nothing to detect or write.
                return
            rows = compute(batch)
            if len(sinks) > 1:
                rows = rows.persist()
            try:
                for sink in sinks:
                    sink(rows, batch_id)
            finally:
                rows.unpersist()
        finally:
            batch.unpersist()

    return run


def start_window_alerts(
    messages: DataFrame,
    sinks: Sequence[BatchWriter],
    checkpoint: str,
    *,
    meters: float = 70.0,
    detailed: bool = False,
    keep_window: bool = False,
    lateness_s: int = LATENESS_S,
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Emit each windowed alert once, in the micro-batch that closes its window.

    ``state_partitions`` fixes the number of state (and shuffle) partitions at the first start;
    by default the session's spark.sql.shuffle.partitions is used.
    """
    state = window_state(on_time_reports(messages, lateness_s, usable_only=True))

    def compute(batch: DataFrame) -> DataFrame:
        rows = closed_window_alerts(batch, meters, detailed)
        return rows if (detailed or keep_window) else rows.drop("window_start")

    writer = state.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    with shuffle_partitions(messages.sparkSession, state_partitions):
        return writer.foreachBatch(fan_out(compute, sinks)).start()


def start_alert_snapshot(
    messages: DataFrame,
    snapshot: str,
    checkpoint: str,
    *,
    meters: float = 70.0,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Complete mode: each micro-batch replaces the snapshot, read with ``newest_table``, of all alerts so far.

    Nothing is dropped as late and state is never evicted: every window ever seen is kept, the
    price of a snapshot that can change any earlier window.
    """
    decoded = decode_reports(messages, fields=DETECTION_FIELDS).withColumn(
        "event_time", parse_event_time("BaseDateTime")
    )
    usable = decoded.where(
        F.col("event_time").isNotNull() & F.col("MMSI").isNotNull() & valid_position()
    )
    state = window_state(usable)

    write_once = batch_folder_writer(snapshot)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the self-join reads it twice
        try:
            write_once(closed_window_alerts(batch, meters, detailed=False).drop("window_start"), batch_id)
        finally:
            batch.unpersist()

    writer = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .foreachBatch(write)
    )
    with shuffle_partitions(messages.sparkSession, state_partitions):
        return writer.start()


def start_windowed_positions(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    *,
    lateness_s: int = LATENESS_S,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Windowed positions of on-time reports, each row appended once when its window closes."""
    state = window_state(on_time_reports(messages, lateness_s))
    writer = (
        state.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    with shuffle_partitions(messages.sparkSession, state_partitions):
        return writer.start(path)


def latest_positions(messages: DataFrame) -> DataFrame:
    """Each vessel's last known position: its usable report with the latest time, however late it came.

    Ties go to the later broker time, then the larger partition and offset.
    """
    decoded = decode_reports(
        messages,
        keep=("broker_ts", "partition_id", "msg_offset"),
        fields=("MMSI", "BaseDateTime", "LAT", "LON", "SOG", "COG", "Heading"),
    )
    timed = decoded.withColumn("event_time", parse_event_time("BaseDateTime"))
    usable = timed.where(F.col("event_time").isNotNull() & F.col("MMSI").isNotNull() & valid_position())
    shown = ["event_time", "LAT", "LON", "SOG", "COG", "Heading"]
    last = F.max(F.struct("event_time", "broker_ts", "partition_id", "msg_offset", *shown[1:]))
    by_vessel = usable.groupBy(F.col("MMSI").alias("mmsi")).agg(last.alias("last"))
    return by_vessel.select("mmsi", *[F.col(f"last.{c}").alias(c) for c in shown])


def start_latest_positions(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    *,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep a table of every vessel's last known position current; read it with ``newest_table``.

    Each micro-batch writes the whole table, one row per vessel, to a folder of its own, so readers
    always find a complete one.  The newest two that this run wrote are kept.
    """
    write_once, made = batch_folder_writer(folder), []

    def write(rows: DataFrame, batch_id: int) -> None:
        path = f"{folder}/batch_id={batch_id}"
        if _finished(rows.sparkSession, path):
            return
        write_once(rows, batch_id)
        made.append(path)
        if len(made) > 2:
            old = rows.sparkSession._jvm.org.apache.hadoop.fs.Path(made.pop(0))
            old.getFileSystem(rows.sparkSession._jsc.hadoopConfiguration()).delete(old, True)

    writer = (
        latest_positions(messages)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .foreachBatch(write)
    )
    with shuffle_partitions(messages.sparkSession, state_partitions):
        return writer.start()


def newest_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete table among those that micro-batches wrote to ``folder``."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    batches = [int(f.getPath().getParent().getName().split("=")[1]) for f in found or []]
    if not batches:
        raise FileNotFoundError(f"no complete table in {folder}")
    return spark.read.parquet(f"{folder}/batch_id={max(batches)}")


def start_file_sink(
    rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stateless stream to a Parquet table with exactly-once file commits."""
    return (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start(path)
    )


def start_database_archive(
    messages: DataFrame, target: writers.JdbcTarget, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every decoded report to a database table, each once even when a batch is replayed."""
    rows = archive_rows(messages)
    write = jdbc_writer(target, rows.columns)
    return (
        rows.writeStream.option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .foreachBatch(write)
        .start()
    )


def pair_window_rows(batch_alerts: DataFrame) -> DataFrame:
    """One row per unordered pair and closed window with its closest distance (episode input)."""
    return encounters.pair_windows(batch_alerts)


def start_matches(messages: DataFrame, matches_folder: str, checkpoint: str, **options) -> StreamingQuery:
    """Detect windowed close approaches and write each pair and window once, for ``start_episodes``."""
    write = batch_folder_writer(matches_folder)
    return start_window_alerts(
        messages,
        [lambda rows, batch_id: write(pair_window_rows(rows), batch_id)],
        checkpoint,
        keep_window=True,
        **options,
    )


def start_archive_and_alerts(
    messages: DataFrame,
    archive: str,
    sinks: Sequence[BatchWriter],
    checkpoint: str,
    *,
    archived: DataFrame | None = None,
    trigger: dict | None = None,
    **options,
) -> list[StreamingQuery]:
    """The whole live job: archive every report and emit close approaches, as two queries.

    ``archived`` names the messages to archive where they are not all of ``messages``.  Hand the
    queries to ``await_all``, so that one does not go on without the other.
    """
    rows = archive_rows(messages if archived is None else archived)
    return [
        start_file_sink(rows, archive, f"{checkpoint}/archive", trigger),
        start_window_alerts(messages, sinks, f"{checkpoint}/alerts", trigger=trigger, **options),
    ]


def start_episodes(
    spark: SparkSession,
    matches_folder: str,
    path: str,
    checkpoint: str,
    *,
    max_gap_s: int = 300,
    delay_s: int = LATENESS_S,
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Merge per-window pair matches (written by detection) into episodes, emitted once ended.

    Reads the detection query's batch folders as a file stream; windows arrive in closing order,
    so a session window with a ``delay_s`` watermark closes an episode once no later match can
    extend it, and its state is dropped.
    """
    schema = "vessel_a INT, vessel_b INT, window_start TIMESTAMP, min_distance DOUBLE"
    matches = spark.readStream.schema(schema).parquet(f"{matches_folder}/*")
    # A match that a restarted detection wrote again counts once.
    watermarked = matches.withWatermark("window_start", f"{delay_s} seconds").dropDuplicates(
        ["vessel_a", "vessel_b", "window_start"]
    )
    episodes = encounters.episodes_from_windows(watermarked, max_gap_s, SIZE_S)
    writer = (
        episodes.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
    )
    with shuffle_partitions(spark, state_partitions):
        return writer.start(path)


def await_all(queries: Sequence[StreamingQuery], poll_s: float = 1.0) -> None:
    """Wait for every query; if one fails, stop the others and raise its error.

    Only the given queries are watched, so a query that failed earlier in the same session is
    not mistaken for one of them.
    """
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if not q.isActive:
                    pending.remove(q)
                    error = q.exception()
                    if error is not None:
                        raise error
            if pending:
                pending[0].awaitTermination(poll_s)
    finally:
        for q in pending:
            q.stop()
