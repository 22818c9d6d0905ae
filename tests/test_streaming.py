"""Streaming detection over a folder of message files, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

from pyspark.sql import functions as F

from berthwatch.schema import MESSAGE_SCHEMA
from berthwatch.streaming import detection as det
from berthwatch.streaming.sources import folder_messages
from helpers import rows_of

NOW = {"availableNow": True}

# One made-up report per micro-batch, all on the equator on 2024-01-01:
# (MMSI, report time, LON, broker delay in seconds).
SEQUENCE = [
    (1, "00:00:35", 0.0, 1),
    (2, "00:00:50", 0.0001, 1),
    (9, "00:11:10", 50.0, 1),
    (9, "01:00:00", 50.0, 1),
    (3, "00:00:40", 0.0002, 3600),  # reaches the broker an hour late
    (9, "02:00:00", 50.0, 1),
]


def _drop(spark, folder, step):
    mmsi, hms, lon, delay = SEQUENCE[step]
    t = dt.datetime.fromisoformat(f"2024-01-01T{hms}")
    value = f'{{"MMSI":{mmsi},"BaseDateTime":"2024-01-01T{hms}","LAT":0.0,"LON":{lon}}}'
    row = (str(mmsi).encode(), value.encode(), "vessel-positions", 0, step, t + dt.timedelta(seconds=delay))
    spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/m{step:03d}")
    time.sleep(0.05)


def _alerts(spark, work, steps):
    msgs = folder_messages(spark, f"{work}/topic/*")
    q = det.start_window_alerts(msgs, [det.batch_folder_writer(f"{work}/alerts")], f"{work}/cp", trigger=NOW)
    det.await_all([q])
    return spark.read.parquet(f"{work}/alerts").drop("batch_id")


def test_append_mode_emits_each_alert_once_and_drops_late_reports(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    for step in range(6):
        _drop(spark, f"{work}/topic", step)
    got = rows_of(_alerts(spark, work, 6))
    assert got == [(1, 2, 11.1), (1, 2, 11.1), (2, 1, 11.1), (2, 1, 11.1)]


def test_restart_from_checkpoint_neither_loses_nor_repeats(spark):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    for step in range(4):
        _drop(spark, f"{work}/topic", step)
    first = rows_of(_alerts(spark, work, 4))
    for step in range(4, 6):
        _drop(spark, f"{work}/topic", step)
    final = rows_of(_alerts(spark, work, 6))
    expected = [(1, 2, 11.1), (1, 2, 11.1), (2, 1, 11.1), (2, 1, 11.1)]
    assert first == expected
    assert final == expected


def test_complete_mode_snapshot_includes_late_reports(spark):
    work = tempfile.mkdtemp(prefix="stream-snapshot-")
    for step in range(6):
        _drop(spark, f"{work}/topic", step)
    msgs = folder_messages(spark, f"{work}/topic/*")
    q = det.start_alert_snapshot(msgs, f"{work}/snapshot", f"{work}/cp", trigger=NOW)
    det.await_all([q])
    snap = det.newest_table(spark, f"{work}/snapshot")
    assert snap.count() == 12
    assert snap.where(F.col("MMSI1") == 3).count() == 4


def test_windowed_positions_stream_drops_late_report(spark):
    work = tempfile.mkdtemp(prefix="stream-positions-")
    for step in range(6):
        _drop(spark, f"{work}/topic", step)
    msgs = folder_messages(spark, f"{work}/topic/*")
    q = det.start_windowed_positions(msgs, f"{work}/out", f"{work}/cp", trigger=NOW)
    det.await_all([q])
    out = spark.read.parquet(f"{work}/out")
    assert out.where("MMSI = 3").count() == 0
    assert rows_of(out.where("MMSI IN (1, 2)"), "MMSI", "count") == [(1, 1), (1, 1), (2, 1), (2, 1)]


def test_archive_keeps_every_message(spark):
    work = tempfile.mkdtemp(prefix="stream-archive-")
    for step in range(6):
        _drop(spark, f"{work}/topic", step)
    msgs = folder_messages(spark, f"{work}/topic/*")
    q = det.start_file_sink(det.archive_rows(msgs), f"{work}/archive", f"{work}/cp", NOW)
    det.await_all([q])
    assert spark.read.parquet(f"{work}/archive").count() == 6


def test_a_failing_query_stops_the_other(spark):
    import pytest

    work = tempfile.mkdtemp(prefix="stream-fail-")
    for step in range(4):
        _drop(spark, f"{work}/topic", step)
    msgs = folder_messages(spark, f"{work}/topic/*")
    healthy = det.start_file_sink(
        det.archive_rows(msgs), f"{work}/archive", f"{work}/cp-archive", {"processingTime": "1 second"}
    )

    def broken_sink(rows, batch_id):
        raise RuntimeError("alert table unavailable")

    failing = det.start_window_alerts(msgs, [broken_sink], f"{work}/cp-alerts", trigger={"processingTime": "1 second"})
    with pytest.raises(Exception):
        det.await_all([healthy, failing])
    assert not healthy.isActive and not failing.isActive


def _topic(spark, folder, number, rows):
    """Made-up messages (vessel, report time, longitude, broker time) as one drop of the topic."""
    values = [
        (str(m), f'{{"MMSI":{m},"BaseDateTime":"{t}","LAT":0.0,"LON":{lon}}}', "t", 0, number * 100 + i, b)
        for i, (m, t, lon, b) in enumerate(rows)
    ]
    df = spark.createDataFrame(values, "k string, v string, topic string, partition_id int, msg_offset long, b string")
    df.selectExpr(
        "cast(k as binary) msg_key", "cast(v as binary) msg_value", "topic", "partition_id", "msg_offset",
        "cast(b as timestamp) broker_ts",
    ).coalesce(1).write.parquet(f"{folder}/c{number}")


def test_a_clock_that_runs_ahead_closes_no_window_early(spark, tmp_path):
    from berthwatch.streaming import detection as det
    from berthwatch.streaming.sources import folder_messages

    topic = str(tmp_path / "topic")
    _topic(spark, topic, 0, [(9, "2025-01-01T23:59:00", 1.0, "2025-01-01 00:00:30")])
    _topic(spark, topic, 1, [(8, "2025-01-01T00:00:40", 9.0, "2025-01-01 00:00:45")])
    pair = [(1, "2025-01-01T00:01:10", 0.0, "2025-01-01 00:01:12"), (2, "2025-01-01T00:01:12", 0.0001, "2025-01-01 00:01:14")]
    _topic(spark, topic, 2, pair)
    _topic(spark, topic, 3, [(7, "2025-01-01T23:59:10", 1.0001, "2025-01-01 23:59:12")])
    _topic(spark, topic, 4, [(6, "2025-01-03T00:00:00", 5.0, "2025-01-03 00:00:01")])
    out = str(tmp_path / "alerts")
    query = det.start_window_alerts(
        folder_messages(spark, topic + "/*"), [det.batch_folder_writer(out)], str(tmp_path / "cp"),
        trigger={"availableNow": True}, state_partitions=2,
    )
    det.await_all([query])
    found = sorted((r.MMSI1, r.MMSI2) for r in spark.read.parquet(out).collect())
    # Both pairs share two windows each.
    assert found == [(1, 2), (1, 2), (2, 1), (2, 1), (7, 9), (7, 9), (9, 7), (9, 7)]


def test_matches_written_twice_make_one_window(spark, tmp_path):
    from berthwatch.streaming import detection as det

    when = "timestamp'2025-01-01 00:00:00'"
    for n in (0, 1):
        spark.sql(f"select 1 vessel_a, 2 vessel_b, {when} window_start, 5.0D min_distance").select(
            "vessel_a", "vessel_b", "window_start", "min_distance"
        ).write.parquet(str(tmp_path / f"m/batch_id={n}"))
    late = f"select 3 vessel_a, 4 vessel_b, {when} + interval 2 days window_start, 5.0D min_distance"
    spark.sql(late).write.parquet(str(tmp_path / "m/batch_id=2"))
    query = det.start_episodes(
        spark, str(tmp_path / "m"), str(tmp_path / "e"), str(tmp_path / "cp"),
        trigger={"availableNow": True}, state_partitions=2,
    )
    det.await_all([query])
    rows = spark.read.parquet(str(tmp_path / "e")).collect()
    assert [(r.vessel_a, r.windows) for r in rows] == [(1, 1)]


def test_silence_is_told_once_whatever_the_batches(spark, tmp_path):
    from berthwatch.streaming import silence

    def message(mmsi, minute, second=0, late_s=1, lat=1.0):
        at = f"2026-05-04T{minute // 60:02d}:{minute % 60:02d}:{second:02d}"
        value = f'{{"MMSI":{mmsi},"BaseDateTime":"{at}","LAT":{lat},"LON":2.0}}'
        return (b"", value.encode(), "t", 0, 0, at, late_s)

    rows = [message(1, m) for m in range(0, 60, 9)] + [message(1, 75), message(1, 75, lat=-3.0)]  # silent after 00:54
    rows += [message(2, 0), message(2, 10), message(2, 20, late_s=601)]  # each ten minutes after the last, one too late
    rows += [message(3, 50), message(3, 59, 59, late_s=600)]  # just in time
    rows += [(b"", b"junk", "t", 0, 0, "2026-05-04T01:35:00", 0)]  # only shows that time has passed
    frame = spark.createDataFrame(rows, "msg_key binary, msg_value binary, topic string, partition_id int, msg_offset long, at string, late int")
    frame = frame.withColumn("broker_ts", F.timestamp_seconds(F.unix_seconds(F.to_timestamp("at")) + F.col("late"))).drop("at", "late")

    def run(parts, name):
        for k, (start, end) in enumerate(parts):
            part = frame.where(f"broker_ts >= timestamp '2026-05-04 {start}' AND broker_ts < timestamp '2026-05-04 {end}'")
            part.coalesce(1).write.parquet(f"{tmp_path}/{name}/in/{k}")
            query = silence.start_silence_alerts(
                folder_messages(spark, f"{tmp_path}/{name}/in/*"), f"{tmp_path}/{name}/out", f"{tmp_path}/{name}/cp",
                trigger={"availableNow": True},
            )
            query.awaitTermination()
        found = spark.read.parquet(f"{tmp_path}/{name}/out").collect()
        return sorted((r.mmsi, r.last_time.hour * 60 + r.last_time.minute, r.LAT) for r in found)

    expected = [(1, 54, 1.0), (1, 75, -3.0), (2, 0, 1.0), (2, 10, 1.0), (3, 59, 1.0)]
    assert run([("00:00:00", "02:00:00")], "whole") == expected
    assert run([("00:00:00", "00:30:00"), ("00:30:00", "01:10:00"), ("01:10:00", "02:00:00")], "parts") == expected
