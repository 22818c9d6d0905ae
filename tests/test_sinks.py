"""Writers: JDBC append, single-file and per-route CSV, topic folders, the by-day archive."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from berthwatch.plans import jobs
from berthwatch.sinks import writers
from berthwatch.sources.messages import decode_reports
from helpers import reports, rows_of

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def _derby():
    # An in-memory database inside this JVM; nothing listens on a port.
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:10]};create=true"


def test_jdbc_append_keeps_earlier_rows(spark):
    target = writers.JdbcTarget(_derby(), "alerts", {"driver": DERBY})
    old = spark.createDataFrame([(1, 2, 3.5), (None, 2, None)], "MMSI1 int, MMSI2 int, haversine double")
    new = spark.createDataFrame([(1, 2, 3.5), (7, 8, 9.0)], "MMSI1 int, MMSI2 int, haversine double")
    writers.jdbc_append(old, target)
    writers.jdbc_append(new, target)
    back = spark.read.format("jdbc").option("url", target.url).option("dbtable", "alerts").option("driver", DERBY).load()
    assert rows_of(back) == rows_of(old.unionByName(new))


def test_stream_fan_out_writes_every_sink(spark):
    from berthwatch.streaming import detection as det

    target = writers.JdbcTarget(_derby(), "stream_alerts", {"driver": DERBY})
    folder = tempfile.mkdtemp(prefix="fanout-")
    batch = spark.createDataFrame(
        [("2024-01-01 00:00:00", 1, 0.0, 0.0, "2024-01-01 00:00:10"), ("2024-01-01 00:00:00", 2, 0.0, 0.0001, "2024-01-01 00:00:20")],
        "ws string, MMSI int, LAT double, LON double, t string",
    ).select(F.to_timestamp("ws").alias("window_start"), "MMSI", "LAT", "LON", F.to_timestamp("t").alias("BaseDateTime"))
    sinks = [det.batch_folder_writer(folder), det.jdbc_writer(target, ["MMSI1", "MMSI2", "haversine"])]
    run = det.fan_out(lambda b: det.closed_window_alerts(b, 70.0, False).drop("window_start"), sinks)
    run(batch, 7)
    run(batch, 7)  # a replayed batch leaves each alert once in the folder and the database
    assert rows_of(spark.read.parquet(folder)) == [(1, 2, 11.1, 7), (2, 1, 11.1, 7)]
    db = spark.read.format("jdbc").option("url", target.url).option("dbtable", "stream_alerts").option("driver", DERBY).load()
    assert db.count() == 2 and rows_of(db.select("batch_id").distinct()) == [(7,)]


def test_single_csv_file_with_header(spark):
    out = tempfile.mkdtemp(prefix="track-") + "/out"
    # A made-up vessel name with a comma and a non-ASCII letter.
    r = reports(spark, [(5, None, 1.5, 2.5), (5, None, None, 3.0), (6, None, 0.0, 0.0)])
    track = jobs.export_vessel_track(r.withColumn("VesselName", F.lit("ÇAKIR, WIND")), 5, out)
    files = [p for p in Path(out).iterdir() if p.name.endswith(".csv")]
    assert len(files) == 1
    lines = files[0].read_text(encoding="utf-8").splitlines()
    assert lines[0] == "LAT,LON,VesselName" and len(lines) == 3
    assert track.count() == 2


def test_publish_to_folder_decodes_back(spark):
    folder = tempfile.mkdtemp(prefix="topic-") + "/t"
    r = reports(spark, [(5, "2026-05-04T00:00:00", 1.5, 2.5), (None, None, None, None)])
    jobs.replay_archive(r, writers.TopicTarget("vessel-positions", folder=folder))
    sent = spark.read.parquet(folder)
    assert rows_of(sent.select("key")) == [("5",), (None,)]
    back = decode_reports(sent.withColumnRenamed("value", "msg_value"))
    assert rows_of(back) == rows_of(r)


def test_archive_by_day_prunes_partitions(spark):
    path = tempfile.mkdtemp(prefix="byday-") + "/a"
    r = reports(spark, [(1, "2026-05-04T10:00:00", 1.0, 1.0), (2, "2026-05-05T10:00:00", 1.0, 1.0), (3, "junk", 1.0, 1.0)])
    back = jobs.archive_by_day(spark, r, path)
    assert back.count() == 3
    one = back.where(F.col("report_date") == F.lit("2026-05-04").cast("date"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_date" in plan
    assert rows_of(one.select("MMSI")) == [(1,)]
    assert rows_of(back.where(F.col("report_date").isNull()).select("MMSI")) == [(3,)]


def test_validation_tables_partition_the_input(spark, sf001):
    from collections import Counter

    from berthwatch.schema import REPORT_COLUMNS

    work = tempfile.mkdtemp(prefix="validate-")
    r = spark.read.parquet(f"{sf001}/position_reports.parquet")
    quarantined = jobs.validate_reports(r, f"{work}/clean", f"{work}/quarantine")
    clean = spark.read.parquet(f"{work}/clean")

    def bag(df):
        return Counter(tuple("NaN" if v != v else v for v in row) for row in df.select(*REPORT_COLUMNS).collect())

    assert bag(clean) + bag(quarantined) == bag(r)
    assert quarantined.where("reason IS NULL").count() == 0


def test_stream_archive_in_a_database(spark, tmp_path):
    from berthwatch.schema import MESSAGE_SCHEMA
    from berthwatch.streaming import detection as det
    from berthwatch.streaming.sources import folder_messages

    target = writers.JdbcTarget(_derby(), "reports", {"driver": DERBY})
    sent = dt.datetime(2024, 1, 1)
    for step, value in enumerate([b'{"MMSI":5,"LAT":1.5}', b"not JSON"]):  # made-up messages
        row = (b"5", value, "vessel-positions", 0, step, sent)
        spark.createDataFrame([row], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/topic/m{step}")
        messages = folder_messages(spark, f"{tmp_path}/topic/*")
        # The second start goes on from the checkpoint and adds only the new message.
        det.await_all([det.start_database_archive(messages, target, f"{tmp_path}/cp", {"availableNow": True})])
    back = spark.read.format("jdbc").option("url", target.url).option("dbtable", "reports").option("driver", DERBY).load()
    assert rows_of(back, "MMSI", "LAT", "VesselName", "batch_id") == [(5, 1.5, None, 0), (None, None, None, 1)]
