"""Readers: numbered lines, report CSV, waypoints and JSON messages."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from berthwatch.schema import REPORT_COLUMNS
from berthwatch.sources.messages import decode_reports, encode_reports
from berthwatch.sources.waypoints import parse_waypoints
from helpers import rows_of

HEADER = ",".join(REPORT_COLUMNS)


def lines_frame(spark, name, lines):
    return spark.createDataFrame(
        [(name, i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string"
    )


def test_waypoint_rejects_and_sequence(spark):
    lines = ["55.1,11.2", "x,3", "4", ",8", "55.1;11.2", "", "lat,lon", "NaN,", "12.5,abc", "-1.25,+3"]
    waypoints, rejected = parse_waypoints(lines_frame(spark, "Route_A.csv", lines))
    assert rows_of(waypoints) == [("Route_A", 0, 1, 55.1, 11.2), ("Route_A", 1, 10, -1.25, 3.0)]
    assert len(rows_of(rejected)) == 8


def test_waypoint_sequence_across_blocks(spark):
    from berthwatch.operators.sequence import dense_sequence

    df = spark.range(1, 5001).select(F.lit("r").alias("route"), F.col("id").alias("line_no"))
    df = df.where(F.col("line_no") % 7 != 0)
    got = dense_sequence(df, "route", "line_no", block=64).orderBy("line_no").collect()
    assert [r.seq for r in got] == list(range(len(got)))


def test_json_round_trip_keeps_values_and_nulls(spark):
    # Made-up reports for the test, with odd names and NULLs.
    rows = [
        (1, " 2026-05-04T00:00:05", 1e-4, -180.0, None, 360.0, 511.0, "ÇAKIR \"WIND\"", None, "CS", 70, None, 0.0, 0.0, None, 70, "A"),
        tuple([None] * 17),
    ]
    schema = ", ".join(
        f"{c} {t}" for c, t in zip(REPORT_COLUMNS, ["int", "string"] + ["double"] * 5 + ["string"] * 3 + ["int"] * 2 + ["double"] * 3 + ["int", "string"])
    )
    df = spark.createDataFrame(rows, schema)
    enc = encode_reports(df)
    values = [r.msg_value for r in enc.collect()]
    assert values[1] == "{}"
    back = decode_reports(enc.withColumnRenamed("msg_value", "msg_value"))
    assert rows_of(back) == rows_of(df)
    assert [r.msg_key for r in enc.collect()] == ["1", None]


def test_decode_is_case_sensitive_and_tolerant(spark):
    msgs = spark.createDataFrame(
        [('{"mmsi":5,"LAT":1.0}',), ("junk",), ('{"MMSI":5,"LAT":2',), (None,), ('{"MMSI":"abc","LON":3}',)],
        "msg_value string",
    )
    got = decode_reports(msgs).select("MMSI", "LAT", "LON").collect()
    assert [tuple(r) for r in got] == [(None, 1.0, None), (None, None, None), (None, None, None), (None, None, None), (None, None, 3.0)]


def test_kafka_columns_map_to_message_names(spark):
    from berthwatch.sources.messages import kafka_frame

    # A frame shaped like Spark's Kafka source output; the connector itself is not needed here.
    kafka = spark.createDataFrame(
        [(b"5", b'{"MMSI":5}', "vessel-positions", 3, 42, None, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    framed = kafka_frame(kafka)
    assert framed.columns == ["msg_key", "msg_value", "topic", "partition_id", "msg_offset", "broker_ts"]
    assert decode_reports(framed).first().MMSI == 5


def test_json_of_the_wrong_type_or_with_more_behind_it(spark):
    from berthwatch.sources.messages import decode_reports

    # Made-up, partly corrupted messages.
    expected = {
        '{"MMSI":5,"VesselName":7,"LAT":1.5}': (5, "7", 1.5), '{"MMSI":5} xyz': (5, None, None),
        '{"MMSI":5},{"MMSI":6}': (5, None, None), '{"MMSI":"x","VesselName":"A b "}': (None, "A b ", None),
        '{"LAT":"1.5","VesselName":1.50}': (None, "1.50", None), '{"VesselName" : 2E3, "MMSI":1.0}': (None, "2E3", None),
        '{"VesselName":"1.5","MMSI":3000000000}': (None, "1.5", None), '{"VesselName":null,"mmsi":1,"LAT":2}': (None, None, 2.0),
        '{"VesselName":true,"LAT":NaN}': (None,) * 3, "{'MMSI':5}": (None,) * 3, '[{"MMSI":5}]': (None,) * 3,
        '{"MMSI":5': (None,) * 3, "junk": (None,) * 3, "": (None,) * 3, "[]": (None,) * 3, "{}": (None,) * 3,
    }
    messages = spark.createDataFrame([(v.encode(),) for v in [*expected]] + [(None,)], "msg_value binary")
    rows = decode_reports(messages).collect()
    assert [(r.MMSI, r.VesselName, r.LAT) for r in rows] == [*expected.values(), (None,) * 3]
    some = decode_reports(messages, fields=("LAT", "MMSI"))
    assert some.columns == ["MMSI", "LAT"]
    assert [tuple(r) for r in some.collect()] == [(r.MMSI, r.LAT) for r in rows]


def test_fields_follow_each_files_header(spark, tmp_path):
    from berthwatch.plans import jobs

    for name, text in (("a", "MMSI,LAT,LON\n1,10.5,20.5\n"), ("b", "LON,extra,MMSI,LAT\n20.5,x,2,10.5\n\n7\n")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "export.csv").write_text(text)
    rows = jobs.read_report_exports(spark, [str(tmp_path / "a"), str(tmp_path / "b")]).collect()
    assert sorted((r.MMSI or 0, r.LAT or 0, r.LON) for r in rows) == [(0, 0, 7.0), (1, 10.5, 20.5), (2, 10.5, 20.5)]


def test_names_survive_the_track_file(spark, tmp_path):
    from berthwatch.sinks import writers

    name = '  PAD "X", y  '  # made up
    writers.write_single_csv(spark.createDataFrame([(1.5, name)], "LAT double, VesselName string"), str(tmp_path / "t"))
    back = spark.read.csv(str(tmp_path / "t"), header=True, escape='"')
    assert back.first().VesselName == name
