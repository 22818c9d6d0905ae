"""Jobs and reports on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from berthwatch.operators import encounters, profiles, proximity, tracks
from berthwatch.plans import jobs
from berthwatch.plans.queries import late_messages
from berthwatch.sinks import writers
from helpers import reports, rows_of


def test_report_files_become_timed_messages(spark, tmp_path):
    rest = "," * 13
    lines = spark.createDataFrame(
        [
            ("north.csv", 1, f"7,,1.0,2.0{rest}"),
            ("north.csv", 2, "not a report"),
            ("north.csv", 3, f"7,,1.5,2.5{rest}"),
            ("unplanned.csv", 1, f"8,,3.0,4.0{rest}"),
        ],
        "file_name string, line_no bigint, line string",
    )
    plans = spark.createDataFrame([("north", 7, "2024-01-01 00:00:00", 3)], "route string, mmsi int, start_time string, duration_s int")
    topic, rejects = str(tmp_path / "topic"), str(tmp_path / "rejects")
    rows = jobs.report_files_to_messages(lines, plans, writers.TopicTarget("reports", folder=topic), rejects)
    # Two valid points share three seconds: the second one is due after 1.5 s, written as 1 s.
    assert rows_of(rows, "route", "seq", "msg_key", "MMSI", "BaseDateTime", "LAT", "LON") == [
        ("north", 0, "7", 7, "2024-01-01T00:00:00", 1.0, 2.0),
        ("north", 1, "7", 7, "2024-01-01T00:00:01", 1.5, 2.5),
    ]
    assert rows_of(spark.read.parquet(topic), "key", "value") == [
        ("7", '{"MMSI":7,"BaseDateTime":"2024-01-01T00:00:00","LAT":1.0,"LON":2.0}'),
        ("7", '{"MMSI":7,"BaseDateTime":"2024-01-01T00:00:01","LAT":1.5,"LON":2.5}'),
    ]
    assert rows_of(spark.read.parquet(rejects), "file_name", "line_no") == [("north.csv", 2)]


def test_late_messages_by_their_later_window(spark):
    # The later window of 00:00:10 ends at 00:01:00, that of 00:00:30 at 00:01:30.
    sent = [
        (1, "00:00:10", "00:11:00"),
        (2, "00:00:10", "00:11:00.5"),
        (3, "00:00:30", "00:11:00.5"),
        (4, "00:00:30", "00:11:31"),
        (5, "at noon", "23:00:00"),
    ]
    messages = spark.createDataFrame(
        [(0, i, f'{{"MMSI":{i},"BaseDateTime":"2024-01-01T{t}"}}', f"2024-01-01 {b}") for i, t, b in sent],
        "partition_id int, msg_offset bigint, msg_value string, b string",
    ).withColumn("broker_ts", F.to_timestamp("b"))
    assert rows_of(late_messages(messages), "msg_offset", "MMSI", "lag_s") == [(2, 2, 650), (4, 4, 661)]


def test_tracks_of_an_encounter(spark):
    episode = spark.sql(
        "SELECT 1 vessel_a, 2 vessel_b, timestamp'2024-01-01 00:00:00' episode_start, timestamp'2024-01-01 00:01:00' episode_end"
    )
    seen = reports(
        spark,
        [
            (1, "2024-01-01T00:00:00", 1.0, 2.0),
            (1, "2024-01-01T00:01:00", 1.1, 2.0),  # the end is not part of the encounter
            (2, "2024-01-01T00:00:59", None, 2.0),
            (3, "2024-01-01T00:00:10", 1.0, 2.0),
            (2, "2023-12-31T23:59:59", 1.0, 2.0),
        ],
    )
    got = encounters.encounter_tracks(seen, episode)
    assert rows_of(got, "vessel_a", "vessel_b", "mmsi", "LAT", "loc") == [
        (1, 2, 1, 1.0, "POINT(2.00000000 1.00000000)"),
        (1, 2, 2, None, None),
    ]


def test_profile_takes_the_latest_value_of_each_field(spark):
    rows = [
        (1, "2024-01-01T00:00:02", "NEW", None),
        (1, "2024-01-01T00:00:01", "OLD", "CALL"),
        (1, "2024-01-01T00:00:03", None, None),
        (1, "no time", "NEVER", "NEVER"),
        (None, "2024-01-01T00:00:03", "NOBODY", None),
    ]
    named = spark.createDataFrame(rows, "MMSI int, BaseDateTime string, VesselName string, CallSign string")
    others = [F.lit(None).cast("string").alias(c) for c in profiles.STATIC_FIELDS if c not in named.columns]
    got = profiles.vessel_profiles(named.select("*", *others))
    span = F.unix_seconds("last_seen") - F.unix_seconds("first_seen")
    assert rows_of(got.select("mmsi", "reports", span, "VesselName", "CallSign")) == [(1, 3, 2, "NEW", "CALL")]


def test_flagged_tracks_hold_every_report_of_flagged_vessels(spark):
    seen = reports(spark, [(1, None, 1.0, 2.0), (1, None, 1.0, 2.0), (1, None, None, 2.0), (2, None, 5.0, 5.0), (None, None, 1.0, 2.0)])
    alerts = spark.createDataFrame([(1, 2, 5.0), (1, 3, 5.0), (None, 1, 5.0)], "MMSI1 int, MMSI2 int, haversine double")
    here = "POINT(2.00000000 1.00000000)"
    assert rows_of(tracks.flagged_tracks(seen, alerts)) == [(1, here), (1, here), (1, None)]


def test_planning_starts_no_job(spark, tmp_path):
    header = "MMSI,BaseDateTime,LAT,LON"
    (tmp_path / "a.csv").write_text(f"{header}\n1,2024-01-01T00:00:00,0.0,0.0\n2,2024-01-01T00:00:00,0.0,0.0001\n")
    spark.sparkContext.setJobGroup("planning", "planning")
    try:
        found = jobs.read_report_exports(spark, str(tmp_path))
        for join in (proximity.pairs_by_distance, proximity.pairs_by_distance_time, proximity.pairs_by_window):
            join(found)._jdf.queryExecution().executedPlan()
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
        assert proximity.pairs_by_distance(found).count() == 2
        assert spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_compaction_leaves_the_old_table_beside_the_new_one(spark, tmp_path):
    path = str(tmp_path / "alerts")
    old = spark.createDataFrame([(1, 2, 5.0), (1, 2, 5.0), (None, 2, None)], "MMSI1 int, MMSI2 int, haversine double")
    writers.write_table(old, path)
    assert rows_of(jobs.replace_with_compacted(spark, path), "MMSI1", "copies") == [(1, 2), (None, 1)]
    assert rows_of(spark.read.parquet(path)) == [(1, 2, 5.0), (None, 2, None)]
    (before,) = tmp_path.glob("alerts-old-*")
    assert rows_of(spark.read.parquet(str(before))) == rows_of(old)
    with pytest.raises(AnalysisException):
        writers.write_table(old, path)


def test_pairs_one_way_are_half_of_both(spark):
    near = reports(spark, [(3, None, 0.0, 179.9999), (1, None, 0.0, -179.9999), (1, None, 0.0, 180.0), (2, None, 9.0, 0.0)])
    both = rows_of(proximity.proximity_pairs(near, 100.0), "MMSI1", "LON1", "MMSI2", "LON2")
    one = rows_of(proximity.proximity_pairs(near, 100.0, both_ways=False), "MMSI1", "LON1", "MMSI2", "LON2")
    assert one == [(1, -179.9999, 3, 179.9999), (1, 180.0, 3, 179.9999)]
    assert both == sorted(one + [(c, d, a, b) for a, b, c, d in one])
