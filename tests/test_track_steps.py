"""Track breaks, positions between reports, meetings at sea, archive loads and late alerts, by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from berthwatch.operators import encounters, late_alerts, quality, steps
from berthwatch.plans import jobs
from helpers import reports, rows_of

DAY = "2026-05-04T"


def test_breaks_across_spans_and_repeats(spark):
    r = reports(spark, [
        (1, DAY + "00:50:00", 0.0, 0.0), (1, DAY + "00:50:00", 0.0, 0.0),
        (1, DAY + "00:59:59", 0.0, 0.0),  # 599 s: no silence
        (1, DAY + "03:00:00", 0.0, 0.0),  # silent, two hours without a report between
        (1, DAY + "03:00:10", 0.0, 0.01),  # 1,113 m in 10 s
        (1, DAY + "03:00:10", 0.0, 0.01),
        (1, DAY + "03:00:50", 0.0, 0.02),  # 1,113 m in 40 s: possible
        (2, DAY + "03:00:00", 0.0, 0.0), (None, DAY + "05:00:00", 0.0, 0.0), (2, "junk", 9.0, 9.0),
    ])
    got = rows_of(steps.track_breaks(r), "mmsi", "gap_s", "distance_m", "silent", "jump")
    assert got == [(1, 10, 1113.2, False, True), (1, 7201, 0.0, True, False)]


def test_places_between_reports_cross_the_antimeridian(spark):
    r = reports(spark, [
        (1, DAY + "00:00:30", 0.0, 179.99), (1, DAY + "00:02:30", 0.0, -179.99),
        (2, DAY + "00:01:30", 0.0, 180.0), (2, DAY + "00:02:00", 0.0, 180.0),
        (3, DAY + "00:01:00", 5.0, 5.0), (3, DAY + "00:01:00", 6.0, 6.0),  # two places at once
    ])
    minute = F.date_format("minute", "HH:mm").alias("at")
    got = rows_of(steps.minute_positions(r).select("MMSI", minute, "LAT", F.round("LON", 6)))
    assert got == [(1, "00:01", 0.0, 179.995), (1, "00:02", 0.0, -179.995), (2, "00:02", 0.0, 180.0)]
    assert rows_of(steps.interpolated_approaches(r, 600.0), "vessel_a", "vessel_b", "distance_m") == [(1, 2, 556.6)]
    assert rows_of(steps.interpolated_approaches(r, 500.0)) == []


def test_times_with_several_places_are_left_out_between_spans(spark):
    r = reports(spark, [
        (1, DAY + "00:58:00", 0.0, 0.0), (1, DAY + "00:58:00", 0.0, 0.0),
        (1, DAY + "00:59:00", 5.0, 0.0), (1, DAY + "00:59:00", 5.0, 1.0), (1, DAY + "00:59:00", 5.0, 0.0),
        (1, DAY + "01:00:00", 7.0, 0.0), (1, DAY + "01:00:00", 6.0, 0.0),
        (1, DAY + "01:02:00", 0.04, 0.0),
        (None, DAY + "01:00:00", 0.0, 0.0), (1, "junk", 0.0, 0.0), (1, DAY + "01:01:00", None, 0.0),
        (2, DAY + "01:00:00", 0.0, 0.0),
    ])
    minute = F.date_format("minute", "HH:mm").alias("at")
    got = rows_of(steps.minute_positions(r).select("MMSI", minute, F.round("LAT", 6)))
    assert got == [(1, "00:58", 0.0), (1, "00:59", 0.01), (1, "01:00", 0.02), (1, "01:01", 0.03), (1, "01:02", 0.04)]
    assert rows_of(steps.minute_positions(r.where("MMSI = 2"))) == []


def test_places_between_reports_need_one_shuffle_of_the_reports(spark, sf0001):
    places = steps.minute_positions(spark.read.parquet(f"{sf0001}/position_reports.parquet"))
    places.collect()
    final = places._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [x for x in final.splitlines() if "Exchange hashpartitioning" in x and "ReusedExchange" not in x]
    # The reports by vessel and hour, and the ends of each such hour by vessel.
    assert len(shuffles) == 2


def _episode(spark, a, b):
    row = spark.createDataFrame([(a, b, 600, 5.0)], "vessel_a int, vessel_b int, duration_s long, min_distance double")
    return row.select(
        "*", F.lit("2026-05-04 00:00:00").cast("timestamp").alias("episode_start"),
        F.lit("2026-05-04 00:10:00").cast("timestamp").alias("episode_end"),
    )


def test_meetings_leave_out_moored_vessels_and_carry_the_last_names(spark):
    base = reports(spark, [
        (1, DAY + "00:00:00", 91.0, 181.0), (1, DAY + "00:01:00", 2.0, 3.0), (1, DAY + "00:01:00", 1.0, 4.0),
        (2, DAY + "00:00:30", 1.0, 4.0), (3, DAY + "00:05:00", 1.0, 4.0), (3, DAY + "00:10:00", 1.0, 4.0),
        (1, DAY + "09:00:00", 1.0, 4.0),
    ])
    # Made-up names: the latest report of vessel 1 gives its name, at 09:00; vessel 2 has none.
    name = F.when(F.col("MMSI") == 1, F.substring("BaseDateTime", 12, 5))
    moored_at_end = F.when((F.col("MMSI") == 3) & F.col("BaseDateTime").endswith("00:10:00"), 5)
    r = base.withColumn("VesselName", name).withColumn("Status", moored_at_end.cast("int"))
    cols = ["vessel_a", "vessel_b", "lat", "lon", "name_a", "name_b"]
    both = _episode(spark, 1, 2).unionByName(_episode(spark, 1, 3))
    got = rows_of(encounters.meetings_at_sea(r, both), *cols)
    # The end of an episode does not belong to it, so vessel 3 was not yet moored.
    assert got == [(1, 2, 1.0, 4.0, "09:00", None), (1, 3, 1.0, 4.0, "09:00", None)]
    moored = r.withColumn("Status", F.when(F.col("MMSI") == 3, 1).cast("int"))
    assert rows_of(encounters.meetings_at_sea(moored, both), "vessel_b") == [(2,)]


def test_a_second_load_adds_nothing(spark, tmp_path):
    rows = [(1, DAY + "00:00:00", 1.0, 1.0), (1, DAY + "00:00:00", 1.0, 1.0), (2, DAY + "00:00:00", 1.0, 1.0),
            (None, DAY + "00:00:00", 1.0, 1.0), (3, "junk", 1.0, 1.0)]
    exports = reports(spark, rows).select(F.lit("a.csv").alias("file_name"), F.lit(2).cast("long").alias("line_no"), "*")
    held = reports(spark, rows[2:3])
    archive, bad = str(tmp_path / "archive"), str(tmp_path / "bad")
    added = jobs.add_to_archive(exports, held, archive, bad)
    assert rows_of(added.select(F.col("report_date").cast("string"), "MMSI")) == [("2026-05-04", 1)]
    assert rows_of(spark.read.parquet(bad), "file_name", "line_no", "reason") == [("a.csv", 2, "bad_time"), ("a.csv", 2, "null_mmsi")]
    now = held.unionByName(spark.read.parquet(archive).drop("report_date"))
    quarantined = rows_of(spark.read.parquet(bad))
    assert jobs.add_to_archive(exports, now, archive, bad).count() == 0
    assert rows_of(spark.read.parquet(bad)) == quarantined
    assert spark.read.parquet(archive).count() == 1
    # A name that differs only in a space is another report.
    assert quality.not_held(held.withColumn("VesselName", F.lit("A ")), held.withColumn("VesselName", F.lit("A"))).count() == 1


def _messages(spark, rows):
    """Made-up messages of vessels near 0, 0 at 00:00:10, with their broker times."""
    value = '{{"MMSI":{},"BaseDateTime":"2026-05-04T00:00:10","LAT":0.0,"LON":{}}}'
    df = spark.createDataFrame([(value.format(m, lon).encode(), t) for m, lon, t in rows], "msg_value binary, t string")
    return df.select("msg_value", F.col("t").cast("timestamp").alias("broker_ts"))


def test_late_alerts_need_a_position_that_only_came_late(spark, tmp_path):
    on_time, late = "2026-05-04 00:11:00", "2026-05-04 00:11:01"
    m = _messages(spark, [(1, 0.0, on_time), (2, 0.0001, on_time), (2, 0.0001, late), (3, 0.0002, late)])
    got = rows_of(late_alerts.missed_alerts(m), "MMSI1", "MMSI2", "haversine")
    # Each pair lies in two windows.
    assert got == sorted([(1, 3, 22.3), (3, 1, 22.3), (2, 3, 11.1), (3, 2, 11.1)] * 2)
    table = str(tmp_path / "alerts")
    for _ in range(2):  # the second run finds nothing new
        jobs.backfill_late_alerts(m, table, str(tmp_path / "added"))
        assert rows_of(spark.read.parquet(table), "MMSI1", "MMSI2", "haversine") == got
