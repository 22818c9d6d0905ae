"""Encounters, graph components, quality, alert-table maintenance, cells and routes."""

from __future__ import annotations

import random
from pathlib import Path

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from berthwatch.operators import alert_table, cells, encounters, quality, routes
from berthwatch.operators.graph import connected_components
from berthwatch.session import shared_root
from helpers import reports, rows_of


def matches(spark, rows):
    return spark.createDataFrame(rows, "ws long, MMSI1 int, MMSI2 int, haversine double").select(
        F.timestamp_seconds("ws").alias("window_start"), "MMSI1", "MMSI2", "haversine"
    )


def test_episodes_split_on_gaps_over_300s(spark):
    m = matches(spark, [(0, 1, 2, 50.0), (0, 2, 1, 50.0), (300, 1, 2, 40.0), (630, 2, 1, 30.0), (660, 1, 2, 60.0)])
    got = rows_of(encounters.encounter_episodes(m).select("vessel_a", "vessel_b", F.unix_seconds("episode_start"), F.unix_seconds("episode_end"), "windows", "min_distance"))
    assert got == [(1, 2, 0, 360, 2, 40.0), (1, 2, 630, 720, 2, 30.0)]
    prolonged = encounters.prolonged_encounters(encounters.encounter_episodes(m), 5)
    assert rows_of(prolonged, "duration_s") == [(360,)]


def test_pair_summary_counts_one_direction(spark):
    alerts = spark.createDataFrame([(1, 2, 5.0), (2, 1, 5.0), (1, 2, 7.5), (2, 1, 7.5)], "MMSI1 int, MMSI2 int, haversine double")
    assert rows_of(encounters.pair_summary(alerts)) == [(1, 2, 2, 5.0, 7.5)]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for a, b in edges if a is not None and b is not None and a != b for n in (a, b)}
    return sorted((n, find(n)) for n in nodes)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 1000))
def test_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randint(1, 60), rnd.randint(1, 60)) for _ in range(50)]
    edges += [(i, i + 1) for i in range(100, 130)]  # a long chain
    edges += [(5, None), (7, 7)]
    df = spark.createDataFrame(edges, "src int, dst int")
    got = rows_of(connected_components(df), "node", "component")
    assert got == _union_find(edges)


def test_groups_have_sizes(spark):
    alerts = spark.createDataFrame([(3, 1, 1.0), (1, 3, 1.0), (3, 4, 1.0), (9, 8, 1.0)], "MMSI1 int, MMSI2 int, haversine double")
    got = rows_of(encounters.encounter_groups(alerts))
    assert got == [(1, 1, 3), (3, 1, 3), (4, 1, 3), (8, 8, 2), (9, 8, 2)]


def test_quality_profile_and_quarantine(spark):
    t = "2026-05-04T00:00:00"
    r = reports(spark, [(1, t, 1.0, 1.0), (1, t, 1.0, 1.0), (None, t, 1.0, 1.0), (2, t, None, 1.0), (3, t, 91.0, 181.0), (4, "junk", 1.0, 1.0), (None, None, None, None)])
    profile = dict(rows_of(quality.quality_profile(r)))
    assert profile["rows"] == 7 and profile["repeated_row"] == 1 and profile["all_null"] == 1
    assert profile["null_mmsi"] == 2 and profile["missing_position"] == 2 and profile["no_position"] == 1
    assert profile["bad_time"] == 2 and profile["name_untidy"] == 0 and len(profile) == 13
    reasons = rows_of(quality.quarantined(r), "MMSI", "reason")
    assert reasons == [(2, "missing_position"), (3, "no_position"), (4, "bad_time"), (None, "null_mmsi"), (None, "null_mmsi")]
    assert quality.clean(r).count() == 2
    assert quality.dedupe(r).count() == 6


def test_alert_table_summaries(spark):
    # Made-up alert rows, with replays and NULLs.
    log = spark.createDataFrame(
        [(5, 1, 3.0), (5, 1, 3.0), (5, 2, None), (1, 5, 3.0), (None, 1, 1.0), (2, None, 9.0), (3, 1, 2.0), (3, 2, 2.5)],
        "MMSI1 int, MMSI2 int, haversine double",
    )
    first = alert_table.preview_order(log, 3).collect()
    assert [tuple(r) for r in first] == [(1, 5, 3.0), (2, None, 9.0), (3, 1, 2.0)]
    comp = rows_of(alert_table.compaction(log).where("MMSI1 = 5"))
    assert comp == [(5, 1, 3.0, 2), (5, 2, None, 1)]
    per = dict((r[0], r[1:]) for r in rows_of(alert_table.per_vessel(log)))
    assert per[5] == (3, 2, 3.0) and per[2] == (1, 0, 9.0)
    top = rows_of(alert_table.top_partners(log, 3))
    assert top == [(1, 3, 2), (2, 5, 2), (3, 1, 1)]


def test_crowded_cells_close_to_exact(spark):
    rows = [(100 + (i % 37), f"2026-05-04T01:{i % 60:02d}:00", 10.00123, 20.00456) for i in range(3000)]
    rows += [(1, "2026-05-04T02:00:00", 10.5, 20.5), (2, "bad", 10.0, 20.0)]
    got = cells.crowded_cells(reports(spark, rows), 2).collect()
    assert (got[0].cell_lat, got[0].cell_lon, got[0].reports) == (1000, 2000, 3000)
    assert abs(got[0].vessels - 37) <= 0.05 * 37
    assert got[1].reports == 1


def test_route_timing_and_length(spark):
    plans = spark.createDataFrame([("R", 111200000, 600)], "route string, mmsi int, duration_s int").withColumn(
        "start_time", F.to_timestamp(F.lit("2026-05-04 00:00:00"))
    )
    pts = spark.createDataFrame([("R", i, 0.0, i * 0.001) for i in range(3)], "route string, seq bigint, LAT double, LON double")
    stamped = routes.stamp_times(routes.assign_vessels(pts, plans))
    assert rows_of(stamped, "seq", "BaseDateTime") == [(0, "2026-05-04T00:00:00"), (1, "2026-05-04T00:03:20"), (2, "2026-05-04T00:06:40")]
    rejected = spark.createDataFrame([("R.csv", 9, "x"), ("S.csv", 1, "y")], "file_name string, line_no bigint, line string")
    lengths = rows_of(routes.route_lengths(pts, rejected))
    assert lengths == [("R", 3, 1, 222.6), ("S", 0, 1, 0.0)]


def test_components_leave_only_the_last_steps_files(spark):
    root = Path(shared_root(spark).removeprefix("file:")) / "berthwatch"
    before = set(root.glob("edges-*"))
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src int, dst int")
    assert rows_of(connected_components(chain).select("component").distinct()) == [(0,)]
    assert len(set(root.glob("edges-*")) - before) == 1
    assert connected_components(chain.where("src < 0")).count() == 0
