"""The grid proximity join: golden rows, boundaries, brute-force equality and plan shape."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from berthwatch.functions import haversine_m, round_metres, valid_position
from berthwatch.operators import proximity
from helpers import reports, rows_of

# Made-up reports on the equator and one meridian, where a degree is 111,319.49 m either way.
METRE = 1 / 111_319.490793
MEETINGS = [
    (201, "2025-02-03T08:00:10", 0.0, 20.0), (202, "2025-02-03T08:00:10", 0.0, 20.0 + 30 * METRE),
    (203, "2025-02-03T08:00:50", 5.0, 20.0), (204, "2025-02-03T08:01:05", 5.0 + 60 * METRE, 20.0),
    (205, "2025-02-03T08:00:00", -8.0, 20.0), (206, "2025-02-03T08:20:00", -8.0 + 45 * METRE, 20.0),
    (207, "2025-02-03T08:00:00", -9.0, 20.0), (208, "2025-02-03T08:00:00", -9.0 + 90 * METRE, 20.0),
]


def test_distances_worked_out_by_hand(spark):
    r = reports(spark, MEETINGS)
    first, second, third = [(a, b, d) for a, b, d in ((201, 202, 30.0), (203, 204, 60.0), (205, 206, 45.0))]

    def both(*pairs):
        return sorted([*pairs, *((b, a, d) for a, b, d in pairs)])

    assert rows_of(proximity.pairs_by_distance(r, 70.0)) == both(first, second, third)
    assert rows_of(proximity.pairs_by_distance_time(r, 70.0, 2)) == both(first, second)
    # 08:00:10 lies in two windows; 08:00:50 and 08:01:05 share the one from 08:00:30.
    assert rows_of(proximity.pairs_by_window(r, 70.0)) == both(first, first, second)


def test_every_join_takes_a_metric(spark):
    r = reports(spark, MEETINGS)

    def halved(lat1, lon1, lat2, lon2):
        return haversine_m(lat1, lon1, lat2, lon2) / 2

    own = {"metric": halved, "candidate_radius_m": 100.0}
    assert (207, 208, 45.0) in rows_of(proximity.pairs_by_distance(r, 50.0, **own))
    assert (207, 208, 45.0) in rows_of(proximity.pairs_by_distance_time(r, 50.0, 2, **own))
    assert (207, 208, 45.0) in rows_of(proximity.pairs_by_window(r, 50.0, **own))
    assert len(rows_of(proximity.pairs_detailed(r, 50.0, 2, **own))) == 6


def test_pairs_in_a_box_across_the_antimeridian(spark):
    day = "2025-02-03T"
    rows = [
        (1, day + "08:00:00", 10.0, 179.9999), (2, day + "09:00:00", 10.0, -179.9999), (3, day + "08:00:00", 10.0, 179.9999),
        (4, day + "10:00:00", 10.0, 180.0), (5, day + "08:00:00", 10.1, 179.9999), (6, None, 10.0, 180.0),
    ]
    area = (9.0, 10.0, 179.9999, -179.9, day + "08:00:00", day + "10:00:00")
    got = rows_of(proximity.pairs_in_area(reports(spark, rows), *area), "MMSI1", "MMSI2")
    assert got == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]


def test_boundaries(spark):
    t = "2024-01-01T00:00:00"
    same_place = reports(spark, [(1, t, 10.0, 10.0), (2, t, 10.0, 10.0)])
    assert rows_of(proximity.pairs_by_distance(same_place, 100.0)) == [(1, 2, 0.0), (2, 1, 0.0)]
    same_vessel = reports(spark, [(1, t, 10.0, 10.0), (1, t, 10.0, 10.0)])
    assert rows_of(proximity.pairs_by_distance(same_vessel, 100.0)) == []
    inside = reports(spark, [(1, t, 0.0, 0.0), (2, t, 0.0, 0.0006285), (3, t, 0.0, 10.0), (4, t, 0.0, 10.000629)])
    assert rows_of(proximity.pairs_by_distance(inside, 70.0)) == [(1, 2, 70.0), (2, 1, 70.0)]
    wrap = reports(spark, [(1, t, 0.0, 179.9998), (2, t, 0.0, -179.9998), (3, t, 89.9998, 0.0), (4, t, 89.9998, 180.0)])
    assert len(rows_of(proximity.pairs_by_distance(wrap, 70.0))) == 4


def test_time_band_edges(spark):
    rows = [
        (1, "2024-01-01T00:00:00", 1.0, 1.0), (2, "2024-01-01T00:29:29", 1.0, 1.0),
        (3, "2024-01-01T03:00:00", 2.0, 2.0), (4, "2024-01-01T03:29:30", 2.0, 2.0),
    ]
    got = rows_of(proximity.pairs_by_distance_time(reports(spark, rows), 50.0, 30), "MMSI1", "MMSI2")
    assert got == [(1, 2), (2, 1)]


def test_window_slots(spark):
    def count(a, b):
        r = reports(spark, [(1, f"2024-01-01T00:00:{a:02d}", 0.0, 0.0), (2, b, 0.0, 0.0001)])
        return len(rows_of(proximity.pairs_by_window(r, 70.0)))

    assert count(0, "2024-01-01T00:00:29") == 4
    assert count(0, "2024-01-01T00:00:59") == 2
    assert count(29, "2024-01-01T00:01:00") == 0


def test_duplicates_nulls_and_bad_times(spark):
    t = "2024-01-01T00:00:10"
    base = [(1, t, 0.0, 0.0), (2, t, 0.0, 0.0001)]
    dup = reports(spark, base + [base[0]])
    assert len(rows_of(proximity.pairs_by_distance(dup, 70.0))) == 4
    assert len(rows_of(proximity.pairs_by_window(dup, 70.0))) == 4
    counts = rows_of(proximity.windowed_positions(dup).where("MMSI = 1"), "count")
    assert counts == [(2,), (2,)]
    nulls = reports(spark, base + [(None, t, 0.0, 0.0), (3, t, None, 0.0), (4, t, float("nan"), 0.0), (5, t, 91.0, 181.0)])
    assert len(rows_of(proximity.pairs_by_distance(nulls, 70.0))) == 2
    junk = reports(spark, [(1, "junk", 0.0, 0.0), (2, t, 0.0, 0.0001)])
    assert len(rows_of(proximity.pairs_by_distance(junk, 70.0))) == 2
    assert rows_of(proximity.pairs_by_distance_time(junk, 70.0, 30)) == []
    assert rows_of(proximity.pairs_by_window(junk, 70.0)) == []


def test_equal_reports_are_counted_before_they_enter_their_windows(spark):
    t = "2024-01-01T00:00:10"
    found = proximity.windowed_positions(reports(spark, [(None, t, 0.0, None)] * 3 + [(1, "junk", 0.0, 0.0)]))
    starts = F.unix_seconds("window_start") - F.unix_seconds(F.lit("2024-01-01T00:00:00Z").cast("timestamp"))
    assert rows_of(found.select(starts.alias("start"), "MMSI", "LAT", "LON", "count")) == [
        (-30, None, 0.0, None, 3), (0, None, 0.0, None, 3),
    ]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.find("Generate") < plan.find("Aggregate")


def _brute_force(df, meters):
    a = df.select(*[F.col(c).alias(f"{c}1") for c in ("MMSI", "LAT", "LON")])
    b = df.select(*[F.col(c).alias(f"{c}2") for c in ("MMSI", "LAT", "LON")])
    d = haversine_m("LAT1", "LON1", "LAT2", "LON2")
    # A cross join is the independent check here, on a few hundred test rows only.
    pairs = a.crossJoin(b).where(
        (F.col("MMSI1") != F.col("MMSI2")) & valid_position("LAT1", "LON1") & valid_position("LAT2", "LON2") & (d < meters)
    )
    return pairs.select("MMSI1", "MMSI2", round_metres(d).alias("haversine"))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000), meters=st.sampled_from([5.0, 70.0, 300.0]))
def test_grid_equals_brute_force(spark, seed, meters):
    rnd = random.Random(seed)
    centres = [(rnd.uniform(-89.99, 89.99), rnd.uniform(-180, 180)) for _ in range(3)]
    centres.append((0.0, 179.9999))
    rows = []
    for i in range(150):
        lat, lon = rnd.choice(centres)
        lat = max(-90.0, min(90.0, lat + rnd.gauss(0, 0.002)))
        lon = ((lon + rnd.gauss(0, 0.002) + 180.0) % 360.0) - 180.0
        rows.append((rnd.randint(1, 40), "2024-01-01T00:00:00", lat, lon))
    rows += [(None, "2024-01-01T00:00:00", 0.0, 0.0), (7, None, None, 1.0), (8, "x", 91.0, 181.0)]
    df = reports(spark, rows)
    assert rows_of(proximity.pairs_by_distance(df, meters)) == rows_of(_brute_force(df, meters))
    spread = df.repartition(5)
    assert rows_of(proximity.pairs_by_distance(spread, meters)) == rows_of(_brute_force(df, meters))


def test_mirrored_rows(spark, sf0001):
    r = spark.read.parquet(f"{sf0001}/position_reports.parquet")
    got = proximity.pairs_by_window(r, 70.0)
    mirror = got.select(F.col("MMSI2").alias("MMSI1"), F.col("MMSI1").alias("MMSI2"), "haversine")
    assert rows_of(got) == rows_of(mirror)


def test_plans_have_no_nested_loop_or_python(spark, sf0001):
    r = spark.read.parquet(f"{sf0001}/position_reports.parquet")
    for df in (
        proximity.pairs_by_distance(r),
        proximity.pairs_by_distance_time(r),
        proximity.pairs_by_window(r),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan
        assert "ShuffledHashJoin" in plan or "SortMergeJoin" in plan


def test_both_sides_share_one_input(spark, sf0001):
    r = spark.read.parquet(f"{sf0001}/position_reports.parquet")
    df = proximity.pairs_by_window(r)
    df.collect()
    assert "ReusedExchange" in df._jdf.queryExecution().executedPlan().toString()


def test_reports_are_shuffled_once_for_both_sides(spark, sf0001):
    r = spark.read.parquet(f"{sf0001}/position_reports.parquet")
    for df in (proximity.pairs_by_distance(r), proximity.pairs_by_distance_time(r)):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("ReusedExchange") == 1 and plan.count("FileScan") == 1


def test_repeats_and_unusable_rows_where_pairs_share_several_cubes(spark):
    # Neighbours 33 m apart on a line of 3.3 km, so that many pairs lie around the borders of cubes.
    line = [(i % 3, "2024-01-01T00:00:00", 10.0 + i * 0.0003, 20.0) for i in range(100)]
    rows = line + line[::7] + [(None, *line[5][1:]), (9, line[5][1], None, 20.0), (9, None, 10.0, 20.0)]
    df = reports(spark, rows)
    for meters in (40.0, 70.0):
        assert rows_of(proximity.pairs_by_distance(df, meters)) == rows_of(_brute_force(df, meters))


def test_custom_metric_requires_candidate_radius(spark):
    import pytest

    from berthwatch.functions import equirectangular_m

    df = reports(spark, [(1, None, 0.0, 0.0)])
    with pytest.raises(ValueError):
        proximity.proximity_pairs(df, 100.0, metric=equirectangular_m)


def _brute_force_windows(spark, df, meters):
    wp = proximity.windowed_positions(df).where(F.col("MMSI").isNotNull() & valid_position())
    a = wp.select("window_start", *[F.col(c).alias(f"{c}1") for c in ("MMSI", "LAT", "LON")])
    b = wp.select(F.col("window_start").alias("ws2"), *[F.col(c).alias(f"{c}2") for c in ("MMSI", "LAT", "LON")])
    d = haversine_m("LAT1", "LON1", "LAT2", "LON2")
    # A cross join is the independent check here, on a few hundred test rows only.
    pairs = a.crossJoin(b).where((F.col("window_start") == F.col("ws2")) & (F.col("MMSI1") != F.col("MMSI2")) & (d < meters))
    return pairs.select("MMSI1", "MMSI2", round_metres(d).alias("haversine"))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000))
def test_window_grid_equals_brute_force(spark, seed):
    rnd = random.Random(seed)
    centres = [(rnd.uniform(-89.9, 89.9), rnd.uniform(-180, 180)) for _ in range(2)] + [(0.0, 180.0)]
    rows = []
    for _ in range(200):
        lat, lon = rnd.choice(centres)
        lat = max(-90.0, min(90.0, lat + rnd.gauss(0, 0.0005)))
        lon = ((lon + rnd.gauss(0, 0.0005) + 180.0) % 360.0) - 180.0
        t = f"2024-01-01T00:{rnd.randint(0, 4):02d}:{rnd.randint(0, 59):02d}"
        rows.append((rnd.randint(1, 25), t, lat, lon))
    df = reports(spark, rows)
    assert rows_of(proximity.pairs_by_window(df, 70.0)) == rows_of(_brute_force_windows(spark, df, 70.0))


def test_positions_join_once_for_all_their_windows(spark):
    times = [f"2024-01-01T00:0{i * 7 // 60}:{i * 7 % 60:02d}" for i in range(60)]
    rows = [(i % 4, t, 10.0 + i % 5 * 0.0002, 180.0 - i % 2 * 360.0) for i, t in enumerate(times)]
    rows += rows[::5] + [(None, times[0], 10.0, 180.0), (5, "junk", 10.0, 180.0), (5, times[0], None, 180.0)]
    df = reports(spark, rows)
    for size_s, slide_s in ((60, 30), (90, 30), (60, 60)):
        positions = proximity.windowed_positions(df, size_s, slide_s)
        by_latest = proximity.window_pairs(positions, 70.0, carry_time=True, windows=(size_s, slide_s))
        by_window = proximity.window_pairs(positions, 70.0, carry_time=True)
        assert by_latest.columns == by_window.columns
        assert rows_of(by_latest) == rows_of(by_window) != []
    join = next(x for x in by_latest._jdf.queryExecution().executedPlan().toString().splitlines() if "SortMergeJoin" in x)
    assert "window_start" not in join


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(seed=st.integers(0, 10_000))
def test_time_band_grid_equals_brute_force(spark, seed):
    import datetime as dt

    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for _ in range(200):
        # Gaps cluster around the 1769/1770 s edge of the 30-minute band.
        t = base + dt.timedelta(seconds=rnd.choice([0, 1769, 1770, 3539, 3540]) + rnd.randint(-2, 2))
        rows.append((rnd.randint(1, 20), t.strftime("%Y-%m-%dT%H:%M:%S"), 10.0 + rnd.gauss(0, 0.0002), 20.0 + rnd.gauss(0, 0.0002)))
    df = reports(spark, rows)
    timed = proximity.with_event_time(df).withColumn("t", F.unix_seconds("event_time"))
    a = timed.select(*[F.col(c).alias(f"{c}1") for c in ("MMSI", "LAT", "LON", "t")])
    b = timed.select(*[F.col(c).alias(f"{c}2") for c in ("MMSI", "LAT", "LON", "t")])
    d = haversine_m("LAT1", "LON1", "LAT2", "LON2")
    # A cross join is the independent check here, on a few hundred test rows only.
    brute = a.crossJoin(b).where(
        (F.col("MMSI1") != F.col("MMSI2")) & (d < 50.0) & (F.round(F.abs(F.col("t1") - F.col("t2")) / 60.0) < 30)
    ).select("MMSI1", "MMSI2", round_metres(d).alias("haversine"))
    assert rows_of(proximity.pairs_by_distance_time(df, 50.0, 30)) == rows_of(brute)
