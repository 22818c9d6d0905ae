"""Areas, routes, places, forecasts, density and stored order, on small cases with a known answer."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from berthwatch.operators import areas, density, forecast, places, runs, steps, voyages
from berthwatch.plans import jobs
from helpers import reports

DAY = "2026-05-04T"


def outline(*corners):
    return [{"LAT": lat, "LON": lon} for lat, lon in corners]


def area_frame(spark, rows):
    return spark.createDataFrame(rows, "area_id long, name string, outline array<struct<LAT: double, LON: double>>")


def test_visits_to_an_area_across_the_antimeridian(spark):
    bay = [(-1.0, 179.5), (1.0, 179.5), (1.0, -179.5), (0.0, 180.0), (-1.0, -179.5)]
    shapes = [
        (1, "bay", outline(*bay)), (2, "bay", outline(*bay[::-1])), (3, "two corners", outline(*bay[:2])),
        (4, "bad corner", outline(*bay, (91.0, 181.0))), (5, "none", None), (6, "gap", [*outline(*bay), None]),
        (7, "wide", outline((-40.0, 160.0), (40.0, 160.0), (40.0, -160.0), (-40.0, -160.0))),
    ]
    track = [
        (9, DAY + "00:00:00", 0.0, 178.0), (9, DAY + "00:01:00", 0.0, 179.6), (9, DAY + "00:02:00", 0.8, -179.7),
        (9, DAY + "00:02:00", 0.8, -179.7), (9, DAY + "00:03:00", 0.0, -179.7),  # in the notch on the east side
        (9, DAY + "00:04:00", 0.0, 180.0), (9, DAY + "00:05:00", 0.0, -180.0), (9, DAY + "00:06:00", 1.0, 179.9),
        (9, DAY + "00:07:00", 1.0001, 179.9), (8, DAY + "00:01:30", 50.0, 0.0), (None, DAY + "00:01:00", 0.0, 179.6),
    ]
    found = areas.area_visits(reports(spark, track), area_frame(spark, shapes)).collect()
    got = sorted((r.area_id, r.mmsi, r.enter_time.minute, r.exit_time.minute, r.reports, r.LON) for r in found)
    assert got == [
        (1, 9, 1, 2, 2, 179.6), (1, 9, 4, 6, 3, 180.0), (2, 9, 1, 2, 2, 179.6), (2, 9, 4, 6, 3, 180.0), (7, 9, 0, 7, 8, 178.0)
    ]


def test_cells_carry_only_the_edges_they_need(spark):
    rng = random.Random(3)
    turns = [2 * math.pi * i / 300 for i in range(300)]
    star = [(10 + r * math.sin(t), 20 + r * math.cos(t)) for t, r in ((t, rng.uniform(0.5, 1.0)) for t in turns)]
    shapes = area_frame(spark, [(1, "star", outline(*star))])
    cells = areas.area_cells(areas.area_boxes(shapes)).collect()
    assert all(c.edges is None for c in cells if c.whole) and any(c.whole for c in cells)
    assert max(len(c.edges) for c in cells if not c.whole) < 60

    def within(lat, lon):
        odd = False
        for (y, x), (v, u) in zip(star, star[1:] + star[:1]):
            odd ^= (x > lon) != (u > lon) and y + (v - y) * (lon - x) / (u - x) > lat
        return odd

    # One vessel per position, so that every position inside is a visit.
    track = [(i, DAY + "00:00:00", rng.uniform(8.9, 11.1), rng.uniform(18.9, 21.1)) for i in range(3000)]
    visits = areas.area_visits(reports(spark, track), shapes)
    assert {r.mmsi for r in visits.collect()} == {i for i, _, lat, lon in track if within(lat, lon)}


def test_long_runs_are_joined_from_pieces(spark, monkeypatch):
    monkeypatch.setattr(runs, "PIECE_ROWS", 10)
    rows = spark.range(200).where("id NOT IN (55, 120, 121)").select(
        F.lit(1).alias("k"), F.col("id").alias("seq"), F.timestamp_seconds("id").alias("event_time"),
        F.lit(0.0).alias("LAT"), F.lit(0.0).alias("LON"), (F.col("id") % 70).cast("double").alias("m"),
    )
    got = sorted((r.start_time.timestamp(), r.end_time.timestamp(), r.reports, r.most) for r in runs.runs(rows, ["k"], "m").collect())
    assert got == [(0, 54, 55, 54), (56, 119, 64, 69), (122, 199, 78, 69)]


def test_excursions_from_a_route(spark):
    schema = "voyage_id long, MMSI int, depart_time timestamp, arrive_time timestamp, waypoints array<struct<LAT: double, LON: double>>"
    times = F.lit("2026-05-04 00:00:00").cast("timestamp"), F.lit("2026-05-04 02:00:00").cast("timestamp")
    route = [*outline((0.0, 179.9)), None, *outline((91.0, 0.0), (0.0, -179.9), (0.1, -179.9))]
    plans = spark.createDataFrame(
        [(1, 5, None, None, route), (2, 6, None, None, []), (3, 7, None, None, outline((10.0, 10.0))), (4, 8, None, None, None)], schema
    ).withColumns({"depart_time": times[0], "arrive_time": times[1]})
    sailed = [
        (5, DAY + "00:00:00", 0.0, 179.95), (5, DAY + "00:10:00", 0.02, 180.0), (5, DAY + "00:20:00", 0.03, -179.95),
        (5, DAY + "00:20:00", 0.03, -179.95), (5, DAY + "00:30:00", 0.05, -179.901), (5, DAY + "02:00:00", 0.2, -179.9),
        (5, DAY + "02:00:01", 0.2, -179.9), (6, DAY + "01:00:00", 5.0, 5.0), (7, DAY + "01:00:00", 10.01, 10.0), (8, DAY + "01:00:00", 0.0, 0.0),
    ]
    found = voyages.route_deviations(plans, reports(spark, sailed)).orderBy("voyage_id", "start_time").collect()
    degree = math.radians(1) * 6378137
    assert [(r.voyage_id, r.mmsi, r.start_time.minute, r.end_time.minute, r.reports) for r in found] == [(1, 5, 10, 20, 2), (1, 5, 0, 0, 1), (3, 7, 0, 0, 1)]
    assert [r.max_offset_m for r in found] == pytest.approx([0.03 * degree, 0.1 * degree, 0.01 * degree], rel=1e-6)


def moving(spark, rows):
    """MMSI, time, LAT, LON, SOG and COG; other fields NULL."""
    base = reports(spark, [r[:4] for r in rows]).drop("SOG", "COG")
    way = spark.createDataFrame([(r[0], r[1], *r[4:]) for r in rows], "MMSI int, BaseDateTime string, SOG double, COG double")
    return base.join(way.distinct(), ["MMSI", "BaseDateTime"])


@pytest.mark.parametrize("lat, lon", [(0.0, 0.0), (60.0, 180.0), (-75.0, -179.99), (0.0, -180.0)])
def test_vessels_on_collision_course(spark, lat, lon):
    metre = math.degrees(1 / 6378137)
    at = lambda north, east: (lat + north * metre, (lon + east * metre / math.cos(math.radians(lat)) + 540) % 360 - 180)
    knots = 10 * 3600 / 1852  # ten metres a second
    rows = [
        (1, DAY + "00:00:00", *at(0, 0), knots, 90.0),  # sails east
        (2, DAY + "00:00:00", *at(0, 6000), knots, 270.0),  # meets it head on after 300 s
        (3, DAY + "00:00:00", *at(150, 4000), 0.0, 0.0),  # lies 150 m beside the line
        (4, DAY + "00:00:00", *at(250, 2000), 0.0, 0.0),  # too far beside it
        (5, DAY + "00:00:00", *at(-30000, 0), 102.3, 0.0), (6, DAY + "00:00:00", *at(0, 100), 0.0, 360.0),  # not available
    ]
    rows += [(7, DAY + "00:00:00", *at(0, 3000), s, 90.0) for s in (1.0, 2.0)]  # two speeds at once
    found = forecast.collision_forecast(moving(spark, rows)).where("minute = timestamp '2026-05-04 00:00:00'").collect()
    got = {(r.vessel_a, r.vessel_b): (r.closest_in_s, r.distance_m) for r in found}
    assert set(got) == {(1, 2), (1, 3), (2, 3)} and len(found) == 3
    assert got[(1, 2)][0] == pytest.approx(300, abs=0.5) and got[(1, 2)][1] < 3
    assert got[(1, 3)] == pytest.approx((400, 150), abs=2) and got[(2, 3)] == pytest.approx((200, 150), abs=2)


def test_a_vessel_lying_still_is_entered_in_one_cell(spark):
    still = spark.createDataFrame(
        [(0, 1, 10.02, 20.02, 0, 0.0, 0.0)], "minute long, MMSI int, LAT double, LON double, age long, north double, east double"
    )
    assert forecast._swept_cells(still, 200.0, 600, 180).count() == 1


def test_places_equal_a_comparison_of_all_stops(spark):
    rng = random.Random(4)
    rows = []
    for centre in (179.999, 20.0, 20.02):
        for _ in range(70):
            lon = centre + rng.gauss(0, 0.004)
            rows.append((rng.randint(1, 6), None, 10 + rng.gauss(0, 0.004), lon - 360 if lon > 180 else lon))
    rows += [(1, None, 50.0, 0.0), (2, None, 50.0, 0.0), (None, None, 50.0, 0.0), (3, None, 91.0, 181.0), rows[0]]
    got = places.gathering_places(reports(spark, rows).withColumn("SOG", F.lit(0.2))).collect()

    def metres(a, b):
        p, q = math.radians(a[1]), math.radians(b[1])
        s = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[2] - a[2]) / 2) ** 2
        return 2 * 6378137.0 * math.asin(math.sqrt(s))

    stops = sorted({(r[0], r[2], r[3]) for r in rows if r[0] and r[2] < 90})
    near = {s: [o for o in stops if metres(s, o) <= 300] for s in stops}
    dense = {s for s in stops if len({o[0] for o in near[s]}) >= 3}
    expected, left = [], set(dense)
    while left:
        place, todo = set(), [left.pop()]
        while todo:
            place.add(here := todo.pop())
            todo += [o for o in near[here] if o in left]
            left -= set(todo)
        expected.append((len({s[0] for s in place}), len(place), min(s[1] for s in place), max(s[1] for s in place)))
    assert Counter((r.vessels, r.stops, r.south, r.north) for r in got) == Counter(expected) and len(expected) > 3


def test_density_counts_a_vessel_once_and_grows_by_appending(spark, tmp_path):
    path = str(tmp_path / "summary")
    first = [(m, DAY + f"0{h}:30:00", 1.005, -1.005) for m in range(1, 40) for h in (5, 6, 7)]
    density.add_to_summary(reports(spark, first), path)
    density.add_to_summary(reports(spark, [(1, DAY + "06:59:59", 1.0, -1.0), (99, DAY + "06:00:00", 1.001, -1.009), (5, "junk", 1.0, 1.0)]), path)
    found = density.density(spark, path, DAY + "06:00:00", DAY + "08:00:00").collect()
    got = {(r.cell_lat, r.cell_lon): (r.reports, r.vessels) for r in found}
    assert got == {(100, -101): (79, 40), (100, -100): (1, 1)}


def test_neighbours_at_sea_are_stored_together(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i % 50, DAY + "00:00:00", rng.uniform(-60, 60), rng.uniform(-180, 180)) for i in range(20_000)]
    rows += [(1, None, 91.0, 181.0), (2, None, None, 5.0), (None, None, None, None), rows[0], rows[0]]
    frame = reports(spark, rows)
    path = str(tmp_path / "archive")
    back = jobs.cluster_by_place(frame, path, block_rows=500, file_rows=8_000)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, frame.collect()))
    touched = total = 0
    for file in (tmp_path / "archive").glob("*.parquet"):
        meta = pq.ParquetFile(file).metadata
        for g in range(meta.num_row_groups):
            lat, lon = (meta.row_group(g).column(c).statistics for c in (2, 3))
            if lat.has_min_max and lon.has_min_max and lat.max <= 90:
                total += 1
                touched += lat.max >= 10 and lat.min <= 12 and lon.max >= 30 and lon.min <= 34
    assert total >= 40 and touched <= 3


def test_vessels_that_vanish_and_return_together(spark):
    rows = []
    for vessel, lon, away in ((1, 0.0, (10, 40)), (2, 0.01, (15, 45)), (3, 0.02, (10, 19)), (4, 1.0, (10, 40))):
        rows += [(vessel, DAY + f"00:{m:02d}:00", 0.0, lon) for m in range(60) if not away[0] < m < away[1]]
    found = steps.silent_meetings(reports(spark, rows)).collect()
    got = [(r.vessel_a, r.vessel_b, r.silent_from.minute, r.silent_to.minute, r.before_m) for r in found]
    assert got == [(1, 2, 15, 40, 1113.2)]
