"""Units that share an id, against a plain loop over all reports of each id."""

from __future__ import annotations

import math

import numpy as np
import pytest

from berthwatch.operators import identities
from berthwatch.plans import queries
from berthwatch.operators.steps import usable_positions
from helpers import reports


def metres(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    s = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((math.radians(b[2]) - math.radians(a[2])) / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(min(1.0, s)))


def by_hand(positions):
    """(mmsi, second, LAT, LON) -> unit, each report compared with the last one of every unit."""
    found, units = {}, {}
    for mmsi, *here in sorted(positions):
        last = units.setdefault(mmsi, [])
        near = [
            (d, i) for i, there in enumerate(last)
            if (d := metres(there, here)) <= 1000 or d <= 50 * (here[0] - there[0])
        ]
        unit = min(near)[1] if near else len(last)
        last[unit:unit + 1] = [here]
        found[(mmsi, *here)] = unit + 1
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_position_gets_the_unit_of_a_plain_loop(spark, scale):
    from conftest import data_root

    folder = str(data_root() / scale)
    positions = {
        (r.MMSI, int(r.event_time.timestamp()), r.LAT, r.LON)
        for r in usable_positions(queries.reports(spark, folder)).collect()
    }
    rows = queries.identity_split(spark, folder).collect()
    got = {(r.mmsi, int(r.event_time.timestamp()), r.LAT, r.LON): r.unit for r in rows}
    assert len(rows) == len(got) and got == by_hand(positions)
    assert max(got.values()) > 1


def test_units_go_on_in_the_next_period(spark):
    # Two units of one id a degree apart; the first reports again two days later.
    rows = [
        (5, "2026-05-04T23:00:00", 10.0, 20.0), (5, "2026-05-04T23:00:10", 11.0, 20.0), (5, "2026-05-04T23:00:10", 11.0, 20.0),
        (5, "2026-05-05T00:10:00", 11.001, 20.0), (5, "2026-05-07T08:00:00", 10.002, 20.0), (6, "2026-05-05T00:00:00", 0.0, 0.0),
        (None, "2026-05-05T00:00:00", 0.0, 0.0), (6, "junk", 0.0, 0.0), (6, "2026-05-05T00:00:01", 91.0, 181.0),
    ]
    got = identities.split_identities(reports(spark, rows)).orderBy("mmsi", "event_time").collect()
    assert [(r.mmsi, r.LAT, r.unit) for r in got] == [(5, 10.0, 1), (5, 11.0, 2), (5, 11.001, 2), (5, 10.002, 1), (6, 0.0, 1)]
    assert identities.split_identities(reports(spark, rows[-2:])).count() == 0


def test_quiet_periods_share_a_turn(spark, monkeypatch):
    rows = [(5, f"2026-05-{day:02}T{hour:02}:00:00", 10.0 * (hour % 2), 20.0) for day in range(1, 5) for hour in range(4)]
    found = []
    for most in (identities.REPORTS_AT_ONCE, 8, 1):
        monkeypatch.setattr(identities, "REPORTS_AT_ONCE", most)
        found.append(sorted(map(tuple, identities.split_identities(reports(spark, rows)).collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == len(rows)
    monkeypatch.setattr(identities, "REPORTS_AT_ONCE", 8)
    assert identities._turns([(3, 4), (1, 4), (2, 4), (9, 20), (10, 1)]) == [(1, 2), (3, 3), (9, 9), (10, 10)]


@pytest.mark.parametrize("units", [1, 4, 150])
def test_units_of_any_number_equal_a_plain_loop(units):
    rng = np.random.default_rng(units)
    homes, own = rng.uniform([-60, -180], [60, 180], (units, 2)), rng.integers(0, units, 1200)
    places = homes[own] + rng.normal(0, 0.003, (1200, 2))
    rows = sorted((float(t), *map(float, p)) for t, p in zip(rng.integers(0, 3000, 1200), places))
    expected = by_hand([(1, *r) for r in rows])
    got = identities._units_of(np.array(rows), np.zeros((0, 3)), 1000.0, 50.0)
    assert got.tolist() == [expected[(1, *r)] for r in rows]
