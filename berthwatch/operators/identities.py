"""Tracks of the separate units that share one vessel id.

Which unit a report belongs to depends on all earlier reports of its id, so an id is worked through in
order of time.  This is done in turns of one or more periods, all ids side by side.  From one turn to the next
only the last report of each unit is passed on.  A turn takes as many periods as the busiest id allows, so
a task holds a bounded number of reports (or one period's), also for a default id that thousands of
transmitters use, and a long archive needs few turns.  A new day of reports can be added without going
through the old ones again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import EARTH_RADIUS_M
from berthwatch.operators.steps import usable_positions
from berthwatch.session import new_work_dir

# Reports of one id that a task works through at once.
REPORTS_AT_ONCE = 500_000
# Up to so many units a plain loop is faster than arrays.
FEW_UNITS = 100

_TRACK = "mmsi int, event_time timestamp, LAT double, LON double, unit int"


def _metres(phi: np.ndarray, lam: np.ndarray, phi2: np.ndarray | float, lam2: np.ndarray | float) -> np.ndarray:
    a = np.sin((phi2 - phi) / 2) ** 2 + np.cos(phi) * np.cos(phi2) * np.sin((lam2 - lam) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(a, 1)))


def _units_of(reports: np.ndarray, known: np.ndarray, jump_m: float, top_speed: float) -> np.ndarray:
    """The unit of each report (second, LAT, LON), given the last report of the units known so far."""
    n = len(known)
    every = np.vstack([known, reports])
    second, phi, lam = every[:, 0], np.radians(every[:, 1]), np.radians(every[:, 2])
    place = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)

    def reachable(rows: np.ndarray | slice, to: np.ndarray | int | slice) -> np.ndarray:
        """Distances from some reports, infinite where the step is a jump: both too long and too fast."""
        metres = _metres(phi[rows], lam[rows], phi[to], lam[to])
        return np.where((metres > jump_m) & (metres > top_speed * (second[to] - second[rows])), np.inf, metres)

    jumps = np.append(np.flatnonzero(np.isinf(reachable(slice(None, -1), slice(1, None)))) + 1, len(every))
    last = np.zeros(max(16, 2 * n), int)  # the row of each unit's last report, and where that is
    last[:n] = np.arange(n)
    there, points = place[last], place.tolist()
    ends = points[:n]
    # A line this short (squared, on a globe of radius 1) is no jump, whatever rounding does.
    certain = (0.999 * jump_m / EARTH_RADIUS_M) ** 2
    found = np.zeros(len(every), int)
    row = n
    while row < len(every):
        if n == 1 and last[0] == row - 1:
            # A single unit goes on until the next jump.
            end = jumps[np.searchsorted(jumps, row)]
            if end > row:
                found[row:end], last[0], there[0], ends[0] = 1, end - 1, place[end - 1], points[end - 1]
                row = end
                continue
        # The straight line finds the nearest units, the exact distance decides between them.
        if n <= FEW_UNITS:
            x, y, z = points[row]
            lines = [(u - x) ** 2 + (v - y) ** 2 + (w - z) ** 2 for u, v, w in ends]
            most = min(lines, default=0.0) * (1 + 1e-6) + 1e-20
            near = [i for i, line in enumerate(lines) if line <= most]
        else:
            away = there[:n] - place[row]
            lines = np.einsum("ij,ij->i", away, away)
            near = np.flatnonzero(lines <= lines.min() * (1 + 1e-6) + 1e-20).tolist()
        if len(near) == 1 and lines[near[0]] < certain:
            unit = near[0]
        else:
            metres = reachable(last[near], row)
            if np.isinf(metres).all():
                near, metres = range(n), reachable(last[:n], row)
            unit = near[metres.argmin()] if np.isfinite(metres).any() else n
        if unit == n:
            n += 1
            ends.append(points[row])
            if n > len(last):
                last, there = np.append(last, np.zeros_like(last)), np.vstack([there, np.zeros_like(there)])
        last[unit], there[unit], ends[unit], found[row] = row, place[row], points[row], unit + 1
        row += 1
    return found[len(known) :]


def continue_tracks(reports: DataFrame, units: DataFrame, jump_m: float = 1000.0, top_speed: float = 50.0) -> DataFrame:
    """``reports`` (MMSI, event_time, LAT, LON; distinct, later than all before) with their unit.

    ``units`` holds the last report of every unit so far, with the columns of the result.
    """

    def assign(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
        new, old = new.sort_values(["second", "LAT", "LON"]), old.sort_values("unit")
        columns = ["second", "LAT", "LON"]
        new["unit"] = _units_of(new[columns].to_numpy(float), old[columns].to_numpy(float), jump_m, top_speed)
        return new[["mmsi", "second", "LAT", "LON", "unit"]]

    second = F.unix_seconds("event_time").alias("second")
    new = reports.select(F.col("MMSI").alias("mmsi"), second, "LAT", "LON").groupBy("mmsi")
    old = units.select("mmsi", second, "LAT", "LON", "unit").groupBy("mmsi")
    placed = new.cogroup(old).applyInPandas(assign, "mmsi int, second long, LAT double, LON double, unit int")
    return placed.select("mmsi", F.timestamp_seconds("second").alias("event_time"), "LAT", "LON", "unit")


def _turns(busiest: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """First and last period of each turn, from every period's number and its busiest id's reports."""
    turns: list[tuple[int, int]] = []
    held = 0
    for number, reports in sorted(busiest):
        held += reports
        if turns and held <= REPORTS_AT_ONCE:
            turns[-1] = turns[-1][0], number
        else:
            turns.append((number, number))
            held = reports
    return turns


def split_identities(reports: DataFrame, period_s: int = 86400, jump_m: float = 1000.0, top_speed: float = 50.0) -> DataFrame:
    """mmsi, event_time, LAT, LON and unit of every distinct position, units numbered as they appear.

    Each position joins the unit whose last one is nearest, among those it could have come from
    without a jump (longer than ``jump_m`` and faster than ``top_speed`` metres a second).  If there
    is none, it starts a new unit.
    """
    spark = reports.sparkSession
    work = new_work_dir(spark, "identities")
    period = F.floor(F.unix_seconds("event_time") / period_s)
    positions = usable_positions(reports).distinct().withColumn("period", period)
    positions.hint("rebalance", "period").write.partitionBy("period").parquet(f"{work}/positions")
    stored = spark.read.schema(positions.schema).parquet(f"{work}/positions")
    units, tracks = spark.createDataFrame([], _TRACK), [f"{work}/none"]
    units.write.parquet(tracks[0])
    busiest = stored.groupBy("MMSI", "period").count().groupBy("period").agg(F.max("count")).collect()
    for number, end in _turns([tuple(r) for r in busiest]):
        day = continue_tracks(stored.where(F.col("period").between(number, end)), units, jump_m, top_speed)
        tracks.append(f"{work}/tracks-{number}")
        day.write.parquet(tracks[-1])
        # Of equal times the position that came last in the order of the track counts.
        place = F.struct("event_time", "LAT", "LON")
        seen = units.unionByName(spark.read.schema(_TRACK).parquet(tracks[-1]))
        seen.groupBy("mmsi", "unit").agg(F.max(place).alias("last")).select("mmsi", "last.*", "unit").write.parquet(f"{work}/units-{number}")
        units = spark.read.schema(_TRACK).parquet(f"{work}/units-{number}")
    return spark.read.schema(_TRACK).parquet(*tracks)
