"""Close-approach detection: the proximity self-join and the queries built on it.

Spark has no spatial join, and a plain theta join on distance plans as a nested loop over all
n^2 pairs.  ``proximity_pairs`` turns it into an exact equi-join on a grid:

1. Reports that cannot match (NULL id, NULL/NaN/out-of-range position, missing time when time
   matters) are dropped first.
2. Each report is placed on the sphere in earth-centred metres (x, y, z).  A chord is never
   longer than its arc, so two reports closer than r along the surface differ by less than r on
   every axis.
3. Each report is copied into every cube (side 3r, or 7r when time is also a key) that lies
   within r/2 of it on every axis: one or two per axis, at most eight in all.  Two reports that
   differ by less than r on every axis so share a cube at least.
4. The copies are joined with themselves (sort-merge, never broadcast) on the cube ids, plus any
   equality keys such as a window start, plus a time bucket for time bands.  Of each couple only
   the row with the smaller vessel id looks for the other; the difference in latitude, which needs
   no trigonometry, rules out many candidates before the exact distance is taken.  Both sides are
   the same rows, so they are made and shuffled once.
5. Each pair found is given out in both directions.

Where two reports share several cubes, only the lowest on each axis counts, so nothing is lost and
nothing is counted twice; there are no special cases at the poles or across the antimeridian.  The
shuffle is on the cube key, so work spreads with the data, and crowded cubes are split by AQE's
skew-join handling.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    round_metres,
    unit_sphere_xyz,
    valid_position,
)
from berthwatch.functions.time import max_gap_seconds, parse_event_time, window_starts

Metric = Callable[[Column, Column, Column, Column], Column]

# Cube side as a multiple of the search radius: fewer copies of each report against more
# candidates per cube (measured on the archive tables; see proximity_pairs).
CELL_FACTOR = 3.0
# When a time bucket or window start also keys the join, each cube holds few reports, so larger
# cubes (fewer copies, 1.5 per report on average) cost less; measured 15% faster at such a size.
KEYED_CELL_FACTOR = 7.0

# Physical join for the grid: a sort-merge join on the cube keys.  The optimizer cannot see that
# the explode multiplied the rows, so it must never be allowed to broadcast it; sort-merge also
# spills a crowded cube to disk instead of building it in memory, and AQE splits skewed cubes.
_JOIN_HINT = "merge"

# Added to every search radius so that floating-point error never loses a pair at the boundary.
_MARGIN_M = 0.001


def proximity_pairs(
    points: DataFrame,
    radius_m: float,
    *,
    carry: Sequence[str] = (),
    equal_keys: Sequence[str] = (),
    time_col: str | None = None,
    max_gap_s: int | None = None,
    metric: Metric | None = None,
    candidate_radius_m: float | None = None,
    cell_factor: float = CELL_FACTOR,
    both_ways: bool = True,
) -> DataFrame:
    """All ordered pairs (a, b) of rows of different vessels closer than ``radius_m``.

    ``points`` needs MMSI, LAT and LON.  Output columns: the ``equal_keys`` once, then for each of
    MMSI, LAT, LON and ``carry`` a copy suffixed 1 (row a) and 2 (row b), then ``distance``
    (unrounded metres under ``metric``).  Rows are neither deduplicated nor ordered: a row present
    k times pairs k times.  Every pair appears in both directions, or with ``both_ways`` false only
    with the smaller id first.

    ``equal_keys`` must match exactly between a and b (e.g. a window start).  With ``time_col``
    (a timestamp) and ``max_gap_s``, pairs must also satisfy |t_a - t_b| <= ``max_gap_s`` whole
    seconds, and a time bucket joins the grid key.

    ``metric`` replaces the great-circle distance; it then needs ``candidate_radius_m``, a
    great-circle radius guaranteed to contain every pair closer than ``radius_m`` under the
    metric, so that the grid stays exact.  A metric must be symmetric.

    ``cell_factor`` sets the cube side (and time bucket) as a multiple of the search radius; it
    must be at least 2.  Larger cubes copy each row into fewer cubes (1 + 1 / factor per axis on
    average) but compare more candidates per cube.
    """
    if cell_factor < 2:
        raise ValueError("cell_factor must be at least 2")
    if metric is not None and candidate_radius_m is None:
        raise ValueError("a custom metric needs candidate_radius_m to keep the join exact")
    if (time_col is None) != (max_gap_s is None):
        raise ValueError("time_col and max_gap_s go together")
    metric = metric or haversine_m
    search = (candidate_radius_m if candidate_radius_m is not None else radius_m) + _MARGIN_M
    cube = cell_factor * search

    keep = F.col("MMSI").isNotNull() & valid_position("LAT", "LON")
    for k in equal_keys:
        keep = keep & F.col(k).isNotNull()
    base_cols = ["MMSI", "LAT", "LON", *carry]
    cols = list(dict.fromkeys([*equal_keys, *base_cols] + ([time_col] if time_col else [])))
    pts = points.where(keep)
    x, y, z = unit_sphere_xyz("LAT", "LON")
    axes = {"_x": (cube, search / 2), "_y": (cube, search / 2), "_z": (cube, search / 2)}
    cells = pts.select(*cols, x.alias("_x"), y.alias("_y"), z.alias("_z"))
    if time_col:
        # Reports without a time have no bucket and drop out there.
        cells = cells.withColumn("_t", F.unix_seconds(F.col(time_col)))
        axes["_t"] = (int(cell_factor * max_gap_s) + 1, (max_gap_s + 1) // 2)

    # Every cube within half the search radius.  Bit i of _upper tells that a copy lies in the
    # upper one of the two cubes it has on axis i.
    upper = F.lit(0)
    for i, (a, (side, reach)) in enumerate(axes.items()):
        near = F.sequence(F.floor((F.col(a) - reach) / side), F.floor((F.col(a) + reach) / side))
        cells = cells.select("*", F.posexplode(near).alias(f"_at{a}", f"_c{a}"))
        upper = upper + F.col(f"_at{a}") * (1 << i)
    grid = [f"_c{a}" for a in axes]
    cells = cells.withColumn("_upper", upper)

    # Both sides have the same columns, each under a new name, so that they read one exchange.
    shared = dict.fromkeys([*grid, *equal_keys, "_upper", *base_cols, *(["_t"] if time_col else [])])
    left, right = (cells.select(*[F.col(c).alias(f"{c}{i}") for c in shared]) for i in "12")
    cond = [left[f"{k}1"] == right[f"{k}2"] for k in [*grid, *equal_keys]]
    # Of the cubes that two rows share, the lowest is not the upper one of both on any axis.
    cond.append(left["_upper1"].bitwiseAND(right["_upper2"]) == 0)
    cond.append(left["MMSI1"] < right["MMSI2"])
    if time_col:
        cond.append(F.abs(left["_t1"] - right["_t2"]) <= max_gap_s)
    cond.append(F.abs(left["LAT1"] - right["LAT2"]) <= math.degrees(search / EARTH_RADIUS_M))
    dist = metric(left["LAT1"], left["LON1"], right["LAT2"], right["LON2"])
    cond.append(dist < radius_m)

    joined = left.join(right.hint(_JOIN_HINT), on=cond, how="inner")
    names = [f"{c}{i}" for i in "12" for c in base_cols]
    turned = [f"{c}{i}" for i in "21" for c in base_cols]
    ways = [names, turned] if both_ways else [names]
    pairs = joined.select(
        *[left[f"{k}1"].alias(k) for k in equal_keys],
        metric(F.col("LAT1"), F.col("LON1"), F.col("LAT2"), F.col("LON2")).alias("distance"),
        F.inline(F.array(*[F.struct(*[F.col(c).alias(n) for c, n in zip(way, names)]) for way in ways])),
    )
    return pairs.select(*equal_keys, *names, "distance")


def alerts(pairs: DataFrame, distance_col: str = "haversine") -> DataFrame:
    """The three alert columns: MMSI1, MMSI2 and the distance rounded to one decimal."""
    return pairs.select("MMSI1", "MMSI2", round_metres("distance").alias(distance_col))


def with_event_time(reports: DataFrame, name: str = "event_time") -> DataFrame:
    return reports.withColumn(name, parse_event_time("BaseDateTime"))


def pairs_by_distance(reports: DataFrame, meters: float = 100.0, **metric) -> DataFrame:
    """Every ordered pair of reports of different vessels closer than ``meters``; time ignored.

    This and the other joins here take ``metric`` and ``candidate_radius_m`` by name, as
    ``proximity_pairs`` does, to measure with a caller's distance.
    """
    return alerts(proximity_pairs(reports.select("MMSI", "LAT", "LON"), meters, **metric))


def pairs_in_area(
    reports: DataFrame,
    south: float,
    north: float,
    west: float,
    east: float,
    start: str,
    end: str,
    meters: float = 100.0,
    **metric,
) -> DataFrame:
    """``pairs_by_distance`` among the reports of a box and period: the bounded form of that join.

    The box includes its edges and crosses the antimeridian when ``west`` exceeds ``east``.  The
    period runs from ``start`` (included) to ``end`` (excluded), both UTC report times.  Position
    limits reach the Parquet scan, so a small box reads little of a well-ordered archive.
    """
    lon = F.col("LON")
    across = (lon >= west) & (lon <= east) if west <= east else (lon >= west) | (lon <= east)
    boxed = reports.where(F.col("LAT").between(south, north) & across)
    time, first, last = (parse_event_time(t) for t in (F.col("BaseDateTime"), F.lit(start), F.lit(end)))
    return pairs_by_distance(boxed.where((time >= first) & (time < last)), meters, **metric)


def pairs_by_distance_time(
    reports: DataFrame, meters: float = 50.0, band_minutes: int = 30, **metric
) -> DataFrame:
    """Pairs closer than ``meters`` whose times are under ``band_minutes`` rounded minutes apart.

    round(|gap| / 60) < band, halves up, is the whole-second condition gap <= 60 * band - 31;
    reports without a valid time never pair.
    """
    timed = with_event_time(reports.select("MMSI", "LAT", "LON", "BaseDateTime"))
    return alerts(
        proximity_pairs(
            timed,
            meters,
            time_col="event_time",
            max_gap_s=max_gap_seconds(band_minutes),
            cell_factor=KEYED_CELL_FACTOR,
            **metric,
        )
    )


def pairs_detailed(
    reports: DataFrame, meters: float = 70.0, band_minutes: int = 2, **metric
) -> DataFrame:
    """Time-band pairs with both positions and both stored (unparsed) report times."""
    timed = with_event_time(reports.select("MMSI", "LAT", "LON", "BaseDateTime"))
    p = proximity_pairs(
        timed,
        meters,
        carry=["BaseDateTime"],
        time_col="event_time",
        max_gap_s=max_gap_seconds(band_minutes),
        cell_factor=KEYED_CELL_FACTOR,
        **metric,
    )
    return p.select(
        "MMSI1", "LAT1", "LON1", "BaseDateTime1",
        "MMSI2", "LAT2", "LON2", "BaseDateTime2",
        round_metres("distance").alias("haversine"),
    )


def pairs_custom_metric(
    reports: DataFrame, meters: float, metric: Metric, candidate_radius_m: float
) -> DataFrame:
    """Distance self-join under a caller's metric; output column ``distance`` (one decimal)."""
    points = reports.select("MMSI", "LAT", "LON")
    p = proximity_pairs(points, meters, metric=metric, candidate_radius_m=candidate_radius_m)
    return p.select("MMSI1", "MMSI2", round_metres("distance").alias("distance"))


def windowed_positions(
    reports: DataFrame, size_s: int = 60, slide_s: int = 30, time_col: str | None = None
) -> DataFrame:
    """Distinct (window, MMSI, LAT, LON, time) rows with the number of reports behind each.

    Windows are ``size_s`` long and start at every multiple of ``slide_s`` since the epoch, so a
    report lies in size_s / slide_s windows.  Reports without a valid time are left out; NULL
    ids and positions group together.  The time alone decides the windows, so equal reports are
    counted first, repeats on the map side already, and only the counted rows are copied into
    their windows.
    """
    if time_col is None:
        reports = with_event_time(reports.select("MMSI", "LAT", "LON", "BaseDateTime"))
        time_col = "event_time"
    counted = reports.groupBy("MMSI", "LAT", "LON", F.col(time_col).alias("_t")).count()
    exploded = counted.select(F.explode(window_starts("_t", size_s, slide_s)).alias("_ws"), *counted.columns)
    # Untimed reports have NULL window starts.
    return exploded.where(F.col("_ws").isNotNull()).select(
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"),
        "MMSI", "LAT", "LON",
        F.col("_t").alias("BaseDateTime"),
        "count",
    )


def window_pairs(
    positions: DataFrame,
    meters: float = 70.0,
    carry_time: bool = False,
    windows: tuple[int, int] | None = None,
    **options,
) -> DataFrame:
    """Pairs of windowed positions in the same window closer than ``meters``.

    ``positions`` has window_start, MMSI, LAT, LON and BaseDateTime (a timestamp), one row per
    distinct position, as ``windowed_positions`` returns.  Output keeps window_start.
    ``options`` go to ``proximity_pairs``.

    ``windows``, the size and slide in seconds, says that each position is there for every window
    that holds it.  Its latest window then stands for all of them in the join, and a pair found is
    given out once for each window that both positions share.
    """
    carry = ["BaseDateTime"] if carry_time else []
    if windows is None:
        return proximity_pairs(
            positions,
            meters,
            carry=carry,
            equal_keys=["window_start"],
            cell_factor=KEYED_CELL_FACTOR,
            **options,
        )
    size_s, slide_s = windows
    start, apart = F.unix_seconds("window_start"), size_s - slide_s
    latest = positions.where(start > F.unix_seconds("BaseDateTime") - slide_s).withColumn("latest", start)
    pairs = proximity_pairs(
        latest,
        meters,
        carry=["latest", *carry],
        time_col="window_start",
        max_gap_s=apart,
        cell_factor=KEYED_CELL_FACTOR,
        **options,
    )
    kept = [c for c in pairs.columns if c not in ("latest1", "latest2")]
    first, last = F.greatest("latest1", "latest2") - apart, F.least("latest1", "latest2")
    shared = F.explode(F.sequence(first, last, F.lit(slide_s).cast("long"))).alias("shared")
    return pairs.select(shared, *kept).select(F.timestamp_seconds("shared").alias("window_start"), *kept)


def pairs_by_window(
    reports: DataFrame, meters: float = 70.0, size_s: int = 60, slide_s: int = 30, **metric
) -> DataFrame:
    """Alerts per shared sliding window: one row per window and ordered pair of positions."""
    positions = windowed_positions(reports, size_s, slide_s)
    return alerts(window_pairs(positions, meters, windows=(size_s, slide_s), **metric))


def window_matches(
    reports: DataFrame, meters: float = 70.0, size_s: int = 60, slide_s: int = 30
) -> DataFrame:
    """(window_start, MMSI1, MMSI2, haversine) for every pair met in a window, the smaller id first."""
    positions = windowed_positions(reports, size_s, slide_s)
    p = window_pairs(positions, meters, windows=(size_s, slide_s), both_ways=False)
    return p.select("window_start", "MMSI1", "MMSI2", round_metres("distance").alias("haversine"))
