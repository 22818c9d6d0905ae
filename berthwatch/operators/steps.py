"""Steps of vessel tracks: from each position to the vessel's next one, and what they show.

Steps reveal breaks in a track (silences and impossible jumps), and they place a vessel between its
reports, so that vessels which report rarely, or at different moments, can still be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwatch.functions.geo import haversine_m, round_metres, valid_position
from berthwatch.operators import proximity


def usable_positions(reports: DataFrame) -> DataFrame:
    """MMSI, event_time, LAT and LON of the reports that have an id, a valid position and time."""
    timed = proximity.with_event_time(reports.select("MMSI", "BaseDateTime", "LAT", "LON"))
    usable = F.col("MMSI").isNotNull() & F.col("event_time").isNotNull() & valid_position()
    return timed.where(usable).select("MMSI", "event_time", "LAT", "LON")


def track_steps(positions: DataFrame, span_s: int = 3600, one_place: bool = False) -> DataFrame:
    """MMSI, ``here`` and ``next``: neighbouring positions of a vessel by time, LAT and LON.

    ``here`` and ``next`` are structs of event_time, LAT and LON; equal positions count once.  With
    ``one_place``, times at which a vessel reported several places are left out.

    Positions are put in order within spans of ``span_s`` seconds, and each span's last position is
    then linked to the first of the vessel's next span.  An id that many vessels share is thus
    sorted in many small pieces.
    """
    span = F.floor(F.unix_seconds("event_time") / span_s).alias("span")
    here, order = F.struct("event_time", "LAT", "LON"), "here"
    if one_place:
        # Dealt by span before they are grouped by time: one shuffle and one sort serve both.
        dealt = positions.select("MMSI", span, "event_time", "LAT", "LON").repartition("MMSI", "span")
        times = dealt.groupBy("MMSI", "span", "event_time").agg(F.min(here).alias("here"), F.max(here).alias("other"))
        placed, order = times.where(F.col("here") == F.col("other")), "event_time"
    else:
        placed = positions.select("MMSI", span, here.alias("here"))
    in_span = Window.partitionBy("MMSI", "span").orderBy(order)
    within = placed.select("MMSI", "here", F.lead("here").over(in_span).alias("next"))
    ends = placed.groupBy("MMSI", "span").agg(F.min("here").alias("first"), F.max("here").alias("last"))
    by_span = Window.partitionBy("MMSI").orderBy("span")
    between = ends.select("MMSI", F.col("last").alias("here"), F.lead("first").over(by_span).alias("next"))
    return within.unionByName(between).where(F.col("here") != F.col("next"))


def _length_m() -> Column:
    return haversine_m("here.LAT", "here.LON", "next.LAT", "next.LON")


def _gap_s() -> Column:
    return F.unix_seconds("next.event_time") - F.unix_seconds("here.event_time")


def track_breaks(
    reports: DataFrame, silence_s: int = 600, jump_m: float = 1000.0, top_speed: float = 50.0
) -> DataFrame:
    """Steps that are silent (``silence_s`` or longer) or a jump, with both positions.

    A jump is longer than ``jump_m`` and faster than ``top_speed`` metres a second.  Silences hint
    at a transmitter switched off, jumps at an id that several units use.
    """
    steps = track_steps(usable_positions(reports)).select(
        "MMSI", "here", "next", _gap_s().alias("gap_s"), _length_m().alias("length")
    )
    silent = F.col("gap_s") >= silence_s
    jump = (F.col("length") > jump_m) & (F.col("length") > top_speed * F.col("gap_s"))
    return steps.where(silent | jump).select(
        F.col("MMSI").alias("mmsi"),
        F.col("here.event_time").alias("time1"), F.col("here.LAT").alias("LAT1"), F.col("here.LON").alias("LON1"),
        F.col("next.event_time").alias("time2"), F.col("next.LAT").alias("LAT2"), F.col("next.LON").alias("LON2"),
        "gap_s",
        round_metres("length").alias("distance_m"),
        silent.alias("silent"),
        jump.alias("jump"),
    )


def silent_meetings(reports: DataFrame, meters: float = 5000.0, silence_s: int = 600, **metric) -> DataFrame:
    """Pairs of vessels silent at the same time that were near each other before and after it.

    Both silences are at least ``silence_s`` seconds long and overlap by as much.  The last reports
    before them lie closer than ``meters`` together, and so do the first ones after.  ``metric``
    is passed on to the grid join.
    """
    silences = track_breaks(reports, silence_s).where("silent")
    first, last = (F.floor(F.unix_seconds(t) / 86400) for t in ("time1", "time2"))
    by_day = silences.select(
        F.col("mmsi").alias("MMSI"), F.col("LAT1").alias("LAT"), F.col("LON1").alias("LON"),
        "time1", "time2", "LAT2", "LON2", F.explode(F.sequence(first, last)).alias("day"),
    )
    pairs = proximity.proximity_pairs(
        by_day, meters, carry=["time1", "time2", "LAT2", "LON2"], equal_keys=["day"], both_ways=False, **metric
    )
    after = metric.get("metric", haversine_m)("LAT21", "LON21", "LAT22", "LON22")
    start, end = F.greatest("time11", "time12"), F.least("time21", "time22")
    found = pairs.select(
        F.col("MMSI1").alias("vessel_a"), F.col("MMSI2").alias("vessel_b"),
        start.alias("silent_from"), end.alias("silent_to"), "distance", after.alias("after"), "day",
    )
    # Silences that share several days pair on each; the day on which both have begun counts.
    together = F.unix_seconds("silent_to") - F.unix_seconds("silent_from") >= silence_s
    once = F.col("day") == F.floor(F.unix_seconds("silent_from") / 86400)
    return found.where(together & once & (F.col("after") < meters)).select(
        "vessel_a", "vessel_b", "silent_from", "silent_to",
        round_metres("distance").alias("before_m"), round_metres("after").alias("after_m"),
    )


def minute_positions(reports: DataFrame, max_gap_s: int = 600, top_speed: float = 50.0) -> DataFrame:
    """minute, MMSI, LAT and LON: each vessel's place at the full minutes between its reports.

    A vessel moves evenly over a step of at most ``max_gap_s`` seconds and ``top_speed`` metres a
    second, the shorter way round in longitude; over other steps its place is unknown.  Times at
    which a vessel reported several places are left out.  A report on a full minute between two
    usable steps gives the same row twice.
    """
    steps = track_steps(usable_positions(reports), one_place=True)
    steps = steps.where((_gap_s() <= max_gap_s) & (_length_m() <= top_speed * _gap_s()))
    start, end = F.unix_seconds("here.event_time"), F.unix_seconds("next.event_time")
    first, last = F.ceil(start / 60), F.floor(end / 60)
    at = steps.select(
        "MMSI", "here", "next", F.explode(F.when(first <= last, F.sequence(first, last))).alias("minute")
    )
    second = F.col("minute") * 60
    part = (second - start) / (end - start)
    east = F.col("next.LON") - F.col("here.LON")
    east = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
    lon_then = F.col("here.LON") + east * part
    lon_then = F.when(lon_then > 180, lon_then - 360).when(lon_then < -180, lon_then + 360).otherwise(lon_then)
    lat_then = F.col("here.LAT") + (F.col("next.LAT") - F.col("here.LAT")) * part
    arrived = second == end
    return at.select(
        F.timestamp_seconds(second).alias("minute"),
        "MMSI",
        F.when(arrived, F.col("next.LAT")).otherwise(lat_then).alias("LAT"),
        F.when(arrived, F.col("next.LON")).otherwise(lon_then).alias("LON"),
    )


def interpolated_approaches(
    reports: DataFrame, meters: float = 70.0, max_gap_s: int = 600, top_speed: float = 50.0, **metric
) -> DataFrame:
    """Pairs of vessels closer than ``meters`` at a full minute, placed between their reports.

    One row per minute and pair (vessel_a < vessel_b).  ``metric`` is passed on to the grid join.
    """
    places = minute_positions(reports, max_gap_s, top_speed)
    pairs = proximity.proximity_pairs(
        places, meters, equal_keys=["minute"], cell_factor=proximity.KEYED_CELL_FACTOR, both_ways=False, **metric
    )
    return (
        pairs.groupBy("minute", F.col("MMSI1").alias("vessel_a"), F.col("MMSI2").alias("vessel_b"))
        .agg(round_metres(F.min("distance")).alias("distance_m"))
    )
