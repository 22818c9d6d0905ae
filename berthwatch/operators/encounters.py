"""Encounters: windowed alerts summarised per vessel pair, over time and over chains of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthwatch.functions.geo import valid_position, wkt_point
from berthwatch.functions.time import parse_event_time
from berthwatch.operators.graph import connected_components
from berthwatch.operators.profiles import latest_names

# Status codes of vessels that lie still: at anchor and moored.
STILL = (1, 5)


def unordered(matches: DataFrame) -> DataFrame:
    """Window matches per unordered pair: vessel_a is the smaller id, vessel_b the larger."""
    return matches.select(
        "window_start",
        F.least("MMSI1", "MMSI2").alias("vessel_a"),
        F.greatest("MMSI1", "MMSI2").alias("vessel_b"),
        "haversine",
    )


def pair_summary(alert_rows: DataFrame) -> DataFrame:
    """One row per pair (MMSI1 < MMSI2) with alert count and closest and farthest distance."""
    return (
        alert_rows.where(F.col("MMSI1") < F.col("MMSI2"))
        .groupBy(F.col("MMSI1").alias("vessel_a"), F.col("MMSI2").alias("vessel_b"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.min("haversine").alias("min_distance"),
            F.max("haversine").alias("max_distance"),
        )
    )


def pair_windows(matches: DataFrame) -> DataFrame:
    """One row per unordered pair and matched window start, with the closest distance in it."""
    return (
        unordered(matches)
        .groupBy("vessel_a", "vessel_b", "window_start")
        .agg(F.min("haversine").alias("min_distance"))
    )


def episodes_from_windows(
    windows: DataFrame, max_gap_s: int = 300, window_s: int = 60
) -> DataFrame:
    """Merge a pair's matched window starts into episodes.

    An episode is a maximal run of window starts each at most ``max_gap_s`` after the previous.
    This is exactly a session window with that gap (sessions that touch merge), so batch and
    streaming share the operator, and Spark merges sessions map-side before the shuffle.
    ``windows`` holds vessel_a, vessel_b, window_start and min_distance, one row per window.
    """
    session = F.session_window("window_start", f"{max_gap_s} seconds")
    agg = windows.groupBy("vessel_a", "vessel_b", session.alias("_session")).agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_start").alias("_last_start"),
        F.count(F.lit(1)).alias("windows"),
        F.min("min_distance").alias("min_distance"),
    )
    return agg.select(
        "vessel_a",
        "vessel_b",
        "episode_start",
        (F.col("_last_start") + F.expr(f"INTERVAL {window_s} SECONDS")).alias("episode_end"),
        "windows",
        "min_distance",
    )


def encounter_episodes(matches: DataFrame, max_gap_s: int = 300, window_s: int = 60) -> DataFrame:
    """Encounter episodes from (window_start, MMSI1, MMSI2, haversine) window matches."""
    return episodes_from_windows(pair_windows(matches), max_gap_s, window_s)


def prolonged_encounters(episodes: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Episodes lasting at least ``min_minutes``, with their length in whole seconds."""
    duration = F.unix_seconds("episode_end") - F.unix_seconds("episode_start")
    return episodes.withColumn("duration_s", duration).where(
        F.col("duration_s") >= 60 * min_minutes
    )


def encounter_groups(alert_rows: DataFrame) -> DataFrame:
    """Vessels linked by chains of close approaches: connected components of the alert graph.

    Columns: mmsi, group_id (smallest id in the group) and group_size.
    """
    edges = alert_rows.select(F.col("MMSI1").alias("src"), F.col("MMSI2").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("mmsi"),
        F.col("component").alias("group_id"),
        "group_size",
    )


def episode_reports(reports: DataFrame, episodes: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Every report of either vessel during an episode: the episode's columns, then the report's.

    A report belongs when its valid time, added as event_time, lies in [episode_start,
    episode_end); repeated reports are kept.  Episodes are spread over the time buckets they cover
    and joined to reports on (vessel, bucket), with the exact time range as residual, so a vessel
    with many reports is never joined in one piece.
    """
    start, end = F.unix_seconds("episode_start"), F.unix_seconds("episode_end")
    eps = episodes.select(
        *episodes.columns,
        F.explode(F.array("vessel_a", "vessel_b")).alias("_mmsi"),
        F.explode(F.sequence(F.floor(start / bucket_s), F.floor((end - 1) / bucket_s))).alias("_b"),
    )
    timed = reports.where(F.col("MMSI").isNotNull()).withColumn("event_time", parse_event_time("BaseDateTime"))
    timed = timed.withColumn("_b", F.floor(F.unix_seconds("event_time") / bucket_s))
    joined = timed.join(
        eps,
        (timed["MMSI"] == eps["_mmsi"])
        & (timed["_b"] == eps["_b"])
        & (timed["event_time"] >= eps["episode_start"])
        & (timed["event_time"] < eps["episode_end"]),
    )
    return joined.select(*episodes.columns, *reports.columns, "event_time")


def encounter_tracks(reports: DataFrame, episodes: DataFrame) -> DataFrame:
    """Both vessels' reports during each episode, for replaying a meeting on a map."""
    during = episode_reports(reports.select("MMSI", "BaseDateTime", "LAT", "LON"), episodes)
    return during.select(
        "vessel_a", "vessel_b", "episode_start",
        F.col("MMSI").alias("mmsi"), "event_time", "LAT", "LON",
        wkt_point("LON", "LAT").alias("loc"),
    )


def meetings_at_sea(reports: DataFrame, episodes: DataFrame) -> DataFrame:
    """Episodes in which no report of either vessel says moored or at anchor, with place and names.

    lat and lon are vessel_a's first valid position in the episode; name_a and name_b are the names
    that the vessels last gave in any report, NULL if they never did.
    """
    during = episode_reports(reports.select("MMSI", "BaseDateTime", "LAT", "LON", "Status"), episodes)
    own = (F.col("MMSI") == F.col("vessel_a")) & valid_position()
    still = F.coalesce(F.col("Status").isin(*STILL), F.lit(False))
    moving = (
        during.groupBy(*episodes.columns)
        .agg(
            F.min(F.when(own, F.struct("event_time", "LAT", "LON"))).alias("_place"),
            F.max(still).alias("_still"),
        )
        .where("NOT _still")
    )
    names = latest_names(reports)
    name_a = names.select(F.col("mmsi").alias("vessel_a"), F.col("name").alias("name_a"))
    name_b = names.select(F.col("mmsi").alias("vessel_b"), F.col("name").alias("name_b"))
    return moving.join(name_a, "vessel_a", "left").join(name_b, "vessel_b", "left").select(
        "vessel_a", "vessel_b", "episode_start", "episode_end", "duration_s", "min_distance",
        F.col("_place.LAT").alias("lat"), F.col("_place.LON").alias("lon"), "name_a", "name_b",
    )
