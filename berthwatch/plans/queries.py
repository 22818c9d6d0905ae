"""Named queries over a folder of report tables, one function per query.

Each function takes a SparkSession and the folder holding the tables (one Parquet file per
table: position_reports, report_messages, report_csv_lines, route_csv_lines, waypoint_lines,
route_plans, alert_log) and returns the query's rows as a DataFrame.  Queries that write also
write, to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwatch import session
from berthwatch.functions.geo import (
    equirectangular_candidate_radius,
    equirectangular_m,
    haversine_m,
    round_metres,
    wkt_point,
)
from berthwatch.functions.time import later_window_end, parse_event_time
from berthwatch.operators import alert_table, areas, cells, density, encounters, forecast, identities, places, proximity, quality, routes, steps, tracks, voyages
from berthwatch.plans import jobs
from berthwatch.sinks import writers
from berthwatch.sources.messages import decode_reports

# Point of interest for the distance column query: (lat, lon) in degrees.
POINT_OF_INTEREST = (-37.5, 179.6)
# Vessel whose track the export query writes: the default id left in many small-craft units.
DEFAULT_TRACK_MMSI = 987654321


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def reports(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "position_reports")


# --- proximity ---------------------------------------------------------------------------


def pairs_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of reports of different vessels under 100 m apart, time ignored."""
    session.configure(spark)
    return proximity.pairs_by_distance(reports(spark, folder), 100.0)


def pairs_in_area(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs under 100 m apart within a harbour across the antimeridian, over one day."""
    session.configure(spark)
    return proximity.pairs_in_area(
        reports(spark, folder), -37.6, -37.4, 179.57, -179.9, "2026-05-04T12:00:00", "2026-05-05T12:00:00", 100.0
    )


def pairs_by_distance_time(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs under 50 m apart whose times are under 30 rounded minutes apart."""
    session.configure(spark)
    return proximity.pairs_by_distance_time(reports(spark, folder), 50.0, 30)


def pairs_detailed(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs within 70 m and 2 rounded minutes, with both positions and report times."""
    session.configure(spark)
    return proximity.pairs_detailed(reports(spark, folder), 70.0, 2)


def pairs_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs within 70 m inside a shared 60 s window starting every 30 s."""
    session.configure(spark)
    return proximity.pairs_by_window(reports(spark, folder), 70.0)


def windowed_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct positions per vessel and sliding window, with report counts."""
    session.configure(spark)
    return proximity.windowed_positions(reports(spark, folder))


def flagged_tracks_from_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every report of each vessel flagged by 70 m sliding-window detection."""
    session.configure(spark)
    r = reports(spark, folder)
    return tracks.flagged_tracks(r, proximity.pairs_by_window(r, 70.0))


def pairs_custom_metric(spark: SparkSession, folder: str) -> DataFrame:
    """Distance self-join under the equirectangular metric at 100 m."""
    session.configure(spark)
    return proximity.pairs_custom_metric(
        reports(spark, folder),
        100.0,
        equirectangular_m,
        equirectangular_candidate_radius(100.0),
    )


def haversine_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance from every report to the point of interest."""
    session.configure(spark)
    lat, lon = POINT_OF_INTEREST
    return reports(spark, folder).select(
        "MMSI",
        "BaseDateTime",
        round_metres(haversine_m("LAT", "LON", F.lit(lat), F.lit(lon))).alias("distance_m"),
    )


def event_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Report time text parsed to UTC timestamps; invalid text gives NULL."""
    session.configure(spark)
    return reports(spark, folder).select(
        "BaseDateTime", parse_event_time("BaseDateTime").alias("event_time")
    )


def interpolated_approaches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs within 70 m at a full minute, each vessel placed between its reports."""
    session.configure(spark)
    return steps.interpolated_approaches(reports(spark, folder), 70.0)


def track_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of ten minutes or more and impossible jumps in vessel tracks."""
    session.configure(spark)
    return steps.track_breaks(reports(spark, folder))


def silent_meetings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of vessels that fell silent near each other and reappeared near each other."""
    session.configure(spark)
    return steps.silent_meetings(table(spark, folder, "voyage_reports"))


def route_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Where, when and how far vessels were more than 1,000 m away from their planned route."""
    session.configure(spark)
    return voyages.route_deviations(table(spark, folder, "voyage_plans"), table(spark, folder, "voyage_reports"))


def area_visits(spark: SparkSession, folder: str) -> DataFrame:
    """When vessels entered and left each sea area."""
    session.configure(spark)
    return areas.area_visits(reports(spark, folder), table(spark, folder, "sea_areas"))


def collision_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels that will pass within 200 m of each other in the next ten minutes, minute by minute."""
    session.configure(spark)
    return forecast.collision_forecast(reports(spark, folder).unionByName(table(spark, folder, "voyage_reports")))


def identity_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every position with the number of the unit that sent it, for ids that several units share."""
    session.configure(spark)
    return identities.split_identities(reports(spark, folder))


# --- encounters --------------------------------------------------------------------------


def pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per vessel pair within 70 m in a shared window: count, closest, farthest."""
    session.configure(spark)
    return encounters.pair_summary(proximity.window_matches(reports(spark, folder), 70.0))


def encounter_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed close approaches merged into episodes per vessel pair (gaps up to 300 s)."""
    session.configure(spark)
    return encounters.encounter_episodes(proximity.window_matches(reports(spark, folder), 70.0))


def prolonged_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Encounter episodes lasting ten minutes or more."""
    session.configure(spark)
    episodes = encounters.encounter_episodes(
        proximity.window_matches(reports(spark, folder), 70.0)
    )
    return encounters.prolonged_encounters(episodes, 10)


def encounter_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Both vessels' reports during each encounter lasting ten minutes or more."""
    session.configure(spark)
    r = reports(spark, folder)
    episodes = encounters.prolonged_encounters(
        encounters.encounter_episodes(proximity.window_matches(r, 70.0)), 10
    )
    return encounters.encounter_tracks(r, episodes)


def sea_meeting_report(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters of ten minutes or more with neither vessel moored or at anchor, place and names."""
    session.configure(spark)
    r = reports(spark, folder)
    episodes = encounters.encounter_episodes(proximity.window_matches(r, 70.0))
    return encounters.meetings_at_sea(r, encounters.prolonged_encounters(episodes, 10))


def encounter_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of vessels linked by chains of windowed close approaches."""
    session.configure(spark)
    session.shared_root(spark)
    return encounters.encounter_groups(proximity.window_matches(reports(spark, folder), 70.0))


def crowded_cells_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 busiest 0.01-degree cells by hour, with approximate distinct vessels."""
    session.configure(spark)
    return cells.crowded_cells(reports(spark, folder), 100)


def density_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and distinct vessels per 0.01-degree cell over a day, from a stored hourly summary."""
    session.configure(spark)
    summary = session.new_work_dir(spark, "density")
    density.add_to_summary(reports(spark, folder), summary)
    return density.density(spark, summary, "2026-05-04T06:00:00", "2026-05-05T06:00:00")


def anchorage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Places where at least three vessels lay still within 300 m of each other."""
    session.configure(spark)
    return places.gathering_places(reports(spark, folder))


def vessel_static_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per vessel: report count, first and last report time and latest non-NULL static fields."""
    session.configure(spark)
    from berthwatch.operators.profiles import vessel_profiles

    return vessel_profiles(reports(spark, folder))


# --- archive quality ---------------------------------------------------------------------


def report_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each kind of dirt in the report archive."""
    session.configure(spark)
    return quality.quality_profile(reports(spark, folder))


def report_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split reports into clean and quarantined tables; returns the quarantined rows."""
    session.configure(spark)
    work = session.new_work_dir(spark, "validation")
    return jobs.validate_reports(reports(spark, folder), f"{work}/clean", f"{work}/quarantine")


def report_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Report archive without exact repeats."""
    session.configure(spark)
    return quality.dedupe(reports(spark, folder))


def archive_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report archive rewritten as a table partitioned by UTC report date."""
    session.configure(spark)
    work = session.new_work_dir(spark, "archive-by-day")
    return jobs.archive_by_day(spark, reports(spark, folder), work)


def clustered_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Report archive rewritten with neighbouring positions stored together."""
    session.configure(spark)
    return jobs.cluster_by_place(reports(spark, folder), session.new_work_dir(spark, "archive-by-place"))


def archive_replay_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Report archive replayed as JSON messages keyed by vessel id."""
    session.configure(spark)
    work = session.new_work_dir(spark, "replay")
    target = writers.TopicTarget("vessel-positions", folder=f"{work}/topic")
    return jobs.replay_archive(reports(spark, folder), target)


def vessel_track_export(spark: SparkSession, folder: str) -> DataFrame:
    """One vessel's track written to a single CSV file with a header."""
    session.configure(spark)
    work = session.new_work_dir(spark, "track")
    return jobs.export_vessel_track(reports(spark, folder), DEFAULT_TRACK_MMSI, work)


# --- alert table -------------------------------------------------------------------------


def alert_console_preview(spark: SparkSession, folder: str) -> DataFrame:
    """First 20 alerts of the alert table in a fixed order, printed to the console."""
    session.configure(spark)
    top = alert_table.preview_order(table(spark, folder, "alert_log"), 20)
    writers.console_preview(top, 20)
    return top


def alerts_per_vessel(spark: SparkSession, folder: str) -> DataFrame:
    """Per flagged vessel: alert rows, distinct partners and closest distance."""
    session.configure(spark)
    return alert_table.per_vessel(table(spark, folder, "alert_log"))


def top_alert_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Ten vessels with the most distinct partners in the alert table."""
    session.configure(spark)
    return alert_table.top_partners(table(spark, folder, "alert_log"), 10)


def flagged_vessel_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived position of each vessel named first in the alert table, as a view."""
    session.configure(spark)
    layer = tracks.flagged_tracks(reports(spark, folder), table(spark, folder, "alert_log"))
    layer.createOrReplaceTempView("flagged_vessel_tracks")
    return layer


# --- files and messages ------------------------------------------------------------------


def report_csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless 17-field route report lines with a fixed schema; rejects written aside."""
    session.configure(spark)
    work = session.new_work_dir(spark, "typed-scan")
    return jobs.scan_typed_reports(table(spark, folder, "route_csv_lines"), f"{work}/rejects")


def waypoint_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Waypoint lines as ordered waypoints per route; rejects written aside."""
    session.configure(spark)
    work = session.new_work_dir(spark, "waypoints")
    return jobs.scan_waypoints(table(spark, folder, "waypoint_lines"), f"{work}/rejects")


def route_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Valid and rejected points per route file and the length along its waypoints."""
    session.configure(spark)
    from berthwatch.sources.waypoints import parse_waypoints

    waypoints, rejected = parse_waypoints(table(spark, folder, "waypoint_lines"))
    return routes.route_lengths(waypoints, rejected)


def routes_to_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Waypoint files turned into one headerless report file per route."""
    session.configure(spark)
    work = session.new_work_dir(spark, "route-files")
    return jobs.routes_to_report_files(
        table(spark, folder, "waypoint_lines"),
        table(spark, folder, "route_plans"),
        f"{work}/routes",
        f"{work}/rejects",
    )


def waypoints_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Waypoint files straight to timed JSON report messages."""
    session.configure(spark)
    work = session.new_work_dir(spark, "waypoint-messages")
    return jobs.waypoints_to_messages(
        table(spark, folder, "waypoint_lines"),
        table(spark, folder, "route_plans"),
        writers.TopicTarget("vessel-positions", folder=f"{work}/topic"),
        f"{work}/rejects",
    )


def report_files_to_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless route report files stamped over their planned period and published."""
    session.configure(spark)
    work = session.new_work_dir(spark, "route-messages")
    return jobs.report_files_to_messages(
        table(spark, folder, "route_csv_lines"),
        table(spark, folder, "route_plans"),
        writers.TopicTarget("vessel-positions", folder=f"{work}/topic"),
        f"{work}/rejects",
    )


def late_message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages that arrive too late for their windows, with their lag."""
    session.configure(spark)
    return late_messages(table(spark, folder, "report_messages"))


def late_alert_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts that live detection missed because a report came too late, added to an alert table."""
    session.configure(spark)
    work = session.new_work_dir(spark, "late-alerts")
    return jobs.backfill_late_alerts(table(spark, folder, "report_messages"), f"{work}/alerts", f"{work}/added")


def late_messages(messages: DataFrame, lateness_s: int = 600) -> DataFrame:
    """Messages whose broker time is more than ``lateness_s`` after their later window's end."""
    decoded = decode_reports(
        messages, keep=("partition_id", "msg_offset", "broker_ts"), fields=("MMSI", "BaseDateTime")
    )
    t = parse_event_time("BaseDateTime")
    timed = decoded.select("partition_id", "msg_offset", "MMSI", t.alias("event_time"), "broker_ts")
    timed = timed.where(F.col("event_time").isNotNull())
    end_us = later_window_end("event_time") * 1_000_000
    late = F.unix_micros("broker_ts") - end_us > lateness_s * 1_000_000
    lag = F.floor((F.unix_micros("broker_ts") - F.unix_micros("event_time")) / 1_000_000)
    return timed.where(late).withColumn("lag_s", lag.cast("bigint"))


__all__ = [name for name in dir() if not name.startswith("_")]
