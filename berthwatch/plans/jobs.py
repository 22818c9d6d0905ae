"""Batch jobs.  Each takes its inputs and outputs as arguments and returns the result rows.

Jobs that write first build the result plan, write it, and return a DataFrame over what was
written (or over a reliable checkpoint), so the returned rows are the rows that landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from berthwatch import session
from berthwatch.functions.geo import valid_position, z_order
from berthwatch.functions.time import parse_event_time, utc_wall_clock
from berthwatch.operators import alert_table, late_alerts, proximity, quality, routes
from berthwatch.schema import REPORT_COLUMNS
from berthwatch.sinks import writers
from berthwatch.sources.messages import encode_reports
from berthwatch.sources.report_csv import parse_report_export, parse_typed_reports
from berthwatch.sources.text_lines import read_numbered_lines
from berthwatch.sources.waypoints import parse_waypoints


def read_report_exports(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Report CSV export files (header line first) as file_name, line_no and 17 columns."""
    return parse_report_export(read_numbered_lines(spark, paths))


def batch_distance_alerts(
    spark: SparkSession, paths: str | Sequence[str], meters: float = 100.0, preview: int = 20
) -> DataFrame:
    """Read report CSV exports, pair vessels closer than ``meters`` at any time, print a preview.

    The alerts are checkpointed, so the preview and the caller share one run of the join.
    """
    session.shared_root(spark)
    reports = read_report_exports(spark, paths)
    alerts = proximity.pairs_by_distance(reports, meters).checkpoint()
    writers.console_preview(alerts, preview)
    return alerts


def batch_time_band_alerts(
    spark: SparkSession,
    paths: str | Sequence[str],
    target: writers.JdbcTarget,
    meters: float = 50.0,
    band_minutes: int = 30,
) -> DataFrame:
    """Read report CSV exports and append time-band alerts to a database table.

    The alert rows are checkpointed once, so the database receives exactly the rows returned and
    the join does not run twice.
    """
    session.shared_root(spark)
    reports = read_report_exports(spark, paths)
    alerts = proximity.pairs_by_distance_time(reports, meters, band_minutes).checkpoint()
    writers.jdbc_append(alerts, target)
    return alerts


def append_time_band_alerts(
    spark: SparkSession,
    reports: DataFrame,
    table_path: str,
    meters: float = 50.0,
    band_minutes: int = 30,
) -> DataFrame:
    """Append newly found time-band alerts to a Parquet alert table; return the whole table.

    Earlier rows are never rewritten: the write adds files, and a failed job commits none.
    """
    new = proximity.pairs_by_distance_time(reports, meters, band_minutes)
    writers.append_table(new, table_path)
    return spark.read.parquet(table_path)


def replace_with_compacted(spark: SparkSession, table_path: str) -> DataFrame:
    """Collapse a replayed alert table to one row per distinct alert, in place.

    The new table is complete before it takes the old one's place, and the old one stays beside
    it.  Returns the compacted rows with ``copies``, which are checkpointed and read neither.
    """
    session.shared_root(spark)
    compacted = alert_table.compaction(spark.read.parquet(table_path)).checkpoint()
    writers.replace_table(compacted.select("MMSI1", "MMSI2", "haversine"), table_path)
    return compacted


def validate_reports(reports: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write usable reports to ``clean_path`` and failing ones, with reason, to ``quarantine_path``.

    Both outputs come from one annotated plan; the reason is a cheap projection, so each write
    re-reads the input rather than holding it in memory.  Returns the quarantined rows.
    """
    annotated = quality.with_reason(reports)
    writers.write_table(
        annotated.where(F.col("reason").isNull()).select(*REPORT_COLUMNS), clean_path
    )
    writers.write_table(annotated.where(F.col("reason").isNotNull()), quarantine_path)
    return reports.sparkSession.read.parquet(quarantine_path)


def archive_by_day(spark: SparkSession, reports: DataFrame, path: str) -> DataFrame:
    """Rewrite reports as a table partitioned by UTC report_date (NULL dates in their own).

    Returns the table read back, so a filter on report_date prunes to that day's folder.
    """
    writers.write_partitioned_by(_dated(reports), path, "report_date")
    back = spark.read.parquet(path)
    return back.select("report_date", *REPORT_COLUMNS)


def cluster_by_place(reports: DataFrame, path: str, block_rows: int = 4096, file_rows: int = 4_000_000) -> DataFrame:
    """Rewrite reports so that neighbours at sea are stored together; return the table read back.

    Rows are sorted along a curve through the map and written in row groups of ``block_rows``, whose
    smallest and largest LAT and LON let a reader skip most groups for a small box.  Rows without a
    valid position get files of their own.  All rows and columns stay as they are.
    """
    spark = reports.sparkSession
    files = reports.count() // file_rows + 1
    placed, others = reports.where(valid_position()), reports.where(~F.coalesce(valid_position(), F.lit(False)))
    along = placed.withColumn("_place", z_order())
    # The time breaks ties, so that a berth with a third of all reports still spreads over many files.
    ordered = along.repartitionByRange(files, "_place", "BaseDateTime").sortWithinPartitions("_place", "BaseDateTime")
    for rows in (ordered.drop("_place"), others):
        rows.write.mode("append").option("parquet.block.row.count.limit", block_rows).parquet(path)
    return spark.read.schema(reports.schema).parquet(path)


def _dated(reports: DataFrame) -> DataFrame:
    """The 17 report columns after report_date, the UTC date of the report time."""
    day = F.to_date(utc_wall_clock(parse_event_time("BaseDateTime")))
    return reports.select(day.alias("report_date"), *REPORT_COLUMNS)


def add_to_archive(exports: DataFrame, archive: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Add the reports of parsed exports that ``archive`` does not hold yet; return the rows added.

    ``exports`` comes from ``read_report_exports``.  Rows unusable for detection are appended to the
    quarantine with file name, line number and reason, each once.  New rows are appended by
    report_date to ``path``, usually the table that ``archive`` was read from; running the same load
    again then adds nothing.
    """
    session.shared_root(exports.sparkSession)
    checked = exports.withColumn("reason", quality.failure_reason())
    writers.append_missing(checked.where("reason IS NOT NULL"), quarantine_path, ["file_name", "line_no", "reason"])
    new = _dated(quality.not_held(checked.where(F.col("reason").isNull()), archive)).checkpoint()
    writers.write_partitioned_by(new, path, "report_date", mode="append")
    return new


def backfill_late_alerts(
    messages: DataFrame, table_path: str, record_path: str, meters: float = 70.0, **metric
) -> DataFrame:
    """Append the alerts that live detection missed for lateness to the alert table; return them.

    What was added is recorded at ``record_path``, with window and positions, so a second run over
    the same messages adds nothing.  ``metric`` and ``candidate_radius_m`` measure with a caller's
    distance, as in the joins.
    """
    session.shared_root(messages.sparkSession)
    missed = late_alerts.missed_alerts(messages, meters, **metric)
    new = writers.missing_rows(missed, record_path, missed.columns).checkpoint()
    writers.append_table(new.select("MMSI1", "MMSI2", "haversine"), table_path)
    writers.append_table(new, record_path)
    return new


def replay_archive(reports: DataFrame, target: writers.TopicTarget) -> DataFrame:
    """Publish every archived report as a JSON message keyed by vessel id; repeats kept."""
    messages = encode_reports(reports)
    writers.publish(messages, target)
    return messages


def export_vessel_track(reports: DataFrame, mmsi: int, path: str) -> DataFrame:
    """Write one vessel's track (LAT, LON, VesselName) to a single CSV file with a header."""
    from berthwatch.operators.tracks import vessel_track

    track = vessel_track(reports, mmsi)
    writers.write_single_csv(track, path)
    return track


def scan_waypoints(lines: DataFrame, reject_path: str) -> DataFrame:
    """Waypoints from numbered waypoint lines; rejected lines go to ``reject_path``."""
    waypoints, rejected = parse_waypoints(lines)
    writers.write_table(rejected, reject_path)
    return waypoints


def scan_typed_reports(lines: DataFrame, reject_path: str) -> DataFrame:
    """Headerless report lines with a fixed schema; rejected lines go to ``reject_path``."""
    accepted, rejected = parse_typed_reports(lines)
    writers.write_table(rejected, reject_path)
    return accepted


def routes_to_report_files(
    waypoint_lines: DataFrame, plans: DataFrame, out_dir: str, reject_path: str
) -> DataFrame:
    """Waypoint files -> one headerless 17-field report file per route, in waypoint order.

    Each line holds MMSI (the route's planned id), an empty time, LAT, LON and 13 empty fields,
    written under out_dir/route=<route>/.  Returns route, seq, MMSI, LAT, LON.
    """
    waypoints = scan_waypoints(waypoint_lines, reject_path)
    points = routes.assign_vessels(waypoints, plans).select("route", "seq", "MMSI", "LAT", "LON")
    writers.write_csv_per_group(_report_lines(points), out_dir, "route", "seq")
    return points


def _report_lines(points: DataFrame) -> DataFrame:
    """route, seq and the 17 report columns, absent ones as typed NULLs (empty CSV fields)."""
    return points.select("route", "seq", *routes.report_columns(points))


def timed_route_messages(routed_points: DataFrame) -> DataFrame:
    """route, seq, msg_key, MMSI, BaseDateTime, LAT, LON for routed points with plans joined."""
    stamped = routes.stamp_times(routed_points)
    return stamped.select(
        "route",
        "seq",
        F.col("MMSI").cast("string").alias("msg_key"),
        "MMSI",
        "BaseDateTime",
        "LAT",
        "LON",
    )


def publish_route_messages(rows: DataFrame, target: writers.TopicTarget) -> None:
    """Publish timed route points; each value holds MMSI, BaseDateTime, LAT and LON."""
    writers.publish(encode_reports(rows.drop("msg_key")), target)


def waypoints_to_messages(
    waypoint_lines: DataFrame, plans: DataFrame, target: writers.TopicTarget, reject_path: str
) -> DataFrame:
    """Waypoint files straight to timed JSON report messages, one vessel id per route."""
    waypoints = scan_waypoints(waypoint_lines, reject_path)
    session.shared_root(waypoints.sparkSession)
    rows = timed_route_messages(routes.assign_vessels(waypoints, plans)).checkpoint()
    publish_route_messages(rows, target)
    return rows


def report_files_to_messages(
    route_lines: DataFrame, plans: DataFrame, target: writers.TopicTarget, reject_path: str
) -> DataFrame:
    """Headerless route report files -> points stamped over each route's planned period -> topic."""
    from berthwatch.operators.sequence import dense_sequence

    accepted = scan_typed_reports(route_lines, reject_path)
    points = accepted.select("route", "line_no", "MMSI", "LAT", "LON")
    seq = dense_sequence(points, "route", "line_no")
    plan = plans.select("route", "start_time", "duration_s")
    session.shared_root(points.sparkSession)
    rows = timed_route_messages(seq.join(plan, "route")).checkpoint()
    publish_route_messages(rows, target)
    return rows
