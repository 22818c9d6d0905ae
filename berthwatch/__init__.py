"""berthwatch: close-approach detection for vessel position reports (AIS) on Apache Spark.

The package answers one question at any scale: which pairs of different vessels reported
positions less than N metres apart at about the same time?  It works on batch tables and on
Structured Streaming sources alike, using only DataFrame operations, so that Catalyst plans
every step and the work spreads over the cluster.

Sub-packages
------------
functions   Column expressions: great-circle distance, event-time parsing, WKT points.
sources     Readers: numbered text lines, report CSV, waypoint files, JSON messages.
sinks       Writers: JDBC append, console preview, CSV exports, message publishing.
operators   DataFrame -> DataFrame transforms: the grid proximity join, windows,
            encounters, tracks, data quality, alert-table maintenance.
plans       Whole batch jobs that tie sources, operators and sinks together.
streaming   Structured Streaming jobs: archive, windowed detection, encounter sessions.
"""

from berthwatch.schema import REPORT_COLUMNS, REPORT_SCHEMA

__all__ = ["REPORT_COLUMNS", "REPORT_SCHEMA"]
