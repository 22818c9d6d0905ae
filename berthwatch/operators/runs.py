"""Runs: neighbouring positions of a track that all meet a condition.

Tracks are numbered and runs are found in pieces, which are then joined end to end.  An id that many
vessels share, or a vessel that reports for years, is so never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE_ROWS = 4096


def numbered(positions: DataFrame, key: str = "MMSI", span_s: int = 3600) -> DataFrame:
    """``seq``: the place, from 0, of every distinct (event_time, LAT, LON) in the track of its ``key``."""
    span = F.floor(F.unix_seconds("event_time") / span_s)
    distinct = positions.select(key, "event_time", "LAT", "LON").distinct().withColumn("span", span)
    counts = distinct.groupBy(key, "span").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "span", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy(key, "span").orderBy("event_time", "LAT", "LON")) - 1
    placed = distinct.withColumn("within", within).join(offsets, [key, "span"])
    return placed.select(key, "event_time", "LAT", "LON", (F.col("offset") + F.col("within")).alias("seq"))


def runs(rows: DataFrame, keys: Sequence[str], measure: str | None = None) -> DataFrame:
    """One row per maximal run of consecutive ``seq`` values among ``rows`` with equal ``keys``.

    Gives start_time, LAT and LON of the first row, end_time of the last, reports (how many), and as
    ``most`` the largest ``measure``.
    """
    piece = F.floor(F.col("seq") / PIECE_ROWS)
    in_piece = Window.partitionBy(*keys, "piece").orderBy("seq")
    pieces = (
        rows.withColumn("piece", piece)
        .withColumn("run", F.col("seq") - F.row_number().over(in_piece))
        .groupBy(*keys, "piece", "run")
        .agg(
            F.min(F.struct("seq", "event_time", "LAT", "LON")).alias("first"),
            F.max(F.struct("seq", "event_time")).alias("last"),
            F.count(F.lit(1)).alias("reports"),
            F.max(measure if measure else F.lit(None).cast("double")).alias("most"),
        )
    )
    by_start = Window.partitionBy(*keys).orderBy("first.seq")
    begins = F.coalesce(F.col("first.seq") != F.lag("last.seq").over(by_start) + 1, F.lit(True))
    joined = pieces.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(by_start))
    found = joined.groupBy(*keys, "number").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("reports").alias("reports"), F.max("most").alias("most")
    )
    return found.select(
        *keys, F.col("first.event_time").alias("start_time"), "first.LAT", "first.LON",
        F.col("last.event_time").alias("end_time"), "reports", "most",
    )
