"""Maintenance and summaries of the alert table (MMSI1, MMSI2, haversine)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def preview_order(alert_rows: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` alerts by MMSI1, MMSI2, haversine ascending, NULLs last; repeats kept.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best n, no full sort.
    """
    return alert_rows.select("MMSI1", "MMSI2", "haversine").orderBy(
        F.col("MMSI1").asc_nulls_last(),
        F.col("MMSI2").asc_nulls_last(),
        F.col("haversine").asc_nulls_last(),
    ).limit(n)


def compaction(alert_rows: DataFrame) -> DataFrame:
    """One row per distinct alert (NULL equal to NULL) with its number of copies."""
    return alert_rows.groupBy("MMSI1", "MMSI2", "haversine").agg(
        F.count(F.lit(1)).alias("copies")
    )


def per_vessel(alert_rows: DataFrame) -> DataFrame:
    """Per non-NULL MMSI1: alert rows, distinct non-NULL partners and the closest distance."""
    return (
        alert_rows.where(F.col("MMSI1").isNotNull())
        .groupBy(F.col("MMSI1").alias("mmsi"))
        .agg(
            F.count(F.lit(1)).alias("alert_rows"),
            F.countDistinct("MMSI2").alias("partners"),
            F.min("haversine").alias("min_distance"),
        )
    )


def top_partners(alert_rows: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vessels with most distinct partners, ties by smaller id; rank from 1.

    Distinct (MMSI1, MMSI2) pairs are formed first (map-side), so replayed copies never reach
    the per-vessel count; the ranking is a top-k, and only its n rows are numbered.
    """
    pairs = alert_rows.where(F.col("MMSI1").isNotNull() & F.col("MMSI2").isNotNull()).select(
        "MMSI1", "MMSI2"
    ).distinct()
    counts = pairs.groupBy(F.col("MMSI1").alias("mmsi")).agg(F.count(F.lit(1)).alias("partners"))
    # Vessels whose rows all have a NULL partner still rank, with 0 partners.
    ids = alert_rows.where(F.col("MMSI1").isNotNull()).select(F.col("MMSI1").alias("mmsi")).distinct()
    ranked = ids.join(counts, "mmsi", "left").select(
        "mmsi", F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners")
    )
    top = ranked.orderBy(F.col("partners").desc(), F.col("mmsi").asc()).limit(n)
    order = Window.orderBy(F.col("partners").desc(), F.col("mmsi").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "mmsi", "partners")
