"""Session settings and the shared working folder jobs write intermediate tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Bytes of a table that one task reads at most.  Report tables are packed about twentyfold.
SCAN_CONF, SCAN_BYTES = "spark.sql.files.maxPartitionBytes", 16 << 20
# Parts that a shuffle is cut into before AQE joins small ones up to its advisory size.
PARTS_CONF, SHUFFLE_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 200


def _bytes(size: str) -> int:
    """A size as Spark's settings give it: a number, with or without a unit such as ``128MB`` or ``16m``."""
    number = size.lower().rstrip("bkmgtp")
    unit = size.lower()[len(number) :][:1]
    return int(number) << 10 * "bkmgtp".index(unit or "b")


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job here relies on: UTC display, AQE with skew-join splitting, small scans.

    Report times are UTC; parsing and formatting in this package do not depend on the session
    zone, but UTC keeps shown and collected timestamps equal to the report text.  AQE re-plans
    joins at run time (broadcasting only sides measured small) and splits skewed partitions.

    A task that groups reports holds most of those it reads, so it reads at most ``SCAN_BYTES`` of a
    table however large the table is; a smaller setting of the session stays.  After a shuffle it holds
    its part of all groups.  AQE joins parts but never cuts them where rows are grouped, so shuffles
    start with ``SHUFFLE_PARTS``, or with the session's shuffle partitions if those are more: tasks then
    stay at AQE's advisory size as tables grow.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    if _bytes(spark.conf.get(SCAN_CONF)) > SCAN_BYTES:
        spark.conf.set(SCAN_CONF, str(SCAN_BYTES))
    asked = spark.conf.get("spark.sql.shuffle.partitions")
    parts = max(int(asked), SHUFFLE_PARTS)
    if int(spark.conf.get(PARTS_CONF, None) or asked) < parts:
        spark.conf.set(PARTS_CONF, str(parts))
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir, also set as the RDD checkpoint dir."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no context; the server reads the same setting.
        return root.rstrip("/")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/berthwatch/{name}-{uuid.uuid4().hex[:12]}"
