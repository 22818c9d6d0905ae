"""Session settings that keep tasks small."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from berthwatch import session
from berthwatch.operators import proximity, quality
from berthwatch.plans import queries
from berthwatch.schema import REPORT_COLUMNS


@pytest.mark.parametrize("name", ["report_quality_profile", "report_dedupe", "windowed_positions"])
def test_grouping_queries_read_small_pieces(spark, sf0001, name):
    before = spark.conf.get(session.SCAN_CONF)
    try:
        for setting, expected in (("128MB", session.SCAN_BYTES), ("1g", session.SCAN_BYTES), ("64k", 64 << 10), ("5000", 5000)):
            spark.conf.set(session.SCAN_CONF, setting)
            getattr(queries, name)(spark, sf0001)
            assert session._bytes(spark.conf.get(session.SCAN_CONF)) == expected
    finally:
        spark.conf.set(session.SCAN_CONF, before)


@pytest.mark.parametrize("group", [quality.dedupe, proximity.windowed_positions])
def test_grouped_reports_spread_over_more_tasks_as_they_grow(spark, group):
    own = {"MMSI": "int(id)", "BaseDateTime": "'2026-05-04T12:00:00'", "LAT": "double(id % 90)"}
    reports = spark.range(20_000).selectExpr(*[f"{own.get(c, 'double(0)')} AS {c}" for c in REPORT_COLUMNS])
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        session.configure(spark)
        tasks = [group(reports.where(F.col("MMSI") < n)).rdd.getNumPartitions() for n in (2_000, 20_000)]
        assert 3 < 3 * tasks[0] < tasks[1]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_more_shuffle_partitions_count_after_the_first_query(spark):
    name = "spark.sql.shuffle.partitions"
    before = {key: spark.conf.get(key, None) for key in (name, session.PARTS_CONF)}
    try:
        spark.conf.unset(session.PARTS_CONF)
        for asked, expected in (("8", 200), ("600", 600)):
            spark.conf.set(name, asked)
            session.configure(spark)
            assert int(spark.conf.get(session.PARTS_CONF)) == expected
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
