"""Dense 0-based numbering within a group, without putting a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_sequence(
    df: DataFrame, group: str, order: str, name: str = "seq", block: int = 1 << 16
) -> DataFrame:
    """Add ``name``: the rank (from 0) of each row within ``group`` by the unique ``order`` value.

    Rows are cut into blocks of ``block`` consecutive ``order`` values; ranks are computed within
    (group, block) in parallel and shifted by the row count of the group's earlier blocks.  A
    single large file is therefore numbered by many tasks, and only one small row per block is
    shuffled for the offsets.
    """
    blk = F.floor(F.col(order) / block)
    with_blk = df.withColumn("_blk", blk)
    local = F.row_number().over(Window.partitionBy(group, "_blk").orderBy(order)) - 1
    ranked = with_blk.withColumn("_local", local)
    counts = with_blk.groupBy(group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ranked.join(offsets, [group, "_blk"])
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_blk", "_local", "_off")
    )
