"""Small report frames for tests, built from (MMSI, time, LAT, LON) tuples."""

from __future__ import annotations

from pyspark.sql import functions as F

from berthwatch.schema import REPORT_COLUMNS, REPORT_SCHEMA


def reports(spark, rows):
    """Report rows with only MMSI, BaseDateTime, LAT and LON set; other fields NULL."""
    base = spark.createDataFrame(rows, "MMSI int, BaseDateTime string, LAT double, LON double")
    return base.select(
        *[
            (F.col(f.name) if f.name in base.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in REPORT_SCHEMA.fields
        ]
    ).select(*REPORT_COLUMNS)


def row_key(row):
    """Sort key that places NULLs last within a column."""
    return tuple((0, v) if v is not None else (1, 0) for v in row)


def rows_of(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in sel.collect()), key=row_key)
