"""Schemas shared by every reader, operator and writer.

Field order matters: headerless report files and positional CSV parsing rely on it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 report fields in file order, with their Spark types.
REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("MMSI", T.IntegerType()),
    ("BaseDateTime", T.StringType()),
    ("LAT", T.DoubleType()),
    ("LON", T.DoubleType()),
    ("SOG", T.DoubleType()),
    ("COG", T.DoubleType()),
    ("Heading", T.DoubleType()),
    ("VesselName", T.StringType()),
    ("IMO", T.StringType()),
    ("CallSign", T.StringType()),
    ("VesselType", T.IntegerType()),
    ("Status", T.IntegerType()),
    ("Length", T.DoubleType()),
    ("Width", T.DoubleType()),
    ("Draft", T.DoubleType()),
    ("Cargo", T.IntegerType()),
    ("TransceiverClass", T.StringType()),
]

REPORT_COLUMNS: list[str] = [name for name, _ in REPORT_FIELDS]

REPORT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in REPORT_FIELDS])

# Alert rows as the alert table stores them.
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("MMSI1", T.IntegerType(), True),
        T.StructField("MMSI2", T.IntegerType(), True),
        T.StructField("haversine", T.DoubleType(), True),
    ]
)

# Messages as the report topic delivers them (Kafka's columns under table-friendly names).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("msg_value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition_id", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("broker_ts", T.TimestampType(), True),
    ]
)

# Text lines of a file, numbered from 1.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
