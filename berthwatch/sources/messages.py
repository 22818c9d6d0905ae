"""Report messages: JSON values on a topic, keyed by vessel id.

Decoding uses Spark's JSON parser against the report schema.  Field names match exactly, upper and
lower case apart.  A number field that holds anything but such a number is NULL; a text field takes
other values as their JSON text.  A value that does not start with a complete JSON object gives an
all-NULL report that is still archived; whatever follows the object is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from berthwatch.schema import REPORT_COLUMNS, REPORT_SCHEMA

# Only what the JSON standard allows: no single quotes and no NaN.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# How the parser writes a fraction that it was given as a number.
_FRACTION = r"^-?\d+\.\d+(E-?\d+)?$"


def _as_sent(name: str, value: Column) -> Column:
    """The text field ``name``; a number in it as it was written, so that 1.50 does not become 1.5."""
    text = F.col(f"_report.{name}")
    written = F.nullif(F.regexp_extract(value, rf'"{name}"\s*:\s*(-?\d[\d.eE+-]*)', 1), F.lit(""))
    return F.when(text.rlike(_FRACTION), F.coalesce(written, text)).otherwise(text)


def decode_reports(
    messages: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = tuple(REPORT_COLUMNS)
) -> DataFrame:
    """Report columns decoded from msg_value, after any ``keep`` columns.

    ``fields`` names the columns wanted, by default all 17; the others are not parsed.
    """
    schema = T.StructType([f for f in REPORT_SCHEMA.fields if f.name in fields])
    value = F.col("msg_value").cast("string")
    parsed = messages.select(*keep, value.alias("_value"), F.from_json(value, schema, _JSON_OPTIONS).alias("_report"))
    columns = [
        (_as_sent(f.name, F.col("_value")) if isinstance(f.dataType, T.StringType) else F.col(f"_report.{f.name}")).alias(f.name)
        for f in schema.fields
    ]
    # Filters on generated columns stay above them; pushed down, each would parse the text anew.
    return parsed.select(*keep, F.inline(F.array(F.struct(*columns))))


def kafka_frame(kafka_df: DataFrame) -> DataFrame:
    """Kafka source columns under this package's message names."""
    return kafka_df.select(
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        "topic",
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
    )


def encode_reports(reports: DataFrame, *, key_col: str = "MMSI") -> DataFrame:
    """(msg_key, msg_value) text per report: the id as decimal text and a JSON object.

    The object holds exactly the non-NULL report fields under their column names (Spark's JSON
    writer omits NULL fields), so an all-NULL report becomes {}.
    """
    present = [c for c in REPORT_COLUMNS if c in reports.columns]
    return reports.select(
        F.col(key_col).cast("string").alias("msg_key"),
        F.to_json(F.struct(*present)).alias("msg_value"),
    )
