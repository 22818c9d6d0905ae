"""Streaming sources of report messages: Kafka in production, a folder of message files offline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from berthwatch.schema import MESSAGE_SCHEMA
from berthwatch.sources.messages import kafka_frame


def kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Subscribe to ``topic``; columns msg_key, msg_value, topic, partition_id, msg_offset, broker_ts.

    Offsets are tracked by the query's checkpoint, so a restart resumes where it stopped.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", options.pop("startingOffsets", "earliest"))
    )
    return kafka_frame(reader.options(**options).load())


def folder_messages(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Messages from Parquet files dropped into ``path``, in file arrival order.

    The same columns as ``kafka_messages``; the file source records consumed files in the
    checkpoint, so a restart neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
