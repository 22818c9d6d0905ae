"""Writers for alerts, reports and messages.

Every writer takes its destination as an argument and deletes no files there.  Topic publishing uses Spark's Kafka sink
when given bootstrap servers and falls back to a Parquet folder of (key, value) otherwise.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC table: URL, table name, and extra options such as user, password and driver."""

    url: str
    table: str
    options: dict[str, str] = field(default_factory=dict)


def jdbc_append(df: DataFrame, target: JdbcTarget) -> None:
    """Append rows to a JDBC table; existing rows are never touched.

    Each partition writes in its own transaction, so keep the partition count within what the
    database accepts (``numPartitions`` in ``target.options`` caps concurrent connections).
    """
    (
        df.write.format("jdbc")
        .option("url", target.url)
        .option("dbtable", target.table)
        .options(**target.options)
        .mode("append")
        .save()
    )


def jdbc_delete(spark: SparkSession, target: JdbcTarget, column: str, value: int) -> None:
    """Delete the rows of a JDBC table whose ``column`` is ``value``; no table means no rows."""
    jvm = spark._jvm
    options = jvm.java.util.Properties()
    for key, setting in target.options.items():
        options.setProperty(key, str(setting))
    if "driver" in target.options:
        jvm.java.lang.Class.forName(target.options["driver"])
    name = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.url).quoteIdentifier(column)
    connection = jvm.java.sql.DriverManager.getConnection(target.url, options)
    try:
        tables = connection.getMetaData().getTables(None, None, None, None)
        known = set()
        while tables.next():
            known.add(tables.getString("TABLE_NAME").lower())
        if target.table.split(".")[-1].strip('"`').lower() in known:
            connection.createStatement().executeUpdate(f"DELETE FROM {target.table} WHERE {name} = {int(value)}")
    finally:
        connection.close()


def console_preview(df: DataFrame, n: int = 20) -> None:
    """Print up to ``n`` rows to the console, untruncated."""
    df.show(n, truncate=False)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append to a file table; rows already there stay."""
    df.write.format(fmt).mode("append").save(path)


def missing_rows(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys``, NULLs included, are not in the table at ``path``; all if it does not exist."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return df
    held = spark.read.parquet(path).select(*[F.col(k).alias(f"_held_{k}") for k in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys]
    return df.join(held, same, "left_anti")


def append_missing(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` the table does not hold yet."""
    append_table(missing_rows(df, path, keys), path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a new file table; an existing one is an error, never replaced."""
    df.write.format(fmt).save(path)


def replace_table(df: DataFrame, path: str) -> str:
    """Put ``df`` in the place of the Parquet table at ``path``; return where the old one now lies.

    The new table is complete before the two change places, so a crash at any point leaves both
    on disk.  ``df`` must not read ``path`` itself unless its lineage is cut.
    """
    spark, mark = df.sparkSession, uuid.uuid4().hex[:12]
    new, old = f"{path.rstrip('/')}-new-{mark}", f"{path.rstrip('/')}-old-{mark}"
    df.write.parquet(new)
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    files = as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    for source, goal in ((path, old), (new, path)):
        if not files.rename(as_path(source), as_path(goal)):
            raise OSError(f"could not rename {source} to {goal}")
    return old


def write_partitioned_by(df: DataFrame, path: str, column: str, mode: str = "errorifexists") -> None:
    """Write a table partitioned by ``column``; NULL values get their own partition.

    Rows are rebalanced by ``column`` first: adaptive execution splits busy values over several
    tasks and puts rare ones together, so there are few files and none comes from one long task.
    """
    df.hint("rebalance", column).write.mode(mode).partitionBy(column).parquet(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Exactly one CSV file with a header line.

    The rows are shuffled to one writer (the scan and filter stay parallel, unlike coalesce(1));
    the writer streams them, so memory stays bounded, but one file means one writing task.
    Text keeps its spaces, and quotes inside it are doubled.
    """
    (
        df.repartition(1)
        .write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )


def write_csv_per_group(df: DataFrame, path: str, group: str, order: str) -> None:
    """One headerless CSV file per value of ``group``, lines in ``order``.

    Written as path/<group>=<value>/part-*.csv.  A file must come from one task, so each group's
    rows are shuffled together and sorted by ``order``; different groups write in parallel.
    """
    (
        df.repartition(group)
        .sortWithinPartitions(group, order)
        .drop(order)
        .write.partitionBy(group)
        .option("header", False)
        .csv(path)
    )


@dataclass(frozen=True)
class TopicTarget:
    """Where to publish messages: a Kafka topic, or a folder when no servers are given."""

    topic: str
    bootstrap_servers: str | None = None
    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def publish(messages: DataFrame, target: TopicTarget) -> None:
    """Publish (msg_key, msg_value) text rows as one message each."""
    frame = messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
    if target.bootstrap_servers:
        (
            frame.write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .options(**target.options)
            .save()
        )
    elif target.folder:
        frame.withColumn("topic", F.lit(target.topic)).write.mode("append").parquet(target.folder)
    else:
        raise ValueError("a topic target needs bootstrap servers or a folder")
