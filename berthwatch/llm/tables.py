"""Small helpers that the corpus operators share: saved intermediate tables and Arrow passes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from berthwatch.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read back.

    Later steps read the files, so a lost executor never repeats the work behind them.  The
    files stay until the shared folder is cleared, since the returned frame is read lazily.
    """
    return written(df, name)[0]


def written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``saved`` with the new folder, for steps that ``delete`` it once the next one stands."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``written`` made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def texts(df: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """The id, the text's UTF-8 bytes as ``_text`` and any further columns, nothing else."""
    return df.select(id_col, F.col(text_col).cast("binary").alias("_text"), *more)


def arrow_pass(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, object]]],
    schema: StructType,
) -> DataFrame:
    """mapInArrow for a function that yields dicts of columns (arrays or lists) in any order."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in arrow], schema=arrow
            )

    return df.mapInArrow(run, schema)
