"""Searches that compare every query with every row, dealt out in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8_192
GROUP_ROWS = 1_024


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of integers from a column of arrays; shorter vectors are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    start = np.cumsum(lengths) - lengths
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out[row, np.arange(len(values)) - np.repeat(start, lengths)] = values
    return out


def meet(
    rows: DataFrame,
    queries: DataFrame,
    answer: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """``answer(block of rows, group of queries)`` for every block and every group.

    Both frames are dealt by a hash of whole rows, so they must not repeat rows.  Every block then
    meets every group in a piece of work of its own, which holds about BLOCK_ROWS rows and GROUP_ROWS
    queries however large the tables are.
    """
    blocks, groups = rows.count() // BLOCK_ROWS + 1, queries.count() // GROUP_ROWS + 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        number = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
        return df.select(number.alias(own), every.alias(other), *df.columns).groupBy("_block", "_group")

    in_blocks = dealt(rows, "_block", blocks, "_group", groups)
    asked = dealt(queries, "_group", groups, "_block", blocks)
    return in_blocks.cogroup(asked).applyInArrow(answer, schema)
