"""Exact top-k search by inner product over a bit-sliced index.

Vectors of integers are kept as bitmaps, one per component and bit, over a block of rows.  The
score of all rows of a block for one query is a sum of those slices, weighted by the query's
components, and is made with bitwise additions on whole bitmaps, many of them at a time.  The
upper slices are summed first.  Going through the slices of that sum from the most significant one
finds how high the k-th best row reaches at least; rows that cannot get there even if all their
lower slices were set are dropped, and the few left at the boundary get their exact scores.

Rows are dealt to blocks and queries to groups, both of bounded size, and every block meets every
group, so neither the rows nor the queries are ever held whole anywhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from berthwatch.llm.blocks import matrix, meet
from berthwatch.llm.tables import saved


def _bitmap(flags: np.ndarray) -> np.ndarray:
    room = np.zeros(-(-len(flags) // 64) * 64, bool)
    room[: len(flags)] = flags
    return np.packbits(room, bitorder="little").view(np.uint64)


def _added(places: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Slices of a sum of bitmaps; those in ``places[i]``, tables of one bitmap a row, count 2^i each.

    Three bitmaps of a place are replaced by their sum there and their carry in the next place, for
    all threes of the place at once, until one bitmap is left in each.
    """
    total, carried = [], []
    while places or carried:
        here, carried = np.concatenate([*(places.pop(0) if places else []), *carried]), []
        while len(here) > 1:
            third = max(1, len(here) // 3)
            a, b, rest = here[:third], here[third : 2 * third], here[2 * third :]
            either, both = a ^ b, a & b
            if len(rest):
                c, rest = rest[:third], rest[third:]
                both |= either & c
                either ^= c
            here = np.concatenate([either, rest])
            carried.append(both)
        total.append(here[0])
    return total


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


class Block:
    """The bit-sliced index of some rows."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        # The slices below ``lower`` are left out of the first sum.  There are so many of them that they
        # change a score by about as much, at most, as the scores of different rows lie apart.
        unseen = values.std(axis=0).mean() / np.sqrt(values.shape[1]) if values.size else 0.0
        low = values.min(axis=0, initial=0)
        raised = (values - low).astype(np.uint64)
        bits = int(raised.max(initial=0)).bit_length()
        self.lower = min(round(np.log2(max(unseen, 1.0))), max(0, bits - 1))
        # One table per bit: every component's slice, then every component's slice inverted.
        self.slices = []
        for b in range(self.lower, bits):
            slices = np.array([_bitmap((column >> np.uint64(b)) & np.uint64(1) > 0) for column in raised.T])
            self.slices.append(np.concatenate([slices, ~slices]))
        self.every = _bitmap(np.ones(len(ids), bool))

    def upper_sum(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum of |q| times the upper bits of each component, inverted where q < 0."""
        weights = np.abs(query)
        taken = np.arange(len(query)) + self.values.shape[1] * (query < 0)
        shifts = int(weights.max(initial=0)).bit_length()
        places = [[np.zeros_like(self.every[None])] for _ in range(shifts + len(self.slices))]
        for shift in range(shifts):
            chosen = taken[(weights >> shift) & 1 > 0]
            for bit, slices in enumerate(self.slices):
                places[shift + bit].append(slices[chosen])
        return _added(places)

    def top(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best k rows, ties to smaller ids, without rows of ``own_id``."""
        width = min(len(query), self.values.shape[1])
        query, rows = query[:width], None
        able = self.every & ~_bitmap(self.ids == own_id)
        if np.bitwise_count(able).sum() > k:
            total = self.upper_sum(query)
            sure, open_, reached = np.zeros_like(able), able, 0
            for one in reversed(total):
                with_one = sure | (open_ & one)
                reached <<= 1
                if np.bitwise_count(with_one).sum() >= k:
                    open_ = open_ & one
                    reached |= 1
                else:
                    sure, open_ = with_one, open_ & ~one
            slack = int(np.abs(query).sum()) * ((1 << self.lower) - 1)
            least = max(0, reached - (slack >> self.lower))
            above, equal = np.zeros_like(able), able
            for at in reversed(range(len(total))):
                if least >> at & 1:
                    equal = equal & total[at]
                else:
                    above |= equal & total[at]
                    equal = equal & ~total[at]
            able = above | equal
        rows = _rows(able)
        scores = self.values[rows, :width] @ query
        if len(rows) > k:
            rows, scores = (found[scores >= np.partition(scores, -k)[-k]] for found in (rows, scores))
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


def quantised(vector: str | Column, steps: int = 256) -> Column:
    """floor(steps * x) of each component; NULL if the vector or a component is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    sound = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double"))
    )
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _answer(k: int):
    def answer(rows: pa.Table, queries: pa.Table) -> pa.Table:
        block = Block(rows["id"].to_numpy(), matrix(rows["vector"]))
        askers, own = queries["asker"].to_numpy(), queries["id"].to_numpy()
        found = [block.top(i, q, k) for i, q in zip(own, matrix(queries["vector"]))]
        counts = [len(ids) for ids, _ in found]
        none = np.zeros(0, np.int64)
        columns = {
            "asker": np.repeat(askers, counts),
            "query_id": np.repeat(own, counts),
            "vec_id": np.concatenate([none, *(ids for ids, _ in found)]),
            "score": np.concatenate([none, *(scores for _, scores in found)]),
        }
        return pa.table(columns)

    return answer


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best rows by inner product.

    Both frames have ``id`` (long) and ``vector`` (array<long>).  A row with the query's own id is
    no candidate; ties go to the smaller id; with fewer than k candidates all are returned.  Rows
    with a NULL id or vector take no part, and shorter vectors count as filled up with zeros.  Equal
    rows count once, among the candidates as among the queries.  Where an id has several vectors,
    each is a candidate, and a query with places of its own.  Scores must fit in a long.
    """
    rows, queries = (
        saved(d.select(F.col("id").cast("long"), "vector").dropna().distinct(), name)
        for d, name in ((rows, "vectors"), (queries, "queries"))
    )
    asking = queries.withColumn("asker", F.xxhash64("id", "vector"))
    found = meet(rows, asking, _answer(k), "asker long, query_id long, vec_id long, score long")
    best = Window.partitionBy("asker").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
