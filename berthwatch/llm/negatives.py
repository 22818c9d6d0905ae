"""Hard negatives for training embeddings: rows of another label that are almost as near as a positive.

Scores are inner products of integer vectors.  A block of rows is kept by column.  For each anchor
the columns are read from the one where the anchor is largest in size to the one where it is
smallest, and added up for all rows still open.  What the columns not yet read can add at least and
at most follows from each column's smallest and largest value.  Rows that cannot reach the best
scores, or the wanted range of scores, are closed early; the few that stay open get exact scores.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from berthwatch.llm.blocks import matrix, meet
from berthwatch.llm.tables import saved

# Columns read between two looks at which rows are still open.
STEP = 8


class Columns:
    """A block of rows by column, with each column's smallest and largest value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels = ids, labels
        # Sums of products below 2^53 are exact in doubles, which are several times faster.
        width = float(np.abs(values).max(initial=0)) ** 2 * max(1, values.shape[1])
        self.columns = np.ascontiguousarray(values.T, np.float64 if width < 2**52 else np.int64)
        self.low, self.high = values.min(axis=0, initial=0), values.max(axis=0, initial=0)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, still_open) -> tuple[np.ndarray, np.ndarray]:
        """Rows left open and their exact scores.

        ``still_open(least, most)`` tells from each row's least and greatest possible score which
        rows to go on with.
        """
        width = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:width]), kind="stable")
        weights = anchor[order]
        ends = np.stack([weights * self.low[order], weights * self.high[order]])
        # What the columns from each place on can still add.
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in (ends.min(axis=0), ends.max(axis=0)))
        scores = np.zeros(len(rows), self.columns.dtype)
        for at in range(0, width, STEP):
            part, w = order[at : at + STEP], weights[at : at + STEP].astype(self.columns.dtype)
            whole = len(rows) == self.columns.shape[1]
            scores = scores + w @ (self.columns[part] if whole else self.columns[np.ix_(part, rows)])
            after = min(at + STEP, width)
            keep = still_open(scores + least[after], scores + most[after])
            rows, scores = rows[keep], scores[keep]
        return rows, scores.astype(np.int64)

    def best(self, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[first]], scores[first]


def _reach(sure: np.ndarray, k: int) -> float:
    """The score that k rows are sure to reach."""
    return np.partition(sure, len(sure) - k)[len(sure) - k] if len(sure) >= k else -np.inf


def _columns(block: pa.Table) -> Columns:
    ids, labels = (block[c].to_numpy() for c in ("id", "label"))
    return Columns(ids, labels, matrix(block["vector"]))


def _positives(k: int):
    def answer(block: pa.Table, anchors: pa.Table) -> pa.Table:
        columns, found = _columns(block), []
        asked = zip(*(anchors[c].to_pylist() for c in ("asker", "id", "label")), matrix(anchors["vector"]))
        for asker, own, label, vector in asked:
            rows = np.flatnonzero((columns.labels == label) & (columns.ids != own))
            rows, scores = columns.scan(vector, rows, lambda least, most: most >= _reach(least, k))
            found += [(asker, i, s) for i, s in zip(*columns.best(rows, scores, k))]
        return _table(found, ["asker", "positive_id", "positive_score"])

    return answer


def _negatives(k: int, low: int, high: int):
    def answer(block: pa.Table, anchors: pa.Table) -> pa.Table:
        columns, found = _columns(block), []
        asked = zip(*(anchors[c].to_pylist() for c in ("asker", "label", "positives")), matrix(anchors["vector"]))
        for asker, label, positives, vector in asked:
            # Whole scores s with low * p <= 100 * s <= high * p.
            ranges = {p: (-(-low * p // 100), high * p // 100) for p in {p["score"] for p in positives}}
            ranges = {p: (first, last) for p, (first, last) in ranges.items() if first <= last}

            def still_open(least, most):
                keep = np.zeros(len(least), bool)
                for first, last in ranges.values():
                    inside = (most >= first) & (least <= last)
                    sure = least[(least >= first) & (most <= last)]
                    keep |= inside & (most >= _reach(sure, k))
                return keep

            if not ranges:
                continue
            rows, scores = columns.scan(vector, np.flatnonzero(columns.labels != label), still_open)
            best = {}
            for p, (first, last) in ranges.items():
                within = (scores >= first) & (scores <= last)
                best[p] = list(zip(*columns.best(rows[within], scores[within], k)))
            for p in positives:
                found += [(asker, p["id"], p["score"], i, s) for i, s in best.get(p["score"], [])]
        return _table(found, ["asker", "positive_id", "positive_score", "negative_id", "negative_score"])

    return answer


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})


def _first(found: DataFrame, k: int, by: list[str], score: str, row_id: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both frames have ``id`` (long), ``vector`` (array<long>) and ``label`` (int).  An anchor's
    positives are its ``positives`` best rows of the same label, without rows of its own id.  For
    each of them the ``negatives`` best rows of other labels are returned whose score is between
    ``low`` and ``high`` percent of the positive's.  Ties go to the smaller id; where there are fewer
    rows, all are returned, and a positive with a negative score has none.

    Rows with a NULL id, vector or label take no part.  Equal rows count once.  Where an id has
    several rows, each is a row, and an anchor, of its own.  Shorter vectors count as filled up with
    zeros.  Further columns are ignored.  Scores must fit in a long.
    """
    rows, anchors = (
        saved(d.select(F.col("id").cast("long"), "vector", F.col("label").cast("long")).dropna().distinct(), name)
        for d, name in ((rows, "labelled-vectors"), (anchors, "anchors"))
    )
    asking = anchors.withColumn("asker", F.xxhash64("id", "vector", "label"))
    found = meet(rows, asking, _positives(positives), "asker long, positive_id long, positive_score long")
    best = _first(found, positives, ["asker"], "positive_score", "positive_id")
    positive = F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))
    known = best.groupBy("asker").agg(F.sort_array(F.collect_list(positive)).alias("positives"))
    informed = saved(asking.join(known, "asker"), "anchors-with-positives")
    near = meet(
        rows, informed, _negatives(negatives, low, high),
        "asker long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    pair = ["asker", "positive_id", "positive_score"]
    ranked = _first(near, negatives, pair, "negative_score", "negative_id")
    return ranked.join(asking.select("asker", F.col("id").alias("anchor_id")), "asker").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
