"""Whitening of embeddings: uncorrelated components of equal variance, the leading ones first.

Counts, sums and products of the integer vectors are exact, so the covariance does not depend on how
the rows are spread over tasks.  Its leading eigenvalues are found by spectrum slicing: as many
pivots of the LDL' factorisation of (s I - V) are negative as V has eigenvalues above s.  Such counts
close in on one eigenvalue at a time; Rayleigh quotient iteration then converges on it, and two more
counts, just below and just above, certify its number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, IntegerType, LongType, StructField, StructType

from berthwatch.llm.blocks import matrix
from berthwatch.llm.tables import arrow_pass, saved

# Bunch and Parlett's bound between pivots of one and of two rows.
_ONE_ROW = (1 + 17**0.5) / 8


def negative_pivots(symmetric: np.ndarray) -> int:
    """How many eigenvalues are negative: the negative pivots of the LDL' factorisation."""
    rest, found = np.array(symmetric, np.float64), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = np.diagonal(size).copy()
        at = int(diagonal.argmax())
        np.fill_diagonal(size, 0)
        i, j = sorted(divmod(int(size.argmax()), len(rest)))
        if diagonal[at] >= _ONE_ROW * size[i, j]:
            pivots = [at]
            found += rest[at, at] < 0
            if not diagonal[at]:
                break
        else:
            # Such a pivot of two rows has one eigenvalue of either sign.
            pivots = [i, j]
            found += 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return int(found)


def leading_eigenpairs(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues of a covariance, falling, and their unit eigenvectors as rows.

    Eigenvalues that rounding cannot tell from zero are left out.  Equal ones get orthogonal vectors.
    """
    width = len(v)
    bound = float(np.abs(v).sum(axis=1).max(initial=0))
    unit = 4 * width * np.finfo(float).eps * bound
    eye = np.eye(width)

    def above(s: float) -> int:
        return negative_pivots(s * eye - v)

    values, vectors = [], np.zeros((0, width))
    while len(values) < k and above(unit) > len(values):
        number = len(values) + 1
        # (low, high] holds the eigenvalue; so many lie above each end.
        low, high, over_low, over_high = unit, bound + unit, width, 0
        start = np.random.default_rng(number).standard_normal(width)
        while True:
            middle = (low + high) / 2
            over = above(middle)
            if over >= number:
                low, over_low = middle, over
            else:
                high, over_high = middle, over
            # Equal eigenvalues cannot be told apart; everything closer than rounding counts as equal.
            equal = high - low <= unit
            if over_low - over_high > 1 and not equal:
                continue
            value, vector = _rayleigh(v, (low + high) / 2, start, vectors)
            if equal or above(value + unit) < number <= above(value - unit):
                break
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(v: np.ndarray, value: float, vector: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from a shift near the eigenvalue, at right angles to ``found``."""
    eye, last = np.eye(len(v)), np.inf
    for turn in range(50):
        try:
            step = np.linalg.solve(v - value * eye, vector)
        except np.linalg.LinAlgError:
            # The shift is an eigenvalue to the last bit.
            value += np.finfo(float).eps * max(1.0, len(v)) * np.abs(v).max()
            continue
        for _ in range(2):
            step = step - found.T @ (found @ step)
        vector = step / np.linalg.norm(step)
        # The first turns keep the shift, so that a poor start does not lead to another eigenvalue.
        quotient = float(vector @ v @ vector)
        change = np.linalg.norm(v @ vector - quotient * vector)
        if turn > 2 and change >= last / 2:
            break
        if turn >= 2:
            value, last = quotient, change
    return float(vector @ v @ vector), vector


@dataclass(frozen=True)
class Whitening:
    """What ``whiten`` needs: the fit list's size and sums, and the leading components."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def project(self, x: np.ndarray) -> np.ndarray:
        return (_wide(x, len(self.sums)) - self.mean) @ (self.vectors / np.sqrt(self.values)[:, None]).T


def _wide(x: np.ndarray, width: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (0, max(0, width - x.shape[1]))))[:, :width]


def _added_up(vectors: DataFrame, width: int, left: Callable, right: Callable, kind) -> np.ndarray:
    """left(x).T @ right(x), added up over all vectors x; only this small matrix reaches the driver."""
    exact = isinstance(kind, DecimalType)

    def run(batches):
        total = 0
        for b in batches:
            x = _wide(matrix(b.column(0)), width)
            a, c = left(x), right(x)
            if not exact:
                total = total + a.T @ c
            # Products that doubles hold exactly are several times faster than Python's integers.
            elif float(np.abs(a).max(initial=0)) * float(np.abs(c).max(initial=0)) * len(x) < 2**52:
                total = total + (a.T.astype(float) @ c.astype(float)).astype(np.int64).astype(object)
            else:
                total = total + a.T.astype(object) @ c.astype(object)
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield {"i": i.ravel(), "j": j.ravel(), "value": [Decimal(int(t)) for t in total.ravel()] if exact else total.ravel()}

    schema = StructType([StructField("i", IntegerType()), StructField("j", IntegerType()), StructField("value", kind)])
    cells = arrow_pass(vectors, run, schema).groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    out = np.zeros((max((c.i for c in cells), default=-1) + 1, max((c.j for c in cells), default=-1) + 1), object)
    for c in cells:
        out[c.i, c.j] = int(c.value) if exact else c.value
    return out


def fit(rows: DataFrame, components: int = 4) -> Whitening | None:
    """Learn the leading components from the distinct vectors of ``rows`` (column ``vector``).

    None if there are no vectors.  Vectors are array<long>; NULL ones take no part and shorter ones
    count as filled up with zeros.  There are fewer components than asked for where the vectors vary
    in fewer directions.  Components must be below 2^31 in size.
    """
    exact = DecimalType(38, 0)
    fit_list = saved(rows.select("vector").where("vector IS NOT NULL").distinct(), "distinct-vectors")
    size = fit_list.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n, width = size[0], size[1] or 0
    if not n:
        return None
    ones = lambda x: np.ones((len(x), 1), np.int64)
    sums = [int(s) for s in _added_up(fit_list, width, ones, lambda x: x, exact)[0]] if width else []
    # Vectors are centred on the whole numbers nearest to the means; the rest is taken off exactly.
    near = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    centred = lambda x: x - near
    products = _added_up(fit_list, width, centred, centred, exact) if width else np.zeros((0, 0), object)
    rest = np.array([s - n * int(m) for s, m in zip(sums, near)], object)
    scaled = n * products - np.outer(rest, rest)
    v = np.array([[c / (n * n) for c in row] for row in scaled], float).reshape(width, width)
    values, vectors = leading_eigenpairs(v, components)
    model = Whitening(n, sums, values, vectors, float(np.trace(v)), 0.0)
    if not len(values):
        return model
    with_one = lambda x: np.hstack([np.ones((len(x), 1)), model.project(x)])
    moments = _added_up(fit_list, width, with_one, with_one, DoubleType()).astype(float) / n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(covariance - np.eye(len(values))).max())
    return Whitening(n, sums, values, vectors, model.trace, error)


def whiten(rows: DataFrame, model: Whitening | None) -> DataFrame:
    """(id, deviation, whitened) for every row of ``rows`` (id, vector) with a vector.

    ``whitened`` holds one number per component of the model.  ``deviation`` is the exact sum over
    dimensions of (n x - S)^2, n and S being the fit list's size and sums; NULL where a long cannot
    hold it.  Repeated rows are kept, as are rows with a NULL id.  Shorter vectors count as filled up
    with zeros; components beyond those of the fit list are ignored.
    """
    schema = StructType(
        [rows.schema["id"], StructField("deviation", LongType()), StructField("whitened", ArrayType(DoubleType()))]
    )
    # A model without vectors was fitted to no rows with a vector.
    usable = rows.select("id", "vector").where("vector IS NOT NULL")
    if model is None:
        return usable.select("id", F.lit(None).cast("long").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened"))
    # Whole numbers wrap around at 2^64, which leaves every sum right that fits in a long.
    sums = np.array([s & (2**64 - 1) for s in model.sums], np.uint64).view(np.int64)

    def run(batches):
        for b in batches:
            x = _wide(matrix(b.column(1)), len(sums))
            exact = ((x * np.int64(model.n) - sums) ** 2).sum(axis=1)
            about = (((x - model.mean) * model.n) ** 2).sum(axis=1)
            yield {
                "id": b.column(0),
                "deviation": [int(d) if a < 2.0**63 * (1 - 1e-9) else None for d, a in zip(exact, about)],
                "whitened": list(model.project(x)),
            }

    return arrow_pass(usable, run, schema)
