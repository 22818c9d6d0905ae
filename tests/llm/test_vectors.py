"""Whitening and hard negatives, against plain numpy and searches over all pairs."""

import numpy as np
import pytest

from berthwatch.llm import blocks, negatives, whitening


def random_covariance(width, values):
    turn, _ = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    full = (turn * np.append(values, np.zeros(width - len(values)))) @ turn.T
    return (full + full.T) / 2


@pytest.mark.parametrize("values", [[9.0, 4, 1, 0.5, 0.1], [5.0, 5, 5, 3, 3, 1e-8], [1 + 1e-9, 1, 1e-3], [2.0]])
def test_leading_components_solve_the_covariance(values):
    v = random_covariance(12, values)
    found, vectors = whitening.leading_eigenpairs(v, 4)
    assert found == pytest.approx(values[:4], rel=1e-13, abs=1e-13)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(found)), abs=1e-13)
    assert v @ vectors.T == pytest.approx(vectors.T * found, abs=1e-13)


def test_pivots_count_eigenvalues_below_zero():
    v = random_covariance(20, np.arange(1.0, 16.0))
    for shift in (-1.0, 0.5, 1.5, 7.5, 14.9, 16.0):
        expected = int((np.linalg.eigvalsh(v) < shift).sum())
        assert whitening.negative_pivots(v - shift * np.eye(20)) == expected
    assert whitening.negative_pivots(np.array([[0.0, 1.0], [1.0, 0.0]])) == 1


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 10**6
    x[:40] = x[0]
    rows = [(i, r.tolist(), "x") for i, r in enumerate(x)] + [(None, x[5].tolist(), None), (400, None, "x"), (1, x[1].tolist(), "x")]
    frame = spark.createDataFrame(rows, "id long, vector array<long>, deviation string")
    model = whitening.fit(frame, 3)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    v = np.cov(distinct.T, bias=True)
    assert model.n == n and model.sums == sums.tolist()
    assert model.values == pytest.approx(np.linalg.eigvalsh(v)[::-1][:3], rel=1e-10)
    assert model.trace == pytest.approx(np.trace(v)) and model.identity_error < 1e-10
    found = whitening.whiten(frame, model).collect()
    assert len(found) == 302 and sum(r.id is None for r in found) == 1
    by_id = {r.id: r for r in found}
    for i in (0, 39, 40, 299):
        assert by_id[i].deviation == int(((n * x[i] - sums) ** 2).sum())
        expected = model.vectors @ (x[i] - sums / n) / np.sqrt(model.values)
        assert by_id[i].whitened == pytest.approx(expected, abs=1e-9)


def test_whitening_of_few_or_equal_vectors(spark):
    schema = "id long, vector array<long>"
    none = spark.createDataFrame([(1, None)], schema)
    assert whitening.fit(none) is None and whitening.whiten(none, None).count() == 0
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)
    assert [tuple(r) for r in whitening.whiten(same, whitening.fit(same)).collect()] == [(1, 0, []), (2, 0, [])]
    line = spark.createDataFrame([(1, [1]), (2, [3, 0]), (3, [])], schema)
    model = whitening.fit(line)
    assert len(model.values) == 1 and model.identity_error < 1e-12
    empty = spark.createDataFrame([(1, [])], schema)
    assert [tuple(r) for r in whitening.whiten(empty, whitening.fit(empty)).collect()] == [(1, 0, [])]
    # Sums beyond what a long holds.
    huge = spark.createDataFrame([(1, [2**31 - 1, 0]), (2, [-(2**31), 0]), (3, [0, 0]), (4, [7, 0])], schema)
    model = whitening.fit(huge)
    got = {r.id: r.deviation for r in whitening.whiten(huge, model).collect()}
    exact = {i: (4 * v - 6) ** 2 + 0 for i, v in ((1, 2**31 - 1), (2, -(2**31)), (3, 0), (4, 7))}
    assert got == {i: d if d < 2**63 else None for i, d in exact.items()}


def every_negative(rows, anchors, positives=5, negatives_=3, low=50, high=95):
    found = set()
    for own, vector, label in anchors:
        score = lambda r: sum(a * b for a, b in zip(r[1], vector))
        ranked = sorted(((-score(r), r[0], r[2]) for r in rows if r[0] != own))
        for p, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            near = [r for r in ranked if r[2] != label and -low * p <= -100 * r[0] <= -high * p][:negatives_]
            found |= {(own, positive, n + 1, r[1], -p, -r[0]) for n, r in enumerate(near)}
    return found


@pytest.mark.parametrize("scale", [3, 60, 10**8])
def test_hard_negatives_equal_a_search_over_all_pairs(spark, monkeypatch, scale):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    monkeypatch.setattr(blocks, "GROUP_ROWS", 7)
    rng = np.random.default_rng(scale)
    centres = rng.normal(size=(4, 20))
    rows = []
    for i in range(400):
        at = centres[i % 4] * 0.3 + rng.normal(size=20) * 0.4
        rows.append((i, np.floor(at * scale).astype(int).tolist(), int(i % 4)))
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(50)]  # copies tie
    odd = [(2000, None, 1), (None, rows[1][1], 1), (2001, rows[1][1], None), rows[3], rows[3]]
    frame = spark.createDataFrame(rows + odd, "id long, vector array<long>, label int").selectExpr("*", "1 AS rank")
    found = negatives.hard_negatives(frame, frame.where("id % 25 = 0"))
    expected = every_negative(rows, [r for r in rows if r[0] % 25 == 0])
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_hard_negatives_of_small_tables(spark):
    schema = "id long, vector array<long>, label int"
    rows = [(1, [10, 0], 0), (2, [10], 0), (3, [6, 5], 1), (4, [-5, 0], 1), (5, [], 2)]
    frame = spark.createDataFrame(rows, schema)
    found = negatives.hard_negatives(frame, frame.where("id = 1"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 100, 60)]
    # A positive that scores nothing has negatives that score nothing, and one below zero has none.
    assert [tuple(r) for r in negatives.hard_negatives(frame, frame.where("id = 5")).collect()] == []
    assert negatives.hard_negatives(frame, frame.where("id = 4")).count() == 0
    assert negatives.hard_negatives(frame.limit(0), frame).count() == 0
    assert negatives.hard_negatives(frame, frame.limit(0)).count() == 0
