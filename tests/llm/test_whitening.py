"""Whitened embeddings against NumPy on the distinct vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from footfall.llm.whitening import matrix, packed, whitened

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    rows = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) * 0.2 + 3).astype(np.float32).tolist()
    odd = [None, [None] * 6, [math.nan] * 6, [1.0] * 5 + [math.inf], [-0.001] * 6]
    return rows + [rows[0]] * 150 + odd


@pytest.mark.parametrize("by_rows", [False, True])
def test_equal_to_numpy(spark, vectors, by_rows):
    rows = spark.createDataFrame([(i, v, "other", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(5)
    got = whitened(rows, by_rows=by_rows).collect()
    good = {i: [math.floor(256 * c) for c in v] for i, v in enumerate(vectors)
            if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    fitted = np.array(list(good.values()) if by_rows else sorted({tuple(v) for v in good.values()}))
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert sorted((r.vec_id, r.component) for r in got) == [(i, c) for i in sorted(good) for c in (1, 2, 3, 4)]
    signs = {}
    for row in got:
        x, e, axis = np.array(good[row.vec_id]), values[-row.component], axes[:, -row.component]
        assert (row.n, row.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        want = (x - sums / n) @ axis / np.sqrt(e)
        assert abs(row.whitened) == pytest.approx(abs(want), abs=1e-9)
        if abs(want) > 1e-6:
            signs.setdefault(row.component, set()).add(np.sign(want * row.whitened))
        assert row.explained == pytest.approx(e / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    assert all(len(found) == 1 for found in signs.values())


def test_equal_vectors_short_vectors_huge_entries_and_empty_tables(spark):
    def report(rows):
        return sorted(map(tuple, whitened(spark.createDataFrame([(i, v, None, None) for i, v in enumerate(rows)], SCHEMA)).collect()))

    assert report([[1.0, 2.0]] * 3) == [(i, c, 1, 0, None, None, 0.0) for i in range(3) for c in (1, 2)]
    short = report([[1.0], [0.0, 1.0], []])
    assert len(short) == 6 and {row[2] for row in short} == {3}
    assert len(report([[1e30, 0.0], [-1e30, 0.0], [0.0, 1.0]])) == 6
    assert report([]) == [] and report([None]) == []


def test_packed_vectors_come_back():
    x = np.array([[0, -1, 5], [2**63 - 1, -2**63, 256]])
    assert (matrix(packed(x), 3) == x).all()
