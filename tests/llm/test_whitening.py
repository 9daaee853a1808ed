"""Whitening against numpy's own decomposition, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.llm import whitening
from linkrank.llm.spectral import eigenvectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def _written(spark, tmp_path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    return whitening.whitened_embeddings(spark, str(tmp_path))


def test_whitened_rows_equal_plain_numpy(spark, tmp_path):
    draw = np.random.default_rng(5)
    x = (draw.standard_normal((300, 20)) * np.linspace(0.1, 2, 20)).astype(np.float32)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [None] * 20, 1), (902, [float("nan")] * 20, 1), (903, [float("inf")] * 20, None),
           (904, [1.0], 1), (905, [], 1)]
    got = _written(spark, tmp_path, [*rows, *odd, rows[7], (None, x[8].tolist(), None)]).collect()
    assert len(got) == 302 * 16
    grid = np.floor(64 * x.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    want = (grid - sums / n) @ vectors / np.sqrt(values)
    signs = {}
    for row in sorted((r for r in got if r.vec_id is not None), key=lambda r: r.vec_id):
        k = row.component - 1
        sign = signs.setdefault(k, np.sign(row.whitened * want[row.vec_id, k]))
        assert row.whitened == pytest.approx(sign * want[row.vec_id, k], abs=1e-8)
        assert row.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert (row.n, row.deviation) == (n, int(((n * grid[row.vec_id] - sums) ** 2).sum()))
        assert row.identity_error < 1e-9


def test_tables_with_nothing_to_whiten(spark, tmp_path):
    assert _written(spark, tmp_path / "empty", []).count() == 0
    assert _written(spark, tmp_path / "same", [(i, [1.0, 2.0], 0) for i in range(4)]).count() == 0


def test_far_entries_do_not_overflow(spark, tmp_path):
    got = _written(spark, tmp_path, [(0, [1e30, 0.0], 0), (1, [0.0, 1.0], 0), (2, [3.0, 1.0], 0)]).collect()
    assert {r.deviation for r in got} == {None}
    assert all(np.isfinite(r.whitened) for r in got)


@pytest.mark.parametrize("diagonal", [[3.0], [2.0, 2.0, 2.0], [5.0, 5.0, 1.0, 1.0, 0.0], [1.0, 1e-9, -4.0], [0.0, 0.0]])
def test_eigenvectors_of_rotated_matrices(diagonal):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(diagonal),) * 2))[0]
    a = (turn * diagonal) @ turn.T
    a = (a + a.T) / 2
    values, vectors = eigenvectors(a)
    assert values == pytest.approx(sorted(diagonal, reverse=True), abs=1e-14)
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ vectors - vectors * values).max() < 1e-13
