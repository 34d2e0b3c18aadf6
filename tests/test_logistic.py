"""The logistic search on small random rows, against single fits and a plain objective."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from reviewlens.functions.text import NUM_BUCKETS
from reviewlens.operators import logistic as LR
from reviewlens.operators import logistic_solver as solver

TERMS = 30
SCHEMA = "review_id long, category string, fold int, label double, w double, lex array<double>, idx array<int>, val array<double>"


def _rows(n=240, seed=3):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        lex = rng.integers(0, 6, 4).astype(float)
        idx = sorted(rng.choice(TERMS, size=int(rng.integers(0, 6)), replace=False).tolist())
        z = 0.8 * lex[0] - 0.6 * lex[3] - 1.0 + (1.5 if 3 in idx else 0.0)
        y = float(rng.random() < 1 / (1 + np.exp(-z)))
        out.append((i, "c", i % 3, y, 1.0 + y, lex.tolist(), idx, [1.0 + i % 2] * len(idx)))
    return out


@pytest.fixture(scope="module")
def rows():
    return _rows()


def _search(spark, rows, shard_rows=LR.SHARD_ROWS, **more):
    lex = np.array([r[5] for r in rows])
    stats = {"c": (lex.mean(axis=0), lex.std(axis=0, ddof=1))}
    packed = LR.pack_rows(spark.createDataFrame(rows, SCHEMA), {"c": len(rows)}, shard_rows).cache()
    return {f.mode: f for f in LR.search(packed, {"c": np.ones(NUM_BUCKETS)}, stats, **more)}


def _inputs(rows):
    """The model inputs of every mode: scaled lexicon features, term values, or both."""
    lex = np.array([r[5] for r in rows])
    scaled = (lex - lex.mean(axis=0)) / lex.std(axis=0, ddof=1)
    terms = np.zeros((len(rows), TERMS))
    for i, r in enumerate(rows):
        terms[i, r[6]] = r[7]
    return {"LexiconOnly": scaled, "TfidfOnly": terms, "Hybrid": np.hstack([scaled, terms])}


def _objective(x, rows, model, reg, a):
    """Weighted log-loss with the penalty on standardised coefficients, written out plainly."""
    b, beta = model
    y, w = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    mean = (w @ x) / w.sum()
    sd = np.sqrt((w @ (x - mean) ** 2) / (w.sum() - (w @ w) / w.sum()))
    z, s = x @ beta + b, sd * beta
    return (w @ (np.logaddexp(0, z) - y * z)) / w.sum() + reg * (a * np.abs(s).sum() + (1 - a) / 2 * (s @ s))


@pytest.mark.parametrize("penalty", [(0.1, 0.0), (0.01, 0.5), (0.01, 1.0)])
def test_fits_reach_the_minimum_in_one_shard_and_in_many(spark, rows, penalty):
    whole = _search(spark, rows, grid=[penalty], num_folds=0)
    spread = _search(spark, rows, shard_rows=120, grid=[penalty], num_folds=0)
    for mode, x in _inputs(rows).items():
        table = [(r[3], r[4], Vectors.dense(v)) for r, v in zip(rows, x)]
        one = LogisticRegression(
            featuresCol="x", weightCol="w", regParam=penalty[0], elasticNetParam=penalty[1], maxIter=500, tol=1e-12
        ).fit(spark.createDataFrame(table, ["label", "w", "x"]))
        best = _objective(x, rows, (one.intercept, one.coefficients.toArray()), *penalty)
        for fits in (whole, spread):
            b, beta = fits[mode].pipeline_coefficients()
            assert not beta[x.shape[1] :].any()
            assert _objective(x, rows, (b, beta[: x.shape[1]]), *penalty) <= best * (1 + 1e-6)


def test_search_counts_held_out_folds_and_refits_the_first_best(spark, rows):
    grid = [(1.0, 0.0), (0.1, 0.5), (0.01, 0.0)]
    fits = _search(spark, rows, grid=grid, modes=("LexiconOnly", "TfidfOnly"))
    labels = np.array([r[3] for r in rows])
    for mode, fit in fits.items():
        assert fit.best_index == int(np.argmax(np.round(fit.mean_f1, 12)))
        alone = _search(spark, rows, grid=[grid[fit.best_index]], num_folds=0, modes=(mode,))[mode]
        assert np.allclose(alone.coef, fit.coef, atol=2e-3)
        scores = []
        for k in range(3):
            rest = [r for r in rows if r[2] != k]
            model = _search(spark, rest, grid=grid[2:], num_folds=0, modes=(mode,))[mode].coef
            lex, terms = np.array([r[5] for r in rows]), _inputs(rows)["TfidfOnly"]
            z = (lex @ model[:4] if mode == "LexiconOnly" else terms @ model[:TERMS]) + model[-1]
            held = np.arange(len(rows)) % 3 == k
            scores.append(_weighted_f1(labels[held], (z > 0)[held]))
        assert fit.mean_f1[2] == pytest.approx(np.mean(scores), abs=1e-9)


def _weighted_f1(y, says):
    return sum((y == c).mean() * 2 * ((y == c) & (says == c)).sum() / max(1, (y == c).sum() + (says == c).sum()) for c in (0, 1))


def test_one_label_gives_a_certain_model(spark, rows):
    fit = _search(spark, [(*r[:3], 1.0, *r[4:]) for r in rows[:30]], grid=[(0.1, 0.5)], modes=("Hybrid",))["Hybrid"]
    assert fit.coef[-1] == LR.CERTAIN and not fit.coef[:-1].any()


def test_gap_bounds_the_distance_to_the_minimum():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 3))
    label = (x[:, 0] + rng.normal(size=50) > 0).astype(float)
    rows = solver.Rows(x, np.zeros(50, int), np.zeros(0, int), np.zeros(0), label, np.full(50, 0.02), 3)
    l1, l2 = np.array([0.01, 0.02]), np.array([0.01, 0.0])
    best = solver.minimise(rows, np.zeros((2, 4)), l1, l2)

    def objective(at):
        return rows.loss(at)[0] + l1 * np.abs(at[:, :-1]).sum(axis=1) + l2 / 2 * (at[:, :-1] ** 2).sum(axis=1)

    for size in (0.0, 0.01, 0.3):
        at = best + size * np.c_[rng.normal(size=(2, 3)), np.zeros(2)]
        above = objective(at) - objective(best)
        assert (solver.gap(*rows.loss(at), at, l1, l2) >= above - 1e-9).all()


def test_passes_over_many_shards_stay_few(spark, rows, monkeypatch):
    passes = []
    sums = LR._sums
    monkeypatch.setattr(LR, "_sums", lambda *given: passes.append(1) or sums(*given))
    _search(spark, rows, shard_rows=120, grid=[(0.1, 0.0), (0.1, 0.5), (0.01, 0.0)], num_folds=0)
    assert len(passes) <= 40


def test_weak_penalties_with_many_features_need_few_passes(spark, monkeypatch):
    rng = np.random.default_rng(5)
    n, width, each = 600, 150, 6
    truth = rng.normal(size=width)
    rows = []
    for i in range(n):
        idx = np.sort(rng.choice(width, each, replace=False))
        label = float(rng.random() < 1 / (1 + np.exp(-truth[idx].sum())))
        rows.append((i, "c", i % 3, label, 1.0, rng.integers(0, 6, 4).astype(float).tolist(), idx.tolist(), [1.0] * each))
    passes = []
    sums = LR._sums
    monkeypatch.setattr(LR, "_sums", lambda *given: passes.append(1) or sums(*given))
    _search(spark, rows, shard_rows=200, grid=[(0.001, 0.0), (0.001, 0.25)], num_folds=0, modes=("TfidfOnly",))
    assert len(passes) <= 150


def test_a_lasso_with_many_features_needs_no_matrix_of_them():
    rng = np.random.default_rng(1)
    n, width, each = 3000, 3000, 5
    idx, label = rng.integers(0, width, n * each), (rng.random(n) < 0.5).astype(float)
    rows = solver.Rows(np.zeros((n, 0)), np.full(n, each), idx, np.ones(n * each), label, np.full(n, 1 / n), width)
    l1, l2 = np.array([1e-5]), np.array([1e-3])
    tracemalloc.start()
    x = solver.finish(rows, np.full(width + 1, 1e-3), l1[0], l2[0], 1e-8, 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * width**2 / 4
    assert solver.excess(*rows.loss(x[None]), x[None], l1, l2)[0] < 1e-5
