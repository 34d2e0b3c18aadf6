"""TF-IDF and naive Bayes jobs against plain NumPy computed from raw term counts."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pytest

from reviewlens.functions.text import NUM_BUCKETS
from reviewlens.plans import features, naive_bayes
from reviewlens.plans.prepared import labelled_split

SMOOTHINGS = (0.1, 0.5, 1.0, 2.0)


@pytest.fixture(scope="module")
def dense(spark, sf0001):
    """Per category: ids, labels, folds (-1 for test rows) and the dense TF-IDF matrix."""
    rows = labelled_split(spark, sf0001).select("review_id", "category", "label", "split", "fold").collect()
    counts = features.hashed_tf(spark, sf0001).collect()
    out = {}
    for category in {r.category for r in rows}:
        mine = [r for r in rows if r.category == category]
        place = {r.review_id: i for i, r in enumerate(mine)}
        x = np.zeros((len(mine), NUM_BUCKETS))
        for c in counts:
            if c.review_id in place:
                x[place[c.review_id], c.bucket] = c.term_count
        fold = np.array([r.fold if r.split == "train" else -1 for r in mine])
        train = fold >= 0
        idf = np.log((train.sum() + 1) / ((x[train] > 0).sum(axis=0) + 1))
        ids, labels = np.array([r.review_id for r in mine]), np.array([r.label for r in mine])
        out[category] = SimpleNamespace(ids=ids, y=labels, fold=fold, train=train, x=x * idf)
    return out


def _theta(data, fitted, smoothing):
    """Complement weights of both classes, fitted on the rows marked in ``fitted``."""
    share = {c: data.train.sum() / (2 * (data.y[data.train] == c).sum()) for c in (0.0, 1.0)}
    w = np.array([share[c] for c in data.y])
    theta = []
    for c in (0.0, 1.0):
        rest = fitted & (data.y != c)
        sums = (data.x[rest] * w[rest, None]).sum(axis=0) + smoothing
        theta.append(-np.log(sums / sums.sum()))
    return np.array(theta)


def _predict(data, rows, theta):
    scores = data.x[rows] @ theta.T
    return (scores[:, 1] > scores[:, 0]).astype(float)


def _weighted_f1(y, predicted):
    total = 0.0
    for c in (0.0, 1.0):
        hits = ((y == c) & (predicted == c)).sum()
        total += (y == c).sum() * 2 * hits / max(1, (y == c).sum() + (predicted == c).sum())
    return total / len(y)


def test_naive_bayes_search_and_predictions(spark, sf0001, dense):
    run = naive_bayes.run_naive_bayes(features.term_base(spark, sf0001))
    tuning = {(r.category, r.smoothing): r for r in run.tuning.collect()}
    assert set(tuning) == {(c, s) for c in dense for s in SMOOTHINGS}
    for category, data in dense.items():
        for s in SMOOTHINGS:
            f1 = []
            for k in range(3):
                held = data.fold == k
                if held.any():
                    f1.append(_weighted_f1(data.y[held], _predict(data, held, _theta(data, data.train & ~held, s))))
            assert tuning[category, s].mean_f1 == pytest.approx(np.mean(f1), abs=1e-9)
        best = max(SMOOTHINGS, key=lambda s: (round(tuning[category, s].mean_f1, 12), -s))
        assert [s for s in SMOOTHINGS if tuning[category, s].is_best] == [best]

    predicted = {r.review_id: r.prediction for r in run.predictions.collect()}
    expected = {}
    for category, data in dense.items():
        best = next(s for s in SMOOTHINGS if tuning[category, s].is_best)
        test = ~data.train
        expected |= dict(zip(data.ids[test].tolist(), _predict(data, test, _theta(data, data.train, best)).tolist()))
    assert predicted == expected


def test_assembled_features_hold_scaled_scores_then_buckets(spark, sf0001, dense):
    scaled = {r.review_id: r for r in features.scaled_lexicon_features(spark, sf0001).collect()}
    got = {(r.review_id, r.mode, r.feature_index): r.value for r in features.assemble_features(spark, sf0001).collect()}
    expected = {}
    for data in dense.values():
        for i, review in enumerate(data.ids.tolist()):
            scores = [scaled[review][n] for n in ("score_scaled", "words_scaled", "positive_scaled", "negative_scaled")]
            for j, value in enumerate(scores):
                if value:
                    expected[review, "LexiconOnly", j] = expected[review, "Hybrid", j] = value
            for bucket in np.flatnonzero(data.x[i]).tolist():
                expected[review, "TfidfOnly", bucket] = expected[review, "Hybrid", bucket + 4] = data.x[i, bucket]
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v, abs=1e-9) for k, v in expected.items())
