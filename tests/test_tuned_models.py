"""Stored models: what they hold, that they predict alone, and the comparisons built on them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.operators import model_store as store
from reviewlens.plans import logistic, naive_bayes, reviews, tuned_models
from reviewlens.plans.sampling import train_test_split
from reviewlens.plans.features import idf_weights


@pytest.fixture(scope="module")
def models(spark, sf001):
    return tuned_models.current_models(spark, sf001)


def _by_review(frame, name):
    return {(r["review_id"], name or r["mode"]): r["prediction"] for r in frame.collect()}


def test_stored_models_predict_what_the_tuned_ones_do(spark, sf001, models):
    expected = _by_review(logistic.LogisticRun(spark, sf001).predictions(), None)
    expected |= _by_review(naive_bayes.predict_naive_bayes(spark, sf001), "NaiveBayes")
    names = {v: k for k, v in tuned_models.MODEL_NAMES.items()} | {store.NAIVE_BAYES: "NaiveBayes"}
    rows = tuned_models.stored_predictions(spark, sf001).collect()
    assert {(r["review_id"], names[r["model_name"]]): r["prediction"] for r in rows} == expected


def test_store_keeps_every_position_and_exact_idf(spark, sf001, models):
    sizes = {(r["model_name"], r["parameter"]): r["n"] for r in models.where("category = 'Skin_Care'").groupBy(
        "model_name", "parameter").agg(F.count("*").alias("n")).collect()}
    assert sizes["LR [Hybrid]", "coefficient"] == 10_004 and sizes["LR [LexiconOnly]", "coefficient"] == 4
    assert sizes[store.NAIVE_BAYES, "theta_1"] == sizes["LR [TfidfOnly]", "idf"] == 10_000
    assert ("LR [TfidfOnly]", "mean") not in sizes and sizes["LR [Hybrid]", "deviation"] == 4
    stored = models.where("parameter = 'idf' and model_name = 'LR [Hybrid]'").select("category", F.col("position").alias("bucket"), "value")
    both = stored.join(idf_weights(spark, sf001), ["category", "bucket"])
    assert both.where("value <> idf").count() == 0 and both.count() == stored.count()


def test_a_new_version_replaces_the_old_one(spark, tmp_path):
    folder = str(tmp_path / "store")
    first = store.model_rows(spark, {("a", "m"): {"intercept": 1.0}, ("b", "m"): {"coefficient": [1.0, 0.0]}})
    store.store_models(first, folder)
    old = store.load_models(spark, folder)
    store.replace_some(store.model_rows(spark, {("a", "m"): {"intercept": 2.0}}), folder)
    now = {tuple(r) for r in store.load_models(spark, folder).collect()}
    assert now == {("a", "m", "intercept", 0, 2.0), ("b", "m", "coefficient", 0, 1.0), ("b", "m", "coefficient", 1, 0.0)}
    assert old.where("category = 'a'").first()["value"] == 1.0
    (tmp_path / "store" / "v3").mkdir()  # a write that did not finish
    assert {tuple(r) for r in store.load_models(spark, folder).collect()} == now
    with pytest.raises(FileNotFoundError):
        store.load_models(spark, str(tmp_path / "nothing"))


def test_pairs_add_up_to_the_test_rows_and_to_each_model(spark, sf001):
    counted = spark.createDataFrame([(30, 10), (0, 0)], "a long, b long")
    z = [r[0] for r in counted.select(tuned_models.signed_mcnemar(F.col("a"), F.col("b"))).collect()]
    assert z == [pytest.approx(3.1623, abs=1e-4), 0.0]
    pairs = tuned_models.model_pair_significance(spark, sf001).collect()
    right = F.count_if(F.col("prediction") == F.col("label"))
    each = tuned_models.stored_predictions(spark, sf001).groupBy("category", "model_name").agg(F.count("*").alias("n"), right.alias("right"))
    known = {(r["category"], r["model_name"]): (r["n"], r["right"]) for r in each.collect()}
    assert len(pairs) == 6 * len({c for c, _ in known})
    for p in pairs:
        total, right_a = known[p["category"], p["model_a"]]
        assert p["model_a"] < p["model_b"]
        assert p["both_right"] + p["only_a_right"] + p["only_b_right"] + p["both_wrong"] == total
        assert p["both_right"] + p["only_a_right"] == right_a
        assert p["both_right"] + p["only_b_right"] == known[p["category"], p["model_b"]][1]


def test_transfer_loses_nothing_at_home(spark, sf001):
    rows = tuned_models.cross_category_transfer(spark, sf001).collect()
    rows_of = {}
    for r in rows:
        rows_of.setdefault(r["test_category"], set()).add((r["tn"] + r["fp"], r["fn"] + r["tp"]))
        if r["train_category"] == r["test_category"]:
            assert r["f1_loss"] == 0
    assert all(len(sizes) == 1 for sizes in rows_of.values())
    assert len(rows) == len(rows_of) ** 2 * 4


def test_retraining_replaces_promoted_models_only(spark, sf001, models, tmp_path):
    folder = str(tmp_path / "retrained")
    store.store_models(models, folder)
    rows = tuned_models.retrain_with_feed_to(spark, sf001, folder).collect()
    assert all(r["promoted"] == (r["new_f1"] > r["old_f1"]) and r["new_rows"] >= r["old_rows"] for r in rows)
    promoted = {r["category"] for r in rows if r["promoted"]}
    key = ["category", "model_name", "parameter", "position"]
    changed = store.load_models(spark, folder).withColumnRenamed("value", "now").join(models, key).where("now <> value")
    assert {tuple(r) for r in changed.select("category", "model_name").distinct().collect()} == {
        (c, store.NAIVE_BAYES) for c in promoted
    }


def test_area_under_roc_counts_pairs(spark):
    rows = [("a", 1.0, 0.9), ("a", 1.0, 0.4), ("a", 0.0, 0.4), ("a", 0.0, 0.1), ("b", 1.0, 2.0)]
    rows += [("c", float(i % 3 == 0), (i * 37 % 101) / 7 - 5) for i in range(90)]
    table = spark.createDataFrame(rows, "g string, label double, margin double")
    got = {r["g"]: r["area_under_roc"] for r in tuned_models.area_under_roc(table, ["g"]).collect()}
    positive, negative = ([m for g, y, m in rows if g == "c" and y == label] for label in (1.0, 0.0))
    wins = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
    assert got == {"a": 0.875, "b": None, "c": pytest.approx(wins / len(positive) / len(negative))}


def test_leaked_and_clean_rows_are_the_test_rows(spark, sf001, models):
    sizes = {r["category"]: r["count"] for r in reviews.validate_reviews(spark, sf001).join(
        train_test_split(spark, sf001).where("split = 'test'").select("review_id"), "review_id").groupBy("category").count().collect()}
    for r in tuned_models.leak_free_evaluation(spark, sf001).collect():
        assert r["leaked_rows"] + r["tn"] + r["fp"] + r["fn"] + r["tp"] == sizes[r["category"]]
        assert r["leaked_rows"] or r["inflation"] == 0
