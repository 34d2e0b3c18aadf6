"""The experiment's count laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.plans import experiment
from reviewlens.plans.sampling import train_test_split
from reviewlens.plans.reviews import label_reviews


def test_category_experiment_count_laws(spark, sf0001):
    category = "Board_Games"
    rows = experiment.category_experiment(spark, sf0001, category).collect()
    assert sorted(r["model_name"] for r in rows) == sorted(experiment.MODEL_ORDER)
    split = train_test_split(spark, sf0001).where((F.col("category") == category) & (F.col("split") == "test"))
    labels = label_reviews(spark, sf0001).join(split, "review_id")
    n_test = labels.count()
    n_neg = labels.where("label = 0").count()
    for r in rows:
        assert r["tn"] + r["fp"] + r["fn"] + r["tp"] == n_test
        assert r["tn"] + r["fp"] == n_neg
        assert abs(r["weighted_recall"] - r["accuracy"]) < 1e-12
    assert experiment.category_experiment(spark, sf0001, "No_Such_Category").count() == 0
