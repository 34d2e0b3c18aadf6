"""Naive Bayes learned on one category, on all of them, or on all others.

A new category has no reviews to learn from. How well it would fare with a model of the
existing ones shows in how each category fares with a model of the others. Term counts and
document frequencies are summed once for each category; every training set is a sum of those.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.metrics import confusion_counts, with_metrics
from reviewlens.functions.text import NUM_BUCKETS
from reviewlens.operators import naive_bayes as NB
from reviewlens.operators.features import LEXICON_FEATURES, hashed_entries
from reviewlens.operators.linear_models import Weights, vector_columns, with_margins
from reviewlens.operators.sampling import NUM_FOLDS, class_counts
from reviewlens.plans.features import term_base, term_table
from reviewlens.plans.naive_bayes import choose_smoothing
from reviewlens.session import materialize, maybe_broadcast


@dataclass
class TermSums:
    """What naive Bayes needs to know of a set of training rows; sets add up."""

    terms: np.ndarray  # (folds, labels, buckets): occurrences
    documents: np.ndarray  # (buckets,): rows that hold the bucket
    rows: np.ndarray  # (labels,)

    @classmethod
    def none(cls) -> TermSums:
        return cls(np.zeros((NUM_FOLDS, 2, NUM_BUCKETS)), np.zeros(NUM_BUCKETS), np.zeros(2))

    def __add__(self, other: TermSums) -> TermSums:
        return TermSums(self.terms + other.terms, self.documents + other.documents, self.rows + other.rows)

    def weights(self, k: int, grid: tuple[float, ...]) -> np.ndarray:
        """Term weights (buckets, smoothings) of the model fitted without fold ``k``."""
        idf = np.log((self.rows.sum() + 1.0) / (self.documents + 1.0))
        fitted = self.terms[[fold for fold in range(NUM_FOLDS) if fold != k]].sum(axis=0)
        by_label = fitted * (self.rows.sum() / (2.0 * self.rows))[:, None] * idf
        thetas = np.stack([NB.theta(by_label[::-1], s) for s in grid], axis=2)
        return (thetas[1] - thetas[0]) * idf[:, None]


def term_sums(train: DataFrame) -> dict[str, TermSums]:
    """The sums of each category; the driver holds categories x folds x buckets."""
    found = {}
    for r in class_counts(train).collect():
        found[r["category"]] = TermSums.none()
        found[r["category"]].rows[:] = r["negative_count"], r["positive_count"]
    entries = hashed_entries(train, keep=("category", "fold", "label"))
    sums = entries.groupBy("category", "fold", "label", "bucket").agg(
        F.sum("term_count").alias("terms"), F.count("*").alias("documents")
    )
    for (category, fold, label), part in sums.toPandas().groupby(["category", "fold", "label"]):
        found[category].terms[int(fold), int(label), part["bucket"]] = part["terms"]
        found[category].documents[part["bucket"]] += part["documents"]
    return found


def training_sets(own: dict[str, TermSums], categories: list[str]) -> dict[tuple[str, str], TermSums]:
    """Sums by name of the set and category; the pooled set has no category. Empty sets are left out."""
    sets = {("pooled", ""): sum(own.values(), TermSums.none())}
    for category in categories:
        sets["own", category] = own.get(category, TermSums.none())
        sets["others", category] = sum((s for c, s in own.items() if c != category), TermSums.none())
    sets = {key: s for key, s in sets.items() if s.rows.any()}
    one_sided = [" ".join(key).strip() for key, s in sets.items() if not s.rows.all()]
    if one_sided:
        raise ValueError(f"training rows hold one label only in: {', '.join(one_sided)}")
    return sets


def evaluate_training_sets(terms: DataFrame, grid: tuple[float, ...] = NB.SMOOTHING_GRID) -> DataFrame:
    """Test metrics of each category under its own, the pooled and the others' model.

    ``terms`` is a stored term table. Each row is scored by all models in one product.
    """
    categories = sorted(r["category"] for r in terms.select("category").distinct().collect())
    sets = training_sets(term_sums(terms.where("split = 'train'")), categories)
    if not sets:
        raise ValueError("there are no training rows")
    models = {}
    for k in range(NB.ALL_FOLDS, NUM_FOLDS):
        columns = np.concatenate([s.weights(k, grid) for s in sets.values()], axis=1)
        width = columns.shape[1]
        models[str(k)] = Weights(np.zeros((len(LEXICON_FEATURES), width)), columns, np.zeros(width))

    # A training row meets the models fitted without its fold, a test row the final ones.
    left_out = F.when(F.col("split") == "train", F.col("fold")).otherwise(NB.ALL_FOLDS)
    rows = terms.select(
        "category", "label", left_out.alias("k"), left_out.cast("string").alias("model"), *vector_columns(lexicon=False)
    )
    learned = F.array(*[
        F.struct(F.lit(name).alias("training_set"), F.lit(owner).alias("owner"), F.lit(float(s)).alias("smoothing"))
        for name, owner in sets for s in grid
    ])
    each = with_margins(rows, models, by="model").select(
        "category", "label", "k", F.explode(F.arrays_zip(learned.alias("model"), "margins")).alias("m")
    ).select("category", "label", "k", "m.model.*", (F.col("m.margins") > 0).cast("double").alias("prediction"))

    tested = F.col("k") == NB.ALL_FOLDS
    pooled, at_home = F.col("training_set") == "pooled", F.col("category") == F.col("owner")
    learned_from = F.when(F.col("training_set") == "own", at_home).otherwise(~at_home)
    counts = materialize(
        each.where(pooled | F.when(tested, at_home).otherwise(learned_from))
        .withColumn("category", F.when(tested, F.col("category")))
        .groupBy("training_set", "owner", "category", "smoothing", "k")
        .agg(*confusion_counts(F.col("label"), F.col("prediction")))
    )
    model = ["training_set", "owner"]
    tuned = choose_smoothing(with_metrics(counts.where(~tested)), model, grid).where("is_best")
    sizes = terms.sparkSession.createDataFrame(
        [(*key, int(s.rows.sum())) for key, s in sets.items()], "training_set string, owner string, training_rows long"
    )
    best = maybe_broadcast(materialize(tuned.join(sizes, model).select(*model, "smoothing", "training_rows")))
    return with_metrics(counts.where(tested).join(best, [*model, "smoothing"])).select(
        "category", "training_set", "training_rows", "smoothing", "tn", "fp", "fn", "tp", "accuracy", "f1"
    )


def pooled_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each category fares with its own model, one of all categories and one of all others."""
    return evaluate_training_sets(term_table(term_base(spark, data_dir)))
