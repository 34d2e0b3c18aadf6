"""Complement naive Bayes as DataFrame aggregations.

The model is closed-form. For a fitting set of training rows with TF-IDF entries
``x`` and class weights ``w``, let ``n[c][j]`` be the weighted sum of feature ``j``
over rows whose label is *not* ``c``. Then, with smoothing ``s`` and width ``D``:

    theta[c][j] = -ln((n[c][j] + s) / (sum_j n[c][j] + s * D))

and a row is predicted as the class with the larger ``theta[c] . x`` (no prior; a tie
goes to class 0).

Sums are taken once per (category, fold, label, bucket). The fitting set of fold
``k`` (all training folds but ``k``) and of the final model (all folds, ``k = -1``)
are then sums of those partial tables, so the whole smoothing grid of a
cross-validation is evaluated with one aggregation and one join, whatever the grid
size. Scoring takes whole vectors: one product of a review with the weights of every
smoothing, where the review is read.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import NUM_BUCKETS
from reviewlens.operators.features import LEXICON_FEATURES, bucket_grid
from reviewlens.operators.linear_models import Weights

SMOOTHING_GRID = (0.1, 0.5, 1.0, 2.0)
ALL_FOLDS = -1


def fold_sums(train_entries: DataFrame) -> DataFrame:
    """Weighted feature sums per (category, fold, bucket), split by label.

    ``train_entries`` holds ``category, fold, label, class_weight, bucket, value``.
    """
    wx = F.col("class_weight") * F.col("value")
    return train_entries.groupBy("category", "fold", "bucket").agg(
        F.sum(F.when(F.col("label") == 0.0, wx).otherwise(0.0)).alias("x0"),
        F.sum(F.when(F.col("label") == 1.0, wx).otherwise(0.0)).alias("x1"),
    )


def fitset_sums(sums: DataFrame, num_folds: int, include_folds: bool = True) -> DataFrame:
    """Complement sums per fitting set ``k``: ``n0`` (for class 0) and ``n1`` (for class 1).

    ``k = -1`` fits on all training folds; ``k = i`` leaves fold ``i`` out.
    """
    sets = [F.lit(ALL_FOLDS)]
    if include_folds:
        sets += [F.when(F.col("fold") != i, F.lit(i)) for i in range(num_folds)]
    exploded = sums.withColumn("k", F.explode(F.array_compact(F.array(*sets))))
    per_bucket = exploded.groupBy("category", "k", "bucket").agg(
        F.sum("x1").alias("n0"),  # class 0's complement: rows labelled 1
        F.sum("x0").alias("n1"),
    )
    totals = per_bucket.groupBy("category", "k").agg(F.sum("n0").alias("total0"), F.sum("n1").alias("total1"))
    return per_bucket.join(totals, ["category", "k"])


def theta_table(sums_k: DataFrame, smoothing: float | DataFrame, k: int = ALL_FOLDS) -> DataFrame:
    """``(category, label, bucket, theta)`` of fitting set ``k`` over all buckets.

    ``smoothing`` is one value or a frame of ``(category, smoothing)``.
    """
    part = sums_k.where(F.col("k") == k)
    cats = part.select("category", "total0", "total1").distinct()
    if isinstance(smoothing, DataFrame):
        cats = cats.join(smoothing, "category")
    else:
        cats = cats.withColumn("smoothing", F.lit(float(smoothing)))
    grid = bucket_grid(cats).join(part.select("category", "bucket", "n0", "n1"), ["category", "bucket"], "left")
    s = F.col("smoothing")
    d = float(NUM_BUCKETS)
    grid = grid.fillna(0.0, ["n0", "n1"])
    t0 = -F.ln((F.col("n0") + s) / (F.col("total0") + s * d))
    t1 = -F.ln((F.col("n1") + s) / (F.col("total1") + s * d))
    both = grid.select(
        "category", "bucket", F.explode(F.array(F.struct(F.lit(0.0).alias("label"), t0.alias("theta")),
                                                F.struct(F.lit(1.0).alias("label"), t1.alias("theta")))).alias("e")
    )
    return both.select("category", F.col("e.label").alias("label"), "bucket", F.col("e.theta").alias("theta"))


def complement_sums(
    sums: DataFrame, idf: DataFrame, fitting_sets: Iterable[int]
) -> tuple[dict[tuple[str, int], np.ndarray], dict[str, np.ndarray]]:
    """Both classes' sums (2, buckets) by category and fitting set, and each category's IDF.

    The driver holds categories x fitting sets x buckets, whatever the number of reviews.
    """
    weighting = {}
    for category, part in idf.select("category", "bucket", "idf").toPandas().groupby("category"):
        weighting[category] = np.zeros(NUM_BUCKETS)
        weighting[category][part["bucket"]] = part["idf"]
    found = {(c, k): np.zeros((2, NUM_BUCKETS)) for c in weighting for k in fitting_sets}
    for unit, part in sums.select("category", "k", "bucket", "n0", "n1").toPandas().groupby(["category", "k"]):
        found[unit][:, part["bucket"]] = part[["n0", "n1"]].to_numpy().T
    return found, weighting


def weights(sums: DataFrame, idf: DataFrame, num_folds: int, grid=SMOOTHING_GRID) -> dict[str, Weights]:
    """Models as weights on term counts, one column per smoothing, by ``model_key``."""
    found, weighting = complement_sums(sums, idf, range(ALL_FOLDS, num_folds))
    nothing = np.zeros((len(LEXICON_FEATURES), len(grid)))
    models = {}
    for (category, k), n in found.items():
        thetas = np.stack([theta(n, s) for s in grid], axis=2)
        lean = (thetas[1] - thetas[0]) * weighting[category][:, None]
        models[model_key(category, k)] = Weights(nothing, lean, np.zeros(len(grid)))
    return models


def theta(n: np.ndarray, smoothing: float) -> np.ndarray:
    """Both classes' weights from their complement sums ``n`` (2, buckets)."""
    return np.log(n.sum(axis=1, keepdims=True) + smoothing * n.shape[1]) - np.log(n + smoothing)


def model_key(category: str, k: int) -> str:
    return f"{k} {category}"
