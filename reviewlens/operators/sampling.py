"""Train/test split, cross-validation folds and class weights.

The split and the folds are functions of the review key (see ``functions.keys``), so
they are reproducible and do not depend on partitioning. Class weights come from the
training split only and make both classes weigh ``total / 2`` within a category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.keys import SEED, fold_of, split_of
from reviewlens.session import materialize, maybe_broadcast

NUM_FOLDS = 3


def with_split(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Add ``split`` ('train' or 'test', about 80/20)."""
    return df.withColumn("split", split_of(F.col(key)))


def with_fold(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Add ``fold`` (0 .. NUM_FOLDS - 1) to training rows; test rows get null."""
    return df.withColumn("fold", F.when(F.col("split") == "train", fold_of(F.col(key), NUM_FOLDS)))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = SEED) -> DataFrame:
    """Unkeyed ``randomSplit`` with a seed, tagged 'train'/'test'.

    Kept as an option beside the keyed split: which rows land in which part depends
    on the partitioning of ``df``.
    """
    train, test = df.randomSplit(list(weights), seed)
    return train.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test")))


def class_counts(train: DataFrame) -> DataFrame:
    """Total, negative and positive training rows per category."""
    return train.groupBy("category").agg(
        F.count("*").alias("total_count"),
        F.count_if(F.col("label") == 0.0).alias("negative_count"),
        F.count_if(F.col("label") == 1.0).alias("positive_count"),
    )


def with_class_weights(rows: DataFrame, train: DataFrame | None = None, how: str = "inner") -> DataFrame:
    """Add ``class_weight`` = total / (2 * count of the row's label) within its category.

    The counts are those of ``train``, by default of ``rows`` themselves. ``how`` says
    whether rows of a category without training rows are dropped (``inner``) or kept
    without a weight (``left``). A category whose training rows hold one label only
    raises an error.
    """
    # One row per category: bounded by the category registry.
    counts = maybe_broadcast(materialize(class_counts(rows if train is None else train)))
    checked = counts.select(
        "category",
        F.when(
            (F.col("negative_count") == 0) | (F.col("positive_count") == 0),
            F.raise_error(F.concat(F.lit("training rows of one label only in category "), F.col("category"))),
        ).alias("_check"),
        (F.col("total_count") / (2.0 * F.col("negative_count"))).alias("_w0"),
        (F.col("total_count") / (2.0 * F.col("positive_count"))).alias("_w1"),
    )
    joined = rows.join(checked, "category", how)
    weight = F.coalesce(F.col("_check").cast("double"), F.when(F.col("label") == 0.0, F.col("_w0")).otherwise(F.col("_w1")))
    return joined.withColumn("class_weight", weight).drop("_check", "_w0", "_w1")
