"""Naive Bayes jobs: fit, tune by cross-validation, predict and evaluate, per category."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.metrics import METRIC_COLUMNS
from reviewlens.operators import naive_bayes as NB
from reviewlens.operators.evaluation import evaluate_predictions
from reviewlens.operators.linear_models import vector_columns, with_margins
from reviewlens.operators.sampling import NUM_FOLDS, with_class_weights
from reviewlens.plans.features import term_base, term_table, tfidf_parts
from reviewlens.plans.prepared import scored_split, term_vectors
from reviewlens.session import materialize, maybe_broadcast

MODEL_NAME = "NaiveBayes [TfidfOnly]"


@dataclass
class NaiveBayesRun:
    """Cross-validated complement naive Bayes over every category at once."""

    tuning: DataFrame  # category, smoothing, mean_f1, is_best
    best: DataFrame  # category, smoothing
    predictions: DataFrame  # review_id, category, label, prediction (test rows)
    sums: DataFrame  # per fitting set and bucket sums
    idf: DataFrame  # category, bucket, doc_freq, idf


def _weighted_train(terms: DataFrame, entries: DataFrame) -> DataFrame:
    """Training entries with the class weight of their review's category and label."""
    in_train = F.col("split") == "train"
    return with_class_weights(entries.where(in_train), terms.where(in_train))


def choose_smoothing(fold_f1: DataFrame, keys: list[str], grid: tuple[float, ...]) -> DataFrame:
    """``keys, smoothing, mean_f1, is_best`` from the F1 of every fold; ties go to the earlier smoothing."""
    mean = fold_f1.groupBy(*keys, "smoothing").agg(F.avg("f1").alias("mean_f1"))
    # Equal means can differ in their last bits by the order of the folds in the average.
    place = F.array_position(F.array(*[F.lit(float(s)) for s in grid]), F.col("smoothing"))
    w = Window.partitionBy(*keys).orderBy(F.round("mean_f1", 12).desc(), place)
    return mean.withColumn("is_best", F.row_number().over(w) == 1)


def run_naive_bayes(base: DataFrame, grid=NB.SMOOTHING_GRID) -> NaiveBayesRun:
    """Tune the smoothing by 3-fold CV on training rows, refit on all of them, predict test rows."""
    base = term_table(base)
    entries, idf = tfidf_parts(base)
    sums = materialize(NB.fitset_sums(NB.fold_sums(_weighted_train(base, entries)), NUM_FOLDS))
    models = NB.weights(sums, idf, NUM_FOLDS, grid)

    # A training row meets the models fitted without its fold, a test row the final ones.
    left_out = F.when(F.col("split") == "train", F.col("fold")).otherwise(NB.ALL_FOLDS)
    rows = base.select(
        "review_id", "category", "label", left_out.alias("k"),
        F.concat(left_out.cast("string"), F.lit(" "), "category").alias("model"), *vector_columns(lexicon=False),
    )
    scored = materialize(with_margins(rows, models, by="model").drop("model"))

    smoothings = F.array(*[F.lit(float(s)) for s in grid]).alias("smoothing")
    each = F.explode(F.arrays_zip(smoothings, "margins")).alias("e")
    predicted = scored.select("review_id", "category", "label", "k", each).select(
        "review_id", "category", "label", "k", "e.smoothing", (F.col("e.margins") > 0).cast("double").alias("prediction")
    )
    fold_f1 = evaluate_predictions(predicted.where(F.col("k") != NB.ALL_FOLDS), ["category", "smoothing", "k"])
    tuning = materialize(choose_smoothing(fold_f1, ["category"], grid))
    best = tuning.where("is_best").select("category", "smoothing")
    test = predicted.where(F.col("k") == NB.ALL_FOLDS)
    predictions = test.join(maybe_broadcast(best), ["category", "smoothing"]).select(
        "review_id", "category", "label", "prediction"
    )
    return NaiveBayesRun(tuning, best, predictions, sums, idf)


def fit_naive_bayes(spark: SparkSession, data_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Per category, the complement naive Bayes weights theta[label][bucket] on all training rows."""
    base = term_table(term_base(spark, data_dir))
    entries, _ = tfidf_parts(base)
    sums = NB.fitset_sums(NB.fold_sums(_weighted_train(base, entries)), NUM_FOLDS, include_folds=False)
    return NB.theta_table(sums, smoothing)


def tune_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold weighted F1 of every smoothing per category, best one marked."""
    return run_naive_bayes(term_base(spark, data_dir)).tuning


def predict_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of each category's tuned naive Bayes model."""
    return run_naive_bayes(term_base(spark, data_dir)).predictions


def naive_bayes_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of each category's tuned naive Bayes model, with its smoothing."""
    run = run_naive_bayes(term_base(spark, data_dir))
    metrics = evaluate_predictions(run.predictions, ["category"]).withColumn("model_name", F.lit(MODEL_NAME))
    return metrics.join(run.best, "category").select(
        "category", "model_name", *METRIC_COLUMNS, "tn", "fp", "fn", "tp", "smoothing"
    )


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test reviews the tuned naive Bayes model gets wrong, with text and lexicon score."""
    base = materialize(term_vectors(scored_split(spark, data_dir, "text")))
    run = run_naive_bayes(base.drop("text"))
    wrong = run.predictions.where(F.col("prediction") != F.col("label"))
    info = base.where(F.col("split") == "test").select("review_id", "rating", "text", "sentiment_score")
    return wrong.join(info, "review_id").select(
        "review_id", "category", "rating", "text", "sentiment_score", "label", "prediction",
        F.when(F.col("label") == 0.0, "false_positive").otherwise("false_negative").alias("error"),
    )
