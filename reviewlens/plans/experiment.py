"""The sentiment experiment: four tuned models per category, evaluated on held-out rows.

Per category, independently: valid reviews are scored and labelled, split 80/20 by
key, and the training rows fold into three; logistic regression is tuned in each
feature mode (lexicon only, TF-IDF only, both) and complement naive Bayes on TF-IDF;
each winner is refitted on all training rows and evaluated on the category's test
rows. All models of a category share one split, one set of class weights and one
TF-IDF fit learned on its training rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.metrics import METRIC_COLUMNS, with_metrics
from reviewlens.plans import inputs
from reviewlens.operators.evaluation import evaluate_predictions
from reviewlens.operators.logistic import MODEL_NAMES
from reviewlens.plans.features import term_base
from reviewlens.plans.logistic import LogisticRun
from reviewlens.plans.naive_bayes import MODEL_NAME as NB_NAME
from reviewlens.plans.naive_bayes import run_naive_bayes
from reviewlens.session import job_dir, materialize, path_key
from reviewlens.sources.metric_files import METRICS_COLUMNS, read_metrics_csv, write_metrics_csv
from reviewlens.sources.tables import read_table

MODEL_ORDER = [*MODEL_NAMES.values(), NB_NAME]
COUNTS = ("tn", "fp", "fn", "tp")


def run_experiment(
    spark: SparkSession, data_dir: str, categories: tuple[str, ...], run: LogisticRun | None = None
) -> DataFrame:
    """Metric rows of the four models for each of ``categories`` (materialised).

    Only these categories are read, unless ``run`` brings a tuning that covers more.
    """
    run = run or LogisticRun(spark, data_dir, categories)
    lr = run.predictions().where(F.col("category").isin(list(categories))).withColumn("model_name", F.element_at(
        F.create_map(*[x for k, v in MODEL_NAMES.items() for x in (F.lit(k), F.lit(v))]), F.col("mode")))
    base = term_base(spark, data_dir).where(F.col("category").isin(list(categories)))
    nb = run_naive_bayes(base).predictions.withColumn("model_name", F.lit(NB_NAME))
    preds = lr.select("category", "model_name", "label", "prediction").unionByName(
        nb.select("category", "model_name", "label", "prediction"))
    counts = evaluate_predictions(preds, ["category", "model_name"]).select("category", "model_name", *COUNTS)
    # Every category with valid reviews gets its four rows, even without test rows.
    present = inputs.valid_reviews(spark, data_dir).where(F.col("category").isin(list(categories)))
    grid = present.select("category").distinct().withColumn(
        "model_name", F.explode(F.array(*[F.lit(m) for m in MODEL_ORDER])))
    full = grid.join(counts, ["category", "model_name"], "left").fillna(0, list(COUNTS))
    return materialize(with_metrics(full).select(*METRICS_COLUMNS))


def category_experiment(spark: SparkSession, data_dir: str, category: str = "Phone_Cases") -> DataFrame:
    """The four tuned models' test metrics for one category, reading only that category."""
    return run_experiment(spark, data_dir, (category,))


def active_categories(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of active categories in the registry (a small, fixed-size table)."""
    cats = read_table(spark, data_dir, "categories").where(F.col("active")).select("category")
    return sorted(r["category"] for r in cats.collect())


def review_sentiment_experiment_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Run the experiment for every active category and write all rows as one CSV file."""
    names = tuple(active_categories(spark, data_dir))
    metrics = run_experiment(spark, data_dir, names, LogisticRun(spark, data_dir))
    write_metrics_csv(metrics, folder)
    return read_metrics_csv(spark, folder)


def review_sentiment_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``review_sentiment_experiment_to`` this input's results folder under the shared work folder."""
    return review_sentiment_experiment_to(spark, data_dir, job_dir(spark, "experiment_metrics", path_key(data_dir)))


__all__ = ["category_experiment", "review_sentiment_experiment", "run_experiment", "METRIC_COLUMNS"]
