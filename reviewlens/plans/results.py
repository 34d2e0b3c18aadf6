"""Reports over stored evaluation results (the confusion counts of earlier runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.metrics import METRIC_COLUMNS, class_recalls, with_metrics
from reviewlens.operators.evaluation import DISPLAY_METRICS, distinct_results, newest_file_results
from reviewlens.session import job_dir, path_key
from reviewlens.sources.metric_files import read_metrics_csv, write_metrics_csv
from reviewlens.sources.tables import read_table

KEYS = ["run_id", "category", "model_name"]


def _eval_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eval_counts")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and support-weighted F1, precision and recall of every stored result."""
    results = distinct_results(_eval_counts(spark, data_dir))
    return with_metrics(results).select(*KEYS, *METRIC_COLUMNS, "tn", "fp", "fn", "tp")


# DuckDB restatement of the metric formulas over tn, fp, fn, tp of a relation ``x``.
_METRICS = """
m AS (
    SELECT *, tn + fp + fn + tp AS n_, tn + fp AS s0, fn + tp AS s1,
           coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tp / nullif(tp + fp, 0), 0) AS p1,
           coalesce(tn / nullif(tn + fp, 0), 0) AS r0, coalesce(tp / nullif(fn + tp, 0), 0) AS r1
    FROM x
),
mm AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0,
              coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_
    FROM m
),
met AS (
    SELECT *, (tn + tp) / nullif(n_, 0)::DOUBLE AS accuracy,
              (s0 * f0 + s1 * f1_) / nullif(n_, 0)::DOUBLE AS f1,
              (s0 * p0 + s1 * p1) / nullif(n_, 0)::DOUBLE AS weighted_precision,
              (s0 * r0 + s1 * r1) / nullif(n_, 0)::DOUBLE AS weighted_recall
    FROM mm
)"""

_DISTINCT = """
x AS (SELECT DISTINCT ON (file_path, category, model_name) * FROM eval_counts)"""

_NEWEST = """
newest AS (SELECT file_path AS newest_path FROM eval_counts ORDER BY written_at DESC, file_path DESC LIMIT 1),
x AS (SELECT DISTINCT ON (file_path, category, model_name) e.*
      FROM eval_counts e JOIN newest ON e.file_path = newest.newest_path)"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {_DISTINCT}, {_METRICS}
SELECT run_id, category, model_name, accuracy, f1, weighted_precision, weighted_recall, tn, fp, fn, tp FROM met
"""


def class_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of each class of every stored result; null where the class has no test rows."""
    results = distinct_results(_eval_counts(spark, data_dir))
    rec = class_recalls(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return results.select(*KEYS, rec["class0_recall"].alias("class0_recall"), rec["class1_recall"].alias("class1_recall"))


CLASS_RECALL_SQL = f"""
WITH {_DISTINCT}
SELECT run_id, category, model_name, tn / nullif(tn + fp, 0)::DOUBLE AS class0_recall,
       tp / nullif(fn + tp, 0)::DOUBLE AS class1_recall FROM x
"""


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the most recently written metrics file, each (category, model) once."""
    newest = newest_file_results(_eval_counts(spark, data_dir))
    return newest.select("file_path", "written_at", "category", "model_name", "tn", "fp", "fn", "tp")


READ_METRICS_SQL = f"""
WITH {_NEWEST}
SELECT file_path, written_at, category, model_name, tn, fp, fn, tp FROM x
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-by-metric table per category of the newest results file."""
    newest = with_metrics(newest_file_results(_eval_counts(spark, data_dir)))
    return newest.select(
        "category",
        "model_name",
        "accuracy",
        "f1",
        F.col("weighted_precision").alias("precision"),
        F.col("weighted_recall").alias("recall"),
    )


MODEL_COMPARISON_SQL = f"""
WITH {_NEWEST}, {_METRICS}
SELECT category, model_name, accuracy, f1, weighted_precision AS precision, weighted_recall AS recall FROM met
"""


def metrics_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map data: one row per category, model and display metric of the newest file."""
    newest = with_metrics(newest_file_results(_eval_counts(spark, data_dir)))
    pairs = ", ".join(f"'{name}', {col}" for name, col in DISPLAY_METRICS)
    return newest.select(
        "category", "model_name", F.expr(f"stack({len(DISPLAY_METRICS)}, {pairs}) AS (metric, value)")
    )


METRICS_COMPARISON_REPORT_SQL = f"""
WITH {_NEWEST}, {_METRICS}
SELECT category, model_name, 'Accuracy' AS metric, accuracy AS value FROM met
UNION ALL SELECT category, model_name, 'F1', f1 FROM met
UNION ALL SELECT category, model_name, 'Precision', weighted_precision FROM met
UNION ALL SELECT category, model_name, 'Recall', weighted_recall FROM met
"""


def best_model_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category of the newest file, the model with the greatest F1 and its margin."""
    newest = with_metrics(newest_file_results(_eval_counts(spark, data_dir)))
    w = Window.partitionBy("category").orderBy(F.desc("f1"), F.asc("model_name"))
    ranked = newest.select("category", "model_name", "f1", F.row_number().over(w).alias("rk"))
    top2 = ranked.where(F.col("rk") <= 2).groupBy("category").agg(
        F.max(F.when(F.col("rk") == 1, F.col("model_name"))).alias("best_model"),
        F.max(F.when(F.col("rk") == 1, F.col("f1"))).alias("best_f1"),
        F.max(F.when(F.col("rk") == 2, F.col("f1"))).alias("second_f1"),
    )
    return top2.select("category", "best_model", "best_f1", (F.col("best_f1") - F.col("second_f1")).alias("margin"))


BEST_MODEL_PER_CATEGORY_SQL = f"""
WITH {_NEWEST}, {_METRICS},
r AS (SELECT category, model_name, f1,
             row_number() OVER (PARTITION BY category ORDER BY f1 DESC, model_name ASC) AS rk FROM met)
SELECT category,
       max(model_name) FILTER (WHERE rk = 1) AS best_model,
       max(f1) FILTER (WHERE rk = 1) AS best_f1,
       max(f1) FILTER (WHERE rk = 1) - max(f1) FILTER (WHERE rk = 2) AS margin
FROM r GROUP BY category
"""


def feature_set_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 gain of the hybrid features over TF-IDF alone and over the lexicon alone."""
    newest = with_metrics(newest_file_results(_eval_counts(spark, data_dir)))

    def f1_of(name: str):
        return F.max(F.when(F.col("model_name") == name, F.col("f1")))

    wide = newest.groupBy("category").agg(
        f1_of("LR [Hybrid]").alias("hybrid_f1"),
        f1_of("LR [TfidfOnly]").alias("tfidf_f1"),
        f1_of("LR [LexiconOnly]").alias("lexicon_f1"),
        f1_of("NaiveBayes [TfidfOnly]").alias("naive_bayes_f1"),
    )
    return wide.withColumns(
        {
            "gain_over_tfidf": F.col("hybrid_f1") - F.col("tfidf_f1"),
            "gain_over_lexicon": F.col("hybrid_f1") - F.col("lexicon_f1"),
        }
    )


FEATURE_SET_GAIN_SQL = f"""
WITH {_NEWEST}, {_METRICS},
w AS (SELECT category,
             max(f1) FILTER (WHERE model_name = 'LR [Hybrid]') AS hybrid_f1,
             max(f1) FILTER (WHERE model_name = 'LR [TfidfOnly]') AS tfidf_f1,
             max(f1) FILTER (WHERE model_name = 'LR [LexiconOnly]') AS lexicon_f1,
             max(f1) FILTER (WHERE model_name = 'NaiveBayes [TfidfOnly]') AS naive_bayes_f1
      FROM met GROUP BY category)
SELECT *, hybrid_f1 - tfidf_f1 AS gain_over_tfidf, hybrid_f1 - lexicon_f1 AS gain_over_lexicon FROM w
"""


def metric_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 and accuracy of each category and model across runs, with the change per run.

    The window is partitioned by (category, model): one partition holds the runs of
    one model, which number in the runs made, not in the data.
    """
    results = with_metrics(distinct_results(_eval_counts(spark, data_dir)))
    w = Window.partitionBy("category", "model_name").orderBy("written_at", "file_path")
    return results.select(
        "category",
        "model_name",
        "file_path",
        "written_at",
        F.row_number().over(w).cast("int").alias("run_order"),
        "f1",
        "accuracy",
        (F.col("f1") - F.lag("f1").over(w)).alias("f1_change"),
        (F.col("accuracy") - F.lag("accuracy").over(w)).alias("accuracy_change"),
    )


METRIC_TREND_SQL = f"""
WITH {_DISTINCT}, {_METRICS}
SELECT category, model_name, file_path, written_at,
       CAST(row_number() OVER w AS INTEGER) AS run_order, f1, accuracy,
       f1 - lag(f1) OVER w AS f1_change, accuracy - lag(accuracy) OVER w AS accuracy_change
FROM met WINDOW w AS (PARTITION BY category, model_name ORDER BY written_at, file_path)
"""


def write_metrics_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write every stored result's metrics as one CSV file into ``folder``; return it read back."""
    metrics = classification_metrics(spark, data_dir).drop("run_id")
    write_metrics_csv(metrics, folder)
    return read_metrics_csv(spark, folder)


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``write_metrics_to`` into this input's metrics folder under the shared work folder."""
    return write_metrics_to(spark, data_dir, job_dir(spark, "metrics", path_key(data_dir)))


WRITE_METRICS_SQL = f"""
WITH {_DISTINCT}, {_METRICS}
SELECT category, model_name, accuracy, f1, weighted_precision, weighted_recall, tn, fp, fn, tp FROM met
"""
