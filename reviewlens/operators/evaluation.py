"""Evaluation rows: confusion counts, metrics, and selection of stored result files.

Stored results hold one row per category and model of a run's metric file, reduced
to the four confusion counts. A file listed twice repeats its rows; those copies are
dropped before any metric is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.metrics import METRIC_COLUMNS, confusion_counts, with_metrics

MODEL_NAMES = ("LR [LexiconOnly]", "LR [TfidfOnly]", "LR [Hybrid]", "NaiveBayes [TfidfOnly]")

# Heat-map display names of the four headline metrics, in display order.
DISPLAY_METRICS = (
    ("Accuracy", "accuracy"),
    ("F1", "f1"),
    ("Precision", "weighted_precision"),
    ("Recall", "weighted_recall"),
)


def distinct_results(eval_counts: DataFrame) -> DataFrame:
    """One row per (file_path, category, model_name); copies of a re-listed file dropped."""
    return eval_counts.dropDuplicates(["file_path", "category", "model_name"])


def newest_file_results(eval_counts: DataFrame) -> DataFrame:
    """Rows of the newest file: greatest written_at, then greatest file_path."""
    results = distinct_results(eval_counts)
    newest = results.agg(F.max(F.struct("written_at", "file_path")).alias("k")).select(
        F.col("k.file_path").alias("newest_path")
    )
    # One-row side: always safe to broadcast.
    return results.join(F.broadcast(newest), F.col("file_path") == F.col("newest_path")).drop("newest_path")


def evaluate_predictions(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """Confusion counts and metrics per ``keys`` from ``label`` and ``prediction`` columns."""
    counts = predictions.groupBy(*keys).agg(*confusion_counts(F.col("label"), F.col("prediction")))
    return with_metrics(counts).select(*keys, *METRIC_COLUMNS, "tn", "fp", "fn", "tp")
