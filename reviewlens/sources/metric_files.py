"""Metric files: one CSV with a header per run, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

METRICS_SCHEMA = (
    "category string, model_name string, accuracy double, f1 double, "
    "weighted_precision double, weighted_recall double, tn bigint, fp bigint, fn bigint, tp bigint"
)
METRICS_COLUMNS = [c.split()[0] for c in METRICS_SCHEMA.split(", ")]


def write_metrics_csv(metrics: DataFrame, folder: str) -> None:
    """Write metric rows as a single CSV part with a header, replacing the folder's content.

    Metric rows number categories x models, so a single writer task is bounded.
    """
    (
        metrics.select(*METRICS_COLUMNS)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(folder)
    )


def read_metrics_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read a metrics folder back under the fixed schema."""
    return spark.read.schema(METRICS_SCHEMA).option("header", True).csv(folder)


def read_newest_metrics_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the CSV file in ``folder`` that was modified last; ties go to the last name.

    Only files whose names end in ``.csv`` count. A folder without one is an error.
    """
    # Contents are not read: only the path and time of each file are selected.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    newest = files.select("path", "modificationTime").orderBy(F.desc("modificationTime"), F.desc("path")).first()
    if newest is None:
        raise FileNotFoundError(f"no CSV file in {folder}")
    return read_metrics_csv(spark, newest["path"])
