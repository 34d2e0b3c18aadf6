"""Load the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the review table that the sentiment work reads; the rest are never scanned.
REVIEW_COLUMNS = ("review_id", "category", "rating", "title", "text")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_reviews_table(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """The review table pruned to the sentiment columns plus ``extra``."""
    return read_table(spark, data_dir, "reviews").select(*REVIEW_COLUMNS, *extra)
