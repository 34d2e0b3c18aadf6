"""Tuned models as versioned tables.

A store is a folder with one table for each version. Writing adds a version, which becomes
the current one in a single step when Spark marks the table as complete; readers of an
older version are not disturbed, and a write that fails changes nothing. A table has one
row per category, model, parameter and position.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import NUM_BUCKETS
from reviewlens.operators.features import LEXICON_FEATURES
from reviewlens.operators.linear_models import Weights

SCHEMA = "category string, model_name string, parameter string, position int, value double"
NAIVE_BAYES = "NaiveBayes [TfidfOnly]"


def model_rows(spark: SparkSession, models: dict[tuple[str, str], dict[str, np.ndarray]]) -> DataFrame:
    """Store rows of ``(category, model name)`` to parameters, each a number or an array."""
    rows = [
        (category, name, parameter, np.atleast_1d(np.asarray(values, float)).tolist())
        for (category, name), parameters in models.items()
        for parameter, values in parameters.items()
    ]
    arrays = spark.createDataFrame(rows, "category string, model_name string, parameter string, numbers array<double>")
    return arrays.select("category", "model_name", "parameter", F.posexplode("numbers").alias("position", "value"))


def _versions(spark: SparkSession, folder: str) -> list[tuple[int, bool]]:
    """The numbers of all versions in a store, and whether each is complete."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    store = hadoop.Path(folder)
    files = store.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = files.listStatus(store) if files.exists(store) else []
    names = [f.getPath().getName() for f in found]
    return sorted(
        (int(n[1:]), files.exists(hadoop.Path(f"{folder}/{n}/_SUCCESS"))) for n in names if n[:1] == "v" and n[1:].isdigit()
    )


def has_models(spark: SparkSession, folder: str) -> bool:
    return any(complete for _, complete in _versions(spark, folder))


def load_models(spark: SparkSession, folder: str) -> DataFrame:
    """The models of the newest complete version."""
    complete = [number for number, done in _versions(spark, folder) if done]
    if not complete:
        raise FileNotFoundError(f"no models are stored in {folder}")
    return spark.read.schema(SCHEMA).parquet(f"{folder}/v{complete[-1]}")


def store_models(models: DataFrame, folder: str) -> DataFrame:
    """Make ``models`` the current version of the store; returns them as read back."""
    spark = models.sparkSession
    newest = max((number for number, _ in _versions(spark, folder)), default=0)
    models.repartition("category").write.mode("error").parquet(f"{folder}/v{newest + 1}")
    return load_models(spark, folder)


def replace_some(models: DataFrame, folder: str) -> DataFrame:
    """Put ``models`` in place of the stored ones with the same category and name; others stay."""
    stored = load_models(models.sparkSession, folder)
    changed = F.broadcast(models.select("category", "model_name").distinct())
    return store_models(stored.join(changed, ["category", "model_name"], "left_anti").unionByName(models), folder)


def model_weights(models: DataFrame) -> dict[str, dict[str, Weights]]:
    """Category to model name to weights; the driver holds models x features."""
    numbers: dict[tuple[str, str], dict[str, np.ndarray]] = {}
    frame = models.toPandas().sort_values("position", kind="stable")
    for (category, name, parameter), part in frame.groupby(["category", "model_name", "parameter"]):
        numbers.setdefault((category, name), {})[parameter] = part["value"].to_numpy()
    weights: dict[str, dict[str, Weights]] = {}
    for (category, name), given in numbers.items():
        weights.setdefault(category, {})[name] = _weights(given)
    return weights


def _weights(given: dict[str, np.ndarray]) -> Weights:
    lead = len(LEXICON_FEATURES)
    lexicon, terms, intercept = np.zeros(lead), np.zeros(NUM_BUCKETS), np.zeros(1)
    if "theta_0" in given:
        terms = (given["theta_1"] - given["theta_0"]) * given["idf"]
        return Weights(lexicon[:, None], terms[:, None], intercept)
    coefficients = given["coefficient"]
    intercept = given["intercept"].copy()
    if "mean" in given:
        spread = given["deviation"]
        lexicon = np.where(spread > 0, coefficients[:lead] / np.where(spread > 0, spread, 1.0), 0.0)
        intercept -= lexicon @ given["mean"]
        coefficients = coefficients[lead:]
    if "idf" in given:
        terms = coefficients * given["idf"]
    return Weights(lexicon[:, None], terms[:, None], intercept)
