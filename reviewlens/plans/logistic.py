"""Logistic regression jobs: the tuning of every category and feature mode, and single fits.

A tuning is kept for the session per snapshot of the input tables (files, sizes and
times); ``clear_model_cache`` drops it. ``plans.tuned_models`` stores the winners.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import logistic as LR
from reviewlens.functions.text import NUM_BUCKETS
from reviewlens.operators.features import (
    LEXICON_FEATURES,
    MODES,
    hashed_entries,
    idf_table,
    lexicon_scaling,
)
from reviewlens.operators.linear_models import Weights, vector_columns, with_margins
from reviewlens.operators.sampling import class_counts, with_class_weights
from reviewlens.plans.prepared import scored_split, term_vectors
from reviewlens.session import fresh_dir, materialize

_CACHE: dict = {}
_LOCK = threading.Lock()


def clear_model_cache() -> None:
    """Drop every kept tuning."""
    _CACHE.clear()


def snapshot(spark: SparkSession, data_dir: str) -> tuple:
    """What identifies the input tables' present state, in any store that Spark reads."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    files = []
    for name in ("reviews", "lexicon_lines"):
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir}/{name}.parquet")
        store = path.getFileSystem(conf)
        found = store.listStatus(path) if store.exists(path) else []
        files += sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in found)
    return tuple(files)


def model_inputs(spark: SparkSession, data_dir: str, categories: tuple[str, ...] | None = None) -> DataFrame:
    """Scored, split, weighted reviews with hashed terms, written once as a table by category.

    Writing cuts the lineage (text work is not repeated per fit) and lets each
    category's fits read only that category's files.
    """
    base = scored_split(spark, data_dir, "text")
    if categories is not None:
        base = base.where(F.col("category").isin(list(categories)))
    base = term_vectors(base).drop("text", "filtered_tokens", "rating")
    train = base.where(F.col("split") == "train")
    weighted = with_class_weights(base, train, how="left")
    table = weighted.withColumn("class_weight", F.when(F.col("split") == "train", F.col("class_weight")))
    path = fresh_dir(spark, "model_inputs")
    table.write.mode("error").partitionBy("category").parquet(path)
    # Read back under the written schema: an empty selection leaves no files to infer it from.
    return spark.read.schema(table.schema).parquet(path)


class LogisticRun:
    """The batched search of every category and mode (or fits with fixed parameters)."""

    def __init__(self, spark: SparkSession, data_dir: str, categories: tuple[str, ...] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._categories = None if categories is None else tuple(sorted(categories))
        key = (spark.sparkContext.applicationId, snapshot(spark, data_dir), self._categories)
        with _LOCK:
            self._entry = _CACHE.setdefault(key, {"prepared": None, "fits": {}, "lock": threading.RLock()})

    def prepared(self) -> Prepared:
        """Packed training rows, test rows and what was learned from the training rows."""
        with self._entry["lock"]:
            if self._entry["prepared"] is None:
                self._entry["prepared"] = _prepare_inputs(self.spark, self.data_dir, self._categories)
            return self._entry["prepared"]

    def tuned(self, modes=MODES) -> list[LR.ModeFit]:
        """Cross-validated fits of every category in ``modes``; earlier ones are reused."""
        with self._entry["lock"]:
            done = self._entry["fits"]
            missing = tuple(m for m in modes if m not in done)
            if missing:
                prep = self.prepared()
                fits = LR.search(prep.packed, prep.idf, prep.lexicon, missing)
                done |= {m: [f for f in fits if f.mode == m] for m in missing}
            return [f for m in modes for f in done[m]]

    def fixed(self, modes, reg: float, elastic_net: float) -> list[LR.ModeFit]:
        """One all-training-rows fit per category and mode at a fixed grid point."""
        prep = self.prepared()
        return LR.search(prep.packed, prep.idf, prep.lexicon, modes, [(reg, elastic_net)], num_folds=0)

    def predictions(self, modes=MODES) -> DataFrame:
        """Every test row with the prediction of its category's tuned model in each of ``modes``."""
        weights: dict[str, list[Weights]] = {}
        for fit in self.tuned(modes):
            weights.setdefault(fit.category, []).append(model_weights(fit, self.prepared().idf[fit.category]))
        together = {c: Weights.side_by_side(parts) for c, parts in weights.items()}
        scored = with_margins(self.prepared().test, together)
        names = F.array(*[F.lit(m) for m in modes])
        pairs = scored.select("*", F.explode(F.arrays_zip(names.alias("mode"), "margins")).alias("m"))
        probability = 0.5 * (1.0 + F.tanh(0.5 * F.col("m.margins")))
        return pairs.select(
            "review_id", "category", "m.mode", "label", probability.alias("probability"),
            (probability > 0.5).cast("double").alias("prediction"),
        )


def model_weights(fit: LR.ModeFit, idf: np.ndarray) -> Weights:
    """The tuned model of a search as weights on raw lexicon and term counts."""
    lexicon, terms = np.zeros(len(LEXICON_FEATURES)), np.zeros(NUM_BUCKETS)
    if fit.mode != "TfidfOnly":
        lexicon = fit.coef[: len(LEXICON_FEATURES)]
    if fit.mode != "LexiconOnly":
        terms = fit.coef[-NUM_BUCKETS - 1 : -1] * idf
    return Weights(lexicon[:, None], terms[:, None], fit.coef[-1:])


@dataclass
class Prepared:
    packed: DataFrame  # training rows, see operators.logistic.pack_rows
    test: DataFrame  # review_id, category, label, lex, idx, val
    idf: dict[str, np.ndarray]
    lexicon: dict[str, tuple[np.ndarray, np.ndarray]]  # training mean and deviation


def _prepare_inputs(spark: SparkSession, data_dir: str, categories: tuple[str, ...] | None) -> Prepared:
    table = model_inputs(spark, data_dir, categories)
    train_rows = table.where(F.col("split") == "train")
    counts = {r["category"]: r["total_count"] for r in class_counts(train_rows).collect()}
    sizes = spark.createDataFrame(list(counts.items()), "category string, m bigint")
    idf = {c: np.zeros(NUM_BUCKETS) for c in counts}
    for r in idf_table(hashed_entries(train_rows, keep=("category",)), sizes).collect():
        idf[r["category"]][r["bucket"]] = r["idf"]
    lexicon = {}
    for r in lexicon_scaling(train_rows).collect():
        mean = np.array([r[f"{c}_mean"] for c in LEXICON_FEATURES], float)
        lexicon[r["category"]] = mean, np.array([r[f"{c}_sd"] or 0.0 for c in LEXICON_FEATURES], float)
    columns = ("review_id", "category", "label", *vector_columns())
    train = train_rows.select(*columns, "fold", F.col("class_weight").alias("w"))
    packed = materialize(LR.pack_rows(train, counts))
    return Prepared(packed, table.where(F.col("split") == "test").select(*columns), idf, lexicon)


def _frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small report frame (rows bounded by categories x models x grid) from the driver."""
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema=schema)


def tune_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold weighted F1 of every (reg, elastic-net) grid point per category and mode."""
    rows = []
    for r in LogisticRun(spark, data_dir).tuned():
        for i, ((reg, a), f1) in enumerate(zip(r.grid, r.mean_f1)):
            rows.append({"category": r.category, "mode": r.mode, "reg_param": float(reg), "elastic_net_param": float(a),
                         "mean_f1": float(f1), "is_best": i == r.best_index})
    schema = "category string, mode string, reg_param double, elastic_net_param double, mean_f1 double, is_best boolean"
    return _frame(spark, rows, schema)


def fit_logistic(spark: SparkSession, data_dir: str, modes=MODES, reg: float = 0.1, elastic_net: float = 0.0) -> DataFrame:
    """Coefficients (intercept at index -1) of one weighted fit per category and mode."""
    frames = []
    for r in LogisticRun(spark, data_dir).fixed(modes, reg, elastic_net):
        intercept, coef = r.pipeline_coefficients()
        frames.append(pd.DataFrame({
            "category": r.category, "mode": r.mode,
            "feature_index": np.arange(-1, len(coef)),
            "coefficient": np.concatenate([[intercept], coef]),
        }))
    schema = "category string, mode string, feature_index int, coefficient double"
    pdf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=[s.split()[0] for s in schema.split(", ")])
    return spark.createDataFrame(pdf, schema=schema)
