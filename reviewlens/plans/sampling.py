"""Split, fold, class-balance and baseline jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.metrics import METRIC_COLUMNS, confusion_counts, with_metrics
from reviewlens.operators import sampling as S
from reviewlens.plans import inputs
from reviewlens.plans.prepared import labelled_split, scored_split
from reviewlens.plans.sql_parts import FOLD, LABEL, SCORED, SPLIT, VALID

METRIC_ROW = ["category", "model_name", *METRIC_COLUMNS, "tn", "fp", "fn", "tp"]


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed, partition-independent 80/20 split of the valid reviews."""
    return labelled_split(spark, data_dir).select("review_id", "category", "split")


TRAIN_TEST_SPLIT_SQL = f"WITH {VALID} SELECT review_id, category, {SPLIT} AS split FROM valid"


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation fold of every training review."""
    return labelled_split(spark, data_dir).where(F.col("split") == "train").select("review_id", "category", "fold")


CV_FOLDS_SQL = f"WITH {VALID} SELECT review_id, category, {FOLD} AS fold FROM valid WHERE {SPLIT} = 'train'"


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative and positive reviews per category in train, test and each training fold."""
    df = labelled_split(spark, data_dir)
    parts = F.array_compact(
        F.array(F.col("split"), F.when(F.col("split") == "train", F.concat(F.lit("fold"), F.col("fold").cast("string"))))
    )
    return (
        df.select("category", "label", F.explode(parts).alias("part"))
        .groupBy("category", "part", "label")
        .agg(F.count("*").alias("review_count"))
    )


SPLIT_SUMMARY_SQL = f"""
WITH {VALID},
l AS (SELECT category, {LABEL} AS label, {SPLIT} AS split, {FOLD} AS fold FROM valid)
SELECT category, split AS part, label, count(*) AS review_count FROM l GROUP BY ALL
UNION ALL
SELECT category, 'fold' || fold AS part, label, count(*) FROM l WHERE split = 'train' GROUP BY ALL
"""


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_split(spark, data_dir).where(F.col("split") == "train")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, negative and positive training rows per category."""
    return S.class_counts(_train(spark, data_dir))


CLASS_COUNTS_SQL = f"""
WITH {VALID},
l AS (SELECT category, {LABEL} AS label FROM valid WHERE {SPLIT} = 'train')
SELECT category, count(*) AS total_count, count(*) FILTER (WHERE label = 0) AS negative_count,
       count(*) FILTER (WHERE label = 1) AS positive_count FROM l GROUP BY category
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training review, the weight that balances both classes within its category."""
    return S.with_class_weights(_train(spark, data_dir)).select("review_id", "category", "label", "class_weight")


CLASS_WEIGHTS_SQL = f"""
WITH {VALID},
l AS (SELECT review_id, category, {LABEL} AS label FROM valid WHERE {SPLIT} = 'train'),
c AS (SELECT category, count(*) AS t, count(*) FILTER (WHERE label = 0) AS n0,
             count(*) FILTER (WHERE label = 1) AS n1 FROM l GROUP BY category)
SELECT review_id, category, label,
       CASE WHEN label = 0 THEN t / (2.0 * n0) ELSE t / (2.0 * n1) END::DOUBLE AS class_weight
FROM l JOIN c USING (category)
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed seeded 80/20 ``randomSplit`` of the valid reviews (depends on partitioning)."""
    valid = inputs.valid_reviews(spark, data_dir).select("review_id", "category")
    return S.random_split(valid).select("review_id", "category", "split")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of always predicting the positive label, per category."""
    test = labelled_split(spark, data_dir).where(F.col("split") == "test")
    counts = test.groupBy("category").agg(*confusion_counts(F.col("label"), F.lit(1.0)))
    return with_metrics(counts.withColumn("model_name", F.lit("AlwaysPositive"))).select(*METRIC_ROW)


_METRICS_FROM_X = """
m AS (
    SELECT *, tn + fp + fn + tp AS n_, tn + fp AS s0, fn + tp AS s1,
           coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tp / nullif(tp + fp, 0), 0) AS p1,
           coalesce(tn / nullif(tn + fp, 0), 0) AS r0, coalesce(tp / nullif(fn + tp, 0), 0) AS r1
    FROM x
),
mm AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1_
    FROM m
)"""

MAJORITY_BASELINE_SQL = f"""
WITH {VALID},
t AS (SELECT category, {LABEL} AS label FROM valid WHERE {SPLIT} = 'test'),
x AS (SELECT category, 0::BIGINT AS tn, count(*) FILTER (WHERE label = 0) AS fp, 0::BIGINT AS fn,
             count(*) FILTER (WHERE label = 1) AS tp FROM t GROUP BY category),
{_METRICS_FROM_X}
SELECT category, 'AlwaysPositive' AS model_name, (tn + tp) / n_::DOUBLE AS accuracy,
       (s0 * f0 + s1 * f1_) / n_::DOUBLE AS f1, (s0 * p0 + s1 * p1) / n_::DOUBLE AS weighted_precision,
       (s0 * r0 + s1 * r1) / n_::DOUBLE AS weighted_recall, tn, fp, fn, tp
FROM mm
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the lexicon-sign rule (score > 0 means positive) on test reviews."""
    test = scored_split(spark, data_dir).where(F.col("split") == "test")
    pred = F.when(F.col("sentiment_score") > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return test.groupBy("category").agg(*confusion_counts(F.col("label"), pred))


CONFUSION_MATRIX_SQL = f"""
WITH {SCORED},
t AS (SELECT category, label, CASE WHEN sentiment_score > 0 THEN 1.0 ELSE 0.0 END AS p
      FROM scored WHERE {SPLIT} = 'test')
SELECT category, count(*) FILTER (WHERE label = 0 AND p = 0) AS tn, count(*) FILTER (WHERE label = 0 AND p = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND p = 0) AS fn, count(*) FILTER (WHERE label = 1 AND p = 1) AS tp
FROM t GROUP BY category
"""


