"""Split, fold, class-balance, scaling and duplicate jobs against DuckDB; key invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.keys import fold_of, split_of
from reviewlens.operators.sampling import with_class_weights
from reviewlens.plans import features, ingest, sampling
from tests.conftest import assert_same, duck

CASES = [
    ("train_test_split", sampling.train_test_split, sampling.TRAIN_TEST_SPLIT_SQL),
    ("cv_folds", sampling.cv_folds, sampling.CV_FOLDS_SQL),
    ("split_summary", sampling.split_summary, sampling.SPLIT_SUMMARY_SQL),
    ("class_counts", sampling.class_counts, sampling.CLASS_COUNTS_SQL),
    ("class_weights", sampling.class_weights, sampling.CLASS_WEIGHTS_SQL),
    ("majority_baseline", sampling.majority_baseline, sampling.MAJORITY_BASELINE_SQL),
    ("confusion_matrix", sampling.confusion_matrix, sampling.CONFUSION_MATRIX_SQL),
    ("scaled_lexicon_features", features.scaled_lexicon_features, features.SCALED_LEXICON_FEATURES_SQL),
    ("duplicate_review_groups", ingest.duplicate_review_groups, ingest.DUPLICATE_REVIEW_GROUPS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_keyed_split_and_folds_of_first_ids(spark):
    df = spark.range(4).select(
        (F.expr("pmod(conv(substring(md5(concat('split:42:', cast(id as string))), 1, 8), 16, 10), 100)")).alias("h"),
        split_of(F.col("id")).alias("split"),
        fold_of(F.col("id")).alias("fold"),
    ).collect()
    assert [int(r["h"]) for r in df] == [17, 44, 7, 53]
    assert [r["fold"] for r in df] == [1, 2, 2, 0]


def test_split_does_not_depend_on_partitioning(spark, sf001):
    a = sampling.train_test_split(spark, sf001)
    b = a.repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())


def test_class_weights_balance_and_reject_one_label(spark):
    df = spark.createDataFrame([(1, "c", 1.0), (2, "c", 1.0), (3, "c", 1.0), (4, "c", 0.0)],
                               "review_id long, category string, label double")
    w = {r["review_id"]: r["class_weight"] for r in with_class_weights(df).collect()}
    assert w[4] == pytest.approx(2.0) and w[1] == pytest.approx(2 / 3)
    one = spark.createDataFrame([(1, "c", 1.0), (2, "c", 1.0)], "review_id long, category string, label double")
    with pytest.raises(Exception, match="one label only"):
        with_class_weights(one).collect()
