"""Reports over stored results against DuckDB, plus the published metric checks."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.functions.metrics import class_recalls, metric_columns
from reviewlens.plans import results as J
from tests.conftest import assert_same, duck

CASES = [
    ("classification_metrics", J.classification_metrics, J.CLASSIFICATION_METRICS_SQL),
    ("class_recall", J.class_recall, J.CLASS_RECALL_SQL),
    ("read_metrics", J.read_metrics, J.READ_METRICS_SQL),
    ("model_comparison", J.model_comparison, J.MODEL_COMPARISON_SQL),
    ("metrics_comparison_report", J.metrics_comparison_report, J.METRICS_COMPARISON_REPORT_SQL),
    ("best_model_per_category", J.best_model_per_category, J.BEST_MODEL_PER_CATEGORY_SQL),
    ("feature_set_gain", J.feature_set_gain, J.FEATURE_SET_GAIN_SQL),
    ("metric_trend", J.metric_trend, J.METRIC_TREND_SQL),
    ("write_metrics", J.write_metrics, J.WRITE_METRICS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


# Published confusion counts and the metrics printed beside them (accuracy, F1,
# precision, recall, class 0 recall, class 1 recall), to four decimals.
PUBLISHED = [
    ((27970, 11973, 25216, 75018), (0.7347, 0.7442, 0.7665, 0.7347, 0.7002, 0.7484)),
    ((33757, 6186, 14356, 85878), (0.8535, 0.8571, 0.8669, 0.8535, 0.8451, 0.8568)),
    ((33902, 6041, 14387, 85847), (0.8543, 0.8580, 0.8681, 0.8543, 0.8488, 0.8565)),
    ((31996, 7947, 15059, 85175), (0.8359, 0.8396, 0.8478, 0.8359, 0.8010, 0.8498)),
    ((2006, 1393, 2457, 24410), (0.8728, 0.8801, 0.8903, 0.8728, 0.5902, 0.9085)),
    ((2730, 669, 1739, 25128), (0.9204, 0.9250, 0.9333, 0.9204, 0.8032, 0.9353)),
    ((2779, 620, 1772, 25095), (0.9210, 0.9258, 0.9349, 0.9210, 0.8176, 0.9340)),
    ((2762, 637, 2574, 24293), (0.8939, 0.9037, 0.9231, 0.8939, 0.8126, 0.9042)),
    # A class never predicted, and a test set with one class only.
    ((0, 1, 0, 2), (0.6667, 0.5333, 0.4444, 0.6667, 0.0, 1.0)),
    ((0, 0, 1, 1), (0.5, None, None, 0.5, None, 0.5)),
]


def test_published_metrics(spark):
    df = spark.createDataFrame([c for c, _ in PUBLISHED], "tn long, fp long, fn long, tp long")
    cols = metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    rec = class_recalls(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    out = df.select(*[cols[k] for k in ("accuracy", "f1", "weighted_precision", "weighted_recall")],
                    rec["class0_recall"], rec["class1_recall"]).collect()
    for row, (_, want) in zip(out, PUBLISHED):
        for got, exp in zip(row, want):
            if exp is None:
                continue
            assert round(got, 4) == pytest.approx(exp, abs=1e-4)
    assert out[-1][4] is None


def test_write_metrics_leaves_one_csv(spark, sf001, tmp_path):
    folder = str(tmp_path / "metrics")
    os.makedirs(folder)
    open(os.path.join(folder, "old.csv"), "w").write("stale\n")
    first = J.write_metrics_to(spark, sf001, folder).count()
    again = J.write_metrics_to(spark, sf001, folder).count()
    assert first == again > 0
    assert len(glob.glob(os.path.join(folder, "*.csv"))) == 1
    header = open(glob.glob(os.path.join(folder, "*.csv"))[0]).readline().strip()
    assert header == "category,model_name,accuracy,f1,weighted_precision,weighted_recall,tn,fp,fn,tp"
