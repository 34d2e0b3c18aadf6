"""Binary classification metrics from the four confusion counts (label 1 positive).

With N rows, supports s0 = tn + fp and s1 = fn + tp, per-class precision, recall and
F1 are weighted by support: weighted recall always equals accuracy. Any ratio with a
zero denominator is 0 (a class never predicted has precision 0), except the class
recalls reported on their own, which are null when the class is absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METRIC_COLUMNS = ("accuracy", "f1", "weighted_precision", "weighted_recall")
COUNT_COLUMNS = ("tn", "fp", "fn", "tp")


def _ratio0(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _ratio0(2 * p * r, p + r)


def metric_columns(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """accuracy, f1, weighted_precision, weighted_recall as column expressions."""
    n = (tn + fp + fn + tp).cast("double")
    s0 = (tn + fp).cast("double")
    s1 = (fn + tp).cast("double")
    p0, p1 = _ratio0(tn, tn + fn), _ratio0(tp, tp + fp)
    r0, r1 = _ratio0(tn, s0), _ratio0(tp, s1)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    return {
        "accuracy": F.try_divide((tn + tp).cast("double"), n),
        "f1": F.try_divide(s0 * f0 + s1 * f1, n),
        "weighted_precision": F.try_divide(s0 * p0 + s1 * p1, n),
        "weighted_recall": F.try_divide(s0 * r0 + s1 * r1, n),
    }


def with_metrics(df: DataFrame) -> DataFrame:
    """Add the four metric columns to a frame holding tn, fp, fn, tp."""
    cols = metric_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    return df.withColumns(cols)


def class_recalls(tn: Column, fp: Column, fn: Column, tp: Column) -> dict[str, Column]:
    """Recall of class 0 and class 1; null where the class has no rows."""
    return {
        "class0_recall": F.try_divide(tn.cast("double"), (tn + fp).cast("double")),
        "class1_recall": F.try_divide(tp.cast("double"), (fn + tp).cast("double")),
    }


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Aggregate expressions for tn, fp, fn, tp (use inside ``agg``)."""
    return [
        F.count_if((label == 0.0) & (prediction == 0.0)).alias("tn"),
        F.count_if((label == 0.0) & (prediction == 1.0)).alias("fp"),
        F.count_if((label == 1.0) & (prediction == 0.0)).alias("fn"),
        F.count_if((label == 1.0) & (prediction == 1.0)).alias("tp"),
    ]
