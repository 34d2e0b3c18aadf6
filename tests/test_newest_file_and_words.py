"""The newest metrics file of a folder, word polarity, frequent tokens and hours that close."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import profiles, reviews
from reviewlens.sources.metric_files import METRICS_COLUMNS, read_newest_metrics_csv


def test_the_csv_modified_last_is_read(spark, tmp_path):
    header = ",".join(METRICS_COLUMNS)
    for name, model, time in (("b.csv", "old", 1000), ("a.csv", "new", 2000), ("c.txt", "other", 3000), ("0.csv", "tie", 2000)):
        (tmp_path / name).write_text(f"{header}\nbooks,{model},0.5,0.5,0.5,0.5,1,1,1,1\n")
        os.utime(tmp_path / name, (time, time))
    assert [r["model_name"] for r in read_newest_metrics_csv(spark, str(tmp_path)).collect()] == ["new"]
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        read_newest_metrics_csv(spark, str(tmp_path / "empty"))


def test_word_polarity(spark, sf001):
    example = spark.createDataFrame([(10, 1)], "a long, b long")
    values = example.select(*reviews.log_odds_difference(F.col("a"), F.col("b"), 100, 50)).first()
    assert [round(v, 4) for v in values] == [1.3425, 1.5075]
    label = {r["review_id"]: r["label"] for r in reviews.label_reviews(spark, sf001).collect()}
    seen, totals = {}, Counter(label.values())
    for r in reviews.word_tokens(spark, sf001).collect():
        for token in set(r["tokens"]):
            seen.setdefault(token, Counter())[label[r["review_id"]]] += 1
    rows = reviews.word_polarity_from_ratings(spark, sf001).collect()
    assert {r["token"]: (r["positive_reviews"], r["negative_reviews"]) for r in rows} == {t: (c[1.0], c[0.0]) for t, c in seen.items()}
    scores = {r["word"]: r["score"] for r in reviews.read_lexicon(spark, sf001).collect()}
    for r in rows:
        assert r["lexicon_score"] == scores.get(r["token"])
        odds = [math.log((n + 0.5) / (totals[c] - n + 0.5)) for c, n in ((1.0, r["positive_reviews"]), (0.0, r["negative_reviews"]))]
        assert r["polarity"] == pytest.approx(odds[0] - odds[1])


def test_lexicon_drift_adds_up_to_coverage(spark, sf001):
    months = reviews.category_lexicon_drift(spark, sf001).groupBy("category").agg(F.sum("review_count"), F.sum("matched_count"))
    coverage = reviews.lexicon_coverage(spark, sf001).select("category", "review_count", "matched_count")
    assert sorted(map(tuple, months.collect())) == sorted(map(tuple, coverage.collect()))


def test_frequent_tokens_with_a_small_sketch(spark, sf001, monkeypatch):
    monkeypatch.setattr(profiles, "SKETCH_ITEMS", 4096)
    exact = {}
    category = {r["review_id"]: r["category"] for r in reviews.validate_reviews(spark, sf001).select("review_id", "category").collect()}
    for r in reviews.word_tokens(spark, sf001).collect():
        exact.setdefault(category[r["review_id"]], Counter()).update(r["tokens"])
    got = {(r["category"], r["token"]): r for r in profiles.approx_frequent_tokens(spark, sf001).collect()}
    for c, counts in exact.items():
        total = sum(counts.values())
        assert {t for t, n in counts.items() if n >= 0.01 * total} <= {t for k, t in got if k == c}
        for t, n in counts.items():
            if (c, t) in got:
                assert n >= 0.009 * total and abs(got[c, t]["estimate"] - n) <= 0.001 * total and got[c, t]["token_total"] == total
