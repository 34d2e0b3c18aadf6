"""Merging landed versions, explaining predictions, and models learned on other categories."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import ingest, naive_bayes, pooled_models
from tests.conftest import assert_same, duck


def test_merged_reviews_match_sql(spark, sf001, tmp_path):
    merged = ingest.merge_review_feed_to(spark, sf001, str(tmp_path / "merged"))
    assert_same(merged, duck(sf001), ingest.MERGE_REVIEW_FEED_SQL)


def test_the_version_that_arrived_last_stays(spark):
    # Feed lines made up for the test.
    def line(text, **other):
        return json.dumps({"rating": 5, "text": text, "reviewer_id": "u", "product_id": "p", "posted_ms": 1000} | other)

    def day(n):
        return datetime(2020, 1, n, tzinfo=timezone.utc)

    feed = spark.createDataFrame(
        [(1, "a", day(2), line("second")), (2, "a", day(3), line("")), (3, "a", day(2), line("greater id")),
         (4, "a", day(4), line("no time", posted_ms="1000")), (5, "a", day(4), line("fraction", posted_ms=1000.5)),
         (6, "b", day(1), line("elsewhere", title="t")), (7, "a", day(4), line("nobody", reviewer_id=None)),
         (8, "a", day(4), line("too late", posted_ms=2**63 - 1))],
        "line_id long, category string, received_at timestamp, line string",
    )
    posted = datetime(1970, 1, 1, 0, 0, 1, tzinfo=timezone.utc)
    reviews = spark.createDataFrame(
        [(9, "a", 1.0, None, "first", "u", "p", posted, day(2)), (10, "a", None, None, "invalid", "u", "p", posted, day(9))],
        "review_id long, category string, rating double, title string, text string, reviewer_id string,"
        "product_id string, posted_at timestamp, ingested_at timestamp",
    )
    stored, landed = ingest.stored_versions(reviews), ingest.landed_versions(feed)
    once = ingest.merge_versions(stored, landed)
    kept = {(r["category"], r["title"], r["text"], r["source"], r["source_id"]) for r in once.collect()}
    assert kept == {("a", "", "greater id", "feed", 3), ("b", "t", "elsewhere", "feed", 6)}
    assert sorted(ingest.merge_versions(once, landed).collect()) == sorted(once.collect())
    assert ingest.merge_versions(stored, landed.limit(0)).first()["text"] == "first"


def test_own_models_equal_the_tuned_ones_and_sets_add_up(spark, sf001):
    rows = {(r["category"], r["training_set"]): r for r in pooled_models.pooled_model_evaluation(spark, sf001).collect()}
    own = naive_bayes.naive_bayes_tfidf(spark, sf001).collect()
    assert len(rows) == 3 * len(own)
    for r in own:
        mine, pooled, others = (rows[r["category"], s] for s in ("own", "pooled", "others"))
        assert [mine[c] for c in ("smoothing", "tn", "fp", "fn", "tp")] == [r[c] for c in ("smoothing", "tn", "fp", "fn", "tp")]
        assert mine["f1"] == pytest.approx(r["f1"]) and mine["accuracy"] == pytest.approx(r["accuracy"])
        assert mine["training_rows"] + others["training_rows"] == pooled["training_rows"]
        assert len({x["tn"] + x["fp"] for x in (mine, pooled, others)}) == 1


def test_others_learn_nothing_from_the_category_itself(spark, sf001):
    # Relabelled as a category of its own, the rest of the reviews must give the same model.
    terms = pooled_models.term_table(pooled_models.term_base(spark, sf001))
    name = terms.select(F.min("category")).first()[0]
    rest = F.when((F.col("category") != name) & (F.col("split") == "train"), F.lit(name)).otherwise(F.lit("unused"))
    moved = terms.where(F.col("category") != name).withColumn("category", rest).unionByName(
        terms.where((F.col("category") == name) & (F.col("split") == "test")))
    want = naive_bayes.run_naive_bayes(moved.where(F.col("category") == name))
    counts = naive_bayes.evaluate_predictions(want.predictions, ["category"]).first()
    got = pooled_models.evaluate_training_sets(terms).where((F.col("category") == name) & (F.col("training_set") == "others")).first()
    assert [got[c] for c in ("tn", "fp", "fn", "tp")] == [counts[c] for c in ("tn", "fp", "fn", "tp")]
    assert got["smoothing"] == want.best.first()["smoothing"]


def test_a_set_of_one_label_is_an_error(spark):
    one = pooled_models.TermSums.none()
    one.rows[:] = 3, 0
    with pytest.raises(ValueError, match="one label only"):
        pooled_models.training_sets({"a": one}, ["a", "b"])
