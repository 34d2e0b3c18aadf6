"""Approximate profiles against exact computations of the same quantities."""

from __future__ import annotations

from pyspark.sql import functions as F

from reviewlens.functions.text import word_tokens
from reviewlens.plans import inputs, profiles


def test_distinct_reviewers_within_bound(spark, sf001):
    got = {r["category"]: r for r in profiles.approx_distinct_reviewers(spark, sf001).collect()}
    exact = inputs.valid_reviews(spark, sf001, "reviewer_id").groupBy("category").agg(
        F.count("*").alias("n"), F.countDistinct("reviewer_id").alias("d")).collect()
    for r in exact:
        g = got[r["category"]]
        assert g["review_count"] == r["n"]
        assert abs(g["reviewer_estimate"] - r["d"]) <= max(2, 0.05 * r["d"])


def test_quantiles_are_occurring_values_near_target_rank(spark, sf001):
    scored = inputs.scored_reviews(spark, sf001).select("category", "sentiment_score", "word_count").collect()
    by_cat: dict[str, list] = {}
    for r in scored:
        by_cat.setdefault(r["category"], []).append(r)
    for row in profiles.approx_score_quantiles(spark, sf001).collect():
        rows = by_cat[row["category"]]
        n = len(rows)
        assert row["review_count"] == n
        for col, prefix in (("sentiment_score", "score"), ("word_count", "words")):
            values = sorted(r[col] for r in rows)
            got = [row[f"{prefix}_p{q}"] for q in (50, 90, 99)]
            assert got == sorted(got)
            for q, v in zip((0.5, 0.9, 0.99), got):
                lo = values.index(v)
                hi = len(values) - values[::-1].index(v)
                assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_tokens_thresholds(spark, sf001):
    got = {(r["category"], r["token"]): r for r in profiles.approx_frequent_tokens(spark, sf001).collect()}
    toks = inputs.valid_reviews(spark, sf001).select("category", F.explode(word_tokens(F.col("text"))).alias("token"))
    counts = toks.groupBy("category", "token").count()
    totals = {r["category"]: r["n"] for r in toks.groupBy("category").agg(F.count("*").alias("n")).collect()}
    for r in counts.collect():
        n = totals[r["category"]]
        key = (r["category"], r["token"])
        if r["count"] >= 0.01 * n:
            assert key in got and abs(got[key]["estimate"] - r["count"]) <= 0.001 * n
            assert got[key]["token_total"] == n
        if r["count"] < 0.009 * n:
            assert key not in got
