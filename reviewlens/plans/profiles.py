"""Approximate per-category profiles computed in one pass with bounded state per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions.text import word_tokens
from reviewlens.plans import inputs

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000
FREQUENT_SHARE = 0.01
# Counters of the frequent-items sketch: errors stay below 0.02 % of a category's tokens.
SKETCH_ITEMS = 20_000


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews and an HLL++ estimate of distinct reviewers per category."""
    valid = inputs.valid_reviews(spark, data_dir, "reviewer_id")
    return valid.groupBy("category").agg(
        F.count("*").alias("review_count"),
        F.approx_count_distinct("reviewer_id", DISTINCT_RSD).alias("reviewer_estimate"),
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentiles of lexicon scores and token counts per category."""
    scored = inputs.scored_reviews(spark, data_dir)
    qs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    agg = scored.groupBy("category").agg(
        F.count("*").alias("review_count"),
        F.percentile_approx("sentiment_score", qs, QUANTILE_ACCURACY).alias("s"),
        F.percentile_approx("word_count", qs, QUANTILE_ACCURACY).alias("w"),
    )
    cols = [F.col(a)[i].cast("int").alias(f"{p}_p{q}") for a, p in (("s", "score"), ("w", "words"))
            for i, q in enumerate((50, 90, 99))]
    return agg.select("category", "review_count", *cols)


def approx_frequent_tokens(spark: SparkSession, data_dir: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Tokens making up at least ``share`` of a category's tokens, with estimated counts.

    One pass over the tokens with one frequent-items sketch for each category, whose size
    does not depend on the number of tokens. Every token above ``share`` is reported, and
    none below nine tenths of it.
    """
    valid = inputs.valid_reviews(spark, data_dir)
    tokens = valid.select("category", F.explode(word_tokens(F.col("text"))).alias("token"))
    most = int(1 / (share * 0.9)) + 1
    sketches = tokens.groupBy("category").agg(
        F.count("*").alias("token_total"), F.expr(f"approx_top_k(token, {most}, {SKETCH_ITEMS})").alias("top")
    )
    found = sketches.select("category", "token_total", F.explode("top").alias("t"))
    return found.where(F.col("t.count") >= F.col("token_total") * share * 0.95).select(
        "category", F.col("t.item").alias("token"), F.col("t.count").alias("estimate"), "token_total"
    )
