"""Ingestion jobs over the landing feed and the scored-review store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators.duplicates import duplicate_groups
from reviewlens.operators.reviews import label_reviews, validate_reviews
from reviewlens.plans import inputs
from reviewlens.plans.sql_parts import LABEL, VALID
from reviewlens.session import job_dir, path_key
from reviewlens.sources import feed as FD
from reviewlens.sources.tables import read_table

# What makes two versions the same review.
REVIEW_KEY = ["category", "reviewer_id", "product_id", "posted_at"]


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line parsed under the fixed schema into rating, title and text."""
    return FD.parse_feed(read_table(spark, data_dir, "review_feed"))


def ingest_review_feed_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Store the feed's valid reviews in ``folder`` as a table partitioned by category.

    Re-running replaces the table. Returns the stored rows read back.
    """
    valid = FD.valid_feed_reviews(read_table(spark, data_dir, "review_feed"))
    valid.select("line_id", "category", "rating", "title", "text").write.mode("overwrite").partitionBy(
        "category"
    ).parquet(folder)
    return spark.read.parquet(folder).select("line_id", "category", "rating", "title", "text")


def ingest_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ingest_review_feed_to`` this input's folder under the shared work folder."""
    return ingest_review_feed_to(spark, data_dir, job_dir(spark, "feed_reviews", path_key(data_dir)))


def invalid_feed_lines_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Quarantine every dropped line with its raw text and first reason in ``folder``."""
    feed = read_table(spark, data_dir, "review_feed")
    dropped = feed.select("line_id", "category", "received_at", "line", FD.drop_reason(F.col("line")).alias("reason"))
    dropped.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).select("line_id", "category", "reason")


def invalid_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``invalid_feed_lines_to`` this input's quarantine folder under the shared work folder."""
    return invalid_feed_lines_to(spark, data_dir, job_dir(spark, "quarantine", path_key(data_dir)))


SCORED_COLUMNS = ["review_id", "category", "rating", "title", "text", "sentiment_score", "word_count",
                  "positive_count", "negative_count", "label"]


def score_and_store_reviews_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Validate, score and label every review; store them by category in ``folder``."""
    scored = inputs.scored_reviews(spark, data_dir, "title", "text")
    scored.select(*SCORED_COLUMNS).write.mode("overwrite").partitionBy("category").parquet(folder)
    return spark.read.parquet(folder).select(*SCORED_COLUMNS)


def score_and_store_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """``score_and_store_reviews_to`` this input's folder under the shared work folder."""
    return score_and_store_reviews_to(spark, data_dir, job_dir(spark, "scored_reviews", path_key(data_dir)))


def stored_versions(reviews: DataFrame) -> DataFrame:
    """Valid reviews as versions that a feed can replace."""
    return validate_reviews(reviews).select(
        *REVIEW_KEY, "rating", "title", "text", F.col("ingested_at").alias("arrived_at"),
        F.lit("reviews").alias("source"), F.col("review_id").alias("source_id"),
    )


def landed_versions(feed: DataFrame) -> DataFrame:
    """Valid feed lines that name their reviewer, product and time of posting."""
    fields = FD.parsed_fields(F.col("line"))
    named = feed.withColumns({c: fields[c] for c in REVIEW_KEY[1:]})
    return FD.valid_feed_reviews(named, (*REVIEW_KEY[1:], "received_at")).dropna(subset=REVIEW_KEY[1:]).select(
        *REVIEW_KEY, "rating", "title", "text", F.col("received_at").alias("arrived_at"),
        F.lit("feed").alias("source"), F.col("line_id").alias("source_id"),
    )


def merge_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Each review once, in the version that arrived last; ties go to the feed, then to the greater id.

    Merging the same lines again, or in another order, changes nothing.
    """
    rank = [F.col("arrived_at"), (F.col("source") == "feed").alias("from_feed"), F.col("source_id")]
    latest = F.max(F.struct(*rank, "source", "rating", "title", "text")).alias("v")
    values = ["rating", "title", "text", "arrived_at", "source", "source_id"]
    return stored.unionByName(landed).groupBy(*REVIEW_KEY).agg(latest).select(*REVIEW_KEY, *[f"v.{c}" for c in values])


def merge_review_feed_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Store the valid reviews merged with the landed feed in ``folder``; re-running replaces the table."""
    stored, landed = read_table(spark, data_dir, "reviews"), read_table(spark, data_dir, "review_feed")
    merged = merge_versions(stored_versions(stored), landed_versions(landed))
    merged.write.mode("overwrite").parquet(folder)
    return spark.read.schema(merged.schema).parquet(folder)


def merge_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``merge_review_feed_to`` this input's folder under the shared work folder."""
    return merge_review_feed_to(spark, data_dir, job_dir(spark, "merged_reviews", path_key(data_dir)))


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews repeating the same reviewer, product and exact text under different ids."""
    valid = label_reviews(inputs.valid_reviews(spark, data_dir, "reviewer_id", "product_id"))
    return duplicate_groups(valid)


DUPLICATE_REVIEW_GROUPS_SQL = f"""
WITH {VALID},
v AS (SELECT v.review_id, r.reviewer_id, r.product_id, v.text, {LABEL.replace('rating', 'v.rating')} AS label
      FROM valid v JOIN reviews r USING (review_id))
SELECT reviewer_id, product_id, min(review_id) AS first_review_id, count(*) AS copies,
       list_sort(list(review_id)) AS review_ids, min(label) <> max(label) AS labels_differ
FROM v GROUP BY reviewer_id, product_id, text HAVING count(*) >= 2
"""

MERGE_REVIEW_FEED_SQL = f"""
WITH {VALID},
lines AS (SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS j FROM review_feed),
fields AS (
  SELECT category, line_id, received_at,
         CASE WHEN json_type(j, '$.reviewer_id') = 'VARCHAR' THEN j->>'$.reviewer_id' END AS reviewer_id,
         CASE WHEN json_type(j, '$.product_id') = 'VARCHAR' THEN j->>'$.product_id' END AS product_id,
         CASE WHEN json_type(j, '$.posted_ms') IN ('BIGINT', 'UBIGINT')
              THEN make_timestamptz((j->>'$.posted_ms')::BIGINT * 1000) END AS posted_at,
         CASE WHEN json_type(j, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR j->>'$.rating' = 'NaN'
              THEN (j->>'$.rating')::DOUBLE END AS rating,
         CASE WHEN json_type(j, '$.title') = 'VARCHAR' THEN j->>'$.title' END AS title,
         CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS text
  FROM lines WHERE json_type(j) = 'OBJECT'),
versions AS (
  SELECT r.category, r.reviewer_id, r.product_id, r.posted_at, v.rating, v.title, v.text,
         r.ingested_at AS arrived_at, 'reviews' AS source, r.review_id AS source_id
  FROM valid v JOIN reviews r USING (review_id)
  UNION ALL
  SELECT category, reviewer_id, product_id, posted_at, rating, coalesce(title, ''), text, received_at, 'feed', line_id
  FROM fields
  WHERE rating IS NOT NULL AND length(text) > 0
    AND reviewer_id IS NOT NULL AND product_id IS NOT NULL AND posted_at IS NOT NULL)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY category, reviewer_id, product_id, posted_at
                           ORDER BY arrived_at DESC, source = 'feed' DESC, source_id DESC) = 1
"""
