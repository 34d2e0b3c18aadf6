"""Review validation and labelling.

A review is valid when its rating is not null and its text is neither null nor
empty. White-space-only text, NaN and out-of-range ratings stay valid: there is no
trim and no range check. A missing title becomes the empty string. Copies with equal
content are all kept, each under its own ``review_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITIVE_THRESHOLD = 4.0


def project_reviews(reviews: DataFrame) -> DataFrame:
    """The columns the sentiment work uses, unchanged."""
    return reviews.select("review_id", "category", "rating", "text", "title")


def is_valid(rating: Column, text: Column) -> Column:
    return rating.isNotNull() & text.isNotNull() & (F.length(text) > 0)


def validate_reviews(reviews: DataFrame) -> DataFrame:
    """Drop rows without rating or text; default a null title to ''."""
    return reviews.where(is_valid(F.col("rating"), F.col("text"))).withColumn(
        "title", F.coalesce(F.col("title"), F.lit(""))
    )


def label_of(rating: Column, threshold: float = POSITIVE_THRESHOLD) -> Column:
    """1.0 if rating >= threshold else 0.0; NaN is not positive (Spark orders NaN above all)."""
    return F.when(~F.isnan(rating) & (rating >= threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def label_reviews(valid: DataFrame) -> DataFrame:
    """Add the binary sentiment ``label`` derived from the star rating."""
    return valid.withColumn("label", label_of(F.col("rating")))
