"""Groups of valid reviews that repeat the same reviewer, product and text.

Texts are compared by their SHA-256 digest, which is taken where a review is read, so no
text is shuffled. One group of copies can be very large; only its id list, which the
report asks for, is gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["reviewer_id", "product_id"]


def duplicate_groups(valid: DataFrame) -> DataFrame:
    """One row per group of >= 2 reviews with equal reviewer, product and exact text."""
    digests = valid.select("review_id", *KEYS, "label", F.unhex(F.sha2("text", 256)).alias("digest"))
    groups = digests.groupBy(*KEYS, "digest").agg(
        F.count("*").alias("copies"),
        F.min("review_id").alias("first_review_id"),
        F.sort_array(F.collect_list("review_id")).alias("review_ids"),
        (F.min("label") != F.max("label")).alias("labels_differ"),
    )
    return groups.where(F.col("copies") >= 2).select(
        *KEYS, "first_review_id", "copies", "review_ids", "labels_differ"
    )
