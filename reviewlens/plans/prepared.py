"""The labelled, scored and split review set shared by the modelling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.operators.sampling import with_fold, with_split
from reviewlens.plans import inputs


def labelled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews with ``label``, ``split`` and ``fold`` (no text features)."""
    from reviewlens.operators.reviews import label_reviews

    valid = inputs.valid_reviews(spark, data_dir).select("review_id", "category", "rating", "text")
    return with_fold(with_split(label_reviews(valid)))


def scored_split(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Scored reviews with ``split`` and ``fold``."""
    return with_fold(with_split(inputs.scored_reviews(spark, data_dir, *keep)))


def term_vectors(df: DataFrame) -> DataFrame:
    """Add ``filtered_tokens`` and hashed ``raw_features`` computed from ``text``."""
    cleaned = df.withColumn("clean_text", T.clean_text(F.col("text")))
    return T.hash_terms(T.remove_stop_words(T.tokenize(cleaned))).drop("clean_text", "tokens")
