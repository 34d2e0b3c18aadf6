"""Shared inputs of the jobs: valid reviews, the lexicon, scored reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators.reviews import validate_reviews
from reviewlens.operators.scoring import score_reviews
from reviewlens.session import spread
from reviewlens.sources.lexicon import parse_lexicon
from reviewlens.sources.tables import read_reviews_table, read_table


def valid_reviews(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    """Valid reviews (sentiment columns plus ``extra``), spread over the cluster."""
    return spread(validate_reviews(read_reviews_table(spark, data_dir, *extra)))


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed lexicon, one score per word."""
    return parse_lexicon(read_table(spark, data_dir, "lexicon_lines"))


def scored_reviews(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Valid reviews with lexicon scores and labels (plus ``keep`` columns)."""
    return score_reviews(valid_reviews(spark, data_dir, *[k for k in keep if k not in ("title", "text")]),
                         lexicon(spark, data_dir), keep=keep)
