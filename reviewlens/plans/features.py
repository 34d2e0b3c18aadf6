"""Feature jobs: hashed term counts, IDF, TF-IDF, scaled lexicon features, model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import features as FT
from reviewlens.operators.sampling import class_counts
from reviewlens.plans.prepared import labelled_split, scored_split, term_vectors
from reviewlens.plans.sql_parts import SCORED, SPLIT
from reviewlens.session import materialize


def term_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, split valid reviews with ``filtered_tokens`` and hashed ``raw_features``."""
    return term_vectors(labelled_split(spark, data_dir)).drop("text")


def train_sizes(base: DataFrame) -> DataFrame:
    """``(category, m)``: training rows per category."""
    return class_counts(base.where(F.col("split") == "train")).select("category", F.col("total_count").alias("m"))


def training_idf(base: DataFrame) -> DataFrame:
    """Per-category IDF table learned from the training rows of ``base``."""
    train = base.where(F.col("split") == "train")
    return FT.idf_table(FT.hashed_entries(train, keep=("category",)), train_sizes(base))


def term_table(base: DataFrame) -> DataFrame:
    """Hashed term counts of every review as sparse vectors, written once."""
    return materialize(base.select("review_id", "category", "split", "fold", "label", "raw_features"))


def tfidf_parts(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(TF-IDF entries of every review, per-category IDF table) with IDF from training rows.

    ``terms`` is read more than once, so it should be stored (see ``term_table``). The
    entries are exploded from its vectors where they are used and never written.
    """
    idf = materialize(training_idf(terms))
    entries = FT.hashed_entries(terms, keep=("category", "split", "fold", "label"))
    return FT.tfidf_entries(entries, idf), idf


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of each review's filtered tokens per non-empty hash bucket."""
    return FT.hashed_entries(term_base(spark, data_dir)).select("review_id", "bucket", "term_count")


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and bucket, training document frequency and inverse document frequency."""
    return training_idf(term_base(spark, data_dir))


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF entries of training and test reviews, weights learned on training rows."""
    entries, _ = tfidf_parts(term_table(term_base(spark, data_dir)))
    return entries.select("review_id", "category", "split", "bucket", "value")


def scaled_base(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Scored, split reviews with the four lexicon features scaled by training statistics."""
    scored = scored_split(spark, data_dir, *keep)
    scaling = materialize(FT.lexicon_scaling(scored.where(F.col("split") == "train")))
    return FT.scaled_lexicon(scored, scaling)


def scaled_lexicon_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four lexicon features of every review, centred and scaled per category."""
    return scaled_base(spark, data_dir).select("review_id", "category", *FT.SCALED_NAMES)


def _scaled_sql() -> str:
    stats = ", ".join(
        f"avg({c}) AS {c}_m, stddev_samp({c}) AS {c}_s" for c in FT.LEXICON_FEATURES
    )
    cols = ", ".join(
        f"CASE WHEN {c}_s IS NULL OR {c}_s = 0 THEN 0.0 ELSE ({c} - {c}_m) / {c}_s END::DOUBLE AS {n}"
        for c, n in zip(FT.LEXICON_FEATURES, FT.SCALED_NAMES)
    )
    return f"""
WITH {SCORED},
st AS (SELECT category, {stats} FROM scored WHERE {SPLIT} = 'train' GROUP BY category)
SELECT review_id, category, {cols} FROM scored JOIN st USING (category)
"""


SCALED_LEXICON_FEATURES_SQL = _scaled_sql()


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero model inputs of every review in each feature mode."""
    scaled = scaled_base(spark, data_dir, "text")
    base = materialize(term_vectors(scaled).drop("text", "filtered_tokens"))
    tfidf, _ = tfidf_parts(base)
    return FT.assembled_entries(base.select("review_id", *FT.SCALED_NAMES), tfidf)


def vocabulary_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training document frequency of every filtered token per category, with its bucket."""
    train = term_base(spark, data_dir).where(F.col("split") == "train")
    vocab = (
        train.select("category", F.explode(F.array_distinct("filtered_tokens")).alias("token"))
        .groupBy("category", "token")
        .agg(F.count("*").alias("doc_freq"))
    )
    return FT.token_buckets(vocab).select("category", "token", "bucket", "doc_freq")


def hash_bucket_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash buckets shared by two or more distinct training tokens (across categories)."""
    vocab = vocabulary_document_frequency(spark, data_dir).select("token", "bucket").distinct()
    return (
        vocab.groupBy("bucket")
        .agg(F.count("*").alias("token_count"), F.sort_array(F.collect_list("token")).alias("tokens"))
        .where(F.col("token_count") >= 2)
    )
