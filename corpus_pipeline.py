"""A training-data pipeline over a documents table.

Each stage takes ``(spark, docs, data_dir)`` and returns a frame that is written and read
again as the next stage's ``docs``. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import byte_bpe, exact_dedup, language_id, ngram_join, rows, source_mixing


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Identifies every text's language: drops what has none and fills in missing labels."""
    return language_id.drop_undetermined(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text, whatever its white space."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group with similar shingle sets."""
    return ngram_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents as often as the target weights of their sources ask for."""
    return source_mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    encoded = byte_bpe.encode_documents(docs, byte_bpe.ranks_path())
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language", identify_language),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last one's result is returned as it is."""
    docs = rows.documents(spark, data_dir)
    tables = rows.Scratch(spark, "pipeline")
    for name, stage in STAGES[:-1]:
        docs = tables.write(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
