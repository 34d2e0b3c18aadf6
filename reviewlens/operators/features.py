"""Text and lexicon features in long (exploded) form.

Hashed term counts are kept as sparse vectors while rows are per review and become
``(review_id, bucket, value)`` entries only where a job needs them per bucket. IDF
and lexicon scaling statistics are learned per category from training rows only and
joined back by broadcast: their size is bounded by categories x buckets, never by
the number of reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import NUM_BUCKETS, hash_terms, sparse_entries
from reviewlens.session import maybe_broadcast

LEXICON_FEATURES = ("sentiment_score", "word_count", "positive_count", "negative_count")
SCALED_NAMES = ("score_scaled", "words_scaled", "positive_scaled", "negative_scaled")
MODES = ("LexiconOnly", "TfidfOnly", "Hybrid")
MODE_WIDTH = {"LexiconOnly": len(LEXICON_FEATURES), "TfidfOnly": NUM_BUCKETS, "Hybrid": len(LEXICON_FEATURES) + NUM_BUCKETS}


def hashed_entries(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(review_id, *keep, bucket, term_count)`` for every non-empty bucket of ``raw_features``."""
    return df.select("review_id", *keep, F.explode(sparse_entries(F.col("raw_features"))).alias("e")).select(
        "review_id", *keep, F.col("e.index").cast("int").alias("bucket"), F.col("e.value").alias("term_count")
    )


def bucket_grid(per_category: DataFrame) -> DataFrame:
    """Every (row of ``per_category``, bucket 0 .. NUM_BUCKETS - 1), generated per row."""
    return per_category.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(NUM_BUCKETS - 1))))


def idf_table(entries: DataFrame, train_sizes: DataFrame) -> DataFrame:
    """Per category and bucket: training document frequency and ``ln((m + 1) / (df + 1))``.

    ``entries`` are hashed entries of training rows with ``category``; ``train_sizes``
    holds ``category`` and ``m`` (training rows of the category).
    """
    doc_freq = entries.groupBy("category", "bucket").agg(F.count("*").alias("doc_freq"))
    grid = bucket_grid(train_sizes.select("category", "m"))
    table = grid.join(doc_freq, ["category", "bucket"], "left").fillna(0, ["doc_freq"])
    return table.select(
        "category",
        "bucket",
        "doc_freq",
        F.ln((F.col("m") + 1.0) / (F.col("doc_freq") + 1.0)).alias("idf"),
    )


def tfidf_entries(entries: DataFrame, idf: DataFrame) -> DataFrame:
    """Hashed entries weighted by their category's IDF: ``value = term_count * idf``."""
    weights = maybe_broadcast(idf.select("category", "bucket", "idf"))
    return entries.join(weights, ["category", "bucket"]).withColumn(
        "value", F.col("term_count") * F.col("idf")
    ).drop("idf")


def lexicon_scaling(train: DataFrame) -> DataFrame:
    """Per category: mean and sample standard deviation of the four lexicon features."""
    aggs = []
    for c in LEXICON_FEATURES:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd")]
    return train.groupBy("category").agg(*aggs)


def scaled_lexicon(df: DataFrame, scaling: DataFrame) -> DataFrame:
    """Add the four centred and scaled lexicon features; 0 where the deviation is 0 or undefined."""
    joined = df.join(maybe_broadcast(scaling), "category")
    cols = {}
    for c, name in zip(LEXICON_FEATURES, SCALED_NAMES):
        sd = F.col(f"{c}_sd")
        cols[name] = F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"{c}_mean")) / sd)
    out = joined.withColumns(cols)
    return out.drop(*[f"{c}_{s}" for c in LEXICON_FEATURES for s in ("mean", "sd")])


def assembled_entries(scaled: DataFrame, tfidf: DataFrame, modes=MODES) -> DataFrame:
    """Model input of each mode as ``(review_id, mode, feature_index, value)``, non-zero only.

    LexiconOnly holds the four scaled lexicon features at 0 .. 3, TfidfOnly bucket ``b``
    at ``b``, Hybrid the four scaled features then bucket ``b`` at ``b + 4``.
    """
    lex = scaled.select(
        "review_id",
        F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(n).alias("v")) for i, n in enumerate(SCALED_NAMES)])).alias("e"),
    ).select("review_id", F.col("e.i").alias("feature_index"), F.col("e.v").alias("value"))
    tf = tfidf.select("review_id", F.col("bucket").alias("feature_index"), "value")
    parts = []
    offset = len(LEXICON_FEATURES)
    if "LexiconOnly" in modes:
        parts.append(lex.withColumn("mode", F.lit("LexiconOnly")))
    if "TfidfOnly" in modes:
        parts.append(tf.withColumn("mode", F.lit("TfidfOnly")))
    if "Hybrid" in modes:
        parts.append(lex.withColumn("mode", F.lit("Hybrid")))
        parts.append(tf.withColumn("feature_index", F.col("feature_index") + offset).withColumn("mode", F.lit("Hybrid")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("value") != 0).select(
        "review_id", "mode", F.col("feature_index").cast("int"), "value"
    )


def token_buckets(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """Add the hash ``bucket`` of each single token (hashed as a one-token document)."""
    one = tokens.withColumn("_doc", F.array(F.col(token_col)))
    hashed = hash_terms(one, input_col="_doc", output_col="_v")
    return hashed.withColumn("bucket", F.unwrap_udt("_v")["indices"][0].cast("int")).drop("_doc", "_v")
