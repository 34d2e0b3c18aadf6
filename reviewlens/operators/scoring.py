"""Lexicon scoring of reviews.

A lexicon is small, so its words become hash sets inside the scan's own expressions: each
review is scored where it is read, without exploding its tokens, without a shuffle, and in
time proportional to its length. A lexicon beyond ``LITERAL_WORDS`` words or
``LITERAL_SCORES`` different scores is joined to the tokens instead, with the same result.
Repeats count each time; there is no negation, phrase or stem handling; reviews
without tokens or matches score zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import word_tokens
from reviewlens.operators.reviews import label_of
from reviewlens.session import maybe_broadcast

SCORE_COLUMNS = ("sentiment_score", "word_count", "positive_count", "negative_count")

# Largest lexicon that is written into the query as sets of words, one per score.
LITERAL_WORDS = 50_000
LITERAL_SCORES = 64


def with_word_tokens(valid: DataFrame) -> DataFrame:
    return valid.withColumn("tokens", word_tokens(F.col("text")))


def lexicon_matches(valid: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence that equals a lexicon word (case-sensitive).

    ``keep`` names columns of ``valid`` (such as ``category``) carried onto each match.
    """
    toks = valid.select("review_id", *keep, F.posexplode(word_tokens(F.col("text"))).alias("position", "word"))
    return toks.join(maybe_broadcast(lexicon.select("word", "score")), "word", "inner").select(
        "review_id", *keep, F.col("position").cast("int"), "word", F.col("score").cast("int")
    )


def words_by_score(lexicon: DataFrame, most_words: int = LITERAL_WORDS) -> dict[int, list[str]] | None:
    """The lexicon's words under their scores, or None if it is too large for literals.

    Words that are not a run of a-z can never equal a token and are left out.
    """
    usable = lexicon.where(F.col("word").rlike(r"\A[a-z]+\z") & F.col("score").isNotNull())
    entries = usable.select("word", "score").limit(most_words + 1).collect()
    words: dict[int, list[str]] = {}
    for word, score in entries:
        words.setdefault(score, []).append(word)
    return words if len(entries) <= most_words and len(words) <= LITERAL_SCORES else None


def matched_scores(tokens: str, words: dict[int, list[str]]) -> Column:
    """Array with the score of every token, in the column ``tokens``, that is a lexicon word."""
    if not words:
        return F.array().cast("array<int>")
    # One SQL text instead of a column object for each word; the words are plain a-z.
    listed = {score: ", ".join(f"'{word}'" for word in group) for score, group in words.items()}
    scores = " ".join(f"WHEN word IN ({group}) THEN {score}" for score, group in listed.items())
    known = f"filter({tokens}, word -> word IN ({', '.join(listed.values())}))"
    return F.expr(f"transform({known}, word -> CASE {scores} END)")


def score_reviews(
    valid: DataFrame, lexicon: DataFrame, keep: tuple[str, ...] = (), most_words: int = LITERAL_WORDS
) -> DataFrame:
    """Score valid reviews: ``sentiment_score``, ``word_count``, hit counts and ``label``.

    ``keep`` names extra columns of ``valid`` carried through unchanged.
    """
    base_cols = ["review_id", "category", "rating", *keep]
    words = words_by_score(lexicon, most_words)
    if words is None:
        scored = _joined_scores(valid, lexicon, base_cols)
    else:
        tokens = valid.select(*base_cols, word_tokens(F.col("text")).alias("_tokens"))
        hits = tokens.select(
            *base_cols, F.size("_tokens").alias("word_count"), matched_scores("_tokens", words).alias("_hits")
        )
        scored = hits.select(
            *base_cols,
            "word_count",
            F.aggregate("_hits", F.lit(0).cast("long"), lambda total, s: total + s).cast("int").alias("sentiment_score"),
            F.size(F.filter("_hits", lambda s: s > 0)).alias("positive_count"),
            F.size(F.filter("_hits", lambda s: s < 0)).alias("negative_count"),
        )
    return scored.select(*base_cols, *SCORE_COLUMNS, label_of(F.col("rating")).alias("label"))


def _joined_scores(valid: DataFrame, lexicon: DataFrame, base_cols: list[str]) -> DataFrame:
    """Scores by a join of tokens and lexicon; only ids and totals leave the token rows."""
    totals = lexicon_matches(valid, lexicon).groupBy("review_id").agg(
        F.sum("score").cast("int").alias("sentiment_score"),
        F.count_if(F.col("score") > 0).cast("int").alias("positive_count"),
        F.count_if(F.col("score") < 0).cast("int").alias("negative_count"),
    )
    counted = valid.select(*base_cols, F.size(word_tokens(F.col("text"))).alias("word_count"))
    return counted.join(totals, "review_id", "left").fillna(0, ["sentiment_score", "positive_count", "negative_count"])
