"""Lexicon scoring on worked examples, with either way of looking words up."""

from __future__ import annotations

import pytest

from reviewlens.operators.scoring import LITERAL_WORDS, score_reviews

REVIEWS = [
    (1, "good bad good awful table"),
    (2, "GOOD! not good-bad"),  # the hyphen goes: goodbad is unknown
    (3, "1234 ???"),
    (4, "plain plain"),
    (5, "word " * 20_000 + "awful"),
]
LEXICON = [("good", 3), ("bad", -3), ("awful", -5), ("plain", 0), ("no way", -2)]
# review_id: score, words, positive hits, negative hits
EXPECTED = {1: (-2, 5, 2, 2), 2: (3, 3, 1, 0), 3: (0, 0, 0, 0), 4: (0, 2, 0, 0), 5: (-5, 20_001, 0, 1)}


@pytest.mark.parametrize("most_words", [LITERAL_WORDS, 2], ids=["literals", "join"])
def test_scores_and_hits(spark, most_words):
    valid = spark.createDataFrame([(i, "c", 5.0, t) for i, t in REVIEWS], "review_id long, category string, rating double, text string")
    lexicon = spark.createDataFrame(LEXICON, "word string, score int")
    rows = score_reviews(valid, lexicon, keep=("text",), most_words=most_words).collect()
    got = {r.review_id: (r.sentiment_score, r.word_count, r.positive_count, r.negative_count) for r in rows}
    assert got == EXPECTED
    assert {r.review_id: r.text for r in rows} == dict(REVIEWS)


def test_scoring_moves_no_rows(spark):
    valid = spark.createDataFrame([(1, "c", 5.0, "good")], "review_id long, category string, rating double, text string")
    scored = score_reviews(valid, spark.createDataFrame(LEXICON, "word string, score int"), keep=("text",))
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan


def test_empty_lexicon_scores_zero(spark):
    valid = spark.createDataFrame([(1, "c", 5.0, "good")], "review_id long, category string, rating double, text string")
    row = score_reviews(valid, spark.createDataFrame([], "word string, score int")).first()
    assert (row.sentiment_score, row.word_count, row.positive_count, row.negative_count) == (0, 1, 0, 0)
