"""Review-level jobs against their DuckDB reference queries, on sf0.01 and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewlens.functions import text
from reviewlens.plans import reviews as J
from tests.conftest import assert_same, duck

CASES = [
    ("project_reviews", J.project_reviews, J.PROJECT_REVIEWS_SQL),
    ("validate_reviews", J.validate_reviews, J.VALIDATE_REVIEWS_SQL),
    ("label_reviews", J.label_reviews, J.LABEL_REVIEWS_SQL),
    ("rating_distribution", J.rating_distribution, J.RATING_DISTRIBUTION_SQL),
    ("word_tokens", J.word_tokens, J.WORD_TOKENS_SQL),
    ("clean_text", J.clean_text, J.CLEAN_TEXT_SQL),
    ("tokenize", J.tokenize, J.TOKENIZE_SQL),
    ("read_lexicon", J.read_lexicon, J.READ_LEXICON_SQL),
    ("unmatchable_lexicon_entries", J.unmatchable_lexicon_entries, J.UNMATCHABLE_LEXICON_ENTRIES_SQL),
    ("lexicon_matches", J.lexicon_matches, J.LEXICON_MATCHES_SQL),
    ("score_reviews", J.score_reviews, J.SCORE_REVIEWS_SQL),
    ("sentiment_by_category_rating", J.sentiment_by_category_rating, J.SENTIMENT_BY_CATEGORY_RATING_SQL),
    ("lexicon_coverage", J.lexicon_coverage, J.LEXICON_COVERAGE_SQL),
    ("top_lexicon_words", J.top_lexicon_words, J.TOP_LEXICON_WORDS_SQL),
    ("score_histogram", J.score_histogram, J.SCORE_HISTOGRAM_SQL),
    ("score_rating_agreement", J.score_rating_agreement, J.SCORE_RATING_AGREEMENT_SQL),
    ("score_rating_correlation", J.score_rating_correlation, J.SCORE_RATING_CORRELATION_SQL),
    ("review_length_profile", J.review_length_profile, J.REVIEW_LENGTH_PROFILE_SQL),
    ("product_sentiment_summary", J.product_sentiment_summary, J.PRODUCT_SENTIMENT_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_only_letters_deletes_what_the_pattern_does(spark):
    # Invented texts: every character below U+0250, and some that change in lower case.
    texts = ["".join(map(chr, range(0x250))), "Don't\x0bstop,\tnow\r\n2x", "Kelvin İs \U0001f600 fine", "\x00", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    plain = F.regexp_replace("text", text.NON_LETTER_PATTERN, "")
    tokens = F.regexp_extract_all(F.regexp_replace(F.lower("text"), text.NON_LETTER_PATTERN, ""), F.lit("[a-z]+"), 0)
    for got, expected in rows.select(text.only_letters(F.col("text")), plain).collect():
        assert got == expected
    for got, expected in rows.select(text.word_tokens(F.col("text")), tokens).collect():
        assert got == expected
