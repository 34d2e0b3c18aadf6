"""Review-level jobs: validation, tokens, lexicon, scores and per-category profiles.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over those tables and are used by the tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.functions.dates import utc_month
from reviewlens.operators import reviews as R
from reviewlens.operators.scoring import lexicon_matches as match_tokens
from reviewlens.plans import inputs
from reviewlens.plans.sql_parts import LABEL, LEX, SCORED, VALID, WORD_TOKENS
from reviewlens.session import maybe_broadcast
from reviewlens.sources.lexicon import unmatchable_entries
from reviewlens.sources.tables import read_reviews_table


# --- validation and labels -------------------------------------------------------------

def project_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, category, rating, text and title of every review, nulls kept."""
    return R.project_reviews(read_reviews_table(spark, data_dir))


PROJECT_REVIEWS_SQL = "SELECT review_id, category, rating, text, title FROM reviews"


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews with a rating and non-empty text; a null title becomes ''."""
    return inputs.valid_reviews(spark, data_dir).select("review_id", "category", "rating", "text", "title")


VALIDATE_REVIEWS_SQL = f"WITH {VALID} SELECT review_id, category, rating, text, title FROM valid"


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary sentiment label of every valid review: 1.0 when rating >= 4."""
    return R.label_reviews(inputs.valid_reviews(spark, data_dir)).select("review_id", "rating", "label")


LABEL_REVIEWS_SQL = f"WITH {VALID} SELECT review_id, rating, {LABEL} AS label FROM valid"


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews per category and star rating, in ascending rating order (NaN last)."""
    valid = inputs.valid_reviews(spark, data_dir)
    return (
        valid.groupBy("category", "rating")
        .agg(F.count("*").alias("review_count"))
        .orderBy("category", "rating")
    )


RATING_DISTRIBUTION_SQL = f"""
WITH {VALID}
SELECT category, rating, count(*) AS review_count FROM valid GROUP BY category, rating
ORDER BY category, rating
"""


# --- tokens --------------------------------------------------------------------------

def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case ASCII word tokens of every valid review (the scoring tokeniser)."""
    valid = inputs.valid_reviews(spark, data_dir)
    return valid.select("review_id", T.word_tokens(F.col("text")).alias("tokens"))


WORD_TOKENS_SQL = f"WITH {VALID} SELECT review_id, {WORD_TOKENS} AS tokens FROM valid"


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text reduced to ASCII letters and white space, lower-cased (the TF-IDF input)."""
    valid = inputs.valid_reviews(spark, data_dir)
    return valid.select("review_id", T.clean_text(F.col("text")).alias("clean_text"))


CLEAN_TEXT_SQL = rf"""
WITH {VALID}
SELECT review_id, lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS clean_text FROM valid
"""


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = inputs.valid_reviews(spark, data_dir)
    return valid.select("review_id", T.clean_text(F.col("text")).alias("clean_text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean text split at each white-space character; trailing empty tokens dropped."""
    return T.tokenize(_clean(spark, data_dir)).select("review_id", "tokens")


# Split at each white-space character, then drop trailing empty strings; '' stays [''].
TOKENIZE_SQL = rf"""
WITH {VALID},
c AS (SELECT review_id, lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS ct FROM valid),
s AS (SELECT review_id, ct, regexp_split_to_array(ct, '[ \t\n\x0B\f\r]') AS parts FROM c)
SELECT review_id,
       CASE WHEN ct = '' THEN ['']
            WHEN NOT regexp_matches(ct, '[a-z]') THEN []::VARCHAR[]
            ELSE parts[1:len(parts) - len(regexp_extract(ct, '[ \t\n\x0B\f\r]*$'))] END AS tokens
FROM s
"""


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens without the default English stop words (case-insensitive); '' is kept."""
    toks = T.tokenize(_clean(spark, data_dir))
    return T.remove_stop_words(toks).select("review_id", "filtered_tokens")


# --- lexicon -------------------------------------------------------------------------

def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One integer score per lexicon word; the last line of a repeated word wins."""
    return inputs.lexicon(spark, data_dir)


READ_LEXICON_SQL = f"WITH {LEX} SELECT word, score FROM lex"


def unmatchable_lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon words no token can equal, with the reason (space, hyphen, digit, upper, other)."""
    return unmatchable_entries(inputs.lexicon(spark, data_dir))


UNMATCHABLE_LEXICON_ENTRIES_SQL = rf"""
WITH {LEX}
SELECT word, score,
       CASE WHEN regexp_matches(word, '[ \t\n\x0B\f\r]') THEN 'space'
            WHEN contains(word, '-') THEN 'hyphen'
            WHEN regexp_matches(word, '[0-9]') THEN 'digit'
            WHEN regexp_matches(word, '[A-Z]') THEN 'upper'
            ELSE 'other' END AS reason
FROM lex WHERE NOT regexp_full_match(word, '[a-z]+')
"""


def lexicon_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of a valid review that is a lexicon word, with its score."""
    return match_tokens(inputs.valid_reviews(spark, data_dir), inputs.lexicon(spark, data_dir))


LEXICON_MATCHES_SQL = f"""
WITH {VALID}, {LEX},
toks AS (SELECT review_id, {WORD_TOKENS} AS tokens FROM valid),
e AS (SELECT review_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) - 1 AS pos FROM toks)
SELECT e.review_id, CAST(e.pos AS INTEGER) AS position, e.word, lex.score FROM e JOIN lex USING (word)
"""


# --- scores --------------------------------------------------------------------------

def score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score, token count, positive and negative hits and label per valid review."""
    return inputs.scored_reviews(spark, data_dir)


SCORE_REVIEWS_SQL = f"WITH {SCORED} SELECT * FROM scored"


def sentiment_by_category_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean lexicon score per category and star rating."""
    scored = inputs.scored_reviews(spark, data_dir)
    return scored.groupBy("category", "rating").agg(
        F.count("*").alias("review_count"), F.avg("sentiment_score").alias("mean_score")
    )


SENTIMENT_BY_CATEGORY_RATING_SQL = f"""
WITH {SCORED}
SELECT category, rating, count(*) AS review_count, avg(sentiment_score) AS mean_score
FROM scored GROUP BY category, rating
"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of valid reviews with at least one non-zero lexicon hit, and mean length."""
    scored = inputs.scored_reviews(spark, data_dir)
    matched = F.count_if(F.col("positive_count") + F.col("negative_count") > 0)
    return scored.groupBy("category").agg(
        F.count("*").alias("review_count"),
        matched.alias("matched_count"),
        (matched / F.count("*")).alias("coverage"),
        F.avg("word_count").alias("mean_word_count"),
    )


LEXICON_COVERAGE_SQL = f"""
WITH {SCORED}
SELECT category, count(*) AS review_count,
       count(*) FILTER (WHERE positive_count + negative_count > 0) AS matched_count,
       (count(*) FILTER (WHERE positive_count + negative_count > 0)) / count(*) AS coverage,
       avg(word_count) AS mean_word_count
FROM scored GROUP BY category
"""


def top_lexicon_words(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Per category, the ``top_n`` most frequent positive and negative lexicon words."""
    valid = inputs.valid_reviews(spark, data_dir)
    matches = match_tokens(valid, inputs.lexicon(spark, data_dir), keep=("category",))
    counts = matches.where(F.col("score") != 0).groupBy("category", "word", "score").agg(F.count("*").alias("occurrences"))
    counts = counts.withColumn("polarity", F.when(F.col("score") > 0, "positive").otherwise("negative"))
    w = Window.partitionBy("category", "polarity").orderBy(F.desc("occurrences"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top_n)
        .select("category", "polarity", F.col("rank").cast("int"), "word", "score", "occurrences")
    )


TOP_LEXICON_WORDS_SQL = f"""
WITH {VALID}, {LEX},
toks AS (SELECT review_id, category, {WORD_TOKENS} AS tokens FROM valid),
e AS (SELECT category, unnest(tokens) AS word FROM toks),
c AS (SELECT category, word, lex.score, count(*) AS occurrences FROM e JOIN lex USING (word)
      WHERE lex.score <> 0 GROUP BY category, word, lex.score),
r AS (SELECT *, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS polarity FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY category, polarity ORDER BY occurrences DESC, word ASC) AS rk FROM r)
SELECT category, polarity, CAST(rk AS INTEGER) AS rank, word, score, occurrences FROM k WHERE rk <= 10
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid reviews per category, label and lexicon score value."""
    scored = inputs.scored_reviews(spark, data_dir)
    return scored.groupBy("category", "label", "sentiment_score").agg(F.count("*").alias("review_count"))


SCORE_HISTOGRAM_SQL = f"""
WITH {SCORED}
SELECT category, label, sentiment_score, count(*) AS review_count FROM scored
GROUP BY category, label, sentiment_score
"""


def score_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the sign of the lexicon score agrees with the rating label, per category."""
    scored = inputs.scored_reviews(spark, data_dir)
    s, y = F.col("sentiment_score"), F.col("label")
    agg = scored.groupBy("category").agg(
        F.count("*").alias("review_count"),
        F.count_if((s > 0) & (y == 1.0)).alias("positive_agree"),
        F.count_if((s < 0) & (y == 0.0)).alias("negative_agree"),
        F.count_if(s == 0).alias("neutral_count"),
    )
    return agg.withColumn(
        "agreement",
        F.try_divide(
            (F.col("positive_agree") + F.col("negative_agree")).cast("double"),
            (F.col("review_count") - F.col("neutral_count")).cast("double"),
        ),
    )


SCORE_RATING_AGREEMENT_SQL = f"""
WITH {SCORED},
a AS (SELECT category, count(*) AS review_count,
             count(*) FILTER (WHERE sentiment_score > 0 AND label = 1) AS positive_agree,
             count(*) FILTER (WHERE sentiment_score < 0 AND label = 0) AS negative_agree,
             count(*) FILTER (WHERE sentiment_score = 0) AS neutral_count
      FROM scored GROUP BY category)
SELECT *, CASE WHEN review_count - neutral_count = 0 THEN NULL
               ELSE (positive_agree + negative_agree)::DOUBLE / (review_count - neutral_count) END AS agreement
FROM a
"""


def score_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of star rating and lexicon score per category (NaN ratings left out)."""
    scored = inputs.scored_reviews(spark, data_dir).where(~F.isnan("rating"))
    x, y = F.col("rating"), F.col("sentiment_score").cast("double")
    agg = scored.groupBy("category").agg(
        F.count("*").alias("pair_count"),
        F.corr(x, y).alias("r"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
    )
    ok = (F.col("pair_count") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("category", "pair_count", F.when(ok, F.col("r")).alias("correlation"))


SCORE_RATING_CORRELATION_SQL = f"""
WITH {SCORED},
a AS (SELECT category, count(*) AS pair_count, corr(rating, sentiment_score::DOUBLE) AS r,
             var_pop(rating) AS vx, var_pop(sentiment_score::DOUBLE) AS vy
      FROM scored WHERE CAST(rating AS VARCHAR) <> 'nan' GROUP BY category)
SELECT category, pair_count, CASE WHEN pair_count >= 2 AND vx > 0 AND vy > 0 THEN r END AS correlation FROM a
"""


def review_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-count profile per category and label: mean, max and reviews without tokens."""
    valid = R.label_reviews(inputs.valid_reviews(spark, data_dir))
    n = F.size(T.word_tokens(F.col("text")))
    sized = valid.select("category", "label", n.alias("n"))
    return sized.groupBy("category", "label").agg(
        F.count("*").alias("review_count"),
        F.avg("n").alias("mean_tokens"),
        F.max("n").cast("int").alias("max_tokens"),
        F.count_if(F.col("n") == 0).alias("empty_count"),
    )


REVIEW_LENGTH_PROFILE_SQL = f"""
WITH {VALID},
s AS (SELECT category, {LABEL} AS label, len({WORD_TOKENS}) AS n FROM valid)
SELECT category, label, count(*) AS review_count, avg(n) AS mean_tokens,
       CAST(max(n) AS INTEGER) AS max_tokens, count(*) FILTER (WHERE n = 0) AS empty_count
FROM s GROUP BY category, label
"""


def product_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and category: review count, mean rating, mean score, positive share.

    A hot product can hold a large share of rows; the partial aggregate folds its rows
    per partition before the shuffle, so no single task receives them all.
    """
    scored = inputs.scored_reviews(spark, data_dir, "product_id")
    rating = F.col("rating")
    return scored.groupBy("product_id", "category").agg(
        F.count("*").alias("review_count"),
        F.avg(F.when(~F.isnan(rating), rating)).alias("mean_rating"),
        F.avg("sentiment_score").alias("mean_score"),
        F.avg("label").alias("positive_share"),
    )


PRODUCT_SENTIMENT_SUMMARY_SQL = f"""
WITH {SCORED},
p AS (SELECT review_id, product_id FROM reviews)
SELECT p.product_id, s.category, count(*) AS review_count,
       avg(CASE WHEN CAST(s.rating AS VARCHAR) = 'nan' THEN NULL ELSE s.rating END) AS mean_rating,
       avg(s.sentiment_score) AS mean_score, avg(s.label) AS positive_share
FROM scored s JOIN p USING (review_id) GROUP BY p.product_id, s.category
"""


def word_polarity_from_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each token's polarity as the star ratings tell it, beside its lexicon score.

    ``polarity`` is the difference of the token's log-odds in positive and in other reviews,
    ``strength`` the same in standard errors, which is small for rare tokens. Tokens with a
    high strength and no lexicon score, or one of the other sign, are worth a look.
    """
    valid = R.label_reviews(inputs.valid_reviews(spark, data_dir))
    labels = valid.agg(F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)).first()
    tokens = valid.select("label", F.explode(F.array_distinct(T.word_tokens(F.col("text")))).alias("token"))
    counted = tokens.groupBy("token").agg(
        F.count_if(F.col("label") == 1.0).alias("positive_reviews"),
        F.count_if(F.col("label") == 0.0).alias("negative_reviews"),
    )
    polarity, strength = log_odds_difference(F.col("positive_reviews"), F.col("negative_reviews"), *labels)
    scores = inputs.lexicon(spark, data_dir).select(F.col("word").alias("token"), F.col("score").alias("lexicon_score"))
    return counted.join(maybe_broadcast(scores), "token", "left").select(
        "token", "positive_reviews", "negative_reviews", polarity.alias("polarity"), strength.alias("strength"), "lexicon_score"
    )


def log_odds_difference(a: Column, b: Column, positive: int, negative: int) -> tuple[Column, Column]:
    """Log-odds of ``a`` in ``positive`` minus those of ``b`` in ``negative``, plain and in standard errors."""
    cells = [a + 0.5, positive - a + 0.5, b + 0.5, negative - b + 0.5]
    difference = F.ln(cells[0] / cells[1]) - F.ln(cells[2] / cells[3])
    return difference, difference / F.sqrt(sum((1 / c for c in cells[1:]), 1 / cells[0]))


def category_lexicon_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon coverage and mean score by category and month of posting, in UTC.

    A coverage that falls over the months says that the lexicon ages.
    """
    scored = inputs.scored_reviews(spark, data_dir, "posted_at")
    matched = F.count_if(F.col("positive_count") + F.col("negative_count") > 0)
    monthly = scored.groupBy("category", utc_month(F.col("posted_at")).alias("month_start")).agg(
        F.count("*").alias("review_count"), matched.alias("matched_count"), F.avg("sentiment_score").alias("mean_score")
    )
    coverage = (F.col("matched_count") / F.col("review_count")).alias("coverage")
    return monthly.select("category", "month_start", "review_count", "matched_count", coverage, "mean_score")
