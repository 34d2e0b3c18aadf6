"""Reusable DuckDB SQL fragments for the reference queries that test the jobs.

They restate the jobs' definitions in plain SQL over the same tables (registered as
views under their table names), so tests can compare results value by value.
"""

# White space as the tokenisers define it (DuckDB's regex \s lacks the vertical tab).
WS = r"[ \t\n\x0B\f\r]"

VALID = """
valid AS (
    SELECT review_id, category, rating, text, coalesce(title, '') AS title
    FROM reviews
    WHERE rating IS NOT NULL AND text IS NOT NULL AND length(text) > 0
)"""

# NaN test by text: DuckDB folds isnan() to false after an IS NOT NULL filter on a Parquet column.
IS_NAN = "(CAST(rating AS VARCHAR) = 'nan')"

LABEL = "CASE WHEN (CAST(rating AS VARCHAR) = 'nan') THEN 0.0::DOUBLE WHEN rating >= 4 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END"

WORD_TOKENS = (
    r"regexp_extract_all(regexp_replace(lower(text), '[^a-zA-Z \t\n\x0B\f\r]', '', 'g'), '[a-zA-Z]+')"
)

LEX = r"""
lex_fields AS (
    SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM lexicon_lines
),
lex AS (
    SELECT f[1] AS word, CAST(arg_max(CAST(f[2] AS INTEGER), line_no) AS INTEGER) AS score
    FROM lex_fields WHERE len(f) = 2 GROUP BY f[1]
)"""

SCORED = f"""
{VALID},
{LEX},
toks AS (SELECT review_id, category, rating, {WORD_TOKENS} AS tokens FROM valid),
hits AS (
    SELECT e.review_id, sum(lex.score) AS s,
           count(*) FILTER (WHERE lex.score > 0) AS p,
           count(*) FILTER (WHERE lex.score < 0) AS n
    FROM (SELECT review_id, unnest(tokens) AS word FROM toks) e JOIN lex USING (word)
    GROUP BY e.review_id
),
scored AS (
    SELECT t.review_id, t.category, t.rating,
           CAST(coalesce(h.s, 0) AS INTEGER) AS sentiment_score,
           CAST(len(t.tokens) AS INTEGER) AS word_count,
           CAST(coalesce(h.p, 0) AS INTEGER) AS positive_count,
           CAST(coalesce(h.n, 0) AS INTEGER) AS negative_count,
           {LABEL} AS label
    FROM toks t LEFT JOIN hits h USING (review_id)
)"""

# Keyed split and fold: first 8 hex digits of md5('<salt>:42:<review_id>').
SPLIT_HASH = "CAST(('0x' || left(md5('split:42:' || CAST(review_id AS VARCHAR)), 8)) AS UBIGINT)"
FOLD_HASH = "CAST(('0x' || left(md5('fold:42:' || CAST(review_id AS VARCHAR)), 8)) AS UBIGINT)"
SPLIT = f"CASE WHEN {SPLIT_HASH} % 100 >= 80 THEN 'test' ELSE 'train' END"
FOLD = f"CAST({FOLD_HASH} % 3 AS INTEGER)"
