"""Text normalisation and tokenisation.

Two tokenisers exist on purpose and must not be merged:

* ``word_tokens`` feeds lexicon scoring: lower-case first (full Unicode rules), delete
  everything but ASCII letters and white space, keep the non-empty runs of letters.
* ``clean_text`` + ``tokenize`` feed the TF-IDF features: delete first, lower-case
  after, then split at *each single* white-space character, which keeps leading and
  inner empty tokens (the empty token is a feature of its own).

Deleting instead of splitting joins neighbours: ``good,bad`` becomes ``goodbad``.
White space is the Java ``\\s`` class: space, tab, newline, vertical tab, form feed,
carriage return.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed by both tokenisers: anything but ASCII letters and white space.
NON_LETTER_PATTERN = r"[^a-zA-Z\s]"
WHITE_SPACE = " \t\n\x0b\f\r"
ASCII_NON_LETTERS = "".join(c for c in map(chr, range(128)) if not c.isalpha() and c not in WHITE_SPACE)

# Width of the hashed term-frequency vectors.
NUM_BUCKETS = 10000


def only_letters(text: Column) -> Column:
    """``text`` stripped to ASCII letters and white space.

    A pattern costs several times as much as a table of characters, so it only treats the
    texts in which other than ASCII characters are left.
    """
    plain = F.translate(text, ASCII_NON_LETTERS, "")
    is_ascii = F.octet_length(plain) == F.char_length(plain)
    return F.when(is_ascii, plain).otherwise(F.regexp_replace(plain, NON_LETTER_PATTERN, ""))


def word_tokens(text: Column) -> Column:
    """Lower-case ASCII word tokens of ``text`` for lexicon scoring."""
    spaced = F.translate(only_letters(F.lower(text)), WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def clean_text(text: Column) -> Column:
    """``text`` stripped to ASCII letters and white space, then lower-cased."""
    return F.lower(only_letters(text))


def tokenize(df: DataFrame, input_col: str = "clean_text", output_col: str = "tokens") -> DataFrame:
    """Split at every single white-space character, dropping only trailing empty tokens."""
    return Tokenizer(inputCol=input_col, outputCol=output_col).transform(df)


def remove_stop_words(
    df: DataFrame, input_col: str = "tokens", output_col: str = "filtered_tokens"
) -> DataFrame:
    """Remove the feature library's default English stop words, ignoring case."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col).transform(df)


def hash_terms(
    df: DataFrame, input_col: str = "filtered_tokens", output_col: str = "raw_features"
) -> DataFrame:
    """Count terms into ``NUM_BUCKETS`` MurmurHash3 buckets (sparse vector column)."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=NUM_BUCKETS).transform(df)


def sparse_entries(vector: Column) -> Column:
    """Array of ``struct(index, value)`` for a sparse or dense ml vector column."""
    u = F.unwrap_udt(vector)
    dense_idx = F.sequence(F.lit(0), F.size(u["values"]) - 1)
    indices = F.when(u["type"] == 0, u["indices"]).otherwise(dense_idx)
    return F.arrays_zip(indices.alias("index"), u["values"].alias("value"))
