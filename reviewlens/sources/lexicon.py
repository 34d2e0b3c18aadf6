"""Lexicon loading from raw ``word<TAB>score`` lines.

Each line is split at every tab and trailing empty fields are dropped. Lines with
exactly two fields give a word (kept exactly as written: case, spaces, hyphens and
accents included) and an integer score; other lines are skipped. A word given on
several lines takes the score of its last line. A non-integer score is an error
(ANSI cast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """``(line_no, line)`` rows -> one ``(word, score)`` row per distinct word."""
    fields = F.split(F.regexp_replace(F.col("line"), "\t+$", ""), "\t", -1)
    pairs = (
        lines.select("line_no", fields.alias("f"))
        .where(F.size("f") == 2)
        .select(
            "line_no",
            F.col("f")[0].alias("word"),
            F.col("f")[1].cast("int").alias("score"),
        )
    )
    return pairs.groupBy("word").agg(F.max_by("score", "line_no").cast("int").alias("score"))


def read_lexicon_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lexicon lines from a text file, numbered 1.. in file order."""
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", "\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


# Why a lexicon word can never equal a token (tokens are runs of a-z).
def unmatchable_entries(lexicon: DataFrame) -> DataFrame:
    """Words that are not a non-empty run of a-z, with the first applicable reason."""
    w = F.col("word")
    reason = (
        F.when(w.rlike(r"\s"), "space")
        .when(w.contains("-"), "hyphen")
        .when(w.rlike("[0-9]"), "digit")
        .when(w.rlike("[A-Z]"), "upper")
        .otherwise("other")
    )
    return lexicon.where(~w.rlike("^[a-z]+$")).select("word", "score", reason.alias("reason"))
