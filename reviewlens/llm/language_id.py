"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language finds the longest piece of a document
that occurs in that text, again and again until the document is used up. The language
whose text needs the fewest pieces, normalised by the length of that text, wins. The
documents of an Arrow batch are cut into equal segments that walk an automaton in step.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import rows

# The labelled sample that a language is learned from: whole texts in an order given by a
# hash of their id, up to this many characters and texts. Longer texts come last, each with
# a piece of this length from its first letter on.
SAMPLE_CHARS = 32_768
SAMPLE_TEXTS = 64
SAMPLE_TEXT_CHARS = 20_000
UNDETERMINED = "und"
LETTER = r"\p{L}"
SEGMENT = 256
STEP_CHARS = 4 << 20
MAX_CODES = 256

_ASCII_LETTER = re.compile("[A-Za-z]")
_UNKNOWN, _GAP, _PAD, _LETTERS = 0, 1, 2, 3


def labelled_samples(labelled: DataFrame, id_col: str, text_col: str, lang_col: str) -> dict[str, str]:
    """Language to sample text; what the driver receives is bounded by the sample's limits."""
    order = Window.partitionBy("lang").orderBy("long", "hash", "text")
    piece = F.regexp_extract("text", rf"(?s){LETTER}.{{0,{SAMPLE_TEXT_CHARS - 1}}}", 0)
    chosen = (
        labelled.select(
            F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
        .withColumn("hash", F.xxhash64("id", "text"))
        .withColumn("long", F.length("text") > SAMPLE_TEXT_CHARS)
        .withColumn("text", F.when(F.col("long"), piece).otherwise(F.col("text")))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= SAMPLE_TEXTS)
    )
    samples: dict[str, str] = {}
    for row in sorted(chosen.collect(), key=lambda r: (r.lang, r.place)):
        known = samples.get(row.lang, "")
        samples[row.lang] = (known + " " + row.text)[:SAMPLE_CHARS]
    return samples


def automaton(codes: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``codes``, flat, for walking in step.

    An entry is the row offset of the next state plus one. Where the phrase so far cannot
    be continued the entry is negative and leads to where a new phrase begins.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes.tolist():
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in edges[at]:
            edges[at][code] = new
            at = link[at]
        if at >= 0:
            to = edges[at][code]
            if length[at] + 1 == length[to]:
                link[new] = to
            else:
                copy = len(edges)
                edges.append(dict(edges[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and edges[at].get(code) == to:
                    edges[at][code] = copy
                    at = link[at]
                link[to] = link[new] = copy
        last = new
    begin = np.zeros(width, np.int32)
    for code, to in edges[0].items():
        begin[code] = to
    table = np.tile(-(begin * width + 1), (len(edges), 1)).astype(np.int32)
    for state, out in enumerate(edges):
        for code, to in out.items():
            table[state, code] = to * width + 1
    table[:, _PAD] = np.arange(len(edges), dtype=np.int32) * width + 1
    return table.ravel()


class CrossParser:
    """Parses texts with one automaton per language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        letters = sorted({c for text in samples.values() for c in text.lower() if c.isalpha()})
        self.width = min(MAX_CODES, _LETTERS + len(letters))
        code = {c: _LETTERS + i % (MAX_CODES - _LETTERS) for i, c in enumerate(letters)}
        self.codes = np.full(0x110000, _GAP, np.uint8)
        for low, high in ((0x00AA, 0x3100), (0x3100, 0x110000)):
            self.codes[[i for i in range(low, high) if chr(i).isalpha()]] = _UNKNOWN
        for c, i in code.items():
            self.codes[ord(c)] = i
            if len(c.upper()) == 1:
                self.codes[ord(c.upper())] = i
        for c in range(ord("a"), ord("z") + 1):
            if chr(c) not in code:
                self.codes[[c, c - 32]] = _UNKNOWN
        encoded = {name: self.encode(samples[name]) for name in self.languages}
        self.tables = [automaton(encoded[name], self.width) for name in self.languages]
        self.scale = np.array([math.log2(len(encoded[name]) + 1) for name in self.languages])

    def encode(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Normalised phrase counts per character, one row per text, one column per language."""
        counts = np.array([-(-len(t) // SEGMENT) for t in texts])
        ends = np.cumsum(counts) * SEGMENT
        steps = np.full(int(ends[-1]), _PAD, np.uint8)
        for text, start in zip(texts, ends - counts * SEGMENT):
            steps[start : start + len(text)] = self.encode(text)
        steps = np.ascontiguousarray(steps.reshape(-1, SEGMENT).T)
        owner = np.repeat(np.arange(len(texts)), counts)
        result = np.empty((len(texts), len(self.tables)))
        for column, table in enumerate(self.tables):
            at = np.zeros(steps.shape[1], np.int32)
            phrases = np.ones(steps.shape[1], np.int32)
            for step in steps:
                to = table.take(at + step)
                phrases += to < 0
                at = np.abs(to) - 1
            result[:, column] = np.bincount(owner, phrases, len(texts))
        return result * self.scale / np.array([[len(t)] for t in texts])

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        entropy = self.entropies(texts)
        best = entropy.argmin(axis=1)
        least = entropy.min(axis=1)
        entropy[np.arange(len(texts)), best] = np.inf
        margin = 1 - least / entropy.min(axis=1)
        return [self.languages[i] for i in best], np.clip(margin, 0, 1).tolist()


@lru_cache(maxsize=1)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def _short_enough(texts: list[str]) -> Iterator[list[str]]:
    """Texts in groups of a few million characters."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > STEP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _has_letter(text: str | None) -> bool:
    return bool(text) and (_ASCII_LETTER.search(text) is not None or any(map(str.isalpha, text)))


def _predicted(texts: list[str | None], samples: tuple) -> tuple[list[str], list[float]]:
    """The language and score of each text."""
    names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    known = [i for i, text in enumerate(texts) if samples and _has_letter(text)]
    done = 0
    for group in _short_enough([texts[i] for i in known]):
        for name, score in zip(*_parser(samples).predict(group)):
            names[known[done]], scores[known[done]] = name, score
            done += 1
    return names, scores


def predict_languages(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One row per document: ``key, id, lang_pred, score``.

    Languages are learned from ``labelled`` only (rows without text, letters or label
    teach nothing), and only the text of ``docs`` is used to predict. ``score`` is the
    lead over the second language, from 0 to 1. Text that is null or has no letter is
    ``und`` with score 0, and so is everything if nothing was learned. Ties go to the
    first language by name; repeated rows get equal results. An empty table gives an
    empty result; other columns are ignored.
    """
    rows.share_package(docs.sparkSession)
    samples = tuple(sorted(labelled_samples(labelled, id_col, text_col, lang_col).items()))
    learned = docs.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = _predicted(batch.column("text").to_pylist(), learned.value)
            kept = batch.drop_columns(["text"])
            yield kept.append_column("lang_pred", pa.array(names, pa.string())).append_column(
                "score", pa.array(scores, pa.float64())
            )

    narrow = docs.select(
        rows.row_key(id_col, text_col).alias("key"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    schema = narrow.drop("text").select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return narrow.mapInArrow(predict, schema)


def in_held_out_fold(id_col: str = "doc_id") -> Column:
    """A quarter of the documents, by the CRC-32 of their id written as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_undetermined(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, all columns and repeated rows kept.

    Languages are learned from the documents that have a label. Those without one get the
    language predicted for their text. If no document teaches anything, those with a letter
    stay as they are.
    """
    samples = tuple(sorted(labelled_samples(docs, "doc_id", "text", "lang").items()))
    if not samples:
        return docs.where(F.col("text").rlike(LETTER))
    rows.share_package(docs.sparkSession)
    learned = docs.sparkSession.sparkContext.broadcast(samples)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = pa.array(_predicted(batch.column("text").to_pylist(), learned.value)[0], pa.string())
            place = batch.schema.get_field_index("lang")
            labelled = batch.set_column(place, "lang", pc.coalesce(batch.column("lang"), names))
            yield labelled.filter(pc.not_equal(names, UNDETERMINED))

    return docs.mapInArrow(identify, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned outside the held-out fold."""
    docs = rows.documents(spark, data_dir)
    predicted = predict_languages(docs, docs.where(~in_held_out_fold()))
    return predicted.select(
        F.col("id").alias("doc_id"), in_held_out_fold("id").alias("held_out"), "lang_pred", "score"
    )
