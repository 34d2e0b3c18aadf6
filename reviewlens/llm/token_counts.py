"""Token counts of whole documents under a public tokenizer.

Texts are split where the tokenizer splits them anyway, at a space that follows a
character other than white space, so a text of any length is counted in small pieces.
Pieces not seen lately are encoded in batches of bounded bytes; only lengths leave the
Arrow function.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import rows

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
BATCH_BYTES = 1 << 20
CACHED_PIECES = 300_000
# Longer pieces, such as whole texts without spaces, are counted but not remembered.
CACHED_CHARS = 64

_SAFE_SPACE = re.compile(r"(?<=\S) ")
_OTHER_SPACE = re.compile(r"\s ")


def pieces(text: str) -> list[str]:
    """Split ``text`` before each space that follows a character other than white space."""
    parts = _SAFE_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")
    return [parts[0], *[" " + part for part in parts[1:]]]


def by_bytes(texts: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Group texts into batches of at most ``limit`` bytes; a longer text is a batch of its own."""
    batch, size = [], 0
    for text in texts:
        # Outside ASCII a character has up to four bytes.
        most = len(text) if text.isascii() else 4 * len(text)
        if batch and size + most > limit:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += most
    if batch:
        yield batch


class TokenCounter:
    """Counts tokens per text, remembering the counts of recent pieces."""

    def __init__(self, lengths: Callable[[list[str]], list[int]], cached: int = CACHED_PIECES):
        self.lengths, self.cached = lengths, cached
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        split = [pieces(text) for text in texts]
        if len(self.known) > self.cached:
            self.known.clear()
        new = {piece for parts in split for piece in parts if piece not in self.known}
        for batch in by_bytes(new):
            self.known.update(zip(batch, self.lengths(batch)))
        counts = [sum(map(self.known.__getitem__, parts)) for parts in split]
        for piece in new:
            if len(piece) > CACHED_CHARS:
                del self.known[piece]
        return counts


def tokenizer_lengths(model_json: str) -> Callable[[list[str]], list[int]]:
    """Lengths under a tokenizer definition, without truncation, padding or added tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def count_tokens(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id, n_bytes, n_tokens``.

    The tokenizer's definition, a file of fixed size, is read on the driver and broadcast.
    Null text counts as empty and has no bytes or tokens; repeated rows are counted one
    by one. An empty table gives an empty result; other columns are ignored.
    """
    rows.share_package(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_lengths(model.value))
        for batch in batches:
            counts: list[int] = []
            for texts in by_bytes(batch.column("text").to_pylist()):
                counts += counter.count(texts)
            kept = batch.drop_columns(["text"])
            yield kept.append_column("n_tokens", pa.array(counts, pa.int64()))

    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")
    )
    schema = narrow.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema
    return narrow.mapInArrow(lengths, schema)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 512-token window."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(rows.documents(spark, data_dir), path)
    return counts.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
