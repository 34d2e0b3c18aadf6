"""Byte-level BPE encoding and decoding as a tree reduction over each text.

Halves are encoded recursively. Two encoded neighbours are joined by encoding a window
around their border again, widened until it ends on both sides at a settled cut: a white
space after another character, where the split pattern always starts a new match. Tokens
outside such a window cannot depend on anything inside it. Decoding concatenates the
bytes of the halves up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm import rows

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the ranks.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LEAF_CHARS = 2048
FIRST_WINDOW = 32

_SETTLED = re.compile(r"(?<=\S)[ \t\n\x0b\f\r]")


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of base64 and number."""
    pairs = (line.split() for line in data.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class TreeBpe:
    """Encodes and decodes texts by the given ranks and split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN, leaf: int = LEAF_CHARS):
        import tiktoken

        self.leaf = leaf
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.encode_leaf: Callable[[str], list[int]] = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf:
            return self.encode_leaf(text[start:end])
        middle = (start + end) // 2
        left, right = self._encode(text, start, middle), self._encode(text, middle, end)
        a, b = self._window(text, start, middle, end)
        return (
            left[: len(left) - self._covering(reversed(left), text[a:middle])]
            + self.encode_leaf(text[a:b])
            + right[self._covering(right, text[middle:b]) :]
        )

    @staticmethod
    def _window(text: str, start: int, middle: int, end: int) -> tuple[int, int]:
        """The settled cuts nearest to ``middle`` that growing windows find on both sides."""
        a, b, width = None, None, FIRST_WINDOW
        while a is None or b is None:
            if a is None:
                low = max(start, middle - width)
                cuts = [m.start() for m in _SETTLED.finditer(text, low, middle)]
                a = cuts[-1] if cuts and cuts[-1] > start else start if low == start else None
            if b is None:
                high = min(end, middle + width)
                # From one further on: the character before a cut belongs to the right half.
                cut = _SETTLED.search(text, middle + 1, high)
                b = cut.start() if cut else end if high == end else None
            width *= 2
        return a, b

    def _covering(self, ids: Iterator[int] | Sequence[int], text: str) -> int:
        """How many of ``ids`` make up the bytes of ``text``, which ends at a token's end."""
        left, count = len(text.encode()), 0
        for i in ids:
            if not left:
                break
            left -= len(self.tokens[i])
            count += 1
        return count

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= self.leaf:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def _per_text(
    docs: DataFrame,
    ranks_path: str,
    fields: str,
    columns: Callable[[TreeBpe, list[str]], list[pa.Array]],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """``id`` and ``fields``, which ``columns`` computes from texts; ranks have a fixed size."""
    rows.share_package(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    added = T._parse_datatype_string(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = TreeBpe(parse_ranks(ranks.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                new = columns(bpe, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *new], names=["id", *added.names]
                )

    narrow = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    return narrow.mapInArrow(run, T.StructType([narrow.schema["id"], *added.fields]))


def encode_documents(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, ids``: the token ids of every whole text.

    Null text counts as empty and has no ids; repeated rows are encoded one by one. An
    empty table gives an empty result; other columns are ignored.
    """

    def ids(bpe: TreeBpe, texts: list[str]) -> list[pa.Array]:
        return [pa.array([bpe.encode(t) for t in texts], pa.list_(pa.int32()))]

    return _per_text(docs, ranks_path, "ids array<int>", ids, id_col, text_col)


def round_trip(
    docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256``: encode, decode, and digest both results.

    The ids are hashed as little-endian unsigned 32-bit integers, the decoded text as
    bytes. Nulls, repeated rows and empty tables are treated as in ``encode_documents``.
    """

    def digests(bpe: TreeBpe, texts: list[str]) -> list[pa.Array]:
        counts, encoded, decoded = [], [], []
        for text in texts:
            ids = bpe.encode(text)
            counts.append(len(ids))
            encoded.append(hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
            decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)]

    fields = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _per_text(docs, ranks_path, fields, digests, id_col, text_col)


def ranks_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def document_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Token count and digests of the encoded and decoded form of every document."""
    result = round_trip(rows.documents(spark, data_dir), ranks_path(tokenizer_dir))
    return result.withColumnRenamed("id", "doc_id")
