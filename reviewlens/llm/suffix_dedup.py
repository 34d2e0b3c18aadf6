"""Removal of long passages that repeat anywhere in the corpus, by suffix sorting.

Only text that may repeat is sorted. Every string of the given length has an anchor, its
short piece with the smallest hash, and consecutive strings with one anchor form a piece
of text. Equal strings have equal anchors, so pieces whose anchor is found nowhere else
are done. The others meet by anchor, each distinct piece once, and a two-stage suffix
sort with common prefixes of neighbours tells which of their strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import rows
from reviewlens.llm.components import whole_groups
from reviewlens.llm.suffix_arrays import repeated_starts

REPEAT_BYTES = 200
ANCHOR_BYTES = 64  # a power of two
# An anchor with more distinct pieces than this is settled string by string.
WIDE_ANCHOR = 16_384
BLOCK = 1 << 17
# Text that repeats itself at short distance is one long piece, cut into this many strings.
LONGEST_PIECE = 1024
BASE = 0x9E3779B97F4A7C15
PIECE = "start long, strings long, anchor long, print long, places long"


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the powers of the hash base and of its inverse."""
    random = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
    size = BLOCK + (1 << 12)
    powers, inverse = np.ones(size, np.uint64), np.ones(size, np.uint64)
    powers[1:], inverse[1:] = BASE, pow(BASE, -1, 1 << 64)
    return random, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all strings of ``width`` bytes, doubled up from single bytes."""
    power, size = BASE, 1
    while size < width:
        values = values[:-size] * np.uint64(power) + values[size:]
        power, size = power * power % (1 << 64), 2 * size
    return _mixed(values)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def find_pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``start, strings, anchor, print, places`` of the pieces of one block of bytes.

    A piece is ``strings`` consecutive starts of strings of ``length`` bytes that have
    equal anchors; ``print`` is a fingerprint of all its bytes. ``places`` counts where
    the anchor stands: more than one if the text repeats itself at short distance.
    """
    random, powers, inverse = _tables()
    values = random[data]
    hashes = _window_hashes(values, ANCHOR_BYTES)
    # The place in the low bits makes the first of equal anchors win.
    places = np.arange(len(hashes), dtype=np.uint64)
    low = np.uint64((1 << 18) - 1)
    least = _sliding_least((hashes & ~low) | places, length - ANCHOR_BYTES + 1)
    moved = np.cumsum(np.r_[False, np.diff(least) != 0])
    start = np.r_[0, np.flatnonzero(np.diff(least & ~low)) + 1]
    end = np.r_[start[1:], len(least)]
    if (end - start).max() > LONGEST_PIECE:
        more = [np.arange(a, b, LONGEST_PIECE) for a, b in zip(start, end) if b - a > LONGEST_PIECE]
        start = np.union1d(start, np.concatenate(more))
        end = np.r_[start[1:], len(least)]
    strings, places = end - start, moved[end - 1] - moved[start] + 1
    anchor = hashes[(least[start] & low).astype(np.int64)]
    sums = np.r_[np.uint64(0), np.cumsum(values * powers[: len(values)], dtype=np.uint64)]
    content = (sums[start + strings + length - 1] - sums[start]) * inverse[start]
    return start, strings, anchor.view(np.int64), _mixed(content).view(np.int64), places


def _pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, owner = [], []
        for row, text in enumerate(batch.column("text")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for at in range(0, len(data) - length + 1, BLOCK):
                start, *rest = find_pieces(data[at : at + BLOCK + length - 1], length)
                found.append((start + at, *rest))
                owner.append(np.full(len(start), row))
        if found:
            keys = batch.column("key").take(pa.array(np.concatenate(owner)))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays(
                [keys, *columns], names=["key", "start", "strings", "anchor", "print", "places"]
            )


def _cut_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of listed pieces, or for wide anchors a hash of each string."""
    names = ["anchor", "print", "copies", "strings", "text", "heads"]
    for batch in batches:
        made: list[tuple] = []
        for text, pieces in zip(batch.column("text"), batch.column("pieces").to_pylist()):
            data = text.as_buffer()
            for p in pieces:
                part = data[p["start"] : p["start"] + p["strings"] + length - 1]
                heads = _string_hashes(np.frombuffer(part, np.uint8), length) if p["wide"] else None
                body = None if p["wide"] else part.to_pybytes()
                made.append((p["anchor"], p["print"], p["copies"], p["strings"], body, heads))
        types = [pa.int64()] * 4 + [pa.binary(), pa.list_(pa.int64())]
        for at in range(0, len(made), 20_000):
            columns = zip(*made[at : at + 20_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    random, powers, inverse = _tables()
    sums = np.r_[np.uint64(0), np.cumsum(random[data] * powers[: len(data)], dtype=np.uint64)]
    count = len(data) - length + 1
    return _mixed((sums[length:] - sums[:count]) * inverse[:count]).view(np.int64)


def _sort_groups(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings in each piece, from whole groups of equal anchors."""
    for table, _ in whole_groups(batches, "anchor", 8192):
        strings = table.column("strings").to_numpy()
        repeated = repeated_starts(table.column("text").to_pylist(), strings, length)
        made = []
        copied = table.column("copies").to_numpy() > 1
        for row, flags in enumerate(repeated):
            edges = np.flatnonzero(np.diff(np.r_[False, flags | copied[row], False]))
            made += [(row, a, b) for a, b in edges.reshape(-1, 2).tolist()]
        if made:
            row, first, last = (pa.array(c, pa.int64()) for c in zip(*made))
            chosen = table.select(["anchor", "print"]).take(row)
            yield from chosen.append_column("first", first).append_column("last", last).to_batches()


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            data = text.as_buffer().to_pybytes()
            merged: list[list[int]] = []
            for run in sorted((r["first"], r["last"]) for r in runs or ()):
                end = run[1] + length - 1
                if merged and run[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([run[0], end])
            borders = [0, *(b for span in merged for b in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2])))
            removed.append(len(data) - len(kept[-1]))
            spans.append([{"start": a, "end": b} for a, b in merged])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, span)],
            names=["key", "kept", "n_removed", "spans"],
        )


def repeated_strings(keyed: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``key, runs``: the runs of starts, ``last`` excluded, of strings that repeat."""
    scratch = rows.Scratch(keyed.sparkSession, "repeats")
    key_type = keyed.schema["key"].dataType.simpleString()
    pieces = keyed.mapInArrow(lambda it: _pieces(it, length), f"key {key_type}, {PIECE}")
    places = pieces.groupBy("anchor").agg(F.sum("places").alias("places"))
    shared = places.where("places > 1").select("anchor")
    pieces = scratch.write(pieces.drop("places").join(shared, "anchor", "left_semi"), "pieces")

    distinct = pieces.groupBy("anchor", "print").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "start", "strings")).alias("at")
    )
    wide = distinct.groupBy("anchor").count().where(F.col("count") > WIDE_ANCHOR)
    wide = rows.cut(wide.select("anchor", F.lit(True).alias("wide")), "anchor")
    lists = (
        distinct.join(rows.small_side(wide), "anchor", "left")
        .groupBy(F.col("at.key").alias("key"))
        .agg(
            F.collect_list(
                F.struct(
                    "at.start", "at.strings", "anchor", "print", "copies", F.coalesce("wide", F.lit(False)).alias("wide")
                )
            ).alias("pieces")
        )
    )
    texts = scratch.write(
        keyed.join(lists.hint("shuffle_hash"), "key").mapInArrow(
            lambda it: _cut_texts(it, length),
            "anchor long, print long, copies long, strings long, text binary, heads array<long>",
        ),
        "texts",
    )
    found = (
        texts.where("heads is null")
        .drop("heads")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(lambda it: _sort_groups(it, length), "anchor long, print long, first long, last long")
    )
    heads = texts.where("heads is not null").select(
        "anchor", "print", "copies", F.posexplode("heads").alias("first", "head")
    )
    twice = heads.groupBy("head").agg(F.sum("copies").alias("all")).where(F.col("all") > 1)
    found_wide = heads.join(twice, "head", "left_semi").select(
        "anchor", "print", F.col("first").cast("long"), (F.col("first") + 1).cast("long").alias("last")
    )
    runs = (
        pieces.join(found.union(found_wide), ["anchor", "print"])
        .select(
            "key",
            (F.col("start") + F.col("first")).alias("first"),
            (F.col("start") + F.col("last")).alias("last"),
        )
        .groupBy("key")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )
    runs = rows.cut(runs, "key")
    scratch.clear()
    return runs


def remove_repeats(
    docs: DataFrame, length: int = REPEAT_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id, n_bytes, n_removed, spans, kept``.

    Every byte covered by a string of ``length`` bytes that also starts anywhere else, in
    the same document or another, is removed; ``spans`` are the removed runs and ``kept``
    the remaining bytes joined. Strings never cross documents. Null text counts as empty;
    repeated rows repeat each other. An empty table gives an empty result; other columns
    are ignored.
    """
    rows.share_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    keyed = docs.select(rows.row_key(id_col, text_col).alias("key"), text.alias("text"))
    runs = repeated_strings(keyed, length)
    key_type = keyed.schema["key"].dataType.simpleString()
    return (
        keyed.join(runs.hint("shuffle_hash"), "key", "left")
        .mapInArrow(
            lambda it: _remove(it, length),
            f"key {key_type}, kept binary, n_removed long, spans array<struct<start: long, end: long>>",
        )
        .select(
            F.col("key.id").alias("id"),
            (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"),
            "n_removed",
            "spans",
            "kept",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of what is left."""
    return remove_repeats(rows.documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
