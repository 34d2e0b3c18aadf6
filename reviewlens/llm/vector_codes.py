"""Compressing vectors to a few bytes: one codebook entry for each part of a vector.

The codebooks are found by Lloyd's rounds that look only at what can have changed. A part
whose entry did not move in the last round still has its exact distance to it, and to every
other entry that stayed; it is compared with the moved entries alone. The other parts are
compared with the whole codebook. Of equally near entries the first one is taken, so the
result is that of complete rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import integer_vectors as iv
from reviewlens.llm import rows

PARTS = 4
ENTRIES = 256
ROUNDS = 4
FACTOR = 1024
# Vectors whose distances to a codebook are held at a time.
TILE = 4096


@dataclass
class Codebooks:
    entries: np.ndarray  # (parts, entries, components of a part)
    moved: np.ndarray  # (parts, entries): whether the last round changed it


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, exact: all terms are whole numbers that a double can hold."""
    x, entries = x.astype(float), entries.astype(float)
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(axis=1)


def nearest(x: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray, moved: np.ndarray) -> None:
    """Bring ``code`` and ``distance`` of one part of some vectors up to date."""
    changed = np.flatnonzero(moved)
    whole = (code < 0) | moved[code]
    for low in range(0, len(x), TILE):
        tile = slice(low, low + TILE)
        again = low + np.flatnonzero(whole[tile])
        if len(again):
            every = _distances(x[again], entries)
            code[again] = every.argmin(axis=1)
            distance[again] = every.min(axis=1)
        rest = low + np.flatnonzero(~whole[tile])
        if len(rest) and len(changed):
            some = _distances(x[rest], entries[changed])
            found, least = changed[some.argmin(axis=1)], some.min(axis=1)
            wins = (least < distance[rest]) | ((least == distance[rest]) & (found < code[rest]))
            code[rest[wins]], distance[rest[wins]] = found[wins], least[wins]


def _assign(batches: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.entries.shape
    for batch in batches:
        if not batch.num_rows:
            continue
        x = iv.matrix(batch.column("vec"), parts * width)
        codes = iv.matrix(batch.column("codes"), parts).copy()
        distances = iv.matrix(batch.column("distances"), parts).copy()
        for p in range(parts):
            part = x[:, p * width : (p + 1) * width]
            nearest(part, codes[:, p], distances[:, p], books.entries[p], books.moved[p])
        borders = np.arange(0, codes.size + 1, parts, dtype=np.int32)
        new = {
            "codes": pa.ListArray.from_arrays(borders, pa.array(codes.ravel())),
            "distances": pa.ListArray.from_arrays(borders, pa.array(distances.ravel())),
        }
        yield pa.RecordBatch.from_arrays([new.get(n, batch.column(n)) for n in batch.schema.names], batch.schema.names)


def _part_sums(batch: pa.RecordBatch, parts: int, entries: int, width: int) -> np.ndarray:
    x, codes = iv.matrix(batch.column("vec"), parts * width), iv.matrix(batch.column("codes"), parts)
    return np.stack(
        [iv.grouped_sums(x[:, p * width : (p + 1) * width], codes[:, p], entries) for p in range(parts)]
    )


def encode_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, ``id, label, codes, distances``, and the final codebooks.

    A component ``x`` counts as ``floor(FACTOR * x)``. Each codebook starts as its part of the
    vectors with the smallest ids (rows without an id last) and has fewer entries if there
    are fewer vectors. Vectors that are null or hold null or non-finite components are left
    out; so are those whose length is not that of the first, which ``parts`` must divide.
    Repeated rows count as often as they occur. An empty table gives an empty result and no
    entries; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows.share_package(spark)
    whole = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), iv.scaled(F.col(vector_col), FACTOR).alias("vec")
    ).where("size(vec) > 0")
    first = whole.orderBy(F.asc_nulls_last("id"), "vec").limit(1).select(F.size("vec")).first()
    dimension = first[0] if first else parts
    if dimension % parts:
        raise ValueError(f"vectors of {dimension} components cannot be cut into {parts} equal parts")
    whole = whole.where(F.size("vec") == dimension)
    seeds = whole.orderBy(F.asc_nulls_last("id"), "vec").limit(entries).select("vec").collect()
    start = np.array([r["vec"] for r in seeds], np.int64).reshape(len(seeds), parts, dimension // parts).swapaxes(0, 1)
    unknown = F.array_repeat(F.lit(-1), parts).alias("codes"), F.array_repeat(F.lit(0.0), parts).alias("distances")
    state = whole.select("*", *unknown)
    if not seeds:
        return state.drop("vec"), start
    books = Codebooks(start, np.ones(start.shape[:2], bool))
    earlier = None
    for number in range(rounds + 1):
        sent = spark.sparkContext.broadcast(books)
        assigned = state.mapInArrow(lambda batches, sent=sent: _assign(batches, sent.value), state.schema)
        # Each round's table takes the place of the one before.
        tables = rows.Scratch(spark, "vector_codes")
        state = tables.write(assigned if number < rounds else assigned.drop("vec"), "state")
        if earlier:
            earlier.clear()
        earlier = tables
        if number < rounds:
            shape = books.entries.shape
            sums = iv.total(state, lambda batch: _part_sums(batch, *shape)).reshape(-1, shape[2] + 1)
            means = iv.floor_means(sums, books.entries.reshape(-1, shape[2])).reshape(shape)
            books = Codebooks(means, (means != books.entries).any(axis=2))
    return state, books.entries


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as four bytes, with what the compression loses."""
    codes, books = encode_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    error = F.aggregate("distances", F.lit(0.0), lambda sum_, d: sum_ + d).cast("long")
    text = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    coded = codes.select(F.col("id").alias("vec_id"), "label", text.alias("code"), error.alias("error"))
    losses = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(rows.small_side(losses), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(iv.joined(books)), 256).alias("codebooks_sha256")
    )
