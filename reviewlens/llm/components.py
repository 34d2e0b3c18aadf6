"""Connected components of links, and helpers for groups inside a sorted partition."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm import rows


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the smallest node names it.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node next to it. Each step is a grouped
    minimum and a join, so a node with any number of links is spread over tasks, and the
    links never outgrow the input. Each round is cut from the one before.
    """
    pairs = rows.cut(_oriented(links), "a")
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = _oriented(large)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        pairs = rows.cut(
            _oriented(small.union(least.select("a", F.col("least").alias("b")))), "a"
        )
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = pairs.select("b").distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("b", "b")
    )


def _oriented(links: DataFrame) -> DataFrame:
    return (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest connected index of each of ``size`` items, for links in one task."""
    label = np.arange(size)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def whole_groups(
    batches: Iterator[pa.RecordBatch], key: str, least_rows: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from a partition sorted by ``key``, with their borders.

    A table has at least ``least_rows`` rows unless it is the last; ``borders`` holds the
    first row of each group and the number of rows.
    """

    def bordered(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        keys = table.column(key).to_numpy()
        return table, np.r_[0, np.flatnonzero(np.diff(keys)) + 1, len(keys)]

    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < least_rows:
            continue
        keys = batch.column(key).to_numpy()
        last = batch.num_rows - int((keys == keys[-1]).sum())
        if last == 0 and all(b.column(key)[0].as_py() == keys[-1] for b in held):
            continue
        if last:
            yield bordered([*held[:-1], batch.slice(0, last)])
            held = [batch.slice(last)]
        else:
            table, borders = bordered(held)
            yield table.slice(0, int(borders[-2])), borders[:-1]
            held = table.slice(int(borders[-2])).to_batches()
        count = sum(b.num_rows for b in held)
    if held:
        yield bordered(held)
