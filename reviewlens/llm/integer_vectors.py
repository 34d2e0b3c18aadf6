"""Vectors with whole-number components: the same sums and distances in any order of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances of components up to this size are exact in double precision.
LARGEST = 1 << 22


def scaled(vector: Column, factor: int) -> Column:
    """Components times ``factor``, rounded down; null unless all of them are finite numbers."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(vector, lambda v: F.floor(F.lit(float(factor)) * v.cast("double")))
    fits = F.forall(whole, lambda v: F.abs(v) <= LARGEST)
    too_large = F.raise_error(F.lit(f"a component times {factor} exceeds {LARGEST}")).cast("array<int>")
    return F.when(finite, F.when(fits, whole.cast("array<int>")).otherwise(too_large))


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimension)


def grouped_sums(x: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """The number of rows of each group, then their summed components."""
    sums = [np.bincount(group, minlength=groups), *(np.bincount(group, column, groups) for column in x.T)]
    return np.stack(sums, axis=1).astype(np.int64)


def total(rows: DataFrame, sums: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """``sums`` of every batch added up, first in each task and then in a tree of tasks."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                found = sums(batch) if found is None else found + sums(batch)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.ravel().tolist()])], names=["sums"])

    parts = rows.mapInArrow(add, "sums array<long>").rdd.map(lambda row: np.array(row[0], np.int64))

    def both(a, b):
        return b if a is None else a if b is None else a + b

    depth = max(2, math.ceil(math.log(max(2, parts.getNumPartitions()), 32)))
    return parts.treeAggregate(None, both, both, depth)


def floor_means(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Each group's mean, rounded down; a group without rows keeps its place."""
    count = sums[:, :1]
    return np.where(count > 0, sums[:, 1:] // np.maximum(count, 1), before)


def joined(numbers: np.ndarray) -> str:
    return ",".join(map(str, numbers.ravel().tolist()))
