"""Near-duplicate embeddings by sorted projection passes.

Each pass hashes every vector to the bits of its own random projections and sorts the
vectors by the concatenated bits; close vectors tend to fall near each other. A bit says
on which side of the mean a vector lies, and the mean is that of the vectors that share
the bits before it, so that a dense cluster is divided as finely as widely spread vectors
are. The means are learned from a bounded sample. Every vector is compared with a bounded
window of neighbours, and the verified pairs of all passes are united into groups. Inside
the groups all links are then counted, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import rows
from reviewlens.llm.components import connected_components, local_components, whole_groups

SIMILARITY = 0.95
PASSES = 24
WINDOW = 512
BITS = 32
# Vectors that the means are learned from, and how many of them a mean needs at least.
SAMPLE = 16384
LEAST_SHARE = 32
# Vectors of a group that are compared with each other at a time.
TILE = 1024
SEED = 7


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """Unit vectors in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


class Order:
    """The sort keys of one pass over vectors of one length."""

    def __init__(self, sample: np.ndarray, number: int):
        dimension = sample.shape[1]
        self.projections = np.random.default_rng([SEED, dimension, number]).standard_normal((dimension, BITS))
        self.depth = max(0, int(np.log2(max(1, len(sample) / LEAST_SHARE))))
        self.means: list[np.ndarray] = []
        self._walk(sample @ self.projections, learn=True)

    def keys(self, x: np.ndarray) -> np.ndarray:
        return self._walk(x @ self.projections, learn=False)

    def _walk(self, z: np.ndarray, learn: bool) -> np.ndarray:
        key = np.zeros(len(z), np.int64)
        for level in range(BITS):
            known = min(level, self.depth)
            part = key >> (level - known)
            if learn:
                count = np.bincount(part, minlength=1 << known)
                total = np.bincount(part, z[:, level], minlength=1 << known)
                self.means.append(np.where(count > 0, total / np.maximum(count, 1), z[:, level].mean()))
            key = key << 1 | (z[:, level] > self.means[level][part])
        return key


def _learn_orders(usable: DataFrame, passes: int) -> dict[int, list[Order]]:
    """The orders of all passes, by vector length, from a reproducible sample of bounded size."""
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("size", "vec").toArrow()
    sizes = sample.column("size").to_numpy()
    orders = {}
    for size in np.unique(sizes).tolist():
        x = _matrix(sample.filter(pa.array(sizes == size)).column("vec"), size)
        orders[size] = [Order(x, number) for number in range(passes)]
    return orders


def _sort_keys(
    batches: Iterator[pa.RecordBatch], orders: dict[int, list[Order]], passes: int
) -> Iterator[pa.RecordBatch]:
    """Each vector once per pass, with its sort key in that pass."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            x = _matrix(part.column("vec"), size)
            # A length that the sample missed is rare; its own first vectors would do no better than zero means.
            known = orders.get(size) or [Order(np.zeros((1, size)), number) for number in range(passes)]
            for number, order in enumerate(known):
                yield part.append_column("order", pa.array(np.int64(number) << BITS | order.keys(x)))


def _windows(batches: Iterator[pa.RecordBatch], similarity: float, window: int) -> Iterator[pa.RecordBatch]:
    """Links between neighbours of a sorted partition, reduced to those that connect the same vectors."""
    tail: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if tail is not None:
            table = pa.concat_tables([tail, table])
        table = table.combine_chunks()
        ids, sizes = table.column("id").to_numpy(), table.column("size").to_numpy()
        group = table.column("order").to_numpy() >> BITS
        found: list[tuple[np.ndarray, np.ndarray]] = []
        borders = np.flatnonzero((np.diff(group) != 0) | (np.diff(sizes) != 0)) + 1
        for low, high in zip(np.r_[0, borders], np.r_[borders, len(ids)]):
            if high - low < 2:
                continue
            x = _matrix(table.column("vec").slice(low, high - low), int(sizes[low]))
            for start in range(0, len(x) - 1, window):
                i, j = np.nonzero(x[start : start + window] @ x[start : start + 2 * window].T >= similarity)
                near = (j > i) & (j - i <= window)
                found.append((i[near] + start + low, j[near] + start + low))
        if found:
            a, b = (np.concatenate(side) for side in zip(*found))
            label = local_components(len(ids), a, b)
            moved = label != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], names=["a", "b"])
        tail = table.slice(max(0, len(ids) - window))


def _count(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Links of each vector within its blocks; a block pairs two tiles of one group."""
    for table, borders in whole_groups(batches, "block", 4096):
        ids, sizes = table.column("id").to_numpy(), table.column("size").to_numpy()
        tile, other = table.column("tile").to_numpy(), table.column("other").to_numpy()
        links = np.zeros(len(ids), np.int64)
        for low, high in zip(borders[:-1], borders[1:]):
            x = _matrix(table.column("vec").slice(low, high - low), int(sizes[low]))
            if tile[low] == other[low]:
                links[low:high] = (x @ x.T >= similarity).sum(axis=1) - 1
                continue
            first = tile[low:high] == tile[low]
            close = x[first] @ x[~first].T >= similarity
            links[low:high][first] = close.sum(axis=1)
            links[low:high][~first] = close.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links)], names=["id", "links"])


def _count_links(usable: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``id, links``: every member of a group with its links to other members."""
    tiles = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    member = groups.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
    blocks = (
        usable.join(member, F.col("id") == F.col("node"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("block", F.xxhash64("component", F.least("tile", "other"), F.greatest("tile", "other")))
        .select("block", "id", "tile", "other", "size", "vec")
    )
    return (
        blocks.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(lambda it: _count(it, similarity), "id long, links long")
        .groupBy("id")
        .agg(F.sum("links").alias("links"))
    )


def link_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    similarity: float = SIMILARITY,
    passes: int = PASSES,
    window: int = WINDOW,
) -> DataFrame:
    """One row per input row: ``id, n_links, component_id``.

    ``n_links`` counts the other vectors of the same group with at least the given
    cosine, ``component_id`` is the smallest id reachable by links. Vectors that are null,
    empty, zero or hold null or non-finite numbers link with nothing, and neither do rows
    without an id or vectors of different length. Rows that repeat an id share one
    vector, the first in sort order. An empty table gives an empty result; other columns
    are ignored. More ``passes`` or a wider ``window`` find more of the links.
    """
    spark = vectors.sparkSession
    rows.share_package(spark)
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec"))
    finite = F.forall("vec", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.cut(
        given.where(F.col("id").isNotNull() & finite & F.exists("vec", lambda v: v != 0))
        .groupBy("id")
        .agg(F.min("vec").alias("vec"))
        .withColumn("size", F.size("vec")),
        "id",
    )
    orders = spark.sparkContext.broadcast(_learn_orders(usable, passes))
    keyed = usable.mapInArrow(
        lambda it: _sort_keys(it, orders.value, passes), usable.withColumn("order", F.lit(0).cast("long")).schema
    )
    by_key = ["size", "order", "id"]
    links = (
        keyed.repartitionByRange(*by_key)
        .sortWithinPartitions(*by_key)
        .mapInArrow(lambda it: _windows(it, similarity, window), "a long, b long")
    )
    groups = rows.cut(connected_components(links), "node")
    counts = _count_links(usable, groups, similarity).withColumnRenamed("id", "linked")
    found = groups.join(counts, F.col("node") == F.col("linked")).select("node", "component", "links")
    return given.join(found, F.col("id") == F.col("node"), "left").select(
        "id",
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the group it belongs to."""
    linked = link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return linked.select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
