"""Clustering vectors around centroids with tables of squared differences.

Components are whole numbers and take few different values. For each dimension a task
tabulates the squared difference of every occurring value to every centroid, and a vector's
distances are the sums of the rows that its components point at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import integer_vectors as iv
from reviewlens.llm import rows

CLUSTERS = 16
ROUNDS = 3
FACTOR = 64
DIMENSION = 64
SEED = 1


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and its squared distance."""
    distances = np.zeros((len(x), len(centroids)), np.int64)
    for column, places in zip(x.T, centroids.T):
        values, at = np.unique(column, return_inverse=True)
        table = (values[:, None].astype(np.int64) - places) ** 2
        distances += table[at]
    return distances.argmin(axis=1), distances.min(axis=1)


def _place(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            cluster, distance = nearest_centroids(iv.matrix(batch.column("vec"), centroids.shape[1]), centroids)
            columns = [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimension: int = DIMENSION,
) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's ``id, cluster, distance`` (squared), and the final centroids.

    A component ``x`` counts as ``floor(FACTOR * x)``. The centroids start as the vectors that
    come first by a keyed hash of their id; a centroid without vectors stays where it is.
    Vectors that are null, have another ``dimension`` or hold null or non-finite components
    are left out. Repeated rows count as often as they occur, rows without an id are placed
    but start no centroid before others do. With fewer vectors than ``clusters`` there are
    fewer centroids; an empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows.share_package(spark)
    whole = vectors.select(F.col(id_col).alias("id"), iv.scaled(F.col(vector_col), FACTOR).alias("vec"))
    whole = whole.where(F.size("vec") == dimension)
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("id").cast("string")), 256)
    seeds = whole.orderBy(F.asc_nulls_last(order), "vec").limit(clusters).select("vec").collect()
    centroids = np.array([r["vec"] for r in seeds], np.int64).reshape(-1, dimension)
    placed = whole.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    if not seeds:
        return placed, centroids
    for _ in range(rounds):
        sent = spark.sparkContext.broadcast(centroids)

        def sums(batch: pa.RecordBatch, sent=sent) -> np.ndarray:
            x = iv.matrix(batch.column("vec"), dimension)
            return iv.grouped_sums(x, nearest_centroids(x, sent.value)[0], len(sent.value))

        centroids = iv.floor_means(iv.total(whole, sums).reshape(-1, dimension + 1), centroids)
    sent = spark.sparkContext.broadcast(centroids)
    return whole.mapInArrow(lambda batches: _place(batches, sent.value), placed.schema), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster and how tight the clusters are."""
    placed, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    placed = rows.cut(placed, "id")
    spread = {r["cluster"]: r["sum"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    # One row for each centroid.
    about = [(i, spread.get(i, 0), sum(spread.values()), iv.joined(c)) for i, c in enumerate(centroids)]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, components string")
    return placed.join(F.broadcast(table), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("components", 256).alias("centroid_sha256"),
    )
