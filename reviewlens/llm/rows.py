"""Row identity, lineage cuts and size-checked broadcasts shared by the corpus operators."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.session import fresh_dir, share_package, work_dir

__all__ = [
    "BROADCAST_BYTES", "Scratch", "cut", "documents", "keep_rows", "packed", "release_shuffles", "row_key",
    "share_package", "small_side",
]

# A side of a join is broadcast only if it measures at most this many bytes.
BROADCAST_BYTES = 16 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Identity of a document row: its id together with a hash of its text.

    Null ids and texts are ordinary values of the key, so no row is lost in a join.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))


def packed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(key, row)``: every column of a row inside one struct, safe from clashing names."""
    return docs.select(row_key(id_col, text_col).alias("key"), F.struct("*").alias("row"))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys.key``, each distinct key once."""
    kept = packed(docs).join(keys.select("key"), "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("row.*")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of plans that nothing refers to any more.

    Spark removes them when the plan's objects are collected on the driver, which a
    quiet driver may put off for half an hour.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def cut(df: DataFrame, *by: str) -> DataFrame:
    """Checkpoint narrow rows to the shared folder behind a shuffle on ``by``.

    The shuffle keeps the work before it from running again when the checkpoint is
    written, and later readers depend on the written copy only.
    """
    work_dir(df.sparkSession)
    stored = df.repartition(*by).checkpoint(eager=True)
    release_shuffles(df.sparkSession)
    return stored


class Scratch:
    """Compressed tables in a new folder of the shared work folder, for one run of a job."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path = spark, fresh_dir(spark, name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back."""
        df.write.parquet(f"{self.path}/{name}")
        release_shuffles(self.spark)
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def clear(self) -> None:
        """Delete the folder; its tables must not be read any more."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored or cheap frame for broadcast if its measured size allows it."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 32)).first()[0]
    return F.broadcast(df) if (size or 0) <= BROADCAST_BYTES else df
