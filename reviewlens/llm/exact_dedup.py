"""Exact duplicate removal by sorting document contents.

Documents are range-partitioned by sampled splitters over the head of their normalised
text and its digest, sorted on disk, and compared in full with their neighbour. The sort
key goes on to the row's rank within its group, so a group of any size spreads over as
many partitions as it needs. Only the runs that touch a partition's border, at most two
a partition, are matched in a second, small step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import rows

WHITE_SPACE = " \t\n\x0b\f\r"
# Characters of normalised text that the sampled splitters see; the digest settles the rest.
HEAD_CHARS = 32


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find runs of equal neighbours in a sorted partition.

    Holds the narrow columns of the partition and one text, never the texts of a run.
    """
    last, narrow, firsts = None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("norm")
        first = np.ones(batch.num_rows, bool)
        if last is not None:
            first[0] = text[0].as_buffer() != last
        if batch.num_rows > 1:
            first[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        last = pa.py_buffer(text[-1].as_buffer().to_pybytes())
        firsts.append(first)
        narrow.append(batch.drop_columns(["norm", "head"]))
    if not narrow:
        return
    first = np.concatenate(firsts)
    run = np.cumsum(first) - 1
    size = np.bincount(run)
    table = pa.Table.from_batches(narrow)
    keep = table.column("id").take(pa.array(np.flatnonzero(first)[run]))
    table = (
        table.append_column("keep_id", keep)
        .append_column("group_size", pa.array(size[run], pa.int64()))
        .append_column("first", pa.array(first))
        .append_column("edge", pa.array((run == 0) | (run == run[-1])))
    )
    yield from table.to_batches(max_chunksize=50_000)


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``key, id, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they match after removing ASCII white space; null counts as
    empty, and all empty texts form one group. Of a group, the row with the most code
    points in its original text stays, then the one with the smallest id (null ids
    last). Repeated rows are members of their group like any other, and one row stays.
    An empty table gives an empty result; other columns are ignored.
    """
    rows.share_package(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    norm = F.translate(text, WHITE_SPACE, "")
    order = [F.col("head"), F.col("text_sha256"), F.desc("points"), F.asc_nulls_last("id")]
    ordered = (
        docs.select(
            rows.row_key(id_col, text_col).alias("key"),
            F.col(id_col).alias("id"),
            F.length(text).alias("points"),
            norm.alias("norm"),
        )
        .withColumn("head", F.substring("norm", 1, HEAD_CHARS))
        .withColumn("text_sha256", F.sha2("norm", 256))
        .withColumn("norm", F.col("norm").cast("binary"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    kept = ordered.drop("norm", "head")
    schema = kept.select(
        "*",
        F.col("id").alias("keep_id"),
        F.lit(0).cast("long").alias("group_size"),
        F.lit(True).alias("first"),
        F.lit(True).alias("edge"),
    ).schema
    marked = rows.cut(
        ordered.mapInArrow(_mark_runs, schema).withColumn("part", F.spark_partition_id()), "key"
    )
    best = F.min(F.struct(-F.col("points"), F.col("id").isNull(), "id", "part"))
    # At most two runs a partition reach its border.
    borders = (
        marked.where("edge and first")
        .groupBy("text_sha256")
        .agg(best.alias("best"), F.sum("group_size").alias("all"))
    )
    merged = marked.join(F.broadcast(borders), "text_sha256", "left")
    whole = F.col("best").isNull()
    return merged.select(
        "key",
        "id",
        F.when(whole, F.col("keep_id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("all", "group_size").alias("group_size"),
        (F.col("first") & (whole | (F.col("best.part") == F.col("part")))).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns kept."""
    return rows.keep_rows(docs, mark_duplicates(docs).where("kept"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the row that stands for its text and the size of its group."""
    marked = mark_duplicates(rows.documents(spark, data_dir))
    return marked.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256"
    )
