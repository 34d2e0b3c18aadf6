"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size, as text, that a side may have to be broadcast in a join. The small sides
# we broadcast (lexicon, per-category statistics, IDF tables) are bounded by the lexicon
# size or by categories x hash buckets; above this they are joined by shuffle.
BROADCAST_BYTES = 256 << 20


def share_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per Spark context.

    Task functions and broadcast objects import it there, installed or not.
    """
    context = spark.sparkContext
    package = Path(__file__).resolve().parent
    name = f"{package.name}.zip"
    if any(str(file).endswith(name) for file in context.listFiles):
        return
    archive = Path(tempfile.mkdtemp(prefix=f"{package.name}-")) / name
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    context.addPyFile(str(archive))


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints written by jobs.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh folder of its own (as in tests); a cluster session
    without it is an error, because a machine-local folder is not shared.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if jdir.isDefined():
        return (conf_dir or jdir.get()).rstrip("/")
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; jobs write tables and "
            "stream checkpoints there"
        )
    local_dir = tempfile.mkdtemp(prefix="reviewlens-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the work folder for one job's output."""
    return "/".join([work_dir(spark), "reviewlens", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used sub-folder of the work folder (for per-run scratch tables)."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only if its rows, written as text, take at most ``limit`` bytes.

    Measuring runs ``df`` once, so a side that is costly to compute should be
    materialised before. Beyond the limit Spark plans a shuffle join.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def path_key(path: str) -> str:
    """A short stable folder name derived from an input path."""
    return uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(path)).hex[:16]


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over the cluster when its scan has too few partitions.

    A small input stored as a single row group arrives as one partition and would
    run all text work in one task. Large inputs already have at least one partition
    per core and are returned unchanged, so no shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for intermediates read several times by one job: they are computed once,
    and a lost executor re-reads them instead of recomputing their lineage.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
