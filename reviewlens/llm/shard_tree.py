"""Sharding by a hierarchical weighted hash tree.

Shards hang under racks and racks under regions. At each level the children of a node make
hash draws for a document, weighted by what is below them, and the document descends to the
earliest one. A changed weight moves rows only into or out of the region, rack and shard
that it belongs to. A new shard that opens a branch of its own takes rows only into itself;
one that joins a rack makes its region and rack heavier, so their other shards gain rows too.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import rows

SHARDS = 40
SHARDS_PER_RACK = 5
RACKS_PER_REGION = 4
# Rows of a shard are numbered within hash buckets first, so no task holds a whole shard.
SLOT_BUCKETS = 1024
ROW_OVERHEAD = 16


class Shard(NamedTuple):
    shard: int
    rack: int
    region: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """``shards`` leaves of equal weight, filling racks and regions in order."""
    racks = [s // SHARDS_PER_RACK for s in range(shards)]
    return [Shard(s, rack, rack // RACKS_PER_REGION) for s, rack in enumerate(racks)]


def _winner(key: Column, above: str, weights: dict[int, float]) -> Column:
    """The child that makes the earliest weighted draw for ``key`` below the node ``above``."""

    def draw(child: int) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{above}/{child}")), 11)
        uniform = (hashed + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / F.lit(float(weights[child]))).alias("draw"), F.lit(child).alias("child"))

    return F.array_min(F.array(*map(draw, sorted(weights))))["child"]


def _below(node: Column, choices: dict[int, Column]) -> Column:
    """The choice that belongs to ``node``; only that one is drawn."""

    def chosen(number: Column) -> Column:
        found = F.lit(None).cast("int")
        for child, choice in choices.items():
            found = F.when(number == child, choice).otherwise(found)
        return found

    # The function's argument keeps the node from being drawn again for each comparison.
    return F.transform(F.array(node), chosen)[0]


def descend(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard that ``key`` reaches in ``tree``: a region, then a rack in it, then a shard."""
    regions: dict[int, dict[int, dict[int, float]]] = {}
    for leaf in tree:
        if leaf.weight > 0:
            regions.setdefault(leaf.region, {}).setdefault(leaf.rack, {})[leaf.shard] = leaf.weight
    weight = {r: sum(sum(shards.values()) for shards in racks.values()) for r, racks in regions.items()}
    in_region = {}
    for region, racks in regions.items():
        rack = _winner(key, f"{region}", {k: sum(shards.values()) for k, shards in racks.items()})
        in_region[region] = _below(rack, {k: _winner(key, f"{region}/{k}", shards) for k, shards in racks.items()})
    return _below(_winner(key, "", weight), in_region)


def place(
    docs: DataFrame,
    tree: Sequence[Shard],
    grown: Sequence[Shard] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id, size, text_crc32, region, rack, shard, slot, grown_shard``.

    Id and tree alone decide the shard. ``slot`` counts the rows of a shard from 0
    without gaps. ``grown_shard`` is the shard in the tree ``grown``, or null. Null text
    counts as empty (size is the 16 bytes of overhead, checksum 0); rows without an id
    share one shard; repeated rows get slots of their own. An empty table gives an empty
    result; other columns are ignored.
    """
    key = F.col("id")
    text = F.coalesce(F.col(text_col), F.lit(""))
    after = descend(key, grown) if grown else F.lit(None).cast("int")
    placed = rows.cut(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
        .select("*", descend(key, tree).alias("shard"), after.alias("grown_shard"))
        .withColumn("bucket", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(SLOT_BUCKETS))),
        "shard",
        "bucket",
    )
    by_bucket = Window.partitionBy("shard").orderBy("bucket")
    offsets = placed.groupBy("shard", "bucket").agg(F.count("*").alias("rows")).select(
        "shard", "bucket", (F.sum("rows").over(by_bucket) - F.col("rows")).alias("offset")
    )
    region, rack = (
        F.element_at(F.create_map(*[F.lit(x) for leaf in tree for x in (leaf.shard, getattr(leaf, name))]), F.col("shard"))
        for name in ("region", "rack")
    )
    within = Window.partitionBy("shard", "bucket").orderBy("id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(offsets, ["shard", "bucket"]).select(
        "id",
        "size",
        "text_crc32",
        region.alias("region"),
        rack.alias("rack"),
        "shard",
        (F.col("offset") + F.col("place")).cast("long").alias("slot"),
        "grown_shard",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents into 40 shards, and show where a 41st would take them."""
    placed = place(rows.documents(spark, data_dir), even_tree(SHARDS), even_tree(SHARDS + 1))
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
        "rack",
        "region",
    )
