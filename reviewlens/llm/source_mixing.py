"""Mixing sources to target weights by Pareto order sampling.

A source's target says how many times each of its words is wanted. The whole part of
that rate is given to every document; the rest is a fixed-size sample, drawn by ranking
documents by their random odds divided by their inclusion odds. These are those of the
rate, lowered for documents longer than the source's mean, so that a few very long ones
cannot make up a sample. The running sum that cuts the ranking is taken over rank buckets
first, so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import rows

# Rank buckets per source; only the bucket in which a sample ends is ranked row by row.
RANK_BUCKETS = 4096
MAX_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weight: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``(source, source_size, rank)``.

    The total of all sizes is shared by ``weight`` (which may use ``rank``). A target
    stops at ``max_copies`` times its source's size and the excess is shared again by
    weight, which is a common level per unit of weight: the level at which the sources
    that reach their limit first have been served in full. One row per source passes
    through one task.
    """
    limited = sizes.select(
        "source",
        "source_size",
        weight.cast("double").alias("weight"),
        (F.lit(float(max_copies)) * F.col("source_size")).alias("limit"),
    )
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    levels = limited.withColumn("level", level)
    reached = F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))
    share = F.coalesce(F.max(reached).over(everything), F.lit(0.0)) * F.col("weight")
    return levels.select(
        "source", "source_size", F.least(share, F.col("limit")).alias("target")
    )


def _uniform(*by: str) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*by), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _by_source(left: DataFrame, right: DataFrame, *more: str) -> DataFrame:
    """Join on source (null matches null) and further columns, adding ``right``'s others."""
    right = right.select([F.col(c).alias(f"r_{c}") for c in right.columns])
    on = F.col("source").eqNullSafe(F.col("r_source"))
    for c in more:
        on = on & (F.col(c) == F.col(f"r_{c}"))
    joined = left.join(rows.small_side(right), on, "left").drop("r_source", *[f"r_{c}" for c in more])
    return joined.withColumnsRenamed({c: c[2:] for c in joined.columns if c.startswith("r_")})


def _take_in_order(drawn: DataFrame, *group: str) -> DataFrame:
    """Adds ``chosen``: whether a group's running size up to the document is within ``goal``."""
    in_order = Window.partitionBy(*group).orderBy("bucket")
    buckets = drawn.groupBy(*group, "bucket").agg(F.sum("size").alias("words")).select(
        *group,
        "bucket",
        F.sum("words").over(in_order).alias("upto"),
        (F.sum("words").over(in_order) - F.col("words")).alias("before"),
    )
    placed = _by_source(drawn, rows.cut(buckets, *group, "bucket"), *group[1:], "bucket")
    splits = (F.col("before") <= F.col("goal")) & (F.col("upto") > F.col("goal"))
    running = Window.partitionBy(*group, "bucket").orderBy("order", "key").rowsBetween(Window.unboundedPreceding, 0)
    inside = F.col("before") + F.sum("size").over(running) <= F.col("goal")
    return (
        placed.where(~splits)
        .withColumn("chosen", F.col("upto") <= F.col("goal"))
        .unionByName(placed.where(splits).withColumn("chosen", inside))
        .drop("before", "upto", "goal")
    )


def _fill_gaps(left: DataFrame) -> DataFrame:
    """``source, size, goal``: how many words of documents of each size fill a source's gap.

    Sizes go from the longest that fits downwards. A source passes as its counts by size,
    which are no more than the words that one document had too many.
    """
    by_size = left.where("size > 0 and size <= gap").groupBy("source", "size").agg(
        F.first("gap").alias("gap"), F.count("*").alias("many")
    )
    listed = by_size.groupBy("source").agg(
        F.first("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("size", "many")), asc=False).alias("sizes")
    )
    nothing = F.array().cast("array<struct<size:bigint,goal:bigint>>")

    def fill(state: Column, next_: Column) -> Column:
        size = next_["size"]
        words = F.least(next_["many"], F.floor(state["gap"] / size)) * size
        taken = F.concat(state["goals"], F.array(F.struct(size.alias("size"), words.alias("goal"))))
        return F.struct(
            (state["gap"] - words).alias("gap"), F.when(words > 0, taken).otherwise(state["goals"]).alias("goals")
        )

    start = F.struct(F.col("gap").cast("double").alias("gap"), nothing.alias("goals"))
    goals = F.aggregate("sizes", start, fill)["goals"]
    return listed.select("source", F.explode(goals).alias("g")).select("source", "g.size", "g.goal")


def mix_sources(
    docs: DataFrame,
    weight: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """One row per document: ``key, id, size, source_size, target, copies, taken``.

    ``weight`` is the relative weight of a source and may use ``rank``, its place in
    code-point order with null last. ``copies`` says how often the mix takes the
    document, ``taken`` how many words that is. Draws depend on id, text and source
    only, so a second run agrees. Where the sample ends at a document that is too long,
    others that fit fill the gap to the target, the longest first; then one more document
    closes it, the one whose size fits it best. Null or empty text has size 0; a null
    source is a source of its own; equal rows tie and may stand for each other. An
    empty table gives an empty result; other columns are ignored.
    """
    sized = rows.cut(
        docs.select(
            rows.row_key(id_col, text_col).alias("key"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "key",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("mean_size"))
    ranked = totals.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    )
    ranked = rows.cut(ranked, "source")
    targets = _by_source(source_targets(ranked, weight, max_copies), ranked.select("source", "mean_size"))
    targets = rows.cut(targets, "source")

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = (
        _by_source(sized, targets)
        .withColumn("whole", F.floor(rate))
        .withColumn("part", rate - F.col("whole"))
        .withColumn("wanted", F.col("part") * F.col("source_size"))
    )
    # Nothing is drawn of sources at a whole rate, so their rows need no place in a ranking.
    whole = known.where("part = 0").drop("mean_size").withColumn("chosen", F.lit(False))
    draw = _uniform("key", "source")
    inclusion = F.try_divide("part", 1 - F.col("part")) * F.col("mean_size") / F.greatest("size", "mean_size")
    odds = F.try_divide(draw / (1 - draw), inclusion)
    drawn = (
        known.where("part > 0")
        .withColumn("order", F.coalesce(odds / (1 + odds), F.lit(1.0)))
        .withColumn("bucket", F.floor(F.col("order") * RANK_BUCKETS))
        .withColumn("goal", F.col("wanted"))
        .drop("mean_size")
    )
    sampled = rows.cut(_take_in_order(drawn, "source"), "key")
    measured = _by_source(sampled, _gaps(sampled))
    goals = rows.cut(_fill_gaps(measured.where("not chosen")), "source")
    fitting = _by_source(measured, goals, "size").drop("gap")
    fills = ~F.col("chosen") & F.col("goal").isNotNull()
    filled = _take_in_order(fitting.where(fills).drop("chosen"), "source", "size")
    sampled = rows.cut(fitting.where(~fills).drop("goal").unionByName(filled), "key")

    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (
        _by_source(sampled, _gaps(sampled)).where("not chosen and size > 0")
        .where(miss < F.col("gap"))
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), "order", "key")).alias("last"))
        .select("source", F.col("last.key").alias("last"))
    )
    last = F.coalesce(F.col("last") == F.col("key"), F.lit(False))
    drawn = _by_source(sampled, rows.cut(closing, "source")).withColumn("chosen", F.col("chosen") | last)
    copies = (F.col("whole") + F.col("chosen").cast("long")).alias("copies")
    columns = ("key", F.col("key.id").alias("id"), "size", "source_size", "target", copies)
    return whole.select(*columns).unionByName(drawn.select(*columns)).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def _gaps(sampled: DataFrame) -> DataFrame:
    """``source, gap``: how many of the wanted words are not chosen yet."""
    chosen = F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0))
    return rows.cut(sampled.groupBy("source").agg((F.first("wanted") - chosen).alias("gap")), "source")


def cycling_weight() -> Column:
    """Weights 1, 2, 3, repeating over the sources in code-point order."""
    return (F.col("rank") - 1) % 3 + 1


def mixed(docs: DataFrame) -> DataFrame:
    """The documents as often as the mix takes them, all columns kept."""
    copies = mix_sources(docs, cycling_weight()).groupBy("key").agg(F.sum("copies").alias("copies"))
    taken = rows.packed(docs).dropDuplicates(["key"]).join(copies.where("copies > 0"), "key")
    repeated = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return taken.select("row", repeated.alias("copy")).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mix_sources(rows.documents(spark, data_dir), cycling_weight())
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "copies")
