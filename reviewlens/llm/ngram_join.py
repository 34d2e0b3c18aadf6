"""Documents with similar sets of word shingles, by T-occurrence search.

Two sets with the required overlap share one of their rarest shingles, so documents meet
in a block for every set that is the first to hold one of those. Inside a block an
inverted index answers for each set which others occur in at least T of its lists: the
short lists are merged, and the few sets that could still reach T are probed for the
shingles of the long lists (DivideSkip). A block only links sets that are not connected
yet, so a large group of near copies costs one successful probe for each member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import rows
from reviewlens.llm.components import connected_components, whole_groups
from reviewlens.llm.shingles import shingle_sets

PERCENT = 75
# Counters that put shingles in order of rarity; their number is fixed, whatever the input.
COUNTERS = 1 << 20
SLICES = 256
# Shingles in one block; the sets of a larger group are dealt over several.
BLOCK_SHINGLES = 1 << 20
SKIP_WEIGHT = 0.01
# Groups up to this size are searched for sets without a possible partner before any text
# is read again; larger ones keep all their sets.
PRUNED_GROUP = 2000


def overlap_needed(size: int, percent: int = PERCENT) -> int:
    """The least overlap of a set of ``size`` with any set no larger."""
    return -(-percent * size // 100)


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each sorted set the first index of its group; linked sets share a group."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    values = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(order)), sizes)
    by_value = np.argsort(values, kind="stable")
    posting = owner[by_value]
    borders = np.flatnonzero(np.r_[True, np.diff(values[by_value]) != 0, True])
    lengths = np.diff(borders)
    list_of = np.empty(len(values), np.int64)
    list_of[by_value] = np.repeat(np.arange(len(lengths)), lengths)
    group = np.arange(len(order))
    first = np.r_[0, np.cumsum(sizes)]
    for query in range(1, len(order)):
        own = list_of[first[query] : first[query + 1]]
        own = own[lengths[own] > 1]
        needed = overlap_needed(int(sizes[query]), percent)
        if len(own) < needed:
            continue
        own = own[np.argsort(lengths[own], kind="stable")]
        longest = int(lengths[own[-1]])
        skipped = min(needed - 1, int(needed / (SKIP_WEIGHT * math.log2(longest) + 1)))
        short, long = own[: len(own) - skipped], own[len(own) - skipped :]
        count = lengths[short]
        at = np.arange(count.sum()) + np.repeat(borders[short] - np.r_[0, np.cumsum(count)[:-1]], count)
        merged = np.bincount(posting[at], minlength=query)[:query]
        near = np.flatnonzero(merged >= max(1, needed - skipped))
        near = near[np.argsort(-merged[near], kind="stable")]
        probes = values[by_value[borders[long]]]
        while len(near):
            other, near = int(near[0]), near[1:]
            theirs = values[first[other] : first[other + 1]]
            place = np.minimum(np.searchsorted(theirs, probes), len(theirs) - 1)
            shared = int(merged[other]) + int((theirs[place] == probes).sum())
            if 100 * shared >= percent * (int(sizes[query]) + int(sizes[other]) - shared):
                group[group == group[query]] = group[other]
                near = near[group[near] != group[other]]
    lead = np.full(len(order), len(order))
    np.minimum.at(lead, group, order)
    result = np.empty(len(order), np.int64)
    result[order] = lead[group]
    return result


def _identity(hashes: np.ndarray) -> int:
    """A 64-bit identity of a set."""
    mixed = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    total = int((mixed ^ (mixed >> np.uint64(28))).sum(dtype=np.uint64)) + len(hashes)
    total = (total ^ (total >> 30)) * 0xBF58476D1CE4E5B9 % (1 << 64)
    return (total ^ (total >> 27)) - (1 << 63)


def _short(hashes: np.ndarray) -> bytes:
    """The upper six bytes of each hash, enough to compare the sets of one block."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _long(data: pa.Buffer) -> np.ndarray:
    hashes = np.zeros((len(data) // 6, 8), np.uint8)
    hashes[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return hashes.view("<u8").ravel()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for at in range(0, batch.num_rows, 1000):
        part = batch.slice(at, 1000)
        yield part, shingle_sets(part.column("text").to_pylist())


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and identity of each text's set, and at the end the partition's counters."""
    counts = np.zeros(COUNTERS, np.uint32)
    names = ["key", "shingles", "set", "slice", "counts"]
    key_type = None
    for batch in batches:
        key_type = batch.schema.field("key").type
        for part, sets in _texts(batch):
            every = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            counts += np.bincount((every % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
            size = part.num_rows
            ids = pa.array([_identity(s) if len(s) else None for s in sets], pa.int64())
            columns = [part.column("key"), pa.array([len(s) for s in sets], pa.int64()), ids]
            columns += [pa.nulls(size, pa.int32()), pa.nulls(size, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    if key_type is not None:
        parts = [p.tobytes() for p in np.split(counts, SLICES)]
        columns = [pa.nulls(SLICES, key_type), pa.nulls(SLICES, pa.int64()), pa.nulls(SLICES, pa.int64())]
        columns += [pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=names)


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, borders in whole_groups(batches, "slice", 1):
        counts = table.column("counts").to_pylist()
        sums = [
            sum(np.frombuffer(c, np.uint32).astype(np.uint64) for c in counts[a:b]).tobytes()
            for a, b in zip(borders[:-1], borders[1:])
        ]
        yield pa.RecordBatch.from_arrays(
            [table.column("slice").combine_chunks().take(pa.array(borders[:-1])), pa.array(sums)],
            names=["slice", "counts"],
        )


def _rarest(hashes: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set, one of which any similar set shares."""
    length = len(hashes) - overlap_needed(len(hashes), percent) + 1
    return hashes[np.lexsort((hashes, counts[(hashes % np.uint64(COUNTERS)).astype(np.int64)]))[:length]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set, once for every block it belongs to."""
    for batch in batches:
        for part, sets in _texts(batch):
            blocks = part.column("blocks")
            at = np.repeat(np.arange(part.num_rows), np.diff(blocks.offsets.to_numpy()))
            for low in range(0, len(at), 2000):
                chosen = at[low : low + 2000]
                yield pa.RecordBatch.from_arrays(
                    [
                        blocks.flatten().slice(low, 2000),
                        part.column("set").take(pa.array(chosen)),
                        pa.array([_short(sets[i]) for i in chosen.tolist()], pa.binary()),
                    ],
                    names=["block", "set", "hashes"],
                )


def _link_blocks(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table, borders in whole_groups(batches, "block", 1000):
        ids = table.column("set").to_numpy()
        a, b = [], []
        hashes = table.column("hashes")
        for low, high in zip(borders[:-1].tolist(), borders[1:].tolist()):
            sets = [_long(h.as_buffer()) for h in hashes.slice(low, high - low)]
            lead = link_sets(sets, percent) + low
            moved = np.flatnonzero(lead != np.arange(low, high))
            a.append(ids[low + moved])
            b.append(ids[lead[moved]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"]
        )


def _can_meet(sizes: np.ndarray, rare: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a group may be similar to another one, by what is known of them.

    ``rare`` counts how many of its rarest shingles a set shares with any other. Behind
    the rarest of one set there are only as many as the overlap needs, less one, so two
    similar sets of much the same size have many of their rarest in common.
    """
    small = np.minimum(sizes[:, None], sizes[None])
    large = np.maximum(sizes[:, None], sizes[None])
    overlap = -(-percent * (small + large) // (100 + percent))
    behind = -(-percent * large // 100) - 1
    possible = overlap - behind <= np.minimum(rare[:, None], rare[None])
    possible &= 100 * small >= percent * large
    np.fill_diagonal(possible, False)
    return possible.any(axis=1)


def _prune(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table, borders in whole_groups(batches, "hub", 10_000):
        sets, hubs = table.column("set").to_numpy(), table.column("hub").to_numpy()
        sizes, rare = table.column("size").to_numpy(), table.column("rare").to_numpy()
        keep = np.ones(len(sets), bool)
        for low, high in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if high - low <= PRUNED_GROUP:
                keep[low:high] = _can_meet(sizes[low:high], rare[low:high], percent)
                # The hub stays with what is left of its group.
                keep[low:high] |= keep[low:high].any() & (sets[low:high] == hubs[low:high])
        yield from table.select(["set", "hub", "size"]).filter(pa.array(keep)).to_batches()


def possible_routes(meetings: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``set, hub, size``: where a set may meet a similar one.

    ``meetings(set, hub, alone, among)`` counts the rarest shingles that lead a set to a
    hub: those that only the two share, and those shared with others too. Only sets that
    cannot be similar to any other one they meet are dropped.
    """
    totals = meetings.groupBy("set").agg(
        F.sum("among").alias("more"), F.sum(F.col("alone") + F.col("among")).alias("rare")
    )
    known = rows.cut(sizes.join(totals, "set"), "set")
    hubs = known.select(*[F.col(c).alias(f"hub_{c}") for c in known.columns]).withColumnRenamed("hub_set", "hub")
    pairs = meetings.where("set <> hub").join(known, "set").join(hubs, "hub")
    small, large = F.least("size", "hub_size"), F.greatest("size", "hub_size")
    overlap = F.ceil(percent * (small + large) / (100 + percent))
    behind = F.ceil(percent * large / 100) - 1
    enough = F.col("alone") + F.least("more", "hub_more") >= overlap - behind
    kept = pairs.where((F.col("among") > 0) | (enough & (100 * small >= percent * large)))
    kept = rows.cut(kept.select("set", "hub", "size", "rare", "hub_size", "hub_rare"), "hub")
    itself = kept.select("hub", "hub", F.col("hub_size"), F.col("hub_rare")).distinct()
    return (
        kept.select("set", "hub", "size", "rare")
        .union(itself)
        .repartition("hub")
        .sortWithinPartitions("hub")
        .mapInArrow(lambda it: _prune(it, percent), "set long, hub long, size long")
    )


def similar_sets(keyed: DataFrame, percent: int = PERCENT) -> tuple[DataFrame, DataFrame]:
    """``(key, shingles, set)`` of every text, and ``(node, component)`` of linked sets."""
    key_type = keyed.schema["key"].dataType.simpleString()
    scratch = rows.Scratch(keyed.sparkSession, "shingles")
    survey = scratch.write(
        keyed.mapInArrow(_survey, f"key {key_type}, shingles long, set long, slice int, counts binary"),
        "survey",
    )
    sets = rows.cut(survey.where("slice is null").select("key", "shingles", "set"), "key")
    sums = (
        survey.where("slice is not null")
        .select("slice", "counts")
        .repartition("slice")
        .sortWithinPartitions("slice")
        .mapInArrow(_add_counts, "slice int, counts binary")
        .collect()
    )
    scratch.clear()
    counts = b"".join(row.counts for row in sorted(sums)) or bytes(8 * COUNTERS)
    # A fixed number of counters.
    rarity = keyed.sparkSession.sparkContext.broadcast(counts)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.frombuffer(rarity.value, np.uint64)
        for batch in batches:
            for _, found in _texts(batch):
                found = [s for s in found if len(s)]
                if not found:
                    continue
                rare = [_rarest(s, known, percent) for s in found]
                ids = np.repeat(np.array([_identity(s) for s in found]), [len(r) for r in rare])
                # 48 bits: a chance match only adds a candidate.
                short = (np.concatenate(rare) >> np.uint64(16)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(short), pa.array(ids)], names=["shingle", "set"])

    posted = keyed.mapInArrow(postings, "shingle long, set long")
    # Random 64-bit identities: only two of them agree with the bits of the least and largest.
    pair = (F.bit_or("set") == F.min("set").bitwiseOR(F.max("set"))) & (
        F.bit_and("set") == F.min("set").bitwiseAND(F.max("set"))
    )
    shared = (
        posted.groupBy("shingle")
        .agg(F.min("set").alias("hub"), F.max("set").alias("other"), pair.alias("pair"))
        .where("hub <> other")
        .select("shingle", "hub", "pair")
    )
    stored = (
        sets.where("set is not null")
        .groupBy("set")
        .agg(F.min("key").alias("key"), F.first("shingles").alias("size"))
    )
    meetings = posted.join(shared, "shingle").groupBy("set", "hub").agg(
        F.count_if("pair").alias("alone"), F.count_if(~F.col("pair")).alias("among")
    )
    routes = possible_routes(rows.cut(meetings, "set"), rows.cut(stored.select("set", "size"), "set"), percent)
    routes = rows.cut(routes, "hub")

    # Sets that can only meet each other go to one block, if it can hold them all.
    near = connected_components(routes.select(F.col("set").alias("a"), F.col("hub").alias("b")))
    routes = routes.join(rows.cut(near, "node"), F.col("set") == F.col("node")).drop("node")
    fits = (
        routes.select("component", "set", "size")
        .distinct()
        .groupBy("component")
        .agg((F.sum("size") <= BLOCK_SHINGLES).alias("fits"))
    )
    routes = rows.cut(
        routes.join(fits, "component")
        .withColumn("hub", F.when(F.col("fits"), F.col("component")).otherwise(F.col("hub")))
        .select("set", "hub", "size")
        .distinct(),
        "hub",
    )
    parts = (
        routes.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    )
    dealt = rows.cut(
        routes.join(parts, "hub").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")),
        "hub",
    )

    def search(members: DataFrame) -> DataFrame:
        """Links found among the sets that ``members(block, set)`` brings together."""
        lists = members.groupBy("set").agg(F.collect_set("block").alias("blocks")).join(stored, "set")
        filled = keyed.join(lists.select("key", "set", "blocks").hint("shuffle_hash"), "key").dropDuplicates(["set"])
        return (
            filled.mapInArrow(_blocks, "block long, set long, hashes binary")
            .repartition("block")
            .sortWithinPartitions("block")
            .mapInArrow(lambda it: _link_blocks(it, percent), "a long, b long")
        )

    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    own = dealt.where("set <> hub").select(F.xxhash64("hub", "part").alias("block"), "set")
    hubs = dealt.where("set = hub").select("hub", every_part.alias("part"))
    links = rows.cut(search(own.union(hubs.select(F.xxhash64("hub", "part"), "hub"))), "a")
    groups = rows.cut(connected_components(links), "node")

    # Sets of a divided group that are not connected to its hub have not met the other
    # parts yet. Everything else in such a group is connected through the hub.
    divided = dealt.where("parts > 1")
    label = groups.select(F.col("node").alias("set"), F.col("component").alias("own"))
    hub_label = groups.select(F.col("node").alias("hub"), F.col("component").alias("of_hub"))
    loose = rows.cut(
        divided.join(label, "set", "left")
        .join(hub_label, "hub", "left")
        .where(F.coalesce("own", "set") != F.coalesce("of_hub", "hub")),
        "hub",
    )
    if loose.isEmpty():
        return sets, groups
    chunks = loose.groupBy("hub").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("chunks"))
    waiting = loose.join(chunks, "hub").select(
        "hub", "set", F.pmod(F.xxhash64("set"), F.col("chunks")).cast("int").alias("chunk"), every_part.alias("part")
    )
    every_chunk = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    there = divided.join(chunks, "hub").select("hub", "set", every_chunk.alias("chunk"), "part")
    block = F.xxhash64("hub", "chunk", "part").alias("block")
    more = search(waiting.union(there).select(block, "set"))
    return sets, rows.cut(connected_components(links.union(more)), "node")


def similar_documents(
    docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``key, id, n_shingles, component_id, component``.

    Two documents are linked if their sets of 5-word shingles have a Jaccard similarity
    of at least ``percent`` in a hundred; ``component_id`` is the smallest id reachable by
    links (null ids come last) and ``component`` a label of the same group, null for a
    document without shingles. A shorter text is one shingle; null, empty and blank texts
    have none and are linked with nothing. Equal texts and repeated rows are linked. An
    empty table gives an empty result; other columns are ignored. Sets are told apart by
    64 bits.
    """
    rows.share_package(docs.sparkSession)
    keyed = docs.select(
        rows.row_key(id_col, text_col).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
    )
    sets, groups = similar_sets(keyed, percent)
    least = sets.where("set is not null").groupBy("set").agg(F.min("key.id").alias("least"))
    named = least.join(groups, F.col("set") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    of_set = named.join(ids, "component").select("set", "component", "component_id")
    return sets.join(of_set, "set", "left").select(
        "key",
        F.col("key.id").alias("id"),
        F.col("shingles").alias("n_shingles"),
        F.coalesce("component_id", "key.id").alias("component_id"),
        "component",
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one left of each group of similar ones, all columns kept.

    The document with the smallest id stays; without any id in a group, one of its rows.
    """
    groups = similar_documents(docs).withColumn(
        "alone", F.when(F.col("component").isNull(), F.col("key"))
    )
    first = F.min(F.struct(F.col("id").isNull(), "key")).getField("key")
    return rows.keep_rows(docs, groups.groupBy("component", "alone").agg(first.alias("key")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and the group of similar documents."""
    return similar_documents(rows.documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id"
    )
