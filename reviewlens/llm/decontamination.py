"""Finding benchmark passages in training documents.

Every ten consecutive words of a benchmark item are a phrase. The documents of an Arrow
batch form a shard; an FM-index over those of its words that the benchmark knows is
searched for all phrases, occurrences are located, and the spans they cover are merged.
Words unknown to the benchmark cannot be part of an occurrence and only separate the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import rows
from reviewlens.llm.fm_index import FmIndex

PHRASE_WORDS = 10
# Benchmark text that is sent to all tasks at a time; a larger benchmark is searched in parts.
PHRASE_BYTES = 16 << 20
BLOCK = 1 << 18
# Occurrences that are located at a time.
OCCURRENCES = 1 << 20

_POWERS = 1 << 12
_SEPARATOR = 1
SPANS = "array<struct<first_word:int,end_word:int,first_byte:long,end_byte:long>>"


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of words, a random number for each lower-cased one, and odd factors."""
    random = np.random.default_rng(11)
    word = np.zeros(256, bool)
    word[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
    values = random.integers(1, 1 << 63, 256, np.uint64) * word
    values[0x41:0x5B] = values[0x61:0x7B]
    return word, values, random.integers(1, 1 << 63, _POWERS, np.uint64) | np.uint64(1)


_WORD, _VALUES, _FACTORS = _tables()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def find_words(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and hash of every word; ``borders`` are the places where texts begin."""
    found = []
    low = 0
    while low < len(data):
        high = low + BLOCK
        while high < len(data):
            gaps = np.flatnonzero(~_WORD[data[high : high + BLOCK]])
            if len(gaps):
                high += int(gaps[0])
                break
            high += BLOCK
        part = data[low:high]
        word = _WORD[part]
        cuts = borders[np.searchsorted(borders, low, "right") : np.searchsorted(borders, low + len(part))] - low
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        begins[cuts] = word[cuts]
        ends[cuts - 1] = word[cuts - 1]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        if len(starts):
            place = np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(np.r_[starts, len(part)]))
            hashes = np.add.reduceat(_VALUES[part[starts[0] :]] * _FACTORS[place % _POWERS], starts - starts[0])
            found.append((starts + low, stops + low, hashes ^ (hashes >> np.uint64(29)) ^ (stops - starts).astype(np.uint64)))
        low += len(part)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(column) for column in zip(*found))


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one array of bytes, and where each begins and the last ends."""
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return every[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Phrases:
    """The phrases of some benchmark items, as word codes from 2 on."""

    names: list[str]  # of the items, in order
    hashes: np.ndarray  # of the known words, sorted
    spelling: np.ndarray  # their lower-cased bytes, one word after the other
    begins: np.ndarray  # where each word's bytes begin, and the end
    windows: dict[int, tuple[np.ndarray, np.ndarray]]  # length to phrases and the item of each

    @classmethod
    def of_items(cls, names: list[str], texts: pa.Array) -> Phrases:
        """``names`` must be in order; an item without words has no phrase."""
        data, offsets = _text_bytes(texts)
        starts, stops, hashes = find_words(data, offsets)
        known, example, codes = np.unique(hashes, return_index=True, return_inverse=True)
        words = [_LOWER[data[a:b]] for a, b in zip(starts[example].tolist(), stops[example].tolist())]
        counts = np.diff(np.searchsorted(starts, offsets))
        windows = {}
        for length in range(1, PHRASE_WORDS + 1):
            mine = counts == length if length < PHRASE_WORDS else counts >= length
            many = np.where(mine, counts - length + 1, 0)
            if many.any():
                item = np.repeat(np.arange(len(names)), many)
                first = (np.cumsum(counts) - counts)[item] + np.arange(len(item)) - np.repeat(np.cumsum(many) - many, many)
                phrases = codes[first[:, None] + np.arange(length)] + _SEPARATOR + 1
                both = np.unique(np.c_[phrases, item], axis=0)
                windows[length] = both[:, :-1], both[:, -1]
        begins = np.r_[0, np.cumsum([len(w) for w in words])].astype(np.int64)
        return cls(names, known, np.concatenate([*words, np.zeros(0, np.uint8)]), begins, windows)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The code of each word, 0 where it is unknown."""
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        return np.where(self.hashes[at] == hashes, at + _SEPARATOR + 1, 0)

    def misspelt(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Which words have the hash of a known word but other letters."""
        word = codes - _SEPARATOR - 1
        sizes = stops - starts
        wrong = sizes != np.diff(self.begins)[word]
        right = np.flatnonzero(~wrong)
        sizes = sizes[right]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        owner = np.repeat(right, sizes)
        differs = _LOWER[data[starts[owner] + inside]] != self.spelling[self.begins[word[owner]] + inside]
        wrong[owner[differs]] = True
        return wrong


def _long_runs(codes: np.ndarray, first_words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in runs of at least ``least`` known words of one text, and which of them begin a run."""
    known = np.flatnonzero(codes)
    if not len(known):
        return known, np.zeros(0, bool)
    first = np.r_[True, np.diff(known) != 1]
    first[np.isin(known, first_words)] = True
    run = np.cumsum(first) - 1
    keep = np.bincount(run)[run] >= least
    return known[keep], first[keep]


def find_phrases(
    phrases: Phrases, data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``starts, stops`` of all words, ``hit`` for each, and the ``text, item`` pairs that meet."""
    starts, stops, hashes = find_words(data, offsets)
    hit = np.zeros(len(starts) + 1, np.int64)
    pairs = [np.zeros(0, np.int64)]
    first_words = np.searchsorted(starts, offsets)
    if phrases.windows and len(starts):
        codes = phrases.codes(hashes)
        least = min(phrases.windows)
        kept, _ = _long_runs(codes, first_words, least)
        codes[kept[phrases.misspelt(data, starts[kept], stops[kept], codes[kept])]] = 0
        kept, first = _long_runs(codes, first_words, least)
        if len(kept):
            place = np.arange(len(kept)) + np.cumsum(first)
            sequence = np.full(place[-1] + 1, _SEPARATOR)
            sequence[place] = codes[kept]
            word_at = np.zeros(len(sequence), np.int64)
            word_at[place] = kept
            index = FmIndex(sequence, len(phrases.hashes) + _SEPARATOR)
            for length, (windows, items) in phrases.windows.items():
                low, high = index.search(windows)
                met = np.flatnonzero(high > low)
                many = (high - low)[met]
                # Common phrases are located a part at a time.
                part = np.cumsum(many) // OCCURRENCES
                for mine in np.split(np.arange(len(met)), np.flatnonzero(np.diff(part)) + 1):
                    size = many[mine]
                    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    word = word_at[index.locate(np.repeat(low[met[mine]], size) + inside)]
                    np.add.at(hit, word, 1)
                    np.add.at(hit, word + length, -1)
                    text = np.searchsorted(first_words, word, "right") - 1
                    pairs.append(np.unique(text * len(phrases.names) + np.repeat(items[met[mine]], size)))
    every = np.unique(np.concatenate(pairs))
    return starts, stops, np.cumsum(hit[:-1]) > 0, every // max(1, len(phrases.names)), every % max(1, len(phrases.names))


def _search_batch(batch: pa.RecordBatch, phrases: Phrases) -> pa.RecordBatch:
    """Adds the hits of ``phrases`` to the ``spans`` and ``items`` that a batch already has."""
    data, offsets = _text_bytes(batch.column("text"))
    starts, stops, hit, text, item = find_phrases(phrases, data, offsets)
    first_words = np.searchsorted(starts, offsets)

    earlier = batch.column("spans")
    owner = np.repeat(np.arange(len(earlier)), pc.list_value_length(earlier).to_numpy(zero_copy_only=False))
    change = np.zeros(len(starts) + 1, np.int64)
    for name, step in (("first_word", 1), ("end_word", -1)):
        np.add.at(change, first_words[owner] + earlier.flatten().field(name).to_numpy(), step)
    hit = hit | (np.cumsum(change[:-1]) > 0)

    begins = hit & ~np.r_[False, hit[:-1]]
    begins[first_words[:-1][first_words[:-1] < len(hit)]] |= hit[first_words[:-1][first_words[:-1] < len(hit)]]
    first = np.flatnonzero(begins)
    ends = hit & ~np.r_[hit[1:], False]
    last_words = first_words[1:][first_words[1:] > 0] - 1
    ends[last_words] |= hit[last_words]
    last = np.flatnonzero(ends)
    of_text = np.searchsorted(first_words, first, "right") - 1
    spans = pa.StructArray.from_arrays(
        [
            pa.array((first - first_words[of_text]).astype(np.int32)),
            pa.array((last + 1 - first_words[of_text]).astype(np.int32)),
            pa.array(starts[first] - offsets[of_text]),
            pa.array(stops[last] - offsets[of_text]),
        ],
        names=["first_word", "end_word", "first_byte", "end_byte"],
    )
    names = [set(known) for known in batch.column("items").to_pylist()]
    for i, j in zip(text.tolist(), item.tolist()):
        names[i].add(phrases.names[j])
    found = {
        "n_words": pa.array(np.diff(first_words)),
        "spans": pa.ListArray.from_arrays(np.searchsorted(of_text, np.arange(len(batch) + 1)).astype(np.int32), spans),
        "items": pa.array([sorted(n) for n in names], pa.list_(pa.string())),
    }
    columns = [found.get(name, batch.column(name)) for name in batch.schema.names]
    return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def _parts(items: DataFrame) -> Iterator[Phrases]:
    """Phrases of the benchmark in parts of bounded text; at least one, if only an empty one."""
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    parts = max(1, -(-size // PHRASE_BYTES))
    for number in range(parts):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == number).orderBy("name").toArrow()
        yield Phrases.of_items(part.column("name").to_pylist(), part.column("text").combine_chunks())


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: ``key, id, n_words, spans, items``.

    ``spans`` are the merged passages to remove, as places of words and of UTF-8 bytes;
    ``items`` names the benchmark items that a phrase was found of, in order. A phrase is
    ``PHRASE_WORDS`` consecutive words of an item, or all words of a shorter one; words are
    runs of digits, letters and non-ASCII characters, with A-Z in lower case. Null or empty
    texts have no words, and items without words are found nowhere. Repeated documents get
    equal results, repeated item rows count once, and an item without an id has an empty
    name. Empty tables are allowed on both sides; other columns are ignored.
    """
    spark = docs.sparkSession
    rows.share_package(spark)
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"),
        F.coalesce(F.col(item_text_col), F.lit("")).alias("text"),
    )
    found = docs.select(
        rows.row_key(id_col, text_col).alias("key"),
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    tables = rows.Scratch(spark, "contamination")
    for number, phrases in enumerate(_parts(items)):
        if number:
            found = tables.write(found, f"part_{number}")
        sent = spark.sparkContext.broadcast(phrases)
        found = found.mapInArrow(
            lambda batches, sent=sent: (_search_batch(b, sent.value) for b in batches if b.num_rows), found.schema
        )
    return found.drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it comes from which benchmark items."""
    found = find_contamination(rows.documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    words = F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["end_word"] - s["first_word"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        words.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
