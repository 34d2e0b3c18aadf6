"""Corpus operators against brute force on small, made-up documents with odd rows."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlens.llm import (
    byte_bpe,
    embedding_dedup,
    exact_dedup,
    language_id,
    ngram_join,
    pii_surrogates,
    shard_tree,
    source_mixing,
    suffix_dedup,
    token_counts,
)
from reviewlens.llm.components import local_components
from reviewlens.llm.suffix_arrays import repeated_starts

# The extra columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, key string, size int, kept string"


def _words(seed: int, count: int) -> list[str]:
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdefg"), 6)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    shared = " ".join(_words(1, 60))
    long = _words(2, 3000)
    near = [*long[:1500], "changed", *long[1501:]]
    made = [None, "", " \n", "one", "ONE", "o ne", "two words", shared, shared, shared.replace(" ", "\n")]
    made += [" ".join(long), " ".join(near), "a" * 700, "ü€😀 " * 90, "x " + shared + " y", "  a  b <|endoftext|>c  "]
    made += [" ".join([*_words(i, 30), shared, *_words(i + 50, 30)]) for i in range(3, 9)]
    return made + [" ".join(_words(i, 40)) for i in range(100, 130)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, f"s{i % 4}" if i % 5 else None, "en" if i % 2 else None, "k", 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark, texts):
    """Rows repeated under one id, under different ids, and without an id."""
    rows = [(i, t, None, None, None, None, None) for i, t in ((1, texts[7]), (1, texts[7]), (1, "b"), (None, "b"), (None, None))]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def plain(text):
    return text or ""


def test_exact_duplicates(docs, texts, empty, repeated):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", plain(t))].append(i)
    got = by_id(exact_dedup.mark_duplicates(docs))
    for text, members in groups.items():
        keep = min(members, key=lambda i: (-len(plain(texts[i])), i))
        for i in members:
            row = got[i]
            assert (row.keep_id, row.group_size, row.kept) == (keep, len(members), i == keep)
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.drop_duplicates(repeated).count() == 3
    assert exact_dedup.mark_duplicates(empty).count() == 0


def test_source_mix_reaches_its_targets(docs, texts, empty, repeated):
    got = source_mixing.mix_sources(docs, source_mixing.cycling_weight()).collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", plain(t))) for t in texts]
    assert {r.id: r["size"] for r in got} == dict(enumerate(sizes))
    assert sum({(r.target, r.source_size): r.target for r in got}.values()) == pytest.approx(sum(sizes))
    assert all(0 <= r.taken <= 3 * r["size"] and r.target <= 3 * r.source_size + 1e-6 for r in got)
    taken = Counter()
    for r in got:
        taken[r.target] += r.taken
    assert all(abs(words - target) <= max(sizes) / 2 for target, words in taken.items())
    again = source_mixing.mix_sources(docs.repartition(7), source_mixing.cycling_weight())
    assert {r.id: r.taken for r in again.collect()} == {r.id: r.taken for r in got}
    mixed = source_mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.id: r.copies for r in got if r.copies})
    assert source_mixing.mixed(empty).count() == 0
    assert source_mixing.mixed(repeated).count() > 0


def test_source_mix_passes_over_a_long_document(spark):
    # Half of the first source is wanted: its long document alone, or all the short ones.
    rows = [(i, "w " * (3000 if i == 0 else 10), "a") for i in range(301)]
    rows += [(i, "w " * 10, "b") for i in range(301, 601)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken, target = Counter(), {}
    for r in source_mixing.mix_sources(table, source_mixing.cycling_weight()).collect():
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert taken == pytest.approx(target) == {6000: 3000, 3000: 6000}


def test_source_mix_when_one_source_is_full_and_others_have_gaps(spark):
    random = np.random.default_rng(3)
    rows = [(i, "w " * 10, "ab"[i % 2]) for i in range(400)]
    left = 2000
    while left:
        size = min(left, int(random.integers(1, 60)))
        rows.append((len(rows), "w " * size, "c"))
        left -= size
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mix_sources(table, source_mixing.cycling_weight()).collect()
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in mix:
        assert r.taken <= 3 * r.size
        taken[source[r.id]] += r.taken
        target[source[r.id]] = r.target
    assert target == {"a": 1000, "b": 2000, "c": 3000} and taken == target


def test_long_documents_are_drawn_less_often(spark):
    rows = [(i, "w " * (100 if i % 10 == 0 else 10), "a" if i < 1000 else "b") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = [r for r in source_mixing.mix_sources(table, source_mixing.cycling_weight()).collect() if r.id < 1000]
    long, short = ([r.copies for r in mix if (r.size > 10) == is_long] for is_long in (True, False))
    assert 0 < np.mean(long) < np.mean(short) - 0.1


def test_similar_documents(docs, texts, empty, repeated, monkeypatch):
    def shingles(text):
        lower = plain(text).translate({c: c + 32 for c in range(65, 91)})
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    want = {i: (len(s), label[i]) for i, s in enumerate(sets)}
    got = by_id(ngram_join.similar_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    # Groups dealt over several blocks give the same.
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 60)
    got = by_id(ngram_join.similar_documents(docs))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(label)
    assert ngram_join.similar_documents(empty).count() == 0
    assert ngram_join.drop_near_duplicates(repeated).count() == 3


def test_long_pieces_are_counted_but_not_remembered():
    counter = token_counts.TokenCounter(lambda texts: [len(t) for t in texts])
    long = "語" * 3000
    assert counter.count([f"a {long} b", long, ""]) == [3004, 3000, 0]
    assert max(map(len, counter.known)) <= token_counts.CACHED_CHARS
    assert [len(b) for b in token_counts.by_bytes(["語" * 10, "a" * 40, "b"], 80)] == [2, 1]


def test_token_counts_and_round_trip(docs, texts, empty, repeated):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, token_counts.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    lengths = [len(e) for e in tokenizer.encode_batch([plain(t) for t in texts], add_special_tokens=False)]
    got = by_id(token_counts.count_tokens(docs, path))
    assert {i: (r.n_bytes, r.n_tokens) for i, r in got.items()} == {
        i: (len(plain(t).encode()), n) for i, (t, n) in enumerate(zip(texts, lengths))
    }
    ranks_file = byte_bpe.ranks_path()
    with open(ranks_file, "rb") as file:
        ranks = byte_bpe.parse_ranks(file.read())
    whole = byte_bpe.TreeBpe(ranks, leaf=1 << 30)
    for leaf in (1, 7, 100):
        tree = byte_bpe.TreeBpe(ranks, leaf=leaf)
        for text in map(plain, texts):
            if leaf > 1 or len(text) < 500:
                assert tree.encode(text) == whole.encode(text)
                assert tree.decode(tree.encode(text)).decode() == text
    encoded = by_id(byte_bpe.encode_documents(docs, ranks_file))
    assert all(encoded[i].ids == whole.encode(plain(t)) for i, t in enumerate(texts))
    for odd, rows in ((empty, 0), (repeated, 5)):
        assert byte_bpe.round_trip(odd, ranks_file).count() == rows
        assert token_counts.count_tokens(odd, path).count() == rows


def test_repeated_passages(docs, texts, empty, repeated, monkeypatch):
    data = [plain(t).encode() for t in texts]
    count = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    want = {}
    for row, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if count[d[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[row] = (int(gone.sum()), np.frombuffer(d, np.uint8)[~gone].tobytes())
    for wide in (16_384, 1):
        monkeypatch.setattr(suffix_dedup, "WIDE_ANCHOR", wide)
        got = by_id(suffix_dedup.remove_repeats(docs))
        assert {i: (r.n_removed, bytes(r.kept)) for i, r in got.items()} == want
    assert suffix_dedup.remove_repeats(empty).count() == 0
    assert [r.n_removed for r in suffix_dedup.remove_repeats(repeated).collect() if r.n_bytes > 9] == [len(data[7])] * 2


def test_suffix_sort_finds_repeats_in_any_bytes():
    random = np.random.default_rng(3)
    for alphabet in (2, 3, 256):
        for _ in range(40):
            found = [random.integers(0, alphabet, 7 + random.integers(1, 20), np.uint8).tobytes() for _ in range(6)]
            starts = np.array([len(t) - 7 for t in found])
            count = Counter(t[i : i + 8] for t in found for i in range(len(t) - 7))
            want = [[count[t[i : i + 8]] > 1 for i in range(len(t) - 7)] for t in found]
            assert [r.tolist() for r in repeated_starts(found, starts, 8)] == want


def test_shards(docs, texts, empty, repeated):
    placed = by_id(shard_tree.place(docs, shard_tree.even_tree(20), shard_tree.even_tree(21)))
    slots = defaultdict(list)
    for i, r in placed.items():
        text = plain(texts[i]).encode()
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert r.grown_shard in (r.shard, 20)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_tree.place(empty, shard_tree.even_tree(3)).count() == 0
    assert shard_tree.place(repeated, shard_tree.even_tree(3)).count() == 5


def test_shard_weights_and_growth(spark):
    ids = spark.range(20_000)
    tree = [shard_tree.Shard(0, 0, 0, 1.0), shard_tree.Shard(1, 0, 0, 2.0), shard_tree.Shard(2, 1, 0, 1.0)]
    heavier = [tree[0], tree[1], shard_tree.Shard(2, 1, 0, 4.0)]
    at, then = (shard_tree.descend(F.col("id"), t) for t in (tree, heavier))
    rows = ids.select(at.alias("a"), then.alias("b")).collect()
    assert Counter(r.a for r in rows)[1] / len(rows) == pytest.approx(0.5, abs=0.02)
    assert all(r.b in (r.a, 2) for r in rows)
    # In a tree with two regions, a heavier shard draws rows into its own branch only.
    even = shard_tree.even_tree(40)
    heavier = [leaf._replace(weight=3.0) if leaf.shard == 22 else leaf for leaf in even]
    rows = ids.select(*[shard_tree.descend(F.col("id"), t).alias(n) for n, t in (("a", even), ("b", heavier), ("c", shard_tree.even_tree(41)))]).collect()
    assert len({r.a for r in rows}) == 40 and max(Counter(r.a for r in rows).values()) < 700
    assert all(r.c in (r.a, 40) for r in rows)
    moved = [r for r in rows if r.a != r.b]
    assert moved and all(r.b // 20 == 1 and (r.a // 20 == 0 or r.b == 22 or r.b // 5 == 4) for r in moved)


def test_languages(spark, docs, empty, repeated):
    # Two made-up languages with their own syllables.
    random = np.random.default_rng(4)
    syllables = {"aa": ["the", "ing", "and", "ou"], "bb": ["sch", "ung", "ein", "zu"]}

    def text(lang):
        return " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(80))

    rows = [(i, text(lang), lang) for i in range(40) for lang in ("aa", "bb")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = [(i, text(lang), lang) for i in range(20) for lang in ("aa", "bb")]
    asked += [(90, None, None), (91, "12 %", None)]
    asked = spark.createDataFrame(asked, labelled.schema)
    result = language_id.predict_languages(asked, labelled).collect()
    truth = {(r.doc_id, r.text): r.lang or "und" for r in asked.collect()}
    assert Counter(r.lang_pred for r in result) == Counter(truth.values())
    assert all(0 <= r.score <= 1 for r in result)
    # A language with nothing but long labelled texts is learned too.
    books = [(r[0], "1 " * 15_000 + r[1] * 100 if r[2] == "bb" else r[1], r[2]) for r in rows[:8]]
    books = spark.createDataFrame(books, labelled.schema)
    result = language_id.predict_languages(asked, books).collect()
    assert Counter(r.lang_pred for r in result) == Counter(truth.values())
    numbers = spark.createDataFrame([(1, "½ + ¼"), (2, "10²"), (3, "٣"), (4, "½ ü")], "doc_id long, text string")
    signs = {r.id: r.lang_pred for r in language_id.predict_languages(numbers, labelled).collect()}
    assert [i for i, lang in signs.items() if lang != "und"] == [4]
    unlabelled = asked.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, F.col("lang")))
    identified = language_id.drop_undetermined(unlabelled)
    assert identified.schema.names == asked.schema.names
    assert Counter((r.doc_id, r.lang) for r in identified.collect()) == Counter(
        (r.doc_id, r.lang) for r in asked.collect() if r.lang
    )
    assert language_id.predict_languages(empty, empty).count() == 0
    # Nothing is labelled here; texts with a letter stay all the same.
    assert Counter((r.doc_id, r.text) for r in language_id.drop_undetermined(repeated).collect()) == Counter(
        (r.doc_id, r.text) for r in repeated.collect() if r.text
    )


def test_embedding_groups(spark):
    random = np.random.default_rng(6)
    centres = random.standard_normal((30, 16))
    vectors = np.repeat(centres, 5, axis=0) + random.standard_normal((150, 16)) * 0.08
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0]]
    rows += [(200 + i, v, 1) for i, v in enumerate(odd)] + [(None, rows[0][1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component long")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = embedding_dedup.link_vectors(table).collect()
    assert len(got) == len(rows)
    found = {r.id: r.n_links for r in got if r.id is not None}
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found[i] for i in range(150)) >= 0.9 * links.sum() > 0
    assert all(found[200 + i] == 0 for i in range(len(odd)))
    assert embedding_dedup.link_vectors(table.limit(0)).count() == 0


def test_embeddings_of_a_dense_cluster(spark):
    random = np.random.default_rng(8)
    noise = random.standard_normal((6000, 64)) * np.sqrt(0.1 / 0.9 / 64)
    vectors = noise + random.standard_normal(64) / 8
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert links.sum() > 1000
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.id: r.n_links for r in embedding_dedup.link_vectors(table).collect()}
    assert all(got[i] <= n for i, n in enumerate(links))
    assert sum(got.values()) >= 0.9 * links.sum()


def test_links_of_a_group_larger_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    random = np.random.default_rng(9)
    vectors = random.standard_normal(32) + random.standard_normal((300, 32)) * 0.22
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = local_components(len(unit), *np.nonzero(close))
    assert 0.1 < close.mean() < 0.9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = embedding_dedup.link_vectors(table).collect()
    want = {i: (int(n) - 1, int(first)) for i, (n, first) in enumerate(zip(close.sum(axis=1), label))}
    assert {r.id: (r.n_links, r.component_id) for r in got} == want


def test_surrogates(spark, empty, repeated):
    # Personal data made up for the test.
    card = "4539 1488 0343 6467"
    first = f"Mail Ann.B7@mail3.example.com or +1 (212) 555-0147, card {card}, host 10.20.30.40."
    second = "Mrs. Smith wrote to ann.b7@mail3.example.com; card 4539148803436467. Господин Иванов"
    clean = "Nothing to see in 1999, version 2.5 of 12 parts."
    docs = spark.createDataFrame([(1, first), (2, second), (3, clean), (4, None)], "doc_id long, text string")
    got = by_id(pii_surrogates.replace_entities(docs, "key"))
    a, b = got[1].text, got[2].text
    for private in ("555-0147", "10.20.30.40", card, "ann.b7", "Ann.B7", "Smith", "Иванов"):
        assert private not in a + b
    new = re.search(r"card (\d{4} \d{4} \d{4} \d{4})", a)[1]
    assert new.replace(" ", "") in b and pii_surrogates._luhn(new.replace(" ", "")) == 0
    assert re.search(r"\S+@\S+\.net", a)[0].lower() == re.search(r"[^\s;]+@[^\s;]+\.net", b)[0]
    assert re.search(r"Mrs\. [A-Z]\w+ wrote", b) and re.search(r"Господин [А-Я][а-я]+ров$", b)
    assert got[3].text == clean and got[4].text is None
    assert pii_surrogates.replace_entities(empty, "key").count() == 0
    assert pii_surrogates.replace_entities(repeated, "key").count() == 5


def test_a_person_keeps_one_name(spark):
    # People and numbers made up for the test.
    texts = [
        "Mr. John Smith met Anna Jones. Dr. Smith left; SMITH and Jones wrote, Smith's note says. Order 4539148803436468.",
        "Mrs. Smith knows John Smith and Mr. Kim Lee-Park, and Dr. Kim Lee-Park. The smith works.",
        "A smith and Smith Street, no person.",
        "Господин Иван Петров и Госпожа Петрова",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {i: r.text for i, r in by_id(pii_surrogates.replace_entities(docs, "key")).items()}
    first = re.fullmatch(
        r"Mr\. (\w+ro) (\w+) met (\w+na) (\w+)\. Dr\. (\w+) left; (\w+) and (\w+) wrote, (\w+)'s note says\. Order 4539148803436468\.", got[0])
    john, smith, _, jones, *later = first.groups()
    assert later == [smith, smith.upper(), jones, smith] and smith not in ("Smith", jones)
    second = re.fullmatch(r"Mrs\. (\w+) knows (\w+) (\w+) and Mr\. (\w+ro \w+-\w+), and Dr\. (.+)\. The smith works\.", got[1])
    assert second.groups()[:3] == (smith, john, smith) and second[4] == second[5]
    assert got[2] == texts[2]
    assert re.fullmatch(r"Господин [А-Я][а-я]+мир [А-Я][а-я]+ров и Госпожа [А-Я][а-я]+рова", got[3])


def test_addresses_and_secrets_anywhere_in_a_text():
    # Addresses and tokens made up for the test.
    token, sparse = "3f9a" * 10, "a1b2c3d4" * 4
    for text, kind in (
        ("the resolver is 8.8.8.8 here", "ip"),
        (f"{token} is the key", "secret"),
        (f"key\n{token}", "secret"),
        (f"the key ({token})", "secret"),
        (f"the key {sparse}", "secret"),
    ):
        assert [e.kind for e in pii_surrogates.mentions(text)] == [kind]


def test_surrogates_stay_distinct(spark, monkeypatch):
    draw = pii_surrogates.surrogate

    def narrow(entity, key, attempt=0):
        return draw(entity, key, attempt)[-2:]

    monkeypatch.setattr(pii_surrogates, "surrogate", narrow)
    entities = spark.range(10, 60).selectExpr("'card' AS kind", "CAST(id AS STRING) AS value")
    found = pii_surrogates.assign_surrogates(entities.limit(30), "key").collect()
    assert len({r.stand_in for r in found}) == 30
