"""Benchmark search, vector codes and clusters against brute force, with odd rows."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest

from reviewlens.llm import decontamination, vector_clusters, vector_codes
from reviewlens.llm.fm_index import FmIndex, sort_suffixes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, spans string, items int, name string"
ITEMS = "item_id string, text string, doc_id int"


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for name, item in items:
        item = _words(item)
        length = min(10, len(item))
        phrases = {tuple(item[i : i + length]) for i in range(len(item) - length + 1)} if item else set()
        for i in range(len(words) - length + 1):
            if tuple(words[i : i + length]) in phrases:
                found.add(name or "")
                hit |= set(range(i, i + length))
    return len(words), len(hit), sorted(found)


@pytest.fixture(scope="module")
def passages():
    random = np.random.default_rng(4)
    pool = ["a", "bb", "ccc", "dä", "9", "Eee", "x" * 5000, "zz"]

    def text(n, words=pool):
        return " ".join(random.choice(words, n))

    long = text(40)
    items = [("i2", long), ("i10", long[:60]), ("i1", text(12)), ("short", "bb, CCC"), (None, "9 9 9"), ("none", "..."), ("null", None)]
    items += [("i2", long), ("other", "never seen words " * 5)]
    docs = [None, "", "!!", "bb", "CCC", long, long.upper(), long.replace(" ", "\n--"), "q " + long + " q", "9 9", "9 9 9 9", "bb ccc"]
    docs += [" ".join(long.split(" ")[3:12]), " ".join(long.split(" ")[3:13]), (long + " stop ") * 40]
    docs += [text(60) for _ in range(40)] + [text(30, ["bb", "ccc"]) for _ in range(5)]
    return docs, items


def test_spans_and_items_match_brute_force(spark, passages, monkeypatch):
    docs, items = passages
    table = spark.createDataFrame([(i, t, "s", 1, "n") for i, t in enumerate(docs)] + [(0, None, "s", 1, "n")], DOCS)
    bench = spark.createDataFrame([(*item, 1) for item in items], ITEMS)
    for part_bytes in (decontamination.PHRASE_BYTES, 4000):
        monkeypatch.setattr(decontamination, "PHRASE_BYTES", part_bytes)
        got = decontamination.find_contamination(table, bench).collect()
        assert len(got) == len(docs) + 1
        for r in got:
            n_words, n_hit, names = _expected(docs[r["id"]], items)
            assert (r["n_words"], sum(s["end_word"] - s["first_word"] for s in r["spans"]), r["items"]) == (n_words, n_hit, names)
            data = (docs[r["id"]] or "").encode()
            for s in r["spans"]:
                inside = data[s["first_byte"] : s["end_byte"]].decode()
                assert _words(inside) == _words(docs[r["id"]])[s["first_word"] : s["end_word"]]


def test_search_without_documents_or_items(spark, passages):
    docs, bench = spark.createDataFrame([(1, "bb ccc", "s", 1, "n")], DOCS), spark.createDataFrame([("a", "bb", 1)], ITEMS)
    assert decontamination.find_contamination(docs.limit(0), bench).count() == 0
    r = decontamination.find_contamination(docs, bench.limit(0)).first()
    assert (r["n_words"], r["spans"], r["items"]) == (2, [], [])


def test_benchmark_digests(spark, sf0001):
    got = {r["doc_id"]: r for r in decontamination.contaminated_documents(spark, sf0001).collect()}
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").collect()]
    for d in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        n_words, n_hit, names = _expected(d["text"], [(str(i), t) for i, t in items])
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert tuple(got[d["doc_id"]]) == (d["doc_id"], n_words, n_hit, len(names), digest, n_hit > 0)


def test_index_finds_and_locates_every_phrase():
    random = np.random.default_rng(1)
    codes = np.r_[random.integers(1, 5, 300), np.full(50, 2), random.integers(1, 5, 50)]
    ended = np.r_[codes, 0]
    assert sort_suffixes(ended, 3).tolist() == sorted(range(len(ended)), key=lambda i: ended[i:].tolist())
    index = FmIndex(codes, 7)
    for length in (1, 3, 12):
        phrases = np.array([codes[i : i + length] for i in range(0, 380, 7)] + [[6] * length])
        for phrase, low, high in zip(phrases, *index.search(phrases)):
            places = [i for i in range(len(codes) - length + 1) if (codes[i : i + length] == phrase).all()]
            assert sorted(index.locate(np.arange(low, high)).tolist()) == places


VECTORS = "vec_id long, embedding array<double>, label int, codes string, cluster string"


def _vectors(count, dimension, seed=2):
    random = np.random.default_rng(seed)
    rows = [(3 * i, (random.integers(-3, 4, dimension) / 8).tolist(), int(i % 3) if i % 4 else None, "c", "k") for i in range(count)]
    bad = [None, [math.nan] * dimension, [math.inf] + [0.0] * (dimension - 1), [None] * dimension]
    return rows + [(-1 - i, v, 1, "c", "k") for i, v in enumerate(bad)] + [rows[5]]


def _usable(rows, factor):
    good = [r for r in rows if r[1] and all(v is not None and math.isfinite(v) for v in r[1])]
    return sorted(good), [[math.floor(factor * v) for v in r[1]] for r in sorted(good)]


def _lloyd(x, centres, rounds):
    """Plain rounds over Python integers: final centres, then each row's nearest and its distance."""
    for final in range(rounds + 1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres)) for v in x]
        if final < rounds:
            for i in range(len(centres)):
                mine = [v for v, (_, j) in zip(x, near) if j == i]
                centres[i] = [sum(column) // len(mine) for column in zip(*mine)] if mine else centres[i]
    return centres, near


def test_vector_codes_match_complete_rounds(spark):
    given = _vectors(120, 8)
    coded, books = vector_codes.encode_vectors(spark.createDataFrame(given, VECTORS), entries=16)
    rows, x = _usable(given, vector_codes.FACTOR)
    expected = [[] for _ in rows]
    for p in range(4):
        part = [v[2 * p : 2 * p + 2] for v in x]
        centres, near = _lloyd(part, part[:16], vector_codes.ROUNDS)
        assert books[p].tolist() == centres
        for e, (distance, code) in zip(expected, near):
            e.append((code, distance))
    got = sorted((r["id"], list(zip(r["codes"], r["distances"]))) for r in coded.collect())
    assert got == sorted((r[0], e) for r, e in zip(rows, expected))


def test_clusters_match_complete_rounds(spark):
    given = _vectors(150, 64, seed=9)
    placed, centroids = vector_clusters.cluster_vectors(spark.createDataFrame(given, VECTORS))
    rows, x = _usable(given, vector_clusters.FACTOR)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centres, near = _lloyd(x, [x[i] for i in order[:16]], vector_clusters.ROUNDS)
    assert centroids.tolist() == centres
    assert sorted(map(tuple, placed.collect())) == sorted((r[0], c, d) for r, (d, c) in zip(rows, near))


@pytest.mark.parametrize("job", [vector_codes.vector_codes, vector_clusters.vector_clusters])
def test_vector_reports_add_up(spark, odd, tmp_path, job):
    got = job(spark, odd).collect()
    given = {r["vec_id"]: r["label"] for r in spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding is not null").collect()}
    assert {r["vec_id"] for r in got} == set(given)
    groups = {}
    for r in got:
        of, size = (given[r["vec_id"]], r["error"]) if "error" in r else (r["cluster"], r["distance"])
        groups[of] = groups.get(of, 0) + size
    for r in got:
        if "error" in r:
            assert r["label_error"] == groups[given[r["vec_id"]]] and re.fullmatch("[0-9a-f]{8}", r["code"])
        else:
            assert (r["cluster_inertia"], r["inertia"]) == (groups[r["cluster"]], sum(groups.values()))
    spark.createDataFrame([], VECTORS).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
