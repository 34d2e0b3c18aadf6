"""The whole corpus pipeline on a small documents table."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import corpus_pipeline
from reviewlens.llm import byte_bpe


def test_pipeline_encodes_one_document_of_each_text(spark, sf0001):
    given = {r["doc_id"]: r for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    encoded = corpus_pipeline.run(spark, sf0001).collect()
    with open(byte_bpe.ranks_path(), "rb") as file:
        tokens = {rank: token for token, rank in byte_bpe.parse_ranks(file.read()).items()}
    copies = Counter()
    for r in encoded:
        text = b"".join(tokens[i] for i in r["ids"]).decode()
        assert text == given[r["doc_id"]]["text"] and r["n_tokens"] == len(r["ids"])
        assert any(map(str.isalpha, text))
        copies[r["doc_id"]] += 1
    assert max(copies.values()) <= 3
    texts = Counter(re.sub(r"[\x20\x09-\x0D]", "", given[i]["text"]) for i in copies)
    assert max(texts.values()) == 1
    words = defaultdict(int)
    for i, n in copies.items():
        words[given[i]["source"]] += n * len(given[i]["text"].split())
    assert len(words) == len({r["source"] for r in given.values()})
