"""Features and models on small rows built here, checked against worked values and
against single-model pyspark.ml fits."""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from reviewlens.functions import text as T
from reviewlens.operators import features as FT
from reviewlens.operators import naive_bayes as NB
from reviewlens.operators.linear_models import with_margins


def test_bucket_examples(spark):
    # Published bucket positions of single terms in 10,000 buckets.
    want = {"": 3372, "a": 6467, "ab": 6919, "abc": 7976, "abcd": 7100, "abcde": 6384, "good": 6168,
            "great": 750, "bad": 7956, "love": 6240, "product": 447}
    df = spark.createDataFrame([(k,) for k in want], "token string")
    got = {r["token"]: r["bucket"] for r in FT.token_buckets(df).collect()}
    assert got == want


def test_tokenize_edges(spark):
    df = spark.createDataFrame([(1, "a  b"), (2, " a"), (3, "a "), (4, ""), (5, " ")], "review_id int, clean_text string")
    got = {r["review_id"]: r["tokens"] for r in T.tokenize(df).collect()}
    assert got == {1: ["a", "", "b"], 2: ["", "a"], 3: ["a"], 4: [""], 5: []}


def test_word_tokens_rules(spark):
    # Kelvin sign and dotted capital I lower-case to ASCII before deletion.
    df = spark.createDataFrame([("good,bad <br />don't café King İt 123",)], "t string")
    assert df.select(T.word_tokens(F.col("t"))).first()[0] == ["goodbad", "br", "dont", "caf", "king", "it"]
    assert df.select(T.clean_text(F.col("t"))).first()[0] == "goodbad br dont caf ing t "


def test_idf_example(spark):
    rows = [(1, "c", 0, 1.0), (1, "c", 2, 2.0), (2, "c", 0, 1.0), (2, "c", 1, 1.0), (3, "c", 0, 1.0), (3, "c", 2, 1.0)]
    entries = spark.createDataFrame(rows, "review_id long, category string, bucket int, term_count double")
    sizes = spark.createDataFrame([("c", 3)], "category string, m long")
    idf = {r["bucket"]: r["idf"] for r in FT.idf_table(entries, sizes).where("bucket < 4").collect()}
    assert [round(idf[b], 6) for b in range(4)] == [0.0, 0.693147, 0.287682, 1.386294]


def test_scaling_example(spark):
    df = spark.createDataFrame([(1, "c", 1, 0, 2, 0), (2, "c", 1, 1, 0, 0), (3, "c", 1, 0, 1, 0)],
                               "review_id int, category string, sentiment_score int, word_count int, "
                               "positive_count int, negative_count int")
    out = FT.scaled_lexicon(df, FT.lexicon_scaling(df)).where("review_id = 1").first()
    assert [round(out[n], 4) for n in FT.SCALED_NAMES] == [0.0, -0.5774, 1.0, 0.0]


def _nb_inputs(spark):
    rows = [(1, "c", 0, 0.0, 2.0, [(0, 1.0), (2, 2.0)]), (2, "c", 1, 1.0, 1.0, [(1, 3.0), (2, 1.0)]),
            (3, "c", 2, 1.0, 1.0, [(0, 1.0), (1, 1.0)])]
    flat = [(rid, c, f, y, w, b, v) for rid, c, f, y, w, e in rows for b, v in e]
    return spark.createDataFrame(flat, "review_id long, category string, fold int, label double, "
                                       "class_weight double, bucket int, value double")


def test_naive_bayes_theta_example(spark, monkeypatch):
    monkeypatch.setattr(NB, "NUM_BUCKETS", 3)
    sums = NB.fitset_sums(NB.fold_sums(_nb_inputs(spark)), 3, include_folds=False)
    theta = {(r["label"], r["bucket"]): r["theta"] for r in NB.theta_table(sums, 1.0).collect()}
    assert [round(theta[(0.0, j)], 6) for j in range(3)] == [1.504077, 0.587787, 1.504077]
    assert [round(theta[(1.0, j)], 6) for j in range(3)] == [1.098612, 2.197225, 0.587787]


def test_naive_bayes_predictions_match_spark(spark, monkeypatch):
    monkeypatch.setattr(NB, "NUM_BUCKETS", 3)
    rng = np.random.default_rng(7)
    rows = []
    for i in range(40):
        x = rng.poisson(1.0, 3).astype(float)
        rows.append((i, float(rng.random() < 0.6), float(rng.choice([0.5, 1.5])), x))
    train, test = rows[:30], rows[30:]
    spark_nb = NaiveBayes(modelType="complement", smoothing=0.5, weightCol="w").fit(
        spark.createDataFrame([(y, w, Vectors.dense(x)) for _, y, w, x in train], ["label", "w", "features"]))
    want = [spark_nb.predict(Vectors.dense(x)) for *_, x in test]
    entries = spark.createDataFrame([(i, "c", 0, y, w, b, float(v)) for i, y, w, x in train for b, v in enumerate(x) if v],
                                    "review_id long, category string, fold int, label double, class_weight double, bucket int, value double")
    sums = NB.fitset_sums(NB.fold_sums(entries), 3, include_folds=False)
    idf = spark.createDataFrame([("c", b, 1.0) for b in range(3)], "category string, bucket int, idf double")
    models = NB.weights(sums, idf, 0, (0.5,))
    vectors = [(i, NB.model_key("c", -1), [0.0] * 4, [0, 1, 2], x.tolist()) for i, _, _, x in test]
    rows = spark.createDataFrame(vectors, "review_id long, model string, lex array<double>, idx array<int>, val array<double>")
    got = {r["review_id"]: float(r["margins"][0] > 0) for r in with_margins(rows, models, by="model").collect()}
    assert [got[i] for i, *_ in test] == want


# Feed lines made up for the test, including malformed and dirty ones.
FEED_LINES = [
    '{"rating":5.0,"text":"good","title":"t","extra":[1]}',
    '{"rating":5,"text":"good"}',
    '{"rating":4.0,"text":" "}',
    '{"rating":4.0,"text":""}',
    '{"rating":4.0,"text":null}',
    '{"text":"good"}',
    '{"rating":"4","text":"good"}',
    '{"rating":"NaN","text":"x"}',
    '{broken',
    '',
    '{"rating": 3.0, "title": "caf\\u00e9", "text": "tr',
    '{"rating":5,"text":5}',
    '{"rating":5,"text":{"a":1}}',
    '{"rating":"Infinity","text":"x"}',
    '{"rating":4,"text":"x"} xyz',
    '{"rating":4,"text":"x"}{"rating":4,"text":"x"}',
    "{'rating':4,'text':'x'}",
    '{"rating":4,"text":"x"},{"rating":4}',
    '[{"rating":4,"text":"x"}]',
]


def _expected_reason(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    r = obj.get("rating")
    if not (isinstance(r, (int, float)) and not isinstance(r, bool)) and r != "NaN":
        return "no_rating"
    if not isinstance(obj.get("text"), str):
        return "no_text"
    if obj["text"] == "":
        return "empty_text"
    return None


def test_remove_stop_words_matches_default_list(spark, sf001):
    from pyspark.ml.feature import StopWordsRemover

    from reviewlens.plans import reviews

    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    assert len(StopWordsRemover.loadDefaultStopWords("english")) == 181
    assert {"not", "no", "nor", "a", "the"} <= stop and not {"dont", "isnt", ""} & stop
    toks = {r["review_id"]: r["tokens"] for r in reviews.tokenize(spark, sf001).collect()}
    got = {r["review_id"]: r["filtered_tokens"] for r in reviews.remove_stop_words(spark, sf001).collect()}
    assert got.keys() == toks.keys()
    for rid, tokens in toks.items():
        assert got[rid] == [t for t in tokens if t.lower() not in stop]


def test_hashed_tf_matches_term_by_term_counting(spark, sf0001):
    from collections import Counter

    from pyspark.ml.feature import HashingTF

    from reviewlens.plans import features, reviews

    hasher = HashingTF(numFeatures=T.NUM_BUCKETS)
    filtered = {r["review_id"]: r["filtered_tokens"] for r in reviews.remove_stop_words(spark, sf0001).collect()}
    index = {t: hasher.indexOf(t) for t in {t for toks in filtered.values() for t in toks}}
    want = {(rid, b): float(c) for rid, toks in filtered.items() for b, c in Counter(index[t] for t in toks).items()}
    got = {(r["review_id"], r["bucket"]): r["term_count"] for r in features.hashed_tf(spark, sf0001).collect()}
    assert got == want


def test_idf_matches_spark_idf_per_category(spark, sf0001):
    from pyspark.ml.feature import IDF

    from reviewlens.plans import features

    base = features.term_base(spark, sf0001)
    ours = {(r["category"], r["bucket"]): r["idf"] for r in features.idf_weights(spark, sf0001).collect()}
    values = {(r["review_id"], r["bucket"]): r["value"] for r in features.tfidf_features(spark, sf0001).collect()}
    for cat in [r["category"] for r in base.select("category").distinct().collect()]:
        rows = base.where(F.col("category") == cat)
        model = IDF(inputCol="raw_features", outputCol="tfidf").fit(rows.where("split = 'train'"))
        idf = model.idf.toArray()
        assert max(abs(ours[(cat, b)] - idf[b]) for b in range(T.NUM_BUCKETS)) < 1e-9
        for r in model.transform(rows).select("review_id", "tfidf").collect():
            v = r["tfidf"]
            for b, x in zip(v.indices, v.values):
                assert abs(values[(r["review_id"], int(b))] - x) < 1e-9
