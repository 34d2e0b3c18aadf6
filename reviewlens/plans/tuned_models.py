"""Jobs on stored tuned models: storing, comparing, carrying over and retraining them.

A category's four models are tuned once for each state of the input tables and kept in the
shared work folder. Reports, predictions and streams load them, in the same session or a
later one.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.operators import model_store as store
from reviewlens.operators import naive_bayes as NB
from reviewlens.operators.evaluation import evaluate_predictions
from reviewlens.operators.linear_models import Weights, vector_columns, with_margins
from reviewlens.operators.logistic import MODEL_NAMES
from reviewlens.operators.reviews import label_reviews
from reviewlens.operators.sampling import with_fold, with_split
from reviewlens.operators.scoring import score_reviews
from reviewlens.plans import inputs
from reviewlens.plans.features import term_base
from reviewlens.plans.logistic import LogisticRun, snapshot
from reviewlens.plans.naive_bayes import NaiveBayesRun, run_naive_bayes
from reviewlens.plans.prepared import scored_split, term_vectors
from reviewlens.session import job_dir, materialize, path_key, spread
from reviewlens.sources.feed import valid_feed_reviews
from reviewlens.sources.lexicon import parse_lexicon
from reviewlens.sources.tables import read_table

MODEL_ORDER = [*MODEL_NAMES.values(), store.NAIVE_BAYES]


def naive_bayes_parameters(run: NaiveBayesRun) -> dict[tuple[str, str], dict]:
    """What the store keeps of each category's tuned naive Bayes model."""
    final = run.sums.where(F.col("k") == NB.ALL_FOLDS)
    sums, idf = NB.complement_sums(final, run.idf, [NB.ALL_FOLDS])
    best = {r["category"]: r["smoothing"] for r in run.best.collect()}
    found = {}
    for category, smoothing in best.items():
        theta = NB.theta(sums[category, NB.ALL_FOLDS], smoothing)
        found[category, store.NAIVE_BAYES] = {
            "smoothing": smoothing, "theta_0": theta[0], "theta_1": theta[1], "idf": idf[category],
        }
    return found


def logistic_parameters(run: LogisticRun) -> dict[tuple[str, str], dict]:
    """What the store keeps of each category's tuned logistic models."""
    found = {}
    for fit in run.tuned():
        intercept, coefficients = fit.pipeline_coefficients()
        penalty, mix = fit.grid[fit.best_index]
        numbers = {
            "reg_param": penalty, "elastic_net_param": mix, "intercept": intercept, "coefficient": coefficients,
        }
        if fit.mode != "TfidfOnly":
            numbers |= {"mean": fit.lex_mean, "deviation": fit.lex_sd}
        if fit.mode != "LexiconOnly":
            numbers["idf"] = run.prepared().idf[fit.category]
        found[fit.category, MODEL_NAMES[fit.mode]] = numbers
    return found


def _check_labels(base: DataFrame) -> None:
    """Both labels must occur among the training rows of every category."""
    train = base.where("split = 'train'").groupBy("category")
    one_sided = train.agg(F.countDistinct("label").alias("labels")).where("labels < 2").collect()
    if one_sided:
        names = ", ".join(sorted(r["category"] for r in one_sided))
        raise ValueError(f"training rows hold one label only in: {names}")


def tuned_model_store_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Tune all four models of every category and make them the current ones of a store."""
    base = materialize(term_base(spark, data_dir))
    _check_labels(base)
    models = naive_bayes_parameters(run_naive_bayes(base)) | logistic_parameters(LogisticRun(spark, data_dir))
    return store.store_models(store.model_rows(spark, models), folder)


def model_folder(spark: SparkSession, data_dir: str) -> str:
    """The store that belongs to the present state of the input tables."""
    state = hashlib.sha256(repr(snapshot(spark, data_dir)).encode()).hexdigest()[:16]
    return job_dir(spark, "models", path_key(data_dir), state)


def tuned_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every category's tuned models, so that later jobs need not tune again.

    Returns the stored rows: ``category, model_name, parameter, position, value``.
    """
    return tuned_model_store_to(spark, data_dir, model_folder(spark, data_dir))


def current_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored models of the present input; tuned and stored by the first job that asks."""
    folder = model_folder(spark, data_dir)
    if store.has_models(spark, folder):
        return store.load_models(spark, folder)
    return tuned_model_store_to(spark, data_dir, folder)


def with_stored_margins(rows: DataFrame, models: DataFrame, names=tuple(MODEL_ORDER)) -> DataFrame:
    """``rows`` with ``margins``: what each named model of their category says, positive above 0.

    ``rows`` needs ``category`` and the columns of ``vector_columns``, which are dropped.
    """
    weights = store.model_weights(models.where(F.col("model_name").isin(*names)))
    return with_margins(rows, {c: Weights.side_by_side([named[n] for n in names]) for c, named in weights.items()})


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test reviews as vectors of lexicon and term counts."""
    test = scored_split(spark, data_dir, "text").where("split = 'test'")
    return term_vectors(test).select("review_id", "category", "label", *vector_columns())


def stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test review predicted by each stored model of its category."""
    scored = with_stored_margins(test_rows(spark, data_dir), current_models(spark, data_dir))
    names = F.array(*[F.lit(n) for n in MODEL_ORDER]).alias("model_name")
    each = scored.select("review_id", "category", "label", F.explode(F.arrays_zip(names, "margins")).alias("m"))
    return each.select(
        "review_id", "category", "label", "m.model_name", F.col("m.margins").alias("margin"),
        (F.col("m.margins") > 0).cast("double").alias("prediction"),
    )


def model_pair_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two models of a category compared review by review (McNemar's signed statistic).

    Metrics that are close say little; ``z`` far from 0 says that one model is right where
    the other is wrong more often than chance would have it.
    """
    scored = with_stored_margins(test_rows(spark, data_dir), current_models(spark, data_dir))
    right = {n: (F.col("margins")[i] > 0) == (F.col("label") == 1.0) for i, n in enumerate(MODEL_ORDER)}
    pairs = F.array(*[
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), right[a].alias("a"), right[b].alias("b"))
        for a, b in combinations(sorted(MODEL_ORDER), 2)
    ])
    counted = scored.select("category", F.explode(pairs).alias("p")).select("category", "p.*").groupBy(
        "category", "model_a", "model_b"
    ).agg(
        F.count_if(F.col("a") & F.col("b")).alias("both_right"),
        F.count_if(F.col("a") & ~F.col("b")).alias("only_a_right"),
        F.count_if(~F.col("a") & F.col("b")).alias("only_b_right"),
        F.count_if(~F.col("a") & ~F.col("b")).alias("both_wrong"),
    )
    return counted.withColumn("z", signed_mcnemar(F.col("only_a_right"), F.col("only_b_right")))


def signed_mcnemar(only_a: Column, only_b: Column) -> Column:
    """McNemar's statistic with its sign, without continuity correction; 0 if nothing differs."""
    differ = only_a + only_b
    return F.when(differ > 0, (only_a - only_b) / F.sqrt(differ)).otherwise(0.0)


def cross_category_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each category's models predict the test reviews of every category.

    One pass over the test reviews scores them with all models at once. ``f1_loss`` is what
    a category loses by taking another one's model instead of its own.
    """
    models = store.model_weights(current_models(spark, data_dir))
    every = [(c, n, models[c][n]) for c in sorted(models) for n in MODEL_ORDER if n in models[c]]
    rows = test_rows(spark, data_dir).withColumn("all", F.lit("all"))
    scored = with_margins(rows, {"all": Weights.side_by_side([w for _, _, w in every])}, by="all")
    learned = F.array(*[
        F.struct(F.lit(c).alias("train_category"), F.lit(n).alias("model_name")) for c, n, _ in every
    ])
    each = scored.select(
        F.col("category").alias("test_category"), "label", F.explode(F.arrays_zip(learned.alias("model"), "margins")).alias("m")
    ).select("test_category", "label", "m.model.*", (F.col("m.margins") > 0).cast("double").alias("prediction"))
    counts = materialize(evaluate_predictions(each, ["train_category", "test_category", "model_name"]))
    own = counts.where("train_category = test_category").select("test_category", "model_name", F.col("f1").alias("own_f1"))
    return counts.join(F.broadcast(own), ["test_category", "model_name"], "left").select(
        "train_category", "test_category", "model_name", "tn", "fp", "fn", "tp", "accuracy", "f1",
        (F.col("own_f1") - F.col("f1")).alias("f1_loss"),
    )


def retrain_with_feed_to(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Retrain naive Bayes with the landed reviews; better models replace those in the store."""
    base = materialize(term_base(spark, data_dir))
    _check_labels(base)
    landed = valid_feed_reviews(read_table(spark, data_dir, "review_feed")).withColumnRenamed("line_id", "review_id")
    landed = with_fold(label_reviews(landed).withColumn("split", F.lit("train")))
    known = F.broadcast(base.where("split = 'train'").select("category").distinct())
    added = term_vectors(landed.join(known, "category", "left_semi")).select(base.columns)
    runs = {"old": run_naive_bayes(base), "new": run_naive_bayes(base.unionByName(added))}

    def summary(name: str) -> DataFrame:
        rows = (base if name == "old" else base.unionByName(added)).where("split = 'train'")
        sizes = rows.groupBy("category").agg(F.count("*").alias(f"{name}_rows"))
        scores = evaluate_predictions(runs[name].predictions, ["category"])
        return sizes.join(scores.select("category", F.col("f1").alias(f"{name}_f1")), "category")

    better = (F.col("new_f1") > F.col("old_f1")) & (F.col("new_rows") > F.col("old_rows"))
    compared = materialize(
        summary("old").join(summary("new"), "category")
        .select("category", "old_rows", "new_rows", "old_f1", "new_f1", better.alias("promoted"))
    )
    promoted = {r["category"] for r in compared.where("promoted").collect()}
    if promoted:
        learned = {unit: p for unit, p in naive_bayes_parameters(runs["new"]).items() if unit[0] in promoted}
        store.replace_some(store.model_rows(spark, learned), folder)
    return compared


def retrain_with_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each category's naive Bayes model gains from the landed reviews.

    The retrained models that beat the old ones on the same test reviews are stored beside
    the unchanged others, in a store of their own that starts as a copy of the tuned models.
    """
    folder = f"{model_folder(spark, data_dir)}-retrained"
    store.store_models(current_models(spark, data_dir), folder)
    return retrain_with_feed_to(spark, data_dir, folder)


HYBRID = MODEL_NAMES["Hybrid"]


def label_unrated(reviews: DataFrame, lexicon_lines: DataFrame, models: DataFrame) -> DataFrame:
    """Probability and label of every review without a rating, from its category's hybrid model."""
    unrated = spread(reviews.select("review_id", "category", "rating", "text").where("rating is null and length(text) > 0"))
    scored = score_reviews(unrated, parse_lexicon(lexicon_lines), keep=("text",))
    rows = term_vectors(scored).select("review_id", "category", *vector_columns())
    probability = 0.5 * (1.0 + F.tanh(0.5 * F.col("margins")[0]))
    return with_stored_margins(rows, models, (HYBRID,)).select(
        "review_id", "category", probability.alias("probability"), (probability > 0.5).cast("double").alias("prediction")
    )


def label_unrated_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment of reviews without a star rating, which validation would lose."""
    reviews, lines = (read_table(spark, data_dir, name) for name in ("reviews", "lexicon_lines"))
    return label_unrated(reviews, lines, current_models(spark, data_dir))


def leak_free_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each model's F1 comes from test reviews whose copies it was trained on.

    A test review is leaked if a training review of its category has the same reviewer,
    product and text. Texts are compared by their SHA-256 digest.
    """
    valid = inputs.valid_reviews(spark, data_dir, "reviewer_id", "product_id")
    copy = ["category", "reviewer_id", "product_id", "digest"]
    keyed = with_split(valid).select("review_id", "split", *copy[:3], F.sha2("text", 256).alias("digest"))
    trained = keyed.where("split = 'train'").select(*copy).distinct()
    leaked = keyed.where("split = 'test'").join(trained, copy, "left_semi").select("review_id", F.lit(True).alias("leaked"))
    marked = materialize(
        stored_predictions(spark, data_dir).join(leaked, "review_id", "left").withColumn("leaked", F.coalesce("leaked", F.lit(False)))
    )
    keys = ["category", "model_name"]
    every = evaluate_predictions(marked, keys).select(*keys, F.col("f1").alias("f1_all"))
    clean = evaluate_predictions(marked.where("not leaked"), keys).withColumnRenamed("f1", "f1_clean")
    sizes = marked.groupBy(*keys).agg(F.count_if("leaked").alias("leaked_rows"))
    joined = sizes.join(every, keys).join(clean, keys, "left").fillna(0, ["tn", "fp", "fn", "tp"])
    return joined.select(
        *keys, "leaked_rows", "tn", "fp", "fn", "tp", "f1_all", "f1_clean", (F.col("f1_all") - F.col("f1_clean")).alias("inflation")
    )


# Ranges of scores within which single scores are ranked.
SCORE_RANGES = 4096


def area_under_roc(scores: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, positive_count, negative_count, area_under_roc`` from ``label`` and ``margin``.

    Counts are added up over ranges of scores first and then inside each range, so no task
    ranks all rows of a group.
    """
    place = F.floor((0.5 + 0.5 * F.tanh(0.5 * F.col("margin"))) * SCORE_RANGES).alias("range")
    counts = materialize(
        scores.groupBy(*keys, place, "margin").agg(
            F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")
        )
    )
    earlier = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("n")).select(
        *keys, "range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("below")
    )
    lower = Window.partitionBy(*keys, "range").orderBy("margin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("inside", F.coalesce(F.sum("n").over(lower), F.lit(0))).join(ranges, [*keys, "range"])
    won = F.sum(F.col("p") * (F.col("below") + F.col("inside") + F.col("n") / 2))
    totals = ranked.groupBy(*keys).agg(F.sum("p").alias("positive_count"), F.sum("n").alias("negative_count"), won.alias("won"))
    area = F.try_divide("won", F.col("positive_count").cast("double") * F.col("negative_count"))
    return totals.select(*keys, "positive_count", "negative_count", area.alias("area_under_roc"))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each model scores a positive test review above a negative one."""
    return area_under_roc(stored_predictions(spark, data_dir), ["category", "model_name"])
