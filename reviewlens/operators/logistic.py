"""Class-weighted elastic-net logistic regression per category, tuned by cross-validation.

The search of a category fits every feature mode on every fitting set (all training rows
but one fold, or all of them) for every penalty of the grid. Training rows are packed into
shards of bounded size, and the search runs in three steps:

1. The first shard of each category follows the penalties from strong to weak, one task for
   each mode and fitting set.
2. Where a category has more than one shard, these models are only the start. Each round sums
   losses and slopes over all shards, for all unfinished models in one pass; the first shard,
   which lends its curvature, then gives the next models. What a few rounds leave, mostly weak
   penalties, needs the curvature of all rows: it descends by quasi-Newton steps, each with one
   pass for all models, before the rounds go on. A fit ends when the duality gap shows that the
   objective over all rows is within a millionth of its minimum, or when the next step promises
   only a small part of that. One that does not get there is an error.
3. One pass counts how each model predicts the fold it was not fitted on.

Held-out weighted F1 picks the grid point; the winner's fit on all training rows is the tuned
model. The driver holds coefficient vectors (models x features), never rows.

Lexicon features enter as raw counts. The standardisation over the fitting rows makes the fit
invariant to centring and scaling; reported coefficients are restated on lexicon features
scaled over the training rows.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import NUM_BUCKETS
from reviewlens.operators import logistic_solver as solver
from reviewlens.operators.features import LEXICON_FEATURES, MODES
from reviewlens.operators.sampling import NUM_FOLDS
from reviewlens.session import materialize, share_package

REG_GRID = (1.0, 0.1, 0.01, 0.001)
ELASTIC_NET_GRID = (0.0, 0.25, 0.5, 0.75, 1.0)
MODEL_NAMES = {"LexiconOnly": "LR [LexiconOnly]", "TfidfOnly": "LR [TfidfOnly]", "Hybrid": "LR [Hybrid]"}
LEAD = len(LEXICON_FEATURES)
# Rows that one task solves on its own.
SHARD_ROWS = 200_000
# Coefficients that descend together. The driver holds about 200 bytes for each.
TOGETHER = 6_000_000
# Log-odds of a model whose fitting rows all have one label.
CERTAIN = 40.0
# How firmly a round holds the models near those of the round before: at least, after a round
# that made them worse, and where the fit counts as failed.
DAMPING, MORE_DAMPING, MOST_DAMPING = 1e-3, 1e-2, 1e4
# A fit ends where its next step promises less than this share of the tolerance.
PROMISED = 0.03
# Earlier steps that correct the first shard's curvature.
KEPT_MOVES = 8
# Rounds after which the curvature of the first shard is not trusted with what is unfinished.
TRUSTED_ROUNDS = 4


def grid_points(reg_grid=REG_GRID, en_grid=ELASTIC_NET_GRID) -> list[tuple[float, float]]:
    """Grid in search order: regularisation outer, elastic-net mixing inner."""
    return [(float(r), float(a)) for r in reg_grid for a in en_grid]


def weighted_f1(counts: np.ndarray) -> np.ndarray:
    """Support-weighted F1 from (..., 4) arrays of tn, fp, fn, tp; 0 where undefined."""
    tn, fp, fn, tp = (counts[..., i] for i in range(4))
    n = tn + fp + fn + tp

    def ratio(a, b):
        return np.where(b > 0, a / np.where(b > 0, b, 1), 0.0)

    negative, positive = ratio(2 * tn, 2 * tn + fp + fn), ratio(2 * tp, 2 * tp + fp + fn)
    return ratio((tn + fp) * negative + (fn + tp) * positive, n)


@dataclass
class ModeFit:
    """The search of one category and mode."""

    category: str
    mode: str
    grid: list[tuple[float, float]]
    mean_f1: list[float]
    best_index: int
    coef: np.ndarray  # the tuned model on raw lexicon counts and TF-IDF values, intercept last
    lex_mean: np.ndarray  # unweighted training mean of the lexicon features
    lex_sd: np.ndarray  # unweighted training sample deviation of the lexicon features

    def pipeline_coefficients(self) -> tuple[float, np.ndarray]:
        """(intercept, coefficients) on the model's input features (scaled lexicon, TF-IDF)."""
        beta, b = self.coef[:-1].copy(), float(self.coef[-1])
        if self.mode != "TfidfOnly":
            b += float(beta[:LEAD] @ self.lex_mean)
            beta[:LEAD] *= self.lex_sd
        return b, beta


# --- packed rows -----------------------------------------------------------------------

PACKED = "category string, shard int, lex binary, lens binary, idx binary, val binary, label binary, w binary, fold binary"


def pack_rows(train: DataFrame, row_counts: dict[str, int], shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for each shard of a category's training rows, with its numbers as arrays.

    ``train``: ``review_id, category, fold, label, w, lex, idx, val`` (raw term counts).
    """
    spark = train.sparkSession
    share_package(spark)
    shards = [(c, max(1, -(-n // shard_rows))) for c, n in row_counts.items()]
    table = F.broadcast(spark.createDataFrame(shards, "category string, shards int"))
    spread = train.join(table, "category").withColumn("shard", F.pmod(F.xxhash64("review_id"), "shards").cast("int"))

    def pack(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        lens = pdf["idx"].map(len).to_numpy(np.int64)

        def joined(name, kind):
            return np.concatenate([*pdf[name], np.zeros(0)]).astype(kind).tobytes()

        numbers = {
            "lex": np.vstack(pdf["lex"]).astype(float).tobytes(), "lens": lens.tobytes(),
            "idx": joined("idx", np.int64), "val": joined("val", float),
            "label": pdf["label"].to_numpy(float).tobytes(), "w": pdf["w"].to_numpy(float).tobytes(),
            "fold": pdf["fold"].to_numpy(np.int64).tobytes(),
        }
        return pd.DataFrame([{"category": key[0], "shard": key[1], **numbers}])

    packed = spread.drop("shards").groupBy("category", "shard").applyInPandas(pack, PACKED)
    # Dealt out again, as shards are few and heavy to solve.
    return packed.repartition(2 * sum(n for _, n in shards) + 1)


@dataclass
class Statistics:
    """What the fits of a category share: weights and deviations of each fitting set."""

    idf: np.ndarray
    weight: np.ndarray  # (K,) summed weight
    positive: np.ndarray  # (K,) summed weight of label 1
    deviation: np.ndarray  # (K, LEAD + buckets)

    def columns(self, mode: str, k: int) -> np.ndarray:
        """The features that vary in fitting set ``k``, as positions in ``deviation``."""
        varies = np.flatnonzero(self.deviation[k] > 0)
        if mode == "LexiconOnly":
            return varies[varies < LEAD]
        return varies[varies >= LEAD] if mode == "TfidfOnly" else varies


def _arrays(shard) -> tuple[np.ndarray, ...]:
    kinds = {"lens": np.int64, "idx": np.int64, "fold": np.int64}
    names = ("lex", "lens", "idx", "val", "label", "w", "fold")
    lex, *rest = (np.frombuffer(shard[n], kinds.get(n, float)) for n in names)
    return lex.reshape(-1, LEAD), *rest


def _rows(shard, stats: Statistics, mode: str, k: int, inside: bool) -> solver.Rows:
    """A shard's rows in fitting set ``k`` (or left out of it), standardised for ``mode``."""
    lex, lens, idx, val, label, weight, fold = _arrays(shard)
    last = len(stats.weight) - 1
    mask = np.full(len(fold), k == last) | (fold != k)
    mask = mask if inside else ~mask
    columns = stats.columns(mode, k)
    dense = columns[columns < LEAD]
    place = np.full(len(stats.deviation[k]), -1)
    place[columns] = np.arange(len(columns)) - len(dense)
    at = np.where(np.repeat(mask, lens), place[LEAD + idx], -1)
    if mode == "LexiconOnly":
        at[:] = -1
    row = np.repeat(np.arange(len(lens)), lens)
    scaled = val * stats.idf[idx] / np.where(at >= 0, stats.deviation[k][LEAD + idx], 1.0)
    return solver.Rows(
        lex[mask][:, dense] / stats.deviation[k][dense],
        np.bincount(row[at >= 0], minlength=len(lens))[mask],
        at[at >= 0], scaled[at >= 0], label[mask], weight[mask] / stats.weight[k], len(columns),
    )


def _raw_rows(shard, idf: np.ndarray) -> dict[int, dict[int, solver.Rows]]:
    """A shard's rows by fold and by width (lexicon features alone, or all), not standardised.

    All fitting sets and modes share them, so that a pass prepares each row once.
    """
    lex, lens, idx, val, label, weight, fold = _arrays(shard)
    val = val * idf[idx]
    out = {}
    for f in np.unique(fold).tolist():
        mask = fold == f
        entries = np.repeat(mask, lens)
        mine = lex[mask], lens[mask], idx[entries], val[entries], label[mask], weight[mask]
        none = np.zeros_like(mine[1]), idx[:0], val[:0]
        out[f] = {
            LEAD: solver.Rows(mine[0], *none, *mine[4:], LEAD),
            LEAD + NUM_BUCKETS: solver.Rows(*mine, LEAD + NUM_BUCKETS),
        }
    return out


# --- sums over shards --------------------------------------------------------------------

def _sums(packed: DataFrame, of_shard: Callable, values) -> dict:
    """``of_shard(row, values)`` returns arrays by key; the sum of each over all shards."""
    context = packed.sparkSession.sparkContext
    sent = context.broadcast(values)
    try:
        parts = packed.rdd.flatMap(lambda row: of_shard(row, sent.value).items())
        return parts.reduceByKey(operator.add, context.defaultParallelism).collectAsMap()
    finally:
        sent.destroy()


def statistics(packed: DataFrame, idf: dict[str, np.ndarray], num_folds: int) -> dict[str, Statistics]:
    """Weights and deviations of every category's fitting sets, in one pass."""
    width = LEAD + NUM_BUCKETS

    def moments(shard, idf):
        lex, lens, idx, val, label, weight, fold = _arrays(shard)
        val = val * idf[shard["category"]][idx]
        out = np.zeros((num_folds + 1, 2, width + 3))
        for k in range(num_folds + 1):
            w = weight if k == num_folds else weight * (fold != k)
            spread = np.repeat(w, lens)
            for power in (1, 2):
                out[k, power - 1, :LEAD] = w @ lex**power
                out[k, power - 1, LEAD:width] = np.bincount(idx, spread * val**power, NUM_BUCKETS)
            out[k, 0, width:] = w.sum(), (w * w).sum(), (w * label).sum()
        return {shard["category"]: out}

    found = {}
    for category, sums in _sums(packed, moments, idf).items():
        total, squares, positive = sums[:, 0, width:].T
        safe = np.where(total > 0, total, 1.0)[:, None]
        square = sums[:, 1, :width] / safe
        spread = square - (sums[:, 0, :width] / safe) ** 2
        # Sums of a constant feature cancel up to rounding only.
        spread = np.where(spread > 1e-12 * square, spread, 0.0) * safe
        freedom = (total - squares / safe[:, 0])[:, None]
        deviation = np.sqrt(np.where(freedom > 0, spread / np.where(freedom > 0, freedom, 1.0), 0.0))
        found[category] = Statistics(idf[category], total, positive, deviation)
    return found


# --- the search --------------------------------------------------------------------------

def _first_shards(packed: DataFrame) -> tuple[DataFrame, set[str]]:
    """The first shard of each category, one in each partition, and the categories that have more."""
    found = packed.groupBy("category").agg(F.min("shard").alias("shard"), F.count("*").alias("shards")).collect()
    first = packed.sparkSession.createDataFrame([(r["category"], r["shard"]) for r in found], "category string, shard int")
    rows = packed.join(F.broadcast(first), ["category", "shard"])
    # Large ones first, as they take longest.
    dealt = rows.repartitionByRange(max(1, len(found)), F.desc(F.octet_length("idx")), "category")
    return materialize(dealt), {r["category"] for r in found if r["shards"] > 1}


def _on_first_shards(first: DataFrame, units: list[tuple[str, int]], solve: Callable, values) -> dict:
    """``solve(shard, mode, k, values)`` for every category, mode and fitting set, a task for each."""
    # One branch for each mode and fitting set: its tasks read the packed rows side by side.
    branches = [first.withColumns({"mode": F.lit(m), "k": F.lit(k)}) for m, k in units]
    return _sums(reduce(DataFrame.union, branches), lambda s, values: solve(s, s["mode"], s["k"], values), values)


def _own_rows(shard, stats: Statistics, mode: str, k: int) -> solver.Rows:
    """A shard's rows in fitting set ``k`` with weights that sum to 1."""
    rows = _rows(shard, stats, mode, k, True)
    rows.weight = rows.weight / (rows.weight.sum() or 1.0)
    return rows


def _start(first: DataFrame, stats: dict[str, Statistics], spread: set[str], units: list[tuple[str, int]], grid) -> dict:
    """The first shards' own models: ``(category, mode, k)`` to (grid, width + 1).

    Those of the categories in ``spread`` are a start only and end early.
    """

    def solve(shard, mode, k, stats):
        mine = stats[shard["category"]]
        rows = _own_rows(shard, mine, mode, k)
        x = np.zeros((len(grid), rows.width + 1))
        positive = mine.positive[k] / mine.weight[k] if mine.weight[k] > 0 else 0.5
        if min(positive, 1 - positive) < 1e-12:
            x[:, -1] = CERTAIN if positive > 0.5 else -CERTAIN
        else:
            x[:, -1] = math.log(positive / (1 - positive))
            if 1e-12 < rows.weight @ rows.label < 1 - 1e-12:
                x = solver.follow_path(rows, x[0], grid, solver.approach if shard["category"] in spread else solver.minimise)
        return {(shard["category"], mode, k): x}

    return _on_first_shards(first, units, solve, stats)


def search(
    packed: DataFrame,
    idf: dict[str, np.ndarray],
    lexicon_stats: dict[str, tuple[np.ndarray, np.ndarray]],
    modes=MODES,
    grid=None,
    num_folds: int = NUM_FOLDS,
) -> list[ModeFit]:
    """Fit and cross-validate every model of every category in ``packed`` (see ``pack_rows``).

    With ``num_folds = 0`` only the fits on all rows are made and the first grid point is kept.
    ``packed`` is read several times, so it should be stored.
    """
    grid = grid_points() if grid is None else list(grid)
    if any(reg <= 0 for reg, _ in grid):
        raise ValueError("penalties must be positive")
    stats = statistics(packed, idf, num_folds)
    first, spread = _first_shards(packed)
    # Modes with many features take longest and come first.
    units = [(m, k) for m in sorted(modes, key=MODES.index, reverse=True) for k in range(num_folds, -1, -1)]
    fitted = _start(first, stats, spread, units, grid)
    for some in _groups({u: x for u, x in fitted.items() if u[0] in spread}):
        mine = packed.where(F.col("category").isin({u[0] for u in some}))
        # Neighbours add up their sums before these are sent.
        dealt = mine.repartitionByRange(2 * packed.sparkSession.sparkContext.defaultParallelism, "category", "shard")
        _refine(materialize(dealt), first, stats, some, grid)
        fitted |= some

    counts = _held_out_counts(packed, stats, fitted, num_folds) if num_folds else {}
    fits = []
    for category in sorted(stats):
        for mode in modes:
            if num_folds:
                scores = np.mean([weighted_f1(counts[category, mode, k]) for k in range(num_folds)], axis=0)
                best = int(np.argmax(np.round(scores, 12)))
            else:
                scores, best = np.full(len(grid), np.nan), 0
            coef = _full_width(stats[category], mode, num_folds, fitted[category, mode, num_folds][best])
            fits.append(ModeFit(category, mode, grid, scores.tolist(), best, coef, *lexicon_stats[category]))
    return fits


def _groups(fitted: dict) -> list[dict]:
    """``fitted`` by groups of whole categories, with up to ``TOGETHER`` coefficients if there are several."""
    groups: list[dict] = []
    size = 0
    for category in sorted({u[0] for u in fitted}):
        mine = {u: x for u, x in fitted.items() if u[0] == category}
        more = sum(x.size for x in mine.values())
        if groups and size + more <= TOGETHER:
            groups[-1] |= mine
            size += more
        else:
            groups.append(mine)
            size = more
    return groups


@dataclass
class Descent:
    """Where the unfinished models of one category, mode and fitting set are."""

    models: np.ndarray  # positions in the grid
    at: np.ndarray  # the best coefficients so far, with loss and gradient over all rows
    value: np.ndarray
    gradient: np.ndarray
    damping: np.ndarray
    moves: np.ndarray  # the last steps, each with the change of the gradient

    def kept(self, which: np.ndarray) -> Descent:
        return Descent(*(getattr(self, name)[which] for name in self.__dataclass_fields__))


def _losses(packed: DataFrame, stats: dict[str, Statistics], tried: dict) -> dict:
    """Loss and gradient, side by side, of the models ``tried`` over all rows of their fitting sets."""

    def of_shard(shard, sent):
        stats, tried = sent
        mine = [u for u in tried if u[0] == shard["category"]]
        if not mine:
            return {}
        common = stats[shard["category"]]
        last = len(common.weight) - 1
        folds = _raw_rows(shard, common.idf)
        out = {}
        for unit in mine:
            _, mode, k = unit
            columns, x = common.columns(mode, k), tried[unit]
            scale = common.deviation[k][columns]
            width = LEAD if mode == "LexiconOnly" else LEAD + NUM_BUCKETS
            raw = np.zeros((len(x), width + 1))
            raw[:, columns], raw[:, -1] = x[:, :-1] / scale, x[:, -1]
            total = np.zeros((len(x), width + 2))
            for fold, by_width in folds.items():
                if k == last or fold != k:
                    total += np.c_[by_width[width].loss(raw)]
            total /= common.weight[k]
            out[unit] = np.c_[total[:, 0], total[:, 1 + columns] / scale, total[:, -1]]
        return out

    return _sums(packed, of_shard, (stats, tried))


def _descend_together(packed: DataFrame, stats: dict[str, Statistics], starts: dict) -> dict:
    """Where descents over all rows end, with one pass for each step of all of them.

    ``starts`` has the coefficients, ``l1`` and ``l2`` of each unit's models.
    """
    steps = {u: solver.descent(*start, tolerance=solver.TOLERANCE) for u, start in starts.items()}
    asked = {u: next(s)[0] for u, s in steps.items()}
    ended = {}
    while asked:
        sums = _losses(packed, stats, asked)
        for unit in list(asked):
            try:
                asked[unit] = steps[unit].send((sums[unit][:, 0], sums[unit][:, 1:]))[0]
            except StopIteration as end:
                ended[unit] = end.value
                del asked[unit], steps[unit]
    return ended


def _refine(packed: DataFrame, first: DataFrame, stats: dict[str, Statistics], fitted: dict, grid) -> None:
    """Moves the models in ``fitted`` to their minimum over all shards, in place."""
    l1 = np.array([r * a for r, a in grid])
    l2 = np.array([r * (1 - a) for r, a in grid])

    def solve(shard, mode, k, sent):
        stats, left = sent
        unit = (shard["category"], mode, k)
        if unit not in left:
            return {}
        d = left[unit]
        near = solver.StandIn(_own_rows(shard, stats[unit[0]], mode, k), d.at, d.value, d.gradient, d.damping, d.moves)
        a, b = l1[d.models], l2[d.models]
        x = solver.descend(near, d.at.copy(), a, b, last_share=solver.LAST_SHARE)
        before, after = solver.penalised(d.value, d.at, a, b), solver.penalised(near.loss(x)[0], x, a, b)
        return {unit: np.c_[x, (before - after) / before]}

    def varied(unit):
        positive = stats[unit[0]].positive[unit[2]] / (stats[unit[0]].weight[unit[2]] or 1.0)
        return min(positive, 1 - positive) >= 1e-12

    tried = {u: x for u, x in fitted.items() if varied(u)}
    models = dict.fromkeys(tried, np.arange(len(grid)))
    left: dict[tuple, Descent] = {}
    rounds = 0
    while tried:
        if rounds == TRUSTED_ROUNDS:
            models = {u: left[u].models for u in tried}
            tried = _descend_together(packed, stats, {u: (left[u].at, l1[m], l2[m]) for u, m in models.items()})
            left = {}
        rounds += 1
        sums = _losses(packed, stats, tried)
        for unit, x in tried.items():
            value, gradient = sums[unit][:, 0], sums[unit][:, 1:]
            if unit not in left:
                none = np.zeros((len(x), 0, 2, x.shape[1]))
                left[unit] = Descent(models[unit], x.copy(), value, gradient, np.full(len(x), DAMPING), none)
            else:
                d = left[unit]
                a, b = l1[d.models], l2[d.models]
                move = np.stack([x - d.at, gradient - d.gradient], axis=1)[:, None]
                d.moves = np.concatenate([d.moves, move], axis=1)[:, -KEPT_MOVES:]
                good = solver.penalised(value, x, a, b) <= solver.penalised(d.value, d.at, a, b) * (1 + solver.ROUNDING)
                d.at[good], d.value[good], d.gradient[good] = x[good], value[good], gradient[good]
                d.damping = np.where(good, np.maximum(d.damping / 4, DAMPING), np.maximum(4 * d.damping, MORE_DAMPING))
            d = left[unit]
            fitted[unit][d.models] = d.at
            above = solver.excess(d.value, d.gradient, d.at, l1[d.models], l2[d.models])
            if d.damping.max() > MOST_DAMPING:
                raise ArithmeticError(f"{unit}: the objective may be {above.max():.1e} above its minimum")
            left[unit] = d.kept(above > solver.TOLERANCE)
        left = {u: d for u, d in left.items() if len(d.models)}
        units = sorted({u[1:] for u in left}, key=lambda u: MODES.index(u[0]), reverse=True)
        tried = {}
        for unit, found in (_on_first_shards(first, units, solve, (stats, left)) if left else {}).items():
            # A firmly held model promises little wherever it is.
            more = (found[:, -1] > PROMISED * solver.TOLERANCE) | (left[unit].damping > MORE_DAMPING)
            left[unit] = left[unit].kept(more)
            if more.any():
                tried[unit] = found[more, :-1]


def _held_out_counts(packed: DataFrame, stats: dict, fitted: dict, num_folds: int) -> dict:
    """``tn, fp, fn, tp`` of every model on the fold it was not fitted on."""
    modes = {mode for _, mode, _ in fitted}

    def count(shard, sent):
        stats, models = sent
        out = {}
        for mode in modes:
            for k in range(num_folds):
                unit = (shard["category"], mode, k)
                rows = _rows(shard, stats[unit[0]], mode, k, False)
                x = models[unit]
                says = rows.times(x[:, :-1]) + x[:, -1:] > 0
                true = rows.label == 1.0
                pairs = (~true & ~says, ~true & says, true & ~says, true & says)
                out[unit] = np.stack([p.sum(axis=1) for p in pairs], axis=1)
        return out

    left_out = {unit: x for unit, x in fitted.items() if unit[2] < num_folds}
    return _sums(packed, count, (stats, left_out))


def _full_width(stats: Statistics, mode: str, k: int, x: np.ndarray) -> np.ndarray:
    """Coefficients on unscaled features, 0 for those that do not vary, intercept last."""
    columns = stats.columns(mode, k)
    every = np.zeros(LEAD + NUM_BUCKETS)
    every[columns] = x[:-1] / stats.deviation[k][columns]
    part = {"LexiconOnly": slice(0, LEAD), "TfidfOnly": slice(LEAD, None), "Hybrid": slice(None)}[mode]
    return np.r_[every[part], x[-1]]
