"""Elastic-net logistic regressions on the rows of one task, many penalties at a time.

The objective of a model, over standardised features, is::

    loss(x) + l1 * |x|_1 + l2 / 2 * |x|_2^2

with an intercept that has no penalty. Penalties are solved from strong to weak, each
starting where the one before ended. OWL-QN steps advance all mixing values of a penalty
together; Newton steps, solved by conjugate gradients, finish those that a lasso leaves. No
step holds more than a few numbers for each entry of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# How far an objective may be above its minimum, as a share of it.
TOLERANCE = 1e-6
HISTORY = 8
ARMIJO = 1e-4
# An OWL-QN phase ends when a step gains less than this share of the objective.
STEP_GAIN = 1e-9
# The same where models are only a start for a search over more rows.
ROUGH_GAIN = 1e-6
NEWTON_STEPS = 30
# A Newton step is solved until this share of the slope is left, or for so many products.
SLOPE_LEFT = 1e-4
PRODUCTS = 1000
# Share of an objective that may be lost in rounding.
ROUNDING = 1e-12
# A step on a stand-in ends when it gains less than this share of all it gained.
LAST_SHARE = 1e-2


@dataclass
class Rows:
    """Training rows in compressed form: dense lexicon features, then sparse term values."""

    dense: np.ndarray  # (n, lead)
    lens: np.ndarray  # entries of each row
    idx: np.ndarray  # column of each entry
    val: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    width: int  # all columns, dense ones first

    @cached_property
    def row(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.lens)), self.lens)

    @cached_property
    def row_starts(self) -> tuple[np.ndarray, np.ndarray]:
        """The rows that have entries, and where these start."""
        filled = np.flatnonzero(self.lens)
        return filled, (np.cumsum(self.lens) - self.lens)[filled]

    @cached_property
    def by_column(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row and value of each entry in column order, the columns that have entries, and their starts."""
        # Numbers of 16 bits are sorted by counting.
        small = self.width <= 1 << 16
        order = np.argsort(self.idx.astype(np.uint16) if small else self.idx, kind="stable")
        sizes = np.bincount(self.idx, minlength=self.width - self.dense.shape[1])
        filled = np.flatnonzero(sizes)
        return self.row[order], self.val[order], filled, (np.cumsum(sizes) - sizes)[filled]

    @cached_property
    def space(self) -> np.ndarray:
        """Room for one number per entry, used by every product."""
        return np.empty(len(self.idx))

    def _sums(self, values: np.ndarray, at: np.ndarray, times: np.ndarray, starts: np.ndarray) -> np.ndarray:
        np.take(values, at, out=self.space, mode="clip")
        return np.add.reduceat(np.multiply(self.space, times, out=self.space), starts)

    def times(self, coef: np.ndarray) -> np.ndarray:
        """Rows times each model of ``(models, width)``, as ``(models, n)``."""
        lead = self.dense.shape[1]
        out = coef[:, :lead] @ self.dense.T
        if len(self.idx):
            filled, starts = self.row_starts
            for sums, terms in zip(out, coef[:, lead:]):
                sums[filled] += self._sums(terms, self.idx, self.val, starts)
        return out

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Columns times each model of ``(models, n)``, as ``(models, width)``."""
        lead = self.dense.shape[1]
        out = np.zeros((len(values), self.width))
        out[:, :lead] = values @ self.dense
        if len(self.idx):
            row, val, filled, starts = self.by_column
            for sums, each in zip(out[:, lead:], values):
                sums[filled] = self._sums(each, row, val, starts)
        return out

    def bends(self, x: np.ndarray) -> np.ndarray:
        """Each row's second derivative of the loss at models ``x``."""
        p = 0.5 * (1 + np.tanh(0.5 * (self.times(x[:, :-1]) + x[:, -1:])))
        return self.weight * p * (1 - p)

    def bent(self, step: np.ndarray, bends: np.ndarray) -> np.ndarray:
        """Change of the gradient after a small ``step`` from where ``bends`` was taken."""
        change = bends * (self.times(step[:, :-1]) + step[:, -1:])
        return np.c_[self.transposed_times(change), change.sum(axis=1)]

    def curvature(self, x: np.ndarray, model: int) -> Callable[[np.ndarray], np.ndarray]:
        """The change of the gradient near ``x``, as a function of the step."""
        bends = self.bends(x[None])
        return lambda step: self.bent(step[None], bends)[0]

    def loss(self, x: np.ndarray, models: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Weighted loss and its gradient for models ``x`` (models, width + 1), intercept last."""
        z = self.times(x[:, :-1]) + x[:, -1:]
        # The logistic loss, without overflow.
        small = np.exp(-np.abs(z))
        value = (np.maximum(z, 0.0) + np.log1p(small) - self.label * z) @ self.weight
        residual = self.weight * (np.where(z >= 0, 1.0, small) / (1 + small) - self.label)
        return value, np.c_[self.transposed_times(residual), residual.sum(axis=1)]


class StandIn:
    """A quadratic that stands for the loss of all rows near the models ``at``.

    Value and gradient at ``at`` are those of all rows, the curvature is that of ``part``, a
    share of them. Columns that the part has too little of get the largest curvature that the
    missing rows could have. ``damping`` (one for each model) holds the models near ``at``.
    ``moves`` (models, moves, 2, width + 1) are earlier steps, each with the change of the gradient
    over all rows; the curvature is corrected to agree with them (BFGS updates).
    """

    def __init__(self, part: Rows, at, value, gradient, damping: np.ndarray, moves: np.ndarray):
        self.part, self.at, self.value, self.gradient = part, at, value, gradient
        self.bends = part.bends(at)
        seen = np.bincount(part.idx, part.weight[part.row] * part.val**2, part.width - part.dense.shape[1])
        seen = np.r_[part.weight @ part.dense**2, seen, part.weight.sum()]
        self.held = np.maximum(1 - seen, 0.0) / 4 + damping[:, None]
        self.more: list[np.ndarray] = []
        self.less: list[np.ndarray] = []
        for step, change in moves.transpose(1, 2, 0, 3):
            expected = self._bent(step, slice(None))
            size, found = (step * expected).sum(axis=1), (step * change).sum(axis=1)
            usable = (found > 1e-10 * size) & (size > 0)
            scale = np.where(usable, 1.0, 0.0)[:, None]
            self.more.append(scale * change / np.sqrt(np.where(usable, found, 1.0))[:, None])
            self.less.append(scale * expected / np.sqrt(np.where(usable, size, 1.0))[:, None])

    def _bent(self, step: np.ndarray, which) -> np.ndarray:
        """Change of the gradient after ``step``."""
        out = self.part.bent(step, self.bends[which]) + self.held[which] * step
        for more, less in zip(self.more, self.less):
            more, less = more[which], less[which]
            out += more * (more * step).sum(axis=1)[:, None] - less * (less * step).sum(axis=1)[:, None]
        return out

    def loss(self, x: np.ndarray, models: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        which = slice(None) if models is None else models
        step, gradient = x - self.at[which], self.gradient[which]
        change = self._bent(step, which)
        return self.value[which] + (step * (gradient + 0.5 * change)).sum(axis=1), gradient + change


def gap(value: np.ndarray, gradient: np.ndarray, x: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """How far each model's objective can be above its minimum, by Fenchel duality.

    ``value`` and ``gradient`` are those of the loss alone. Without a squared penalty the
    size of the minimum is bounded by the objective itself. The intercept counts by the
    gain of a Newton step.
    """
    beta, slope = x[:, :-1], gradient[:, :-1]
    penalty = l1 * np.abs(beta).sum(axis=1) + 0.5 * l2 * (beta**2).sum(axis=1)
    over = np.maximum(np.abs(slope) - l1[:, None], 0.0)
    squared = (over**2).sum(axis=1) / (2 * np.where(l2 > 0, l2, 1.0))
    bounded = over.max(axis=1, initial=0.0) * (value + penalty) / np.where(l1 > 0, l1, 1.0)
    return (slope * beta).sum(axis=1) + penalty + np.where(l2 > 0, squared, bounded) + 10 * gradient[:, -1] ** 2


def penalised(value: np.ndarray, x: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Each model's objective, from the ``value`` of its loss."""
    beta = x[:, :-1]
    return value + l1 * np.abs(beta).sum(axis=1) + 0.5 * l2 * (beta**2).sum(axis=1)


def excess(value: np.ndarray, gradient: np.ndarray, x: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """The gap of each model as a share of its objective."""
    return gap(value, gradient, x, l1, l2) / np.maximum(penalised(value, x, l1, l2), 1e-12)


def minimise(rows: Rows, x: np.ndarray, l1: np.ndarray, l2: np.ndarray, tolerance: float = TOLERANCE / 2) -> np.ndarray:
    """Models within ``tolerance`` of their minimum, found from ``x``."""
    x = descend(rows, x, l1, l2)
    for i in np.flatnonzero(excess(*rows.loss(x), x, l1, l2) > tolerance):
        x[i] = finish(rows, x[i], l1[i], l2[i], 1e-8 * (l1[i] + l2[i]), i)
    return x


def approach(rows: Rows, x: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Models near their minimum, as a start for a search over more rows."""
    return descend(rows, x, l1, l2, ROUGH_GAIN)


def follow_path(rows: Rows, x: np.ndarray, grid: list[tuple[float, float]], solve: Callable = minimise) -> np.ndarray:
    """One model for each ``(penalty, lasso share)``, all started from ``x``.

    A penalty's models start where those of the next stronger one ended.
    """
    penalties = np.array([r for r, _ in grid])
    mix = np.array([a for _, a in grid])
    found = np.tile(x, (len(grid), 1))
    ended: dict[float, np.ndarray] = {}
    for penalty in sorted(set(penalties.tolist()), reverse=True):
        now = np.flatnonzero(penalties == penalty)
        start = np.array([ended.get(a, x) for a in mix[now].tolist()])
        found[now] = solve(rows, start, penalty * mix[now], penalty * (1 - mix[now]))
        ended |= dict(zip(mix[now].tolist(), found[now]))
    return found


def _slopes(x, gradient, l1):
    """The steepest slope of loss and penalties together; 0 where a kink holds a coefficient."""
    at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0.0)
    return np.where(x != 0, gradient + l1 * np.sign(x), at_zero)


def _directions(slope, moves, held=True):
    """L-BFGS directions from the last moves; coefficients that are ``held`` only go downhill."""
    q = -slope
    saved = []
    for step, change, product in reversed(moves):
        share = np.where(product > 0, (step * q).sum(axis=1) / np.where(product > 0, product, 1.0), 0.0)
        q = q - share[:, None] * change
        saved.append(share)
    if moves:
        step, change, product = moves[-1]
        size = (change**2).sum(axis=1)
        q *= np.where(size > 0, product / np.where(size > 0, size, 1.0), 1.0)[:, None]
    for (step, change, product), share in zip(moves, reversed(saved)):
        back = np.where(product > 0, (change * q).sum(axis=1) / np.where(product > 0, product, 1.0), 0.0)
        q = q + (share - back)[:, None] * step
    q = np.where((q * slope < 0) | ~np.asarray(held), q, 0.0)
    return np.where((q * slope).sum(axis=1, keepdims=True) <= 0, q, -slope)


def descent(
    x: np.ndarray, l1: np.ndarray, l2: np.ndarray, least: float = STEP_GAIN, last_share: float = 0.0, tolerance: float = 0.0
) -> Generator[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray], np.ndarray]:
    """OWL-QN for several models at once, whoever computes their losses.

    Yields coefficients and the positions of their models, and is sent loss and gradient there.
    A model ends when a step gains less than ``least`` of its objective, or less than
    ``last_share`` of what all steps gained, or when it is within ``tolerance`` of its minimum.
    """
    result = x.copy()
    live = np.arange(len(x))
    kinks = np.c_[np.repeat(l1[:, None], x.shape[1] - 1, axis=1), np.zeros(len(x))]
    bends = np.c_[np.repeat(l2[:, None], x.shape[1] - 1, axis=1), np.zeros(len(x))]

    def objective(at, value, gradient):
        close = excess(value, gradient, at, l1[live], l2[live]) <= tolerance if tolerance else np.zeros(len(at), bool)
        kink, bend = kinks[live], bends[live]
        return value + (kink * np.abs(at)).sum(axis=1) + 0.5 * (bend * at * at).sum(axis=1), gradient + bend * at, close

    best, gradient, _ = objective(x, *(yield x, live))
    first = best
    slope = _slopes(x, gradient, kinks)
    size = np.sqrt((slope**2).sum(axis=1))
    length = 1 / np.maximum(size, 1.0)
    moves: list[tuple] = []
    towards = -slope
    while len(live):
        side = np.where(x != 0, np.sign(x), -np.sign(slope))
        trial = x + length[:, None] * towards
        trial = np.where((np.sign(trial) == side) | (kinks[live] == 0), trial, 0.0)
        value, there, close = objective(trial, *(yield trial, live))
        promised = (slope * (trial - x)).sum(axis=1)
        good = value <= best + ARMIJO * promised
        gain = (best - value) / np.maximum(np.abs(best), 1e-12)
        step = np.where(good[:, None], trial - x, 0.0)
        change = np.where(good[:, None], there - gradient, 0.0)
        moves = [*moves[1 - HISTORY :], (step, change, (step * change).sum(axis=1))] if good.any() else moves
        x, gradient = np.where(good[:, None], trial, x), np.where(good[:, None], there, gradient)
        best = np.where(good, value, best)
        slope = _slopes(x, gradient, kinks[live])
        length = np.where(good, 1.0, length * 0.3)
        little = (gain < least) | (first - best > 0) & (gain * np.abs(best) < last_share * (first - best))
        over = (good & (little | close)) | (length < 1e-10) | ~slope.any(axis=1)
        if over.any():
            result[live[over]] = x[over]
            rest = ~over
            live, x, gradient, best, first, slope, length = (a[rest] for a in (live, x, gradient, best, first, slope, length))
            moves = [(s[rest], c[rest], p[rest]) for s, c, p in moves]
        # Only a kink at 0 needs every coefficient to go downhill, at the price of more steps.
        towards = _directions(slope, moves, (x == 0) & (kinks[live] > 0) if tolerance else True)
    return result


def descend(
    rows: Rows | StandIn, x: np.ndarray, l1: np.ndarray, l2: np.ndarray, least: float = STEP_GAIN, last_share: float = 0.0
) -> np.ndarray:
    """The models in which a ``descent`` on ``rows`` ends."""
    steps = descent(x, l1, l2, least, last_share)
    asked = next(steps)
    while True:
        try:
            asked = steps.send(rows.loss(*asked))
        except StopIteration as end:
            return end.value


def _newton_step(bent: Callable, slope: np.ndarray, free: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """The step that would leave no slope in the ``free`` coefficients, by conjugate gradients."""
    step = np.zeros(len(slope))
    left = np.where(free, -slope, 0.0)
    towards, size = left.copy(), left @ left
    enough = SLOPE_LEFT**2 * size
    for _ in range(PRODUCTS):
        if size <= enough:
            break
        change = np.where(free, bent(towards) + bend * towards, 0.0)
        along = towards @ change
        if along <= 0:
            break
        step += size / along * towards
        left -= size / along * change
        before, size = size, left @ left
        towards = left + size / before * towards
    return step


def finish(rows: Rows, x: np.ndarray, l1: float, l2: float, tolerance: float, model: int) -> np.ndarray:
    """Newton steps of one model, until no slope exceeds ``tolerance``.

    Coefficients join where their slope beats the kink at 0 and leave where a step would
    change their sign.
    """
    kink = np.r_[np.full(len(x) - 1, l1), 0.0]
    bend = np.r_[np.full(len(x) - 1, l2), 0.0]

    def objective(at):
        value, gradient = rows.loss(at[None, :], np.array([model]))
        return value[0] + (kink * np.abs(at)).sum() + 0.5 * (bend * at * at).sum(), gradient[0] + bend * at

    best, gradient = objective(x)
    for _ in range(NEWTON_STEPS):
        slope = _slopes(x, gradient, kink)
        if np.abs(slope).max() <= tolerance:
            break
        towards = _newton_step(rows.curvature(x, model), slope, (x != 0) | (slope != 0), bend)
        # Objectives do not show gains this small, which still matter to the slopes of a lasso.
        hidden = -(slope * towards).sum() <= ROUNDING * abs(best)
        side = np.where(x != 0, np.sign(x), -np.sign(slope))
        length = 1.0
        while length > 1e-8:
            trial = x + length * towards
            trial = np.where((np.sign(trial) == side) | (kink == 0), trial, 0.0)
            value, there = objective(trial)
            if value <= best + ARMIJO * (slope * (trial - x)).sum() or hidden:
                break
            length *= 0.3
        else:
            break
        x, best, gradient = trial, value, there
    return x
