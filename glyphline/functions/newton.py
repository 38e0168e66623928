"""Proximal Newton solver for L1-regularised softmax regression: per-block statistics and the update step.

Training minimises ``C * summed softmax log loss + summed absolute weights``. Scanning the data
dominates the cost, so passes collect curvature as well as the gradient, and proximal Newton steps
(Lee, Sun and Saunders, 2014) converge in about a dozen passes. Curvature is stored per class, which
makes it linear in the number of classes; doubled, it is an upper bound on the full Hessian.

A quadratic model is a poor fit for a row whose norm is thousands of times larger than the rest, and its curvature
would stall every step. Such rows are therefore *clipped* to a norm limit, which is raised stage by stage. A fit
has converged only when its true objective, on the unclipped rows, is within tolerance of a lower bound derived
from the clipped problem. Data without such outliers needs a single stage.

Coefficients are a matrix with one row per class. Its last column holds the intercepts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from glyphline.functions.linear import softmax_loss

# A stage ends once the predicted decrease is below this fraction of the objective, and the last quarter of its
# passes improved it by less than five times as much. Checking a single step would stop a slow descent too early.
TOLERANCE = 4e-4
# Maximum relative gap between the true objective and the lower bound from a stage with clipped rows.
MAX_GAP = 4e-3
MAX_PASSES = 1000

# How far one coefficient may move a class score in the first step. The radius grows with each accepted step.
_INITIAL_TRUST_RADIUS = 3.0
# Recompute curvature once the objective has fallen by this fraction, or after this many passes.
_CURVATURE_DRIFT = 0.15
_CURVATURE_PASSES = 6
_INNER_ITERATIONS = 60
# Scale rows in batches of this size to avoid a full double-precision copy.
_SCALED_ROWS = 500

# Histogram bins for row L2 norms. Each norm is rounded up to a power of two.
_MAGNITUDE_BINS = 2.0 ** np.arange(-60, 160)
_LIMIT_GROWTH = 8.0


class Curvature(NamedTuple):
    """Per-class feature moments, with rows weighted by ``p * (1 - p)``.

    ``mass`` is the total weight and ``scatter`` the weighted scatter matrix about ``means``. Scatter is scaled
    by each feature's range, ``high - low``, to avoid overflow and cancellation in single precision.
    """

    mass: np.ndarray
    means: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray


class LossTerms(NamedTuple):
    """Aggregated loss statistics for rows clipped to a norm limit. The size is independent of the row count.

    ``full_loss`` is the unclipped loss. ``slack`` bounds how much clipping has raised the minimum achievable
    loss, and ``octaves`` is a histogram of row norms.
    """

    loss: float
    gradient: np.ndarray
    full_loss: float
    slack: float
    octaves: np.ndarray
    curvature: Curvature | None


def measure(
    coefficients: np.ndarray,
    features: np.ndarray,
    classes: np.ndarray,
    with_curvature: bool,
    limit: float = np.inf,
) -> LossTerms:
    """Compute the loss terms for one block of rows, given each row's true class index."""
    norms = np.sqrt(np.einsum("rp,rp->r", features, features))
    norm_counts = np.bincount(
        np.searchsorted(_MAGNITUDE_BINS, norms[norms > 0]),
        minlength=len(_MAGNITUDE_BINS),
    )
    scores = features @ coefficients[:, :-1].T
    intercepts = coefficients[:, -1]
    loss, residuals = softmax_loss(scores + intercepts, classes)
    full_loss, slack = loss, 0.0
    if (is_clipped := norms > limit).any():
        clip_factors = limit / np.maximum(norms, limit)[:, None]
        features = features * clip_factors
        scores = scores * clip_factors
        loss, residuals = softmax_loss(scores + intercepts, classes)
        # A row's true loss is bounded below by a plane with the gradient of its clipped loss, shifted down this much.
        slack = softmax_loss(scores[is_clipped] + intercepts, classes[is_clipped])[0]
        slack += np.abs(
            np.sum(residuals[is_clipped] * scores[is_clipped], axis=1)
        ).sum()
    gradient = np.column_stack([residuals.T @ features, residuals.sum(axis=0)])
    curvature = _curvature(features, np.abs(residuals.T)) if with_curvature else None
    return LossTerms(loss, gradient, full_loss, slack, norm_counts, curvature)


def combine(left: LossTerms, right: LossTerms) -> LossTerms:
    """Merge the loss terms of two sets of rows."""
    curvature = (
        _merge_curvatures(left.curvature, right.curvature) if left.curvature else None
    )
    return LossTerms(*(a + b for a, b in zip(left[:-1], right[:-1])), curvature)


class NewtonSolver:
    """Solver state for one fit, carried between passes.

    Call ``measure`` on ``trial`` with ``limit`` and ``wants_curvature``, pass the result to ``advance``, and repeat
    until ``done``. If the fit ``converged``, ``best`` is a minimiser. ``objective`` is always its unclipped objective.
    """

    def __init__(
        self,
        c_value: float,
        class_counts: np.ndarray,
        width: int,
        start: np.ndarray | None = None,
    ):
        log_priors = np.log(np.maximum(class_counts, 1e-9) / class_counts.sum())
        self._blank = np.column_stack(
            [np.zeros((len(class_counts), width)), log_priors]
        )
        self._blank_objective = -c_value * float(class_counts @ log_priors)
        self._curvature = None
        self._curvature_level = np.inf
        self._curvature_pass = 0
        self._may_discard_start = start is not None
        self.c_value = c_value
        self.passes = 0
        self.converged = False
        self.best = self._blank if start is None else start
        self.objective = self.start_objective = np.inf
        self._begin_stage(np.inf)

    @property
    def done(self) -> bool:
        return self.converged or self.passes >= MAX_PASSES

    def advance(self, terms: LossTerms) -> None:
        """Update the state with the loss terms of all rows at ``trial``, and choose the next trial."""
        clipped_objective, objective = (
            self.c_value * loss + _l1_penalty(self.trial)
            for loss in (terms.loss, terms.full_loss)
        )
        self.passes += 1
        if self.passes == 1:
            self.objective = self.start_objective = objective
            limit = _initial_limit(terms.octaves, self.c_value)
            if terms.octaves[_MAGNITUDE_BINS > limit].any():
                self._begin_stage(limit)
                return

        self._levels.append(self._level)
        if self._may_discard_start and clipped_objective > self._blank_objective:
            self.trial = self._target = self._blank
        elif clipped_objective <= self._level:
            self.best, self.objective, self._level = (
                self.trial,
                objective,
                clipped_objective,
            )
            if self._step_from_best(terms):
                self._end_stage(
                    lower_bound=clipped_objective - self.c_value * terms.slack
                )
        else:
            self.trial = self._target = (self.best + self._target) / 2
            self._streak, self._radius, self.wants_curvature = 0, self._radius / 3, True
        self._may_discard_start = False

    def _begin_stage(self, limit: float) -> None:
        """Start a stage with rows clipped to ``limit``. ``_level`` tracks its best clipped objective."""
        self.limit, self.trial, self._target, self.wants_curvature = (
            limit,
            self.best,
            self.best,
            True,
        )
        self._radius, self._streak, self._level, self._levels = (
            _INITIAL_TRUST_RADIUS,
            0,
            np.inf,
            [],
        )

    def _end_stage(self, lower_bound: float) -> None:
        self.converged = bool(self.objective <= (1 + MAX_GAP) * lower_bound)
        if not self.converged:
            self._begin_stage(self.limit * _LIMIT_GROWTH)

    def _step_from_best(self, terms: LossTerms) -> bool:
        """Choose the next trial and return whether the stage has converged."""
        if terms.curvature:
            self._curvature, self._curvature_level, self._curvature_pass = (
                terms.curvature,
                self._level,
                self.passes,
            )
        target = _newton_target(
            self.best, terms.gradient, self._curvature, self.c_value, self._radius
        )
        predicted_gain = (
            self.c_value * np.sum(terms.gradient * (self.best - target))
            + _l1_penalty(self.best)
            - _l1_penalty(target)
        )
        recent_gain = self._levels[-max(2, len(self._levels) // 4) :][0] - self._level
        has_plateaued = (
            self._streak >= 2
            and max(predicted_gain, recent_gain / 5) < TOLERANCE * self._level
        )
        self.wants_curvature = bool(
            self._level - predicted_gain
            < (1 - _CURVATURE_DRIFT) * self._curvature_level
            or self.passes - self._curvature_pass >= _CURVATURE_PASSES
        )

        lookahead = target + min(self._streak / (self._streak + 3), 0.9) * (
            target - self._target
        )
        # Momentum must not carry a weight across zero, or the model would lose its sparsity.
        overshoot = np.where(lookahead * target > 0, 0.0, lookahead)[:, :-1]
        self.trial = lookahead + np.column_stack(
            [-overshoot, np.sum(overshoot * self._curvature.means, axis=1)]
        )
        self._target, self._streak, self._radius = (
            target,
            self._streak + 1,
            self._radius * 1.5,
        )
        return has_plateaued or predicted_gain < TOLERANCE**2 * self._level


def _initial_limit(norm_counts: np.ndarray, c_value: float) -> float:
    """Return a few times the median norm, capped relative to the smallest rows that could outweigh the penalty."""
    median = _MAGNITUDE_BINS[np.argmax(2 * np.cumsum(norm_counts) >= norm_counts.sum())]
    outweighs_penalty = c_value * np.cumsum(norm_counts * _MAGNITUDE_BINS) >= 1
    return min(4 * median, 256 * _MAGNITUDE_BINS[outweighs_penalty].min(initial=np.inf))


def _feature_range(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.maximum(high - low, 1e-12)


def _l1_penalty(coefficients: np.ndarray) -> float:
    return float(np.abs(coefficients[:, :-1]).sum())


def _curvature(features: np.ndarray, errors: np.ndarray) -> Curvature:
    low = features.min(axis=0)
    high = features.max(axis=0)
    span = _feature_range(low, high)
    scaled = np.empty(features.shape, np.float32)
    for start in range(0, len(features), _SCALED_ROWS):
        scaled[start : start + _SCALED_ROWS] = (
            features[start : start + _SCALED_ROWS] - low
        ) / span
    row_weights = np.maximum(errors * (1 - errors), 1e-14).astype(np.float32, order="C")
    mass = row_weights.sum(axis=1)
    means = row_weights @ scaled / mass[:, None]
    scatter = np.empty((len(mass), len(span), len(span)), dtype=np.float32)
    centred = np.empty_like(scaled)
    for class_index, sqrt_weights in enumerate(np.sqrt(row_weights)):
        np.subtract(scaled, means[class_index], out=centred)
        centred *= sqrt_weights[:, None]
        np.matmul(centred.T, centred, out=scatter[class_index])
    return Curvature(mass.astype(float), low + means * span, scatter, low, high)


def _merge_curvatures(left: Curvature, right: Curvature) -> Curvature:
    low = np.minimum(left.low, right.low)
    high = np.maximum(left.high, right.high)
    span = _feature_range(low, high)
    mass = left.mass + right.mass
    mean_diff = right.means - left.means
    weighted_diff = (
        mean_diff / span * np.sqrt(left.mass * right.mass / mass)[:, None]
    ).astype(np.float32)
    scatter = weighted_diff[:, :, None] * weighted_diff[:, None, :]
    for side in (left, right):
        ratio = (_feature_range(side.low, side.high) / span).astype(np.float32)
        scatter += side.scatter * np.outer(ratio, ratio)
    return Curvature(
        mass, left.means + mean_diff * (right.mass / mass)[:, None], scatter, low, high
    )


def _newton_target(
    coefficients: np.ndarray,
    gradient: np.ndarray,
    curvature: Curvature,
    c_value: float,
    radius: float,
) -> np.ndarray:
    """Minimise the L1 penalty plus a damped quadratic model of the loss, on centred features scaled to unit range."""
    span = _feature_range(curvature.low, curvature.high)
    weights = coefficients[:, :-1] * span
    penalties = 1 / (c_value * span)
    intercept_grad = gradient[:, -1]
    # A constant feature has zero gradient once centred. Mask it, as rounding error makes it nonzero for large values.
    grad = (
        (gradient[:, :-1] - curvature.means * intercept_grad[:, None])
        / span
        * (curvature.high > curvature.low)
    )

    # Damping proportional to the optimality violation stabilises rare features and vanishes at convergence.
    violation = np.where(
        weights != 0,
        np.abs(grad + penalties * np.sign(weights)),
        np.abs(grad) - penalties,
    )
    damping = np.maximum(violation / radius, 1e-12)

    # Leave zero weights whose gradient is well below the penalty out of this step's active set.
    priority = np.where(weights != 0, np.inf, np.abs(grad) / penalties)
    active = np.argsort(-priority, axis=1, kind="stable")[
        :, : max(1, np.sum(priority > 0.5, axis=1).max())
    ]
    active_idx = np.arange(len(weights))[:, None], active
    hessian = 2 * np.stack(
        [
            scatter[indices][:, indices]
            for scatter, indices in zip(curvature.scatter, active)
        ]
    )
    np.einsum("cii->ci", hessian)[:] += damping[active_idx]
    solution = np.zeros_like(weights)
    solution[active_idx] = (
        _solve_lasso(hessian, grad[active_idx], weights[active_idx], penalties[active])
        / span[active]
    )

    intercept_step = intercept_grad / (
        2 * curvature.mass + np.abs(intercept_grad) / radius
    )
    intercepts = (
        coefficients[:, -1]
        - intercept_step
        - np.sum(curvature.means * (solution - coefficients[:, :-1]), axis=1)
    )

    # Softmax is invariant to shifting a feature's weight equally in all classes; the median shift minimises the penalty.
    sorted_weights = np.sort(solution, axis=0)
    solution -= np.clip(
        0, sorted_weights[(len(solution) - 1) // 2], sorted_weights[len(solution) // 2]
    )
    return np.column_stack([solution, intercepts])


def _solve_lasso(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Minimise one L1-penalised quadratic per class with FISTA (Beck and Teboulle, 2009)."""
    scale = np.sqrt(np.einsum("cii->ci", hessian))
    hessian = hessian / (scale[:, :, None] * scale[:, None, :])

    def apply_hessian(vectors: np.ndarray) -> np.ndarray:
        return (hessian @ vectors.astype(np.float32)[:, :, None])[:, :, 0]

    eigenvectors = np.broadcast_to(np.cos(np.arange(start.shape[1])) + 0.5, start.shape)
    for _ in range(15):
        eigenvectors = apply_hessian(
            eigenvectors / np.linalg.norm(eigenvectors, axis=1, keepdims=True)
        )
    step_size = 1 / (1.2 * np.linalg.norm(eigenvectors, axis=1, keepdims=True))

    gradient = gradient / scale
    threshold = step_size * penalties / scale
    initial = current = lookahead = start * scale
    for iteration in range(_INNER_ITERATIONS):
        updated = lookahead - step_size * (
            gradient + apply_hessian(lookahead - initial)
        )
        thresholded = updated - np.clip(updated, -threshold, threshold)
        lookahead = thresholded + iteration / (iteration + 3) * (thresholded - current)
        current = thresholded
    return current / scale
