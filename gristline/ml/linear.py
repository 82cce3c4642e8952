"""Fit any number of logistic regressions and support vector classifiers in shared passes over the data.

Each model minimises its total loss plus |coefficients|^2 / (2 c). A pass aggregates the gradient and Hessian of every
unconverged model, so fitting takes about ten passes where first-order methods need hundreds. This suits up to a few
hundred features; for wide or sparse inputs use MLlib.
"""

import functools
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from gristline.ml.convergence import MAX_ITERATIONS, warn_not_converged
from gristline.ml.examples import Block, ExampleShards, Sums

# A model has converged when the predicted relative decrease in its objective is below this tolerance.
TOLERANCES = {"logistic": 1e-6, "hinge": 1e-3}
# The quadratic bound on the hinge loss is conservative: any step below twice the bound's minimiser still descends.
STEP_LENGTHS = {"logistic": 1.0, "hinge": 1.8}
MIN_HINGE_SMOOTHING = 0.02

Design = Callable[[np.ndarray], np.ndarray]


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute 1 / (1 + exp(-margin)) without overflow."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def with_intercept(x: np.ndarray) -> np.ndarray:
    """Append a column of ones to the feature matrix."""
    return np.column_stack([x, np.ones(len(x))])


@dataclass(frozen=True)
class GaussianKernel:
    """Random Fourier features whose dot products approximate exp(-gamma |a - b|^2) (Rahimi and Recht, 2007)."""

    gamma: float
    waves: int = 48
    seed: int = 0

    def __call__(self, x: np.ndarray) -> np.ndarray:
        frequencies = np.random.default_rng(self.seed).normal(
            0, np.sqrt(2 * self.gamma), (x.shape[1], self.waves)
        )
        phase = (x @ frequencies).astype(np.float32)
        return with_intercept(
            np.hstack([np.cos(phase), np.sin(phase)]) / np.float32(self.waves**0.5)
        )


@dataclass(frozen=True)
class LinearSpec:
    """Settings for a binary classifier with 'logistic' or 'hinge' loss. `classes` is (negative, positive)."""

    loss: str
    c: float = 1.0
    design: Design = with_intercept
    classes: tuple[int, int] = (0, 1)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Fitted coefficients, one per design matrix column; the last is the intercept."""

    design: Design
    coefficients: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Evaluate the decision function. Positive values predict the second class."""
        return self.design(x) @ self.coefficients

    def score(self, x: np.ndarray) -> np.ndarray:
        """Return the sigmoid of the margin, a score in [0, 1] that is a probability under logistic loss."""
        return sigmoid(self.margin(x))


def _compute_loss_terms(
    loss: str, margin: np.ndarray, rounding: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the loss and its first and second derivatives at each signed margin.

    For hinge loss, the derivatives are those of a quadratic upper bound, smoothed by `rounding`.
    """
    if loss == "logistic":
        p_correct = sigmoid(margin)
        return np.logaddexp(0, -margin), p_correct - 1, p_correct * (1 - p_correct)
    slack = 1 - margin
    curvature = 0.5 / np.maximum(np.abs(slack), rounding)
    return np.maximum(slack, 0), -0.5 - slack * curvature, curvature


def _compute_derivatives(
    problems: Mapping[Hashable, tuple], rounding: float, shard: Mapping[int, Block]
) -> Sums:
    """Return one matrix per problem, with the Hessian, gradient and loss stacked column-wise."""
    get_design_matrix = functools.lru_cache(1)(
        lambda task, design: design(shard[task][0])
    )
    sums = {}
    for key, (task, spec, coefficients) in problems.items():
        if task in shard:
            _, label, weight = shard[task]
            sign = (label == spec.classes[1]) * 1.0 - (label == spec.classes[0])
            row_selector = slice(None) if sign.all() else sign != 0
            x = get_design_matrix(task, spec.design)[row_selector]
            sign = sign[row_selector]
            weight = weight[row_selector]
            row_losses, slope, curvature = _compute_loss_terms(
                spec.loss, sign * (x @ coefficients), rounding
            )
            weighted_x = x * np.sqrt(weight * curvature)[:, None]
            loss = np.full(x.shape[1], weight @ row_losses)
            sums[key] = np.column_stack(
                [weighted_x.T @ weighted_x, (weight * sign * slope) @ x, loss]
            )
    return sums


def fit_linear(
    shards: ExampleShards,
    specs: Sequence[LinearSpec] | Mapping[int, Sequence[LinearSpec]],
) -> dict[int, list[LinearModel]]:
    """Fit one model per task and spec. `specs` is either shared by all tasks or keyed by task."""
    specs_by_task = {
        task: specs.get(task, ()) if isinstance(specs, Mapping) else specs
        for task in shards.sizes
    }
    problems = {
        (task, i): (
            task,
            spec,
            np.zeros(spec.design(np.zeros((1, shards.sizes[task].width))).shape[1]),
        )
        for task in specs_by_task
        for i, spec in enumerate(specs_by_task[task])
    }
    unconverged = dict(problems)
    for iteration in range(MAX_ITERATIONS):
        if not unconverged:
            break
        smoothing = max(0.5**iteration, MIN_HINGE_SMOOTHING)
        for key, sums in shards.total(
            functools.partial(_compute_derivatives, unconverged, smoothing)
        ).items():
            _, spec, coefficients = problems[key]
            penalty = np.append(np.full(len(coefficients) - 1, 1 / spec.c), 1e-9)
            gradient = sums[:, -2] + penalty * coefficients
            hessian = sums[:, :-2] + np.diag(penalty + 1e-12 * np.diag(sums))
            objective = sums[0, -1] + penalty @ coefficients**2 / 2
            step = np.linalg.solve(hessian, gradient)
            coefficients -= STEP_LENGTHS[spec.loss] * step
            if gradient @ step / 2 < TOLERANCES[spec.loss] * max(objective, 1):
                del unconverged[key]
    if unconverged:
        warn_not_converged(f"{len(unconverged)} of {len(problems)} linear models")
    return {
        task: [
            LinearModel(spec.design, problems[task, i][2])
            for i, spec in enumerate(specs_by_task[task])
        ]
        for task in specs_by_task
    }
