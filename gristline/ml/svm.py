"""One-vs-one multiclass support vector classifiers: one binary model per class pair, all fitted in shared passes."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from gristline.ml.examples import ExampleShards
from gristline.ml.linear import (
    Design,
    GaussianKernel,
    LinearModel,
    LinearSpec,
    fit_linear,
    with_intercept,
)

MAX_LOG_ODDS = 30


@dataclass(frozen=True, eq=False)
class PairwiseSvm:
    """A one-vs-one SVM with a coefficient column per class pair. A margin is the log odds of the second class."""

    classes: Sequence[str]
    design: Design
    coefficients: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """Estimate class probabilities by pairwise coupling (Price et al., 1995)."""
        odds = np.exp(
            np.clip(self.design(x) @ self.coefficients, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        )
        first_one_hot, second_one_hot = (
            np.eye(len(self.classes))[idx]
            for idx in np.triu_indices(len(self.classes), 1)
        )
        scores = 1 / (1 + odds @ first_one_hot + (1 / odds) @ second_one_hot)
        return scores / scores.sum(axis=1, keepdims=True)

    def to_arrays(self) -> dict[str, np.ndarray]:
        """Serialise the model to named arrays."""
        kernel = self.design if isinstance(self.design, GaussianKernel) else None
        kernel_params = [kernel.gamma, kernel.waves, kernel.seed] if kernel else []
        return {
            "classes": np.array(self.classes, object),
            "coefficients": self.coefficients,
            "kernel": np.array(kernel_params),
        }

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> "PairwiseSvm":
        """Deserialise a model from the output of `to_arrays`."""
        kernel = arrays["kernel"]
        design = (
            GaussianKernel(kernel[0], int(kernel[1]), int(kernel[2]))
            if len(kernel)
            else with_intercept
        )
        return cls(arrays["classes"].tolist(), design, arrays["coefficients"])


def _margin_design(model: LinearModel) -> Design:
    return lambda x: with_intercept(model.margin(x))


def fit_pairwise_svm(
    shards: ExampleShards,
    classes: Sequence[str],
    c: float = 1.0,
    design: Design = with_intercept,
    calibrate: bool = False,
) -> dict[int, PairwiseSvm]:
    """Fit a one-vs-one classifier for each task. Labels are indices into `classes`.

    `calibrate` applies Platt scaling (Platt, 1999): a logistic regression rescales each binary model's margin to log
    odds. Without it, the probabilities are only meaningful for choosing the predicted class.
    """
    pairs = list(itertools.combinations(range(len(classes)), 2))
    models = fit_linear(
        shards, [LinearSpec("hinge", c, design, pair) for pair in pairs]
    )
    if calibrate:
        calibration_specs = {
            task: [
                LinearSpec("logistic", 1.0, _margin_design(model), pair)
                for model, pair in zip(models[task], pairs)
            ]
            for task in models
        }
        for task, calibrators in fit_linear(shards, calibration_specs).items():
            for model, (slope, offset) in zip(
                models[task], (calibrator.coefficients for calibrator in calibrators)
            ):
                model.coefficients[:] *= slope
                model.coefficients[-1] += offset

    def stack_coefficients(task: int) -> np.ndarray:
        width = design(np.zeros((1, shards.sizes[task].width))).shape[1]
        return np.reshape(
            [model.coefficients for model in models[task]], (len(pairs), width)
        ).T

    return {
        task: PairwiseSvm(classes, design, stack_coefficients(task)) for task in models
    }
