"""A binary linear support vector classifier for sparse vectors with one feature per vocabulary term.

Every training pass collects one vocabulary-sized gradient. MLlib scales each feature by its standard deviation while
optimising, which makes the penalty on rare terms so steep that it needs hundreds of passes. High-dimensional models are
therefore fitted on unscaled features, where L-BFGS minimises the same objective in far fewer passes.
"""

import functools
import operator
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, unwrap_udt

from gristline.ml import convergence
from gristline.ml.estimators import (
    compact_partitions,
    fit_until_converged,
    linear_svm,
    with_prediction,
)
from gristline.plans.parallel import get_parallelism, tree_reduce, unpack_partitions

# Up to this many features, even a thousand gradients total only 400 MB.
MAX_MLLIB_WIDTH = 50_000
TOLERANCE = 1e-4
LBFGS_HISTORY_SIZE = 10
MAX_LINE_SEARCH_STEPS = 20

# Maps the model parameters (coefficients, then intercept) to the objective value and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class _Entries(NamedTuple):
    """A batch of sparse vectors, stored as per-vector entry counts plus concatenated indices and values."""

    lengths: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.StructArray) -> "_Entries":
        indices = vectors.field("indices")
        values = vectors.field("values")
        return cls(
            pc.list_value_length(indices).to_numpy(),
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    def margins(self, model: np.ndarray) -> np.ndarray:
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return (
            np.bincount(rows, model.take(self.slots) * self.values, len(self.lengths))
            + model[-1]
        )


def with_svm_prediction(
    train_df: DataFrame, rows: DataFrame, width: int, penalty: float
) -> DataFrame:
    """Add a `prediction` to `rows` from an SVM that minimises mean hinge loss plus `penalty` * |coefficients|^2 / 2.

    Both DataFrames need sparse `features` of size `width`. `train_df` must be stored or checkpointed, with a `label`
    of 0 or 1.
    """
    if width <= MAX_MLLIB_WIDTH:
        return with_prediction(
            fit_until_converged(
                linear_svm(penalty, tol=TOLERANCE), compact_partitions(train_df)
            ),
            rows,
        )
    return rows.withColumn(
        "prediction",
        (_margin(fit_sparse_svm(train_df, width, penalty)) > 0).cast("double"),
    )


def fit_sparse_svm(train_df: DataFrame, width: int, penalty: float) -> np.ndarray:
    """Fit the SVM and return its coefficients followed by the intercept.

    Every pass scans all rows and aggregates the gradient on the executors.
    """

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = _Entries.of(batch["vector"]), batch["sign"].to_numpy()
            yield pa.record_batch({"packed": [cloudpickle.dumps(block)]})

    signed_df = train_df.select(
        unwrap_udt("features").alias("vector"), expr("2D * label - 1 AS sign")
    )
    blocks = unpack_partitions(
        signed_df.coalesce(get_parallelism(train_df.sparkSession)).mapInArrow(
            serialise_batches, "packed binary"
        )
    )
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _minimise(
            functools.partial(_regularised_hinge_loss, blocks, penalty),
            np.zeros(width + 1),
        )
    finally:
        blocks.unpersist()


def _margin(model: np.ndarray) -> Column:
    @arrow_udf("double")
    def margins(vectors: pa.Array) -> pa.Array:
        return pa.array(_Entries.of(vectors).margins(model))

    return margins(unwrap_udt("features"))


def _hinge_sums(
    model: np.ndarray, blocks: Iterable[tuple[_Entries, np.ndarray]]
) -> tuple[int, float, np.ndarray]:
    """Return the row count, the total hinge loss and its gradient."""
    count = 0
    loss = 0.0
    gradient = np.zeros(len(model))
    for entries, signs in blocks:
        losses = np.maximum(1 - signs * entries.margins(model), 0)
        slopes = -signs * (losses > 0)
        np.add.at(
            gradient, entries.slots, np.repeat(slopes, entries.lengths) * entries.values
        )
        gradient[-1] += slopes.sum()
        count = count + len(signs)
        loss = loss + losses.sum()
    return count, loss, gradient


def _regularised_hinge_loss(
    blocks: RDD, penalty: float, model: np.ndarray
) -> tuple[float, np.ndarray]:
    broadcast_model = blocks.context.broadcast(model)
    count, loss, gradient = tree_reduce(
        blocks.mapPartitions(
            lambda partition: [_hinge_sums(broadcast_model.value, partition)]
        ),
        lambda left, right: tuple(map(operator.add, left, right)),
        large=True,
        shrink=lambda sums: (*sums[:2], sums[2].astype(np.float32)),
    )
    broadcast_model.destroy()
    penalty_gradient = penalty * np.append(model[:-1], 0)
    return (
        loss / count + penalty_gradient @ model / 2,
        gradient.astype(float) / count + penalty_gradient,
    )


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent (step, gradient delta) pairs."""
    direction, alphas = -gradient, []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction


def _minimise(objective: Objective, model: np.ndarray) -> np.ndarray:
    """Run L-BFGS until the relative improvement over the history window is within `TOLERANCE`, or no step is found.

    The line search enforces the weak Wolfe conditions, which suit a nonsmooth loss (Lewis and Overton, 2013).
    """
    loss, gradient = objective(model)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    recent_losses = deque([np.inf], maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(convergence.MAX_ITERATIONS):
        direction = _lbfgs_direction(gradient, history)
        slope = gradient @ direction
        step_size = 1.0
        lower_bound = 0.0
        upper_bound = np.inf
        if slope >= 0 or recent_losses[0] - loss <= TOLERANCE * loss:
            return model
        for _ in range(MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(model + step_size * direction)
            if new_loss > loss + 1e-4 * step_size * slope:
                upper_bound = step_size
            elif new_gradient @ direction < 0.9 * slope:
                lower_bound = step_size
            else:
                break
            step_size = min((lower_bound + upper_bound) / 2, 4 * step_size)
        else:
            return model + lower_bound * direction
        history.append((step_size * direction, new_gradient - gradient))
        recent_losses.append(loss)
        model = model + step_size * direction
        loss = new_loss
        gradient = new_gradient
    convergence.warn_not_converged("The sparse support vector classifier")
    return model
