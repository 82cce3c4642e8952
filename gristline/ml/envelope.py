"""Robust location and covariance estimation by minimum covariance determinant (Rousseeuw and Van Driessen, 1999).

A concentration step (C-step) refits the estimate on the half of the rows with the smallest Mahalanobis distances.
Aggregating moments into narrow distance bins finds that subset and its moments in a single pass.
"""

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import hypot, lit

from gristline.functions.numbers import weighted_score
from gristline.ml.convergence import MAX_ITERATIONS, warn_not_converged
from gristline.ml.examples import Block, ExampleShards, Sums
from gristline.ml.linear import with_intercept

BANDS = 4096
BANDS_PER_E_FOLD = 128
TOLERANCE = 1e-3


@dataclass(frozen=True, eq=False)
class Envelope:
    """An elliptic envelope defined by a centre and a covariance matrix."""

    centre: np.ndarray
    covariance: np.ndarray

    @property
    def is_singular(self) -> bool:
        """Whether the covariance is numerically singular, leaving the Mahalanobis distance undefined."""
        stddevs = np.sqrt(np.maximum(np.diag(self.covariance), 0))
        if np.any(stddevs <= 1e-7 * np.abs(self.centre)):
            return True
        return (
            np.linalg.eigvalsh(self.covariance / np.outer(stddevs, stddevs))[0] < 1e-9
        )

    @property
    def log_volume(self) -> float:
        """The log-determinant of the covariance matrix."""
        return float(np.linalg.slogdet(self.covariance)[1])

    def distance(self, columns: list[str]) -> Column:
        """Return the Mahalanobis distance of the given columns from the centre."""
        whitened = [
            weighted_score(dict(zip(columns, axis)), -axis @ self.centre)
            for axis in self._whitening()
        ]
        return functools.reduce(hypot, whitened, lit(0.0))

    def banded_moments(self, block: Block) -> np.ndarray:
        """Return the weighted sum of outer products of `[x - centre, 1]` for each distance bin."""
        x, _, weight = block
        offsets = with_intercept(x - self.centre)
        sq_distances = ((offsets[:, :-1] @ self._whitening().T) ** 2).sum(axis=1)
        bin_ids = np.clip(
            np.log(sq_distances + 1e-300) * BANDS_PER_E_FOLD + BANDS // 2, 0, BANDS - 1
        ).astype(int)
        return np.array(
            [
                [np.bincount(bin_ids, weight * a * b, BANDS) for a in offsets.T]
                for b in offsets.T
            ]
        )

    def refitted(self, binned_moments: np.ndarray, share: float) -> "Envelope":
        """Refit the mean and covariance on the closest fraction `share` of the rows, given their `banded_moments`."""
        bin_weights = binned_moments[-1, -1]
        remaining_weight = share * bin_weights.sum() - (
            bin_weights.cumsum() - bin_weights
        )
        moments = binned_moments @ np.clip(
            remaining_weight / np.maximum(bin_weights, 1e-12), 0, 1
        )
        shift = moments[-1, :-1] / moments[-1, -1]
        return Envelope(
            self.centre + shift,
            moments[:-1, :-1] / moments[-1, -1] - np.outer(shift, shift),
        )

    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(np.linalg.cholesky(self.covariance))


def _run_concentration_steps(
    envelope: Envelope, compute_moments: Callable[[Envelope], np.ndarray], share: float
) -> Envelope:
    """Run C-steps until the log-determinant converges or the next step would make the covariance singular."""
    for _ in range(MAX_ITERATIONS):
        previous = envelope
        envelope = envelope.refitted(compute_moments(envelope), share)
        if envelope.is_singular:
            return previous
        if abs(previous.log_volume - envelope.log_volume) < TOLERANCE:
            return envelope
    warn_not_converged("The robust envelope")
    return envelope


def fit_envelope(shards: ExampleShards) -> Envelope | None:
    """Fit a robust envelope for task 0. Return None if it has no rows or their covariance is singular."""
    if not shards.sizes:
        return None

    def aggregate_moments(envelope: Envelope) -> np.ndarray:
        def compute_shard_moments(shard: Mapping[int, Block]) -> Sums:
            return {0: envelope.banded_moments(shard[0])}

        return shards.total(compute_shard_moments)[0]

    size, sample = shards.sizes[0], shards.sample()[0]
    median_envelope = Envelope(np.median(sample[0], axis=0), np.eye(size.width))
    empirical = median_envelope.refitted(aggregate_moments(median_envelope), share=1)
    if empirical.is_singular:
        return None
    support_fraction = min(1.0, (size.weight + size.width + 1) / 2 / size.weight)
    initial_estimates = (
        empirical,
        Envelope(median_envelope.centre, np.diag(np.diag(empirical.covariance))),
    )
    candidates = (
        _run_concentration_steps(
            initial, lambda envelope: envelope.banded_moments(sample), support_fraction
        )
        for initial in initial_estimates
    )
    return _run_concentration_steps(
        min(candidates, key=lambda envelope: envelope.log_volume),
        aggregate_moments,
        support_fraction,
    )
