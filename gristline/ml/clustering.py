"""K-means and Gaussian mixture models, fitted for multiple tasks and cluster counts in shared passes over the data.

Each run is initialized on a small hash-based sample, then iterates on the full dataset until convergence. This
keeps the number of passes low and makes the result independent of the input partitioning.
"""

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from gristline.ml.convergence import MAX_ITERATIONS, warn_not_converged
from gristline.ml.examples import Block, ExampleShards, Sums
from gristline.ml.linear import with_intercept

# (task ID, number of clusters)
RunKey = tuple[int, int]

SAMPLE_STEPS = 20
RESTARTS = 4
TOLERANCE = 1e-3
# Added to every variance so that the density is defined for degenerate data and collinear indicators.
VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True, eq=False)
class Centres:
    """A k-means model. `inertia` is the weighted sum of squared distances to the nearest centroid."""

    points: np.ndarray
    inertia: float = np.inf

    def squared_distances(self, x: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each row to each centroid."""
        origin = self.points.mean(axis=0)
        rows, centroids = x - origin, self.points - origin
        return np.maximum(
            (rows**2).sum(axis=1)[:, None]
            - 2 * rows @ centroids.T
            + (centroids**2).sum(axis=1),
            0,
        )

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """Return the index of each row's nearest centroid."""
        return self.squared_distances(x).argmin(axis=1)

    def memberships(self, x: np.ndarray) -> np.ndarray:
        """Return one-hot cluster assignments."""
        return np.eye(len(self.points))[self.nearest(x)]

    def sums(self, block: Block) -> np.ndarray:
        """Return each cluster's weighted feature sums, total weight and weighted sum of squared distances."""
        x, _, weight = block
        distances = self.squared_distances(x)
        weighted_assignments = (
            np.eye(len(self.points))[distances.argmin(axis=1)] * weight[:, None]
        )
        return weighted_assignments.T @ np.column_stack(
            [with_intercept(x), distances.min(axis=1)]
        )

    def improved(self, sums: np.ndarray, sample: Block) -> tuple["Centres", bool]:
        """Run one k-means update and return `(model, converged)`. Converged centroids are left unchanged."""
        sizes = sums[:, -2]
        inertia = float(sums[:, -1].sum())
        means = sums[:, :-2] / np.where(sizes > 0, sizes, 1)[:, None]
        if (
            sizes.all()
            and sizes @ ((means - self.points) ** 2).sum(axis=1)
            <= TOLERANCE / 4 * inertia
        ):
            return Centres(self.points, inertia), True
        if not sizes.all():
            farthest = np.argsort(-self.squared_distances(sample[0]).min(axis=1))
            means[sizes == 0] = sample[0][farthest[: np.count_nonzero(sizes == 0)]]
        return Centres(means, inertia), False


@dataclass(frozen=True, eq=False)
class Mixture:
    """A full-covariance Gaussian mixture. `log_likelihood` is the mean log-likelihood before the last EM step."""

    shares: np.ndarray
    means: np.ndarray
    covariances: np.ndarray
    log_likelihood: float = -np.inf

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, log_likelihood: float = -np.inf
    ) -> "Mixture":
        """Build a mixture from each component's weighted sum of outer products of `[features, 1]`."""
        sizes = moments[:, -1, -1] + 1e-12
        means = moments[:, -1, :-1] / sizes[:, None]
        covariances = (
            moments[:, :-1, :-1] / sizes[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        return cls(sizes / sizes.sum(), means, covariances, log_likelihood)

    def _log_densities(self, x: np.ndarray) -> np.ndarray:
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, 0) + VARIANCE_FLOOR
        whitened = (x - self.means[:, None]) @ (
            eigenvectors / np.sqrt(variances)[:, None]
        )
        return (
            np.log(self.shares)
            - ((whitened**2).sum(axis=2).T + np.log(2 * np.pi * variances).sum(axis=1))
            / 2
        )

    def memberships(self, x: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each component for each row."""
        log_densities = self._log_densities(x)
        return np.exp(
            log_densities - np.logaddexp.reduce(log_densities, axis=1, keepdims=True)
        )

    def sums(self, block: Block) -> np.ndarray:
        """Return the flattened moments for `from_moments`, with the weighted log-likelihood appended."""
        x, _, weight = block
        log_densities = self._log_densities(x)
        log_probs = np.logaddexp.reduce(log_densities, axis=1)
        return np.append(
            _compute_weighted_moments(
                x, weight, np.exp(log_densities - log_probs[:, None])
            ),
            weight @ log_probs,
        )

    def improved(self, sums: np.ndarray, _: Block) -> tuple["Mixture", bool]:
        """Run one EM step and return `(model, converged)`, based on the change in log-likelihood."""
        dim = self.means.shape[1] + 1
        moments = sums[:-1].reshape(-1, dim, dim)
        log_likelihood = sums[-1] / moments[:, -1, -1].sum()
        return (
            Mixture.from_moments(moments, log_likelihood),
            abs(log_likelihood - self.log_likelihood) < TOLERANCE,
        )


Clusterer = Centres | Mixture


def _compute_weighted_moments(
    x: np.ndarray, weight: np.ndarray, memberships: np.ndarray
) -> np.ndarray:
    augmented = with_intercept(x)
    return np.array(
        [
            (augmented * (weight * membership)[:, None]).T @ augmented
            for membership in memberships.T
        ]
    )


def _init_kmeans_plus_plus(sample: Block, k: int, rng: np.random.Generator) -> Centres:
    """Initialize centroids with k-means++. Return fewer than `k` only if there are fewer distinct points."""
    x, _, weight = sample
    centroids = []
    min_sq_distances = np.full(len(x), np.inf)
    while len(centroids) < k and min_sq_distances.any():
        sampling_weights = weight * min_sq_distances if centroids else weight
        centroids.append(
            x[rng.choice(len(x), p=sampling_weights / sampling_weights.sum())]
        )
        min_sq_distances = np.minimum(
            min_sq_distances, ((x - centroids[-1]) ** 2).sum(axis=1)
        )
    return Centres(np.array(centroids))


def _fit_to_sample(model: Clusterer, sample: Block) -> Clusterer:
    for _ in range(SAMPLE_STEPS):
        model, converged = model.improved(model.sums(sample), sample)
        if converged:
            break
    return model


def _initialize_model(method: str, sample: Block, k: int, seed: int) -> Clusterer:
    rng = np.random.default_rng([seed, k])
    candidates = [
        _fit_to_sample(_init_kmeans_plus_plus(sample, k, rng), sample)
        for _ in range(RESTARTS)
    ]
    best_kmeans = min(candidates, key=lambda model: model.inertia)
    if method == "kmeans":
        return best_kmeans
    x, _, weight = sample
    return _fit_to_sample(
        Mixture.from_moments(
            _compute_weighted_moments(x, weight, best_kmeans.memberships(x))
        ),
        sample,
    )


def _compute_cluster_sums(
    models: Mapping[RunKey, Clusterer], shard: Mapping[int, Block]
) -> Sums:
    return {
        (task, k): model.sums(shard[task])
        for (task, k), model in models.items()
        if task in shard
    }


def fit_clusters(
    shards: ExampleShards, method: str, runs: Sequence[RunKey], seed: int = 0
) -> dict[RunKey, Clusterer]:
    """Fit 'kmeans' or 'mixture' models, skipping runs whose task has no rows."""
    if method not in ("kmeans", "mixture"):
        raise ValueError(f"Unknown clustering method {method!r}.")
    samples = shards.sample()
    models = {
        (task, k): _initialize_model(method, samples[task], k, seed)
        for task, k in runs
        if task in samples
    }
    active_runs = set(models)
    for _ in range(MAX_ITERATIONS):
        if not active_runs:
            break
        for run, sums in shards.total(
            functools.partial(
                _compute_cluster_sums, {run: models[run] for run in active_runs}
            )
        ).items():
            models[run], converged = models[run].improved(sums, samples[run[0]])
            if converged:
                active_runs.remove(run)
    if active_runs:
        warn_not_converged(f"{len(active_runs)} of {len(models)} clusterings")
    return models
