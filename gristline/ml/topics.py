"""Latent Dirichlet allocation using batch variational Bayes (Blei, Ng and Jordan, 2003).

Each pass reads every document once. MLlib's online optimiser samples with replacement and misses some documents, while
its EM optimiser needs dozens of passes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, unwrap_udt

from gristline.functions.arrays import from_matrix
from gristline.plans.parallel import reduce_batches

DOCUMENTS_PER_BATCH = 256
# A document's topic weights have converged when their relative L1 change per iteration is within this tolerance.
TOLERANCE = 3e-3


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma(x) using the asymptotic series at x + 4 and the recurrence relation."""
    series = np.log(x + 4) - 0.5 / (x + 4) - (x + 4) ** -2 / 12 + (x + 4) ** -4 / 120
    return series - sum(1 / (x + offset) for offset in range(4))


def _exp_dirichlet_expectation(alpha: np.ndarray) -> np.ndarray:
    return np.exp(_digamma(alpha) - _digamma(alpha.sum(axis=1, keepdims=True)))


@dataclass(frozen=True, eq=False)
class TopicModel:
    """LDA model stored as a topic-by-term matrix of Dirichlet parameters. Both priors are 1 / number of topics."""

    pseudo_counts: np.ndarray

    @property
    def term_shares(self) -> np.ndarray:
        """Return the term probability distribution of each topic."""
        return self.pseudo_counts / self.pseudo_counts.sum(axis=1, keepdims=True)

    def topic_mix(self, counts_column: str) -> Column:
        """Infer each document's topic distribution from its sparse term count vector."""

        @arrow_udf("array<double>")
        def infer_topic_distribution(vectors: pa.Array) -> pa.Array:
            gamma = np.concatenate(
                [batch_gamma for batch_gamma, _ in self._inferred(vectors)]
            )
            return from_matrix(gamma / gamma.sum(axis=1, keepdims=True))

        return infer_topic_distribution(unwrap_udt(counts_column))

    def expected_counts(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute the expected topic-term counts (sufficient statistics) for a batch of count vectors."""
        return sum(stats for _, stats in self._inferred(batch.column(0)))

    def _inferred(
        self, vectors: pa.StructArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        beta = _exp_dirichlet_expectation(self.pseudo_counts)
        for start in range(0, len(vectors), DOCUMENTS_PER_BATCH):
            terms, values = (
                vectors.field(name)[start : start + DOCUMENTS_PER_BATCH]
                for name in ("indices", "values")
            )
            counts = np.zeros((len(terms), beta.shape[1]))
            doc_indices = np.repeat(
                np.arange(len(terms)), terms.value_lengths().to_numpy()
            )
            counts[doc_indices, terms.flatten().to_numpy()] = (
                values.flatten().to_numpy()
            )
            gamma = np.ones((len(counts), len(beta)))
            active = np.arange(len(counts))
            while len(active):
                theta = _exp_dirichlet_expectation(previous := gamma[active])
                gamma[active] = updated = 1 / len(beta) + theta * (
                    counts[active] / (theta @ beta + 1e-100) @ beta.T
                )
                active = active[
                    np.abs(updated - previous).sum(axis=1)
                    > TOLERANCE * updated.sum(axis=1)
                ]
            theta = _exp_dirichlet_expectation(gamma)
            yield gamma, theta.T @ (counts / (theta @ beta + 1e-100)) * beta


def fit_topics(
    df: DataFrame, vocab_size: int, topics: int, passes: int = 5, seed: int = 0
) -> TopicModel:
    """Fit an LDA model with `topics` topics to the `counts` column of sparse vectors of length `vocab_size`."""
    model = TopicModel(
        np.random.default_rng(seed).gamma(100, 0.01, (topics, vocab_size))
    )
    vectors = df.select(unwrap_udt("counts").alias("counts"))
    for _ in range(passes):
        model = TopicModel(1 / topics + reduce_batches(vectors, model.expected_counts))
    return model
