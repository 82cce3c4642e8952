"""Train the attention network from `attention.py` on a corpus and use it to score every document.

The corpus is tokenized once into a staged table. Training runs one epoch over all training tokens using local gradient
descent with model averaging: each round uses one shard of the documents, every task trains on its own part of that
shard, and Spark averages the resulting weights. Only per-token counts and model weights leave the executors.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, when

from gristline.llm import attention
from gristline.llm.attention import Lexicon, NetworkConfig, Weights
from gristline.llm.batches import map_column, map_batch_slices, slice_batch
from gristline.llm.chunks import (
    get_id_dtype,
    read_tokenizer,
    unpack_ids,
    get_vocabulary_size,
    with_packed_ids,
)
from gristline.llm.frames import stage
from gristline.plans.parallel import pack_partitions, tree_reduce, unpack_partitions

# When fitting token classes, the preceding token is bucketed by its id modulo this value.
PREDECESSOR_BUCKETS = 32


class LanguageModel(NamedTuple):
    """A trained network. The last id in its lexicon is the end-of-text token."""

    shape: NetworkConfig
    lexicon: Lexicon
    weights: Weights


def fit_model(
    tokenized: DataFrame,
    vocab_size: int,
    config: NetworkConfig = NetworkConfig(),
    num_rounds: int = 4,
    learning_rate: float = 0.04,
) -> LanguageModel:
    """Train on all `packed` token ids, which must be below `vocab_size`. `share` assigns rows to averaging rounds."""
    lexicon = attention.fit_lexicon(_count_predecessors(tokenized, vocab_size), config)
    model = LanguageModel(
        config, lexicon, attention.initialize_weights(config, lexicon)
    )
    for round_index in range(num_rounds):
        shard = tokenized.filter(pmod("share", lit(num_rounds)) == round_index).select(
            "packed"
        )
        model = model._replace(
            weights=_train_and_average_weights(
                shard, model, learning_rate * (1 - round_index / num_rounds)
            )
        )
    return model


def with_scores(tokenized: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `packed` with its token count `n_subwords` and log10 probability `score`, without a shuffle."""
    id_dtype = get_id_dtype(len(model.lexicon.rows))

    def score_batch(packed: pa.Array) -> list[np.ndarray]:
        ids, offsets = unpack_ids(packed, id_dtype)
        scores = attention.compute_log10_probabilities(
            model.weights, model.lexicon, model.shape, ids, offsets
        )
        return [np.diff(offsets), scores]

    return map_column(
        tokenized, "packed", "n_subwords bigint, score double", score_batch
    )


def score_documents(
    documents: DataFrame,
    train_filter: Column,
    tokenizer_path: str,
    key: Column | None = None,
    config: NetworkConfig = NetworkConfig(),
) -> DataFrame:
    """Train on the rows matching `train_filter`, then return `key`, `n_subwords` and `score` for every row.

    `key` defaults to `doc_id`. `score` is the log10 probability of the full, untruncated text. Both `score` and
    `n_subwords` include the end-of-text token, which is the only token of a null or empty text. Duplicate rows are
    preserved in both training and output. With no training rows, the network keeps its random initial weights. Empty
    input produces empty output.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)
    eos_id = get_vocabulary_size(tokenizer_definition)
    texts = documents.select(
        struct("doc_id" if key is None else key).alias("key"),
        when(train_filter, F.hash("doc_id")).alias("share"),
        "text",
    )
    tokenized = stage(
        with_packed_ids(texts, tokenizer_definition, eos_id, get_id_dtype(eos_id + 1)),
        "subword-ids",
    )
    model = fit_model(tokenized.filter("share IS NOT NULL"), eos_id + 1, config)
    return with_scores(tokenized.drop("share"), model).select(
        "key.*", "n_subwords", "score"
    )


def _count_predecessors(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    def count_bigrams(batch: pa.RecordBatch) -> list[np.ndarray]:
        ids = unpack_ids(batch["packed"], get_id_dtype(vocab_size))[0]
        counts = np.bincount(
            ids.astype(np.intp) * PREDECESSOR_BUCKETS
            + np.roll(ids, 1) % PREDECESSOR_BUCKETS
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batch_slices(
        tokenized.select("packed"), "packed", "cell int, n bigint", count_bigrams
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(),
        totals["n"].to_numpy(),
        vocab_size * PREDECESSOR_BUCKETS,
    ).reshape(vocab_size, -1)


def _train_and_average_weights(
    shard: DataFrame, model: LanguageModel, learning_rate: float
) -> Weights:
    """Train on each task's `packed` ids independently, then average the results, weighted by token count."""
    id_dtype = get_id_dtype(len(model.lexicon.rows))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> tuple[int, Weights]:
        num_tokens = 0

        def iter_windows() -> Iterator[attention.WindowBatch]:
            nonlocal num_tokens
            for batch_slice in (
                batch_slice
                for batch in batches
                for batch_slice in slice_batch(batch, "packed")
            ):
                ids, offsets = unpack_ids(batch_slice["packed"], id_dtype)
                num_tokens += len(ids)
                yield from attention.iter_window_batches(
                    ids, offsets, model.lexicon, model.shape, shuffled=True
                )

        local_weights = attention.train(model.weights, iter_windows(), learning_rate)
        return num_tokens, {
            name: num_tokens * (local_weights[name] - initial)
            for name, initial in model.weights.items()
        }

    def merge_updates(
        left: tuple[int, Weights], right: tuple[int, Weights]
    ) -> tuple[int, Weights]:
        return left[0] + right[0], {
            name: delta + right[1][name] for name, delta in left[1].items()
        }

    if (
        merged_update := tree_reduce(
            unpack_partitions(pack_partitions(shard, train_partition)),
            merge_updates,
            large=True,
        )
    ) is None:
        return model.weights
    total_tokens, weighted_deltas = merged_update
    return {
        name: initial + weighted_deltas[name] / total_tokens
        for name, initial in model.weights.items()
    }
