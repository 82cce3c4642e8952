"""A single-layer causal self-attention model over subword ids, with backpropagation, in NumPy.

Each text is split into overlapping windows of `context + stride` ids. Only the last `stride` positions of a window are
predicted, so every token is scored exactly once and has at least `context` tokens of left context.

The output layer is a hierarchical softmax (Morin and Bengio, 2005): the model predicts the class of the next token,
then each branch on the path to that token in the class's Huffman tree. This gives a normalised distribution over the
full vocabulary while computing only a few outputs per token.
"""

import heapq
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gristline.llm.batches import expand_run_lengths

WINDOWS_PER_STEP = 512
SCORING_BATCH_SIZE = 2048

# Larger logits make gradients underflow to subnormal floats, which are many times slower on the CPU.
_MAX_LOGIT = 15.0
_MOMENTUM = 0.9
_VARIANCE_DECAY = 0.99
_EPSILON = 1e-6
_BATCHES_PER_CHUNK = 8

Weights = dict[str, np.ndarray]


class NetworkConfig(NamedTuple):
    """Model dimensions. If `own_rows` is set, all but that many most frequent tokens share one embedding per class."""

    width: int = 8
    context: int = 4
    stride: int = 8
    classes: int = 16
    own_rows: int | None = None


class Lexicon(NamedTuple):
    """Lookup tables from token id to embedding row, class and Huffman path offset.

    Each entry of `paths` is twice the index of an internal node (a fork), plus 1 for a right branch. `fork_odds` holds
    each node's log odds of branching right, estimated from token counts.
    """

    rows: np.ndarray
    classes: np.ndarray
    path_starts: np.ndarray
    paths: np.ndarray
    fork_odds: np.ndarray


class HuffmanPaths(NamedTuple):
    """The Huffman paths of a batch of tokens, grouped by level: all first steps, then all second steps, and so on.

    `order` sorts the tokens by descending path length, so a level of `n` steps aligns with a slice of the first `n`
    tokens. For each step, `forks` holds the internal node and `signs` holds -1 for a right branch or 1 for a left one.
    """

    order: np.ndarray
    levels: list[slice]
    forks: np.ndarray
    signs: np.ndarray

    def per_step(self, values: np.ndarray) -> list[np.ndarray]:
        """Return the rows of `values` for the tokens in each level. `values` must already be sorted by `order`."""
        return [values[: level.stop - level.start] for level in self.levels]

    def per_token(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-step `values` in double precision to one row per token, in the original token order."""
        totals = np.full((len(self.order), *values.shape[1:]), ufunc.identity, float)
        for level, total in zip(self.levels, self.per_step(totals)):
            ufunc(total, values[level], out=total)
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return totals.astype(values.dtype, copy=False).take(inverse_order, axis=0)


class WindowBatch(NamedTuple):
    """A batch with one window per row: embedding indices, target classes, a non-padding mask and the text index.

    `paths` holds the Huffman paths of the target tokens, indexed by position in the flattened `targets`.
    """

    rows: np.ndarray
    targets: np.ndarray
    inside: np.ndarray
    text: np.ndarray
    paths: HuffmanPaths


def fit_lexicon(counts: np.ndarray, config: NetworkConfig) -> Lexicon:
    """Cluster tokens by left context, given how often each id (row) follows each group of ids (column).

    Runs k-means with a cross-entropy objective until convergence, seeded with the most frequent tokens.
    """
    token_counts = counts.sum(axis=1)
    ids_by_frequency = np.argsort(-token_counts, kind="stable")
    seen_ids = ids_by_frequency[: max(np.count_nonzero(token_counts), config.classes)]
    class_counts = counts[seen_ids[: config.classes]]
    score = -np.inf
    while True:
        affinity = (
            counts[seen_ids]
            @ np.log(
                (class_counts + 1) / (class_counts + 1).sum(axis=1, keepdims=True)
            ).T
        )
        labels = np.concatenate(
            [np.arange(config.classes), affinity[config.classes :].argmax(axis=1)]
        )
        class_counts = np.eye(config.classes)[labels].T @ counts[seen_ids]
        score, previous_score = affinity[np.arange(len(seen_ids)), labels].sum(), score
        if score - previous_score <= 1e-6 * abs(score):
            break

    classes = np.full(len(counts), np.bincount(labels).argmax())
    classes[seen_ids] = labels
    num_dedicated_rows = min(
        len(counts) if config.own_rows is None else config.own_rows, len(counts)
    )
    embedding_rows = num_dedicated_rows + classes
    embedding_rows[ids_by_frequency[:num_dedicated_rows]] = np.arange(
        num_dedicated_rows
    )
    return Lexicon(
        embedding_rows, classes, *_build_huffman_paths(token_counts + 0.5, classes)
    )


def _build_huffman_paths(
    counts: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one Huffman tree per class and return the path offsets, flattened paths and log odds per internal node."""
    paths, odds = [[] for _ in counts], []
    for class_id in np.unique(classes):
        heap = sorted(
            (float(counts[token]), [token])
            for token in np.flatnonzero(classes == class_id).tolist()
        )
        while len(heap) > 1:
            (left_count, left_tokens), (right_count, right_tokens) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            for step, tokens in enumerate((left_tokens, right_tokens), 2 * len(odds)):
                for token in tokens:
                    paths[token].append(step)
            odds.append(right_count / left_count)
            heapq.heappush(heap, (left_count + right_count, left_tokens + right_tokens))
    steps = np.fromiter((step for path in paths for step in path), np.int32)
    return np.cumsum([0, *map(len, paths)]), steps, np.log(odds)


def initialize_weights(
    config: NetworkConfig, lexicon: Lexicon, seed: int = 0
) -> Weights:
    """Return small random initial weights. With one head, the query and key projections fuse into a single matrix.

    The last column of `fork` is each internal node's bias, initialised to its count-based log odds.
    """
    normal = np.random.default_rng(seed).normal
    weights = {
        "embedding": normal(0, 0.3, (lexicon.rows.max() + 1, config.width)),
        "fork": np.column_stack(
            [np.zeros((len(lexicon.fork_odds), config.width)), lexicon.fork_odds]
        ),
        "query_key": normal(0, 0.1, (config.width, config.width)),
        "distance": np.zeros(config.context + config.stride),
        "value": normal(0, 0.3, (config.width, config.width)),
        "output": normal(0, 0.1, (config.width, config.classes)),
        "bias": np.zeros((config.classes, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def iter_window_batches(
    ids: np.ndarray,
    offsets: np.ndarray,
    lexicon: Lexicon,
    config: NetworkConfig,
    shuffled: bool = False,
    size: int = WINDOWS_PER_STEP,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows. Each text must end with the end-of-text id, which is also used as padding."""
    text_indices, window_indices = expand_run_lengths(
        -(-np.diff(offsets) // config.stride)
    )
    starts = offsets[text_indices] + window_indices * config.stride
    prefix_length = config.context + 1
    padding = np.full(config.stride, ids[-1])
    padded = np.append(
        np.insert(ids, np.repeat(offsets[:-1], prefix_length), ids[-1]), padding
    )
    spans = _as_records(sliding_window_view(padded, prefix_length + config.stride))
    rows, classes, path_lengths = map(
        _downcast, (lexicon.rows, lexicon.classes, np.diff(lexicon.path_starts))
    )
    masks = np.tri(config.stride, dtype=bool)
    windows = np.column_stack(
        [
            text_indices,
            starts + text_indices * prefix_length,
            offsets[text_indices + 1] - starts - 1,
        ]
    )
    if shuffled:
        windows = windows.take(
            np.random.default_rng(len(ids)).permutation(len(text_indices)), axis=0
        )

    def build_batch(
        text_index: np.ndarray, start: np.ndarray, last_position: np.ndarray
    ) -> WindowBatch:
        span = spans[start].view(padded.dtype).reshape(len(start), -1)
        tokens = span[:, prefix_length:].astype(np.intp)
        mask = masks.take(last_position, axis=0, mode="clip")
        paths = _group_paths_by_level(
            tokens.ravel(), (path_lengths.take(tokens) * mask).ravel(), lexicon
        )
        input_rows = rows.take(span[:, :-1])
        targets = classes.take(tokens)
        return WindowBatch(
            input_rows.astype(np.intp), targets.astype(np.intp), mask, text_index, paths
        )

    # Build several batches at a time so that the lexicon stays in the CPU cache.
    for chunk in itertools.batched(
        np.array_split(windows, -(-len(windows) // size)), _BATCHES_PER_CHUNK
    ):
        yield from [build_batch(*batch_windows.T) for batch_windows in chunk]


def _group_paths_by_level(
    tokens: np.ndarray, lengths: np.ndarray, lexicon: Lexicon
) -> HuffmanPaths:
    order = np.argsort(~lengths, kind="stable")
    level_sizes = (len(tokens) - np.bincount(lengths).cumsum()).tolist()
    starts = lexicon.path_starts.take(tokens.take(order))
    steps = np.concatenate(
        [
            lexicon.paths[depth:].take(starts[:size])
            for depth, size in enumerate(level_sizes)
        ]
    )
    levels = [
        slice(end - size, end)
        for size, end in zip(level_sizes, itertools.accumulate(level_sizes))
    ]
    return HuffmanPaths(
        order,
        levels,
        (steps >> 1).astype(np.intp),
        1 - 2 * (steps & 1).astype(np.float32),
    )


class ForwardPass:
    """A forward pass over a batch of windows that keeps the activations needed for backpropagation.

    Tensors have shape (window, position, width), so attention is a few batched matrix multiplications. The attention
    weights are left unnormalised, and `_norms` is applied to the smaller attention outputs instead.
    """

    def __init__(self, weights: Weights, batch: WindowBatch):
        self._weights, self._windows = weights, batch
        length = batch.rows.shape[1]
        stride = batch.targets.shape[1]
        self._distances = np.arange(length - stride, length)[:, None] - np.arange(
            length
        )

        self._inputs = weights["embedding"].take(batch.rows, axis=0, mode="clip")
        self._keys = self._inputs.mT.copy()
        self._own = _flatten_leading_axes(self._inputs[:, -stride:])
        self._queries = self._unflat(self._own @ weights["query_key"])
        self._attention = _clipped_exp(self._queries @ self._keys)
        self._attention *= _clipped_exp(weights["distance"][self._distances]) * (
            self._distances >= 0
        )
        self._norms = _flatten_leading_axes(self._attention) @ np.ones_like(
            self._inputs[0]
        )
        np.divide(1, self._norms, out=self._norms)
        self._attended = _flatten_leading_axes(self._attention @ self._inputs)
        self._attended *= self._norms
        self._hidden = self._attended @ weights["value"]
        self._hidden += self._own
        logits = weights["output"].T @ self._hidden.T
        logits += weights["bias"]
        self._odds = _clipped_exp(logits)
        self._totals = self._odds.sum(axis=0)
        self._target_cells = batch.targets.ravel() * len(self._totals) + np.arange(
            len(self._totals)
        )
        self._ordered = self._hidden.take(batch.paths.order, axis=0)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target token, or 0 at padding positions."""
        paths = self._windows.paths
        mask = self._windows.inside
        class_probs = self._odds.take(self._target_cells) / self._totals
        inverse_branch_probs = np.add(
            1, self._odds_against(self._weights["fork"], paths.forks), dtype=float
        )
        # Take a single log per path, unless paths are long enough for the product to overflow.
        if len(paths.levels) * _MAX_LOGIT < np.log(np.finfo(float).max):
            path_nll = np.log(paths.per_token(np.multiply, inverse_branch_probs))
        else:
            path_nll = paths.per_token(np.add, np.log(inverse_branch_probs))
        return (np.log(class_probs) - path_nll).reshape(mask.shape) * mask

    def gradients(self) -> Weights:
        """Return the dense gradient of the mean cross-entropy loss with respect to every weight."""
        dense_grads = {
            name: np.zeros_like(values) for name, values in self._weights.items()
        }
        for name, (rows, grad) in self.gradients_by_row().items():
            dense_grads[name][rows] = grad
        return dense_grads

    def gradients_by_row(self) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
        """Return sparse gradients as (row indices, gradient) pairs, covering only the rows that the batch uses."""
        weights = self._weights
        attention = self._attention
        mask = self._windows.inside.ravel()
        loss_scale = 1 / np.float32(np.count_nonzero(mask))
        loss_weights = mask * loss_scale
        d_hidden, d_nodes = self._fork_gradients(loss_scale)
        d_logits = self._odds * (loss_weights / self._totals)
        d_logits.ravel()[self._target_cells] -= loss_weights
        d_hidden += d_logits.T @ weights["output"].T.copy()
        dense_grads = {
            "output": (d_logits @ self._hidden).T,
            "bias": d_logits.sum(axis=1, keepdims=True),
        }
        d_attended = d_hidden @ weights["value"].T.copy()
        d_attended *= self._norms
        d_scores = self._unflat(d_attended) @ self._keys
        d_scores -= self._unflat(
            (d_attended * self._attended) @ np.ones_like(self._keys[0])
        )
        d_scores *= attention
        d_queries = _flatten_leading_axes(d_scores @ self._inputs)
        d_inputs = attention.mT @ self._unflat(d_attended)
        d_inputs += d_scores.mT @ self._queries
        d_inputs[:, -attention.shape[1] :] += self._unflat(
            d_hidden + d_queries @ weights["query_key"].T.copy()
        )

        dense_grads |= {
            "query_key": self._own.T @ d_queries,
            "distance": np.bincount(
                self._distances.clip(0).ravel(), d_scores.sum(axis=0).ravel()
            ),
            "value": self._attended.T @ d_hidden,
        }
        rows, inverse = _unique_with_inverse(
            self._windows.rows.ravel(), len(weights["embedding"])
        )
        return {name: (slice(None), grad) for name, grad in dense_grads.items()} | {
            "embedding": (
                rows,
                _scatter_add(inverse, _flatten_leading_axes(d_inputs), len(rows)),
            ),
            "fork": d_nodes,
        }

    def _odds_against(
        self, node_weights: np.ndarray, node_indices: np.ndarray
    ) -> np.ndarray:
        """Return the odds against the branch taken at each step. `node_indices` maps steps to `node_weights` rows."""
        paths = self._windows.paths
        inputs = np.ones(
            (len(self._ordered), node_weights.shape[1]), self._ordered.dtype
        )
        _as_records(inputs[:, :-1])[:] = _as_records(self._ordered)
        logits = [
            np.einsum(
                "ij,ij->i",
                node_weights.take(node_indices[level], axis=0, mode="clip"),
                level_inputs,
            )
            for level, level_inputs in zip(paths.levels, paths.per_step(inputs))
        ]
        return _clipped_exp(paths.signs * np.concatenate(logits))

    def _fork_gradients(
        self, loss_scale: np.float32
    ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Return the gradients of the branch cross-entropy for the hidden states and the internal nodes in use."""
        paths = self._windows.paths
        rows, inverse = _unique_with_inverse(paths.forks, len(self._weights["fork"]))
        node_weights = self._weights["fork"].take(rows, axis=0)
        odds = self._odds_against(node_weights, inverse)
        d_logits = (paths.signs * odds / (1 + odds) * loss_scale)[:, None]
        d_logits_repeated = d_logits.repeat(self._ordered.shape[1], axis=1)
        terms = node_weights[:, :-1].take(inverse, axis=0, mode="clip")
        terms *= d_logits_repeated
        d_hidden = paths.per_token(np.add, terms)
        np.concatenate(paths.per_step(self._ordered), out=terms)
        terms *= d_logits_repeated
        return d_hidden, (
            rows,
            np.hstack(
                [_scatter_add(inverse, grad, len(rows)) for grad in (terms, d_logits)]
            ),
        )

    def _unflat(self, values: np.ndarray) -> np.ndarray:
        return values.reshape(*self._windows.targets.shape, -1)


def train(
    weights: Weights, batches: Iterable[WindowBatch], learning_rate: float
) -> Weights:
    """Run one sparse Adam step per batch and return the new weights. Only the rows that a batch uses are updated."""
    weights = {name: values.copy() for name, values in weights.items()}
    states = {
        name: (values, np.zeros_like(values), np.zeros_like(values))
        for name, values in weights.items()
    }
    record_views = {
        name: [*map(_as_records, states[name])] for name in ("embedding", "fork")
    }
    for step, batch in enumerate(batches, start=1):
        step_size = (
            learning_rate * (1 - _VARIANCE_DECAY**step) ** 0.5 / (1 - _MOMENTUM**step)
        )
        for name, (rows, grad) in (
            ForwardPass(weights, batch).gradients_by_row().items()
        ):
            state = (
                [table.take(rows, axis=0) for table in states[name]]
                if name in record_views
                else states[name]
            )
            values, mean, variance = state
            mean += (1 - _MOMENTUM) * (grad - mean)
            variance += (1 - _VARIANCE_DECAY) * (grad * grad - variance)
            values -= step_size * mean / (np.sqrt(variance) + _EPSILON)
            for table, updated in zip(record_views.get(name, ()), state):
                table.put(rows, updated.view(table.dtype))
    return weights


def compute_log10_probabilities(
    weights: Weights,
    lexicon: Lexicon,
    config: NetworkConfig,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return the log10 probability of each text, including its end-of-text token."""
    totals = np.zeros(len(offsets) - 1)
    for batch in iter_window_batches(
        ids, offsets, lexicon, config, size=SCORING_BATCH_SIZE
    ):
        np.add.at(
            totals,
            batch.text,
            ForwardPass(weights, batch).log_probabilities().sum(axis=1, dtype=float),
        )
    return totals / np.log(10)


def _unique_with_inverse(
    indices: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique `indices` and the inverse mapping, like `np.unique`. All indices must be less than `size`."""
    seen = np.zeros(size, bool)
    positions = np.empty(size, np.intp)
    seen[indices] = True
    (unique,) = seen.nonzero()
    positions[unique] = np.arange(len(unique))
    return unique, positions.take(indices)


def _scatter_add(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum `values` into `size` rows by index. An even number of columns is viewed as complex to add two at once."""
    columns = values if values.shape[1] % 2 else values.view(np.result_type(values, 1j))
    sums = np.zeros((size, columns.shape[1]), np.result_type(columns, float))
    for total, column in zip(sums.T, columns.T):
        np.add.at(total, indices, column.astype(sums.dtype))
    return sums.view(float).astype(np.float32)


def _as_records(table: np.ndarray) -> np.ndarray:
    """View each row as a single void element, so that NumPy copies it as one block."""
    return table.view(f"V{table.shape[1] * table.itemsize}")[:, 0]


def _downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max()))


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)


def _flatten_leading_axes(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1])
