"""Compute MinHash signatures of word shingles and compare them in batches with Bayesian early stopping.

Two signatures match at a given position with probability equal to the Jaccard similarity `s` of their sets. After `m`
matches in `n` positions, a uniform prior gives `s` the posterior Beta(m + 1, n - m + 1). A pair is pruned as soon as
its posterior probability of meeting the threshold is too low (Satuluri and Parthasarathy, 2012).
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from gristline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    to_python_list,
    split_words,
)

VALUE_TYPE = np.dtype("<u2")
BATCH_VALUES = 32

_PAIR_BATCH_SIZE = 1 << 16
_SHINGLE_BATCH_SIZE = 1 << 17
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MinHashConfig(NamedTuple):
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at `threshold` shares no band with probability `(1 - threshold ** band_values) ** bands`, which is 3
    in a million by default. Early stopping prunes it with a probability of at most about `miss_probability`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_values: int = 5
    miss_probability: float = 1e-5

    @property
    def values(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_values


def compute_sketches(texts: pa.Array, config: MinHashConfig) -> list:
    """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
    hashes, offsets = _hash_shingles(texts, config.shingle_words)
    hash_bytes = memoryview(hashes.view(np.uint8))
    digests = [
        xxhash.xxh3_128_digest(hash_bytes[start:stop])
        for start, stop in itertools.pairwise((8 * offsets).tolist())
    ]
    signatures = _compute_minhashes(
        (hashes >> 32).astype(np.uint32), offsets, config.values
    )
    return [
        np.diff(offsets),
        digests,
        to_binary_array(signatures.ravel(), np.arange(len(offsets)) * config.values),
    ]


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets into it."""
    words = split_words(texts)
    vocabulary = to_python_list(words.vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad each text so that shingles never cross into the next text and short texts still form a full shingle.
    padded = np.insert(word_hashes[words.codes], np.repeat(words.offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= _ODD_MULTIPLIER
        hashes ^= hashes >> 29

    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    hashes_by_text = [
        np.sort(hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    sorted_hashes = np.concatenate(hashes_by_text)
    offsets = lengths_to_offsets(counts)
    is_first_occurrence = np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])[
        : len(sorted_hashes)
    ]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        sorted_hashes[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _compute_minhashes(
    hashes: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return the low bits of each set's minimum hash under each permutation (multiplication by an odd number)."""
    multipliers = (
        np.random.default_rng(0).integers(
            1 << 32, size=num_permutations, dtype=np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(offsets) - 1, num_permutations), VALUE_TYPE)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    batch_boundaries = (
        np.flatnonzero(np.diff(offsets[nonempty_rows] // _SHINGLE_BATCH_SIZE)) + 1
    )
    for rows in filter(len, np.split(nonempty_rows, batch_boundaries)):
        batch_hashes, starts = (
            hashes[offsets[rows[0]] : offsets[rows[-1] + 1]] | 1,
            offsets[rows] - offsets[rows[0]],
        )
        signatures[rows] = np.transpose(
            [
                np.minimum.reduceat(batch_hashes * multiplier, starts)
                for multiplier in multipliers
            ]
        )
    return signatures


def compute_min_agreements(config: MinHashConfig) -> list[int]:
    """Compute the cumulative number of matches a pair needs after each signature batch to avoid being pruned.

    The posterior probability of meeting the threshold equals the binomial CDF at `m` for `n + 1` trials, with the
    threshold as the success probability. The false negative budget is split evenly across batches.
    """
    batch_ends = [*range(BATCH_VALUES, config.values, BATCH_VALUES), config.values]
    threshold, min_agreements = config.threshold, []
    for n in batch_ends:
        pmf = [
            math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            for m in range(n + 1)
        ]
        min_agreements.append(
            min(
                int(
                    np.searchsorted(
                        np.cumsum(pmf), config.miss_probability / len(batch_ends)
                    )
                ),
                n,
            )
        )
    return min_agreements


def iter_candidate_pairs(
    signatures: np.ndarray,
    labels: np.ndarray,
    sides: np.ndarray,
    min_agreements: list[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that have different labels and survive pruning, ordered by left row.

    If `sides` contains both 0 and 1, only rows from opposite sides are compared.
    """
    left_rows = np.flatnonzero(sides == sides.min())
    right_rows = np.flatnonzero(sides == sides.max())
    is_self_join = sides.min() == sides.max()
    for left_batch in np.array_split(
        left_rows,
        min(len(left_rows), 1 + len(left_rows) * len(right_rows) // _PAIR_BATCH_SIZE),
    ):
        pair_mask = labels[left_batch, None] != labels[right_rows]
        if is_self_join:
            pair_mask &= left_batch[:, None] < right_rows
        rows, columns = np.nonzero(pair_mask)
        left = left_batch[rows]
        right = right_rows[columns]
        agreements = np.zeros(len(rows), np.int64)
        for batch_index, min_count in enumerate(min_agreements):
            batch = signatures[
                :, batch_index * BATCH_VALUES : (batch_index + 1) * BATCH_VALUES
            ]
            agreements += (batch[left] == batch[right]).sum(axis=1, dtype=np.uint8)
            is_candidate = agreements >= min_count
            left = left[is_candidate]
            right = right[is_candidate]
            agreements = agreements[is_candidate]
        yield left, right


class ExactShingleSets:
    """Lazily built shingle sets for exact Jaccard verification. Shingles are compared by their words, not by hash."""

    def __init__(self, texts: pa.Array, config: MinHashConfig):
        self._texts = texts.cast(pa.large_binary())
        self._width = config.shingle_words
        self._threshold = Fraction(str(config.threshold))
        self._numbers: dict[bytes, int] = defaultdict(itertools.count().__next__)
        self._sets: dict[int, np.ndarray] = {}

    def reach_threshold(self, row: int, candidate_rows: np.ndarray) -> np.ndarray:
        """Return a mask of the `candidate_rows` whose Jaccard similarity to `row` meets the threshold."""
        query_set = self._set(row)
        candidate_sets = list(map(self._set, candidate_rows.tolist()))
        in_query = np.zeros(len(self._numbers), bool)
        in_query[query_set] = True
        sizes = np.fromiter(map(len, candidate_sets), np.int64, len(candidate_sets))
        intersection_sizes = np.add.reduceat(
            in_query.take(np.concatenate(candidate_sets)),
            lengths_to_offsets(sizes)[:-1],
            dtype=np.int64,
        )
        return (
            intersection_sizes * self._threshold.denominator
            >= (len(query_set) + sizes - intersection_sizes) * self._threshold.numerator
        )

    def _set(self, row: int) -> np.ndarray:
        if row not in self._sets:
            words = self._texts[row].as_py().lower().split()
            shingles = zip(
                *(words[position:] for position in range(min(self._width, len(words))))
            )
            self._sets[row] = np.fromiter(
                set(map(self._numbers.__getitem__, map(b" ".join, shingles))), np.intp
            )
        return self._sets[row]
