"""Count co-rated items within one block of raters.

Each item is a bitmap of its raters. Bit-sliced addition of a target's bitmaps counts its overlap with 64 raters per
operation, and the top-k raters are selected from the bit slices (Rinfret, O'Neil and O'Neil, 2001).
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from gristline.functions.arrays import from_matrix

MAX_BITMAP_WORDS = 4_000_000
WORDS_PER_BATCH = 16_384
ITEMS_PER_BATCH = 2048

_WORD_BITS = 64
_NONE, _ALL = np.uint64(0), ~np.uint64(0)


def _add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray = _NONE
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def _digits(bitmaps: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Count how many bitmaps have each bit set. Return the counts as bit slices, least significant first."""
    levels: list[list[np.ndarray]] = []
    for carry in bitmaps:
        for pending in levels:
            if len(pending) == 1:
                pending.append(carry)
                break
            total, carry = _add(carry, *pending)
            pending[:] = [total]
        else:
            levels.append([carry])
    bit_slices, carry = [], _NONE
    for pending in levels:
        bit_slice, carry = _add(carry, *pending)
        bit_slices.append(bit_slice)
    return [*bit_slices, carry]


def _threshold_mask(
    bit_slices: Sequence[np.ndarray], thresholds: np.ndarray, last_tie_words: np.ndarray
) -> np.ndarray:
    """Per row, select the bits whose count exceeds the threshold, plus ties through its word in `last_tie_words`."""
    greater = np.zeros_like(bit_slices[0])
    equal = np.full_like(bit_slices[0], _ALL)
    for bit_index, bit_slice in reversed(list(enumerate(bit_slices))):
        differing = equal & (
            bit_slice ^ np.where(thresholds >> bit_index & 1, _ALL, _NONE)[:, None]
        )
        equal ^= differing
        greater |= differing & bit_slice
    if tie_end := last_tie_words.max() + 1:
        greater[:, :tie_end] |= equal[:, :tie_end] * (
            np.arange(equal.shape[1])[:tie_end] <= last_tie_words[:, None]
        )
    return greater


def _top_k_mask(
    bit_slices: Sequence[np.ndarray], candidates: np.ndarray, k: int
) -> np.ndarray:
    """Per row, select the top `k` candidates by count. Earlier bits win ties; extra ties in the same word are kept."""
    selected = np.zeros_like(candidates)
    for bit_slice in reversed(bit_slices):
        below_k = np.where(
            np.bitwise_count(selected | (candidates & bit_slice)).sum(axis=1) < k,
            _ALL,
            _NONE,
        )[:, None]
        selected = selected | (candidates & bit_slice & below_k)
        candidates = candidates & (bit_slice ^ below_k)
    ties = np.bitwise_count(candidates)
    return selected | candidates * (
        np.bitwise_count(selected).sum(axis=1, keepdims=True)
        + ties.cumsum(axis=1)
        - ties
        < k
    )


class Raters:
    """An inverted index of ratings, sorted by item and then by rater."""

    def __init__(self, ids: np.ndarray, items: np.ndarray, values: np.ndarray):
        (self._ids, rater_idx), (self._items, item_idx) = np.unique_inverse(
            ids
        ), np.unique_inverse(items)
        self._words = -(-len(self._ids) // _WORD_BITS)
        keys = item_idx * self._words * _WORD_BITS + rater_idx
        order = np.argsort(keys)
        self._keys = keys[order]
        self._values = values[order]

    @classmethod
    def in_parts(
        cls, ids: np.ndarray, items: np.ndarray, values: np.ndarray
    ) -> list["Raters"]:
        """Build indexes over disjoint sets of raters, splitting until each shard's bitmaps fit in memory."""
        index = cls(ids, items, values)
        if index._words == 1 or index._words * len(index._items) <= MAX_BITMAP_WORDS:
            return [index]
        is_lower = ids < index._ids[len(index._ids) // 2]
        return [
            shard
            for mask in (is_lower, ~is_lower)
            for shard in cls.in_parts(ids[mask], items[mask], values[mask])
        ]

    def best_overlaps(
        self, targets: pa.Table, cutoffs: pa.Table, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield batches of `id`, `match` and `sums` that include each target's top `k` matches beating its cutoff.

        Self-matches are excluded. `targets` must be sorted by `id`. `cutoffs` holds the overlap `n` and the
        `match` of each target's current k-th best result.
        """
        ids, items, values = (
            targets[name].to_numpy() for name in ("id", "item", "value")
        )
        ids, offsets, sizes = np.unique(ids, return_index=True, return_counts=True)
        # Items missing from this index map to a trailing empty bitmap.
        item_idx = np.where(
            np.isin(items, self._items),
            np.searchsorted(self._items, items),
            len(self._items),
        )
        bitmaps = np.zeros((len(self._items) + 1, self._words), np.uint64)
        np.bitwise_or.at(
            bitmaps.ravel(),
            self._keys // _WORD_BITS,
            np.uint64(1) << (self._keys % _WORD_BITS).astype(np.uint64),
        )

        thresholds = np.ones(len(ids), int)
        last_tie_words = np.full(len(ids), self._words)
        cutoff_idx = np.searchsorted(ids, cutoffs["id"].to_numpy())
        thresholds[cutoff_idx] = cutoffs["n"].to_numpy()
        last_tie_words[cutoff_idx] = (
            np.searchsorted(self._ids, cutoffs["match"].to_numpy()) - 1
        ) // _WORD_BITS

        # A target's overlap cannot exceed the number of its items present in this index.
        max_overlap = np.add.reduceat(item_idx < len(self._items), offsets, dtype=int)
        can_improve = max_overlap >= thresholds + (last_tie_words < 0)
        popcounts = np.bitwise_count(bitmaps).ravel()
        prefix_counts = np.cumsum(popcounts, dtype=np.int32) - popcounts

        for size in np.unique(sizes[can_improve]):
            same_size_idx = np.flatnonzero(can_improve & (sizes == size))
            batch_size = max(
                1, min(WORDS_PER_BATCH // self._words, ITEMS_PER_BATCH // size)
            )
            for batch in np.split(
                same_size_idx, range(batch_size, len(same_size_idx), batch_size)
            ):
                rating_idx = offsets[batch, None] + np.arange(size)
                bit_slices = _digits(
                    bitmaps[column] for column in item_idx[rating_idx].T
                )
                # Select `k + 1` matches, since one may be the target itself.
                target_idx, match_idx = self._best(
                    bit_slices,
                    _threshold_mask(
                        bit_slices, thresholds[batch], last_tie_words[batch]
                    ),
                    k + 1,
                )
                not_self = ids[batch[target_idx]] != self._ids[match_idx]
                target_idx = target_idx[not_self]
                match_idx = match_idx[not_self]
                if len(target_idx):
                    sums = self._paired_sums(
                        bitmaps,
                        prefix_counts,
                        match_idx,
                        item_idx[rating_idx][target_idx],
                        values[rating_idx][target_idx],
                    )
                    yield pa.record_batch(
                        [
                            ids[batch[target_idx]],
                            self._ids[match_idx],
                            from_matrix(sums),
                        ],
                        ["id", "match", "sums"],
                    )

    @staticmethod
    def _best(
        bit_slices: Sequence[np.ndarray], candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        over_limit = np.flatnonzero(np.bitwise_count(candidates).sum(axis=1) > k)
        if len(over_limit):
            candidates[over_limit] = _top_k_mask(
                [bit_slice[over_limit] for bit_slice in bit_slices],
                candidates[over_limit],
                k,
            )
        word_idx = np.flatnonzero(candidates > 0)
        bits = np.unpackbits(
            candidates.take(word_idx).astype("<u8").view(np.uint8), bitorder="little"
        )
        bit_idx = np.flatnonzero(bits.view(bool))
        return np.divmod(
            word_idx[bit_idx // _WORD_BITS] * _WORD_BITS + bit_idx % _WORD_BITS,
            candidates.shape[1] * _WORD_BITS,
        )

    def _paired_sums(
        self,
        bitmaps: np.ndarray,
        prefix_counts: np.ndarray,
        rater_idx: np.ndarray,
        item_idx: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """Return each rater's number of co-rated items and the sums of a, b, a*a, b*b and a*b over those items.

        A rating's offset in the index is the number of set bits before its own. `prefix_counts` holds the number
        of set bits before each word.
        """
        word_idx = item_idx * self._words + rater_idx[:, None] // _WORD_BITS
        bit_mask = 1 << (rater_idx[:, None] % _WORD_BITS).astype(np.uint64)
        words = bitmaps.take(word_idx)
        is_shared = words & bit_mask > 0
        rating_idx = prefix_counts.take(word_idx) + np.bitwise_count(
            words & (bit_mask - 1)
        )
        a = np.where(is_shared, values, 0)
        b = np.where(is_shared, self._values.take(rating_idx, mode="clip"), 0)
        return np.column_stack(
            [term.sum(axis=1) for term in (is_shared, a, b, a * a, b * b, a * b)]
        )
