import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from gristline.operators import matching, overlaps
from tests.support import squared_distances, table, collect_tuples

grid_points = st.lists(
    st.tuples(st.integers(0, 6), st.integers(-3, 3)), min_size=1, max_size=60
).map(np.array)


def haversine(lat_a, lng_a, lat_b, lng_b):
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (lat_a, lng_a, lat_b, lng_b))
    h = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(h))


@pytest.mark.parametrize(
    "block_rows", [1000, 40, 12], ids=["right fits", "left fits", "tiled"]
)
def test_top_dot_products_break_ties_by_id(block_rows):
    left, right = np.split(
        np.random.default_rng(2).integers(0, 3, (90, 4)).astype(float), [30]
    )
    input_dfs = (
        table("id bigint, vector array<double>", enumerate(side.tolist(), 2**40))
        for side in (left, right)
    )
    actual = collect_tuples(
        matching.top_dot_products(*input_dfs, 5, block_rows=block_rows),
        "id",
        "rank",
        "match",
    )
    assert [match - 2**40 for _, _, match in actual] == list(
        np.argsort(-left @ right.T, kind="stable")[:, :5].ravel()
    )


def test_top_overlaps_match_brute_force_with_hot_item():
    rng = np.random.default_rng(3)
    ratings = {
        user: {0: 3.0} | {int(i): rng.integers(1, 11) / 2 for i in rng.choice(12, 6)}
        for user in range(60)
    }
    ratings |= {60: {99: 1.0}, 61: dict.fromkeys(range(12), 2.5)}
    ratings_df = table(
        "id bigint, item bigint, value double",
        [(user, *entry) for user in ratings for entry in ratings[user].items()],
    )

    expected = []
    for user in range(50, 62):
        shared = {
            other: sorted(ratings[user].keys() & ratings[other].keys())
            for other in ratings
            if other != user
        }
        for other in sorted(
            sorted(filter(shared.get, shared), key=lambda other: -len(shared[other]))[
                :8
            ]
        ):
            a, b = (
                [ratings[rater][item] for item in shared[other]]
                for rater in (user, other)
            )
            expected.append(
                (
                    user,
                    other,
                    len(a),
                    pytest.approx(
                        np.corrcoef(a, b)[0, 1] if np.ptp(a) and np.ptp(b) else 0
                    ),
                )
            )
    assert (
        collect_tuples(
            matching.top_overlaps(
                ratings_df.filter("id >= 50"), ratings_df, 8, block_rows=50
            )
        )
        == expected
    )


@pytest.mark.parametrize("bitmap_words", [10_000, 200])
def test_best_overlaps_prunes_candidates_below_top_k_threshold(
    bitmap_words, monkeypatch
):
    monkeypatch.setattr(overlaps, "MAX_BITMAP_WORDS", bitmap_words)
    is_rated = np.random.default_rng(4).random((1000, 40)) < np.linspace(0.9, 0.02, 40)
    is_rated[0, 1:], is_rated[0, 0] = False, True
    ids, items = np.nonzero(is_rated)
    blocks = overlaps.Raters.in_parts(ids, items, np.ones(len(ids)))
    targets = pa.table({"id": ids, "item": items, "value": np.ones(len(ids))}).filter(
        ids < 30
    )
    overlap_counts = (
        is_rated[:30].astype(int) @ is_rated.T * (1 - np.eye(30, 1000, dtype=int))
    )
    top_k = np.argsort(-overlap_counts, kind="stable")[:, :20]

    def collect_overlaps(cutoffs):
        rows = pa.Table.from_batches(
            [
                batch
                for block in blocks
                for batch in block.best_overlaps(targets, cutoffs, 20)
            ]
        )
        return {(row["id"], row["match"]): row["sums"][0] for row in rows.to_pylist()}

    cutoffs = pa.table(
        {
            "id": np.arange(30),
            "match": top_k[:, 3],
            "n": overlap_counts[np.arange(30), top_k[:, 3]],
        }
    )
    unpruned = collect_overlaps(cutoffs.slice(0, 0))
    pruned = collect_overlaps(cutoffs)
    for actual, k in ((unpruned, 20), (pruned, 3)):
        assert all(n == overlap_counts[pair] > 0 for pair, n in actual.items())
        assert {
            (user, other) for user in range(30) for other in top_k[user, :k]
        } <= actual.keys()
    assert len(pruned) < len(unpruned) / 3


def test_best_overlaps_skips_targets_whose_top_k_cannot_improve(monkeypatch):
    raters = overlaps.Raters(
        np.repeat(np.arange(100, 200), 2), np.tile([1, 2], 100), np.arange(200.0)
    )
    targets = pa.table(
        {
            "id": [1, 1, 2, 2, 2, 3, 3],
            "item": [1, 2, 1, 2, 9, 1, 2],
            "value": np.ones(7),
        }
    )
    cutoffs = pa.table({"id": [1, 2, 3], "match": [50, 50, 50], "n": [2, 2, 1]})
    original_digits = overlaps._digits
    target_counts = []

    def spy_on_digits(bitmaps):
        digits = original_digits(bitmaps)
        target_counts.append(len(digits[0]))
        return digits

    monkeypatch.setattr(overlaps, "_digits", spy_on_digits)
    (batch,) = raters.best_overlaps(targets, cutoffs, 100)
    assert target_counts == [1]
    expected = [(3, 100 + rater, [2, 2, 4 * rater + 1]) for rater in range(100)]
    assert [
        (row["id"], row["match"], row["sums"][:3]) for row in batch.to_pylist()
    ] == expected
