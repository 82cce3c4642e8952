from collections import Counter

import pytest

from gristline.operators import sampling
from gristline.plans import bounds
from tests.support import get_physical_plan, table, collect_tuples

SIZES = {"hot": 600, "six": 6, "two": 2, "one": 1, None: 10}


@pytest.fixture(scope="module")
def rows():
    labels = [label for label, size in SIZES.items() for _ in range(size)]
    return table(
        "key bigint, label string",
        [(2**40 + key, label) for key, label in enumerate(labels)],
    )


def class_sizes(df):
    return Counter(label for (label,) in df.select("label").collect())


def test_stratified_holdout_is_exact_deterministic_and_avoids_shuffle(rows):
    split_df = sampling.with_stratified_holdout(rows, "label", "key", 0.25)
    assert "Exchange hashpartitioning" not in get_physical_plan(split_df)
    assert class_sizes(split_df.filter("is_test")) == {
        "hot": 150,
        "six": 2,
        "two": 1,
        None: 3,
    }
    folds_df = sampling.with_stratified_folds(
        rows.repartition(7), "label", "key", 0.25, folds=3
    )
    assert collect_tuples(folds_df, "key", "is_test") == collect_tuples(
        split_df, "key", "is_test"
    )
    assert collect_tuples(
        folds_df.filter("label = 'hot' AND NOT is_test").groupBy("fold").count()
    ) == [
        (0, 150),
        (1, 150),
        (2, 150),
    ]


def test_random_split_and_sample_fraction(rows):
    splits = [
        collect_tuples(split_df)
        for split_df in sampling.random_split(rows, "key", [3, 1])
    ]
    assert (
        sorted(splits[0] + splits[1]) == collect_tuples(rows)
        and 120 < len(splits[1]) < 190
    )
    sample_a, sample_b = (
        collect_tuples(sampling.sample_fraction(rows, "key", 0.1, seed))
        for seed in (1, 2)
    )
    assert 40 < len(sample_a) < 85 and 40 < len(sample_b) < 85 and sample_a != sample_b


def test_undersampling_and_oversampling_balance_classes(rows):
    assert class_sizes(
        sampling.undersample(rows.filter("label IN ('hot', 'six')"), "label", "key")
    ) == {"hot": 6, "six": 6}
    sampled = collect_tuples(sampling.oversample(rows, "label", "key"))
    assert Counter(label for _, label, _ in sampled) == dict.fromkeys(
        SIZES, 600
    ) and len(set(sampled)) == len(sampled)
    assert sampled == collect_tuples(
        sampling.oversample(rows.repartition(3), "label", "key")
    )


def test_resample_draws_single_row_repeatedly_with_replacement(rows):
    quotas_df = table(
        "label string, n_draws bigint", [("one", 3000), ("hot", 0), ("absent", 5)]
    )
    sampled_df = sampling.resample(rows, "label", "key", quotas_df)
    assert collect_tuples(sampled_df, "copy_no") == list(zip(range(1, 3001)))


def test_resample_counts_preserves_proportions_and_meets_quotas():
    counts_df = table(
        "label int, v int, count bigint",
        [(0, 1, 10**9), (0, None, 3 * 10**9), (1, 1, 1), (1, 2, 2)],
    )
    sampled_df = sampling.resample_counts(
        counts_df, "label", table("label int, n_draws bigint", [(0, 8), (1, 3000)])
    )
    assert collect_tuples(sampled_df) == [
        (0, 1, 2),
        (0, None, 6),
        (1, 1, 1000),
        (1, 2, 2000),
    ]


def test_duplicate_rows_get_distinct_copy_numbers(rows):
    numbered = collect_tuples(sampling.with_copy_number(rows.select("label")))
    assert Counter(numbered) == {
        (label, i + 1): 1 for label, size in SIZES.items() for i in range(size)
    }


def test_class_weights_give_every_class_the_same_total(rows):
    totals = (
        sampling.with_class_weight(rows, "label")
        .groupBy("label")
        .sum("weight")
        .collect()
    )
    assert [total for _, total in totals] == pytest.approx([619 / 5] * 5)


@pytest.mark.parametrize(
    ("labels", "expected"), [("10100", "abcde"), ("0111", "bacd"), ("00", "ab")]
)
def test_interleaves_classes_round_robin_and_appends_remaining_rows(labels, expected):
    files_df = table("path string, label int", zip("abcde", map(int, labels)))
    assert collect_tuples(
        sampling.interleave_classes(files_df, "label", "path"), "position", "path"
    ) == list(enumerate(expected))


@pytest.mark.parametrize(
    "broadcast_bytes", [bounds.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "salted"]
)
def test_smote_handles_duplicate_points_and_classes_with_one_or_two_rows(
    monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", broadcast_bytes)
    class_points = {
        "big": [[0.0]] * 30,
        "copies": [[5.0]] * 9 + [[6.0]],
        "pair": [[1.0], [3.0]],
        "alone": [[9.0]],
    }
    samples = [
        (label, point) for label, points in class_points.items() for point in points
    ]
    df = table(
        "key int, label string, x array<double>",
        [(key, *row) for key, row in enumerate(samples)],
    )
    synthetic_rows = sampling.generate_smote_rows(df, "label", "key", "x").collect()
    assert Counter(row.label for row in synthetic_rows) == {"copies": 20, "pair": 28}
    for row in synthetic_rows:
        (label, (base,)), (neighbor_label, (neighbor,)) = (
            samples[row.base_id],
            samples[row.neighbor_id],
        )
        assert row.base_id != row.neighbor_id and label == neighbor_label == row.label
        assert (
            row.x == pytest.approx([base + row.gap * (neighbor - base)])
            and neighbor != 6
        )
