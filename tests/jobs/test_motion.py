import hashlib
from collections import Counter

import numpy as np
import pytest

from gristline.jobs.motion import balance, clusters, recognition
from tests.support import squared_distances

AXES = ["x", "y", "z"]


@pytest.fixture(scope="module")
def samples(tables):
    return tables.sql("SELECT * FROM motion_samples ORDER BY sample_id").set_index(
        "sample_id"
    )


def unit(points):
    return points / np.maximum(points.sum(axis=1, keepdims=True), 1)


def test_stratified_split_holds_out_a_quarter_of_each_class(tables, samples):
    split = tables.run(balance.stratified_split)
    expected_test_sizes = (samples.activity.value_counts() + 2) // 4
    assert sorted(split.sample_id) == list(samples.index)
    assert (
        split[split.split == "test"].activity.value_counts().to_dict()
        == expected_test_sizes.to_dict()
    )
    assert (split.class_test_size == split.activity.map(expected_test_sizes)).all()


def test_undersampling_draws_uniformly_within_each_class(tables, samples):
    undersampled = tables.run(balance.undersample_classes).set_index("sample_id")
    assert undersampled.index.is_unique and undersampled.equals(
        samples.loc[undersampled.index]
    )
    assert undersampled.activity.value_counts().to_dict() == dict.fromkeys(
        samples.activity, samples.activity.value_counts().min()
    )
    percentile_ranks = (
        samples.index.to_series().groupby(samples.activity).rank(pct=True)
    )
    assert percentile_ranks[undersampled.index].mean() == pytest.approx(0.5, abs=0.06)


def test_oversampling_assigns_consecutive_copy_numbers(tables, samples):
    oversampled = tables.run(balance.oversample_classes)
    assert set(oversampled.activity.value_counts()) == {
        samples.activity.value_counts().max()
    }
    assert set(oversampled.sample_id) == set(samples.index)
    assert (
        oversampled.groupby("sample_id").copy_no.rank() == oversampled.copy_no + 1
    ).all()
    np.testing.assert_array_equal(
        oversampled[[*AXES, "activity"]],
        samples.loc[oversampled.sample_id, [*AXES, "activity"]],
    )


def test_synthetic_rows_interpolate_between_nearest_neighbors(tables, samples):
    synthetic = tables.run(balance.synthetic_minority_rows)
    class_sizes = samples.activity.value_counts()
    assert len(synthetic) == (class_sizes.max() - class_sizes).sum()
    assert (
        synthetic.gap.between(0, 1, inclusive="left").all()
        and (synthetic.base_id != synthetic.neighbor_id).all()
    )
    for activity, group in synthetic.groupby("activity"):
        class_samples = samples[samples.activity == activity][AXES]
        base = class_samples.loc[group.base_id].to_numpy()
        neighbor = class_samples.loc[group.neighbor_id].to_numpy()
        assert sorted(group.draw_no) == list(
            range(1, class_sizes.max() - len(class_samples) + 1)
        )
        np.testing.assert_allclose(
            group[AXES], base + group[["gap"]].to_numpy() * (neighbor - base), atol=1e-9
        )
        fifth_neighbor_sq_distance = np.partition(
            squared_distances(base, class_samples.to_numpy()), 5
        )[:, 5]
        assert (
            ((neighbor - base) ** 2).sum(axis=1) <= fifth_neighbor_sq_distance
        ).all()


def test_kmeans_metrics_are_consistent_with_centroids(tables, samples):
    raw = samples[AXES].to_numpy(float)
    points_by_variant = {"raw": raw, "unit": unit(raw), "stretched": raw * [10, 1, 1]}
    runs = (
        tables.run(clusters.motion_kmeans_sweep)
        .sort_values("cluster")
        .groupby(["variant", "k"])
    )
    assert len(runs) == 6
    for (variant, k), run in runs:
        points = points_by_variant[variant]
        distances = squared_distances(points, run.filter(like="center_").to_numpy())
        labels = distances.argmin(axis=1)
        sizes = np.bincount(labels)
        assert list(run.cluster) == list(range(k)) and list(run["size"]) == list(sizes)
        np.testing.assert_allclose(run.inertia, distances.min(axis=1).sum())

        cluster_points = [points[labels == cluster] for cluster in range(k)]
        variances = np.array([group.var(axis=0).sum() for group in cluster_points])
        assert sizes @ variances > 0.99 * run.inertia.iloc[0]
        mean_dists = (
            squared_distances(
                points, np.array([group.mean(axis=0) for group in cluster_points])
            )
            + variances
        )
        intra_dist = (
            mean_dists[range(len(labels)), labels]
            * sizes[labels]
            / np.maximum(sizes[labels] - 1, 1)
        )
        inter_dist = np.where(np.eye(k, dtype=bool)[labels], np.inf, mean_dists).min(
            axis=1
        )
        scores = (
            (inter_dist - intra_dist)
            / np.maximum(intra_dist, inter_dist)
            * (sizes[labels] > 1)
        )
        np.testing.assert_allclose(run.silhouette, scores.mean(), rtol=1e-6)


def test_gaussian_mixture_reduces_within_cluster_variance_of_directions(
    tables, samples
):
    clustered = (
        tables.run(clusters.motion_gaussian_mixture).set_index("sample_id").sort_index()
    )
    assert clustered.index.equals(samples.index[samples[AXES].any(axis=1)])
    memberships = np.stack(clustered.memberships)
    points = unit(samples.loc[clustered.index, AXES].to_numpy())
    assert (
        memberships.shape[1] == 6 and memberships.min() >= 0 and memberships.max() <= 1
    )
    np.testing.assert_allclose(memberships.sum(axis=1), 1)
    np.testing.assert_array_equal(clustered.cluster, memberships.argmax(axis=1))
    if len(clustered) >= 5000:
        weights = clustered.cluster.value_counts(normalize=True)
        within_var = sum(
            w * points[clustered.cluster == cluster].var(axis=0).sum()
            for cluster, w in weights.items()
        )
        assert len(weights) >= 3 and within_var <= 0.7 * points.var(axis=0).sum()


def test_activity_classifiers_meet_accuracy_thresholds(tables, samples):
    predictions = tables.run(recognition.activity_classification)
    assert sorted(predictions.sample_id) == list(samples.index)
    assert (
        predictions.filter(like="_prediction")
        .isin(set(samples.activity))
        .all(axis=None)
    )
    test_df = predictions[predictions.is_test]
    if len(test_df) >= 1000:
        assert (test_df.forest_prediction == test_df.activity).mean() >= 0.6
        assert (
            test_df.logistic_prediction == test_df.activity
        ).mean() >= test_df.activity.value_counts(normalize=True).max() - 0.05


def test_knn_accuracy_matches_brute_force(tables, samples):
    val_mask = np.array(
        [
            int(hashlib.md5(b"42:%d" % key).hexdigest()[:8], 16) < 0.2 * 2**32
            for key in samples.index
        ]
    )
    points = samples[AXES].to_numpy(np.int64)
    labels = samples.activity.to_numpy()
    train_points = np.asfortranarray(points[~val_mask])
    train_labels = labels[~val_mask]
    correct_by_k = Counter()
    for point, true_label in zip(points[val_mask], labels[val_mask]):
        sort_keys = squared_distances(point[None], train_points)[0] * len(
            train_points
        ) + np.arange(len(train_points))
        nearest = list(
            train_labels[np.sort(np.partition(sort_keys, 9)[:9]) % len(train_points)]
        )
        correct_by_k.update(
            k
            for k in range(1, 10)
            if max(sorted(nearest[:k]), key=nearest[:k].count) == true_label
        )
    scores = tables.run(recognition.activity_nearest_neighbors)
    assert dict(zip(scores.k, scores.n_correct)) == correct_by_k
    assert set(scores.n_validation) == {val_mask.sum()}


def test_published_svm_returns_class_probabilities(tables, samples):
    predictions = tables.run(recognition.activity_svm_publish)
    probabilities = np.stack(predictions.probabilities)
    activities = np.array(sorted(set(samples.activity)))
    assert sorted(predictions.sample_id) == list(samples.index)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    np.testing.assert_array_equal(
        activities[probabilities.argmax(axis=1)], predictions.prediction
    )
    assert predictions.holdout_prediction.notna().equals(predictions.is_test)
    test_df = predictions[predictions.is_test]
    assert (
        len(test_df) < 1000
        or test_df[["holdout_prediction", "prediction"]]
        .eq(test_df.activity, axis=0)
        .mean()
        .min()
        >= 0.45
    )
