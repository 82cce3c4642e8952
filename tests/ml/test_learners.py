import os

import numpy as np
import pytest

from gristline.ml import clustering, envelope, linear, moments, svm
from gristline.ml.examples import ExampleShards, Shards, score_by_setting
from tests.support import squared_distances, table, collect_tuples


def build_examples(*tasks):
    rows = [
        (task, list(row), float(label), 1.0)
        for task, (x, y) in enumerate(tasks)
        for row, label in zip(x, y)
    ]
    return table("task int, features array<double>, label double, weight double", rows)


@pytest.fixture(scope="module")
def noisy():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1200, 2))
    return x, x @ [2, -1] + 0.5 + rng.logistic(size=len(x)) > 0


@pytest.fixture(scope="module")
def ring():
    x = np.random.default_rng(1).normal(size=(1200, 3))
    return x, np.hypot(x[:, 0], x[:, 1]) > 1.18


def test_linear_models_converge_to_optima(noisy, ring):
    x, y = noisy
    specs = {
        0: [linear.LinearSpec("logistic", 0.1), linear.LinearSpec("hinge")],
        1: [linear.LinearSpec("hinge", 10, linear.GaussianKernel(0.3))],
    }
    with ExampleShards(build_examples(noisy, ring)) as shards:
        models = linear.fit_linear(shards, specs)
    (logistic, hinge), (kernel,) = models.values()

    gradient = linear.with_intercept(x).T @ (logistic.score(x) - y) + np.append(
        logistic.coefficients[:2] / 0.1, 0
    )
    np.testing.assert_allclose(gradient, 0, atol=1e-3)

    def objective(w):
        return (
            np.maximum(0, 1 - (2 * y - 1) * (linear.with_intercept(x) @ w)).sum()
            + w[:2] @ w[:2] / 2
        )

    perturbed_weights = hinge.coefficients + np.random.default_rng(2).normal(
        0, 0.1, (500, 3)
    )
    assert objective(hinge.coefficients) < 1.005 * min(
        map(objective, perturbed_weights)
    )
    assert ((kernel.score(ring[0]) > 0.5) == ring[1]).mean() > 0.95

    scored_df = score_by_setting(
        build_examples((x[:1], [0]), (ring[0][:1], [0])), models
    )
    expected = [
        (0, 0, logistic.score(x)[0]),
        (0, 1, hinge.score(x)[0]),
        (1, 0, kernel.score(ring[0])[0]),
    ]
    assert collect_tuples(scored_df, "task", "setting", "score") == [
        pytest.approx(row) for row in expected
    ]


def test_pairwise_svm_predicts_middle_class_after_serialization():
    labels = np.repeat([0, 1, 2], 100)
    x = np.random.default_rng(3).normal(labels * 5.0)[:, None]
    with ExampleShards(build_examples((x, labels))) as shards:
        model = svm.fit_pairwise_svm(shards, ["a", "b", "c"], calibrate=True)[0]
    probabilities = svm.PairwiseSvm.from_arrays(model.to_arrays()).probabilities(x)
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert probabilities[range(300), labels].mean() > 0.93


@pytest.mark.parametrize("method", ["kmeans", "mixture"])
def test_clustering_handles_constant_feature_and_fewer_points_than_clusters(method):
    labels = np.repeat([0, 1, 2], 400)
    x = np.column_stack(
        [np.random.default_rng(5).normal(labels * 20.0), np.full(len(labels), 7.0)]
    )
    with ExampleShards(build_examples((x, labels), ([[1.0], [2.0]], [0, 0]))) as shards:
        models = clustering.fit_clusters(shards, method, [(0, 3), (1, 3), (9, 3)])
    assert len(set(zip(labels, models[0, 3].memberships(x).argmax(axis=1)))) == 3
    assert (
        models[1, 3].memberships(np.array([[1.0]])).shape == (1, 2)
        and (9, 3) not in models
    )


def brute_force_silhouettes(distances, clusters):
    distance_sums = distances @ np.eye(clusters.max() + 1)[clusters]
    cluster_sizes = np.bincount(clusters)
    row_indices = np.arange(len(clusters))
    intra_dist = distance_sums[row_indices, clusters] / np.maximum(
        cluster_sizes[clusters] - 1, 1
    )
    distance_sums[row_indices, clusters] = np.inf
    inter_dist = (distance_sums / cluster_sizes).min(axis=1)
    return (
        (inter_dist - intra_dist)
        / np.maximum(intra_dist, inter_dist)
        * (cluster_sizes[clusters] > 1)
    )


def test_envelope_tolerates_20_percent_outliers_and_returns_none_for_collinear_data():
    x = np.random.default_rng(8).normal(size=(2000, 2))
    x[:400] += 30
    with ExampleShards(build_examples((x, np.zeros(len(x))))) as shards:
        assert abs(envelope.fit_envelope(shards).centre).max() < 0.2
    with ExampleShards(build_examples((x[:50, :1] * [1, 2], np.zeros(50)))) as shards:
        assert envelope.fit_envelope(shards) is None


def test_least_squares_handles_collinear_constant_and_large_offset_features():
    a, b = np.random.default_rng(9).normal(size=(2, 200))
    x = np.column_stack([a + 1e6, b, 2 * b, np.full(200, 0.1)])
    y = 3 * a - b + 4
    stats = moments.moments(
        table("v array<double>", zip(np.column_stack([x, y]).tolist())), "v", 5
    )
    coefficients, intercept = moments.solve_least_squares(stats, range(4), target=4)
    np.testing.assert_allclose(x @ coefficients + intercept, y, atol=1e-6)
    assert np.isnan(moments.compute_f_scores(stats)[3])


def test_explained_variance_ratio_is_undefined_for_identical_vectors():
    stats = moments.moments(table("v array<double>", [([0.1, 0.7],)] * 13), "v", 2)
    assert moments.PrincipalComponents.of(stats).cumulative_shares() == [None, None]


def test_large_partial_sums_are_merged_on_executors_in_later_passes(spark):
    def compute_partial_sums(shard):
        return {"sums": (np.ones(200_000), None)}

    def merge(left, right):
        return left[0] + right[0], os.getpid()

    shards = Shards(spark.sparkContext.parallelize(range(4), 4))
    _, (total, merge_pid) = (
        shards.total(compute_partial_sums, merge)["sums"] for _ in range(2)
    )
    assert (total == 4).all() and merge_pid != os.getpid()
