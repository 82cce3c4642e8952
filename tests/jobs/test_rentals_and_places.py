import itertools

import numpy as np
import pandas as pd
import pytest

from gristline.jobs.places import segments
from gristline.jobs.places.sql import (
    LISTING_NEARBY_VENUES,
    POSTAL_AREAS_FROM_HTML,
    POSTAL_NEARBY_VENUES,
)
from gristline.jobs.rentals import prices, reports
from gristline.jobs.rentals.rooms import ROOM_FEATURES
from gristline.jobs.rentals.sql import (
    CITY_PRICE_RANKING,
    CURRENT_ROOMS,
    ROOM_TYPE_F_STATISTICS,
)
from tests.support import assert_same_rows, squared_distances


@pytest.fixture(scope="module")
def rooms(tables):
    return (
        tables.sql(f"SELECT * FROM {CURRENT_ROOMS} WHERE price IS NOT NULL")
        .set_index("room_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def terms(rooms):
    features = (
        rooms[list(ROOM_FEATURES)].fillna(rooms[list(ROOM_FEATURES)].mean()).fillna(0)
    )
    pairs = itertools.combinations_with_replacement(ROOM_FEATURES, 2)
    return features.assign(**{f"{a}*{b}": features[a] * features[b] for a, b in pairs})


def assert_clusters_converged(points, labels):
    """Assert that the clustering has converged and return the ratio of within-cluster to total variance."""
    centroids = points.groupby(labels).mean()
    distances = squared_distances(points.to_numpy(), centroids.to_numpy())
    assert (centroids.index[distances.argmin(axis=1)] == labels).mean() >= 0.95
    assert len(points) < 100 or list(centroids.index) == list(range(5))
    return distances.min(axis=1).mean() / points.var(ddof=0).sum()


def test_price_model_metrics_match_least_squares(tables, rooms, terms):
    metrics = tables.run(prices.price_model_fit).set_index("model")
    for model, n_features in (("simple", 1), ("multiple", 6), ("quadratic", 27)):
        design = terms.iloc[:, :n_features].assign(intercept=1)
        errors = abs(rooms.price - design @ np.linalg.lstsq(design, rooms.price)[0])
        mse = (errors**2).mean()
        expected = (
            len(rooms),
            1 - mse / rooms.price.var(ddof=0),
            mse**0.5,
            errors.mean(),
            errors.median(),
        )
        np.testing.assert_allclose(metrics.loc[model], expected, rtol=1e-7)


def test_ridge_predictions_match_closed_form_solution(tables, rooms, terms):
    predictions = (
        tables.run(prices.price_ridge_holdout).set_index("room_id").sort_index()
    )
    train_mask = ~predictions.is_test
    for prediction_col, n_features in (
        ("linear_prediction", 6),
        ("quadratic_prediction", 27),
    ):
        design = terms.iloc[:, :n_features].assign(intercept=1)
        augmented_design = np.vstack(
            [design[train_mask], np.sqrt(0.1) * np.eye(n_features, n_features + 1)]
        )
        coefficients = np.linalg.lstsq(
            augmented_design, np.append(rooms.price[train_mask], np.zeros(n_features))
        )[0]
        np.testing.assert_allclose(
            predictions[prediction_col], design @ coefficients, atol=1e-4
        )


def test_feature_f_scores_match_correlation_formula(tables, rooms, terms):
    scores = tables.run(prices.price_feature_selection).set_index("feature")
    r2 = terms.corrwith(rooms.price) ** 2
    np.testing.assert_allclose(
        scores.f_score[terms.columns], (len(rooms) - 2) * r2 / (1 - r2)
    )
    assert scores.selected.sum() == 10


def test_every_network_config_has_finite_mse(tables):
    metrics = tables.run(prices.price_network_holdouts).set_index("setup")
    assert sorted(metrics.index) == ["deeper", "longer", "raw", "scaled"]
    assert np.isfinite(metrics).all(axis=None) and (metrics.sd_mse > 0).all()


def test_room_type_anova_applies_bonferroni_and_fdr_corrections(tables):
    result = tables.result(reports.anova_adjusted_tests)
    expected = tables.expected(ROOM_TYPE_F_STATISTICS)
    assert_same_rows(result.select(expected.column_names), expected)
    anova = result.to_pandas().sort_values("p_value", ascending=False)
    np.testing.assert_allclose(anova.p_bonferroni, np.minimum(6 * anova.p_value, 1))
    np.testing.assert_allclose(
        anova.p_fdr, (6 * anova.p_value / np.arange(6, 0, -1)).cummin()
    )
    assert anova.reject_fdr.equals(anova.p_fdr <= 0.05)


def test_city_prices_are_pivoted_by_year(tables):
    pivoted = tables.run(reports.city_prices_by_year).set_index("city").sort_index()
    expected = tables.sql(CITY_PRICE_RANKING).pivot(
        index="city", columns="year", values="mean_price"
    )
    np.testing.assert_allclose(pivoted[expected.columns.astype(str)], expected)


def test_postal_segments_cluster_by_venue_category_distribution(tables):
    areas = tables.run(segments.postal_area_segments).set_index("postal_code")
    venues = tables.sql(POSTAL_NEARBY_VENUES)
    counts = pd.crosstab(venues.postal_code, venues.category)
    with_venues = areas.loc[counts.index]
    without_venues = areas.drop(counts.index)
    assert list(with_venues.n_venues) == list(counts.sum(axis=1))
    assert list(with_venues.top_category) == list(counts.idxmax(axis=1))
    assert (without_venues.n_venues == 0).all() and without_venues[
        ["top_category", "cluster"]
    ].isna().all(axis=None)
    within_var_ratio = assert_clusters_converged(
        counts.div(counts.sum(axis=1), axis=0), with_venues.cluster
    )
    assert len(counts) < 100 or within_var_ratio <= 0.93


def test_postal_directory_includes_every_area(tables):
    directory = tables.run(segments.postal_area_directory)
    key = ["postal_code", "borough", "neighborhoods"]
    assert sorted(directory[key].values.tolist()) == sorted(
        tables.sql(POSTAL_AREAS_FROM_HTML)[key].values.tolist()
    )
    assert directory.category_1.notna().equals(directory.n_venues > 0)
    assert directory.cluster.notna().equals(directory.n_venues > 0)


def test_listing_segments_and_profiles(tables, rooms):
    clustered = tables.run(segments.listing_segments).set_index("room_id").sort_index()
    venues = tables.sql(LISTING_NEARBY_VENUES)
    log_price = np.sign(rooms.price) * np.log1p(rooms.price.abs())
    features = pd.DataFrame(
        {"log_price": log_price, "satisfaction": rooms.overall_satisfaction}
    )
    points = features.dropna().join(
        pd.crosstab(venues.room_id, venues.category, normalize="index"), how="inner"
    )
    assert clustered.index.equals(points.index)
    assert_clusters_converged(
        ((points - points.mean()) / points.std(ddof=0)).fillna(0), clustered.cluster
    )
    mean_log_price = clustered.groupby("cluster").log_price.transform("mean")
    np.testing.assert_array_equal(
        clustered.price_tier,
        np.select([mean_log_price >= 5, mean_log_price >= 4.5], ["high", "mid"], "low"),
    )

    profiles = (
        tables.run(segments.listing_segment_profiles).set_index("cluster").sort_index()
    )
    assert list(profiles.n_rooms) == list(clustered.groupby("cluster").size())
    top_category_share = (
        points.iloc[:, 2:].groupby(clustered.cluster).mean().max(axis=1)
    )
    np.testing.assert_allclose(profiles.mean_shares.str[0], top_category_share)
