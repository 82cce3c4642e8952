"""Check quality thresholds on the largest sample dataset for models that need many rows to perform well."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from gristline.jobs.pictures.cracks import crack_softmax_classifier
from gristline.jobs.pictures.garments import (
    garment_component_classifiers,
    sparse_vector_forest,
)
from gristline.jobs.pictures.networks import garment_network_history
from gristline.jobs.rentals.prices import (
    price_feature_selection,
    price_network_holdouts,
)
from gristline.jobs.rentals.sql import CURRENT_ROOMS
from gristline.jobs.retention.features import multiple_imputation
from tests.support import Tables, sample_folder

QUERIES = (
    price_network_holdouts,
    garment_component_classifiers,
    sparse_vector_forest,
    garment_network_history,
    crack_softmax_classifier,
    multiple_imputation,
    price_feature_selection,
)


@pytest.fixture(scope="module")
def large(spark):
    tables = Tables(spark, sample_folder("sf0.1"))
    with ThreadPoolExecutor(4) as pool:
        tables.start(QUERIES, pool)
        yield tables


def test_country_imputation_outperforms_mode_baseline(large):
    imputations = large.run(multiple_imputation)
    mode_country = imputations.country[~imputations.is_hidden].mode()[0]
    for _, masked in imputations[imputations.is_hidden].groupby("strength"):
        assert (
            (masked.country == mode_country).mean()
            < (masked.completed_country == masked.country).mean()
            < 0.9
        )


def test_selected_price_features_meet_r2_threshold(large):
    assert (large.run(price_feature_selection).test_r2 > 0.15).all()


def test_scaled_networks_explain_log_price_variance(large):
    prices = large.sql(f"SELECT price FROM {CURRENT_ROOMS}").price
    mse = large.run(price_network_holdouts).set_index("setup").mean_mse.drop("raw")
    assert (mse / np.log1p(prices.abs()).var()).between(0.2, 0.9).all()


def test_garment_pca_classifiers_meet_accuracy_threshold(large):
    test_df = large.run(garment_component_classifiers).query("is_test")
    assert (
        test_df.filter(like="_prediction").eq(test_df.label, axis=0).mean().min() >= 0.7
    )


def test_sparse_vector_forest_meets_accuracy_threshold(large):
    counts = large.run(sparse_vector_forest)
    assert counts.n_correct.sum() >= 0.6 * counts.n_test.sum() > 0


def test_garment_network_meets_accuracy_threshold(large):
    assert (
        large.run(garment_network_history).query("is_best").validation_accuracy.item()
        >= 0.7
    )


def test_raw_pixel_crack_classifier_meets_accuracy_threshold(large):
    test_df = large.run(crack_softmax_classifier).query("is_test")
    assert (test_df.prediction == test_df.label).mean() >= 0.75
