import numpy as np
import pytest

from gristline.ml import rating_blocks
from gristline.ml.factorization import FactorSettings, cross_validate_biased
from gristline.plans import bounds
from tests.support import count_shuffled_rows, table, collect_tuples

SCHEMA = "user_id bigint, movie_id bigint, rating double"


@pytest.mark.parametrize("implicit", [False, True])
def test_factors_satisfy_normal_equations_when_all_users_rate_same_movie(
    implicit, monkeypatch
):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 6, (30, 8)) * (rng.random((30, 8)) < 0.5)
    matrix[:, 0] = 4
    df = table(
        SCHEMA,
        [
            (int(user), int(movie), float(matrix[user, movie]))
            for user, movie in np.argwhere(matrix)
        ],
    )
    settings = FactorSettings(factors=3, sweeps=1, implicit=implicit)

    def fit_factors():
        model = settings.fit(df)
        return [
            np.array([vec for _, vec in collect_tuples(factors_df)])
            for factors_df in (model.users, model.movies)
        ]

    (users, movies), is_rated = fit_factors(), matrix > 0
    weight, target = (1 + matrix, is_rated) if implicit else (is_rated, matrix)
    gradient = (weight * (users @ movies.T - target)).T @ users + 0.1 * is_rated.sum(
        axis=0
    )[:, None] * movies
    np.testing.assert_allclose(gradient, 0, atol=1e-9)
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", 0)
    np.testing.assert_allclose(fit_factors()[1], movies)


def test_ids_with_same_low_bits_do_not_collide():
    ratings_df = table(SCHEMA, [(7, 1, 1.0), (7 + 2**32, 1, 5.0), (-7, 1 + 2**40, 3.0)])
    model = FactorSettings(penalty=0.01, factors=2).fit(ratings_df)
    predictions = collect_tuples(model.predict(ratings_df), "rating", "score")
    assert predictions == [
        (rating, pytest.approx(rating, abs=0.1)) for rating in (1, 3, 5)
    ]


def test_unseen_ids_fall_back_to_training_fold_mean():
    ratings_df = table(
        f"{SCHEMA}, fold int", [(1, 1, 1.0, 0), (2, 2, 2.0, 0), (3, 3, 5.0, 1)]
    )
    assert collect_tuples(
        cross_validate_biased(ratings_df, 2), "rating", "prediction"
    ) == [(1, 5), (2, 5), (5, 1.5)]


def many_ratings(spark):
    """Generate 6,000 ratings of 20 movies by 1,000 users."""
    columns = (
        "id % 1000 AS user_id",
        "pmod(xxhash64(id), 20) AS movie_id",
        "double(pmod(hash(id), 5) + 1) AS rating",
    )
    return spark.range(0, 6000, 1, 2).selectExpr(*columns, "int(id % 3) AS fold")


def test_cross_validation_shuffles_each_rating_once(spark):
    assert (
        6000
        <= count_shuffled_rows(
            lambda: cross_validate_biased(many_ratings(spark), 3).collect()
        )
        < 7000
    )


def test_block_and_join_predictions_match_with_duplicates_and_null_ids(
    spark, monkeypatch
):
    edge_df = table(
        f"{SCHEMA}, fold int",
        [(None, 1, 5.0, 0), (1, None, 1.0, 1), (2, 99, 2.0, 2), (2, 99, 2.0, 2)],
    )
    ratings_df = many_ratings(spark).union(edge_df)
    settings = FactorSettings(factors=2, sweeps=2)

    def collect_predictions():
        return collect_tuples(cross_validate_biased(ratings_df, 3, settings))

    monkeypatch.setattr(rating_blocks, "MAX_BLOCK_RATINGS", 2500)
    block_predictions = collect_predictions()
    monkeypatch.setattr(rating_blocks, "MAX_MOVIES", 0)
    np.testing.assert_allclose(block_predictions, collect_predictions())


def test_training_shuffles_each_rating_once(spark):
    assert (
        6000
        <= count_shuffled_rows(
            lambda: FactorSettings().fit(many_ratings(spark)).users.collect()
        )
        < 7000
    )
