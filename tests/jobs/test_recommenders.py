import numpy as np
import pytest

from gristline.jobs.movies import factors, neighbors
from gristline.plans.lineage import checkpoint_rows
from tests.support import count_shuffled_rows, table, collect_tuples

MIN_RATINGS = 20_000


@pytest.fixture(scope="module")
def ratings(tables):
    return tables.sql("SELECT * FROM ratings")


def assert_top_lists(recommendations, group_col, item_col, ratings):
    assert set(recommendations[group_col]) == set(ratings[group_col])
    assert not recommendations.duplicated([group_col, item_col]).any()
    ordered = recommendations.sort_values([group_col, "rank"])
    np.testing.assert_array_equal(
        ordered["rank"], np.tile(range(1, 11), ratings[group_col].nunique())
    )
    assert (np.diff(ordered.score.to_numpy().reshape(-1, 10)) <= 0).all()
    assert (
        recommendations.merge(ratings, on=["user_id", "movie_id"]).rating.mean()
        >= ratings.rating.mean() + 0.25
    )


def test_regularization_search_selects_explicit_feedback(tables, ratings):
    trials = tables.run(factors.recommender_penalty_search)
    assert (
        len(trials) == 6
        and set(trials.n_ratings) == {len(ratings)}
        and trials.n_scored.nunique() == 1
    )
    (best,) = trials[trials.is_best].itertuples()
    assert best.feedback == "explicit" and best.rmse == trials.rmse.min()
    assert len(ratings) < MIN_RATINGS or best.rmse < 0.9 * ratings.rating.std()


def test_biased_factorization_scores_every_rating(tables, ratings):
    folds = tables.run(factors.biased_factorization_folds)
    assert sorted(folds.fold) == [1, 2, 3, 4, 5] and folds.n_test.sum() == len(ratings)
    assert (folds.mae <= folds.rmse).all()
    assert (
        len(ratings) < MIN_RATINGS
        or (folds.rmse / ratings.rating.std()).between(0.35, 0.85).all()
    )


def test_recommends_top_ten_movies_per_user(tables, ratings):
    assert_top_lists(
        tables.run(factors.recommend_movies_for_users), "user_id", "movie_id", ratings
    )


def test_recommends_top_ten_users_per_movie(tables, ratings):
    assert_top_lists(
        tables.run(factors.recommend_users_for_movies), "movie_id", "user_id", ratings
    )


def test_similar_users_rate_new_user_favorites_above_average(tables, ratings):
    similar_users = tables.run(factors.newcomer_closest_users).sort_values("rank")
    favorites = tables.sql("""
        SELECT movie_id FROM ratings JOIN movies USING (movie_id) WHERE list_contains(split(genres, '|'), 'Space')
        GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 7
    """)
    assert (
        similar_users.n_lists.sum() == 700
        and similar_users.total_score.is_monotonic_decreasing
    )
    assert list(similar_users["rank"]) == list(range(1, len(similar_users) + 1))
    favorite_ratings = ratings.merge(favorites)
    assert (
        ratings.user_id.nunique() < 1000
        or favorite_ratings.merge(similar_users).rating.mean()
        > favorite_ratings.rating.mean()
    )


def test_neighbor_recommendations_shuffle_only_relevant_user_ratings(spark):
    columns = (
        "id div 2 AS user_id",
        "id % 3 AS movie_id",
        "double(id % 5 + 1) AS rating",
    )
    ratings_df = checkpoint_rows(spark.range(20_000).selectExpr(*columns))
    actual = []
    similarity_df = table(
        "user_id bigint, neighbor_id bigint, similarity double",
        [(0, 1, 1.0), (0, 2, -0.5)],
    )
    conf_key = "spark.sql.autoBroadcastJoinThreshold"

    def recommend():
        actual.extend(
            collect_tuples(
                neighbors.recommend_from_neighbors(
                    ratings_df, similarity_df, unseen_only=True, by_magnitude=True
                )
            )
        )

    spark.conf.set(conf_key, -1)
    try:
        assert count_shuffled_rows(recommend) < 100
    finally:
        spark.conf.unset(conf_key)
    assert actual == [(0, 2, pytest.approx((3 - 0.5) / 1.5), 1)]
