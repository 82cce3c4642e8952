"""Tuning, publishing and batch inference for the matrix factorization recommender."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    desc,
    expr,
    row_number,
    xxhash64,
)

from gristline.functions.draws import random_index
from gristline.functions.strings import split_list
from gristline.ml.factorization import (
    FactorModel,
    FactorSettings,
    cross_validate_biased,
)
from gristline.ml.rating_blocks import partition_by_user
from gristline.operators.metrics import regression_errors
from gristline.operators.ordering import top_per_group
from gristline.operators.relational import join_aggregate
from gristline.operators.sampling import random_split, with_copy_number
from gristline.plans.bounds import literal_table
from gristline.plans.joins import join_lookup_with_salting
from gristline.plans.lineage import materialise, new_work_dir
from gristline.plans.parallel import map_concurrently, ensure_parallelism
from gristline.sources.models import ModelStore
from gristline.sources.tables import load_table, read_table, table_path

MODEL_VERSION = "current"
TOP_K = 10
USERS_PER_FAVOURITE = 100
REG_PARAM_GRID = (
    *(("explicit", penalty) for penalty in (0.01, 0.05, 0.1, 0.15, 0.25)),
    ("implicit", 0.1),
)
TEST_FRACTION = 0.2
FOLDS = 5
MIN_RATING = 0.5
MAX_RATING = 5.0


def _load_keyed_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Load the ratings with a `row_key` for random sampling. Duplicate rows get distinct keys."""
    numbered = with_copy_number(load_table(spark, tables, "ratings"))
    keyed = numbered.select(
        "user_id", "movie_id", "rating", xxhash64(*numbered.columns).alias("row_key")
    )
    return materialise(keyed, "keyed-ratings")


def recommender_penalty_search(spark: SparkSession, tables: str) -> DataFrame:
    """Compare holdout RMSE across five regularization strengths and an implicit feedback model."""
    ratings = _load_keyed_ratings(spark, tables)
    test_df, train_df = random_split(
        ratings, "row_key", [TEST_FRACTION, 1 - TEST_FRACTION]
    )
    n_ratings, train_df = ratings.count(), partition_by_user(train_df)

    def evaluate_params(params: tuple[str, float]) -> tuple:
        feedback, penalty = params
        model = FactorSettings(penalty, implicit=feedback == "implicit").fit(train_df)
        metrics = (
            regression_errors(model.predict(test_df), "rating", "score")
            .select("n", "rmse")
            .first()
        )
        return feedback, penalty, n_ratings, *metrics

    schema = "feedback string, penalty double, n_ratings bigint, n_scored bigint, rmse double"
    rmse_rank = row_number().over(
        Window.partitionBy("feedback").orderBy(asc_nulls_last("rmse"), "penalty")
    )
    trials = literal_table(
        spark, map_concurrently(spark, evaluate_params, REG_PARAM_GRID), schema
    )
    return trials.withColumn(
        "is_best", (rmse_rank == 1) & expr("feedback = 'explicit'")
    )


def biased_factorization_folds(spark: SparkSession, tables: str) -> DataFrame:
    """Return five-fold cross-validation errors for a model with a global mean, biases and latent factors."""
    ratings = _load_keyed_ratings(spark, tables).withColumn(
        "fold", random_index(FOLDS, "row_key", seed=0).cast("int")
    )
    clipped = expr(f"least(greatest(prediction, {MIN_RATING}), {MAX_RATING})")
    metrics = regression_errors(
        cross_validate_biased(ratings, FOLDS), "rating", clipped, ["fold"]
    )
    return (
        literal_table(spark, zip(range(FOLDS)), "fold int")
        .join(metrics, "fold", "left")
        .selectExpr(
            "fold + 1 AS fold",
            f"{ratings.count()}L AS n_ratings",
            "coalesce(n, 0) AS n_test",
            "rmse",
            "mae",
        )
    )


def train_recommender(
    spark: SparkSession, ratings: str, models: str, penalty: float = 0.1
) -> None:
    """Fit the recommender on all ratings and publish it, replacing the previous model."""
    train_df = materialise(
        ensure_parallelism(
            read_table(spark, ratings, "ratings").drop("rated_at"), "user_id"
        ),
        "training-ratings",
    )
    ModelStore(spark, models).publish(
        MODEL_VERSION, FactorSettings(penalty).fit(train_df).save
    )


def load_recommender(spark: SparkSession, models: str) -> FactorModel:
    """Load the published recommender. Raises `ModelNotFoundError` if there is none."""
    return FactorModel.load(spark, ModelStore(spark, models).path(MODEL_VERSION))


def _ids(
    spark: SparkSession, ids: Sequence[int] | None, id_col: str
) -> DataFrame | None:
    return None if ids is None else literal_table(spark, zip(ids), f"{id_col} bigint")


def _with_titles(recommendations: DataFrame, movies: str) -> DataFrame:
    titles = read_table(recommendations.sparkSession, movies, "movies").select(
        "movie_id", "title"
    )
    return join_lookup_with_salting(
        recommendations, titles, "movie_id", "user_id", "left"
    )


def recommend_movies(
    spark: SparkSession, models: str, movies: str, users: Sequence[int] | None = None
) -> DataFrame:
    """Return the top ten movies per user from the published model, optionally restricted to `users`."""
    recommendations = load_recommender(spark, models).movies_for_users(
        TOP_K, _ids(spark, users, "user_id")
    )
    return _with_titles(recommendations, movies).select(
        "user_id", "rank", "movie_id", "title", "score"
    )


def recommend_users(
    spark: SparkSession, models: str, movies: str, only: Sequence[int] | None = None
) -> DataFrame:
    """Return the top ten users per movie from the published model, optionally restricted to the movies in `only`."""
    recommendations = load_recommender(spark, models).users_for_movies(
        TOP_K, _ids(spark, only, "movie_id")
    )
    return _with_titles(recommendations, movies).select(
        "movie_id", "rank", "title", "user_id", "score"
    )


def score_pairs(spark: SparkSession, models: str, pairs: str) -> DataFrame:
    """Predict ratings for the given user-movie pairs. Pairs with an ID unknown to the model are dropped."""
    return load_recommender(spark, models).predict(
        read_table(spark, pairs, "rating_pairs")
    )


def find_closest_users(
    spark: SparkSession,
    models: str,
    favourites: Sequence[int],
    ratings: str | None = None,
) -> DataFrame:
    """Rank the users with the highest predicted ratings for a new user's favourite movies.

    Uses the published recommender, training one on `ratings` only if none exists yet.
    """
    if ratings is not None and not ModelStore(spark, models).has(MODEL_VERSION):
        train_recommender(spark, ratings, models)
    top_users = load_recommender(spark, models).users_for_movies(
        USERS_PER_FAVOURITE, _ids(spark, favourites, "movie_id")
    )
    totals = top_users.groupBy("user_id").agg(
        expr("int(count(*)) AS n_lists"), expr("sum(score) AS total_score")
    )
    return top_per_group(
        totals,
        [],
        [desc("total_score"), "user_id"],
        USERS_PER_FAVOURITE * len(favourites),
    )


def _train_and_publish(spark: SparkSession, tables: str) -> str:
    model_dir = new_work_dir(spark, "recommender")
    train_recommender(spark, table_path(tables, "ratings"), model_dir)
    return model_dir


def recommend_movies_for_users(spark: SparkSession, tables: str) -> DataFrame:
    """Train, publish and reload a recommender, then return the top ten movies for each user."""
    return recommend_movies(
        spark, _train_and_publish(spark, tables), table_path(tables, "movies")
    )


def recommend_users_for_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Train, publish and reload a recommender, then return the top ten users for each movie."""
    return recommend_users(
        spark, _train_and_publish(spark, tables), table_path(tables, "movies")
    )


def newcomer_closest_users(spark: SparkSession, tables: str) -> DataFrame:
    """Find the users most similar to a new user whose favourites are the seven most-rated space movies."""
    space_movies = load_table(spark, tables, "movies").filter(
        array_contains(split_list("genres"), "Space")
    )
    rating_counts = join_aggregate(
        space_movies,
        load_table(spark, tables, "ratings"),
        ["movie_id"],
        expr("count(*) AS n"),
    )
    favourites = [
        row.movie_id for row in rating_counts.orderBy(desc("n"), "movie_id").take(7)
    ]
    return find_closest_users(
        spark,
        new_work_dir(spark, "recommender"),
        favourites,
        table_path(tables, "ratings"),
    )
