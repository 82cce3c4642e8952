"""User-based collaborative filtering using rating correlation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from gristline.operators.matching import top_overlaps
from gristline.operators.ordering import latest_per_key, top_per_group
from gristline.plans.bounds import broadcast_if_small
from gristline.plans.joins import join_lookup_with_salting
from gristline.plans.lineage import checkpoint_rows
from gristline.sources.tables import load_table

DAY_SECONDS = 86_400
MAX_CANDIDATES = 100
MAX_NEIGHBORS = 50
TOP_K = 10
MIN_TOTAL_SIMILARITY = 1e-6
MAX_BROADCAST_USERS = 2_000_000


def get_recency_cutoff(ratings: DataFrame, lookback_seconds: int) -> int:
    """Return the timestamp `lookback_seconds` before the latest rating."""
    return (ratings.agg(F.max("rated_at")).first()[0] or 0) - lookback_seconds


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate to the latest rating per user and movie, breaking ties by highest rating."""
    return latest_per_key(ratings, ["user_id", "movie_id"], "rated_at", desc("rating"))


def filter_ratings_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Semi-join `ratings` to `users` on `user_id`. The IDs are broadcast when small enough, to avoid a shuffle."""
    user_ids = broadcast_if_small(
        users.select("user_id").distinct(), MAX_BROADCAST_USERS
    )
    return ratings.join(user_ids, "user_id", "left_semi")


def find_nearest_users(ratings: DataFrame, target_users: DataFrame) -> DataFrame:
    """Find each target user's most correlated neighbors among the users with the most co-rated movies.

    `ratings` must be unique per user and movie. All users are considered as potential neighbors.
    """
    columns = "user_id AS id", "movie_id AS item", "rating AS value"
    all_ratings = ratings.selectExpr(*columns)
    target_ratings = checkpoint_rows(
        filter_ratings_by_users(ratings, target_users).selectExpr(*columns)
    )
    candidates = top_overlaps(target_ratings, all_ratings, MAX_CANDIDATES).toDF(
        "user_id", "neighbor_id", "n_shared", "similarity"
    )
    ranked = top_per_group(
        candidates,
        ["user_id"],
        [F.round("similarity", 9).desc(), "neighbor_id"],
        MAX_NEIGHBORS,
    )
    return ranked.select("user_id", "rank", "neighbor_id", "n_shared", "similarity")


def order_by_score_desc() -> list[Column]:
    """Return the recommendation sort keys: `score` descending, rounded to six decimals, then `movie_id`."""
    return [expr("floor(score * 1e6 + 0.5)").desc(), col("movie_id")]


def recommend_from_neighbors(
    ratings: DataFrame,
    neighbors: DataFrame,
    k: int = TOP_K,
    unseen_only: bool = False,
    by_magnitude: bool = False,
) -> DataFrame:
    """Return each user's top `k` movies by the similarity-weighted mean of their neighbors' ratings.

    `unseen_only` excludes movies that the user has already rated. `by_magnitude` normalizes by the sum of absolute
    similarities instead of their signed sum, so that a score's magnitude cannot exceed the highest rating.
    """
    neighbors = checkpoint_rows(
        neighbors.select("user_id", "neighbor_id", "similarity")
    )
    neighbor_ratings = filter_ratings_by_users(
        ratings, neighbors.selectExpr("neighbor_id AS user_id")
    )
    candidate_ratings = neighbors.join(
        neighbor_ratings.selectExpr("user_id AS neighbor_id", "movie_id", "rating"),
        "neighbor_id",
    )
    norm_weight = F.abs("similarity") if by_magnitude else col("similarity")
    scores = (
        candidate_ratings.groupBy("user_id", "movie_id")
        .agg(
            expr("sum(similarity * rating) AS weighted"),
            F.sum(norm_weight).alias("total"),
        )
        .filter(f"abs(total) >= {MIN_TOTAL_SIMILARITY}")
        .selectExpr("user_id", "movie_id", "weighted / total AS score")
    )
    if unseen_only:
        scores = scores.join(
            filter_ratings_by_users(ratings, neighbors),
            ["user_id", "movie_id"],
            "left_anti",
        )
    return top_per_group(scores, ["user_id"], order_by_score_desc(), k)


def _load_ratings_and_neighbors(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    ratings = checkpoint_rows(get_latest_ratings(load_table(spark, tables, "ratings")))
    active_users = (
        ratings.filter(f"rated_at >= {get_recency_cutoff(ratings, DAY_SECONDS)}")
        .select("user_id")
        .distinct()
    )
    return ratings, find_nearest_users(ratings, active_users)


def similar_users(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fifty nearest neighbors by rating correlation for each user active in the last day."""
    return _load_ratings_and_neighbors(spark, tables)[1]


def collaborative_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend ten movies to each user active in the last day, based on the ratings of similar users."""
    recommendations = recommend_from_neighbors(
        *_load_ratings_and_neighbors(spark, tables)
    )
    with_titles = join_lookup_with_salting(
        recommendations,
        load_table(spark, tables, "movies"),
        "movie_id",
        "user_id",
        "left",
    )
    return with_titles.select("user_id", "rank", "movie_id", "title", "score")
