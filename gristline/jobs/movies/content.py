"""Content-based recommendations from user genre profiles, with a cold-start fallback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, explode, expr, lit

from gristline.functions.arrays import dense_by_level, multi_hot
from gristline.functions.strings import split_list
from gristline.jobs.movies.catalog import list_genres, get_top_rated
from gristline.jobs.movies.neighbors import DAY_SECONDS, get_recency_cutoff
from gristline.operators.matching import top_dot_products
from gristline.operators.ordering import top_per_group
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import get_shuffle_partitions
from gristline.sources.tables import load_table

RECENT_DAYS = 30
PROFILE_TOP_K = 20
VISITOR_TOP_K = 10


def compute_genre_weights(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Sum the ratings of catalog movies into a `weight` per `user_id` and `genre`."""
    movie_genres = movies.select(
        "movie_id", explode(array_distinct(split_list("genres"))).alias("genre")
    )
    return (
        ratings.join(movie_genres, "movie_id")
        .groupBy("user_id", "genre")
        .agg(expr("sum(rating) AS weight"))
    )


def recommend_by_genre(weights: DataFrame, movies: DataFrame, k: int) -> DataFrame:
    """Return each user's top `k` movies by share of the user's total genre weight, breaking ties by lowest ID."""
    genres = list_genres(movies)
    by_user = weights.repartition(
        get_shuffle_partitions(weights.sparkSession), "user_id"
    ).groupBy("user_id")
    user_vectors = by_user.agg(dense_by_level("genre", "weight", genres)).toDF(
        "id", "vector"
    )
    genre_flags = multi_hot(split_list("genres"), genres).cast("array<double>")
    movie_vectors = movies.select("movie_id", genre_flags).toDF("id", "vector")
    # Movies with the same genres tie for every user, so only the `k` lowest IDs among them can be recommended.
    candidates = top_per_group(movie_vectors, ["vector"], ["id"], k).drop("rank")
    top_matches = top_dot_products(user_vectors, candidates, k, as_share=True)
    return top_matches.selectExpr("id AS user_id", "rank", "match AS movie_id", "score")


def user_genre_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Return each user's genre profile as a table of weights."""
    return compute_genre_weights(
        load_table(spark, tables, "ratings"), load_table(spark, tables, "movies")
    )


def content_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend the twenty catalog movies that best match each user's genre profile."""
    return recommend_by_genre(
        user_genre_weights(spark, tables),
        load_table(spark, tables, "movies"),
        PROFILE_TOP_K,
    )


def cold_start_recommendations(spark: SparkSession, tables: str) -> DataFrame:
    """Recommend ten movies to each user active in the last 30 days.

    Users with earlier ratings get personalized recommendations. The rest fall back to the top-rated movies.
    """
    ratings = load_table(spark, tables, "ratings")
    movies = load_table(spark, tables, "movies")
    cutoff = get_recency_cutoff(ratings, RECENT_DAYS * DAY_SECONDS)
    active_users = ratings.filter(f"rated_at >= {cutoff}").select("user_id").distinct()
    history = ratings.filter(f"rated_at < {cutoff}")

    weights = checkpoint_rows(
        compute_genre_weights(
            history.join(active_users, "user_id", "left_semi"), movies
        )
    )
    personalized = recommend_by_genre(weights, movies, VISITOR_TOP_K).withColumn(
        "source", lit("personal")
    )
    top_rated = get_top_rated(history, movies, VISITOR_TOP_K)
    top_list = top_rated.selectExpr(
        "collect_list(struct(rank, movie_id, mean_rating AS score))"
    )
    cold_start_users = active_users.join(weights, "user_id", "left_anti").withColumn(
        "top_list", top_list.scalar()
    )
    popular = cold_start_users.selectExpr(
        "user_id", "inline(top_list)", "'popular' AS source"
    )
    return personalized.unionByName(popular).select(
        "user_id", "rank", "source", "movie_id", "score"
    )
