"""Backtest the recommenders against the movies that users later rated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gristline.jobs.movies.catalog import RATING_COUNT_THRESHOLD
from gristline.jobs.movies.neighbors import (
    DAY_SECONDS,
    TOP_K,
    order_by_score_desc,
    get_latest_ratings,
    find_nearest_users,
    filter_ratings_by_users,
    get_recency_cutoff,
    recommend_from_neighbors,
)
from gristline.operators.ordering import number_rows
from gristline.operators.relational import natural_join, union_all
from gristline.plans.joins import join_lookup_with_salting
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import run_concurrently
from gristline.sources.tables import load_table


def recommend_top_rated_unseen(
    history: DataFrame, target_users: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Return each target user's top `k` unseen movies by mean rating, among those above the rating count threshold.

    Movies are ranked once globally and each user gets the first `k` positions they have not rated, which avoids a
    cross join between users and the full ranking.
    """
    movie_stats = history.groupBy("movie_id").agg(
        expr("avg(rating) AS score"), expr("count(*) AS n")
    )
    ranking = number_rows(
        movie_stats.filter(f"n > {RATING_COUNT_THRESHOLD}").drop("n"),
        order_by_score_desc(),
    ).rows
    seen = join_lookup_with_salting(
        filter_ratings_by_users(history, target_users), ranking, "movie_id", "user_id"
    )
    seen_by_user = (
        target_users.join(seen, "user_id", "left")
        .groupBy("user_id")
        .agg(expr("collect_list(position) AS seen"))
    )
    unseen_expr = (
        f"slice(array_except(sequence(0L, size(seen) + {k - 1}L), seen), 1, {k})"
    )
    unseen_positions = seen_by_user.selectExpr(
        "user_id", f"posexplode({unseen_expr}) AS (place, position)"
    )
    recommendations = join_lookup_with_salting(
        unseen_positions, ranking, "position", "user_id"
    )
    return recommendations.selectExpr(
        "user_id", "movie_id", "score", "place + 1 AS rank"
    )


def recommendation_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Backtest the popularity and neighbor recommenders, holding out the last day of ratings.

    Each method recommends ten unseen movies per user active that day, using only earlier ratings. A recommendation
    is a hit if the user rated the movie in the holdout period.
    """
    ratings = load_table(spark, tables, "ratings")
    is_held_out = col("rated_at") >= get_recency_cutoff(ratings, DAY_SECONDS)
    history, held_out = run_concurrently(
        spark,
        lambda: checkpoint_rows(get_latest_ratings(ratings.filter(~is_held_out))),
        lambda: checkpoint_rows(
            ratings.filter(is_held_out)
            .selectExpr("user_id", "movie_id", "true AS is_hit")
            .distinct()
        ),
    )
    target_users = held_out.select("user_id").distinct()

    def get_neighbor_recommendations() -> DataFrame:
        return recommend_from_neighbors(
            history,
            find_nearest_users(history, target_users),
            unseen_only=True,
            by_magnitude=True,
        )

    results = run_concurrently(
        spark,
        lambda: recommend_top_rated_unseen(history, target_users),
        get_neighbor_recommendations,
    )
    recommendations = union_all(
        df.withColumn("method", lit(method))
        for method, df in zip(("popular", "neighbors"), results)
    )
    evaluated = checkpoint_rows(
        natural_join(recommendations, held_out, "left").fillna(False, ["is_hit"])
    )
    hit_rates = checkpoint_rows(
        evaluated.groupBy("method").agg(expr("avg(double(is_hit)) AS hit_rate"))
    )
    with_hit_rates = join_lookup_with_salting(evaluated, hit_rates, "method", "user_id")
    return with_hit_rates.select(
        "method", "user_id", "rank", "movie_id", "score", "is_hit", "hit_rate"
    )
