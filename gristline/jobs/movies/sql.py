"""DuckDB SQL equivalents of the movie queries that have exact results."""

MOVIE_CATALOG_PARSE = r"""
    SELECT movie_id,
           regexp_replace(regexp_replace(title, '\([0-9]{4}\)', '', 'g'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
               AS clean_title,
           try_cast(regexp_extract(title, '\(([0-9]{4})\)', 1) AS int) AS release_year,
           genre_list, [list_contains(genre_list, genre)::int FOR genre IN every_genre] AS genre_flags
    FROM (
        SELECT *, split(genres, '|') AS genre_list,
               (SELECT list_sort(list_distinct(flatten(list(split(genres, '|'))))) FROM movies) AS every_genre
        FROM movies
    )
"""


def _top_rated_sql(ratings: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY avg(rating) DESC, movie_id)::int AS rank, movie_id,
               count(*) AS n_ratings, avg(rating) AS mean_rating, title, genres
        FROM {ratings} JOIN movies USING (movie_id)
        GROUP BY movie_id, title, genres HAVING n_ratings > 100 QUALIFY rank <= 10
    """


TOP_RATED_MOVIES = _top_rated_sql("ratings")

RATINGS_SUMMARY = """
    SELECT count(*) AS n_ratings, sum(rating) AS sum_rating, avg(rating) AS mean_rating,
           min(rating) AS min_rating, max(rating) AS max_rating, stddev_samp(rating) AS sd_rating,
           count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT movie_id) FILTER (rating > 2) AS movies_over_2,
           count(DISTINCT movie_id) FILTER (rating > 3) AS movies_over_3,
           count(DISTINCT movie_id) FILTER (rating > 4) AS movies_over_4
    FROM ratings
"""


def _latest_ratings_sql(ratings: str) -> str:
    return f"""(
        SELECT * FROM {ratings}
        QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
    )"""


_LATEST_RATINGS = _latest_ratings_sql("ratings")
_IN_LAST_DAY = "rated_at >= (SELECT max(rated_at) - 86400 FROM ratings)"
_ACTIVE_USERS = f"(SELECT DISTINCT user_id FROM ratings WHERE {_IN_LAST_DAY})"


def _similar_users_sql(ratings: str) -> str:
    return f"""
        WITH targets AS MATERIALIZED (
            FROM {ratings} SEMI JOIN {_ACTIVE_USERS} USING (user_id)
        ), candidates AS (
            SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS n_shared,
                   coalesce(nullif(corr(a.rating, b.rating), 'NaN'), 0) AS similarity
            FROM targets a JOIN {ratings} b USING (movie_id)
            WHERE a.user_id <> b.user_id
            GROUP BY a.user_id, b.user_id
            QUALIFY row_number() OVER (PARTITION BY a.user_id ORDER BY n_shared DESC, neighbor_id) <= 100
        )
        SELECT user_id,
               row_number() OVER (PARTITION BY user_id ORDER BY round(similarity, 9) DESC, neighbor_id)::int AS rank,
               neighbor_id, n_shared, similarity
        FROM candidates QUALIFY rank <= 50
    """


SIMILAR_USERS = _similar_users_sql(_LATEST_RATINGS)

RECOMMENDATION_BACKTEST = f"""
    WITH history AS MATERIALIZED {_latest_ratings_sql(f"(FROM ratings WHERE NOT {_IN_LAST_DAY})")},
    scores AS (
        SELECT 'popular' AS method, user_id, movie_id, score
        FROM {_ACTIVE_USERS}, (SELECT movie_id, avg(rating) AS score FROM history GROUP BY ALL HAVING count(*) > 100)
        UNION ALL
        SELECT 'neighbors', n.user_id, movie_id, sum(similarity * rating) / sum(abs(similarity))
        FROM ({_similar_users_sql("history")}) n JOIN history r ON r.user_id = n.neighbor_id
        GROUP BY ALL HAVING sum(abs(similarity)) >= 1e-6
    ), lists AS (
        SELECT method, user_id,
               row_number() OVER (PARTITION BY method, user_id ORDER BY round(score, 6) DESC, movie_id)::int AS rank,
               movie_id, score,
               (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM ratings WHERE {_IN_LAST_DAY}) AS is_hit
        FROM scores ANTI JOIN history USING (user_id, movie_id) QUALIFY rank <= 10
    )
    SELECT *, avg(is_hit::int) OVER (PARTITION BY method) AS hit_rate FROM lists
"""

COLLABORATIVE_RECOMMENDATIONS = f"""
    WITH scores AS (
        SELECT n.user_id, movie_id, sum(similarity * rating) / sum(similarity) AS score
        FROM ({SIMILAR_USERS}) n JOIN {_LATEST_RATINGS} r ON r.user_id = n.neighbor_id
        GROUP BY ALL HAVING abs(sum(similarity)) >= 1e-6
    )
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, movie_id)::int AS rank,
           movie_id, title, score
    FROM scores LEFT JOIN movies USING (movie_id) QUALIFY rank <= 10
"""

_MOVIE_GENRES = (
    "(SELECT DISTINCT movie_id, unnest(split(genres, '|')) AS genre FROM movies)"
)


def _genre_weights_sql(ratings: str) -> str:
    return f"SELECT user_id, genre, sum(rating) AS weight FROM {ratings} JOIN {_MOVIE_GENRES} USING (movie_id) GROUP BY ALL"


def _genre_recommendations_sql(ratings: str, k: int) -> str:
    """Build the genre recommendation query. The `k` lowest IDs are always candidates, to pad lists with zero scores."""
    return f"""
        WITH weights AS ({_genre_weights_sql(ratings)}), parts AS (
            SELECT user_id, movie_id, weight FROM weights JOIN {_MOVIE_GENRES} USING (genre)
            UNION ALL
            SELECT DISTINCT user_id, unnest((SELECT min(movie_id, {k}) FROM movies)), 0 FROM weights
        )
        SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY sum(weight) DESC, movie_id)::int AS rank,
               movie_id, sum(weight) / total AS score
        FROM parts JOIN (SELECT user_id, sum(weight) AS total FROM weights GROUP BY user_id) USING (user_id)
        GROUP BY user_id, movie_id, total QUALIFY rank <= {k}
    """


USER_GENRE_WEIGHTS = _genre_weights_sql("ratings")

CONTENT_RECOMMENDATIONS = _genre_recommendations_sql("ratings", 20)

COLD_START_RECOMMENDATIONS = f"""
    WITH dated AS (
        SELECT *, rated_at >= max(rated_at) OVER () - 2592000 AS is_recent FROM ratings
    ), audience AS (
        SELECT DISTINCT user_id FROM dated WHERE is_recent
    ), history AS (
        SELECT * FROM dated WHERE NOT is_recent
    ), personal AS ({_genre_recommendations_sql("(FROM history SEMI JOIN audience USING (user_id))", 10)})
    SELECT user_id, rank, 'personal' AS source, movie_id, score FROM personal
    UNION ALL
    SELECT user_id, rank, 'popular', movie_id, mean_rating
    FROM (SELECT user_id, unnest(range(1, 11))::int AS rank FROM audience ANTI JOIN personal USING (user_id))
    JOIN ({_top_rated_sql("history")}) USING (rank)
"""
