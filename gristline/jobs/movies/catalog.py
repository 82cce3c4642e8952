"""Movie catalog parsing, top-rated lists and rating summary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode, expr

from gristline.functions.arrays import multi_hot
from gristline.functions.strings import split_list, strip_title_year, extract_title_year
from gristline.operators.ordering import top_per_group
from gristline.operators.relational import join_aggregate
from gristline.plans.bounds import distinct_levels
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.sources.stored import StoredTable
from gristline.sources.tables import load_table, read_table, table_path

RATING_COUNT_THRESHOLD = 100
TOP_LIST_SCHEMA = "rank int, movie_id bigint, n_ratings bigint, mean_rating double, title string, genres string"


def list_genres(movies: DataFrame) -> list[str]:
    """Return the catalog's distinct genres in code point order."""
    return distinct_levels(
        movies.select(explode(split_list("genres")).alias("genre")), "genre"
    )


def parse_catalog(spark: SparkSession, movies: str) -> DataFrame:
    """Read a catalog from CSV or Parquet, split titles into name and year, and multi-hot encode the genres."""
    catalog = read_table(spark, movies, "movies")
    return catalog.withColumn("genre_list", split_list("genres")).select(
        "movie_id",
        strip_title_year("title").alias("clean_title"),
        extract_title_year("title").alias("release_year"),
        "genre_list",
        multi_hot("genre_list", list_genres(catalog)).alias("genre_flags"),
    )


def movie_catalog_parse(spark: SparkSession, tables: str) -> DataFrame:
    """Return each movie's clean title, release year, genre list and multi-hot genre flags."""
    return parse_catalog(spark, table_path(tables, "movies"))


def get_top_rated(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    count_threshold: int = RATING_COUNT_THRESHOLD,
) -> DataFrame:
    """Rank the top `k` catalog movies by `mean_rating`, among those with more than `count_threshold` ratings."""
    aggregates = expr("count(*) AS n_ratings"), expr("avg(rating) AS mean_rating")
    eligible = join_aggregate(movies, ratings, ["movie_id"], *aggregates).filter(
        f"n_ratings > {count_threshold}"
    )
    return top_per_group(eligible, [], [desc("mean_rating"), "movie_id"], k)


def publish_top_movies(
    spark: SparkSession, ratings: str, movies: str, target: str
) -> DataFrame:
    """Publish the ten top-rated movies as CSV, overwriting the previous list. Inputs are CSV or Parquet."""
    target_table = StoredTable(spark, target, TOP_LIST_SCHEMA, "csv")
    top_rated = get_top_rated(
        read_table(spark, ratings, "ratings"), read_table(spark, movies, "movies")
    )
    top_list = checkpoint_rows(top_rated.select(*target_table.columns))
    target_table.replace(top_list)
    return top_list


def top_rated_movies(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten top-rated movies among those with more than 100 ratings."""
    ratings_path, movies_path = (
        table_path(tables, name) for name in ("ratings", "movies")
    )
    return publish_top_movies(
        spark, ratings_path, movies_path, new_work_dir(spark, "top-movies")
    )


def ratings_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return rating statistics and exact counts of users, movies and movies with a rating above 2, 3 and 4 stars."""
    ratings = load_table(spark, tables, "ratings")
    count_exprs = (
        f"count_if(best > {stars}) AS movies_over_{stars}" for stars in (2, 3, 4)
    )
    max_ratings = ratings.groupBy("movie_id").agg(expr("max(rating) AS best"))
    movie_counts = max_ratings.selectExpr(
        f"struct(count(*) AS n_movies, {', '.join(count_exprs)})"
    )
    summary = ratings.selectExpr(
        "count(*) AS n_ratings",
        "sum(rating) AS sum_rating",
        "avg(rating) AS mean_rating",
        "min(rating) AS min_rating",
        "max(rating) AS max_rating",
        "stddev_samp(rating) AS sd_rating",
        "count(DISTINCT user_id) AS n_users",
    )
    return summary.withColumn("movies", movie_counts.scalar()).select(
        *summary.columns, "movies.*"
    )
