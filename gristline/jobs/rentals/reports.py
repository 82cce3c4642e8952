"""Reports on prices and room features by room type, price band and city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, year

from gristline.functions.numbers import band, weighted_score
from gristline.jobs.rentals.rooms import ROOM_FEATURES, get_latest_rooms, load_rooms
from gristline.operators.inference import adjust_p_values, anova
from gristline.operators.ordering import top_per_group
from gristline.operators.profiling import (
    pivot_table,
    rank_by_period_mean,
    trend_lines,
    value_frequencies,
)
from gristline.operators.quantiles import equal_width_edges, quantile_edges
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import run_concurrently
from gristline.sources.tables import load_table, read_table, table_path

# Weight of each feature in a room's size score.
SIZE_WEIGHTS = {"bedrooms": 16, "bathrooms": 8, "accommodates": 4, "minstay": 1}
COMPARED_FEATURES = (
    "reviews",
    "overall_satisfaction",
    "minstay",
    "bedrooms",
    "price",
    "size_score",
)
QUANTILE_BANDS = 5
WIDTH_BANDS = 3


def compare_room_types(
    spark: SparkSession, listings: str, null_value: str = "N/A"
) -> DataFrame:
    """Run a one-way ANOVA by room type on six features and adjust the p-values for multiple comparisons.

    `listings` is a Parquet or CSV path. CSV column names may contain spaces and line breaks.
    """
    rooms = get_latest_rooms(read_table(spark, listings, "listings", null_value))
    anova_results = anova(
        rooms.withColumn("size_score", weighted_score(SIZE_WEIGHTS)),
        COMPARED_FEATURES,
        "room_type",
    )
    features = literal_table(spark, zip(COMPARED_FEATURES), "feature string")
    feature_results = features.join(
        anova_results.withColumnRenamed("measure", "feature"), "feature", "left"
    )
    return adjust_p_values(feature_results.fillna(0, ["n", "n_groups"]))


def anova_adjusted_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Test which features differ between room types, with Bonferroni and Benjamini-Hochberg corrections."""
    return compare_room_types(spark, table_path(tables, "listings"))


def price_trend_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Regress price on each feature per room type and rank the features by correlation."""
    trends = trend_lines(
        load_rooms(spark, tables, "room_type"), ROOM_FEATURES, "price", ["room_type"]
    )
    return top_per_group(
        trends,
        ["room_type"],
        [F.round("r", 9).desc_nulls_last(), "feature"],
        len(ROOM_FEATURES),
    )


def price_bands(spark: SparkSession, tables: str) -> DataFrame:
    """Summarise room counts and satisfaction by room type in five quantile and three equal-width price bands."""
    rooms = checkpoint_rows(
        load_rooms(spark, tables, "room_type", "price").select(
            "room_type", "price", "overall_satisfaction"
        )
    )
    quantile_bin_edges, width_bin_edges = run_concurrently(
        spark,
        lambda: quantile_edges(rooms, "price", QUANTILE_BANDS),
        lambda: equal_width_edges(rooms, "price", WIDTH_BANDS),
    )
    bands = {
        "quantile": band("price", quantile_bin_edges) + 1,
        "width": band("price", width_bin_edges) + 1,
    }
    banded = rooms.withColumns(bands).unpivot(
        rooms.columns, list(bands), "method", "band"
    )
    return banded.groupBy("method", "band", "room_type").agg(
        expr("count(*) AS n_rooms"),
        expr("min(price) AS min_price"),
        expr("max(price) AS max_price"),
        expr("avg(overall_satisfaction) AS mean_satisfaction"),
    )


def city_price_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Compute mean price by city and year over all snapshots, ranking cities by the average of their yearly means."""
    snapshots = load_table(spark, tables, "listings").dropna(subset=["city", "price"])
    ranked = rank_by_period_mean(
        snapshots.withColumn("year", year("last_modified")), "city", "year", "price"
    )
    return ranked.withColumnsRenamed(
        {"mean": "mean_price", "overall_mean": "city_mean", "rank": "city_rank"}
    )


def city_prices_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the city ranking to one row per city, with a mean price column for each year."""
    return pivot_table(
        city_price_ranking(spark, tables),
        ["city_rank", "city", "city_mean"],
        "year",
        F.max("mean_price"),
    )


def city_room_type_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the room type distribution for each city, using the latest snapshot of each room."""
    return value_frequencies(load_rooms(spark, tables, "city"), "room_type", ["city"])
