"""K-means segmentation of postal areas and rooms based on nearby venues."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, desc, expr

from gristline.functions.arrays import dense_by_level, map_matrix
from gristline.functions.numbers import signed_log, assign_tier
from gristline.jobs.places.postal import build_postal_areas, parse_postal_coordinates
from gristline.jobs.places.surroundings import (
    COORDINATE_COLUMNS,
    TOP_CATEGORIES,
    compute_category_mix,
)
from gristline.jobs.rentals.rooms import load_rooms
from gristline.ml.clustering import Centres, fit_clusters
from gristline.ml.examples import ExampleShards, to_examples
from gristline.ml.moments import moments
from gristline.operators.ordering import pivot_ranks, top_per_group
from gristline.plans.bounds import distinct_levels, literal_table
from gristline.plans.lineage import checkpoint_rows
from gristline.reporting import report
from gristline.sources.tables import load_table

NUM_SEGMENTS = 5
ELBOW_K_VALUES = range(1, 10)
# Minimum mean log price for each tier above 'low'.
PRICE_TIERS = {"mid": 4.5, "high": 5.0}


class RoomSegments(NamedTuple):
    """Room segment assignments, per-segment summaries, and the elbow curve (inertia for each k)."""

    rooms: DataFrame
    segments: DataFrame
    elbow: DataFrame


def _build_venue_profiles(category_mix: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return `n_venues`, `top_category` and `shares` per location, plus the categories that index `shares`."""
    categories = distinct_levels(category_mix, "category")
    agg_exprs = expr("sum(n_venues) AS n_venues"), expr(
        "min_by(category, rank) AS top_category"
    )
    shares = dense_by_level("category", "share", categories).alias("shares")
    return category_mix.groupBy(*COORDINATE_COLUMNS).agg(*agg_exprs, shares), categories


def _fit_kmeans(
    df: DataFrame, features_col: str, k_values: Sequence[int]
) -> dict[int, Centres]:
    with ExampleShards(checkpoint_rows(to_examples(df, features_col))) as shards:
        return {
            k: model
            for (_, k), model in fit_clusters(
                shards, "kmeans", [(0, k) for k in k_values]
            ).items()
        }


def _assign_cluster(features_col: str, models: dict[int, Centres]) -> Column:
    nearest = map_matrix(
        features_col, lambda x: models[NUM_SEGMENTS].nearest(x)[:, None]
    )
    return nearest[0].cast("int").alias("cluster")


def _segment_areas(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return postal areas with their coordinates and cluster, plus the category mix used for clustering."""
    areas = checkpoint_rows(parse_postal_coordinates(responses, [desc("response_id")]))
    category_mix = checkpoint_rows(compute_category_mix(areas, responses))
    features_df = checkpoint_rows(
        areas.join(_build_venue_profiles(category_mix)[0], COORDINATE_COLUMNS)
    )
    cluster = _assign_cluster(
        "shares", _fit_kmeans(features_df, "shares", [NUM_SEGMENTS])
    )
    clustered = features_df.select("postal_code", "n_venues", "top_category", cluster)
    return (
        areas.join(clustered, "postal_code", "left").fillna(0, ["n_venues"]),
        category_mix,
    )


def postal_area_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster postal areas into five segments by the category mix of nearby venues."""
    return _segment_areas(load_table(spark, tables, "web_responses"))[0].drop(
        *COORDINATE_COLUMNS
    )


def postal_area_directory(spark: SparkSession, tables: str) -> DataFrame:
    """Return each postal area with its borough, neighborhoods, segment and top ten venue categories."""
    responses = load_table(spark, tables, "web_responses")
    areas, category_mix = _segment_areas(responses)
    enriched = areas.join(
        pivot_ranks(category_mix, COORDINATE_COLUMNS, "category", TOP_CATEGORIES),
        COORDINATE_COLUMNS,
        "left",
    )
    return (
        build_postal_areas(responses)
        .drop(*COORDINATE_COLUMNS)
        .join(enriched.drop("top_category"), "postal_code")
    )


def _describe_segments(rooms: DataFrame, category_mix: DataFrame) -> DataFrame:
    segment_stats = rooms.groupBy("cluster").agg(
        expr("count(*) AS n_rooms"),
        expr("avg(log_price) AS mean_log_price"),
        expr("avg(overall_satisfaction) AS mean_satisfaction"),
        assign_tier(avg("log_price"), PRICE_TIERS, "low").alias("price_tier"),
    )
    location_shares = (
        rooms.groupBy("cluster", *COORDINATE_COLUMNS)
        .count()
        .join(category_mix, COORDINATE_COLUMNS)
    )
    share_totals = location_shares.groupBy("cluster", "category").agg(
        expr("sum(count * share) AS summed")
    )
    top_categories = top_per_group(
        share_totals, ["cluster"], [desc("summed"), "category"], 5
    )
    category_lists = top_categories.groupBy("cluster").agg(
        expr("sort_array(collect_list(struct(rank, category, summed))) AS top")
    )
    return segment_stats.join(category_lists, "cluster").selectExpr(
        "* EXCEPT (top)",
        "top.category AS top_categories",
        "transform(top, t -> t.summed / n_rooms) AS mean_shares",
    )


def segment_rooms(spark: SparkSession, tables: str) -> RoomSegments:
    """Cluster the rooms that have venues nearby by standardised log price, satisfaction and category shares."""
    valid_rooms = load_rooms(
        spark, tables, *COORDINATE_COLUMNS, "price", "overall_satisfaction"
    )
    rooms = checkpoint_rows(
        valid_rooms.select(
            "room_id",
            *COORDINATE_COLUMNS,
            signed_log("price").alias("log_price"),
            "overall_satisfaction"
        )
    )
    category_mix = checkpoint_rows(
        compute_category_mix(rooms, load_table(spark, tables, "web_responses"))
    )
    profiles, categories = _build_venue_profiles(category_mix)
    features_expr = "concat(array(log_price, overall_satisfaction), shares) AS raw"
    features_df = checkpoint_rows(
        rooms.join(profiles, COORDINATE_COLUMNS).selectExpr(
            "* EXCEPT (shares)", features_expr
        )
    )

    scaled = features_df.withColumn(
        "scaled", moments(features_df, "raw", len(categories) + 2).standardised("raw")
    )
    models = _fit_kmeans(scaled, "scaled", ELBOW_K_VALUES)
    clustered = checkpoint_rows(
        scaled.select(*rooms.columns, "n_venues", _assign_cluster("scaled", models))
    )
    segments = checkpoint_rows(_describe_segments(clustered, category_mix))
    return RoomSegments(
        clustered.join(segments, "cluster").select(
            "room_id", "n_venues", "log_price", "cluster", "price_tier"
        ),
        segments,
        literal_table(
            spark,
            [(k, model.inertia) for k, model in models.items()],
            "k int, inertia double",
        ),
    )


def listing_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster rooms into five segments by price, satisfaction and nearby venues, and add the segment's price tier."""
    result = segment_rooms(spark, tables)
    report("Inertia by number of room segments", result.elbow)
    report("Room segments", result.segments)
    return result.rooms


def listing_segment_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each room segment's size, mean log price and satisfaction, price tier and top five venue categories."""
    return segment_rooms(spark, tables).segments
