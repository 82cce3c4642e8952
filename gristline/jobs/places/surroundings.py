"""Find venues within walking distance. Category mixes are computed once per distinct location, not per room."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode_outer, expr, row_number

from gristline.jobs.places.venues import get_latest_venues
from gristline.jobs.rentals.rooms import load_rooms
from gristline.operators.neighbors import places_within
from gristline.operators.ordering import pivot_ranks
from gristline.sources.tables import load_table

COORDINATE_COLUMNS = ["latitude", "longitude"]
WALKING_DISTANCE_M = 500
MAX_VENUES = 100
TOP_CATEGORIES = 10


def find_nearby_venues(
    origins: DataFrame, venues: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return the nearest venues within walking distance of each location as a `places` array, plus `keep_cols`."""
    return places_within(
        origins, venues, "venue_id", WALKING_DISTANCE_M, MAX_VENUES, keep=keep_cols
    )


def compute_category_mix(origins: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate nearby venues by location and `category`, returning `n_venues`, `share` and `rank`."""
    nearby = find_nearby_venues(origins, get_latest_venues(responses).drop("name"))
    categories = nearby.select(
        *COORDINATE_COLUMNS, explode_outer("places.category").alias("category")
    ).dropna()
    counts = categories.groupBy(*COORDINATE_COLUMNS, "category").agg(
        expr("count(*) AS n_venues")
    )
    location_window = Window.partitionBy(*COORDINATE_COLUMNS)
    return counts.withColumns(
        {
            "share": col("n_venues") / F.sum("n_venues").over(location_window),
            "rank": row_number().over(
                location_window.orderBy(desc("n_venues"), "category")
            ),
        }
    )


def _load_rooms_with_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    return load_rooms(spark, tables, *COORDINATE_COLUMNS).select(
        "room_id", *COORDINATE_COLUMNS
    )


def listing_nearby_venues(spark: SparkSession, tables: str) -> DataFrame:
    """Return up to 100 venues within 500 metres of each room, ranked nearest first."""
    rooms = _load_rooms_with_coordinates(spark, tables)
    nearby = find_nearby_venues(
        rooms, get_latest_venues(load_table(spark, tables, "web_responses")), "room_id"
    )
    exploded = nearby.selectExpr(
        "room_id", "posexplode_outer(places) AS (place, venue)"
    )
    venues = exploded.filter("place IS NOT NULL").select("room_id", "place", "venue.*")
    return venues.selectExpr(
        "room_id",
        "place + 1 AS rank",
        "venue_id",
        "name AS venue_name",
        "category",
        "distance_m",
    )


def listing_venue_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequent venue categories near each room, with their shares."""
    rooms = _load_rooms_with_coordinates(spark, tables)
    top_categories = compute_category_mix(
        rooms, load_table(spark, tables, "web_responses")
    ).filter(f"rank <= {TOP_CATEGORIES}")
    return rooms.join(top_categories, COORDINATE_COLUMNS).select(
        "room_id", "rank", "category", "n_venues", "share"
    )


def listing_top_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot each room's top ten venue categories into columns, padding with nulls if it has fewer."""
    return pivot_ranks(
        listing_venue_profiles(spark, tables), ["room_id"], "category", TOP_CATEGORIES
    )
