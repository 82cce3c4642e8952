"""Extract venues from stored venue search responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from gristline.operators.documents import parse_strict_json
from gristline.operators.ordering import first_per_key
from gristline.sources.tables import load_table

RESPONSE_SCHEMA = """
    struct<response: struct<groups: array<struct<items: array<struct<venue: struct<
        id: string,
        name: string,
        location: struct<lat: double, lng: double>,
        categories: array<struct<name: string>>
    >>>>>>>
"""


def flatten_venue_responses(responses: DataFrame) -> DataFrame:
    """Return one row per item in each JSON response's first group, skipping malformed and empty responses."""
    json_responses = responses.filter("content_type = 'application/json'")
    parsed = json_responses.select(
        "response_id", parse_strict_json("body", RESPONSE_SCHEMA).alias("answer")
    )
    # With an inner explode, Spark would parse every body twice more just to filter out empty arrays.
    items = parsed.selectExpr(
        "response_id",
        "posexplode_outer(get(answer.response.groups, 0).items) AS (item_no, item)",
    )
    return items.filter("item_no IS NOT NULL").selectExpr(
        "response_id",
        "item_no",
        "item.venue.id AS venue_id",
        "item.venue.name",
        "get(item.venue.categories, 0).name AS category",
        "item.venue.location.lat",
        "item.venue.location.lng",
    )


def get_latest_venues(responses: DataFrame) -> DataFrame:
    """Deduplicate venues by `venue_id`, keeping the most recently stored record that has coordinates."""
    valid_venues = flatten_venue_responses(responses).dropna(
        subset=["venue_id", "lat", "lng"]
    )
    return first_per_key(
        valid_venues, ["venue_id"], [desc("response_id"), "item_no"]
    ).drop("response_id", "item_no")


def venue_response_flatten(spark: SparkSession, tables: str) -> DataFrame:
    """Return every venue in the stored search responses with its first category and coordinates."""
    return flatten_venue_responses(load_table(spark, tables, "web_responses"))
