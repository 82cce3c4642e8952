"""Deduplicate listing snapshots to the latest record per room."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gristline.functions.numbers import signed_log
from gristline.operators.cleaning import drop_empty_columns, require_unique
from gristline.operators.ordering import latest_per_key
from gristline.operators.relational import join_aggregate
from gristline.plans.lineage import checkpoint_rows
from gristline.reporting import log
from gristline.sources.tables import load_table, read_table, table_path

ROOM_FEATURES = (
    "accommodates",
    "bedrooms",
    "bathrooms",
    "reviews",
    "overall_satisfaction",
    "minstay",
)
OPTIONAL_COLUMNS = ("name",)


def get_latest_rooms(listings: DataFrame) -> DataFrame:
    """Return the latest snapshot of each room, breaking ties by lowest `row_id` (stored first)."""
    return latest_per_key(listings, ["room_id"], "last_modified", "row_id")


def load_rooms(spark: SparkSession, tables: str, *required_cols: str) -> DataFrame:
    """Load each room's latest snapshot, dropping rooms with nulls in `required_cols`.

    Never falls back to an older snapshot.
    """
    return get_latest_rooms(load_table(spark, tables, "listings")).dropna(
        subset=["room_id", *required_cols]
    )


def merge_room_snapshots(spark: SparkSession, snapshots: str) -> DataFrame:
    """Deduplicate zip, CSV or Parquet snapshots to the latest record per room, then drop incomplete records.

    A record is complete if it has no nulls, ignoring `name` and columns that are null in every snapshot.
    """
    listings = read_table(spark, snapshots, "listings")
    populated_cols = drop_empty_columns(listings).columns
    log.info(
        "Columns that are null throughout and dropped: %s",
        sorted(set(listings.columns) - set(populated_cols)),
    )
    required_cols = [name for name in populated_cols if name not in OPTIONAL_COLUMNS]
    complete_rooms = get_latest_rooms(listings).dropna(subset=required_cols)
    rooms = checkpoint_rows(
        join_aggregate(
            complete_rooms, listings, ["room_id"], expr("count(*) AS n_snapshots")
        ).select(
            "room_id",
            "room_type",
            "city",
            "neighborhood",
            "overall_satisfaction",
            "price",
            signed_log("price").alias("log_price"),
            "latitude",
            "longitude",
            "last_modified",
            "n_snapshots",
        )
    )
    require_unique(rooms, ["room_id"])
    return rooms


def listing_snapshot_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Return each room's latest record, if complete, with its log price and snapshot count."""
    return merge_room_snapshots(spark, table_path(tables, "listings"))
