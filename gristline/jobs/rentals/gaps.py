"""Evaluate mean and median imputation of missing room features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gristline.functions.draws import portable_uniform
from gristline.jobs.rentals.rooms import ROOM_FEATURES, load_rooms
from gristline.operators.metrics import regression_errors
from gristline.operators.quantiles import imputation_statistics
from gristline.operators.relational import unpivot_values
from gristline.plans.bounds import broadcast_if_small
from gristline.plans.lineage import checkpoint_rows

MASK_FRACTION = 0.1


def room_filling_errors(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the error of mean and median imputation for each feature by masking known values."""
    is_masked = portable_uniform("room_id", seed="hidden") < MASK_FRACTION
    rooms = checkpoint_rows(
        load_rooms(spark, tables).select(is_masked.alias("is_hidden"), *ROOM_FEATURES)
    )
    stats = imputation_statistics(rooms.filter("NOT is_hidden"), ROOM_FEATURES)
    fill_values = broadcast_if_small(
        stats.unpivot("measure", ["mean", "median"], "strategy", "fill_value")
    )
    imputed = unpivot_values(rooms.filter("is_hidden"), ROOM_FEATURES).join(
        fill_values, "measure"
    )
    errors = regression_errors(
        imputed, "value", "fill_value", ["measure", "strategy", "fill_value"]
    )
    return errors.select(
        col("measure").alias("feature"),
        "strategy",
        "fill_value",
        col("n").alias("n_hidden"),
        "mae",
        "rmse",
    )
