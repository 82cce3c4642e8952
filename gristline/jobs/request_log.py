"""Readers for the churn prediction log, shared by the monitoring, experiment and retention jobs."""

from pyspark.sql import DataFrame, SparkSession

from gristline.ml.encoding import InputSpec
from gristline.operators.sampling import with_stratified_folds
from gristline.plans.lineage import checkpoint_rows
from gristline.sources.tables import load_table

CHURN_INPUTS = InputSpec(
    numeric=("age", "num_streams"), categorical=("country", "subscriber_type")
)
BASELINE_VERSION = "0.1"


def read_deduplicated_requests(
    spark: SparkSession, tables: str, *columns: str
) -> DataFrame:
    """Read deduplicated requests with `unique_id` and the given columns. Selecting first reduces the shuffle size."""
    return (
        load_table(spark, tables, "prediction_log")
        .select("unique_id", *columns)
        .distinct()
    )


def labelled_requests(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Read deduplicated requests that have a known label, with `unique_id`, `y_true` and the given columns."""
    return read_deduplicated_requests(spark, tables, "y_true", *columns).filter(
        "y_true IN (0, 1)"
    )


def split_requests(
    spark: SparkSession, tables: str, test_fraction: float, folds: int = 1
) -> DataFrame:
    """Return labelled requests with their model inputs, plus `is_test` and `fold` columns stratified by class."""
    requests = checkpoint_rows(labelled_requests(spark, tables, *CHURN_INPUTS.columns))
    return checkpoint_rows(
        with_stratified_folds(requests, "y_true", "unique_id", test_fraction, folds)
    )
