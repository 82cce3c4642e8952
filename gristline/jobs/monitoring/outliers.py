"""Outlier detection for requests, using a robust envelope fitted to the baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from gristline.functions.arrays import to_double_array
from gristline.functions.dates import week_start
from gristline.jobs.request_log import (
    BASELINE_VERSION,
    CHURN_INPUTS,
    read_deduplicated_requests,
)
from gristline.ml.envelope import fit_envelope
from gristline.ml.examples import ExampleShards, to_examples
from gristline.operators.quantiles import distribution, quantile
from gristline.plans.lineage import checkpoint_rows
from gristline.reporting import report

INLIER_QUANTILE = 0.99
ALERT_PERCENTS = (5, 10)


def flag_outliers(requests: DataFrame, columns: list[str]) -> DataFrame:
    """Add each row's robust `distance` from the `in_baseline` rows, and an `is_outlier` flag.

    Outliers exceed the 99th percentile of baseline distances. Both values are null if any of `columns` is null.
    """
    with ExampleShards(
        to_examples(
            requests.filter("in_baseline").dropna(subset=columns),
            to_double_array(columns),
        )
    ) as shards:
        envelope = fit_envelope(shards)
    if envelope is None:
        return requests.selectExpr(
            "*", "double(NULL) AS distance", "boolean(NULL) AS is_outlier"
        )
    scored = requests.withColumn("distance", envelope.distance(columns))
    (threshold,) = (
        distribution(scored.filter("in_baseline"), "distance")
        .agg(quantile(INLIER_QUANTILE))
        .first()
    )
    return scored.withColumn("is_outlier", col("distance") > threshold)


def compute_weekly_alerts(flagged: DataFrame) -> DataFrame:
    """Compute the weekly outlier rate and flag each alert threshold it exceeds."""
    weekly_counts = flagged.groupBy(week_start("logged_at").alias("week_start")).agg(
        expr("count(*) AS n_requests"), expr("count_if(is_outlier) AS n_outliers")
    )
    alert_exprs = (
        f"100 * n_outliers > {percent} * n_requests AS over_{percent}_percent"
        for percent in ALERT_PERCENTS
    )
    return weekly_counts.selectExpr(
        "*", "n_outliers / n_requests AS outlier_share", *alert_exprs
    )


def _load_complete_flagged_requests(spark: SparkSession, tables: str) -> DataFrame:
    return load_flagged_requests(spark, tables).dropna(
        subset=list(CHURN_INPUTS.numeric)
    )


def load_flagged_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Load deduplicated requests with their label, `in_baseline`, `distance` and `is_outlier` columns."""
    columns = list(CHURN_INPUTS.numeric)
    requests = read_deduplicated_requests(
        spark, tables, "logged_at", "model_version", "y_true", *columns
    )
    return flag_outliers(
        checkpoint_rows(
            requests.withColumn("in_baseline", col("model_version") == BASELINE_VERSION)
        ),
        columns,
    )


def request_outlier_envelope(spark: SparkSession, tables: str) -> DataFrame:
    """Return each request's outlier flag and robust distance from the baseline, based on age and usage."""
    flagged = _load_complete_flagged_requests(spark, tables)
    report("Outliers per week", compute_weekly_alerts(flagged).orderBy("week_start"))
    return flagged.select("unique_id", "in_baseline", "distance", "is_outlier")


def weekly_outlier_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the weekly outlier rate, with alert flags indicating when the model needs review."""
    return compute_weekly_alerts(_load_complete_flagged_requests(spark, tables))
