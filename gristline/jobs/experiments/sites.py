"""A/B analysis of churn rate by website version."""

from pyspark.sql import DataFrame, SparkSession

from gristline.jobs.request_log import labelled_requests, read_deduplicated_requests
from gristline.operators.inference import bootstrap_means, rate_posterior, rate_tests

LONG_TERM_CHURN_RATE = 0.12
EXPERIMENT_KEYS = ("site_version", "country")


def _load_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    return labelled_requests(spark, tables, *EXPERIMENT_KEYS).dropna(
        subset=EXPERIMENT_KEYS
    )


def site_rate_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Run exact and normal-approximation tests of churn rate per site version and market against the long-term rate."""
    return rate_tests(
        _load_outcomes(spark, tables), "y_true", LONG_TERM_CHURN_RATE, EXPERIMENT_KEYS
    )


def site_rate_posterior(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate churn rate per site version and market, with a 95% credible interval under a uniform prior."""
    return rate_posterior(_load_outcomes(spark, tables), "y_true", EXPERIMENT_KEYS)


def bootstrap_mean_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for each site version's churn rate, mean age and mean usage."""
    measures = ["y_true", "age", "num_streams"]
    requests = read_deduplicated_requests(
        spark, tables, "site_version", *measures
    ).dropna(subset=["site_version"])
    return bootstrap_means(requests, measures, ["site_version"])
