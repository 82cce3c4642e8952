"""Churn and usage reports by market, plan, age band and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gristline.functions.dates import weekend_flag
from gristline.functions.numbers import band
from gristline.jobs.churn.table import load_churn_table
from gristline.operators.ordering import with_running_totals
from gristline.operators.profiling import crosstab, describe
from gristline.operators.quantiles import equal_width_edges
from gristline.plans.lineage import checkpoint_rows
from gristline.sources.tables import load_table

AGE_BANDS = 8


def churn_market_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count active and churned customers per market and plan, alongside each market's overall churn rate."""
    customers = load_churn_table(spark, tables).dropna(subset=["country_name"])
    plan_stats = customers.groupBy("country_name", "subscriber_type").agg(
        expr("count(*) AS n"),
        expr("count_if(is_subscriber = 0) AS n_churned"),
        expr("avg(num_streams) AS mean_streams"),
    )
    market_window = "OVER (PARTITION BY country_name)"
    return plan_stats.selectExpr(
        "country_name",
        "subscriber_type",
        "n - n_churned AS n_active",
        "n_churned",
        "100 * n_churned / n AS churn_percent",
        f"100 * sum(n_churned) {market_window} / sum(n) {market_window} AS market_churn_percent",
        f"n / sum(n) {market_window} AS plan_share",
        "mean_streams",
    )


def churn_plan_crosstab(spark: SparkSession, tables: str) -> DataFrame:
    """Count active and churned customers per market, pivoted to one column per plan."""
    customers = load_churn_table(spark, tables).dropna(subset=["country_name"])
    group_cols = ["country_name", "is_subscriber"]
    return crosstab(
        checkpoint_rows(customers.select(*group_cols, "subscriber_type")),
        group_cols,
        "subscriber_type",
    )


def churn_by_age_band(spark: SparkSession, tables: str) -> DataFrame:
    """Compute churn rate and mean usage per market across eight equal-width age bands."""
    valid_customers = load_churn_table(spark, tables).dropna(
        subset=["country_name", "age"]
    )
    customers = checkpoint_rows(
        valid_customers.select("country_name", "age", "is_subscriber", "num_streams")
    )
    age_band = band("age", equal_width_edges(customers, "age", AGE_BANDS)) + 1
    return customers.groupBy("country_name", age_band.alias("age_band")).agg(
        expr("min(age) AS youngest"),
        expr("max(age) AS oldest"),
        expr("count(*) AS n_customers"),
        expr("avg(1 - is_subscriber) AS churn_rate"),
        expr("avg(num_streams) AS mean_streams"),
    )


def churn_group_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute summary statistics of age and play count for active and churned customers in each market."""
    customers = load_churn_table(spark, tables).dropna(subset=["country_name"])
    return describe(
        customers, ["age", "num_streams"], ["country_name", "is_subscriber"]
    )


def daily_stream_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Count daily plays, active customers and cancellations, with weekday features and a running total of plays."""
    events = load_table(spark, tables, "stream_events").dropna(subset=["stream_date"])
    daily_stats = events.groupBy("stream_date").agg(
        expr("weekday(stream_date) AS weekday"),
        weekend_flag("stream_date").alias("is_weekend"),
        expr("count(stream_id) AS n_streams"),
        expr("count(DISTINCT customer_id) AS n_customers"),
        expr("count_if(subscription_stopped = 1) AS n_stopped"),
    )
    running_totals = with_running_totals(
        daily_stats, [], ["stream_date"], {"running_streams": "n_streams"}
    )
    return running_totals.drop("running_streams_total")
