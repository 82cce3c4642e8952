"""Load and latency metrics computed from the prediction service's logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, raise_error

from gristline.functions.dates import (
    parse_duration_seconds,
    epoch_micros,
    parse_timestamp,
)
from gristline.operators.intervals import count_open_intervals_at_ends
from gristline.operators.quantiles import distribution, quantile
from gristline.operators.relational import natural_join
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import run_concurrently
from gristline.sources.delimited import read_csv
from gristline.sources.tables import detect_format, read_table, table_path

LOG_QUOTE = "|"
LOG_COLUMNS = ("unique_id", "logged_at", "model_version", "runtime")
MICROS_PER_DAY = 86_400 * 10**6
# Runtime cap of about 30,000 years: a longer request would have started before any timestamp anyway.
_FAR_FUTURE_SECONDS = 10**12


def _read_service_log(
    spark: SparkSession, log: str, time_format: str | None
) -> DataFrame:
    if detect_format(spark, log) != "csv":
        return read_table(spark, log, "prediction_log").select(*LOG_COLUMNS)
    entries = read_csv(
        spark, log, ", ".join(f"{name} string" for name in LOG_COLUMNS), quote=LOG_QUOTE
    )
    parse_error = raise_error(
        concat_ws(" ", lit("The log holds an unreadable time:"), "logged_at")
    )
    return entries.withColumn(
        "logged_at", coalesce(parse_timestamp("logged_at", time_format), parse_error)
    )


def report_serving_load(
    spark: SparkSession, log: str, time_format: str | None = None
) -> DataFrame:
    """Compute daily request counts, latency and peak concurrency for each model version.

    `log` is a Parquet table or a directory of monthly CSV files with '|' as the quote character and timestamps in
    ISO format or `time_format`. A request is in flight from `logged_at - runtime` to `logged_at`. Requests whose
    runtime does not match hhh:mm:ss are treated as having zero duration and excluded from the latency statistics.
    """
    group_cols = ["day", "model_version"]
    requests = (
        _read_service_log(spark, log, time_format)
        .distinct()
        .select(
            expr("date(logged_at) AS day"),
            "model_version",
            epoch_micros("logged_at").alias("ended"),
            parse_duration_seconds("runtime").alias("seconds"),
        )
    )
    requests = checkpoint_rows(requests)
    runtime_counts = checkpoint_rows(requests.groupBy(*group_cols, "seconds").count())

    def compute_latency_stats() -> DataFrame:
        return (
            distribution(runtime_counts, "seconds", group_cols, "count")
            .groupBy(*group_cols)
            .agg(
                expr("max(mean) AS mean_seconds"),
                quantile(0.5).alias("median_seconds"),
                expr("max(value) AS max_seconds"),
            )
        )

    def compute_peak_concurrency() -> DataFrame:
        start_micros = expr(
            f"ended - least(coalesce(seconds, 0), {_FAR_FUTURE_SECONDS}) * 1000000"
        )
        in_flight = count_open_intervals_at_ends(
            requests.withColumn("began", start_micros),
            "began",
            "ended",
            ["model_version"],
        )
        day = expr(
            f"date_from_unix_date(int((ended - pmod(ended, {MICROS_PER_DAY})) div {MICROS_PER_DAY})) AS day"
        )
        return in_flight.groupBy(day, "model_version").agg(
            expr("max(n_open) AS peak_in_flight")
        )

    totals = expr("sum(count) AS n_requests"), expr(
        "sum(IF(seconds IS NULL, 0, count)) AS n_timed"
    )
    latency_stats, peak_concurrency = run_concurrently(
        spark, compute_latency_stats, compute_peak_concurrency
    )
    return natural_join(
        natural_join(
            runtime_counts.groupBy(*group_cols).agg(*totals), latency_stats, "left"
        ),
        peak_concurrency,
    )


def serving_load_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily request counts, latency and peak concurrency per model version from the prediction log."""
    return report_serving_load(spark, table_path(tables, "prediction_log"))
