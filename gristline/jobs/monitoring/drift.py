"""Data drift of prediction requests relative to the baseline (first) model version."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gristline.functions.dates import week_start
from gristline.jobs.monitoring.outliers import load_flagged_requests
from gristline.jobs.monitoring.quality import STRESS_CHURN_PERCENTS
from gristline.jobs.request_log import (
    BASELINE_VERSION,
    CHURN_INPUTS,
    read_deduplicated_requests,
)
from gristline.operators.cleaning import conform_to_schema
from gristline.operators.drift import earth_movers_distance, feature_counts
from gristline.operators.sampling import resample_counts
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.sources.commits import Batch
from gristline.sources.schemas import SCHEMAS
from gristline.sources.stored import UpsertTable
from gristline.sources.tables import load_table, read_table, table_path
from gristline.streaming.arrivals import read_file_stream, prepare_replay
from gristline.streaming.sinks import batch_sink, run_stream

MONITORED_INPUTS = CHURN_INPUTS.numeric
_DAILY_COUNTS_SCHEMA = "day date, feature string, value double, n bigint"
_DAILY_DRIFT_SCHEMA = "day date, feature string, n_values bigint, distance double"


def weekly_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute weekly drift from the baseline for each input, the pooled inputs, predictions and labels."""
    features = [*MONITORED_INPUTS, "y_pred", "y_true"]
    requests = read_deduplicated_requests(
        spark, tables, "logged_at", "model_version", *features
    ).withColumns(
        {
            "week_start": week_start("logged_at"),
            "in_baseline": col("model_version") == BASELINE_VERSION,
        }
    )
    per_feature = checkpoint_rows(
        feature_counts(requests, features, ["week_start", "in_baseline"])
    )
    pooled = per_feature.filter(col("feature").isin(*MONITORED_INPUTS)).withColumn(
        "feature", lit("pooled")
    )
    counts = per_feature.union(pooled)
    baseline = (
        counts.filter("in_baseline")
        .groupBy("feature", "value")
        .agg(expr("sum(n) AS n"))
    )
    return earth_movers_distance(counts.drop("in_baseline"), baseline, "week_start")


def weekly_monitoring_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per week with the churn rate, outlier rate, and input and label drift."""
    features = [*MONITORED_INPUTS, "y_true"]
    week = week_start("logged_at").alias("week_start")
    counts = checkpoint_rows(
        load_flagged_requests(spark, tables)
        .groupBy(week, "in_baseline", "is_outlier", *features)
        .count()
    )
    rates = counts.groupBy("week_start").agg(
        expr("sum(count) AS n_requests"),
        expr(
            "sum(count * y_true) / sum(IF(y_true IS NULL, NULL, count)) AS churn_share"
        ),
        expr(
            "sum(count * int(is_outlier)) / sum(IF(is_outlier IS NULL, NULL, count)) AS outlier_share"
        ),
    )
    baseline = feature_counts(counts.filter("in_baseline"), features, times="count")
    drift = earth_movers_distance(
        feature_counts(counts, features, ["week_start"], "count"),
        baseline,
        "week_start",
    )
    distance_cols = (
        expr(f"max(IF(feature = '{name}', distance, NULL)) AS {name}_distance")
        for name in features
    )
    return rates.join(
        drift.groupBy("week_start").agg(*distance_cols), "week_start", "left"
    )


def class_mix_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure drift in the inputs and outlier rate when logged requests are resampled to increasing churn rates.

    Labels arrive weeks later, so this shows whether label shift can be detected from the inputs alone.
    """
    features = [*MONITORED_INPUTS, "y_true", "is_outlier"]
    labelled = load_flagged_requests(spark, tables).filter("y_true IN (0, 1)")
    requests = checkpoint_rows(
        labelled.withColumn("is_outlier", expr("int(is_outlier)"))
        .groupBy(*features)
        .count()
    )
    n_rows = requests.agg(F.sum("count")).first()[0] or 0
    sample_sizes = [
        (churn_percent, label, round(n_rows * class_percent / 100))
        for churn_percent in STRESS_CHURN_PERCENTS
        for label, class_percent in ((0, 100 - churn_percent), (1, churn_percent))
    ]
    quotas = literal_table(
        spark, sample_sizes, "churn_percent int, y_true int, n_draws bigint"
    )
    counts = checkpoint_rows(
        feature_counts(
            resample_counts(requests, "y_true", quotas),
            features,
            ["churn_percent"],
            "count",
        )
    )
    return earth_movers_distance(
        counts, feature_counts(requests, features, times="count"), "churn_percent"
    )


def watch_input_drift(
    spark: SparkSession,
    history: str,
    inbox: str,
    target: str,
    checkpoint: str,
    baseline_version: str = BASELINE_VERSION,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update daily input drift from a stream of requests and return the drift table.

    `history` is the path to the prediction log containing the baseline. The stream counts values per calendar day,
    and each micro-batch recomputes only the affected days, regardless of how late its rows arrive.
    """
    baseline_log = read_table(spark, history, "prediction_log").filter(
        col("model_version") == baseline_version
    )
    baseline = checkpoint_rows(
        feature_counts(
            baseline_log.select("unique_id", *MONITORED_INPUTS).distinct(),
            MONITORED_INPUTS,
        )
    )
    counts_table = UpsertTable(
        spark, f"{target}/counts", _DAILY_COUNTS_SCHEMA, ["day", "feature", "value"]
    )
    drift_table = UpsertTable(
        spark, f"{target}/drift", _DAILY_DRIFT_SCHEMA, ["day", "feature"]
    )

    def upsert_daily_drift(updated_counts: DataFrame, batch: Batch) -> None:
        counts_table.upsert(updated_counts, batch)
        affected_counts = counts_table.read().join(
            updated_counts, ["day", "feature"], "left_semi"
        )
        drift_table.upsert(
            earth_movers_distance(checkpoint_rows(affected_counts), baseline, "day"),
            batch,
        )

    requests = read_file_stream(
        spark, inbox, "requests", file_format, files_per_batch
    ).dropDuplicates(["unique_id"])
    daily_counts = feature_counts(
        requests.withColumn("day", expr("date(logged_at)")), MONITORED_INPUTS, ["day"]
    )
    run_stream(
        spark,
        batch_sink(daily_counts, upsert_daily_drift, "update"),
        checkpoint,
        follow,
    )
    return drift_table.read()


def drift_stream_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the prediction log as a stream and return the daily input drift."""
    work_dir = new_work_dir(spark, "drift-stream")
    history = table_path(tables, "prediction_log")
    requests = conform_to_schema(
        load_table(spark, tables, "prediction_log"), SCHEMAS["requests"]
    )
    inbox, n_files = prepare_replay(requests, f"{work_dir}/inbox")
    return watch_input_drift(
        spark,
        history,
        inbox,
        f"{work_dir}/target",
        f"{work_dir}/checkpoint",
        files_per_batch=n_files,
    )
