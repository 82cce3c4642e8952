"""Append-only logs of model predictions and training runs."""

import time
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, now
from pyspark.sql.streaming import DataStreamWriter

from gristline.functions.dates import format_year_month
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import checkpoint_rows

_TRAINING_RUN_SCHEMA = """
    model string, version string, loss_function string, optimizer string, runtime_seconds double, data_summary string,
    validation_loss double, validation_accuracy double
"""


class TrainingRun(NamedTuple):
    """The log record of a completed training run."""

    model: str
    version: str
    loss_function: str
    optimizer: str
    runtime_seconds: float
    data_summary: str
    validation_loss: float | None = None
    validation_accuracy: float | None = None


def build_log_entries(
    predictions_df: DataFrame, version: str, n_inputs: int
) -> DataFrame:
    """Add log metadata to each prediction: input shape, model version, runtime and month.

    A batch DataFrame is checkpointed here and timed as a whole. Streams get a null runtime, since Spark's progress
    reports already time each micro-batch. The month comes from `logged_at`, set to the current time if the column is missing.
    """
    if "logged_at" not in predictions_df.columns:
        predictions_df = predictions_df.withColumn(
            "logged_at", expr("convert_timezone('UTC', localtimestamp())")
        )
    start_time, runtime_ms = time.monotonic(), None
    if not predictions_df.isStreaming:
        predictions_df = checkpoint_rows(predictions_df)
        runtime_ms = round(1000 * (time.monotonic() - start_time))
    return predictions_df.withColumns(
        {
            "input_shape": lit(f"(1, {n_inputs})"),
            "model_version": lit(version),
            "runtime_ms": lit(runtime_ms).cast("bigint"),
            "log_month": format_year_month("logged_at"),
        }
    )


def append_to_monthly_log(entries_df: DataFrame, log_path: str) -> None:
    """Append entries to a Parquet log partitioned by month."""
    entries_df.write.partitionBy("log_month").mode("append").parquet(log_path)


def monthly_log_sink(entries_df: DataFrame, log_path: str) -> DataStreamWriter:
    """Return a stream writer for the monthly log. Spark's file sink tracks committed batches for exactly-once output."""
    return (
        entries_df.writeStream.format("parquet")
        .partitionBy("log_month")
        .option("path", log_path)
    )


def log_training_runs(
    spark: SparkSession, log_path: str, runs: Iterable[TrainingRun]
) -> None:
    """Append one row per completed training run."""
    literal_table(spark, runs, _TRAINING_RUN_SCHEMA).withColumn(
        "logged_at", now()
    ).coalesce(1).write.parquet(log_path, "append")
