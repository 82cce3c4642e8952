"""Batch and streaming churn scoring with a published model, including prediction logging."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gristline.jobs.churn.model import (
    SCORECARD_VERSION,
    load_churn_model,
    publish_scorecard,
    with_churn_probability,
)
from gristline.jobs.request_log import CHURN_INPUTS
from gristline.operators.cleaning import conform_to_schema, require_columns
from gristline.plans.lineage import new_work_dir
from gristline.plans.parallel import run_concurrently
from gristline.sources.logs import (
    append_to_monthly_log,
    build_log_entries,
    monthly_log_sink,
)
from gristline.sources.schemas import SCHEMAS
from gristline.sources.tables import detect_format, load_table, read_table, table_path
from gristline.streaming.arrivals import read_file_stream, prepare_replay
from gristline.streaming.sinks import run_stream

_PREDICTION_LOG_SCHEMA = """
    unique_id string, status string, prediction int, probabilities array<double>, model_version string,
    log_month string
"""


def answer_requests(
    requests: DataFrame, model: PipelineModel, version: str
) -> DataFrame:
    """Score batch or streaming requests into one log entry per id, rejecting requests whose inputs are all null."""
    require_columns(requests, SCHEMAS["requests"])
    deduplicated = conform_to_schema(requests, SCHEMAS["requests"]).dropDuplicates(
        ["unique_id"]
    )
    all_inputs_null = " AND ".join(
        f"{column} IS NULL" for column in CHURN_INPUTS.columns
    )
    predictions = with_churn_probability(model, deduplicated).selectExpr(
        "unique_id",
        "logged_at",
        f"IF({all_inputs_null}, 'rejected', 'scored') AS status",
        f"IF({all_inputs_null}, NULL, int(probability > 0.5)) AS prediction",
        f"IF({all_inputs_null}, NULL, array(1 - probability, probability)) AS probabilities",
    )
    return build_log_entries(predictions, version, len(CHURN_INPUTS.columns))


def read_predictions(spark: SparkSession, log: str) -> DataFrame:
    """Read the scoring results from a prediction log."""
    entries = spark.read.schema(_PREDICTION_LOG_SCHEMA).parquet(log)
    return entries.selectExpr(
        "unique_id",
        "log_month",
        "status",
        "probabilities[1] AS probability",
        "prediction",
        "model_version AS scored_by",
    )


def score_requests(
    spark: SparkSession, models: str, version: str, requests: str, log: str
) -> DataFrame:
    """Score a Parquet or CSV table of requests, append the predictions to the monthly log, and return the log."""
    model = load_churn_model(spark, models, version)
    # Infer the Parquet schema, since an explicit one would silently fill a missing column with nulls.
    is_parquet = detect_format(spark, requests) == "parquet"
    requests_df = (
        spark.read.parquet(requests)
        if is_parquet
        else read_table(spark, requests, "requests")
    )
    append_to_monthly_log(answer_requests(requests_df, model, version), log)
    return read_predictions(spark, log)


def score_request_stream(
    spark: SparkSession,
    models: str,
    version: str,
    inbox: str,
    log: str,
    checkpoint: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Score requests from a file stream and log each exactly once, even across restarts.

    Duplicates can arrive at any time, so request ids are retained indefinitely in Spark's state store.
    """
    model = load_churn_model(spark, models, version)
    request_stream = read_file_stream(
        spark, inbox, "requests", file_format, files_per_batch
    )
    run_stream(
        spark,
        monthly_log_sink(answer_requests(request_stream, model, version), log),
        checkpoint,
        follow,
    )
    return read_predictions(spark, log)


def churn_batch_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the scorecard and rescore the logged requests in a single batch."""
    work_dir = new_work_dir(spark, "batch-scoring")
    publish_scorecard(spark, f"{work_dir}/models")
    requests_path = table_path(tables, "prediction_log")
    return score_requests(
        spark, f"{work_dir}/models", SCORECARD_VERSION, requests_path, f"{work_dir}/log"
    )


def churn_stream_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the scorecard and rescore the logged requests by replaying them as a stream."""
    work_dir = new_work_dir(spark, "stream-scoring")
    models, log, checkpoint = (
        f"{work_dir}/{name}" for name in ("models", "log", "checkpoint")
    )
    requests = conform_to_schema(
        load_table(spark, tables, "prediction_log"), SCHEMAS["requests"]
    )
    (inbox, files_per_batch), _ = run_concurrently(
        spark,
        lambda: prepare_replay(requests, f"{work_dir}/inbox"),
        lambda: publish_scorecard(spark, models),
    )
    return score_request_stream(
        spark,
        models,
        SCORECARD_VERSION,
        inbox,
        log,
        checkpoint,
        files_per_batch=files_per_batch,
    )
