"""Streaming ingestion of play log exports.

Events can arrive weeks late and must still be counted, so these streams use no watermark.
"""

from pyspark.sql import DataFrame, SparkSession

from gristline.jobs.churn.table import (
    Accounts,
    build_churn_table,
    aggregate_play_status,
)
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.sources.commits import Batch
from gristline.sources.schemas import SCHEMAS
from gristline.sources.stored import UpsertTable
from gristline.sources.tables import load_table
from gristline.streaming.arrivals import read_file_stream, prepare_replay
from gristline.streaming.sinks import batch_sink, run_stream

CURRENT_SCHEMA = """
    customer_id bigint, country_name string, subscriber_type string, last_date date, is_subscriber int,
    num_streams bigint
"""


def update_churn_table(
    spark: SparkSession,
    customers: str,
    inbox: str,
    target: str,
    checkpoint: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Incrementally update each customer's status and play count as event files arrive, and return the table.

    Streaming state holds one row per customer. Each micro-batch upserts only the affected customers.
    """
    profiles = checkpoint_rows(
        Accounts.read(spark, customers)
        .profiles()
        .select("customer_id", "country_name", "subscriber_type")
    )
    target_table = UpsertTable(spark, target, CURRENT_SCHEMA, ["customer_id"])

    def upsert(updates: DataFrame, batch: Batch) -> None:
        target_table.upsert(build_churn_table(profiles, updates), batch)

    events = read_file_stream(
        spark, inbox, "stream_events", file_format, files_per_batch
    )
    run_stream(
        spark,
        batch_sink(aggregate_play_status(events), upsert, "update"),
        checkpoint,
        follow,
    )
    return target_table.read()


def store_unique_events(
    spark: SparkSession,
    inbox: str,
    target: str,
    checkpoint: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    follow: bool = False,
) -> DataFrame:
    """Deduplicate events from overlapping exports, append them to a Parquet table, and return the table."""
    deduplicated = read_file_stream(
        spark, inbox, "stream_events", file_format, files_per_batch
    ).dropDuplicates(["event_no"])
    run_stream(
        spark,
        deduplicated.writeStream.format("parquet").option("path", target),
        checkpoint,
        follow,
    )
    return spark.read.schema(SCHEMAS["stream_events"]).parquet(target)


def churn_table_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the play log as a stream and return the resulting churn table."""
    work_dir = new_work_dir(spark, "churn-stream")
    inbox, files_per_batch = prepare_replay(
        load_table(spark, tables, "stream_events"), f"{work_dir}/inbox"
    )
    return update_churn_table(
        spark,
        tables,
        inbox,
        f"{work_dir}/target",
        f"{work_dir}/checkpoint",
        files_per_batch=files_per_batch,
    )


def stream_event_dedupe(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the play log as a stream, including duplicates, and return the deduplicated events."""
    work_dir = new_work_dir(spark, "unique-events")
    inbox, files_per_batch = prepare_replay(
        load_table(spark, tables, "stream_events"), f"{work_dir}/inbox"
    )
    return store_unique_events(
        spark,
        inbox,
        f"{work_dir}/target",
        f"{work_dir}/checkpoint",
        files_per_batch=files_per_batch,
    )
