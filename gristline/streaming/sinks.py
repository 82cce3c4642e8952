"""Helpers for writing streaming queries to sinks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gristline.plans.lineage import checkpoint_rows
from gristline.sources.commits import Batch

# Streaming state holds every customer and ID seen, so use RocksDB to keep it off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def batch_sink(
    stream_df: DataFrame, handler: Callable[[DataFrame, Batch], None], output_mode: str
) -> DataStreamWriter:
    """Build a `foreachBatch` writer that passes each micro-batch and its identifier to `handler`.

    The last micro-batch may be replayed after a restart. Each one is materialized first, so stateful operators
    run exactly once, whether `handler` reads the batch several times or skips it as a duplicate.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(checkpoint_rows(batch_df), Batch(query_id, batch_id))

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    follow: bool = False,
) -> None:
    """Process all data available since the last checkpoint and stop, or keep running if `follow` is set.

    Uses the RocksDB state store unless the session already configures a provider.
    """
    for key, value in STATE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    trigger = {"processingTime": "10 seconds"} if follow else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
