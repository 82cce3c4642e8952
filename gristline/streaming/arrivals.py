"""Streaming file sources and replay of historical data."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from gristline.sources.delimited import READ_OPTIONS
from gristline.sources.schemas import SCHEMAS
from gristline.sources.storage import count_paths


class Replay(NamedTuple):
    """An input directory to replay and the number of files per micro-batch."""

    inbox: str
    files_per_batch: int


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet or CSV files under `input_dir` using the declared schema of `table`."""
    options = {"recursiveFileLookup": True}
    if file_format == "csv":
        options |= READ_OPTIONS
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return (
        spark.readStream.schema(SCHEMAS[table])
        .format(file_format)
        .options(**options)
        .load(input_dir)
    )


def prepare_replay(df: DataFrame, input_dir: str, num_batches: int = 3) -> Replay:
    """Split a stored table into batches in a new input directory, to backfill a streaming job from history.

    Rows are assigned round-robin, so duplicates and late rows land in different batches, as they do in live traffic.
    """
    batched_df = df.withColumn("delivery", monotonically_increasing_id() % num_batches)
    batched_df.write.partitionBy("delivery").parquet(input_dir)
    num_files = count_paths(df.sparkSession, f"{input_dir}/*/*.parquet")
    return Replay(input_dir, max(1, math.ceil(num_files / num_batches)))
