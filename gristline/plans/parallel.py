"""Parallelism utilities: repartitioning, concurrent jobs and tree reduction."""

import functools
import itertools
import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import RDD, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
FAN_IN = 16


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for a full-table shuffle: one per core, or the session's setting if higher."""
    return max(
        get_parallelism(spark),
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def ensure_parallelism(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition a scanned or checkpointed DataFrame across all cores before expensive per-row work.

    The shuffle is skipped if there are already enough files or partitions. `key` should be nearly unique.
    """
    parallelism = get_parallelism(rows.sparkSession)
    # `DataFrame.inputFiles` would fetch every file name from the JVM, one call at a time.
    num_splits = len(rows._jdf.inputFiles()) or rows.rdd.getNumPartitions()
    return rows.repartition(parallelism, *key) if num_splits < parallelism else rows


def group_round_robin(rows: DataFrame, group_id_col: str) -> GroupedData:
    """Group rows by a column of consecutive `int`s and assign the groups to partitions round-robin.

    Hash partitioning a few expensive groups would leave some tasks with several and others with none.
    """
    return rows.repartitionById(
        get_shuffle_partitions(rows.sparkSession), group_id_col
    ).groupBy(group_id_col)


def map_concurrently(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `work` to independent items in a thread pool, so one Spark job can run while another waits."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def pack_partitions(
    rows: DataFrame, pack: Callable[[Iterator[pa.RecordBatch]], Any]
) -> DataFrame:
    """Apply `pack` to each non-empty partition's batches and pickle the result as one row. See `unpack_partitions`."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty = filter(len, batches)
        if (first := next(non_empty, None)) is not None:
            yield pa.record_batch(
                {
                    "packed": [
                        cloudpickle.dumps(pack(itertools.chain([first], non_empty)))
                    ]
                }
            )

    return rows.mapInArrow(pack_partition, "packed binary")


def unpack_partitions(packed: DataFrame) -> RDD:
    """Deserialise the output of `pack_partitions` into an RDD."""
    return packed.rdd.map(lambda row: pickle.loads(row.packed))


def tree_reduce(
    summaries: RDD,
    merge: Callable[[Result, Result], Result],
    large: bool = False,
    shrink: Callable[[Result], Result] | None = None,
) -> Result | None:
    """Merge partial aggregates with a tree reduction. Return None if there are none.

    Executors merge until at most `FAN_IN` remain, or one if `large`. `shrink` is applied to each before it is collected.
    """

    def merge_partials(partials: Iterable[Result]) -> Iterator[Result]:
        partials = iter(partials)
        if (first := next(partials, None)) is not None:
            yield functools.reduce(merge, partials, first)

    def key_by_target_partition(
        fan_in: int, partition_id: int, partials: Iterable[Result]
    ) -> Iterator[tuple[int, Result]]:
        return ((partition_id // fan_in, partial) for partial in partials)

    merged_rdd = unshuffled_rdd = summaries.mapPartitions(merge_partials)
    num_partitions = merged_rdd.getNumPartitions()
    while num_partitions > (1 if large else FAN_IN):
        # Only the first `num_partitions` partitions receive data, regardless of how many the shuffle has.
        num_partitions = math.ceil(num_partitions / FAN_IN)
        keyed_rdd = merged_rdd.mapPartitionsWithIndex(
            functools.partial(key_by_target_partition, FAN_IN)
        )
        merged_rdd = (
            keyed_rdd.partitionBy(num_partitions, int)
            .values()
            .mapPartitions(merge_partials)
        )
    result = next(
        merge_partials((merged_rdd.map(shrink) if shrink else merged_rdd).collect()),
        None,
    )
    if merged_rdd is not unshuffled_rdd:
        # Over many passes, shuffle files would otherwise accumulate until the next garbage collection.
        merged_rdd.cleanShuffleDependencies()
    return result


def reduce_batches(
    rows: DataFrame,
    summarise: Callable[[pa.RecordBatch], Result],
    merge: Callable = operator.add,
    large: bool = False,
) -> Result | None:
    """Reduce a DataFrame to one aggregate of NumPy arrays in a single pass, or None if it is empty. See `tree_reduce`."""
    partials_df = pack_partitions(
        rows, lambda batches: functools.reduce(merge, map(summarise, batches))
    )
    return tree_reduce(unpack_partitions(partials_df), merge, large)
