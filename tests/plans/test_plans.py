import operator
import os
from unittest import mock

import pytest
from pyspark import RDD

from gristline.plans import bounds, lineage, parallel
from gristline.plans.joins import join_lookup_with_salting
from gristline.reporting import report
from tests.support import get_physical_plan, count_shuffled_rows, collect_tuples


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    lineage.get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_new_work_dir_returns_unique_paths_under_checkpoint_dir(spark):
    first_dir, second_dir = (lineage.new_work_dir(spark, "trial") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_only_small_tables_are_collected_or_broadcast(spark):
    df = spark.range(10)
    assert len(bounds.collect_bounded(df, "ids", 10)) == 10
    with pytest.raises(bounds.TooManyRowsError, match="at most 9 ids"):
        bounds.collect_bounded(df, "ids", 9)
    assert bounds.hint_broadcast_if_small(df, 9) is df
    assert "BroadcastHashJoin" in get_physical_plan(
        df.hint("merge").join(bounds.broadcast_if_small(df, 10), "id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookup_joins_return_same_rows(spark, monkeypatch, how):
    df = spark.range(200).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 5 THEN id END AS key"
    )
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS answer")
    expected = collect_tuples(df.join(lookup_df, "key", how))
    assert (
        collect_tuples(join_lookup_with_salting(df, lookup_df, "key", "id", how))
        == expected
    )
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", 0)
    salted_df = join_lookup_with_salting(df, lookup_df, "key", "id", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_tuples(salted_df) == expected


def test_tree_reduce_merges_in_stages(spark, monkeypatch):
    monkeypatch.setattr(parallel, "FAN_IN", 2)

    def sum_batch(batch):
        return batch["id"].to_numpy().sum()

    assert parallel.reduce_batches(spark.range(0, 100, 1, 9), sum_batch) == 4950
    assert parallel.reduce_batches(spark.range(0), sum_batch) is None


def test_ensure_parallelism_repartitions_only_inputs_with_too_few_partitions(spark):
    partitioned_df = spark.range(0, 100, 1, 16)
    assert parallel.ensure_parallelism(partitioned_df, "id") is partitioned_df
    assert parallel.ensure_parallelism(
        spark.range(0, 100, 1, 1), "id"
    ).rdd.getNumPartitions() == parallel.get_parallelism(spark)


def test_concurrent_execution_preserves_result_order_and_propagates_errors(spark):
    assert parallel.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        parallel.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_large_report_writes_all_rows_to_parquet(spark, caplog):
    with caplog.at_level("INFO", "gristline"):
        report("Weeks", spark.range(500))
    assert spark.read.parquet(caplog.text.split()[-1]).count() == 500


def test_lookup_join_salts_only_hot_keys(spark, monkeypatch, request, uncoalesced):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", 1000)
    df = spark.range(8000).selectExpr("id", "IF(id < 4000, 0, id % 1000) AS key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS answer")
    joined_rows = []

    def run_join():
        joined_rows.extend(
            join_lookup_with_salting(df, lookup_df, "key", "id")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )

    assert count_shuffled_rows(run_join) < 12_000
    assert len(joined_rows) == 8000 and all(
        row.answer == -row.key for row in joined_rows
    )
    assert len({row.task for row in joined_rows if row.key == 0}) > 1


def test_large_summaries_are_merged_on_the_executors(spark):
    def merge(left, right):
        return left[0] + right[0], os.getpid()

    summaries_rdd = spark.sparkContext.parallelize([(i, None) for i in range(5)], 6)
    total, merge_pid = parallel.tree_reduce(summaries_rdd, merge, large=True)
    assert total == 10 and merge_pid != os.getpid()


@pytest.mark.parametrize("large", [False, True])
def test_tree_reduce_terminates_when_shuffle_returns_more_partitions_than_requested(
    spark, monkeypatch, large
):
    original_partition_by = RDD.partitionBy
    requested_partitions = []

    def fake_partition_by(rdd, num_partitions, partition_func):
        requested_partitions.append(num_partitions)
        assert len(requested_partitions) <= 3
        return original_partition_by(rdd, 5, partition_func)

    monkeypatch.setattr(parallel, "FAN_IN", 2)
    monkeypatch.setattr(RDD, "partitionBy", fake_partition_by)
    assert (
        parallel.tree_reduce(
            spark.sparkContext.parallelize(range(10), 5), operator.add, large
        )
        == 45
    )
    assert requested_partitions == ([3, 2, 1] if large else [3, 2])
