import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number, spark_partition_id, zeroifnull

from gristline.operators import ordering
from tests.support import get_physical_plan, table, collect_tuples


@pytest.fixture(scope="module")
def skewed():
    """Return a skewed DataFrame with a hot key, a null key, small groups, tied timestamps and null values."""
    rng = random.Random(0)
    groups = ["hot"] * 300 + [None] * 20 + ["a", "b", "b", "c"]
    rows = [
        (key, group, rng.randrange(40), rng.choice([None, None, rng.randrange(99)]))
        for key, group in enumerate(groups)
    ]
    return table("key int, g string, t int, v int", rng.sample(rows, len(rows)))


pytestmark = pytest.mark.usefixtures("uncoalesced")


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    top_df = ordering.top_per_group(skewed, ["g"], [desc("t"), "key"], 2)
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    rank = row_number().over(Window.partitionBy("g").orderBy(desc("t"), "key"))
    assert collect_tuples(top_df) == collect_tuples(
        skewed.withColumn("rank", rank).filter("rank <= 2")
    )


def test_top_per_group_handles_large_limit_and_global_ranking(spark):
    df = spark.range(9000).selectExpr("id % 2 AS g", "id")
    assert collect_tuples(
        ordering.top_per_group(df, ["g"], ["id"], 1001), "id", "rank"
    ) == [(i, i // 2 + 1) for i in range(2002)]
    assert collect_tuples(
        ordering.top_per_group(df, [], [desc("id")], 2), "rank", "id"
    ) == [(1, 8999), (2, 8998)]


def test_latest_per_key_sorts_null_timestamps_last():
    df = table(
        "k int, t int, n int",
        [(1, None, 1), (1, 5, 3), (1, 5, 2), (2, None, 9), (2, None, 8)],
    )
    assert collect_tuples(ordering.latest_per_key(df, ["k"], "t", "n")) == [
        (1, 5, 2),
        (2, None, 8),
    ]


def test_pivots_ranks_into_columns():
    ranked_df = table(
        "k int, rank int, name string", [(1, 1, "a"), (1, 2, "b"), (2, 1, "c")]
    )
    assert collect_tuples(ordering.pivot_ranks(ranked_df, ["k"], "name", 2)) == [
        (1, "a", "b"),
        (2, "c", None),
    ]


def test_number_rows_assigns_consecutive_positions_in_sort_order(skewed):
    numbered_df, n_rows = ordering.number_rows(skewed, ["t", "key"])
    sorted_rows = collect_tuples(skewed, "t", "key")
    assert n_rows == len(sorted_rows)
    assert collect_tuples(numbered_df, "position", "t", "key") == [
        (i, *row) for i, row in enumerate(sorted_rows)
    ]
    assert ordering.number_rows(skewed.limit(0), ["t"]).n_rows == 0


def test_number_rows_distributes_duplicates_across_partitions(spark):
    numbered_df = ordering.number_rows(
        spark.range(0, 4000, 1, 8).selectExpr("id div 4000 AS same"), ["same"]
    ).rows
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 2000
    )
    assert collect_tuples(numbered_df, "position") == list(zip(range(4000)))


@pytest.mark.parametrize("by", [["g"], []])
@pytest.mark.parametrize("bucketed", [False, True])
def test_running_totals_match_window_function(skewed, by, bucketed):
    bucket = expr("t div 7") if bucketed else None
    actual_df = ordering.with_running_totals(
        skewed, by, ["t", "key"], {"sofar": "v"}, bucket
    )
    window = Window.partitionBy(*by)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("v").over(window.orderBy("t", "key"))),
        F.sum("v").over(window),
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


@pytest.mark.parametrize("following", [0, 10, 50])
def test_rolling_min_max_match_window_function(skewed, following):
    window = Window.partitionBy("g").orderBy("t", "key").rowsBetween(0, following)
    expected_df = skewed.select("*", F.min("v").over(window), F.max("v").over(window))
    assert collect_tuples(
        ordering.with_rolling_extremes(skewed, ["v"], ["g"], ["t", "key"], following)
    ) == collect_tuples(expected_df)
