"""Deduplication, top-k, row numbering and running totals for groups of any size.

A plain window sends each group to one task. Top-k avoids that by limiting every input partition first.
Row numbering and running totals range-partition by the sort key, process each range independently, and add
the totals of the preceding ranges as an offset.
"""

import itertools
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from gristline.functions.literals import ColumnOrName, array_literal
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import get_shuffle_partitions

Order = Sequence[ColumnOrName]

# Up to this rank, Spark pushes the limit down to each partition before the window shuffle.
PARTIAL_LIMIT = 1000
MAX_BLOCK_ROWS = 250_000
# `monotonically_increasing_id` stores the row number in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    n_rows: int


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, k: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top `k` rows per group with a 1-based rank. `order_by` should break all ties."""

    def keep_top_k(input_df: DataFrame, partition_cols: Order) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn(rank_col, row_number).filter(f"`{rank_col}` <= {k}")

    if not by:
        df = df.orderBy(*order_by).limit(k)
    elif k > PARTIAL_LIMIT:
        salt = pmod(xxhash64(*df.columns), get_shuffle_partitions(df.sparkSession))
        df = keep_top_k(df, [*by, salt]).drop(rank_col)
    return keep_top_k(df, by)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, tiebreaker: ColumnOrName
) -> DataFrame:
    """Return the latest row for each key. Null timestamps sort last."""
    return first_per_key(df, keys, [desc_nulls_last(time_col), tiebreaker])


def pivot_ranks(
    ranked_df: DataFrame, by: Sequence[str], value: str, k: int
) -> DataFrame:
    """Pivot top-k results to one row per group, with columns `<value>_1` to `<value>_k`. Missing ranks are null."""
    rank_exprs = (
        expr(f"max(IF(rank = {rank}, `{value}`, NULL)) AS `{value}_{rank}`")
        for rank in range(1, k + 1)
    )
    return ranked_df.groupBy(*by).agg(*rank_exprs)


def _partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition by `order_by`, breaking ties by source partition ID to avoid skew from duplicate keys."""
    return (
        df.withColumn("_from", spark_partition_id())
        .repartitionByRange(*order_by, "_from")
        .drop("_from")
    )


def number_rows(
    df: DataFrame, order_by: Order, position_col: str = "position"
) -> NumberedRows:
    """Assign global 0-based row numbers according to `order_by`, using one shuffle."""
    sorted_df = _partition_by_range(df, order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint_rows(
        sorted_df.withColumn("_slot", monotonically_increasing_id())
    )
    partition_id_sql = f"int(shiftright(_slot, {_ROW_BITS}))"
    sizes = dict(indexed_df.groupBy(expr(partition_id_sql)).count().collect())
    offsets = [
        0,
        *itertools.accumulate(
            sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)
        ),
    ]
    row_number = expr(
        f"{array_literal(offsets, 'bigint')}[{partition_id_sql}] + _slot % {2**_ROW_BITS}"
    )
    return NumberedRows(
        indexed_df.withColumn(position_col, row_number).drop("_slot"), offsets[-1]
    )


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, ColumnOrName],
    bucket: Column | None = None,
) -> DataFrame:
    """For each entry in `amounts`, add the inclusive running total `<name>` and the group total `<name>_total`.

    `bucket` optionally defines the ranges and must be non-decreasing along `order_by`. Passing it avoids
    sampling for range boundaries and checkpointing the result.
    """
    if bucket is None:
        ranged_df = checkpoint_rows(
            _partition_by_range(df, [*by, *order_by]).withColumn(
                "_range", spark_partition_id()
            )
        )
    else:
        ranged_df = df.withColumn("_range", bucket)
    # Structs with null fields compare equal, so this join key is null-safe.
    ranged_df = ranged_df.withColumn("_cell", struct(*by, "_range")).drop("_range")

    group_window = Window.partitionBy(*(col("_cell")[name] for name in by))
    preceding_window = group_window.orderBy("_cell._range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    subtotals_df = ranged_df.groupBy("_cell").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets_df = subtotals_df.select(
        "_cell",
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    partial_df = ranged_df.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    totals = {
        name: expr(f"coalesce(`_before_{name}`, 0) + coalesce(`{name}`, 0)")
        for name in amounts
    }
    return (
        partial_df.join(offsets_df, "_cell")
        .withColumns(totals)
        .drop("_cell", *(f"_before_{n}" for n in amounts))
    )


def with_position(
    df: DataFrame, by: Sequence[str], order_by: Order, bucket: Column | None = None
) -> DataFrame:
    """Add each row's 0-based `position` within its group, and the `group_size`."""
    numbered_df = with_running_totals(df, by, order_by, {"position": lit(1)}, bucket)
    return numbered_df.withColumn("position", expr("position - 1")).withColumnRenamed(
        "position_total", "group_size"
    )


def with_rolling_extremes(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    order_by: Order,
    following: int,
) -> DataFrame:
    """Add `min_<column>` and `max_<column>` over the current row and the next `following` rows of its group.

    The sorted rows are split into equal-sized blocks regardless of group. Each block also gets a copy of the
    first rows of the next, so that every window frame is contained in one block.
    """
    numbered_df, n_rows = number_rows(df, [*by, *order_by], "_position")
    target_size = math.ceil(n_rows / (4 * get_shuffle_partitions(df.sparkSession)))
    block_size = max(min(target_size, MAX_BLOCK_ROWS), following, 1)
    block_id = f"_position div {block_size}"
    block_ids = f"IF(_position % {block_size} < {following}, array({block_id}, {block_id} - 1), array({block_id}))"
    window_sql = f"""
        PARTITION BY {", ".join(f"`{name}`" for name in ("_block", *by))}
        ORDER BY _position ROWS BETWEEN CURRENT ROW AND {following} FOLLOWING
    """
    agg_exprs = (
        f"{fn}(`{name}`) OVER ({window_sql}) AS `{fn}_{name}`"
        for name in columns
        for fn in ("min", "max")
    )
    windowed_df = numbered_df.selectExpr(
        "*", f"explode({block_ids}) AS _block"
    ).selectExpr("*", *agg_exprs)
    return windowed_df.filter(f"_block = {block_id}").drop("_block", "_position")
