"""Joins and set operations that the DataFrame API does not offer in one call."""

import functools
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from gristline.functions.literals import quoted
from gristline.plans.bounds import broadcast_if_small


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality on the join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    join_condition = expr(
        " AND ".join(
            f"{quoted(name)} <=> {quoted(alias)}" for name, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def natural_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on all columns common to both DataFrames."""
    join_keys = [name for name in left.columns if name in right.columns]
    if not join_keys:
        raise ValueError("The tables have no column in common.")
    return left.join(right, join_keys, how)


def join_aggregate(
    df: DataFrame, facts_df: DataFrame, on: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Join per-key aggregates of `facts_df`. Pre-aggregating reduces each hot key to one row before the join."""
    return df.join(facts_df.groupBy(*on).agg(*agg_exprs), list(on))


def apply_per_distinct_value(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the distinct combinations of `columns` and join the added columns back to `df`.

    This avoids repeating expensive work for duplicate values and gives equal values bit-identical results.
    """
    return join_null_safe(
        df, broadcast_if_small(transform(df.select(*columns).distinct())), columns
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    name_col: str = "measure",
) -> DataFrame:
    """Unpivot `columns` into rows of `by`, the column name and its `value`, dropping null values."""
    return df.unpivot(list(by), list(columns), name_col, "value").filter(
        "value IS NOT NULL"
    )
