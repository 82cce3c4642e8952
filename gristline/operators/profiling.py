"""Data profiling: column statistics, frequencies, summaries, correlations and trends."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lit,
    regr_intercept,
    regr_slope,
    stddev_samp,
    when,
)

from gristline.functions.literals import literal, quoted
from gristline.functions.numbers import pearson, is_non_constant
from gristline.operators.cleaning import deduplicate_column_names
from gristline.operators.ordering import number_rows
from gristline.operators.quantiles import distribution, quartiles
from gristline.operators.relational import join_null_safe, unpivot_values
from gristline.plans.bounds import distinct_levels, literal_table
from gristline.plans.lineage import checkpoint_rows


def profile_columns(df: DataFrame) -> DataFrame:
    """Report each column's data type and exact null, distinct and duplicate counts in a single scan."""
    count_exprs = ["count(*) AS n_rows"]
    stack_rows = []
    for index, (name, data_type) in enumerate(df.dtypes):
        count_exprs += [
            f"count({quoted(name)}) AS filled{index}",
            f"count(DISTINCT {quoted(name)}) AS distinct{index}",
        ]
        stack_rows.append(
            f"{literal(name)}, {literal(data_type)}, filled{index}, distinct{index}"
        )
    stack_sql = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, data_type, n_filled, n_distinct)"
    return (
        df.selectExpr(*count_exprs)
        .selectExpr("n_rows", stack_sql)
        .selectExpr(
            "column_name",
            "data_type",
            "n_rows",
            "n_rows - n_filled AS n_null",
            "try_divide(n_rows - n_filled, n_rows) AS null_fraction",
            "n_distinct",
            "n_filled - n_distinct AS n_repeated",
        )
    )


def value_frequencies(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the count `n` and relative frequency `share` of each non-null value, per group or overall."""
    counts_df = (
        df.dropna(subset=[column]).groupBy(*by, column).agg(expr("count(*) AS n"))
    )
    if not by:
        return counts_df.withColumn(
            "share", col("n") / counts_df.agg(F.sum("n")).scalar()
        )
    totals_df = counts_df.groupBy(*by).agg(expr("sum(n) AS _total"))
    return join_null_safe(counts_df, totals_df, by).selectExpr(
        "* EXCEPT (_total)", "n / _total AS share"
    )


def class_balance(sizes_df: DataFrame, size_col: str) -> DataFrame:
    """Given one row per class, add its share, balanced class weight and class imbalance statistics."""
    n = col(size_col)
    global_window = Window.partitionBy()
    total = F.sum(n).over(global_window)
    min_size = F.min(n).over(global_window)
    max_size = F.max(n).over(global_window)
    return sizes_df.withColumns(
        {
            "n_total": total,
            "share": n / total,
            "class_weight": total / (count(n).over(global_window) * n),
            "min_size": min_size,
            "max_size": max_size,
            "mean_size": avg(n).over(global_window),
            "sd_size": stddev_samp(n).over(global_window),
            "imbalance_ratio": max_size / min_size,
        }
    )


def summarise(distribution_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per group of a `distribution`."""
    return distribution_df.groupBy(*by).agg(
        expr("sum(n) AS n"),
        expr("max(mean) AS mean"),
        expr("sqrt(try_divide(sum(n * pow(value - mean, 2)), sum(n) - 1)) AS sd"),
        expr("double(min(value)) AS minimum"),
        *quartiles(),
        expr("double(max(value)) AS maximum"),
    )


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return summary statistics with one row per group and `measure` that has non-null values."""
    group_cols = [*by, "measure"]
    return summarise(
        distribution(unpivot_values(df, columns, by), "value", group_cols), group_cols
    )


def pivot_table(
    df: DataFrame, index: Sequence[str], pivot_col: str, agg_expr: Column
) -> DataFrame:
    """Pivot to one row per `index` and one column per non-null value of `pivot_col`. Empty cells are null.

    A value that differs from an earlier column's name only in case gets a numeric suffix.
    """
    pivoted_df = (
        df.groupBy(*index)
        .pivot(pivot_col, distinct_levels(df, pivot_col))
        .agg(agg_expr)
    )
    return pivoted_df.toDF(*deduplicate_column_names(pivoted_df.columns))


def crosstab(df: DataFrame, index: Sequence[str], pivot_col: str) -> DataFrame:
    """Build a pivot table of row counts."""
    return pivot_table(df, index, pivot_col, count(lit(1)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's `r` for every ordered pair of columns, over the `n` rows where both are non-null."""
    pairs = list(itertools.combinations_with_replacement(columns, 2))
    stack_args = ", ".join(
        f"{pair_id}, double({quoted(a)}), double({quoted(b)})"
        for pair_id, (a, b) in enumerate(pairs)
    )
    correlations_df = (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .groupBy("pair")
        .agg(expr("regr_count(a, b) AS n"), pearson("a", "b").alias("r"))
    )
    cells = sorted(
        {
            (pair_id, *names)
            for pair_id, (a, b) in enumerate(pairs)
            for names in ((a, b), (b, a))
        }
    )
    matrix_df = literal_table(
        df.sparkSession, cells, "pair int, column_a string, column_b string"
    )
    return matrix_df.join(correlations_df, "pair", "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS n",
        "IF(column_a = column_b, sign(r), r) AS r",
    )


def trend_lines(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Regress `target` on each feature per group by least squares, returning `n`, `slope`, `intercept`, `r`, `r2`."""
    labeled_df = df.dropna(subset=[target]).select(
        *by, col(target).alias("y"), *map(quoted, features)
    )
    points_df = labeled_df.unpivot(
        [*by, "y"], list(map(quoted, features)), "feature", "x"
    )
    fits_df = points_df.groupBy(*by, "feature").agg(
        expr("count(x) AS n"),
        when(is_non_constant("x"), regr_slope("y", "x")).alias("slope"),
        when(is_non_constant("x"), regr_intercept("y", "x")).alias("intercept"),
        pearson("x", "y").alias("r"),
    )
    return fits_df.selectExpr("*", "r * r AS r2")


def rank_by_period_mean(
    df: DataFrame, key: str, period: str, value: str, decimals: int = 6
) -> DataFrame:
    """Return `n_rows` and `mean` for every key and period combination, plus each key's `overall_mean` and `rank`.

    Periods are weighted equally. A key with a missing period has a null overall mean and ranks last.
    """
    means_df = checkpoint_rows(
        df.groupBy(key, period).agg(
            count(value).alias("n_rows"), avg(value).alias("mean")
        )
    )
    periods = distinct_levels(means_df, period)
    overall_df = means_df.groupBy(key).agg(
        expr(f"IF(count(mean) = {len(periods)}, avg(mean), NULL) AS overall_mean")
    )
    ranked_df = number_rows(
        overall_df, [F.round("overall_mean", decimals).desc_nulls_last(), key]
    ).rows
    all_periods = lit(periods).cast(f"array<{dict(means_df.dtypes)[period]}>")
    grid_df = ranked_df.withColumn(period, explode(all_periods)).join(
        means_df, [key, period], "left"
    )
    row_count = expr("coalesce(n_rows, 0) AS n_rows")
    rank = expr("int(position + 1) AS rank")
    return grid_df.select(key, period, row_count, "mean", "overall_mean", rank)
