"""Aggregations for histograms, box plots, violin plots and scatter plots of datasets too large to plot directly."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from gristline.functions.literals import literal, quoted
from gristline.functions.numbers import equal_width_bin, zero_if_negligible
from gristline.operators.quantiles import distribution, quartiles
from gristline.operators.relational import join_null_safe
from gristline.plans.lineage import checkpoint_rows


def _column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    bounds = df.selectExpr(
        *(f"array(min({quoted(name)}), max({quoted(name)}))" for name in columns)
    ).first()
    return {
        name: (float(low or 0), float(high or 0))
        for name, (low, high) in zip(columns, bounds)
    }


def _bin(column: str, low: float, high: float, bins: int) -> Column:
    return equal_width_bin(column, lit(low), lit(high), bins)


def histogram(
    df: DataFrame, column: str, by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Count values in equal-width bins, including empty bins. All groups use the same bin edges."""
    values = df.dropna(subset=[column])
    low, high = _column_ranges(values, [column])[column]
    if low == high:
        low, high = low - 0.5, high + 0.5
    start, span = literal(low), literal(high - low)
    counts = values.groupBy(*by, _bin(column, low, high, bins).alias("bin")).count()
    return (
        counts.groupBy(*by)
        .agg(expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin")
        .selectExpr(
            "* EXCEPT (counts)",
            f"{start} + bin * {span} / {bins} AS lower_edge",
            f"{start} + (bin + 1) * {span} / {bins} AS upper_edge",
            "coalesce(try_element_at(counts, bin), 0) AS n",
        )
    )


def box_plot_summary(
    df: DataFrame, column: str, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles, whiskers within `iqr_multiplier` * IQR of the box, and outlier counts."""
    values = distribution(df, column, by)
    group_quartiles = values.groupBy(*by).agg(*quartiles())
    lower_fence = f"q1 - {literal(iqr_multiplier)} * (q3 - q1)"
    upper_fence = f"q3 + {literal(iqr_multiplier)} * (q3 - q1)"
    return (
        join_null_safe(values, group_quartiles, by)
        .groupBy(*by, "total", "q1", "median", "q3")
        .agg(
            expr(
                f"min(IF(value BETWEEN {lower_fence} AND {upper_fence}, value, NULL)) AS lower_whisker"
            ),
            expr(
                f"max(IF(value BETWEEN {lower_fence} AND {upper_fence}, value, NULL)) AS upper_whisker"
            ),
            expr(f"sum(IF(value < {lower_fence}, n, 0)) AS n_low"),
            expr(f"sum(IF(value > {upper_fence}, n, 0)) AS n_high"),
        )
        .withColumnRenamed("total", "n")
    )


def density_curve(
    df: DataFrame, column: str, by: Sequence[str], points: int = 40
) -> DataFrame:
    """Compute a Gaussian kernel density estimate (Scott's rule) at evenly spaced points over each group's range.

    Kernels are evaluated once per distinct value. Groups with only one distinct value are omitted.
    """
    values = df.dropna(subset=[column]).select(
        *by, col(column).cast("double").alias("value")
    )
    counts = checkpoint_rows(values.groupBy(*by, "value").agg(expr("count(*) AS n")))
    stat_exprs = (
        "sum(n) AS total",
        "sum(n * value) / sum(n) AS mean",
        "min(value) AS low",
        "max(value) AS high",
    )
    with_stats = join_null_safe(
        counts, counts.groupBy(*by).agg(*map(expr, stat_exprs)).filter("low < high"), by
    )
    bandwidths = with_stats.groupBy(*by).agg(
        expr(
            "sqrt(sum(n * pow(value - mean, 2)) / (sum(n) - 1)) * pow(sum(n), -0.2D) AS bandwidth"
        )
    )
    density = expr(
        "sum(n / total * exp(-pow((_at - value) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi())"
    )
    return (
        join_null_safe(with_stats, bandwidths, by)
        .selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .selectExpr("*", f"low + point * (high - low) / {points - 1} AS _at")
        .groupBy(*by, "point", "_at", "bandwidth")
        .agg(zero_if_negligible(density).alias("density"))
        .withColumnRenamed("_at", column)
    )


def pairwise_histogram(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute a 2D histogram with equal-width bins for each pair of columns, omitting empty cells."""
    ranges = _column_ranges(df, columns)
    cell_counts = df.groupBy(
        *by, *(_bin(name, *ranges[name], bins).alias(name) for name in columns)
    ).count()
    pairs = [
        f"{literal(a)}, {literal(b)}, {quoted(a)}, {quoted(b)}"
        for a, b in itertools.combinations(columns, 2)
    ]
    stacked_pairs = expr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (axis_a, axis_b, bin_a, bin_b)"
    )
    return (
        cell_counts.select(*by, stacked_pairs, "count")
        .dropna(subset=["bin_a", "bin_b"])
        .groupBy(*by, "axis_a", "axis_b", "bin_a", "bin_b")
        .agg(expr("sum(count) AS n"))
    )
