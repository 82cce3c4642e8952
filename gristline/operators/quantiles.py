"""Exact and approximate quantiles.

Spark's exact `percentile` holds all distinct values of a group in one task's memory. This module counts each
distinct value first and accumulates the counts across range partitions, so it scales to groups of any size.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gristline.functions.literals import ColumnOrName, as_column
from gristline.operators.ordering import with_running_totals
from gristline.operators.relational import unpivot_values

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def distribution(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count `n`, cumulative count `upto`, group `total` and group `mean` per group and non-null `value`.

    `weight` names an optional column of integer frequency weights.
    """
    values_df = df.select(
        *by, as_column(value).alias("value"), expr(f"bigint({weight or 1}) AS n")
    )
    counts_df = (
        values_df.filter("value IS NOT NULL")
        .groupBy(*by, "value")
        .agg(expr("sum(n) AS n"))
    )
    cumulative_df = with_running_totals(
        counts_df, by, ["value"], {"upto": "n", "mass": expr("double(value) * n")}
    )
    return cumulative_df.select(
        *by,
        "value",
        "n",
        "upto",
        expr("upto_total AS total"),
        expr("mass_total / upto_total AS mean"),
    )


def _position(q: float) -> tuple[str, str]:
    """Build SQL for the integer and fractional parts of q * (total - 1), avoiding floating-point error."""
    numerator, denominator = Fraction(q).limit_denominator(10**6).as_integer_ratio()
    scaled = f"({numerator} * (total - 1))"
    return (
        f"({scaled} div {denominator})",
        f"({scaled} % {denominator} / {denominator})",
    )


def lower_quantile(q: float) -> Column:
    """Aggregate a `distribution` into quantile `q`, taking the lower value when it falls between two."""
    return expr(f"min(IF(upto > {_position(q)[0]}, value, NULL))")


def quantile(q: float) -> Column:
    """Aggregate a `distribution` into the linearly interpolated quantile at position q * (total - 1)."""
    index, fraction = _position(q)
    lower = f"double(min(IF(upto > {index}, value, NULL)))"
    upper = f"double(min(IF(upto > {index} + ceil({fraction}), value, NULL)))"
    return expr(f"{lower} + ({upper} - {lower}) * max({fraction})")


def quartiles() -> list[Column]:
    """Return the aggregate expressions `q1`, `median` and `q3` for a `distribution`."""
    return [quantile(q).alias(name) for name, q in QUARTILES.items()]


def imputation_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the `mean` and exact `median` of each `measure` for imputation. All-null columns are omitted."""
    distribution_df = distribution(unpivot_values(df, columns), "value", ["measure"])
    return distribution_df.groupBy("measure").agg(
        expr("max(mean) AS mean"), quantile(0.5).alias("median")
    )


def quantile_edges(df: DataFrame, column: str, n_bins: int) -> list[float]:
    """Compute the inner edges of equal-frequency bins for `band`. Equal values fall in the same bin.

    No value lies between an interpolated quantile and the preceding value, so that value is used as the edge.
    """
    edges = (
        distribution(df, column)
        .agg(*(lower_quantile(i / n_bins) for i in range(1, n_bins)))
        .first()
    )
    return [edge for edge in edges if edge is not None]


def equal_width_edges(df: DataFrame, column: str, n_bins: int) -> list[float]:
    """Compute the inner edges of equal-width bins for `band`, using exact rational arithmetic."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    if bounds[0] is None:
        return []
    low, high = (Fraction(str(bound)) for bound in bounds)
    return [float(low + (high - low) * Fraction(i, n_bins)) for i in range(1, n_bins)]


def sketch_quartiles(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute count, min, max and approximate quartiles per group and column in one pass, using mergeable sketches."""
    sketch_sql = f"percentile_approx(value, array(0.25, 0.5, 0.75), {round(1 / rank_error)}) AS sketch"
    agg_exprs = (
        "count(*) AS n",
        "min(value) AS minimum",
        "max(value) AS maximum",
        sketch_sql,
    )
    summary_df = (
        unpivot_values(df, columns, by)
        .groupBy(*by, "measure")
        .agg(*map(expr, agg_exprs))
    )
    return summary_df.selectExpr(
        "* EXCEPT (sketch)",
        *(f"sketch[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
    )
