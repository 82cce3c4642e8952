"""Numeric column functions: scoring, tiering, binning and exact rounding."""

import functools
import operator
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, floor, log1p, signum, when

from gristline.functions.literals import ColumnOrName, as_column, literal, quoted

ZERO_TOLERANCE = 1e-12


def signed_log(value: ColumnOrName) -> Column:
    """Return sign(x) * ln(1 + |x|), a log transform that supports zero and negative values."""
    return signum(value) * log1p(F.abs(value))


def weighted_score(weights: Mapping[str, float], intercept: float = 0.0) -> Column:
    """Return the weighted sum of the named columns plus the intercept, or null if any column is null."""
    terms = [
        f"{literal(float(weight))} * {quoted(name)}" for name, weight in weights.items()
    ]
    return expr(" + ".join([literal(float(intercept)), *terms]))


def l1_normalise(columns: Sequence[str]) -> list[Column]:
    """Divide each column by the row's L1 norm over `columns`. All-zero rows stay zero."""
    norm = " + ".join(f"abs(double({quoted(name)}))" for name in columns)
    return [expr(f"IF({norm} = 0, 0D, {quoted(name)} / ({norm}))") for name in columns]


def assign_tier(
    value: ColumnOrName, thresholds: Mapping[str, float], default_tier: str
) -> Column:
    """Return the highest tier whose threshold the value meets, otherwise `default_tier`. Nulls stay null."""
    value = as_column(value)
    tier = when(value.isNotNull(), default_tier)
    for label, threshold in sorted(thresholds.items(), key=operator.itemgetter(1)):
        tier = when(value >= threshold, label).otherwise(tier)
    return tier


def band(
    value: ColumnOrName, inner_edges: Sequence[float], closed: str = "right"
) -> Column:
    """Return the zero-based bin index of a value. Bins are right-closed unless `closed` is 'left'."""
    value = as_column(value)
    compare = {"right": operator.gt, "left": operator.ge}[closed]
    edge_flags = (compare(value, edge).cast("int") for edge in inner_edges)
    return functools.reduce(operator.add, edge_flags, when(value.isNotNull(), 0))


def equal_width_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, bins: int
) -> Column:
    """Return the zero-based index among `bins` equal-width, left-closed bins. The last bin also includes `high`.

    Multiplying before dividing keeps the result exact for integers on a bin edge. If `low` equals `high`,
    all values go to the middle bin.
    """
    value, low, high = (
        as_column(column).cast("double") for column in (value, low, high)
    )
    edge_cases = when(high == low, bins // 2).when(value == high, bins - 1)
    return when(
        value.isNotNull(),
        edge_cases.otherwise(floor(bins * (value - low) / (high - low))),
    ).cast("int")


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two positive integers, rounding half to even without floating-point arithmetic."""
    quotient = call_function("div", numerator, denominator)
    excess = 2 * (numerator % denominator) - denominator
    return quotient + when(excess == 0, quotient % 2).otherwise(
        (excess > 0).cast("int")
    )


def percent_of(count: ColumnOrName, total: ColumnOrName, digits: int = 2) -> Column:
    """Return `count` as a percentage of `total`, rounding the exact fraction half to even."""
    scaled = as_column(count).cast("bigint") * 10 ** (digits + 2)
    return divide_half_even(scaled, as_column(total)) / 10**digits


def zero_if_negligible(probability: Column) -> Column:
    """Set probabilities and densities below `ZERO_TOLERANCE` to 0 to suppress floating-point noise."""
    return when(probability < ZERO_TOLERANCE, 0.0).otherwise(probability)


def is_non_constant(value: ColumnOrName) -> Column:
    """Aggregate function: check for multiple distinct values, avoiding the rounding error of a variance check."""
    return F.min(value) < F.max(value)


def pearson(a: str, b: str) -> Column:
    """Aggregate function: return the Pearson correlation of non-null pairs, or null if either side is constant."""
    a, b = quoted(a), quoted(b)
    paired_a = f"IF({b} IS NULL, NULL, {a})"
    paired_b = f"IF({a} IS NULL, NULL, {b})"
    return expr(f"""
        CASE WHEN min({paired_a}) < max({paired_a}) AND min({paired_b}) < max({paired_b})
        THEN greatest(-1D, least(1D, regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})))) END
    """)
