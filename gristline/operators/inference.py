"""Hypothesis tests and interval estimates for any number of experiments at once.

Spark aggregates the data to counts, means and variances. Tail probabilities are computed from those aggregates only.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    lit,
    percentile,
    posexplode,
    try_divide,
    when,
    xxhash64,
)

from gristline.functions import distributions
from gristline.functions.arrays import from_matrix
from gristline.functions.draws import Seed
from gristline.functions.literals import literal
from gristline.functions.numbers import zero_if_negligible
from gristline.operators.relational import join_null_safe, unpivot_values

# Force the variance of constant values to exactly 0, regardless of rounding error in the partial means.
_VARIANCE_SQL = "IF(min(value) < max(value), var_samp(value), 0D) AS variance"


def _count_trials(df: DataFrame, success_column: str, by: Sequence[str]) -> DataFrame:
    grouped = df.dropna(subset=[success_column]).groupBy(*by)
    return grouped.agg(
        expr("count(*) AS n"), count_if(col(success_column).cast("int") == 1).alias("k")
    )


def _group_moments(
    df: DataFrame, measures: Sequence[str], group: str, by: Sequence[str]
) -> DataFrame:
    values = unpivot_values(df.dropna(subset=[group]), measures, [*by, group])
    moments = map(expr, ("count(*) AS n", "avg(value) AS mean", _VARIANCE_SQL))
    return values.groupBy(*by, "measure", group).agg(*moments)


def _clip_probability(probability: Column) -> Column:
    return when(probability > 1, 1.0).otherwise(probability)


def rate_tests(
    df: DataFrame, success_column: str, rate: float, by: Sequence[str] = ()
) -> DataFrame:
    """Test each group's success rate against `rate` with an exact binomial test and a continuity-corrected z-test."""
    if not 0 < rate < 1:
        raise ValueError("The rate to test against must lie strictly between 0 and 1.")
    expected = f"n * {literal(rate)} AS expected"
    sd = f"sqrt(n * {literal(rate)} * {literal(1 - rate)}) AS sd"
    z = expr("(abs(k - expected) - 0.5) / sd")
    return (
        _count_trials(df, success_column, by)
        .selectExpr("*", expected, sd)
        .select(
            "*",
            zero_if_negligible(distributions.binomial_two_sided("k", "n", rate)).alias(
                "p_exact"
            ),
            zero_if_negligible(distributions.binomial_lower_tail("k", "n", rate)).alias(
                "p_lower"
            ),
            z.alias("z"),
            zero_if_negligible(
                _clip_probability(2 * distributions.normal_upper_tail(z))
            ).alias("p_normal"),
        )
    )


def rate_posterior(
    df: DataFrame,
    success_column: str,
    by: Sequence[str] = (),
    prior: tuple[float, float] = (1, 1),
    level: float = 0.95,
) -> DataFrame:
    """Compute the Beta posterior of each group's success rate, with its mode and equal-tailed credible interval."""
    posterior = _count_trials(df, success_column, by).select(
        *by,
        expr(f"k + {literal(prior[0])} AS alpha"),
        expr(f"n - k + {literal(prior[1])} AS beta"),
    )
    return posterior.select(
        "*",
        expr("try_divide(alpha - 1, alpha + beta - 2) AS posterior_mode"),
        distributions.beta_quantile((1 - level) / 2, "alpha", "beta").alias(
            "lower_bound"
        ),
        distributions.beta_quantile((1 + level) / 2, "alpha", "beta").alias(
            "upper_bound"
        ),
    )


def normal_exceedance(threshold: Column, mean: Column, population_sd: Column) -> Column:
    """Return P(X > threshold) under a fitted normal distribution, or null if the standard deviation is zero."""
    return zero_if_negligible(
        distributions.normal_upper_tail(try_divide(threshold - mean, population_sd))
    )


def bootstrap_means(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
    resamples: int = 500,
    level: float = 0.95,
    seed: Seed = 0,
) -> DataFrame:
    """Compute percentile bootstrap confidence intervals for the mean of each measure in each group.

    A Poisson bootstrap gives each row a Poisson(1) weight, so `n` equal values have a combined Poisson(n)
    weight. Resampling cost therefore scales with the number of distinct values rather than the row count.
    """

    @arrow_udf("array<bigint>")
    def draw_weights(counts: pa.Array, seeds: pa.Array) -> pa.Array:
        pairs = zip(counts.to_pylist(), seeds.to_pylist())
        return from_matrix(
            np.array(
                [
                    np.random.default_rng(s % 2**64).poisson(n, resamples)
                    for n, s in pairs
                ]
            )
        )

    keys = [*by, "measure"]
    counts = (
        unpivot_values(df, measures, by)
        .groupBy(*keys, expr("double(value) AS value"))
        .count()
    )
    estimate_exprs = ("sum(count) AS n", "sum(count * value) / sum(count) AS estimate")
    weights = draw_weights("count", xxhash64(lit(seed), *keys, "value"))
    # Clamping the mean to the range of the values only removes floating-point error.
    mean = "greatest(min(value), least(max(value), sum(times * value) / sum(times))) AS mean"
    bounds = (
        counts.select(*keys, "value", posexplode(weights).alias("resample", "times"))
        .filter("times > 0")
        .groupBy(*keys, "resample")
        .agg(expr(mean))
        .groupBy(*keys)
        .agg(
            percentile("mean", (1 - level) / 2).alias("lower_bound"),
            percentile("mean", (1 + level) / 2).alias("upper_bound"),
        )
    )
    return join_null_safe(
        counts.groupBy(*keys).agg(*map(expr, estimate_exprs)), bounds, keys, "left"
    )


def pairwise_t_tests(
    df: DataFrame, measures: Sequence[str], group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run two-sided Student's ('pooled') and Welch's t-tests on all pairs of groups with at least two values each.

    The self-join uses only per-group summary statistics, never the raw rows.
    """
    keys = [*by, "measure"]
    moments = _group_moments(df, measures, group, by).filter("n >= 2")
    a, b = (
        moments.toDF(*keys, *(f"{name}_{side}" for name in (group, "n", "mean", "var")))
        for side in "ab"
    )
    methods = """
        stack(2,
            'pooled',
            ((n_a - 1) * var_a + (n_b - 1) * var_b) / (n_a + n_b - 2) * (1 / n_a + 1 / n_b),
            double(n_a + n_b - 2),
            'welch',
            var_a / n_a + var_b / n_b,
            try_divide(pow(var_a / n_a + var_b / n_b, 2),
                       pow(var_a / n_a, 2) / (n_a - 1) + pow(var_b / n_b, 2) / (n_b - 1))
        ) AS (method, squared_error, freedom)
    """
    pairs = (
        join_null_safe(a, b, keys)
        .filter(col(f"{group}_a") < col(f"{group}_b"))
        .selectExpr("*", methods)
    )
    results = pairs.select(
        *keys,
        f"{group}_a",
        f"{group}_b",
        "method",
        "n_a",
        "n_b",
        expr("mean_a - mean_b AS mean_difference"),
        expr("try_divide(mean_a - mean_b, sqrt(squared_error)) AS t"),
        expr("IF(squared_error > 0, freedom, NULL) AS df"),
    )
    return results.withColumn(
        "p_value", zero_if_negligible(distributions.t_two_sided("t", "df"))
    )


def anova(
    df: DataFrame, measures: Sequence[str], group: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run a one-way ANOVA per measure. F and p are null with a single group or zero within-group variance."""
    keys = [*by, "measure"]
    moments = _group_moments(df, measures, group, by)
    grand_means = moments.groupBy(*keys).agg(
        expr("sum(n * mean) / sum(n) AS grand_mean")
    )
    ms_between = "try_divide(sum(n * pow(mean - grand_mean, 2)), count(*) - 1)"
    ms_within = "try_divide(sum((n - 1) * variance), sum(n) - count(*))"
    stat_exprs = (
        "sum(n) AS n",
        "int(count(*)) AS n_groups",
        f"try_divide({ms_between}, {ms_within}) AS f_statistic",
    )
    results = (
        join_null_safe(moments, grand_means, keys)
        .groupBy(*keys)
        .agg(*map(expr, stat_exprs))
    )
    p_value = distributions.f_upper_tail(
        "f_statistic", expr("n_groups - 1"), expr("n - n_groups")
    )
    return results.withColumn("p_value", zero_if_negligible(p_value))


def adjust_p_values(
    results: DataFrame, family: Sequence[str] = (), alpha: float = 0.05
) -> DataFrame:
    """Add Bonferroni and Benjamini-Hochberg adjusted p-values and rejection flags, given one `p_value` per test."""
    p = col("p_value")
    family_window = Window.partitionBy(*family)
    ranked = results.withColumns(
        {
            "_scaled": p * count(p).over(family_window),
            "_rank": count(p).over(family_window.orderBy(p)),
        }
    )
    running_min = F.min(expr("try_divide(_scaled, _rank)")).over(
        family_window.orderBy(p.desc_nulls_first())
    )
    adjusted = ranked.withColumns(
        {
            "p_bonferroni": _clip_probability(col("_scaled")),
            "p_fdr": _clip_probability(running_min),
        }
    )
    reject_exprs = (
        f"p_{method} <= {literal(alpha)} AS reject_{method}"
        for method in ("bonferroni", "fdr")
    )
    return adjusted.selectExpr("* EXCEPT (_scaled, _rank)", *reject_exprs)
