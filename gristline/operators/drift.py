"""Measure distribution drift against a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gristline.operators.ordering import with_running_totals
from gristline.operators.relational import unpivot_values, union_all

# Area between two empirical CDFs. Summation by parts avoids having to look up adjacent rows.
_CDF_AREA_SQL = """
    sum(value * (abs((upto - n) / upto_total - try_divide(base_upto - base_n, base_upto_total))
                 - abs(upto / upto_total - try_divide(base_upto, base_upto_total))))
"""


def feature_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), times: str = "1"
) -> DataFrame:
    """Compute additive counts (`n`) per `feature` and non-null `value`, weighted by the SQL expression `times`."""
    values = unpivot_values(
        df.selectExpr("*", f"bigint({times}) AS _times"),
        features,
        [*by, "_times"],
        "feature",
    )
    return values.groupBy(*by, "feature", expr("double(value) AS value")).agg(
        expr("sum(_times) AS n")
    )


def earth_movers_distance(
    counts: DataFrame, baseline: DataFrame, period: str
) -> DataFrame:
    """Compute the exact 1D Wasserstein distance between each period's distribution and the baseline.

    Both inputs come from `feature_counts`, with `counts` grouped by `period`. The result has `n_values`, `mean`,
    `baseline_mean` and `distance` per period and feature; the last two are null if there are no baseline values.
    """
    keys = [period, "feature"]
    baseline_by_period = (
        counts.select(*keys)
        .distinct()
        .join(baseline.withColumnRenamed("n", "base_n"), "feature")
    )
    aligned_counts = (
        union_all([counts, baseline_by_period])
        .groupBy(*keys, "value")
        .agg(
            expr("coalesce(sum(n), 0) AS n"), expr("coalesce(sum(base_n), 0) AS base_n")
        )
    )
    cumulative = with_running_totals(
        aligned_counts, keys, ["value"], {"upto": "n", "base_upto": "base_n"}
    )
    return cumulative.groupBy(*keys).agg(
        expr("sum(n) AS n_values"),
        expr("sum(n * value) / sum(n) AS mean"),
        expr("try_divide(sum(base_n * value), sum(base_n)) AS baseline_mean"),
        expr(f"abs({_CDF_AREA_SQL}) AS distance"),
    )
