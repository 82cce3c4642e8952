import math

import numpy as np
import pytest

from gristline.operators import charts, drift, profiling, quantiles
from tests.support import table, collect_tuples


def test_describe_matches_numpy_across_partitions(uncoalesced):
    values = np.random.default_rng(0).normal(size=1001).round(2)
    df = table(
        "g string, v double",
        [
            *(("hot", v) for v in values),
            ("one", 5.0),
            ("none", None),
            (None, 1.0),
            (None, 4.0),
        ],
    )
    hot_key_stats, singleton_stats, null_key_stats = collect_tuples(
        profiling.describe(df, ["v"], ["g"]).drop("measure")
    )
    assert hot_key_stats[1:] == pytest.approx(
        (
            1001,
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
    )
    assert singleton_stats == ("one", 1, 5, None, 5, 5, 5, 5, 5)
    assert null_key_stats[4:] == (1, 1.75, 2.5, 3.25, 4)


def test_bin_edges_are_exact():
    prices_df = table("v double", zip([0.1, 0.2, 0.2, 0.3, 0.7, 1.0, None]))
    assert quantiles.quantile_edges(prices_df, "v", 5) == [0.2, 0.2, 0.3, 0.7]
    assert quantiles.equal_width_edges(prices_df, "v", 3) == [0.4, 0.7]
    assert (
        quantiles.quantile_edges(prices_df.limit(0), "v", 5)
        == quantiles.equal_width_edges(prices_df.limit(0), "v", 3)
        == []
    )


def test_medians_interpolate_and_skip_all_null_columns():
    df = table("v int, unused int", [(v, None) for v in (1, 2, 3, 10, None)])
    assert collect_tuples(quantiles.imputation_statistics(df, ["v", "unused"])) == [
        ("v", 4, 2.5)
    ]


def test_column_profile_distinguishes_blank_strings_from_null():
    df = table("`a b` string", zip(["x", "X", "", " ", "x", None]))
    assert collect_tuples(profiling.profile_columns(df)) == [
        ("a b", "string", 6, 1, 1 / 6, 4, 1)
    ]
    assert collect_tuples(profiling.profile_columns(df.limit(0))) == [
        ("a b", "string", 0, 0, None, 0, 0)
    ]


def test_value_frequencies_and_crosstab():
    df = table(
        "g string, v string",
        [("a", "x"), ("a", "x"), ("a", "y"), ("a", None), ("b", "y")],
    )
    assert collect_tuples(profiling.value_frequencies(df, "v")) == [
        ("x", 2, 0.5),
        ("y", 2, 0.5),
    ]
    assert collect_tuples(profiling.value_frequencies(df, "v", ["g"]), "share") == [
        (1 / 3,),
        (2 / 3,),
        (1,),
    ]
    assert collect_tuples(profiling.crosstab(df, ["g"], "v")) == [
        ("a", 2, 1),
        ("b", None, 1),
    ]


def test_constant_columns_have_null_correlation_and_slope():
    df = table(
        "x double, y double, flat double",
        [(1.0, 3.0, 0.1), (2.0, 5.0, 0.1), (4.0, 9.0, 0.1), (None, 0.0, 0.1)] * 7,
    )
    matrix = {
        (a, b): (n, r)
        for a, b, n, r in profiling.correlation_matrix(df, ["x", "y", "flat"]).collect()
    }
    assert matrix["x", "y"] == matrix["y", "x"] == (21, pytest.approx(1))
    assert matrix["flat", "flat"] == matrix["y", "flat"] == (28, None) and matrix[
        "y", "y"
    ] == (28, 1)
    assert collect_tuples(profiling.correlation_matrix(df.limit(0), ["x"])) == [
        ("x", "x", 0, None)
    ]
    constant_fit, linear_fit = collect_tuples(
        profiling.trend_lines(df, ["x", "flat"], "y")
    )
    assert constant_fit == ("flat", 28, None, None, None, None) and linear_fit[
        1:
    ] == pytest.approx((21, 2, 1, 1, 1))


def test_key_with_missing_period_ranks_last():
    df = table(
        "k string, p int, v double",
        [("a", 1, 9.0), ("b", 1, 1.0), ("b", 1, 3.0), ("b", 2, 4.0)],
    )
    expected = [
        ("a", 1, 1, 9, None, 2),
        ("a", 2, 0, None, None, 2),
        ("b", 1, 2, 2, 3, 1),
        ("b", 2, 1, 4, 3, 1),
    ]
    assert collect_tuples(profiling.rank_by_period_mean(df, "k", "p", "v")) == expected


def test_histogram_of_constant_column():
    bins = collect_tuples(
        charts.histogram(table("v int", zip([7, 7, None])), "v", bins=2)
    )
    assert bins == [(0, 6.5, 7, 0), (1, 7, 7.5, 2)]


def test_box_plot_whiskers_include_values_on_iqr_fences():
    df = table(
        "g int, v int", [(1, v) for v in (-3, -2, 4, 5, 6, 7, 8, 14, 15)] + [(2, None)]
    )
    assert collect_tuples(charts.box_plot_summary(df, "v", ["g"])) == [
        (1, 9, 4, 6, 8, -2, 14, 1, 1)
    ]


def test_density_curve_requires_two_distinct_values():
    df = table("g int, v int", [(1, 0), (1, 2), (2, 5), (2, 5)])
    bandwidth = math.sqrt(2) * 2**-0.2
    midpoint = collect_tuples(
        charts.density_curve(df, "v", ["g"], points=3).filter("point = 1")
    )
    assert midpoint == [
        pytest.approx(
            (
                1,
                1,
                1,
                bandwidth,
                math.exp(-0.5 / bandwidth**2) / bandwidth / math.sqrt(2 * math.pi),
            )
        )
    ]


def test_earth_movers_distance_matches_sorted_differences(uncoalesced):
    baseline, drifted = (
        np.random.default_rng(1).normal([0, 1], [1, 2], (400, 2)).round(1).T
    )
    period_rows = [
        *((1, v, 1.0) for v in drifted),
        *((2, v, None) for v in np.tile(baseline, 3)),
    ]
    counts_df = drift.feature_counts(
        table("p int, v double, other double", period_rows), ["v", "other"], ["p"]
    )
    baseline_df = drift.feature_counts(table("v double", zip(baseline)), ["v"])
    distances = collect_tuples(
        drift.earth_movers_distance(counts_df, baseline_df, "p"),
        "p",
        "feature",
        "distance",
    )
    assert distances == [
        (1, "other", None),
        (1, "v", pytest.approx(abs(np.sort(baseline) - np.sort(drifted)).mean())),
        (2, "v", 0),
    ]
