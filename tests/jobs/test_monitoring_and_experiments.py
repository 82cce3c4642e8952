import math

import numpy as np
import pandas as pd
import pytest

from gristline.jobs.experiments import markets, sites
from gristline.jobs.experiments.sql import MARKET_T_STATISTICS, SITE_BINOMIAL_TESTS
from gristline.jobs.monitoring import drift, outliers, quality
from gristline.jobs.monitoring.sql import WEEKLY_DRIFT_REPORT
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def requests(tables):
    return tables.sql("SELECT DISTINCT * FROM prediction_log")


@pytest.fixture(scope="module")
def flagged(tables, requests):
    return tables.run(outliers.request_outlier_envelope).merge(requests, on="unique_id")


def test_squared_outlier_distance_is_quadratic_form_centered_on_baseline(
    flagged, requests
):
    assert len(flagged) == len(requests.dropna(subset=["age", "num_streams"]))
    age, streams = flagged.age, flagged.num_streams
    design = np.column_stack(
        [
            age * age,
            2 * age * streams,
            streams * streams,
            age,
            streams,
            np.ones(len(age)),
        ]
    )
    coefficients = np.linalg.lstsq(design, flagged.distance**2)[0]
    np.testing.assert_allclose(design @ coefficients, flagged.distance**2, atol=1e-6)

    baseline = flagged[flagged.in_baseline]
    assert flagged.is_outlier.equals(
        flagged.distance > baseline.distance.quantile(0.99)
    )
    if len(baseline) >= 1000:
        center = np.linalg.solve(
            [coefficients[:2], coefficients[1:3]], -coefficients[3:5] / 2
        )
        q1, q3 = baseline[["age", "num_streams"]].quantile([0.25, 0.75]).to_numpy()
        assert (q1 <= center).all() and (center <= q3).all()
        assert 0.005 <= baseline.is_outlier.mean() <= 0.012
        assert flagged.is_outlier[flagged.num_streams > 200].all()


def test_weekly_alerts_fire_when_outlier_rate_exceeds_thresholds(tables, flagged):
    alerts = tables.run(outliers.weekly_outlier_alerts).sort_values("week_start")
    rates = (
        flagged.groupby(flagged.logged_at.dt.to_period("W"))
        .is_outlier.mean()
        .to_numpy()
    )
    np.testing.assert_allclose(alerts.outlier_share, rates)
    assert list(alerts.over_5_percent) == list(rates > 0.05) and list(
        alerts.over_10_percent
    ) == list(rates > 0.1)


def test_weekly_summary_combines_rates_and_drift_distances(tables, requests, flagged):
    summary = tables.run(drift.weekly_monitoring_summary).sort_values("week_start")
    requests_by_week, flagged_by_week = (
        df.groupby(df.logged_at.dt.to_period("W")) for df in (requests, flagged)
    )
    np.testing.assert_array_equal(summary.n_requests, requests_by_week.size())
    np.testing.assert_allclose(
        summary.churn_share, requests_by_week.y_true.mean().astype(float)
    )
    np.testing.assert_allclose(summary.outlier_share, flagged_by_week.is_outlier.mean())
    distances = tables.sql(WEEKLY_DRIFT_REPORT).pivot(
        index="week_start", columns="feature", values="distance"
    )
    np.testing.assert_allclose(
        summary.filter(like="_distance"),
        distances[["age", "num_streams", "y_true"]],
        atol=1e-9,
    )


def test_resampled_f1_approximates_reweighted_f1(tables, requests):
    labelled = requests.dropna(subset="y_true")
    n = len(labelled)
    recall = (
        (labelled.y_pred == labelled.y_true).groupby(labelled.y_true).mean().to_numpy()
    )
    mixes = tables.run(quality.class_mix_resample)
    assert sorted(mixes.churn_percent) == list(range(33, 94, 5))
    for mix in mixes.itertuples():
        sizes = np.array(
            [
                round(n * (100 - mix.churn_percent) / 100),
                round(n * mix.churn_percent / 100),
            ]
        )
        assert [mix.n_stayed, mix.n_churned] == list(sizes)
        n_correct = sizes * recall
        expected = np.average(
            2 * n_correct / (2 * n_correct + (sizes - n_correct).sum()), weights=sizes
        )
        assert mix.weighted_f1 == pytest.approx(expected, abs=3 / math.sqrt(n))


def test_feature_drift_increases_with_churn_rate(tables):
    drift_stats = (
        tables.run(drift.class_mix_drift)
        .set_index(["feature", "churn_percent"])
        .sort_index()
    )
    outcome = drift_stats.loc["y_true"]
    usage = drift_stats.loc["num_streams"]
    np.testing.assert_allclose(outcome["mean"], outcome.index / 100, atol=0.005)
    np.testing.assert_allclose(
        outcome.distance, abs(outcome["mean"] - outcome.baseline_mean)
    )
    assert usage.distance[93] > usage.distance[33]
    assert drift_stats.loc["is_outlier", "mean"].between(0.001, 0.2).all()


def test_site_tests_match_summed_binomial_probabilities(tables):
    results = tables.result(sites.site_rate_tests)
    assert_same_rows(
        results.drop_columns("p_normal"), tables.expected(SITE_BINOMIAL_TESTS)
    )
    expected = [min(1, math.erfc(z / math.sqrt(2))) for z in results["z"].to_pylist()]
    np.testing.assert_allclose(results["p_normal"], expected, atol=1e-12)


def test_credible_interval_bounds_match_posterior_quantiles(tables):
    for site in tables.run(sites.site_rate_posterior).itertuples():
        trials = site.alpha + site.beta - 1
        for bound, expected_cdf in (
            (site.lower_bound, 0.025),
            (site.upper_bound, 0.975),
        ):
            # For integer parameters, the Beta CDF equals a binomial upper-tail probability.
            log_probabilities = (
                math.lgamma(trials + 1)
                - math.lgamma(k + 1)
                - math.lgamma(trials - k + 1)
                + k * math.log(bound)
                + (trials - k) * math.log1p(-bound)
                for k in range(site.alpha, trials + 1)
            )
            assert sum(map(math.exp, log_probabilities)) == pytest.approx(
                expected_cdf, abs=1e-8
            )
        assert site.posterior_mode == (site.alpha - 1) / (trials - 1)


def test_bootstrap_intervals_approximate_normal_intervals(tables, requests):
    intervals = tables.run(sites.bootstrap_mean_intervals)
    assert len(intervals) == 3 * requests.site_version.nunique()
    for interval in intervals.itertuples():
        values = requests[requests.site_version == interval.site_version][
            interval.measure
        ].dropna()
        assert (interval.n, interval.estimate) == (
            len(values),
            pytest.approx(values.mean()),
        )
        assert (
            values.min() <= interval.lower_bound <= interval.upper_bound <= values.max()
        )
        if len(values) >= 300:
            standard_error = values.std(ddof=0) / math.sqrt(len(values))
            bounds = pd.Series([interval.lower_bound, interval.upper_bound])
            np.testing.assert_allclose(
                (bounds - values.mean()) / standard_error, [-1.96, 1.96], atol=0.75
            )


def test_market_t_tests_match_sql_and_integrated_t_density(tables):
    results = tables.result(markets.pairwise_mean_tests)
    assert_same_rows(
        results.drop_columns("p_value"), tables.expected(MARKET_T_STATISTICS)
    )
    for row in results.to_pandas().dropna().itertuples():
        grid = np.linspace(0, abs(row.t), 200_001)
        peak_density = math.exp(
            math.lgamma((row.df + 1) / 2) - math.lgamma(row.df / 2)
        ) / math.sqrt(row.df * math.pi)
        central_mass = 2 * np.trapezoid(
            peak_density * (1 + grid**2 / row.df) ** (-(row.df + 1) / 2), grid
        )
        assert row.p_value == pytest.approx(1 - central_mass, abs=1e-7)
