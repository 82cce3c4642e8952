import math

import numpy as np
import pandas as pd
import pytest

from gristline.jobs.washer import features, summaries
from gristline.jobs.washer.sql import MEASURE_SUMMARIES, WASHER_ROLLING_EXTREMES
from gristline.jobs.weather import wind
from gristline.jobs.weather.sql import WEATHER_CLEAN
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def observations(tables):
    return (
        tables.sql(WEATHER_CLEAN)
        .dropna(subset="elevation")
        .set_index("obs_id")
        .sort_index()
    )


@pytest.fixture(scope="module")
def readings(tables):
    return tables.sql("SELECT * FROM washer_readings")


def test_wind_speed_models(tables, observations):
    predictions = (
        tables.run(wind.wind_speed_regression).set_index("obs_id").sort_index()
    )
    assert predictions.wind_speed.equals(observations.wind_speed)
    x = observations[list(wind.SPEED_FEATURES)].to_numpy()
    design = np.column_stack([x / abs(x).sum(axis=1, keepdims=True), np.ones(len(x))])
    coefficients = np.linalg.lstsq(
        design[~predictions.is_test], predictions.wind_speed[~predictions.is_test]
    )[0]
    np.testing.assert_allclose(
        predictions.linear_prediction, design @ coefficients, atol=1e-5
    )

    test_df = predictions[predictions.is_test]
    if len(test_df) >= 500:
        rmse = (
            test_df.filter(like="_prediction")
            .sub(test_df.wind_speed, axis=0)
            .pow(2)
            .mean()
            ** 0.5
        )
        assert rmse.linear_prediction < test_df.wind_speed.std(ddof=0)
        assert rmse.boosted_prediction < 0.85 * test_df.wind_speed.std(ddof=0)


def test_wind_direction_models(tables, observations):
    predictions = (
        tables.run(wind.wind_direction_classification).set_index("obs_id").sort_index()
    )
    assert (
        predictions.label
        == (observations.query("wind_direction >= 0").wind_direction >= 180)
    ).all()
    assert predictions.is_test.mean() == pytest.approx(0.2, abs=0.07)
    test_df = predictions[predictions.is_test]
    assert (
        len(test_df) < 500
        or test_df.filter(like="_prediction").eq(test_df.label, axis=0).mean().min()
        >= 0.7
    )


def test_principal_components_match_numpy(tables):
    min_max = (
        tables.sql(WASHER_ROLLING_EXTREMES)
        .set_index("reading_id")
        .sort_index()[list(features.MIN_MAX_COLUMNS)]
    )
    components = np.linalg.svd(min_max - min_max.mean(), full_matrices=False)[2][:3]
    components *= np.sign(components[range(3), abs(components).argmax(axis=1)])[:, None]
    projected = (
        tables.run(features.washer_principal_components)
        .set_index("reading_id")
        .sort_index()
    )
    np.testing.assert_allclose(projected, min_max @ components.T, atol=1e-6)


def test_describe_matches_sql_and_normal_tail_probability(tables, readings):
    summary = tables.result(summaries.washer_describe)
    assert_same_rows(
        summary.drop_columns("tail_normal"), tables.expected(MEASURE_SUMMARIES)
    )
    for row in summary.to_pylist():
        values = readings[row["measure"]]
        z = (0.9 * values.max() - values.mean()) / values.std(ddof=0)
        assert row["tail_normal"] == pytest.approx(
            math.erfc(z / math.sqrt(2)) / 2, abs=1e-12
        )


def test_approximate_quartiles_are_within_rank_error_bound(tables, readings):
    groups = (
        readings.melt("machine_id", features.MEASURES)
        .dropna()
        .groupby(["machine_id", "variable"])
        .value
    )
    quartiles = tables.run(summaries.approximate_quartiles)
    assert len(quartiles) == len(groups)
    for row in quartiles.itertuples():
        values = groups.get_group((row.machine_id, row.measure))
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, quartile in (
            (0.25, row.q1),
            (0.5, row.median),
            (0.75, row.q3),
        ):
            assert (values < quartile).sum() <= (probability + 0.01) * len(values) + 1
            assert (values <= quartile).sum() >= (probability - 0.01) * len(values) - 1


def test_run_charts_contain_first_hour_and_ten_percent_sample(tables, readings):
    points = tables.run(summaries.voltage_run_sample)
    non_null = readings.dropna(subset="voltage")
    first_hour = non_null[(non_null.ts - readings.ts.min()).between(1, 3_600_000)]
    assert sorted(points[points.chart == "hour"].reading_id) == sorted(
        first_hour.reading_id
    )
    assert (
        abs((points.chart == "overview").sum() - len(non_null) / 10)
        <= 1.5 * math.sqrt(len(non_null)) + 1
    )
    joined = points.merge(readings, on="reading_id")
    assert (joined.read_at == pd.to_datetime(joined.ts, unit="ms")).all()
