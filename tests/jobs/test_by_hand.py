"""Check jobs on small synthetic datasets against manually calculated results."""

import datetime as dt

import numpy as np
import pytest

from gristline.jobs.churn.quality import subscriber_issues
from gristline.jobs.churn.reports import churn_market_report, churn_plan_crosstab
from gristline.jobs.churn.retraining import monthly_churn_retraining
from gristline.jobs.churn.table import churn_target_append
from gristline.jobs.monitoring.quality import weekly_business_impact
from gristline.jobs.monitoring.serving import report_serving_load
from gristline.jobs.movies.backtest import recommendation_backtest
from gristline.jobs.movies.content import cold_start_recommendations
from gristline.jobs.movies.neighbors import collaborative_recommendations
from gristline.jobs.weather.wind import wind_direction_classification
from tests.support import write_raw_table, collect_tuples, write_files

LONG_AGO, TODAY = 0, 10**8


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


@pytest.fixture
def accounts(tmp_path):
    """Write tables where customer 1 is duplicated and churns later, 2 and 3 stay, 4 has no plan and 5 no streams."""
    profile_columns = dict.fromkeys(
        ("last_name", "first_name", "dob", "city", "gender"), ["x"] * 6
    )
    write_raw_table(
        tmp_path,
        "subscribers",
        row_id=range(6),
        customer_id=[1, 2, 3, 1, 4, 5],
        country_name=["north", "north", "north", "south", "north", None],
        state=["s", None, "s", "s", "s", "s"],
        **profile_columns,
    )
    plans = [None, "plus", "lite", "plus", "Plus", None, "max"]
    write_raw_table(
        tmp_path,
        "invoices",
        invoice_id=range(7),
        customer_id=[1, 1, 1, 2, 3, 4, 5],
        invoice_item=plans,
    )
    write_raw_table(
        tmp_path,
        "stream_events",
        event_no=range(6),
        customer_id=[1, 2, 4, 1, 3, 5],
        stream_id=[7, 7, 7, 7, 7, None],
        stream_date=[dt.date(2019, 1, day) for day in range(1, 7)],
        subscription_stopped=[0, 0, 0, 1, 0, 0],
    )
    return str(tmp_path)


def test_incremental_append_does_not_update_existing_customers(spark, accounts):
    assert collect_tuples(churn_target_append(spark, accounts)) == [
        (1, "north", "plus", 1, 1, 1, False),
        (2, "north", "plus", 1, 1, 1, True),
        (3, "north", "Plus", 1, 1, 2, True),
    ]


def test_invalid_records_are_reported_with_reasons(spark, accounts):
    assert collect_tuples(subscriber_issues(spark, accounts)) == [
        (1, 2, False, "state", True, True),
        (3, 1, True, "", True, True),
        (4, 4, False, "", False, True),
        (5, 5, False, "country_name", True, False),
    ]


def test_churn_reports_distinguish_plans_differing_only_in_case(spark, accounts):
    assert collect_tuples(churn_market_report(spark, accounts)) == approx_rows(
        ("north", "Plus", 1, 0, 0, 100 / 3, 1 / 3, 1),
        ("north", "plus", 1, 1, 50, 100 / 3, 2 / 3, 1.5),
    )
    churn_plan_crosstab(spark, accounts).write.parquet(f"{accounts}/crosstab")
    crosstab_df = spark.read.parquet(f"{accounts}/crosstab")
    assert collect_tuples(crosstab_df, "is_subscriber", "Plus", "plus_2") == [
        (0, None, 1),
        (1, 1, 1),
    ]


def write_rating_tables(data_dir, ratings, genres):
    write_raw_table(
        data_dir,
        "ratings",
        **dict(zip(("user_id", "movie_id", "rating", "rated_at"), zip(*ratings))),
    )
    write_raw_table(
        data_dir,
        "movies",
        movie_id=list(genres),
        title=list(map(str, genres)),
        genres=list(genres.values()),
    )
    return str(data_dir)


def test_neighbor_ratings_are_weighted_by_signed_correlation(spark, tmp_path):
    """User 1 correlates positively with users 2 and 3, negatively with user 4, and rates movie 30 on the last day."""
    history = {
        1: {10: 1, 20: 5},
        2: {10: 2, 20: 4, 30: 3},
        3: {10: 1, 20: 2, 40: 4},
        4: {10: 5, 20: 1, 40: 2},
    }
    ratings = [
        (user, movie, rating, LONG_AGO)
        for user in history
        for movie, rating in history[user].items()
    ]
    data_dir = write_rating_tables(
        tmp_path, [*ratings, (1, 30, 3, TODAY)], {10: "A", 20: "A"}
    )
    assert collect_tuples(
        collaborative_recommendations(spark, data_dir)
    ) == approx_rows(
        (1, 1, 20, "20", 4 + 2 - 1), (1, 2, 30, None, 3), (1, 3, 10, "10", 2 + 1 - 5)
    )
    assert collect_tuples(recommendation_backtest(spark, data_dir)) == approx_rows(
        ("neighbors", 1, 1, 30, 3, True, 0.5),
        ("neighbors", 1, 2, 40, (4 - 2) / 2, False, 0.5),
    )


def test_cold_start_falls_back_to_top_rated_movies(spark, tmp_path):
    ratings = [(user, 10, 4, LONG_AGO) for user in range(100, 201)]
    ratings += [
        (1, 20, 3, LONG_AGO),
        (1, 30, 1, LONG_AGO),
        (1, 10, 5, TODAY),
        (2, 30, 5, TODAY),
    ]
    data_dir = write_rating_tables(tmp_path, ratings, {10: "A|B", 20: "A", 30: "B"})
    assert collect_tuples(cold_start_recommendations(spark, data_dir)) == approx_rows(
        (1, 1, "personal", 10, 1),
        (1, 2, "personal", 20, 0.75),
        (1, 3, "personal", 30, 0.25),
        (2, 1, "popular", 10, 4),
    )


def test_weekly_impact_reports_model_metrics_and_churn_rate(spark, tmp_path):
    write_raw_table(
        tmp_path,
        "prediction_log",
        unique_id=list("aabcdef"),
        logged_at=[dt.datetime(2019, 7, day) for day in (1, 1, 7, 8, 9, 15, 15)],
        site_version=["a", "a", "b", "a", "a", None, "c"],
        y_true=[1, 1, 0, 0, 0, 1, None],
        y_pred=[1, 1, 1, 0, 0, 0, 0],
    )
    weekly_rows = [
        (week.day, *rest)
        for week, *rest in collect_tuples(weekly_business_impact(spark, str(tmp_path)))
    ]
    assert weekly_rows == approx_rows(
        (1, 2, 0.5, 0.5, 1 / 3, "a", True, -1),
        (8, 2, 0, 1, 1, "a", False, -1),
        (15, 1, 1, 0, 0, None, True, None),
    )


def test_serving_load_counts_concurrent_requests_across_month_boundary(spark, tmp_path):
    header = "Unique Id,Logged At,y_proba,Model Version,Runtime\n"
    july = (
        "a,2019-07-31 23:59:59.5,|[0.5, 0.5]|,1.0,000:00:01\n" * 2
        + "b,2019-07-31 12:00:00,,1.0,0:00:09\n"
    )
    august = "c,2019-08-01 00:00:01.5,,1.0,000:00:02\nd,2019-08-01 00:00:05.6,,1.0,000:00:06\ne,2019-08-01,,1,\n"
    log_dir = write_files(
        tmp_path, {"2019-07.csv": header + july, "2019-08.csv": header + august}
    )
    assert collect_tuples(report_serving_load(spark, log_dir)) == [
        (dt.date(2019, 7, 31), "1.0", 2, 1, 1, 1, 1, 2),
        (dt.date(2019, 8, 1), "1", 1, 0, None, None, None, 1),
        (dt.date(2019, 8, 1), "1.0", 2, 2, 4, 4, 6, 2),
    ]


def test_monthly_scoring_is_skipped_until_both_classes_are_present(spark, tmp_path):
    months = [dt.datetime(2019, month, 1) for month in (7, 8, 9)]
    write_raw_table(
        tmp_path,
        "prediction_log",
        unique_id=list("abc"),
        logged_at=months,
        y_true=[0, 0, 1],
    )
    assert monthly_churn_retraining(spark, str(tmp_path)).isEmpty()


def test_boosting_learns_threshold_for_minority_class(spark, tmp_path):
    rng, n_rows = np.random.default_rng(0), 5000
    feature_names = ("wind_speed", "station_pressure", "precip", "humidity", "temp_c")
    readings = {name: rng.integers(1, 101, n_rows) for name in feature_names}
    readings["wind_direction"] = np.where(readings["wind_speed"] > 96, 270, 90)
    numeric_columns = {
        "elevation": rng.random(n_rows),
        "pressure_tendency": rng.integers(0, 9, n_rows).tolist(),
    }
    string_columns = {name: list(map(str, values)) for name, values in readings.items()}
    write_raw_table(
        tmp_path,
        "weather_hourly",
        obs_id=range(n_rows),
        **numeric_columns,
        **string_columns,
    )
    test_df = wind_direction_classification(
        spark, str(tmp_path), boosted_depth=1
    ).filter("is_test")
    assert collect_tuples(test_df.select("label", "boosted_prediction").distinct()) == [
        (0, 0),
        (1, 1),
    ]
