"""Wind speed regression and wind direction classification."""

from pyspark.sql import Column, DataFrame, SparkSession

from gristline.functions.arrays import to_double_array
from gristline.functions.numbers import band, l1_normalise, weighted_score
from gristline.jobs.weather.observations import weather_clean
from gristline.ml.estimators import (
    boosted_classifier,
    boosted_regressor,
    class_label,
    compact_partitions,
    feature_vector,
    fit_until_converged,
    forest_classifier,
    logistic_regression,
    with_prediction,
)
from gristline.ml.moments import solve_least_squares, moments
from gristline.operators.cleaning import training_rows
from gristline.operators.metrics import accuracy, unpivot_predictions, regression_errors
from gristline.operators.sampling import with_holdout
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import run_concurrently
from gristline.reporting import report

TEST_FRACTION = 0.2
SPEED_FEATURES = ("wind_direction", "elevation", "station_pressure")
BASIC_DIRECTION_FEATURES = ("wind_speed", "temp_c")
DIRECTION_FEATURES = (
    *BASIC_DIRECTION_FEATURES,
    "elevation",
    "station_pressure",
    "pressure_tendency",
    "precip",
)
SOUTH_DEGREES = 180
BOOSTING_ROUNDS = 100


def _load_observations(spark: SparkSession, tables: str) -> DataFrame:
    return with_holdout(
        weather_clean(spark, tables).dropna(subset=["elevation"]),
        "obs_id",
        TEST_FRACTION,
    )


def wind_speed_regression(
    spark: SparkSession, tables: str, boosted_depth: int = 3
) -> DataFrame:
    """Predict wind speed for each observation with a linear baseline and gradient-boosted trees."""
    normalised_cols = dict(
        zip((f"{name}_share" for name in SPEED_FEATURES), l1_normalise(SPEED_FEATURES))
    )
    observations = checkpoint_rows(
        _load_observations(spark, tables).select(
            "obs_id", "wind_speed", "is_test", *SPEED_FEATURES
        )
    )
    features_df = observations.withColumns(normalised_cols).select(
        "*", feature_vector(to_double_array(SPEED_FEATURES), len(SPEED_FEATURES))
    )
    train_df = training_rows(features_df)

    def fit_linear_baseline() -> Column:
        stats = moments(
            train_df,
            to_double_array([*normalised_cols, "wind_speed"]),
            len(normalised_cols) + 1,
        )
        coefficients, intercept = solve_least_squares(
            stats, range(len(normalised_cols)), target=len(normalised_cols)
        )
        return weighted_score(dict(zip(normalised_cols, coefficients)), intercept)

    gbt = boosted_regressor(BOOSTING_ROUNDS, boosted_depth, labelCol="wind_speed")
    linear_expr, gbt_model = run_concurrently(
        spark, fit_linear_baseline, lambda: gbt.fit(compact_partitions(train_df))
    )
    scored_df = with_prediction(
        gbt_model,
        features_df.withColumn("linear_prediction", linear_expr),
        "boosted_prediction",
    )
    prediction_cols = ["linear_prediction", "boosted_prediction"]
    predictions_df = checkpoint_rows(
        scored_df.select("obs_id", "wind_speed", "is_test", *prediction_cols)
    )
    test_df = unpivot_predictions(
        predictions_df.filter("is_test"), "wind_speed", prediction_cols
    )
    report(
        "Wind speed errors on the test rows",
        regression_errors(test_df, "wind_speed", "prediction", ["model"]),
    )
    return predictions_df


def wind_direction_classification(
    spark: SparkSession, tables: str, forest_depth: int = 5, boosted_depth: int = 3
) -> DataFrame:
    """Classify wind direction as easterly (0) or westerly (1) with logistic, random forest and boosted-tree models."""
    observations = _load_observations(spark, tables).filter("wind_direction >= 0")
    direction_label = band("wind_direction", [SOUTH_DEGREES], closed="left").alias(
        "half"
    )
    labelled_df = checkpoint_rows(
        observations.select("obs_id", direction_label, "is_test", *DIRECTION_FEATURES)
    )
    basic_features = feature_vector(
        to_double_array(BASIC_DIRECTION_FEATURES), len(BASIC_DIRECTION_FEATURES)
    )
    all_features = feature_vector(
        to_double_array(DIRECTION_FEATURES), len(DIRECTION_FEATURES)
    )
    train_df = training_rows(labelled_df).select("*", class_label("half"))

    logistic_model, forest_model, gbt_model = run_concurrently(
        spark,
        lambda: fit_until_converged(
            logistic_regression(1.0, train_df.count()),
            train_df.select("label", basic_features),
        ),
        lambda: forest_classifier(10, forest_depth).fit(
            train_df.select("label", all_features)
        ),
        lambda: boosted_classifier(BOOSTING_ROUNDS, boosted_depth).fit(
            compact_partitions(train_df).select("label", all_features)
        ),
    )
    scored_df = with_prediction(
        logistic_model, labelled_df.select("*", basic_features), "logistic"
    ).drop("features")
    scored_df = with_prediction(
        gbt_model,
        with_prediction(forest_model, scored_df.select("*", all_features), "forest"),
        "boosted",
    )
    prediction_exprs = (
        f"int({model}) AS {model}_prediction"
        for model in ("logistic", "forest", "boosted")
    )
    predictions_df = checkpoint_rows(
        scored_df.selectExpr("obs_id", "half AS label", "is_test", *prediction_exprs)
    )
    test_df = unpivot_predictions(
        predictions_df.filter("is_test"), "label", predictions_df.columns[3:]
    )
    report(
        "Wind direction accuracy on the test rows",
        accuracy(test_df, "label", "prediction", ["model"]),
    )
    return predictions_df
