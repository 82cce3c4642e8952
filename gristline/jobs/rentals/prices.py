"""Predict room prices from size, reviews and minimum stay."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gristline.functions.arrays import to_double_array
from gristline.functions.numbers import signed_log, weighted_score
from gristline.jobs.rentals.rooms import ROOM_FEATURES, load_rooms
from gristline.ml.encoding import InputSpec, fit_encoding, polynomial_terms
from gristline.ml.estimators import feature_vector, forest_regressor
from gristline.ml.moments import Moments, compute_f_scores, solve_least_squares, moments
from gristline.ml.networks import NetworkSpec
from gristline.ml.studies import Study, holdout_roles, settings_table
from gristline.operators.cleaning import training_rows
from gristline.operators.metrics import (
    unpivot_predictions,
    median_abs_error,
    regression_errors,
)
from gristline.operators.sampling import with_holdout
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import run_concurrently, map_concurrently
from gristline.reporting import report

RIDGE_PENALTY = 0.1
SELECTED_FEATURES = 10
NUM_HOLDOUTS = 50
RAW_NETWORK_SPECS = {"raw": NetworkSpec((10,), outputs=1, epochs=50)}
SCALED_NETWORK_SPECS = {
    "scaled": NetworkSpec((10,), outputs=1, epochs=50),
    "longer": NetworkSpec((10,), outputs=1, epochs=100),
    "deeper": NetworkSpec((10, 10, 10), outputs=1, epochs=50),
}


class PricedRooms:
    """Rooms that have a price, with mean-imputed features and their polynomial terms."""

    def __init__(self, spark: SparkSession, tables: str):
        rooms = checkpoint_rows(
            load_rooms(spark, tables, "price").select(
                "room_id", "price", *ROOM_FEATURES
            )
        )
        imputer = fit_encoding(rooms, InputSpec(ROOM_FEATURES, standardise=False))
        term_exprs = polynomial_terms(ROOM_FEATURES)
        self.terms = list(term_exprs)
        self.rows = rooms.select("room_id", "price", *imputer.columns()).withColumns(
            term_exprs
        )

    def moments(self, df: DataFrame) -> Moments:
        """Compute the moments of all terms and the price over `df`, with price as the last dimension."""
        return moments(df, to_double_array([*self.terms, "price"]), len(self.terms) + 1)

    def regression(
        self, stats: Moments, terms: Sequence[str], ridge: float = 0.0
    ) -> Column:
        """Fit a linear regression on `terms` and return the predicted price as a column."""
        coefficients, intercept = solve_least_squares(
            stats, map(self.terms.index, terms), len(self.terms), ridge
        )
        return weighted_score(dict(zip(terms, coefficients)), intercept)


def price_model_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Train simple, multiple and quadratic price regressions in one pass and return goodness-of-fit metrics."""
    rooms = PricedRooms(spark, tables)
    stats = rooms.moments(rooms.rows)
    models = {
        "simple": ["accommodates"],
        "multiple": ROOM_FEATURES,
        "quadratic": rooms.terms,
    }
    scored = rooms.rows.withColumns(
        {name: rooms.regression(stats, terms) for name, terms in models.items()}
    )
    predictions = unpivot_predictions(scored, "price", models)
    return (
        literal_table(
            spark,
            [(name, stats.count) for name in models],
            "model string, n_rooms bigint",
        )
        .join(
            regression_errors(predictions, "price", "prediction", ["model"]),
            "model",
            "left",
        )
        .join(
            median_abs_error(predictions, "price", "prediction", ["model"]),
            "model",
            "left",
        )
        .select("model", "n_rooms", "r2", "rmse", "mae", "median_abs_error")
    )


def price_ridge_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each room's price with linear and quadratic ridge regressions trained on 85% of the rooms."""
    rooms = PricedRooms(spark, tables)
    split = with_holdout(rooms.rows, "room_id", 0.15)
    stats = rooms.moments(split.filter("NOT is_test"))
    models = {"linear_prediction": ROOM_FEATURES, "quadratic_prediction": rooms.terms}
    prediction_cols = (
        rooms.regression(stats, terms, RIDGE_PENALTY).alias(name)
        for name, terms in models.items()
    )
    scored = split.select("room_id", "price", "is_test", *prediction_cols)
    test_predictions = unpivot_predictions(scored.filter("is_test"), "price", models)
    report(
        "Ridge regressions on the test rooms",
        regression_errors(test_predictions, "price", "prediction", ["model"]),
    )
    return scored


def price_feature_selection(
    spark: SparkSession, tables: str, forest_depth: int = 5
) -> DataFrame:
    """Select the top ten polynomial features for price by training F-score and evaluate a random forest on them.

    Return each feature's F-score on the full dataset, whether it was selected, and the forest's test R-squared.
    """
    rooms = PricedRooms(spark, tables)
    split = with_holdout(rooms.rows, "room_id", 0.25)
    overall_scores, train_scores = (
        dict(zip(rooms.terms, compute_f_scores(stats)))
        for stats in map_concurrently(
            spark, rooms.moments, [split, split.filter("NOT is_test")]
        )
    )
    selected = sorted(
        rooms.terms, key=lambda term: np.nan_to_num(-train_scores[term], nan=1)
    )[:SELECTED_FEATURES]

    examples = split.select(
        "is_test",
        col("price").alias("label"),
        feature_vector(to_double_array(selected), len(selected)),
    )
    forest = forest_regressor(20, forest_depth, minInstancesPerNode=20).fit(
        training_rows(examples)
    )
    test_r2 = (
        regression_errors(
            forest.transform(examples.filter("is_test")), "label", "prediction"
        )
        .first()
        .r2
    )
    rows = [
        (term, score if np.isfinite(score) else None, term in selected, test_r2)
        for term, score in overall_scores.items()
    ]
    return literal_table(
        spark, rows, "feature string, f_score double, selected boolean, test_r2 double"
    )


def _compute_holdout_errors(
    rooms: DataFrame, specs: Mapping[str, NetworkSpec], standardise: bool
) -> DataFrame:
    """Compute the mean and standard deviation of each network spec's MSE across all holdout splits."""
    roles = holdout_roles("room_id", NUM_HOLDOUTS, test_share=0.3)
    study = Study(
        rooms, InputSpec(ROOM_FEATURES, standardise=standardise), "log_price", roles
    )
    holdout_errors = regression_errors(
        study.test(list(specs.values())),
        "label",
        "score",
        ["task", "setting"],
        "weight",
    )
    summary = holdout_errors.groupBy("setting").agg(
        expr("avg(mse) AS mean_mse"), expr("stddev_pop(mse) AS sd_mse")
    )
    settings = settings_table(
        rooms.sparkSession, zip(specs), "setup string", n_rooms=rooms.count()
    )
    return (
        settings.withColumn("n_repeats", lit(NUM_HOLDOUTS))
        .join(summary, "setting", "left")
        .drop("setting")
    )


def price_network_holdouts(spark: SparkSession, tables: str) -> DataFrame:
    """Compare how feature scaling, epochs and depth affect a small network's log price MSE, over 50 holdouts each."""
    priced_rooms = load_rooms(spark, tables, "price")
    rooms = checkpoint_rows(
        priced_rooms.select(
            "room_id", signed_log("price").alias("log_price"), *ROOM_FEATURES
        )
    )
    raw_errors, scaled_errors = run_concurrently(
        spark,
        lambda: _compute_holdout_errors(rooms, RAW_NETWORK_SPECS, standardise=False),
        lambda: _compute_holdout_errors(rooms, SCALED_NETWORK_SPECS, standardise=True),
    )
    return raw_errors.union(scaled_errors)
