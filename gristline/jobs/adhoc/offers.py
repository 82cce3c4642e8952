"""Retention offer targeting: a hyperparameter search over a pipeline of user-defined Python steps."""

import functools

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, when

from gristline.functions.draws import uniform
from gristline.jobs.request_log import CHURN_INPUTS, labelled_requests
from gristline.ml.encoding import InputSpec
from gristline.ml.estimators import class_label
from gristline.ml.stages import (
    EstimatorStep,
    Resampled,
    FunctionEvaluator,
    Step,
    TabularEncoder,
)
from gristline.ml.tuning import grid, log_uniform, random_settings, search
from gristline.operators.cleaning import training_rows
from gristline.operators.custom import map_groups, map_rows
from gristline.operators.sampling import with_folds
from gristline.plans.lineage import checkpoint_rows
from gristline.reporting import report
from gristline.sources.tables import load_table

OFFER_COST = 1.0
MARGIN_PER_LIKED_TITLE = 0.4
LIKED_RATING = 4.0
THRESHOLDS = (0.4, 0.65)
FOLDS = 2
OFFER_INPUTS = InputSpec(
    numeric=("age", "log_streams"), categorical=("market", "subscriber_type")
)
_PREPARED_SCHEMA = "unique_id string, y_true int, market string, subscriber_type string, age double, log_streams double"
_CAMPAIGN_SCHEMA = (
    "market string, n_customers bigint, n_offers bigint, n_leavers_reached bigint"
)


def prepare_requests(requests: pd.DataFrame) -> pd.DataFrame:
    """Derive each request's market from its country and log-transform its stream count."""
    return requests[["unique_id", "y_true"]].assign(
        market=requests["country"].fillna("unknown"),
        subscriber_type=requests["subscriber_type"],
        age=requests["age"].astype(float),
        log_streams=np.log1p(requests["num_streams"].astype(float).clip(lower=0)),
    )


def cap_ages(training: DataFrame) -> Step:
    """Fit a step that caps age at three standard deviations above the training mean."""
    max_age = training.selectExpr("avg(age) + 3 * stddev_pop(age)").first()[0]
    return lambda df: df.withColumn(
        "age", when(col("age") > max_age, max_age).otherwise(col("age"))
    )


def thin_out_stayers(training: DataFrame) -> DataFrame:
    """Downsample non-churners in the training set to about half, keeping all churners."""
    return training.where(
        (col("y_true") == 1) | (uniform("unique_id", seed="stayers") < 0.5)
    )


def liked_titles(viewer: pd.DataFrame) -> pd.DataFrame:
    """Count one viewer's ratings at or above `LIKED_RATING`."""
    n_liked = (viewer["rating"].to_numpy() >= LIKED_RATING).sum(keepdims=True)
    return pd.DataFrame(
        {"user_id": viewer["user_id"].to_numpy()[:1], "n_liked": n_liked}
    )


def profit_per_customer(kept_value: float, predictions: DataFrame) -> float:
    """Compute the tuning metric: mean profit per customer when every predicted churner receives an offer."""
    profit = col("prediction") * (col("y_true") * kept_value - OFFER_COST)
    return predictions.agg(avg(profit)).first()[0] or 0.0


def campaign_reach(market: pd.DataFrame) -> pd.DataFrame:
    """Count the customers, offers sent and churners reached in one market."""
    targeted = market[market["prediction"] == 1]
    key = market[["market"]].head(1)
    return key.assign(
        n_customers=len(market),
        n_offers=len(targeted),
        n_leavers_reached=int(targeted["y_true"].sum()),
    )


def add_up_parts(parts: pd.DataFrame) -> pd.DataFrame:
    """Sum a group's partial aggregates, using the first column as the grouping key."""
    return (
        parts
        if len(parts) == 1
        else parts.groupby(parts.columns[0], as_index=False).sum()
    )


def estimate_retained_customer_value(ratings: DataFrame) -> float:
    """Estimate a retained customer's value as the margin per liked title times the mean liked titles per viewer."""
    scores = ratings.select("user_id", "rating")
    like_counts = map_groups(
        scores,
        ["user_id"],
        liked_titles,
        "user_id bigint, n_liked bigint",
        combine=add_up_parts,
    )
    return MARGIN_PER_LIKED_TITLE * (like_counts.agg(avg("n_liked")).first()[0] or 0.0)


def user_defined_steps(spark: SparkSession, tables: str) -> DataFrame:
    """Compute retention campaign profit per market on held-out requests, using the most profitable threshold."""
    retained_value = estimate_retained_customer_value(
        load_table(spark, tables, "ratings")
    )
    prepared = map_rows(
        labelled_requests(spark, tables, *CHURN_INPUTS.columns),
        prepare_requests,
        _PREPARED_SCHEMA,
    )
    df = checkpoint_rows(
        with_folds(prepared, "unique_id", 0.25, FOLDS).select(
            "*", class_label("y_true")
        )
    )
    classifier = LogisticRegression(tol=1e-4)
    stages = [
        EstimatorStep(cap_ages),
        TabularEncoder(OFFER_INPUTS),
        Resampled(thin_out_stayers, classifier),
    ]
    thresholds = grid({classifier.threshold: THRESHOLDS})
    penalties = random_settings(
        {classifier.regParam: lambda rng: log_uniform(rng, 1e-4, 1e-2)}, len(thresholds)
    )
    param_maps = [
        threshold | penalty for threshold, penalty in zip(thresholds, penalties)
    ]
    evaluator = FunctionEvaluator(
        functools.partial(profit_per_customer, retained_value)
    )
    tuning = search(
        training_rows(df), Pipeline(stages=stages), param_maps, evaluator, FOLDS
    )
    report("Profit per customer by setting", tuning.results)

    scored = checkpoint_rows(
        tuning.best_model.transform(df.where("is_test")).select(
            "market", "y_true", "prediction"
        )
    )
    return map_groups(
        scored, ["market"], campaign_reach, _CAMPAIGN_SCHEMA, combine=add_up_parts
    ).withColumns(
        {
            "profit": col("n_leavers_reached") * retained_value
            - col("n_offers") * OFFER_COST,
            "threshold": lit(tuning.best_setting[classifier.threshold]),
            "kept_value": lit(retained_value),
        }
    )
