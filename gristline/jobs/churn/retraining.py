"""Monthly retraining: score each month's requests with a model trained on all earlier outcomes."""

import dataclasses
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from gristline.functions.dates import format_year_month
from gristline.jobs.churn.model import load_churn_model, with_churn_probability
from gristline.jobs.request_log import CHURN_INPUTS, read_deduplicated_requests
from gristline.ml.encoding import Encoding, InputSpec, fit_encoding
from gristline.ml.estimators import (
    class_label,
    compact_partitions,
    fit_until_converged,
    logistic_regression,
)
from gristline.operators.cleaning import conform_to_schema
from gristline.operators.metrics import classification_report
from gristline.operators.relational import union_all
from gristline.plans.bounds import collect_bounded, literal_table
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.plans.parallel import map_concurrently
from gristline.reporting import report
from gristline.sources.commits import CommitFolder
from gristline.sources.logs import TrainingRun, log_training_runs
from gristline.sources.models import ModelStore
from gristline.sources.tables import read_table, table_path

MONTHLY_INPUTS = dataclasses.replace(
    CHURN_INPUTS,
    dates=("logged_at",),
    fill="median",
    drop_first=True,
    scale_indicators=True,
)
_SCORED_SCHEMA = """
    unique_id string, log_month string, n_train bigint, filled_age double, filled_streams double, weekday int,
    is_weekend int, probability double, y_true int
"""


def _disable_scaling(encoding: Encoding) -> Encoding:
    return dataclasses.replace(
        encoding, inputs=dataclasses.replace(encoding.inputs, standardise=False)
    )


def _count_prior_outcomes(requests: DataFrame) -> dict[str, tuple[int, int]]:
    """Return cumulative (retained, churned) counts before each month, omitting months where either is zero."""
    counts = requests.groupBy("log_month").agg(
        expr("count_if(y_true = 0)"), expr("count_if(y_true = 1)")
    )
    prior_counts, n_retained, n_churned = {}, 0, 0
    for month, month_retained, month_churned in sorted(
        collect_bounded(counts, "months")
    ):
        if n_retained and n_churned:
            prior_counts[month] = n_retained, n_churned
        n_retained = n_retained + month_retained
        n_churned = n_churned + month_churned
    return prior_counts


def _fit(
    train_df: DataFrame, inputs: InputSpec, n_train: int
) -> tuple[Encoding, PipelineModel]:
    encoding = fit_encoding(train_df, inputs)
    preprocessing = encoding.as_stage()
    examples = preprocessing.transform(compact_partitions(train_df)).select(
        "features", class_label("y_true")
    )
    return encoding, PipelineModel(
        [
            preprocessing,
            fit_until_converged(logistic_regression(1.0, n_train), examples),
        ]
    )


def retrain_monthly(
    spark: SparkSession,
    history: str,
    models: str,
    features: str,
    log: str,
    fill: str = "median",
    keep_first_level: bool = False,
    uncentred: bool = False,
    ddof: int = 0,
) -> DataFrame:
    """Publish a logistic churn model for each month of a prediction log, and score that month with the saved model.

    Each model is versioned by month (e.g. 2019-08) and trained on the outcomes of all earlier months.
    Unscaled features, with named one-hot columns, are stored by month in `features`, and training runs are appended
    to `log`. `fill` selects 'median' or 'mean' imputation, and `ddof=1` scales by the sample standard deviation.
    """
    settings = {
        "fill": fill,
        "drop_first": not keep_first_level,
        "centre": not uncentred,
        "ddof": ddof,
    }
    inputs = dataclasses.replace(MONTHLY_INPUTS, **settings)
    history_df = read_table(spark, history, "labelled_requests").distinct()
    requests = checkpoint_rows(
        history_df.withColumn("log_month", format_year_month("logged_at"))
    )
    prior_counts = _count_prior_outcomes(requests)

    def retrain(month: str) -> tuple[DataFrame, TrainingRun]:
        start_time, (n_retained, n_churned) = time.monotonic(), prior_counts[month]
        train_df = requests.filter(
            col("y_true").isin(0, 1) & (col("log_month") < month)
        )
        encoding, model = _fit(train_df, inputs, n_retained + n_churned)
        ModelStore(spark, models).publish(month, model.save)
        summary = f"{n_retained + n_churned} requests before {month}, {n_churned} churned; gaps filled with {encoding.fills}"
        run = TrainingRun(
            "monthly churn",
            month,
            "log loss",
            "L-BFGS",
            time.monotonic() - start_time,
            summary,
        )

        month_requests = requests.filter(col("log_month") == month)
        unscaled_encoding = _disable_scaling(encoding)
        features_df = month_requests.select("unique_id", *unscaled_encoding.columns())
        CommitFolder(spark, f"{features}/{month}").commit(
            features_df.write.parquet, is_full=True
        )
        feature_cols = zip(
            ("filled_age", "filled_streams", "weekday", "is_weekend"),
            map(unscaled_encoding.number, inputs.numbers),
        )
        scored = with_churn_probability(
            load_churn_model(spark, models, month), month_requests
        )
        return (
            conform_to_schema(
                scored.withColumns(
                    dict(feature_cols, n_train=lit(n_retained + n_churned))
                ),
                _SCORED_SCHEMA,
            ),
            run,
        )

    results = map_concurrently(spark, retrain, prior_counts)
    log_training_runs(spark, log, [run for _, run in results])
    scored = checkpoint_rows(
        union_all(
            [
                literal_table(spark, [], _SCORED_SCHEMA),
                *(scores for scores, _ in results),
            ]
        )
    )
    metrics = classification_report(
        scored, "y_true", expr("int(probability > 0.5)"), ["log_month"], betas=[1]
    )
    report(
        "Monthly models on the known outcomes", metrics.orderBy("log_month", "label")
    )
    return scored.drop("y_true")


def monthly_churn_retraining(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each request's churn probability with a published model trained on the preceding months."""
    work_dir = new_work_dir(spark, "monthly-churn")
    output_paths = (f"{work_dir}/{name}" for name in ("models", "features", "runs"))
    return retrain_monthly(spark, table_path(tables, "prediction_log"), *output_paths)


def churn_design_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build the request design matrix: numeric features scaled by sample standard deviation, and drop-first dummies."""
    inputs = dataclasses.replace(
        MONTHLY_INPUTS, centre=False, ddof=1, scale_indicators=False
    )
    requests = checkpoint_rows(
        read_deduplicated_requests(spark, tables, *inputs.columns)
    )
    return requests.select("unique_id", *fit_encoding(requests, inputs).columns())
