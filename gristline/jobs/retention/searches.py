"""Hyperparameter tuning for churn models using cross-validated grid search."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from gristline.jobs.request_log import CHURN_INPUTS, split_requests
from gristline.ml.networks import NetworkSpec
from gristline.ml.studies import (
    Study,
    cross_validation_roles,
    search_results,
    settings_table,
    two_class_scores,
)
from gristline.ml.trees import TreeSpec
from gristline.operators.metrics import roc_auc
from gristline.operators.sampling import with_folds
from gristline.plans.lineage import checkpoint_rows
from gristline.sources.tables import read_table, table_path

TEST_FRACTION = 0.2
BOOSTING_ROUNDS = (10, 20)
BOOSTING_LEARNING_RATES = (0.01, 0.1)
NETWORK_FOLDS = 5
ACTIVATIONS = ("logistic", "tanh", "relu")
HIDDEN_LAYERS = ((10, 10), (50, 50), (100, 100), (50, 50, 50), (100, 100, 100))


def tune_churn_boosting(
    spark: SparkSession, requests: str, folds: int = 3
) -> DataFrame:
    """Tune gradient-boosted trees by cross-validated ROC AUC on labelled requests in CSV or Parquet.

    The best configuration is refitted on the full training set and evaluated on the test set.
    """
    labelled_df = read_table(spark, requests, "labelled_requests").filter(
        "y_true IN (0, 1)"
    )
    deduplicated_df = labelled_df.select(
        "unique_id", "y_true", *CHURN_INPUTS.columns
    ).distinct()
    split_df = checkpoint_rows(
        with_folds(deduplicated_df, "unique_id", TEST_FRACTION, folds)
    )
    study = Study(split_df, CHURN_INPUTS, "y_true", cross_validation_roles(folds))

    param_grid = list(itertools.product(BOOSTING_ROUNDS, BOOSTING_LEARNING_RATES))
    scored_df = study.test(
        [
            TreeSpec("boosted", depth=5, trees=rounds, rate=rate)
            for rounds, rate in param_grid
        ]
    )
    auc_df = roc_auc(
        scored_df, "label", "score", ["task", "setting"], "weight"
    ).withColumnRenamed("roc_auc", "auc")
    params_df = settings_table(
        spark, param_grid, "rounds int, step_size double", n_rows=split_df.count()
    )
    return search_results(params_df, auc_df, "auc", folds).drop("setting")


def churn_boosting_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return cross-validated ROC AUC for four boosted-tree configurations and test AUC for the best one."""
    return tune_churn_boosting(spark, table_path(tables, "prediction_log"))


def churn_network_search(spark: SparkSession, tables: str) -> DataFrame:
    """Return five-fold CV accuracy of MLPs by activation and layer sizes, and test accuracy for the best one."""
    split_df = split_requests(spark, tables, TEST_FRACTION, NETWORK_FOLDS)
    study = Study(
        split_df, CHURN_INPUTS, "y_true", cross_validation_roles(NETWORK_FOLDS)
    )
    specs = [
        NetworkSpec(hidden_layers, outputs=2, activation=activation, l2=1e-5, batch=128)
        for activation, hidden_layers in itertools.product(ACTIVATIONS, HIDDEN_LAYERS)
    ]
    metrics_df = two_class_scores(study.test(specs))
    param_grid = [(spec.activation, ",".join(map(str, spec.hidden))) for spec in specs]
    params_df = settings_table(
        spark,
        param_grid,
        "activation string, hidden_layers string",
        n_rows=split_df.count(),
    )
    return search_results(params_df, metrics_df, "accuracy", NETWORK_FOLDS).drop(
        "setting"
    )
