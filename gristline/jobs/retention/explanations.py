"""Churn model interpretation using decision tree rules and feature importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gristline.jobs.request_log import CHURN_INPUTS, labelled_requests
from gristline.ml.encoding import Encoding, InputSpec, fit_encoding
from gristline.ml.estimators import (
    class_label,
    decision_tree,
    feature_vector,
    forest_classifier,
)
from gristline.ml.explain import TreeRules, feature_importance
from gristline.operators.cleaning import training_rows
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import checkpoint_rows

UNSCALED_INPUTS = InputSpec(
    CHURN_INPUTS.numeric, CHURN_INPUTS.categorical, standardise=False
)


def _encode_requests(spark: SparkSession, tables: str) -> tuple[DataFrame, Encoding]:
    df = training_rows(
        checkpoint_rows(
            labelled_requests(spark, tables, *UNSCALED_INPUTS.columns).drop("unique_id")
        )
    )
    encoding = fit_encoding(df, UNSCALED_INPUTS)
    return (
        df.select(
            feature_vector(encoding.features(), len(encoding.names)),
            class_label("y_true"),
        ),
        encoding,
    )


def churn_tree_rules(
    spark: SparkSession, tables: str, min_leaf: int = 100
) -> DataFrame:
    """Fit a decision tree and return each leaf as a SQL condition with its request and churn counts."""
    train_df, encoding = _encode_requests(spark, tables)
    tree = decision_tree(min_leaf, leafCol="leaf").fit(train_df)
    rules = literal_table(
        spark,
        enumerate(TreeRules.of(spark, tree, encoding).leaf_rules()),
        "leaf int, rule string",
    )
    count_exprs = expr("count(*) AS n_rows"), expr("count_if(label = 1) AS n_churned")
    leaf_counts = (
        tree.transform(train_df).groupBy(expr("int(leaf) AS leaf")).agg(*count_exprs)
    )
    return rules.join(leaf_counts, "leaf").selectExpr(
        "*", "int(2 * n_churned > n_rows) AS prediction"
    )


def churn_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a random forest churn model and return its feature names ranked by importance."""
    train_df, encoding = _encode_requests(spark, tables)
    return feature_importance(
        spark, forest_classifier(trees=100, depth=2).fit(train_df), encoding.names
    )
