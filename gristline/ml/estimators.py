"""MLlib estimators configured with this library's conventions.

All read a `features` vector and a numeric `label`. Regularization given as `c` is relative to the total loss over
`n_rows` rows on unscaled features, whereas MLlib's is relative to the mean loss on standardised features.
"""

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame

from gristline.functions.arrays import vector_element
from gristline.functions.literals import ColumnOrName, as_column
from gristline.ml import convergence

SEED = 0
# The maximum tree depth that MLlib supports.
MAX_TREE_DEPTH = 30
BOOSTING_BINS = 256
MIN_ROWS_PER_PARTITION = 20_000


def feature_vector(values: ColumnOrName, n_features: int) -> Column:
    """Convert an array to the `features` vector. The size metadata saves MLlib a job to infer it."""
    return array_to_vector(as_column(values)).alias(
        "features", metadata={"ml_attr": {"num_attrs": n_features}}
    )


def class_label(index: ColumnOrName, n_classes: int = 2) -> Column:
    """Convert a class index to `label`. The class count metadata saves a job and allows for classes with no rows."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": max(n_classes, 2)}}
    return as_column(index).cast("double").alias("label", metadata=metadata)


def compact_partitions(train_df: DataFrame) -> DataFrame:
    """Coalesce materialized training data to a partition count that suits its row count.

    Each partition sends a full gradient or histogram in every iteration, regardless of how few rows it holds.
    """
    return train_df.coalesce(1 + train_df.count() // MIN_ROWS_PER_PARTITION)


def fit_until_converged(
    estimator: LogisticRegression | LinearSVC, train_df: DataFrame
) -> Model:
    """Fit a linear model to convergence, logging a warning if it reaches the iteration limit."""
    model = estimator.setMaxIter(convergence.MAX_ITERATIONS).fit(train_df)
    summary = model.summary() if isinstance(estimator, LinearSVC) else model.summary
    if summary.totalIterations >= convergence.MAX_ITERATIONS:
        convergence.warn_not_converged(type(estimator).__name__)
    return model


def logistic_regression(c: float, n_rows: float, **params) -> LogisticRegression:
    """Create a binary or multinomial logistic regression with inverse regularization strength `c`."""
    return LogisticRegression(
        regParam=1 / (c * max(n_rows, 1)), standardization=False, **params
    )


def linear_svm(reg_param: float, **params) -> LinearSVC:
    """Create a binary linear SVM that minimises the mean hinge loss plus `reg_param` * |coefficients|^2 / 2."""
    return LinearSVC(regParam=reg_param, standardization=False, **params)


def decision_tree(
    min_leaf_size: int = 1, depth: int = MAX_TREE_DEPTH, **params
) -> DecisionTreeClassifier:
    """Create a decision tree classifier, limited by default only by leaf size and MLlib's maximum depth."""
    return DecisionTreeClassifier(
        minInstancesPerNode=min_leaf_size, maxDepth=depth, seed=SEED, **params
    )


def forest_classifier(trees: int, depth: int, **params) -> RandomForestClassifier:
    """Create a random forest classifier."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED, **params)


def forest_regressor(trees: int, depth: int, **params) -> RandomForestRegressor:
    """Create a random forest regressor."""
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=SEED, **params)


def boosted_classifier(
    trees: int, depth: int, learning_rate: float = 0.1, **params
) -> GBTClassifier:
    """Create a binary gradient-boosted tree classifier for any number of features."""
    return GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        maxBins=BOOSTING_BINS,
        seed=SEED,
        **params,
    )


def boosted_regressor(
    trees: int, depth: int, learning_rate: float = 0.1, **params
) -> GBTRegressor:
    """Create a gradient-boosted tree regressor for any number of features."""
    return GBTRegressor(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        maxBins=BOOSTING_BINS,
        seed=SEED,
        **params,
    )


def _with_output(
    model: Model, df: DataFrame, selected_param: str, output_col: str
) -> DataFrame:
    output_params = ("predictionCol", "probabilityCol", "rawPredictionCol")
    param_map = {
        model.getParam(param): output_col if param == selected_param else ""
        for param in output_params
        if model.hasParam(param)
    }
    return model.transform(df, param_map)


def with_prediction(
    model: Model, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add only the model's prediction column, so that multiple models can be chained."""
    return _with_output(model, df, "predictionCol", output_col)


def with_probability(
    model: Model, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add only the model's predicted probability of class 1."""
    return _with_output(model, df, "probabilityCol", output_col).withColumn(
        output_col, vector_element(output_col, 1)
    )
