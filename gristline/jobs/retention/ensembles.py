"""Learning curves and bagging experiments for churn ensemble models."""

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gristline.jobs.request_log import CHURN_INPUTS, labelled_requests, split_requests
from gristline.ml.bagging import Bags
from gristline.ml.encoding import fit_encoding
from gristline.ml.examples import score_all_models, to_examples, score_by_setting
from gristline.ml.fitting import fit_models
from gristline.ml.linear import GaussianKernel, LinearSpec
from gristline.ml.studies import Study, learning_curve_roles, two_class_scores
from gristline.ml.trees import TreeSpec
from gristline.ml.voting import neighbor_votes
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import run_concurrently

TEST_FRACTION = 0.2
NUM_SPLITS = 5
TRAIN_PERCENTS = (10, 28, 46, 64, 82, 100)
CURVE_MODELS = {
    "logistic": LinearSpec("logistic"),
    "forest": TreeSpec("forest", depth=2, trees=100),
    "boosted": TreeSpec("boosted", depth=2, trees=100, rate=0.01),
    "adaptive": TreeSpec("adaptive", depth=1, trees=200, rate=0.01),
}
ENSEMBLE_SIZE = 10
NUM_NEIGHBORS = 5


def ensemble_learning_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute train and test accuracy for a logistic baseline and three tree ensembles at six training set sizes."""
    requests = checkpoint_rows(labelled_requests(spark, tables, *CHURN_INPUTS.columns))
    roles = learning_curve_roles(
        "unique_id",
        NUM_SPLITS,
        TEST_FRACTION,
        [percent / 100 for percent in TRAIN_PERCENTS],
    )
    study = Study(requests, CHURN_INPUTS, "y_true", roles)
    examples = study.training.selectExpr("*", "true AS is_train").union(
        study.held_out.selectExpr("*", "false")
    )
    scored_df = score_by_setting(examples, study.fit(list(CURVE_MODELS.values())))
    curves = (
        two_class_scores(scored_df, by=["is_train"])
        .groupBy("setting", expr(f"task % {len(TRAIN_PERCENTS)} AS step"))
        .agg(
            expr("avg(accuracy) FILTER (WHERE is_train) AS train_mean"),
            expr("stddev_pop(accuracy) FILTER (WHERE is_train) AS train_sd"),
            expr("avg(accuracy) FILTER (WHERE NOT is_train) AS test_mean"),
            expr("stddev_pop(accuracy) FILTER (WHERE NOT is_train) AS test_sd"),
        )
    )
    n_rows = requests.count()
    grid = itertools.product(enumerate(CURVE_MODELS), enumerate(TRAIN_PERCENTS))
    grid_rows = [(*model, *size, n_rows) for model, size in grid]
    grid_df = literal_table(
        spark,
        grid_rows,
        "setting int, model string, step int, train_percent int, n_rows bigint",
    )
    return grid_df.join(curves, ["setting", "step"], "left").drop("setting", "step")


def _compute_knn_probabilities(query_df: DataFrame, train_df: DataFrame) -> DataFrame:
    votes = neighbor_votes(query_df, train_df, "draw_no", [NUM_NEIGHBORS], ["task"])
    return checkpoint_rows(
        votes.selectExpr(
            "task", "features", "size(array_remove(votes, 0)) / size(votes) AS share"
        )
    )


def bagged_classifiers(spark: SparkSession, tables: str) -> DataFrame:
    """Score each test request for churn with bagged k-NN, decision tree and Gaussian-kernel SVM classifiers."""
    requests = split_requests(spark, tables, TEST_FRACTION)
    encoding = fit_encoding(requests.filter("NOT is_test"), CHURN_INPUTS)
    encoded_df = requests.select(
        "unique_id", "y_true", "is_test", encoding.features().alias("features")
    )

    bags = Bags.draw(ENSEMBLE_SIZE, len(encoding.names), np.random.default_rng(0))
    train_df = checkpoint_rows(
        bags.training_rows(
            encoded_df.filter("NOT is_test").withColumnRenamed("y_true", "label"),
            "unique_id",
        )
    )
    test_df = bags.views(encoded_df.filter("is_test").select("unique_id", "features"))
    specs = [
        TreeSpec("tree"),
        LinearSpec("hinge", design=GaussianKernel(1 / bags.features_per_member)),
    ]
    knn_probabilities, models = run_concurrently(
        spark,
        lambda: _compute_knn_probabilities(test_df, train_df),
        lambda: fit_models(
            checkpoint_rows(to_examples(train_df, "features", "label", "task")), specs
        ),
    )

    member_scores = test_df.withColumn("scores", score_all_models(models)).join(
        knn_probabilities, ["features", "task"]
    )
    ensemble_scores = member_scores.groupBy("unique_id").agg(
        expr("avg(share) AS neighbors_score"),
        expr("avg(scores[0]) AS tree_score"),
        expr("avg(scores[1]) AS kernel_score"),
    )
    return encoded_df.drop("features").join(ensemble_scores, "unique_id", "left")
