"""Activity recognition from individual accelerometer samples."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gristline.functions.arrays import (
    argmax,
    to_double_array,
    level_index,
    level_name,
    map_matrix,
)
from gristline.functions.draws import portable_uniform
from gristline.jobs.motion.samples import AXES, load_samples
from gristline.ml.estimators import (
    class_label,
    feature_vector,
    fit_until_converged,
    forest_classifier,
    with_prediction,
)
from gristline.ml.examples import ExampleShards, to_examples, merge_equal_rows
from gristline.ml.svm import PairwiseSvm, fit_pairwise_svm
from gristline.ml.voting import neighbor_votes
from gristline.operators.cleaning import training_rows
from gristline.operators.metrics import (
    accuracy,
    unpivot_predictions,
    classification_report,
)
from gristline.operators.relational import apply_per_distinct_value, union_all
from gristline.operators.sampling import with_holdout
from gristline.plans.bounds import distinct_levels
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.plans.parallel import (
    run_concurrently,
    get_shuffle_partitions,
    ensure_parallelism,
)
from gristline.reporting import report
from gristline.sources.logs import append_to_monthly_log, build_log_entries
from gristline.sources.models import ModelStore, load_arrays, save_arrays
from gristline.sources.tables import read_table, table_path

TEST_FRACTION = 0.2
SVM_TEST_FRACTION = 0.33
NEIGHBOR_COUNTS = range(1, 10)
VALIDATION_SEED = 42
_HOLDOUT_TASK = 0
_FULL_TASK = 1


def activity_classification(
    spark: SparkSession, tables: str, forest_depth: int = 6
) -> DataFrame:
    """Predict each sample's activity with an elastic-net logistic regression baseline and a random forest."""
    samples = with_holdout(load_samples(spark, tables), "sample_id", TEST_FRACTION)
    features = feature_vector(to_double_array(AXES), len(AXES))
    weighted = merge_equal_rows(training_rows(samples), "activity", *AXES)
    points = checkpoint_rows(
        weighted.repartition(get_shuffle_partitions(spark), *AXES).sortWithinPartitions(
            *AXES, "activity"
        )
    )
    activities = distinct_levels(points, "activity")
    training = points.select(
        features,
        class_label(level_index("activity", activities), len(activities)),
        "weight",
    )

    baseline = LogisticRegression(
        regParam=0.3, elasticNetParam=0.8, weightCol="weight", tol=1e-4
    )
    forest = forest_classifier(100, forest_depth, weightCol="weight")
    models = run_concurrently(
        spark,
        lambda: fit_until_converged(baseline, training),
        lambda: forest.fit(training),
    )
    prediction_cols = ["logistic_prediction", "forest_prediction"]
    scored = ensure_parallelism(samples, "sample_id").select(
        "sample_id", "activity", "is_test", features
    )
    for col_name, model in zip(prediction_cols, models):
        scored = with_prediction(model, scored, col_name).withColumn(
            col_name, level_name(col_name, activities)
        )
    predictions = checkpoint_rows(scored.drop("features"))
    test_predictions = unpivot_predictions(
        predictions.filter("is_test"), "activity", prediction_cols
    )
    report(
        "Activity accuracy on the test rows",
        accuracy(test_predictions, "activity", "prediction", ["model"]),
    )
    return predictions


def activity_nearest_neighbors(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the validation accuracy of a k-nearest-neighbours classifier for each k from 1 to 9."""
    samples = load_samples(spark, tables).withColumn("features", to_double_array(AXES))
    is_validation = portable_uniform("sample_id", VALIDATION_SEED) < TEST_FRACTION
    validation = checkpoint_rows(
        samples.filter(is_validation).groupBy("features", "activity").count()
    )
    training = samples.filter(~is_validation).withColumnRenamed("activity", "label")
    votes = neighbor_votes(validation, training, "sample_id", NEIGHBOR_COUNTS)
    scores = accuracy(
        votes.join(validation, "features"), "activity", "prediction", ["k"], "count"
    )
    return scores.withColumnRenamed("n", "n_validation")


def _with_svm_prediction(model: PairwiseSvm, samples: DataFrame) -> DataFrame:
    probabilities = map_matrix(to_double_array(AXES), model.probabilities)
    scored = apply_per_distinct_value(
        samples, AXES, lambda points: points.withColumn("probabilities", probabilities)
    )
    return scored.withColumn(
        "prediction", level_name(argmax("probabilities"), model.classes)
    )


def train_activity_model(
    spark: SparkSession, samples: str, models: str, version: str
) -> DataFrame:
    """Evaluate a linear SVM on a holdout set, refit it on all samples and publish it.

    Returns every sample with the holdout model's prediction, which is null for training samples.
    """
    samples_df = with_holdout(
        read_table(spark, samples, "motion_samples"), "sample_id", SVM_TEST_FRACTION
    )
    activities = distinct_levels(samples_df, "activity")
    examples = union_all(
        to_examples(
            task_df,
            to_double_array(AXES),
            level_index("activity", activities),
            lit(task),
        )
        for task, task_df in (
            (_HOLDOUT_TASK, training_rows(samples_df)),
            (_FULL_TASK, samples_df),
        )
    )
    with ExampleShards(checkpoint_rows(examples)) as shards:
        fitted = fit_pairwise_svm(shards, activities, c=1.0, calibrate=True)

    scored = _with_svm_prediction(fitted[_HOLDOUT_TASK], samples_df)
    report(
        "Activity model on the holdout",
        classification_report(scored.filter("is_test"), "activity", "prediction"),
    )
    ModelStore(spark, models).publish(
        version, lambda path: save_arrays(spark, path, fitted[_FULL_TASK].to_arrays())
    )
    return scored.selectExpr(
        "sample_id",
        "activity",
        "is_test",
        "IF(is_test, prediction, NULL) AS holdout_prediction",
    )


def predict_activities(
    spark: SparkSession, samples: str, models: str, version: str, log: str
) -> DataFrame:
    """Score samples with a published activity model and append the predictions to the monthly log."""
    model = PairwiseSvm.from_arrays(
        load_arrays(spark, ModelStore(spark, models).path(version))
    )
    points = read_table(spark, samples, "motion_points").dropna()
    predictions = _with_svm_prediction(model, points).select(
        "sample_id", "prediction", "probabilities"
    )
    entries = build_log_entries(predictions, version, len(AXES))
    append_to_monthly_log(entries, log)
    return entries.select(*predictions.columns)


def activity_svm_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Train and publish the SVM, then return holdout predictions and the reloaded model's class probabilities."""
    samples = table_path(tables, "motion_samples")
    work_dir = new_work_dir(spark, "activity-model")
    scored = train_activity_model(spark, samples, f"{work_dir}/models", "0.1")
    return scored.join(
        predict_activities(
            spark, samples, f"{work_dir}/models", "0.1", f"{work_dir}/log"
        ),
        "sample_id",
    )
