"""Churn model training and publishing. Each model takes the four request features and outputs a `probability`."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession

from gristline.functions.arrays import vector_element
from gristline.jobs.churn.table import (
    Accounts,
    build_churn_table,
    aggregate_play_status,
)
from gristline.jobs.request_log import CHURN_INPUTS
from gristline.ml.estimators import class_label, forest_classifier
from gristline.ml.stages import TabularEncoder
from gristline.operators.cleaning import training_rows
from gristline.operators.metrics import classification_report
from gristline.operators.sampling import with_stratified_folds
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.plans.parallel import run_concurrently
from gristline.reporting import report
from gristline.sources.models import ModelStore
from gristline.sources.tables import read_table, table_path

TEST_FRACTION = 0.2
# Logistic model with hand-set coefficients, used until a trained one is approved. Numeric nulls get typical values.
SCORECARD_VERSION = "2.0"
SCORECARD_LOG_ODDS = """
    0.105D - 0.02D * coalesce(age, 38) - 0.05D * coalesce(num_streams, 24)
    + IF(country = 'isle_of_quell', 2.4D, 0) + IF(subscriber_type IN ('plus', 'max'), 0.4D, 0)
"""


def load_churn_model(spark: SparkSession, models: str, version: str) -> PipelineModel:
    """Load a published model with its preprocessing stages. Raises `ModelNotFoundError` for an unknown version."""
    return PipelineModel.load(ModelStore(spark, models).path(version))


def with_churn_probability(
    model: PipelineModel, df: DataFrame, output_col: str = "probability"
) -> DataFrame:
    """Add the predicted churn probability, dropping the model's intermediate columns."""
    scored = model.transform(df)
    is_vector = isinstance(scored.schema["probability"].dataType, VectorUDT)
    probability = (
        vector_element("probability", 1) if is_vector else scored["probability"]
    )
    return scored.select(*df.columns, probability.alias(output_col))


def publish_scorecard(
    spark: SparkSession,
    models: str,
    version: str = SCORECARD_VERSION,
    log_odds: str = SCORECARD_LOG_ODDS,
) -> None:
    """Publish a logistic churn model defined by a SQL expression for the log odds."""
    stage = SQLTransformer(
        statement=f"SELECT *, 1 / (1 + exp(-({log_odds}))) AS probability FROM __THIS__"
    )
    ModelStore(spark, models).publish(version, PipelineModel([stage]).save)


def _fit_forest(training: DataFrame) -> PipelineModel:
    return Pipeline(
        stages=[TabularEncoder(CHURN_INPUTS), forest_classifier(trees=100, depth=2)]
    ).fit(training)


def train_churn_model(
    spark: SparkSession, customers: str, events: str, models: str, version: str
) -> DataFrame:
    """Evaluate a random forest churn model on a holdout set, refit it on all customers and publish the full pipeline.

    Returns each customer's churn probability from the holdout model (test rows only) and the reloaded published model.
    """
    status = aggregate_play_status(read_table(spark, events, "stream_events"))
    table = build_churn_table(
        Accounts.read(spark, customers).profiles(), status
    ).withColumnRenamed("country_name", "country")
    labelled = checkpoint_rows(
        table.selectExpr(
            "customer_id", "1 - is_subscriber AS churned", *CHURN_INPUTS.columns
        )
    )
    split = checkpoint_rows(
        with_stratified_folds(labelled, "churned", "customer_id", TEST_FRACTION)
    )
    dataset = split.select("*", class_label("churned"))
    training = training_rows(dataset)

    def evaluate_on_holdout() -> DataFrame:
        scored = with_churn_probability(
            _fit_forest(training), dataset, "holdout_probability"
        )
        predictions = scored.filter("is_test").selectExpr(
            "churned", "int(holdout_probability > 0.5) AS prediction"
        )
        report(
            "Churn model on the holdout",
            classification_report(predictions, "churned", "prediction"),
        )
        return scored

    def refit_and_publish() -> PipelineModel:
        ModelStore(spark, models).publish(version, _fit_forest(dataset).save)
        return load_churn_model(spark, models, version)

    scored, published_model = run_concurrently(
        spark, evaluate_on_holdout, refit_and_publish
    )
    return with_churn_probability(published_model, scored).selectExpr(
        "customer_id",
        "churned",
        "is_test",
        "IF(is_test, holdout_probability, NULL) AS holdout_probability",
        "probability",
        "int(probability > 0.5) AS prediction",
    )


def churn_model_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Train, publish and reload a churn model, then return each customer's churn probability."""
    events_path = table_path(tables, "stream_events")
    models_dir = new_work_dir(spark, "churn-models")
    return train_churn_model(spark, tables, events_path, models_dir, version="1.0")
