"""Comparison of resampling strategies for class imbalance in churn prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gristline.jobs.request_log import CHURN_INPUTS, split_requests
from gristline.ml.encoding import fit_encoding
from gristline.ml.examples import to_examples, model_score
from gristline.ml.fitting import fit_models
from gristline.ml.linear import LinearSpec
from gristline.operators.cleaning import training_rows
from gristline.operators.relational import union_all
from gristline.operators.sampling import oversample, generate_smote_rows
from gristline.plans.lineage import checkpoint_rows

TEST_FRACTION = 0.25


def resampling_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Predict churn per request with logistic regression trained on original, oversampled and SMOTE-augmented data."""
    requests = split_requests(spark, tables, TEST_FRACTION)
    encoding = fit_encoding(training_rows(requests), CHURN_INPUTS)
    encoded_df = requests.select(
        "unique_id", "y_true", "is_test", encoding.features().alias("features")
    )

    train_df = encoded_df.filter("NOT is_test")
    train_sets = {
        "plain": train_df,
        "oversampled": oversample(train_df, "y_true", "unique_id"),
        "synthetic": union_all(
            [train_df, generate_smote_rows(train_df, "y_true", "unique_id", "features")]
        ),
    }
    combined_df = union_all(
        df.withColumn("task", lit(task)) for task, df in enumerate(train_sets.values())
    )
    examples = checkpoint_rows(to_examples(combined_df, "features", "y_true", "task"))
    models = fit_models(examples, [LinearSpec("logistic")])

    predictions = {
        f"{name}_prediction": (model_score(model, "features") > 0.5).cast("int")
        for name, (model,) in zip(train_sets, models.values())
    }
    return encoded_df.withColumns(predictions).drop("features")
