"""Feature encoding and missing value imputation for churn requests."""

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_from_arrays

from gristline.functions.arrays import level_index, level_name
from gristline.functions.draws import uniform
from gristline.jobs.request_log import (
    BASELINE_VERSION,
    CHURN_INPUTS,
    read_deduplicated_requests,
)
from gristline.ml.encoding import Encoding, InputSpec, fit_encoding
from gristline.ml.estimators import (
    class_label,
    feature_vector,
    fit_until_converged,
    logistic_regression,
    with_prediction,
)
from gristline.ml.examples import merge_equal_rows
from gristline.operators.metrics import accuracy
from gristline.plans.bounds import collect_bounded, literal_table
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import map_concurrently
from gristline.reporting import log, report

COUNTRY_IMPUTATION_INPUTS = InputSpec(
    numeric=("age", "num_streams"), categorical=("subscriber_type", "y_true")
)
IMPUTATION_STRENGTHS = (0.01, 0.1, 0.5)
MASKED_FRACTION = 0.05


def _load_requests_and_encoding(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, Encoding]:
    requests = read_deduplicated_requests(
        spark, tables, "model_version", *CHURN_INPUTS.columns
    )
    return requests, fit_encoding(
        requests.filter(col("model_version") == BASELINE_VERSION), CHURN_INPUTS
    )


def churn_feature_names(spark: SparkSession, tables: str) -> DataFrame:
    """List the churn features in matrix order, with the mean and scale used to standardise each numeric feature."""
    _, encoding = _load_requests_and_encoding(spark, tables)
    feature_rows = [
        (position, name, encoding.means.get(name), encoding.scales.get(name))
        for position, name in enumerate(encoding.names)
    ]
    return literal_table(
        spark, feature_rows, "position int, feature string, mean double, scale double"
    )


def churn_feature_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise and one-hot encode all requests, using an encoding fitted on the baseline model's requests."""
    requests, encoding = _load_requests_and_encoding(spark, tables)
    log.info("Features in order: %s", encoding.names)
    return requests.select(
        "unique_id",
        *(
            encoding.number(column).alias(f"{column}_z")
            for column in CHURN_INPUTS.numeric
        ),
        encoding.flags("country").alias("country_flags"),
        encoding.flags("subscriber_type").alias("plan_flags"),
    )


def _with_imputed_countries(requests: DataFrame) -> DataFrame:
    """Train on known, unmasked countries and add `guesses`, one predicted country per regularisation strength."""
    known_df = requests.filter("country IS NOT NULL AND NOT is_hidden")
    country_counts = dict(
        collect_bounded(known_df.groupBy("country").count(), "countries")
    )
    if not country_counts:
        return requests.selectExpr(
            "*", f"array_repeat(string(NULL), {len(IMPUTATION_STRENGTHS)}) AS guesses"
        )

    countries = sorted(country_counts)
    encoding = fit_encoding(known_df, COUNTRY_IMPUTATION_INPUTS)
    features = feature_vector(encoding.features(), len(encoding.names))
    label = class_label(level_index("country", countries), len(countries))
    train_df = checkpoint_rows(
        merge_equal_rows(
            known_df, "country", *COUNTRY_IMPUTATION_INPUTS.columns
        ).select(features, label, "weight")
    )

    def fit(strength: float) -> Model:
        estimator = logistic_regression(
            strength, sum(country_counts.values()), weightCol="weight", tol=1e-4
        )
        # The encoding standardises only numeric features, so have the estimator scale the one-hot features too.
        return fit_until_converged(estimator.setStandardization(True), train_df)

    prediction_cols = [f"guess{i}" for i in range(len(IMPUTATION_STRENGTHS))]
    scored_df = requests.select("*", features)
    for name, model in zip(
        prediction_cols,
        map_concurrently(requests.sparkSession, fit, IMPUTATION_STRENGTHS),
    ):
        scored_df = with_prediction(model, scored_df, name)
    return scored_df.select(
        *requests.columns,
        array(*(level_name(name, countries) for name in prediction_cols)).alias(
            "guesses"
        ),
    )


def multiple_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Return three copies of the requests with missing countries imputed, one per regularisation strength.

    A sample of known countries is also masked and imputed to measure imputation accuracy.
    """
    is_masked = col("country").isNotNull() & (
        uniform("unique_id", seed="hidden") < MASKED_FRACTION
    )
    requests = checkpoint_rows(
        read_deduplicated_requests(
            spark, tables, "country", *COUNTRY_IMPUTATION_INPUTS.columns
        ).withColumn("is_hidden", is_masked)
    )
    exploded_df = _with_imputed_countries(requests).select(
        "*",
        explode(map_from_arrays(lit(list(IMPUTATION_STRENGTHS)), "guesses")).alias(
            "strength", "guess"
        ),
    )
    imputation_expr = (
        "IF(is_hidden OR country IS NULL, guess, country) AS completed_country"
    )
    imputed_df = exploded_df.selectExpr(
        "unique_id", "strength", "country", "is_hidden", imputation_expr
    )
    report(
        "Hidden countries restored",
        accuracy(
            imputed_df.filter("is_hidden"), "country", "completed_country", ["strength"]
        ),
    )
    return imputed_df
