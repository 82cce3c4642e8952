"""Quality metrics for deployed models, evaluated on requests with ground-truth labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, lit, struct, try_divide

from gristline.functions.dates import week_start
from gristline.functions.numbers import divide_half_even, pearson
from gristline.jobs.request_log import labelled_requests
from gristline.operators import metrics
from gristline.operators.ordering import first_per_key
from gristline.operators.sampling import draw_positions
from gristline.plans.bounds import collect_bounded, literal_table
from gristline.plans.lineage import checkpoint_rows

STRESS_CHURN_PERCENTS = range(33, 94, 5)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model version's confusion matrix, as raw counts and normalised by true class."""
    predictions = labelled_requests(spark, tables, "model_version", "y_pred")
    return metrics.confusion_matrix(predictions, "y_true", "y_pred", ["model_version"])


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each model version's precision, recall, F-scores and Jaccard index, per class and averaged."""
    predictions = labelled_requests(spark, tables, "model_version", "y_pred")
    return metrics.classification_report(
        predictions, "y_true", "y_pred", ["model_version"]
    )


def model_version_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Compare model versions by accuracy, log loss and ROC AUC."""
    group_cols = ["model_version"]
    prediction_cols = ["model_version", "y_pred", "y_proba"]
    counts = checkpoint_rows(
        labelled_requests(spark, tables, *prediction_cols)
        .groupBy("y_true", *prediction_cols)
        .count()
    )
    loss = metrics.log_loss(expr("get(y_proba, y_true)"))
    n_with_proba = expr("sum(IF(y_proba IS NULL, 0, count))")
    losses = counts.groupBy(*group_cols).agg(
        n_with_proba.alias("n_with_proba"),
        try_divide(F.sum(loss * col("count")), n_with_proba).alias("log_loss"),
    )
    auc_scores = metrics.roc_auc(
        counts, "y_true", expr("get(y_proba, 1)"), group_cols, "count"
    )
    accuracies = metrics.accuracy(counts, "y_true", "y_pred", group_cols, "count").drop(
        "n_correct"
    )
    return accuracies.join(losses, group_cols).join(auc_scores, group_cols, "left")


def weekly_business_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Report weekly model quality, churn rate and site changes, plus the accuracy-churn correlation per site version."""
    predictions = labelled_requests(
        spark, tables, "logged_at", "y_pred", "site_version"
    )
    week_key = ["week_start"]
    counts = checkpoint_rows(
        predictions.groupBy(
            week_start("logged_at").alias("week_start"),
            "site_version",
            "y_true",
            "y_pred",
        ).count()
    )

    quality = (
        metrics.class_counts(counts, "y_true", "y_pred", week_key, "count")
        .groupBy(*week_key)
        .agg(
            expr("sum(tp + fn) AS n"),
            expr("sum(IF(label = 1, tp + fn, 0)) / sum(tp + fn) AS churn_rate"),
            expr("sum(tp) / sum(tp + fn) AS accuracy"),
            metrics.weighted_f_score().alias("weighted_f1"),
        )
    )
    version_counts = (
        counts.dropna(subset=["site_version"])
        .groupBy(*week_key, "site_version")
        .agg(expr("sum(count) AS shown"))
    )
    most_frequent_version = first_per_key(
        version_counts, week_key, [desc("shown"), "site_version"]
    ).drop("shown")
    weekly_metrics = checkpoint_rows(
        quality.join(most_frequent_version, week_key, "left")
    )

    correlations = weekly_metrics.groupBy("site_version").agg(
        pearson("accuracy", "churn_rate").alias("version_correlation")
    )
    # Wrap the version in a struct to distinguish a null version from having no previous week.
    version_struct = struct("site_version")
    version_changed = ~version_struct.eqNullSafe(
        lag(version_struct).over(Window.orderBy(*week_key))
    )
    joined = weekly_metrics.withColumn("version_changed", version_changed).join(
        correlations, "site_version", "left"
    )
    return joined.select(
        *weekly_metrics.columns, "version_changed", "version_correlation"
    )


def class_mix_resample(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the weighted F1 score of logged predictions resampled to increasing churn rates.

    Each class's rows are treated as if sorted with correct predictions first. A sampled position then determines
    the prediction, which avoids a join back to the source rows.
    """
    predictions = labelled_requests(spark, tables, "y_pred")
    class_stats = collect_bounded(
        predictions.groupBy("y_true").agg(
            count("*"), expr("count_if(y_pred = y_true)")
        ),
        "classes",
    )
    n_rows = sum(size for _, size, _ in class_stats)
    scenarios = [
        (percent, *row)
        for percent in STRESS_CHURN_PERCENTS
        for row in class_stats
        if len(class_stats) == 2
    ]
    sample_size_x100 = expr(
        f"{n_rows}L * IF(y_true = 1, churn_percent, 100 - churn_percent)"
    )
    quotas = literal_table(
        spark,
        scenarios,
        "churn_percent int, y_true int, group_size bigint, n_right bigint",
    )
    sampled = draw_positions(
        quotas.withColumn("n_draws", divide_half_even(sample_size_x100, lit(100)))
    )
    prediction = expr("IF(position < n_right, y_true, 1 - y_true)")
    per_class = metrics.class_counts(sampled, "y_true", prediction, ["churn_percent"])
    return per_class.groupBy("churn_percent").agg(
        expr("sum(IF(label = 1, tp + fn, 0)) AS n_churned"),
        expr("sum(IF(label = 0, tp + fn, 0)) AS n_stayed"),
        metrics.weighted_f_score().alias("weighted_f1"),
    )
