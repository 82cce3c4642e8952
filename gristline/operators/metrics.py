"""Model evaluation metrics. Every metric takes `by`, so multiple models or periods are scored in one query."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, log, try_divide, when

from gristline.functions.literals import ColumnOrName, as_column, literal, quoted
from gristline.operators.ordering import with_running_totals
from gristline.operators.quantiles import distribution, quantile
from gristline.operators.relational import join_null_safe

PROBABILITY_FLOOR = 1e-15
AVERAGES = ("micro", "macro", "weighted")


def _select_predictions(
    df: DataFrame,
    label: ColumnOrName,
    prediction: ColumnOrName,
    by: Sequence[str],
    weight: str | None,
) -> DataFrame:
    return df.select(
        *by,
        as_column(label).alias("true_label"),
        as_column(prediction).alias("predicted_label"),
        (col(weight) if weight else lit(1)).alias("n"),
    )


def unpivot_predictions(
    df: DataFrame, label: str, predictions: Sequence[str]
) -> DataFrame:
    """Unpivot prediction columns into rows of `label`, `model` and `prediction` for model comparison."""
    return df.unpivot(label, list(predictions), "model", "prediction")


def confusion_counts(
    df: DataFrame,
    label: str,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the count `n` for each observed pair of `true_label` and `predicted_label`."""
    outcomes_df = _select_predictions(df, label, prediction, by, weight).dropna(
        subset=["true_label", "predicted_label"]
    )
    return outcomes_df.groupBy(*by, "true_label", "predicted_label").agg(
        expr("sum(n) AS n")
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's dense confusion matrix, with the count `n` and its `share` of the true class."""
    counts_df = confusion_counts(df, label, prediction, by)
    label_pairs_df = (
        counts_df.groupBy(*by)
        .agg(
            expr(
                "array_union(collect_set(true_label), collect_set(predicted_label)) AS labels"
            )
        )
        .selectExpr("*", "explode(labels) AS true_label")
        .selectExpr("* EXCEPT (labels)", "explode(labels) AS predicted_label")
    )
    matrix_df = join_null_safe(
        label_pairs_df, counts_df, label_pairs_df.columns, "left"
    ).fillna(0, ["n"])
    return matrix_df.withColumn(
        "share", try_divide("n", F.sum("n").over(Window.partitionBy(*by, "true_label")))
    )


def class_counts(
    df: DataFrame,
    label: str,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count true positives `tp`, false positives `fp` and false negatives `fn` per `label`."""
    stack_sql = """
        stack(2, true_label, hits, n - n, n - hits, predicted_label, n - n, n - hits, n - n)
        AS (label, tp, fp, fn)
    """
    return (
        confusion_counts(df, label, prediction, by, weight)
        .selectExpr("*", "IF(true_label = predicted_label, n, 0) AS hits")
        .select(*by, expr(stack_sql))
        .groupBy(*by, "label")
        .agg(*(expr(f"sum({name}) AS {name}") for name in ("tp", "fp", "fn")))
    )


def _tversky_index_sql(
    false_positive_cost: float,
    false_negative_cost: float,
    counts: Sequence[str] = ("tp", "fp", "fn"),
) -> str:
    """Build SQL for the Tversky index, which generalizes precision, recall, F-scores and the Jaccard index."""
    tp, fp, fn = counts
    errors_sql = (
        f"{literal(false_positive_cost)} * {fp} + {literal(false_negative_cost)} * {fn}"
    )
    return f"coalesce(try_divide({tp}, {tp} + {errors_sql}), 0D)"


def _f_beta_costs(beta: float) -> tuple[float, float]:
    return 1 / (1 + beta**2), beta**2 / (1 + beta**2)


def f_score(beta: float = 1.0) -> Column:
    """Compute the F-score of a `class_counts` row, weighting recall `beta` times as much as precision."""
    return expr(_tversky_index_sql(*_f_beta_costs(beta)))


def weighted_f_score(beta: float = 1.0) -> Column:
    """Aggregate `class_counts` rows into the support-weighted mean of the per-class F-scores."""
    return expr(
        f"try_divide(sum((tp + fn) * {_tversky_index_sql(*_f_beta_costs(beta))}), sum(tp + fn))"
    )


def classification_report(
    df: DataFrame,
    label: str,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
    betas: Sequence[float] = (1, 2),
) -> DataFrame:
    """Report precision, recall, F-scores, Jaccard index and support per class, plus micro, macro and weighted means."""
    costs = {
        "precision": (1, 0),
        "recall": (0, 1),
        **{f"f{b}": _f_beta_costs(b) for b in betas},
        "jaccard": (1, 1),
    }

    def aggregate_metric(name: str) -> Column:
        per_class_sql = _tversky_index_sql(*costs[name])
        micro_sql = _tversky_index_sql(*costs[name], ("sum(tp)", "sum(fp)", "sum(fn)"))
        return expr(f"""
            CASE average WHEN 'macro' THEN avg({per_class_sql})
                         WHEN 'weighted' THEN sum((tp + fn) * {per_class_sql}) / sum(tp + fn)
                         ELSE {micro_sql} END AS {quoted(name)}
        """)

    averages_sql = (
        f"explode(array(NULL, {', '.join(map(literal, AVERAGES))})) AS average"
    )
    return (
        class_counts(df, label, prediction, by, weight)
        .selectExpr("*", averages_sql)
        .groupBy(*by, "average", expr("coalesce(average, string(label)) AS label"))
        .agg(*map(aggregate_metric, costs), expr("sum(tp + fn) AS support"))
        .drop("average")
    )


def accuracy(
    df: DataFrame,
    label: str,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `n`, `n_correct`, `accuracy` and its `standard_error`."""
    correct_sql = "sum(IF(true_label = predicted_label, n, 0)) AS n_correct"
    counts_df = (
        _select_predictions(df, label, prediction, by, weight)
        .groupBy(*by)
        .agg(expr("sum(n) AS n"), expr(correct_sql))
    )
    return counts_df.selectExpr(
        "*",
        "n_correct / n AS accuracy",
        "sqrt(n_correct / n * (1 - n_correct / n) / n) AS standard_error",
    )


def log_loss(true_class_probability: Column) -> Column:
    """Compute the per-row negative log-likelihood, clipping the probability away from 0 and 1. Nulls propagate."""
    clipped = least(
        greatest(true_class_probability, lit(PROBABILITY_FLOOR)),
        lit(1 - PROBABILITY_FLOOR),
    )
    return when(true_class_probability.isNotNull(), -log(clipped))


def roc_auc(
    df: DataFrame,
    label: str,
    score: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC for labels 0 and 1. Ties count as 0.5; the result is null if a class is missing."""
    score_counts_df = (
        _select_predictions(df, label, score, by, weight)
        .dropna(subset=["true_label", "predicted_label"])
        .groupBy(*by, "predicted_label")
        .agg(
            expr("sum(IF(true_label = 1, n, 0)) AS ones"),
            expr("sum(IF(true_label = 1, 0, n)) AS zeros"),
        )
    )
    cumulative_df = with_running_totals(
        score_counts_df, by, ["predicted_label"], {"zeros_upto": "zeros"}
    )
    auc_sql = "try_divide(sum(ones * (zeros_upto - zeros / 2)), double(sum(ones)) * sum(zeros)) AS roc_auc"
    return cumulative_df.groupBy(*by).agg(expr(auc_sql))


def regression_errors(
    df: DataFrame,
    label: str,
    prediction: ColumnOrName,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute `n`, `mse`, `rmse`, `mae`, `residual_sd` and `r2`. `r2` is null if the label is constant."""
    residuals_df = _select_predictions(df, label, prediction, by, weight).selectExpr(
        "*", "double(true_label) AS y", "double(true_label) - predicted_label AS error"
    )

    def variance_sql(name: str) -> str:
        weighted_sql = f"greatest(0, sum(n * {name} * {name}) / sum(n) - pow(sum(n * {name}) / sum(n), 2))"
        return weighted_sql if weight else f"var_pop({name})"

    mse_sql = "sum(n * error * error) / sum(n)"
    metric_exprs = (
        "coalesce(sum(n), 0) AS n",
        f"{mse_sql} AS mse",
        f"sqrt({mse_sql}) AS rmse",
        "sum(n * abs(error)) / sum(n) AS mae",
        f"sqrt({variance_sql('error')}) AS residual_sd",
        f"IF(min(y) < max(y), 1 - try_divide({mse_sql}, {variance_sql('y')}), NULL) AS r2",
    )
    return (
        residuals_df.filter("error IS NOT NULL")
        .groupBy(*by)
        .agg(*map(expr, metric_exprs))
    )


def median_abs_error(
    df: DataFrame, label: str, prediction: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact median absolute error."""
    errors_df = distribution(df, F.abs(col(label) - as_column(prediction)), by)
    return errors_df.groupBy(*by).agg(quantile(0.5).alias("median_abs_error"))


def first_misclassified(
    df: DataFrame, label: str, prediction: str, order_by: str, limit: int = 4
) -> DataFrame:
    """Return the first `limit` misclassified rows for inspection."""
    return df.filter(col(label) != col(prediction)).orderBy(order_by).limit(limit)
