import numpy as np
import pandas as pd
import pytest

from gristline.jobs.adhoc.offers import (
    MARGIN_PER_LIKED_TITLE,
    OFFER_COST,
    user_defined_steps,
)
from gristline.jobs.churn.model import churn_model_publish
from gristline.jobs.churn.retraining import churn_design_table, retrain_monthly
from gristline.jobs.churn.sql import CHURN_TABLE_INGEST
from gristline.jobs.retention import (
    ensembles,
    explanations,
    features,
    imbalance,
    searches,
)
from gristline.sources.commits import CommitFolder
from gristline.sources.tables import table_path
from tests.support import roc_auc, f1_score

MIN_REQUESTS = 3000


@pytest.fixture(scope="module")
def requests(tables):
    return tables.sql("SELECT DISTINCT * FROM prediction_log").set_index("unique_id")


@pytest.fixture(scope="module")
def labelled(requests):
    return requests.dropna(subset="y_true")


def assert_stratified(df, label_col, test_fraction):
    class_counts = df.groupby(label_col).is_test.agg(["sum", "size"])
    assert (
        abs(class_counts["sum"] - test_fraction * class_counts["size"]) <= 0.5
    ).all()


def assert_single_best_model(cv_results, metric):
    (best,) = cv_results[cv_results.is_best].itertuples()
    assert getattr(best, f"cv_{metric}") == cv_results[f"cv_{metric}"].max()
    assert cv_results[f"test_{metric}"].notna().equals(cv_results.is_best)


def test_published_churn_model_ranks_held_out_customers(tables):
    scored_df = tables.run(churn_model_publish).set_index("customer_id")
    customers_df = tables.sql(CHURN_TABLE_INGEST).set_index("customer_id")
    assert scored_df.churned.to_dict() == (1 - customers_df.is_subscriber).to_dict()
    assert_stratified(scored_df, "churned", 0.2)
    assert scored_df.holdout_probability.notna().equals(scored_df.is_test)
    assert (scored_df.prediction == (scored_df.probability > 0.5)).all()
    test_df = scored_df[scored_df.is_test]
    if len(test_df) >= 300:
        assert roc_auc(test_df.churned, test_df.holdout_probability) >= 0.67
        assert roc_auc(test_df.churned, test_df.probability) >= 0.67


def build_design_matrix(df, train_df):
    """Build median-imputed numeric features, date features and dummy variables, dropping the first training level."""
    numeric_cols = ["age", "num_streams"]
    weekday = df.logged_at.dt.weekday
    matrix = df[numeric_cols].astype(float).fillna(train_df[numeric_cols].median())
    matrix = matrix.assign(logged_at_weekday=weekday, logged_at_is_weekend=weekday >= 4)
    for column in ("country", "subscriber_type"):
        for level in sorted(set(train_df[column].fillna("missing")))[1:]:
            matrix[f"{column}={level}"] = df[column].fillna("missing") == level
    return matrix.astype(float)


def newton_probabilities(train_df, labels, test_df):
    x, x_test = (
        ((df - train_df.mean()) / train_df.std(ddof=0)).assign(one=1).to_numpy()
        for df in (train_df, test_df)
    )
    weights = np.zeros(x.shape[1])
    penalty = np.append(np.ones(train_df.shape[1]), 0)
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p - p * p) @ x + np.diag(penalty),
            x.T @ (p - labels) + penalty * weights,
        )
    return 1 / (1 + np.exp(-x_test @ weights))


def test_monthly_scores_match_reference_model_fitted_on_prior_months(
    spark, tables, requests, labelled, tmp_path
):
    models_dir, features_dir, log_dir = (
        f"{tmp_path}/{name}" for name in ("models", "features", "runs")
    )
    scored_df = retrain_monthly(
        spark,
        table_path(tables.folder, "prediction_log"),
        models_dir,
        features_dir,
        log_dir,
    ).toPandas()
    months = requests.logged_at.dt.strftime("%Y-%m")
    assert (
        scored_df.set_index("unique_id").log_month.to_dict()
        == months[months > months.min()].to_dict()
    )
    assert sorted(spark.read.parquet(log_dir).toPandas().version) == sorted(
        set(scored_df.log_month)
    )
    for month, month_df in scored_df.set_index("unique_id").groupby("log_month"):
        train_df = labelled[labelled.logged_at < pd.Timestamp(month)]
        x_test = build_design_matrix(requests.loc[month_df.index], train_df)
        assert set(month_df.n_train) == {len(train_df)}
        np.testing.assert_array_equal(
            month_df[["filled_age", "filled_streams", "weekday", "is_weekend"]],
            x_test.iloc[:, :4],
        )
        expected = newton_probabilities(
            build_design_matrix(train_df, train_df),
            train_df.y_true.to_numpy(float),
            x_test,
        )
        np.testing.assert_allclose(month_df.probability, expected, atol=0.001)
        stored_df = spark.read.parquet(
            CommitFolder(spark, f"{features_dir}/{month}").current()[0].path
        ).toPandas()
        pd.testing.assert_frame_equal(
            stored_df.set_index("unique_id").loc[month_df.index], x_test
        )


def test_design_table_has_named_dummies_and_scales_without_centring(tables, requests):
    expected = build_design_matrix(requests, requests)
    expected.iloc[:, :4] /= expected.iloc[:, :4].std(ddof=1)
    pd.testing.assert_frame_equal(
        tables.run(churn_design_table).set_index("unique_id").loc[requests.index],
        expected,
    )


def test_feature_matrix_is_fitted_on_first_model_version_only(tables, requests):
    matrix = (
        tables.run(features.churn_feature_matrix)
        .set_index("unique_id")
        .loc[requests.index]
    )
    train_df = requests[requests.model_version == "0.1"]
    for column in ("age", "num_streams"):
        mean = train_df[column].mean()
        expected = (requests[column].fillna(mean) - mean) / train_df[column].fillna(
            mean
        ).std(ddof=0)
        np.testing.assert_allclose(matrix[f"{column}_z"], expected, atol=1e-9)
    for column, one_hot_col in (
        ("country", "country_flags"),
        ("subscriber_type", "plan_flags"),
    ):
        levels = sorted(set(train_df[column].fillna("missing")))
        expected = requests[column].fillna("missing").to_numpy()[:, None] == np.array(
            levels, object
        )
        np.testing.assert_array_equal(np.stack(matrix[one_hot_col]), expected)


def test_feature_names_match_matrix_column_order(tables, requests):
    names_df = tables.run(features.churn_feature_names).sort_values("position")
    train_df = requests[requests.model_version == "0.1"]
    country_features = [
        f"country={country}"
        for country in sorted(set(train_df.country.fillna("missing")))
    ]
    assert list(names_df.feature[: 2 + len(country_features)]) == [
        "age",
        "num_streams",
        *country_features,
    ]
    np.testing.assert_allclose(
        names_df["mean"].dropna(), train_df[["age", "num_streams"]].mean()
    )


def test_imputation_fills_only_missing_and_masked_countries(tables, requests):
    imputed_df = tables.run(features.multiple_imputation)
    assert imputed_df.groupby("strength").size().to_dict() == dict.fromkeys(
        (0.01, 0.1, 0.5), len(requests)
    )
    observed_df = imputed_df[imputed_df.country.notna() & ~imputed_df.is_hidden]
    assert (observed_df.completed_country == observed_df.country).all()
    assert set(imputed_df.completed_country) <= set(observed_df.country)
    for _, masked_df in imputed_df[imputed_df.is_hidden].groupby("strength"):
        assert len(masked_df) / len(requests) == pytest.approx(0.05, abs=0.03)


def test_boosting_grid_search(tables, labelled):
    cv_results = tables.run(searches.churn_boosting_search)
    assert sorted(zip(cv_results.rounds, cv_results.step_size)) == [
        (10, 0.01),
        (10, 0.1),
        (20, 0.01),
        (20, 0.1),
    ]
    assert set(cv_results.n_rows) == {len(labelled)}
    assert_single_best_model(cv_results, "auc")
    if len(labelled) >= MIN_REQUESTS:
        assert cv_results[["cv_auc", "test_auc"]].stack().between(0.72, 0.92).all()


def test_neural_network_grid_search(tables, labelled):
    cv_results = tables.run(searches.churn_network_search)
    assert (
        len(cv_results.groupby(["activation", "hidden_layers"]))
        == len(cv_results)
        == 15
    )
    assert_single_best_model(cv_results, "accuracy")
    if len(labelled) >= MIN_REQUESTS:
        assert (
            cv_results[cv_results.is_best][["cv_accuracy", "test_accuracy"]]
            .stack()
            .between(0.75, 0.9)
            .all()
        )
        assert cv_results.cv_accuracy.min() > 1 - labelled.y_true.mean() + 0.04


def test_learning_curves(tables, labelled):
    curves_df = tables.run(ensembles.ensemble_learning_curves).set_index(
        ["model", "train_percent"]
    )
    assert (
        len(curves_df) == 24
        and curves_df.index.is_unique
        and curves_df.notna().all(axis=None)
    )
    if len(labelled) >= MIN_REQUESTS:
        assert curves_df.test_mean.between(0.68, 0.88).all()
        assert curves_df.test_mean["logistic", 100] > 0.77
        assert (curves_df.test_sd > 0).all()


def test_bagging_scores_only_test_rows(tables, labelled):
    scored_df = tables.run(ensembles.bagged_classifiers)
    assert sorted(scored_df.unique_id) == sorted(labelled.index)
    assert_stratified(scored_df, "y_true", 0.2)
    test_df = scored_df[scored_df.is_test]
    for score_col in ("neighbors_score", "tree_score", "kernel_score"):
        assert scored_df[score_col].between(0, 1).equals(scored_df.is_test)
        assert len(test_df) < 500 or roc_auc(test_df.y_true, test_df[score_col]) >= 0.65


def test_decision_tree_rules_partition_labelled_requests(tables, labelled):
    leaves_df = tables.run(explanations.churn_tree_rules)
    imputed_sql = """
        SELECT y_true, coalesce(age, avg(age) OVER ()) AS age, coalesce(country, 'missing') AS country,
               coalesce(num_streams, avg(num_streams) OVER ()) AS num_streams,
               coalesce(subscriber_type, 'missing') AS subscriber_type
        FROM (SELECT DISTINCT * FROM prediction_log WHERE y_true IS NOT NULL)
    """
    for leaf in leaves_df.itertuples():
        leaf_labels = tables.sql(
            f"SELECT y_true FROM ({imputed_sql}) WHERE {leaf.rule}"
        ).y_true
        assert (len(leaf_labels), leaf_labels.sum()) == (leaf.n_rows, leaf.n_churned)
    assert sorted(leaves_df.leaf) == list(range(len(leaves_df)))
    assert leaves_df.n_rows.sum() == len(labelled) and leaves_df.n_rows.min() >= 100
    if len(labelled) >= MIN_REQUESTS:
        impurity = (
            leaves_df.n_churned * (1 - leaves_df.n_churned / leaves_df.n_rows)
        ).sum() / len(labelled)
        assert impurity <= 0.8 * labelled.y_true.var(ddof=0)


def test_feature_importance_has_readable_names(tables, labelled):
    ranked_df = (
        tables.run(explanations.churn_feature_importance)
        .sort_values("rank")
        .set_index("feature")
    )
    one_hot_names = {
        f"{c}={level}"
        for c in ("country", "subscriber_type")
        for level in labelled[c].fillna("missing")
    }
    assert set(ranked_df.index) == {"age", "num_streams", *one_hot_names}
    assert (
        ranked_df.importance.iloc[0] == 100
        and ranked_df.importance.is_monotonic_decreasing
    )
    if len(labelled) >= MIN_REQUESTS:
        assert ranked_df.index[0].startswith("country=")
        assert (
            ranked_df["rank"]["num_streams"]
            < ranked_df["rank"]["subscriber_type=missing"]
        )


def test_resampling_improves_recall(tables, labelled):
    predictions_df = tables.run(imbalance.resampling_comparison)
    assert sorted(predictions_df.unique_id) == sorted(labelled.index)
    assert_stratified(predictions_df, "y_true", 0.25)
    test_df = predictions_df[predictions_df.is_test]
    if len(test_df) >= 500:
        recall = test_df[test_df.y_true == 1].filter(like="_prediction").mean()
        assert (
            min(
                f1_score(test_df.y_true, test_df[prediction_col])
                for prediction_col in recall.index
            )
            >= 0.45
        )
        assert recall.plain_prediction < min(
            recall.oversampled_prediction, recall.synthetic_prediction
        )


def test_campaign_from_user_defined_steps_is_profitable(tables):
    markets_df = tables.run(user_defined_steps)
    assert (
        markets_df.market.is_unique
        and (markets_df.n_offers <= markets_df.n_customers).all()
    )
    assert (
        markets_df.profit
        == markets_df.n_leavers_reached * markets_df.kept_value
        - markets_df.n_offers * OFFER_COST
    ).all()
    assert markets_df.profit.sum() > 0
    likes_per_user = tables.sql(
        "SELECT count_if(rating >= 4) / count(DISTINCT user_id) AS n FROM ratings"
    ).n.item()
    np.testing.assert_allclose(
        markets_df.kept_value, MARGIN_PER_LIKED_TITLE * likes_per_user
    )
