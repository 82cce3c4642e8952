import datetime as dt

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, expr

from gristline.functions.arrays import to_double_array
from gristline.ml import estimators, stages, text_models
from gristline.ml.bagging import Bags
from gristline.ml.encoding import (
    InputSpec,
    fit_encoding,
    polynomial_terms,
    min_max_scale,
)
from gristline.operators.sampling import undersample
from tests.support import table, collect_tuples

SCHEMA = "n int, flat double, never int, c string"
INPUTS = InputSpec(("n", "flat", "never"), ("c",))


def test_encoding_uses_training_statistics_and_can_be_persisted(tmp_path):
    train_df = table(
        SCHEMA,
        [
            (0, 0.1, None, "it's"),
            (4, 0.1, None, None),
            (None, 0.1, None, "Z"),
            (None, 0.1, None, "Z"),
        ],
    )
    test_df = table(SCHEMA, [(6, 1.1, 5, "new"), (None, None, None, None)])
    encoding = fit_encoding(train_df, INPUTS)
    expected = [[4 / 2**0.5, 1, 0, 0, 0, 0], [0, 0, 0, 0, 0, 1]]
    assert encoding.names == ["n", "flat", "never", "c=Z", "c=it's", "c=missing"]
    np.testing.assert_allclose(
        [row[0] for row in test_df.select(encoding.features()).collect()], expected
    )

    stages.TabularEncoder(INPUTS).fit(train_df).save(str(tmp_path / "stage"))
    encoded_df = PipelineModel.load(str(tmp_path / "stage")).transform(test_df)
    np.testing.assert_allclose(
        [row.features.toArray() for row in encoded_df.collect()], expected
    )
    assert test_df.select(fit_encoding(train_df.limit(0), INPUTS).features()).first()[
        0
    ] == [0, 0, 0]


@pytest.mark.parametrize(("centre", "ddof"), [(True, 0), (False, 1)])
def test_encoding_with_median_imputation_date_features_drop_first_and_scaling(
    centre, ddof
):
    values = [(1, "a", 1), (2, "B", 4), (4, "b", 5), (9, "b", 7), (None, None, 7)]
    df = table(
        "n int, c string, day date",
        [(n, c, dt.date(2019, 7, day)) for n, c, day in values],
    )
    inputs = InputSpec(
        ("n",),
        ("c",),
        ("day",),
        "median",
        True,
        centre=centre,
        ddof=ddof,
        scale_indicators=True,
    )
    encoded_pdf = df.select(*fit_encoding(df, inputs).columns()).toPandas()
    assert list(encoded_pdf) == [
        "n",
        "day_weekday",
        "day_is_weekend",
        "c=a",
        "c=b",
        "c=missing",
    ]
    raw = np.array(
        [
            [1, 0, 0, 1, 0, 0],
            [2, 3, 0, 0, 0, 0],
            [4, 4, 1, 0, 1, 0],
            [9, 6, 1, 0, 1, 0],
            [3, 6, 1, 0, 0, 1],
        ]
    )
    np.testing.assert_allclose(
        encoded_pdf, (raw - centre * raw.mean(axis=0)) / raw.std(axis=0, ddof=ddof)
    )


def test_polynomial_terms_and_min_max_scaling():
    df = table("a int, b int", [(2, 3), (4, 3)])
    assert df.withColumns(polynomial_terms(["a", "b"])).first().asDict() == {
        "a": 2,
        "b": 3,
        "a*a": 4,
        "a*b": 6,
        "b*b": 9,
    }
    assert collect_tuples(df, *min_max_scale(df, ["a", "b"])) == [(0, 0.5), (1, 0.5)]


def test_bags_sample_half_the_rows_and_mask_half_the_features(spark):
    bags = Bags.draw(3, 4, np.random.default_rng(0))
    sampled_df = bags.training_rows(
        spark.range(40).selectExpr("id", "array_repeat(1D, 4) AS features"), "id"
    )
    assert collect_tuples(sampled_df.groupBy("task", "features").count()) == [
        (task, list(mask), 20) for task, mask in enumerate(bags.masks)
    ]


def test_mllib_boosting_for_wide_inputs(spark):
    df = spark.range(0, 20, 1, 1).select(
        estimators.feature_vector(to_double_array(["id"]), 1),
        expr("double(id > 9) AS label"),
    )
    for estimator in (
        estimators.boosted_classifier(2, 1),
        estimators.boosted_regressor(2, 1),
    ):
        assert (
            estimators.with_prediction(estimator.fit(df), df)
            .where("abs(prediction - label) > 0.01")
            .isEmpty()
        )


def test_term_table_keeps_training_vocabulary_and_ignores_unseen_terms():
    texts = ["aa bb aa", "aa cc", "new cc", "new", ""]
    df = table("id int, terms array<string>", enumerate(map(str.split, texts)))
    vectors_df = text_models.TermTable.fit(df.where("id < 2")).vectors(df)
    actual = [
        vector
        for _, vector in collect_tuples(
            vectors_df, "id", vector_to_array(col("features"))
        )
    ]
    tfidf = np.array([[2, 1, 0], [1, 0, 1], [0, 0, 1], [0, 0, 0], [0, 0, 0]]) * (
        np.log([1, 1.5, 1.5]) + 1
    )
    np.testing.assert_allclose(
        actual, tfidf / np.maximum(np.linalg.norm(tfidf, axis=1, keepdims=True), 1)
    )
