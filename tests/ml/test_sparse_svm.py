import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from gristline.ml import sparse_svm
from gristline.ml.estimators import fit_until_converged, linear_svm
from gristline.plans.lineage import checkpoint_rows

WIDTH = 400
PENALTY = 0.01


def test_wide_model_converges_with_bounded_gradient_transfer(spark, monkeypatch):
    rng = np.random.default_rng(0)
    x = (rng.random((1500, WIDTH)) < 0.7 / np.arange(1, WIDTH + 1)).astype(float)
    x[0] = 0
    labels = (x[:, 1] + x[:, 2] + rng.random(len(x)) > 0.9).astype(float)
    x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1)
    vectors = (Vectors.sparse(WIDTH, np.flatnonzero(row), row[row > 0]) for row in x)
    df = checkpoint_rows(
        spark.createDataFrame(
            list(zip(labels.tolist(), vectors)), ["label", "features"]
        ).coalesce(2)
    )
    original_reduce = sparse_svm.tree_reduce
    original_minimise = sparse_svm._minimise
    reduce_results = []
    models = []

    def make_spy(func, results):
        return (
            lambda *args, **kwargs: results.append(func(*args, **kwargs)) or results[-1]
        )

    def objective(coefficients, intercept):
        hinge = np.maximum(0, 1 - (2 * labels - 1) * (x @ coefficients + intercept))
        return hinge.mean() + PENALTY * coefficients @ coefficients / 2

    monkeypatch.setattr(sparse_svm, "MAX_MLLIB_WIDTH", 0)
    monkeypatch.setattr(
        sparse_svm, "tree_reduce", make_spy(original_reduce, reduce_results)
    )
    monkeypatch.setattr(sparse_svm, "_minimise", make_spy(original_minimise, models))
    predictions = [
        row.prediction
        for row in sparse_svm.with_svm_prediction(df, df, WIDTH, PENALTY).collect()
    ]

    (model,), reference = models, fit_until_converged(
        linear_svm(PENALTY, tol=1e-4), df.coalesce(1)
    )
    assert predictions == list(x @ model[:-1] + model[-1] > 0)
    assert objective(model[:-1], model[-1]) <= 1.001 * objective(
        reference.coefficients.toArray(), reference.intercept
    )
    assert sum(gradient.nbytes for _, _, gradient in reduce_results) < 100 * 4 * WIDTH


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_wide_model_trained_on_single_class_predicts_that_class(spark, label):
    width = sparse_svm.MAX_MLLIB_WIDTH + 1
    vectors = [Vectors.sparse(width, {width - 1: 1.0}), Vectors.sparse(width, {})]
    df = checkpoint_rows(
        spark.createDataFrame(
            [(label, vector) for vector in vectors], ["label", "features"]
        ).coalesce(1)
    )
    assert [
        row.prediction
        for row in sparse_svm.with_svm_prediction(df, df, width, 0.001).collect()
    ] == [label] * 2
