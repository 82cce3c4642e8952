"""Crack detection in surface images, using raw pixels or features from frozen backbones."""

from collections.abc import Mapping, Sequence
from pathlib import PurePosixPath

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, lit

from gristline.jobs.pictures.datasets import (
    SURFACE_SUFFIX,
    TENSOR_SIDE,
    with_interleaved_split,
    read_images,
    select_surface_images,
)
from gristline.ml.backbones import Backbone, load_convolutional_backbones
from gristline.ml.estimators import (
    class_label,
    compact_partitions,
    fit_until_converged,
    with_probability,
)
from gristline.operators.cleaning import InvalidInputError, training_rows
from gristline.operators.images import is_readable, to_tensor
from gristline.operators.metrics import accuracy, first_misclassified, log_loss
from gristline.operators.relational import union_all
from gristline.plans.bounds import broadcast_if_small
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.plans.parallel import map_concurrently, ensure_parallelism
from gristline.reporting import report
from gristline.sources.models import ModelStore
from gristline.sources.tables import load_table

HEAD_REG_PARAM = 0.01


def _filter_readable_rgb(images_df: DataFrame) -> DataFrame:
    return images_df.filter("channels = 3").filter(is_readable())


def _split_surfaces(images_df: DataFrame) -> DataFrame:
    """Return the readable RGB surface images with `position` and `is_test`. Sorts only paths, not pixel data."""
    readable = _filter_readable_rgb(select_surface_images(images_df))
    manifest = with_interleaved_split(readable.select("path", "label")).drop("label")
    return ensure_parallelism(readable, "path").join(
        broadcast_if_small(manifest), "path"
    )


def _fit_head(surfaces: DataFrame, features: Column) -> LogisticRegressionModel:
    """Fit a logistic regression head (two-class softmax) on the training split."""
    examples = surfaces.filter("NOT is_test").select(
        class_label("label"), array_to_vector(features).alias("features")
    )
    head = LogisticRegression(regParam=HEAD_REG_PARAM, tol=1e-4)
    return fit_until_converged(
        head, compact_partitions(training_rows(checkpoint_rows(examples)))
    )


def _with_prediction(
    images_df: DataFrame, features: Column, head: LogisticRegressionModel
) -> DataFrame:
    scored = with_probability(
        head, images_df.withColumn("features", array_to_vector(features))
    )
    probabilities = scored.drop("height", "width", "channels", "pixels", "features")
    return probabilities.selectExpr("*", "int(probability > 0.5) AS prediction")


def crack_softmax_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each surface image's crack probability with a linear classifier on its 16x16 tensor."""
    surfaces = _split_surfaces(load_table(spark, tables, "image_files"))
    tensor = to_tensor(TENSOR_SIDE, TENSOR_SIDE)
    scored = checkpoint_rows(
        _with_prediction(surfaces, tensor, _fit_head(surfaces, tensor))
    )
    validation = scored.filter("is_test")
    report(
        "Crack detector on the validation files",
        accuracy(validation, "label", "prediction"),
    )
    report(
        "First misclassified validation files",
        first_misclassified(validation, "label", "prediction", "position"),
    )
    return scored.drop("position")


def with_published_prediction(
    images_df: DataFrame, models: str, name: str
) -> DataFrame:
    """Score readable RGB images with a published model, replacing pixel data with `probability` and `prediction`."""
    spark = images_df.sparkSession
    path = ModelStore(spark, models).path(name)
    backbone = Backbone.load(spark, f"{path}/backbone")
    head = LogisticRegressionModel.load(f"{path}/head")
    return _with_prediction(_filter_readable_rgb(images_df), backbone.features(), head)


def detect_cracks(
    spark: SparkSession, images: str, models: str, name: str
) -> DataFrame:
    """Apply the published crack model `name` to every readable RGB image in a table or directory tree."""
    return with_published_prediction(read_images(spark, images), models, name)


def compare_heads(
    images_df: DataFrame, backbones: Mapping[str, Backbone], models: str
) -> DataFrame:
    """Train a classification head on each backbone, publish the two together, and evaluate the reloaded model."""
    if not backbones:
        raise InvalidInputError("There are no networks to compare.")
    spark = images_df.sparkSession
    surfaces = _split_surfaces(images_df)
    n_train = surfaces.filter("NOT is_test").count()

    def evaluate_backbone(name: str) -> DataFrame:
        head = _fit_head(surfaces, backbones[name].features())

        def save_model(path: str) -> None:
            backbones[name].save(spark, f"{path}/backbone")
            head.save(f"{path}/head")

        ModelStore(spark, models).publish(name, save_model)
        return with_published_prediction(surfaces.filter("is_test"), models, name).agg(
            lit(name).alias("backbone"),
            lit(head.numFeatures).alias("n_features"),
            lit(n_train).cast("bigint").alias("n_train"),
            expr("count(*) AS n_test"),
            avg(log_loss(expr("IF(label = 1, probability, 1 - probability)"))).alias(
                "test_loss"
            ),
            expr("avg(double(prediction = label)) AS test_accuracy"),
        )

    return union_all(map_concurrently(spark, evaluate_backbone, backbones))


def compare_onnx_backbones(
    spark: SparkSession,
    images: str,
    networks: Sequence[str],
    models: str,
    side: int = 224,
) -> DataFrame:
    """Compare pretrained ONNX networks as feature extractors for crack detection, and publish a model for each."""
    onnx_models = {
        PurePosixPath(path)
        .stem: spark.read.format("binaryFile")
        .load(path)
        .first()
        .content
        for path in networks
    }
    backbones = {
        name: Backbone(side, "bilinear", onnx=bytes(model))
        for name, model in onnx_models.items()
    }
    return compare_heads(read_images(spark, images, SURFACE_SUFFIX), backbones, models)


def pretrained_head_comparison(
    spark: SparkSession, tables: str, models: str | None = None
) -> DataFrame:
    """Compare the frozen backbones in `network_layers` on crack detection, and publish their models to `models`."""
    backbones = load_convolutional_backbones(
        load_table(spark, tables, "network_layers")
    )
    return compare_heads(
        load_table(spark, tables, "image_files"),
        backbones,
        models or new_work_dir(spark, "cracks"),
    )
