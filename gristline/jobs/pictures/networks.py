"""Training and batch inference for dense neural networks on garment images."""

import time
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_max, col, expr, row_number

from gristline.functions.arrays import argmax, level_index, level_name, map_matrix
from gristline.jobs.pictures.datasets import (
    GARMENT_PIXELS,
    select_garment_images,
    load_garments,
    read_images,
)
from gristline.ml.examples import ExampleShards, to_examples
from gristline.ml.networks import DenseNetwork, NetworkSpec, training_stages
from gristline.operators.cleaning import training_rows
from gristline.operators.images import apply_network
from gristline.operators.metrics import log_loss
from gristline.operators.sampling import with_holdout
from gristline.plans.bounds import distinct_levels
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.plans.parallel import ensure_parallelism
from gristline.sources.logs import TrainingRun, log_training_runs
from gristline.sources.models import ModelStore, load_arrays, save_arrays
from gristline.sources.tables import table_path

HIDDEN_UNITS = 128
EPOCHS = 10
VALIDATION_SHARE = 1 / 7


class GarmentModel(NamedTuple):
    """A trained network with its class labels and training history."""

    network: DenseNetwork
    classes: list[str]
    history: DataFrame

    def save(self, path: str) -> None:
        """Save the network, class labels and training history under a new path."""
        arrays = self.network.to_arrays() | {"classes": np.array(self.classes)}
        save_arrays(self.history.sparkSession, f"{path}/network", arrays)
        self.history.write.parquet(f"{path}/history")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "GarmentModel":
        """Load a model written by `save`."""
        arrays = load_arrays(spark, f"{path}/network")
        return cls(
            DenseNetwork.from_arrays(arrays),
            arrays["classes"].tolist(),
            spark.read.parquet(f"{path}/history"),
        )


def _train_by_epoch(
    images_df: DataFrame, classes: list[str], epochs: int
) -> list[DenseNetwork]:
    """Train a single-hidden-layer network on pixels divided by 255 and return a snapshot per epoch."""
    raw_examples = checkpoint_rows(
        to_examples(images_df, "pixels", level_index("label", classes))
    )
    examples = raw_examples.withColumn(
        "features", expr("transform(features, pixel -> float(pixel / 255))")
    )
    spec = NetworkSpec(
        (HIDDEN_UNITS,), max(len(classes), 2), epochs, rate=0.003, batch=32
    )
    with ExampleShards(examples, np.float32) as shards:
        return [stage[0][0] for stage in training_stages(shards, [spec])]


def _compute_loss_history(
    images_df: DataFrame, classes: list[str], networks: list[DenseNetwork]
) -> DataFrame:
    """Compute per-epoch losses and validation accuracy in a single pass over the images."""
    num_outputs = max(len(classes), 2)
    epoch_probs = map_matrix(
        "pixels",
        lambda pixels: np.hstack([net.probabilities(pixels / 255) for net in networks]),
    )
    scored = (
        images_df.select(
            "is_test",
            level_index("label", classes).alias("truth"),
            epoch_probs.alias("every_epoch"),
        )
        .selectExpr("*", f"explode(sequence(1, {len(networks)})) AS epoch")
        .selectExpr(
            "*",
            f"slice(every_epoch, (epoch - 1) * {num_outputs} + 1, {num_outputs}) AS chances",
        )
        .withColumns(
            {
                "loss": log_loss(expr("chances[truth]")),
                "is_right": argmax("chances") == col("truth"),
            }
        )
    )
    history = scored.groupBy("epoch").agg(
        expr("count(*) AS n_images"),
        expr("avg(IF(is_test, NULL, loss)) AS train_loss"),
        expr("avg(IF(is_test, loss, NULL)) AS validation_loss"),
        expr("avg(IF(is_test, double(is_right), NULL)) AS validation_accuracy"),
    )
    return history.withColumn(
        "is_best", row_number().over(Window.orderBy("validation_loss", "epoch")) == 1
    )


def _train(images_df: DataFrame) -> GarmentModel:
    split = checkpoint_rows(with_holdout(images_df, "path", VALIDATION_SHARE))
    classes = distinct_levels(split, "label")
    networks = _train_by_epoch(training_rows(split), classes, EPOCHS)
    history = checkpoint_rows(_compute_loss_history(split, classes, networks))
    return GarmentModel(
        networks[history.filter("is_best").first().epoch - 1], classes, history
    )


def _read_garments(spark: SparkSession, images: str) -> DataFrame:
    return ensure_parallelism(
        select_garment_images(read_images(spark, images, ".png")), "path"
    )


def train_garment_network(
    spark: SparkSession, images: str, models: str, version: str, log: str
) -> DataFrame:
    """Train for ten epochs, publish the best epoch's model, log the run and return the training history.

    If `version` is already published, skip training and return its saved history.
    """
    store = ModelStore(spark, models)
    if store.has(version):
        return GarmentModel.load(spark, store.path(version)).history

    start_time = time.monotonic()
    model = _train(_read_garments(spark, images))
    store.publish(version, model.save)
    best = model.history.filter("is_best").first()
    runtime = time.monotonic() - start_time
    summary = f"{best.n_images} pictures of {len(model.classes)} classes"
    metrics = best.validation_loss, best.validation_accuracy
    run = TrainingRun(
        "garment network", version, "cross-entropy", "adam", runtime, summary, *metrics
    )
    log_training_runs(spark, log, [run])
    return model.history


def garment_network_history(spark: SparkSession, tables: str) -> DataFrame:
    """Train a dense garment classifier and return per-epoch losses and accuracy, flagging the best epoch."""
    work_dir = new_work_dir(spark, "garment-network")
    return train_garment_network(
        spark,
        table_path(tables, "image_files"),
        f"{work_dir}/models",
        "1",
        f"{work_dir}/runs",
    )


def with_class_probabilities(images_df: DataFrame, network: DenseNetwork) -> DataFrame:
    """Score each image and return its `path`, `predicted_class`, `confidence` and class `probabilities`."""
    probabilities = apply_network(
        "pixels", lambda: lambda pixels: network.probabilities(pixels / 255)
    )
    return images_df.select("path", probabilities.alias("probabilities")).select(
        "path",
        argmax("probabilities").alias("predicted_class"),
        array_max("probabilities").alias("confidence"),
        "probabilities",
    )


def classify_garments(
    spark: SparkSession, images: str, models: str, version: str
) -> DataFrame:
    """Classify every garment image in a table or directory tree using a published model."""
    model = GarmentModel.load(spark, ModelStore(spark, models).path(version))
    scored = with_class_probabilities(_read_garments(spark, images), model.network)
    return scored.withColumn(
        "predicted_label", level_name("predicted_class", model.classes)
    )


def build_reference_network(num_classes: int = 10) -> DenseNetwork:
    """Build a network with deterministic weights for verifying inference results on any deployment."""
    pixel = np.arange(1, GARMENT_PIXELS + 1)[:, None]
    unit = np.arange(1, HIDDEN_UNITS + 1)[:, None]
    layers = (
        np.sin(pixel * (pixel + unit.T)) / 10,
        np.cos(unit * (unit + np.arange(num_classes))) / 10,
    )
    return DenseNetwork([(weights, np.zeros(weights.shape[1])) for weights in layers])


def image_batch_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Predict class probabilities for every garment image using the reference network."""
    return with_class_probabilities(
        load_garments(spark, tables), build_reference_network()
    )
