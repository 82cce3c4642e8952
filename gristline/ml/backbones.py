"""Frozen backbone networks that extract features from color images, each bundled with its required preprocessing."""

import functools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from gristline.operators.images import (
    Network,
    apply_network,
    make_onnx_loader,
    to_tensor,
)
from gristline.plans.bounds import collect_bounded, literal_table

IMAGE_BATCH_SIZE = 64
KERNEL_SIZE = 3

_LAYER_SCHEMA = "weights array<double>, bias array<double>, stride int, has_shortcut int, has_pooling int"
_BACKBONE_SCHEMA = (
    f"side int, resize string, layers array<struct<{_LAYER_SCHEMA}>>, onnx binary"
)


def _convolve(x: np.ndarray, layer: Mapping) -> np.ndarray:
    """Apply a zero-padded convolution to images with shape (batch, height, width, channels)."""
    side, stride = x.shape[1], layer["stride"]
    filters = np.reshape(
        layer["weights"], (len(layer["bias"]), -1, KERNEL_SIZE, KERNEL_SIZE)
    )
    padded = np.pad(x, [(0, 0), (1, 1), (1, 1), (0, 0)])
    return np.asarray(layer["bias"]) + sum(
        np.tensordot(
            padded[:, u : u + side : stride, v : v + side : stride],
            filters[:, :, u, v].T,
            1,
        )
        for u, v in np.ndindex(KERNEL_SIZE, KERNEL_SIZE)
    )


def _build_convolutional_network(layers: Sequence[Mapping], side: int) -> Network:
    """Build a convolutional feature extractor.

    Each layer applies a convolution, an optional skip connection from the previous layer's input, ReLU and optional
    2x2 max pooling.
    """

    def extract_features(tensors: np.ndarray) -> np.ndarray:
        previous_input = None
        x = tensors.reshape(len(tensors), -1, side, side).transpose(0, 2, 3, 1)
        for layer in layers:
            y = np.maximum(
                _convolve(x, layer) + (previous_input if layer["has_shortcut"] else 0),
                0,
            )
            if layer["has_pooling"]:
                y = np.maximum.reduce(
                    [y[:, row::2, column::2] for row, column in np.ndindex(2, 2)]
                )
            previous_input, x = x, y
        return x.mean(axis=(1, 2))

    return extract_features


class Backbone(NamedTuple):
    """Convolutional `layers` or an `onnx` model, applied to images that are resized to a square and color-normalized."""

    side: int
    resize: str
    layers: Sequence[Mapping] | None = None
    onnx: bytes | None = None

    def features(self) -> Column:
        """Return a column with the network's output for each readable color image."""
        if self.onnx is None:
            load_network = functools.partial(
                _build_convolutional_network, self.layers, self.side
            )
        else:
            load_network = make_onnx_loader(self.onnx, (3, self.side, self.side))
        return apply_network(
            to_tensor(self.side, self.side, self.resize), load_network, IMAGE_BATCH_SIZE
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network and its preprocessing as one Parquet row."""
        literal_table(spark, [self], _BACKBONE_SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Backbone":
        """Load a backbone written by `save`."""
        (saved,) = (
            spark.read.schema(_BACKBONE_SCHEMA).parquet(path).toArrow().to_pylist()
        )
        return cls(**saved)


def load_convolutional_backbones(layers: DataFrame) -> dict[str, Backbone]:
    """Load the backbones from a `network_layers` table, keyed by network name."""
    backbones: dict[str, Backbone] = {}
    for layer in sorted(
        collect_bounded(layers, "network layers"),
        key=lambda layer: (layer.network, layer.layer_no),
    ):
        backbones.setdefault(
            layer.network, Backbone(layer.input_size, "nearest", [])
        ).layers.append(layer.asDict())
    return backbones
