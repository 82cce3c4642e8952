"""Preprocessing and model inference for images stored as `height`, `width`, `channels` and `pixels` columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, expr, struct

from gristline.functions.arrays import bounded_slices, from_matrix, to_matrix
from gristline.functions.literals import ColumnOrName

# ImageNet RGB means and standard deviations, commonly used to normalise inputs when training vision models.
COLOUR_MEANS = (0.485, 0.456, 0.406)
COLOUR_STDS = (0.229, 0.224, 0.225)

Network = Callable[[np.ndarray], np.ndarray]


def is_readable() -> Column:
    """Check whether the length of the pixel array matches the image dimensions."""
    return expr(
        "coalesce(array_size(pixels) = double(height) * width * channels, false)"
    )


def _resize_nearest(pictures: np.ndarray, axis: int, size: int) -> np.ndarray:
    return pictures.take(
        (2 * np.arange(size) + 1) * pictures.shape[axis] // (2 * size), axis
    )


def _resize_bilinear(pictures: np.ndarray, axis: int, size: int) -> np.ndarray:
    length = pictures.shape[axis]
    centres = np.clip((np.arange(size) + 0.5) * length / size - 0.5, 0, length - 1)
    weights = np.maximum(0, 1 - np.abs(centres[:, None] - np.arange(length)))
    return np.moveaxis(np.tensordot(weights, pictures, (1, axis)), 0, axis)


def to_tensor(height: int, width: int, method: str = "nearest") -> Column:
    """Resize a valid image ('nearest' or 'bilinear'), divide by 255 and flatten it in channels-first (CHW) order.

    RGB images are also normalised per channel. Each batch is processed in chunks with a bounded number of values.
    Within a chunk, images of the same shape are processed together.
    """
    resize = {"nearest": _resize_nearest, "bilinear": _resize_bilinear}[method]

    def preprocess_images(shapes: np.ndarray, pixels: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(shapes[:, 2] * height * width)])
        values = np.empty(offsets[-1])
        for shape in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == shape).all(axis=1))
            images = to_matrix(pixels.take(indices)).reshape(-1, *shape)
            scaled = resize(resize(images, 1, height), 2, width) / 255
            if shape[2] == len(COLOUR_MEANS):
                scaled = (scaled - COLOUR_MEANS) / COLOUR_STDS
            flat = scaled.transpose(0, 3, 1, 2).reshape(len(indices), -1)
            values[offsets[indices, None] + np.arange(flat.shape[1])] = flat
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    @arrow_udf("array<double>")
    def preprocess_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            shapes = to_matrix(batch.field("shape"))
            pixels = batch.field("pixels")
            for chunk in bounded_slices(
                shapes.prod(axis=1) + shapes[:, 2] * height * width
            ):
                yield preprocess_images(shapes[chunk], pixels[chunk])

    return preprocess_batches(
        struct(array("height", "width", "channels").alias("shape"), "pixels")
    )


def apply_network(
    inputs: ColumnOrName, load_network: Callable[[], Network], batch_size: int = 512
) -> Column:
    """Run batch inference on a column of equal-length arrays. `load_network` is called once per task."""

    @arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        network = load_network()
        for batch in batches:
            matrix = to_matrix(batch)
            outputs = [
                network(matrix[start : start + batch_size])
                for start in range(0, len(matrix), batch_size)
            ]
            yield from_matrix(
                np.concatenate(outputs).reshape(len(matrix), -1).astype(float)
            )

    return predict(inputs)


def make_onnx_loader(
    model: bytes, input_shape: tuple[int, ...]
) -> Callable[[], Network]:
    """Create an ONNX model loader for `apply_network`. Requires `onnxruntime` on the executors."""

    def load_network() -> Network:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(
            model, options, providers=["CPUExecutionProvider"]
        )
        input_name = session.get_inputs()[0].name
        return lambda batch: session.run(
            None, {input_name: batch.reshape(-1, *input_shape).astype(np.float32)}
        )[0]

    return load_network
