"""Tests that per-task memory usage stays bounded regardless of the number of input rows."""

import tracemalloc

import numpy as np
import pyarrow as pa

from gristline.functions.arrays import from_matrix, map_matrix
from gristline.ml import moments
from tests.support import collect_tuples


def measure_peak_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_moments_of_wide_batch_use_bounded_memory():
    pixels = np.random.default_rng(0).integers(0, 256, (10_000, 784), dtype=np.int16)
    batch = pa.record_batch({"pixels": from_matrix(pixels)})
    (count, mean, scatter), peak_mb = measure_peak_mb(
        lambda: moments._compute_batch_moments(batch)
    )
    np.testing.assert_allclose(mean, pixels.mean(axis=0))
    np.testing.assert_allclose(scatter / (count - 1), np.cov(pixels.T), atol=1e-8)
    assert peak_mb < 100


def test_map_matrix_processes_wide_rows_in_chunks(spark):
    df = spark.range(0, 2000, 1, 1).selectExpr("id", "array_repeat(id, 784) AS pixels")
    actual = collect_tuples(
        df,
        "id",
        map_matrix(
            "pixels", lambda x: np.column_stack([x[:, 0], np.full(len(x), x.size)])
        ),
    )
    assert [first_pixel for _, (first_pixel, _) in actual] == list(range(2000))
    assert max(chunk_size for _, (_, chunk_size) in actual) < 510_000
