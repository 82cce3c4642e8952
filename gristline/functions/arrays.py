"""Array column functions and executor-side conversions between Arrow arrays and NumPy matrices."""

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    nullifzero,
    struct,
    transform,
    try_element_at,
)

from gristline.functions.literals import ColumnOrName, array_literal, as_column, quoted

# Limits memory use: Spark batches thousands of rows regardless of width, and NumPy makes several intermediate copies.
MAX_ELEMENTS_PER_SLICE = 500_000


def to_double_array(columns: Sequence[str]) -> Column:
    """Numeric columns side by side as one `array<double>`."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in columns)})")


def evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, preventing Spark from re-evaluating an expensive `value` at every reference."""
    return transform(array(value), function)[0]


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of an array's maximum."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def vector_element(vector: ColumnOrName, index: int) -> Column:
    """Return the element of an MLlib vector at `index`, or null if out of bounds."""
    return get(vector_to_array(as_column(vector)), index)


def _levels_literal(levels: Sequence[str]) -> Column:
    return expr(array_literal(levels, "string"))


def level_index(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the zero-based index of a string in `levels`, or null if not found."""
    return (
        nullifzero(array_position(_levels_literal(levels), as_column(value))) - 1
    ).cast("int")


def level_name(index: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return the level at `index`, e.g. the class name for a predicted class index."""
    return get(_levels_literal(levels), as_column(index).cast("int"))


def one_hot(value: ColumnOrName, levels: Sequence[str]) -> Column:
    """One-hot encode a value over `levels`. Unknown values encode as all zeros."""
    return transform(
        _levels_literal(levels),
        lambda level: level.eqNullSafe(as_column(value)).cast("int"),
    )


def multi_hot(tags: ColumnOrName, levels: Sequence[str]) -> Column:
    """Multi-hot encode an array of tags over `levels`."""
    return transform(
        _levels_literal(levels), lambda level: array_contains(tags, level).cast("int")
    )


def dense_by_level(level_col: str, value_col: str, levels: Sequence[str]) -> Column:
    """Aggregate values into an array in `levels` order, with 0 for missing levels. Expects at most one row per level."""

    def to_dense_array(lookup: Column) -> Column:
        return transform(
            _levels_literal(levels),
            lambda name: coalesce(try_element_at(lookup, name), lit(0.0)),
        )

    return evaluate_once(
        map_from_entries(collect_list(struct(level_col, value_col))), to_dense_array
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = combined.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(combined), len(values) // max(len(combined), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def bounded_slices(row_sizes: np.ndarray) -> list[slice]:
    """Split rows into slices of at most `MAX_ELEMENTS_PER_SLICE` elements, not counting each slice's last row."""
    starts = np.unique(
        (np.cumsum(row_sizes) - row_sizes) // MAX_ELEMENTS_PER_SLICE, return_index=True
    )[1]
    return [
        slice(start, end)
        for start, end in itertools.pairwise([*starts.tolist(), len(row_sizes)])
    ]


def matrix_slices(lists: pa.Array) -> list[np.ndarray]:
    """Split an Arrow column of equal-length lists into matrices of bounded size."""
    matrix = to_matrix(lists)
    return [
        matrix[row_slice]
        for row_slice in bounded_slices(np.full(len(matrix), matrix.shape[1]))
    ]


def map_matrix(
    vectors: ColumnOrName, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix function to bounded slices of equally long arrays, giving `array<double>` per row."""

    @arrow_udf("array<double>")
    def map_batch(batch: pa.Array) -> pa.Array:
        return from_matrix(
            np.concatenate([function(x) for x in matrix_slices(batch)], dtype=float)
        )

    return map_batch(vectors)
