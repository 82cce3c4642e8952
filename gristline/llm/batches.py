"""Utilities for applying NumPy and Arrow functions to a text column in slices of a few megabytes."""

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. The tokens of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over `data`, split at `offsets` (in elements, not bytes)."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    _, offsets_buffer, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, lowercasing ASCII letters only."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def slice_batch(
    batch: pa.RecordBatch, column: str, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with at most `max_bytes` bytes in `column`, excluding each slice's last row."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
    slice_starts = np.unique(
        lengths_to_offsets(sizes)[:-1] // max_bytes, return_index=True
    )[1]
    for start, stop in itertools.pairwise([*slice_starts, len(sizes)]):
        yield batch.slice(start, stop - start)


def _build_record_batch(columns: Sequence, schema: StructType) -> pa.RecordBatch:
    arrow_types = (to_arrow_type(field.dataType) for field in schema)
    arrays = [
        (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )
        for values, arrow_type in zip(columns, arrow_types, strict=True)
    ]
    return pa.record_batch(arrays, names=schema.names)


def _release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batch_slices(
    df: DataFrame,
    column: str,
    schema: str | StructType,
    func: Callable[[pa.RecordBatch], Sequence],
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each Arrow batch slice of `df`. `func` must return one array per column of `schema`."""
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _release_memory()
            yield from (
                _build_record_batch(func(chunk), output_schema)
                for chunk in slice_batch(batch, column, max_bytes)
            )
        _release_memory()

    return df.mapInArrow(process_batches, output_schema)


def map_column(
    df: DataFrame,
    column: str,
    schema: str,
    func: Callable[[pa.Array], Sequence],
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Replace a string or binary column with the columns returned by `func`.

    `func` receives nulls as empty values and must produce one output row per input row.
    """
    passthrough_schema = df.drop(column).schema
    passthrough_names = passthrough_schema.names

    def process_slice(chunk: pa.RecordBatch) -> list:
        return [
            *(chunk[name] for name in passthrough_names),
            *func(chunk[column].fill_null("")),
        ]

    return map_batch_slices(
        df,
        column,
        StructType([*passthrough_schema, *StructType.fromDDL(schema)]),
        process_slice,
        max_bytes,
    )


def with_text_columns(
    df: DataFrame, schema: str, func: Callable[[pa.Array], Sequence]
) -> DataFrame:
    """Add or replace the columns that `func` computes from `text`. Other columns, of any type, stay in the JVM."""
    output_schema = StructType.fromDDL(schema)

    def compute_columns(texts: pa.Array) -> pa.Array:
        chunks = slice_batch(pa.record_batch({"text": texts.fill_null("")}), "text")
        result = pa.concat_arrays(
            [
                _build_record_batch(
                    func(chunk["text"]), output_schema
                ).to_struct_array()
                for chunk in chunks
            ]
        )
        _release_memory()
        return result

    nested_df = df.select(
        struct("*").alias("row"),
        arrow_udf(compute_columns, output_schema)("text").alias("made"),
    )
    passthrough_columns = (
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in output_schema.names
    )
    return nested_df.select(*passthrough_columns, "made.*")


def cache_per_worker[Tool](
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Return a getter that calls `factory(*args)` once per Python worker and caches the result across tasks.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Tool:
        cache = broadcast.value
        if "tool" not in cache:
            cache["tool"] = factory(*cache["arguments"])
        return cache["tool"]

    return get_or_create
