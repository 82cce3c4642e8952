"""Size checks that guard driver collects and broadcasts."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
    UserDefinedType,
)

from gristline.plans.lineage import checkpoint_rows

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_LEVELS = 10_000

_SLOT_BYTES = 8


class TooManyRowsError(ValueError):
    """Raised when a DataFrame that must be small, such as a model's classes, exceeds its row limit."""


def collect_bounded(
    rows: DataFrame, description: str, max_rows: int = MAX_LEVELS
) -> list[Row]:
    """Collect a small DataFrame, such as model metadata. Raise rather than truncate if it exceeds `max_rows`."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise TooManyRowsError(f"Expected at most {max_rows:,} {description}.")
    return collected


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's internal row format."""
    match kind:
        case StringType() | BinaryType():
            data_bytes = octet_length(value).cast("bigint")
        case ArrayType(elementType=NumericType()):
            data_bytes = _SLOT_BYTES * array_size(value).cast("bigint")
        case ArrayType(elementType=element_type):
            data_bytes = aggregate(
                value,
                lit(0).cast("bigint"),
                lambda acc, x: acc + _estimate_bytes(x, element_type),
            )
        case StructType():
            data_bytes = sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                lit(0),
            )
        case MapType() | UserDefinedType():
            data_bytes = octet_length(value.cast("string")).cast("bigint")
        case _:
            return lit(_SLOT_BYTES)
    return _SLOT_BYTES + coalesce(data_bytes, lit(0))


def is_broadcastable(rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether a DataFrame is small enough to broadcast. Only its row count and estimated size are collected."""
    sizes_df = rows.select(struct("*").alias("row")).select(
        _estimate_bytes(col("row"), rows.schema).alias("size")
    )
    row_count, total_bytes = sizes_df.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).collect()[0]
    return row_count <= max_rows and total_bytes <= MAX_BROADCAST_BYTES


def collect_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> pa.Table | None:
    """Collect a stored or checkpointed DataFrame as an Arrow table if it `is_broadcastable`, otherwise return None."""
    return df.toArrow() if is_broadcastable(df, max_rows) else None


def hint_broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame if it `is_broadcastable`."""
    return broadcast(df) if is_broadcastable(df, max_rows) else df


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint `rows` to avoid recomputation, then add a broadcast hint if the result is small enough."""
    return hint_broadcast_if_small(checkpoint_rows(rows), max_rows)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Spark knows its exact size when planning joins."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def distinct_levels(rows: DataFrame, column: str) -> list:
    """Return the distinct non-null values of a categorical column in ascending order (code point order for strings)."""
    levels = collect_bounded(
        rows.select(column).dropna().distinct(), f"different values of {column}"
    )
    return sorted(level for (level,) in levels)
