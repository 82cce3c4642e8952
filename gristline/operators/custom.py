"""Run user-defined SQL queries and Python functions on DataFrames."""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructType,
)

from gristline.functions.literals import quoted
from gristline.operators.relational import join_null_safe
from gristline.plans.bounds import TooManyRowsError, broadcast_if_small
from gristline.plans.parallel import get_shuffle_partitions

PandasFunction = Callable[[pd.DataFrame], pd.DataFrame]

MAX_GROUP_ROWS = 1_000_000
RESULTS_PER_BATCH = 1000

_PRIMITIVE_TYPES = (BooleanType, IntegralType, FloatType, DoubleType, StringType)


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run a SELECT query, exposing each keyword argument as a table scoped to that query."""
    if not tables:
        return spark.sql(query)
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{table{i}}})"
        for i, name in enumerate(tables)
    )
    body = query.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} ({body}\n)",
        **{f"table{i}": df for i, df in enumerate(tables.values())},
    )


def map_rows(df: DataFrame, func: PandasFunction, schema: str) -> DataFrame:
    """Apply `func` to each batch as a pandas DataFrame. It may return any number of rows per batch."""

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(func, batches)

    return df.mapInPandas(process_batches, schema)


def _align_batches_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign batches so that each starts at a group boundary, marked by `_first`."""
    pending = []
    for batch in filter(len, batches):
        group_starts = np.flatnonzero(batch["_first"].to_numpy(zero_copy_only=False))
        if len(group_starts) and (pending or group_starts[-1]):
            yield pa.Table.from_batches([*pending, batch.slice(0, group_starts[-1])])
            pending, batch = [], batch.slice(group_starts[-1])
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def _iter_group_frames(table: pa.Table) -> Iterator[pd.DataFrame]:
    group_bounds = itertools.pairwise(
        [*np.flatnonzero(table["_first"].to_numpy()).tolist(), table.num_rows]
    )
    table = table.drop_columns("_first")
    # Nulls change the pandas dtype of integer and boolean columns. Convert per group to avoid affecting other groups.
    if any(
        c.null_count and (pa.types.is_integer(c.type) or pa.types.is_boolean(c.type))
        for c in table.columns
    ):
        return (table[start:end].to_pandas() for start, end in group_bounds)
    pdf = table.to_pandas()
    return (pdf.iloc[start:end].reset_index(drop=True) for start, end in group_bounds)


def _to_record_batches(
    results: Iterator[pd.DataFrame], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert pandas results to Arrow, matching columns to `schema` by name, or by position if no label is a string."""
    for _, same_schema_pdfs in itertools.groupby(
        filter(len, results), lambda pdf: (list(pdf), pdf.dtypes.tolist())
    ):
        for chunk in itertools.batched(same_schema_pdfs, RESULTS_PER_BATCH):
            pdf = pd.concat(chunk, ignore_index=True)
            if not any(isinstance(label, str) for label in pdf):
                pdf.columns = schema.names
            if set(pdf) != set(schema.names):
                raise ValueError(
                    f"The function returned the columns {list(pdf)} instead of {schema.names}."
                )
            yield from pa.Table.from_pandas(
                pdf, schema, preserve_index=False, nthreads=1
            ).to_batches()


def _apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    func: PandasFunction,
    schema: str,
) -> DataFrame:
    """Apply `func` to the selected `columns` of each group.

    Transferring a small group to Python costs far more than running most functions, so groups are batched together.
    This only works for primitive column types; other types need the conversions in `applyInPandas`.
    """
    output_schema = StructType.fromDDL(schema)
    if not keys or not all(
        isinstance(field.dataType, _PRIMITIVE_TYPES)
        for field in (*df.schema, *output_schema)
    ):
        return df.groupBy(*keys).applyInPandas(
            lambda group: func(group.filter(items=columns)), schema
        )
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_groups(batches):
            yield from _to_record_batches(
                map(func, _iter_group_frames(table)), arrow_schema
            )

    is_first = row_number().over(Window.partitionBy(*keys).orderBy(*keys)) == 1
    shuffled = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return shuffled.select(*map(quoted, columns), is_first.alias("_first")).mapInArrow(
        process_batches, output_schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: PandasFunction,
    schema: str,
    combine: PandasFunction | None = None,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply `func` to each group as a pandas DataFrame.

    Groups exceeding `max_rows` are too large for one task and are split by salting. `combine` merges the partial
    results, which must include the keys, and runs on every group. Without it, oversized groups raise an error.
    """
    part_counts = df.groupBy(*keys).agg(expr(f"ceil(count(*) / {max_rows}) AS _parts"))
    oversized = broadcast_if_small(part_counts.where("_parts > 1"))
    if combine is None:
        if not oversized.isEmpty():
            raise TooManyRowsError(
                f"A group has over {max_rows:,} rows. Pass `combine` to work on it in parts."
            )
        return _apply_to_groups(df, keys, df.columns, func, schema)

    salt = pmod(
        xxhash64(*df.columns, spark_partition_id()), coalesce("_parts", lit(1))
    ).alias("_part")
    salted = join_null_safe(df, oversized, keys, "left").select(*df.columns, salt)
    partial_results = _apply_to_groups(
        salted, [*keys, "_part"], df.columns, func, schema
    )
    return _apply_to_groups(
        partial_results, keys, partial_results.columns, combine, schema
    )
