"""Cleaning and validation of column names, schemas, missing values and duplicate keys."""

import itertools
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DoubleType, FloatType, NullType, NumericType, StructType

from gristline.functions.literals import literal, quoted
from gristline.operators.relational import join_null_safe


class InvalidInputError(ValueError):
    """Raised when input data does not meet a job's requirements."""


def normalise_column_name(name: str) -> str:
    """Trim and lowercase a column name, replacing each run of whitespace with an underscore."""
    return re.sub(r"\s+", "_", name.strip()).lower()


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to each name that duplicates an earlier one, ignoring case as Spark does."""
    seen: dict[str, str] = {}
    for name in names:
        suffixed = (f"{name}_{suffix}" for suffix in itertools.count(2))
        unique_name = next(
            option
            for option in itertools.chain([name], suffixed)
            if option.lower() not in seen
        )
        seen[unique_name.lower()] = unique_name
    return list(seen.values())


def normalise_column_names(df: DataFrame, strip_prefix: bool = False) -> DataFrame:
    """Normalise all column names, optionally keeping only the part after the last dot."""
    names = [
        normalise_column_name(name.rpartition(".")[2] if strip_prefix else name)
        for name in df.columns
    ]
    if len(set(names)) < len(names):
        raise InvalidInputError(
            f"The columns {df.columns} would not keep different names."
        )
    return df.toDF(*names)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL schema."""
    fields = StructType.fromDDL(schema)
    return df.select(
        *(
            col(quoted(field.name)).cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def require_columns(df: DataFrame, schema: str) -> None:
    """Raise if a column in `schema` is missing or has an incompatible type. Numeric types are interchangeable."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in StructType.fromDDL(schema):
        actual = actual_types.get(field.name)
        expected = field.dataType
        both_numeric = isinstance(actual, NumericType) and isinstance(
            expected, NumericType
        )
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual not in (expected, NullType()) and not both_numeric:
            errors.append(
                f"{field.name} is {actual.simpleString()} instead of {expected.simpleString()}"
            )
    if errors:
        raise InvalidInputError("Unusable input: " + "; ".join(errors) + ".")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Aggregates skip nulls, whereas a single NaN propagates through a sum."""
    float_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_columns}
    )


def missing_columns(columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the `columns` that are null in each row."""
    name_exprs = ", ".join(
        f"IF({quoted(name)} IS NULL, {literal(name)}, NULL)" for name in columns
    )
    return expr(f"concat_ws(',', {name_exprs})")


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row."""
    counts = df.selectExpr(*(f"count({quoted(name)})" for name in df.columns)).first()
    return df.drop(*(name for name, count in zip(df.columns, counts) if count == 0))


def with_duplicate_flag(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Add an `is_duplicate` flag that is true if another row has the same keys and a lower `order_column` value."""
    first_positions = df.groupBy(*keys).agg(F.min(order_column).alias("_first"))
    is_duplicate = expr(f"{quoted(order_column)} > _first")
    return (
        join_null_safe(df, first_positions, keys)
        .withColumn("is_duplicate", is_duplicate)
        .drop("_first")
    )


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting rows (`n_rows`), distinct keys (`n_keys`) and their difference (`n_repeated`)."""
    return (
        df.groupBy(*keys)
        .count()
        .selectExpr("coalesce(sum(count), 0) AS n_rows", "count(*) AS n_keys")
        .selectExpr("*", "n_rows - n_keys AS n_repeated")
    )


def training_rows(df: DataFrame) -> DataFrame:
    """Return the rows not flagged `is_test`. Raise if there are none, since no model could be fitted."""
    train_df = df.filter("NOT is_test") if "is_test" in df.columns else df
    if train_df.isEmpty():
        raise InvalidInputError("There are no usable rows to train on.")
    return train_df


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the DataFrame contains duplicate keys."""
    if n_duplicates := key_counts(df, keys).first().n_repeated:
        raise InvalidInputError(
            f"{', '.join(keys)} must be unique, but {n_duplicates:,} rows repeat a key."
        )
