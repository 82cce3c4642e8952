"""JDBC reader for relational databases."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

FETCH_SIZE = "10000"


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    partition_col: str,
    num_partitions: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table or a `(SELECT ...) alias` subquery, range-partitioned on an integer column.

    The bounds of `partition_col` are computed in the database, then each of `num_partitions` tasks reads one range.
    """
    options = {"fetchsize": FETCH_SIZE, **(properties or {})}
    bounds_query = f"(SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}) bounds"
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=options
    ).first()
    if lower_bound is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        partition_col,
        int(lower_bound),
        int(upper_bound),
        num_partitions,
        properties=options,
    )
