"""Readers that load a raw table with its declared schema from any supported source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gristline.operators.cleaning import conform_to_schema
from gristline.sources.archives import read_zipped_csv
from gristline.sources.database import read_database
from gristline.sources.delimited import DEFAULT_NULL, read_csv
from gristline.sources.schemas import FREE_TEXT_TABLES, SCHEMAS
from gristline.sources.storage import count_paths

FILE_FORMATS = ("parquet", "zip", "csv")


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of the table `name` in a directory of Parquet tables."""
    return f"{tables_dir}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load the table `name` from a directory of Parquet tables."""
    return read_table(spark, table_path(tables_dir, name), name)


def locate_table(spark: SparkSession, source: str, name: str) -> str:
    """Resolve the table `name` to a JDBC URL, or to a path under `source` in any supported format."""
    if source.startswith("jdbc:"):
        return source
    for suffix in FILE_FORMATS:
        if count_paths(spark, path := f"{source}/{name}.{suffix}"):
            return path
    raise FileNotFoundError(
        f"{source} holds no table {name} as {', '.join(FILE_FORMATS)}."
    )


def detect_format(spark: SparkSession, location: str) -> str | None:
    """Return 'jdbc' for a database URL, otherwise the supported extension of the location or its files, if any."""
    if location.startswith("jdbc:"):
        return "jdbc"
    suffix = location.rstrip("/").rpartition(".")[2]
    if suffix in FILE_FORMATS:
        return suffix
    return next(
        (fmt for fmt in FILE_FORMATS if count_paths(spark, f"{location}/*.{fmt}")), None
    )


def read_table(
    spark: SparkSession, location: str, name: str, null_value: str = DEFAULT_NULL
) -> DataFrame:
    """Read the raw table `name` from Parquet, CSV, zipped CSV, or the database at a JDBC URL."""
    schema = SCHEMAS[name]
    match detect_format(spark, location):
        case "parquet":
            return spark.read.schema(schema).parquet(location)
        case "jdbc":
            return conform_to_schema(
                read_database(spark, location, name, _row_key(schema)), schema
            )
        case "zip":
            return read_zipped_csv(
                spark, location, schema, _row_key(schema), null_value
            )
        case _:
            return read_csv(
                spark,
                location,
                schema,
                multiline=name in FREE_TEXT_TABLES,
                null_value=null_value,
            )


def _row_key(schema: str) -> str:
    return StructType.fromDDL(schema).names[0]
