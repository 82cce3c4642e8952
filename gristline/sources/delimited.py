"""Reader and writer for CSV files with a header. Data round-trips unchanged through `write_csv` and `read_csv`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gristline.operators.cleaning import normalise_column_name, normalise_column_names

# An empty field is null and a quoted empty field is an empty string, so the null marker must be non-empty.
DEFAULT_NULL = "\\N"
# Despite its name, turning `enforceSchema` off makes Spark check the header of every file.
READ_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "nullValue": DEFAULT_NULL,
    "mode": "FAILFAST",
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str | None = None,
    sep: str = ",",
    multiline: bool = False,
    null_value: str = DEFAULT_NULL,
    quote: str = '"',
) -> DataFrame:
    """Read delimited files, skipping only the header line of each.

    Header names are matched to `schema` in any order, ignoring case and treating whitespace as underscores.
    A missing column, a malformed value or a header mismatch between files is an error. Without a schema the
    types are inferred, which reads the files twice. `multiline` allows quoted line breaks, including in the
    header, but makes the files non-splittable.
    """
    options = READ_OPTIONS | {
        "sep": sep,
        "multiLine": multiline,
        "nullValue": null_value,
    }
    options |= {"quote": quote, "escape": quote}
    if schema is None:
        return normalise_column_names(
            spark.read.options(**options).csv(path, inferSchema=True)
        )

    declared_types = {
        field.name: field.dataType for field in StructType.fromDDL(schema)
    }
    header = spark.read.options(**options).csv(path).columns
    columns = [normalise_column_name(name) for name in header]
    if missing_columns := [name for name in declared_types if name not in columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}.")
    read_schema = StructType(
        [
            StructField(raw, declared_types.get(name, StringType()))
            for raw, name in zip(header, columns)
        ]
    )
    return (
        spark.read.options(**options)
        .csv(path, read_schema)
        .toDF(*columns)
        .select(*declared_types)
    )


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write `df` to a new directory of CSV files, each with a header."""
    df.write.options(**WRITE_OPTIONS).csv(path, sep=sep)
