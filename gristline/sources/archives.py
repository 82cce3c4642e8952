"""Reader for CSV files inside zip archives."""

import csv
import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gristline.operators.cleaning import conform_to_schema, normalise_column_name
from gristline.operators.ordering import number_rows

# Archive members are decompressed and parsed in blocks of this size. A longer record is an error.
BLOCK_BYTES = 32 << 20
_PROVENANCE_COLUMNS = ("_archive", "_member", "_record")


def _read_member_batches(
    archive: zipfile.ZipFile, member: str, columns: list[str], null_value: str
) -> Iterator[pa.RecordBatch]:
    """Yield batches of `columns` as strings, plus a `_record` index that is 0 for the header."""
    with io.TextIOWrapper(
        archive.open(member), encoding="utf-8-sig", newline=""
    ) as text:
        header = [
            normalise_column_name(name)
            for name in next(filter(None, csv.reader(text)), [])
        ]
    if not header:
        return
    read_options = pyarrow.csv.ReadOptions(
        column_names=header, block_size=BLOCK_BYTES, use_threads=False
    )
    convert_options = pyarrow.csv.ConvertOptions(
        column_types=dict.fromkeys(columns, pa.string()),
        include_columns=columns,
        include_missing_columns=True,
        null_values=["", null_value],
        strings_can_be_null=True,
    )
    parse_options = pyarrow.csv.ParseOptions(newlines_in_values=True)
    offset = 0
    with archive.open(member) as content:
        for batch in pyarrow.csv.open_csv(
            content, read_options, parse_options, convert_options
        ):
            yield batch.append_column(
                "_record", pa.array(offset + np.arange(batch.num_rows))
            )
            offset += batch.num_rows


def read_zipped_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    row_id_col: str | None = None,
    null_value: str = "",
) -> DataFrame:
    """Read every `.csv` member of the zip archives at `path`, matching columns by name. Other members are skipped.

    Each archive is decompressed incrementally by a single task. Columns missing from a member are null.
    Nulls in `row_id_col` are filled with the row number, ordered by archive, member and record.
    """
    columns = StructType.fromDDL(schema).names

    def read_archive(
        archive_path: pa.Scalar, content: pa.Scalar
    ) -> Iterator[pa.RecordBatch]:
        with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
            for member in archive.namelist():
                if member.lower().endswith(".csv") and not member.startswith(
                    "__MACOSX/"
                ):
                    for batch in _read_member_batches(
                        archive, member, columns, null_value
                    ):
                        with_archive = batch.append_column(
                            "_archive", pa.repeat(archive_path, batch.num_rows)
                        )
                        yield with_archive.append_column(
                            "_member", pa.repeat(member, batch.num_rows)
                        )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(batch["path"], batch["content"]):
                yield from read_archive(archive_path, content)

    archives_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    )
    raw_schema = ", ".join(
        [
            *(f"`{name}` string" for name in columns),
            "_record bigint, _archive string, _member string",
        ]
    )
    records_df = (
        archives_df.select("path", "content")
        .mapInArrow(extract_records, raw_schema)
        .filter("_record > 0")
    )
    if row_id_col is not None:
        numbered_df = number_rows(records_df, _PROVENANCE_COLUMNS, "_position").rows
        filled_df = numbered_df.selectExpr(
            "*", f"coalesce(bigint(`{row_id_col}`), _position) AS _filled"
        )
        records_df = filled_df.drop(row_id_col).withColumnRenamed("_filled", row_id_col)
    return conform_to_schema(records_df, schema)
