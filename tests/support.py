"""Helpers for building small tables and comparing results."""

import decimal
import math
import os
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Executor, Future
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristline.plans.bounds import literal_table
from gristline.sources.schemas import SCHEMAS

Query = Callable[[SparkSession, str], DataFrame]


def sample_folder(name: str) -> Path:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    return Path(os.environ["TEST_DATA_DIR"]) / name


def table(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame in the active Spark session."""
    return literal_table(SparkSession.active(), rows, schema)


def write_raw_table(folder: Path, name: str, **columns: Sequence) -> str:
    """Write the raw table `name` as Parquet, filling omitted columns with nulls, and return its path."""
    num_rows = len(next(iter(columns.values()), ()))
    path = folder / f"{name}.parquet"
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(
        pa.table(
            {field: columns.get(field, [None] * num_rows) for field in schema.names},
            schema,
        ),
        path,
    )
    return str(path)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under `folder` and return the folder's path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def png(pixels: Sequence) -> bytes:
    """Encode rows of greyscale values or RGB triples as PNG bytes."""

    def encode_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    image = np.array(pixels, np.uint8)
    header = struct.pack(
        ">IIBBBBB", image.shape[1], len(image), 8, 2 if image.ndim == 3 else 0, 0, 0, 0
    )
    compressed_data = zlib.compress(
        b"".join(b"\0" + scanline.tobytes() for scanline in image)
    )
    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", header)
        + encode_chunk(b"IDAT", compressed_data)
        + encode_chunk(b"IEND", b"")
    )


def collect_tuples(rows: DataFrame, *columns) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sorted(
        map(tuple, (rows.select(*columns) if columns else rows).collect()),
        key=_sort_key,
    )


def get_physical_plan(rows: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written by its Spark jobs."""
    sc = SparkSession.active().sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(60_000)
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def _sort_key(row: Sequence) -> tuple:
    key_parts = [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]
    return tuple((is_null, 0 if is_null else value) for is_null, value in key_parts)


def _is_close(actual, expected) -> bool:
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, (float, decimal.Decimal)) and actual is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending")
        for f in actual.schema
        if not pa.types.is_nested(f.type) and f.type != pa.float64()
    ]
    sorted_tables = (
        arrow_table.sort_by(sort_keys).to_pydict().values()
        for arrow_table in (actual, expected)
    )
    for actual_row, expected_row in zip(*(zip(*columns) for columns in sorted_tables)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC from the mean rank of the positive examples."""
    num_positives = int(labels.sum())
    return (scores.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def f1_score(labels: pd.Series, predictions: pd.Series) -> float:
    """Compute the F1 score for the positive class (label 1)."""
    return 2 * (labels * predictions).sum() / (labels + predictions).sum()


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `a` and `b` by brute force."""
    return sum(
        (a_column[:, None] - b_column) ** 2 for a_column, b_column in zip(a.T, b.T)
    )


class Tables:
    """A folder of raw tables that can be queried with both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        self._started: dict[Query, Future] = {}
        for path in folder.glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            self._duckdb.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )

    def start(self, queries: Iterable[Query], pool: Executor) -> None:
        """Submit queries to `pool` to precompute results for later tests."""
        self._started = {query: pool.submit(self._compute, query) for query in queries}

    def result(self, query: Query) -> pa.Table:
        """Return a Spark query's result as an Arrow table, running the query if it was not already submitted."""
        return (
            self._started[query].result()
            if query in self._started
            else self._compute(query)
        )

    def _compute(self, query: Query) -> pa.Table:
        df = query(self.spark, self.folder)
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
            get_physical_plan(df),
        )
        return df.toArrow()

    def expected(self, sql: str) -> pa.Table:
        """Run `sql` in DuckDB and return the result as an Arrow table."""
        return pa.table(self._duckdb.sql(sql))

    def run(self, query: Query) -> pd.DataFrame:
        """Return a Spark query's result as a pandas DataFrame."""
        return self.result(query).to_pandas()

    def sql(self, sql: str) -> pd.DataFrame:
        """Run `sql` in DuckDB and return the result as a pandas DataFrame."""
        return self.expected(sql).to_pandas()
