"""Deduplicate lines across documents using an incrementally built index.

The index is a set of sorted runs: tables of (line hash, document count), bucketed and sorted by hash. A sort-merge
anti-join removes the keys of a new batch that already meet the threshold in a run, and the rest are written as a
level 0 run. Whenever a level has `fan_in` runs, they are compacted into one run at the next level. All runs use the
same bucketing, so neither joins nor compaction shuffle the index.
"""

import functools
import itertools
import re
import uuid
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from gristline.functions.arrays import evaluate_once
from gristline.llm.batches import to_list_array, map_column, to_python_list
from gristline.llm.frames import document_key, stage
from gristline.plans.bounds import hint_broadcast_if_small
from gristline.plans.joins import join_lookup_with_salting
from gristline.plans.lineage import new_work_dir
from gristline.plans.parallel import get_shuffle_partitions
from gristline.sources.storage import glob_paths

_RUN_NAME = re.compile(r"/level(\d+)-batches(\d+)-(\d+)-buckets(\d+)-min(\d+)-\w+$")


class IndexRun(NamedTuple):
    """Metadata for a stored run covering batches `first_batch` through `last_batch`."""

    path: str
    level: int
    first_batch: int
    last_batch: int
    buckets: int
    min_documents: int


def line_keys(documents: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `document`, `line_no` and a 128-bit hash `key` per normalized line of at least `min_length` code points.

    Text is split on line feeds. Lines are normalized by trimming ASCII whitespace and lowercasing ASCII letters.
    """

    def hash_lines(texts: pa.Array) -> list[pa.Array]:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        normalized = pc.ascii_trim_whitespace(lines.values)
        hashes = list(
            map(
                xxhash.xxh3_128_digest,
                to_python_list(normalized.cast(pa.large_binary())),
            )
        )
        too_short = np.asarray(pc.utf8_length(normalized)) < min_length
        return [
            to_list_array(
                pa.array(hashes, pa.binary(), mask=too_short), lines.offsets.to_numpy()
            )
        ]

    keyed = map_column(
        documents.select(document_key().alias("document"), "text"),
        "text",
        "keys array<binary>",
        hash_lines,
    )
    return keyed.select("document", posexplode("keys").alias("line_no", "key")).filter(
        "key IS NOT NULL"
    )


class LineIndex:
    """An index, stored as runs in `index_dir`, for finding line keys that occur in at least `min_documents` documents.

    Documents are identified by `doc_id`, and each must appear in only one batch. A run becomes visible only when fully
    written, so an interrupted batch or compaction leaves the index unchanged. Superseded runs are ignored but not
    deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_documents: int = 10,
        fan_in: int = 3,
    ):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1 and fan_in at least 2.")
        self._spark = spark
        self._folder = index_dir
        self._min_documents = min_documents
        self._fan_in = fan_in
        runs = self.runs()
        if any(run.min_documents != min_documents for run in runs):
            raise ValueError(
                f"{index_dir} stops counting at {runs[0].min_documents} documents, not {min_documents}."
            )
        self._buckets = runs[0].buckets if runs else get_shuffle_partitions(spark)

    def runs(self) -> list[IndexRun]:
        """Return the active runs, oldest first."""
        paths = [
            path.removesuffix("/_SUCCESS")
            for path in glob_paths(self._spark, f"{self._folder}/*/_SUCCESS")
        ]
        committed_runs = [
            IndexRun(path, *map(int, _RUN_NAME.search(path).groups())) for path in paths
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(
            committed_runs, key=lambda run: (run.first_batch, -run.level)
        ):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch's `line_keys` to the index. Batch ids start at 0, and already indexed batches are skipped."""
        runs = self.runs()
        next_batch_id = runs[-1].last_batch + 1 if runs else 0
        if batch_id > next_batch_id:
            raise ValueError(
                f"Batch {next_batch_id} must be added before batch {batch_id}."
            )
        if batch_id == next_batch_id:
            counts = (
                lines.select("key", "document.doc_id")
                .distinct()
                .groupBy("key")
                .agg(count("*").alias("n"))
            )
            counts = counts.repartition(self._buckets, "key")
            for run in runs:
                frequent_keys = self._read(run).filter(col("n") >= self._min_documents)
                counts = counts.join(frequent_keys.hint("merge"), "key", "left_anti")
            self._write(counts, 0, batch_id, batch_id)
        self._compact()

    def repeated_keys(self) -> DataFrame:
        """Return the keys that occur in at least `min_documents` documents across all indexed batches."""
        runs = self.runs()
        counts = (
            self._merged(runs)
            if runs
            else self._spark.createDataFrame([], "key binary, n bigint")
        )
        return counts.filter(col("n") >= self._min_documents).select("key")

    def strip(self, documents: DataFrame, lines: DataFrame) -> DataFrame:
        """Remove repeated lines from `documents`, given their `line_keys` in `lines`. See `drop_repeated_lines`."""
        repeated_lines = join_lookup_with_salting(
            lines,
            stage(self.repeated_keys(), "repeated-keys"),
            "key",
            "document",
            "left_semi",
        )
        lines_to_drop = repeated_lines.groupBy("document").agg(
            collect_set("line_no").alias("line_nos")
        )
        lines_to_drop = hint_broadcast_if_small(stage(lines_to_drop, "dropped-lines"))

        keyed_documents = documents.select(
            struct("*").alias("row"), document_key().alias("document")
        )
        joined = keyed_documents.join(lines_to_drop, "document", "left").select(
            "row",
            split(coalesce("row.text", lit("")), "\n").alias("lines"),
            coalesce("line_nos", array().cast("array<int>")).alias("dropped"),
        )

        def concat_remaining_lines(lines: Column) -> Column:
            line_nos = array_except(sequence(lit(0), size(lines) - 1), "dropped")
            return array_join(transform(line_nos, lambda line_no: lines[line_no]), "\n")

        # Evaluate `lines` once, or predicate pushdown of a filter on the new text would repeat the split for every line.
        row = col("row").withField(
            "text", evaluate_once(col("lines"), concat_remaining_lines)
        )
        row = row.withField("n_lines", size("lines").cast("bigint"))
        return joined.select(
            row.withField("n_dropped", size("dropped").cast("bigint")).alias("row")
        ).select("row.*")

    def _compact(self) -> None:
        for level, group in itertools.groupby(self.runs(), key=lambda run: run.level):
            if len(level_runs := list(group)) >= self._fan_in:
                self._write(
                    self._merged(level_runs),
                    level + 1,
                    level_runs[0].first_batch,
                    level_runs[-1].last_batch,
                )
                return self._compact()

    def _merged(self, runs: list[IndexRun]) -> DataFrame:
        # The filter forces a row-based union. For a union of bare columnar scans, Spark 4.1 plans as if the buckets
        # were aligned but does not align them at execution time.
        entries = functools.reduce(DataFrame.union, map(self._read, runs)).filter(
            "n > 0"
        )
        return entries.groupBy("key").agg(F.sum("n").alias("n"))

    def _write(
        self, counts: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        """Write a run through a short-lived external table, since Spark supports bucketing only for catalog tables."""
        table = f"line_run_{uuid.uuid4().hex}"
        run_name = f"level{level}-batches{first_batch}-{last_batch}-buckets{self._buckets}-min{self._min_documents}-{table}"
        writer = (
            counts.write.format("parquet").bucketBy(self._buckets, "key").sortBy("key")
        )
        writer.option("path", f"{self._folder}/{run_name}").saveAsTable(table)
        self._spark.sql(f"DROP TABLE {table}")

    def _read(self, run: IndexRun) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        location = run.path.replace("'", r"\'")
        self._spark.sql(
            f"""
            CREATE TABLE {table} (key binary, n bigint) USING parquet
            CLUSTERED BY (key) SORTED BY (key) INTO {run.buckets} BUCKETS LOCATION '{location}'"""
        )
        counts = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return counts


def deduplicate_batch(
    index: LineIndex, documents: DataFrame, batch_id: int, min_length: int = 1
) -> DataFrame:
    """Add a batch to `index` and return its documents without the lines that the updated index marks as repeated."""
    lines = stage(line_keys(documents, min_length), "line-keys")
    index.add(lines, batch_id)
    return index.strip(documents, lines)


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    num_batches: int = 4,
) -> DataFrame:
    """Remove every line whose key occurs in at least `min_documents` distinct `doc_id`s.

    The input is fully indexed before any line is removed, so `num_batches` does not affect the result. All rows,
    including duplicates, and all columns are preserved. `text` contains the remaining lines, and `n_lines` (the
    original line count) and `n_dropped` are added or replaced. A null text counts as one empty line and becomes an
    empty string. Texts are never truncated, and empty input produces empty output.
    """
    spark = documents.sparkSession
    index = LineIndex(spark, new_work_dir(spark, "line-index"), min_documents)
    lines = stage(line_keys(documents, min_length), "line-keys")
    for batch_id in range(num_batches):
        index.add(
            lines.filter(
                pmod(xxhash64("document.doc_id"), lit(num_batches)) == batch_id
            ),
            batch_id,
        )
    return index.strip(documents, lines)
