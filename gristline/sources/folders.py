"""Readers for directory trees in which each file is one example and its parent directory is the label.

Spark's file sources skip empty files and names that start with `_` or `.`, such as a camera's `_DSC1.jpg`.
To include them, the executors list the tree breadth-first using Arrow filesystems.
"""

import itertools
import posixpath
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from gristline.operators.ordering import number_rows
from gristline.operators.relational import union_all
from gristline.plans.bounds import literal_table
from gristline.plans.lineage import checkpoint_rows, new_work_dir
from gristline.plans.parallel import get_shuffle_partitions
from gristline.sources.storage import glob_paths

FILES_PER_BATCH = 256
# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_HIDDEN_PATH_PATTERN = r"(^|/)[_.]"


def _open_filesystem(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, rest = root.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def _qualify_path(spark: SparkSession, root: str) -> str:
    matches = glob_paths(spark, root)
    if len(matches) != 1:
        raise FileNotFoundError(f"{root} is not a single folder.")
    return matches[0]


def list_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Recursively list the `path` (relative to `root`) and `size` of every file whose name ends in `suffix`."""
    root = _qualify_path(spark, root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open_filesystem(root)
        for directory in (
            directory for batch in batches for directory in batch["path"].to_pylist()
        ):
            if entries := fs.get_file_info(
                pyarrow.fs.FileSelector(posixpath.join(base, directory))
            ):
                paths = [
                    posixpath.join(directory, entry.base_name) for entry in entries
                ]
                sizes = pa.array([entry.size for entry in entries], pa.int64())
                yield pa.record_batch({"path": paths, "size": sizes})

    dirs_df = literal_table(spark, [("",)], "path string")
    level_dfs = []
    while not dirs_df.isEmpty():
        entries_df = dirs_df.select("path").mapInArrow(
            list_entries, "path string, size bigint"
        )
        level_dfs.append(
            checkpoint_rows(
                entries_df.repartition(get_shuffle_partitions(spark), "path")
            )
        )
        dirs_df = level_dfs[-1].filter("size IS NULL")
    return union_all(level_dfs).filter(
        col("size").isNotNull() & col("path").endswith(suffix)
    )


def read_text_folders(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Read one row per UTF-8 file, even if empty: `doc_id` (in path order), `text`, `source` (parent directory), `path`."""
    root = _qualify_path(spark, root)

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open_filesystem(root)

        def read_text(path: str) -> str:
            with fs.open_input_file(f"{base}/{path}") as file:
                return file.read().decode(errors="replace")

        for chunk in (
            part
            for batch in batches
            for part in pa.table(batch).to_batches(FILES_PER_BATCH)
        ):
            yield chunk.append_column(
                "text", pa.array(map(read_text, chunk["path"].to_pylist()), pa.string())
            )

    files_df = number_rows(
        list_files(spark, root, suffix).select("path"), ["path"], "doc_id"
    ).rows
    docs_df = files_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_documents, "path string, doc_id bigint, text string"
    )
    return docs_df.selectExpr(
        "doc_id", "text", "try_element_at(split(path, '/'), -2) AS source", "path"
    )


def read_image_folders(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Decode the files that end in `suffix` into the `image_files` schema, with paths relative to `root`.

    Empty or undecodable files keep their path and have nulls in all other columns.
    """
    root = _qualify_path(spark, root)
    is_hidden = col("path").rlike(_HIDDEN_PATH_PATTERN)
    files_df = list_files(spark, root, suffix)
    image_dfs = [
        _decode_images(spark, root, suffix).filter(~is_hidden),
        files_df.filter("size = 0").select("path"),
    ]
    if not (hidden_df := files_df.filter(is_hidden & (col("size") > 0))).isEmpty():
        staged_df = _decode_images(spark, _stage_hidden_files(hidden_df, root), suffix)
        image_dfs.append(
            staged_df.withColumn("path", regexp_replace("path", "(^|/)x", "$1"))
        )
    return union_all(image_dfs)


def _stage_hidden_files(files_df: DataFrame, root: str) -> str:
    """Copy files to a shared staging directory, prefixing each path component with `x` so Spark does not skip them."""
    staging_dir = new_work_dir(files_df.sparkSession, "hidden-pictures")

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (source_fs, source_base), (target_fs, target_base) = _open_filesystem(
            root
        ), _open_filesystem(staging_dir)
        for batch in batches:
            for path in batch["path"].to_pylist():
                target_path = target_base + f"/{path}".replace("/", "/x")
                target_fs.create_dir(posixpath.dirname(target_path))
                pyarrow.fs.copy_files(
                    f"{source_base}/{path}", target_path, source_fs, target_fs
                )
            yield batch

    files_df.select("path").mapInArrow(copy_files, "path string").write.save(
        format="noop", mode="append"
    )
    return staging_dir


def _decode_images(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    @arrow_udf("array<smallint>")
    def to_rgb_pixels(data: pa.Array, channel_counts: pa.Array) -> pa.Array:
        """Convert colour images from Spark's BGR or BGRA channel order to RGB."""
        images = [
            np.frombuffer(image_bytes.as_buffer(), np.uint8)
            .reshape(-1, abs(num_channels))[:, 2::-1]
            .ravel()
            for image_bytes, num_channels in zip(data, channel_counts.to_pylist())
        ]
        offsets = pa.array(
            itertools.accumulate(map(len, images), initial=0), pa.int32()
        )
        return pa.ListArray.from_arrays(
            offsets, np.concatenate(images).astype(np.int16)
        )

    uri = url_decode(replace(col("image.origin"), lit("+"), lit("%2B")))
    # Spark formats a URI with no host as `file:///`, whereas Hadoop uses `file:/`.
    path = substr(regexp_replace(uri, "^([a-z0-9]+):///", "$1:/"), lit(len(root) + 2))
    return (
        spark.read.format("image")
        .load(root, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}")
        .select(
            path.alias("path"),
            expr("nullif(image.height, -1) AS height"),
            expr("nullif(image.width, -1) AS width"),
            expr("nullif(least(image.nChannels, 3), -1) AS channels"),
            when(
                col("image.height") > 0, to_rgb_pixels("image.data", "image.nChannels")
            ).alias("pixels"),
        )
    )
