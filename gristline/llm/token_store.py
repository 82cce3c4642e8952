"""Store a corpus as one stream of token ids in `doc_id` order, in rANS blocks that can be decoded in parallel.

A store is a directory of three Parquet tables, so Spark's commit protocol handles failed or duplicate task attempts:

- `frequencies`: the frequency table shared by all blocks, computed over the whole corpus.
- `blocks`: whole documents, up to about two million ids per block, with the fields of `rans.Block`.
- `shards`: the stream offset of each write task's first block. It is written last and marks the store as complete.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gristline.llm.batches import (
    to_binary_array,
    to_list_array,
    map_batch_slices,
    lengths_to_offsets,
    cache_per_worker,
    slice_batch,
)
from gristline.llm.chunks import (
    get_id_dtype,
    read_tokenizer,
    unpack_ids,
    get_vocabulary_size,
    with_packed_ids,
)
from gristline.llm.frames import ROW_GROUP_BYTES, stage
from gristline.llm.rans import Block, RansCodec, normalize_frequencies
from gristline.plans.bounds import literal_table

BLOCK_SCHEMA = """
    shard int, start_in_shard bigint, first_doc_id bigint, last_doc_id bigint, doc_ids array<bigint>,
    lengths array<int>, n_symbols int, lanes int, checkpoints binary, words binary"""

# Blocks are few, large and already compressed.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def write_token_store(
    documents: DataFrame, store_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize every text, append `end_id`, and write the token ids to a new store in ascending `doc_id` order.

    A null or empty text is stored as just `end_id`, and a long text enlarges its block rather than being split. Null
    `doc_id`s sort first, and ties are broken by the hash of the token ids. Duplicate rows are preserved, and empty
    input produces an empty store.
    """
    spark = documents.sparkSession
    tokenizer_definition = read_tokenizer(tokenizer_path)
    vocab_size = max(get_vocabulary_size(tokenizer_definition), end_id + 1)
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    tokenized = stage(
        with_packed_ids(texts, tokenizer_definition, end_id, get_id_dtype(vocab_size)),
        "token-ids",
    )

    frequencies = normalize_frequencies(_count_token_ids(tokenized, vocab_size))
    frequency_table = pa.table(
        {"id": np.arange(len(frequencies)), "frequency": frequencies}
    )
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{store_dir}/frequencies"
    )

    blocks = _encode_blocks(
        _sort_in_stream_order(tokenized),
        get_id_dtype(vocab_size),
        cache_per_worker(spark, RansCodec, frequencies),
    )
    blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{store_dir}/blocks")

    shard_sizes = dict(
        sorted(
            _read_blocks(spark, store_dir)
            .groupBy("shard")
            .agg(F.sum("n_symbols"))
            .collect()
        )
    )
    shard_starts = zip(
        shard_sizes, itertools.accumulate(shard_sizes.values(), initial=0)
    )
    literal_table(spark, shard_starts, "shard int, start bigint").coalesce(
        1
    ).write.parquet(f"{store_dir}/shards")


def read_token_store(
    spark: SparkSession,
    store_dir: str,
    doc_id_range: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Return `doc_id`, `start` (the token offset in the stream) and `ids` for every stored document.

    `doc_id_range` limits the read to an inclusive range: other blocks are skipped, and decoding starts at the nearest
    checkpoint. `as_bytes` returns `ids` as little-endian 32-bit integers in one binary value instead of an array.
    Reading requires no shuffle. A corrupt block fails the job with `CorruptBlockError`.
    """
    frequencies = (
        spark.read.parquet(f"{store_dir}/frequencies")
        .toArrow()
        .sort_by("id")["frequency"]
        .to_numpy()
    )
    shard_starts = dict(spark.read.parquet(f"{store_dir}/shards").collect())
    get_codec = cache_per_worker(spark, RansCodec, frequencies)

    def decode_block(row: pa.StructScalar) -> pa.RecordBatch:
        doc_ids = row["doc_ids"].values
        offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
        if doc_id_range:
            non_null_doc_ids = doc_ids.drop_null().to_numpy()
            first = doc_ids.null_count + np.searchsorted(
                non_null_doc_ids, doc_id_range[0]
            )
            stop = doc_ids.null_count + np.searchsorted(
                non_null_doc_ids, doc_id_range[1], side="right"
            )
            doc_ids = doc_ids[first:stop]
            offsets = offsets[first : max(first, stop) + 1]
        ids = get_codec().decode(
            Block(*(row[field].as_py() for field in Block._fields)),
            offsets[0],
            offsets[-1],
        )
        starts = (
            shard_starts[row["shard"].as_py()]
            + row["start_in_shard"].as_py()
            + offsets[:-1]
        )
        relative_offsets = offsets - offsets[0]
        values = (
            to_binary_array(ids.astype("<i4", copy=False), relative_offsets).cast(
                pa.binary()
            )
            if as_bytes
            else to_list_array(ids, relative_offsets)
        )
        return pa.record_batch({"doc_id": doc_ids, "start": starts, "ids": values})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            decode_block(row) for batch in batches for row in batch.to_struct_array()
        )

    blocks = _read_blocks(spark, store_dir)
    if doc_id_range:
        within_upper_bound = col("first_doc_id").isNull() | (
            col("first_doc_id") <= doc_id_range[1]
        )
        blocks = blocks.where(
            within_upper_bound & (col("last_doc_id") >= doc_id_range[0])
        )
    return blocks.mapInArrow(
        decode,
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}",
    )


def _read_blocks(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(BLOCK_SCHEMA).parquet(f"{store_dir}/blocks")


def _count_token_ids(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    def count_tokens(batch_slice: pa.RecordBatch) -> list[np.ndarray]:
        counts = np.bincount(
            unpack_ids(batch_slice["packed"], get_id_dtype(vocab_size))[0]
        )
        return [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts = map_batch_slices(
        tokenized.select("packed"), "packed", "id int, n bigint", count_tokens
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["id"].to_numpy(), totals["n"].to_numpy(), vocab_size)


def _sort_in_stream_order(tokenized: DataFrame) -> DataFrame:
    """Range-partition and sort the rows. The source partition id is the last key, so duplicates can be split too."""
    keyed = tokenized.withColumns(
        {"content": xxhash64("packed"), "origin": spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange("doc_id", "content", "origin")
    return partitioned.sortWithinPartitions("doc_id", "content").select(
        "doc_id", "packed"
    )


def _encode_blocks(
    sorted_df: DataFrame, id_dtype: np.dtype, get_codec: Callable[[], RansCodec]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(BLOCK_SCHEMA))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start = TaskContext.get().partitionId(), 0
        for batch_slice in (
            batch_slice
            for batch in batches
            for batch_slice in slice_batch(batch, "packed")
        ):
            (ids, offsets), doc_ids = (
                unpack_ids(batch_slice["packed"], id_dtype),
                batch_slice["doc_id"].to_pylist(),
            )
            row = (
                shard,
                start,
                doc_ids[0],
                doc_ids[-1],
                doc_ids,
                np.diff(offsets),
                *get_codec().encode(ids),
            )
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)
            start += len(ids)

    return sorted_df.mapInArrow(encode, BLOCK_SCHEMA)
