"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from gristline.functions.draws import uniform
from gristline.plans.bounds import hint_broadcast_if_small
from gristline.plans.lineage import new_work_dir

ROW_GROUP_BYTES = 16 << 20


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared work directory so that it survives executor loss.

    Unlike a checkpoint, the staged table supports column pruning and provides size statistics for query planning.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, compression="zstd"
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same `doc_id`."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def exclude_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is not in `excluded`, preserving all columns."""
    excluded_ids = hint_broadcast_if_small(
        stage(excluded.select("doc_id").distinct(), "unwanted")
    )
    return documents.join(
        excluded_ids,
        documents["doc_id"].eqNullSafe(excluded_ids["doc_id"]),
        "left_anti",
    )


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample at most `limit` rows for model fitting, selected by the hash of `key_cols`.

    A prefilter reduces the scan output to a small multiple of `limit`, regardless of the number of partitions.
    """
    sample_key = uniform(*key_cols, seed="sample")
    return (
        df.filter(sample_key < 4 * limit / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(limit)
    )
