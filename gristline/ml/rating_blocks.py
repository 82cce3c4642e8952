"""Partition ratings by user once, so that every later pass reads all of a user's ratings in a single task."""

import math
import pickle
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gristline.plans.bounds import collect_if_small
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import get_parallelism, pack_partitions

# Capped because every task receives the factor vectors of all movies.
MAX_MOVIES = 150_000
MAX_BLOCK_RATINGS = 2_000_000
MIN_BLOCK_RATINGS = 50_000
RATINGS_PER_BATCH = 20_000


class IdIndex(NamedTuple):
    """The distinct user or movie `ids`, and each rating's index (`slot`) into them."""

    ids: pa.Array
    slot: np.ndarray

    def groups(self, mask: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of slots with the same number of ratings in `mask`, and a row of rating positions per slot."""
        positions = np.flatnonzero(mask)
        slots = self.slot[mask]
        positions = positions[np.argsort(slots, kind="stable")]
        counts = np.bincount(slots)
        offsets = np.cumsum(counts) - counts
        for count in np.unique(counts[counts > 0]):
            group_slots = np.flatnonzero(counts == count)
            batch_size = math.ceil(RATINGS_PER_BATCH / count)
            for start in range(0, len(group_slots), batch_size):
                batch_slots = group_slots[start : start + batch_size]
                yield batch_slots, positions[
                    offsets[batch_slots, None] + np.arange(count)
                ]


class RatingBlock(NamedTuple):
    """All ratings for one partition of users. Movie slots are consistent across blocks."""

    users: IdIndex
    movies: IdIndex
    rating: np.ndarray
    fold: np.ndarray


class RatingBlocks(NamedTuple):
    """One checkpointed row per block, a `catalog` mapping movie `id` to `slot`, and the SQL type of the user ids."""

    packed: DataFrame
    catalog: DataFrame
    n_movies: int
    user_type: str

    def map(
        self, func: Callable[[RatingBlock], Iterator[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply `func` to every block and return the resulting rows, without a shuffle."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pickled_block in batch["packed"]:
                    yield from func(pickle.loads(pickled_block.as_buffer()))

        return self.packed.mapInArrow(map_batches, schema)


def partition_by_user(ratings: DataFrame, fold: str = "0") -> RatingBlocks | DataFrame:
    """Partition stored or checkpointed ratings into blocks by user.

    Return `ratings` unchanged if it is empty or has too many movies to broadcast their factors.
    """
    spark = ratings.sparkSession
    counts = collect_if_small(
        checkpoint_rows(ratings.groupBy("movie_id").count()), MAX_MOVIES
    )
    if counts is None or not counts.num_rows:
        return ratings
    movie_ids = counts["movie_id"].combine_chunks().sort()
    n_ratings = pc.sum(counts["count"]).as_py()

    def build_block(batches: Iterator[pa.RecordBatch]) -> RatingBlock:
        table = pa.Table.from_batches(list(batches)).sort_by("user_id")

        def build_index(key: str, ids: pa.Array) -> IdIndex:
            return IdIndex(
                ids,
                pc.index_in(table[key], ids)
                .to_numpy()
                .astype(np.min_scalar_type(len(ids))),
            )

        users = build_index("user_id", table["user_id"].unique())
        movies = build_index("movie_id", movie_ids)
        return RatingBlock(
            users, movies, table["rating"].to_numpy(), table["fold"].to_numpy()
        )

    n_blocks = math.ceil(
        max(
            n_ratings / MAX_BLOCK_RATINGS,
            min(get_parallelism(spark), n_ratings / MIN_BLOCK_RATINGS),
        )
    )
    projected_df = ratings.selectExpr(
        "user_id", "movie_id", "double(rating) AS rating", f"smallint({fold}) AS fold"
    )
    packed = checkpoint_rows(
        pack_partitions(projected_df.repartition(n_blocks, "user_id"), build_block)
    )
    catalog = spark.createDataFrame(
        pa.table({"id": movie_ids, "slot": np.arange(len(movie_ids))})
    )
    return RatingBlocks(
        packed, catalog, len(movie_ids), dict(ratings.dtypes)["user_id"]
    )
