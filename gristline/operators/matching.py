"""Blockwise top-k similarity search between two DataFrames.

Each task processes one block of bounded size and emits only the top matches per row. This avoids shuffling all pairs
and prevents skew by spreading popular items across all blocks.
"""

import functools
import itertools
import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc, spark_partition_id

from gristline.functions.arrays import to_matrix
from gristline.operators.ordering import top_per_group
from gristline.operators.overlaps import Raters
from gristline.plans.bounds import collect_if_small
from gristline.plans.lineage import checkpoint_rows
from gristline.plans.parallel import get_parallelism, group_round_robin, pack_partitions

VECTORS_PER_BLOCK = 10_000
RATINGS_PER_BLOCK = 500_000
SCORES_PER_BATCH = 500_000
ROUND_GROWTH_FACTOR = 6
_EMPTY_THRESHOLDS = pa.table(dict.fromkeys(("id", "match", "n"), np.empty(0, int)))
_DOT_PRODUCT_SCHEMA = "id bigint, match bigint, score double, rank int"


def _map_tiles(
    left: DataFrame, right: DataFrame, func: Callable, schema: str, block_rows: int
) -> DataFrame:
    """Apply `func` to each tile (a pair of left and right blocks). Rows with the same `id` share a block."""
    n_left, n_right = left.count(), right.count()
    n_left_blocks, n_right_blocks = (
        max(1, math.ceil(n_rows / block_rows)) for n_rows in (n_left, n_right)
    )
    # Split the larger side into more blocks if cores would otherwise be idle.
    if n_left > n_right:
        n_left_blocks = max(
            n_left_blocks,
            math.ceil(get_parallelism(left.sparkSession) / n_right_blocks),
        )
    else:
        n_right_blocks = max(
            n_right_blocks,
            math.ceil(get_parallelism(left.sparkSession) / n_left_blocks),
        )

    def to_tiles(df: DataFrame, n_blocks: int, tiles_expr: str) -> GroupedData:
        # If both sides derive from the same DataFrame, Spark prunes their shared columns unless they are aliased.
        aliased = (f"{name} AS {name}" for name in df.columns)
        blocked = df.selectExpr(
            *aliased, f"int(pmod(xxhash64(id), {n_blocks})) AS block"
        )
        return group_round_robin(
            blocked.selectExpr("* EXCEPT (block)", f"explode({tiles_expr}) AS tile"),
            "tile",
        )

    left_tiles = to_tiles(
        left,
        n_left_blocks,
        f"sequence(block * {n_right_blocks}, (block + 1) * {n_right_blocks} - 1)",
    )
    right_tiles = to_tiles(
        right,
        n_right_blocks,
        f"sequence(block, {n_left_blocks * n_right_blocks - 1}, {n_right_blocks})",
    )
    return left_tiles.cogroup(right_tiles).applyInArrow(func, schema)


def _tile_top_dot_products(
    left: pa.Table, right: pa.Table, k: int, as_share: bool
) -> pa.Table:
    """Return the top `k` matches per left row in a tile. A stable sort of the id-ordered right side breaks ties."""
    right = right.sort_by("id")
    left_vectors = to_matrix(left["vector"])
    right_vectors = to_matrix(right["vector"])
    k = min(k, right.num_rows)
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0, int))]
    batch_size = max(1, SCORES_PER_BATCH // max(len(right_vectors), 1))
    for start in range(0, len(left_vectors) if k else 0, batch_size):
        scores = left_vectors[start : start + batch_size] @ right_vectors.T
        rows, columns = np.nonzero(scores >= np.partition(scores, -k)[:, -k, None])
        columns = columns[np.lexsort((-scores[rows, columns], rows))]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
        matches.append(
            tuple(
                array[rank <= k]
                for array in (rows + start, columns, scores[rows, columns], rank)
            )
        )
    left_indices, right_indices, score, rank = map(np.concatenate, zip(*matches))
    if as_share:
        score = score / left_vectors.sum(axis=1)[left_indices]
    columns = [
        left["id"].take(left_indices),
        right["id"].take(right_indices),
        score,
        rank.astype(np.int32),
    ]
    return pa.table(columns, ["id", "match", "score", "rank"])


def _map_batches(df: DataFrame, func: Callable[[pa.Table], pa.Table]) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(pa.table(batch)).to_batches()

    return df.mapInArrow(process_batches, _DOT_PRODUCT_SCHEMA)


def top_dot_products(
    left: DataFrame,
    right: DataFrame,
    k: int,
    as_share: bool = False,
    block_rows: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Find the `k` right rows with the highest dot product for each left row, breaking ties by lowest id.

    Both inputs need a unique bigint `id` and an equal-length `vector` of doubles. The result has `id`,
    `match`, `score` and `rank`. `as_share` divides each score by the left vector's sum after ranking, so that
    ties stay exact. If one side fits in a single block, it is sent to every task to avoid shuffling the other.
    """

    def score_tile(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        return _tile_top_dot_products(left_block, right_block, k, as_share)

    if (collected_right := collect_if_small(right, block_rows)) is not None:
        return _map_batches(left, lambda batch: score_tile(batch, collected_right))
    if (collected_left := collect_if_small(left, block_rows)) is not None:
        candidates = _map_batches(
            right, lambda batch: score_tile(collected_left, batch)
        )
    else:
        candidates = _map_tiles(
            left, right, score_tile, _DOT_PRODUCT_SCHEMA, block_rows
        )
    return top_per_group(candidates.drop("rank"), ["id"], [desc("score"), "match"], k)


def _build_rater_indexes(batches: Iterator[pa.RecordBatch]) -> list[Raters]:
    return Raters.in_parts(
        *(column.to_numpy() for column in pa.Table.from_batches(list(batches)).columns)
    )


def _find_candidates(
    blocks: DataFrame, targets: Broadcast, thresholds: pa.Table, k: int
) -> DataFrame:
    """Find each target's top-k candidates in `blocks`, with the correlation sums over their shared items."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pickled in batch["packed"]:
                for rater_index in pickle.loads(pickled.as_buffer()):
                    yield from rater_index.best_overlaps(targets.value, thresholds, k)

    sums = [
        f"sums[{index}] AS {name}"
        for index, name in enumerate(("n", "a", "b", "aa", "bb", "ab"))
    ]
    return blocks.mapInArrow(
        search, "id bigint, match bigint, sums array<double>"
    ).selectExpr("id", "match", *sums)


def top_overlaps(
    targets: DataFrame, ratings: DataFrame, k: int, block_rows: int = RATINGS_PER_BLOCK
) -> DataFrame:
    """Find the `k` other ids that share the most items with each target, breaking ties by lowest id.

    Both inputs have one row per bigint `id` and `item`, with a `value`. The result has `id`, `match`,
    `n_shared`, and the Pearson `correlation` of the values over shared items (0 if either side is constant).

    `ratings` is range-partitioned by id into blocks once, and each task indexes its block by item. Targets are
    broadcast in batches of about `block_rows` rows, so `ratings` is never replicated. Blocks are searched in rounds of
    increasing size and emit only matches that can beat a target's k-th best from earlier rounds. Later blocks have
    higher ids and lose all ties, so a target is skipped once its top `k` matches share all of its items.
    """
    spark = ratings.sparkSession
    columns = ("id", "item", "double(value) AS value")
    n_batches = max(1, math.ceil(targets.count() / block_rows))
    n_blocks = max(get_parallelism(spark), math.ceil(ratings.count() / block_rows))
    sharded = ratings.selectExpr(*columns).repartitionByRange(n_blocks, "id")
    blocks = checkpoint_rows(
        pack_partitions(sharded, _build_rater_indexes).withColumn(
            "block", spark_partition_id()
        )
    )
    round_bounds = [0, get_parallelism(spark)]
    while round_bounds[-1] < n_blocks:
        round_bounds.append(round_bounds[-1] * ROUND_GROWTH_FACTOR)

    def match_target_batch(batch_id: int) -> DataFrame:
        target_batch = targets.filter(
            f"pmod(xxhash64(id), {n_batches}) = {batch_id}"
        ).selectExpr(*columns)
        broadcast_targets = spark.sparkContext.broadcast(
            target_batch.toArrow().sort_by("id")
        )
        top_k = None
        for start, end in itertools.pairwise(round_bounds):
            round_blocks = blocks.filter(f"block >= {start} AND block < {end}")
            if top_k is None:
                candidates = _find_candidates(
                    round_blocks, broadcast_targets, _EMPTY_THRESHOLDS, k
                )
            else:
                thresholds = (
                    top_k.filter(f"rank = {k}")
                    .select(_EMPTY_THRESHOLDS.column_names)
                    .toArrow()
                )
                candidates = _find_candidates(
                    round_blocks, broadcast_targets, thresholds, k
                ).union(top_k.drop("rank"))
            top_k = checkpoint_rows(
                top_per_group(candidates, ["id"], [desc("n"), "match"], k)
            )
        broadcast_targets.unpersist()
        return top_k

    matches = functools.reduce(
        DataFrame.union, map(match_target_batch, range(n_batches))
    )
    correlation = """
        IF(n * aa - a * a > 1e-12 * n * aa AND n * bb - b * b > 1e-12 * n * bb,
           (n * ab - a * b) / sqrt((n * aa - a * a) * (n * bb - b * b)), 0D) AS correlation
    """
    return matches.selectExpr("id", "match", "bigint(n) AS n_shared", correlation)
