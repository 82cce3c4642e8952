"""Approximate cosine nearest neighbor search using multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007).

Unit vectors are hashed by `floor((a . x + b) / width)` with Gaussian `a`, using several hashes per table. A query also
probes buckets one slot away in some hashes, ordered by its distance to those slot boundaries, which estimates the
chance of a hit. Candidates are reranked by exact cosine similarity, and the results are merged across tables.

Buckets with the same hash prefix form a cell. The cell is the shuffle key, so a query is shuffled once per cell rather
than once per bucket. To handle skew, a large cell is split into bounded pieces and its queries into bounded blocks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gristline.llm.batches import to_list_array, expand_run_lengths
from gristline.llm.frames import bounded_sample, stage
from gristline.plans.bounds import hint_broadcast_if_small

SLOT_WIDTH = 3.0
BUCKET_ROWS = 16
CELL_ROWS = 16_384
MAX_PROBES = 512

_VECTOR_BATCH_SIZE = 256
_SCORE_BATCH_SIZE = 1 << 20
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


class Hashing(NamedTuple):
    """The LSH functions, indexed by table and hash, and the number of buckets a query probes per table.

    A bucket id is the sum of its slots times the random `codes`. A cell id uses only the first `cell_hashes` slots.
    """

    directions: np.ndarray
    shifts: np.ndarray
    codes: np.ndarray
    cell_hashes: int
    probes: int

    def first(self, n_hashes: int) -> "Hashing":
        """Return a coarser hashing that uses only the first `n_hashes` hashes of each table."""
        truncated = (
            values[:, :n_hashes]
            for values in (self.directions, self.shifts, self.codes)
        )
        return Hashing(*truncated, min(self.cell_hashes, n_hashes), self.probes)

    def visits(
        self, vectors: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cell and bucket ids to probe, indexed by vector, table and probe.

        The first probe is the vector's own bucket. A probe's cost is the sum of squared distances to the boundaries it
        crosses. Costs are additive across hashes, so keeping the `n_probes` cheapest after each hash gives exactly the
        cheapest overall.
        """
        projections = (
            np.einsum("vd,thd->vth", vectors, self.directions, optimize=True)
            + self.shifts
        ) / SLOT_WIDTH
        slots = np.floor(projections).astype(np.int64)
        step_costs = (
            np.stack(
                [
                    np.zeros_like(projections),
                    projections - slots,
                    slots + 1 - projections,
                ],
                axis=-1,
            )
            ** 2
        )
        step_codes = (slots[..., None] + [0, -1, 1]) * self.codes[..., None]
        costs = np.zeros((*projections.shape[:2], 1))
        shape = (*projections.shape[:2], -1)
        cells = buckets = np.broadcast_to(
            np.arange(len(self.codes))[:, None], costs.shape
        )
        for hash_index in range(projections.shape[2]):
            costs = (step_costs[:, :, hash_index, :, None] + costs[:, :, None]).reshape(
                shape
            )
            cheapest = np.argsort(costs, kind="stable")[..., :n_probes]
            steps, parent_indices = np.divmod(cheapest, buckets.shape[-1])
            costs = np.take_along_axis(costs, cheapest, -1)
            buckets = np.take_along_axis(
                buckets, parent_indices, -1
            ) + np.take_along_axis(step_codes[:, :, hash_index], steps, -1)
            cells = (
                buckets
                if hash_index < self.cell_hashes
                else np.take_along_axis(cells, parent_indices, -1)
            )
        return cells, buckets


def nearest_neighbors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    target_recall: float = 0.97,
    n_tables: int = 8,
    max_calibration_queries: int = 200,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and cosine `score` for the `k` nearest neighbors found per query.

    `vectors` must have `vec_id` and `embedding`; other columns are ignored. Every valid row is indexed. The hash length
    and probe count are tuned to reach `target_recall` against brute-force results for a hash-based sample of at most
    `max_calibration_queries` queries. A query with fewer than `k` candidates falls back to an exhaustive search.

    Self-matches are excluded, and ties go to the smaller `vec_id`. Rows with a null id are dropped, as are vectors
    that are null, empty, all zero, or contain a null or non-finite component. Shorter vectors are zero-padded. Matches
    are deduplicated by id, keeping the highest score. The result is empty if there are no rows or no queries.
    """
    has_invalid_value = exists(
        "embedding", lambda x: x.isNull() | isnan(x) | (F.abs(x) == math.inf)
    )
    valid_df = vectors.filter(
        col("vec_id").isNotNull()
        & ~has_invalid_value
        & exists("embedding", lambda x: x != 0)
    )
    corpus = valid_df.select(col("vec_id").cast("bigint"), "embedding")
    queries = stage(
        valid_df.filter(is_query).selectExpr("bigint(vec_id) AS query_id", "embedding"),
        "queries",
    )
    n_rows, dimensions = corpus.agg(
        count("*"), coalesce(F.max(size("embedding")), lit(1))
    ).first()

    def estimate_hash_count(rows_per_group: int) -> int:
        return math.ceil(math.log2(max(n_rows / rows_per_group, 1)))

    full_hashing = _create_random_hashing(
        n_tables,
        estimate_hash_count(BUCKET_ROWS),
        estimate_hash_count(cell_rows),
        dimensions,
    )
    sample = bounded_sample(queries, max_calibration_queries, "query_id").toArrow()
    hashing = _calibrate_hashing(
        full_hashing,
        *_find_exact_neighbors(corpus, sample, dimensions, k),
        target_recall,
    )

    neighbors = stage(_search(corpus, queries, hashing, k, cell_rows), "neighbors")
    incomplete_queries = queries.join(
        neighbors.filter(col("rank") == k), "query_id", "left_anti"
    )
    if incomplete_queries.isEmpty():
        return neighbors
    exact_neighbors = _search(
        corpus,
        incomplete_queries,
        _create_random_hashing(1, 0, 0, dimensions),
        k,
        cell_rows,
    )
    return neighbors.join(incomplete_queries, "query_id", "left_anti").unionByName(
        exact_neighbors
    )


def _create_random_hashing(
    n_tables: int, n_hashes: int, cell_hashes: int, dimensions: int
) -> Hashing:
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(n_tables, n_hashes, dimensions))
    shifts = rng.uniform(0, SLOT_WIDTH, (n_tables, n_hashes))
    return Hashing(
        directions,
        shifts,
        rng.integers(1 << 62, size=(n_tables, n_hashes)),
        min(cell_hashes, n_hashes),
        1,
    )


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[expand_run_lengths(np.asarray(pc.list_value_length(embeddings)))] = (
        np.asarray(pc.list_flatten(embeddings))
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _best(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[tuple]:
    """Yield batches of (query index, vector index, score) for each query's top `k`. `ids` must be sorted ascending."""
    batch_size = max(_SCORE_BATCH_SIZE // len(ids), 1)
    limit = min(k + np.count_nonzero(ids[1:] == ids[:-1]), len(ids))
    for start in range(0, len(queries), batch_size):
        # Unlike BLAS, einsum's rounding does not depend on position in the matrix, so identical vectors tie exactly.
        scores = np.einsum("qd,vd->qv", queries[start : start + batch_size], vectors)
        scores[query_ids[start : start + batch_size, None] == ids] = -np.inf
        threshold = np.partition(scores, -limit, axis=1)[:, [-limit]]
        tied = (scores == threshold) & (threshold > -np.inf)
        query_indices, vector_indices = np.nonzero(
            (scores > threshold) | tied & (tied.cumsum(axis=1) <= limit)
        )
        yield start + query_indices, vector_indices, scores[
            query_indices, vector_indices
        ]


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _find_exact_neighbors(
    corpus: DataFrame, sample: pa.Table, dimensions: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return the sampled queries, their exact `k` nearest neighbors and each neighbor's query index, in one scan."""
    query_ids = sample["query_id"].to_numpy()
    queries = _normalize_embeddings(sample["embedding"], dimensions)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("vec_id") for batch in batches if batch.num_rows):
            ids = batch["vec_id"].to_numpy()
            vectors = _normalize_embeddings(batch["embedding"], dimensions)
            for query_indices, vector_indices, scores in _best(
                query_ids, queries, ids, vectors, k
            ):
                unit_vectors = to_list_array(
                    vectors[vector_indices].ravel(),
                    np.arange(len(vector_indices) + 1) * dimensions,
                )
                yield pa.record_batch(
                    {
                        "query_id": query_indices,
                        "vec_id": ids[vector_indices],
                        "score": scores,
                        "unit": unit_vectors,
                    }
                )

    neighbors = _select_top_k(
        corpus.mapInArrow(score_batches, f"{_MATCH_SCHEMA}, unit array<double>"), k
    ).toArrow()
    return (
        queries,
        _normalize_embeddings(neighbors["unit"], dimensions),
        neighbors["query_id"].to_numpy(),
    )


def _calibrate_hashing(
    full_hashing: Hashing,
    queries: np.ndarray,
    neighbors: np.ndarray,
    query_indices: np.ndarray,
    target_recall: float,
) -> Hashing:
    """Return the hashing with the most hashes, then the fewest probes, that reaches `target_recall`."""
    for n_hashes in range(full_hashing.codes.shape[1] if len(neighbors) else 0, 0, -1):
        hashing = full_hashing.first(n_hashes)
        hits = (
            hashing.visits(queries, MAX_PROBES)[1][query_indices]
            == hashing.visits(neighbors, 1)[1]
        )
        cumulative_recall = np.logical_or.accumulate(hits.any(axis=1), axis=1).mean(
            axis=0
        )
        if cumulative_recall[-1] >= target_recall:
            return hashing._replace(
                probes=int(np.searchsorted(cumulative_recall, target_recall)) + 1
            )
    return full_hashing.first(0)


def _route_to_cells(df: DataFrame, hashing: Hashing, n_probes: int) -> DataFrame:
    """Replicate each row for every `cell` it probes, adding the `buckets` probed in that cell."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _VECTOR_BATCH_SIZE):
                batch_slice = batch.slice(start, _VECTOR_BATCH_SIZE)
                probe_ids = hashing.visits(
                    _normalize_embeddings(
                        batch_slice["embedding"], hashing.directions.shape[2]
                    ),
                    n_probes,
                )
                cells, buckets = (
                    values.reshape(batch_slice.num_rows, -1) for values in probe_ids
                )
                order = np.argsort(cells, kind="stable")
                cells = np.take_along_axis(cells, order, -1)
                buckets = np.take_along_axis(buckets, order, -1)
                is_cell_start = np.diff(cells, prepend=cells[:, :1] - 1) != 0
                bucket_lists = to_list_array(
                    buckets.ravel(),
                    np.append(np.flatnonzero(is_cell_start), is_cell_start.size),
                )
                replicated = batch_slice.take(np.nonzero(is_cell_start)[0])
                yield replicated.append_column(
                    "cell", cells[is_cell_start]
                ).append_column("buckets", bucket_lists)

    return df.mapInArrow(
        route, f"{df.schema.toNullable().toDDL()}, cell bigint, buckets array<bigint>"
    )


def _search(
    corpus: DataFrame, queries: DataFrame, hashing: Hashing, k: int, cell_rows: int
) -> DataFrame:
    entries = _route_to_cells(corpus, hashing, 1)
    probes = _route_to_cells(queries, hashing, hashing.probes)

    def count_splits(routed: DataFrame, output_col: str) -> DataFrame:
        return routed.groupBy("cell").agg(
            ceil(count("*") / cell_rows).alias(output_col)
        )

    def salt_and_replicate(
        routed: DataFrame, key: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        replica_index = explode(sequence(lit(0), col(replica_col) - 1))
        return (
            routed.join(split_counts, "cell")
            .withColumn(salt_col, pmod(xxhash64(key), salt_col))
            .withColumn(replica_col, replica_index)
        )

    def rerank(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_cell(query_table, vector_table, hashing.directions.shape[2], k)

    split_counts = hint_broadcast_if_small(
        stage(
            count_splits(entries, "piece").join(count_splits(probes, "block"), "cell"),
            "cells",
        )
    )
    query_groups = salt_and_replicate(probes, "query_id", "block", "piece").groupBy(
        "cell", "piece", "block"
    )
    vector_groups = salt_and_replicate(entries, "vec_id", "piece", "block").groupBy(
        "cell", "piece", "block"
    )
    matches = (
        query_groups.cogroup(vector_groups)
        .applyInArrow(rerank, _MATCH_SCHEMA)
        .repartition("query_id")
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return _select_top_k(deduplicated, k).select("query_id", "rank", "vec_id", "score")


def _search_cell(
    query_table: pa.Table, vector_table: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top `k` matches from the buckets it probes in one cell."""
    query_ids = query_table["query_id"].to_numpy()
    queries = _normalize_embeddings(query_table["embedding"], dimensions)
    ids = vector_table["vec_id"].to_numpy()
    vectors = _normalize_embeddings(vector_table["embedding"], dimensions)
    queries_by_bucket = _group_rows_by_bucket(query_table, query_ids)
    vectors_by_bucket = _group_rows_by_bucket(vector_table, ids)
    match_batches = [(query_ids[:0], ids[:0], np.empty(0))]
    for bucket in queries_by_bucket.keys() & vectors_by_bucket.keys():
        query_rows = queries_by_bucket[bucket]
        vector_rows = vectors_by_bucket[bucket]
        for query_indices, vector_indices, scores in _best(
            query_ids[query_rows],
            queries[query_rows],
            ids[vector_rows],
            vectors[vector_rows],
            k,
        ):
            match_batches.append(
                (
                    query_ids[query_rows[query_indices]],
                    ids[vector_rows[vector_indices]],
                    scores,
                )
            )

    matches = pa.table(
        list(map(np.concatenate, zip(*match_batches))), ["query_id", "vec_id", "score"]
    )
    matches = matches.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    matches = matches.rename_columns({"score_max": "score"})
    matches = matches.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    return matches.filter(
        expand_run_lengths(np.unique_counts(matches["query_id"].to_numpy()).counts)[1]
        < k
    )


def _group_rows_by_bucket(table: pa.Table, ids: np.ndarray) -> dict[int, np.ndarray]:
    """Map each bucket in the `buckets` column to the indices of the rows that list it, in ascending id order."""
    buckets = np.asarray(pc.list_flatten(table["buckets"]))
    row_indices = np.asarray(pc.list_parent_indices(table["buckets"]))
    order = np.lexsort([ids[row_indices], buckets])
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    return dict(zip(bucket_ids.tolist(), np.split(row_indices[order], starts[1:])))
