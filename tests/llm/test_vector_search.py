"""Tests for multi-probe LSH: probe order, recall and exact cosine similarity scores."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from gristline.llm import queries
from gristline.llm.vector_search import SLOT_WIDTH, Hashing, nearest_neighbors
from tests.llm.corpora import with_clashing_columns
from tests.support import table, collect_tuples


def vectors(rows):
    return with_clashing_columns(table("vec_id bigint, embedding array<double>", rows))


def check_and_compute_recall(results, matrix, query_ids):
    """Validate ranks and scores against brute force and return recall@5."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = (unit_vectors @ unit_vectors[query_id]).round(13)
        cosines[query_id] = -2
        neighbors = results[results.query_id == query_id].sort_values("rank")
        assert neighbors["rank"].tolist() == [1, 2, 3, 4, 5]
        assert neighbors.score.tolist() == pytest.approx(
            sorted(cosines[neighbors.vec_id], reverse=True), abs=1e-12
        )
        hits += len(
            set(neighbors.vec_id) & set(np.argsort(-cosines, kind="stable")[:5])
        )
    return hits / (5 * len(query_ids))


def test_probes_are_ordered_by_distance_to_slot_boundaries():
    rng = np.random.default_rng(1)
    lsh = Hashing(
        rng.normal(size=(1, 4, 3)),
        rng.uniform(0, 3, (1, 4)),
        np.array([[1, 100, 10**4, 10**6]]),
        1,
        1,
    )
    vector = rng.normal(size=(1, 3))
    slots, offsets = np.divmod(
        (lsh.directions[0] @ vector[0] + lsh.shifts[0]) / SLOT_WIDTH, 1
    )

    def compute_probe_cost(deltas):
        return sum(
            {0: 0, -1: offset, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(deltas, offsets)
        )

    best_probes = sorted(
        itertools.product((0, -1, 1), repeat=4), key=compute_probe_cost
    )[:20]
    cells, buckets = lsh.visits(vector, 20)
    assert buckets.ravel().tolist() == [
        (slots + deltas) @ lsh.codes[0] for deltas in best_probes
    ]
    assert cells.ravel().tolist() == [slots[0] + deltas[0] for deltas in best_probes]


def test_recall_holds_when_one_third_of_vectors_are_identical():
    matrix = np.random.default_rng(2).normal(size=(6000, 24))
    matrix[::3] = matrix[0]
    vectors_df = vectors(enumerate(matrix.tolist()))
    results = nearest_neighbors(
        vectors_df, col("vec_id") % 4 == 0, cell_rows=400
    ).toPandas()
    assert (
        check_and_compute_recall(
            results, matrix, [query for query in range(0, 6000, 4) if query % 3]
        )
        >= 0.9
    )
    assert check_and_compute_recall(results, matrix, range(0, 6000, 12)) == 1


def test_finds_neighbors_for_outlier_query():
    matrix = np.random.default_rng(3).normal(1, 0.001, (3000, 16))
    matrix[0] *= -1
    results = nearest_neighbors(
        vectors(enumerate(matrix.tolist())), col("vec_id") % 20 == 0
    ).toPandas()
    assert check_and_compute_recall(results, matrix, [0]) == 1


def test_handles_edge_case_rows():
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [2.0]),
        (4, [0.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    neighbors_df = nearest_neighbors(
        vectors(rows), (col("vec_id") == 1) | (col("vec_id") >= 10)
    )
    assert collect_tuples(neighbors_df) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 0.0),
    ]
    assert nearest_neighbors(vectors(rows), lit(False)).isEmpty()
    assert nearest_neighbors(vectors([]), lit(True)).isEmpty()


def test_query_meets_recall_target(tables):
    matrix = np.stack(
        tables.sql("SELECT embedding::double[] AS e FROM embeddings ORDER BY vec_id").e
    )
    assert (
        check_and_compute_recall(
            tables.run(queries.embedding_neighbors), matrix, range(0, len(matrix), 50)
        )
        >= 0.9
    )
