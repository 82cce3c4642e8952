"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from gristline.llm import queries, sql
from gristline.llm.components import find_connected_components
from gristline.llm.minhash import (
    VALUE_TYPE,
    MinHashConfig,
    compute_min_agreements,
    compute_sketches,
    iter_candidate_pairs,
)
from gristline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from gristline.plans import bounds
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.support import assert_same_rows, table, collect_tuples


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows):
    sets, labels = [shingle_set(text) for _, text in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), shingles, group in zip(rows, sets, labels):
        min_id = min(
            (
                row[0]
                for row, label in zip(rows, labels)
                if label == group and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingles), min_id, doc_id == min_id


def apply_random_edits(words, num_edits, seed):
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            prose(seed, num_edits),
        )
    )
    return [replacements.get(pos, word) for pos, word in enumerate(words)]


def build_adversarial_corpus():
    """Build rows with a near-threshold cluster, long chain, shared passage, exact duplicates and a Jaccard 0.8 pair."""
    base = prose(1, 150)
    chain_words = prose(2, 500)
    passage = prose(3, 60)
    texts = [apply_random_edits(base, 1 + seed % 4, seed) for seed in range(100, 220)]
    texts += [chain_words[start : start + 100] for start in range(0, 400, 9)]
    texts += [passage + prose(seed, 5 + seed % 10) for seed in range(300, 340)]
    texts += [prose(4, 30)] * 30 + [
        prose(5, 14),
        prose(5, 12),
        prose(6, 14),
        prose(6, 11),
        ["Two", "words"],
    ]
    random.Random(0).shuffle(texts)
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    return [
        *rows,
        (500, "two\tWORDS\n"),
        (501, LONG_TEXT[900:]),
        (502, "a row without an id"),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    ("block_rows", "broadcast_bytes"), [(500, bounds.MAX_BROADCAST_BYTES), (7, 0)]
)
def test_matches_brute_force_across_block_sizes_and_broadcast_limits(
    monkeypatch, block_rows, broadcast_bytes
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = build_adversarial_corpus()
    actual = group_near_duplicates(documents(rows), block_rows=block_rows).collect()
    assert sort_rows(actual) == sort_rows(brute_force(rows))


def test_keeps_one_row_per_group():
    docs_df = documents([*EDGE_CASE_ROWS, (1, "ONE  id"), (2, "")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        {*EDGE_CASE_ROWS, (1, "ONE  id"), (2, "")} - {(9005, "one id")}
    )


def test_signatures_estimate_similarity_and_early_stopping_prunes_only_dissimilar_pairs():
    config = MinHashConfig(shingle_words=1)
    n_pairs = 400
    texts = [
        " ".join(f"{n}-{word}" for word in range(length))
        for length in (100, 80, 45)
        for n in range(n_pairs)
    ]
    signatures = np.array(
        [
            np.frombuffer(raw.as_py(), VALUE_TYPE)
            for raw in compute_sketches(pa.array(texts), config)[2]
        ]
    )
    agreement = (signatures[:n_pairs] == signatures[n_pairs : 2 * n_pairs]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(
        (0.8 * 0.2 / config.values) ** 0.5, rel=0.15
    )

    row_indices = np.arange(len(texts))
    batches = iter_candidate_pairs(
        signatures, row_indices, row_indices >= n_pairs, compute_min_agreements(config)
    )
    assert [pair for batch in batches for pair in zip(*batch)] == [
        (n, n_pairs + n) for n in range(n_pairs)
    ]


def test_connected_components_of_shuffled_path_and_star_graphs():
    path = random.Random(0).sample(range(200), 200)
    edges = [
        *itertools.pairwise(path),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 500) for node in [*range(501, 600), 999]),
    ]
    assert (
        collect_tuples(find_connected_components(table("a bigint, b bigint", edges)))
        == expected
    )


def test_empty_input_returns_no_rows():
    assert group_near_duplicates(documents([])).isEmpty()


def test_query_matches_reference_sql(tables):
    assert_same_rows(
        tables.result(queries.near_duplicate_groups),
        tables.expected(sql.NEAR_DUPLICATE_GROUPS),
    )
