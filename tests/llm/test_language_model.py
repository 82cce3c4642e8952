"""Tests that the attention model is causal, normalized and trainable, and that the word baseline is exact."""

import itertools
import math
import random
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from gristline.llm import attention, queries, sql, word_baseline
from gristline.llm.chunks import get_tokenizer_path
from gristline.llm.language_model import score_documents
from gristline.llm.word_baseline import (
    get_most_frequent_words,
    score_words,
    word_counts,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

SHAPE = attention.NetworkConfig(width=4, context=2, stride=3, classes=3, own_rows=4)
END = 6


@pytest.fixture
def network():
    rng = np.random.default_rng(3)
    lexicon = attention.fit_lexicon(
        rng.integers(0, 50, (END + 1, 5)).astype(float), SHAPE
    )
    initial_weights = attention.initialize_weights(SHAPE, lexicon)
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }, lexicon


def naive_token_probabilities(weights, lexicon, ids):
    """Yield the probability distribution over token IDs at each position, without batching."""
    padded_ids = [END] * (SHAPE.context + 1) + ids
    for pos in range(len(ids)):
        context = weights["embedding"][
            lexicon.rows[padded_ids[pos - pos % SHAPE.stride : pos + SHAPE.context + 1]]
        ]
        attn = np.exp(
            context @ (context[-1] @ weights["query_key"])
            + weights["distance"][len(context) - 1 :: -1]
        )
        hidden = context[-1] + (attn / attn.sum()) @ context @ weights["value"]
        exp_logits = np.exp(hidden @ weights["output"] + weights["bias"][:, 0])
        right_probs = 1 / (1 + np.exp(-weights["fork"] @ np.append(hidden, 1)))
        branch_probs = np.column_stack([1 - right_probs, right_probs]).ravel()
        path_probs = [
            branch_probs[path].prod()
            for path in np.split(lexicon.paths, lexicon.path_starts[1:-1])
        ]
        yield (exp_logits / exp_logits.sum())[lexicon.classes] * path_probs


def test_batched_scores_match_naive_causal_scores(network):
    texts = [
        [*random.Random(length).choices(range(END), k=length), END]
        for length in (0, 1, 2, 3, 7, 2000)
    ]
    offsets = np.array([0, *itertools.accumulate(map(len, texts))])
    scores = attention.compute_log10_probabilities(
        *network, SHAPE, np.concatenate(texts), offsets
    )
    for ids, score in zip(texts, scores):
        probs = np.array(list(naive_token_probabilities(*network, ids)))
        assert probs.sum(axis=1) == pytest.approx(1)
        assert score == pytest.approx(np.log10(probs[np.arange(len(ids)), ids]).sum())


def test_gradients_match_finite_differences(network):
    weights, lexicon = network
    (windows,) = attention.iter_window_batches(
        np.array([1, 2, 5, 0, END, 3, 4, END]), np.array([0, 5, 8]), lexicon, SHAPE
    )

    def loss(name, idx, delta):
        perturbed = weights | {name: weights[name].copy()}
        perturbed[name][idx] += delta
        return -attention.ForwardPass(perturbed, windows).log_probabilities().sum() / 8

    for name, gradient in attention.ForwardPass(weights, windows).gradients().items():
        for idx in np.ndindex(weights[name].shape):
            assert gradient[idx] == pytest.approx(
                (loss(name, idx, 1e-5) - loss(name, idx, -1e-5)) / 2e-5, abs=1e-5
            )


def test_tree_levels_contain_full_path_of_every_non_padding_token(network):
    _, lexicon = network
    ids = np.array([1, 2, 5, 0, END, 3, 4, END])
    (windows,) = attention.iter_window_batches(ids, np.array([0, 5, 8]), lexicon, SHAPE)
    paths = windows.paths
    actual = {pos: [] for pos in np.flatnonzero(windows.inside)}
    for level, positions in zip(paths.levels, paths.per_step(paths.order)):
        for pos, node, sign in zip(
            positions, paths.forks[level], paths.signs[level], strict=True
        ):
            actual[pos].append(2 * node + (sign < 0))
    token_paths = np.split(lexicon.paths, lexicon.path_starts[1:-1])
    assert list(actual.values()) == [token_paths[token].tolist() for token in ids]


@pytest.mark.parametrize("width", [1, 3, 8])
def test_gradients_are_summed_in_double_precision(width):
    rng = np.random.default_rng(width)
    rows = rng.integers(0, 5, 1000)
    values = rng.normal(size=(1000, width)).astype(np.float32)
    expected = np.array(
        [values[rows == row].sum(axis=0, dtype=float) for row in range(6)], np.float32
    )
    np.testing.assert_array_equal(attention._scatter_add(rows, values, 6), expected)


@pytest.mark.parametrize("depth", [0, 47, 60])
def test_low_probability_path_is_numerically_stable_at_any_depth(depth):
    config = attention.NetworkConfig(classes=1)
    ids = np.array([0])
    offsets = np.array([0, 1])
    lexicon = attention.fit_lexicon(3.0 ** np.arange(depth + 1)[:, None], config)
    batches = attention.iter_window_batches(ids, offsets, lexicon, config)
    weights = attention.train(
        attention.initialize_weights(config, lexicon), batches, 0.0
    )
    weights["fork"][:, -1] = 15
    (score,) = attention.compute_log10_probabilities(
        weights, lexicon, config, ids, offsets
    )
    assert score == pytest.approx(-depth * math.log10(1 + math.exp(15)))


def test_network_distinguishes_tokens_in_same_class():
    config = attention.NetworkConfig(classes=1)
    ids = np.append(np.tile(np.arange(END), 100), END)
    lexicon = attention.fit_lexicon(np.bincount(ids)[:, None].astype(float), config)
    offsets = np.array([0, len(ids)])
    batches = list(attention.iter_window_batches(ids, offsets, lexicon, config)) * 60
    weights = attention.train(
        attention.initialize_weights(config, lexicon), batches, 0.04
    )
    (score,) = attention.compute_log10_probabilities(
        weights, lexicon, config, ids, offsets
    )
    assert score / len(ids) > -0.1 > math.log10(1 / END)


def test_every_token_has_its_own_embedding():
    lexicon = attention.fit_lexicon(
        np.random.default_rng(0).random((3000, 4)), attention.NetworkConfig()
    )
    assert len(set(lexicon.rows)) == 3000


def test_held_out_text_scores_higher_in_order_than_shuffled():
    cycle = "one two three four five six seven eight nine ten".split() * 2000
    rows = [(doc_id, " ".join(cycle[doc_id:])) for doc_id in range(24)]
    rows += [
        (100, " ".join(cycle[:200])),
        (101, " ".join(random.Random(0).sample(cycle[:200], 200))),
    ]
    scored_df = score_documents(
        documents(rows), col("doc_id") < 100, get_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    per_token_scores = {
        row.doc_id: row.score / row.n_subwords for row in scored_df.collect()
    }
    assert per_token_scores[100] > -0.5 > -1 > per_token_scores[101]


@pytest.mark.parametrize("learns", [True, False])
def test_edge_case_rows_get_finite_scores(learns):
    scored = score_documents(
        documents(EDGE_CASE_ROWS),
        lit(learns),
        get_tokenizer_path(queries.BYTE_TOKENIZER),
    ).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert all(-math.inf < row.score < 0 for row in scored)
    null_row, empty_row = (
        next(row for row in scored if row.doc_id == doc_id) for doc_id in (9001, 9002)
    )
    assert null_row.n_subwords == empty_row.n_subwords == 1
    assert null_row.score == pytest.approx(empty_row.score, rel=1e-5)


@pytest.mark.parametrize("copied_words", [0, 8])
def test_word_baseline_matches_brute_force(copied_words):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(
        token
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id != 9005
        for token in tokenize(text)
    )
    docs_df = documents(EDGE_CASE_ROWS)
    denominator = counts.total() + len(counts) + 1
    scored_df = score_words(
        docs_df,
        word_counts(docs_df.filter("NOT doc_id <=> 9005")),
        col("doc_id"),
        copied_words,
    )
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            round(
                sum(
                    math.log10((counts[token] + 1) / denominator)
                    for token in tokenize(text)
                ),
                4,
            ),
        )
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(
        (*row[:-1], round(row[-1], 4)) for row in scored_df.collect()
    ) == sort_rows(expected)


def test_frequent_long_word_is_broadcast_within_byte_limit():
    url = "https://example.org/" + "footer/" * 20
    counts_df = word_counts(
        documents([(doc_id, f"{url} own{doc_id}") for doc_id in range(30)])
    )

    def get_broadcast_words(**limits):
        return {
            row.word for row in get_most_frequent_words(counts_df, **limits).collect()
        }

    assert (
        get_broadcast_words(max_words=5)
        == get_broadcast_words(max_words=100, max_bytes=len(url))
        == {url, ""}
    )
    assert get_broadcast_words(max_words=100, max_bytes=len(url) - 1) == set()


def test_rare_words_use_shuffled_hash_join_unless_counts_exceed_size_limit(monkeypatch):
    docs_df = documents([(1, "a b"), (2, "b c")])
    hash_join_df = score_words(
        docs_df, word_counts(docs_df), col("doc_id"), copied_words=0
    )
    monkeypatch.setattr(word_baseline, "TABLE_BYTES", 0)
    sort_merge_df = score_words(
        docs_df, word_counts(docs_df), col("doc_id"), copied_words=0
    )
    assert [
        "ShuffledHashJoin" in get_physical_plan(df)
        for df in (hash_join_df, sort_merge_df)
    ] == [True, False]
    assert collect_tuples(hash_join_df) == [
        pytest.approx(row) for row in collect_tuples(sort_merge_df)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.language_model_scores(spark, str(tmp_path)).isEmpty()


def test_scores_match_baseline_sql(tables):
    conn = duckdb.connect()
    conn.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    conn.register("documents", tables.expected("FROM documents"))
    expected = pa.table(conn.sql(sql.WORD_BASELINE_SCORES))
    assert_same_rows(
        tables.result(queries.language_model_scores).select(expected.column_names),
        expected,
    )
