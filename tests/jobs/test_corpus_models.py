import numpy as np
import pytest

from gristline.jobs.corpus import sentences, topics
from gristline.jobs.corpus.sql import SENTENCE_RULE_LABELS, TFIDF_WEIGHTS


@pytest.fixture(scope="module")
def labels(tables):
    return tables.sql(
        "SELECT quality FROM documents JOIN labels USING (doc_id) WHERE text IS NOT NULL"
    ).quality.dropna()


@pytest.fixture(scope="module")
def documents(tables):
    return tables.sql(
        "SELECT doc_id, lang FROM documents WHERE text IS NOT NULL"
    ).set_index("doc_id")


def test_sentence_classifier_learns_rule_based_labels(tables):
    predictions_df = tables.run(sentences.sentence_classifier)
    key_cols = ["doc_id", "sentence_no", "label"]
    expected = tables.sql(SENTENCE_RULE_LABELS).query("label > 0")
    assert sorted(predictions_df[key_cols].values.tolist()) == sorted(
        expected[key_cols].values.tolist()
    )
    test_df = predictions_df[predictions_df.is_test]
    assert len(test_df) < 500 or (test_df.prediction == test_df.label).mean() >= 0.8


def test_topics_cluster_documents_by_language(tables, documents):
    topics_df = tables.run(topics.document_topics).set_index("doc_id")
    term_counts = (
        tables.sql(TFIDF_WEIGHTS)
        .groupby("doc_id")
        .term_count.sum()
        .reindex(documents.index, fill_value=0)
    )
    assert topics_df.n_terms.to_dict() == term_counts.to_dict()
    assert topics_df.topic.notna().equals(
        topics_df.n_terms > 0
    ) and topics_df.topic_mix.notna().equals(topics_df.n_terms > 0)
    assigned_df = topics_df.dropna().join(documents)
    np.testing.assert_allclose(np.stack(assigned_df.topic_mix).sum(axis=1), 1)
    np.testing.assert_array_equal(
        np.stack(assigned_df.topic_mix).argmax(axis=1), assigned_df.topic
    )
    assert len(documents) < 1000 or assigned_df.value_counts(["topic", "lang"]).groupby(
        "topic"
    ).max().sum() >= 0.75 * len(assigned_df)


def test_topic_top_terms_are_distinct_and_ranked_by_weight(tables, documents):
    top_terms_df = tables.run(topics.topic_top_terms).sort_values(["topic", "rank"])
    weights = top_terms_df.weight.to_numpy().reshape(30, 10)
    assert not top_terms_df.duplicated(["topic", "term"]).any()
    assert (
        (weights > 0).all()
        and (np.diff(weights) <= 0).all()
        and (weights.sum(axis=1) <= 1).all()
    )
    assert len(documents) < 1000 or (
        top_terms_df.term.nunique() >= 40 and weights.sum(axis=1).max() > 0.1
    )
