"""Tests for cross-parsing phrase counts and language identification on held-out documents."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gristline.llm import queries
from gristline.llm.language_id import (
    SEGMENT_BYTES,
    count_phrases,
    fit_references,
    identify_languages,
    build_suffix_automaton,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import table

ALPHABETS = {
    "el": "αβγδεζηθ",
    "la": "abcdefghijklmnopqrstuvwxyz",
    "zh": "山水火木金土日月",
}


def greedy_phrases(text, reference):
    phrase_count = 0
    for rest in (
        text[start : start + SEGMENT_BYTES]
        for start in range(0, len(text), SEGMENT_BYTES)
    ):
        while rest:
            match_length = (
                next(
                    (n for n in range(1, len(rest) + 1) if rest[:n] not in reference),
                    len(rest) + 1,
                )
                - 1
            )
            phrase_count, rest = phrase_count + 1, rest[max(match_length, 1) :]
    return phrase_count


@given(
    st.text("abc", max_size=60),
    st.lists(st.text("abcd", max_size=40), min_size=1),
    st.sampled_from([1, 30]),
)
def test_suffix_automaton_matches_greedy_parse(reference, texts, repeats):
    texts = [text * repeats for text in texts]
    phrase_counts = count_phrases(
        pa.array(texts), [build_suffix_automaton(reference.encode())]
    )
    assert phrase_counts[:, 0].tolist() == [
        greedy_phrases(text, reference) for text in texts
    ]


def test_handles_edge_case_rows():
    labelled = [
        (" ".join(prose(n, 50, letters)), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(9)
    ]
    labelled += [(None, "xx"), ("123", "yy"), ("no label", None), *[labelled[0]] * 50]
    references = fit_references(
        table("text string, lang string", labelled), max_documents=5
    )
    assert list(references) == list(ALPHABETS)

    mostly_greek = "latin start " * 100 + " ".join(prose(20, 5000, ALPHABETS["el"]))
    rows = [
        *EDGE_CASE_ROWS,
        (1, "12 + 3 = 15 🙂 ́"),
        (2, "ΑΒΓ ΔΕ"),
        (3, "水火"),
        (4, mostly_greek),
    ]
    actual = identify_languages(documents(rows), references).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id for row in actual if row.lang_pred == "und"} == {
        1,
        9001,
        9002,
        9003,
    }
    assert {
        row.doc_id: row.lang_pred for row in actual if row.lang_pred in ("el", "zh")
    } == {2: "el", 3: "zh", 4: "el"}
    assert all(
        0 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in actual
    )


def test_ties_are_broken_alphabetically():
    prediction = identify_languages(
        documents([(1, "same")]), {"b": b"same ", "a": b"same "}
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("a", 0.5)


def test_handles_empty_input():
    assert fit_references(table("text string, lang string", [])) == {}
    assert identify_languages(documents([(1, "words")]), {}).first().lang_pred == "und"
    assert identify_languages(documents([]), {"a": b"a "}).isEmpty()


def test_held_out_accuracy(tables):
    predictions = tables.run(queries.language_predictions).merge(
        tables.sql("FROM documents"), how="right"
    )
    held_out = predictions[predictions.held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
