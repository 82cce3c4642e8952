"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each text is greedily parsed into the longest phrases that occur in a language's reference text. With `c` phrases, `n`
symbols and a reference of length `m`, `c * log2(m) / n` estimates the cross entropy, and the language with the lowest
estimate is predicted. The reference's suffix automaton finds the phrases with one table lookup per symbol.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from gristline.llm.batches import (
    to_binary_array,
    cache_per_worker,
    expand_run_lengths,
    get_bytes_and_offsets,
    split_words,
    with_text_columns,
)
from gristline.plans.bounds import collect_bounded, literal_table

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# References are built from passages of this many characters so that a few long documents cannot dominate them.
PASSAGE_CHARS = 256
# Texts are split into segments of this many bytes for vectorized parsing. Phrases never cross segment boundaries.
SEGMENT_BYTES = 512
# Phrases are far from independent observations, so differences in bits are scaled down before the softmax.
EVIDENCE_PER_BIT = 0.1


class Automaton(NamedTuple):
    """A suffix automaton stored as a flat transition table. `moves[state + columns[byte]]` is twice the next state,
    plus 1 if the byte starts a new phrase. State 0 is the initial state, from which every byte starts a phrase.
    """

    columns: bytes
    moves: np.ndarray
    bits_per_phrase: float


def normalize_letters(texts: pa.Array) -> pa.Array:
    """Normalize each text to lowercase runs of letters and marks, each followed by one space, as UTF-8 bytes."""
    words = split_words(texts)
    spaced = pc.binary_join_element_wise(
        pc.utf8_lower(words.vocabulary).cast(pa.string()), "", " "
    )
    cleaned = pc.utf8_ltrim(
        pc.replace_substring_regex(spaced, r"^\PL+|[^\pL\pM]\PL*", " "), " "
    )
    data, offsets = get_bytes_and_offsets(cleaned.take(words.codes))
    return to_binary_array(data, offsets[words.offsets])


def build_suffix_automaton(reference: bytes) -> Automaton:
    """Build the minimal automaton that accepts all substrings of `reference`, one byte at a time."""
    edges = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(edges)
        edges.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte], state = last, suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = edges[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte], state = clone, suffix_links[state]

    byte_to_column = {
        byte: column for column, byte in enumerate(sorted(edges[0]), start=1)
    }
    width = len(byte_to_column) + 1
    transitions = np.zeros((len(edges), width), np.int32)
    for state, outgoing in enumerate(edges):
        for byte, target in outgoing.items():
            transitions[state, byte_to_column[byte]] = 2 * target * width
    np.copyto(transitions, transitions[0] + 1, where=transitions == 0)
    transitions[0] |= 1
    columns = bytes(byte_to_column.get(byte, 0) for byte in range(256))
    return Automaton(
        columns, transitions.ravel(), float(np.log2(max(len(reference), 256)))
    )


def count_phrases(texts: pa.Array, automata: list[Automaton]) -> np.ndarray:
    """Count phrases for each text (row) and automaton (column). An unknown byte counts as its own phrase."""
    data, offsets = get_bytes_and_offsets(texts)
    text_indices, segment_indices = expand_run_lengths(
        -(-np.diff(offsets) // SEGMENT_BYTES)
    )
    starts = offsets[text_indices] + segment_indices * SEGMENT_BYTES
    lengths = np.minimum(offsets[text_indices + 1] - starts, SEGMENT_BYTES)
    longest_first = np.argsort(-lengths, kind="stable")
    text_indices, starts, lengths = (
        text_indices[longest_first],
        starts[longest_first],
        lengths[longest_first],
    )
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    bytes_by_step = [
        data[starts[:count] + step].tobytes()
        for step, count in enumerate(active_counts)
    ]

    counts = np.zeros((len(texts), len(automata)))
    for automaton_index, automaton in enumerate(automata):
        states, phrase_counts = np.zeros((2, len(starts)), np.int32)
        for step_bytes in bytes_by_step:
            columns = np.frombuffer(step_bytes.translate(automaton.columns), np.uint8)
            transitions = automaton.moves.take(states[: len(step_bytes)] + columns)
            phrase_counts[: len(step_bytes)] += transitions & 1
            states = transitions >> 1
        counts[:, automaton_index] = np.bincount(
            text_indices, phrase_counts, len(texts)
        )
    return counts


def fit_references(
    labeled_documents: DataFrame, max_documents: int = 400, max_passages: int = 200
) -> dict[str, bytes]:
    """Build a reference text for each language from the `text` and `lang` columns.

    Samples by hash up to `max_documents` distinct texts per language, then up to `max_passages` distinct passages from
    them. Rows with no label or no letters are ignored. Raises if there are more than `MAX_LANGUAGES` labels.
    """

    def sample_per_language(df: DataFrame, limit: int) -> DataFrame:
        rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
        return df.distinct().withColumn("rank", rank).filter(col("rank") <= limit)

    valid_documents = labeled_documents.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed = valid_documents.withColumn("draw", xxhash64("text"))
    max_hashes = (
        sample_per_language(hashed.drop("text"), max_documents)
        .groupBy("lang")
        .agg(F.max("draw"))
    )
    cutoffs = collect_bounded(max_hashes, "languages", MAX_LANGUAGES)
    cutoffs = literal_table(
        labeled_documents.sparkSession, cutoffs, "lang string, last_draw bigint"
    )
    sample = hashed.join(broadcast(cutoffs), "lang").filter("draw <= last_draw")

    passage = explode(
        regexp_extract_all("text", lit(rf"(?s)\p{{L}}.{{0,{PASSAGE_CHARS - 1}}}"), 0)
    )
    passages = sample.select("lang", passage.alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    sampled_passages = (
        sample_per_language(passages, max_passages)
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )
    references: dict[str, bytes] = {}
    for language, normalized_text in zip(
        sampled_passages["lang"].to_pylist(),
        normalize_letters(sampled_passages["text"].combine_chunks()).to_pylist(),
    ):
        references[language] = references.get(language, b"") + normalized_text
    return references


def identify_languages(documents: DataFrame, references: dict[str, bytes]) -> DataFrame:
    """Add or replace `lang_pred`, the predicted language, and `score`, its probability among the reference languages.

    Reads only `text`, without truncation or a shuffle. Predicts `und` with score 0 if the text is null or has no
    letters, or if there are no references. Ties go to the first language in code point order. Duplicate rows are
    preserved, and empty input produces empty output.
    """
    languages = sorted(references)

    def build_automata(texts: list[bytes]) -> list[Automaton]:
        return [build_suffix_automaton(text) for text in texts]

    get_automata = cache_per_worker(
        documents.sparkSession,
        build_automata,
        [references[language] for language in languages],
    )

    def predict_batch(texts: pa.Array) -> list:
        if not languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        bits = count_phrases(normalize_letters(texts), get_automata()) * [
            automaton.bits_per_phrase for automaton in get_automata()
        ]
        odds = np.exp2(EVIDENCE_PER_BIT * (bits.min(axis=1, keepdims=True) - bits))
        has_letters = bits[:, 0] > 0
        predicted_indices = np.where(has_letters, bits.argmin(axis=1), len(languages))
        return [
            pa.array([*languages, UNDETERMINED]).take(predicted_indices),
            has_letters / odds.sum(axis=1),
        ]

    return with_text_columns(documents, "lang_pred string, score double", predict_batch)
