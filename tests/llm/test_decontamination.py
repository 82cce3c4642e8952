"""Tests that benchmark contamination detection matches a brute-force sliding-window search."""

import random
import re
from collections import Counter

import pytest

from gristline.llm import queries
from gristline.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    hamming_join,
    with_simhash,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, prose
from tests.support import get_physical_plan, table, collect_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(tokens, width):
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width, 0) + 1)
    }


def brute_force(rows, items):
    distinct_items = {tuple(words(text)) for _, text in items}
    freq = Counter(
        shingle
        for item in distinct_items
        for shingle in shingles(item, min(5, len(item)))
    )
    best_matches = {}
    for doc_id, text in rows:
        tokens = words(text)
        for item_id, item in (
            (item_id, words(text)) for item_id, text in items if words(text)
        ):
            width = min(5, len(item))
            item_shingles = shingles(item, width)
            for start in (
                range(max(len(tokens) - len(item), 0) + 1)
                if item_shingles & shingles(tokens, width)
                else ()
            ):
                shared = item_shingles & shingles(
                    tokens[start : start + len(item)], width
                )
                similarity = round(
                    sum(1 / freq[s] for s in shared)
                    / sum(1 / freq[s] for s in item_shingles),
                    9,
                )
                if (
                    similarity >= 0.8
                    and similarity > best_matches.get((doc_id, item_id), (0,))[0]
                ):
                    best_matches[doc_id, item_id] = similarity, start
    return best_matches


def test_find_leaks_matches_brute_force():
    template = prose(50, 30)
    texts = [
        prose(1, 40),
        prose(2, 60),
        prose(3, 3),
        *(template + prose(60 + n, 8) for n in range(4)),
    ]
    items = [(item_id, " ".join(text)) for item_id, text in enumerate(texts)]
    items += [
        items[0],
        (20, None),
        (21, "?!"),
        (None, "twice the very same row"),
        (22, LONG_TEXT[-300:]),
    ]
    doc_texts = [
        texts[0],
        prose(10, 77)
        + [word.upper() + "," for word in texts[0]]
        + prose(11, 5)
        + texts[2],
        prose(12, 9) + texts[1][:30] + ["changed"] + texts[1][31:] + prose(13, 200),
        prose(14, 9) + texts[1][:30] + ["inserted"] + texts[1][30:],
        texts[1][:55],
        texts[0] * 3,
        prose(15, 20) + texts[1][:30],
        template + prose(16, 50),
        random.Random(0).sample(texts[0], 40),
    ]
    rows = [
        (doc_id, " ".join(text)) for doc_id, text in enumerate(doc_texts)
    ] + EDGE_CASE_ROWS
    leaks_df = find_leaks(
        documents(rows), table(ITEM_SCHEMA, items), words_per_scan=200
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(leaks_df))
    actual = [
        ((row.doc_id, row.item_id), (round(row.similarity, 9), row.first_word))
        for row in leaks_df.collect()
    ]
    assert len(actual) == len(dict(actual))
    assert dict(actual) == brute_force(rows, items)
    assert {doc_id for (doc_id, _), _ in actual} == {0, 1, 2, 3, 4, 5, 9004, 9007}


def test_simhash_is_bitwise_majority_of_word_hashes():
    simhash_df = with_simhash(
        table("words array<string>", [(prose(n, n) * 2,) for n in (1, 2, 9, 300)])
    )
    hashed_df = simhash_df.selectExpr(
        "transform(array_distinct(words), word -> xxhash64(word))", "fingerprint"
    )
    for hashes, fingerprint in hashed_df.collect():
        for bit in range(64):
            assert fingerprint >> bit & 1 == (
                2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
            )


@pytest.mark.parametrize("radius", [3, 17])
def test_hamming_join_returns_each_pair_within_radius_once(radius):
    rng = random.Random(radius)
    entries = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        entry ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for entry in entries
        for n in range(21)
    ]

    def build_fingerprint_df(id_col, values):
        return table(
            f"{id_col} int, size int, fingerprint bigint",
            [(n, 1, v - 2**63) for n, v in enumerate(values)],
        )

    distances = [
        (p, e, (a ^ b).bit_count())
        for p, a in enumerate(probes)
        for e, b in enumerate(entries)
    ]
    joined_df = hamming_join(
        build_fingerprint_df("probe", probes),
        build_fingerprint_df("item", entries),
        radius,
    )
    assert collect_tuples(joined_df, "probe", "item", "hamming") == [
        pair for pair in distances if pair[2] <= radius
    ]


def test_empty_input_has_no_leaks():
    assert find_leaks(documents([]), table(ITEM_SCHEMA, [(1, "some item")])).isEmpty()
    assert drop_contaminated(
        documents(EDGE_CASE_ROWS), table(ITEM_SCHEMA, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_query_finds_every_verbatim_item(tables):
    actual = set(
        tables.run(queries.benchmark_leaks)[["doc_id", "item_id"]].itertuples(
            index=False, name=None
        )
    )
    verbatim = tables.sql(
        "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    )
    assert actual >= set(verbatim.itertuples(index=False, name=None))
    assert 0 < len(actual) <= 1.2 * len(verbatim)
