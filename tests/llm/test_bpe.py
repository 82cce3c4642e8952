"""Test the backtracking encoder and offset decoder against the tokenizers library."""

import functools
import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from gristline.llm import chunks, queries
from gristline.llm.batches import to_list_array
from gristline.llm.bpe import (
    BacktrackingEncoder,
    OffsetDecoder,
    decoded_text,
    encode_documents,
    text_encoder,
)
from gristline.llm.chunks import library_encoder, read_tokenizer, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows, prose
from tests.support import table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　́.,'!<|>0aAsé",
    "  ",
    "'ll",
    "<|endoftext|>",
    "</w>",
    "\n0",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=30
    ).map("".join),
    min_size=1,
)


@functools.cache
def tools(name):
    tokenizer_json = read_tokenizer(get_tokenizer_path(name))
    return [
        factory(tokenizer_json)
        for factory in (
            Tokenizer.from_str,
            text_encoder,
            library_encoder,
            OffsetDecoder,
        )
    ]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    tokenizer, backtracking_encoder, chunk_encoder, decoder = tools(name)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        to_list_array(*backtracking_encoder.encode(pa.array(texts))).to_pylist()
        == expected
    )
    assert to_list_array(*chunk_encoder.encode(pa.array(texts))).to_pylist() == expected
    decoded = decoder.decode(pa.array(expected, pa.list_(pa.int32())))
    assert decoded.to_pylist() == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_for_random_vocabularies(seed):
    rng = random.Random(seed)
    vocabulary = {"a": 0, "b": 1}
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(list(vocabulary), k=2)
        if left + right not in vocabulary and len(left + right) < 8:
            vocabulary[left + right] = len(vocabulary)
            merges.append((left, right))
    encoder = BacktrackingEncoder(
        {"vocab": vocabulary, "merges": merges, "end_of_word_suffix": None}
    )
    for word in ("".join(rng.choices("aab", k=length)) for length in range(1, 200)):
        assert encoder.encode(word) == [
            token.id for token in BPE(vocabulary, merges).tokenize(word)
        ]


def test_plain_words_skip_pre_tokenization(monkeypatch):
    tokenizer = tools(queries.BYTE_TOKENIZER)[0]
    letters = filter(
        str.isalpha,
        map(
            chr, [*range(0x80), *range(0xC0, 0x250), *range(0x391, 0x3CF), 0x400, 0x481]
        ),
    )
    text = " ".join(f"{letter} a{letter}s" for letter in letters)
    monkeypatch.delattr(Tokenizer, "encode_batch_fast")
    ids, _ = library_encoder(tokenizer.to_str()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pre_tokenizer_does_not_split_plain_words():
    word = "".join(filter(chunks._PLAIN_WORD.fullmatch, map(chr, range(0x10000))))
    assert (
        len(tools(queries.BYTE_TOKENIZER)[0].pre_tokenizer.pre_tokenize_str(word)) == 1
    )


def test_added_token_is_matched_inside_plain_word():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer.add_tokens(["zqz"])
    ids, _ = library_encoder(tokenizer.to_str()).encode(pa.array(["one tzqzwo"]))
    assert ids.tolist() == tokenizer.encode("one tzqzwo", add_special_tokens=False).ids


def test_trailing_whitespace_is_encoded_independently_of_next_text():
    tokenizer, *encoders, _ = tools(queries.BYTE_TOKENIZER)
    texts = ["\n\n", "one\n\n", "", "two"]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    for encoder in encoders:
        assert to_list_array(*encoder.encode(pa.array(texts))).to_pylist() == expected


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_BYTES", 2000)
    tokenizer, encoder = tools(queries.WORD_TOKENIZER)[:2]
    for seed in range(10):
        text = " ".join([*prose(0, 20), *prose(seed, 100), "long" * 1000])
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_encodes_and_decodes_edge_case_rows(spark):
    tokenizer = tools(queries.WORD_TOKENIZER)[0]
    path = get_tokenizer_path(queries.WORD_TOKENIZER)
    rows = [*EDGE_CASE_ROWS, (1, "ha" * 50_000 + "a" * 50_001)]
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    actual_df = encode_documents(documents(rows), path).withColumn(
        "decoded", decoded_text(spark, "ids", path)
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        (*row, tokenizer.decode(row[1], False)) for row in expected
    )
    assert encode_documents(documents([]), path).isEmpty()


def test_decoding_skips_null_and_unknown_ids(spark):
    decoded_col = decoded_text(spark, "ids", get_tokenizer_path(queries.BYTE_TOKENIZER))
    ids_df = table("ids array<int>", [(None,), ([0, None, -1, 10**6, 1],)])
    assert [text for (text,) in ids_df.select(decoded_col).collect()] == ["", '!"']


def test_round_trip_query_hashes_match_reference_tokenizer(tables):
    tokenizer = tools(queries.WORD_TOKENIZER)[0]
    for row in (
        tables.run(queries.bpe_round_trip)
        .merge(tables.sql("FROM documents"), how="right")
        .itertuples()
    ):
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(tokenizer.decode(ids, False).encode()).hexdigest()
        )
