"""Tests that token stores round-trip losslessly, preserve order and detect corruption."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from gristline.llm import queries
from gristline.llm.chunks import get_tokenizer_path
from gristline.llm.rans import RansCodec, CorruptBlockError, normalize_frequencies
from gristline.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows

SYMBOLS = np.minimum(np.random.default_rng(0).zipf(1.3, 1_200_001), 50_000)
CODER = RansCodec(normalize_frequencies(np.bincount(SYMBOLS)))


def encode_texts(texts, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
def test_round_trip_of_short_blocks_with_unseen_symbols(length):
    symbols = np.random.default_rng(length).integers(0, 50_001, length)
    assert np.array_equal(CODER.decode(CODER.encode(symbols)), symbols)


def test_long_block_compresses_near_entropy_and_decodes_from_checkpoints():
    block = CODER.encode(SYMBOLS)
    probs = np.bincount(SYMBOLS) / len(SYMBOLS)
    assert (
        8 * (len(block.words) + len(block.checkpoints))
        < 1.04 * -np.log2(probs[SYMBOLS]).sum()
    )
    assert np.array_equal(CODER.decode(block), SYMBOLS)

    # Deliberately corrupt the first segment.
    corrupted = block._replace(words=block.words[:100] + bytes(8) + block.words[108:])
    assert np.array_equal(
        CODER.decode(corrupted, 600_000, 1_100_000), SYMBOLS[600_000:1_100_000]
    )
    for invalid_block in (corrupted, block._replace(words=block.words[:-40])):
        with pytest.raises(CorruptBlockError):
            CODER.decode(invalid_block)


def test_edge_case_rows_form_contiguous_token_stream(spark, tmp_path, uncoalesced):
    rows = [*EDGE_CASE_ROWS, *((doc_id, f"text {doc_id}") for doc_id in range(-5, 40))]
    store_dir = f"{tmp_path}/store"
    write_token_store(
        documents(rows),
        store_dir,
        get_tokenizer_path(queries.BYTE_TOKENIZER),
        end_id=70_000,
    )
    stored = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    doc_ids, texts = zip(*rows)
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(
        zip(doc_ids, encode_texts(texts, 70_000))
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *(row.start + len(row.ids) for row in stored[:-1]),
    ]
    for min_id, max_id in ((-3, 7), (9004, 9006), (100, 200)):
        expected = [row for row in stored[1:] if min_id <= row.doc_id <= max_id]
        assert sort_rows(
            read_token_store(spark, store_dir, (min_id, max_id)).collect()
        ) == sort_rows(expected)


def test_empty_input_writes_empty_store(spark, tmp_path):
    write_token_store(
        documents([]),
        f"{tmp_path}/store",
        get_tokenizer_path(queries.BYTE_TOKENIZER),
        end_id=2,
    )
    assert read_token_store(spark, f"{tmp_path}/store").isEmpty()


def test_round_trip_query_matches_reference_tokenizer(tables):
    actual = tables.run(queries.token_store_round_trip).sort_values("doc_id")
    expected = encode_texts(
        tables.sql("SELECT text FROM documents ORDER BY doc_id").text, 2
    )
    assert actual.n_tokens.tolist() == list(map(len, expected))
    assert (
        actual.start.tolist() == (actual.n_tokens.cumsum() - actual.n_tokens).tolist()
    )
    assert actual.ids_crc32.tolist() == [
        zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in expected
    ]
