"""Corpus tokenization with chunk-level deduplication and caching.

BPE tokenizers never merge across the start of a word, so a text can be split there and each chunk encoded separately.
Most chunks are duplicates, which reduces tokenization to dictionary encoding and a gather.
"""

import codecs
import itertools
import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gristline.llm.batches import (
    to_binary_array,
    map_column,
    cache_per_worker,
    to_python_list,
    get_bytes_and_offsets,
)

CACHE_BYTES = 32 << 20

_BLANK = 1
_BREAK = 2
_OPENER = 4
_ALPHANUMERIC = 8
_PUNCTUATION = 16
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Texts are always split between these two bytes, so the pair never occurs within a chunk and is a safe delimiter.
_CHUNK_END = b"\n0"
_CHUNKS_PER_CALL = 512
# Latin, Greek and Cyrillic letters. Unlike a Unicode category, these ranges do not depend on a library's version.
_PLAIN_WORD = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-ɏΑ-ΡΣ-ώЀ-ҁ]*")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read the JSON definition of a byte-level BPE tokenizer. Raise for other types, which do not support chunking."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        config["model"]["type"] != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer without a prefix space."
        )
    return definition


def build_symbol_to_byte_map() -> dict[str, int]:
    """Map byte-level BPE symbols to bytes. Printable bytes keep their code point; the rest are numbered from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _build_byte_role_table(special_tokens: Iterable[str]) -> bytes:
    """Build a translation table from byte to role bitmask. Roles never allow a split in or next to a special token."""
    encoded_tokens = [token.encode() for token in special_tokens]
    special_bytes = set(b"".join(encoded_tokens))
    bytes_by_role = {
        _BLANK: set(b" \t\n\r") - special_bytes,
        _BREAK: set(b"\t\n\r") - special_bytes,
        _OPENER: set(range(0x21, 0x100))
        - set(_UNICODE_SPACE_LEAD_BYTES)
        - {token[0] for token in encoded_tokens},
        _ALPHANUMERIC: set((string.ascii_letters + string.digits).encode()),
        _PUNCTUATION: set(string.punctuation.encode()) - special_bytes,
    }
    return bytes(
        sum(role for role, role_bytes in bytes_by_role.items() if byte in role_bytes)
        for byte in range(256)
    )


class ChunkEncoder:
    """Encodes texts through a size-bounded chunk cache, passing only cache misses to `encode_chunks`.

    `encode_chunks` must return the token ids of each chunk as packed 32-bit integers.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[bytes]], Iterable[bytes]],
        special_tokens: Iterable[str],
    ):
        self._encode_chunks = encode_chunks
        self._roles = _build_byte_role_table(special_tokens)
        self._chunks = self._ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        boundaries = self._cuts(data, text_offsets)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._cache_rows(chunks.dictionary)
        id_bytes, chunk_offsets = get_bytes_and_offsets(
            self._ids.take(cache_indices).take(chunks.indices)
        )
        self._forget_rare_chunks()
        return (
            id_bytes.view(np.int32),
            chunk_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _cache_rows(self, unique_chunks: pa.Array) -> np.ndarray:
        """Encode and cache any missing chunks, then return the cache index of each chunk."""
        positions = pc.index_in(self._chunks, unique_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = unique_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    self._encode_chunks(to_python_list(misses)), pa.large_binary()
                ),
            ]
        )
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._uses = np.append(
            self._uses + (positions >= 0), np.ones(len(misses), np.int32)
        )
        return cache_indices

    def _forget_rare_chunks(self) -> None:
        while self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            retained_indices = np.argsort(-self._uses, kind="stable")[
                : len(self._uses) * 3 // 4
            ]
            self._chunks, self._ids = self._chunks.take(
                retained_indices
            ), self._ids.take(retained_indices)
            self._uses = (
                self._uses[retained_indices] - self._uses[retained_indices] // 4
            )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries.

        Texts are split before the last whitespace byte preceding a word, also after that byte unless it is a space,
        and wherever punctuation follows an alphanumeric character.
        """
        roles = np.frombuffer(data.tobytes().translate(self._roles), np.uint8)

        def match_role_pair(left_role: int, right_role: int) -> np.ndarray:
            return (roles[:-1] & left_role != 0) & (roles[1:] & right_role != 0)

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = match_role_pair(_BLANK, _OPENER)
        # Ignore matches that pair the last byte of one text with the first byte of the next.
        is_boundary[text_offsets - 1] = False
        is_boundary[1:-1] |= match_role_pair(_BREAK, _OPENER) | match_role_pair(
            _ALPHANUMERIC, _PUNCTUATION
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)


def library_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder backed by the `tokenizers` library that does not add special tokens, truncate or pad."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    tokenizer.add_special_tokens([_CHUNK_END.decode()])
    delimiter_id = tokenizer.token_to_id(_CHUNK_END.decode())
    tokenize_word = tokenizer.model.tokenize
    symbol_to_byte = build_symbol_to_byte_map()
    symbols = "".join(sorted(symbol_to_byte, key=symbol_to_byte.get))

    def encode_chunks(chunks: list[bytes]) -> Iterator[bytes]:
        for batch in itertools.batched(chunks, _CHUNKS_PER_CALL):
            joined = _CHUNK_END.join([*batch, b""]).decode(errors="replace")
            ids = np.array(
                tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids,
                np.int32,
            )
            ends = np.flatnonzero(ids == delimiter_id)
            yield from to_python_list(
                to_binary_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
            )

    def encode_chunks_fast(chunks: list[bytes]) -> Iterator[bytes]:
        """Encode chunks, skipping pre-tokenization for plain words because it is slower than the BPE merges."""
        plain_mask = [
            bool(_PLAIN_WORD.fullmatch(chunk.decode(errors="replace")))
            for chunk in chunks
        ]
        fallback_ids = encode_chunks(
            [chunk for chunk, is_plain in zip(chunks, plain_mask) if not is_plain]
        )
        for chunk, is_plain in zip(chunks, plain_mask):
            if is_plain:
                word, _ = codecs.charmap_decode(chunk, "strict", symbols)
                yield array("i", [token.id for token in tokenize_word(word)]).tobytes()
            else:
                yield next(fallback_ids)

    preserves_words = tokenizer.normalizer is None and isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    )
    if preserves_words and not any(map(_PLAIN_WORD.fullmatch, special_tokens)):
        return ChunkEncoder(encode_chunks_fast, special_tokens)
    return ChunkEncoder(encode_chunks, special_tokens)


def get_vocabulary_size(definition: str) -> int:
    """Return the tokenizer's largest token id plus one, including added tokens."""
    config = json.loads(definition)
    return 1 + max(
        [
            *config["model"]["vocab"].values(),
            *(token["id"] for token in config["added_tokens"]),
        ]
    )


def get_id_dtype(size: int) -> np.dtype:
    """Return the integer dtype used to pack token ids for a vocabulary of the given size."""
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def with_packed_ids(
    rows: DataFrame, definition: str, end_id: int, kind: np.dtype
) -> DataFrame:
    """Replace `text` with a binary `packed` column holding its token ids followed by `end_id`, as dtype `kind`."""
    get_encoder = cache_per_worker(rows.sparkSession, library_encoder, definition)

    def pack(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = get_encoder().encode(texts)
        return [
            to_binary_array(
                np.insert(ids.astype(kind), offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
        ]

    return map_column(rows, "text", "packed binary", pack)


def unpack_ids(packed: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of a `packed` column and the offset of each row."""
    data, offsets = get_bytes_and_offsets(packed)
    return data.view(kind), offsets // kind.itemsize
