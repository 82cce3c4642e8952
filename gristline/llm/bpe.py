"""A backtracking byte-pair encoder and an offset-table decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that BPE
would encode the pair's text as those same two tokens. The encoder therefore never replays merges: it takes the
longest token that an Aho-Corasick automaton matches at each position, and backtracks to shorter ones on a conflict.
Dead-end positions are never revisited, so the running time is linear in the length of the word.
"""

import functools
import json
import math
import re
from array import array

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from gristline.llm.batches import (
    to_binary_array,
    to_list_array,
    map_column,
    lengths_to_offsets,
    cache_per_worker,
    to_python_list,
    get_bytes_and_offsets,
)
from gristline.llm.chunks import ChunkEncoder, build_symbol_to_byte_map, read_tokenizer

PAIR_CACHE_SIZE = 1 << 18
# Encoding and decoding a slice uses about 30 times its size in memory.
MAX_SLICE_BYTES = 1 << 20
# Code point offset that marks the last symbol of a word by shifting it into a Unicode private use plane.
_WORD_END_SHIFT = 0xF0000


class BacktrackingEncoder:
    """Encodes single words using the `model` section of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        self._suffix = model["end_of_word_suffix"] or ""
        id_to_text = {
            token_id: token if len(token) == 1 else self._with_word_end(token[0])
            for token, token_id in vocabulary.items()
            if token[1:] in ("", self._suffix)
        }
        self._ranks = dict.fromkeys(id_to_text, -1)
        self._parts: dict[int, tuple[int, int]] = {}
        self._merge_ranks: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            # Skip unreachable merges: BPE cannot produce a token whose parts are never adjacent.
            if (
                left in id_to_text
                and right in id_to_text
                and self._stay_apart(left, right)
            ):
                id_to_text[merged] = id_to_text[left] + id_to_text[right]
                self._parts[merged] = left, right
                self._ranks[merged] = self._merge_ranks[left, right] = rank

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token_id, text in id_to_text.items():
            self._automaton.add_word(text, token_id)
        self._automaton.make_automaton()
        self._lengths = {token_id: len(text) for token_id, text in id_to_text.items()}
        self._shorter = {
            token_id: self._longest_proper_prefix(text)
            for token_id, text in id_to_text.items()
        }
        # A full pair-compatibility table would have billions of entries, so compute them lazily and cache them.
        self._compatible = functools.lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)

    def _with_word_end(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT) if self._suffix else word
        )

    def _longest_proper_prefix(self, text: str) -> int | None:
        prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
        return next(
            (
                self._automaton.get(prefix)
                for prefix in prefixes
                if prefix in self._automaton
            ),
            None,
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        rank_limit = math.inf
        while self._merge_ranks.get((left, right), math.inf) >= rank_limit:
            if self._ranks[left] > self._ranks[right]:
                rank_limit = self._ranks[left]
                left = self._parts[left][1]
            elif right in self._parts:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = self._ranks[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of `word`, which must be non-empty and contain only the vocabulary's symbols."""
        word = self._with_word_end(word)
        lengths = self._lengths
        longest_matches: list[int | None] = [None] * (len(word) + 1)
        for end_index, token_id in self._automaton.iter(word):
            longest_matches[end_index + 1 - lengths[token_id]] = token_id

        ids = []
        dead_ends = set()
        position = 0
        token_id = longest_matches[0]
        while position < len(word):
            if token_id is None:
                dead_ends.add(position)
                position -= lengths[ids[-1]]
                token_id = self._shorter[ids.pop()]
            elif position + lengths[token_id] in dead_ends or (
                ids and not self._compatible(ids[-1], token_id)
            ):
                token_id = self._shorter[token_id]
            else:
                ids.append(token_id)
                position += lengths[token_id]
                token_id = longest_matches[position]
        return ids


def text_encoder(definition: str) -> ChunkEncoder:
    """Build a text encoder that applies the tokenizer's normalizer and pre-tokenizer, then backtracking BPE."""
    config = json.loads(definition)
    word_encoder = BacktrackingEncoder(config["model"])
    tokenizer = Tokenizer.from_str(
        json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
    )

    def encode_chunk(chunk: bytes) -> bytes:
        ids = array("i")
        for part in special_pattern.split(chunk.decode(errors="replace")):
            if part in special_tokens:
                ids.append(special_tokens[part])
            else:
                for word, _ in pre_tokenize(normalize(part)):
                    ids.fromlist(word_encoder.encode(word))
        return ids.tobytes()

    return ChunkEncoder(functools.partial(map, encode_chunk), special_tokens)


class OffsetDecoder:
    """Stores the bytes of all tokens in one buffer with an offset table, so that decoding is a single gather."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._spaced = config["decoder"] is None
        if not self._spaced and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(
                f"The decoder {config['decoder']['type']} is not supported."
            )
        symbol_to_byte = build_symbol_to_byte_map()
        id_to_bytes = {
            token_id: (
                token.encode()
                if self._spaced
                else bytes(map(symbol_to_byte.get, token))
            )
            for token, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        separator = b" " if self._spaced else b""
        table = [
            separator + id_to_bytes[i] if i in id_to_bytes else b""
            for i in range(max(id_to_bytes) + 1)
        ]
        self._table = pa.array(table, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_range = (flat_ids >= 0) & (flat_ids < len(self._table))
        data, token_offsets = get_bytes_and_offsets(
            self._table.take(flat_ids[in_range])
        )
        list_offsets = lengths_to_offsets(in_range)[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = to_python_list(to_binary_array(data, token_offsets[list_offsets]))
        return pa.array(
            [text[int(self._spaced) :].decode(errors="replace") for text in texts],
            pa.string(),
        )


def encode_documents(
    documents_df: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and `ids` for every row, matching the `tokenizers` library with `add_special_tokens=False`.

    `with_decoded` also decodes the ids into a `decoded` column in the same pass. No shuffle is needed. Null and empty
    texts give empty arrays, long texts are not truncated, duplicate rows are kept, and empty input gives empty output.
    """
    spark = documents_df.sparkSession
    definition = read_tokenizer(tokenizer_path)
    get_encoder = cache_per_worker(spark, text_encoder, definition)
    get_decoder = cache_per_worker(spark, OffsetDecoder, definition)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = to_list_array(*get_encoder().encode(texts))
        return [ids, get_decoder().decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_column(
        documents_df.select("doc_id", "text"), "text", schema, encode, MAX_SLICE_BYTES
    )


def decoded_text(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """Decode a column of token id arrays to text, keeping special tokens. A null array gives an empty string."""
    get_decoder = cache_per_worker(spark, OffsetDecoder, read_tokenizer(tokenizer_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        return get_decoder().decode(id_lists)

    return arrow_udf(decode, "string")(ids)
