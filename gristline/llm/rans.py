"""Static range asymmetric numeral systems (rANS) codec with interleaved lanes.

Symbol `i` of a block belongs to lane `i % lanes`. All lanes advance together in one vectorized NumPy step and share
one stream of 32-bit words. Each segment has a checkpoint with the lane states and stream offset, so a decoder can
seek to it without reading earlier segments. Each segment also stores a CRC-32 of its symbols.
"""

import zlib
from typing import NamedTuple

import numpy as np

PRECISION_BITS = 20
MAX_LANES = 1024
SEGMENT_STEPS = 512

_WORD_BITS = 32
_MIN_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to its original symbols."""


class Block(NamedTuple):
    """Encoded symbols, with one checkpoint per segment. All numbers in the binary fields are little-endian."""

    n_symbols: int
    lanes: int
    checkpoints: bytes
    words: bytes


def _get_checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("crc32", "<u4"), ("states", "<i8", (lanes,))])


def checksum(symbols: np.ndarray) -> int:
    """Compute the CRC-32 of `symbols` as little-endian unsigned 32-bit integers."""
    return zlib.crc32(symbols.astype("<u4"))


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale `counts` to sum to `2 ** PRECISION_BITS`. Each frequency is at least 1, so any symbol can be encoded."""
    free_slots = (1 << PRECISION_BITS) - len(counts)
    if free_slots < 0:
        raise ValueError(
            f"At most {1 << PRECISION_BITS:,} different symbols can be coded."
        )
    frequencies = 1 + (counts / max(counts.sum(), 1) * free_slots).astype(np.int64)
    frequencies[counts.argmax()] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes independent blocks using a shared frequency table from `normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.int64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )

    def encode(self, symbols: np.ndarray) -> Block:
        """Encode the symbols in reverse so that they decode in their original order."""
        lanes = int(np.clip(-(-len(symbols) // SEGMENT_STEPS), 1, MAX_LANES))
        segment_size = lanes * SEGMENT_STEPS
        checkpoints = np.zeros(
            -(-len(symbols) // segment_size), _get_checkpoint_dtype(lanes)
        )
        states = np.full(lanes, _MIN_STATE, np.int64)
        words = np.empty(len(symbols), "<u4")
        write_pos = len(symbols)
        for offset in reversed(range(0, len(symbols), lanes)):
            step_symbols = symbols[offset : offset + lanes].astype(np.intp)
            active = states[: len(step_symbols)]
            frequencies = self._frequencies[step_symbols]
            renorm_lanes = np.flatnonzero(
                active >> (63 - PRECISION_BITS) >= frequencies
            )
            words[write_pos - len(renorm_lanes) : write_pos] = active[renorm_lanes]
            write_pos -= len(renorm_lanes)
            active[renorm_lanes] >>= _WORD_BITS
            quotients, remainders = np.divmod(active, frequencies)
            active[:] = (
                (quotients << PRECISION_BITS) + remainders + self._starts[step_symbols]
            )
            if offset % segment_size == 0:
                checkpoints[offset // segment_size] = (
                    write_pos,
                    checksum(symbols[offset : offset + segment_size]),
                    states,
                )
        checkpoints["word"] -= write_pos
        return Block(
            len(symbols), lanes, checkpoints.tobytes(), words[write_pos:].tobytes()
        )

    def decode(
        self, block: Block, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Decode the symbols in `[start, stop)`. Only the segments overlapping that range are decoded and verified."""
        stop = block.n_symbols if stop is None else stop
        segment_size = block.lanes * SEGMENT_STEPS
        decoded = [
            self._decode_segment(block, i)
            for i in range(start // segment_size, -(-stop // segment_size))
        ]
        return np.concatenate([np.empty(0, np.int32), *decoded])[
            start % segment_size :
        ][: stop - start]

    def _decode_segment(self, block: Block, segment_index: int) -> np.ndarray:
        checkpoint = np.frombuffer(
            block.checkpoints, _get_checkpoint_dtype(block.lanes)
        )[segment_index]
        states = checkpoint["states"].copy()
        words = np.frombuffer(block.words, "<u4")[checkpoint["word"] :]
        segment_size = block.lanes * SEGMENT_STEPS
        symbols = np.empty(
            min(segment_size, block.n_symbols - segment_index * segment_size), np.int32
        )
        for offset in range(0, len(symbols), block.lanes):
            active = states[: len(symbols) - offset]
            slots = active & ((1 << PRECISION_BITS) - 1)
            symbols[offset : offset + block.lanes] = step_symbols = self._symbol_at[
                slots
            ].astype(np.intp)
            active[:] = (
                self._frequencies[step_symbols] * (active >> PRECISION_BITS)
                + slots
                - self._starts[step_symbols]
            )
            renorm_lanes = np.flatnonzero(active < _MIN_STATE)
            if len(renorm_lanes) > len(words):
                raise CorruptBlockError(
                    f"Segment {segment_index} runs past the end of its block."
                )
            active[renorm_lanes] = (
                active[renorm_lanes] << _WORD_BITS | words[: len(renorm_lanes)]
            )
            words = words[len(renorm_lanes) :]
        if checksum(symbols) != checkpoint["crc32"]:
            raise CorruptBlockError(
                f"Segment {segment_index} does not match its checksum."
            )
        return symbols
