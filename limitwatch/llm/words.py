"""Vectorized word splitting, shingling and hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from limitwatch.llm.arrays import (
    chain,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_LENGTH = 64


class HashSequences(NamedTuple):
    """A sequence of 64-bit hashes per text."""

    values: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans eight bytes at a time, vectorized across spans."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_bytes = uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = chain(lengths.astype(np.uint64), first_bytes)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = chain(hashes[pending], next_bytes)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of each whitespace-delimited word, and per-text word offsets."""
    in_word = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(texts: pa.Array) -> HashSequences:
    """Hash the words of each text. A null text yields an empty sequence."""
    data, offsets = to_bytes(texts)
    starts, ends, word_offsets = find_word_spans(data, offsets)
    return HashSequences(hash_spans(data, starts, ends), word_offsets)


def hash_shingles(words: HashSequences, width: int) -> HashSequences:
    """Hash each text's `width`-word shingles. A shorter or empty text yields one shingle."""
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.values
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[step : step - width]
    lengths = np.maximum(word_counts - width + 1, 1)
    return HashSequences(
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], lengths)]),
        lengths_to_offsets(lengths),
    )
