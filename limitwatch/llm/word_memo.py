"""Tokenize each distinct word once and cache the result for later occurrences."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from limitwatch.llm.arrays import (
    search_sorted_keys,
    to_binary_array,
    argsort_hashes,
    lengths_to_offsets,
    concat_ranges,
    to_bytes,
)
from limitwatch.llm.words import hash_spans, is_space

MAX_CACHE_BYTES = 48 << 20

# Non-ASCII code points that Unicode classifies as whitespace.
_UNICODE_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WHITESPACE_END_BYTE_MASK = is_space(np.arange(256))
_WHITESPACE_END_BYTE_MASK[
    [chr(code_point).encode()[-1] for code_point in _UNICODE_WHITESPACE]
] = True
_PROBE_TEXT = "It's  one of the\ttests, 12 345.\n\n  Ünd so\r\non... "

RaggedArray = tuple[np.ndarray, np.ndarray]


def split_words_with_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words with leading whitespace; return the words and per-text offsets.

    The split is lossless and never falls inside a run of whitespace.
    """
    data, offsets = to_bytes(texts)
    space_positions = np.flatnonzero(is_space(data))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = ~_WHITESPACE_END_BYTE_MASK[data[space_positions - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def decode_words(words: pa.Array) -> list[str]:
    """Decode binary words as UTF-8. Invalid bytes become the replacement character."""
    return [
        word.decode(errors="replace") for word in words.to_numpy(zero_copy_only=False)
    ]


def load_word_tokenizer(path: str) -> Tokenizer:
    """Load a `tokenizers` file. Raise `ValueError` if its tokens depend on neighbouring words."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = "  ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    words = decode_words(split_words_with_whitespace(pa.array([probe]))[0])
    per_word_encoding = tokenizer.encode(
        words, is_pretokenized=True, add_special_tokens=False
    )
    if per_word_encoding.ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"{path} does not tokenize one word at a time")
    return tokenizer


class WordCache:
    """Caches the values that `compute` returns for each word, keyed by a 64-bit hash of the word.

    When the cache exceeds `max_bytes`, it evicts the words that have had no hits since the previous
    eviction. Eviction causes recomputation but does not affect results.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], RaggedArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._hashes = np.empty(0, np.uint64)
        self._starts = np.empty(0, np.int32)
        self._lengths = np.empty(0, np.int32)
        self._met_again = np.empty(0, bool)
        self._values = np.empty(0, np.int32)

    def __call__(self, words: pa.Array) -> RaggedArray:
        """Return the concatenated values for all words, and the per-word offsets."""
        if self._size() > self._max_bytes:
            self._forget()
        encoded = words.dictionary_encode()
        starts, lengths = self._locate(encoded.dictionary)
        word_indices = encoded.indices.to_numpy()
        lengths = lengths[word_indices]
        return self._values[
            concat_ranges(starts[word_indices], lengths)
        ], lengths_to_offsets(lengths)

    def _size(self) -> int:
        arrays = (
            self._hashes,
            self._starts,
            self._lengths,
            self._met_again,
            self._values,
        )
        return sum(array.nbytes for array in arrays)

    def _locate(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each word's values, computing them for cache misses."""
        data, offsets = to_bytes(distinct_words)
        hashes = hash_spans(data, offsets[:-1], offsets[1:])
        order = argsort_hashes(hashes)
        slots = search_sorted_keys(self._hashes, hashes[order])
        hits = order[slots >= 0]
        misses = order[slots < 0]
        slots = slots[slots >= 0]
        starts, lengths = np.empty((2, len(distinct_words)), np.int64)
        starts[hits], lengths[hits] = self._starts[slots], self._lengths[slots]
        self._met_again[slots] = True
        if len(misses):
            values, value_offsets = self._compute(distinct_words.take(misses))
            starts[misses] = len(self._values) + value_offsets[:-1]
            lengths[misses] = np.diff(value_offsets)
            insert_positions = np.searchsorted(self._hashes, hashes[misses])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
            self._starts = np.insert(self._starts, insert_positions, starts[misses])
            self._lengths = np.insert(self._lengths, insert_positions, lengths[misses])
            self._met_again = np.insert(self._met_again, insert_positions, False)
            self._values = np.append(self._values, values.astype(np.int32))
        return starts, lengths

    def _forget(self) -> None:
        keep_mask = self._met_again
        self._values = self._values[
            concat_ranges(self._starts[keep_mask], self._lengths[keep_mask])
        ]
        self._hashes, self._lengths = self._hashes[keep_mask], self._lengths[keep_mask]
        self._starts = lengths_to_offsets(self._lengths)[:-1].astype(np.int32)
        self._met_again = np.zeros(len(self._hashes), bool)
