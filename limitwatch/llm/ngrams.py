"""N-gram hashing, sharding and count tables.

Each text is ASCII-lowercased and split on ASCII whitespace. It is padded with a start marker, which
is only used as a context, and an end token, which is predicted like a word.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from limitwatch.llm.arrays import (
    chain,
    distinct_hashes,
    mix64,
    lengths_to_offsets,
    iter_batch_bounds,
    concat_ranges,
    to_bytes,
)
from limitwatch.llm.parcels import COUNTS
from limitwatch.llm.words import hash_words

MAX_ORDER = 7
# Key of the start marker at every n-gram order.
START = np.uint64(0)
_KEY_BITS = 61
_END = mix64(np.zeros(1, np.uint64))[0]
# Hash texts in batches small enough for their arrays to fit in the CPU cache.
_BYTES_PER_STEP = 1 << 17


def _iter_key_batches(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Yield the n-gram keys and padded token counts for each batch of texts.

    `keys[n - 1][i]` is the key of the n-gram that ends at position i.
    """
    for start, stop in iter_batch_bounds(
        to_bytes(texts)[1], _BYTES_PER_STEP, len(texts)
    ):
        words = hash_words(pc.ascii_lower(texts[start:stop]))
        word_counts = np.diff(words.offsets)
        offsets = lengths_to_offsets(word_counts + 2)
        tokens, keys = np.full(offsets[-1], _END), []
        tokens[concat_ranges(offsets[:-1] + 1, word_counts)] = words.values
        for level in range(order):
            hashes = chain(np.roll(keys[level - 1], 1), tokens) if level else tokens
            keys.append(hashes >> np.uint64(64 - _KEY_BITS))
            keys[level][offsets[:-1]] = START
        yield keys, word_counts + 2


class ShardLayout(NamedTuple):
    """Range-partitions the keys of each n-gram order into `per_level` shards.

    Unigram shards (level 0) come first. A wave covers the same key range at every level.
    """

    order: int
    per_level: int

    def _bounds(self) -> np.ndarray:
        width = (1 << _KEY_BITS) // self.per_level + 1
        return np.arange(self.per_level + 1, dtype=np.uint64) * np.uint64(width)

    def _first_and_stop(self, wave: int, waves: int) -> list[int]:
        return [
            -(-self.per_level * wave_index // waves) for wave_index in (wave, wave + 1)
        ]

    def wave(self, waves: int) -> Column:
        """Return an expression that maps the `shard` column to its wave."""
        return F.floor(F.col("shard") % self.per_level * waves / self.per_level)

    def in_wave(self, wave: int, waves: int) -> Column:
        """Return a `shard` predicate for this wave that can be pushed down to the scan."""
        start, stop = self._first_and_stop(wave, waves)
        level_offsets = range(0, self.order * self.per_level, self.per_level)
        predicates = (
            F.col("shard").between(offset + start, offset + stop - 1)
            for offset in level_offsets
        )
        return reduce(operator.or_, predicates)

    def has_contexts(self) -> Column:
        """Return a predicate for shards whose n-grams are contexts of higher-order n-grams."""
        return F.col("shard") < (self.order - 1) * self.per_level

    def keys_of_wave(self, texts: pa.Array, wave: int, waves: int) -> list[np.ndarray]:
        """Return the sorted keys in this wave's range for each level, including duplicates."""
        low, high = self._bounds()[self._first_and_stop(wave, waves)]
        batches = (
            [keys.compress((keys >= low) & (keys < high)) for keys in keys_by_level]
            for keys_by_level, _ in _iter_key_batches(texts, self.order)
        )
        return [np.sort(np.concatenate(keys)) for keys in zip(*batches)]

    def address(
        self, block_id: int, sorted_keys: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return each packed row's shard ID, block ID and offset into the concatenated keys."""
        sizes = np.diff(
            [np.searchsorted(keys, self._bounds()) for keys in sorted_keys]
        ).ravel()
        shard_ids = np.flatnonzero(sizes)
        return (
            shard_ids,
            np.full(len(shard_ids), block_id),
            lengths_to_offsets(sizes[shard_ids]),
        )


class NGrams(NamedTuple):
    """Distinct n-gram keys per level, with the index of the n-gram that ends at each position."""

    keys: Sequence[np.ndarray]
    places: Sequence[np.ndarray]
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> NGrams:
        batches, lengths = zip(*_iter_key_batches(texts, order))
        levels = (distinct_hashes(np.concatenate(keys)) for keys in zip(*batches))
        return cls(*zip(*levels), lengths_to_offsets(np.concatenate(lengths)))

    def counts(self, replies: pa.Table) -> list[np.ndarray]:
        """Look up the n-gram count for each level and position in the shard replies."""
        counts, _ = COUNTS.unpack(
            replies.select(["shard", "counts"]).sort_by("shard")["counts"]
        )
        level_offsets = lengths_to_offsets([*map(len, self.keys)])
        return [
            counts[start:].take(key_indices)
            for start, key_indices in zip(level_offsets, self.places)
        ]

    def predicted(self) -> np.ndarray:
        """Return all token positions except those of the start markers."""
        return concat_ranges(self.offsets[:-1] + 1, np.diff(self.offsets) - 1)


class NGramCounts(NamedTuple):
    """Sorted n-gram keys and their counts."""

    keys: np.ndarray
    counts: np.ndarray

    def pack(self) -> list[bytes]:
        """Serialize the delta-encoded keys and their counts.

        The low 32 bits of each delta are random and are stored raw. Everything else is compressed.
        """
        deltas = np.diff(self.keys.view(np.int64), prepend=0)
        high_bits_and_counts = COUNTS.pack(
            np.append(deltas >> 32, self.counts), np.array([0, 2 * len(deltas)])
        )
        compressed = (
            zstandard.compress(field[0].as_py(), 1)
            for field in high_bits_and_counts.flatten()
        )
        return [deltas.astype("<u4").tobytes(), *compressed]

    @classmethod
    def unpack(cls, packed: list[bytes]) -> NGramCounts:
        low_bits, *compressed = packed
        fields = [[zstandard.decompress(field)] for field in compressed]
        high_bits_and_counts, _ = COUNTS.unpack(
            pa.StructArray.from_arrays(fields, ["narrow", "wide"])
        )
        deltas, counts = high_bits_and_counts.reshape(2, -1)
        deltas <<= 32
        deltas |= np.frombuffer(low_bits, "<u4")
        return cls(np.cumsum(deltas, out=deltas).view(np.uint64), counts)
