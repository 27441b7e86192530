"""Shuffle hashed keys as packed arrays rather than as one Spark row each.

A corpus has a shingle or an n-gram for every word. Keys are range-partitioned into shards. Each
block sorts its distinct keys and sends every shard its slice as one packed row (a parcel). Replies
preserve that order and omit the keys. A key is shuffled once per block, regardless of frequency.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from limitwatch.llm.arrays import to_binary_array, to_bytes

ADDRESS_SCHEMA = "shard long, block long"
PACKED_INTS_TYPE = "struct<narrow: binary, wide: binary>"


class IntCodec(NamedTuple):
    """Packs 64-bit integers into `n_bytes` each, storing overflow values separately at full width.

    Set `ascending` to delta-encode values that are sorted within each row.
    """

    n_bytes: int
    ascending: bool = False

    @property
    def _too_wide(self) -> np.uint64:
        return np.uint64((1 << 8 * self.n_bytes) - 1)

    def pack(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode `values` as a `PACKED_INTS_TYPE` column, split into rows at `offsets`."""
        encoded = values = values.view(np.uint64)
        if self.ascending:
            encoded = np.empty_like(values)
            row_starts = offsets[:-1][np.diff(offsets) > 0]
            np.subtract(values[1:], values[:-1], out=encoded[1:])
            encoded[row_starts] = values[row_starts]
        overflow_indices = np.flatnonzero(encoded >= self._too_wide)
        narrow = np.ndarray(
            len(encoded), f"V{self.n_bytes}", encoded, strides=(8,)
        ).copy()
        narrow[overflow_indices] = b"\xff" * self.n_bytes
        fields = to_binary_array(narrow, offsets), to_binary_array(
            encoded[overflow_indices], np.searchsorted(overflow_indices, offsets)
        )
        return pa.StructArray.from_arrays(fields, ["narrow", "wide"])

    def unpack(
        self, column: pa.Array | pa.ChunkedArray, kind: DTypeLike = np.int64
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode a packed column into a flat array of values and the row offsets."""
        (narrow, offsets), (wide, _) = map(to_bytes, column.flatten())
        padded = np.append(narrow, np.zeros(8, np.uint8))
        offsets = offsets // self.n_bytes
        values = (
            np.ndarray(offsets[-1], "<u8", padded, strides=(self.n_bytes,))
            & self._too_wide
        )
        values[np.flatnonzero(values == self._too_wide)] = wide.view(np.uint64)
        if self.ascending:
            row_starts = offsets[:-1][np.diff(offsets) > 0]
            values[row_starts[1:]] -= np.add.reduceat(values, row_starts)[:-1]
            np.cumsum(values, out=values)
        return values.view(kind), offsets


KEYS = IntCodec(6, ascending=True)
COUNTS = IntCodec(1)


def get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard ID of each key. Sorted keys produce sorted shard IDs."""
    return ((keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).view(
        np.int64
    )


def contents(parcels: pa.Table, column: str, kind: DTypeLike) -> np.ndarray:
    """Concatenate all rows of a binary column into a flat array of dtype `kind`."""
    return to_bytes(parcels[column])[0].view(kind)


def unpack_replies(replies: pa.Table, column: str, kind: DTypeLike) -> np.ndarray:
    """Return a block's reply values in the same order as the keys it sent."""
    return contents(replies.select(["shard", column]).sort_by("shard"), column, kind)
