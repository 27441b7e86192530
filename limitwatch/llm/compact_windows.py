"""Compute MinHash values for all passages of a text using compact windows.

In a Cartesian tree over a text's token hashes, each node holds the minimum hash of its span. All
passages within that span that contain the node share this MinHash, so one compact window
(left, centre, right) represents them all. Only about 2n / width windows are wide enough to contain
a passage (Peng, Wang and Deng, 2023).
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np

from limitwatch.llm.arrays import (
    chain,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)


class Windows(NamedTuple):
    """Half-open spans `[left, right)`, each with its minimum hash at `centre`."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray


class Intervals(NamedTuple):
    """Start ranges `[first, last]` whose passages share a `signature` and the token at `anchor`."""

    signature: np.ndarray
    anchor: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> Windows:
    """Return each sequence's Cartesian tree nodes that span at least `width`, in text order.

    All trees are built together top-down, one level per iteration. On hash ties, the leftmost is
    the parent. Tied minima are processed in one iteration so repetitive text does not add depth.
    """
    lefts = offsets[:-1]
    rights = offsets[1:]
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := rights - lefts >= width).any():
        lefts, rights = lefts[is_wide], rights[is_wide]
        positions = concat_ranges(lefts, rights - lefts)
        bounds = lengths_to_offsets(rights - lefts)
        span_hashes = hashes[positions]
        min_hashes = np.repeat(
            np.minimum.reduceat(span_hashes, bounds[:-1]), rights - lefts
        )
        min_indices = np.flatnonzero(span_hashes == min_hashes)
        span_ids = np.searchsorted(bounds, min_indices, "right") - 1
        centres = positions[min_indices]
        is_first = is_run_start(span_ids)
        node_lefts = np.where(is_first, lefts[span_ids], np.roll(centres, 1) + 1)
        levels.append(np.stack([node_lefts, centres, rights[span_ids]]))
        lefts = np.append(node_lefts, centres[np.roll(is_first, -1)] + 1)
        rights = np.append(centres, rights)
    nodes = np.concatenate(levels, axis=1)
    nodes = nodes[:, nodes[2] - nodes[0] >= width]
    return Windows(*nodes[:, np.argsort(nodes[1])])


def compute_signature_intervals(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seeds: np.ndarray
) -> Intervals:
    """Group passages of `width` tokens by their MinHash signature across all seeds.

    For each seed, the compact windows partition the passage start positions into intervals.
    Intersecting these across seeds gives intervals in which every MinHash is constant. Adjacent
    intervals with the same signature, as found in repetitive text, are merged.
    """
    firsts, lasts, centres = [], [], []
    for seed in seeds:
        windows = find_compact_windows(
            mix64(tokens ^ seed).astype(np.uint32), offsets, width
        )
        firsts.append(np.maximum(windows.left, windows.centre - width + 1))
        lasts.append(np.minimum(windows.centre, windows.right - width))
        centres.append(windows.centre)
    first = np.sort(np.concatenate(firsts))
    first = first[is_run_start(first)]
    window_indices = [np.searchsorted(starts, first, "right") - 1 for starts in firsts]
    last = reduce(np.minimum, map(np.take, lasts, window_indices))
    anchors = [*map(np.take, centres, window_indices)]
    signature = reduce(
        chain, (tokens[anchor] for anchor in anchors), np.full(len(first), seeds[0])
    )
    is_new = is_run_start(signature) | (first != np.roll(last, 1) + 1)
    merged_columns = (
        column[is_new] for column in (signature.view(np.int64), anchors[0], first)
    )
    return Intervals(*merged_columns, last[np.roll(is_new, -1)])
