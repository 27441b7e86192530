"""Passage deduplication options and routines for aligning and comparing shingle sequences."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from limitwatch.llm import shingles
from limitwatch.llm.arrays import (
    chain,
    find_run_offsets,
    merge_spans,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from limitwatch.llm.compact_windows import Intervals, compute_signature_intervals


@dataclass(frozen=True)
class PassageDedupOptions:
    """Match thresholds and LSH parameters for passage deduplication.

    A passage of at least `min_words` words duplicates another if their aligned shingles have a
    Jaccard similarity of at least `min_similarity`, and its first and last shingles both match.
    Passages are detected using sliding windows of exactly `min_words` words. With the default
    bands, windows at the threshold share a signature with 98% probability.
    """

    min_words: int = 50
    min_similarity: float = shingles.MIN_SIMILARITY
    shingle_words: int = shingles.SHINGLE_WORDS
    bands: int = 4
    hashes_per_band: int = 2

    def __post_init__(self):
        if self.min_words <= self.shingle_words:
            raise ValueError("a passage must be longer than a shingle")

    @property
    def width(self) -> int:
        """Number of shingles per window."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Maximum number of unmatched shingles in a matching window."""
        return math.floor(
            self.width * (1 - self.min_similarity) / (1 + self.min_similarity) + 1e-9
        )


def iter_band_intervals(
    tokens: np.ndarray, offsets: np.ndarray, options: PassageDedupOptions
) -> Iterator[Intervals]:
    seeds = mix64(np.arange(options.bands * options.hashes_per_band, dtype=np.uint64))
    for band_seeds in seeds.reshape(options.bands, -1):
        yield compute_signature_intervals(tokens, offsets, options.width, band_seeds)


def sliding_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def find_farthest_ends(
    sequence_ids: np.ndarray,
    gaps: np.ndarray,
    min_similarity: float,
    lengths: np.ndarray | None = None,
) -> np.ndarray:
    """For each shared shingle, return the index of the farthest valid span end in its sequence.

    A span is valid if its fraction of shared shingles is at least `min_similarity`. `gaps` counts
    the unmatched shingles between each shared shingle and the previous one. If `lengths` is given,
    each entry represents that many consecutive shared shingles.
    """
    lengths = np.ones(len(sequence_ids), np.int64) if lengths is None else lengths
    offsets = find_run_offsets(sequence_ids)
    penalties = gaps.copy()
    sizes = segment_sums(lengths, offsets)
    # The penalty for crossing a sequence boundary outweighs the matches in both sequences.
    penalties[offsets[:-1]] = np.ceil((sizes + np.roll(sizes, 1)) / min_similarity)
    deficit = min_similarity * np.cumsum(penalties) - (1 - min_similarity) * np.cumsum(
        lengths
    )
    suffix_min = np.minimum.accumulate(deficit[::-1])[::-1]
    return (
        np.searchsorted(
            suffix_min, deficit + (1 - min_similarity) * lengths + 1e-6, "right"
        )
        - 1
    )


def find_candidate_spans(
    shared_pos: np.ndarray, sequence_ids: np.ndarray, options: PassageDedupOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of candidate duplicates, assuming only `shared_pos` can match."""
    ends = shared_pos[
        find_farthest_ends(
            sequence_ids, np.diff(shared_pos, prepend=0) - 1, options.min_similarity
        )
    ]
    is_long_enough = ends - shared_pos >= options.width - 1
    return merge_spans(shared_pos[is_long_enough], ends[is_long_enough] + 1)[1:]


def _align_nearby_shingles(
    target: np.ndarray,
    source: np.ndarray,
    pair_ids: np.ndarray,
    options: PassageDedupOptions,
) -> np.ndarray:
    """Return the source position of each target shingle, or -1 if it is unmatched.

    Shingles are matched one-to-one, nearest first. They may be misaligned by up to `options.slack`,
    the largest shift that insertions and deletions can cause in a window that still matches.
    """
    is_used = target == source
    alignment = np.where(is_used, np.arange(len(target)), -1)
    for drift in (
        sign * distance for distance in range(1, options.slack + 1) for sign in (1, -1)
    ):
        unmatched = np.flatnonzero(alignment < 0)
        probes = np.clip(unmatched + drift, 0, len(target) - 1)
        is_match = (
            (pair_ids[probes] == pair_ids[unmatched])
            & (source[probes] == target[unmatched])
            & ~is_used[probes]
        )
        alignment[unmatched[is_match]], is_used[probes[is_match]] = (
            probes[is_match],
            True,
        )
    return alignment


def _align_all_shingles(
    target: np.ndarray,
    source: np.ndarray,
    pair_ids: np.ndarray,
    nearby_alignment: np.ndarray,
) -> np.ndarray:
    """Extend `nearby_alignment` by matching the remaining equal shingles in text order."""
    is_available = source >= 0
    alignment = nearby_alignment.copy()
    keys = []
    is_available[nearby_alignment[nearby_alignment >= 0]] = False
    unmatched = np.flatnonzero((nearby_alignment < 0) & (target >= 0))
    available = np.flatnonzero(is_available)
    for tokens, positions in ((target, unmatched), (source, available)):
        token_keys = (pair_ids[positions] << 32 | tokens[positions]).view(np.uint64)
        order = np.argsort(token_keys, kind="stable")
        occurrence = np.empty_like(token_keys)
        counts = np.diff(find_run_offsets(token_keys[order]))
        occurrence[order] = concat_ranges(np.zeros_like(counts), counts)
        keys.append(chain(mix64(token_keys), occurrence))
    _, target_idx, source_idx = np.intersect1d(*keys, return_indices=True)
    alignment[unmatched[target_idx]] = available[source_idx]
    return alignment


def _find_matching_runs(
    alignment: np.ndarray, offsets: np.ndarray, options: PassageDedupOptions
) -> np.ndarray:
    """Return the starts of the windows in which the target matches the source."""
    width = options.width
    matched = np.flatnonzero(alignment >= 0)
    range_starts = np.maximum(np.maximum(matched, alignment[matched]) - width + 1, 0)
    range_stops = np.minimum(matched, alignment[matched]) + 1
    increments = np.bincount(range_starts, minlength=len(alignment) + 1)
    match_counts = np.cumsum(
        increments - np.bincount(range_stops, minlength=len(alignment) + 1)
    )
    window_starts = sliding_window_starts(offsets, width)
    both_ends_match = (alignment[window_starts] >= 0) & (
        alignment[window_starts + width - 1] >= 0
    )
    return window_starts[
        both_ends_match & (match_counts[window_starts] >= width - options.slack)
    ]


def _find_matching_passages(
    alignment: np.ndarray, pair_ids: np.ndarray, options: PassageDedupOptions
) -> np.ndarray:
    """Return the merged starts and stops of variable-length passages that match the source."""
    target_pos = np.flatnonzero(alignment >= 0)
    source_pos = alignment[target_pos]
    gaps = np.diff(target_pos, prepend=0) + np.abs(np.diff(source_pos, prepend=0)) - 2
    ends = find_farthest_ends(pair_ids[target_pos], gaps, options.min_similarity)
    is_long_enough = (
        np.minimum(target_pos[ends] - target_pos, source_pos[ends] - source_pos)
        >= options.width - 1
    )
    return np.stack(
        merge_spans(target_pos[is_long_enough], target_pos[ends[is_long_enough]] + 1)[
            1:
        ]
    )


def find_matching_spans(
    target: np.ndarray,
    source: np.ndarray,
    offsets: np.ndarray,
    options: PassageDedupOptions,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of matching target spans in equal-length target/source pairs."""
    pair_ids = offsets_to_segment_ids(offsets)
    nearby_alignment = _align_nearby_shingles(target, source, pair_ids, options)
    window_starts = _find_matching_runs(nearby_alignment, offsets, options)
    matches = [np.stack(merge_spans(window_starts, window_starts + options.width)[1:])]
    # Check both alignments: distant matches handle long insertions, but a spurious one can cause
    # a valid passage to be rejected.
    for alignment in (
        nearby_alignment,
        _align_all_shingles(target, source, pair_ids, nearby_alignment),
    ):
        matches.append(_find_matching_passages(alignment, pair_ids, options))
    spans = np.hstack(matches)
    return merge_spans(*spans[:, np.argsort(spans[0])])[1:]
