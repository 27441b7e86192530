"""Compare a bounded set of target regions with a bounded set of candidate source regions.

Each region is sent to a tile once, regardless of how many pairs it belongs to. Pairs are only
materialized one batch at a time, and their matches are merged into one output row per span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from limitwatch.llm.arrays import (
    chain,
    distinct_hashes,
    find_run_offsets,
    search_sorted_keys,
    argsort_hashes,
    merge_spans,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_batch_bounds,
    concat_ranges,
    is_run_start,
    segment_sums,
    to_bytes,
)
from limitwatch.llm.passages import (
    PassageDedupOptions,
    iter_band_intervals,
    find_farthest_ends,
    find_matching_spans,
    find_candidate_spans,
    sliding_window_starts,
)
from limitwatch.llm.tasks import Columns
from limitwatch.llm.words import HashSequences, hash_shingles

SHINGLES_PER_STEP = 1 << 17
REPEAT_SCHEMA = "region long, row long, first int, last int, source_id long"
_OVERLAPS_PER_STEP = 1 << 18
_VERIFY_GROWTH_FACTOR = 4


def get_region_shingles(
    regions: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened shingles of the regions and the region offsets."""
    data, offsets = to_bytes(regions["shingles"])
    return data.view(np.uint32), offsets // 4


class _Tile:
    """Regions concatenated in document order, with the duplicate spans removed so far."""

    def __init__(self, rows: pa.Table, options: PassageDedupOptions):
        self.options = options
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "row", "start")]
        )
        self.tokens, self.offsets = get_region_shingles(self.rows)
        self.owner = offsets_to_segment_ids(self.offsets)
        self.to_text = self.rows["start"].to_numpy() - self.offsets[:-1]
        self.age = np.cumsum(is_run_start(self.rows["row"].to_numpy()))
        self.is_source = self.rows["is_source"].to_numpy()
        self._is_left = np.ones(
            len(self.tokens) + (options.shingle_words - 1) * len(rows), bool
        )
        self._left_before = lengths_to_offsets(self._is_left)
        self._found = [np.empty((3, 0), np.int64)]

    def listed(self, column: str) -> tuple[np.ndarray, ...]:
        """Explode a list-of-structs column into region indices and one array per field."""
        lists = self.rows[column].combine_chunks()
        region_idx = offsets_to_segment_ids(
            lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        )
        return region_idx, *(field.to_numpy() for field in lists.flatten().flatten())

    def earlier_holders(
        self, positions: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return target positions whose ID occurs in an earlier source, and the first such source."""
        region_idx = self.owner[positions]
        earliest = np.full(len(ids), len(self.age) - 1)
        is_source = self.is_source[region_idx]
        np.minimum.at(earliest, ids[is_source], region_idx[is_source])
        has_earlier_source = ~is_source & (
            self.age[earliest[ids]] < self.age[region_idx]
        )
        return positions[has_earlier_source], earliest[ids[has_earlier_source]]

    def _words(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        extra_words = self.options.shingle_words - 1
        word_shifts = extra_words * self.owner[starts]
        return starts + word_shifts, stops + word_shifts + extra_words

    def words_left(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        word_starts, word_stops = self._words(starts, stops)
        return self._left_before[word_stops] - self._left_before[word_starts]

    def strike(self, starts: np.ndarray, stops: np.ndarray) -> None:
        """Mark the words in these spans as removed."""
        order = np.argsort(starts)
        _, word_starts, word_stops = merge_spans(
            *self._words(starts[order], stops[order])
        )
        self._is_left[concat_ranges(word_starts, word_stops - word_starts)] = False
        self._left_before = lengths_to_offsets(self._is_left)

    def record(
        self, starts: np.ndarray, stops: np.ndarray, sources: np.ndarray
    ) -> None:
        self._found.append(_merge_source_spans(starts, stops, sources))

    def cut(self, starts: np.ndarray, stops: np.ndarray, sources: np.ndarray) -> None:
        """Record the duplicate spans that have words remaining and mark them as removed."""
        new_idx = np.flatnonzero(self.words_left(starts, stops))
        if len(new_idx):
            self.record(starts[new_idx], stops[new_idx], sources[new_idx])
            self.strike(*self._found[-1][:2])

    def repeats(self) -> Columns:
        """Merge all recorded spans and return them as columns matching `REPEAT_SCHEMA`."""
        starts, stops, sources = _merge_source_spans(*np.hstack(self._found))
        region_idx = self.owner[starts]
        region_keys = self.rows.select(["region", "row"]).take(region_idx)
        to_text = self.to_text[region_idx]
        last_window = stops - self.options.width
        return (
            *region_keys.columns,
            starts + to_text,
            last_window + to_text,
            self.rows["doc_id"].take(sources),
        )

    def verified(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        sources: np.ndarray,
        shifts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Compare each span with its source at the offset in `shifts` and yield the matches."""
        span_starts = np.stack([starts, self.offsets[sources] - shifts])
        span_stops = np.stack([stops, self.offsets[sources + 1] - shifts])
        # Maximum misalignment that insertions can cause in a passage that still matches.
        max_drift = np.ceil(
            (span_stops - span_starts).min(0) * (1 / self.options.min_similarity - 1)
        ).astype(int)
        span_starts = np.maximum(span_starts, span_starts.max(0) - max_drift)
        lengths = np.minimum(span_stops, span_stops.min(0) + max_drift) - span_starts
        span_starts[1] += shifts
        # Pad to preserve relative text positions, dropping any distance that no match can span.
        text_shifts = (
            span_starts[1]
            + self.to_text[sources]
            - span_starts[0]
            - self.to_text[self.owner[starts]]
        )
        padding = np.clip(
            [-text_shifts, text_shifts], 0, lengths[::-1] + self.options.slack
        )
        sizes = (padding + lengths).max(0)
        for batch_bounds in iter_batch_bounds(
            lengths_to_offsets(sizes), SHINGLES_PER_STEP, len(sizes)
        ):
            batch = slice(*batch_bounds)
            offsets = lengths_to_offsets(sizes[batch])
            positions = offsets[:-1] + padding[:, batch]
            buffers = np.full(offsets[-1], -1), np.full(offsets[-1], -2)
            for buffer, position, start, length in zip(
                buffers, positions, span_starts[:, batch], lengths[:, batch]
            ):
                buffer[concat_ranges(position, length)] = self.tokens[
                    concat_ranges(start, length)
                ]
            matches = np.stack(find_matching_spans(*buffers, offsets, self.options))
            pair_ids = np.searchsorted(offsets, matches[0], "right") - 1
            yield *(
                matches + (span_starts[0, batch] - positions[0])[pair_ids]
            ), sources[batch][pair_ids]

    def shifts(
        self, starts: np.ndarray, stops: np.ndarray, sources: np.ndarray
    ) -> np.ndarray:
        """Return the span index and alignment shift for each signature shared with the source."""
        source_spans = self.offsets[sources] << 32 | self.offsets[sources + 1]
        spans, span_ids = np.unique(
            np.append(starts << 32 | stops, source_spans), return_inverse=True
        )
        sizes = (spans & 0xFFFFFFFF) - (spans >> 32)
        positions = concat_ranges(spans >> 32, sizes)
        offsets = lengths_to_offsets(sizes)
        bands = iter_band_intervals(self.tokens[positions], offsets, self.options)
        anchored_signatures = np.hstack([intervals[:2] for intervals in bands])
        signatures, anchors = anchored_signatures[:, np.argsort(anchored_signatures[1])]
        signatures = signatures.astype(np.uint64)
        keys = chain(
            signatures, offsets_to_segment_ids(offsets)[anchors].astype(np.uint64)
        )
        key_order, (target_ids, source_ids) = argsort_hashes(keys), np.split(
            span_ids, 2
        )
        span_idx, target_idx = _search_key_ranges(
            anchors, offsets[target_ids], offsets[target_ids + 1] - 1
        )
        lookup_keys = chain(
            signatures[target_idx], source_ids[span_idx].astype(np.uint64)
        )
        match_idx, source_idx = _search_key_ranges(
            keys[key_order], lookup_keys, lookup_keys
        )
        anchors = positions[anchors]
        return np.stack(
            [
                span_idx[match_idx],
                anchors[key_order[source_idx]] - anchors[target_idx[match_idx]],
            ]
        )


def _merge_source_spans(
    starts: np.ndarray, stops: np.ndarray, sources: np.ndarray
) -> np.ndarray:
    order = np.lexsort((sources, starts))
    first_idx, starts, stops = merge_spans(starts[order], stops[order])
    return np.stack([starts, stops, sources[order[first_idx]]])


def _search_key_ranges(
    keys: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the range index and key index for every sorted key in each inclusive range."""
    starts = np.searchsorted(keys, lows)
    counts = np.searchsorted(keys, highs, "right") - starts
    return offsets_to_segment_ids(lengths_to_offsets(counts)), concat_ranges(
        starts, counts
    )


class _OverlapBoundaries(NamedTuple):
    """Two ranges of source positions per target position: same shingle, different neighbour."""

    theirs: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        tile: _Tile,
        ids: np.ndarray,
        target_pos: np.ndarray,
        source_pos: np.ndarray,
        direction: int,
    ) -> _OverlapBoundaries:
        def build_keys(positions: np.ndarray, sentinel: int) -> np.ndarray:
            neighbours = np.roll(positions, -direction)
            is_adjacent = (neighbours == positions + direction) & (
                tile.owner[neighbours] == tile.owner[positions]
            )
            return ids[positions].astype(np.int64) << 32 | np.where(
                is_adjacent, ids[neighbours], sentinel
            )

        keys, lookup_keys = build_keys(source_pos, len(ids)), build_keys(
            target_pos, len(ids) + 1
        )
        order = np.argsort(keys)
        id_offsets = lengths_to_offsets(
            np.bincount(ids[source_pos], minlength=len(ids))
        )
        keys, (lookup_keys, inverse) = keys[order], np.unique(
            lookup_keys, return_inverse=True
        )
        equal_starts, equal_stops = (
            np.searchsorted(keys, lookup_keys, side)[inverse]
            for side in ("left", "right")
        )
        starts = np.column_stack([id_offsets[ids[target_pos]], equal_stops])
        return cls(
            source_pos[order],
            starts,
            np.column_stack([equal_starts, id_offsets[ids[target_pos] + 1]]) - starts,
        )

    def pairs(
        self, tile: _Tile, target_pos: np.ndarray, selected: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Pair the selected target positions with positions in earlier sources, sorted by source."""
        source_pos = self.theirs[
            concat_ranges(self.firsts[selected].ravel(), self.counts[selected].ravel())
        ]
        target_pos = np.repeat(target_pos[selected], self.counts[selected].sum(1))
        sources = tile.owner[source_pos]
        valid_idx = np.flatnonzero(tile.age[sources] < tile.age[tile.owner[target_pos]])
        valid_idx = np.sort(sources[valid_idx] << 32 | valid_idx) & 0xFFFFFFFF
        return target_pos[valid_idx], source_pos[valid_idx]


def _iter_overlaps(
    tile: _Tile, ids: np.ndarray, target_pos: np.ndarray, source_pos: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (target start, source start, length) for contiguous runs of shared shingles.

    Only run boundaries are looked up, so the cost for near-duplicates scales with their differences.
    """
    heads, tails = (
        _OverlapBoundaries.of(tile, ids, target_pos, source_pos, direction)
        for direction in (-1, 1)
    )
    target_offsets = find_run_offsets(tile.owner[target_pos])
    source_offsets = find_run_offsets(tile.owner[source_pos])
    sizes = np.diff(target_offsets)
    counts = segment_sums(heads.counts.sum(1), target_offsets)
    needs_split = (counts > _OVERLAPS_PER_STEP) & (len(source_offsets) > 2)
    unsplit = np.flatnonzero(~needs_split)
    for start, stop in iter_batch_bounds(
        lengths_to_offsets(counts[unsplit]), _OVERLAPS_PER_STEP, len(unsplit)
    ):
        selected = concat_ranges(
            target_offsets[unsplit[start:stop]], sizes[unsplit[start:stop]]
        )
        target_starts, source_starts = heads.pairs(tile, target_pos, selected)
        yield target_starts, source_starts, tails.pairs(tile, target_pos, selected)[
            0
        ] - target_starts + 1
    del heads, tails
    if needs_split.any():
        for half in np.split(source_pos, [source_offsets[len(source_offsets) // 2]]):
            yield from _iter_overlaps(
                tile, ids, target_pos[np.repeat(needs_split, sizes)], half
            )


def _cut_by_overlaps(
    tile: _Tile,
    recurrence_counts: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    lengths: np.ndarray,
) -> None:
    """Remove duplicate passages based on their overlaps, verifying any with ambiguous alignments.

    `recurrence_counts` counts the shingles before each position that occur again in their region.
    """
    width = tile.options.width
    slack = tile.options.slack
    min_similarity = tile.options.min_similarity
    pair_ids = np.cumsum(is_run_start(tile.owner[starts], tile.owner[source_starts]))
    stops = starts + lengths
    gaps = starts - np.roll(stops, 1)
    ends = find_farthest_ends(pair_ids, gaps, min_similarity, lengths)
    candidates = np.flatnonzero(stops[ends] - starts >= width)
    candidates = candidates[
        tile.words_left(starts[candidates], stops[ends[candidates]]) > 0
    ]
    _, start_idx, stop_idx = merge_spans(candidates, ends[candidates] + 1)
    selected = concat_ranges(start_idx, stop_idx - start_idx)
    span_offsets = lengths_to_offsets(stop_idx - start_idx)

    starts, source_starts, lengths, gaps = (
        column[selected] for column in (starts, source_starts, lengths, gaps)
    )
    span_ids = offsets_to_segment_ids(span_offsets)
    stops = starts + lengths
    source_stops = source_starts + lengths
    is_span_start = is_run_start(span_ids)
    source_gaps = np.where(is_span_start, 0, source_starts - np.roll(source_stops, 1))
    has_conflict = (source_gaps < 0) | (
        recurrence_counts[source_stops] > recurrence_counts[source_starts]
    )
    is_ambiguous = (segment_sums(has_conflict, span_offsets) > 0)[span_ids]
    ends = find_farthest_ends(
        span_ids, gaps + np.abs(source_gaps), min_similarity, lengths
    )
    is_duplicate = ~is_ambiguous & (
        np.minimum(stops[ends] - starts, source_stops[ends] - source_starts) >= width
    )
    tile.cut(
        starts[is_duplicate],
        stops[ends[is_duplicate]],
        tile.owner[source_starts[is_duplicate]],
    )

    # A window may have `slack` unmatched shingles, and the rest may be misaligned by up to `slack`.
    shifts = source_starts - starts
    text_shifts = (
        shifts
        + tile.to_text[tile.owner[source_starts]]
        - tile.to_text[tile.owner[starts]]
    )
    unmatched_counts = np.cumsum(
        np.where(is_span_start | (np.abs(text_shifts) > slack), slack + 1, gaps)
    )
    ends = np.searchsorted(unmatched_counts, unmatched_counts + slack, "right") - 1
    ends[is_ambiguous] = span_offsets[span_ids[is_ambiguous] + 1] - 1
    to_verify = np.flatnonzero(
        np.where(is_ambiguous, is_span_start, stops[ends] - starts >= width)
    )
    last_idx = ends[to_verify]
    _verify_and_cut(
        tile,
        starts[to_verify],
        stops[last_idx],
        tile.owner[source_starts[to_verify]],
        end_shifts=np.column_stack([shifts[to_verify], shifts[last_idx]]),
        has_other_shifts=is_ambiguous[to_verify] | (last_idx - to_verify > 1),
    )


def _verify_and_cut(
    tile: _Tile,
    starts: np.ndarray,
    stops: np.ndarray,
    sources: np.ndarray,
    end_shifts: np.ndarray,
    has_other_shifts: np.ndarray,
) -> None:
    """Verify each region's candidate spans in growing batches and remove the matches.

    Spans with the most remaining words go first, and fully removed spans are skipped.
    """
    pending, limit = np.arange(len(starts)), 1
    while (remaining_words := tile.words_left(starts[pending], stops[pending])).any():
        order = np.lexsort((-remaining_words, tile.owner[starts[pending]]))
        pending = pending[order[remaining_words[order] > 0]]
        counts = np.diff(find_run_offsets(tile.owner[starts[pending]]))
        is_selected = concat_ranges(np.zeros_like(counts), counts) < limit
        selected = pending[is_selected]
        pending = pending[~is_selected]
        limit = limit * _VERIFY_GROWTH_FACTOR
        for batch_bounds in iter_batch_bounds(
            lengths_to_offsets(stops[selected] - starts[selected]),
            SHINGLES_PER_STEP,
            len(selected),
        ):
            batch = selected[slice(*batch_bounds)]
            alignments = np.stack([np.repeat(batch, 2), end_shifts[batch].ravel()])
            if len(ambiguous := batch[has_other_shifts[batch]]):
                span_idx, shifts = tile.shifts(
                    starts[ambiguous], stops[ambiguous], sources[ambiguous]
                )
                alignments = np.hstack([alignments, [ambiguous[span_idx], shifts]])
            candidates, shifts = np.unique(alignments, axis=1)
            for matches in tile.verified(
                starts[candidates], stops[candidates], sources[candidates], shifts
            ):
                tile.cut(*matches)


def _cut_exact_matches(tile: _Tile) -> None:
    width = tile.options.width
    window_hashes = hash_shingles(
        HashSequences(mix64(tile.tokens.astype(np.uint64)), tile.offsets), width
    )
    _, ids = distinct_hashes(window_hashes.values)
    window_starts, sources = tile.earlier_holders(
        sliding_window_starts(tile.offsets, width), ids
    )
    tile.cut(window_starts, window_starts + width, sources)


def repeats_of_leads(options: PassageDedupOptions, rows: pa.Table) -> Columns:
    """Find duplicate spans by verifying the (source, shift) candidates in each region's `leads`."""
    tile = _Tile(rows, options)
    targets, source_ids, shifts = tile.listed("leads")
    region_ids = tile.rows["region"].to_numpy()
    sources = np.flatnonzero(tile.is_source)
    sources = sources[np.argsort(region_ids[sources])]
    match_idx = search_sorted_keys(region_ids[sources], source_ids)
    targets = targets[match_idx >= 0]
    sources = sources[match_idx[match_idx >= 0]]
    shifts = shifts[match_idx >= 0] + tile.to_text[targets] - tile.to_text[sources]
    for matches in tile.verified(
        tile.offsets[targets], tile.offsets[targets + 1], sources, shifts
    ):
        tile.record(*matches)
    return tile.repeats()


def further_repeats(options: PassageDedupOptions, rows: pa.Table) -> Columns:
    """Find spans that duplicate any earlier source and are not fully covered by existing `cuts`."""
    tile = _Tile(rows, options)
    region_idx, first_window, last_window = tile.listed("cuts")
    tile.strike(
        first_window - tile.to_text[region_idx],
        last_window + options.width - tile.to_text[region_idx],
    )
    _cut_exact_matches(tile)

    keys = np.sort(tile.tokens.astype(np.int64) << 31 | np.arange(len(tile.tokens)))
    tokens, positions = keys >> 31, keys & 0x7FFFFFFF
    ids, is_first, is_recurring = (
        np.empty(len(keys), dtype) for dtype in (np.int32, bool, bool)
    )
    ids[positions] = np.cumsum(is_run_start(tokens)) - 1
    is_first[positions] = is_run_start(tokens, tile.owner[positions])
    is_recurring[positions] = ~np.roll(is_first[positions], -1)

    shared_pos, _ = tile.earlier_holders(np.arange(len(ids)), ids)
    starts, stops = find_candidate_spans(shared_pos, tile.owner[shared_pos], options)
    has_words_left = tile.words_left(starts, stops) > 0
    target_pos = concat_ranges(starts[has_words_left], (stops - starts)[has_words_left])
    is_in_target = np.bincount(ids[target_pos], minlength=len(ids))[ids] > 0
    source_pos = np.flatnonzero(is_in_target & is_first & tile.is_source[tile.owner])
    recurrence_counts = lengths_to_offsets(is_recurring)
    for overlaps in _iter_overlaps(tile, ids, target_pos, source_pos):
        _cut_by_overlaps(tile, recurrence_counts, *overlaps)
    return tile.repeats()
