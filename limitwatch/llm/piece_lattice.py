"""Segment words into vocabulary pieces with a batched Viterbi search.

The lattice is built by looking up substring hashes in the sorted piece keys. Words of equal length
are then decoded as a batch, one character per step, storing a backpointer for each step's maximum.

For a unigram model, the best path has the highest total score. BPE scores only rank merges, so
maximizing the total does not reproduce BPE. Instead, BPE yields the unique path on which no two
adjacent pieces would have merged across their boundary, so the search allows only those transitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from limitwatch.llm.arrays import (
    chain,
    search_sorted_keys,
    lengths_to_offsets,
    concat_ranges,
)

_UNKNOWN_PENALTY = 10.0
_NO_MERGE_SCORE = -np.inf
# Longer words rarely have the same length, and a single-word batch is too small to vectorise.
_MAX_BATCHED_LENGTH = 48
_CHARS_PER_CHUNK = 1 << 16

Stages = list[tuple[int, float]]


def _edge_stages(
    piece: str, scores: Mapping[str, float]
) -> tuple[Stages, Stages] | None:
    """Apply BPE merges to a piece's characters and return the stages of its first and last symbols.

    A stage holds the symbol's length and the lowest score of any merge until the symbol next grows.
    Return None if the merges do not produce the whole piece.
    """
    symbols = list(piece)
    first_stages = []
    last_stages = []
    min_first_score = np.inf
    min_last_score = np.inf
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, _NO_MERGE_SCORE)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores)
        if best_score == _NO_MERGE_SCORE:
            return None
        merge_idx = merge_scores.index(best_score)
        min_first_score = min(min_first_score, best_score)
        min_last_score = min(min_last_score, best_score)
        if merge_idx == 0:
            first_stages.append((len(symbols[0]), min_first_score))
            min_first_score = np.inf
        if merge_idx == len(merge_scores) - 1:
            last_stages.append((len(symbols[-1]), min_last_score))
            min_last_score = np.inf
        symbols[merge_idx : merge_idx + 2] = [
            symbols[merge_idx] + symbols[merge_idx + 1]
        ]
    return [*first_stages, (len(piece), _NO_MERGE_SCORE)], [
        *last_stages,
        (len(piece), _NO_MERGE_SCORE),
    ]


def _code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def _build_stage_tables(
    stages: Sequence[Stages],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the offset of each piece's first stage, and the flattened stage lengths and scores."""
    lengths, scores = zip(*(stage for piece_stages in stages for stage in piece_stages))
    return (
        lengths_to_offsets(np.array([*map(len, stages)]))[:-1],
        np.array(lengths),
        np.float32(scores),
    )


class Segmenter:
    """Segment words into scored `pieces`. Out-of-vocabulary characters get the ID `unknown`."""

    def __init__(self, scores: Mapping[str, float], by_merging: bool):
        self.pieces = list(scores)
        self._by_merging = by_merging
        if by_merging:
            stages = {
                piece: piece_stages
                for piece in scores
                if (piece_stages := _edge_stages(piece, scores))
            }
            self.pieces = list(stages)
            first_stages, last_stages = zip(*stages.values(), _edge_stages("?", scores))
            self._first_symbol = _build_stage_tables(first_stages)
            self._last_symbol = _build_stage_tables(last_stages)
        self.unknown = len(self.pieces)
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        # The last score belongs to the sentinel ID -1, which means no piece.
        self._scores = np.float32(
            [*map(scores.get, self.pieces), unknown_score, _NO_MERGE_SCORE]
        )
        # Index piece prefixes too, so that a lookup can stop at its first miss.
        piece_ids = {
            piece[:size]: -1 for piece in self.pieces for size in range(1, len(piece))
        }
        piece_ids |= {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        code_points, offsets = _code_points(list(piece_ids))
        lengths = np.diff(offsets)
        self._longest = int(lengths.max())
        keys = np.zeros(len(piece_ids), np.uint64)
        for char_idx in range(self._longest):
            active = np.flatnonzero(lengths > char_idx)
            keys[active] = chain(keys[active], code_points[offsets[active] + char_idx])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._numbers = np.array([*piece_ids.values()])[order]

    def segment(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened piece IDs, each piece's last code point, and the word offsets."""
        code_points, offsets = _code_points(words)
        lattice = self._lattice(code_points, offsets)
        output_ids = np.full(len(code_points), -1)
        lengths = np.diff(offsets)
        is_long = lengths > _MAX_BATCHED_LENGTH
        for length in np.unique(lengths[~is_long]):
            self._search(lattice, offsets[:-1][lengths == length], length, output_ids)
        self._search_in_turn(
            lattice, offsets[:-1][is_long], lengths[is_long], output_ids
        )
        ends = np.flatnonzero(output_ids >= 0)
        return output_ids[ends], code_points[ends], np.searchsorted(ends, offsets)

    def _lattice(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the lattice: [i, n - 1] is the ID of the n-character piece ending at i, or -1."""
        lattice = np.full((len(code_points), self._longest), -1, np.int32)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        ends = np.arange(len(code_points))
        keys = np.zeros(len(code_points), np.uint64)
        for column in range(self._longest):
            keys = chain(keys, code_points[ends])
            key_idx = search_sorted_keys(self._keys, keys)
            lattice[ends, column] = np.where(key_idx >= 0, self._numbers[key_idx], -1)
            can_extend = (key_idx >= 0) & (ends + 1 < word_ends[ends])
            ends = ends[can_extend] + 1
            keys = keys[can_extend]
        lattice[lattice[:, 0] < 0, 0] = self.unknown
        return lattice

    def _stay_apart(
        self,
        lattice: np.ndarray,
        boundaries: np.ndarray,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
    ) -> np.ndarray:
        """Check whether BPE completes each pair of adjacent pieces without merging across them.

        Each boundary is the position of the left piece's last character. The two boundary symbols
        grow in order of their stage scores. They merge if their concatenation outscores the next
        merge on both sides, with ties going to the leftmost merge.
        """
        left_offsets, left_lengths, left_scores = self._last_symbol
        right_offsets, right_lengths, right_scores = self._first_symbol
        left_stage = left_offsets[left_ids]
        right_stage = right_offsets[right_ids]
        is_valid = np.zeros(len(boundaries), bool)
        pairs = np.arange(len(boundaries))
        while len(pairs):
            merged_length = left_lengths[left_stage] + right_lengths[right_stage]
            merged_ids = lattice[
                boundaries[pairs] + right_lengths[right_stage],
                (merged_length - 1) % self._longest,
            ]
            merge_score = np.where(
                merged_length <= self._longest,
                self._scores[merged_ids],
                _NO_MERGE_SCORE,
            )
            left_score = left_scores[left_stage]
            right_score = right_scores[right_stage]
            is_unmerged = (merge_score <= left_score) | (merge_score < right_score)
            is_finished = (left_score == _NO_MERGE_SCORE) & (
                right_score == _NO_MERGE_SCORE
            )
            is_valid[pairs[is_unmerged & is_finished]] = True
            left_stage = left_stage + (left_score >= right_score)
            right_stage = right_stage + (left_score < right_score)
            is_active = is_unmerged & ~is_finished
            pairs = pairs[is_active]
            left_stage = left_stage[is_active]
            right_stage = right_stage[is_active]
        return is_valid

    def _search(
        self,
        lattice: np.ndarray,
        starts: np.ndarray,
        length: int,
        output_ids: np.ndarray,
    ) -> None:
        """Run Viterbi on equal-length words, storing each piece at its end index in `output_ids`."""
        best_scores = np.zeros((len(starts), length + 1))
        backpointers = np.zeros((len(starts), length + 1), np.int16)
        for end in range(1, length + 1):
            max_size = min(end, self._longest)
            # Order pieces longest first, so that ties go to the longest.
            piece_ids = lattice[starts + end - 1, max_size - 1 :: -1]
            path_scores = best_scores[:, end - max_size : end] + self._scores[piece_ids]
            if self._by_merging:
                piece_starts = np.arange(end - max_size, end)
                word_idx, edge_idx = np.nonzero((piece_ids >= 0) & (piece_starts > 0))
                boundaries = starts[word_idx] + piece_starts[edge_idx] - 1
                left_ids = lattice[
                    boundaries, backpointers[word_idx, piece_starts[edge_idx]] - 1
                ]
                would_merge = ~self._stay_apart(
                    lattice, boundaries, left_ids, piece_ids[word_idx, edge_idx]
                )
                path_scores[word_idx[would_merge], edge_idx[would_merge]] = (
                    _NO_MERGE_SCORE
                )
            best_scores[:, end], backpointers[:, end] = path_scores.max(
                axis=1
            ), max_size - path_scores.argmax(axis=1)
        word_idx = np.arange(len(starts))
        ends = np.full(len(starts), length)
        while len(word_idx):
            positions = starts[word_idx] + ends - 1
            sizes = backpointers[word_idx, ends]
            output_ids[positions] = lattice[positions, sizes - 1]
            word_idx = word_idx[ends > sizes]
            ends = (ends - sizes)[ends > sizes]

    def _search_in_turn(
        self,
        lattice: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        """Run the Viterbi search sequentially for words that are too long to batch."""
        positions = concat_ranges(starts, lengths)
        word_starts = set(lengths_to_offsets(lengths).tolist())
        best_scores, backpointers, last_ids = (
            [initial] * (len(positions) + 1) for initial in (_NO_MERGE_SCORE, 0, -1)
        )
        for chunk_start in range(0, len(positions), _CHARS_PER_CHUNK):
            chunk = positions[chunk_start : chunk_start + _CHARS_PER_CHUNK]
            rows, columns = np.nonzero(lattice[chunk, ::-1] >= 0)
            sizes = self._longest - columns
            piece_ids = lattice[chunk[rows], sizes - 1]
            invalid_pairs = self._merging_pairs(lattice, chunk[rows] - sizes, piece_ids)
            edges = chunk_start + rows + 1, sizes, piece_ids, self._scores[piece_ids]
            for end, size, piece_id, score in zip(
                *(column.tolist() for column in edges)
            ):
                if end - size not in word_starts:
                    score += (
                        _NO_MERGE_SCORE
                        if (last_ids[end - size], piece_id) in invalid_pairs
                        else best_scores[end - size]
                    )
                if score > best_scores[end]:
                    best_scores[end], backpointers[end], last_ids[end] = (
                        score,
                        size,
                        piece_id,
                    )
        end = len(positions)
        while end:
            output_ids[positions[end - 1]], end = last_ids[end], end - backpointers[end]

    def _merging_pairs(
        self, lattice: np.ndarray, boundaries: np.ndarray, right_ids: np.ndarray
    ) -> set:
        """Return the piece ID pairs that are invalid because BPE would merge across the boundary."""
        if not self._by_merging:
            return set()
        edge_idx, columns = np.nonzero(
            (lattice[boundaries] >= 0) & (boundaries >= 0)[:, None]
        )
        left_ids = lattice[boundaries[edge_idx], columns].astype(np.int64)
        _, unique_idx = np.unique(
            left_ids << 32 | right_ids[edge_idx], return_index=True
        )
        left_ids = left_ids[unique_idx]
        edge_idx = edge_idx[unique_idx]
        would_merge = ~self._stay_apart(
            lattice, boundaries[edge_idx], left_ids, right_ids[edge_idx]
        )
        return set(
            zip(
                left_ids[would_merge].tolist(),
                right_ids[edge_idx][would_merge].tolist(),
            )
        )
