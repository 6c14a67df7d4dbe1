"""Batched byte-pair encoding (BPE) merges, in vectorised rounds over one flat symbol array."""

from collections.abc import Sequence

import numpy as np

from askcast.llm.kernels.piece_model import NORMAL, Piece
from askcast.llm.kernels.ragged import Ragged
from askcast.llm.kernels.words import find_runs

# Sentinels for pairs that form no piece: _OPEN if the pair occurs in a longer piece, else _WALL.
# Symbols only grow, so _WALL is a permanent boundary between segments that merge independently.
_OPEN, _WALL = -2, -1
_NO_MERGE_RANK = np.iinfo(np.int32).max


class _PairTable:
    """A hash table from symbol pairs to merge results, with vectorised linear probing."""

    def __init__(self, entries: Sequence[tuple[int, int, int]]) -> None:
        left, right, outcomes = np.array(entries, np.int64).reshape(-1, 3).T
        self._bits = (2 * len(outcomes) + 1).bit_length()
        keys = left << 32 | right
        order = np.argsort(self._home(keys))
        indices = np.arange(len(keys))
        slots = np.maximum.accumulate(self._home(keys)[order] - indices) + indices
        size = max(1 << self._bits, slots.max(initial=0)) + 2
        self._keys = np.full(size, -1)
        self._outcomes = np.full(size, _WALL, np.int32)
        self._keys[slots], self._outcomes[slots] = keys[order], outcomes[order]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> (64 - self._bits)).view(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = self._home(keys)
        stored_keys = self._keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(pending):
            slots[pending] += 1
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
        return self._outcomes[slots]


def _run_start_indices(continues_run: np.ndarray) -> np.ndarray:
    """Return the start index of the run that contains each entry."""
    return np.maximum.accumulate(
        np.where(continues_run, 0, np.arange(len(continues_run)))
    )


class BpeMerger:
    """Vectorised BPE, equivalent to repeatedly merging the top-scoring pair (leftmost on ties)."""

    def __init__(self, pieces: Sequence[Piece]) -> None:
        ids = {
            piece.text: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece.kind == NORMAL
        }
        substrings = {
            t[i:j] for t in ids for j in range(2, len(t) + 1) for i in range(j - 1)
        }
        self._pairs = _PairTable(
            [
                (
                    ids[substring[:split]],
                    ids[substring[split:]],
                    ids.get(substring, _OPEN),
                )
                for substring in substrings
                for split in range(1, len(substring))
                if substring[:split] in ids and substring[split:] in ids
            ]
        )
        _, ranks = np.unique([-piece.score for piece in pieces], return_inverse=True)
        self._ranks = np.append(ranks, [_NO_MERGE_RANK, _NO_MERGE_RANK]).astype(
            np.int32
        )

        self._space = ids[" "]
        longest_space_piece = max(
            (text for text in ids if not text.strip(" ")), key=len
        )
        probe = np.full(8 * len(longest_space_piece), self._space, np.int32)
        is_periodic = (
            self._merged(probe, np.array([len(probe)]))[0] == ids[longest_space_piece]
        )
        self._space_period = len(longest_space_piece) if is_periodic else None

    def merge(self, words: Ragged) -> Ragged:
        """Merge each word's character and byte ids into piece ids. Words must be non-empty."""
        ends = np.concatenate((words.offsets[1:], self._cuts_in_spaces(words)))
        merged = self._merged(words.values.copy(), ends)
        return words.holding(merged).where(merged >= 0)

    def _cuts_in_spaces(self, words: Ragged) -> np.ndarray:
        """Find piece boundaries in long runs of spaces, to avoid one merge round per space.

        Such a run encodes as repeats of the longest all-space piece, except near its end.
        """
        if self._space_period is None:
            return np.empty(0, np.int64)
        run_starts, run_ends = find_runs(words, words.values == self._space)
        starts = run_starts.values + self._space_period
        stops = run_ends - 4 * self._space_period
        is_long = starts < stops
        boundaries = [
            np.arange(*span, self._space_period)
            for span in zip(starts[is_long], stops[is_long])
        ]
        return np.concatenate([np.empty(0, np.int64), *boundaries])

    def _merged(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Apply all merges and return each piece id at its first symbol's index, -1 elsewhere."""
        result = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols), dtype=np.int32)
        merged_ids = self._pairs.look_up(symbols, np.roll(symbols, -1))
        merged_ids[ends - 1] = _WALL
        while len(symbols):
            ranks = self._ranks[merged_ids]
            offsets = np.concatenate(([0], np.flatnonzero(merged_ids == _WALL) + 1))
            word_ids = Ragged(symbols, offsets).owners()
            best_ranks = np.minimum.reduceat(ranks, offsets[:-1])[word_ids]
            active = best_ranks < _NO_MERGE_RANK
            finished = np.flatnonzero(~active)
            result[positions[finished]] = symbols[finished]

            selected = self._leftmost(
                np.flatnonzero(active & (ranks == best_ranks)),
                word_ids,
                symbols,
                merged_ids,
            )
            symbols[selected], merged_ids[selected] = (
                merged_ids[selected],
                merged_ids[selected + 1],
            )
            active[selected + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[selected] = True

            remaining = np.flatnonzero(active)
            symbols = symbols[remaining]
            merged_ids = merged_ids[remaining]
            positions = positions[remaining]
            changed = changed[remaining]
            stale = np.flatnonzero(
                (changed | np.roll(changed, -1)) & (merged_ids != _WALL)
            )
            merged_ids[stale] = self._pairs.look_up(symbols[stale], symbols[stale + 1])
        return result

    def _leftmost(
        self,
        candidates: np.ndarray,
        word_ids: np.ndarray,
        symbols: np.ndarray,
        merged_ids: np.ndarray,
    ) -> np.ndarray:
        """Select the occurrences of each word's best pair that can merge in the same round.

        Non-overlapping candidates are taken left to right, up to the first whose merge creates a
        pair that takes priority over the next candidate. This keeps the number of rounds low for
        long words.
        """
        overlaps = np.diff(candidates, prepend=-2) == 1
        candidates = candidates[
            (np.arange(len(candidates)) - _run_start_indices(overlaps)) & 1 == 0
        ]
        same_word = np.diff(word_ids[candidates], prepend=-1) == 0
        successors = np.flatnonzero(same_word)
        prev_pos = candidates[successors - 1]
        is_adjacent = same_word[successors - 1] & (
            candidates[successors - 2] == prev_pos - 2
        )
        left_neighbour = np.where(
            is_adjacent, merged_ids[prev_pos - 2], symbols[prev_pos - 1]
        )
        new_pair_ranks = np.minimum(
            self._ranks[self._pairs.look_up(left_neighbour, merged_ids[prev_pos])],
            self._ranks[
                self._pairs.look_up(merged_ids[prev_pos], symbols[prev_pos + 2])
            ],
        )
        preempted = np.zeros(len(candidates), np.int64)
        preempted[successors] = new_pair_ranks <= self._ranks[merged_ids[prev_pos]]
        preemption_counts = np.cumsum(preempted)
        return candidates[
            preemption_counts == preemption_counts[_run_start_indices(same_word)]
        ]
