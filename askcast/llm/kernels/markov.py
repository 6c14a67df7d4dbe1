"""Scaled forward-backward algorithm for hidden Markov models, vectorised across sequences.

Each time step is a single matrix product over all sequences in a group. A very long sequence would
run most of its steps unbatched, so it is split into segments that are processed together. The
state distributions at segment boundaries are computed first, which keeps the results exact.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from askcast.llm.kernels.ragged import Ragged, lengths_to_offsets, slices_by_weight

SEGMENT_SYMBOLS = 4096
# Recombining segments costs a matrix product per symbol, so only split when it saves many steps.
MAX_UNSPLIT_SYMBOLS = 4 * SEGMENT_SYMBOLS

# Memory budget for a group's state distributions (one per symbol).
_GROUP_BYTES = 32 << 20
# Symbols per chunk, chosen so posteriors fit in the CPU cache and sum accurately in float32.
_CACHED_SYMBOLS = 1 << 13


@dataclass(frozen=True)
class _SegmentGroup:
    """A batch of segments sorted by descending length, with ``symbols`` in time-major order."""

    members: np.ndarray
    symbols: np.ndarray
    steps: list[tuple[int, int]]
    last_places: np.ndarray


def _group_segments(
    segments: Ragged, segment_ids: np.ndarray, bytes_per_symbol: int
) -> Iterator[_SegmentGroup]:
    segment_ids = segment_ids[np.argsort(-segments.lengths[segment_ids], kind="stable")]
    for batch in slices_by_weight(
        segments.lengths[segment_ids], _GROUP_BYTES // bytes_per_symbol
    ):
        members = segments.take(segment_ids[batch])
        time_steps = members.positions()
        step_starts = lengths_to_offsets(np.bincount(time_steps))
        packed_indices = step_starts[time_steps] + members.owners()
        symbols = np.empty_like(members.values)
        symbols[packed_indices] = members.values
        steps = list(pairwise(step_starts.tolist()))
        yield _SegmentGroup(
            segment_ids[batch], symbols, steps, packed_indices[members.offsets[1:] - 1]
        )


def _normalised(values: np.ndarray, axis: int = -1) -> np.ndarray:
    return values / values.sum(axis, keepdims=True)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A hidden Markov model with discrete emissions.

    Indexed as ``start[state]``, ``transition[state, next_state]`` and ``emission[symbol, state]``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def random(cls, frequencies: np.ndarray, num_states: int, seed: int) -> Self:
        """Initialise a random model, favouring self-transitions so states specialise quickly."""
        noise = (
            np.random.default_rng(seed).gamma(1, size=(len(frequencies), num_states))
            + 0.01
        )
        emission = _normalised(frequencies[:, None] * noise, axis=0)
        return cls(
            np.full(num_states, 1 / num_states),
            0.9 * np.eye(num_states) + 0.1 / num_states,
            emission,
        )

    @property
    def size(self) -> int:
        """The number of parameters."""
        return self.start.size + self.transition.size + self.emission.size

    def _segment(
        self, sequences: Ragged, segment_length: int, split_threshold: int
    ) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Split long sequences and return the segments with their priors and backward messages.

        The prior is the distribution of a segment's first state given all earlier symbols. The
        backward message (beta) is proportional to the probability of all later symbols given the
        state after the segment, and is zero for the last segment of a sequence.
        """
        lengths = sequences.lengths
        offsets = lengths_to_offsets(
            np.where(
                lengths > split_threshold, -(-lengths // segment_length), lengths > 0
            )
        )
        segment_ids = Ragged(np.arange(offsets[-1]), offsets)
        starts = (
            sequences.offsets[segment_ids.owners()]
            + segment_length * segment_ids.positions()
        )
        segments = Ragged(sequences.values, np.append(starts, len(sequences.values)))
        priors = np.tile(self.start, (len(segments), 1))
        boundary_betas = np.zeros_like(priors)

        split_ids = segment_ids.take(np.flatnonzero(segment_ids.lengths > 1))
        transfer_matrices = {}
        for group in _group_segments(segments, split_ids.values, self.start.nbytes):
            transfer_matrices.update(zip(group.members, self._passages(group)))
        for ids in np.split(split_ids.values, split_ids.offsets[1:-1]):
            beta = np.ones_like(self.start)
            for fwd_id, bwd_id in zip(ids[:-1], ids[:0:-1]):
                priors[fwd_id + 1] = _normalised(
                    priors[fwd_id] @ transfer_matrices[fwd_id]
                )
                boundary_betas[bwd_id - 1] = beta = _normalised(
                    transfer_matrices[bwd_id] @ beta
                )
        return segments, priors, boundary_betas

    def _passages(self, group: _SegmentGroup) -> np.ndarray:
        """Compute each segment's transfer matrix, up to a scale factor.

        Entries are segment probabilities, indexed by its first state and the state after its end.
        """
        identity = np.eye(len(self.start), dtype=self.start.dtype)
        products = identity[:, None].repeat(len(group.members), 1)
        ones = identity.sum(1, keepdims=True)
        for begin, end in group.steps:
            active = products[:, : end - begin]
            weights = self.emission.take(group.symbols[begin:end], axis=0)
            weights /= np.dot(active[0], ones)
            np.matmul(active * weights, self.transition, out=active)
        return products.swapaxes(0, 1)

    def _forward(
        self, group: _SegmentGroup, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the filtered state distributions and scale factors.

        Each scale factor is the probability of a symbol given the preceding symbols.
        """
        filtered = self.emission.take(group.symbols, axis=0)
        scales = np.empty((len(filtered), 1), filtered.dtype)
        ones = np.ones_like(self.start)[:, None]
        predicted = priors[group.members]
        for begin, end in group.steps:
            alpha = filtered[begin:end]
            alpha *= predicted[: end - begin]
            alpha /= alpha.dot(ones, scales[begin:end])
            predicted = alpha.dot(self.transition)
        return filtered, scales

    def log10_likelihoods(
        self,
        sequences: Ragged,
        segment_length: int = SEGMENT_SYMBOLS,
        split_threshold: int = MAX_UNSPLIT_SYMBOLS,
    ) -> np.ndarray:
        """Return the log10 likelihood of each non-empty sequence, marginalised over state paths."""
        segments, priors, _ = self._segment(sequences, segment_length, split_threshold)
        totals = np.zeros(len(segments))
        for group in _group_segments(
            segments, np.arange(len(segments)), self.start.nbytes
        ):
            scales = self._forward(group, priors)[1][:, 0]
            member_indices = Ragged(
                scales, np.array([0, *(end for _, end in group.steps)])
            ).positions()
            totals[group.members] = np.bincount(member_indices, np.log10(scales))
        return Ragged(
            totals, np.searchsorted(segments.offsets, sequences.offsets)
        ).sums(totals)

    def expected_counts(
        self,
        sequences: Ragged,
        segment_length: int = SEGMENT_SYMBOLS,
        split_threshold: int = MAX_UNSPLIT_SYMBOLS,
    ) -> np.ndarray:
        """Return each parameter's expected count (E-step) as a flat array to sum across tasks."""
        model_f32 = HiddenMarkovModel(
            *(values.astype(np.float32) for values in astuple(self))
        )
        segments, priors, boundary_betas = model_f32._segment(
            sequences, segment_length, split_threshold
        )
        is_first_segment = np.isin(segments.offsets[:-1], sequences.offsets)
        counts = np.zeros(self.size)
        for group in _group_segments(
            segments, np.arange(len(segments)), model_f32.start.nbytes
        ):
            posterior, transition_counts = model_f32._backward(
                group, priors, boundary_betas[group.members]
            )
            start_counts = (
                is_first_segment[group.members] @ posterior[: len(group.members)]
            )
            counts += np.concatenate(
                (
                    start_counts,
                    transition_counts.ravel(),
                    self._emitted(group, posterior),
                )
            )
        return counts

    def _backward(
        self, group: _SegmentGroup, priors: np.ndarray, boundary_betas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smoothed state posteriors and the expected transition counts."""
        posterior, _ = self._forward(group, priors)
        transition_t = np.ascontiguousarray(self.transition.T)
        final_alpha = posterior[group.last_places]
        final_beta = np.where(
            boundary_betas.any(1, keepdims=True), boundary_betas @ transition_t, 1
        )
        normaliser = (final_alpha * final_beta).sum(1, keepdims=True)
        posterior[group.last_places] = final_alpha * final_beta / normaliser
        transition_weights = (final_alpha.T @ (boundary_betas / normaliser)).astype(
            float
        )
        for (begin, end), (prev_begin, _) in pairwise(reversed(group.steps)):
            prev_probs = posterior[prev_begin : prev_begin + end - begin]
            # The posterior-to-prediction ratio captures all the evidence from later symbols.
            ratio = posterior[begin:end] / prev_probs.dot(self.transition)
            transition_weights += prev_probs.T.dot(ratio)
            prev_probs *= ratio.dot(transition_t)
        return posterior, transition_weights * self.transition

    def _emitted(self, group: _SegmentGroup, posterior: np.ndarray) -> np.ndarray:
        """Sum posteriors by symbol, packing two states into each complex number."""
        num_symbols, num_states = self.emission.shape
        emission_counts = np.zeros(
            (num_symbols, -(-num_states // 2)), np.complex128, order="F"
        )
        for begin in range(0, len(posterior), _CACHED_SYMBOLS):
            chunk = slice(begin, begin + _CACHED_SYMBOLS)
            rows = (
                np.pad(posterior[chunk], ((0, 0), (0, 1)))
                if num_states % 2
                else posterior[chunk]
            )
            symbol_ids = group.symbols[chunk].astype(np.intp)
            sums = np.zeros_like(emission_counts, np.complex64)
            for total, pair in zip(sums.T, rows.view(np.complex64).T):
                np.add.at(total, symbol_ids, pair)
            emission_counts += sums
        return np.ascontiguousarray(emission_counts).view(float)[:, :num_states].ravel()

    def reestimated(self, counts: np.ndarray, emission_prior: np.ndarray) -> Self:
        """Fit a model to ``expected_counts`` (M-step). Pseudo-counts prevent zero probabilities."""
        num_states = len(self.start)
        start_counts, transitions, emission_counts = np.split(
            counts, [num_states, num_states + num_states**2]
        )
        transitions = _normalised(
            transitions.reshape(num_states, num_states) + 1 / num_states
        )
        return HiddenMarkovModel(
            _normalised(start_counts + 1 / num_states),
            _normalised(transitions + 1e-9),
            _normalised(
                emission_counts.reshape(-1, num_states) + emission_prior[:, None],
                axis=0,
            ),
        )
