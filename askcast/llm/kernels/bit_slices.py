"""Bit-sliced Hamming distance search that compares a 64-bit fingerprint with 64 others at once.

Fingerprints are stored transposed: a block of 64 becomes 64 machine words, one per bit position,
and each fingerprint occupies one lane of those words. The distance counters are also bit-sliced,
so a few bitwise operations update all lanes of a block.
"""

import numpy as np

from askcast.llm.kernels.ragged import Ragged, lengths_to_offsets, slices_by_weight

_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_PER_STEP = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane ``i`` of ``planes[bit, block]`` holds that bit of fingerprint ``64 * block + i``.
    """
    rows = _bits(np.pad(fingerprints, (0, -len(fingerprints) % 64)))
    return np.packbits(np.ascontiguousarray(rows.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by ``lane_masks``.

    Returns the query and fingerprint indices of each pair within Hamming distance ``radius``.
    Counters are initialised to overflow at ``radius + 1``. An overflow clears its lane, and a block
    is pruned once all of its lanes are cleared.
    """
    counter_bits = max(1, radius.bit_length())
    initial_count = (1 << counter_bits) - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[i for i in range(counter_bits) if initial_count >> i & 1]] = _ALL_LANES
    query_ids = np.arange(len(queries))
    for first_bit in range(0, 64, _PLANES_PER_STEP):
        for bit in range(first_bit, first_bit + _PLANES_PER_STEP, 2):
            diff0, diff1 = (
                planes[b][blocks] ^ (queries >> b & 1) * _ALL_LANES
                for b in (bit, bit + 1)
            )
            # Add two planes with a carry-save adder, then propagate the carry to the higher bits.
            partial_sum = diff0 ^ diff1
            carry = diff0 & diff1 | counters[0] & partial_sum
            counters[0] ^= partial_sum
            for counter in counters[1:]:
                counter ^= carry
                carry &= ~counter
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        query_ids, queries, blocks, lane_masks = (
            a[active] for a in (query_ids, queries, blocks, lane_masks)
        )
        counters = counters.take(active, axis=1)
    match_rows, match_lanes = np.nonzero(_bits(lane_masks))
    return query_ids[match_rows], 64 * blocks[match_rows] + match_lanes


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union ``src[i]`` with ``dst[i]`` and return the smallest index in each node's component."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _lane_mask_from(start: np.ndarray) -> np.ndarray:
    return np.where(
        start < 64, _ALL_LANES << np.clip(start, 0, 63).astype(np.uint64), 0
    )


def spanning_edges(buckets: Ragged, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return edges that span each bucket's connected components, at most one per fingerprint.

    Two fingerprints in a bucket are adjacent if their Hamming distance is at most ``radius``.
    """
    fingerprints = buckets.values.view(np.uint64)
    planes = bit_planes(fingerprints)
    nodes = np.arange(len(fingerprints))
    bucket_ends = np.repeat(buckets.offsets[1:], buckets.lengths)
    block_counts = np.where(
        nodes + 1 < bucket_ends, (bucket_ends - 1) // 64 - (nodes + 1) // 64 + 1, 0
    )
    roots = nodes.copy()
    for batch in slices_by_weight(block_counts, _COMPARISON_BATCH_SIZE):
        sources = np.repeat(nodes[batch], block_counts[batch])
        blocks = (sources + 1) // 64 + Ragged(
            sources, lengths_to_offsets(block_counts[batch])
        ).positions()
        lane_masks = _lane_mask_from(sources + 1 - 64 * blocks) & ~_lane_mask_from(
            bucket_ends[sources] - 64 * blocks
        )
        query_ids, neighbours = find_pairs_within_radius(
            planes, fingerprints[sources], blocks, lane_masks, radius
        )
        roots = _union_components(roots, sources[query_ids], neighbours)
    non_root = roots != nodes
    return buckets.values[non_root], buckets.values[roots[non_root]]
