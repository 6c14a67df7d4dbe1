"""Modular prefix sums for computing the polynomial hash of any span in constant time."""

import numpy as np

# Two primes below 2 ** 31, each with a base. A modulus of 2 ** 64 would be cheaper, but
# Thue-Morse strings would then collide regardless of the base.
MODULI_AND_BASES = ((2_147_483_647, 1_583_458_089), (2_147_483_629, 1_132_489_761))

_LOW_BITS = 10


def _successive_powers(base: int, count: int, modulus: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), modulus) % modulus)
    return powers[:count]


def _mod_in_place(values: np.ndarray, modulus: int) -> np.ndarray:
    """Compute ``values %= modulus``; NumPy vectorises division by a constant, but not modulo."""
    values -= values // modulus * modulus
    return values


class _PowerTable:
    """Modular powers of a base up to ``max_exponent``, computed from two small lookup tables."""

    def __init__(self, base: int, max_exponent: int, modulus: int) -> None:
        stride = pow(base, 1 << _LOW_BITS, modulus)
        self._low = _successive_powers(base, 1 << _LOW_BITS, modulus)
        self._high = _successive_powers(
            stride, (max_exponent >> _LOW_BITS) + 1, modulus
        )
        self._modulus = modulus

    def at(self, exponents: np.ndarray) -> np.ndarray:
        low = self._low[exponents & (1 << _LOW_BITS) - 1]
        return _mod_in_place(self._high[exponents >> _LOW_BITS] * low, self._modulus)

    def all(self) -> np.ndarray:
        return _mod_in_place(np.outer(self._high, self._low).ravel(), self._modulus)


class PrefixHashes:
    """Span hashes over an array of code points, such as a block of concatenated texts.

    A span ``c`` hashes to ``sum((c[i] + 1) * base ** i) % modulus``, regardless of its offset.
    """

    def __init__(self, points: np.ndarray) -> None:
        self._tables = []
        for modulus, base in MODULI_AND_BASES:
            terms = _PowerTable(base, len(points), modulus).all()[: len(points)]
            terms *= points + 1
            prefix_sums = np.cumulative_sum(
                _mod_in_place(terms, modulus), include_initial=True
            )
            inverse_powers = _PowerTable(pow(base, -1, modulus), len(points), modulus)
            self._tables.append((modulus, prefix_sums, inverse_powers))

    def of_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span under both moduli and pack the two results into a 64-bit integer."""
        hashes = np.zeros(len(starts), np.uint64)
        for modulus, prefix_sums, inverse_powers in self._tables:
            shifted = _mod_in_place(
                prefix_sums[starts + lengths] - prefix_sums[starts], modulus
            )
            hashes = hashes << 32 | _mod_in_place(
                shifted * inverse_powers.at(starts), modulus
            )
        return hashes


def common_extensions(
    left: PrefixHashes,
    left_pos: np.ndarray,
    right: PrefixHashes,
    right_pos: np.ndarray,
    max_lengths: np.ndarray,
    backwards: bool = False,
) -> np.ndarray:
    """Return the longest common extension of each pair of positions, capped at ``max_lengths``.

    Counts matching code points after the positions, or before them if ``backwards`` is set. The
    binary search is vectorised across all pairs, with one span hash comparison per bit.
    """
    match_lengths = np.zeros(len(max_lengths), np.int64)
    for bit in reversed(range(int(max_lengths.max(initial=0)).bit_length())):
        candidates = np.minimum(match_lengths + (1 << bit), max_lengths)
        shift = candidates if backwards else 0
        is_match = left.of_spans(left_pos - shift, candidates) == right.of_spans(
            right_pos - shift, candidates
        )
        match_lengths[is_match] = candidates[is_match]
    return match_lengths
