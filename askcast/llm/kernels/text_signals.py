"""Heuristic quality signals and hashed features for separating prose from low-quality text."""

import unicodedata
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from askcast.llm.kernels.ragged import Ragged, mix64
from askcast.llm.kernels.words import code_points, map_characters, split_words

SIGNAL_NAMES = (
    "words",
    "symbol_share",
    "digit_share",
    "capital_share",
    "letterless_words",
    "plain_words",
    "short_words",
    "sentence_ends",
    "stutters",
    "repeated_triples",
    "commonest_word",
    "richness",
)

# Character classes. Uncased letters and combining marks are treated as lowercase.
_SMALL, _CAPITAL, _DIGIT, _STOP, _PAUSE, _SYMBOL = range(6)
_TERMINAL_PUNCTUATION = ".!?。！？؟।"
_NONTERMINAL_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)[0]
    if category in "LM":
        return _CAPITAL if character.isupper() else _SMALL
    if category == "N":
        return _DIGIT
    return (
        _STOP
        if character in _TERMINAL_PUNCTUATION
        else _PAUSE if character in _NONTERMINAL_PUNCTUATION else _SYMBOL
    )


def _value_counts(sequences: Ragged, bits: int) -> tuple[Ragged, np.ndarray]:
    """Return each sequence's distinct values and their counts. Values must fit in ``bits`` bits."""
    keys, counts = np.unique(
        sequences.owners() << bits | sequences.values, return_counts=True
    )
    offsets = np.searchsorted(keys, np.arange(len(sequences) + 1) << bits)
    return Ragged(keys & (1 << bits) - 1, offsets), counts


def _hash_to_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return (mix64(values) >> 64 - bits).view(np.int64)


@dataclass(frozen=True)
class TextSignals:
    """A block of texts as dictionary-encoded ``words``, with each distinct word's characters."""

    words: Ragged
    spellings: Ragged
    kinds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        vocabulary, words = split_words(texts)
        spellings = code_points(vocabulary)
        return cls(words, spellings, map_characters(spellings.values, _classify_char))

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word within each text, using -1 for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.words.offsets[:-1][self.words.lengths > 0]] = -1
        return shifted

    def measures(self) -> dict[str, np.ndarray]:
        """Compute the signals in ``SIGNAL_NAMES`` for each text.

        ``words`` is a count and the rest range from 0 to 1. All are 0 for a text with no words.
        ``richness`` is Herdan's C: the log of the distinct word count over the log of the total.
        """
        words, spellings = self.words, self.spellings

        def sum_by_text(per_word: np.ndarray) -> np.ndarray:
            return words.sums(per_word[words.values])

        def ratio(
            numerator: np.ndarray, denominator: np.ndarray = words.lengths
        ) -> np.ndarray:
            return numerator / np.maximum(denominator, 1)

        word_lengths = spellings.lengths
        letters = spellings.sums(self.kinds <= _CAPITAL)
        non_alnum = spellings.sums(self.kinds >= _STOP)
        capitals = spellings.sums(self.kinds == _CAPITAL)
        symbols = spellings.sums(self.kinds == _SYMBOL)
        is_plain = (
            (letters > 0)
            & (word_lengths - letters <= 2)
            & (symbols == 0)
            & (capitals <= 1)
        )
        ends_sentence = is_plain & (self.kinds[spellings.offsets[1:] - 1] == _STOP)

        prev_words = self._previous(words.values)
        trigrams = mix64(words.values << 32 ^ prev_words) + self._previous(
            prev_words
        ).view(np.uint64)
        distinct_trigrams, _ = _value_counts(
            words.holding(_hash_to_bits(trigrams, 40)), 40
        )
        distinct_words, frequencies = _value_counts(words, 32)
        max_frequency = np.zeros(len(words), np.int64)
        frequencies[letters[distinct_words.values] == 0] = 0
        np.maximum.at(max_frequency, distinct_words.owners(), frequencies)
        char_counts = sum_by_text(word_lengths)
        return {
            "words": words.lengths.astype(float),
            "symbol_share": ratio(sum_by_text(non_alnum), char_counts),
            "digit_share": ratio(
                sum_by_text(word_lengths - letters - non_alnum), char_counts
            ),
            "capital_share": ratio(sum_by_text(capitals), sum_by_text(letters)),
            "letterless_words": ratio(sum_by_text(letters == 0)),
            "plain_words": ratio(sum_by_text(is_plain)),
            "short_words": ratio(sum_by_text(is_plain & (letters <= 3))),
            "sentence_ends": ratio(sum_by_text(ends_sentence)),
            "stutters": ratio(words.sums(words.values == prev_words)),
            "repeated_triples": ratio(words.lengths - distinct_trigrams.lengths),
            "commonest_word": ratio(max_frequency),
            "richness": ratio(
                np.log2(1 + distinct_words.lengths), np.log2(1 + words.lengths)
            ),
        }

    def features(self, bits: int) -> tuple[Ragged, np.ndarray]:
        """Return each text's hashed features: sorted bucket indices below ``2 ** bits``, and values.

        Each word contributes two features: the word itself, and a combination of its shape, the
        previous word's shape and whether it repeats that word. Values are square roots of relative
        frequencies, so each text's vector has unit L2 norm.
        """
        words = self.words
        spellings = self.spellings
        kinds = self.kinds
        positional_chars = spellings.positions() << 21 | spellings.values
        word_hashes = spellings.sums(mix64(positional_chars).view(np.int64))
        first = spellings.offsets[:-1]
        last = spellings.offsets[1:] - 1
        char_pattern = (
            kinds[first] << 6 | kinds[np.maximum(first, last - 1)] << 3 | kinds[last]
        )
        length_bin = np.searchsorted([4, 8, 24], spellings.lengths, "right")
        word_shapes = (char_pattern << 2 | length_bin)[words.values]
        is_repeat = words.values == self._previous(words.values)
        context_features = (
            self._previous(word_shapes) << 12 | word_shapes << 1 | is_repeat
        )

        feature_ids = _hash_to_bits(word_hashes, bits)[words.values], _hash_to_bits(
            context_features, bits
        )
        buckets, counts = _value_counts(
            Ragged(np.column_stack(feature_ids).ravel(), 2 * words.offsets), bits
        )
        return buckets, np.sqrt(counts / np.repeat(2 * words.lengths, buckets.lengths))
