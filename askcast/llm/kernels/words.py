"""Vectorized character and word operations on blocks of non-null, valid UTF-8 texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askcast.llm.kernels.ragged import Ragged, lengths_to_offsets


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32 = str(Ragged.of_bytes(texts).values, "utf-8").encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def map_characters(codepoints: np.ndarray, func: Callable[[str], int]) -> np.ndarray:
    """Map each code point to ``func(character)``, calling ``func`` once per distinct character."""
    counts = np.bincount(codepoints)
    distinct = np.flatnonzero(counts)
    lookup_table = np.zeros(len(counts), np.int32)
    lookup_table[distinct] = [func(chr(codepoint)) for codepoint in distinct.tolist()]
    return lookup_table[codepoints]


def in_ascii_range(code_units: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes or code points within an inclusive ASCII range."""
    return (code_units >= ord(first)) & (code_units <= ord(last))


def lower_ascii(text: Ragged) -> Ragged:
    """Lowercase A-Z, leaving all other bytes or code points unchanged."""
    return text.holding(
        text.values + in_ascii_range(text.values, "A", "Z") * np.uint8(32)
    )


def is_non_whitespace(code_units: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are not ASCII whitespace."""
    return (code_units != ord(" ")) & ~in_ascii_range(code_units, "\t", "\r")


def find_runs(text: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Find the runs of consecutive true ``mask`` values within each text.

    Return their starts, grouped by text, and exclusive ends as offsets into ``text.values``.
    """
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[text.offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    ends = np.flatnonzero(mask & ~is_continuation[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, text.offsets)), ends


def append_spaces(code_units: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Split ``code_units`` into words of the given ``lengths`` and append a space to each."""
    offsets = lengths_to_offsets(lengths + 1)
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[1:] - 1] = False
    values = np.full(offsets[-1], ord(" "), code_units.dtype)
    values[is_word] = code_units
    return Ragged(values, offsets)


def dictionary_encode_words(words: Ragged) -> tuple[pa.StringArray, np.ndarray]:
    """Dictionary-encode UTF-8 words, returning the vocabulary and each word's index into it."""
    encoded = words.to_binary().view(pa.string()).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.intp)


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.StringArray, Ragged]:
    """Split texts on ASCII whitespace, returning the vocabulary and each text's indices into it.

    This lets callers process each distinct word once per block, however often it occurs.
    """
    text = Ragged.of_bytes(texts)
    text = lower_ascii(text) if lower else text
    is_word = is_non_whitespace(text.values)
    starts, ends = find_runs(text, is_word)
    words = Ragged(text.values[is_word], lengths_to_offsets(ends - starts.values))
    vocabulary, word_ids = dictionary_encode_words(words)
    return vocabulary, starts.holding(word_ids)


def count_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace."""
    text = Ragged.of_bytes(texts)
    return pa.array(find_runs(text, is_non_whitespace(text.values))[0].lengths)
