"""Text tokenisation, normalisation and stemming. Null text is treated as empty throughout."""

from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    array_remove,
    arrow_udf,
    coalesce,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from askcast.functions.binding import bind
from askcast.functions.porter import stem

# Punctuation that is split off the start and end of a token.
PUNCTUATION = r""".,;:!?*\-()"'"""

# ASCII whitespace is listed explicitly because the JVM matches that faster than ``\s``.
_SPACES = r" \t\n\x0b\f\r"
_TOKEN = f"[{PUNCTUATION}]+|[^{_SPACES}]*[^{_SPACES}{PUNCTUATION}]"
_NON_WORD_CHARS = rf"[^\p{{L}}+{_SPACES}]+"

_STEM_CACHE_SIZE = 200_000


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def document(text: Column | str) -> Column:
    """Build a ``text, begin, end`` struct with the offsets of the first and last code points."""
    text = null_to_empty(text)
    return struct(
        text.alias("text"), lit(0).alias("begin"), (length(text) - 1).alias("end")
    )


def tokens(text: Column | str) -> Column:
    """Tokenise on ASCII whitespace, with leading and trailing punctuation as separate tokens."""
    return regexp_extract_all(null_to_empty(text), lit(_TOKEN), 0)


def normalized(text: Column | str) -> Column:
    """Remove all characters except letters, plus signs and ASCII whitespace.

    Normalising before splitting takes one pass and gives the same words as normalising each token.
    """
    return regexp_replace(null_to_empty(text), _NON_WORD_CHARS, "")


def words(text: Column | str) -> Column:
    """Split the text into normalised words, preserving order and case."""
    return array_remove(split(normalized(text), f"[{_SPACES}]"), "")


def look_up_words(
    texts: pa.Array, lookup_fn: Callable[[str], object], value_type: pa.DataType
) -> pa.ListArray:
    """Map ``lookup_fn`` over the lowercased words of each normalised text, dropping ``None``.

    Arrow splits and dictionary-encodes the batch, so Python is called once per distinct word
    rather than once per occurrence.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    lookup_results = [
        lookup_fn(word.lower()) if word else None for word in distinct_words
    ]
    values = pa.array(lookup_results, value_type).take(encoded.indices)
    valid_cumsum = np.append(
        0, values.is_valid().to_numpy(zero_copy_only=False).cumsum()
    )
    offsets = pa.array(valid_cumsum[word_lists.offsets.to_numpy()], pa.int32())
    return pa.ListArray.from_arrays(offsets, values.drop_null())


def lower_case_words(text: Column | str) -> Column:
    """Return the normalised words, lowercased using locale-independent Unicode rules."""

    @arrow_udf("array<string>")
    def lower_words(texts: pa.Array) -> pa.Array:
        return look_up_words(texts, str, pa.string())

    return lower_words(normalized(text))


def stems(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return the lowercase stem of each word, in order, excluding stop words.

    Spark has no stemmer, so this is the only term feature extraction step that runs in Python.
    """
    stop_words = frozenset(stop_words)

    @arrow_udf("array<string>")
    def stem_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(_STEM_CACHE_SIZE)
        def get_stem(word: str) -> str | None:
            return None if word in stop_words else stem(word)

        for texts in batches:
            yield look_up_words(texts, get_stem, pa.string())

    return stem_words(normalized(text))


def stem_counts(text: Column | str, stop_words: Collection[str]) -> Column:
    """Return each distinct ``stem`` with its ``count`` by run-length encoding the sorted stems."""

    def run_length_encode(sorted_stems: Column) -> Column:
        def get_run_end(value: Column, index: Column) -> Column:
            return when(~value.eqNullSafe(get(sorted_stems, index + 1)), index + 1)

        def encode_run(end: Column, start: Column) -> Column:
            return struct(
                sorted_stems[start].alias("stem"), (end - start).alias("count")
            )

        def encode_runs(ends: Column) -> Column:
            return zip_with(
                ends, F.slice(array_prepend(ends, 0), 1, size(ends)), encode_run
            )

        return bind(array_compact(transform(sorted_stems, get_run_end)), encode_runs)

    return bind(sort_array(stems(text, stop_words)), run_length_encode)
