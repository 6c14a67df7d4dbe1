"""Detection of short license notices in text using fuzzy matching.

Texts and notices are compared as lowercase words separated by single spaces. A notice that allows
``k`` edits is split into ``k + 1`` seeds, so any match must contain at least one seed exactly. An
Aho-Corasick automaton finds all seeds in one pass, and only the few word-aligned spans around them
are verified with the ``regex`` library's fuzzy matching. No shuffle is required.

Null or empty texts have no words and no matches. Texts are never truncated. Every exact match is
reported. A fuzzy match is dropped if it overlaps a better match of the same notice, ranked by
fewest edits, then earliest start, then shortest span. Scanning is a column expression, so duplicate
rows, empty DataFrames and other columns pass through unchanged.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    lit,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from askcast.llm.kernels.words import (
    code_points,
    lower_ascii,
    find_runs,
    append_spaces,
    in_ascii_range,
)
from askcast.llm.support.texts import block_udf, to_struct_array, sanitize_text

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A ``phrase`` identifying the license ``label``, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if not regex.fullmatch(f"{_WORD}( {_WORD})*", self.phrase):
            raise ValueError(
                f"{self.phrase!r} is not lower-case words with single spaces"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(f"{self.phrase!r} cannot tolerate {self.max_edits} edits")


# The names of the three most common software licenses.
CORE_NOTICES = (
    Notice("mit", "mit license", 1),
    Notice("apache", "apache license", 2),
    Notice("gpl", "general public license", 3),
)

# The core notices plus other common license names and boilerplate phrases.
COMMON_NOTICES = (
    *CORE_NOTICES,
    Notice("mit", "permission is hereby granted free of charge", 5),
    Notice("lgpl", "lesser general public license", 3),
    Notice("agpl", "affero general public license", 3),
    Notice("mpl", "mozilla public license", 3),
    Notice("bsd", "bsd license", 1),
    Notice("bsd", "redistribution and use in source and binary forms", 5),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by", "cc by 4 0"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 3),
    Notice("cc-by-nd", "cc by nd"),
    Notice("public-domain", "into the public domain", 2),
    Notice("public-domain", "cc0 1 0"),
    Notice("proprietary", "all rights reserved", 2),
)

_MATCHES = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "phrase": pa.string(),
            "edits": pa.int32(),
            "first_word": pa.int64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class _Span(NamedTuple):
    """A word range ``[first, stop)`` in a block, matching a notice at edit distance ``edits``."""

    edits: int
    first: int
    stop: int


class _NoticeMatcher:
    """Matches notices against a block's normalized text.

    ``line`` holds the words, each followed by a space, and ``starts`` holds their start offsets.
    """

    def __init__(
        self, notices: Sequence[Notice], line: str, starts: np.ndarray
    ) -> None:
        self.notices = notices
        self.line = line
        self.starts = starts
        self.patterns = [
            [
                f"(?:{regex.escape(n.phrase)}){{e<={edits}}}"
                for edits in range(n.max_edits + 1)
            ]
            for n in notices
        ]

    def candidates(self) -> dict[int, np.ndarray]:
        """Return candidate start offsets per notice, assuming no edits before the matched seed."""
        seed_index = defaultdict(list)
        for notice_idx, notice in enumerate(self.notices):
            bounds = (
                np.linspace(0, len(notice.phrase), notice.max_edits + 2)
                .astype(int)
                .tolist()
            )
            for start, end in pairwise(bounds):
                seed_index[notice.phrase[start:end]].append((notice_idx, end))
        automaton = ahocorasick.Automaton()
        for seed, postings in seed_index.items():
            automaton.add_word(seed, postings)
        automaton.make_automaton()
        offsets_by_notice = defaultdict(list)
        for last_pos, postings in automaton.iter(self.line):
            for notice_idx, end in postings:
                offsets_by_notice[notice_idx].append(last_pos + 1 - end)
        return {
            notice_idx: np.array(offsets)
            for notice_idx, offsets in offsets_by_notice.items()
        }

    def verified(
        self, notice_idx: int, candidate_offsets: np.ndarray
    ) -> Iterator[_Span]:
        """Yield word-aligned spans that start near ``candidate_offsets`` and match the notice."""
        length = len(self.notices[notice_idx].phrase)
        max_edits = self.notices[notice_idx].max_edits
        patterns = [regex.compile(pattern) for pattern in self.patterns[notice_idx]]

        def find_nearby_words(pos: np.ndarray) -> Iterator[range]:
            low, high = np.searchsorted(
                self.starts, [pos - max_edits, pos + max_edits + 1]
            ).tolist()
            return map(range, low, high)

        first_words = sorted(set().union(*find_nearby_words(candidate_offsets)))
        for first, stops in zip(
            first_words, find_nearby_words(self.starts[first_words] + length + 1)
        ):
            for stop in stops:
                span_text = self.line[self.starts[first] : self.starts[stop] - 1]
                if patterns[-1].fullmatch(span_text):
                    edits = sum(
                        not pattern.fullmatch(span_text) for pattern in patterns[:-1]
                    )
                    yield _Span(edits, first, stop)


def _resolve_overlaps(spans: Iterator[_Span]) -> Iterator[_Span]:
    covered = set()
    for span in sorted(spans):
        if span.edits == 0 or covered.isdisjoint(range(span.first, span.stop)):
            covered.update(range(span.first, span.stop))
            yield span


def _scan(texts: pa.Array, notices: Sequence[Notice]) -> pa.Array:
    text = lower_ascii(code_points(texts))
    is_word = (
        in_ascii_range(text.values, "a", "z")
        | in_ascii_range(text.values, "0", "9")
        | (text.values > 0x7F)
    )
    word_starts, word_ends = find_runs(text, is_word)
    normalized = append_spaces(text.values[is_word], word_ends - word_starts.values)
    matcher = _NoticeMatcher(
        notices, str(normalized.values, "utf-32-le"), normalized.offsets
    )

    word_to_row = word_starts.owners()
    matches_by_row = [[] for _ in range(len(texts))]
    for notice_idx, candidate_offsets in matcher.candidates().items():
        spans = matcher.verified(notice_idx, candidate_offsets)
        spans = (
            span
            for span in spans
            if word_to_row[span.first] == word_to_row[span.stop - 1]
        )
        for edits, first, stop in _resolve_overlaps(spans):
            row = word_to_row[first]
            matches_by_row[row].append(
                {
                    "label": notices[notice_idx].label,
                    "phrase": notices[notice_idx].phrase,
                    "edits": edits,
                    "first_word": first - word_starts.offsets[row],
                    "start": word_starts.values[first] - text.offsets[row],
                    "end": word_ends[stop - 1] - text.offsets[row],
                }
            )
    sorted_matches = [
        sorted(matches, key=lambda m: (m["start"], m["phrase"]))
        for matches in matches_by_row
    ]
    return to_struct_array(
        words=word_starts.lengths, matches=pa.array(sorted_matches, _MATCHES)
    )


def scan_notices(
    text: Column | str, notices: Sequence[Notice] = COMMON_NOTICES
) -> Column:
    """Return a struct column with the word count (``words``) and ``matches`` sorted by position.

    Words are runs of ASCII letters, digits and non-ASCII characters. Each match has the notice's
    ``label`` and ``phrase``, the edit distance (``edits``), the zero-based ``first_word`` index,
    and the code point range ``[start, end)`` in the original text.
    """
    if not notices:
        raise ValueError("there are no notices to look for")

    def scan_block(texts: pa.Array) -> pa.Array:
        return _scan(texts, notices)

    return_type = from_arrow_type(pa.struct({"words": pa.int64(), "matches": _MATCHES}))
    return block_udf(scan_block, return_type)(sanitize_text(text))


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels in ``matches``."""
    return array_sort(array_distinct(matches["label"]))


def confidence(matches: Column) -> Column:
    """Return the best match's similarity, ``1 - edits / len(phrase)``, or 0 with no matches."""
    scores = transform(
        matches, lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return coalesce(array_max(scores), lit(0.0))
