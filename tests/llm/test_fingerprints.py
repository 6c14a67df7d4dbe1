"""Test prefix hashes against direct string comparisons."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import coalesce, lit

from askcast.llm.fingerprints import (
    common_extension,
    fingerprint,
    affix_similarity,
    span_hashes,
)
from askcast.llm.tables import DOCUMENTS
from tests.comparison import get_physical_plan
from tests.llm.corpora import with_clashing_columns


def common_prefix_length(left: str, right: str) -> int:
    return len(commonprefix([left, right]))


def near_duplicate_pairs() -> list[tuple[str, str]]:
    """Generate random texts, each paired with a copy that has one substring replaced."""
    rng, pairs = random.Random(0), []
    for length in [*range(40), *(rng.randrange(3000) for _ in range(100)), 400_000]:
        text = "".join(rng.choices("ab\x00é😀", k=length))
        start, end = sorted(rng.randint(0, length) for _ in range(2))
        pairs.append((text, text[:start] + rng.choice(["", "a", "zzz"]) + text[end:]))
    return pairs


def test_fingerprints_match_iff_texts_match(spark, corpus):
    docs = with_clashing_columns(DOCUMENTS.load(spark, corpus))
    fingerprints_df = docs.select(coalesce("text", lit("")), fingerprint("text"))
    assert "Exchange" not in get_physical_plan(fingerprints_df)
    pairs = {tuple(row) for row in fingerprints_df.collect()}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({digest for _, digest in pairs})
    )


def test_affix_similarity_is_close_lower_bound_on_exact_overlap(spark):
    pairs_df = spark.createDataFrame(near_duplicate_pairs(), "one string, other string")
    fingerprints = fingerprint("one"), fingerprint("other")
    similarity_df = pairs_df.select(
        "*", affix_similarity(*fingerprints), affix_similarity(*fingerprints[::-1])
    )
    for left, right, similarity, swapped_similarity in similarity_df.collect():
        affix_length = common_prefix_length(left, right) + common_prefix_length(
            left[::-1], right[::-1]
        )
        overlap = (
            1
            if left == right
            else min(affix_length, len(left), len(right)) / max(len(left), len(right))
        )
        assert 0.8 * overlap <= similarity == swapped_similarity <= overlap


def test_null_text_hashes_as_empty_and_null_fingerprint_gives_null_similarity(spark):
    null = lit(None).cast("string")
    empty_fingerprint = fingerprint(lit(""))
    result_df = spark.range(1).select(
        affix_similarity(fingerprint(null), empty_fingerprint),
        affix_similarity(null, empty_fingerprint),
    )
    assert result_df.collect() == [(1.0, None)]


def test_common_extension_matches_direct_comparison(spark):
    rng = random.Random(1)
    rows = [
        ("ab", -1, "ab", 0),
        ("ab", 3, "abc", 3),
        (None, 0, "a", 0),
        ("a", None, "a", 0),
    ]
    for left, right in near_duplicate_pairs():
        offset = rng.randint(0, min(len(left), len(right)))
        rows += [
            (left, offset, right, offset),
            (left, len(left) - offset, right, len(right) - offset),
        ]
    df = spark.createDataFrame(rows, "one string, i int, other string, j int")
    extension = common_extension("one", df.i, "other", df.j)
    actual = [tuple(row[0]) for row in df.select(extension).collect()]
    assert actual[:4] == [(None, None), (None, None), (0, 0), (None, None)]
    assert actual[4:] == [
        (
            common_prefix_length(left[:i][::-1], right[:j][::-1]),
            common_prefix_length(left[i:], right[j:]),
        )
        for left, i, right, j in rows[4:]
    ]


@pytest.mark.parametrize("length", [0, 1, 7, 2048])
def test_span_hashes_match_iff_spans_match(spark, length):
    thue_morse = "".join("a😀"[i.bit_count() % 2] for i in range(8192))
    texts = [thue_morse, thue_morse[5:], None]
    spans = [(start, length) for start in (-1, *range(8200))]
    df = spark.createDataFrame(
        [*((text, spans) for text in texts), ("a", None)],
        "text string, spans array<struct<start: int, length: int>>",
    )
    *hashes_per_text, null_spans_result = (
        row[0] for row in df.select(span_hashes("text", df.spans)).collect()
    )
    pairs = {
        (
            text[start : start + length] if 0 <= start <= len(text) - length else None,
            digest,
        )
        for text, hashes in zip((text or "" for text in texts), hashes_per_text)
        for (start, _), digest in zip(spans, hashes)
    }
    assert null_spans_result == [] and (None, None) in pairs
    assert (
        len(pairs)
        == len({span for span, _ in pairs})
        == len({digest for _, digest in pairs})
    )
