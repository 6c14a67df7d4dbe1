"""Test SimHash fingerprints and connected components against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from askcast.llm.kernels.bit_slices import bit_planes, find_pairs_within_radius
from askcast.llm.queries import find_near_duplicates
from askcast.llm.simhash import drop_near_copies, link_fingerprints
from askcast.llm.support.components import component_roots
from askcast.llm.tables import DOCUMENTS
from askcast.sources.folders import workspace
from tests.failures import fail_first_attempt
from tests.llm.corpora import read_table, with_clashing_columns, split_words


def reference_simhash(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Label each fingerprint with the smallest index in its connected component."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    labels = np.arange(len(fingerprints))
    while True:
        new_labels = np.where(adjacency, labels, len(labels)).min(
            1, initial=len(labels)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels


def expected_rows(documents: list[dict]) -> list[tuple]:
    fingerprints = np.array(
        [reference_simhash(row["text"]) for row in documents], np.uint64
    )
    labels = reference_components(fingerprints, 3)
    labelled_ids = [(label, row["doc_id"]) for label, row in zip(labels, documents)]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                (
                    i
                    for other_label, i in labelled_ids
                    if other_label == label and i is not None
                ),
                default=None,
            ),
            label,
        )
        for (label, doc_id), fingerprint in zip(labelled_ids, fingerprints)
    ]


def clustered_fingerprints(count: int, max_bit_flips: int) -> np.ndarray:
    """Generate distinct fingerprints, most of them by flipping a few bits of an earlier one."""
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(count // 100))]
    while len(fingerprints) < count:
        bits = rng.sample(range(64), rng.randint(1, max_bit_flips))
        fingerprints.append(
            rng.choice([fingerprints[0], rng.choice(fingerprints)])
            ^ sum(1 << b for b in bits)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_find_near_duplicates_matches_brute_force(spark, corpus):
    expected = expected_rows(read_table(corpus))
    actual = find_near_duplicates(spark, corpus).collect()
    assert Counter(row[:3] for row in actual) == Counter(row[:3] for row in expected)
    assert sum(row.kept for row in actual) == len({label for *_, label in expected})


def test_deduplication_keeps_one_row_per_component_despite_task_failures(
    spark, odd_corpus
):
    docs = with_clashing_columns(fail_first_attempt(DOCUMENTS.load(spark, odd_corpus)))
    deduplicated_df = drop_near_copies(docs)
    canonical_ids = {
        label: canonical_id
        for *_, canonical_id, label in expected_rows(read_table(odd_corpus))
    }
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        canonical_ids.values()
    )
    assert not {107, 114} & set(canonical_ids.values())


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = clustered_fingerprints(300, radius + 2)[:128]
    queries = np.repeat(np.arange(128), 2)
    blocks = np.tile([0, 1], 128)
    planes = bit_planes(fingerprints)
    lanes = np.full(256, 2**64 - 1, np.uint64)
    query_indices, match_indices = find_pairs_within_radius(
        planes, fingerprints[queries], blocks, lanes, radius
    )
    expected = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert np.array_equal(
        np.column_stack((queries[query_indices], match_indices)), expected
    )


@pytest.mark.parametrize(
    "radius, bucket_rows", [(3, 2048), (3, 40), (1, 10), (0, 10), (5, 300)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, configure, radius, bucket_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    fingerprints = clustered_fingerprints(1500, radius + 2)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    with workspace(spark) as scratch:
        table = scratch.table(
            spark.createDataFrame(
                [(value,) for value in signed_fingerprints], ["fingerprint"]
            )
        )
        edges = link_fingerprints(table, radius, bucket_rows, scratch)
        roots = dict(component_roots(edges, scratch).collect())
    actual = [roots.get(value, value) for value in signed_fingerprints]
    expected = reference_components(fingerprints, radius).tolist()
    assert len(set(zip(actual, expected))) == len(set(actual)) == len(set(expected))


def test_connected_components_converge_on_long_chain_and_large_star(spark):
    node = col("id")
    chain_edges = spark.range(1, 300).select(
        node.alias("one"), (node + 1).alias("other")
    )
    star_edges = spark.range(1000, 21_000).select(
        node.alias("one"), lit(99_999).alias("other")
    )
    with workspace(spark) as scratch:
        component_sizes = (
            component_roots(chain_edges.union(star_edges), scratch)
            .groupBy("root")
            .count()
        )
        assert dict(component_sizes.collect()) == {1: 299, 1000: 20_000}
