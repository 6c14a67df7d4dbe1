"""Test source mixing against an iterative reference allocation of word targets."""

from bisect import bisect
from collections import Counter, defaultdict
from itertools import accumulate
from math import gcd

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from askcast.llm.mixing import (
    cyclic_weights,
    golden_stride,
    mix_documents,
    named_weights,
    plan_mix,
)
from askcast.llm.queries import mix_sources
from askcast.llm.tables import DOCUMENTS
from askcast.operators import relational
from tests.comparison import assert_same_table, written_plans
from tests.failures import fail_first_attempt
from tests.llm.corpora import (
    to_dataframe,
    document,
    make_documents,
    read_table,
    with_clashing_columns,
    split_words,
)


def allocate_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: 1 + i % 3 for i, name in enumerate(names)}, {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = {
            name: 3 * sizes[name]
            for name, weight in weights.items()
            if scale * weight > 3 * sizes[name]
        }
        targets |= capped or {name: scale * weight for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def test_each_source_meets_target_word_count(spark, corpus):
    expected = [
        (r["doc_id"], len(split_words(r["text"])), r["source"])
        for r in read_table(corpus)
    ]
    actual = mix_sources(spark, corpus).collect()
    assert Counter((row.doc_id, row.size, row.source) for row in actual) == Counter(
        expected
    )
    sizes, sampled_words = Counter(), Counter()
    for row in actual:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = allocate_targets(sizes)
    for row in actual:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source], rel=1e-12)
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        assert abs(row.taken - row.size * row.target / row.source_size) <= row.size
        assert row.taken <= 3 * row.size


def test_blocks_are_full_and_interleaved_by_source_weight(spark):
    docs = to_dataframe(spark, make_documents(300))
    mix = plan_mix(
        docs, named_weights({"web": 5, "books": 3, "Zines": 2}), block_words=16
    )
    spans_by_slot = defaultdict(list)
    for span in mix.spans.orderBy("slot", "position").collect():
        assert span.position == sum(
            previous.words for previous in spans_by_slot[span.slot]
        )
        spans_by_slot[span.slot].append(span)
    assert list(spans_by_slot) == list(range(len(spans_by_slot)))

    for source in mix.sources.collect():
        source_blocks = [
            spans
            for spans in spans_by_slot.values()
            if spans[0].source_number == source.source_number
        ]
        assert [spans[0].block for spans in source_blocks] == list(range(source.blocks))
        assert all(
            sum(span.words for span in spans) == 16 for spans in source_blocks[:-1]
        )
        assert all(
            abs(spans[0].block - spans[0].slot * source.weight / 10) < 4
            for spans in source_blocks
        )
        words_read = Counter()
        for span in (span for spans in source_blocks for span in spans):
            assert span.first_word == words_read[span.doc_id, span.epoch]
            words_read[span.doc_id, span.epoch] += span.words
        assert words_read.total() == round(source.target)


def test_planning_thousands_of_sources_avoids_single_partition(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = {None: 20_000, **{f"host {n}": 1 + n * n % 37 for n in range(2000)}}
    docs = to_dataframe(
        spark, [document(1, "a " * size, source=name) for name, size in sizes.items()]
    )
    with written_plans() as plans:
        mix = plan_mix(docs, cyclic_weights(), block_words=32)
    assert not any("SinglePartition" in plan for plan in plans)

    sources = mix.sources.orderBy("source_number").collect()
    assert [row.source for row in sources] == [*sorted(filter(None, sizes)), None]
    assert {row.source: row.target for row in sources} == pytest.approx(
        allocate_targets(sizes)
    )
    *_, num_slots = cumulative_blocks = list(accumulate(row.blocks for row in sources))
    positions = (
        slot * golden_stride(num_slots) % num_slots for slot in range(num_slots)
    )
    expected = {
        (slot, bisect(cumulative_blocks, position))
        for slot, position in enumerate(positions)
    }
    assert (
        set(map(tuple, mix.spans.select("slot", "source_number").collect())) == expected
    )


@pytest.mark.parametrize(
    "weight, share, taken", [(1, 9.0, 6), (1, 0.0, 0), (0, 1.0, 0)]
)
def test_mix_handles_oversized_and_zero_targets(spark, weight, share, taken):
    docs = to_dataframe(
        spark, [document(n, "two words", source="aab"[n]) for n in range(3)]
    )
    usage_df = plan_mix(docs, lit(weight), share=share).usage()
    assert [row.taken for row in usage_df.collect()] == [taken] * 3


def test_mix_is_deterministic_for_same_rows_and_seed(
    spark, odd_corpus, monkeypatch, configure
):
    def plan_spans(docs, seed):
        return plan_mix(docs, cyclic_weights(), block_words=99, seed=seed).spans.drop(
            "ticket"
        )

    docs = DOCUMENTS.load(spark, odd_corpus)
    expected_df = plan_spans(docs, 1)
    assert not plan_spans(docs, 2).exceptAll(expected_df).isEmpty()
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_same_table(
        plan_spans(fail_first_attempt(docs.repartition(7)), 1), expected_df
    )


def test_mix_upsamples_and_downsamples_whole_rows(spark):
    rows = [
        *(document(n, f"word {n}", source="large") for n in range(20)),
        *[document(None, "two words", source="small")] * 2,
        document(30, None, source="small"),
        document(31, "", source="wordless"),
    ]
    docs = with_clashing_columns(to_dataframe(spark, rows))
    mixed_df = mix_documents(docs, lit(1))
    assert mixed_df.columns == docs.columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "large": 16,
        "small": 6,
    }


def test_source_proportions_hold_in_sliding_windows(spark):
    rows = [document(n, f"these are words {n}", source="ab"[n % 2]) for n in range(600)]
    mixed_df = mix_documents(
        to_dataframe(spark, rows), named_weights({"a": 1, "b": 3}), block_words=4
    )
    source_order = "".join(row.source for row in mixed_df.collect())
    assert len(source_order) == 600
    assert all(
        abs(source_order[start : start + 40].count("a") - 10) <= 2
        for start in range(560)
    )


def test_heavily_duplicated_row_is_evenly_distributed(spark):
    rows = [document(max(n, 0), "word") for n in range(-299, 601)]
    doc_ids = [
        row.doc_id for row in mix_documents(to_dataframe(spark, rows), lit(1)).collect()
    ]
    assert sorted(doc_ids) == [row["doc_id"] for row in rows]
    assert all(
        70 < doc_ids[start : start + 300].count(0) < 130 for start in (0, 300, 600)
    )


def test_negative_weight_is_rejected(spark):
    with pytest.raises(Exception, match="weight is not 0 or more"):
        plan_mix(to_dataframe(spark, [document(1, "word")]), lit(-1))


@pytest.mark.parametrize("slots", [*range(1, 12), 30_030, 2**40, 200_560_490_130])
def test_golden_stride_is_coprime_with_slot_count(slots):
    assert gcd(golden_stride(slots), slots) == 1
    assert abs(golden_stride(slots) - 0.6180339887498949 * slots) <= 17


def test_large_mix_splits_into_more_partitions_preserving_order(spark):
    rows = make_documents(200)
    sizes = [len(split_words(row["text"])) for row in rows]
    docs = to_dataframe(spark, rows)
    weights = cyclic_weights()
    partitioned_df = mix_documents(docs, weights, partition_words=2000, block_words=100)
    actual = partitioned_df.select("doc_id", spark_partition_id()).collect()
    words_per_partition = sum(
        (Counter({partition_id: sizes[doc_id]}) for doc_id, partition_id in actual),
        Counter(),
    )
    assert len(words_per_partition) > 10 and max(
        words_per_partition.values()
    ) < 2000 + 4 * max(sizes)
    expected = mix_documents(docs, weights, block_words=100).collect()
    assert [row.doc_id for row in actual] == [row.doc_id for row in expected]
