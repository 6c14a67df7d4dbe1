"""Tests for the relational operators that mitigate data skew from hot keys."""

import random
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import asc, lit, repeat, struct

from askcast.operators import relational
from tests.comparison import (
    assert_same_table,
    max_partition_fraction,
    get_physical_plan,
)

# This row size estimate puts any table with two or more rows over the broadcast threshold.
HUGE_ROW_BYTES = relational.BROADCAST_BYTES


def test_collect_if_small_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 800)
    assert len(relational.collect_if_small(spark.range(50), row_bytes=16)) == 50
    assert relational.collect_if_small(spark.range(51), row_bytes=16) is None
    oversized_row_df = spark.range(1).select(repeat(lit("x"), 900))
    assert relational.collect_if_small(oversized_row_df, row_bytes=16) is None


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("row_bytes", "join"), [(16, "BroadcastHash"), (HUGE_ROW_BYTES, "SortMerge")]
)
def test_look_up_matches_plain_join_for_each_join_strategy(spark, how, row_bytes, join):
    df = spark.range(300).selectExpr("nullif(id % 7, 6) AS key", "id")
    lookup_df = spark.range(5).selectExpr("id AS key", "id * id AS square")
    joined_df = relational.look_up(df, lookup_df, ["key"], row_bytes, how)
    assert join in get_physical_plan(joined_df)
    assert_same_table(joined_df, df.join(lookup_df, "key", how))


def test_salted_join_distributes_identical_rows_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = spark.range(0, 6400, 1, 32).selectExpr("id DIV 10000 AS key")
    joined_df = relational.salted_join(skewed_df, spark.range(3).toDF("key"), ["key"])
    assert max_partition_fraction(joined_df) < 0.5


def test_salt_count_scales_with_cluster_size():
    def make_fake_session(cores):
        return SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores))

    assert [
        relational.get_salt_count(make_fake_session(cores)) for cores in (4, 4000)
    ] == [32, 4000]


def test_first_per_key_and_top_per_group_match_full_sort(spark):
    rng = random.Random(0)
    rows = [(rng.choice("aaaabcd"), rng.randrange(20), row_id) for row_id in range(500)]
    df = spark.createDataFrame(
        pa.table(list(zip(*rows)), ["key", "value", "id"])
    ).repartition(7)
    ranked = [
        (*row, rank)
        for key in "abcd"
        for rank, row in enumerate(
            sorted(row for row in rows if row[0] == key), start=1
        )
    ]
    order = [asc("value"), asc("id")]
    top_df = relational.top_per_group(df, ["key"], order, 80, "rank")
    assert sorted(top_df.collect()) == [row for row in ranked if row[3] <= 80]
    first_df = relational.first_per_key(df, ["key"], struct("value", "id"))
    assert sorted(first_df.collect()) == [row[:3] for row in ranked if row[3] == 1]


def test_expand_duplicates_restores_and_indexes_rows(spark, monkeypatch):
    monkeypatch.setattr(relational, "COPIES_PER_TASK", 10)
    text_counts = Counter(
        {"hot": 995, "exactly": 10, "just over": 11, None: 2, "once": 1}
    )
    df = spark.createDataFrame(pa.table({"text": list(text_counts.elements())}))
    expanded_df = relational.expand_duplicates(relational.count_duplicates(df))
    expected = [(text, index) for text, n in text_counts.items() for index in range(n)]
    assert Counter(expanded_df.collect()) == Counter(expected)
    assert max_partition_fraction(expanded_df) < 0.5
