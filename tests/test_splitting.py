"""Tests for random ordering, exact rank-based splits and stable hash-based splits."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, lit

from askcast.operators import relational, splitting
from askcast.settings import SplitSettings
from tests.comparison import assert_same_table, get_physical_plan


def collect_column_sorted_by_id(df, column_name):
    return df.toArrow().sort_by("id")[column_name].to_numpy()


def expected_split_sizes(n, settings):
    n_test = round(settings.test_ratio * n)
    n_val = min(round(settings.val_ratio * n), n - n_test)
    return Counter(test=n_test, val=n_val, train=n - n_test - n_val)


@pytest.mark.parametrize(
    "ratios", [(-0.1, 0.1), (0.1, -0.1), (0.6, 0.5), (math.nan, 0.1)]
)
def test_invalid_ratios_are_rejected(ratios):
    with pytest.raises(ValueError, match="ratios"):
        SplitSettings(*ratios)


@pytest.mark.parametrize("ratios", [(0.1, 0.1), (0.5, 0.5), (0, 0.3), (1, 0), (0, 0)])
def test_per_group_split_sizes_are_exact_with_half_even_rounding(spark, ratios):
    settings = SplitSettings(*ratios)
    groups_df = spark.range(1, 60).selectExpr(
        "id AS n", "explode(sequence(1, id)) AS id"
    )
    rows = splitting.split_by_rank(groups_df, ["id"], settings, by=["n"]).collect()
    for n in range(1, 60):
        assert Counter(row.split for row in rows if row.n == n) == expected_split_sizes(
            n, settings
        )


@pytest.mark.parametrize("n", [0, 5, 15, 25, 30_005])
def test_split_by_rank_matches_computed_split_sizes(spark, n):
    actual_sizes = Counter(
        collect_column_sorted_by_id(
            splitting.split_by_rank(spark.range(n), ["id"]), "split"
        )
    )
    assert actual_sizes == expected_split_sizes(n, SplitSettings())
    computed_sizes = splitting.compute_split_sizes(spark.range(n)).first()
    assert computed_sizes == (
        n,
        actual_sizes["train"],
        actual_sizes["val"],
        actual_sizes["test"],
    )


def test_shuffle_is_uncorrelated_permutation_determined_by_seed(spark):
    n = 20_000
    df = spark.range(n)
    reordered_df = spark.range(n - 1, -1, -1).repartition(7)
    positions, reordered_positions, reseeded_positions = (
        collect_column_sorted_by_id(
            splitting.shuffle(input_df, ["id"], seed), "shuffle_position"
        )
        for input_df, seed in ((df, 1), (reordered_df, 1), (df, 2))
    )
    assert sorted(positions) == list(range(n))
    assert list(positions) == list(reordered_positions)
    for other in (np.arange(n), np.arange(n) % 2, reseeded_positions):
        assert abs(np.corrcoef(positions, other)[0, 1]) < 4 / math.sqrt(n)


def test_group_split_is_independent_of_other_groups(spark):
    df = spark.range(900).withColumn("tag", col("id") % 3)
    grouped_split_df = splitting.split_by_rank(df, ["id"], by=["tag"]).where("tag = 1")
    isolated_split_df = splitting.split_by_rank(
        df.where("tag = 1").repartition(5), ["id"]
    )
    assert_same_table(grouped_split_df, isolated_split_df)


def test_splits_and_order_are_unchanged_above_broadcast_threshold(spark, monkeypatch):
    df = spark.range(3000).withColumn("tag", greatest(col("id") % 30, lit(10)))

    def split_and_shuffle():
        split_df = splitting.split_by_rank(df, ["id"], by=["tag"])
        return split_df.join(splitting.shuffle(df, ["id"]), ["id", "tag"])

    expected = split_and_shuffle().toArrow()
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    assert_same_table(split_and_shuffle(), expected)


def test_split_by_rank_does_not_shuffle_input_rows(spark):
    assert "Exchange" not in get_physical_plan(
        splitting.split_by_rank(spark.range(1000), ["id"])
    )


def test_split_by_hash_approximates_ratios_and_is_stable_when_rows_are_added(spark):
    n = 10_000
    initial_splits, extended_splits = (
        collect_column_sorted_by_id(
            splitting.split_by_hash(spark.range(row_count), ["id"]), "split"
        )
        for row_count in (n, 2 * n)
    )
    assert list(initial_splits) == list(extended_splits[:n])
    for split in ("val", "test"):
        assert abs(np.sum(initial_splits == split) - n / 10) <= 1.5 * math.sqrt(n)
        assert abs(
            np.corrcoef(initial_splits == split, np.arange(n))[0, 1]
        ) < 4 / math.sqrt(n)
