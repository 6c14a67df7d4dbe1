"""Tests for the dataset jobs, including quarantine, overwrite and resume behaviour."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql.functions import col, explode, lit, sequence

from askcast.plans import datasets
from askcast.settings import SearchSettings, SplitSettings
from askcast.sources.tables import QUESTIONS, RESPONSES
from tests import odd_tables
from tests.comparison import assert_same_table
from tests.failures import fail_first_attempt, stopped_at
from tests.rows import (
    to_dataframe,
    item,
    learnable_responses,
    question,
    make_response_payload,
    response,
)

DAYS = [date(2021, 3, day) for day in (1, 2, 3)]


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_quarantines_malformed_input_and_drops_bodies_containing_error(spark, output):
    items = [
        item(
            1,
            title="Error: k-means",
            body="<p>a-b <code>Error</code></p>",
            is_answered=None,
        ),
        item(2, body="a TypeError"),
        item(3, title=None, body="an Error"),
    ]
    rows = [
        response(1, make_response_payload(items)),
        response(2, "<html>"),
        response(3, make_response_payload([])),
    ]
    splits = datasets.prepare(to_dataframe(spark, RESPONSES, rows), output)
    assert splits.collect() == [("1", "Error: k-meansab  code shown here ", 0, "train")]

    incomplete, unreadable = sorted(
        spark.read.parquet(f"{output}/quarantine").collect()
    )
    assert (incomplete.reason, incomplete.item_position) == ("incomplete item", 3)
    assert json.loads(incomplete.payload)["body"] == "an Error"
    assert (unreadable.reason, unreadable.payload) == ("unreadable response", "<html>")


def test_splits_depend_on_seed_but_not_row_order_task_retries_or_previous_runs(
    spark, output
):
    rows = learnable_responses(12)
    responses = to_dataframe(spark, RESPONSES, rows)
    reordered = to_dataframe(spark, RESPONSES, rows[::-1])
    baseline = datasets.prepare(responses, output).collect()
    reseeded = datasets.prepare(responses, output, SplitSettings(seed=7)).collect()
    rerun = datasets.prepare(
        fail_first_attempt(reordered.repartition(2)), output
    ).collect()
    assert sorted(baseline) == sorted(rerun) != sorted(reseeded)
    assert sorted(row[:3] for row in baseline) == sorted(row[:3] for row in reseeded)


def test_search_filters_by_tag_date_and_page(spark, output):
    items = [
        item(1, creation_date=10),
        item(2, creation_date=11),
        item(3, creation_date=None),
    ]
    rows = [
        response(1, make_response_payload(items), feed_id=1, search_tag="r"),
        response(
            2,
            make_response_payload([item(4, creation_date=0)]),
            feed_id=1,
            page=2,
            search_tag="r",
        ),
        response(3, make_response_payload([item(5, creation_date=0)])),
        response(4, "cut off", feed_id=1, search_tag="r"),
        response(5, "cut off"),
    ]
    search = SearchSettings(tag="r", created_until=10, max_pages=1)
    splits = datasets.prepare(
        to_dataframe(spark, RESPONSES, rows), output, search=search
    )
    assert [row.question_id for row in splits.collect()] == ["1"]
    assert [
        row.response_id for row in spark.read.parquet(f"{output}/quarantine").collect()
    ] == [4]


def test_tag_datasets_are_readable_separately_and_rerun_drops_stale_tags(spark, output):
    datasets.prepare_per_tag(
        to_dataframe(spark, QUESTIONS, [question(1, search_tag="old")]), output
    )
    splits = datasets.prepare_per_tag(
        to_dataframe(spark, QUESTIONS, odd_tables.questions()), output
    )
    assert datasets.read_tag_splits(spark, output, "old").isEmpty()
    for tag in odd_tables.SEARCH_TAGS:
        expected = splits.where(col("search_tag") == tag).drop("search_tag").toArrow()
        assert len(expected) > 0
        assert_same_table(datasets.read_tag_splits(spark, output, tag), expected)


def test_heavily_duplicated_question_keeps_all_rows_with_exact_split_sizes(
    spark, output
):
    original = to_dataframe(spark, QUESTIONS, [question(1)])
    duplicates = original.withColumn(
        "copy", explode(sequence(lit(1), lit(25_005)))
    ).drop("copy")
    split_counts = datasets.prepare_per_tag(duplicates, output).groupBy("split").count()
    assert dict(split_counts.collect()) == {"train": 20_005, "val": 2500, "test": 2500}


def test_backfill_overwrites_only_requested_date_partitions(spark, output):
    before = datasets.backfill(
        to_dataframe(spark, RESPONSES, learnable_responses(12)), output
    ).collect()
    mtimes = get_parquet_mtimes(f"{output}/daily_splits/run_date={DAYS[0]}")

    rows = [
        response(1, make_response_payload([item(999)]), hours=hours)
        for hours in (23.9, 24, 72)
    ]
    after = datasets.backfill(
        to_dataframe(spark, RESPONSES, rows), output, DAYS[1:]
    ).collect()
    rebuilt_row = ("999", "Title 999?Some body", 1, "train", DAYS[1])
    assert set(after) == {row for row in before if row.run_date == DAYS[0]} | {
        rebuilt_row
    }
    assert (
        mtimes
        and get_parquet_mtimes(f"{output}/daily_splits/run_date={DAYS[0]}") == mtimes
    )


def test_resumed_backfill_skips_completed_partitions(spark, output, tmp_path):
    responses = to_dataframe(spark, RESPONSES, learnable_responses(12))
    with stopped_at(datasets, "_build_days", call=2):
        datasets.backfill(responses, output, days_per_pass=1)
    mtimes = get_parquet_mtimes(output)
    stored_rows = datasets.read_daily_splits(spark, output).collect()
    assert {row.run_date for row in stored_rows} == {DAYS[0]}

    resumed = datasets.backfill(responses, output, days=[])
    assert_same_table(
        resumed, datasets.backfill(responses, str(tmp_path / "in_one_go"))
    )
    assert mtimes.items() <= get_parquet_mtimes(output).items()
