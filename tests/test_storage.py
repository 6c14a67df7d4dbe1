"""Tests for split storage, staging directories and keyed table upserts."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from askcast.plans import ingest
from askcast.sources import folders, splits
from askcast.sources.keyed_table import KeyedTable
from askcast.sources.tables import EXAMPLES, QUESTIONS, RESPONSES, repartition_if_small
from tests import odd_tables
from tests.comparison import (
    assert_same_table,
    max_partition_fraction,
    get_physical_plan,
    count_shuffles_with_column,
)
from tests.failures import stopped_at
from tests.rows import make_example, to_dataframe


def test_write_splits_overwrites_all_partitions_and_preserves_unrelated_files(
    spark, tmp_path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    (tmp_path / "notes.txt").write_text("not ours")
    splits.write_splits(
        to_dataframe(spark, EXAMPLES, odd_tables.examples()), str(tmp_path)
    )
    new_rows = [make_example(1, None, 0, "train"), make_example(2, "", 1, "test")]
    stored_df = splits.write_splits(
        to_dataframe(spark, EXAMPLES, new_rows), str(tmp_path)
    )

    assert sorted(stored_df.collect()) == [
        ("1", None, 0, "train"),
        ("2", "", 1, "test"),
    ]
    assert spark.read.parquet(str(tmp_path / "splits/split=test")).collect() == [
        ("2", "", 1)
    ]
    assert not (tmp_path / "splits/split=val").exists()
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_read_splits_unions_files_written_by_pandas(spark, tmp_path):
    examples_pdf = pd.DataFrame(
        {
            "question_id": ["007", "2", "2", "4"],
            "question": ["a", None, "", "d"],
            "outcome": 1,
        }
    )
    for file_name, row_indices in zip(
        splits.SPLIT_FILE_NAMES.values(), ([3, 0], [2, 1], [0])
    ):
        examples_pdf.iloc[row_indices].to_parquet(tmp_path / file_name)
    actual_df = splits.read_splits(spark, str(tmp_path))
    assert actual_df.columns == ["question_id", "question", "outcome", "split"]
    assert actual_df.collect() == [
        ("4", "d", 1, "train"),
        ("007", "a", 1, "train"),
        ("2", "", 1, "val"),
        ("2", None, 1, "val"),
        ("007", "a", 1, "test"),
    ]


def test_small_table_of_long_texts_is_repartitioned(spark, medium_data):
    examples_df = EXAMPLES.load(spark, medium_data)
    assert max_partition_fraction(examples_df) == 1
    assert max_partition_fraction(repartition_if_small(examples_df)) <= 0.5


def test_staged_table_uses_checkpoint_dir_and_is_deleted_on_error(spark):
    with pytest.raises(ZeroDivisionError), folders.staged(spark.range(5)) as staged_df:
        assert staged_df.count() == 5
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        raise ZeroDivisionError
    assert not staging_dir.exists()


def test_job_cleans_up_only_its_own_materialized_tables(spark):
    existing_df = folders.materialize(spark.range(5))
    paths_before = set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir())
    with folders.whole_job(spark):
        assert folders.materialize(existing_df).count() == 5
    assert set(Path(spark.conf.get("spark.checkpoint.dir")).iterdir()) == paths_before


def test_new_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "stage"
        )


def create_key_value_df(spark, **values):
    return spark.createDataFrame(
        pa.table({"key": list(values), "value": list(values.values())})
    )


def create_keyed_table(spark, output, **options):
    return KeyedTable(spark, output, "key string, value bigint", ["key"], **options)


@pytest.mark.parametrize(
    "options", [{"small_bytes": 0}, {"max_change_sets": 2}], ids=str
)
def test_repeated_upserts_keep_latest_values_and_are_compacted(spark, output, options):
    table = create_keyed_table(spark, output, **options)
    expected = {}
    assert table.read().isEmpty()
    for step in range(12):
        changes = {"always": -step, f"key{step % 7}": step}
        table.upsert(create_key_value_df(spark, **changes))
        expected |= changes
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len({file.parent for file in Path(output).rglob("*.parquet")}) <= 7


def test_only_large_upserts_rewrite_large_snapshot(spark, output):
    table = create_keyed_table(spark, output, max_change_sets=1, small_bytes=0)
    base_df = spark.range(50_000).selectExpr("string(id) AS key", "id AS value")
    table.replace(base_df)
    snapshot_files = set(table.read().inputFiles())
    for value in range(3):
        table.upsert(create_key_value_df(spark, new=value))
    assert snapshot_files < set(table.read().inputFiles())
    table.upsert(base_df.where("value < 20000"))
    assert (
        "Exchange" not in get_physical_plan(table.read())
        and table.read().count() == 50_001
    )


@pytest.mark.parametrize("max_change_sets", [1, 32])
def test_precedence_overrides_write_order(spark, output, max_change_sets):
    table = create_keyed_table(
        spark, output, precedence=-F.abs("value"), max_change_sets=max_change_sets
    )
    table.upsert(create_key_value_df(spark, a=5, b=5, tied=1))
    table.upsert(create_key_value_df(spark, a=4, b=7, c=2, tied=-1))
    table.upsert(create_key_value_df(spark, a=3, b=6, c=-2))
    assert dict(table.read().collect()) == {"a": 5, "b": 7, "c": -2, "tied": -1}


def test_merge_shuffles_stored_and_changed_bodies_once(
    spark, odd_data, output, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    ingest.load_current_questions(QUESTIONS.load(spark, odd_data), output)
    merged_df = ingest.merge_responses(RESPONSES.load(spark, odd_data), output)
    assert (
        count_shuffles_with_column("body", get_physical_plan(merged_df, "formatted"))
        == 1
    )
    assert get_physical_plan(merged_df).count("partial_min_by") == 1


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_write_failure_before_commit_leaves_table_unchanged(spark, output, write):
    table = create_keyed_table(spark, output)
    table.upsert(create_key_value_df(spark, a=1))
    with stopped_at(KeyedTable, "_commit"):
        write(table, create_key_value_df(spark, a=2, lost=2))
    assert dict(table.read().collect()) == {"a": 1}
    write(table, create_key_value_df(spark, a=3))
    assert dict(table.read().collect()) == {"a": 3}


def test_merge_is_idempotent_across_failures_and_retries(spark, odd_data, tmp_path):
    responses_df = RESPONSES.load(spark, odd_data)
    baseline_output = str(tmp_path / "once")
    retry_output = str(tmp_path / "often")
    for output in (baseline_output, retry_output):
        ingest.load_current_questions(QUESTIONS.load(spark, odd_data), output)
    expected = ingest.merge_responses(responses_df, baseline_output).toArrow()
    assert set(expected["origin"].to_pylist()) == {"kept", "inserted", "updated"}

    with stopped_at(KeyedTable, "_commit"):
        ingest.merge_responses(responses_df, retry_output)
    for _ in range(2):
        assert_same_table(ingest.merge_responses(responses_df, retry_output), expected)
