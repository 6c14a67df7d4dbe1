"""Test checkpoint cleanup and resumption for chains of materialized stages."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from askcast.llm.support.stages import chained, files_version, run_resumable_stages
from askcast.sources.folders import materialize


def halve(rows):
    return materialize(rows.where("id % 2 = 0")).selectExpr("id div 2 AS id")


def fail(rows):
    return rows.where(raise_error("stopped by the test").cast("boolean"))


def list_materialized_tables(spark) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("_SUCCESS"))


def test_stage_starts_with_only_its_input_materialized(spark):
    initial_tables = list_materialized_tables(spark)
    table_counts = []

    def count_tables_and_halve(rows):
        table_counts.append(len(list_materialized_tables(spark) - initial_tables))
        return halve(rows)

    with chained(
        spark.range(80), [(name, count_tables_and_halve) for name in "abc"]
    ) as result_df:
        assert result_df.count() == 10
    assert (
        table_counts == [0, 1, 1] and list_materialized_tables(spark) == initial_tables
    )


def test_failed_chain_cleans_up_materialized_tables(spark):
    initial_tables = list_materialized_tables(spark)
    stages = [("a", halve), ("b", fail)]
    with pytest.raises(Exception, match="stopped by the test"), chained(
        spark.range(8), stages
    ):
        pass
    assert list_materialized_tables(spark) == initial_tables


def test_resume_skips_completed_stages(spark, output):
    initial_tables = list_materialized_tables(spark)
    with pytest.raises(Exception, match="stopped by the test"):
        run_resumable_stages(spark.range(80), [("a", halve), ("b", fail)], output)
    assert (
        run_resumable_stages(
            spark.range(80), [("a", fail), ("b", halve)], output
        ).count()
        == 20
    )
    assert (
        run_resumable_stages(
            spark.range(80), [("a", fail), ("b", fail)], output
        ).count()
        == 20
    )
    assert list_materialized_tables(spark) == initial_tables


def test_resume_handles_empty_table(spark, output):
    for stage in (halve, fail):
        assert (
            run_resumable_stages(spark.range(0), [("a", stage)], output).collect() == []
        )


def test_files_version_changes_only_when_files_change(spark, tmp_path):
    def get_version():
        return files_version(spark.read.schema("id bigint").parquet(str(tmp_path)))

    versions = [get_version()]
    for name, ids in (("one", [1, 2]), ("two", [1, 2]), ("one", [3, 4, 5])):
        pq.write_table(pa.table({"id": ids}), tmp_path / name)
        versions.append(get_version())
    assert len(set(versions)) == 4 and get_version() == versions[-1]
