"""Idempotent streaming sinks that can safely replay a micro-batch after a restart."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace
from posixpath import join

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from askcast.sources.folders import whole_job
from askcast.sources.keyed_table import KeyedTable
from askcast.sources.outputs import overwrite_output

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_SMALL_STATE_PARTITIONS = 16
_ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session config. Queries started in the block keep the overrides."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap the number of state store partitions for queries started in this block.

    A query creates one state store per shuffle partition and commits a file for each in every
    micro-batch. On a large cluster that would be thousands of files for a few thousand counts.
    """
    exceeds_limit = (
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) > _SMALL_STATE_PARTITIONS
    )
    return _override_conf(
        spark,
        {_SHUFFLE_PARTITIONS_KEY: _SMALL_STATE_PARTITIONS} if exceeds_limit else {},
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use the RocksDB state store with changelog checkpointing for queries started in this block.

    State that never expires would exhaust the executor heap. User settings take precedence.
    """
    defaults = {
        key: value
        for key, value in _ROCKSDB_CONF.items()
        if spark.conf.get(key, None) is None
    }
    return _override_conf(spark, defaults)


def _start(writer: DataStreamWriter, path: str, every: str | None) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", join(path, "_checkpoint"))
        .trigger(**trigger)
        .start()
    )


def append_by_status(df: DataFrame, path: str, every: str | None) -> StreamingQuery:
    """Append accepted and quarantined rows exactly once, in one commit per micro-batch."""
    writer = df.writeStream.format("parquet").partitionBy("status").option("path", path)
    return _start(writer, path, every)


def append_batches_by_status(
    df: DataFrame,
    path: str,
    every: str | None,
    per_batch: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Append rows like ``append_by_status``, for transforms that require a static DataFrame.

    Each micro-batch is written to its own directory, which is overwritten on replay.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_output(per_batch(batch_df), path, f"batch={batch_id}", "status")

    return _start(df.writeStream.foreachBatch(write_batch), path, every)


def upsert_into(
    table: KeyedTable,
    updates_df: DataFrame,
    every: str | None,
    per_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Upsert each micro-batch's updated rows. They hold totals, not deltas, so replays are safe."""
    writer = updates_df.writeStream.outputMode("update")
    writer = writer.foreachBatch(lambda batch_df, _: table.upsert(per_batch(batch_df)))
    return _start(writer, table.path, every)


def accumulate_into(
    table: KeyedTable,
    df: DataFrame,
    every: str | None,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    **derived_columns: Column,
) -> StreamingQuery:
    """Add each micro-batch's per-key sums to the table's totals and recompute ``derived_columns``.

    Use this when a transform requires a static DataFrame, which rules out a streaming aggregation.
    Each stored row records the last batch ID applied to it, so replays are idempotent.
    """
    keys = list(table.keys)

    def merge_sums(sums_df: DataFrame, batch_id: int) -> None:
        extra_columns = {**derived_columns, "_batch": lit(batch_id).cast("bigint")}
        target = replace(
            table,
            schema=", ".join(map(" ".join, sums_df.withColumns(extra_columns).dtypes)),
        )
        previous = col("_before")
        joined_df = (
            target.read()
            .select(*keys, struct("*").alias("_before"))
            .join(sums_df, keys, "right")
        )
        sum_columns = (name for name in sums_df.columns if name not in keys)
        totals = {
            name: col(name) + coalesce(previous[name], lit(0)) for name in sum_columns
        }
        pending_df = joined_df.where(~previous["_batch"].eqNullSafe(batch_id))
        target.upsert(
            pending_df.withColumns(totals).drop("_before").withColumns(extra_columns)
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with whole_job(table.spark):
            merge_sums(aggregate_batch(batch_df), batch_id)

    return _start(df.writeStream.foreachBatch(write_batch), table.path, every)


def overwrite_each_batch(
    table: KeyedTable,
    totals_df: DataFrame,
    every: str | None,
    per_batch: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Overwrite the table on each micro-batch from a fixed-size, complete-mode aggregation."""
    writer = totals_df.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda batch_df, _: table.replace(per_batch(batch_df)))
    return _start(writer, table.path, every)
