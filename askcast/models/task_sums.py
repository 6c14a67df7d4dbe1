"""Sum the per-partition arrays produced by one training pass over a DataFrame."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from askcast.operators.relational import max_broadcast_rows

_VALUES_PER_CHUNK = 1 << 15
_CHUNK_SCHEMA = "lane bigint, start bigint, piece binary"


def sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type = np.float64,
    tasks: int | None = None,
) -> np.ndarray:
    """Sum ``partition_fn(batches)``, an array of ``size`` values, over all partitions.

    Tasks are assigned to as many buckets (the ``lane`` column) as arrays fit in one broadcast. A
    shuffle pre-aggregates each bucket by chunk, which bounds the data collected to the driver
    regardless of the task count. The shuffle is skipped if ``tasks`` is given and does not exceed
    the number of buckets.
    """
    n_buckets = max(1, max_broadcast_rows(size * np.dtype(dtype).itemsize))
    offsets = range(0, size, _VALUES_PER_CHUNK)

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.asarray(partition_fn(batches), dtype).reshape(size)
        bucket = TaskContext.get().partitionId() % n_buckets
        chunks = [
            values[offset : offset + _VALUES_PER_CHUNK].tobytes() for offset in offsets
        ]
        yield pa.record_batch(
            {"lane": [bucket] * len(offsets), "start": offsets, "piece": chunks}
        )

    def sum_chunks(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        buffers = (chunk.as_buffer() for batch in batches for chunk in batch["piece"])
        total = sum(
            np.frombuffer(buffer, dtype).astype(float) for buffer in buffers
        ).astype(dtype)
        yield pa.record_batch(
            {"lane": [key[0]], "start": [key[1]], "piece": [total.tobytes()]}
        )

    partial_df = df.mapInArrow(emit_chunks, _CHUNK_SCHEMA)
    if tasks is None or tasks > n_buckets:
        partial_df = partial_df.groupBy("lane", "start").applyInArrow(
            sum_chunks, _CHUNK_SCHEMA
        )
    collected = partial_df.toArrow().sort_by("lane")
    sums = np.zeros(size, dtype)
    for offset, chunk in zip(collected["start"].to_numpy(), collected["piece"]):
        sums[offset : offset + _VALUES_PER_CHUNK] += np.frombuffer(
            chunk.as_buffer(), dtype
        )
    return sums
