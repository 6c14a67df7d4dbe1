"""Helpers for passing text columns to vectorized kernels in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, crc32, lit, make_valid_utf8
from pyspark.sql.types import DataType

from askcast.llm.kernels.ragged import slices_by_weight

# Kernels use tens of bytes of memory per byte of text, so Arrow batches are split into blocks.
BLOCK_BYTES = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PENDING_COUNTS = 700_000


def use_small_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 8 MB, unless a size is already configured.

    Spark defaults to 64 MB, and each task holds several copies of a batch outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "8m")


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def is_held_out(identifier: Column, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string is divisible by ``num_folds``; false for a null id."""
    return (crc32(identifier.cast("string").cast("binary")) % num_folds).eqNullSafe(0)


def _sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_primitive(column.type):
        return np.zeros(len(column), np.int64)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    return length_fn(column).fill_null(0).to_numpy().astype(np.int64)


def blocks(*columns: pa.Array, size: int = BLOCK_BYTES) -> Iterator[list[pa.Array]]:
    """Split columns by row into blocks of at most ``size`` bytes; a larger row gets its own block."""
    for row_slice in slices_by_weight(sum(map(_sizes, columns)), size):
        yield [column[row_slice] for column in columns]


def block_udf(
    kernel: Callable[..., pa.Array],
    return_type: DataType | str,
    size: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``kernel`` per block. Several can share one Python worker."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(*block) for block in blocks(*columns, size=size)]
        )

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, return_type)


def large_output_block_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, size: int = BLOCK_BYTES
) -> Callable[[Column], Column]:
    """Like ``block_udf``, but stream each block's result. Use for outputs as large as the input."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (kernel(*block) for block in blocks(batch, size=size))

    apply.__name__ = kernel.__name__
    return arrow_udf(apply, return_type)


def aggregate_counts(
    counts: Iterable[pa.Table], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Partially aggregate the counts ``n`` by ``keys`` within a task, using bounded memory."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    pending = []
    for table in counts:
        pending.append(table)
        if sum(map(len, pending)) > _PENDING_COUNTS:
            pending = [merge_counts(pending)]
            if len(pending[0]) > _PENDING_COUNTS / 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named arrays, for kernels that return multiple fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
