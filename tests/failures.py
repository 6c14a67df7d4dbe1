"""Fault injection helpers that simulate job crashes and task failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function to raise instead of running its ``call``-th call, and expect the block to fail."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task failed by the test")

    return df.mapInArrow(yield_then_fail, df.schema)
