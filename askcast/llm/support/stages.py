"""Run a pipeline of named stages, checkpointing each output as Parquet for the next stage."""

import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, xxhash64

from askcast.sources.folders import read_marker, whole_job, workspace, write_marker

Stages = Sequence[tuple[str, Callable[[DataFrame], DataFrame]]]

_log = logging.getLogger(__name__)


@contextmanager
def chained(docs: DataFrame, stages: Stages) -> Iterator[DataFrame]:
    """Run the stages and yield the final output, which is valid until the ``with`` block exits.

    Each checkpoint is deleted as soon as the next is written, so at most two exist at any time.
    """
    spark = docs.sparkSession
    with ExitStack() as stack:
        for name, stage in stages:
            with stack.pop_all():
                work = stack.enter_context(workspace(spark))
                with whole_job(spark):
                    docs = work.table(stage(docs))
            _log.info("finished %s", name)
        yield docs


def run_resumable_stages(
    docs: DataFrame, stages: Stages, checkpoint_dir: str
) -> DataFrame:
    """Run the stages and return the final output, skipping stages completed by an earlier run.

    All outputs are retained in ``checkpoint_dir``. Each attempt writes a new table, which is
    recorded in a marker file only once it is complete. The directory must be used for a single
    input and list of stages; see ``files_version``.
    """
    spark = docs.sparkSession
    for name, stage in stages:
        marker_path = join(checkpoint_dir, f"{name}.finished")
        if table_name := read_marker(spark, marker_path):
            _log.info("skipping %s, which an earlier run finished", name)
        else:
            table_name = f"{name}-{uuid.uuid4().hex}"
            with whole_job(spark):
                stage(docs).write.parquet(join(checkpoint_dir, table_name))
            write_marker(spark, marker_path, table_name)
            _log.info("finished %s", name)
        docs = spark.read.parquet(join(checkpoint_dir, table_name))
    return docs


def files_version(scan: DataFrame) -> str:
    """Return a table fingerprint that changes when a non-empty file is added, rewritten or removed."""
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hashes = scan.select(xxhash64(*metadata_columns).alias("file")).distinct()
    (digest,) = file_hashes.agg(bit_xor("file")).first()
    return f"{(digest or 0) % 2**64:016x}"
