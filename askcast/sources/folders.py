"""File system helpers for staging folders and marker files on the cluster's shared storage."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from posixpath import join
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

# Stack of root folders for the active ``whole_job`` contexts, keyed by thread ID.
_job_folders: dict[int, list[str]] = {}


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, to support any storage Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def reads_from(rows: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``rows`` is under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(rows.sparkSession, folder)
    prefix = join(fs.makeQualified(hadoop_path).toUri().getPath(), "")
    return any(
        unquote(urlsplit(file).path).startswith(prefix) for file in rows.inputFiles()
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy one file, leaving the source in place."""
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically write a marker file that records a job's progress."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, text.encode())
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    fs, hadoop_path = _get_fs_and_path(spark, path)
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(hadoop.Path(temp_path), hadoop_path, rename_options)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the text of a marker file, or an empty string if it does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else ""


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="askcast-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    *_, root = _job_folders.get(threading.get_ident()) or [_get_checkpoint_root(spark)]
    return join(root, f"askcast-{purpose}-{uuid.uuid4().hex}")


def _write_and_read(
    rows: DataFrame, folder: str, partition_by: tuple[str, ...]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back. Only ``whole_job`` cleans up the table.

    Unlike a cache, the table survives executor loss and supports column pruning on later reads.
    Use this when a lazily evaluated result still depends on the data; otherwise use ``staged``.
    """
    return _write_and_read(rows, new_folder(rows.sparkSession, "table"), ())


@dataclass
class Workspace:
    """A staging folder for one job's intermediate results; see ``workspace``."""

    root: str
    needed_by_others: bool = False

    def folder(self) -> str:
        """Return a unique path in the workspace."""
        return join(self.root, uuid.uuid4().hex)

    def table(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize ``rows`` as a table that is deleted with the workspace."""
        return _write_and_read(rows, self.folder(), partition_by)


@contextmanager
def workspace(spark: SparkSession, parent: str | None = None) -> Iterator[Workspace]:
    """Yield a temporary workspace under ``parent`` or on shared storage, and delete it on exit.

    Cleanup is skipped if ``needed_by_others`` is set when the context exits.
    """
    name = f"_stage-{uuid.uuid4().hex}"
    staging = Workspace(join(parent, name) if parent else new_folder(spark, "stage"))
    try:
        yield staging
    finally:
        if not staging.needed_by_others:
            fs, hadoop_path = _get_fs_and_path(spark, staging.root)
            fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the context exits."""
    with workspace(rows.sparkSession) as staging:
        yield _write_and_read(rows, staging.root, partition_by)


@contextmanager
def whole_job(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all temporary folders and tables created within this context."""
    folder_stack = _job_folders.setdefault(threading.get_ident(), [])
    with workspace(spark) as staging:
        folder_stack.append(staging.root)
        try:
            yield
        finally:
            folder_stack.pop()
