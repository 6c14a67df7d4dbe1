"""Write WARC archives, make them splittable, and read them in parallel.

An archive gzipped as a single stream can only be read sequentially by one task.
``normalise_archives`` decompresses it once, writes each record as a separate gzip member, and
stores the member offsets in a sidecar index. ``read_records`` then reads any subset of the index,
scaling the number of tasks to the data size.

Tasks open files directly, so folders must be on storage that PyArrow can access from every
executor. Files are renamed to their final path only once complete, so task retries are safe.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from posixpath import basename, dirname, join
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from askcast.llm.kernels.warc_format import (
    RECORD_END,
    parse_header_fields,
    build_page_record,
    read_block,
    read_header,
    read_record,
)
from askcast.llm.support.joins import broadcast_if_small, join_groups
from askcast.llm.support.texts import BLOCK_BYTES, sanitize_text
from askcast.sources.folders import Workspace, make_folder, materialize, workspace

INDEX_SUFFIX = ".index.jsonl"
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 1 << 20
_BYTES_PER_READER = 32 << 20
_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
_WRITE_RESULT_SCHEMA = pa.schema({"path": "string", "records": "int64"})
_NORMALISE_RESULT_SCHEMA = pa.schema(
    {"source": "string", "path": "string", "records": "int64", "error": "string"}
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "url": "string",
        "page_id": "int64",
        "refers_to": "int64",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "payload": "binary",
    }
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"(?!file:)\w+://", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", path)


@contextmanager
def _atomic_write(path: str) -> Iterator[BinaryIO]:
    filesystem, fs_path = _resolve_filesystem(path)
    temp_path = join(dirname(fs_path), f".draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        yield file
    filesystem.move(temp_path, fs_path)


def _open_input(path: str) -> BinaryIO:
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), _BUFFER_BYTES)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _with_originals(
    pages: DataFrame, min_revisit_bytes: int, staging: Workspace
) -> DataFrame:
    """Return each page with its payload and the ``original`` page it duplicates, if any."""
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("bigint"), sanitize_text("url").alias("url"), payload
    )
    # SHA-1 collisions can be crafted, so compare payloads by SHA-256.
    pages = pages.withColumn("content", unhex(sha2("payload", 256)))
    join_key = struct("page_id", "content").alias("key")

    candidates = staging.table(
        pages.where(length("payload") >= min_revisit_bytes).drop("payload")
    )
    original = F.max(struct("page_id", "url")).alias("original")
    duplicate_groups = (
        candidates.groupBy("content")
        .agg(original, count("*").alias("pages"))
        .where("pages > 1")
    )
    duplicates = join_groups(
        candidates.drop("url").distinct(),
        staging.table(duplicate_groups),
        "content",
        "pages",
    )
    duplicates = duplicates.where("NOT page_id <=> original.page_id")
    revisits = staging.table(duplicates.select(join_key, "original"))
    max_url_bytes = revisits.agg(F.max(octet_length("original.url"))).first()[0] or 0
    revisits = broadcast_if_small(revisits, 192 + max_url_bytes)
    return (
        pages.select(join_key, "page_id", "url", "payload")
        .join(revisits, "key", "left")
        .drop("key")
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    compression_level: int = 1,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to single-stream gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisits of it. An archive is closed once it
    reaches ``archive_bytes`` uncompressed. Returns each archive's ``path`` and number of
    ``records``; any unlisted file was left by a failed task.

    Every row produces a record, regardless of size. Null html becomes an empty payload, a null or
    empty url becomes ``about:blank``, and a null id sorts lowest. Rows with the same id and payload
    get the same record type. Other columns are ignored, and empty input produces no archives.
    """
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_page_record(**page, date=warc_date) for page in _iter_rows(batches)
        )
        for first_record in records:
            path = join(output_dir, f"pages-{uuid.uuid4().hex}.warc.gz")
            with _atomic_write(path) as file, gzip.GzipFile(
                "", "wb", compression_level, file, mtime=0
            ) as stream:
                bytes_written = 0
                for record_count, record in enumerate(
                    chain([first_record], records), 1
                ):
                    if (
                        bytes_written := bytes_written + stream.write(record)
                    ) >= archive_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"path": path, "records": record_count}], _WRITE_RESULT_SCHEMA
            )

    make_folder(pages.sparkSession, output_dir)
    with workspace(pages.sparkSession) as staging:
        annotated_pages = _with_originals(pages, min_revisit_bytes, staging)
        return materialize(
            annotated_pages.mapInArrow(
                write_partition, from_arrow_schema(_WRITE_RESULT_SCHEMA)
            )
        )


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and a gzip member for each record of a decompressed archive."""
    while header := read_header(stream):
        fields = parse_header_fields(header)
        compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
        chunks = chain([header], read_block(stream, fields), [RECORD_END])
        yield fields, b"".join([*map(compressor.compress, chunks), compressor.flush()])


def _normalise_archive(source: str, output_dir: str, compression_level: int) -> dict:
    stem = basename(source).removesuffix(".gz").removesuffix(".warc").lstrip("._")
    filename = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    path = join(output_dir, filename)
    record_count, offset, error = 0, 0, None
    with _open_input(source) as raw, _atomic_write(
        path + INDEX_SUFFIX
    ) as index, _atomic_write(path) as archive:
        stream = gzip.open(raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        try:
            for fields, member in _iter_gzip_members(stream, compression_level):
                entry = {
                    "archive": filename,
                    "offset": offset,
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count, offset = record_count + 1, offset + len(member)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
            error = str(exc)
    return {"source": source, "path": path, "records": record_count, "error": error}


def normalise_archives(
    archives: DataFrame,
    output_dir: str,
    compression_level: int = 4,
    salvage: bool = False,
) -> DataFrame:
    """Rewrite the archives listed in column ``path`` to ``output_dir``, one gzip member per record.

    Sources may be single-stream gzip, multi-stream gzip or uncompressed. Each is streamed through
    one task, which buffers one compressed record at a time and preserves record bytes and order.
    Null and duplicate paths are skipped, and a rerun overwrites its previous output.

    Returns each ``source`` with its new ``path``, its number of ``records`` and any ``error``. A
    corrupt source raises ``ValueError``; ``salvage`` instead keeps the records before the corruption.
    """

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            result = _normalise_archive(row["path"], output_dir, compression_level)
            yield pa.RecordBatch.from_pylist([result], _NORMALISE_RESULT_SCHEMA)

    make_folder(archives.sparkSession, output_dir)
    sources = archives.select("path").dropna().distinct()
    sources = sources.repartition(max(1, sources.count()))
    report = materialize(
        sources.mapInArrow(
            normalise_partition, from_arrow_schema(_NORMALISE_RESULT_SCHEMA)
        )
    )
    if not salvage and (failure := report.where("error IS NOT NULL").first()):
        raise ValueError(f"{failure.source} is damaged: {failure.error}")
    return report


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a normalised folder's index: ``archive``, ``offset``, ``length``, id, type and url."""
    index = spark.read.json(
        archive_dir, _INDEX_SCHEMA, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return index.withColumn("archive", concat(lit(join(archive_dir, "")), "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records listed in ``index``. Filter the index first to read a subset.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit's ``payload`` is
    null, and ``refers_to`` identifies the page whose response record contains it.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path, entries in groupby(_iter_rows(batches), itemgetter("archive")):
            with _open_input(path) as archive:
                for entry in entries:
                    archive.seek(entry["offset"])
                    record = zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                    records.append(read_record(io.BytesIO(record)))
                    if (buffered_bytes := buffered_bytes + len(record)) >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    compressed_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        compressed_bytes // _BYTES_PER_READER,
    )
    entries = index.select("archive", "offset", "length")
    entries = entries.repartition(
        num_partitions, "archive", floor(col("offset") / _BUFFER_BYTES)
    )
    entries = entries.sortWithinPartitions("archive", "offset")
    return entries.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
