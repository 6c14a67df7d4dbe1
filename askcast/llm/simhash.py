"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

Two fingerprints within Hamming distance ``radius`` match on at least one of any ``radius + 1``
disjoint bands of bits, so only fingerprints that share a band are compared. Buckets too large for
one task are split recursively on their remaining bits, without missing any pair. Each bucket emits
only enough edges to connect its near-duplicate pairs, and connected components are computed from
those edges.

Null or blank texts have fingerprint zero and are matched like any other. Texts are never truncated.
Each component keeps its smallest id (nulls last), and exactly one copy if that row is duplicated.
Empty input produces an empty result, and other columns may have any names.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from askcast.llm.kernels.bit_slices import spanning_edges
from askcast.llm.kernels.ragged import Ragged
from askcast.llm.kernels.words import (
    is_non_whitespace,
    lower_ascii,
    find_runs,
    append_spaces,
)
from askcast.llm.support.components import component_roots
from askcast.llm.support.joins import broadcast_if_small, join_groups
from askcast.llm.support.rows import select_kept_rows, keyed_rows, ticket
from askcast.llm.support.texts import block_udf, sanitize_text
from askcast.sources.folders import Workspace, materialize, workspace

SHINGLE_SEED = 42


def _shingle_hashes(texts: pa.Array, shingle_words: int) -> Ragged:
    text = lower_ascii(Ragged.of_bytes(texts))
    word_mask = is_non_whitespace(text.values)
    starts, ends = find_runs(text, word_mask)
    words = append_spaces(text.values[word_mask], ends - starts.values)

    word_indices = np.arange(len(words))
    text_ends = np.repeat(starts.offsets[1:], starts.lengths)
    is_shingle_start = (word_indices + shingle_words <= text_ends) | (
        starts.positions() == 0
    )
    shingle_starts = starts.holding(word_indices).where(is_shingle_start)
    shingle_ends = np.minimum(
        shingle_starts.values + shingle_words, text_ends[shingle_starts.values]
    )
    spans = map(
        slice,
        words.offsets[shingle_starts.values].data,
        (words.offsets[shingle_ends] - 1).data,
    )
    shingles = map(words.values.tobytes().__getitem__, spans)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    return shingle_starts.holding(np.fromiter(hashes, "<u8", len(shingle_ends)))


def _majority_bits(hashes: Ragged) -> np.ndarray:
    fingerprints = np.zeros(len(hashes), np.uint64)
    for byte_index, octets in enumerate(
        hashes.values.view(np.uint8).reshape(-1, 8).T.copy()
    ):
        for bit in range(8):
            has_majority = 2 * hashes.sums(octets >> bit & 1) > hashes.lengths
            fingerprints |= has_majority.astype(np.uint64) << (8 * byte_index + bit)
    return fingerprints.view(np.int64)


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half the XXH64 hashes of the word shingles.

    Words are split on ASCII whitespace, with A to Z lowercased. Every occurrence of a shingle
    counts, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """

    def simhash_block(texts: pa.Array) -> pa.Array:
        return pa.array(_majority_bits(_shingle_hashes(texts, shingle_words)))

    return block_udf(simhash_block, "bigint")(sanitize_text(text))


def _split_buckets(members: DataFrame, num_bands: int, band_bits: int) -> DataFrame:
    """Assign each member to one sub-bucket per band of its ``free`` bits, removing that band."""

    def build_sub_bucket(band: int) -> Column:
        offset = band * band_bits
        shifted = shiftrightunsigned("free", offset)
        high_bits = shiftrightunsigned(shifted, band_bits)
        band_value = shifted.bitwiseAND((1 << band_bits) - 1)
        remaining_bits = shiftleft(high_bits, offset).bitwiseOR(
            col("free").bitwiseAND((1 << offset) - 1)
        )
        bucket = xxhash64("bucket", lit(band), band_value)
        return struct(bucket.alias("bucket"), remaining_bits.alias("free"))

    return members.select(
        "fingerprint", inline(array(*map(build_sub_bucket, range(num_bands))))
    )


def _candidate_buckets(
    fingerprints: DataFrame, radius: int, bucket_rows: int, work: Workspace
) -> DataFrame:
    """Build buckets of at most about ``bucket_rows`` rows so every near-duplicate pair shares one."""
    members = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "fingerprint AS free"
    )
    free_bits, final_buckets = 64, []
    # A bucket with few free bits cannot contain many distinct fingerprints.
    while 2**free_bits > bucket_rows and (
        band_bits := min(32, free_bits // (radius + 1))
    ):
        members = _split_buckets(members, radius + 1, band_bits)
        free_bits = free_bits - band_bits
        sizes = members.groupBy("bucket").count()
        oversized = work.table(sizes.where(col("count") > bucket_rows).select("bucket"))
        if oversized.isEmpty():
            break
        oversized = broadcast_if_small(oversized)
        final_buckets.append(members.join(oversized, "bucket", "left_anti"))
        members = work.table(members.join(oversized, "bucket", "left_semi"))
    return reduce(DataFrame.unionByName, final_buckets, members).select(
        "bucket", "fingerprint"
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, bucket_rows: int, work: Workspace
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connectivity as all pairs within ``radius``.

    ``fingerprints`` must be materialized and have one row per ``fingerprint``.
    """

    def find_edges(buckets: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        offsets = np.append(np.unique(buckets, return_index=True)[1], len(buckets))
        src, dst = spanning_edges(Ragged(values, offsets), radius)
        return pa.record_batch({"one": src, "other": dst})

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                (buffer, [column.to_numpy() for column in batch.columns])
            )
            last_bucket_start = np.searchsorted(buffer[0], buffer[0, -1])
            yield find_edges(*buffer[:, :last_bucket_start])
            buffer = buffer[:, last_bucket_start:]
        yield find_edges(*buffer)

    members = _candidate_buckets(fingerprints, radius, bucket_rows, work)
    members = members.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return members.mapInArrow(find_partition_edges, "one bigint, other bigint")


def mark_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 3,
    bucket_rows: int = 2048,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id``, ``kept`` and ``ticket``.

    A component contains the documents transitively connected by fingerprints within Hamming
    distance ``radius``, and is identified by its smallest id. ``bucket_rows`` affects performance
    only, not the result.
    """
    if not 0 <= radius < 16 or shingle_words < 1:
        raise ValueError(
            "the radius must lie between 0 and 15, and a shingle needs a word"
        )
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    with workspace(docs.sparkSession) as work:
        doc_fingerprints = work.table(docs.select(ticket(docs, id_column), fingerprint))
        aggregates = F.min("ticket").alias("first"), count("*").alias("rows")
        distinct = work.table(doc_fingerprints.groupBy("fingerprint").agg(*aggregates))
        roots = component_roots(
            link_fingerprints(distinct, radius, bucket_rows, work), work
        )

        with_roots = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        with_roots = work.table(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        aggregates = F.min("first").alias("keeper"), count("*").alias("fingerprints")
        components = work.table(with_roots.groupBy("root").agg(*aggregates))
        assignments = work.table(
            join_groups(with_roots.drop("first"), components, "root", "fingerprints")
        )
        return materialize(
            join_groups(doc_fingerprints, assignments, "fingerprint", "rows").select(
                col("ticket.id").alias("doc_id"),
                lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                col("keeper.id").alias("component_id"),
                (col("ticket") == col("keeper")).alias("kept"),
                "ticket",
            )
        )


def drop_near_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Drop near-duplicates, keeping one full row per ``mark_near_duplicates`` component."""
    marked = mark_near_duplicates(docs, id_column, text_column, **options)
    return select_kept_rows(keyed_rows(docs, id_column), marked, col("kept")).select(
        "row.*"
    )
