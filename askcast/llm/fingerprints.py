"""Document fingerprints based on polynomial prefix hashes.

A single pass over a text builds its modular prefix sums. Any two spans can then be compared in
constant time, and binary search finds the longest common extension from any pair of positions.

A fingerprint stores enough hashes to repeat that search without the texts: the text length, the
full-text hash, and the prefix and suffix hashes at each checkpoint length in ``AFFIX_LENGTHS``.
Its size is logarithmic in the text length, and it identifies documents that are truncated,
extended or locally edited versions of each other.

Positions are zero-based, and positions and lengths are measured in code points. Null text is
treated as empty, texts are never truncated, and equal texts have equal fingerprints. These are
column functions, so they preserve duplicate rows, empty tables and other columns, with no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    greatest,
    least,
    length,
    lit,
    substring,
    unhex,
    when,
)

from askcast.functions.binding import bind
from askcast.llm.kernels.prefix_hashes import PrefixHashes, common_extensions
from askcast.llm.kernels.ragged import Ragged, lengths_to_offsets, mix64
from askcast.llm.kernels.words import code_points
from askcast.llm.support.texts import block_udf, to_struct_array, sanitize_text

# Checkpoint lengths, with at most three significant bits: 1, 2, ... 8, 10, 12, 14, 16, 20, ...
AFFIX_LENGTHS = tuple(
    sorted({mantissa << shift for mantissa in range(1, 8) for shift in range(29)})
)

# A fingerprint is a hex-encoded array of 32-bit cells: the header, then two cells per checkpoint.
_HEADER_CELLS = 3


def _fingerprints(texts: Ragged, hashes: PrefixHashes) -> pa.Array:
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    checkpoint_counts = np.searchsorted(AFFIX_LENGTHS, texts.lengths, "right")
    offsets = lengths_to_offsets(_HEADER_CELLS + 2 * checkpoint_counts)
    cells = np.empty(offsets[-1], ">u4")
    full_hashes = hashes.of_spans(starts, texts.lengths)
    for header_index, values in enumerate(
        (texts.lengths, full_hashes >> 32, full_hashes)
    ):
        cells[offsets[:-1] + header_index] = values

    rows = np.repeat(np.arange(len(texts)), checkpoint_counts)
    checkpoints = Ragged(rows, lengths_to_offsets(checkpoint_counts)).positions()
    lengths = np.array(AFFIX_LENGTHS)[checkpoints]
    for side, affix_starts in enumerate((starts[rows], ends[rows] - lengths)):
        cell_indices = offsets[rows] + _HEADER_CELLS + 2 * checkpoints + side
        cells[cell_indices] = mix64(hashes.of_spans(affix_starts, lengths))
    hex_digits = np.frombuffer(cells.tobytes().hex().encode(), np.uint8)
    return Ragged(hex_digits, 8 * offsets).to_binary().view(pa.string())


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of each text as a lowercase hex string."""

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        points = code_points(texts)
        return _fingerprints(points, PrefixHashes(points.values))

    return block_udf(fingerprint_block, "string", size=1 << 18)(sanitize_text(text))


def _common_affix_length(left: Column, right: Column, side: int) -> Column:
    """Return the longest checkpoint length at which two binary fingerprints match.

    ``side`` selects the prefix (0) or suffix (1) hashes.
    """

    def search_step(matched: Column, step: Column) -> Column:
        position = 4 * (_HEADER_CELLS + 2 * (matched + step - 1) + side) + 1
        cell = substring(left, position, 4)
        is_match = (length(cell) == 4) & (cell == substring(right, position, 4))
        return when(is_match, matched + step).otherwise(matched)

    steps = [1 << bit for bit in reversed(range(len(AFFIX_LENGTHS).bit_length()))]
    return lit([0, *AFFIX_LENGTHS])[aggregate(lit(steps), lit(0), search_step)]


def affix_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of the longer text covered by the common prefix and suffix.

    Takes two fingerprints. The result is 1 only for equal texts, and otherwise at least 80% of the
    true fraction, since lengths are rounded down to a checkpoint. Returns null if either is null.
    """

    def score_pair(pair: Column) -> Column:
        lengths = [
            conv(F.hex(substring(pair[i], 1, 4)), 16, 10).cast("bigint") for i in (0, 1)
        ]
        prefix, suffix = (
            _common_affix_length(pair[0], pair[1], side) for side in (0, 1)
        )
        shared_length = least(prefix.cast("bigint") + suffix, *lengths)
        is_equal = pair[0] == pair[1]
        return when(is_equal, 1.0).when(~is_equal, shared_length / greatest(*lengths))

    return bind(array(unhex(left), unhex(right)), score_pair)


def common_extension(
    left: Column | str, left_pos: Column, right: Column | str, right_pos: Column
) -> Column:
    """Count the consecutive matching code points ``before`` and ``after`` a position in each text.

    Both fields are null if either position is null or out of bounds. A position equal to the text
    length is valid.
    """

    def extend_block(*columns: pa.Array) -> pa.Array:
        texts = [code_points(column) for column in columns[::2]]
        positions = np.array(
            [column.fill_null(-1).to_numpy() for column in columns[1::2]]
        )
        lengths = np.array([text.lengths for text in texts])
        invalid = ((positions < 0) | (positions > lengths)).any(0)
        positions[:, invalid] = 0
        search_args = [
            x
            for t, p in zip(texts, positions)
            for x in (PrefixHashes(t.values), t.offsets[:-1] + p)
        ]
        before = common_extensions(*search_args, positions.min(0), backwards=True)
        after = common_extensions(*search_args, (lengths - positions).min(0))
        return to_struct_array(
            before=pa.array(before, mask=invalid), after=pa.array(after, mask=invalid)
        )

    extension_udf = block_udf(extend_block, "struct<before: bigint, after: bigint>")
    return extension_udf(
        sanitize_text(left),
        left_pos.cast("long"),
        sanitize_text(right),
        right_pos.cast("long"),
    )


def span_hashes(text: Column | str, spans: Column) -> Column:
    """Hash each span in an array of (start, length) structs. Out-of-bounds spans return null.

    Equal-length spans can be compared by hash, both within a text and across texts.
    """

    def hash_block(texts: pa.Array, span_lists: pa.ListArray) -> pa.Array:
        points = code_points(texts)
        counts = span_lists.value_lengths().fill_null(0).to_numpy()
        rows = np.repeat(np.arange(len(texts)), counts)
        starts, lengths = (
            field.fill_null(-1).to_numpy() for field in span_lists.flatten().flatten()
        )
        valid = (
            (starts >= 0) & (lengths >= 0) & (lengths <= points.lengths[rows] - starts)
        )
        starts = points.offsets[rows] + starts * valid
        lengths = lengths * valid
        hashes = PrefixHashes(points.values).of_spans(starts, lengths).view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), pa.array(hashes, mask=~valid)
        )

    spans = spans.cast("array<struct<start: bigint, length: bigint>>")
    return block_udf(hash_block, "array<bigint>")(sanitize_text(text), spans)
