"""SentencePiece encoding and decoding of text columns with a byte-pair encoding (BPE) model.

Token ids match those of the ``sentencepiece`` library, without BOS/EOS tokens or sampling, but that
library is not required. No shuffle is needed: each task splits a batch of texts into words and
applies BPE merges to the distinct words in vectorised rounds.

Null and empty texts encode to an empty array, and null ids decode to an empty string. Texts are
never truncated. Ties between merges are broken leftmost first. These are column functions, so
duplicate rows, empty DataFrames and other columns pass through unchanged.
"""

import os
import re
from collections.abc import Sequence
from posixpath import join

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat_ws, sha2, size

from askcast.llm.kernels.merging import BpeMerger
from askcast.llm.kernels.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    Piece,
    read_pieces,
)
from askcast.llm.kernels.ragged import Ragged, lengths_to_offsets
from askcast.llm.kernels.words import (
    code_points,
    dictionary_encode_words,
    map_characters,
    find_runs,
)
from askcast.llm.support.texts import (
    large_output_block_udf,
    to_struct_array,
    sanitize_text,
)
from askcast.sources.folders import read_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"


def _piece_to_bytes(piece: Piece) -> bytes:
    """Return the bytes a piece decodes to. Byte pieces have the form ``<0x0A>``."""
    if piece.kind == BYTE:
        return bytes.fromhex(piece.text[3:5])
    return b"" if piece.kind == CONTROL else piece.text.encode()


def _decode_utf8_lossy(encoded: pa.BinaryArray) -> pa.StringArray:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return encoded.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in encoded.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


class PieceTokenizer:
    """A SentencePiece BPE tokenizer with byte fallback."""

    def __init__(self, pieces: Sequence[Piece]) -> None:
        self._merger = BpeMerger(pieces)
        self._surfaces = Ragged.of_bytes(
            pa.array([_piece_to_bytes(piece) for piece in pieces])
        )
        self._opens_word = np.array(
            [p.kind == NORMAL and p.text[0] == " " for p in pieces]
        )
        self._character_ids = {}
        self._byte_ids = np.zeros(256, np.int32)
        for piece_id, piece in enumerate(pieces):
            if piece.kind == BYTE:
                self._byte_ids[ord(_piece_to_bytes(piece))] = piece_id
            elif piece.kind == NORMAL and len(piece.text) == 1:
                self._character_ids[piece.text] = piece_id

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceTokenizer":
        """Load the model at ``path``, or the default model from the local ``$TOKENIZER_DIR``."""
        if path is None:
            path = join(
                "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"]), DEFAULT_MODEL
            )
        return cls(read_pieces(read_bytes(spark, path)))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of piece ids."""
        return large_output_block_udf(self.encode_block, "array<int>")(
            sanitize_text(text)
        )

    def decode(self, ids: Column) -> Column:
        """Decode each array of ids to text. An out-of-vocabulary id fails the job."""
        return large_output_block_udf(self.decode_block, "string")(
            ids.cast("array<int>")
        )

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode each text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def round_trip_block(texts: pa.Array) -> pa.Array:
            ids = self.encode_block(texts)
            return to_struct_array(ids=ids, decoded=self.decode_block(ids))

        return_type = "struct<ids: array<int>, decoded: string>"
        return large_output_block_udf(round_trip_block, return_type)(
            sanitize_text(text)
        )

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts, which must not contain nulls."""
        text_bytes = Ragged.of_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        non_empty = text_bytes.lengths > 0
        code_units = np.insert(
            text_bytes.values, text_bytes.offsets[:-1][non_empty], ord(" ")
        )
        starts, _ = find_runs(
            Ragged(code_units, lengths_to_offsets(text_bytes.lengths + non_empty)),
            code_units == ord(" "),
        )
        words, word_indices = dictionary_encode_words(
            Ragged(code_units, np.append(starts.values, len(code_units)))
        )
        return (
            starts.holding(word_indices)
            .expand(self._merger.merge(self._spell(words)))
            .to_lists()
        )

    def _spell(self, words: pa.Array) -> Ragged:
        """Map each character to its id, falling back to byte ids if it is out of vocabulary."""
        word_bytes = Ragged.of_bytes(words)
        ids = map_characters(
            code_points(words).values, lambda c: self._character_ids.get(c, -1)
        )
        is_lead_byte = word_bytes.values & 0xC0 != 0x80
        ids = ids[np.cumsum(is_lead_byte) - 1]
        symbols = np.where(ids < 0, self._byte_ids[word_bytes.values], ids)
        return word_bytes.holding(symbols).where(is_lead_byte | (ids < 0))

    def decode_block(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode an Arrow array of id lists."""
        flat_ids = id_lists.flatten()
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = Ragged(flat_ids.fill_null(0).to_numpy(), lengths_to_offsets(lengths))
        if ((ids.values < 0) | (ids.values >= len(self._surfaces))).any():
            raise ValueError(
                f"piece ids must lie between 0 and {len(self._surfaces) - 1}"
            )
        ids = ids.where(np.asarray(flat_ids.is_valid()))
        is_control = self._surfaces.lengths[ids.values] == 0
        # Characters cannot span a control piece: replace a continuation byte after one with invalid 0xFF.
        after_control = np.flatnonzero(np.roll(is_control, 1))
        after_control = after_control[
            np.isin(ids.values[after_control], self._byte_ids[0x80:0xC0])
        ]
        ids.values[after_control] = self._byte_ids[0xFF]
        ids = ids.where(~is_control)
        text_bytes = ids.expand(self._surfaces)
        has_prefix_space = ids.lengths > 0
        has_prefix_space[has_prefix_space] = self._opens_word[
            ids.values[ids.offsets[:-1][has_prefix_space]]
        ]
        code_units = np.delete(
            text_bytes.values, text_bytes.offsets[:-1][has_prefix_space]
        )
        return _decode_utf8_lossy(
            Ragged(
                code_units, lengths_to_offsets(text_bytes.lengths - has_prefix_space)
            ).to_binary()
        )


def round_trip_digests(round_trip: Column) -> list[Column]:
    """Return ``n_tokens`` and the SHA-256 digests of the comma-joined ids and the decoded text."""
    ids = round_trip["ids"]
    return [
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2(round_trip["decoded"], 256).alias("decoded_sha256"),
    ]
