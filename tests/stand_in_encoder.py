"""A test stub for the user-supplied pretrained sentence encoder.

The stub is a small ONNX model that applies an embedding lookup followed by tanh and has the same
interface as a real export. The few protobuf fields in the model file are serialized directly, so
the tests do not depend on the ``onnx`` package.
"""

from posixpath import join

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from askcast.models.sentence_encoder import MODEL_FILE, TOKENIZER_FILE
from askcast.models.word_vectors import DIMENSIONS
from askcast.operators.relational import collect_if_small
from askcast.sources.folders import write_bytes

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            ]
    return b"".join(parts)


def _encode_value_info(name: str, element_type: int, *axes: str) -> bytes:
    shape = _encode_message(*((1, _encode_message((2, axis))) for axis in axes))
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, element_type), (2, shape))))),
    )


def _encode_onnx_model(embeddings: np.ndarray) -> bytes:
    weights = _encode_message(
        (1, embeddings.shape[0]),
        (1, embeddings.shape[1]),
        (2, _FLOAT),
        (8, "table"),
        (9, embeddings.tobytes()),
    )
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "table"), (1, "input_ids"), (2, "vectors"), (4, "Gather")
            ),
        ),
        (1, _encode_message((1, "vectors"), (2, "states"), (4, "Tanh"))),
        (2, "stand_in"),
        (5, weights),
        (11, _encode_value_info("input_ids", _INT64, "batch", "tokens")),
        (12, _encode_value_info("states", _FLOAT, "batch", "tokens", "values")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def write_encoder(spark: SparkSession, vectors_df: DataFrame, model_dir: str) -> None:
    """Write ``model.onnx`` and ``tokenizer.json`` for a small table of word vectors."""
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

    table = collect_if_small(vectors_df, row_bytes=4 * DIMENSIONS)
    if table is None:
        raise ValueError("too many word vectors for a stand-in encoder")
    table = table.sort_by("word")
    embeddings = np.stack(table["embedding"].to_numpy()).astype("<f4")
    vocabulary = {
        word: token_id
        for token_id, word in enumerate(["[UNK]", *table["word"].to_pylist()])
    }
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    write_bytes(spark, join(model_dir, TOKENIZER_FILE), tokenizer.to_str().encode())
    write_bytes(
        spark,
        join(model_dir, MODEL_FILE),
        _encode_onnx_model(np.pad(embeddings, ((1, 0), (0, 0)))),
    )
