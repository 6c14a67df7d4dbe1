"""Run a user-supplied pretrained sentence encoder on the executors.

The model directory contains ``model.onnx`` and ``tokenizer.json``, the standard export format. The
model takes ``input_ids`` and optionally ``attention_mask`` and ``token_type_ids``. Its first output
holds one vector per sequence or one per token. Executors need ``onnxruntime`` and ``tokenizers``.
"""

import uuid
from collections.abc import Iterator
from itertools import batched, groupby
from posixpath import join
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from askcast.functions.text import null_to_empty
from askcast.models.word_vectors import DIMENSIONS, to_lists
from askcast.sources.folders import copy_file, new_folder, read_marker, write_marker

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"

_WINDOWS_PER_CALL = 32


class SentenceEncoder:
    """Embeds full texts, splitting long ones into windows and taking the length-weighted mean."""

    kind = "sentence_encoder"

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        dimensions: int = DIMENSIONS,
        window: int = 256,
    ) -> None:
        self.spark = spark
        self.dimensions = dimensions
        self.window = window
        # Executors fetch the files once from shared storage. SparkFiles identifies files by name
        # only, so each encoder's copies get a unique prefix to avoid collisions.
        shared_dir = new_folder(spark, "encoder")
        prefix = uuid.uuid4().hex
        self._names = {
            file: f"{prefix}-{file}" for file in (MODEL_FILE, TOKENIZER_FILE)
        }
        self._copies = {
            file: join(shared_dir, name) for file, name in self._names.items()
        }
        for file, shared_path in self._copies.items():
            copy_file(spark, join(model_dir, file), shared_path)
            spark.sparkContext.addFile(shared_path)

    def encode(self, df: DataFrame, text: Column | str = "question") -> DataFrame:
        """Add an ``encoded`` struct: the ``tokens`` count and ``embedding`` (zeros if empty)."""
        file_names = self._names
        dimensions = self.dimensions
        window = self.window

        @arrow_udf("tokens bigint, embedding array<float>")
        def embed_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            session, tokenizer = _load_session_and_tokenizer(file_names, window)
            for texts in batches:
                yield _encode(session, tokenizer, texts.to_pylist(), dimensions)

        return df.withColumn("encoded", embed_texts(null_to_empty(text)))

    def save(self, path: str) -> None:
        """Save the encoder under the model directory ``path``."""
        for file, shared_path in self._copies.items():
            copy_file(self.spark, shared_path, join(path, self.kind, file))
        write_marker(
            self.spark,
            join(path, self.kind, "sizes"),
            f"{self.dimensions} {self.window}",
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the encoder saved at ``path``."""
        model_dir = join(path, cls.kind)
        return cls(
            spark,
            model_dir,
            *map(int, read_marker(spark, join(model_dir, "sizes")).split()),
        )


def _load_session_and_tokenizer(file_names: dict[str, str], window: int):
    import onnxruntime
    import tokenizers

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        SparkFiles.get(file_names[MODEL_FILE]), options
    )
    tokenizer = tokenizers.Tokenizer.from_file(
        SparkFiles.get(file_names[TOKENIZER_FILE])
    )
    tokenizer.no_padding()
    # Truncated tokens are not lost: the tokenizer returns them as ``overflowing`` windows.
    tokenizer.enable_truncation(window)
    return session, tokenizer


def _encode(session, tokenizer, texts: list[str], dimensions: int) -> pa.StructArray:
    """Compute one embedding per text, batching windows of equal length to avoid padding."""
    windows = []
    for row, text in enumerate(texts):
        first = tokenizer.encode(text)
        windows += [
            (row, np.array(part.ids))
            for part in (first, *first.overflowing)
            if len(part)
        ]
    windows.sort(key=lambda entry: len(entry[1]))

    sums = np.zeros((len(texts), dimensions))
    lengths = np.zeros(len(texts), np.int64)
    for length, group in groupby(windows, key=lambda entry: len(entry[1])):
        for batch in batched(group, _WINDOWS_PER_CALL):
            vectors = _run_inference(session, np.stack([ids for _, ids in batch]))
            if vectors.shape[1] != dimensions:
                raise ValueError(
                    f"the encoder gives {vectors.shape[1]} values, not {dimensions}"
                )
            for (row, _), vector in zip(batch, vectors):
                sums[row] += length * vector
                lengths[row] += length
    means = to_lists(sums / np.maximum(lengths, 1)[:, None])
    return pa.StructArray.from_arrays([lengths, means], ["tokens", "embedding"])


def _run_inference(session, input_ids: np.ndarray) -> np.ndarray:
    inputs = {
        "input_ids": input_ids,
        "attention_mask": np.ones_like(input_ids),
        "token_type_ids": np.zeros_like(input_ids),
    }
    vectors = session.run(
        None, {node.name: inputs[node.name] for node in session.get_inputs()}
    )[0]
    return vectors.mean(axis=1) if vectors.ndim == 3 else vectors
