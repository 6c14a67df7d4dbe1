"""A text encoder that mean-pools the vectors of in-vocabulary words."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from posixpath import join
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    sha2,
    size,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from askcast.functions.text import look_up_words, lower_case_words, normalized
from askcast.models.classifier import StreamingNotSupportedError
from askcast.operators.relational import collect_if_small, max_broadcast_rows
from askcast.sources.outputs import overwrite_output
from askcast.sources.tables import WORD_VECTORS

# Default embedding size.
DIMENSIONS = 512

ENCODED_SCHEMA = "known_words int, embedding array<float>"


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column of ``array<float>``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float32, copy=False).ravel()
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def count_known_words(
    texts: pa.Array, get_word_id: Callable[[str], int | None]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the in-vocabulary words in each normalised text.

    Return CSR-style arrays: word IDs (ascending within each text), their counts, and the offsets
    that delimit each text's entries.
    """
    word_ids = look_up_words(texts, get_word_id, pa.int64())
    packed_keys = (
        word_ids.value_parent_indices().to_numpy() << 32 | word_ids.flatten().to_numpy()
    )
    unique_keys, counts = np.unique(packed_keys, return_counts=True)
    offsets = unique_keys.searchsorted(np.arange(len(texts) + 1) << 32)
    return unique_keys & 0xFFFFFFFF, counts.astype(np.float32), offsets


def mean_vectors(
    texts: pa.Array, get_word_id: Callable[[str], int | None], matrix: np.ndarray
) -> pa.StructArray:
    """Return each text's ``known_words`` count and its ``embedding``, mean-pooled from ``matrix``.

    Each text is summed separately, so its result is bitwise independent of the rest of the batch.
    """
    word_ids, counts, offsets = count_known_words(texts, get_word_id)
    n_known = np.diff(np.append(0, counts.cumsum(dtype=float))[offsets]).astype(
        np.int32
    )
    means = np.empty((len(texts), matrix.shape[1]), np.float32)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        means[row] = counts[start:end] @ matrix.take(word_ids[start:end], axis=0)
    means /= np.maximum(n_known, 1)[:, None]
    return pa.StructArray.from_arrays(
        [n_known, to_lists(means)], ["known_words", "embedding"]
    )


def _make_mean_pooling_udf(
    spark: SparkSession, vectors: pa.Table, dimensions: int
) -> Callable[[Column], Column]:
    """Broadcast a small table of word vectors and return a UDF that mean-pools them per text."""
    # Sort by word to fix the summation order, so results are bitwise independent of row order.
    vectors = vectors.drop_null().sort_by("word")
    word_to_id = {
        word: word_id for word_id, word in enumerate(vectors["word"].to_pylist())
    }
    matrix = (
        to_matrix(vectors["embedding"]) if word_to_id else np.zeros((0, dimensions))
    )
    broadcast_vectors = spark.sparkContext.broadcast((word_to_id.get, matrix))

    @arrow_udf(ENCODED_SCHEMA)
    def mean_pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield mean_vectors(texts, *broadcast_vectors.value)

    return mean_pool


def _make_oov_words_udf(
    spark: SparkSession, words: pa.ChunkedArray
) -> Callable[[Column], Column]:
    """Broadcast a small vocabulary and return a UDF that lists a text's out-of-vocabulary words."""
    broadcast_vocabulary = spark.sparkContext.broadcast(frozenset(words.to_pylist()))

    @arrow_udf("array<string>")
    def extract_oov_words(texts: pa.Array) -> pa.Array:
        vocabulary = broadcast_vocabulary.value
        return look_up_words(
            texts, lambda word: None if word in vocabulary else word, pa.string()
        )

    return extract_oov_words


class WordVectorEncoder:
    """Embeds texts using a lookup table of lower-case ``word`` and ``embedding``.

    A small table is broadcast, so texts are embedded without a shuffle. For a larger table, only
    the most frequent words in the texts are broadcast. The rest are joined, which is cheap and
    avoids skew because each of them is rare. Streams must then be embedded per micro-batch.
    """

    kind = "word_vectors"

    def __init__(self, vectors: DataFrame) -> None:
        (self.dimensions,) = vectors.select(size("embedding")).first() or (DIMENSIONS,)
        self.vectors, self._pool, self._row_bytes = (
            vectors,
            None,
            4 * self.dimensions + 64,
        )
        collected = collect_if_small(vectors, self._row_bytes)
        if collected is not None:
            self._pool = _make_mean_pooling_udf(
                vectors.sparkSession, collected, self.dimensions
            )

    def encode(self, df: DataFrame, text: Column | str = "question") -> DataFrame:
        """Add an ``encoded`` struct: ``known_words`` and the mean ``embedding`` (zeros if none)."""
        if self._pool is not None:
            return df.withColumn("encoded", self._pool(normalized(text)))
        if df.isStreaming:
            raise StreamingNotSupportedError(
                "with this many word vectors, embed a stream batch by batch"
            )
        return self._encode_with_join(df, text)

    def _encode_with_join(self, df: DataFrame, text: Column | str) -> DataFrame:
        """Encode texts, summing vectors once per distinct rare-word list and joining by hash."""
        spark = df.sparkSession
        common_vectors = self._commonest(df, text)
        rare_words = _make_oov_words_udf(spark, common_vectors["word"])(
            normalized(text)
        )
        # Heavily duplicated texts have only common words; key them by partition ID to avoid skew.
        digest = when(size("_rare") > 0, sha2(array_join("_rare", " "), 256))
        join_key = coalesce(digest, spark_partition_id().cast("string"))
        keyed_df = df.withColumn("_rare", rare_words).withColumn("_key", join_key)
        embedding_sum = vector_to_array(Summarizer.sum(array_to_vector("embedding")))
        rare_df = (
            keyed_df.select("_key", "_rare")
            .distinct()
            .select("_key", explode("_rare").alias("word"))
            .join(self.vectors, "word")
            .groupBy("_key")
            .agg(count("*").alias("_rare_words"), embedding_sum.alias("_rare_sum"))
        )
        pooled = _make_mean_pooling_udf(spark, common_vectors, self.dimensions)(
            normalized(text)
        )
        joined_df = (
            keyed_df.drop("_rare")
            .join(rare_df, "_key", "left")
            .withColumn("_common", pooled)
        )

        n_common = col("_common.known_words")
        common_mean = col("_common.embedding")
        n_known = (n_common + coalesce("_rare_words", lit(0))).cast("int")
        mean = zip_with(
            common_mean, "_rare_sum", lambda c, r: (c * n_common + r) / n_known
        )
        embedding = coalesce(mean.cast("array<float>"), common_mean)
        encoded = struct(n_known.alias("known_words"), embedding.alias("embedding"))
        return joined_df.select(*df.columns, encoded.alias("encoded"))

    def _commonest(self, df: DataFrame, text: Column | str) -> pa.Table:
        """Collect the most frequent words, up to the broadcast limit, with their vectors if any."""
        tokens_df = df.select(explode(lower_case_words(text)).alias("word"))
        word_counts_df = (
            tokens_df.where(octet_length("word") <= 64).groupBy("word").count()
        )
        sorted_df = word_counts_df.orderBy(desc("count"), "word")
        top_df = sorted_df.limit(max_broadcast_rows(self._row_bytes))
        words_df = df.sparkSession.createDataFrame(
            top_df.select("word").toArrow(), "word string"
        )
        matched_df = self.vectors.join(broadcast(words_df), "word", "left_semi")
        return words_df.join(matched_df, "word", "left").toArrow()

    def save(self, path: str) -> None:
        """Save the vectors under the model directory ``path``."""
        overwrite_output(self.vectors, path, self.kind)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the encoder saved at ``path``."""
        return cls(WORD_VECTORS.read(spark, join(path, cls.kind)))
