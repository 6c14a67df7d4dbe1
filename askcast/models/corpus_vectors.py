"""Word vectors learned from a corpus, for users without a pretrained encoder.

Uses latent semantic analysis (Deerwester et al., 1990): words are embedded along the top singular
vectors of the corpus's TF-IDF matrix. These are computed by randomised subspace iteration
(Halko, Martinsson and Tropp, 2011), which takes a small, fixed number of passes over the corpus.

With feature hashing (Weinberger et al., 2009), the matrix has a column per bucket, not per word.
Every word contributes regardless of vocabulary size, while each task's partial sum has a fixed size.
"""

import zlib
from collections.abc import Iterator
from posixpath import join
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode

from askcast.functions.text import normalized
from askcast.models.task_sums import sum_over_tasks
from askcast.models.word_vectors import (
    DIMENSIONS,
    ENCODED_SCHEMA,
    count_known_words,
    mean_vectors,
    to_lists,
    to_matrix,
)
from askcast.operators.features import dense_blocks
from askcast.operators.relational import max_broadcast_rows
from askcast.settings import MIN_DOC_FREQ, SEED
from askcast.sources.folders import staged
from askcast.sources.outputs import overwrite_output

WORD_BUCKETS = 1 << 14

_VECTORS_SCHEMA = "bucket bigint, embedding array<float>"


def word_bucket(word: str) -> int:
    """Return the hash bucket of a lower-case word."""
    return zlib.crc32(word.encode()) % WORD_BUCKETS


class HashedVectorEncoder:
    """Embeds text by mean-pooling its words' bucket vectors. Shuffle-free and supports streaming.

    Row ``i`` of ``vectors`` corresponds to ``buckets[i]``. A word is out of vocabulary only if no
    training word hashed to its bucket.
    """

    kind = "hashed_vectors"

    def __init__(
        self, spark: SparkSession, buckets: np.ndarray, vectors: np.ndarray
    ) -> None:
        self.spark = spark
        self.buckets = buckets
        self.vectors = vectors
        self.dimensions = vectors.shape[1]
        bucket_to_row = {bucket: row for row, bucket in enumerate(buckets.tolist())}
        self._shared = spark.sparkContext.broadcast((bucket_to_row, vectors))

    def encode(self, df: DataFrame, text: Column | str = "question") -> DataFrame:
        """Add an ``encoded`` struct of ``known_words`` and their mean ``embedding`` (zeros if none)."""
        broadcast_lookup = self._shared

        @arrow_udf(ENCODED_SCHEMA)
        def mean_pool(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            bucket_to_row, vectors = broadcast_lookup.value
            for texts in batches:
                yield mean_vectors(
                    texts, lambda word: bucket_to_row.get(word_bucket(word)), vectors
                )

        return df.withColumn("encoded", mean_pool(normalized(text)))

    def save(self, path: str) -> None:
        """Save the vectors in the model folder, prepending a zero vector to record their dimension."""
        vectors = np.pad(self.vectors, ((1, 0), (0, 0)))
        table = pa.table(
            {"bucket": np.append(-1, self.buckets), "embedding": to_lists(vectors)}
        )
        overwrite_output(
            self.spark.createDataFrame(table, _VECTORS_SCHEMA), path, self.kind
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written to ``path`` by ``save``."""
        table = (
            spark.read.schema(_VECTORS_SCHEMA)
            .parquet(join(path, cls.kind))
            .toArrow()
            .sort_by("bucket")
        )
        return cls(
            spark, table["bucket"].to_numpy()[1:], to_matrix(table["embedding"])[1:]
        )


def learn_word_vectors(
    df: DataFrame,
    text: Column | str = "question",
    dimensions: int = DIMENSIONS,
    passes: int = 2,
    seed: int = SEED,
) -> HashedVectorEncoder:
    """Fit an encoder with a vector for every word in the corpus.

    The mean of a text's word vectors gives its direction in the latent space, with stronger
    components weighted more heavily. Vectors are scaled to a mean L2 norm of 1.
    """
    if dimensions > max_broadcast_rows(4 * WORD_BUCKETS):
        raise ValueError(
            "vectors of so many dimensions are too large to share with the tasks"
        )
    with staged(
        df.select(_bucket_counts(text).alias("words")).select("words.*")
    ) as counts_df:
        buckets, idf = _weights(counts_df)
        vectors = np.zeros((len(buckets), dimensions), np.float32)
        if len(buckets):
            basis = np.random.default_rng(seed % 2**64).standard_normal(
                vectors.shape, np.float32
            )
            for _ in range(passes):
                basis, singular_values = _thin_svd(
                    _multiply_by_covariance(counts_df, buckets, idf, basis)
                )
            vectors = basis * idf[:, None] * np.sqrt(singular_values)
            vectors /= np.linalg.norm(vectors, axis=1).mean()
    return HashedVectorEncoder(df.sparkSession, buckets, vectors)


def _bucket_counts(text: Column | str) -> Column:
    @arrow_udf("buckets array<int>, counts array<float>")
    def bucket_counts(texts: pa.Array) -> pa.Array:
        buckets, counts, offsets = count_known_words(texts, word_bucket)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, v)
            for v in (buckets.astype(np.int32), counts)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["buckets", "counts"])

    return bucket_counts(normalized(text))


def _weights(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty buckets in ascending order, with their smoothed IDF weights.

    Buckets with a very low document frequency are mostly noise, so they are down-weighted.
    """
    doc_freq_df = (
        counts_df.select(explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    buckets, doc_freq = (
        c.to_numpy() for c in doc_freq_df.toArrow().sort_by("bucket").columns
    )
    idf = np.log1p(counts_df.count() / doc_freq) * np.minimum(
        doc_freq / MIN_DOC_FREQ, 1
    )
    return buckets, idf.astype(np.float32)


def _multiply_by_covariance(
    counts_df: DataFrame, buckets: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``X.T @ X @ basis``, where each row of ``X`` is a text's L2-normalised TF-IDF vector."""
    broadcast_basis = counts_df.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            for active_buckets, counts in dense_blocks(
                batch["buckets"], batch["counts"]
            ):
                row_indices = buckets.searchsorted(active_buckets)
                x = counts * idf[row_indices]
                x /= np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)
                product[row_indices] += x.T @ (x @ broadcast_basis.value[row_indices])
        return product

    try:
        return sum_over_tasks(
            counts_df, multiply_partition, basis.size, np.float32
        ).reshape(basis.shape)
    finally:
        broadcast_basis.unpersist()


def _thin_svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tall matrix's left singular vectors and singular values, zeroed beyond its rank."""
    matrix = matrix.astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    singular_values = np.sqrt(
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, 0)
    )[::-1]
    reciprocals = np.divide(
        1,
        singular_values,
        out=np.zeros_like(singular_values),
        where=singular_values > 0,
    )
    return (matrix @ (eigenvectors[:, ::-1] * reciprocals)).astype(
        np.float32
    ), singular_values.astype(np.float32)
