"""Hashed TF-IDF features and vocabulary statistics."""

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    ln,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from askcast.functions.linear import constant_array, term_buckets, term_counts
from askcast.functions.text import stems, words
from askcast.operators.questions import SKETCH_PRECISION
from askcast.operators.relational import total, rollup_splits
from askcast.settings import NUM_BUCKETS, MIN_DOC_FREQ

# Sentinel bucket added to every document, so the same aggregation also yields the document count.
_ALL_DOCUMENTS_BUCKET = -1

_ROWS_PER_BLOCK = 64


def with_content_words(
    df: DataFrame, stop_words: Collection[str], text_col: Column | str = "question"
) -> DataFrame:
    """Add ``words``: the normalised tokens with stop words removed and case preserved."""
    remover = StopWordsRemover(
        inputCol="_words", outputCol="words", stopWords=list(stop_words), locale="en_US"
    )
    return remover.transform(df.withColumn("_words", words(text_col))).drop("_words")


def make_hashing_tf(input_col: str, buckets: int = NUM_BUCKETS) -> HashingTF:
    """Create the stage that adds ``terms``, a sparse vector of stem counts per hash bucket."""
    return HashingTF(inputCol=input_col, outputCol="terms", numFeatures=buckets)


def hash_stems(
    df: DataFrame, stems_col: Column, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Hash an array of stems into the term frequency vector ``terms``."""
    hashing_tf = make_hashing_tf("_stems", buckets)
    return hashing_tf.transform(df.withColumn("_stems", stems_col)).drop("_stems")


def with_terms(
    df: DataFrame,
    stop_words: Collection[str],
    text_col: Column | str = "question",
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Add ``terms``, the hashed term frequencies of the stemmed text. Requires no shuffle."""
    return hash_stems(df, stems(text_col, stop_words), buckets)


def with_bucket(df: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Add ``bucket``, the hash bucket index of the ``stem`` column."""
    hashed = hash_stems(df, F.array("stem"), buckets)
    return hashed.withColumn("bucket", term_buckets("terms")[0]).drop("terms")


def dense_blocks(
    buckets: pa.Array, counts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the active bucket indices and a dense count matrix for each block of sparse rows."""
    for start in range(0, len(buckets), _ROWS_PER_BLOCK):
        indices, values = (
            array.slice(start, _ROWS_PER_BLOCK) for array in (buckets, counts)
        )
        active_buckets, col_indices = np.unique(indices.flatten(), return_inverse=True)
        values = values.flatten().to_numpy()
        matrix = np.zeros((len(indices), len(active_buckets)), values.dtype)
        matrix[np.arange(len(indices)).repeat(indices.value_lengths()), col_indices] = (
            values
        )
        yield active_buckets, matrix


def explode_terms(features: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per non-zero term with ``keep_cols``, ``bucket`` and ``term_count``."""
    vectors = features.select(
        *keep_cols,
        term_buckets("terms").alias("bucket"),
        term_counts("terms").alias("term_count")
    )
    entries = vectors.select(*keep_cols, inline(arrays_zip("bucket", "term_count")))
    return entries.withColumn("term_count", col("term_count").cast("bigint"))


def document_frequencies(features: DataFrame) -> DataFrame:
    """Count documents per bucket for ``idf_weights``. Supports streaming input."""
    buckets = array_append(term_buckets("terms"), _ALL_DOCUMENTS_BUCKET)
    return features.select(explode(buckets).alias("bucket")).groupBy("bucket").count()


def idf_weights(frequencies: DataFrame) -> DataFrame:
    """Return every ``bucket`` with the total number of ``examples``, its ``doc_freq`` and ``idf``.

    ``doc_freq`` and ``idf`` are 0 for buckets found in fewer than ``MIN_DOC_FREQ`` documents.
    """
    counts = map_from_entries(collect_list(struct("bucket", "count"))).alias("counts")
    buckets = frequencies.agg(counts).select(
        explode(sequence(lit(0), lit(NUM_BUCKETS - 1))).alias("bucket"), "counts"
    )
    num_docs = coalesce(try_element_at("counts", lit(_ALL_DOCUMENTS_BUCKET)), lit(0))
    doc_freq = try_element_at("counts", "bucket")
    is_frequent = doc_freq >= MIN_DOC_FREQ
    return buckets.select(
        "bucket",
        num_docs.alias("examples"),
        when(is_frequent, doc_freq).otherwise(0).alias("doc_freq"),
        when(is_frequent, ln((num_docs + 1) / (doc_freq + 1)))
        .otherwise(0.0)
        .alias("idf"),
    )


def learn_idf(features: DataFrame) -> tuple[int, list[float]]:
    """Return the document count and the IDF weights in bucket order."""
    weights = sorted(idf_weights(document_frequencies(features)).collect())
    return weights[0].examples, [row.idf for row in weights]


def explode_weights(
    features: DataFrame, idf: list[float], *keep_cols: str
) -> DataFrame:
    """Return one row per non-zero TF-IDF feature with ``keep_cols``, ``bucket`` and ``weight``."""
    weight = col("term_count") * constant_array(idf)[col("bucket")]
    tfidf = explode_terms(features, *keep_cols).select(
        *keep_cols, "bucket", weight.alias("weight")
    )
    return tfidf.where(col("weight") != 0)


def bucket_collisions(
    examples: DataFrame, stop_words: Collection[str], buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Report hash collisions: the distinct stem count and most frequent stem per active bucket."""
    occurrences = examples.select(explode(stems("question", stop_words)).alias("stem"))
    vocabulary = with_bucket(occurrences.groupBy("stem").count(), buckets)
    return vocabulary.groupBy("bucket").agg(
        count("*").alias("distinct_stems"),
        F.sum("count").alias("occurrences"),
        min_by("stem", struct(-col("count"), "stem")).alias("top_stem"),
        F.max("count").alias("top_stem_occurrences"),
    )


def estimate_vocabulary(examples: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Return the total and approximate distinct stem counts, per split and overall."""
    stem = explode_outer(stems("question", stop_words)).alias("stem")
    sketches = (
        examples.select("split", stem)
        .groupBy("split")
        .agg(
            count("stem").alias("n"),
            hll_sketch_agg("stem", SKETCH_PRECISION).alias("sketch"),
        )
    )
    return rollup_splits(
        sketches,
        total("n").alias("occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_stems"),
    )
