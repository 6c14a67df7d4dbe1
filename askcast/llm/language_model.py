"""Text scoring with a hidden Markov model (HMM) trained on the full corpus using Baum-Welch.

Each text is tokenized into lowercase words plus an end token. Hidden states emit *symbols*: the end
token, one of the most frequent words, or a spelling class of rarer words. Within a class, a word's
probability is proportional to its exact count, so the vocabulary is unbounded while the HMM has a
fixed size. Tasks receive the HMM and a bounded *head* of the vocabulary (its most frequent tokens).
All other words are looked up with a join, which avoids skew because the head covers the hot keys.

A null or blank text contains only the end token. Likelihoods are exact for texts of any length.
Duplicate rows are counted and scored separately, regardless of ID. With no training rows, every
word is out of vocabulary, and an empty DataFrame yields no scores. Unrequested columns are ignored.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from posixpath import join
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from askcast.llm.kernels.markov import HiddenMarkovModel
from askcast.llm.kernels.ragged import Ragged, mix64
from askcast.llm.kernels.words import split_words
from askcast.llm.support.arrays import load_arrays, save_arrays
from askcast.llm.support.texts import (
    aggregate_counts,
    block_udf,
    blocks,
    large_output_block_udf,
    to_struct_array,
    sanitize_text,
)
from askcast.models.task_sums import sum_over_tasks
from askcast.sources.folders import materialize, staged

# Additive smoothing: added to every token's count and used as the unknown token's count.
PSEUDO_COUNT = 0.1

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""
_SPELLING_CLASSES = 2048
_MAX_HEAD_WORD_LENGTH = 48
_PRIOR_TOKENS_PER_STATE = 2000
# Larger than usual, to amortize the work each block does per distinct word and per time step.
_BLOCK_BYTES = 3 << 20


def _tokenize(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize a block, returning its distinct tokens and each text's indices into them."""
    words, word_ids = split_words(texts, lower=True)
    token_ids = np.insert(word_ids.values, word_ids.offsets[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([_END_TOKEN])])
    return tokens, Ragged(token_ids, word_ids.offsets + np.arange(len(texts) + 1))


def _spelling_classes(tokens: pa.Array) -> pa.Array:
    """Hash each word's first byte and last two bytes. Class 0 is reserved for the end token."""
    token_bytes = Ragged.of_bytes(tokens)
    is_word = token_bytes.lengths > 0
    first = token_bytes.offsets[:-1][is_word]
    last = token_bytes.offsets[1:][is_word] - 1
    features = token_bytes.values[[first, np.maximum(first, last - 1), last]].astype(
        np.int64
    )
    classes = np.zeros(len(tokens), np.int32)
    classes[is_word] = 1 + mix64([1 << 16, 1 << 8, 1] @ features) % (
        _SPELLING_CLASSES - 1
    )
    return pa.array(classes)


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token`` in column ``text``, pre-aggregating within tasks."""

    def count_block(block: pa.Array) -> pa.Table:
        tokens, token_ids = _tokenize(block)
        return pa.table({"token": tokens, "n": np.bincount(token_ids.values)})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            count_block(*block) for batch in batches for block in blocks(batch["text"])
        )
        return aggregate_counts(counts, "token")

    partial_df = texts_df.mapInArrow(count_partition, "token string, n bigint")
    return partial_df.groupBy("token").agg(F.sum("n").alias("count"))


def _commonest(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short tokens, by descending count.

    The cutoff comes from a histogram of the counts, which avoids a global sort.
    """
    short_tokens_df = counts_df.where(octet_length("token") <= _MAX_HEAD_WORD_LENGTH)
    bucket_col = floor(8 * log2("count"))
    running_total, min_bucket = 0, math.inf
    for bucket, size in sorted(
        short_tokens_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (running_total := running_total + size) <= limit:
            min_bucket = bucket
    head = short_tokens_df.where(bucket_col >= min_bucket).toArrow()
    return head.sort_by([("count", "descending"), ("token", "ascending")])


@dataclass(frozen=True)
class Alphabet:
    """The vocabulary ``head`` sent to tasks. Its first ``own`` tokens have dedicated symbols."""

    head: pa.Array
    head_counts: np.ndarray
    own: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and count (0 if not in the head). Tokens must be distinct."""
        indices = pc.index_in(self.head, tokens)
        ranks = np.full(len(tokens), len(self.head))
        ranks[indices.drop_null()] = np.flatnonzero(indices.is_valid())
        symbols = np.where(
            ranks < self.own, _SPELLING_CLASSES + ranks, _spelling_classes(tokens)
        )
        return symbols.astype(np.uint16), np.append(self.head_counts, 0)[ranks]

    def symbols_only(self) -> Self:
        """Return a copy with the head truncated to the tokens that have dedicated symbols."""
        return Alphabet(
            self.head.take(np.arange(self.own)), self.head_counts[: self.own], self.own
        )

    def masses(self, counts_df: DataFrame) -> np.ndarray:
        """Compute smoothed symbol counts, reserving mass for an unknown word in each word class."""

        def encode_tokens(tokens: pa.Array) -> pa.Array:
            return pa.array(self.look_up(tokens)[0], pa.int32())

        by_symbol = counts_df.groupBy(block_udf(encode_tokens, "int")("token"))
        smoothed_count = F.sum("count") + PSEUDO_COUNT * count("*")
        symbols, sums = by_symbol.agg(smoothed_count).toArrow().columns
        masses = np.zeros(_SPELLING_CLASSES + self.own)
        masses[symbols.to_numpy()] = sums.to_numpy()
        masses[1:_SPELLING_CLASSES] += PSEUDO_COUNT
        return np.maximum(masses, PSEUDO_COUNT)

    def spell(self, text: Column) -> Column:
        """Encode each text as a binary sequence of uint16 symbols."""

        def encode_block(texts: pa.Array) -> pa.Array:
            tokens, token_ids = _tokenize(texts)
            return token_ids.holding(
                self.look_up(tokens)[0][token_ids.values]
            ).to_binary()

        return large_output_block_udf(encode_block, "binary")(text)


def _expected_counts(hmm: HiddenMarkovModel, sequences_df: DataFrame) -> np.ndarray:
    """Run the Baum-Welch E-step, summing the expected counts across partitions."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(hmm.size)
        for batch in batches:
            for (block,) in blocks(batch["symbols"], size=2 * _BLOCK_BYTES):
                encoded = Ragged.of_bytes(block)
                symbols = Ragged(encoded.values.view(np.uint16), encoded.offsets // 2)
                counts += hmm.expected_counts(symbols)
        return counts

    return sum_over_tasks(sequences_df, count_partition, hmm.size)


@dataclass(frozen=True)
class MarkovLanguageModel:
    """A trained HMM language model. ``counts`` is the materialized table of all token counts."""

    counts: DataFrame
    alphabet: Alphabet
    masses: np.ndarray
    chain: HiddenMarkovModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        num_states: int = 16,
        iterations: int = 6,
        word_symbols: int = 2048,
        head_words: int = 1 << 19,
        seed: int = 42,
    ) -> Self:
        """Count all tokens and run ``iterations`` rounds of Baum-Welch on all texts, untruncated.

        The ``word_symbols`` most frequent tokens get dedicated symbols. ``head_words`` limits how
        many token counts are sent to tasks instead of being looked up with a join.
        """
        if _SPELLING_CLASSES + word_symbols > 1 << 16:
            raise ValueError(
                f"at most {(1 << 16) - _SPELLING_CLASSES} words can be symbols"
            )
        texts_df = docs.select(sanitize_text(text_column).alias("text"))
        counts_df = materialize(count_tokens(texts_df))
        head = _commonest(counts_df, head_words)
        num_dedicated = min(word_symbols, len(head))
        alphabet = Alphabet(
            head["token"].combine_chunks(), head["count"].to_numpy(), num_dedicated
        )
        masses = alphabet.symbols_only().masses(counts_df)

        hmm = HiddenMarkovModel.random(masses, num_states, seed)
        prior = _PRIOR_TOKENS_PER_STATE * masses / masses.sum()
        symbols = alphabet.symbols_only().spell(col("text")).alias("symbols")
        # Batch texts of similar length, since a block takes as many time steps as its longest text.
        sorted_df = texts_df.select(symbols).sortWithinPartitions(
            length("symbols").desc()
        )
        with staged(sorted_df) as sequences_df:
            for _ in range(iterations):
                hmm = hmm.reestimated(_expected_counts(hmm, sequences_df), prior)
        return cls(counts_df, alphabet, masses, hmm)

    def save(self, model_dir: str) -> None:
        """Save the model to ``model_dir``, which must not already contain a model."""
        self.counts.write.parquet(join(model_dir, "counts"))
        head = Ragged.of_bytes(self.alphabet.head)
        arrays = {"head_counts": self.alphabet.head_counts, "masses": self.masses}
        path = join(model_dir, "chain.npz")
        save_arrays(
            self.counts.sparkSession, path, **arrays, **vars(head), **vars(self.chain)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model saved in ``model_dir``."""
        arrays = load_arrays(spark, join(model_dir, "chain.npz"))
        head = Ragged(arrays["values"], arrays["offsets"]).to_binary().view(pa.string())
        alphabet = Alphabet(
            head, arrays["head_counts"], len(arrays["masses"]) - _SPELLING_CLASSES
        )
        hmm = HiddenMarkovModel(
            arrays["start"], arrays["transition"], arrays["emission"]
        )
        return cls(
            spark.read.parquet(join(model_dir, "counts")),
            alphabet,
            arrays["masses"],
            hmm,
        )

    def _read(self, text: Column) -> Column:
        """Compute each text's map-side score terms and list the ``rare`` tokens needing a join."""
        alphabet = self.alphabet
        hmm = self.chain
        log_masses = np.log10(self.masses)

        def score_block(texts: pa.Array) -> pa.Array:
            tokens, token_ids = _tokenize(texts)
            symbols, counts = alphabet.look_up(tokens)
            sequences = token_ids.holding(symbols[token_ids.values])
            rare_ids = token_ids.where((counts == 0)[token_ids.values])
            return to_struct_array(
                tokens=token_ids.lengths,
                of_symbols=hmm.log10_likelihoods(sequences),
                of_masses=sequences.sums(log_masses[sequences.values]),
                of_counts=token_ids.sums(
                    np.log10(counts + PSEUDO_COUNT)[token_ids.values]
                ),
                rare=pa.ListArray.from_arrays(
                    rare_ids.offsets, tokens.take(rare_ids.values)
                ),
            )

        return_type = (
            "struct<tokens: bigint, of_symbols: double, of_masses: double, of_counts: double, "
            "rare: array<string>>"
        )
        return large_output_block_udf(score_block, return_type, _BLOCK_BYTES)(text)

    def score(
        self,
        docs: DataFrame,
        keep_columns: Sequence[Column | str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Score each row, returning ``keep_columns``, token counts and two log10 probabilities.

        ``score`` comes from the full model and ``base_score`` from a smoothed unigram baseline.
        ``n_known`` is how many of the row's ``n_tokens`` were seen in training, and
        ``train_tokens`` is the total number of training tokens.
        """
        total_tokens, vocab_size = self.counts.agg(F.sum("count"), count("*")).first()
        total_tokens = total_tokens or 0
        partial_df = materialize(
            docs.select(
                struct(*keep_columns).alias("carried"),
                self._read(sanitize_text(text_column)).alias("read"),
            ).select(monotonically_increasing_id().alias("serial"), "carried", "read.*")
        )
        # Rare tokens were scored as unknown, so correct the score for those seen in training.
        correction = log10(col("count") / PSEUDO_COUNT + 1)
        matched_df = partial_df.select("serial", explode("rare").alias("token")).join(
            self.counts, "token"
        )
        matched_df = matched_df.groupBy("serial").agg(
            count("*").alias("found"), F.sum(correction).alias("gain")
        )

        num_tokens = col("tokens")
        num_head_tokens = (num_tokens - F.size("rare")).alias("in_head")
        log_count_sum = col("of_counts") + coalesce("gain", lit(0.0))
        log_total = math.log10(total_tokens + PSEUDO_COUNT * (vocab_size + 1))
        return (
            partial_df.select("*", num_head_tokens)
            .join(matched_df, "serial", "left")
            .select(
                "carried.*",
                num_tokens.alias("n_tokens"),
                (col("in_head") + coalesce("found", lit(0))).alias("n_known"),
                lit(total_tokens).cast("bigint").alias("train_tokens"),
                (log_count_sum - num_tokens * log_total).alias("base_score"),
                (col("of_symbols") + log_count_sum - col("of_masses")).alias("score"),
            )
        )
