"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and each
slot holds one bit per language, so a single lookup returns a bitmask of all languages that contain
an n-gram. A text is assigned the language that matches the most of its n-grams, after correcting
for each filter's false positive rate.

Null texts and texts with no letters are labeled ``und`` with score 0, as are all texts if the model
is empty. Texts are never truncated, and ties go to the language with more training text. Training
skips unlabeled rows and does not deduplicate. Prediction is a column expression, so empty
DataFrames and other columns pass through unchanged.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
)

from askcast.llm.kernels.ragged import Ragged, lengths_to_offsets, mix64
from askcast.llm.kernels.words import code_points, map_characters, split_words
from askcast.llm.support.arrays import load_arrays, save_arrays
from askcast.llm.support.texts import (
    aggregate_counts,
    block_udf,
    blocks,
    to_struct_array,
    sanitize_text,
)
from askcast.sources.folders import workspace

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_PROBES = 3
_SLOTS_PER_NGRAM = 8


def _fold_case(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, else 0 (word boundary)."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def _ngram_hashes(words: Ragged, longest_ngram: int) -> Iterator[Ragged]:
    """For each n, yield the 62-bit n-gram hashes of each word, boundary-padded on both sides."""
    offsets = lengths_to_offsets(words.lengths + 2)
    padded = np.zeros(offsets[-1], np.uint32)
    padded[np.arange(len(words.values)) + 2 * words.owners() + 1] = map_characters(
        words.values, _fold_case
    )
    keep_mask = (padded != 0) | (np.roll(padded, 1) != 0)
    keep_mask[offsets[:-1]] = True
    chars = Ragged(padded, offsets).where(keep_mask)

    remaining = np.repeat(chars.offsets[1:], chars.lengths) - np.arange(
        len(chars.values)
    )
    hashes = np.ones(len(remaining), np.uint64)
    for n in range(1, longest_ngram + 1):
        hashes = hashes * np.uint64(0x100000001B3) + np.roll(chars.values, 1 - n)
        ngrams = chars.holding(hashes).where(
            remaining >= n if n > 1 else chars.values != 0
        )
        yield ngrams.holding((mix64(ngrams.values) >> 2).view(np.int64))


def _count_ngrams(labeled_df: DataFrame, longest_ngram: int) -> DataFrame:
    """Count each ``gram`` per ``language``, pre-aggregating within tasks before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for language in batch["language"].unique():
            for (texts,) in blocks(
                batch["text"].filter(pc.equal(batch["language"], language))
            ):
                vocabulary, word_ids = split_words(texts)
                freqs = np.bincount(word_ids.values)
                ngrams = _ngram_hashes(code_points(vocabulary), longest_ngram)
                tables = (
                    pa.table({"gram": g.values, "n": freqs.repeat(g.lengths)})
                    for g in ngrams
                )
                for counts in aggregate_counts(tables, "gram"):
                    labels = pa.repeat(language, len(counts))
                    yield pa.table(counts.add_column(0, "language", labels))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return aggregate_counts(
            chain.from_iterable(map(count_batch, batches)), "language", "gram"
        )

    partial_df = labeled_df.mapInArrow(
        count_partition, "language string, gram bigint, n bigint"
    )
    return partial_df.groupBy("language", "gram").agg(F.sum("n").alias("n"))


def _build_bloom_filters(
    ngrams_df: DataFrame, num_languages: int, max_bytes: int
) -> np.ndarray:
    """Build a language bitmask per slot from the ``gram`` and language ``bit`` columns.

    Spark packs 64 slots into each row, so the data collected to the driver is bounded by the
    filter size.
    """
    max_ngrams = ngrams_df.groupBy("bit").count().agg(F.max("count")).first()[0]
    mask_bytes = -(-num_languages // 8)
    target_bits = (_SLOTS_PER_NGRAM * max_ngrams).bit_length()
    limit_bits = (max_bytes // mask_bytes).bit_length()
    num_slots = 1 << max(6, min(target_bits, limit_bits - 1))
    probes = [
        (col("gram") + i * shiftright("gram", 31)) % num_slots for i in range(_PROBES)
    ]
    slots_df = ngrams_df.select(
        "bit", explode(array(*probes).cast("array<int>")).alias("slot")
    )
    slot_mask = expr("shiftleft(1L, slot % 64)")
    packed_df = slots_df.groupBy("bit", shiftright("slot", 6)).agg(bit_or(slot_mask))
    bits, word_indices, values = (
        column.to_numpy() for column in packed_df.toArrow().columns
    )

    filters = np.zeros((num_languages, num_slots // 64), "<i8")
    filters[bits, word_indices] = values
    masks = np.zeros((num_slots, mask_bytes), np.uint8)
    for bit, bitset in enumerate(filters):
        masks[:, bit // 8] |= (
            np.unpackbits(bitset.view(np.uint8), bitorder="little") << bit % 8
        )
    return masks


def _popcounts(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the nonzero ``flags`` between consecutive ``offsets``."""
    packed = np.packbits(
        np.pad(flags, (0, 64 - len(flags) % 64)), bitorder="little"
    ).view("<u8")
    low_masks = (np.uint64(1) << (offsets & 63).view(np.uint64)) - np.uint64(1)
    prefix_sums = lengths_to_offsets(np.bitwise_count(packed))
    return np.diff(
        prefix_sums[offsets >> 6] + np.bitwise_count(packed[offsets >> 6] & low_masks)
    )


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters. Bit ``i`` of each ``masks`` row belongs to ``languages[i]``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    longest_ngram: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        longest_ngram: int = 4,
        min_relative_rate: float = 0.2,
        max_bytes: int = 16 << 20,
    ) -> Self:
        """Fit the filters on all n-grams of all labeled texts.

        In a large corpus, quotations and label noise make every n-gram appear in every language.
        An n-gram is therefore added to a language's filter only if its rate in that language is at
        least ``min_relative_rate`` times its highest rate in any language. Filters that would
        exceed ``max_bytes`` are capped in size and filled more densely.
        """
        language = col(language_column).cast("string").alias("language")
        labeled_df = docs.select(
            language, sanitize_text(text_column).alias("text")
        ).dropna()
        with workspace(docs.sparkSession) as scratch:
            counts_df = scratch.table(_count_ngrams(labeled_df, longest_ngram))
            totals_df = counts_df.groupBy("language").agg(F.sum("n").alias("total"))
            ranked = totals_df.orderBy(desc("total"), "language").take(
                MAX_LANGUAGES + 1
            )
            if len(ranked) > MAX_LANGUAGES:
                raise ValueError(
                    f"{language_column} holds over {MAX_LANGUAGES} languages"
                )
            if not ranked:
                return cls((), np.zeros((64, 0), np.uint8), longest_ngram)

            languages = [row.language for row in ranked]
            bit = array_position(lit(languages), col("language")).cast("int") - 1
            rate = col("n") / lit([float(row.total) for row in ranked])[bit]
            rates_df = counts_df.select("gram", bit.alias("bit"), rate.alias("rate"))
            rates_df = rates_df.withColumn(
                "top", F.max("rate").over(Window.partitionBy("gram"))
            )
            ngrams_df = rates_df.where(col("rate") >= min_relative_rate * col("top"))
            ngrams_df = scratch.table(ngrams_df.select("gram", "bit"))
            masks = _build_bloom_filters(ngrams_df, len(languages), max_bytes)
        return cls(tuple(languages), masks, longest_ngram)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the filters to a single file."""
        save_arrays(spark, path, **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the filters saved at ``path``."""
        arrays = load_arrays(spark, path)
        languages = tuple(arrays["languages"].tolist())
        return cls(languages, arrays["masks"], int(arrays["longest_ngram"]))

    def _planes(self, masks: np.ndarray) -> Iterator[np.ndarray]:
        return (masks[:, bit // 8] & 1 << bit % 8 for bit in range(len(self.languages)))

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        set_bits = np.array(
            [np.count_nonzero(plane) for plane in self._planes(self.masks)]
        )
        return (set_bits / len(self.masks)) ** _PROBES

    def _containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, the bitmask of languages whose filters contain it."""
        slots = (
            (ngrams + i * (ngrams >> 31)) & (len(self.masks) - 1)
            for i in range(_PROBES)
        )
        return np.bitwise_and.reduce([self.masks.take(slot, axis=0) for slot in slots])

    def predict(self, text: Column | str) -> Column:
        """Return a struct column with each text's predicted ``language`` and ``score``.

        The score is the fraction of the text's n-grams found in that language's filter, corrected
        for false positives.
        """
        labels = pa.array([*self.languages, UNDETERMINED])
        fp_rates = self.false_positive_rates()

        def predict_block(texts: pa.Array) -> pa.Array:
            vocabulary, word_ids = split_words(texts)
            codepoints = code_points(vocabulary)
            letter_counts = codepoints.sums(
                map_characters(codepoints.values, str.isalpha)
            )
            has_letter = word_ids.sums(letter_counts[word_ids.values]) > 0
            masks_by_n = [
                ngrams.holding(self._containing(ngrams.values))
                for ngrams in _ngram_hashes(codepoints, self.longest_ngram)
            ]
            ngram_counts = np.maximum(
                word_ids.sums(sum(m.lengths for m in masks_by_n)[word_ids.values]), 1
            )

            best_index = np.full(len(texts), len(self.languages))
            best_score = np.full(len(texts), -1.0)
            for bit, planes in enumerate(
                zip(*(self._planes(m.values) for m in masks_by_n))
            ):
                hits = sum(
                    _popcounts(plane, m.offsets) for plane, m in zip(planes, masks_by_n)
                )
                score = word_ids.sums(hits[word_ids.values]) / ngram_counts
                score = np.clip(
                    (score - fp_rates[bit]) / max(1 - fp_rates[bit], 1e-9), 0, 1
                )
                is_better = has_letter & (score > best_score)
                best_index[is_better], best_score[is_better] = bit, score[is_better]
            return to_struct_array(
                language=labels.take(best_index), score=np.maximum(best_score, 0)
            )

        return_type = "struct<language: string, score: double>"
        return block_udf(predict_block, return_type)(sanitize_text(text))

    def keep_identified(
        self, docs: DataFrame, text_column: str = "text", min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows identified as a known language with a score of at least ``min_score``."""
        pred = self.predict(text_column)
        return docs.where(
            (pred["language"] != UNDETERMINED) & (pred["score"] >= min_score)
        )
