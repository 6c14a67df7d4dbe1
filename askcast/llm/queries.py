"""Queries that run each corpus operator on a full table. All take ``(spark, data_folder)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_max, array_min, col, size

from askcast.llm import licenses, warc
from askcast.llm.exact_dedup import mark_exact_duplicates
from askcast.llm.language_id import LanguageFilters
from askcast.llm.language_model import MarkovLanguageModel
from askcast.llm.mixing import cyclic_weights, plan_mix
from askcast.llm.quality import QualityClassifier
from askcast.llm.simhash import mark_near_duplicates
from askcast.llm.support.texts import is_held_out
from askcast.llm.tables import PAGES, load_documents
from askcast.llm.tokenizer import PieceTokenizer, round_trip_digests
from askcast.sources.folders import new_folder, workspace


def tokenize_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded text."""
    docs = load_documents(spark, data_folder)
    round_trips = docs.select(
        "doc_id", PieceTokenizer.load(spark).round_trip("text").alias("trip")
    )
    return round_trips.select("doc_id", *round_trip_digests(col("trip")))


def archive_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalise them, and read back the record metadata."""
    folder = new_folder(spark, "warc")
    with workspace(spark) as work:
        warc.normalise_archives(
            warc.write_archives(PAGES.load(spark, data_folder), work.folder()), folder
        )
    return warc.read_records(warc.read_index(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


# DuckDB SQL equivalent of ``find_exact_duplicates``.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER by_standing AS keep_id,
    count(*) OVER (PARTITION BY bare) AS group_size, row_number() OVER by_standing = 1 AS kept,
    sha256(bare) AS text_sha256
FROM documents, (SELECT regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare)
WINDOW by_standing AS (PARTITION BY bare ORDER BY coalesce(length(text), 0) DESC, doc_id NULLS LAST)
"""


def find_exact_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    docs = load_documents(spark, data_folder).select("doc_id", "text")
    return mark_exact_duplicates(docs).drop("ticket")


def score_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's quality score, keep flag and label model posterior."""
    docs = load_documents(spark, data_folder)
    scored = docs.select(
        "doc_id", QualityClassifier.fit(docs).judge("text").alias("quality")
    )
    return scored.select("doc_id", "quality.score", "quality.keep", "quality.posterior")


def identify_languages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are held out of training."""
    docs = load_documents(spark, data_folder)
    held_out = is_held_out(col("doc_id"), 5)
    prediction = LanguageFilters.fit(docs.where(~held_out)).predict("text")
    return docs.withColumn("found", prediction).select(
        "doc_id",
        held_out.alias("held_out"),
        col("found.language").alias("lang_pred"),
        "found.score",
    )


def score_likelihood(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each document's log10 probability. A tenth of them are held out of training."""
    docs = load_documents(spark, data_folder)
    held_out = is_held_out(col("doc_id"), 10)
    model = MarkovLanguageModel.fit(docs.where(~held_out))
    return model.score(docs, ["doc_id", held_out.alias("held_out")])


def find_near_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's SimHash and its component's smallest id, at Hamming distance <= 3."""
    docs = load_documents(spark, data_folder).select("doc_id", "text")
    return mark_near_duplicates(docs, shingle_words=3, radius=3).drop("ticket")


def scan_licenses(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's license labels. The base columns count only exact core notice matches."""
    docs = load_documents(spark, data_folder)
    scans = docs.select("doc_id", licenses.scan_notices("text").alias("scan"))
    matches = col("scan.matches")
    base_matches = col("base")
    core_phrases = [notice.phrase for notice in licenses.CORE_NOTICES]
    exact_matches = F.filter(
        matches,
        lambda match: (match["edits"] == 0) & match["phrase"].isin(core_phrases),
    )
    return scans.withColumn("base", exact_matches).select(
        "doc_id",
        col("scan.words").alias("n_words"),
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        array_join(licenses.distinct_labels(base_matches), ",").alias("base_labels"),
        array_join(licenses.distinct_labels(matches), ",").alias("labels"),
        licenses.confidence(matches).alias("score"),
        matches,
    )


def mix_sources(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix with weights 1, 2, 3."""
    docs = load_documents(spark, data_folder).select("doc_id", "text", "source")
    return (
        plan_mix(docs, cyclic_weights((1, 2, 3)), max_epochs=3).usage().drop("ticket")
    )
