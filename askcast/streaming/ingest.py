"""Streaming jobs that maintain examples, page counts, current questions and term weights."""

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askcast.operators.examples import EXAMPLE_FIELDS, to_examples, triage_items
from askcast.operators.features import document_frequencies, idf_weights, with_terms
from askcast.operators.paging import count_items_by_feed, explode_page_counts
from askcast.operators.responses import parse_responses
from askcast.plans.ingest import current_questions, latest_states
from askcast.settings import SearchSettings
from askcast.sources.keyed_table import KeyedTable
from askcast.sources.splits import EXAMPLE_SCHEMA
from askcast.streaming.sinks import (
    append_by_status,
    use_rocksdb_state_store,
    overwrite_each_batch,
    limit_state_partitions,
    upsert_into,
)

_VALIDATED_SCHEMA = (
    "response_id bigint, feed_id bigint, page int, fetched_at timestamp, item_position int, "
    f"{EXAMPLE_SCHEMA}, reason string, payload string, status string"
)
_FEED_COUNTS_SCHEMA = (
    "feed_id bigint, "
    "pages array<struct<page int, response_id bigint, item_count int, running_total bigint>>"
)
_TERM_WEIGHTS_SCHEMA = "bucket int, examples bigint, doc_freq bigint, idf double"


def start_examples(
    responses: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stateless query that appends each response's accepted and quarantined rows."""
    validated_df = triage_items(parse_responses(responses, EXAMPLE_FIELDS))
    return append_by_status(validated_df, join(output, "examples"), every)


def read_examples(spark: SparkSession, output: str) -> DataFrame:
    """Read the accepted and quarantined rows written by ``start_examples``."""
    return spark.read.schema(_VALIDATED_SCHEMA).parquet(join(output, "examples"))


def _feed_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark, join(output, "ingest_counts"), _FEED_COUNTS_SCHEMA, ["feed_id"]
    )


def start_ingest_counts(
    responses: DataFrame,
    output: str,
    every: str | None = None,
    max_pages: int = SearchSettings.max_pages,
) -> StreamingQuery:
    """Maintain item counts for each feed's retained pages.

    Per-feed state holds a few numbers for each page up to ``max_pages``. It never expires, because
    an out-of-order page may wait indefinitely for earlier pages.
    """
    table = _feed_table(responses.sparkSession, output)
    with use_rocksdb_state_store(responses.sparkSession):
        return upsert_into(table, count_items_by_feed(responses, max_pages), every)


def read_ingest_counts(spark: SparkSession, output: str) -> DataFrame:
    """Read the retained pages and running totals written by ``start_ingest_counts``."""
    return explode_page_counts(_feed_table(spark, output).read())


def start_current_questions(
    questions: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of current questions.

    The table's upsert keeps the latest fetch, so the query is stateless and the cost of a
    micro-batch depends only on its own rows.
    """
    table = current_questions(questions.sparkSession, output)
    return upsert_into(table, questions, every, per_batch=latest_states)


def term_weights(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``start_term_weights``."""
    return KeyedTable(
        spark, join(output, "term_weights"), _TERM_WEIGHTS_SCHEMA, ["bucket"]
    )


def start_term_weights(
    questions: DataFrame,
    stop_words: Sequence[str],
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the inverse document frequencies. The state is one count per bucket."""
    spark = questions.sparkSession
    doc_freq_df = document_frequencies(with_terms(to_examples(questions), stop_words))
    with limit_state_partitions(spark):
        return overwrite_each_batch(
            term_weights(spark, output), doc_freq_df, every, idf_weights
        )
