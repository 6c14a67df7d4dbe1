"""Audit raw API responses and maintain the current questions table."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, lit, struct, unix_micros, when

from askcast.operators.quarantine import with_status
from askcast.operators.questions import latest_first_order, get_latest_questions
from askcast.operators.relational import first_per_key
from askcast.operators.responses import explode_items, parse_paging, parse_responses
from askcast.sources.keyed_table import KeyedTable
from askcast.sources.outputs import overwrite_output
from askcast.sources.tables import QUESTIONS

_STATE_COLUMNS = (
    "title",
    "body",
    "is_answered",
    "tags",
    "creation_date",
    "last_activity_date",
)


def audit_responses(responses: DataFrame, output: str) -> DataFrame:
    """Write each response's paging fields to ``output/pages``, quarantining malformed responses."""
    pages = with_status(parse_paging(responses), col("readable"))
    return overwrite_output(pages, output, "pages", "status")


def current_questions(spark: SparkSession, output: str) -> KeyedTable:
    """Return the keyed table that holds the latest state of each question.

    ``origin`` records each row's lineage: ``kept`` if it was loaded from the question fetch log,
    or ``inserted`` or ``updated`` if it was upserted from raw responses.
    """
    path = join(output, "current_questions")
    schema = f"{QUESTIONS.schema}, origin string"
    return KeyedTable(
        spark, path, schema, ["question_id"], precedence=latest_first_order()
    )


def latest_states(questions: DataFrame) -> DataFrame:
    """Deduplicate the question fetch log into rows for the current questions table."""
    return get_latest_questions(questions, *_STATE_COLUMNS).withColumn(
        "origin", lit("kept")
    )


def load_current_questions(questions: DataFrame, output: str) -> None:
    """Overwrite the current questions table with a full load from the question fetch log."""
    current_questions(questions.sparkSession, output).replace(latest_states(questions))


def merge_responses(responses: DataFrame, output: str) -> DataFrame:
    """Upsert response items that are new or were fetched strictly later than the stored rows.

    Reads only ids and fetch times from the target table, and writes only changed rows.
    The merge is idempotent. Returns the updated table.
    """
    table = current_questions(responses.sparkSession, output)
    items = explode_items(
        parse_responses(responses), "response_id", "search_tag", "fetched_at"
    )
    latest_first = struct(
        -unix_micros("fetched_at"), bitwise_not("response_id"), -col("item_position")
    )
    incoming = first_per_key(
        items.dropna(subset="question_id"), ["question_id"], latest_first
    )

    existing = table.read("fetched_at").withColumnRenamed("fetched_at", "stored_at")
    is_new = col("stored_at").isNull()
    changes = incoming.join(existing, "question_id", "left").where(
        is_new | (col("fetched_at") > col("stored_at"))
    )
    origin = when(is_new, "inserted").otherwise("updated").alias("origin")
    table.upsert(
        changes.select(
            "question_id", "search_tag", "fetched_at", *_STATE_COLUMNS, origin
        )
    )
    return table.read()
