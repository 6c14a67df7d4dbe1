"""Build labelled examples from raw questions, and report the effects of cleaning and filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    to_json,
    when,
)

from askcast.functions.html import RULES, clean_html
from askcast.operators.quarantine import with_status
from askcast.operators.relational import with_column_no_pushdown, total
from askcast.operators.responses import explode_items

# Schema of the item fields used to build or filter examples.
EXAMPLE_FIELDS = "question_id bigint, title string, body string, is_answered boolean, creation_date bigint"
# Lineage columns for examples and quarantined records.
ORIGIN_COLUMNS = ("response_id", "feed_id", "page", "fetched_at", "item_position")


def clean_bodies(questions_df: DataFrame) -> DataFrame:
    """Add ``body_clean`` by applying the HTML cleaning rules to ``body``."""
    return with_column_no_pushdown(questions_df, "body_clean", clean_html(col("body")))


def has_text() -> Column:
    """Return whether the title and body are both non-null; either may be empty."""
    return col("title").isNotNull() & col("body").isNotNull()


def contains_error_message() -> Column:
    """Return whether the cleaned body contains ``Error``, indicating a pasted error message."""
    return col("body_clean").contains("Error")


def question_text() -> Column:
    """Return the text to classify: the raw title and cleaned body, with no separator."""
    return concat("title", "body_clean").alias("question")


def outcome() -> Column:
    """Return the label: 1 if ``is_answered`` is true, 0 if it is false or null."""
    return coalesce("is_answered", lit(False)).cast("bigint").alias("outcome")


def drop_error_questions(questions_df: DataFrame) -> DataFrame:
    """Add ``body_clean`` and drop rows whose body is null or contains an error message."""
    return clean_bodies(questions_df).where(~contains_error_message())


def _example_columns() -> list[Column]:
    return [
        col("question_id").cast("string").alias("question_id"),
        question_text(),
        outcome(),
    ]


def to_examples(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``extra_cols``, then ``question_id, question, outcome``, from the valid questions."""
    return drop_error_questions(df.where(has_text())).select(
        *extra_cols, *_example_columns()
    )


def triage_items(parsed_df: DataFrame, created_until: int | None = None) -> DataFrame:
    """Classify parsed responses into accepted examples and quarantined records in one pass.

    Unreadable responses and items missing an ID, title or body are quarantined with a ``reason``
    and their ``payload``. Items that contain an error message or fail the date filter are dropped.
    """
    readable = col("readable")
    raw_response = when(~readable, col("payload")).alias("payload")
    df = explode_items(
        parsed_df,
        "response_id",
        "feed_id",
        "page",
        "fetched_at",
        readable,
        raw_response,
        outer=True,
    )
    in_scope = col("item_position").isNotNull()
    if created_until is not None:
        in_scope &= col("creation_date") <= created_until
    complete = col("question_id").isNotNull() & has_text()
    df = clean_bodies(df.where(in_scope | ~readable)).where(
        ~complete | ~contains_error_message()
    )

    raw_item = to_json(struct("question_id", "title", "body", "is_answered"))
    triaged_df = with_status(df, complete)
    return triaged_df.select(
        *ORIGIN_COLUMNS,
        *_example_columns(),
        when(~readable, "unreadable response")
        .when(~complete, "incomplete item")
        .alias("reason"),
        when(readable & ~complete, raw_item).otherwise(col("payload")).alias("payload"),
        "status",
    )


def funnel_by_tag(questions_df: DataFrame) -> DataFrame:
    """Report incomplete, dropped and retained row counts and label balance per search tag."""
    dropped = has_text() & contains_error_message()
    valid = has_text() & ~contains_error_message()
    by_tag = clean_bodies(questions_df).groupBy("search_tag")
    return by_tag.agg(
        count("*").alias("n_rows"),
        count_if(~has_text()).alias("n_incomplete"),
        count_if(dropped).alias("n_error"),
        count_if(valid).alias("n_kept"),
        avg(when(dropped, outcome())).alias("answered_share_error"),
        avg(when(valid, outcome())).alias("answered_share_kept"),
    )


def rule_effects(questions_df: DataFrame) -> DataFrame:
    """Report the bodies changed and the total characters before and after each cleaning rule."""
    texts_df = questions_df.select(col("body").alias("text_0")).dropna()
    for rule_number, rule in enumerate(RULES, start=1):
        texts_df = texts_df.withColumn(
            f"text_{rule_number}", rule(col(f"text_{rule_number - 1}"))
        )
    rule_numbers = range(1, len(RULES) + 1)
    totals_df = texts_df.agg(
        *(total(length(f"text_{n}")).alias(f"length_{n}") for n in (0, *rule_numbers)),
        *(
            count_if(col(f"text_{n}") != col(f"text_{n - 1}")).alias(f"changed_{n}")
            for n in rule_numbers
        ),
    )
    rule_stats = [
        struct(
            lit(n).alias("rule_number"),
            col(f"changed_{n}").alias("bodies_changed"),
            col(f"length_{n - 1}").alias("characters_before"),
            col(f"length_{n}").alias("characters_after"),
        )
        for n in rule_numbers
    ]
    return totals_df.select(inline(array(*rule_stats)))
