"""Queries that clean and label fetched questions, end to end or one step at a time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from askcast.functions import html
from askcast.operators import examples
from askcast.queries import sql_parts as sql
from askcast.queries.search import FETCH_COLUMNS
from askcast.sources.tables import QUESTIONS


def _select_cleaned_bodies(
    spark: SparkSession, data_folder: str, rule: Callable[[Column], Column]
) -> DataFrame:
    body_clean = rule(col("body")).alias("body_clean")
    return QUESTIONS.load_spread(spark, data_folder).select(*FETCH_COLUMNS, body_clean)


def _cleaned_bodies_sql(body_clean: str) -> str:
    return f"SELECT question_id, search_tag, fetched_at, {body_clean} AS body_clean FROM questions"


def clean_html(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply all seven cleaning rules to each question body."""
    return _select_cleaned_bodies(spark, data_folder, html.clean_html)


def mask_code(spark: SparkSession, data_folder: str) -> DataFrame:
    """Mask only the code spans in each question body."""
    return _select_cleaned_bodies(spark, data_folder, html.mask_code)


def strip_urls(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove only URLs from each question body."""
    return _select_cleaned_bodies(spark, data_folder, html.strip_urls)


def strip_attribute_tags(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove only the opening tags of links, images and code blocks from each question body."""
    return _select_cleaned_bodies(spark, data_folder, html.strip_attribute_tags)


def strip_newlines(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove only line feeds from each question body."""
    return _select_cleaned_bodies(spark, data_folder, html.strip_newlines)


def strip_hyphens(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove only hyphens from each question body."""
    return _select_cleaned_bodies(spark, data_folder, html.strip_hyphens)


def strip_bare_tags(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove only the listed attribute-free HTML tags from each question body."""
    return _select_cleaned_bodies(spark, data_folder, html.strip_bare_tags)


def strip_symbols(spark: SparkSession, data_folder: str) -> DataFrame:
    """Remove only ``$``, ``#`` and ``=`` from each question body."""
    return _select_cleaned_bodies(spark, data_folder, html.strip_symbols)


CLEANED_BODIES_SQL = _cleaned_bodies_sql(sql.clean_text("body"))
MASKED_CODE_SQL = _cleaned_bodies_sql(sql.apply_cleaning_rule(1, "body"))
WITHOUT_URLS_SQL = _cleaned_bodies_sql(sql.apply_cleaning_rule(2, "body"))
WITHOUT_ATTRIBUTE_TAGS_SQL = _cleaned_bodies_sql(sql.apply_cleaning_rule(3, "body"))
WITHOUT_NEWLINES_SQL = _cleaned_bodies_sql(sql.apply_cleaning_rule(4, "body"))
WITHOUT_HYPHENS_SQL = _cleaned_bodies_sql(sql.apply_cleaning_rule(5, "body"))
WITHOUT_BARE_TAGS_SQL = _cleaned_bodies_sql(sql.apply_cleaning_rule(6, "body"))
WITHOUT_SYMBOLS_SQL = _cleaned_bodies_sql(sql.apply_cleaning_rule(7, "body"))


def drop_error_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the cleaned bodies that do not contain ``Error``."""
    filtered = examples.drop_error_questions(QUESTIONS.load_spread(spark, data_folder))
    return filtered.select(*FETCH_COLUMNS, "body_clean")


BODIES_WITHOUT_ERRORS_SQL = (
    f"FROM ({CLEANED_BODIES_SQL}) WHERE body_clean NOT LIKE '%Error%'"
)


def concat_title_body(spark: SparkSession, data_folder: str) -> DataFrame:
    """Concatenate each row's raw title and cleaned body; the result is null if either is null."""
    cleaned = examples.clean_bodies(QUESTIONS.load_spread(spark, data_folder))
    return cleaned.select(*FETCH_COLUMNS, examples.question_text())


QUESTION_TEXTS_SQL = f"""
SELECT question_id, search_tag, fetched_at, title || {sql.clean_text("body")} AS question
FROM questions
"""


def encode_outcome(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode each row's label: 1 if the question was answered when fetched, otherwise 0."""
    return QUESTIONS.load(spark, data_folder).select(*FETCH_COLUMNS, examples.outcome())


OUTCOMES_SQL = """
SELECT question_id, search_tag, fetched_at, (is_answered IS TRUE)::BIGINT AS outcome FROM questions
"""


def build_examples(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build labelled examples from complete rows whose cleaned body does not contain ``Error``."""
    return examples.to_examples(QUESTIONS.load_spread(spark, data_folder))


EXAMPLES_SQL = f"""
WITH {sql.examples_ctes("questions")}
SELECT question_id, question, outcome FROM examples
"""


def cleaning_rule_effects(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report how many bodies each cleaning rule changes and how much text it removes."""
    return examples.rule_effects(QUESTIONS.load_spread(spark, data_folder))


RULE_EFFECTS_SQL = f"""
WITH rule_0 AS (SELECT body AS after FROM questions WHERE body IS NOT NULL),
{", ".join(
    f'''rule_{n} AS (
        SELECT previous.after AS before, {sql.apply_cleaning_rule(n, "previous.after")} AS after
        FROM rule_{n - 1} previous
    )'''
    for n in range(1, 8)
)}
{" UNION ALL ".join(
    f'''SELECT {n} AS rule_number, count(*) FILTER (before <> after) AS bodies_changed,
               coalesce(sum(length(before)), 0)::BIGINT AS characters_before,
               coalesce(sum(length(after)), 0)::BIGINT AS characters_after
        FROM rule_{n}'''
    for n in range(1, 8)
)}
"""


def preparation_funnel_by_tag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report the rows dropped in preprocessing and the effect on class balance, per search tag."""
    return examples.funnel_by_tag(QUESTIONS.load_spread(spark, data_folder))


FUNNEL_SQL = f"""
SELECT search_tag, count(*) AS n_rows, count(*) FILTER (dropped IS NULL) AS n_incomplete,
       count(*) FILTER (dropped) AS n_error, count(*) FILTER (NOT dropped) AS n_kept,
       avg(answered) FILTER (dropped) AS answered_share_error,
       avg(answered) FILTER (NOT dropped) AS answered_share_kept
FROM (
    SELECT search_tag, (is_answered IS TRUE)::INTEGER AS answered,
           CASE WHEN title IS NOT NULL THEN contains({sql.clean_text("body")}, 'Error') END AS dropped
    FROM questions
)
GROUP BY ALL
"""
