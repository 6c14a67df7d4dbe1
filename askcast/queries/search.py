"""Queries that search and validate the log of fetched questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from askcast.operators import questions
from askcast.queries import sql_parts as sql
from askcast.sources.tables import QUESTIONS

FETCH_COLUMNS = ("question_id", "search_tag", "fetched_at")


def filter_tag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Filter the fetched rows to questions with the configured tag."""
    tagged = questions.filter_questions_by_tag(QUESTIONS.load(spark, data_folder))
    return tagged.select(*FETCH_COLUMNS, "title", "is_answered")


TAGGED_QUESTIONS_SQL = """
SELECT question_id, search_tag, fetched_at, title, is_answered
FROM questions WHERE list_contains(tags, 'machine-learning')
"""


def filter_todate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Filter the fetched rows to questions created at or before the configured cutoff."""
    filtered = questions.created_until(QUESTIONS.load(spark, data_folder))
    return filtered.select(*FETCH_COLUMNS, "creation_date", "title")


EARLY_QUESTIONS_SQL = """
SELECT question_id, search_tag, fetched_at, creation_date, title
FROM questions WHERE creation_date <= 1585699200
"""


def top_by_activity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the 300 most recently active questions, in three pages of 100."""
    return questions.rank_by_activity(QUESTIONS.load(spark, data_folder))


MOST_ACTIVE_SQL = f"""
WITH {sql.LATEST_QUESTIONS_CTE}
SELECT row_number() OVER (ORDER BY last_activity_date DESC, question_id)::INTEGER AS activity_rank,
       (activity_rank + 99) // 100 AS page, question_id, last_activity_date, title
FROM latest WHERE last_activity_date IS NOT NULL
QUALIFY activity_rank <= 300
"""


def search_pages_by_tag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reproduce the three result pages of the configured search for each tag."""
    return questions.rank_by_activity_per_tag(QUESTIONS.load(spark, data_folder))


MOST_ACTIVE_BY_TAG_SQL = f"""
WITH {sql.LATEST_QUESTIONS_CTE}
SELECT tag,
       row_number() OVER (PARTITION BY tag ORDER BY last_activity_date DESC, question_id)::INTEGER
           AS activity_rank,
       (activity_rank + 99) // 100 AS page, question_id, last_activity_date
FROM (SELECT *, unnest(list_distinct(tags)) AS tag FROM latest)
WHERE creation_date <= 1585699200 AND last_activity_date IS NOT NULL
QUALIFY activity_rank <= 300
"""


def join_tags(spark: SparkSession, data_folder: str) -> DataFrame:
    """Concatenate each fetched row's tags into a comma-separated string."""
    tags_text = array_join("tags", ",").alias("tags_text")
    return QUESTIONS.load(spark, data_folder).select(*FETCH_COLUMNS, tags_text)


JOINED_TAGS_SQL = """
SELECT question_id, search_tag, fetched_at,
       CASE WHEN tags IS NOT NULL THEN coalesce(array_to_string(tags, ','), '') END AS tags_text
FROM questions
"""


def check_completeness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Check whether the four required dataset fields are non-null in every fetched row."""
    return questions.summarize_completeness(QUESTIONS.load(spark, data_folder))


COMPLETENESS_SQL = """
SELECT count(*) AS n_rows, count(question_id) AS n_question_id, count(title) AS n_title,
       count(body) AS n_body, count(is_answered) AS n_is_answered,
       count(question_id || title || body || is_answered) AS n_complete,
       n_complete = n_rows AS complete
FROM questions
"""


def approx_questions_per_tag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the number of distinct questions per tag across all fetches."""
    return questions.estimate_questions_per_tag(QUESTIONS.load(spark, data_folder))
