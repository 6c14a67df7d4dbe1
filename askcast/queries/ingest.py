"""Queries on the landed search API responses."""

from pyspark.sql import DataFrame, SparkSession

from askcast.operators import paging
from askcast.operators.responses import (
    explode_items,
    with_quota_status,
    parse_responses,
)
from askcast.plans.ingest import (
    audit_responses,
    load_current_questions,
    merge_responses,
)
from askcast.queries import sql_parts as sql
from askcast.sources.folders import new_folder
from askcast.sources.tables import QUESTIONS, RESPONSES


def scan_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each response's pagination fields. Malformed responses are quarantined and marked unreadable."""
    pages = audit_responses(
        RESPONSES.load(spark, data_folder), new_folder(spark, "pages")
    )
    return pages.select(
        "response_id",
        "feed_id",
        "page",
        "readable",
        "has_more",
        "quota_remaining",
        "item_count",
    )


PAGING_FIELDS_SQL = f"""
WITH {sql.LANDED_CTES}
SELECT response_id, feed_id, page, item_count IS NOT NULL AS readable, has_more, quota_remaining,
       item_count
FROM search_responses LEFT JOIN readable USING (response_id, feed_id, page)
"""


def explode_questions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Explode readable responses into one typed row per item, with its position in the response."""
    return explode_items(
        parse_responses(RESPONSES.load(spark, data_folder)), "response_id"
    )


LANDED_ITEMS_SQL = f"""
WITH {sql.LANDED_CTES}
SELECT * EXCLUDE (feed_id, search_tag, page, fetched_at) FROM landed_items
"""


def page_cutoff(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the items kept for each feed after applying the pagination stop conditions."""
    item_schema = "question_id bigint, title string, body string, is_answered boolean"
    parsed = parse_responses(RESPONSES.load(spark, data_folder), item_schema)
    return explode_items(paging.select_kept_responses(parsed), "feed_id", "page")


KEPT_ITEMS_SQL = f"""
WITH {sql.LANDED_CTES}, {sql.KEPT_PAGES_CTES}
SELECT feed_id, page, item_position, question_id, title, body, is_answered
FROM landed_items SEMI JOIN kept USING (response_id)
"""


def quota_status(spark: SparkSession, data_folder: str) -> DataFrame:
    """Classify each readable response's remaining API quota as ok, low or exhausted."""
    return with_quota_status(RESPONSES.load(spark, data_folder))


QUOTA_STATUS_SQL = f"""
WITH {sql.LANDED_CTES}
SELECT response_id, feed_id, page, quota_remaining,
       CASE WHEN quota_remaining = 0 THEN 'exhausted'
            WHEN quota_remaining <= 50 THEN 'low' ELSE 'ok' END AS status
FROM readable
"""


def ingest_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count the items on each kept page, with a running total per feed."""
    return paging.explode_page_counts(
        paging.count_items_by_feed(RESPONSES.load(spark, data_folder))
    )


PAGE_COUNTS_SQL = f"""
WITH {sql.LANDED_CTES}, {sql.KEPT_PAGES_CTES}
SELECT feed_id, page, response_id, item_count,
       sum(item_count) OVER (PARTITION BY feed_id ORDER BY page)::BIGINT AS running_total
FROM kept
"""


def feed_stop_reasons(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report why pagination stopped for each feed and how many landed items were dropped."""
    return paging.summarize_stop_reasons(RESPONSES.load(spark, data_folder))


STOP_REASONS_SQL = f"""
WITH {sql.LANDED_CTES}, {sql.KEPT_PAGES_CTES},
feeds AS (
    SELECT feed_id, count(kept.page)::INTEGER AS pages_kept,
           coalesce(sum(kept.item_count), 0)::BIGINT AS items_kept,
           coalesce(sum(counting.item_count), 0)::BIGINT AS items_landed
    FROM (SELECT DISTINCT feed_id FROM search_responses)
    LEFT JOIN counting USING (feed_id)
    LEFT JOIN kept USING (feed_id, response_id)
    GROUP BY ALL
)
SELECT f.feed_id, pages_kept,
       CASE WHEN pages_kept = 3 THEN 'page_limit'
            WHEN NOT EXISTS (
                FROM search_responses r WHERE r.feed_id = f.feed_id AND r.page = pages_kept + 1
            ) THEN 'missing'
            WHEN c.page IS NULL THEN 'unreadable'
            WHEN NOT c.has_more THEN 'last_page' ELSE 'quota' END AS stop_reason,
       items_kept, items_landed - items_kept AS items_lost
FROM feeds f LEFT JOIN counting c ON c.feed_id = f.feed_id AND c.page = pages_kept + 1
"""


def merge_landed_questions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the landed items into the current questions table and return the result."""
    output_path = new_folder(spark, "merge")
    load_current_questions(QUESTIONS.load(spark, data_folder), output_path)
    merged = merge_responses(RESPONSES.load(spark, data_folder), output_path)
    return merged.select(
        "question_id", "fetched_at", "title", "body", "is_answered", "origin"
    )


MERGED_QUESTIONS_SQL = f"""
WITH {sql.LANDED_CTES}, {sql.LATEST_QUESTIONS_CTE},
landed AS (
    FROM landed_items WHERE question_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY question_id ORDER BY fetched_at DESC, response_id DESC, item_position DESC
    ) = 1
),
changes AS (
    SELECT question_id, l.fetched_at, l.title, l.body, l.is_answered,
           if(s.fetched_at IS NULL, 'inserted', 'updated') AS origin
    FROM landed l LEFT JOIN latest s USING (question_id)
    WHERE s.fetched_at IS NULL OR l.fetched_at > s.fetched_at
)
FROM changes
UNION ALL
SELECT question_id, fetched_at, title, body, is_answered, 'kept'
FROM latest ANTI JOIN changes USING (question_id)
"""
