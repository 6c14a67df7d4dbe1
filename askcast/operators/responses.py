"""Parse raw responses from the paginated search API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, posexplode_outer, size, when

from askcast.functions.strict_json import parse_object
from askcast.operators.relational import with_column_no_pushdown

ITEM_FIELDS = (
    "question_id bigint, title string, body string, is_answered boolean, tags array<string>, "
    "creation_date bigint, last_activity_date bigint"
)

# The quota is considered low at or below this number of remaining requests.
LOW_QUOTA_THRESHOLD = 50


def parse_responses(responses: DataFrame, item_schema: str = ITEM_FIELDS) -> DataFrame:
    """Add ``readable, has_more, quota_remaining, items, item_count`` from each JSON ``payload``.

    A response is readable if its payload is a single well-formed object with all three top-level
    fields in their declared types; otherwise the parsed columns are null. Item fields not in
    ``item_schema`` are skipped without decoding.
    """
    schema = (
        f"items array<struct<{item_schema}>>, has_more boolean, quota_remaining int"
    )
    parsed = with_column_no_pushdown(
        responses, "_reply", parse_object(col("payload"), schema)
    )
    items, has_more, quota = (
        col("_reply")[name] for name in ("items", "has_more", "quota_remaining")
    )
    is_readable = items.isNotNull() & has_more.isNotNull() & quota.isNotNull()
    return parsed.select(
        *responses.columns,
        is_readable.alias("readable"),
        when(is_readable, has_more).alias("has_more"),
        when(is_readable, quota).alias("quota_remaining"),
        when(is_readable, items).alias("items"),
        when(is_readable, size(items)).alias("item_count"),
    )


def parse_paging(responses: DataFrame) -> DataFrame:
    """Parse only pagination metadata and item counts, for jobs that do not need the items."""
    return parse_responses(responses, "question_id bigint").drop("items")


def explode_items(
    parsed: DataFrame, *keep_cols: Column | str, outer: bool = False
) -> DataFrame:
    """Return one row per item with ``keep_cols``, a one-based ``item_position`` and its fields.

    With ``outer``, a response without items produces one row whose position and fields are null.
    """
    explode = posexplode_outer if outer else posexplode
    pages = parsed.select(*keep_cols, "items")
    col_names = pages.columns[:-1]
    items = pages.select(*col_names, explode("items").alias("_index", "_item"))
    return items.select(
        *col_names, (col("_index") + 1).alias("item_position"), "_item.*"
    )


def with_quota_status(responses: DataFrame) -> DataFrame:
    """Return each readable response with its request quota ``status``: exhausted, low or ok."""
    quota = col("quota_remaining")
    status = (
        when(quota == 0, "exhausted")
        .when(quota <= LOW_QUOTA_THRESHOLD, "low")
        .otherwise("ok")
    )
    readable = parse_paging(responses).where("readable")
    return readable.select(
        "response_id", "feed_id", "page", quota, status.alias("status")
    )
