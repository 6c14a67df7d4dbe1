"""Pagination stop rules that handle late, duplicate and missing pages.

A feed is one paginated search. Each page is deduplicated to its readable response with the highest
id. Pages 1, 2, ... are kept up to the page limit, stopping *before* the first page that has no
readable response, is the last page, or exhausts the quota.

A single aggregation reduces each feed to one slot per page within the limit. This bounds its state
regardless of the number of responses, and lets batch and streaming jobs share the same code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bool_or,
    coalesce,
    col,
    get,
    inline,
    lit,
    max_by,
    size,
    struct,
    transform,
    when,
)

from askcast.operators.relational import look_up, total
from askcast.operators.responses import parse_paging
from askcast.settings import SearchSettings

_PAGING_COLUMNS = (
    "page",
    "response_id",
    "readable",
    "has_more",
    "quota_remaining",
    "item_count",
)


def _response_priority() -> Column:
    return struct("readable", "response_id")


def _aggregate_page_slots(max_pages: int, *extra_cols: str) -> Column:
    """Aggregate a feed into an array of each page's highest-priority response, null if missing."""
    response = struct(*_PAGING_COLUMNS, *extra_cols)
    slots = [
        max_by(response, when(col("page") == page, _response_priority()))
        for page in range(1, max_pages + 1)
    ]
    return array(*slots)


def _slots_before_stop(slots: Column) -> Column:
    """Return the slots before the first page that triggers a stop rule."""
    continue_flags = transform(
        slots,
        lambda r: coalesce(r["has_more"] & (r["quota_remaining"] != 0), lit(False)),
    )
    stop_position = array_position(array_append(continue_flags, False), False).cast(
        "int"
    )
    return F.slice(slots, 1, stop_position - 1)


def _sum_item_counts(slots: Column) -> Column:
    return aggregate(slots, lit(0).cast("bigint"), lambda acc, r: acc + r["item_count"])


def _kept_pages_per_feed(
    parsed: DataFrame, max_pages: int, *extra_cols: str
) -> DataFrame:
    candidates = parsed.where((col("page") <= max_pages) & col("readable"))
    feeds = candidates.groupBy("feed_id").agg(
        _aggregate_page_slots(max_pages, *extra_cols).alias("slots")
    )
    return feeds.select("feed_id", _slots_before_stop(col("slots")).alias("kept"))


def select_kept_responses(
    parsed: DataFrame, max_pages: int = SearchSettings.max_pages
) -> DataFrame:
    """Return the deduplicated response for each kept page, given ``parse_responses`` output."""
    feeds = _kept_pages_per_feed(parsed, max_pages, "search_tag", "fetched_at", "items")
    return feeds.select("feed_id", inline("kept"))


def select_kept_response_ids(
    parsed: DataFrame, max_pages: int = SearchSettings.max_pages
) -> DataFrame:
    """Like ``select_kept_responses``, but return only ``response_id`` and avoid reading items."""
    return (
        _kept_pages_per_feed(parsed, max_pages)
        .select(inline("kept"))
        .select("response_id")
    )


def count_items_by_feed(
    responses: DataFrame, max_pages: int = SearchSettings.max_pages
) -> DataFrame:
    """List each feed's kept ``pages`` as ``page, response_id, item_count, running_total`` structs.

    The array is empty if the feed's first page is not kept, which lets a stream retract pages.
    """

    def build_page_counts(response: Column) -> Column:
        return struct(
            *(
                response[name].alias(name)
                for name in ("page", "response_id", "item_count")
            ),
            _sum_item_counts(F.slice("kept", 1, response["page"])).alias(
                "running_total"
            ),
        )

    feeds = _kept_pages_per_feed(parse_paging(responses), max_pages)
    return feeds.select("feed_id", transform("kept", build_page_counts).alias("pages"))


def explode_page_counts(feeds: DataFrame) -> DataFrame:
    """Explode the output of ``count_items_by_feed`` into one row per kept page."""
    return feeds.select("feed_id", inline("pages"))


def summarize_stop_reasons(
    responses: DataFrame, max_pages: int = SearchSettings.max_pages
) -> DataFrame:
    """Report each feed's kept page count, stop reason, and kept and dropped item counts."""
    best_response = max_by(struct(*_PAGING_COLUMNS), _response_priority()).alias(
        "response"
    )
    pages = parse_paging(responses).groupBy("feed_id", "page").agg(best_response)
    feeds = (
        pages.select("feed_id", "response.*")
        .groupBy("feed_id")
        .agg(
            _aggregate_page_slots(max_pages).alias("slots"),
            total("item_count").alias("items_landed"),
        )
        .withColumn("kept", _slots_before_stop(col("slots")))
    )
    pages_kept = size("kept")
    items_kept = _sum_item_counts(col("kept"))
    stop_response = get("slots", pages_kept)
    stop_reason = (
        when(pages_kept == max_pages, "page_limit")
        .when(stop_response.isNull(), "missing")
        .when(~stop_response["readable"], "unreadable")
        .when(~stop_response["has_more"], "last_page")
        .otherwise("quota")
    )
    return feeds.select(
        "feed_id",
        pages_kept.alias("pages_kept"),
        stop_reason.alias("stop_reason"),
        items_kept.alias("items_kept"),
        (col("items_landed") - items_kept).alias("items_lost"),
    )


def filter_feeds_by_tag(responses: DataFrame, tag: str) -> DataFrame:
    """Return all responses from feeds that have at least one response for ``tag``.

    A feed normally has one tag, in which case this is a filter pushed down to the scan. One pass
    over the id and tag columns finds mixed-tag feeds, whose other responses the stop rules need.
    """
    matches_tag = col("search_tag") == tag
    is_mixed = (bool_or(matches_tag) & bool_or(~matches_tag)).alias("is_mixed")
    mixed_feeds = (
        responses.groupBy("feed_id").agg(is_mixed).where("is_mixed").select("feed_id")
    )
    other_responses = look_up(
        responses.where(~matches_tag), mixed_feeds, ["feed_id"], row_bytes=16
    )
    return responses.where(matches_tag).unionByName(other_responses)
