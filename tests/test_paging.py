"""Tests for the pagination stop rules against a sequential reference implementation."""

import json
import random

import pytest

from askcast.operators import paging
from askcast.operators.responses import explode_items, parse_responses
from askcast.sources.tables import RESPONSES
from tests.rows import to_dataframe, random_feeds


def fetch_pages(feed: list[dict], max_pages: int) -> tuple[list[dict], str, int]:
    """Page through a feed and return the kept responses, stop reason and landed item count.

    The count covers the latest response with a payload for every page, whether kept or not.
    """
    sorted_responses = sorted(feed, key=lambda response: response["response_id"])
    latest_by_page = {
        r["page"]: r | json.loads(r["payload"])
        for r in sorted_responses
        if r["payload"]
    }
    landed_count = sum(len(r["items"]) for r in latest_by_page.values())
    kept = []
    for page in range(1, max_pages + 1):
        if page not in latest_by_page:
            has_landed = any(r["page"] == page for r in feed)
            return kept, "unreadable" if has_landed else "missing", landed_count
        if not latest_by_page[page]["has_more"]:
            return kept, "last_page", landed_count
        if latest_by_page[page]["quota_remaining"] == 0:
            return kept, "quota", landed_count
        kept.append(latest_by_page[page])
    return kept, "page_limit", landed_count


@pytest.mark.parametrize("max_pages", [1, 3, 4])
def test_paging_matches_reference_on_random_feeds(spark, max_pages):
    responses = random_feeds(random.Random(max_pages), 150)
    expected_reasons = []
    expected_counts = []
    expected_items = []
    for feed_id in {r["feed_id"] for r in responses}:
        kept, reason, landed_count = fetch_pages(
            [r for r in responses if r["feed_id"] == feed_id], max_pages
        )
        total = 0
        for r in kept:
            total += len(r["items"])
            expected_counts.append(
                (feed_id, r["page"], r["response_id"], len(r["items"]), total)
            )
            for position, item in enumerate(r["items"], start=1):
                expected_items.append(
                    (feed_id, r["page"], position, item["question_id"])
                )
        expected_reasons.append(
            (feed_id, len(kept), reason, total, landed_count - total)
        )
    assert len({reason for _, _, reason, _, _ in expected_reasons}) == 5

    responses_df = to_dataframe(spark, RESPONSES, responses)
    kept = paging.select_kept_responses(
        parse_responses(responses_df, "question_id bigint"), max_pages
    )
    feed_counts_df = paging.count_items_by_feed(responses_df, max_pages)
    assert sorted(
        paging.summarize_stop_reasons(responses_df, max_pages).collect()
    ) == sorted(expected_reasons)
    assert sorted(paging.explode_page_counts(feed_counts_df).collect()) == sorted(
        expected_counts
    )
    assert sorted(explode_items(kept, "feed_id", "page").collect()) == sorted(
        expected_items
    )
