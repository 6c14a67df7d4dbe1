"""Physical plan checks that guard against performance regressions on large tables."""

import re

import pytest

from askcast.queries import (
    cleaning,
    datasets,
    evaluation,
    features,
    ingest,
    search,
    serving,
)
from tests.comparison import (
    get_physical_plan,
    count_shuffles_with_column,
    written_plans,
)

EXPECTED_SHUFFLE_COUNTS = {
    cleaning.build_examples: 0,
    ingest.explode_questions: 0,
    features.hashing_tf: 0,
    features.embed_documents: 0,
    serving.score_raw_text: 0,
    ingest.page_cutoff: 1,
    ingest.ingest_counts: 1,
    search.top_by_activity: 1,
    serving.score_requests_as_of: 1,
    evaluation.accuracy_by_tag: 1,
    evaluation.backtest_saved_models: 1,
    serving.explain_predictions: 2,
}


@pytest.mark.parametrize(
    "query", EXPECTED_SHUFFLE_COUNTS, ids=lambda query: query.__name__
)
def test_plan_has_expected_shuffles_and_no_cross_joins_or_pickled_udfs(
    spark, odd_data, query
):
    plan = get_physical_plan(query(spark, odd_data))
    assert len(re.findall(r"\bExchange\b", plan)) == EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)


@pytest.mark.parametrize(
    "query",
    [
        search.search_pages_by_tag,
        serving.rank_unanswered_questions,
        serving.explain_predictions,
    ],
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(
    spark, odd_data, query
):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(query(spark, odd_data)),
    )


def test_filters_do_not_repeat_cleaning_parsing_or_stemming(spark, odd_data):
    baseline_count = get_physical_plan(cleaning.clean_html(spark, odd_data)).count(
        "regexp_replace("
    )
    assert (
        get_physical_plan(cleaning.build_examples(spark, odd_data)).count(
            "regexp_replace("
        )
        == baseline_count
        > 0
    )
    assert (
        get_physical_plan(ingest.page_cutoff(spark, odd_data)).count("from_json(") == 1
    )
    assert (
        get_physical_plan(serving.explain_predictions(spark, odd_data)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_search_parses_each_payload_once(spark, small_data):
    with written_plans() as plans:
        datasets.prepare_tag_dataset(spark, small_data)
    assert (
        "".join(plans).count("from_json(")
        == "".join(plans).count("search_responses")
        == 1
    )


def test_per_tag_datasets_shuffle_text_columns_once(spark, odd_data):
    with written_plans() as plans:
        datasets.prepare_datasets_per_tag(spark, odd_data)
    assert count_shuffles_with_column("(question|title|body)", "".join(plans)) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_data):
    date_filter_plan = get_physical_plan(
        search.filter_todate(spark, odd_data), "formatted"
    )
    assert (
        "LessThanOrEqual(creation_date,1585699200)" in date_filter_plan
        and "body" not in date_filter_plan
    )
    assert "EqualTo(split,train)" in get_physical_plan(
        features.fit_idf(spark, odd_data), "formatted"
    )
    assert "LessThanOrEqual(page,3)" in get_physical_plan(
        ingest.page_cutoff(spark, odd_data), "formatted"
    )
    assert "body" not in get_physical_plan(
        search.search_pages_by_tag(spark, odd_data), "formatted"
    )
