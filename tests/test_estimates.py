"""Tests that compare the approximate reports with exact counts and quantiles."""

import math
from collections import defaultdict
from datetime import UTC

import pytest

from askcast.operators.questions import estimate_questions_per_tag
from askcast.queries import features, search, serving
from askcast.scoring.evaluation import accuracy_by, estimate_accuracy
from askcast.sources.tables import EXAMPLES, QUESTIONS, REQUESTS, load_stop_list
from tests import brute_force
from tests.comparison import run_sql
from tests.rows import to_dataframe, learnable_examples, random_model


@pytest.fixture(params=["medium_data", "odd_data", "empty_data"])
def data_folder(request):
    return request.getfixturevalue(request.param)


def about(expected):
    return pytest.approx(expected, rel=0.03)


def test_approx_questions_per_tag_is_within_tolerance(spark, data_folder):
    rows_by_tag = defaultdict(list)
    for row in brute_force.read_rows(data_folder, QUESTIONS):
        rows_by_tag[row["search_tag"]].append(row)
    assert sorted(search.approx_questions_per_tag(spark, data_folder).collect()) == [
        (
            tag,
            len(rows),
            about(len({row["question_id"] for row in rows})),
            about(len({row["question_id"] for row in rows if row["is_answered"]})),
        )
        for tag, rows in sorted(rows_by_tag.items())
    ]


def test_question_estimates_are_within_tolerance_at_high_cardinality(spark):
    questions = spark.range(900_000).selectExpr(
        "id % 300000 * 1000003 AS question_id",
        "'r' AS search_tag",
        "id % 3 = 0 AS is_answered",
    )
    expected = ("r", 900_000, about(300_000), about(100_000))
    assert estimate_questions_per_tag(questions).collect() == [expected]


def test_approx_distinct_stems_is_within_tolerance(spark, data_folder):
    stop_words = load_stop_list(spark, data_folder)
    stems_by_split = defaultdict(list, all=[])
    for row in brute_force.read_rows(data_folder, EXAMPLES):
        for split in (row["split"], "all"):
            stems_by_split[split] += brute_force.stems(row["question"], stop_words)
    assert sorted(features.approx_distinct_stems(spark, data_folder).collect()) == [
        (split, len(stems), about(len(set(stems))))
        for split, stems in sorted(stems_by_split.items())
    ]


def test_approx_daily_quantiles_match_exact_quantiles(spark, data_folder):
    scores = run_sql(serving.RESPONSES_SQL, data_folder).to_pydict()
    requests = {
        row["request_id"]: row for row in brute_force.read_rows(data_folder, REQUESTS)
    }
    probs_by_day = defaultdict(list)
    for request_id, prob in dict(
        zip(scores["request_id"], scores["probability"])
    ).items():
        probs_by_day[requests[request_id]["received_at"].astimezone(UTC).date()].append(
            prob
        )

    for day, n, *quantiles in serving.approx_probability_quantiles(
        spark, data_folder
    ).collect():
        probs = sorted(probs_by_day.pop(day))
        assert n == len(probs)
        assert quantiles == pytest.approx(
            [probs[math.ceil(q * n) - 1] for q in (0.1, 0.5, 0.9)]
        )
    assert not probs_by_day


def test_samples_only_splits_larger_than_sample_size(spark):
    examples = to_dataframe(spark, EXAMPLES, learnable_examples(10_000))
    model = random_model()
    exact = dict(
        accuracy_by(model.score(examples), "split")
        .select("split", "accuracy")
        .collect()
    )
    estimates = sorted(estimate_accuracy(examples, model, sample_size=2000).collect())
    assert estimates == [
        ("test", 2000, 2000, exact["test"]),
        (
            "train",
            6000,
            pytest.approx(2000, rel=0.1),
            pytest.approx(exact["train"], abs=0.04),
        ),
        ("val", 2000, 2000, exact["val"]),
    ]
    assert (
        sorted(estimate_accuracy(examples.repartition(7), model, 2000).collect())
        == estimates
    )
