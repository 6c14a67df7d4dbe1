"""Tests for the daily refresh job and the saved model history."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from askcast.models.classifier import EmptyTrainingSetError
from askcast.models.neural import NeuralModel, TrainingConfig
from askcast.models.word_vectors import WordVectorEncoder
from askcast.operators import relational
from askcast.plans import datasets, refresh
from askcast.plans.serving import evaluate_current_model
from askcast.scoring.evaluation import accuracy_by
from askcast.scoring.history import ModelHistory
from askcast.sources.splits import read_splits
from askcast.sources.tables import (
    EXAMPLES,
    REQUESTS,
    RESPONSES,
    SAVED_MODELS,
    WORD_VECTORS,
)
from tests import brute_force
from tests.comparison import assert_same_table
from tests.failures import stopped_at
from tests.rows import (
    STOP_LIST,
    to_dataframe,
    learnable_examples,
    learnable_responses,
    random_model,
    make_request,
    response,
    make_saved_model,
    word_vectors,
)


def assert_outputs_consistent(spark, output, metrics, expected_count):
    folder = refresh.get_published_folder(spark, output)
    splits = read_splits(spark, f"{folder}/splits")
    assert splits.count() == expected_count
    scored = refresh.load_published_model(spark, output).score(splits)
    stored_metrics = spark.read.schema(metrics.schema).json(f"{folder}/metrics")
    assert_same_table(
        stored_metrics, accuracy_by(scored, "split").select(*metrics.columns)
    )


@pytest.fixture
def run(spark, output):
    def run_daily_refresh(response_rows):
        responses = to_dataframe(spark, RESPONSES, response_rows)
        return refresh.refresh_logistic(
            responses, STOP_LIST, output, history=f"{output}/history"
        )

    return run_daily_refresh


@pytest.mark.parametrize(
    ("owner", "step", "call", "published_rows"),
    [
        (refresh, "fit_and_evaluate_logistic", 1, 200),
        (refresh, "write_marker", 1, 200),
        (datasets, "write_splits", 2, 120),
        (refresh, "write_metrics", 2, 120),
    ],
)
def test_published_outputs_stay_consistent_after_failure_at_any_step(
    spark, output, run, owner, step, call, published_rows
):
    metrics = run(learnable_responses(20))
    new_responses = learnable_responses(12, seed=1)
    with stopped_at(owner, step, call):
        run(new_responses)
    assert_outputs_consistent(spark, output, metrics, published_rows)
    assert_outputs_consistent(spark, output, run(new_responses), 120)
    assert refresh.get_published_folder(spark, output) == f"{output}/logistic"


def test_reruns_after_failure_overwrite_outputs_and_record_model_once(
    spark, output, run
):
    with pytest.raises(ValueError, match="no daily run"):
        refresh.load_published_model(spark, output)
    metrics = run(learnable_responses(20))
    new_responses = learnable_responses(12, seed=1)
    with stopped_at(refresh, "write_metrics"):
        run(new_responses)
    assert_outputs_consistent(spark, output, metrics, 200)

    for _ in range(2):
        assert_outputs_consistent(spark, output, run(new_responses), 120)
    assert sorted(path.name for path in Path(output).glob("*/")) == [
        "history",
        "logistic",
    ]
    history = ModelHistory(
        SAVED_MODELS.read(spark, f"{output}/history"), ["another", "list"]
    )
    assert (history.current_id(), history.models.count()) == (2, 2)
    assert history.current().is_close_to(refresh.load_published_model(spark, output))


def test_refresh_without_valid_responses_keeps_previous_run_published(spark, output):
    valid_rows = learnable_responses(10)
    invalid_rows = [response(1, None)]
    metrics = refresh.refresh_logistic(
        to_dataframe(spark, RESPONSES, valid_rows), STOP_LIST, output
    )
    with pytest.raises(EmptyTrainingSetError):
        refresh.refresh_logistic(
            to_dataframe(spark, RESPONSES, invalid_rows), STOP_LIST, output
        )
    assert_outputs_consistent(spark, output, metrics, 100)


def test_neural_refresh_does_not_overwrite_logistic_outputs(spark, output):
    responses = to_dataframe(spark, RESPONSES, learnable_responses(20))
    encoder = WordVectorEncoder(to_dataframe(spark, WORD_VECTORS, word_vectors(16)))
    lr_metrics = refresh.refresh_logistic(responses, STOP_LIST, output)
    before = lr_metrics.toArrow()
    config = TrainingConfig(max_epochs=3, batch_size=8, learning_rate=0.01)
    neural_metrics = refresh.refresh_neural(
        responses.limit(15), encoder, output, training=config
    )

    published = refresh.load_published_model(spark, output)
    assert isinstance(published, NeuralModel) and len(published.losses) == 3
    assert_outputs_consistent(spark, output, neural_metrics, 150)
    assert_same_table(
        spark.read.schema(lr_metrics.schema).json(f"{output}/logistic/metrics"), before
    )
    assert read_splits(spark, f"{output}/logistic/splits").count() == 200


def test_each_saved_model_uses_its_own_buckets_and_stop_words(spark):
    base, other = random_model(1), random_model(2)
    truncated = replace(other, idf=other.idf[:64], coefficients=other.coefficients[:64])
    models = [
        base,
        truncated,
        replace(base, stop_words=["vague", "model"]),
        random_model(4),
    ]
    rows = [
        make_saved_model(i, hours=i) | vars(model) for i, model in enumerate(models)
    ]
    rows[0]["stop_words"] = None
    history = ModelHistory(to_dataframe(spark, SAVED_MODELS, rows), STOP_LIST)

    text = "the vague model is a minimal example"
    requests = to_dataframe(
        spark, REQUESTS, [make_request(hour, text, hour) for hour in range(-1, 4)]
    )
    expected = [
        pytest.approx(brute_force.predict_probabilities(model, [text])[0])
        for model in models
    ]
    assert [row[2] for row in sorted(history.replay(requests).collect())] == [
        None,
        *expected,
    ]

    examples = [row | {"split": "val"} for row in learnable_examples(200)]
    texts, outcomes = (
        [row[name] for row in examples] for name in ("question", "outcome")
    )
    predictions = np.array(
        [brute_force.predict_probabilities(model, texts) > 0.5 for model in models]
    )
    results = sorted(
        history.backtest(to_dataframe(spark, EXAMPLES, examples)).collect()
    )
    assert [row.accuracy for row in results] == pytest.approx(
        (predictions == outcomes).mean(axis=1)
    )
    assert [row.changed for row in results] == [
        None,
        *np.diff(predictions, axis=0).sum(axis=1),
    ]


def test_metrics_are_stored_separately_per_model(spark, odd_data, output):
    splits = EXAMPLES.load(spark, odd_data)
    for model_id, examples in (
        (1, splits),
        (2, splits),
        (2, splits.where("split = 'val'")),
    ):
        history = ModelHistory(
            to_dataframe(spark, SAVED_MODELS, [make_saved_model(model_id)]), STOP_LIST
        )
        evaluate_current_model(examples, history, output)
    actual = spark.read.json(f"{output}/*").select("model_id", "split").collect()
    expected = {1: ["all", "test", "train", "val"], 2: ["all", "val"]}
    assert sorted(actual) == [
        (key, split) for key, names in expected.items() for split in names
    ]


def test_empty_history_has_no_current_model(spark):
    with pytest.raises(ValueError, match="no saved model"):
        ModelHistory(to_dataframe(spark, SAVED_MODELS, []), STOP_LIST).current()


def test_results_are_unchanged_when_history_exceeds_broadcast_limit(
    spark, odd_data, monkeypatch
):
    history = ModelHistory.load(spark, odd_data)
    examples = EXAMPLES.load(spark, odd_data)
    requests = REQUESTS.load(spark, odd_data)
    assert_same_table(
        history.backtest(examples, models_per_pass=2), history.backtest(examples)
    )

    expected = history.replay(requests).toArrow()
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    assert_same_table(history.replay(requests), expected)
