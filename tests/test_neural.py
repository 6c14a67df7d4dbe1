"""Tests for the neural classifier's gradients, training and persistence."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, ln

from askcast.models import network, neural, task_sums
from askcast.models.classifier import EmptyTrainingSetError
from askcast.models.neural import TrainingConfig, fit_neural_model
from askcast.models.storage import load_classifier, save_model
from askcast.models.word_vectors import WordVectorEncoder
from askcast.operators import relational
from askcast.plans.training import train_neural
from askcast.queries import training
from askcast.scoring.requests import answer_requests
from askcast.sources.tables import EXAMPLES, REQUESTS, WORD_VECTORS
from tests.comparison import (
    assert_same_table,
    max_partition_fraction,
    get_physical_plan,
)
from tests.failures import fail_first_attempt, stopped_at
from tests.rows import make_example, to_dataframe, learnable_examples, word_vectors

SHORT_TRAINING = TrainingConfig(max_epochs=4)


@pytest.fixture(scope="module")
def encoder(spark):
    return WordVectorEncoder(to_dataframe(spark, WORD_VECTORS, word_vectors(32)))


def accuracy_gain_over_majority_baseline(metrics, *splits):
    """Return the pooled accuracy on the given splits minus the majority-class baseline."""
    rows = [row for row in metrics if row.split in splits]
    n = sum(row.n for row in rows)
    n_answered = sum(row.answered for row in rows)
    return (
        sum(row.accuracy * row.n for row in rows) - max(n_answered, n - n_answered)
    ) / n


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 5))
    outcomes = rng.integers(2, size=20)
    parameters = rng.normal(size=len(network.initial_parameters(5, 3, rng)))
    loss_diffs = [
        network.log_loss(parameters + step, x, outcomes)
        - network.log_loss(parameters - step, x, outcomes)
        for step in 1e-6 * np.eye(len(parameters))
    ]
    gradient = network.gradient(parameters, x, outcomes)
    np.testing.assert_allclose(gradient, np.array(loss_diffs) / 2e-6, atol=1e-6)


def test_training_stops_on_plateau_or_max_epochs():
    config = TrainingConfig(max_epochs=40, tolerance=0.01, patience=2)
    assert not config.is_done([0.5, 0.5, 0.5])
    assert not config.is_done([0.5, 0.494, 0.488, 0.482])
    assert not config.is_done([0.5, 0.5, 0.6, 0.5])
    assert not config.is_done([0.5 - epoch / 1000 for epoch in range(30)])
    assert config.is_done([0.6, 0.5, 0.504, 0.495, 0.51, 0.49])
    assert config.is_done(range(40))


def test_training_past_early_stopping_barely_reduces_loss(spark, encoder):
    df = to_dataframe(spark, EXAMPLES, learnable_examples(3000))
    losses = fit_neural_model(df, encoder).losses
    extended_losses = fit_neural_model(
        df, encoder, TrainingConfig(3 * len(losses), tolerance=0)
    ).losses
    assert len(losses) < 150 and extended_losses[: len(losses)] == losses
    assert np.mean(losses[-5:]) - np.mean(extended_losses[-20:]) < 0.003


@pytest.mark.parametrize(("lanes", "tasks"), [(7, 7), (2, 7), (1, None)])
def test_sum_over_tasks_adds_all_partial_arrays(spark, monkeypatch, lanes, tasks):
    size = 70_000
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 8 * size * lanes)

    def compute_partial_sum(batches):
        return np.arange(size) * sum(batch["id"].to_numpy().sum() for batch in batches)

    sums = task_sums.sum_over_tasks(
        spark.range(0, 5, 1, 7), compute_partial_sum, size, tasks=tasks
    )
    np.testing.assert_array_equal(sums, np.arange(size) * 10)


def test_model_depends_on_seed_but_not_row_order_or_task_retries(spark, encoder):
    examples = learnable_examples(600)
    df = to_dataframe(spark, EXAMPLES, examples)
    reversed_df = to_dataframe(spark, EXAMPLES, examples[::-1])
    baseline = fit_neural_model(df, encoder, SHORT_TRAINING)
    retried = fit_neural_model(
        fail_first_attempt(reversed_df.repartition(2)), encoder, SHORT_TRAINING
    )
    reseeded = fit_neural_model(df, encoder, TrainingConfig(max_epochs=4, seed=-1))
    np.testing.assert_array_equal(baseline.parameters, retried.parameters)
    assert baseline.losses == retried.losses != reseeded.losses


def test_cache_eviction_between_epochs_does_not_change_losses(
    spark, encoder, monkeypatch
):
    df = to_dataframe(spark, EXAMPLES, learnable_examples(600))
    expected = fit_neural_model(df, encoder, SHORT_TRAINING)

    def clear_cache_and_sum(*args, **kwargs):
        spark.catalog.clearCache()
        return task_sums.sum_over_tasks(*args, **kwargs)

    monkeypatch.setattr(neural, "sum_over_tasks", clear_cache_and_sum)
    assert fit_neural_model(df, encoder, SHORT_TRAINING).losses == expected.losses


def test_last_logged_loss_matches_fitted_model_loss_on_all_rows(spark, encoder):
    df = to_dataframe(
        spark, EXAMPLES, learnable_examples(600) + [make_example(0, "vague", 1)] * 300
    )
    model = fit_neural_model(df, encoder, SHORT_TRAINING)
    true_class_probability = F.abs(1 - col("outcome") - col("probability"))
    assert len(model.losses) == 4
    assert model.losses[-1] == pytest.approx(
        model.score(df).agg(avg(-ln(true_class_probability))).first()[0], abs=1e-5
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    duplicates_df = to_dataframe(spark, EXAMPLES, [make_example(1, "same")] * 800)
    df = duplicates_df.unionByName(
        to_dataframe(spark, EXAMPLES, learnable_examples(100) * 2)
    )
    sharded_df = neural._shuffle_into_shards(df, n=1000, shards=4, seed=0)
    assert max_partition_fraction(sharded_df) < 0.3
    assert_same_table(sharded_df.drop("draw"), df)


def test_trains_with_encoder_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 2000)
    join_encoder = WordVectorEncoder(
        to_dataframe(spark, WORD_VECTORS, word_vectors(32))
    )
    df = to_dataframe(spark, EXAMPLES, learnable_examples(2000))
    model = fit_neural_model(
        df.where("split = 'train'"), join_encoder, TrainingConfig(max_epochs=8)
    )
    held_out_df = model.score(df.where("split <> 'train'"))
    assert held_out_df.selectExpr("avg(int(prediction = outcome))").first()[0] > 0.85


@pytest.mark.parametrize("outcome", [0, 1])
def test_learns_outcome_from_single_row_with_null_text(spark, encoder, outcome):
    df = to_dataframe(spark, EXAMPLES, [make_example(1, None, outcome)])
    model = fit_neural_model(df, encoder, SHORT_TRAINING)
    assert (
        np.isfinite(model.losses).all()
        and model.score(df).first().prediction == outcome
    )


def test_empty_training_set_raises(spark, encoder, output):
    held_out_df = to_dataframe(spark, EXAMPLES, [make_example(1, "text", split="val")])
    for optional_encoder in (encoder, None):
        with pytest.raises(EmptyTrainingSetError):
            train_neural(
                held_out_df, optional_encoder, f"{output}/models", f"{output}/metrics"
            )


def test_saved_model_round_trips_and_partial_save_is_rejected(spark, encoder, output):
    df = to_dataframe(spark, EXAMPLES, learnable_examples(200))
    model = fit_neural_model(df, encoder, SHORT_TRAINING)
    path = save_model(spark, PipelineModel([model]), output, "a model")
    with stopped_at(WordVectorEncoder, "save"):
        save_model(spark, PipelineModel([model]), output, "a model")
    with pytest.raises(ValueError, match="no completely saved model"):
        load_classifier(spark, path)

    save_model(spark, PipelineModel([model]), output, "a model")
    save_model(spark, PipelineModel.load(path), output, "a model")
    loaded = load_classifier(spark, path)
    assert loaded.losses == model.losses
    assert spark.read.json(f"{path}/training_log").count() == len(model.losses)
    assert_same_table(loaded.score(df), model.score(df))
    assert_same_table(PipelineModel.load(path).transform(df), model.score(df))
    assert get_physical_plan(loaded.score(df)).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("tables", ["learnable_data", "medium_data"])
def test_training_loss_converges_well_below_baseline(spark, request, tables):
    data_folder = request.getfixturevalue(tables)
    epochs, losses = zip(*sorted(training.fit_neural(spark, data_folder).collect()))
    train_df = EXAMPLES.load(spark, data_folder).where("split = 'train'")
    prior = train_df.agg(avg("outcome")).first()[0]
    baseline_loss = -prior * math.log(prior) - (1 - prior) * math.log(1 - prior)
    assert epochs == tuple(range(1, len(epochs) + 1)) and len(epochs) <= 150
    assert 0 <= losses[-1] < min(losses[0], baseline_loss - 0.1)
    assert len(epochs) == 150 or losses[len(epochs) // 2] - losses[-1] < 0.005


@pytest.mark.parametrize("tables", ["learnable_data", "medium_data"])
@pytest.mark.parametrize(
    "query",
    [
        training.train_embedding_classifier,
        training.train_corpus_embedding_classifier,
        training.refresh_embedding_model,
        training.refresh_model,
    ],
)
def test_held_out_accuracy_beats_majority_baseline(spark, request, query, tables):
    metrics = query(spark, request.getfixturevalue(tables)).collect()
    assert accuracy_gain_over_majority_baseline(metrics, "train") > 0.08
    assert accuracy_gain_over_majority_baseline(metrics, "val", "test") > 0.08


def test_identical_texts_get_identical_probabilities_across_partitions(spark):
    wide_encoder = WordVectorEncoder(
        to_dataframe(spark, WORD_VECTORS, word_vectors(512))
    )
    df = to_dataframe(spark, EXAMPLES, learnable_examples(211) * 7)
    scored = (
        fit_neural_model(df, wide_encoder, SHORT_TRAINING)
        .score(df.repartition(5))
        .collect()
    )
    assert len({(row.question, row.probability) for row in scored}) == len(
        {row.question for row in scored}
    )


def test_comparison_counts_match_predictions_of_each_classifier(spark, odd_data):
    logistic_scores, neural_scores = (
        sorted(query(spark, odd_data).collect())
        for query in (training.score_splits, training.score_splits_neural)
    )
    contingency = Counter(
        (a.split, a.prediction == a.outcome, b.prediction == b.outcome)
        for a, b in zip(logistic_scores, neural_scores, strict=True)
    )
    outcome_counts = Counter((row.split, row.outcome) for row in logistic_scores)
    majority_class = int(outcome_counts["train", 1] >= outcome_counts["train", 0])
    assert sorted(training.compare_classifiers(spark, odd_data).collect()) == [
        (
            split,
            outcome_counts[split, 0] + outcome_counts[split, 1],
            outcome_counts[split, majority_class],
            *(
                contingency[split, logistic_ok, neural_ok]
                for logistic_ok in (True, False)
                for neural_ok in (True, False)
            ),
        )
        for split in ("test", "train", "val")
    ]


def test_loaded_neural_model_scores_every_valid_request(spark, odd_data):
    responses = training.train_and_score_requests_neural(spark, odd_data).collect()
    assert sorted(row.request_id for row in responses) == sorted(
        [*range(1, 15), 4, 5, 6, 70]
    )
    assert all(
        row.response == f'{{"prediction":"{row.prediction}"}}' for row in responses
    )

    encoder = WordVectorEncoder(WORD_VECTORS.load(spark, odd_data))
    in_memory_model = fit_neural_model(
        EXAMPLES.load(spark, odd_data).where("split = 'train'"), encoder
    )
    expected_df = answer_requests(
        REQUESTS.load(spark, odd_data), in_memory_model
    ).dropna(subset="response")
    assert sorted(responses) == sorted(
        expected_df.select(*responses[0].asDict()).collect()
    )
    assert len({row.probability for row in responses}) > 3
