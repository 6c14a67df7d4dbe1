"""Tests for the logistic classifier against a reference that exactly minimises its objective."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array

from askcast.models import per_tag
from askcast.models.classifier import EmptyTrainingSetError
from askcast.models.logistic import LogisticModel
from askcast.models.per_tag import fit_per_tag
from askcast.models.pipeline import fit_pipeline
from askcast.models.storage import load_classifier
from askcast.operators.features import with_terms
from askcast.plans import training as jobs
from askcast.plans.selection import tune_logistic
from askcast.queries import datasets, serving, training
from askcast.scoring.evaluation import accuracy_by
from askcast.settings import SearchSettings
from askcast.sources.tables import EXAMPLES, QUESTIONS, STOP_WORDS
from tests import brute_force
from tests.comparison import assert_same_table, run_sql
from tests.rows import STOP_LIST, make_example, to_dataframe, learnable_examples


def filter_by_split(examples, split):
    return [row for row in examples if row["split"] == split]


def load_examples_and_reference_model(data_folder, strength=0.3):
    examples = brute_force.read_rows(data_folder, EXAMPLES)
    stop_words = [row["word"] for row in brute_force.read_rows(data_folder, STOP_WORDS)]
    return examples, brute_force.fit_exact_model(
        filter_by_split(examples, "train"), stop_words, strength
    )


def assert_accuracy_within_bounds(accuracy, model, examples):
    low, high = brute_force.accuracy_range(model, examples)
    assert low - 1e-12 <= accuracy <= high + 1e-12


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (training.fit_logistic, "medium_data"),
        (training.fit_logistic, "odd_data"),
        (training.save_model, "learnable_data"),
    ],
)
def test_weights_minimise_objective(spark, request, query, tables):
    data_folder = request.getfixturevalue(tables)
    examples, reference = load_examples_and_reference_model(data_folder)
    buckets, idf, coefficients = zip(*sorted(query(spark, data_folder).collect()))
    assert buckets == tuple(range(-1, 1000)) and idf[0] is None
    np.testing.assert_allclose(idf[1:], reference.idf, atol=1e-12)
    assert not np.any(np.array(coefficients[1:])[reference.idf == 0])

    fitted = LogisticModel(
        coefficients[0], idf[1:], coefficients[1:], reference.stop_words
    )
    train = filter_by_split(examples, "train")
    assert (
        brute_force.objective(fitted, train) - brute_force.objective(reference, train)
        < 1e-9
    )


def test_probabilities_match_reference_model(spark, medium_data):
    examples, reference = load_examples_and_reference_model(medium_data)
    scored = {
        row.example_id: row
        for row in training.score_splits(spark, medium_data).collect()
    }
    actual = [scored.pop(row["example_id"]) for row in examples]
    expected = brute_force.predict_probabilities(
        reference, [row["question"] for row in examples]
    )
    np.testing.assert_allclose([row.probability for row in actual], expected, atol=1e-4)
    assert (
        all(row.prediction == (row.probability > 0.5) for row in actual) and not scored
    )


@pytest.mark.parametrize(
    "query", [training.train_tfidf_classifier, training.fit_tfidf_stages]
)
def test_accuracies_match_reference_model(spark, learnable_data, query):
    examples, reference = load_examples_and_reference_model(learnable_data)
    metrics = query(spark, learnable_data).collect()
    assert sorted(row.split for row in metrics) == ["test", "train", "val"]
    for row in metrics:
        assert row.n == len(filter_by_split(examples, row.split))
        assert_accuracy_within_bounds(
            row.accuracy, reference, filter_by_split(examples, row.split)
        )


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (training.refresh_model, datasets.DATASET_SQL),
        (training.refresh_tag_model, datasets.TAG_DATASET_SQL),
    ],
    ids=["all responses", "one search"],
)
def test_daily_refresh_metrics_match_reference_model(
    spark, learnable_data, query, dataset
):
    examples = run_sql(dataset, learnable_data).to_pylist()
    reference = brute_force.fit_exact_model(
        filter_by_split(examples, "train"), STOP_LIST
    )
    metrics = query(spark, learnable_data).collect()
    assert sum(row.n for row in metrics) == len(examples)
    for row in metrics:
        rows = filter_by_split(examples, row.split)
        assert (row.n, row.answered) == (
            len(rows),
            sum(example["outcome"] for example in rows),
        )
        assert_accuracy_within_bounds(row.accuracy, reference, rows)


def test_loaded_model_request_scores_match_reference_model(spark, odd_data):
    _, reference = load_examples_and_reference_model(odd_data)
    requests = run_sql(serving.REQUEST_TEXTS_SQL, odd_data).to_pylist()
    ids, texts = zip(
        *sorted((r["request_id"], r["question"]) for r in requests if r["valid"])
    )
    scored = sorted(training.train_and_score_requests(spark, odd_data).collect())
    assert tuple(row.request_id for row in scored) == ids
    expected = brute_force.predict_probabilities(
        reference, [brute_force.clean_text(text) for text in texts]
    )
    np.testing.assert_allclose([row.probability for row in scored], expected, atol=1e-4)


def test_saved_pipeline_and_extracted_weights_give_same_predictions(spark, output):
    examples = to_dataframe(spark, EXAMPLES, learnable_examples(300))
    fit_pipeline(examples.where("split = 'train'"), STOP_LIST).save(output)
    expected = PipelineModel.load(output).transform(examples)
    actual = load_classifier(spark, output).score(examples)

    probability = vector_to_array("probability")[1].alias("probability")
    assert_same_table(
        actual, expected.select(*examples.columns, probability, "prediction")
    )
    evaluator = MulticlassClassificationEvaluator(
        labelCol="outcome", metricName="accuracy"
    )
    assert accuracy_by(actual).first().accuracy == pytest.approx(
        evaluator.evaluate(expected)
    )


@pytest.mark.parametrize("outcome", [0, 1])
@pytest.mark.parametrize("n", [1, 9])
def test_model_trained_on_single_class_always_predicts_it(spark, outcome, n):
    examples = to_dataframe(
        spark, EXAMPLES, [row | {"outcome": outcome} for row in learnable_examples(n)]
    )
    model = LogisticModel.fit(examples, STOP_LIST)
    assert not any(model.coefficients) and np.isfinite(model.intercept)
    assert {row.prediction for row in model.score(examples).collect()} == {outcome}


def test_predicts_class_prior_when_examples_have_no_text(spark):
    examples = to_dataframe(
        spark, EXAMPLES, [make_example(i, None, int(i > 0)) for i in range(4)]
    )
    scored = LogisticModel.fit(examples, []).score(examples)
    assert scored.first().probability == pytest.approx(0.75)


def test_raises_on_empty_training_set(spark, output):
    held_out = to_dataframe(spark, EXAMPLES, [make_example(1, "text", split="val")])
    with pytest.raises(EmptyTrainingSetError):
        jobs.train_logistic(
            held_out, STOP_LIST, f"{output}/models", f"{output}/metrics"
        )


def test_rerun_overwrites_metrics_and_held_out_rows_do_not_affect_model(spark, output):
    examples, models = learnable_examples(300), []
    for held_out in (
        filter_by_split(examples, "val"),
        [make_example(-1, "minimal example", 0, "test")] * 50,
    ):
        splits = to_dataframe(
            spark, EXAMPLES, filter_by_split(examples, "train") + held_out
        )
        jobs.train_logistic(splits, STOP_LIST, f"{output}/models", f"{output}/metrics")
        models.append(load_classifier(spark, f"{output}/models/logistic"))
    assert models[0].idf == models[1].idf
    np.testing.assert_allclose(
        models[0].coefficients, models[1].coefficients, atol=1e-9
    )
    split_counts = dict(
        spark.read.json(f"{output}/metrics/logistic").select("split", "n").collect()
    )
    assert split_counts == {"train": 180, "test": 50}


def test_tuning_reports_test_accuracy_only_for_best_validation_strength(
    spark, learnable_data
):
    candidates = sorted(training.tune_regularization(spark, learnable_data).collect())
    assert [row[:2] for row in candidates] == list(
        enumerate([0.03, 0.1, 0.3, 1, 3], start=1)
    )
    best = max(candidates, key=lambda row: (row.val_accuracy, row.strength))
    for row in candidates:
        examples, reference = load_examples_and_reference_model(
            learnable_data, row.strength
        )
        assert_accuracy_within_bounds(
            row.train_accuracy, reference, filter_by_split(examples, "train")
        )
        assert_accuracy_within_bounds(
            row.val_accuracy, reference, filter_by_split(examples, "val")
        )
        assert row.chosen == (row is best) == (row.test_accuracy is not None)
        if row.chosen:
            assert_accuracy_within_bounds(
                row.test_accuracy, reference, filter_by_split(examples, "test")
            )


def test_tuning_without_validation_rows_saves_most_regularized_model(spark, output):
    train = filter_by_split(learnable_examples(100), "train")
    candidates = tune_logistic(
        to_dataframe(spark, EXAMPLES, train), STOP_LIST, output, [2.0, 0.5]
    )
    assert [row[3:] for row in candidates.collect()] == [
        (None, True, None),
        (None, False, None),
    ]
    saved_model = load_classifier(spark, f"{output}/logistic")
    reference = brute_force.fit_exact_model(train, STOP_LIST, 2.0)
    np.testing.assert_allclose(
        saved_model.coefficients, reference.coefficients, atol=1e-5
    )


def test_per_tag_models_match_reference_for_small_and_large_tags(spark):
    rows_by_tag = {
        "large": learnable_examples(400, seed=1),
        "small": learnable_examples(40, seed=2),
        "tiny": [
            make_example(1, "a", 1),
            make_example(2, None, 0),
            make_example(3, "b", 1),
        ],
        "one outcome": [make_example(1, "a", 1), make_example(2, "b", 1)],
    }
    tagged_rows = [
        row | {"split": tag} for tag, rows in rows_by_tag.items() for row in rows
    ]
    train = to_dataframe(spark, EXAMPLES, tagged_rows).withColumnRenamed(
        "split", "search_tag"
    )
    models = fit_per_tag(with_terms(train, STOP_LIST), terms_per_task=1000).collect()
    assert sorted(row.search_tag for row in models) == ["large", "small", "tiny"]
    for row in models:
        reference = brute_force.fit_exact_model(rows_by_tag[row.search_tag], STOP_LIST)
        np.testing.assert_allclose(row.idf, reference.idf, atol=1e-12)
        np.testing.assert_allclose(row.coefficients, reference.coefficients, atol=1e-5)
        assert row.intercept == pytest.approx(reference.intercept, abs=1e-5)


def test_per_tag_fit_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(per_tag, "_MAX_NEWTON_STEPS", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        per_tag._fit_newton(
            np.array([0]), np.array([7]), np.array([1.0]), np.array([1, 0]), 0.3
        )


def early_and_late_examples_by_tag(data_folder):
    examples_by_tag = defaultdict(lambda: ([], []))
    for row in brute_force.read_rows(data_folder, QUESTIONS):
        if None in (row["title"], row["body"], row["creation_date"]):
            continue
        body = brute_force.clean_text(row["body"])
        is_after_cutoff = row["creation_date"] > SearchSettings.created_until
        if "Error" not in body:
            example = make_example(
                0, row["title"] + body, int(row["is_answered"] is True)
            )
            examples_by_tag[row["search_tag"]][is_after_cutoff].append(example)
    return examples_by_tag


def test_per_tag_models_are_evaluated_on_questions_after_cutoff(spark, learnable_data):
    metrics = training.train_classifiers_per_tag(spark, learnable_data).collect()
    metrics_by_tag = {row.search_tag: row for row in metrics}
    for tag, (train, held_out) in early_and_late_examples_by_tag(
        learnable_data
    ).items():
        if len({row["outcome"] for row in train}) < 2:
            continue
        row, reference = metrics_by_tag.pop(tag), brute_force.fit_exact_model(
            train, STOP_LIST
        )
        assert (row.n_train, row.n_held_out) == (len(train), len(held_out))
        assert_accuracy_within_bounds(row.train_accuracy, reference, train)
        if held_out:
            assert_accuracy_within_bounds(row.held_out_accuracy, reference, held_out)
        else:
            assert row.held_out_accuracy is None
    assert len(metrics) >= 3 and not metrics_by_tag


def test_per_tag_models_are_saved(spark, learnable_data, output):
    questions = QUESTIONS.load(spark, learnable_data)
    jobs.train_per_tag(questions, STOP_LIST, output, f"{output}/metrics")
    train, _ = early_and_late_examples_by_tag(learnable_data)["Python"]
    reference = brute_force.fit_exact_model(train, STOP_LIST)
    saved_model = jobs.load_tag_model(spark, output, "Python")
    assert saved_model.is_close_to(reference) and saved_model.stop_words == list(
        STOP_LIST
    )
    with pytest.raises(ValueError, match="unknown"):
        jobs.load_tag_model(spark, output, "unknown")


def test_empty_input_produces_no_per_tag_models(spark, empty_data):
    assert training.train_classifiers_per_tag(spark, empty_data).isEmpty()
