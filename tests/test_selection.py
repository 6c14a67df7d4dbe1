"""Tests for tuning the daily run's hyperparameters and for model promotion."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from askcast.models.classifier import EmptyTrainingSetError
from askcast.plans import refresh, selection
from askcast.queries import datasets, training
from askcast.scoring import evaluation
from askcast.scoring.history import ModelHistory
from askcast.settings import LogisticSettings
from askcast.sources.tables import EXAMPLES, RESPONSES, SAVED_MODELS
from tests import brute_force
from tests.comparison import run_sql
from tests.failures import stopped_at
from tests.rows import (
    STOP_LIST,
    to_dataframe,
    learnable_examples,
    learnable_responses,
    random_model,
    make_saved_model,
    write_file,
)
from tests.test_logistic import assert_accuracy_within_bounds, filter_by_split


def test_candidates_and_daily_model_match_reference_models(spark, learnable_data):
    results = sorted(training.tune_and_refresh_model(spark, learnable_data).collect())
    grid = [(b, f, s) for b in (1000, 16_384) for f in (5, 50) for s in (0.3, 0.03)]
    assert [row[:4] for row in results] == [
        (n, *params) for n, params in enumerate(grid, start=1)
    ]

    def fit_reference(examples, row):
        settings = row.strength, row.buckets, row.min_doc_freq
        return brute_force.fit_exact_model(
            filter_by_split(examples, "train"), STOP_LIST, *settings
        )

    examples = brute_force.read_rows(learnable_data, EXAMPLES)
    texts = [example["question"] for example in filter_by_split(examples, "train")]
    best = max(results, key=lambda row: row.val_accuracy)
    for row in results:
        doc_freq = (brute_force.term_matrix(texts, STOP_LIST, row.buckets) > 0).sum(
            axis=0
        )
        assert row.active_buckets == (doc_freq >= row.min_doc_freq).sum()
        assert_accuracy_within_bounds(
            row.val_accuracy,
            fit_reference(examples, row),
            filter_by_split(examples, "val"),
        )
        assert row.chosen == (row is best) == (row.daily_accuracy is not None)
        assert row.daily_buckets == (row.buckets if row.chosen else None)
    daily_examples = run_sql(datasets.DATASET_SQL, learnable_data).to_pylist()
    held_out = filter_by_split(daily_examples, "val") + filter_by_split(
        daily_examples, "test"
    )
    assert_accuracy_within_bounds(
        best.daily_accuracy, fit_reference(daily_examples, best), held_out
    )


def test_later_daily_runs_reuse_tuned_settings(spark, output):
    train_df = to_dataframe(
        spark, EXAMPLES, filter_by_split(learnable_examples(100), "train")
    )
    responses_df = to_dataframe(spark, RESPONSES, learnable_responses(10))
    candidates = [LogisticSettings(64, 2, 0.1), LogisticSettings()]
    results_df = selection.tune_and_refresh(
        train_df, responses_df, STOP_LIST, output, candidates
    )
    assert [row[5:8] for row in results_df.collect()] == [
        (None, True, 64),
        (None, False, None),
    ]

    refresh.refresh_logistic(responses_df, ["the"], output)
    stemmer, hashing_tf, idf, regression = PipelineModel.load(
        f"{output}/logistic/model"
    ).stages
    assert (stemmer.getStopWords(), hashing_tf.getNumFeatures()) == (["the"], 64)
    assert (idf.getMinDocFreq(), regression.getRegParam()) == (2, 0.1)


def test_promotion_counts_correct_predictions_for_both_models(spark, learnable_data):
    candidate, current = sorted(
        training.promote_better_model(spark, learnable_data).collect()
    )
    examples = brute_force.read_rows(learnable_data, EXAMPLES)
    val_examples = filter_by_split(examples, "val")
    reference_model = brute_force.fit_exact_model(
        filter_by_split(examples, "train"), STOP_LIST
    )
    assert_accuracy_within_bounds(
        current.correct / current.n, random_model(9), val_examples
    )
    assert_accuracy_within_bounds(
        candidate.correct / candidate.n, reference_model, val_examples
    )
    assert (current.n, *current[3:], *candidate[3:]) == (
        len(val_examples),
        9,
        False,
        10,
        True,
    )


def test_promotion_requires_better_model_and_is_idempotent(spark, tmp_path):
    write_file(tmp_path / "part.parquet", SAVED_MODELS, [make_saved_model(4)])
    splits_df = to_dataframe(spark, EXAMPLES, learnable_examples(300))

    def promote(df):
        results = selection.promote_if_better(df, STOP_LIST, str(tmp_path)).collect()
        return [(row.model_id, row.in_force) for row in results]

    with pytest.raises(EmptyTrainingSetError):
        promote(splits_df.where("split != 'train'"))
    with stopped_at(selection, "record_model"):
        promote(splits_df)
    assert promote(splits_df.where("split != 'val'")) == [(4, True), (None, False)]
    assert promote(splits_df) == [(4, False), (5, True)]
    assert promote(splits_df) == [(5, True), (None, False)]

    history = ModelHistory(SAVED_MODELS.read(spark, str(tmp_path)), ["other"])
    assert history.models.count() == 2 and history.current().stop_words == list(
        STOP_LIST
    )


def test_ranking_metrics_are_independent_of_score_range_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(evaluation, "_SCORES_PER_RANGE", 7)
    rows = [("val", int(n % 7 < n % 5), (n * n % 83 - 40) / 3) for n in range(400)]
    scored_df = spark.createDataFrame(
        rows, "split string, outcome bigint, score double"
    )
    positives, negatives = (
        [z for _, outcome, z in rows if outcome == label] for label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    precisions = [
        sum(z >= pos for z in positives) / sum(z >= pos for *_, z in rows)
        for pos in positives
    ]
    expected = (
        400,
        len(positives),
        u_statistic / len(positives) / len(negatives),
        sum(precisions) / len(precisions),
    )
    actual = evaluation.ranking_metrics_with_overall(scored_df, col("score")).collect()
    assert {row.split: row[1:] for row in actual} == dict.fromkeys(
        ["val", "all"], pytest.approx(expected)
    )
