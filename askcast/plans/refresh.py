"""Daily refresh: rebuild the dataset, retrain a classifier and overwrite the stored results.

In the output folder, ``logistic`` and ``neural`` each hold that classifier's ``splits``,
``quarantine``, ``model`` and ``metrics``, which keeps them consistent with each other. A marker
file points to the published folder, which is never written to while published. Before overwriting
that folder, a run writes and publishes a complete staging copy. Publishing is therefore atomic: if
a run fails at any point, readers see the complete results of either the previous or the new run.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from posixpath import basename, join

from pyspark.sql import DataFrame, SparkSession

from askcast.models.classifier import Classifier, require_rows, training_rows
from askcast.models.neural import Encoder, TrainingConfig
from askcast.models.storage import load_classifier, save_model
from askcast.plans.datasets import staged_dataset
from askcast.plans.training import (
    LOGISTIC,
    NEURAL,
    TrainingResult,
    fit_and_evaluate_logistic,
    fit_and_evaluate_neural,
)
from askcast.scoring.history import record_model
from askcast.settings import LogisticSettings, SearchSettings, SplitSettings
from askcast.sources.folders import read_marker, workspace, write_marker
from askcast.sources.outputs import write_metrics

_PUBLISHED_MARKER = "_published"
_SETTINGS_FILE = "logistic_settings.json"


def get_published_folder(spark: SparkSession, output: str) -> str | None:
    """Return the folder of the latest published run, or ``None`` if nothing is published."""
    name = read_marker(spark, join(output, _PUBLISHED_MARKER))
    return join(output, name) if name else None


def load_published_model(spark: SparkSession, output: str) -> Classifier:
    """Load the model from the latest published run."""
    folder = get_published_folder(spark, output)
    if folder is None:
        raise ValueError(f"no daily run in {output} has finished")
    return load_classifier(spark, join(folder, "model"))


def save_settings(spark: SparkSession, settings: LogisticSettings, output: str) -> None:
    """Save the settings for subsequent logistic runs in ``output``."""
    write_marker(spark, join(output, _SETTINGS_FILE), json.dumps(asdict(settings)))


def load_settings(spark: SparkSession, output: str) -> LogisticSettings:
    """Load the settings that ``save_settings`` wrote to ``output``, falling back to defaults."""
    return LogisticSettings(
        **json.loads(read_marker(spark, join(output, _SETTINGS_FILE)) or "{}")
    )


def _run_refresh(
    name: str,
    train: Callable[[DataFrame], TrainingResult],
    responses: DataFrame,
    output: str,
    split_settings: SplitSettings,
    search: SearchSettings | None,
) -> DataFrame:
    spark = responses.sparkSession
    target_folder = join(output, name)

    def save_result(result: TrainingResult, folder: str) -> DataFrame:
        save_model(spark, result.pipeline, folder, "model")
        return write_metrics(result.metrics, folder, "metrics")

    def publish(folder: str) -> None:
        write_marker(spark, join(output, _PUBLISHED_MARKER), basename(folder))

    with workspace(spark, output) as staging:
        is_target_published = get_published_folder(spark, output) == target_folder
        with staged_dataset(responses, split_settings, search) as dataset:
            require_rows(training_rows(dataset.splits))
            stored_dataset = dataset.store(
                staging.root if is_target_published else target_folder
            )
        result = train(stored_dataset.splits)
        if is_target_published:
            save_result(result, staging.root)
            staging.needed_by_others = True
            publish(staging.root)
            stored_dataset.store(target_folder)
        metrics = save_result(result, target_folder)
        publish(target_folder)
        staging.needed_by_others = False
    return metrics


def refresh_logistic(
    responses: DataFrame,
    stop_words: Sequence[str],
    output: str,
    split_settings: SplitSettings = SplitSettings(),
    search: SearchSettings | None = None,
    history: str | None = None,
    settings: LogisticSettings | None = None,
) -> DataFrame:
    """Run the daily refresh for the logistic classifier and return the stored metrics.

    ``settings`` defaults to the saved settings. If ``history`` is given, the new model is also
    appended to the saved models table at that path.
    """
    spark = responses.sparkSession
    settings = settings or load_settings(spark, output)
    train = partial(fit_and_evaluate_logistic, stop_words=stop_words, settings=settings)
    metrics = _run_refresh(LOGISTIC, train, responses, output, split_settings, search)
    if history:
        record_model(spark, load_published_model(spark, output), history)
    return metrics


def refresh_neural(
    responses: DataFrame,
    encoder: Encoder | None,
    output: str,
    split_settings: SplitSettings = SplitSettings(),
    search: SearchSettings | None = None,
    training: TrainingConfig | None = None,
) -> DataFrame:
    """Run the daily refresh for the neural classifier and return the stored metrics."""
    training = training or TrainingConfig(seed=split_settings.seed)
    train = partial(fit_and_evaluate_neural, encoder=encoder, training=training)
    return _run_refresh(NEURAL, train, responses, output, split_settings, search)
