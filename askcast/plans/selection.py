"""Model selection on the validation split: hyperparameter tuning and model promotion."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import product, starmap

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col

from askcast.functions.text import stems
from askcast.models.classifier import fit_in_parallel, training_rows
from askcast.models.logistic import LogisticModel
from askcast.models.pipeline import fit_on_terms
from askcast.models.storage import save_model
from askcast.operators.features import hash_stems
from askcast.plans.refresh import load_published_model, refresh_logistic, save_settings
from askcast.plans.training import LOGISTIC
from askcast.scoring.evaluation import accuracy_by
from askcast.scoring.history import ModelHistory, record_model
from askcast.settings import LogisticSettings, SearchSettings, SplitSettings
from askcast.sources.folders import staged
from askcast.sources.tables import SAVED_MODELS

# Default search spaces: regularization strength alone, or (buckets, min_doc_freq, strength).
REG_STRENGTHS = (0.03, 0.1, 0.3, 1.0, 3.0)
PARAM_GRID = ((1000, 16_384), (5, 50), (0.3, 0.03))

_STRENGTH_TUNING_SCHEMA = (
    "candidate int, strength double, train_accuracy double, val_accuracy double, chosen boolean, "
    "test_accuracy double"
)
_GRID_SEARCH_SCHEMA = (
    "candidate int, buckets int, min_doc_freq int, strength double, active_buckets int, "
    "val_accuracy double, chosen boolean, daily_buckets int, daily_accuracy double"
)
_PROMOTION_SCHEMA = (
    "role string, n bigint, correct bigint, model_id bigint, in_force boolean"
)


def build_param_grid(
    buckets: Sequence[int], min_doc_freqs: Sequence[int], strengths: Sequence[float]
) -> tuple[LogisticSettings, ...]:
    """Return settings for every combination of values, with the last parameter varying fastest."""
    return tuple(starmap(LogisticSettings, product(buckets, min_doc_freqs, strengths)))


@dataclass(frozen=True)
class Trial:
    """A fitted model with its settings and accuracies. Accuracy is ``None`` for an empty split."""

    settings: LogisticSettings
    pipeline: PipelineModel
    train_accuracy: float
    val_accuracy: float | None


def fit_candidates(
    splits: DataFrame, stop_words: Sequence[str], candidates: Sequence[LogisticSettings]
) -> list[Trial]:
    """Fit one model per candidate. Texts are stemmed once, and the test split is never read."""
    if not candidates:
        raise ValueError("there are no settings to try")
    df = splits.where(col("split") != "test")
    df = df.select("split", "outcome", stems("question", stop_words).alias("stems"))
    term_cols = {
        settings.buckets: f"terms_{settings.buckets}" for settings in candidates
    }
    for buckets, col_name in term_cols.items():
        df = hash_stems(df, col("stems"), buckets).withColumnRenamed("terms", col_name)

    with staged(df.drop("stems")) as features:

        def fit(settings: LogisticSettings) -> PipelineModel:
            train = training_rows(features).withColumnRenamed(
                term_cols[settings.buckets], "terms"
            )
            return fit_on_terms(train.select("terms", "outcome"), stop_words, settings)

        fitted = list(
            zip(candidates, fit_in_parallel(splits.sparkSession, fit, candidates))
        )
        margins = [
            LogisticModel.from_pipeline(p).margin(term_cols[s.buckets])
            for s, p in fitted
        ]
        accuracy_exprs = [
            avg(((z > 0) == (col("outcome") == 1)).cast("int")) for z in margins
        ]
        accuracies = dict(
            features.groupBy("split").agg(array(*accuracy_exprs)).collect()
        )
    val_scores = accuracies.get("val", [None] * len(fitted))
    return [
        Trial(*pair, *scores)
        for pair, *scores in zip(fitted, accuracies["train"], val_scores)
    ]


def _create_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows), schema)


def tune_logistic(
    splits: DataFrame,
    stop_words: Sequence[str],
    model_folder: str,
    strengths: Sequence[float] = REG_STRENGTHS,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Tune regularization on ``val``, save the best model and return one row per candidate.

    Ties go to the higher strength. Only the best model is evaluated on the test split.
    """
    candidates = [replace(settings, strength=float(strength)) for strength in strengths]
    trials = fit_candidates(splits, stop_words, candidates)
    best = max(
        trials, key=lambda trial: (trial.val_accuracy or 0, trial.settings.strength)
    )
    scored_test = LogisticModel.from_pipeline(best.pipeline).score(
        splits.where("split = 'test'")
    )
    test_accuracy = accuracy_by(scored_test).first().accuracy
    save_model(splits.sparkSession, best.pipeline, model_folder, LOGISTIC)
    rows = [
        {
            "candidate": trial_number,
            "strength": trial.settings.strength,
            "train_accuracy": trial.train_accuracy,
            "val_accuracy": trial.val_accuracy,
            "chosen": trial is best,
            "test_accuracy": test_accuracy if trial is best else None,
        }
        for trial_number, trial in enumerate(trials, start=1)
    ]
    return _create_dataframe(splits.sparkSession, rows, _STRENGTH_TUNING_SCHEMA)


def tune_and_refresh(
    splits: DataFrame,
    responses: DataFrame,
    stop_words: Sequence[str],
    output: str,
    candidates: Sequence[LogisticSettings] = build_param_grid(*PARAM_GRID),
    split_settings: SplitSettings = SplitSettings(),
    search: SearchSettings | None = None,
) -> DataFrame:
    """Grid search on the stored ``splits``, save the best settings and run one daily refresh.

    Ties go to the earlier candidate. Returns one row per candidate. The best candidate's row also
    has the refreshed model's bucket count and its accuracy on that run's validation and test rows.
    """
    spark = splits.sparkSession
    trials = fit_candidates(splits, stop_words, candidates)
    best = max(trials, key=lambda trial: trial.val_accuracy or 0)
    save_settings(spark, best.settings, output)
    metrics = refresh_logistic(responses, stop_words, output, split_settings, search)
    n_correct = F.sum(F.round(col("n") * col("accuracy")))
    (daily_accuracy,) = (
        metrics.where("split != 'train'").agg(n_correct / F.sum("n")).first()
    )
    daily_buckets = load_published_model(spark, output).buckets
    rows = [
        {
            "candidate": trial_number,
            **asdict(trial.settings),
            "active_buckets": np.count_nonzero(trial.pipeline.stages[-2].docFreq),
            "val_accuracy": trial.val_accuracy,
            "chosen": trial is best,
            "daily_buckets": daily_buckets if trial is best else None,
            "daily_accuracy": daily_accuracy if trial is best else None,
        }
        for trial_number, trial in enumerate(trials, start=1)
    ]
    return _create_dataframe(spark, rows, _GRID_SEARCH_SCHEMA)


def promote_if_better(
    splits: DataFrame,
    stop_words: Sequence[str],
    history: str,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Fit a candidate and append it to the ``history`` table only if it beats the current model.

    Promotion requires strictly more correct validation predictions, and nothing is written before
    that check. Reruns are idempotent because the promoted model is already the current one.
    Returns one row each for the ``current`` and ``candidate`` models.
    """
    spark = splits.sparkSession
    val = splits.where("split = 'val'")

    def load_history() -> ModelHistory:
        return ModelHistory(SAVED_MODELS.read(spark, history), stop_words)

    initial_history = load_history()
    current = initial_history.current()
    current_id = initial_history.current_id()
    candidate = LogisticModel.fit(training_rows(splits), stop_words, settings)
    current_counts = candidate_counts = (
        accuracy_by(current.score(val)).select("n", "correct").first()
    )
    if not candidate.is_close_to(current):
        candidate_counts = (
            accuracy_by(candidate.score(val)).select("n", "correct").first()
        )
    is_better = candidate_counts.correct > current_counts.correct
    if is_better:
        record_model(spark, candidate, history)

    active_id = load_history().current_id()
    results_by_role = {
        "current": (current_counts, current_id),
        "candidate": (candidate_counts, active_id if is_better else None),
    }
    rows = [
        {
            "role": role,
            **counts.asDict(),
            "model_id": model_id,
            "in_force": model_id == active_id,
        }
        for role, (counts, model_id) in results_by_role.items()
    ]
    return _create_dataframe(spark, rows, _PROMOTION_SCHEMA)
