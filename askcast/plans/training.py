"""Train classifiers on stored splits and save them with their metrics.

Each model type has its own subfolder in the model folder and in the metrics folder.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from posixpath import join

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, lit, when

from askcast.models.classifier import training_rows
from askcast.models.corpus_vectors import learn_word_vectors
from askcast.models.logistic import LogisticModel, score_by_key
from askcast.models.neural import Encoder, TrainingConfig, fit_neural_model
from askcast.models.per_tag import fit_per_tag
from askcast.models.pipeline import fit_on_terms
from askcast.models.storage import save_model
from askcast.operators.examples import to_examples
from askcast.operators.features import with_terms
from askcast.scoring.evaluation import accuracy_by, is_correct
from askcast.settings import REG_STRENGTH, LogisticSettings, SearchSettings
from askcast.sources.folders import staged
from askcast.sources.outputs import overwrite_output, write_metrics

LOGISTIC = "logistic"
NEURAL = "neural"
PER_TAG = "logistic_per_tag"


@dataclass(frozen=True)
class TrainingResult:
    """A fitted classifier and its materialized per-split metrics, independent of source tables."""

    pipeline: PipelineModel
    metrics: DataFrame

    def store(self, model_folder: str, metrics_folder: str, name: str) -> DataFrame:
        """Overwrite the model and metrics saved under ``name``; return the stored metrics."""
        save_model(self.metrics.sparkSession, self.pipeline, model_folder, name)
        return write_metrics(self.metrics, metrics_folder, name)


def _collect_split_metrics(scored: DataFrame) -> DataFrame:
    metrics = accuracy_by(scored, "split").select("split", "n", "answered", "accuracy")
    return scored.sparkSession.createDataFrame(
        metrics.toArrow(), metrics.schema
    ).coalesce(1)


def fit_and_evaluate_logistic(
    splits: DataFrame, stop_words: Sequence[str], settings: LogisticSettings
) -> TrainingResult:
    """Fit and evaluate a logistic model, stemming texts once for IDF, training and evaluation."""
    features = with_terms(splits, stop_words, buckets=settings.buckets)
    with staged(features.select("split", "outcome", "terms")) as features:
        pipeline = fit_on_terms(training_rows(features), stop_words, settings)
        scored = LogisticModel.from_pipeline(pipeline).score_terms(features)
        return TrainingResult(pipeline, _collect_split_metrics(scored))


def fit_and_evaluate_neural(
    splits: DataFrame, encoder: Encoder | None, training: TrainingConfig
) -> TrainingResult:
    """Fit and evaluate a neural model.

    If no ``encoder`` is given, word vectors are first learned from the training texts.
    """
    train = training_rows(splits)
    encoder = encoder or learn_word_vectors(train, seed=training.seed)
    model = fit_neural_model(train, encoder, training)
    return TrainingResult(
        PipelineModel([model]), _collect_split_metrics(model.score(splits))
    )


def train_logistic(
    splits: DataFrame,
    stop_words: Sequence[str],
    model_folder: str,
    metrics_folder: str,
    settings: LogisticSettings = LogisticSettings(),
) -> DataFrame:
    """Fit and save the TF-IDF logistic classifier; return the stored per-split metrics."""
    result = fit_and_evaluate_logistic(splits, stop_words, settings)
    return result.store(model_folder, metrics_folder, LOGISTIC)


def train_neural(
    splits: DataFrame,
    encoder: Encoder | None,
    model_folder: str,
    metrics_folder: str,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Fit and save the neural classifier with its log; return the stored per-split metrics."""
    result = fit_and_evaluate_neural(splits, encoder, training)
    return result.store(model_folder, metrics_folder, NEURAL)


def train_per_tag(
    questions: DataFrame,
    stop_words: Sequence[str],
    model_folder: str,
    metrics_folder: str,
    created_until: int = SearchSettings.created_until,
    strength: float = REG_STRENGTH,
) -> DataFrame:
    """Fit and save one model per search tag; return the stored per-tag metrics.

    Each model is trained on questions created up to ``created_until`` and evaluated on later ones.
    """
    is_train = (col("creation_date") <= created_until).alias("is_train")
    examples = to_examples(
        questions.dropna(subset="creation_date"), "search_tag", is_train
    )
    with staged(
        with_terms(examples, stop_words).drop("question_id", "question")
    ) as features:
        fitted = fit_per_tag(features.where("is_train"), strength)
        stop_list = lit(list(stop_words)).cast("array<string>")
        models = overwrite_output(
            fitted.withColumn("stop_words", stop_list), model_folder, PER_TAG
        )

        scored = score_by_key(features, models, "search_tag", how="inner")
        train_flag = col("is_train")
        correct_flag = is_correct().cast("int")
        metrics = scored.groupBy("search_tag").agg(
            count_if(train_flag).alias("n_train"),
            count_if(~train_flag).alias("n_held_out"),
            avg(when(train_flag, correct_flag)).alias("train_accuracy"),
            avg(when(~train_flag, correct_flag)).alias("held_out_accuracy"),
        )
        return write_metrics(metrics, metrics_folder, PER_TAG)


def load_tag_model(spark: SparkSession, model_folder: str, tag: str) -> LogisticModel:
    """Load the model that ``train_per_tag`` saved for ``tag``."""
    models = spark.read.parquet(join(model_folder, PER_TAG))
    row = models.where(col("search_tag") == tag).drop("search_tag").first()
    if row is None:
        raise ValueError(f"no model is stored for the tag {tag!r}")
    return LogisticModel(**row.asDict())
