"""Queries that fit, save, load and compare classifiers."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from askcast.models import storage
from askcast.models.classifier import Classifier, fit_in_parallel, training_rows
from askcast.models.logistic import LogisticModel
from askcast.models.neural import NeuralModel, fit_neural_model
from askcast.models.pipeline import fit_pipeline
from askcast.models.word_vectors import WordVectorEncoder
from askcast.operators.features import with_terms
from askcast.plans import selection, training
from askcast.plans.refresh import refresh_logistic, refresh_neural
from askcast.plans.serving import serve
from askcast.queries import sql_parts as sql
from askcast.scoring.evaluation import accuracy_by, compare_predictions
from askcast.scoring.history import ModelHistory, load_current_model, record_model
from askcast.settings import SearchSettings
from askcast.sources.folders import materialize, new_folder
from askcast.sources.tables import (
    EXAMPLES,
    QUESTIONS,
    REQUESTS,
    RESPONSES,
    SAVED_MODELS,
    WORD_VECTORS,
    load_stop_list,
)

_SCORE_COLUMNS = ("example_id", "split", "outcome", "probability", "prediction")


def _load_encoder(spark: SparkSession, data_folder: str) -> WordVectorEncoder:
    return WordVectorEncoder(WORD_VECTORS.load(spark, data_folder))


def _create_result_folders(spark: SparkSession) -> tuple[str, str]:
    return new_folder(spark, "models"), new_folder(spark, "metrics")


def _fit_logistic_pipeline(spark: SparkSession, data_folder: str) -> PipelineModel:
    train = training_rows(EXAMPLES.load_spread(spark, data_folder))
    return fit_pipeline(train, load_stop_list(spark, data_folder))


def _logistic(spark: SparkSession, data_folder: str) -> LogisticModel:
    return LogisticModel.from_pipeline(_fit_logistic_pipeline(spark, data_folder))


def _fit_neural_classifier(spark: SparkSession, data_folder: str) -> NeuralModel:
    train = training_rows(EXAMPLES.load(spark, data_folder))
    return fit_neural_model(train, _load_encoder(spark, data_folder))


def _save_and_reload(spark: SparkSession, pipeline: PipelineModel) -> Classifier:
    path = storage.save_model(spark, pipeline, new_folder(spark, "models"), "model")
    return storage.load_classifier(spark, path)


def fit_logistic(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit the logistic classifier on the training split and return its weights."""
    return _logistic(spark, data_folder).weights(spark)


def fit_neural(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit the neural classifier and return the loss per epoch from its stored training log."""
    return _fit_neural_classifier(spark, data_folder).write_log(
        spark, new_folder(spark, "training")
    )


def fit_tfidf_stages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit and apply the logistic classifier as a Spark ML pipeline and return its accuracy per split."""
    scored = _fit_logistic_pipeline(spark, data_folder).transform(
        EXAMPLES.load_spread(spark, data_folder)
    )
    return accuracy_by(scored, "split")


def score_splits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a logistic classifier on the training split and score every example."""
    stop_words = load_stop_list(spark, data_folder)
    examples = EXAMPLES.load_spread(spark, data_folder)
    featurized = materialize(with_terms(examples, stop_words).drop("question"))
    model = LogisticModel.fit_terms(training_rows(featurized), stop_words)
    return model.score_terms(featurized).select(*_SCORE_COLUMNS)


def score_splits_neural(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a neural classifier on the training split and score every example."""
    examples = EXAMPLES.load_spread(spark, data_folder)
    return (
        _fit_neural_classifier(spark, data_folder)
        .score(examples)
        .select(*_SCORE_COLUMNS)
    )


def train_tfidf_classifier(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit and save the logistic classifier and return its accuracy per split."""
    splits = EXAMPLES.load_spread(spark, data_folder)
    stop_words = load_stop_list(spark, data_folder)
    return training.train_logistic(
        splits, stop_words, *_create_result_folders(spark)
    ).drop("answered")


def train_embedding_classifier(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit and save the neural classifier and return its accuracy per split."""
    splits = EXAMPLES.load_spread(spark, data_folder)
    encoder = _load_encoder(spark, data_folder)
    return training.train_neural(splits, encoder, *_create_result_folders(spark))


def train_corpus_embedding_classifier(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Fit, save and evaluate the neural classifier using word vectors fitted on the training split."""
    examples = EXAMPLES.load_spread(spark, data_folder)
    return training.train_neural(examples, None, *_create_result_folders(spark))


def tune_regularization(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare five regularisation strengths on the validation split, then test and save the best model."""
    splits = EXAMPLES.load_spread(spark, data_folder)
    stop_words = load_stop_list(spark, data_folder)
    return selection.tune_logistic(splits, stop_words, new_folder(spark, "models"))


def tune_and_refresh_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare eight hyperparameter settings on the stored splits and evaluate a daily refresh with the best."""
    splits, responses = (
        table.load_spread(spark, data_folder) for table in (EXAMPLES, RESPONSES)
    )
    stop_words = load_stop_list(spark, data_folder)
    return selection.tune_and_refresh(
        splits, responses, stop_words, new_folder(spark, "refresh")
    )


def promote_better_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare a newly fitted model with the current one on the validation split and promote it if better.

    Runs against a copy of the saved models, so the original table is unchanged.
    """
    history_path = new_folder(spark, "history")
    SAVED_MODELS.load(spark, data_folder).write.parquet(history_path)
    splits = EXAMPLES.load_spread(spark, data_folder)
    return selection.promote_if_better(
        splits, load_stop_list(spark, data_folder), history_path
    )


def train_classifiers_per_tag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train one classifier per search tag and return its accuracy on each time-based split."""
    questions = QUESTIONS.load_spread(spark, data_folder)
    stop_words = load_stop_list(spark, data_folder)
    return training.train_per_tag(questions, stop_words, *_create_result_folders(spark))


def compare_classifiers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare the correct predictions of the logistic and neural classifiers with a naive baseline."""
    models = fit_in_parallel(
        spark, lambda fit: fit(spark, data_folder), [_logistic, _fit_neural_classifier]
    )
    return compare_predictions(EXAMPLES.load_spread(spark, data_folder), *models)


def refresh_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the daily refresh of the logistic classifier from landed responses and return its metrics."""
    responses = RESPONSES.load_spread(spark, data_folder)
    stop_words = load_stop_list(spark, data_folder)
    return refresh_logistic(responses, stop_words, new_folder(spark, "refresh"))


def refresh_tag_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the daily refresh with the configured tag, date cutoff and page limit and return its metrics."""
    responses = RESPONSES.load(spark, data_folder)
    stop_words = load_stop_list(spark, data_folder)
    return refresh_logistic(
        responses, stop_words, new_folder(spark, "refresh"), search=SearchSettings()
    )


def refresh_embedding_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the daily refresh of the neural classifier from landed responses and return its metrics."""
    responses = RESPONSES.load_spread(spark, data_folder)
    return refresh_neural(
        responses, _load_encoder(spark, data_folder), new_folder(spark, "refresh")
    )


def train_and_score_requests(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit, save and reload a logistic model, then score all valid requests."""
    model = _save_and_reload(spark, _fit_logistic_pipeline(spark, data_folder))
    requests = REQUESTS.load_spread(spark, data_folder)
    return serve(requests, model, new_folder(spark, "responses")).drop("response")


def train_and_score_requests_neural(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit a neural model, save and reload it together with its encoder, then score all valid requests."""
    model = _save_and_reload(
        spark, PipelineModel([_fit_neural_classifier(spark, data_folder)])
    )
    return serve(
        REQUESTS.load_spread(spark, data_folder), model, new_folder(spark, "responses")
    )


def save_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit and save a Spark ML model, then reload it and return its weights."""
    return _save_and_reload(spark, _fit_logistic_pipeline(spark, data_folder)).weights(
        spark
    )


def load_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the current model to a folder, reload it and score every example."""
    history_path = new_folder(spark, "history")
    record_model(spark, load_current_model(spark, data_folder), history_path)
    model = ModelHistory(
        SAVED_MODELS.read(spark, history_path), stop_words=()
    ).current()
    return model.score(EXAMPLES.load_spread(spark, data_folder)).select(*_SCORE_COLUMNS)


EXAMPLE_SCORES_SQL = f"""
WITH {sql.scoring_ctes("SELECT *, question AS text FROM labelled_examples")}
SELECT example_id, split, outcome, probability, prediction FROM scored
"""
