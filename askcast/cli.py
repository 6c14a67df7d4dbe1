"""Build datasets from landed questions, train classifiers, and score prediction requests.

Options can also be read from a file, one argument per line: askcast refresh @daily.args
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from askcast import queries
from askcast.models.classifier import Classifier
from askcast.models.neural import Encoder, TrainingConfig
from askcast.models.sentence_encoder import SentenceEncoder
from askcast.models.storage import load_classifier
from askcast.models.word_vectors import DIMENSIONS, WordVectorEncoder
from askcast.operators.splitting import describe_daily_splits, describe_splits
from askcast.plans import datasets, ingest, refresh, selection, serving, training
from askcast.scoring.history import ModelHistory
from askcast.scoring.requests import serving_text
from askcast.settings import LogisticSettings, SearchSettings, SplitSettings
from askcast.sources import tables
from askcast.sources.folders import whole_job
from askcast.sources.outputs import overwrite_output
from askcast.sources.splits import read_splits
from askcast.streaming import ingest as ingest_streams
from askcast.streaming import serving as serving_streams


def _grid_option(values: Sequence[float]) -> dict:
    return {
        "type": type(values[0]),
        "nargs": "+",
        "default": values,
        "help": "values to try",
    }


_OPTIONS = {
    "--responses": {"required": True, "help": "landed search responses"},
    "--questions": {"required": True, "help": "log of fetched questions"},
    "--requests": {"required": True, "help": "requests for a prediction"},
    "--format": {
        "default": "parquet",
        "help": "file format of those inputs, such as json",
    },
    "--splits": {
        "required": True,
        "help": "stored splits: one table, or three named outputs",
    },
    "--output": {"required": True, "help": "folder for what the job stores"},
    "--models": {"required": True, "help": "folder for fitted models"},
    "--metrics": {"required": True, "help": "folder for metrics"},
    "--model": {
        "help": "a saved model, or a daily run's output; default: the newest of --history"
    },
    "--history": {"help": "table of the logistic models that daily runs have saved"},
    "--stop-words": {"help": "table with a column word; default: Spark's English list"},
    "--word-vectors": {
        "help": "table of word and embedding; default: learn them from the texts"
    },
    "--sentence-encoder": {
        "help": "folder with model.onnx and tokenizer.json, to use instead"
    },
    "--dimensions": {
        "type": int,
        "default": DIMENSIONS,
        "help": "width of that encoder's vectors",
    },
    "--test-ratio": {
        "type": float,
        "default": SplitSettings.test_ratio,
        "help": "share for testing",
    },
    "--val-ratio": {
        "type": float,
        "default": SplitSettings.val_ratio,
        "help": "share for validation",
    },
    "--seed": {
        "type": int,
        "default": SplitSettings.seed,
        "help": "seed of all random choices",
    },
    "--tag": {
        "help": "use only what the pull of this tag keeps; default: all landed items"
    },
    "--created-until": {
        "type": int,
        "default": SearchSettings.created_until,
        "help": "in epoch seconds",
    },
    "--max-pages": {
        "type": int,
        "default": SearchSettings.max_pages,
        "help": "page limit of a pull",
    },
    "--days": {
        "type": date.fromisoformat,
        "nargs": "*",
        "help": "UTC days to build besides those that a stopped run left; default: all",
    },
    "--buckets": {
        "type": int,
        "help": f"for terms; default: as tuned, or {LogisticSettings.buckets}",
    },
    "--min-doc-freq": {
        "type": int,
        "help": f"texts that a bucket needs; default: as tuned, or {LogisticSettings.min_doc_freq}",
    },
    "--strength": {
        "type": float,
        "help": f"of the regularisation; default: as tuned, or {LogisticSettings.strength}",
    },
    "--strengths": _grid_option(selection.REG_STRENGTHS),
    "--try-buckets": _grid_option(selection.PARAM_GRID[0]),
    "--try-min-doc-freqs": _grid_option(selection.PARAM_GRID[1]),
    "--try-strengths": _grid_option(selection.PARAM_GRID[2]),
    "--max-epochs": {
        "type": int,
        "default": TrainingConfig.max_epochs,
        "help": "of neural training",
    },
    "--batch-size": {
        "type": int,
        "default": TrainingConfig.batch_size,
        "help": "rows per neural step",
    },
    "--learning-rate": {
        "type": float,
        "default": TrainingConfig.learning_rate,
        "help": "of those steps",
    },
    "--every": {
        "help": "keep running, such as '5 minutes'; default: stop when caught up"
    },
    "--forget-after": {
        "help": "ignore deliveries later than, say, '30 days'; default: none"
    },
    "--web-ui": {
        "action": "store_true",
        "help": "serve Spark's web page while the job runs",
    },
    "texts": {"nargs": "+", "help": "questions, as plain text or HTML"},
    "name": {"help": "a function of askcast.queries, such as feed_stop_reasons"},
    "--data": {
        "required": True,
        "help": "folder that holds the input tables as <name>.parquet",
    },
}
_SPLIT_OPTIONS = ("--test-ratio", "--val-ratio", "--seed")
_DATASET_OPTIONS = ("--responses", "--format", "--output", *_SPLIT_OPTIONS)
_SEARCH_OPTIONS = ("--tag", "--created-until", "--max-pages")
_ENCODER_OPTIONS = ("--word-vectors", "--sentence-encoder", "--dimensions")
_LOGISTIC_OPTIONS = ("--stop-words", "--buckets", "--min-doc-freq", "--strength")
_NEURAL_OPTIONS = (*_ENCODER_OPTIONS, "--max-epochs", "--batch-size", "--learning-rate")
_MODEL_OPTIONS = ("--model", "--history", "--stop-words")
_STREAM_OPTIONS = ("--format", "--output", "--every")


class Options(argparse.Namespace):
    """Parsed CLI options, with helpers that load the tables, settings and models they specify."""

    spark: SparkSession

    def read(self, table: tables.Table, path: str) -> DataFrame:
        return tables.repartition_if_small(table.read(self.spark, path, self.format))

    def read_stream(self, table: tables.Table, path: str) -> DataFrame:
        return table.read_stream(self.spark, path, self.format)

    def stored_splits(self) -> DataFrame:
        return read_splits(self.spark, self.splits)

    def splitting(self) -> SplitSettings:
        return SplitSettings(self.test_ratio, self.val_ratio, self.seed)

    def search(self) -> SearchSettings | None:
        return (
            None
            if self.tag is None
            else SearchSettings(self.tag, self.created_until, self.max_pages)
        )

    def regression(
        self, defaults: LogisticSettings = LogisticSettings()
    ) -> LogisticSettings:
        overrides = {
            field.name: getattr(self, field.name, None)
            for field in fields(LogisticSettings)
        }
        return replace(
            defaults, **{name: v for name, v in overrides.items() if v is not None}
        )

    def training(self) -> TrainingConfig:
        return TrainingConfig(
            self.max_epochs, self.batch_size, self.learning_rate, seed=self.seed
        )

    def stop_list(self) -> Sequence[str]:
        if self.stop_words:
            return tables.stop_list(tables.STOP_WORDS.read(self.spark, self.stop_words))
        return StopWordsRemover.loadDefaultStopWords("english")

    def encoder(self) -> Encoder | None:
        if self.sentence_encoder:
            return SentenceEncoder(self.spark, self.sentence_encoder, self.dimensions)
        if self.word_vectors:
            return WordVectorEncoder(
                tables.WORD_VECTORS.read(self.spark, self.word_vectors)
            )
        return None

    def history_path(self) -> str:
        if not self.history:
            raise SystemExit("no model is named: see --help for --history and --model")
        return self.history

    def saved_models(self) -> ModelHistory:
        models = tables.SAVED_MODELS.read(self.spark, self.history_path())
        return ModelHistory(models, self.stop_list())

    def classifier(self) -> Classifier:
        if not self.model:
            return self.saved_models().current()
        if refresh.get_published_folder(self.spark, self.model):
            return refresh.load_published_model(self.spark, self.model)
        return load_classifier(self.spark, self.model)


Job = Callable[[Options], DataFrame | StreamingQuery | None]

_parser = argparse.ArgumentParser(
    "askcast", description=__doc__, fromfile_prefix_chars="@"
)
_commands = _parser.add_subparsers(dest="command", metavar="job", required=True)


def _command(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        subparser = _commands.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in (*options, "--web-ui"):
            action = subparser.add_argument(option, **_OPTIONS[option])
            if action.default is not None:
                action.help += "; default: %(default)s"
        subparser.set_defaults(job=job)
        return job

    return register


@_command("prepare", *_DATASET_OPTIONS, *_SEARCH_OPTIONS)
def _prepare(o: Options) -> DataFrame:
    """Build cleaned, labelled train, validation and test splits from landed responses."""
    responses = o.read(tables.RESPONSES, o.responses)
    return describe_splits(
        datasets.prepare(responses, o.output, o.splitting(), o.search())
    )


@_command("prepare-per-tag", "--questions", "--format", "--output", *_SPLIT_OPTIONS)
def _prepare_per_tag(o: Options) -> DataFrame:
    """Build an independently split dataset for each search tag."""
    questions = o.read(tables.QUESTIONS, o.questions)
    return describe_splits(datasets.prepare_per_tag(questions, o.output, o.splitting()))


@_command("backfill", *_DATASET_OPTIONS, "--days")
def _backfill(o: Options) -> DataFrame:
    """Backfill daily datasets from the responses fetched on each day."""
    responses = o.read(tables.RESPONSES, o.responses)
    return describe_daily_splits(
        datasets.backfill(responses, o.output, o.days, o.splitting())
    )


@_command("load-questions", "--questions", "--format", "--output")
def _load_questions(o: Options) -> None:
    """Initialise the current questions table from the log of fetched questions."""
    ingest.load_current_questions(
        tables.QUESTIONS.read(o.spark, o.questions, o.format), o.output
    )


@_command("merge", "--responses", "--format", "--output")
def _merge(o: Options) -> None:
    """Upsert newly landed questions into the current questions table."""
    ingest.merge_responses(o.read(tables.RESPONSES, o.responses), o.output)


@_command("train-logistic", "--splits", "--models", "--metrics", *_LOGISTIC_OPTIONS)
def _train_logistic(o: Options) -> DataFrame:
    """Fit, save and evaluate the TF-IDF logistic classifier."""
    splits = o.stored_splits()
    return training.train_logistic(
        splits, o.stop_list(), o.models, o.metrics, o.regression()
    )


@_command(
    "train-neural", "--splits", "--models", "--metrics", *_NEURAL_OPTIONS, "--seed"
)
def _train_neural(o: Options) -> DataFrame:
    """Fit, save and evaluate the neural classifier on text embeddings."""
    return training.train_neural(
        o.stored_splits(), o.encoder(), o.models, o.metrics, o.training()
    )


@_command("tune", "--splits", "--models", *_LOGISTIC_OPTIONS[:-1], "--strengths")
def _tune(o: Options) -> DataFrame:
    """Tune regularisation on the validation split and save the best logistic classifier."""
    splits = o.stored_splits()
    return selection.tune_logistic(
        splits, o.stop_list(), o.models, o.strengths, o.regression()
    )


@_command("promote", "--splits", "--history", *_LOGISTIC_OPTIONS)
def _promote(o: Options) -> DataFrame:
    """Fit a logistic classifier and promote it only if it beats the current model on validation."""
    splits = o.stored_splits()
    history_path = o.history_path()
    return selection.promote_if_better(
        splits, o.stop_list(), history_path, o.regression()
    )


@_command(
    "train-per-tag",
    *("--questions", "--format", "--models", "--metrics"),
    *("--stop-words", "--created-until", "--strength"),
)
def _train_per_tag(o: Options) -> DataFrame:
    """Fit a logistic classifier per search tag and evaluate it on that tag's later questions."""
    questions = o.read(tables.QUESTIONS, o.questions)
    output_dirs = (o.models, o.metrics)
    settings = o.created_until, o.regression().strength
    return training.train_per_tag(questions, o.stop_list(), *output_dirs, *settings)


@_command(
    "refresh", *_DATASET_OPTIONS, *_SEARCH_OPTIONS, *_LOGISTIC_OPTIONS, "--history"
)
def _refresh(o: Options) -> DataFrame:
    """Run the daily refresh: rebuild the dataset, refit the logistic classifier, save results."""
    tuned_settings = refresh.load_settings(o.spark, o.output)
    settings = o.splitting(), o.search(), o.history, o.regression(tuned_settings)
    responses = o.read(tables.RESPONSES, o.responses)
    return refresh.refresh_logistic(responses, o.stop_list(), o.output, *settings)


@_command(
    "tune-and-refresh",
    *(*_DATASET_OPTIONS, *_SEARCH_OPTIONS, "--splits", "--stop-words"),
    *("--try-buckets", "--try-min-doc-freqs", "--try-strengths"),
)
def _tune_and_refresh(o: Options) -> DataFrame:
    """Tune hyperparameters on stored splits for this and later runs, then run the daily refresh."""
    inputs = o.stored_splits(), o.read(tables.RESPONSES, o.responses), o.stop_list()
    param_grid = selection.build_param_grid(
        o.try_buckets, o.try_min_doc_freqs, o.try_strengths
    )
    return selection.tune_and_refresh(
        *inputs, o.output, param_grid, o.splitting(), o.search()
    )


@_command("refresh-neural", *_DATASET_OPTIONS, *_SEARCH_OPTIONS, *_NEURAL_OPTIONS)
def _refresh_neural(o: Options) -> DataFrame:
    """Run the daily refresh with the neural classifier."""
    responses = o.read(tables.RESPONSES, o.responses)
    settings = (o.splitting(), o.search())
    return refresh.refresh_neural(
        responses, o.encoder(), o.output, *settings, o.training()
    )


@_command("evaluate", "--splits", "--metrics", "--history", "--stop-words")
def _evaluate(o: Options) -> DataFrame:
    """Compute and save the current model's accuracy on each split."""
    return serving.evaluate_current_model(
        o.stored_splits(), o.saved_models(), o.metrics
    )


@_command("score", "--requests", "--format", "--output", *_MODEL_OPTIONS)
def _score(o: Options) -> DataFrame:
    """Score a batch of prediction requests."""
    responses = serving.serve(
        o.read(tables.REQUESTS, o.requests), o.classifier(), o.output
    )
    return responses.groupBy("response").count()


@_command("predict", "texts", *_MODEL_OPTIONS)
def _predict(o: Options) -> DataFrame:
    """Score texts passed on the command line."""
    texts = o.spark.createDataFrame([(text,) for text in o.texts], "question string")
    return o.classifier().score(texts, serving_text())


@_command("stream-score", "--requests", *_STREAM_OPTIONS, *_MODEL_OPTIONS)
def _stream_score(o: Options) -> StreamingQuery:
    """Score a stream of prediction requests."""
    requests = o.read_stream(tables.REQUESTS, o.requests)
    return serving_streams.start_serving(requests, o.classifier(), o.output, o.every)


@_command(
    "stream-hourly", "--requests", *_STREAM_OPTIONS, *_MODEL_OPTIONS, "--forget-after"
)
def _stream_hourly(o: Options) -> StreamingQuery:
    """Maintain hourly request and prediction metrics."""
    requests = o.read_stream(tables.REQUESTS, o.requests)
    model = o.classifier()
    return serving_streams.start_hourly_monitor(
        requests, model, o.output, o.every, o.forget_after
    )


@_command("stream-accuracy", "--questions", *_STREAM_OPTIONS, *_MODEL_OPTIONS)
def _stream_accuracy(o: Options) -> StreamingQuery:
    """Track model accuracy on newly fetched questions, by day and search tag."""
    questions = o.read_stream(tables.QUESTIONS, o.questions)
    return serving_streams.start_daily_accuracy(
        questions, o.classifier(), o.output, o.every
    )


@_command("stream-examples", "--responses", *_STREAM_OPTIONS)
def _stream_examples(o: Options) -> StreamingQuery:
    """Convert responses into cleaned, labelled examples as they land."""
    responses = o.read_stream(tables.RESPONSES, o.responses)
    return ingest_streams.start_examples(responses, o.output, o.every)


@_command("stream-counts", "--responses", *_STREAM_OPTIONS, "--max-pages")
def _stream_counts(o: Options) -> StreamingQuery:
    """Maintain each feed's retained pages and running totals."""
    responses = o.read_stream(tables.RESPONSES, o.responses)
    return ingest_streams.start_ingest_counts(responses, o.output, o.every, o.max_pages)


@_command("stream-questions", "--questions", *_STREAM_OPTIONS)
def _stream_questions(o: Options) -> StreamingQuery:
    """Maintain the current questions table."""
    questions = o.read_stream(tables.QUESTIONS, o.questions)
    return ingest_streams.start_current_questions(questions, o.output, o.every)


@_command("stream-idf", "--questions", *_STREAM_OPTIONS, "--stop-words")
def _stream_idf(o: Options) -> StreamingQuery:
    """Maintain the IDF weight of each term bucket."""
    questions = o.read_stream(tables.QUESTIONS, o.questions)
    return ingest_streams.start_term_weights(
        questions, o.stop_list(), o.output, o.every
    )


@_command("query", "name", "--data", "--output")
def _query(o: Options) -> DataFrame:
    """Run a predefined query over a data directory and write the result as Parquet."""
    return overwrite_output(
        queries.get_query(o.name)(o.spark, o.data), o.output, o.name
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its summary."""
    options = _parser.parse_args(argv, Options())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("askcast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"askcast {options.command}")
    options.spark = builder.config("spark.ui.enabled", options.web_ui).getOrCreate()
    with whole_job(options.spark):
        result = options.job(options)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            result.show(truncate=60)
