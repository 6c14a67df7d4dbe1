"""Run batch inference on requests and evaluate the serving model."""

from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from askcast.models.classifier import Classifier
from askcast.operators.quarantine import accepted, with_status
from askcast.scoring.evaluation import accuracy_with_overall
from askcast.scoring.history import ModelHistory
from askcast.scoring.requests import answer_requests, parse_requests
from askcast.sources.folders import exists
from askcast.sources.outputs import overwrite_output, write_metrics

RESPONSES_OUTPUT = "responses"

_RESPONSE_SCHEMA = (
    "request_id bigint, received_at timestamp, probability double, prediction double, "
    "response string, payload string, status string"
)


def audit_requests(requests: DataFrame, output: str) -> DataFrame:
    """Write the text of every request to ``output/requests``, quarantining invalid ones."""
    parsed = with_status(parse_requests(requests), col("valid"))
    return overwrite_output(parsed, output, "requests", "status")


def serve(requests: DataFrame, model: Classifier, output: str) -> DataFrame:
    """Overwrite ``output/responses`` with scored and quarantined rows; return the scored rows."""
    if exists(requests.sparkSession, join(output, RESPONSES_OUTPUT, "_checkpoint")):
        raise ValueError(
            f"{output} holds the responses of a stream, which this job would replace"
        )
    overwrite_output(
        answer_requests(requests, model), output, RESPONSES_OUTPUT, "status"
    )
    return read_responses(requests.sparkSession, output)


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """Read all results of a batch or streaming job, both accepted and quarantined."""
    return (
        spark.read.schema(_RESPONSE_SCHEMA)
        .parquet(join(output, RESPONSES_OUTPUT))
        .drop("batch")
    )


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """Read ``request_id, probability, prediction, response`` for each valid request received."""
    return accepted(read_answers(spark, output)).drop("received_at")


def export_predictions(responses: DataFrame, output: str) -> DataFrame:
    """Overwrite ``output/predictions`` with lines like ``{"request_id":7,"prediction":"1.0"}``."""
    predictions = responses.select("request_id", col("prediction").cast("string"))
    return overwrite_output(predictions, output, "predictions", file_format="json")


def evaluate_current_model(
    splits: DataFrame, history: ModelHistory, metrics_folder: str
) -> DataFrame:
    """Write the current model's per-split and overall accuracy under its model id."""
    model_id = history.current_id()
    metrics = accuracy_with_overall(history.current().score(splits)).select(
        "split",
        lit(model_id).cast("bigint").alias("model_id"),
        "n",
        "correct",
        "accuracy",
    )
    return write_metrics(metrics, metrics_folder, f"model-{model_id}")
