"""Streaming jobs for model serving and monitoring."""

from functools import partial
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide
from pyspark.sql.streaming import StreamingQuery

from askcast.functions.utc import utc_day
from askcast.models.classifier import StreamingNotSupportedError, Classifier
from askcast.operators.examples import to_examples
from askcast.plans.serving import RESPONSES_OUTPUT
from askcast.scoring.evaluation import accuracy_by
from askcast.scoring.requests import (
    answer_requests,
    deduplicate_requests,
    hourly_sums,
    score_deliveries,
)
from askcast.sources.folders import exists, materialize
from askcast.sources.keyed_table import KeyedTable
from askcast.streaming.sinks import (
    accumulate_into,
    append_batches_by_status,
    use_rocksdb_state_store,
)

_HOURLY_MONITOR_SCHEMA = (
    "hour_start timestamp, requests bigint, invalid bigint, predicted_answered bigint, "
    "mean_probability double"
)
_DAILY_ACCURACY_SCHEMA = (
    "fetch_day date, search_tag string, n bigint, answered bigint, predicted_answered bigint, "
    "accuracy double"
)


def start_serving(
    requests: DataFrame, model: Classifier, output: str, every: str | None = None
) -> StreamingQuery:
    """Append one response per request delivery to ``output/responses`` (see ``read_answers``).

    Micro-batches are scored as static DataFrames, which supports encoders too large to broadcast.
    """
    path = join(output, RESPONSES_OUTPUT)
    if exists(requests.sparkSession, join(path, "_SUCCESS")):
        raise ValueError(
            f"{output} holds a batch job's responses, which a stream cannot extend"
        )
    return append_batches_by_status(
        requests, path, every, partial(answer_requests, model=model)
    )


def hourly_monitor_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``start_hourly_monitor``."""
    return KeyedTable(
        spark,
        join(output, "hourly_predictions"),
        _HOURLY_MONITOR_SCHEMA,
        ["hour_start"],
    )


def start_hourly_monitor(
    requests: DataFrame,
    model: Classifier,
    output: str,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Maintain hourly request and prediction metrics over deduplicated requests.

    The state holds the ID and timestamp of every request, unless ``forget_after`` bounds it.
    Deliveries are scored before deduplication to avoid shuffling text, unless the model requires a
    static DataFrame. The state is the same either way, so the job can resume with any model.
    """

    def score_and_aggregate(batch_df: DataFrame) -> DataFrame:
        return hourly_sums(score_deliveries(materialize(batch_df), model))

    try:
        deliveries_df, aggregate_batch = score_deliveries(requests, model), hourly_sums
    except StreamingNotSupportedError:
        deliveries_df, aggregate_batch = requests, score_and_aggregate
    spark = requests.sparkSession
    deduplicated_df = deduplicate_requests(deliveries_df, forget_after)
    mean = try_divide("probability_sum", col("requests") - col("invalid"))
    with use_rocksdb_state_store(spark):
        return accumulate_into(
            hourly_monitor_table(spark, output),
            deduplicated_df,
            every,
            aggregate_batch,
            mean_probability=mean,
        )


def daily_accuracy(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table maintained by ``start_daily_accuracy``."""
    return KeyedTable(
        spark,
        join(output, "daily_accuracy"),
        _DAILY_ACCURACY_SCHEMA,
        ["fetch_day", "search_tag"],
    )


def start_daily_accuracy(
    questions: DataFrame, model: Classifier, output: str, every: str | None = None
) -> StreamingQuery:
    """Maintain model accuracy by UTC fetch date and search tag.

    The stored counts are the only state. They never expire, so late rows count toward their fetch date.
    Micro-batches are scored as static DataFrames, which supports encoders too large to broadcast.
    """

    def count_predictions(batch_df: DataFrame) -> DataFrame:
        return accuracy_by(model.score(batch_df), "fetch_day", "search_tag").drop(
            "accuracy"
        )

    examples_df = to_examples(
        questions, utc_day("fetched_at").alias("fetch_day"), "search_tag"
    )
    table = daily_accuracy(questions.sparkSession, output)
    return accumulate_into(
        table, examples_df, every, count_predictions, accuracy=col("correct") / col("n")
    )
