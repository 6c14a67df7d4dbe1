"""Parse, score, explain and aggregate prediction requests.

A request may be delivered more than once. When it must be counted only once, deliveries are scored
before deduplication, so only a few numeric columns are shuffled instead of the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    inline,
    percentile_approx,
    row_number,
    struct,
    to_json,
    when,
)

from askcast.functions.html import clean_html
from askcast.functions.linear import constant_array
from askcast.functions.strict_json import string_field
from askcast.functions.text import stem_counts
from askcast.functions.utc import utc_day, utc_hour_start
from askcast.models.classifier import Classifier
from askcast.models.logistic import LogisticModel
from askcast.operators.features import with_bucket
from askcast.operators.quarantine import with_status
from askcast.operators.relational import with_column_no_pushdown, total


def parse_requests(requests: DataFrame) -> DataFrame:
    """Extract the payload's ``data`` string as ``question``, and set ``valid`` if it is present."""
    parsed_df = with_column_no_pushdown(
        requests, "question", string_field(col("payload"), "data")
    )
    return parsed_df.withColumn("valid", col("question").isNotNull())


def serving_text() -> Column:
    """Return the text to score. Requests have no separate title, so all of it is cleaned."""
    return clean_html(col("question"))


def answer_requests(requests: DataFrame, model: Classifier) -> DataFrame:
    """Return each delivery as accepted with a JSON ``response`` or quarantined with its payload."""
    scored_df = model.score(parse_requests(requests), serving_text())
    is_valid = col("valid")
    response = to_json(struct(col("prediction").cast("string").alias("prediction")))
    return with_status(scored_df, is_valid).select(
        "request_id",
        "received_at",
        when(is_valid, col("probability")).alias("probability"),
        when(is_valid, col("prediction")).alias("prediction"),
        when(is_valid, response).alias("response"),
        "payload",
        "status",
    )


def top_contributing_stems(
    requests: DataFrame, model: LogisticModel, k: int = 3
) -> DataFrame:
    """Return the top ``k`` stems per valid request by absolute contribution to the log odds.

    Deliveries are deduplicated first. Stems are then counted within each row, and each task keeps
    only its top stems per request before the shuffle for ranking.
    """
    deduped_df = requests.select("request_id", "payload").dropDuplicates(["request_id"])
    exploded_counts = inline(stem_counts(serving_text(), model.stop_words))
    valid_df = parse_requests(deduped_df).where("valid")
    hashed_df = with_bucket(
        valid_df.select("request_id", exploded_counts), model.buckets
    )

    bucket = col("bucket")
    idf = constant_array(model.idf)[bucket]
    coefficient = constant_array(model.coefficients)[bucket]
    contributions_df = with_column_no_pushdown(
        hashed_df, "contribution", col("count") * idf * coefficient
    )
    rank_window = Window.partitionBy("request_id").orderBy(
        F.abs("contribution").desc(), "stem"
    )
    return (
        contributions_df.where(col("contribution") != 0)
        .withColumn("stem_rank", row_number().over(rank_window))
        .where(col("stem_rank") <= k)
        .select("request_id", "stem_rank", "stem", "contribution")
    )


def daily_probability_quantiles(requests: DataFrame, model: Classifier) -> DataFrame:
    """Compute the valid request count and approximate p10/p50/p90 probabilities per UTC day."""
    scored_df = model.score(parse_requests(requests).where("valid"), serving_text())
    day = utc_day("received_at").alias("request_day")
    deduped_df = scored_df.select("request_id", day, "probability").dropDuplicates(
        ["request_id"]
    )
    quantiles = percentile_approx("probability", [0.1, 0.5, 0.9])
    return deduped_df.groupBy("request_day").agg(
        count("*").alias("n"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(("p10", "p50", "p90"))
        ),
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def deduplicate_requests(
    deliveries: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Keep one delivery per request. Supports both batch and streaming DataFrames.

    By default, streaming state retains every request ID, so duplicates are dropped however late
    they arrive. Set ``watermark_delay`` (e.g. ``"30 days"``) to bound the state and drop
    deliveries older than the watermark.
    """
    # Streaming deduplication has no map-side combine, so deduplicate each batch first to avoid
    # shuffling every delivery of a hot key to a single task.
    deliveries = deliveries.mapInArrow(_deduplicate_within_batches, deliveries.schema)
    if watermark_delay:
        deliveries = deliveries.withWatermark("received_at", watermark_delay)
    return deliveries.dropDuplicates(["request_id", "received_at"])


def score_deliveries(requests: DataFrame, model: Classifier) -> DataFrame:
    """Return the validity, probability and prediction of each delivery, without its text."""
    scored_df = model.score(parse_requests(requests), serving_text())
    return scored_df.select(
        "request_id", "received_at", "valid", "probability", "prediction"
    )


def hourly_sums(scores: DataFrame) -> DataFrame:
    """Compute request, invalid and prediction totals per UTC hour from ``score_deliveries``."""
    is_valid = col("valid")
    return scores.groupBy(utc_hour_start("received_at").alias("hour_start")).agg(
        count("*").alias("requests"),
        count_if(~is_valid).alias("invalid"),
        count_if(is_valid & (col("prediction") == 1)).alias("predicted_answered"),
        total(when(is_valid, col("probability"))).alias("probability_sum"),
    )
