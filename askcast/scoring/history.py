"""Version history of the logistic models saved by daily runs, one row per run."""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    current_timestamp,
    desc,
    explode,
    from_json,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    xxhash64,
)

from askcast.functions.linear import term_buckets, term_counts
from askcast.functions.utc import utc_day
from askcast.models.logistic import LogisticModel, score_by_key
from askcast.models.word_vectors import to_matrix
from askcast.operators.features import dense_blocks, with_terms
from askcast.operators.relational import look_up, max_broadcast_rows
from askcast.scoring.requests import parse_requests, serving_text
from askcast.sources.folders import exists
from askcast.sources.tables import SAVED_MODELS, load_stop_list

_PARTIAL_COUNTS_SCHEMA = (
    "model_id bigint, split string, n bigint, correct bigint, changed bigint"
)

# Placeholder model group for an empty history, so requests still get a row with a null score.
_EMPTY_MODEL_GROUP = (0, [], 1, 0, 0)


def record_model(spark: SparkSession, model: LogisticModel, path: str) -> None:
    """Append a model and its stop words to the table at ``path`` as the current version.

    The write is skipped if the model is already current, so rerunning a daily run is idempotent.
    """
    model_id = 1
    if (
        exists(spark, path)
        and not (models_df := SAVED_MODELS.read(spark, path)).isEmpty()
    ):
        history = ModelHistory(models_df, model.stop_words)
        if history.current().is_close_to(model):
            return
        model_id = history.current_id() + 1
    new_model_df = model.to_row(spark).select(
        lit(model_id).cast("bigint").alias("model_id"),
        current_timestamp().alias("saved_at"),
        "*",
    )
    new_model_df.write.mode("append").parquet(path)


@dataclass(frozen=True)
class ModelHistory:
    """Saved models, with default stop words for models saved without their own."""

    models: DataFrame
    stop_words: Sequence[str]

    @classmethod
    def load(cls, spark: SparkSession, data_folder: str) -> Self:
        """Load the saved models and stop words from a data folder."""
        return cls(
            SAVED_MODELS.load(spark, data_folder), load_stop_list(spark, data_folder)
        )

    def current_id(self) -> int:
        """Return the current model's ID, which is the highest ``model_id``."""
        return self._newest("model_id").model_id

    def current(self) -> LogisticModel:
        """Return the current model."""
        return LogisticModel(
            *self._newest("intercept", "idf", "coefficients", "stop_words")
        )

    def _complete(self) -> DataFrame:
        """Return the models with default ``stop_words`` filled in and a ``buckets`` count added."""
        default_stop_words = from_json(
            lit(json.dumps(list(self.stop_words))), "array<string>"
        )
        columns = {
            "stop_words": coalesce("stop_words", default_stop_words),
            "buckets": size("idf"),
        }
        return self.models.withColumns(columns)

    def _newest(self, *columns: str) -> Row:
        latest_row = self._complete().orderBy(desc("model_id")).select(*columns).first()
        if latest_row is None:
            raise ValueError("there is no saved model")
        return latest_row

    def with_model_in_force(self, df: DataFrame, timestamp_col: str) -> DataFrame:
        """Add ``model_id``: the latest model saved at or before ``timestamp_col``, or null if none.

        The as-of join is implemented as an equi-join against the models active on each day. The
        unpartitioned window processes only IDs and timestamps, one row per daily run.
        """
        next_saved_at = lead("saved_at").over(Window.orderBy("saved_at", "model_id"))
        intervals_df = self.models.select(
            "saved_at", "model_id", next_saved_at.alias("until")
        )
        active_days = sequence(
            utc_day("saved_at"), utc_day(coalesce("until", "saved_at"))
        )
        models_by_day_df = (
            intervals_df.withColumn("_day", explode(active_days))
            .groupBy("_day")
            .agg(collect_list(struct("saved_at", "model_id")).alias("_models"))
        )
        last_day = self.models.agg(F.max(utc_day("saved_at"))).first()[0]
        keyed_df = df.withColumn("_day", least(utc_day(timestamp_col), lit(last_day)))
        joined_df = look_up(
            keyed_df, models_by_day_df, ["_day"], row_bytes=256, how="left"
        )
        candidates = F.filter(
            "_models", lambda model: model["saved_at"] <= col(timestamp_col)
        )
        return joined_df.select(
            *df.columns, array_max(candidates)["model_id"].alias("model_id")
        )

    def replay(self, requests: DataFrame) -> DataFrame:
        """Score each valid request once, using the model that was active when it was received.

        Models with the same stop words and bucket count share one pass over the requests.
        """
        assigned_df = self.with_model_in_force(
            parse_requests(requests).where("valid"), "received_at"
        )
        models_df = self._complete().withColumn(
            "family", xxhash64("stop_words", "buckets")
        )
        model_id = col("model_id")
        grouped = models_df.groupBy("family", "stop_words", "buckets")

        def score_group(
            group_key: int, stop_words: list, buckets: int, *id_bounds: int
        ) -> DataFrame:
            requests_df = assigned_df.where(
                model_id.isNull() | model_id.between(*id_bounds)
            )
            features_df = with_terms(requests_df, stop_words, serving_text(), buckets)
            group_models_df = models_df.where(col("family") == group_key)
            return score_by_key(
                features_df, group_models_df, "model_id", "left", buckets
            )

        groups = grouped.agg(F.min(model_id), F.max(model_id)).collect() or [
            _EMPTY_MODEL_GROUP
        ]
        scored_df = reduce(
            DataFrame.unionByName, (score_group(*group) for group in groups)
        )
        agg_exprs = [F.max(name).alias(name) for name in ("probability", "prediction")]
        return scored_df.groupBy("request_id", "model_id").agg(*agg_exprs)

    def backtest(
        self, examples: DataFrame, models_per_pass: int | None = None
    ) -> DataFrame:
        """Compute accuracy and prediction changes from the previous model, per model and split.

        Avoids a cross join by multiplying each text's term counts by the weights of all models in
        a pass. A history too large to broadcast is processed in multiple passes.
        """
        buckets_by_id = dict(self._complete().select("model_id", "buckets").collect())
        if not buckets_by_id:
            raise ValueError("there is no saved model")
        models_per_pass = models_per_pass or max(
            1, max_broadcast_rows(16 * max(buckets_by_id.values()))
        )
        partial_dfs, previous_id = [], None
        for batch_ids in batched(sorted(buckets_by_id), models_per_pass):
            first_id = batch_ids[0] if previous_id is None else previous_id
            models_df = self._complete().where(
                col("model_id").between(first_id, batch_ids[-1])
            )
            counts_df = _compute_partial_counts(
                examples, models_df.drop("saved_at").toArrow().sort_by("model_id")
            )
            partial_dfs.append(counts_df.where(col("model_id") >= batch_ids[0]))
            previous_id = batch_ids[-1]
        return (
            reduce(DataFrame.union, partial_dfs)
            .groupBy("model_id", "split")
            .agg(
                F.sum("n").alias("n"),
                (F.sum("correct") / F.sum("n")).alias("accuracy"),
                F.sum("changed").alias("changed"),
            )
        )


def load_current_model(spark: SparkSession, data_folder: str) -> LogisticModel:
    """Load the current model from a data folder."""
    return ModelHistory.load(spark, data_folder).current()


def _compute_partial_counts(examples: DataFrame, models: pa.Table) -> DataFrame:
    """Compute partial counts per model and split.

    ``changed`` is null for the first model, which has no previous model to compare against.
    """
    model_groups = defaultdict(list)
    for model_index, model in enumerate(
        models.select(["stop_words", "buckets"]).to_pylist()
    ):
        model_groups[tuple(model["stop_words"]), model["buckets"]].append(model_index)

    features_df = examples.select("split", "outcome", "question")
    weights = []
    for group_index, ((stop_words, buckets), indices) in enumerate(
        model_groups.items()
    ):
        terms_struct = struct(term_buckets("terms"), term_counts("terms"))
        features_df = with_terms(features_df, stop_words, buckets=buckets)
        features_df = features_df.withColumn(f"terms_{group_index}", terms_struct).drop(
            "terms"
        )
        idf, coefficients = (
            to_matrix(models[name].take(indices)) for name in ("idf", "coefficients")
        )
        weights.append((indices, (idf * coefficients).T.copy()))
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)
    model_ids = models["model_id"].to_numpy()
    intercepts = models["intercept"].to_numpy()

    def count_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            predictions = np.empty((len(batch), len(model_ids)), bool)
            for group_index, (indices, matrix) in enumerate(broadcast_weights.value):
                blocks = dense_blocks(*batch[f"terms_{group_index}"].flatten())
                predictions[:, indices] = np.vstack(
                    [
                        intercepts[indices] + counts @ matrix[bucket_ids] > 0
                        for bucket_ids, counts in blocks
                    ]
                )
            splits = np.asarray(batch["split"])
            outcomes = np.asarray(batch["outcome"])
            for split in set(splits):
                predicted = predictions[splits == split]
                actual = outcomes[splits == split]
                yield pa.record_batch(
                    {
                        "model_id": model_ids,
                        "split": [split] * len(model_ids),
                        "n": [len(actual)] * len(model_ids),
                        "correct": (predicted == actual[:, None]).sum(axis=0),
                        "changed": pa.array(
                            [None, *np.diff(predicted).sum(axis=0)], pa.int64()
                        ),
                    }
                )

    return features_df.drop("question").mapInArrow(
        count_predictions, _PARTIAL_COUNTS_SCHEMA
    )
