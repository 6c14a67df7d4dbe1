"""A neural classifier on text embeddings, trained with data-parallel mini-batch gradient descent.

The training rows are shuffled into shards of bounded size and embedded once. In each epoch, every
shard starts from the same parameters and trains on its own rows in mini-batches; Spark then
averages the parameters (McDonald, Hall and Mann, 2010). Only parameters are transferred between
epochs.

Spark's multilayer perceptron is not used because it takes only one step per pass over the data, and
supports neither mini-batches nor regularisation.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from posixpath import join
from statistics import fmean
from typing import get_args

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from askcast.models import network
from askcast.models.classifier import EmptyTrainingSetError, with_prediction
from askcast.models.corpus_vectors import HashedVectorEncoder
from askcast.models.sentence_encoder import SentenceEncoder
from askcast.models.task_sums import sum_over_tasks
from askcast.models.word_vectors import WordVectorEncoder, to_matrix
from askcast.operators.relational import count_duplicates, expand_duplicates
from askcast.settings import SEED
from askcast.sources.outputs import overwrite_output

logger = logging.getLogger(__name__)

Encoder = WordVectorEncoder | HashedVectorEncoder | SentenceEncoder

_ENCODERS = {encoder.kind: encoder for encoder in get_args(Encoder)}
_TRAINING_LOG_SCHEMA = "epoch int, loss double"
_NETWORK_SCHEMA = "parameters array<double>, losses array<double>"

# Approximate row limit per shard. Each task processes its shard one block at a time.
_MAX_SHARD_ROWS = 1 << 17
_BLOCK_ROWS = 1 << 10

# Rows with only a few duplicates are not salted. The threshold scales up for large tables, so that
# the number of hot keys never exceeds _MAX_REPEATED_ROWS.
_DUPLICATE_THRESHOLD = 8
_MAX_REPEATED_ROWS = 1_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the neural model.

    Training has converged once the loss changes by less than ``tolerance`` over the second half of
    the epochs run so far. Losses are averaged over ``patience`` epochs to smooth out noise.
    """

    max_epochs: int = 150
    batch_size: int = 32
    learning_rate: float = 0.005
    hidden_units: int = 16
    weight_decay: float = 0.05
    tolerance: float = 0.002
    patience: int = 5
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.batch_size, self.hidden_units) < 1
            or self.patience < 2
        ):
            raise ValueError(
                "epochs, batch size and hidden units start at 1, and patience at 2"
            )

    def is_done(self, losses: Sequence[float]) -> bool:
        """Return whether training has converged or reached ``max_epochs``."""
        if len(losses) >= self.max_epochs:
            return True
        halfway, recent = (
            part[-self.patience :] for part in (losses[: len(losses) // 2], losses)
        )
        if len(halfway) < self.patience:
            return False
        return abs(fmean(halfway) - fmean(recent)) < self.tolerance

    def random(self, *seed_keys: int) -> np.random.Generator:
        """Return a deterministic random generator seeded with ``seed`` and ``seed_keys``."""
        return np.random.default_rng([self.seed % 2**64, *seed_keys])


class NeuralModel(Transformer, MLReadable, MLWritable):
    """An encoder, the network fitted on its embeddings, and the loss after each epoch.

    As a Spark ML stage it scores the column ``question``.
    """

    def __init__(
        self, encoder: Encoder, parameters: np.ndarray, losses: Sequence[float]
    ) -> None:
        super().__init__()
        self.encoder = encoder
        self.parameters = parameters
        self.losses = losses

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.score(dataset)

    def score(self, df: DataFrame, text: Column | str = "question") -> DataFrame:
        """Add ``probability`` and ``prediction``. The embeddings never leave the Python worker."""
        parameters = self.parameters

        @arrow_udf("float")
        def predict_log_odds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for encoded in batches:
                margins = network.margins(
                    parameters, to_matrix(encoded.field("embedding"))
                )
                # Round off the low-order bits, which depend on a row's position in its batch.
                yield pa.array(margins.astype(np.float32))

        margin = predict_log_odds("encoded").cast("double")
        scored_df = (
            self.encoder.encode(df, text)
            .withColumn("_log_odds", margin)
            .drop("encoded")
        )
        return with_prediction(scored_df, col("_log_odds")).drop("_log_odds")

    def write_log(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the training log as JSON Lines under ``path``, and read it back."""
        log = pa.table({"epoch": range(1, len(self.losses) + 1), "loss": self.losses})
        log_df = spark.createDataFrame(log, _TRAINING_LOG_SCHEMA).coalesce(1)
        return overwrite_output(log_df, path, "training_log", file_format="json")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: NeuralModel) -> None:
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, model = self.sparkSession, self.model
        model.encoder.save(path)
        table = pa.table({"parameters": [model.parameters], "losses": [model.losses]})
        overwrite_output(spark.createDataFrame(table, _NETWORK_SCHEMA), path, "network")
        DefaultParamsWriter.saveMetadata(
            model, path, spark, {"encoder": model.encoder.kind}
        )


class _Reader(MLReader):
    def load(self, path: str) -> NeuralModel:
        spark = self.sparkSession
        kind = DefaultParamsReader.loadMetadata(path, spark)["encoder"]
        row = spark.read.schema(_NETWORK_SCHEMA).parquet(join(path, "network")).first()
        return NeuralModel(
            _ENCODERS[kind].load(spark, path), np.array(row.parameters), row.losses
        )


def fit_neural_model(
    train: DataFrame, encoder: Encoder, training: TrainingConfig = TrainingConfig()
) -> NeuralModel:
    """Fit the network on the ``question`` and ``outcome`` columns.

    Training is deterministic for the same rows and seed, regardless of row order or partitioning,
    so a cached shard is recomputed identically after executor loss.
    """
    n = train.count()
    if n == 0:
        raise EmptyTrainingSetError
    # Up to the shard size limit, the shard count and the steps per shard both grow as sqrt(n).
    shards = math.ceil(max(math.sqrt(n / 200), n / _MAX_SHARD_ROWS))
    sharded_df = _shuffle_into_shards(
        train.select("question", "outcome"), n, shards, training.seed
    )
    # Persist to disk, because Spark underestimates the heap usage of large cached arrays.
    embedded_df = _embed(sharded_df, encoder).persist(StorageLevel.DISK_ONLY)
    try:
        parameters, losses = _train(embedded_df, n, encoder.dimensions, training)
    finally:
        embedded_df.unpersist()
    return NeuralModel(encoder, parameters, losses)


def _shuffle_into_shards(train: DataFrame, n: int, shards: int, seed: int) -> DataFrame:
    """Repartition and sort the ``n`` rows by a seeded hash, with one partition per shard.

    Heavily duplicated rows are salted with their copy index and rehashed to avoid skew.
    """
    hashed_df = train.withColumn("draw", xxhash64(lit(seed), *train.columns))
    is_hot_key = col("count") > max(_DUPLICATE_THRESHOLD, n / _MAX_REPEATED_ROWS)
    hot_keys = (
        hashed_df.groupBy("draw").count().where(is_hot_key).select("draw").toArrow()
    )
    if len(hot_keys):
        keys_df = broadcast(train.sparkSession.createDataFrame(hot_keys))
        hot_df = expand_duplicates(
            count_duplicates(hashed_df.join(keys_df, "draw", "left_semi"))
        )
        salted_df = hot_df.withColumn("draw", xxhash64("draw", "copy")).drop("copy")
        hashed_df = hashed_df.join(keys_df, "draw", "left_anti").unionByName(salted_df)
    shard_id = pmod("draw", shards).cast("int")
    return hashed_df.repartitionById(shards, shard_id).sortWithinPartitions("draw")


def _embed(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Return each row's embedding in the binary column ``floats``, along with its ``outcome``.

    The binary format lets Spark transfer the embeddings without deserialising them.
    """

    @arrow_udf("binary")
    def embedding_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded in batches:
            yield pa.array(
                [row.tobytes() for row in to_matrix(encoded.field("embedding"))]
            )

    return encoder.encode(df).select(
        embedding_to_bytes("encoded").alias("floats"), "outcome"
    )


def _iter_embedding_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Deserialise the output of ``_embed`` into blocks of (embedding matrix, labels)."""
    for batch in batches:
        for start in range(0, len(batch), _BLOCK_ROWS):
            embedding_bytes, labels = batch.slice(start, _BLOCK_ROWS).columns
            x = np.frombuffer(
                b"".join(embedding_bytes.to_numpy(zero_copy_only=False)), np.float32
            )
            yield x.reshape(len(labels), -1), labels.to_numpy().astype(np.float32)


def _compute_input_stats(
    embedded_df: DataFrame, n: int, dimensions: int
) -> tuple[np.ndarray, float, int]:
    """Return the mean embedding, the pooled standard deviation, and the number of tasks.

    Standardising the inputs lets the same learning rate work for every encoder.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums, sum_squares = np.zeros(dimensions), 0.0
        for x, _ in _iter_embedding_blocks(batches):
            sums += x.sum(axis=0, dtype=float)
            sum_squares += np.square(x, dtype=float).sum()
        return np.append(sums, [sum_squares, 1])

    *sums, sum_squares, n_tasks = sum_over_tasks(
        embedded_df, compute_moments, dimensions + 2
    )
    mean = np.array(sums) / n
    mean_square = sum_squares / (n * dimensions)
    variance = mean_square - np.mean(mean**2)
    std = math.sqrt(variance) if variance > 1e-9 * mean_square else 1.0
    return mean.astype(np.float32), std, int(n_tasks)


def _train(
    embedded_df: DataFrame, n: int, dimensions: int, training: TrainingConfig
) -> tuple[np.ndarray, list[float]]:
    """Train the network and return the fitted parameters and the loss after each epoch."""
    mean, std, n_tasks = _compute_input_stats(embedded_df, n, dimensions)

    def run_shard(
        initial: np.ndarray, epoch: int, batches: Iterator[pa.RecordBatch]
    ) -> np.ndarray:
        """Return a shard's updated parameters and pre-update loss, weighted by its row fraction."""
        rng, size, n_rows, loss = training.random(epoch), training.batch_size, 0, 0.0

        def iter_mini_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            nonlocal n_rows, loss
            for embeddings, labels in _iter_embedding_blocks(batches):
                order = rng.permutation(len(labels))
                x, y = (embeddings[order] - mean) / std, labels[order]
                n_rows += len(y)
                loss += len(y) * network.log_loss(initial, x, y)
                yield from (
                    (x[i : i + size], y[i : i + size]) for i in range(0, len(y), size)
                )

        updated = network.run_averaged_adam(
            initial, iter_mini_batches(), training.learning_rate, training.weight_decay
        )
        return np.append(n_rows * updated.astype(float), loss) / n

    def run_epoch(initial: np.ndarray, epoch: int) -> tuple[np.ndarray, float]:
        shard_fn = partial(run_shard, initial, epoch)
        sums = sum_over_tasks(embedded_df, shard_fn, len(initial) + 1, tasks=n_tasks)
        return sums[:-1].astype(np.float32), float(sums[-1])

    parameters = network.initial_parameters(
        dimensions, training.hidden_units, training.random()
    )
    next_parameters, _ = run_epoch(parameters, 1)
    losses = []
    while not training.is_done(losses):
        parameters = next_parameters
        next_parameters, loss = run_epoch(parameters, len(losses) + 2)
        losses.append(loss)
        logger.info("epoch %d: loss %.4f over %d rows", len(losses), loss, n)
    return network.fold_input_scaling(parameters, mean, std), losses
