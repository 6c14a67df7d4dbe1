"""The common classifier interface and helpers used by the jobs."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from askcast.functions.linear import sigmoid
from askcast.operators.relational import with_column_no_pushdown

PARALLEL_FITS = 8


class Classifier(Protocol):
    """A model that combines text feature extraction with a fitted classifier."""

    def score(self, df: DataFrame, text: Column | str = "question") -> DataFrame:
        """Add the ``probability`` of an answer and the ``prediction``, 1.0 or 0.0."""


class EmptyTrainingSetError(ValueError):
    """Raised when fitting a model to an empty training set."""

    def __init__(self) -> None:
        super().__init__("there are no training rows to fit the model to")


class StreamingNotSupportedError(ValueError):
    """Raised by a model that requires a batch DataFrame; score streams per micro-batch instead."""


def training_rows(splits_df: DataFrame) -> DataFrame:
    """Return the training split, the only rows that may be used to fit a model."""
    return splits_df.where(col("split") == "train")


def require_rows(train_df: DataFrame) -> None:
    """Raise ``EmptyTrainingSetError`` if ``train_df`` is empty. Fetches at most one row."""
    if train_df.select("outcome").first() is None:
        raise EmptyTrainingSetError


def with_prediction(df: DataFrame, margin: Column) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns computed from a log-odds margin."""
    margin_col = col("_margin")
    output_cols = {
        "probability": sigmoid(margin_col),
        "prediction": (margin_col > 0).cast("double"),
    }
    return (
        with_column_no_pushdown(df, "_margin", margin)
        .withColumns(output_cols)
        .drop("_margin")
    )


def fit_in_parallel[Setting, Model](
    spark: SparkSession, fit_fn: Callable[[Setting], Model], settings: Iterable[Setting]
) -> list[Model]:
    """Run several distributed fits concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_fn), setting)
            for setting in settings
        ]
        return [future.result() for future in futures]
