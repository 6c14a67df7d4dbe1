"""A fitted logistic regression model stored as plain parameters, which the jobs use for scoring.

Each model serialises to a single row, so per-day or per-tag models can be stored in one table.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, zip_with

from askcast.functions.linear import constant_array, dot
from askcast.models.classifier import with_prediction
from askcast.models.pipeline import fit_on_terms, fit_pipeline
from askcast.operators.features import with_terms
from askcast.operators.relational import look_up
from askcast.settings import NUM_BUCKETS, LogisticSettings

# Single-class training data gives an infinite intercept. Clipping to this is equivalent in practice.
_SATURATED_MARGIN = 40.0

_MODEL_SCHEMA = "intercept double, idf array<double>, coefficients array<double>, stop_words array<string>"


@dataclass(frozen=True)
class LogisticModel:
    """Scoring parameters: the intercept, stop words, and an IDF and coefficient per term bucket."""

    intercept: float
    idf: Sequence[float]
    coefficients: Sequence[float]
    stop_words: Sequence[str]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        stop_words: Sequence[str],
        settings: LogisticSettings = LogisticSettings(),
    ) -> Self:
        """Fit IDF weights and coefficients on the ``question`` and ``outcome`` columns."""
        return cls.from_pipeline(fit_pipeline(train_df, stop_words, settings))

    @classmethod
    def fit_terms(
        cls,
        features_df: DataFrame,
        stop_words: Sequence[str],
        settings: LogisticSettings = LogisticSettings(),
    ) -> Self:
        """Like ``fit``, but use a precomputed ``terms`` column."""
        return cls.from_pipeline(fit_on_terms(features_df, stop_words, settings))

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel) -> Self:
        """Extract the parameters of a pipeline fitted by ``fit_pipeline``."""
        stemmer, _, idf_model, lr_model = pipeline.stages
        return cls(
            intercept=max(
                -_SATURATED_MARGIN, min(lr_model.intercept, _SATURATED_MARGIN)
            ),
            idf=idf_model.idf.toArray().tolist(),
            coefficients=lr_model.coefficients.toArray().tolist(),
            stop_words=stemmer.getStopWords(),
        )

    @property
    def buckets(self) -> int:
        """The number of hash buckets for stems."""
        return len(self.idf)

    @property
    def per_occurrence(self) -> np.ndarray:
        """The log-odds contribution of one stem occurrence, per bucket."""
        return np.multiply(self.idf, self.coefficients)

    def is_close_to(self, other: Self) -> bool:
        """Return whether the models match within the tolerance of two fits on the same data."""
        if (self.buckets, set(self.stop_words)) != (
            other.buckets,
            set(other.stop_words),
        ):
            return False
        self_weights, other_weights = (
            [model.intercept, *model.per_occurrence] for model in (self, other)
        )
        return np.allclose(self_weights, other_weights, rtol=0, atol=1e-6)

    def featured(self, df: DataFrame, text: Column | str = "question") -> DataFrame:
        """Add the ``terms`` feature column, using this model's stop words and bucket count."""
        return with_terms(df, self.stop_words, text, self.buckets)

    def margin(self, terms_col: str = "terms") -> Column:
        """Compute the log odds of an answer from a column of terms."""
        return self.intercept + dot(terms_col, constant_array(self.per_occurrence))

    def score_terms(self, features_df: DataFrame) -> DataFrame:
        """Like ``score``, but use a precomputed ``terms`` column."""
        return with_prediction(features_df, self.margin())

    def score(self, df: DataFrame, text: Column | str = "question") -> DataFrame:
        """Add ``probability`` and ``prediction`` to each row of a batch or streaming DataFrame."""
        return self.score_terms(self.featured(df, text)).drop("terms")

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the model as ``bucket, idf, coefficient`` rows, with the intercept as bucket -1."""
        columns = {
            "bucket": range(-1, self.buckets),
            "idf": [None, *self.idf],
            "coefficient": [self.intercept, *self.coefficients],
        }
        return spark.createDataFrame(
            pa.table(columns), "bucket int, idf double, coefficient double"
        )

    def to_row(self, spark: SparkSession) -> DataFrame:
        """Return the model as a single-row DataFrame."""
        return spark.createDataFrame(
            pa.Table.from_pylist([asdict(self)]), _MODEL_SCHEMA
        )


def score_by_key(
    features_df: DataFrame,
    models_df: DataFrame,
    join_key: str,
    how: str,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Score each row's ``terms`` with the model in ``models_df`` that matches on ``join_key``."""
    weights = zip_with(
        "idf", "coefficients", lambda idf, coefficient: idf * coefficient
    )
    lookup_df = models_df.select(
        join_key, col("intercept").alias("_intercept"), weights.alias("_weights")
    )
    joined_df = look_up(
        features_df, lookup_df, [join_key], row_bytes=9 * num_buckets, how=how
    )
    scored_df = with_prediction(
        joined_df, col("_intercept") + dot("terms", col("_weights"))
    )
    return scored_df.drop("_intercept", "_weights")
