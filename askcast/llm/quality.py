"""A text quality classifier trained with weak supervision.

Heuristic labellers vote on every text, label models combine the votes, and the posteriors are used
to train a linear scorer on hashed word and word-shape features. The scorer has no hard thresholds,
so it also handles texts on which the labellers abstain or disagree.

Null or blank texts score 0 and are not kept. Texts are never truncated. Identical texts get the
same score and are deduplicated for training, so that heavy duplication cannot bias the model. With
no training data, any non-blank text scores 0.5 and is kept. Scoring is a column expression, so
empty tables and other columns pass through unchanged.
"""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, posexplode, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type

from askcast.llm.kernels.text_signals import SIGNAL_NAMES, TextSignals
from askcast.llm.support.arrays import load_arrays, save_arrays
from askcast.llm.support.joins import broadcast_if_small
from askcast.llm.support.texts import block_udf, to_struct_array, sanitize_text
from askcast.llm.weak_labels import LabelModel, prose_labellers
from askcast.operators.relational import with_column_no_pushdown
from askcast.sources.folders import workspace

Labellers = Callable[[Column], Mapping[str, Mapping[str, Column]]]

_EXAMPLES_PER_TASK = 6000
_SIGNALS_SCHEMA = f"struct<{', '.join(f'{name}: double' for name in SIGNAL_NAMES)}>"


def compute_signals(text: Column | str) -> Column:
    """Return a struct of the surface-level text signals that labellers vote on."""

    def compute_block_signals(texts: pa.Array) -> pa.Array:
        return to_struct_array(**TextSignals.of(texts).measures())

    return block_udf(compute_block_signals, _SIGNALS_SCHEMA)(sanitize_text(text))


def _votes(votes_by_defect: Mapping[str, Mapping[str, Column]]) -> Column:
    return struct(
        *(array(*votes.values()).alias(name) for name, votes in votes_by_defect.items())
    )


def _defect_free_probability(
    label_models: Mapping[str, LabelModel], votes: Column
) -> Column:
    """Return the probability that a text has none of the defects."""
    return math.prod(
        model.posterior(votes[defect]) for defect, model in label_models.items()
    )


def _feature_vector(text: Column, feature_bits: int) -> Column:
    def vectorize_block(texts: pa.Array) -> pa.Array:
        buckets, values = TextSignals.of(texts).features(feature_bits)
        sparse_tags = np.zeros(len(texts), np.int8)
        sizes = np.full(len(texts), 1 << feature_bits, np.int32)
        index_fields = [
            sparse_tags,
            sizes,
            buckets.holding(buckets.values.astype(np.int32)).to_lists(),
        ]
        fields = [*index_fields, buckets.holding(values).to_lists()]
        arrow_type = to_arrow_type(VectorUDT.sqlType())
        return pa.StructArray.from_arrays(fields, arrow_type.names).cast(arrow_type)

    return block_udf(vectorize_block, VectorUDT())(text)


def _bottom_k_sample(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest hashes in column ``lot``.

    Hashes are uniform, so only those near the bottom of the range need to be shuffled and sorted.
    """
    fraction = (2 * k + 1000) / max(df.count(), 1)
    return df.where(col("lot") / 2.0**64 + 0.5 <= fraction).orderBy("lot").limit(k)


def _fit_scorer(
    examples: DataFrame, feature_bits: int, reg_param: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft labels, weighting both classes by each row's ``posterior``."""
    if not (num_examples := examples.count()):
        return np.zeros(1 << feature_bits), 0.0
    # Each task sends a full gradient per iteration, which only pays off for large partitions.
    examples = examples.coalesce(math.ceil(num_examples / _EXAMPLES_PER_TASK))
    soft_label = 0.001 + 0.998 * col("posterior")
    weighted_labels = posexplode(array(1 - soft_label, soft_label)).alias(
        "label", "weight"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False
    )
    model = estimator.setTol(1e-5).fit(examples.select("features", weighted_labels))
    return model.coefficients.toArray(), model.intercept


@dataclass(frozen=True)
class QualityClassifier:
    """Labellers, their fitted label models, and a linear scorer with one weight per hash bucket."""

    labellers: Labellers
    label_models: Mapping[str, LabelModel]
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        labellers: Labellers = prose_labellers,
        max_training_texts: int = 30_000,
        feature_bits: int = 16,
        regularisation: float = 1e-5,
    ) -> Self:
        """Fit the label models on all texts, and the scorer on at most ``max_training_texts``.

        The scorer uses the distinct texts with the smallest hashes, so sampling is deterministic.
        ``labellers`` maps the ``compute_signals`` struct to votes keyed by defect and labeller name.
        """
        texts = docs.select(sanitize_text(text_column).alias("text"))
        texts = texts.withColumn("lot", xxhash64("text"))
        votes_by_defect = labellers(col("measures"))
        with workspace(docs.sparkSession) as work:
            signals_df = with_column_no_pushdown(
                texts, "measures", compute_signals("text")
            )
            votes_df = signals_df.select(
                "lot", "measures.words", _votes(votes_by_defect).alias("votes")
            )
            votes_df, votes = work.table(votes_df.where("words > 0").distinct()), col(
                "votes"
            )
            models = {
                defect: LabelModel.fit(votes_df, votes[defect], list(names))
                for defect, names in votes_by_defect.items()
            }
            labelled = votes_df.select(
                "lot", _defect_free_probability(models, votes).alias("posterior")
            )
            sample = work.table(_bottom_k_sample(labelled, max_training_texts))
            examples = texts.join(broadcast_if_small(sample), "lot").dropDuplicates(
                ["lot"]
            )
            features = _feature_vector(col("text"), feature_bits).alias("features")
            examples = work.table(examples.select(features, "posterior"))
            return cls(
                labellers, models, *_fit_scorer(examples, feature_bits, regularisation)
            )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save everything except the labellers to a single file."""
        params = {defect: vars(model) for defect, model in self.label_models.items()}
        params_json = json.dumps(params, default=np.ndarray.tolist)
        save_arrays(
            spark,
            path,
            label_models=params_json,
            weights=self.weights,
            intercept=self.intercept,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, labellers: Labellers = prose_labellers
    ) -> Self:
        """Load a classifier from ``path``. ``labellers`` must match those it was fitted with."""
        arrays = load_arrays(spark, path)
        models = {}
        for defect, params in json.loads(arrays["label_models"].item()).items():
            names, prior, *accuracies = params.values()
            models[defect] = LabelModel(tuple(names), prior, *map(np.array, accuracies))
        return cls(labellers, models, arrays["weights"], float(arrays["intercept"]))

    def judge(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score``, ``keep`` flag, ``votes`` and their ``posterior``."""
        weights = self.weights
        feature_bits = len(self.weights).bit_length() - 1

        def score_block(texts: pa.Array) -> pa.Array:
            signals = TextSignals.of(texts)
            buckets, values = signals.features(feature_bits)
            margins = buckets.sums(weights[buckets.values] * values)
            return to_struct_array(
                measures=to_struct_array(**signals.measures()), margin=margins
            )

        schema = f"struct<measures: {_SIGNALS_SCHEMA}, margin: double>"
        result = block_udf(score_block, schema)(sanitize_text(text))
        votes = _votes(self.labellers(result["measures"]))
        has_words = (result["measures"]["words"] > 0).cast("double")
        score = has_words / (1 + exp(-result["margin"] - self.intercept))
        return struct(
            score.alias("score"),
            (score >= threshold).alias("keep"),
            votes.alias("votes"),
            (has_words * _defect_free_probability(self.label_models, votes)).alias(
                "posterior"
            ),
        )
