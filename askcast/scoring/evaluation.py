"""Evaluation metrics for classifier predictions."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, try_divide

from askcast.models.classifier import Classifier
from askcast.operators.questions import explode_distinct_tags
from askcast.operators.relational import (
    look_up,
    total,
    rollup_splits,
    with_preceding_sums,
)
from askcast.operators.splitting import random_fraction
from askcast.settings import SEED
from askcast.sources.folders import staged

# Target number of distinct scores per range, and the maximum number of ranges.
_SCORES_PER_RANGE = 10_000
_MAX_RANGES = 10_000


def is_correct(prediction: str = "prediction") -> Column:
    """Return a boolean column that is true where the prediction equals ``outcome``."""
    return col(prediction) == col("outcome")


def _accuracy(correct: Column, n: Column) -> Column:
    return try_divide(correct, n).alias("accuracy")


def accuracy_by(scored_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``n, answered, predicted_answered, correct, accuracy`` per group.

    Supports both batch and streaming DataFrames.
    """
    n = count("*")
    correct = count_if(is_correct())
    return scored_df.groupBy(*group_cols).agg(
        n.alias("n"),
        count_if(col("outcome") == 1).alias("answered"),
        count_if(col("prediction") == 1).alias("predicted_answered"),
        correct.alias("correct"),
        _accuracy(correct, n),
    )


def accuracy_with_overall(scored_df: DataFrame) -> DataFrame:
    """Compute ``n, correct, accuracy`` per split, plus an overall row with split ``all``."""
    n, correct = total("n"), total("correct")
    per_split_df = accuracy_by(scored_df, "split")
    return rollup_splits(
        per_split_df, n.alias("n"), correct.alias("correct"), _accuracy(correct, n)
    )


def ranking_metrics_with_overall(scored_df: DataFrame, score: Column) -> DataFrame:
    """Compute ``n, answered, roc_auc, average_precision`` for a score, per split and for ``all``.

    Both metrics are exact, and tied pairs count as 0.5 in ROC AUC. Rows are aggregated to counts
    per distinct score, then summed cumulatively in descending score order without a global sort.
    """
    spark = scored_df.sparkSession
    negated_df = scored_df.select("split", "outcome", (-score).alias("z"))
    exploded_df = negated_df.withColumn("split", explode(array("split", lit("all"))))
    n, answered = col("n"), col("answered")
    count_exprs = count("*").alias("n"), count_if(col("outcome") == 1).alias("answered")
    with staged(exploded_df.groupBy("split", "z").agg(*count_exprs)) as counts_df:
        num_ranges = min(_MAX_RANGES, 1 + counts_df.count() // _SCORES_PER_RANGE)
        quantiles = counts_df.approxQuantile(
            "z", [i / num_ranges for i in range(num_ranges)], 0.5 / num_ranges
        )
        bounds = sorted({-math.inf, 0.0, *quantiles, math.inf})
        binned_df = Bucketizer(
            splits=bounds, inputCol="z", outputCol="range"
        ).transform(counts_df)
        sum_cols = {"n_above": n, "answered_above": answered}
        ranked_df = with_preceding_sums(binned_df, sum_cols, "split", ["range"], ["z"])

        concordant_pairs = (n - answered) * (col("answered_above") + answered / 2)
        precision = (col("answered_above") + answered) / (col("n_above") + n)
        total_pairs = total(answered).cast("double") * total(n - answered)
        ranked_df = ranked_df.unionByName(
            spark.sql("SELECT 'all' AS split"), allowMissingColumns=True
        )
        metrics_df = ranked_df.groupBy("split").agg(
            total(n).alias("n"),
            total(answered).alias("answered"),
            try_divide(F.sum(concordant_pairs), total_pairs).alias("roc_auc"),
            try_divide(F.sum(answered * precision), F.sum(answered)).alias(
                "average_precision"
            ),
        )
        return spark.createDataFrame(metrics_df.toArrow(), metrics_df.schema)


def confusion_matrix_by_tag(scored_df: DataFrame) -> DataFrame:
    """Compute confusion matrix counts and accuracy for each tag in the ``tags`` column."""
    positive = col("prediction") == 1
    correct = is_correct()
    by_tag = scored_df.select(explode_distinct_tags(), "prediction", "outcome").groupBy(
        "tag"
    )
    return by_tag.agg(
        count("*").alias("n"),
        count_if(correct & positive).alias("true_positive"),
        count_if(~correct & positive).alias("false_positive"),
        count_if(~correct & ~positive).alias("false_negative"),
        count_if(correct & ~positive).alias("true_negative"),
        _accuracy(count_if(correct), count("*")),
    )


def estimate_accuracy(
    examples: DataFrame, model: Classifier, sample_size: int = 10_000, seed: int = SEED
) -> DataFrame:
    """Estimate accuracy from a random sample of about ``sample_size`` rows per split.

    Splits with at most ``sample_size`` rows are used in full. Rows are sampled by ``example_id``
    before any text processing, so only the sample is scored.
    """
    split_sizes_df = examples.groupBy("split").agg(count("*").alias("n"))
    is_sampled = (
        random_fraction(["example_id"], f"sample-{seed}") * col("n") < sample_size
    )
    sample_df = look_up(examples, split_sizes_df, ["split"], row_bytes=64).where(
        is_sampled
    )
    by_split = model.score(sample_df).groupBy("split", "n")
    return by_split.agg(
        count("*").alias("sampled"), _accuracy(count_if(is_correct()), count("*"))
    )


def compare_predictions(
    examples: DataFrame, logistic: Classifier, neural: Classifier
) -> DataFrame:
    """Count rows per split that both, one or neither of the classifiers predict correctly.

    Includes a baseline that always predicts the training split's majority class (1 on a tie).
    """
    train_df = examples.where(col("split") == "train")
    majority_class = int(train_df.agg(2 * total("outcome") >= count("*")).first()[0])
    scored_df = logistic.score(examples).withColumnRenamed("prediction", "logistic")
    scored_df = neural.score(scored_df.drop("probability"))
    logistic_correct = is_correct("logistic")
    neural_correct = is_correct()
    return scored_df.groupBy("split").agg(
        count("*").alias("n"),
        count_if(col("outcome") == majority_class).alias("baseline_right"),
        count_if(logistic_correct & neural_correct).alias("both_right"),
        count_if(logistic_correct & ~neural_correct).alias("only_logistic_right"),
        count_if(~logistic_correct & neural_correct).alias("only_neural_right"),
        count_if(~logistic_correct & ~neural_correct).alias("both_wrong"),
    )
