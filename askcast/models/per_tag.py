"""Fit one logistic regression model per search tag.

Tag sizes are skewed, from a few rows to a large fraction of the table. Tags within a size limit are
fitted in parallel, each in a single task. Every other tag gets its own distributed fit, so no task
ever holds more than a fixed number of term counts. Both paths minimise the same objective.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size

from askcast.functions.linear import term_buckets, term_counts
from askcast.models.classifier import fit_in_parallel
from askcast.models.logistic import LogisticModel
from askcast.operators.relational import look_up, get_salt_count, partition_salt
from askcast.settings import NUM_BUCKETS, MIN_DOC_FREQ, REG_STRENGTH, LogisticSettings
from askcast.sources.folders import staged

# Maximum number of term counts for a single-task fit, which needs a few hundred megabytes.
TERMS_PER_TASK = 4_000_000

_MAX_NEWTON_STEPS = 100
_LARGE_TAGS_PER_PASS = 1000
_MODEL_SCHEMA = (
    "search_tag string, intercept double, idf array<double>, coefficients array<double>"
)


def fit_per_tag(
    train: DataFrame,
    strength: float = REG_STRENGTH,
    terms_per_task: int = TERMS_PER_TASK,
) -> DataFrame:
    """Return a DataFrame of models fitted on ``terms``, one per ``search_tag`` with both labels."""
    train = train.select("search_tag", "terms", "outcome")
    tag_stats_df = train.groupBy("search_tag").agg(
        F.sum(size(term_buckets("terms")) + 1).alias("n_terms"),
        (F.min("outcome") < F.max("outcome")).alias("has_both"),
    )
    tags_df = tag_stats_df.where("has_both")
    is_small = col("n_terms") <= terms_per_task

    small_tags_df = look_up(
        train, tags_df.where(is_small), ["search_tag"], row_bytes=128
    )
    large_tags = (row.search_tag for row in tags_df.where(~is_small).toLocalIterator())
    model_dfs = [_fit_small_tags(small_tags_df, strength)]
    for tag_batch in batched(large_tags, _LARGE_TAGS_PER_PASS):
        model_dfs.append(_fit_large_tags(train, tag_batch, strength))
    return reduce(DataFrame.unionByName, model_dfs)


def _fit_large_tags(
    train: DataFrame, tags: Sequence[str], strength: float
) -> DataFrame:
    """Run one distributed fit per tag, staging the rows by tag to enable partition pruning."""
    spark = train.sparkSession
    tag_ids_df = spark.createDataFrame(
        pa.table({"search_tag": tags, "number": range(len(tags))})
    )
    salt = partition_salt(get_salt_count(spark))
    salted_df = train.join(broadcast(tag_ids_df), "search_tag").withColumn("salt", salt)
    with staged(salted_df.hint("rebalance", "number", "salt"), "number") as staged_df:

        def fit_tag(tag_id: int) -> dict:
            tag_df = staged_df.where(col("number") == tag_id)
            model = LogisticModel.fit_terms(
                tag_df, (), LogisticSettings(strength=strength)
            )
            return _model_row(
                tags[tag_id], model.intercept, model.idf, model.coefficients
            )

        models = fit_in_parallel(spark, fit_tag, range(len(tags)))
    return spark.createDataFrame(pa.Table.from_pylist(models), _MODEL_SCHEMA)


def _fit_small_tags(train: DataFrame, strength: float) -> DataFrame:
    def fit_tag(group: pa.Table) -> pa.Table:
        row_ids = pc.list_parent_indices(group["buckets"].combine_chunks()).to_numpy()
        bucket_ids, counts = (
            pc.list_flatten(group[c]).to_numpy() for c in ("buckets", "counts")
        )
        doc_freq = np.bincount(bucket_ids, minlength=NUM_BUCKETS)
        idf = np.log((len(group) + 1) / (doc_freq + 1)) * (doc_freq >= MIN_DOC_FREQ)
        tf_idf = counts * idf[bucket_ids]
        labels = group["outcome"].to_numpy()
        intercept, coefficients = _fit_newton(
            row_ids, bucket_ids, tf_idf, labels, strength
        )
        tag = group["search_tag"][0].as_py()
        return pa.Table.from_pylist([_model_row(tag, intercept, idf, coefficients)])

    terms_df = train.select(
        "search_tag",
        "outcome",
        term_buckets("terms").alias("buckets"),
        term_counts("terms").alias("counts"),
    )
    return terms_df.groupBy("search_tag").applyInArrow(fit_tag, _MODEL_SCHEMA)


def _model_row(
    tag: str, intercept: float, idf: Sequence, coefficients: Sequence
) -> dict:
    return {
        "search_tag": tag,
        "intercept": intercept,
        "idf": idf,
        "coefficients": coefficients,
    }


def _fit_newton(
    row_ids: np.ndarray,
    bucket_ids: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    strength: float,
) -> tuple[float, np.ndarray]:
    """Fit one tag's model with Newton's method, given sparse features in coordinate (COO) format.

    Features are standardised internally, and the intercept is the last parameter.
    """
    n = len(labels)
    mean = np.bincount(bucket_ids, values, NUM_BUCKETS) / n
    sum_squares = np.bincount(bucket_ids, values**2, NUM_BUCKETS)
    std = np.sqrt(np.maximum(sum_squares - n * mean**2, 0) / (n - 1))
    scale = np.divide(1, std, out=np.zeros(NUM_BUCKETS), where=std > 0)
    features = values * scale[bucket_ids]
    penalty = np.append(np.full(NUM_BUCKETS, strength), 0)

    def matvec(parameters: np.ndarray) -> np.ndarray:
        return (
            np.bincount(row_ids, features * parameters[bucket_ids], n) + parameters[-1]
        )

    def mean_rmatvec(residuals: np.ndarray) -> np.ndarray:
        sums = np.bincount(bucket_ids, features * residuals[row_ids], NUM_BUCKETS)
        return np.append(sums, residuals.sum()) / n

    def objective(parameters: np.ndarray) -> float:
        margins = matvec(parameters)
        return (
            np.mean(np.logaddexp(0, margins) - labels * margins)
            + penalty @ parameters**2 / 2
        )

    weights = np.zeros(NUM_BUCKETS + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = (1 + np.tanh(matvec(weights) / 2)) / 2
        gradient = mean_rmatvec(probabilities - labels) + penalty * weights
        if np.linalg.norm(gradient) < 1e-7:
            return float(weights[-1]), weights[:-1] * scale
        step = _solve_conjugate_gradient(
            lambda v, p=probabilities: mean_rmatvec(p * (1 - p) * matvec(v))
            + penalty * v,
            gradient,
        )
        current_loss = objective(weights)
        while objective(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise RuntimeError(
        f"a tag's model has not converged after {_MAX_NEWTON_STEPS} Newton steps"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, with a relative tolerance of 1e-2."""
    x = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in rhs:
        squared_norm = residual @ residual
        if squared_norm < 1e-4 * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        x = x + step_size * direction
        residual = residual - step_size * product
        direction = residual + (residual @ residual) / squared_norm * direction
    return x
