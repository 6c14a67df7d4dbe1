"""Join, ranking and aggregation helpers that handle data skew."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

# Maximum size of a single collect or broadcast.
BROADCAST_BYTES = 64 << 20

# Lower bound on the salt count used to spread hot keys.
_MIN_SALTS = 32

# Maximum number of copies of a row that a task generates from one range.
COPIES_PER_TASK = 10_000


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salts for a key that covers an entire table: at least one per core."""
    return max(_MIN_SALTS, spark.sparkContext.defaultParallelism)


def partition_salt(num_salts: Column | int) -> Column:
    """Derive a salt from the partition id, which spreads a hot key even if its rows are identical.

    The salt is independent of row order within a partition, so it is stable across task retries.
    """
    return spark_partition_id() % num_salts


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column while blocking pushdown of downstream filters on it.

    After a plain ``withColumn``, predicate pushdown copies the expression into the filter, so it
    is evaluated twice per row. Filters are not pushed through the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def max_broadcast_rows(row_bytes: int) -> int:
    """Return how many rows of the given size fit in a single collect or broadcast."""
    return BROADCAST_BYTES // row_bytes


def collect_if_small(df: DataFrame, row_bytes: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table if it fits in ``BROADCAST_BYTES``, else return ``None``.

    ``row_bytes`` is the estimated row size, which limits how many rows the check fetches.
    """
    max_rows = max_broadcast_rows(row_bytes)
    head = df.limit(max_rows + 1).toArrow()
    return (
        head if head.num_rows <= max_rows and head.nbytes <= BROADCAST_BYTES else None
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_bytes: int,
    how: str = "inner",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per join key.

    A small lookup table is broadcast to avoid shuffling ``df``. Otherwise the join is salted to
    spread hot keys across tasks.
    """
    collected = collect_if_small(lookup_df, row_bytes)
    if collected is not None:
        broadcast_df = df.sparkSession.createDataFrame(collected, lookup_df.schema)
        return df.join(broadcast(broadcast_df), list(on), how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left shuffle join, salting each key in proportion to its share of ``df``.

    Fewer than ``get_salt_count`` keys are frequent enough to be salted, and only their lookup rows
    are replicated.
    """
    key_fraction = F.col("count") / max(df.count(), 1)
    key_salts = (
        ceil(key_fraction * get_salt_count(df.sparkSession)).cast("int").alias("_salts")
    )
    hot_keys = broadcast(
        df.groupBy(*on).count().select(*on, key_salts).where("_salts > 1")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, list(on), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    replicated = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1))).hint(
        "merge"
    )
    return (
        add_salt(df, partition_salt(num_salts))
        .join(replicated, [*on, "_salt"], how)
        .drop("_salt")
    )


def first_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order``.

    With partial aggregation, each task shuffles only one row per key, regardless of skew.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        min_by(struct(*value_cols), order).alias("_first")
    )
    return deduplicated.select(*keys, "_first.*")


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows per group, or overall, ranked from 1 in ``rank_col``.

    Salted subgroups are ranked first, so the final ranking of a group sees at most ``k`` rows per
    salt. ``order`` must not produce ties.
    """

    def select_top_k(candidates: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(rank_col, rank).where(F.col(rank_col) <= k)

    if not by:
        return select_top_k(df.orderBy(*order).limit(k))
    salt = partition_salt(get_salt_count(df.sparkSession))
    top_per_salt = select_top_k(df.withColumn("_salt", salt), *by, "_salt")
    return select_top_k(top_per_salt.drop("_salt", rank_col), *by)


def with_preceding_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    group_col: str,
    bucket: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add each value's exclusive prefix sum within its group, sorted by ``bucket`` and ``order``.

    Sums are computed within each bucket and then offset by the preceding bucket totals, so no task
    has to process an entire group.
    """

    def prefix_sum(
        expr: Column, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, 0)) - expr

    keys = [group_col, *bucket]
    offset_cols = {name: f"_before_{name}" for name in values}
    totals = df.groupBy(*keys).agg(
        *(F.sum(values[name]).alias(name) for name in values)
    )
    offsets = [
        prefix_sum(F.col(name), [group_col], bucket).alias(col)
        for name, col in offset_cols.items()
    ]
    sums = {
        name: F.col(col) + prefix_sum(values[name], keys, order)
        for name, col in offset_cols.items()
    }
    return (
        df.join(totals.select(*keys, *offsets), keys)
        .withColumns(sums)
        .drop(*offset_cols.values())
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def expand_duplicates(counts: DataFrame) -> DataFrame:
    """Invert ``count_duplicates``, giving each duplicate a zero-based ``copy`` index.

    Heavily duplicated rows are split into index ranges that are expanded in parallel.
    """
    last_index = F.col("copies") - 1
    is_hot = F.col("copies") > COPIES_PER_TASK
    range_starts = sequence(lit(0), last_index, lit(COPIES_PER_TASK))
    num_partitions = counts.sparkSession.sparkContext.defaultParallelism
    ranges = counts.where(is_hot).withColumn("_start", explode(range_starts))
    ranges = ranges.repartition(num_partitions, "_start", "copies").unionByName(
        counts.where(~is_hot).withColumn("_start", lit(0))
    )
    copy_indices = sequence(
        "_start", least(F.col("_start") + COPIES_PER_TASK - 1, last_index)
    )
    return ranges.withColumn("copy", explode(copy_indices)).drop("_start", "copies")


def rollup_splits(per_split: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Re-aggregate a per-``split`` summary and add an ``all`` total row, even for empty input."""
    expanded = per_split.withColumn("split", explode(array("split", lit("all"))))
    overall = per_split.sparkSession.sql("SELECT 'all' AS split")
    return (
        expanded.unionByName(overall, allowMissingColumns=True)
        .groupBy("split")
        .agg(*agg_exprs)
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))
