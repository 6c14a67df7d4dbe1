"""Deterministic shuffling and train/validation/test splitting without a global sort.

Rows are ordered by a seeded hash of their id columns, so results are independent of input order,
partitioning and task retries. Hashes are uniformly distributed, so their prefixes divide a group of
any size into roughly equal buckets. Cumulative bucket counts then give each bucket's starting
offset.

These operators scan the id columns more than once. Materialize the input first if it is expensive
to compute.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    least,
    length,
    lit,
    md5,
    rint,
    row_number,
    substring,
    when,
)

from askcast.operators.relational import look_up, total
from askcast.settings import SEED, SplitSettings

Identity = Sequence[Column | str]

# The bucket count scales with the row count from 16**3 to 16**5, capping a histogram at 20 MB.
_ROWS_PER_BUCKET = 100_000
_MIN_DIGITS, _MAX_DIGITS = 3, 5

_CUTOFF_COLUMNS = ("_last_test", "_last_val")
_ROW_BYTES = 128


def _seeded_hash(id_cols: Identity, seed: int | str) -> Column:
    return md5(concat_ws(":", lit(str(seed)), *id_cols))


def random_fraction(id_cols: Identity, seed: int | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on ``id_cols`` and ``seed``."""
    hash_prefix = substring(_seeded_hash(id_cols, seed), 1, 13)
    return conv(hash_prefix, 16, 10).cast("bigint") / 16**13


def _with_hash_key(df: DataFrame, id_cols: Identity, seed: int) -> DataFrame:
    """Add the hash ``_key`` and its prefix ``_bucket``. The bucket count never affects results."""
    target_buckets = 1 + df.count() // _ROWS_PER_BUCKET
    prefix_length = min(
        max(math.ceil(math.log(target_buckets, 16)), _MIN_DIGITS), _MAX_DIGITS
    )
    keyed = df.withColumn("_key", _seeded_hash(id_cols, seed))
    return keyed.withColumn("_bucket", substring("_key", 1, prefix_length))


def _rank_in_bucket(*by: str) -> Column:
    return row_number().over(Window.partitionBy(*by, "_bucket").orderBy("_key"))


def _cumulative_bucket_counts(keyed: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted buckets and their starting offsets, with the total row count appended."""
    bucket_counts = keyed.groupBy("_bucket").count().toArrow().sort_by("_bucket")
    return bucket_counts["_bucket"], np.append(
        0, bucket_counts["count"].to_numpy().cumsum()
    )


def shuffle(df: DataFrame, id_cols: Identity, seed: int = SEED) -> DataFrame:
    """Add ``shuffle_position``, a random permutation of 0 to n - 1. ``id_cols`` must be unique."""
    keyed = _with_hash_key(df, id_cols, seed)
    buckets, offsets = _cumulative_bucket_counts(keyed)
    bucket_offsets = pa.table({"_bucket": buckets, "_before": offsets[:-1]})
    joined = keyed.join(
        broadcast(df.sparkSession.createDataFrame(bucket_offsets)), "_bucket"
    )
    position = col("_before") + _rank_in_bucket() - 1
    return joined.select(*df.columns, position.alias("shuffle_position"))


def _last_ranks(n: Column, splitting: SplitSettings) -> tuple[Column, Column]:
    """Compute ``SplitSettings.last_ranks`` for a column of row counts."""
    n_test = rint(n * splitting.test_ratio).cast("bigint")
    n_val = rint(n * splitting.val_ratio).cast("bigint")
    return n_test, least(n_test + n_val, n)


def compute_split_sizes(
    df: DataFrame, splitting: SplitSettings = SplitSettings()
) -> DataFrame:
    """Return one row with the three split sizes that ``split_by_rank`` would produce."""
    n = count("*")
    test_end, val_end = _last_ranks(n, splitting)
    return df.agg(
        n.alias("n"),
        (n - val_end).alias("n_train"),
        (val_end - test_end).alias("n_val"),
        test_end.alias("n_test"),
    )


def _compute_global_cutoffs(
    keyed: DataFrame, splitting: SplitSettings
) -> dict[str, Column]:
    """Return the hash keys of the last test and last validation rows; null if there is none."""
    buckets, offsets = _cumulative_bucket_counts(keyed)
    positions = {}
    for name, rank in zip(_CUTOFF_COLUMNS, splitting.last_ranks(int(offsets[-1]))):
        if rank > 0:
            index = offsets.searchsorted(rank) - 1
            positions[name] = (buckets[index].as_py(), int(rank - offsets[index]))
    candidates = keyed.where(
        col("_bucket").isin([bucket for bucket, _ in positions.values()])
    )
    ranked = candidates.select("_bucket", _rank_in_bucket().alias("place"), "_key")
    matches = ranked.where(
        col("place").isin([pos for _, pos in positions.values()])
    ).collect()
    key_by_position = {(bucket, pos): key for bucket, pos, key in matches}
    return {
        name: lit(key_by_position.get(positions.get(name))) for name in _CUTOFF_COLUMNS
    }


def _compute_group_cutoffs(
    keyed: DataFrame, by: Sequence[str], splitting: SplitSettings
) -> DataFrame:
    """Compute each group's two cutoff keys from its histogram. Scales to any number of groups."""
    window = Window.partitionBy(*by).orderBy("_bucket")
    running_count = F.sum("count").over(window)
    n = F.sum("count").over(Window.partitionBy(*by))
    counts = keyed.groupBy(*by, "_bucket").count()
    rank_ranges = counts.withColumns(
        {"_before": running_count - col("count"), "_through": running_count, "_n": n}
    )

    last_ranks = _last_ranks(col("_n"), splitting)
    bounds = (col("_before") + 1, col("_through"))
    cutoff_buckets = rank_ranges.where(
        last_ranks[0].between(*bounds) | last_ranks[1].between(*bounds)
    )
    keys = look_up(
        keyed.select(*by, "_bucket", "_key"),
        cutoff_buckets,
        [*by, "_bucket"],
        _ROW_BYTES,
    )
    ranked = keys.withColumn("_rank", col("_before") + _rank_in_bucket(*by))
    cutoffs = [F.max(when(col("_rank") == rank, col("_key"))) for rank in last_ranks]
    return ranked.groupBy(*by).agg(*cutoffs).toDF(*by, *_CUTOFF_COLUMNS)


def split_by_rank(
    df: DataFrame,
    id_cols: Identity,
    splitting: SplitSettings = SplitSettings(),
    by: Sequence[str] = (),
    ids_df: DataFrame | None = None,
) -> DataFrame:
    """Randomly assign ``split`` with exact split sizes, overall or stratified on ``by``.

    ``id_cols`` must be unique within a group, and the ``by`` columns must not be null. Rows are not
    sorted: each row's hash is compared with its group's two cutoff keys. Finding the cutoffs only
    shuffles the keys of the two buckets that contain them. If ``ids_df`` is given, the cutoffs are
    computed from it instead; it is a cheaper-to-read table with the same groups and ids as ``df``.
    """
    bucketed = _with_hash_key(df if ids_df is None else ids_df, id_cols, splitting.seed)
    keyed = df.drop("split").withColumn("_key", _seeded_hash(id_cols, splitting.seed))
    if by:
        keyed = look_up(
            keyed,
            _compute_group_cutoffs(bucketed, by, splitting),
            by,
            _ROW_BYTES,
            how="left",
        )
    else:
        keyed = keyed.withColumns(_compute_global_cutoffs(bucketed, splitting))
    key = col("_key")
    split = when(key <= col("_last_test"), "test").when(key <= col("_last_val"), "val")
    return keyed.select(
        *df.drop("split").columns, split.otherwise("train").alias("split")
    )


def split_by_hash(
    df: DataFrame, id_cols: Identity, splitting: SplitSettings = SplitSettings()
) -> DataFrame:
    """Assign ``split`` by hashing ``id_cols``, approximating the given ratios without a shuffle.

    Rows with the same id share a split, which stays stable as other rows are added or removed.
    """
    fraction = random_fraction(id_cols, splitting.seed)
    holdout_ratio = splitting.test_ratio + splitting.val_ratio
    split = when(fraction < splitting.test_ratio, "test").when(
        fraction < holdout_ratio, "val"
    )
    return df.withColumn("split", split.otherwise("train"))


def describe_splits(splits: DataFrame) -> DataFrame:
    """Report the row count, label balance and total text length of each split."""
    return splits.groupBy("split").agg(
        count("*").alias("n"),
        count_if(col("outcome") == 1).alias("answered"),
        count_if(col("question").isNull()).alias("null_questions"),
        total(length("question")).alias("characters"),
    )


def describe_daily_splits(daily_splits: DataFrame) -> DataFrame:
    """Report the split sizes, label balance and total text length of each daily dataset."""
    sizes = [
        count_if(col("split") == s).alias(f"n_{s}") for s in ("train", "val", "test")
    ]
    return daily_splits.groupBy("run_date").agg(
        *sizes,
        count_if(col("outcome") == 1).alias("answered"),
        total(length("question")).alias("characters"),
    )
