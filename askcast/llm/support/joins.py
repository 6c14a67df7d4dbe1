"""Join helpers that handle skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from askcast.operators.relational import max_broadcast_rows

# Salt at most this many of the largest groups. Any other holds at most 1 / 10,000 of the rows.
_MAX_SALTED_GROUPS = 10_000
_ROWS_PER_SALT = 256


def broadcast_if_small(df: DataFrame, row_bytes: int = 128) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small at up to ``row_bytes`` per row.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if df.count() <= max_broadcast_rows(row_bytes) else df


def join_groups(
    rows: DataFrame, groups: DataFrame, join_key: str, size_column: str
) -> DataFrame:
    """Join ``rows`` to ``groups``, a materialized table with one row per key, salting hot keys.

    ``size_column`` in ``groups`` holds each key's row count. Large groups are salted in proportion
    to their size, and only their ``groups`` rows are replicated. The join key must be fixed-width.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_salts = least(
        ceil(col(size_column) / _ROWS_PER_SALT), lit(4 * shuffle_partitions)
    ).alias("_salts")
    large_groups = groups.where(col(size_column) > _ROWS_PER_SALT).orderBy(
        desc(size_column), join_key
    )
    hot_keys = broadcast(
        large_groups.limit(_MAX_SALTED_GROUPS).select(join_key, hot_key_salts)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, join_key, "left").withColumn("_salt", salt).drop("_salts")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
    salted_groups = add_salt(groups, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(salted_groups, [join_key, "_salt"]).drop("_salt")
