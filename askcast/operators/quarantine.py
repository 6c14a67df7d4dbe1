"""Quarantine invalid records with their raw payload instead of failing or dropping them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def with_status(df: DataFrame, is_valid: Column) -> DataFrame:
    """Mark rows as accepted or quarantined; only quarantined rows keep their raw ``payload``.

    Partitioning the output by ``status`` writes both sets in one pass and commits them together.
    """
    return df.withColumns(
        {
            "status": when(is_valid, ACCEPTED).otherwise(QUARANTINED),
            "payload": when(~is_valid, col("payload")),
        }
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the accepted rows from the output of ``with_status``."""
    return df.where(col("status") == ACCEPTED).drop("status", "payload")


def quarantined(df: DataFrame) -> DataFrame:
    """Return the quarantined rows from the output of ``with_status``."""
    return df.where(col("status") == QUARANTINED).drop("status")
