"""Compute keep/drop decisions on narrow projections of documents and apply them to the full rows.

Ids may be null or duplicated, so each row gets a unique identifier, ``ticket``, made of the id, a
hash of the full row, and a serial number that distinguishes duplicate rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from askcast.llm.support.joins import broadcast_if_small
from askcast.sources.folders import materialize


def _content_hash(docs: DataFrame) -> Column:
    columns = [docs[f"`{name.replace('`', '``')}`"] for name in docs.columns]
    return xxhash64(*(part for c in columns for part in (c.isNull(), c.cast("string"))))


def ticket(docs: DataFrame, id_column: str) -> Column:
    """Return a unique row identifier that sorts by id, nulls last. Materialize it before use."""
    doc_id = col(id_column).cast("bigint")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        _content_hash(docs).alias("content"),
        monotonically_increasing_id().alias("serial"),
    ).alias("ticket")


def row_uid_key() -> Column:
    """Return the join ``key`` of ``ticket``: its id and content hash, shared by duplicate rows."""
    return struct("ticket.id", "ticket.content").alias("key")


def keyed_rows(docs: DataFrame, id_column: str) -> DataFrame:
    """Pack each row into a ``row`` struct, with a join ``key`` that matches ``row_uid_key``."""
    key = struct(
        col(id_column).cast("bigint").alias("id"), _content_hash(docs).alias("content")
    )
    return docs.select(key.alias("key"), struct("*").alias("row"))


def select_kept_rows(
    rows: DataFrame, decisions: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return one ``keyed_rows`` row per key for which any decision satisfies ``keep_condition``.

    ``decisions`` must contain every row's ``ticket``. Only dropped or duplicated keys are joined,
    so the texts are not shuffled if there are few such keys, and are shuffled once otherwise.
    """
    key_stats = decisions.groupBy(row_uid_key()).agg(
        count("*").alias("found"), bool_or(keep_condition).alias("kept")
    )
    affected_keys = materialize(key_stats.where("found > 1 OR NOT kept"))
    unaffected_rows = rows.join(broadcast_if_small(affected_keys), "key", "left_anti")
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.isEmpty():
        return unaffected_rows
    duplicate_rows = rows.join(broadcast_if_small(duplicate_keys), "key", "left_semi")
    return unaffected_rows.unionByName(duplicate_rows.dropDuplicates(["key"]))
