"""Test the join, row and text helpers shared by the operators."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, lit

from askcast.llm.support import texts
from askcast.llm.support.joins import join_groups
from askcast.llm.support.rows import select_kept_rows, keyed_rows, ticket
from askcast.operators import relational
from askcast.sources.folders import materialize
from tests.comparison import max_partition_fraction, get_physical_plan
from tests.llm.corpora import to_dataframe, document


def test_skewed_join_key_is_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "20")
    skewed_df = spark.range(60_000).withColumn("key", col("id") * (col("id") % 2))
    joined_df = join_groups(
        skewed_df, materialize(skewed_df.groupBy("key").count()), "key", "count"
    )
    assert dict(joined_df.groupBy("count").agg(count("*")).collect()) == {
        1: 30_000,
        30_000: 30_000,
    }
    assert max_partition_fraction(joined_df) < 0.12


@pytest.mark.parametrize(
    "broadcast_bytes, join", [(1 << 20, "BroadcastHash"), (0, "SortMerge")]
)
def test_select_kept_rows_filters_and_deduplicates(
    spark, monkeypatch, configure, broadcast_bytes, join
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        document(1, "drop"),
        document(1, "keep"),
        document(None, "drop"),
        *[document(None, "keep")] * 2,
        *[document(3, "drop")] * 2,
        document(4, "keep", "x", None),
        document(4, "keep", None, "x"),
    ]
    docs = to_dataframe(spark, rows)
    decisions_df = materialize(docs.select(ticket(docs, "doc_id"), "text"))
    filtered_df = select_kept_rows(
        keyed_rows(docs, "doc_id"), decisions_df, col("text") == "keep"
    )
    expected = {tuple(row.values()) for row in rows if row["text"] == "keep"}
    assert f"{join}Join" in get_physical_plan(filtered_df)
    assert Counter(map(tuple, filtered_df.select("row.*").collect())) == Counter(
        expected
    )


def test_aggregate_counts_preserves_totals_when_buffer_overflows(monkeypatch):
    monkeypatch.setattr(texts, "_PENDING_COUNTS", 20)
    tables = [pa.table({"key": [-1, i // 2], "n": [1, 1]}) for i in range(100)]
    rows = [
        row
        for batch in texts.aggregate_counts(tables, "key")
        for row in batch.to_pylist()
    ]
    totals = sum((Counter({row["key"]: row["n"]}) for row in rows), Counter())
    assert totals == {-1: 100, **dict.fromkeys(range(50), 2)} and len(rows) < 70


def test_sanitize_text_replaces_invalid_utf8(spark):
    invalid_utf8 = lit(b"a\xffb").cast("string")
    assert spark.range(1).select(texts.sanitize_text(invalid_utf8)).first()[0] == "a�b"
