"""Tests for exact deduplication, comparing the tree merge of digest runs with a SQL window query."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, struct, unhex, when

from askcast.llm import exact_dedup
from askcast.llm.exact_dedup import drop_exact_copies, mark_exact_duplicates
from askcast.llm.queries import EXACT_DUPLICATES_SQL, find_exact_duplicates
from askcast.llm.tables import DOCUMENTS
from tests.comparison import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    written_plans,
)
from tests.llm.corpora import to_dataframe, document, with_clashing_columns


def test_query_matches_reference_sql(spark, corpus):
    assert_same_table(
        find_exact_duplicates(spark, corpus), run_sql(EXACT_DUPLICATES_SQL, corpus)
    )


@pytest.mark.parametrize(
    "partitions, fan_in, run_entries", [(1, 8, 1024), (11, 2, 4), (10, 3, 50)]
)
def test_result_is_independent_of_merge_tree_shape(
    spark, odd_corpus, partitions, fan_in, run_entries
):
    docs = DOCUMENTS.load(spark, odd_corpus).repartition(partitions)
    marked_df = mark_exact_duplicates(docs, fan_in=fan_in, run_entries=run_entries)
    assert_same_table(
        marked_df.drop("ticket"), run_sql(EXACT_DUPLICATES_SQL, odd_corpus)
    )


def test_dedup_keeps_one_full_row_per_text_without_python_udfs(spark, odd_corpus):
    docs = with_clashing_columns(DOCUMENTS.load(spark, odd_corpus))
    with written_plans() as plans:
        deduplicated_df = drop_exact_copies(docs)
    assert deduplicated_df.columns == docs.columns
    expected = run_sql(
        f"SELECT doc_id FROM ({EXACT_DUPLICATES_SQL}) WHERE kept", odd_corpus
    )
    assert_same_table(deduplicated_df.select("doc_id"), expected)
    assert not any(
        keyword in "".join([*plans, get_physical_plan(deduplicated_df)])
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_skewed_text_forms_single_duplicate_group(spark):
    text = when(col("id") % 3 == 1, "hot text").otherwise(col("id").cast("string"))
    docs = spark.range(0, 30_000, 1, 9).select(
        col("id").alias("name"), text.alias("body")
    )
    marked_df = mark_exact_duplicates(docs, "name", "body")
    assert marked_df.where("keep_id = 1 AND group_size = 10000").count() == 10_000
    assert marked_df.where("kept").count() == 20_001


def test_raises_on_hash_collision(spark, monkeypatch):
    def hash_by_length(text):
        return struct(unhex(F.hex(length(text))).alias("sha256"))

    monkeypatch.setattr(exact_dedup, "_signature", hash_by_length)
    with pytest.raises(RuntimeError, match="share a digest"):
        mark_exact_duplicates(
            to_dataframe(spark, [document(1, "one"), document(2, "two")])
        )
