"""Exact deduplication via a tree merge of sorted digest runs, using only built-in Spark functions.

Each input partition hashes its texts into a sorted run of digests. The runs are then merged level
by level in a binomial tree, keeping one entry per distinct text. The digest space is sharded, with
one tree per shard, so no task processes an entire level. Pre-aggregation handles skew: even a text
that makes up a third of the corpus starts as a single entry per run.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank
texts all match. Texts are compared in full, regardless of length. Each group keeps the text with
the most code points, breaking ties by smallest id, nulls last. Exactly one copy of identical rows
is kept. Empty input gives an empty result, and other columns may have any names.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
    zip_with,
)

from askcast.functions.binding import bind
from askcast.llm.support.joins import broadcast_if_small, join_groups
from askcast.llm.support.rows import select_kept_rows, keyed_rows, ticket
from askcast.sources.folders import materialize, workspace

WHITESPACE = " \t\n\x0b\x0c\r"


def _remove_whitespace(text: Column) -> Column:
    text = coalesce(text, lit(""))
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, text)


def _signature(normalized_text: Column) -> Column:
    """Build the dedup key: SHA-256, plus length and an independent hash as collision checks."""
    return struct(
        unhex(sha2(normalized_text, 256)).alias("sha256"),
        octet_length(normalized_text).alias("bytes"),
        xxhash64(normalized_text).alias("check"),
    )


def _merge_sorted_runs(runs: Column) -> Column:
    """Merge sorted runs, keeping the first entry per signature and summing its group sizes."""

    def reduce_by_signature(entries: Column) -> Column:
        def is_group_boundary(i: Column) -> Column:
            return ~get(entries, i)["signature"].eqNullSafe(
                get(entries, i - 1)["signature"]
            )

        def merge_group(start: Column, stop: Column) -> Column:
            sizes = F.slice(entries, start + 1, stop - start)["group_size"]
            total_size = aggregate(sizes, lit(0).cast("bigint"), lambda acc, x: acc + x)
            return entries[start].withField("group_size", total_size)

        def merge_groups(bounds: Column) -> Column:
            count = size(bounds) - 1
            return zip_with(
                F.slice(bounds, 1, count), F.slice(bounds, 2, count), merge_group
            )

        return bind(
            F.filter(sequence(lit(0), size(entries)), is_group_boundary), merge_groups
        )

    return bind(sort_array(flatten(runs)), reduce_by_signature)


def _tree_merge(digests: DataFrame, fan_in: int, run_entries: int) -> DataFrame:
    """Return the minimum sort key (``best``) and the ``group_size`` for each ``signature``."""
    num_rows, max_node = digests.agg(F.count("*"), F.max("node")).first()
    num_shards = max(
        digests.sparkSession.sparkContext.defaultParallelism, num_rows // run_entries
    )
    shard = pmod(xxhash64("signature.sha256"), lit(num_shards)).alias("shard")
    entries = digests.groupBy("node", "signature").agg(
        F.min("standing").alias("best"), F.count("*").alias("group_size")
    )
    run = sort_array(collect_list(struct("signature", "best", "group_size")))
    runs = entries.groupBy("node", shard).agg(run.alias("run"))

    stride = 1
    while stride <= (max_node or 0):
        stride *= fan_in
        parent = (col("node") - col("node") % stride).alias("node")
        runs = runs.groupBy(parent, "shard").agg(
            _merge_sorted_runs(collect_list("run")).alias("run")
        )
    return runs.select(inline("run"))


def _verify_identical_texts(texts: DataFrame, marked: DataFrame) -> None:
    """Raise on a hash collision: each group's normalised texts must be byte-for-byte identical."""
    duplicate_ids = broadcast_if_small(
        marked.where("group_size > 1").select("doc_id"), row_bytes=32
    )
    duplicates = texts.join(
        duplicate_ids, texts["id"].eqNullSafe(duplicate_ids["doc_id"]), "left_semi"
    )
    distinct_texts = duplicates.select(
        _remove_whitespace(col("text")).alias("text")
    ).distinct()
    if (
        not distinct_texts.groupBy(_signature(col("text")))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        raise RuntimeError(
            "different texts share a digest, so no copies can be dropped safely"
        )


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fan_in: int = 8,
    run_entries: int = 1024,
    compare_texts: bool = True,
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``ticket`` for
    each input row.

    Each merge combines up to ``fan_in`` runs of at most roughly ``run_entries`` entries. A fan-in
    of 2 gives a plain binomial tree, and 8 covers three of its levels per shuffle.
    ``compare_texts`` rereads the texts in each duplicate group to rule out hash collisions; when
    it is disabled, no text is shuffled.
    """
    if fan_in < 2:
        raise ValueError("a merge needs at least two runs")
    text = col(text_column).cast("string")
    negative_length = (-coalesce(length(text), lit(0))).alias("brevity")
    normalized_docs = docs.select(
        spark_partition_id().alias("node"),
        struct(negative_length, ticket(docs, id_column)).alias("standing"),
        _remove_whitespace(text).alias("text"),
    )
    with workspace(docs.sparkSession) as scratch:
        signature = _signature(col("text")).alias("signature")
        digests = scratch.table(normalized_docs.select("node", "standing", signature))
        groups = scratch.table(_tree_merge(digests, fan_in, run_entries))
        marked = materialize(
            join_groups(digests.drop("node"), groups, "signature", "group_size").select(
                col("standing.ticket.id").alias("doc_id"),
                col("best.ticket.id").alias("keep_id"),
                "group_size",
                (col("standing") == col("best")).alias("kept"),
                lower(F.hex("signature.sha256")).alias("text_sha256"),
                "standing.ticket",
            )
        )
    if compare_texts:
        _verify_identical_texts(
            docs.select(col(id_column).alias("id"), text.alias("text")), marked
        )
    return marked


def drop_exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int
) -> DataFrame:
    """Return the rows kept by ``mark_exact_duplicates``, with all their original columns."""
    marked = mark_exact_duplicates(docs, id_column, text_column, **options)
    return select_kept_rows(keyed_rows(docs, id_column), marked, col("kept")).select(
        "row.*"
    )
