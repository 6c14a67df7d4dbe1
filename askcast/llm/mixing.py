"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, repeated for as many epochs as its target requires, and split
into blocks with a fixed word count. The mix is a sequence of slots holding one block each. Slot
``i`` is assigned to the source whose cumulative weight interval contains the golden-ratio point of
``i``, and a source's ``k``-th slot gets its ``k``-th block. The target proportions therefore hold
over every contiguous range of the mix, not just overall. Planning shuffles only ids and sizes. No
task processes an entire source or the full list of sources, so sources can be as granular as web
hosts.

A null source is treated like any other and sorts last. Null or blank texts have no words and are
never sampled; long texts span multiple blocks. Duplicate rows and rows with null ids count as
separate documents. The order is deterministic given the seed and the rows. Empty input produces an
empty mix, and other columns may have any names.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    raise_error,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from askcast.llm.kernels.words import count_words
from askcast.llm.support.joins import broadcast_if_small
from askcast.llm.support.rows import select_kept_rows, keyed_rows, ticket, row_uid_key
from askcast.llm.support.texts import block_udf, sanitize_text
from askcast.operators.relational import (
    count_duplicates,
    expand_duplicates,
    total,
    with_preceding_sums,
)
from askcast.sources.folders import materialize, staged, workspace

_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2

# Approximate cap on the average number of source intervals compared with each schedule point.
_SHARES_PER_POINT = 16


def cyclic_weights(cycle: Sequence[float] = (1, 2, 3)) -> Column:
    """Assign the weights in ``cycle`` round-robin to sources ordered by name."""
    return lit(list(map(float, cycle)))[col("source_number") % len(cycle)]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    entries = (
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    )
    return coalesce(create_map(*entries)[col("source")], lit(float(default)))


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _document_sizes(
    docs: DataFrame, id_column: str, text_column: str, source_column: str
) -> DataFrame:
    """Return a materialized table of each row's ``ticket``, ``source`` and ``size``.

    Duplicate rows get serial numbers 0, 1, ... regardless of partitioning, so they are shuffled
    independently and deterministically.
    """
    base_uid = ticket(docs, id_column).dropFields("serial").alias("ticket")
    size = block_udf(count_words, "bigint")(sanitize_text(text_column)).alias("size")
    source = col(source_column).cast("string").alias("source")
    with staged(
        count_duplicates(docs.select(base_uid, source, size))
    ) as duplicate_counts:
        row_uid = col("ticket").withField("serial", col("copy")).alias("ticket")
        return materialize(
            expand_duplicates(duplicate_counts).select(row_uid, "source", "size")
        )


def _solve_words_per_weight(sources: DataFrame, share: float) -> float:
    """Solve for the words per unit weight at which the sources supply ``share`` of their words.

    Each source is capped at its ``limit``, and each iteration redistributes the shortfall of the
    capped sources. This is Newton's method on a concave function, so it converges in a few
    iterations regardless of the number of sources.
    """
    limit = col("limit")
    weight = col("weight")
    rate = 0.0
    while True:
        is_capped = limit <= rate * weight
        remaining = share * total("source_size") - total(when(is_capped, limit))
        (next_rate,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _compute_source_targets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int, block_words: int
) -> DataFrame:
    """Return a materialized table of each source's ``target`` word count and number of ``blocks``.

    Sources are range-partitioned by name so that running totals are not computed in a single task.
    """
    source_order = asc_nulls_last("source")

    def with_prefix_sums(df: DataFrame, **values: Column) -> DataFrame:
        return with_preceding_sums(df, values, "all", ["range"], [source_order])

    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    partition_columns = {"all": lit(0), "range": spark_partition_id()}
    weight_col = col("weight")
    weight_error = raise_error("a weight is not 0 or more")
    with workspace(sizes.sparkSession) as work:
        partitioned = work.table(
            totals.repartitionByRange(source_order).withColumns(partition_columns)
        )
        weighted = work.table(
            with_prefix_sums(partitioned, source_number=lit(1))
            .withColumn("weight", weight.cast("double"))
            .withColumn(
                "weight",
                when(weight_col.between(0, 1e300), weight_col).otherwise(weight_error),
            )
            .withColumn(
                "limit",
                when(weight_col > 0, max_epochs * col("source_size")).otherwise(0),
            )
        )
        rate = _solve_words_per_weight(weighted, share)
        targets = (
            weighted.withColumn(
                "target", least(col("limit").cast("double"), weight_col * rate)
            )
            .withColumn("quota", F.round("target").cast("bigint"))
            .withColumn("blocks", _int_div(col("quota") + block_words - 1, block_words))
        )
        return materialize(
            with_prefix_sums(targets, first_point=col("blocks")).drop(
                "limit", *partition_columns
            )
        )


def golden_stride(num_slots: int) -> int:
    """Return a stride coprime with ``num_slots`` and near ``num_slots`` over the golden ratio.

    A coprime stride visits every point once, so each source gets exactly its number of slots. Among
    nearby strides, the one with the smallest continued fraction terms spreads them most evenly.
    """

    def sum_partial_quotients(stride: int) -> float:
        dividend, quotient_sum = num_slots, 0
        while stride:
            dividend, stride, quotient_sum = (
                stride,
                dividend % stride,
                quotient_sum + dividend // stride,
            )
        return quotient_sum if dividend == 1 else math.inf

    nearest = round(num_slots * _GOLDEN_FRACTION)
    candidates = sorted(
        range(max(1, nearest - 16), nearest + 17), key=lambda s: abs(s - nearest)
    )
    return min([*candidates, 1], key=sum_partial_quotients)


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_number`` and a ``block``, its rank within that source."""
    num_slots, num_sources = (
        sources.where("blocks > 0").agg(total("blocks"), count("*")).first()
    )
    chunk_size = math.isqrt(num_slots) + 1
    # Binned range join of points to intervals. Bins must be narrow when there are many small sources.
    bin_size = min(chunk_size, _SHARES_PER_POINT * num_slots // max(num_sources, 1) + 1)
    point = (
        col("id").cast("decimal(19)") * golden_stride(num_slots) % max(num_slots, 1)
    ).cast("bigint")
    points = sources.sparkSession.range(num_slots).select(
        col("id").alias("slot"),
        point.alias("point"),
        _int_div(point, bin_size).alias("cell"),
    )
    first = col("first_point")
    last = col("first_point") + col("blocks") - 1
    bins = explode(sequence(_int_div(first, bin_size), _int_div(last, bin_size))).alias(
        "cell"
    )
    intervals = sources.where("blocks > 0").select(
        "source_number", "first_point", "blocks", bins
    )
    assigned = points.join(intervals, "cell").where(col("point").between(first, last))
    assigned = assigned.select(
        "slot", "source_number", _int_div(col("slot"), chunk_size).alias("stretch")
    )
    ranked = with_preceding_sums(
        assigned, {"block": lit(1)}, "source_number", ["stretch"], ["slot"]
    )
    return ranked.drop("stretch")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return the word spans that make up each ``block`` of each source."""
    size = col("size")
    quota = col("quota")
    start = col("start")
    epochs = sequence(lit(0), _int_div(quota - 1, col("source_size")))
    doc_epochs = documents.where((size > 0) & (quota > 0)).withColumn(
        "epoch", explode(epochs)
    )
    shuffle_key = xxhash64(lit(seed), "epoch", "ticket")
    bucket = pmod(shuffle_key, ceil(sqrt("documents"))).alias("pile")
    doc_epochs = doc_epochs.select(
        "source_number", "ticket", "size", "quota", "epoch", bucket
    )
    with_offsets = with_preceding_sums(
        doc_epochs,
        {"start": size},
        "source_number",
        ["epoch", "pile"],
        [shuffle_key, "ticket"],
    )

    end = least(start + size, quota)
    block_ids = sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
    block_start = col("block") * block_words
    span_start = greatest(start, block_start)
    return (
        with_offsets.where(start < quota)
        .withColumn("block", explode(block_ids))
        .select(
            "source_number",
            "block",
            (span_start - block_start).alias("position"),
            "ticket",
            "size",
            "epoch",
            (span_start - start).alias("first_word"),
            (least(end, block_start + block_words) - span_start).alias("words"),
        )
    )


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix.

    ``sources`` holds each source's size, weight and target. ``documents`` holds each row's ``size``.
    ``spans`` defines the mix: each row places ``words`` words of ``doc_id``, starting at
    ``first_word``, at offset ``position`` within ``slot``.
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken``."""
        sampled_words = self.spans.groupBy("ticket").agg(F.sum("words").alias("taken"))
        return self.documents.join(sampled_words, "ticket", "left").select(
            col("ticket.id").alias("doc_id"),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
            "ticket",
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 42,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, splitting on ASCII whitespace.

    ``weight`` is a per-source expression, such as ``named_weights`` or ``F.pow("source_size", 0.5)``.
    It can reference ``source``, ``source_number`` (zero-based, ordered by name), ``source_size`` and
    ``documents``. No document is sampled more than ``max_epochs`` times, and a source's shortfall is
    redistributed among the others by weight. Each source meets its target to the nearest word, so
    only its last block can be partial.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must be 0 or more, and max_epochs and block_words 1 or more"
        )
    sizes = _document_sizes(docs, id_column, text_column, source_column)
    sources = _compute_source_targets(sizes, weight, share, max_epochs, block_words)
    max_name_bytes = sources.agg(F.max(octet_length("source"))).first()[0] or 0
    source_stats = broadcast_if_small(
        sources.withColumnRenamed("source", "name"), 128 + max_name_bytes
    )
    documents = sizes.join(source_stats, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )

    blocks = _split_into_blocks(documents, block_words, seed)
    spans = _schedule_slots(sources).join(blocks, ["source_number", "block"])
    return MixPlan(sources, documents, spans.withColumn("doc_id", col("ticket.id")))


def mix_documents(
    docs: DataFrame,
    weight: Column,
    id_column: str = "doc_id",
    partition_words: int = 32 << 20,
    **options: str | float,
) -> DataFrame:
    """Return the full rows in mix order, each repeated as often as ``plan_mix`` samples it.

    Every output partition therefore has the target proportions. Texts are never truncated: the
    document that crosses a source's target is included if at least half of it is sampled. Large
    mixes use more partitions than the session default, so that no task sorts and writes much more
    than ``partition_words`` words.
    """
    plan = plan_mix(docs, weight, id_column, **options)
    samples = plan.spans.groupBy("ticket", "size", "epoch").agg(
        F.sum("words").alias("words"), F.min(struct("slot", "position")).alias("place")
    )
    samples = materialize(
        samples.where("2 * words >= size").select(row_uid_key(), "place")
    )
    distinct_rows = select_kept_rows(
        keyed_rows(docs, id_column), plan.documents, lit(True)
    )

    num_slots, total_words = plan.sources.agg(total("blocks"), total("quota")).first()
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, math.ceil(total_words / partition_words))
    partition_id = _int_div(col("place.slot") * num_partitions, max(num_slots, 1)).cast(
        "int"
    )
    mixed = distinct_rows.join(samples, "key")
    return (
        mixed.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("place")
        .select("row.*")
    )
