"""Build and write cleaned, labelled and split datasets.

Text is parsed and cleaned once into a staging table. Computing the split cutoffs then reads only
that table's id columns.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from posixpath import basename, join
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    date_add,
    lit,
    pmod,
    regexp_replace,
    row_number,
    substring,
    unix_micros,
    when,
    xxhash64,
)

from askcast.functions.utc import utc_day, utc_day_start
from askcast.operators.examples import (
    EXAMPLE_FIELDS,
    ORIGIN_COLUMNS,
    to_examples,
    triage_items,
)
from askcast.operators.paging import filter_feeds_by_tag, select_kept_response_ids
from askcast.operators.quarantine import accepted, quarantined
from askcast.operators.relational import (
    COPIES_PER_TASK,
    count_duplicates,
    expand_duplicates,
    look_up,
)
from askcast.operators.responses import parse_responses
from askcast.operators.splitting import split_by_rank
from askcast.settings import SearchSettings, SplitSettings
from askcast.sources.folders import (
    Workspace,
    exists,
    find,
    read_marker,
    staged,
    workspace,
    write_marker,
)
from askcast.sources.outputs import overwrite_output
from askcast.sources.splits import EXAMPLE_COLUMNS, EXAMPLE_SCHEMA, write_splits

logger = logging.getLogger(__name__)

_ITEM_KEY_COLUMNS = ("response_id", "item_position")

# Fetched rows that match on these columns are duplicates.
_FETCH_KEY_COLUMNS = ("search_tag", "question_id", "fetched_at")
_EXAMPLES_PER_PART = 250_000


@dataclass(frozen=True)
class Dataset:
    """Split examples and quarantined records, ready to be written."""

    splits: DataFrame
    quarantine: DataFrame

    def store(self, output: str) -> Self:
        """Overwrite ``output/splits`` and ``output/quarantine`` and return the stored dataset."""
        quarantine = overwrite_output(self.quarantine, output, "quarantine")
        return replace(
            self, splits=write_splits(self.splits, output), quarantine=quarantine
        )


@contextmanager
def staged_dataset(
    responses: DataFrame, splitting: SplitSettings, search: SearchSettings | None
) -> Iterator[Dataset]:
    """Yield the dataset that ``prepare`` would write, valid only inside the ``with`` block."""
    with workspace(responses.sparkSession) as staging:
        if search:
            validated = triage_items(
                _select_tag_responses(responses, search, staging), search.created_until
            )
        else:
            validated = triage_items(parse_responses(responses, EXAMPLE_FIELDS))
        staged_df = staging.table(validated, "status")
        _log_validation_counts(staged_df)
        yield Dataset(
            split_by_rank(accepted(staged_df), _ITEM_KEY_COLUMNS, splitting),
            _select_quarantined(staged_df),
        )


def prepare(
    responses: DataFrame,
    output: str,
    splitting: SplitSettings = SplitSettings(),
    search: SearchSettings | None = None,
) -> DataFrame:
    """Rebuild ``output/splits`` and ``output/quarantine`` from raw responses.

    If ``search`` is given, items must match its tag, be created by its date cutoff, and come from
    pages that pass the pagination stop rules. Returns the stored splits.
    """
    with staged_dataset(responses, splitting, search) as dataset:
        return dataset.store(output).splits


def _select_tag_responses(
    responses: DataFrame, search: SearchSettings, staging: Workspace
) -> DataFrame:
    """Return the search tag's kept responses, plus its unreadable ones to be quarantined."""
    parsed = parse_responses(filter_feeds_by_tag(responses, search.tag), EXAMPLE_FIELDS)
    is_unreadable = ~col("readable")
    candidates = parsed.where(is_unreadable | (col("page") <= search.max_pages))
    parsed = staging.table(
        candidates.withColumn("payload", when(is_unreadable, col("payload")))
    )
    kept_ids = select_kept_response_ids(parsed, search.max_pages).withColumn(
        "is_kept", lit(True)
    )
    tag_responses = parsed.where(col("search_tag") == search.tag)
    return tag_responses.join(kept_ids, "response_id", "left").where(
        is_unreadable | col("is_kept")
    )


def _log_validation_counts(validated: DataFrame) -> None:
    if logger.isEnabledFor(logging.INFO):
        counts = validated.groupBy(coalesce("reason", "status")).count()
        logger.info("landed records by outcome: %s", dict(counts.collect()))


def _select_quarantined(validated: DataFrame, *extra_cols: str) -> DataFrame:
    return quarantined(validated).select(
        *ORIGIN_COLUMNS, "reason", "payload", *extra_cols
    )


def _tag_folder_name(tag: Column) -> Column:
    """Sanitize a tag into a filesystem-safe directory name. Rows retain the original tag."""
    return regexp_replace(substring(tag, 1, 64), r"[^a-z0-9+#.-]|^\z", "_")


def _number_duplicates_by_tag(examples: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a ``copy`` index to the examples and repartition them by tag and hash bucket.

    A single shuffle both numbers the duplicates and limits the output file count. Heavily
    duplicated rows bypass it: they are deduplicated, then expanded from their counts in parallel.
    """
    num_parts = ceil(F.sum("copies") / _EXAMPLES_PER_PART).alias("parts")
    parts_per_tag = counts.groupBy("search_tag").agg(num_parts)
    hot_keys = counts.where(col("copies") > COPIES_PER_TASK)

    def add_copy_index(df: DataFrame) -> DataFrame:
        df = look_up(df, parts_per_tag, ["search_tag"], row_bytes=128)
        df = df.withColumn("part", pmod(xxhash64(*_FETCH_KEY_COLUMNS), "parts"))
        index = (
            row_number().over(
                Window.partitionBy("part", *_FETCH_KEY_COLUMNS).orderBy("part")
            )
            - 1
        )
        return df.repartition("search_tag", "part").select(
            *examples.columns, index.alias("copy")
        )

    if hot_keys.isEmpty():
        return add_copy_index(examples)
    joined = look_up(examples, hot_keys, _FETCH_KEY_COLUMNS, row_bytes=128, how="left")
    distinct_hot_rows = joined.dropna(subset="copies").dropDuplicates(
        list(_FETCH_KEY_COLUMNS)
    )
    return add_copy_index(joined.where("copies IS NULL")).unionByName(
        expand_duplicates(distinct_hot_rows)
    )


def prepare_per_tag(
    questions: DataFrame, output: str, splitting: SplitSettings = SplitSettings()
) -> DataFrame:
    """Overwrite ``output/tag_splits`` with one dataset per search tag, with exact split sizes.

    The log has no row id, so duplicate rows are numbered, which lets them fall in different splits.
    The split cutoffs are computed from the duplicate counts alone.
    """
    with workspace(questions.sparkSession) as staging:
        examples = staging.table(to_examples(questions, "search_tag", "fetched_at"))
        counts = staging.table(count_duplicates(examples.select(*_FETCH_KEY_COLUMNS)))
        id_cols = ["question_id", unix_micros("fetched_at"), "copy"]
        numbered = _number_duplicates_by_tag(examples, counts)
        splits = split_by_rank(
            numbered, id_cols, splitting, ["search_tag"], expand_duplicates(counts)
        )
        tag_partition = _tag_folder_name(col("search_tag")).alias("tag")
        tag_splits = splits.select(
            "search_tag", *EXAMPLE_COLUMNS, tag_partition, "split"
        )
        return overwrite_output(tag_splits, output, "tag_splits", "tag", "split").drop(
            "tag"
        )


def read_tag_splits(spark: SparkSession, output: str, tag: str) -> DataFrame:
    """Read one tag's dataset written by ``prepare_per_tag``, pruning other tags' partitions."""
    schema = f"search_tag string, {EXAMPLE_SCHEMA}, tag string, split string"
    df = spark.read.schema(schema).parquet(join(output, "tag_splits"))
    matches_tag = (col("tag") == _tag_folder_name(lit(tag))) & (
        col("search_tag") == tag
    )
    return df.where(matches_tag).drop("tag", "search_tag")


def backfill(
    responses: DataFrame,
    output: str,
    days: Iterable[date] | None = None,
    splitting: SplitSettings = SplitSettings(),
    days_per_pass: int = 31,
) -> DataFrame:
    """Build one dataset per UTC fetch date, for the given ``days`` or all dates by default.

    Only those partitions of ``output/daily_splits`` and ``output/daily_quarantine`` are replaced.
    Pending days are checkpointed before each pass, and every run also resumes the days left by an
    interrupted run; ``days=[]`` builds only those. Returns the splits for all stored days.
    """
    spark = responses.sparkSession
    if days is None:
        days = [
            day
            for (day,) in responses.select(utc_day("fetched_at")).distinct().collect()
        ]
    marker_path = join(output, "_unfinished_days")
    pending_days = sorted(
        {*days, *map(date.fromisoformat, read_marker(spark, marker_path).split())}
    )
    while pending_days:
        write_marker(spark, marker_path, "\n".join(map(date.isoformat, pending_days)))
        logger.info("%d days to build, from %s on", len(pending_days), pending_days[0])
        _build_days(responses, output, pending_days[:days_per_pass], splitting)
        pending_days = pending_days[days_per_pass:]
    write_marker(spark, marker_path)
    return read_daily_splits(spark, output)


def read_daily_splits(spark: SparkSession, output: str) -> DataFrame:
    """Read the datasets written by ``backfill``, partitioned by ``run_date``."""
    path = join(output, "daily_splits")
    schema = f"{EXAMPLE_SCHEMA}, split string, run_date date"
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _build_days(
    responses: DataFrame, output: str, days: Sequence[date], splitting: SplitSettings
) -> None:
    day = utc_day("fetched_at")
    fetched_at = col("fetched_at")
    # The day list is the exact filter; the enclosing timestamp range lets the scan skip files.
    start = utc_day_start(lit(days[0]))
    end = utc_day_start(date_add(lit(days[-1]), 1))
    filtered = responses.where(
        (fetched_at >= start) & (fetched_at < end) & day.isin(*days)
    )
    validated = triage_items(parse_responses(filtered, EXAMPLE_FIELDS)).withColumn(
        "run_date", day
    )
    with staged(validated, "status") as staged_df:
        _log_validation_counts(staged_df)
        splits = split_by_rank(
            accepted(staged_df), _ITEM_KEY_COLUMNS, splitting, by=["run_date"]
        )
        daily_splits = splits.select(*EXAMPLE_COLUMNS, "split", "run_date")
        _overwrite_daily_partitions(
            _select_quarantined(staged_df, "run_date"),
            join(output, "daily_quarantine"),
            days,
        )
        _overwrite_daily_partitions(daily_splits, join(output, "daily_splits"), days)


def _overwrite_daily_partitions(df: DataFrame, path: str, days: Sequence[date]) -> None:
    """Overwrite the partitions for ``days``, including those that no longer have any rows."""
    existing_partitions = map(basename, find(df.sparkSession, join(path, "run_date=*")))
    partitions_to_replace = {f"run_date={day}" for day in days}.intersection(
        existing_partitions
    )
    writer = df.hint("rebalance", "run_date").write.partitionBy("run_date")
    writer.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC").parquet(path)
    if partitions_to_replace:
        written_partitions = {
            f"run_date={day}" for (day,) in df.select("run_date").distinct().collect()
        }
        for partition in partitions_to_replace - written_partitions:
            overwrite_output(df.drop("run_date").limit(0), path, partition)
