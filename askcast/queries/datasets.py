"""Queries that build, split, store and load datasets."""

from pyspark.sql import DataFrame, SparkSession

from askcast.models.classifier import training_rows
from askcast.operators import splitting
from askcast.plans.datasets import backfill, prepare, prepare_per_tag
from askcast.queries import sql_parts as sql
from askcast.settings import SearchSettings
from askcast.sources import splits
from askcast.sources.folders import new_folder
from askcast.sources.tables import EXAMPLES, QUESTIONS, RESPONSES


def prepare_dataset(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build cleaned, labelled splits from all raw responses and return the stored result."""
    return prepare(
        RESPONSES.load_spread(spark, data_folder), new_folder(spark, "dataset")
    )


DATASET_SQL = f"""
WITH {sql.LANDED_CTES}, {sql.examples_ctes("landed_items")}
SELECT question_id, question, outcome, {sql.exact_split("response_id, item_position")} AS split
FROM examples
"""


def prepare_tag_dataset(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build splits for the configured search: one tag, a date cutoff and pagination stop rules."""
    responses = RESPONSES.load(spark, data_folder)
    return prepare(responses, new_folder(spark, "dataset"), search=SearchSettings())


TAG_DATASET_SQL = f"""
WITH {sql.LANDED_CTES}, {sql.KEPT_PAGES_CTES}, {sql.examples_ctes("landed_items")}
SELECT question_id, question, outcome, {sql.exact_split("response_id, item_position")} AS split
FROM examples SEMI JOIN kept USING (response_id)
WHERE search_tag = 'machine-learning' AND creation_date <= 1585699200
"""


def prepare_datasets_per_tag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build one dataset per search tag, each with exact split sizes; return the stored result."""
    return prepare_per_tag(
        QUESTIONS.load_spread(spark, data_folder), new_folder(spark, "datasets")
    )


DATASETS_PER_TAG_SQL = f"""
WITH {sql.examples_ctes("questions")}
SELECT search_tag, question_id, question, outcome,
       {sql.exact_split("question_id, epoch_us(fetched_at), nth", "search_tag")} AS split
FROM (
    SELECT *, row_number() OVER (PARTITION BY question_id, search_tag, fetched_at) - 1 AS nth
    FROM examples
)
"""


def backfill_daily_datasets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Backfill all daily datasets and return the size and class balance of each."""
    responses = RESPONSES.load_spread(spark, data_folder)
    return splitting.describe_daily_splits(
        backfill(responses, new_folder(spark, "backfill"))
    )


DAILY_DATASET_SIZES_SQL = f"""
WITH {sql.LANDED_CTES}, {sql.examples_ctes("landed_items")}
SELECT run_date, n - 2 * tenth AS n_train, tenth AS n_val, tenth AS n_test, answered, characters
FROM (
    SELECT {sql.to_utc("fetched_at")}::DATE AS run_date, count(*) AS n,
           round_even(count(*) / 10, 0)::BIGINT AS tenth, sum(outcome)::BIGINT AS answered,
           sum(length(question))::BIGINT AS characters
    FROM examples GROUP BY run_date
)
"""


def shuffle_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each example a position in a deterministic pseudorandom order."""
    examples = EXAMPLES.load(spark, data_folder).select(
        "example_id", "question_id", "outcome"
    )
    return splitting.shuffle(examples, ["example_id"])


SHUFFLED_EXAMPLES_SQL = """
SELECT example_id, question_id, outcome,
       row_number() OVER (ORDER BY md5('42:' || example_id)) - 1 AS shuffle_position
FROM labelled_examples
"""


def split_sizes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute the train, validation and test sizes that a new split would produce."""
    return splitting.compute_split_sizes(EXAMPLES.load(spark, data_folder))


SPLIT_SIZES_SQL = """
SELECT n, n - 2 * tenth AS n_train, tenth AS n_val, tenth AS n_test
FROM (SELECT count(*) AS n, round_even(count(*) / 10, 0)::BIGINT AS tenth FROM labelled_examples)
"""


def split_dataset(spark: SparkSession, data_folder: str) -> DataFrame:
    """Re-split the examples, assigning exactly 10% each to test and validation."""
    examples = EXAMPLES.load(spark, data_folder).select(
        "example_id", "question_id", "outcome"
    )
    return splitting.split_by_rank(examples, ["example_id"])


EXACT_SPLITS_SQL = f"""
SELECT example_id, question_id, outcome, {sql.exact_split("example_id")} AS split
FROM labelled_examples
"""


def approx_stable_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Split by question id hash, giving approximate sizes and stable assignments across runs."""
    examples = EXAMPLES.load(spark, data_folder).select("example_id", "question_id")
    return splitting.split_by_hash(examples, ["question_id"])


STABLE_SPLITS_SQL = f"""
SELECT example_id, question_id,
       CASE WHEN draw < 0.1 THEN 'test' WHEN draw < 0.2 THEN 'val' ELSE 'train' END AS split
FROM (SELECT *, {sql.random_fraction("42", "question_id")} AS draw FROM labelled_examples)
"""


def write_splits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the three splits as Parquet and return the size and class balance of each."""
    stored = splits.write_splits(
        EXAMPLES.load(spark, data_folder), new_folder(spark, "splits")
    )
    return splitting.describe_splits(stored)


SPLIT_SUMMARY_SQL = """
SELECT split, count(*) AS n, sum(outcome)::BIGINT AS answered,
       count(*) - count(question) AS null_questions,
       coalesce(sum(length(question)), 0)::BIGINT AS characters
FROM labelled_examples GROUP BY ALL
"""


def scan_splits(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export the examples as one named output per split and read them back."""
    folder = new_folder(spark, "named-splits")
    splits.write_split_files(EXAMPLES.load(spark, data_folder), folder)
    return splits.read_splits(spark, folder)


STORED_SPLITS_SQL = (
    "SELECT question_id, question, outcome, split FROM labelled_examples"
)


def preview_rows(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the first four training examples for inspection."""
    train = training_rows(EXAMPLES.load(spark, data_folder))
    return train.drop("split").orderBy("example_id").limit(4)


FIRST_TRAINING_ROWS_SQL = """
SELECT * EXCLUDE (split) FROM labelled_examples WHERE split = 'train' ORDER BY example_id LIMIT 4
"""
