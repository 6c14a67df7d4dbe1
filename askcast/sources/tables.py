"""Input table definitions, with explicit schemas and batch and streaming readers."""

from dataclasses import dataclass
from posixpath import join
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askcast.operators.relational import collect_if_small
from askcast.sources.folders import get_size_bytes

# Compressed input sizes: the minimum that justifies a task, and Spark's min and max split sizes.
_MIN_BYTES_PER_TASK = 128 << 10
_MIN_SPLIT_BYTES = 4 << 20
_MAX_SPLIT_BYTES = 128 << 20
_FILE_COUNT_THRESHOLD = 64


def _target_partition_count(scan_df: DataFrame) -> int | None:
    """Return a partition count for a scan that would leave cores idle, or ``None`` if not needed.

    Spark splits a scan by compressed size and never within a row group, so small tables can have
    skewed partitions. A table large enough for several tasks per core is never shuffled.
    """
    spark = scan_df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = scan_df.inputFiles()
    if len(files) > _FILE_COUNT_THRESHOLD:
        return None
    total_bytes = sum(get_size_bytes(spark, unquote(file)) for file in files)
    if not 2 * _MIN_BYTES_PER_TASK <= total_bytes < num_cores * _MAX_SPLIT_BYTES:
        return None
    if total_bytes >= num_cores * _MIN_SPLIT_BYTES:
        counts_df = scan_df.groupBy(
            "_metadata.file_path", "_metadata.file_block_start"
        ).count()
        max_split_fraction = (
            counts_df.agg(F.max("count") / F.sum("count")).first()[0] or 0
        )
        if max_split_fraction * num_cores <= 1.5:
            return None
    return min(num_cores, total_bytes // _MIN_BYTES_PER_TASK)


def repartition_if_small(scan_df: DataFrame) -> DataFrame:
    """Repartition a small table across cores before text parsing, cleaning or stemming."""
    num_partitions = _target_partition_count(scan_df)
    return scan_df.repartition(num_partitions) if num_partitions else scan_df


@dataclass(frozen=True)
class Table:
    """An input table, stored in a data folder as a file or folder named ``<name>.parquet``."""

    name: str
    schema: str

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read the table at ``path`` as Parquet, JSON Lines or another Spark file format.

        Malformed records raise an error, but the contents of ``payload`` are not validated.
        """
        return spark.read.load(path, file_format, self.schema, mode="FAILFAST")

    def read_stream(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        files_per_batch: int = 10_000,
    ) -> DataFrame:
        """Stream rows from files as they arrive in the folder ``path``."""
        # Raise maxFileAge: by default Spark skips files over a week older than the newest one seen.
        reader = spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.load(path, file_format, self.schema, mode="FAILFAST")

    def load(self, spark: SparkSession, data_folder: str) -> DataFrame:
        """Load the table from a data folder."""
        return self.read(spark, join(data_folder, f"{self.name}.parquet"))

    def load_spread(self, spark: SparkSession, data_folder: str) -> DataFrame:
        """Load the table and apply ``repartition_if_small`` ahead of expensive text processing."""
        return repartition_if_small(self.load(spark, data_folder))

    def load_stream(self, spark: SparkSession, data_folder: str) -> DataFrame:
        """Replay the table from a data folder as a stream."""
        # The file stream source accepts a single file only when the path is a glob pattern.
        stream_df = self.read_stream(
            spark, join(data_folder, f"{{{self.name}.parquet}}")
        )
        num_partitions = _target_partition_count(self.load(spark, data_folder))
        return stream_df.repartition(num_partitions) if num_partitions else stream_df


QUESTIONS = Table(
    "questions",
    "question_id bigint, search_tag string, fetched_at timestamp, title string, body string, "
    "is_answered boolean, tags array<string>, creation_date bigint, last_activity_date bigint",
)
RESPONSES = Table(
    "search_responses",
    "response_id bigint, feed_id bigint, search_tag string, page int, fetched_at timestamp, "
    "payload string",
)
EXAMPLES = Table(
    "labelled_examples",
    "example_id bigint, question_id string, question string, outcome bigint, split string",
)
REQUESTS = Table(
    "predict_requests", "request_id bigint, received_at timestamp, payload string"
)
DOCUMENTS = Table("documents", "doc_id bigint, text string")
SAVED_MODELS = Table(
    "saved_models",
    "model_id bigint, saved_at timestamp, intercept double, idf array<double>, "
    "coefficients array<double>, stop_words array<string>",
)
WORD_VECTORS = Table("encoder_vectors", "word string, embedding array<float>")
STOP_WORDS = Table("stop_words", "word string")


def stop_list(stop_words: DataFrame) -> tuple[str, ...]:
    """Collect stop words as a sorted tuple. The table must be small enough to embed in a model."""
    collected = collect_if_small(stop_words.select("word").dropna(), row_bytes=64)
    if collected is None:
        raise ValueError("the stop-word table is too large to be part of a model")
    return tuple(sorted(collected["word"].to_pylist()))


def load_stop_list(spark: SparkSession, data_folder: str) -> tuple[str, ...]:
    """Load the stop words from a data folder."""
    return stop_list(STOP_WORDS.load(spark, data_folder))
