"""Read and write train, validation and test splits in either of two layouts.

The default layout is one Parquet table partitioned by ``split``. The pandas-style layout has three
separately named outputs, each with a row index and no split column.
"""

from functools import reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from askcast.sources.folders import exists
from askcast.sources.outputs import overwrite_output

EXAMPLE_COLUMNS = ("question_id", "question", "outcome")
EXAMPLE_SCHEMA = "question_id string, question string, outcome bigint"

# Output names for the pandas-style layout. The suffix does not indicate the compression codec.
SPLIT_FILE_NAMES = {
    "train": "tr_df.parquet.gzip",
    "val": "val_df.parquet.gzip",
    "test": "test_df.parquet.gzip",
}
INDEX_COLUMN = "__index_level_0__"


def write_splits(examples: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder/splits`` with a Parquet table partitioned by split, and read it back."""
    return overwrite_output(
        examples.select(*EXAMPLE_COLUMNS, "split"), folder, "splits", "split"
    )


def write_split_files(
    examples: DataFrame, folder: str, index_col: str = "example_id"
) -> None:
    """Write the pandas-style layout to ``folder``, using ``index_col`` as the row index."""
    for split, name in SPLIT_FILE_NAMES.items():
        split_df = examples.where(col("split") == split)
        overwrite_output(
            split_df.select(*EXAMPLE_COLUMNS, split_df[index_col].alias(INDEX_COLUMN)),
            folder,
            name,
        )


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read splits in either layout from ``path`` as ``question_id, question, outcome, split``."""
    if not exists(spark, join(path, SPLIT_FILE_NAMES["train"])):
        return spark.read.schema(f"{EXAMPLE_SCHEMA}, split string").parquet(path)
    reader = spark.read.schema(EXAMPLE_SCHEMA)
    split_dfs = [
        reader.parquet(join(path, name)).withColumn("split", lit(split))
        for split, name in SPLIT_FILE_NAMES.items()
    ]
    return reduce(DataFrame.unionByName, split_dfs)
