"""Writers for named outputs in a job's output folder.

A job overwrites only its own named outputs, never the output folder itself, so any other contents
of that folder are preserved.
"""

from posixpath import join

from pyspark.sql import DataFrame


def overwrite_output(
    df: DataFrame,
    folder: str,
    name: str,
    *partition_by: str,
    file_format: str = "parquet"
) -> DataFrame:
    """Overwrite ``folder/name``, including all existing partitions, and read it back."""
    path = join(folder, name)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "STATIC")
    writer.format(file_format).partitionBy(*partition_by).save(path)
    return df.sparkSession.read.schema(df.schema).format(file_format).load(path)


def write_metrics(metrics_df: DataFrame, folder: str, model_name: str) -> DataFrame:
    """Write a model's metrics to ``folder/model_name`` as JSON Lines and read them back."""
    return overwrite_output(metrics_df, folder, model_name, file_format="json")
