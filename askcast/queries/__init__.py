"""Predefined queries over a data folder that holds the input tables as ``<name>.parquet``.

Each query takes ``(spark, data_folder)`` and returns a DataFrame. Queries that run a job write to a
new output folder under ``spark.checkpoint.dir`` and read the result back from there.

Queries that can be expressed in SQL have a reference implementation in an adjacent constant,
written in DuckDB SQL over views named after the tables. It shares only constants with the Spark
code, and the tests compare the two results.
"""

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingest",
    "search",
    "cleaning",
    "datasets",
    "features",
    "training",
    "serving",
    "evaluation",
    "streams",
)


def get_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """Look up a query by name across all topic modules."""
    for topic in TOPICS:
        module = import_module(f"{__name__}.{topic}")
        query = getattr(module, name, None)
        if getattr(
            query, "__module__", None
        ) == module.__name__ and not name.startswith("_"):
            return query
    raise ValueError(f"there is no query named {name!r}")
