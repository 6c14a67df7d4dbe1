"""Save and load a small model's arrays as a single file on any storage Spark can write to."""

import io

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from askcast.sources.folders import read_bytes, write_bytes


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write named arrays in NumPy's ``npz`` format."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Load the arrays written by ``save_arrays``."""
    return dict(np.load(io.BytesIO(read_bytes(spark, path))))
