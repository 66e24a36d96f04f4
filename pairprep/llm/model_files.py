"""Save and load a model's arrays as a single file on any Spark-accessible storage."""

import io
from collections.abc import Mapping

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from pairprep import storage

_MAX_FILE_BYTES = 1 << 30


def save_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    if storage.exists(spark, path):
        raise FileExistsError(path)
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    storage.write_bytes(spark, path, buffer.getvalue())


def load_arrays(spark: SparkSession, path: str) -> Mapping[str, np.ndarray]:
    return np.load(io.BytesIO(storage.read_bytes(spark, path, _MAX_FILE_BYTES)))
