"""Utilities for running the library's Python functions on executors as Arrow UDFs."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pairprep import storage

SLICE_BYTES = 1 << 20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    path = storage.scratch_path(spark, f"{__package__}.zip")
    storage.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def batch_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function with ``pa.Array`` parameter and return type hints."""
    ship_package(SparkSession.active())
    return F.arrow_udf(function, return_type)


def release_unused_memory() -> None:
    """Release unused Arrow memory so that reused Python workers do not retain their peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield whole-row slices of a string or list array, about ``slice_size`` bytes or elements each."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_size)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
        yield values.slice(start, end - start)


def sliced_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF that calls ``function`` on whole-row slices of about ``slice_size`` bytes.

    Working memory depends on the slice size and the longest row rather than on the batch size.
    """

    def apply(values: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [function(chunk) for chunk in iter_slices(values, slice_size)]
        )
        release_unused_memory()
        return result

    return batch_udf(apply, return_type)


def map_distinct(
    values: pa.Array, function: Callable[[list[str]], list[str]]
) -> pa.Array:
    """Apply ``function`` to only the distinct strings in a batch, preserving nulls.

    Even a heavily duplicated page or prompt is processed only once per batch.
    """
    encoded = values.dictionary_encode()
    return pa.array(function(encoded.dictionary.to_pylist()), values.type).take(
        encoded.indices
    )
