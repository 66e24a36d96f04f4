"""Batch UDF wrappers and column helpers for text operators."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairprep.session import BATCH_SETTING
from pairprep.workers import SLICE_BYTES, batch_udf, release_unused_memory, iter_slices

BATCH_BYTES = 8 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the size of Arrow batches sent to Python, unless the session already sets it.

    Spark's default suits narrow rows. With documents, every task would hold several copies of tens
    of megabytes, both off-heap and in Python. The commands, queries and pipeline stages call this
    at startup; custom jobs should too.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def streamed_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Build a UDF like ``sliced_udf`` that yields each slice's result immediately.

    Use it for large results. The trade-off is that Spark runs a separate Python pass for each
    such column.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                yield func(batch_slice)
                release_unused_memory()

    return batch_udf(apply, return_type)


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_column)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: F.col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def select_versioned_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return ``(doc_id, text, version)`` for rows with a non-null id.

    ``version`` is a hash of the text. Operators that return one result per id resolve duplicate
    ids by taking the highest ``version``, so the result does not depend on row order.
    """
    doc_id = F.col(id_column)
    text = F.col(text_column)
    return documents.where(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("version")
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
