"""Exact corpus-wide counts of 64-bit keys, such as hashed words or n-grams.

Keys for several models trained on the same texts can be counted in a single pass.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.llm import arrays
from pairprep.storage import materialize
from pairprep.workers import ship_package

KeyExtractor = Callable[[pa.Array], np.ndarray]

_SLICE_BYTES = 2 << 20
_TABLE_KEYS = 1 << 20


def _partial_counts(
    batches: Iterator[pa.RecordBatch], kinds: Sequence[KeyExtractor]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's counts in one buffer per extractor, flushing each when full."""

    def flush(kind: int) -> pa.RecordBatch:
        (keys, counts), buffers[kind] = buffers[kind], empty_buffer
        columns = [np.full(len(keys), kind, np.int32), keys, counts]
        return pa.record_batch(columns, ["kind", "key", "count"])

    empty_buffer = np.zeros((2, 0), np.int64)
    buffers = [empty_buffer] * len(kinds)
    for texts in (
        chunk
        for batch in batches
        for chunk in arrays.iter_slices(batch[0], _SLICE_BYTES)
    ):
        for kind, extract_keys in enumerate(kinds):
            (keys, counts), new_keys = buffers[kind], np.sort(
                extract_keys(texts).view(np.int64)
            )
            run_starts = np.flatnonzero(arrays.run_starts(new_keys))
            counts = np.append(counts, np.diff(run_starts, append=len(new_keys)))
            buffers[kind] = arrays.sum_by_key(
                np.append(keys, new_keys[run_starts]), counts
            )
            if len(buffers[kind][0]) >= _TABLE_KEYS:
                yield flush(kind)
    yield from map(flush, range(len(kinds)))


def count_keys(
    documents: DataFrame, *kinds: KeyExtractor, text_column: str = "text"
) -> list[DataFrame]:
    """Return a materialized ``(key, count)`` DataFrame for each key extractor in ``kinds``.

    Texts are read in full in a single pass. Duplicate rows are counted each time they occur, and
    other columns are ignored.
    """
    ship_package(documents.sparkSession)
    count_partition = partial(_partial_counts, kinds=kinds)
    partial_counts = documents.select(text_column).mapInArrow(
        count_partition, "kind int, key bigint, count bigint"
    )
    totals = partial_counts.groupBy("kind", "key").agg(F.sum("count").alias("count"))
    key_counts = materialize(totals, "key-counts", partition_by=["kind"])
    return [
        key_counts.where(F.col("kind") == kind).drop("kind")
        for kind in range(len(kinds))
    ]
