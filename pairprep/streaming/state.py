"""Stateful streaming operators that keep per-key state across micro-batches and restarts.

A micro-batch looks up only its own keys in Spark's state store, so its cost does not grow with the
history. Stateful operators have no map-side combine, so rows are first deduplicated or grouped by
key within each Arrow batch to keep hot keys from causing partition skew.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pairprep.session import task_count

_ROWS_PER_BUNDLE = 1_000


def _deduplicate_within_batches(
    stream: DataFrame, key_columns: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = (
                batch.sort_by([(name, "descending") for name in order_by])
                if order_by
                else batch
            )
            indexed_keys = pa.table(sorted_batch.select(key_columns)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("place", "min")])
            yield sorted_batch.take(first_indices["place_min"].to_numpy())

    return stream.mapInArrow(deduplicate, stream.schema)


def deduplicate_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id."""
    return _deduplicate_within_batches(stream, [id_column]).dropDuplicates([id_column])


def to_changelog(
    stream: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column],
    value_column: str,
) -> DataFrame:
    """Return a changelog of each key's latest value: ``(*key_columns, value_column, sign)``.

    A row that sorts after all previous rows for its key by the integer columns in ``order_by`` is
    emitted with sign 1, and the row it supersedes is retracted with sign -1. Duplicate and
    out-of-order rows are dropped, as are rows with a null key, ordering or value column.
    """
    order_columns = [f"order_{index}" for index in range(len(order_by))]
    valid_df = (
        stream.select(*key_columns, *order_by, value_column)
        .toDF(*key_columns, *order_columns, value_column)
        .dropna()
    )

    def update_latest(
        group_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(
            max(zip(*(frame[name] for name in (*order_columns, value_column))))
            for frame in frames
        )
        if state.exists and latest[:-1] <= state.get[:-1]:
            return
        retractions = [(*group_key, state.get[-1], -1)] if state.exists else []
        state.update(latest)
        yield pd.DataFrame(
            [(*group_key, latest[-1], 1), *retractions],
            columns=[*key_columns, value_column, "sign"],
        )

    return (
        _deduplicate_within_batches(valid_df, key_columns, order_columns)
        .groupBy(*key_columns)
        .applyInPandasWithState(
            update_latest,
            outputStructType=valid_df.select(
                *key_columns, value_column, F.lit(1).alias("sign")
            ).schema,
            stateStructType=valid_df.select(*order_columns, value_column).schema,
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )


def stateful_lookup_join(
    stream: DataFrame, lookup_stream: DataFrame, join_key: str
) -> DataFrame:
    """Join each narrow row to its single match in ``lookup_stream``, regardless of arrival time.

    Rows are bundled into arrays by key for the join, then repartitioned across all tasks before
    being exploded.
    """
    value_columns = [name for name in stream.columns if name != join_key]

    def bundle_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROWS_PER_BUNDLE)
        )
        for chunk in chunks:
            grouped = pa.table(chunk).group_by(join_key, use_threads=False)
            bundles = grouped.aggregate([(name, "list") for name in value_columns])
            yield from bundles.rename_columns([join_key, *value_columns]).to_batches()

    schema = stream.select(
        join_key, *(F.array(name).alias(name) for name in value_columns)
    ).schema.toNullable()
    return (
        stream.mapInArrow(bundle_by_key, schema)
        .join(lookup_stream, join_key)
        .repartition(task_count(stream.sparkSession), *value_columns)
        .select(F.inline(F.arrays_zip(*value_columns)), *lookup_stream.columns)
    )
