"""Deterministic shuffling into equal-sized shards using a Feistel permutation of row numbers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.llm import arrays
from pairprep.llm.columns import temp_column_name
from pairprep.operators.positions import with_position
from pairprep.session import task_count
from pairprep.storage import materialize, releases_scratch
from pairprep.workers import batch_udf

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """An invertible pseudo-random permutation of ``range(size)``, computed element-wise.

    A Feistel network permutes the smallest range of ``4**k`` integers that covers ``size``.
    Out-of-range results are permuted again until in range (cycle walking, Black and Rogaway 2002).
    """

    size: int
    seed: int = 0

    def places(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def row_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions (``slot * n_shards + shard``) back to their row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = arrays.mix64(np.array([self.seed % 2**64], np.uint64))
        return arrays.mix64(
            seed + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(indices, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Expected numbers from 0 to {self.size - 1}")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (arrays.mix64(right + key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


@releases_scratch
def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_columns: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns, replacing any with the same names.

    Rows are numbered in ``key_columns`` order, nulls first, so the result does not depend on the
    storage layout. Ties are broken by a content hash, and duplicate rows each get their own slot.
    Shard sizes differ by at most one, and slots are contiguous starting at 0. Empty input produces
    empty output.
    """
    if n_shards < 1:
        raise ValueError("Expected at least one shard")
    packed = df.select(F.struct(*key_columns).alias("key"), F.struct("*").alias("row"))
    # Duplicate rows are interchangeable, so any materialized ID can spread them across tasks.
    tiebreakers = {
        "content": F.xxhash64(F.to_json("row")),
        "copy": F.monotonically_increasing_id(),
    }
    numbered = with_position(
        materialize(packed.withColumns(tiebreakers), "rows"), ["key", *tiebreakers]
    )
    permutation = Permutation(numbered.count(), seed)

    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.places(row_numbers.to_numpy()))

    row_number_column = temp_column_name()
    shuffled_position = batch_udf(permute, "bigint")(row_number_column)
    new_columns = {
        "row_number": F.col(row_number_column),
        "shard": (shuffled_position % n_shards).cast("int"),
        "slot": F.call_function("div", shuffled_position, F.lit(n_shards)),
    }
    return (
        numbered.select("row.*", F.col("position").alias(row_number_column))
        .withColumns(new_columns)
        .drop(row_number_column)
    )


@releases_scratch
def write_shards(
    df: DataFrame,
    path: str,
    n_shards: int,
    key_columns: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> None:
    """Write rows as Parquet to the new directory ``path``, partitioned by shard (``shard=N``).

    Multiple tasks write each shard. Reading its files in name order yields rows in slot order.
    Partition IDs are computed from shard and slot, which avoids a pass to sample range boundaries.
    """
    sharded = assign_shards(df, n_shards, key_columns, seed)
    n_partitions = task_count(df.sparkSession)
    slots_per_shard = sharded.count() // n_shards + 1
    rows_per_partition = n_shards * slots_per_shard // n_partitions + 1
    partition_id = F.expr(
        f"int((shard * {slots_per_shard}L + slot) div {rows_per_partition})"
    )
    partitioned = sharded.repartitionById(
        n_partitions, partition_id
    ).sortWithinPartitions("shard", "slot")
    partitioned.write.partitionBy("shard").parquet(path)
