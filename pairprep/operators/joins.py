"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.session import task_count

ROWS_PER_SALT = 1_000
SALTS_PER_TASK = 8
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_KEY_BYTES = 32 << 20
# At 16 keys per word, the Bloom filter's false positive rate is about one in six.
MAX_FILTER_WORDS = 4_000_000
MAX_FILTER_KEYS = 16 * MAX_FILTER_WORDS
_BITS_PER_KEY = 3


def _hot_keys(key_counts: DataFrame, rows_per_salt: int, max_salts: int) -> pa.Table:
    """Return ``(hot_key, salts)`` for at most ``MAX_HOT_KEYS`` of the most frequent keys."""
    return (
        key_counts.toDF("hot_key", "count")
        .where(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"))
        .selectExpr(
            "hot_key",
            f"int(least(ceil(count / {rows_per_salt}), {max_salts})) AS salts",
        )
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )


def _with_salt(df: DataFrame, key: str, salts: DataFrame, salt_expr: str) -> DataFrame:
    joined = df.join(salts, F.expr(f"{key} <=> hot_key"), "left")
    return joined.selectExpr("* EXCEPT (hot_key, salts)", f"{salt_expr} AS salt")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    identity: Sequence[str],
    how: Literal["left", "inner"] = "left",
    *,
    wide: bool = False,
    key_counts: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``left`` to ``right`` many-to-one, salting hot keys to spread them across tasks.

    For hot keys, left rows are salted by their ``identity`` columns and the right row is
    replicated once per salt; all other keys join as usual. Keys are counted eagerly, unless
    ``key_counts`` already provides ``(key, number of rows)``.

    Set ``wide`` if the right rows are much larger than the left rows. Spark sizes tasks and
    detects skew from a join's input, but the cost is then dominated by its output, so the join is
    repartitioned to use all tasks.
    """
    spark = left.sparkSession
    num_tasks = task_count(left.sparkSession)
    join_keys = [key]
    if key_counts is None:
        key_counts = left.groupBy(key).count()
    if hot_keys := _hot_keys(
        key_counts, rows_per_salt, max_salts=SALTS_PER_TASK * num_tasks
    ):
        salts = F.broadcast(spark.createDataFrame(hot_keys))
        left = _with_salt(
            left, key, salts, f"pmod(hash({', '.join(identity)}), nvl(salts, 1))"
        )
        right = _with_salt(right, key, salts, "explode(sequence(0, nvl(salts, 1) - 1))")
        join_keys.append("salt")
    if wide:
        left = left.repartition(num_tasks, *join_keys)
        right = right.hint("merge")
    return left.join(right, join_keys, how).drop("salt")


def _cast_keys_to_match(
    df: DataFrame, keys: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Cast the key columns of ``keys`` to their types in ``df``, since hashes depend on type."""
    dtypes = [field.dataType for field in df.select(*key_cols).schema]
    casts = [
        F.col(name).try_cast(dtype).alias(name) for name, dtype in zip(key_cols, dtypes)
    ]
    return keys.select(casts)


def _bloom_word_and_mask(
    key_cols: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    """Return the index of a key's 64-bit Bloom filter word and its bitmask within that word."""
    shifts = (
        F.pmod(F.hash(F.lit(seed), *key_cols), F.lit(64))
        for seed in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), shift) for shift in shifts
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_words)), mask


def _bloom_filter(
    keys: DataFrame, count: int, key_cols: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a size-bounded Bloom filter of ``keys`` and the join condition that probes it."""
    num_words = min(count, MAX_FILTER_WORDS)
    word_idx, mask = _bloom_word_and_mask(key_cols, num_words)
    bloom = keys.groupBy(word_idx.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    condition = (bloom["filter_word"] == word_idx) & (
        bloom["filter_bits"].bitwiseAND(mask) == mask
    )
    return F.broadcast(bloom), condition


def prefilter_by_keys(
    df: DataFrame,
    lookup_keys: DataFrame,
    key_cols: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
    max_filter_keys: int = MAX_FILTER_KEYS,
) -> DataFrame:
    """Reduce a large DataFrame before a shuffle with an approximate semi join on ``lookup_keys``.

    ``lookup_keys`` is counted eagerly. Up to ``max_keys``, broadcast key hashes filter the scan;
    up to ``max_filter_keys``, a Bloom filter is used. Beyond that, ``df`` is returned unfiltered.
    There are no false negatives, and the downstream join does the exact matching.
    """
    count = lookup_keys.count()
    keys = _cast_keys_to_match(df, lookup_keys, key_cols)
    if count <= max_keys:
        hashes = keys.select(F.xxhash64(*key_cols).alias("wanted_hash"))
        return df.join(
            F.broadcast(hashes),
            F.xxhash64(*key_cols) == hashes.wanted_hash,
            "left_semi",
        )
    if count <= max_filter_keys:
        return df.join(*_bloom_filter(keys, count, key_cols), "left_semi")
    return df


def anti_join_keys(
    df: DataFrame,
    excluded_keys: DataFrame,
    key_cols: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
    max_filter_keys: int = MAX_FILTER_KEYS,
) -> DataFrame:
    """Anti join ``df`` with ``excluded_keys``, minimizing the shuffle. Null keys are kept.

    ``excluded_keys`` is measured eagerly, and broadcast if its count and byte size are small
    enough. Otherwise, up to ``max_filter_keys``, ``df`` is scanned twice and only rows that pass a
    Bloom filter are shuffled for exact matching. Beyond that, all rows are shuffled. Every
    strategy returns the same rows.
    """
    keys = _cast_keys_to_match(df, excluded_keys, key_cols)
    key_bytes = F.octet_length(
        F.concat_ws("", *(F.col(name).cast("string") for name in key_cols))
    )
    count, total_bytes = keys.select(
        F.count("*"), F.zeroifnull(F.sum(key_bytes))
    ).first()
    right = keys.toDF(*(f"unwanted_{index}" for index in range(len(key_cols))))
    condition = reduce(
        and_, (F.col(name) == right[index] for index, name in enumerate(key_cols))
    )
    if count <= max_keys and total_bytes <= MAX_BROADCAST_KEY_BYTES:
        return df.join(F.broadcast(right), condition, "left_anti")
    if count > max_filter_keys:
        return df.join(right, condition, "left_anti")
    bloom = _bloom_filter(keys, count, key_cols)
    candidates = df.join(*bloom, "left_semi")
    return df.join(*bloom, "left_anti").union(
        candidates.join(right, condition, "left_anti")
    )
