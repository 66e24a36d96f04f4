"""Aggregate turn-level rows into conversations without Python UDFs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairprep.operators.joins import prefilter_by_keys, anti_join_keys
from pairprep.session import task_count
from pairprep.storage import materialize, releases_scratch

TURNS_PER_PART = 1_024


def make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _turn_sort_keys() -> list[Column]:
    return [F.isnull("turn"), F.col("turn"), F.col("role"), F.col("text")]


def _collect_sorted_turns() -> Column:
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_turn_sort_keys())))
    return F.transform(
        sorted_turns, lambda turn: make_turn(turn["role"], turn["text"])
    ).alias("turns")


def aggregate_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """Aggregate ``(key, turn, role, text)`` rows into one ``(key, turns)`` row per conversation.

    The ``turns`` column is an array of ``(role, text)``, sorted by turn number (nulls last), then
    role and text. Rows are deduplicated, map-side before the shuffle, and null keys are dropped.
    Row size is unbounded, so use ``gather_in_parts`` unless all conversations are known to be short.
    """
    return turns.where(F.col(key).isNotNull()).groupBy(key).agg(_collect_sorted_turns())


def _split_into_parts(
    turns: DataFrame, keys: DataFrame, turns_per_part: int
) -> DataFrame:
    """Split the conversations with the given keys into parts and materialize the result.

    Range partitioning spreads each conversation across tasks, even when turn numbers tie. A turn's
    position is its rank within its partition plus the conversation's turn count in earlier ones.
    """
    candidates = prefilter_by_keys(turns, keys, ["key"]).distinct()
    partitioned = candidates.repartitionByRange(
        task_count(turns.sparkSession), "key", *_turn_sort_keys()
    )
    partitioned = materialize(
        partitioned.withColumn("range", F.spark_partition_id()), "ranged-turns"
    )
    turn_counts = (
        partitioned.groupBy("key", "range").count().join(keys, "key", "left_semi")
    )
    offset = F.sum("count").over(Window.partitionBy("key").orderBy("range")) - F.col(
        "count"
    )
    rank = (
        F.row_number().over(
            Window.partitionBy("key", "range").orderBy(*_turn_sort_keys())
        )
        - 1
    )
    part = F.call_function("div", F.col("before") + rank, F.lit(turns_per_part))
    with_offsets = partitioned.join(
        turn_counts.withColumn("before", offset), ["key", "range"]
    )
    parts = (
        with_offsets.withColumn("part", part)
        .groupBy("key", "part")
        .agg(_collect_sorted_turns())
    )
    return materialize(parts, "conversation-parts")


@releases_scratch
def gather_in_parts(
    turns: DataFrame, key: str = "conv_id", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Like ``aggregate_conversations``, but return ``(key, part, turns)`` rows of bounded length.

    Parts are numbered from 0, and all but a conversation's last have exactly ``turns_per_part``
    turns. A typical conversation fits in one row, while a skewed key is spread across tasks without
    dropping turns. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("Expected at least one turn per part")
    keyed_turns = turns.select(F.col(key).alias("key"), "turn", "role", "text").where(
        "key IS NOT NULL"
    )
    turn_counts = keyed_turns.groupBy("key").count()
    oversized_keys = materialize(
        turn_counts.where(F.col("count") > turns_per_part).select("key"), "long-keys"
    )

    def aggregate_single_part(df: DataFrame) -> DataFrame:
        return aggregate_conversations(df, "key").selectExpr(
            "key", "0L AS part", "turns"
        )

    if oversized_keys.isEmpty():
        parts = aggregate_single_part(keyed_turns)
    else:
        parts = aggregate_single_part(
            anti_join_keys(keyed_turns, oversized_keys, ["key"])
        )
        parts = parts.union(
            _split_into_parts(keyed_turns, oversized_keys, turns_per_part)
        )
    return parts.withColumnRenamed("key", key)
