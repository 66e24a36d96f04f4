"""A distributed suffix tree, partitioned into subtrees by prefix.

Each suffix is a row whose columns ``symbol_0``, ``symbol_1``, ... give its path from the root. The
top of the tree holds the hot prefixes, which are extended until their subtrees fit in memory.
The subtrees are then packed into evenly sized groups (Mansour et al. 2011).
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.session import task_count
from pairprep.storage import materialize

GROUP_SUFFIXES = 1 << 19
MAX_HOT_PREFIXES = 1_000_000

_SAMPLES_PER_HOT_PREFIX = 32


def symbol_names(count: int) -> list[str]:
    return [f"symbol_{index}" for index in range(count)]


class Subtrees:
    """Suffix subtrees, stored as sorted leaves and the depths at which adjacent leaves diverge.

    An internal node is a maximal run of leaves that share a prefix at least as long as its depth.
    """

    def __init__(self, symbols: list[np.ndarray]):
        self.leaves = np.arange(len(symbols[0]))
        self._parting = np.zeros(len(self.leaves) + 1, np.int8)
        # Each level sorts only the leaves that still share a node.
        for depth, level in enumerate(symbols):
            starts = self._parting < depth
            tied = np.flatnonzero(~(starts[:-1] & starts[1:]))
            node = np.cumsum(starts[tied])
            leaves = self.leaves[tied]
            self.leaves[tied] = leaves = leaves[np.lexsort((level[leaves], node))]
            same_edge = (node[1:] == node[:-1]) & (
                level[leaves[1:]] == level[leaves[:-1]]
            )
            self._parting[tied[1:][same_edge]] = depth + 1

    def nodes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each leaf is first in its subtree at ``depth``, and the subtree size."""
        starts = self._parting < depth
        sizes = np.diff(np.flatnonzero(starts))
        return starts[:-1], np.repeat(sizes, sizes)


def assign_groups(
    suffixes: DataFrame, depth: int, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Add ``group`` and ``crowded`` (the number of hot prefixes) to materialized suffixes.

    A prefix is hot if it would fill half a group. As in range partitioning, this is estimated by
    sampling, which affects placement but never the matches found. Suffixes are grouped by their
    shortest non-hot prefix. If all are hot, the suffix is a known duplicate and any group will do.
    """
    spark = suffixes.sparkSession
    total = suffixes.count()
    symbols = symbol_names(depth)
    num_tasks = task_count(spark)
    num_groups = num_tasks * max(math.ceil(total / group_suffixes / num_tasks), 1)
    stride = max(total // num_groups // 2 // _SAMPLES_PER_HOT_PREFIX, 1)
    prefixes = [F.xxhash64(*symbols[: length + 1]) for length in range(depth)]
    df = suffixes.withColumn(
        "draw", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    hot_prefixes = (
        df.where(F.col("draw") % stride == 0)
        .select(F.explode(F.array(*prefixes)).alias("prefix"))
        .groupBy("prefix")
        .count()
        .where(F.col("count") > _SAMPLES_PER_HOT_PREFIX)
        .orderBy(F.desc("count"))
        .limit(min(4 * depth * num_groups, MAX_HOT_PREFIXES))
        .select("prefix")
        .toArrow()
    )

    def update_hot_prefix_count(df: DataFrame, level: int) -> DataFrame:
        joined = df.join(
            F.broadcast(hot_prefixes_df), prefixes[level] == F.col("prefix"), "left"
        )
        hot_count = F.expr(f"crowded + int(crowded = {level} AND prefix IS NOT NULL)")
        return joined.withColumn("crowded", hot_count).drop("prefix")

    hot_prefixes_df = spark.createDataFrame(hot_prefixes)
    df = reduce(
        update_hot_prefix_count, range(depth), df.withColumn("crowded", F.lit(0))
    )
    partition_key = F.array(*prefixes, F.xxhash64("draw"))[F.col("crowded")]
    return df.withColumn(
        "group", F.pmod(partition_key, F.lit(num_groups)).cast("int")
    ).drop("draw")


def _read_subtrees(group: pa.Table, depth: int) -> pa.Table:
    symbols = symbol_names(depth)
    trees = Subtrees([group[name].to_numpy() for name in symbols])
    hot_counts = group["crowded"].to_numpy()[trees.leaves]
    (_, first_symbol_counts), (is_first, suffix_counts) = trees.nodes(1), trees.nodes(
        depth
    )
    is_duplicate = (suffix_counts > 1) | (hot_counts == depth)
    is_branching = is_first & ((first_symbol_counts > suffix_counts) | (hot_counts > 0))
    mask = is_duplicate | is_branching
    leaves = group.drop_columns([*symbols, "crowded", "group"]).take(trees.leaves[mask])
    return leaves.append_column("recurs", [is_duplicate[mask]]).append_column(
        "branches_off", [is_branching[mask]]
    )


def find_shared_leaves(
    suffixes: DataFrame, depth: int, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Build the suffix tree and return duplicate or branching suffixes, without symbol columns.

    ``recurs`` flags a suffix that equals another over the full ``depth``. ``branches_off`` flags
    one that may share its first symbol, but not all symbols, with another. Among equal suffixes,
    only one per group gets ``branches_off``.
    """
    passthrough_ddl = suffixes.drop(*symbol_names(depth)).schema.toDDL()
    return (
        assign_groups(materialize(suffixes, "suffixes"), depth, group_suffixes)
        .repartitionById(task_count(suffixes.sparkSession), "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _read_subtrees(group, depth),
            f"{passthrough_ddl}, recurs boolean, branches_off boolean",
        )
    )
