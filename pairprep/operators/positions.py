"""Distributed row numbering for tables of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairprep import storage


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group. ``order_by`` must have no ties.

    ``row_number`` would sort a whole group in one task. This uses a range-partitioned sort and a
    running total of the row counts per partition and group. The sorted rows are materialized
    because range boundaries are sampled and could change on recomputation.
    """
    id_cols = {
        "range": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    indexed = storage.materialize(
        df.orderBy(*group_by, *order_by).withColumns(id_cols), "ordered"
    )
    sizes = indexed.groupBy(*group_by, "range").agg(
        F.count("*").alias("size"), F.max("place").alias("last_place")
    )
    last_position = (
        F.sum("size").over(Window.partitionBy(*group_by).orderBy("range")) - 1
    )
    offsets = sizes.select(
        *group_by, "range", (last_position - F.col("last_place")).alias("shift")
    )
    return indexed.join(F.broadcast(offsets), [*group_by, "range"]).select(
        *df.columns, F.expr("place + shift AS position")
    )
