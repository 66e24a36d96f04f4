"""Deduplicate logs with at-least-once, out-of-order delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as determined by the ``order_by`` columns.

    Uses an aggregate rather than a window to avoid skew: partial aggregation emits at most one
    row per key from each task, so a hot key costs no more than any other.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("newest")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "newest.*")
