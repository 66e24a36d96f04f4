"""Optimizer barriers that prevent Spark from re-evaluating expensive expressions.

Predicate pushdown moves a filter below a projection by duplicating the projected expression.
A filter cannot be pushed below the ``explode`` that produces its column, so these helpers wrap the
value in a generator that emits at most one row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for use in a select so that downstream filters do not re-evaluate it."""
    return F.explode(F.array(value))


def drop_null_rows(value: Column) -> Column:
    """Like ``evaluate_once``, but also drop rows where ``value`` is null."""
    return F.explode(F.array_compact(F.array(value)))
