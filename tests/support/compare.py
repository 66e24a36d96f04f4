"""Helpers for order-independent result comparison and query plan inspection."""

import math
from statistics import fmean, pstdev

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.session import create_small_dataframe


def collect_tuples(result):
    table = result.toArrow() if isinstance(result, DataFrame) else result
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def _values_match(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual, expected):
    def collect_sorted(rows):
        return sorted(
            collect_tuples(rows),
            key=lambda row: repr([v for v in row if type(v) is not float]),
        )

    actual = collect_sorted(actual)
    expected = collect_sorted(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            assert actual_row == expected_row
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def assert_matches_sql(result_df, dataset, query):
    expected = dataset.sql(query)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def apply(spark, column_function, *columns, kind="string"):
    """Evaluate a column function on lists of values, and return the results in order."""
    names = [f"value{index}" for index in range(len(columns))]
    df = create_small_dataframe(
        spark, list(zip(*columns)), ", ".join(f"{name} {kind}" for name in names)
    )
    return (
        df.select(column_function(*map(F.col, names))).toArrow().column(0).to_pylist()
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_bootstrap_interval(values, low, mid, high):
    """Check a confidence interval against the distribution of 20,000 bootstrap sample means."""
    values, rng = np.array(values), np.random.default_rng(0)
    index_batches = (
        rng.integers(len(values), size=(500, len(values))) for _ in range(40)
    )
    means = np.concatenate([values[indices].mean(axis=1) for indices in index_batches])
    assert low <= mid <= high
    for value, percentile_range in (
        (low, (0.5, 6)),
        (mid, (42, 58)),
        (high, (94, 99.5)),
    ):
        lower_bound, upper_bound = np.percentile(means, percentile_range)
        assert lower_bound - 1e-9 <= value <= upper_bound + 1e-9


def assert_near_mean(values, median):
    """Check that a bootstrap median lies within half a standard error of the mean."""
    if not values:
        assert median is None
    else:
        assert (
            abs(median - fmean(values))
            <= pstdev(values) / math.sqrt(len(values)) / 2 + 1e-9
        )
