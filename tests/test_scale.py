"""Scalability tests for data skew, bounded state and partitioning-independent results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairprep import storage
from pairprep.operators import corpus, features
from pairprep.operators.joins import salted_join, prefilter_by_keys, anti_join_keys
from pairprep.queries import evaluation, tokens
from pairprep.queries import corpus as corpus_queries
from tests.support.compare import assert_same_rows, get_physical_plan, collect_tuples

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_balances_hot_and_null_keys_without_losing_rows(
    spark, configure, how
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    skewed_key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(30_000).selectExpr("id", skewed_key_expr)
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", ["id"], how, rows_per_salt=100)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(sizes) < 2 * sum(sizes) / 8


def test_prefilter_broadcasts_only_within_key_limit(spark):
    df, keys_df = spark.range(100), spark.range(5)
    assert prefilter_by_keys(df, keys_df, ["id"], max_keys=5).count() == 5
    assert prefilter_by_keys(df, keys_df, ["id"], max_keys=4, max_filter_keys=4) is df


@pytest.mark.parametrize("max_keys", [10**6, 0], ids=["hashes", "full Bloom filter"])
def test_prefilter_retains_all_matches_when_key_types_differ(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr("pairprep.operators.joins.MAX_FILTER_WORDS", 100)
    keys_df = spark.range(0, 80_000, 50).selectExpr("int(id) AS id")
    retained_ids = {
        row.id
        for row in prefilter_by_keys(
            spark.range(80_000), keys_df, ["id"], max_keys
        ).collect()
    }
    assert retained_ids >= set(range(0, 80_000, 50)) and len(retained_ids) < 80_000 / 5


@pytest.mark.parametrize(
    "limits",
    [(10**6, 10**6), (0, 10**6), (0, 0)],
    ids=["broadcast", "Bloom filter", "shuffle"],
)
def test_anti_join_strategies_return_same_rows(spark, monkeypatch, limits):
    monkeypatch.setattr("pairprep.operators.joins.MAX_FILTER_WORDS", 20)
    df = spark.range(2_000).selectExpr(
        "'clash' AS filter_word", "nullif(id div 2, 3) AS id", "string(id % 2) AS half"
    )
    excluded_df = spark.range(0, 1_500, 3).selectExpr(
        "int(nullif(id, 3)) AS id", "'0' AS half"
    )
    rows = [
        ("clash", None if n == 3 else n, half) for n in range(1_000) for half in "01"
    ]
    expected = [row for row in rows if row[1] is None or row[1] % 3 or row[2] == "1"]
    actual = anti_join_keys(df, excluded_df.union(excluded_df), ["id", "half"], *limits)
    assert_same_rows(actual, expected)
    assert_same_rows(
        anti_join_keys(df, excluded_df.limit(0), ["id", "half"], *limits), rows
    )


def test_cleaning_and_tokenizing_need_no_shuffle(spark, awkward, vocabulary):
    cleaned_df = corpus.clean(corpus_queries.combined_corpus(spark, awkward.path))
    plan = get_physical_plan(features.seq2seq_features(cleaned_df, vocabulary))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan


@pytest.mark.parametrize(
    ("query", "passes"),
    [
        (corpus_queries.csv_file_report, 0),
        (corpus_queries.corpus_row_audit, 1),
        (evaluation.head_to_head, 1),
        (evaluation.worst_regressions, 1),
        (tokens.encode_tokens, 1),
        (tokens.seq2seq_features, 1),
    ],
)
def test_plan_has_no_redundant_python_udf_passes(spark, awkward, query, passes):
    assert get_physical_plan(query(spark, awkward.path)).count("EvalPython") == passes


def get_shuffle_columns(df):
    """List the column names of each shuffle in a plan."""

    def walk(node):
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames())
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    return list(walk(df._jdf.queryExecution().executedPlan().initialPlan()))


def test_step_deletes_only_its_own_unreferenced_scratch_tables(spark):
    upstream_df = storage.materialize(spark.range(3), "earlier")
    tables = {}

    @storage.releases_scratch
    def run_step():
        tables.update(
            (name, storage.materialize(upstream_df, name))
            for name in ("spent", "read", "asked")
        )
        return tables["read"].withColumn(
            "total", tables["asked"].agg(F.sum("id")).scalar()
        )

    assert_same_rows(run_step(), [(0, 3), (1, 3), (2, 3)])
    exists = [
        storage.exists(spark, df.inputFiles()[0])
        for df in (upstream_df, *tables.values())
    ]
    assert exists == [True, False, True, True]
