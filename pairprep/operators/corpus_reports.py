"""Reports on how filtering and cleaning affect the combined corpus."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairprep.functions.barriers import drop_null_rows
from pairprep.functions.missing import CONTENT_NOT_FOUND, FETCH_FAILED, is_present
from pairprep.functions.text import CLEANING_STEPS, clean_text, lowercase
from pairprep.operators.corpus import (
    NEW,
    OLD,
    PAIR_COLUMNS,
    combine,
    drop_missing,
    unpivot_pairs,
)
from pairprep.session import create_small_dataframe

DROP_REASONS = ("missing_input", "not_found", "missing_output")


def row_audit(pairs: DataFrame, articles: DataFrame) -> DataFrame:
    """List the rows dropped during preparation and the retained rows that would harm training."""
    is_article = F.col("origin") == NEW
    output = F.col("output")
    has_input, has_output = (
        is_present(lowercase(clean_text(F.col(side)))) for side in PAIR_COLUMNS
    )
    reason = (
        F.when(F.isnull("input"), "missing_input")
        .when(is_article & (output == CONTENT_NOT_FOUND), "not_found")
        .when(F.isnull(output), "missing_output")
        .when(is_article & (output == FETCH_FAILED), "fetch_failed")
        .when(~(has_input & has_output), "emptied")
    )
    return (
        combine(pairs, articles, sentinels=())
        .select("origin", "row_id", drop_null_rows(reason).alias("reason"))
        .withColumn("dropped", F.col("reason").isin(*DROP_REASONS))
    )


def funnel(combined: DataFrame) -> DataFrame:
    """Reconcile row and character counts between the combined and cleaned corpus, by origin."""
    is_complete = F.expr("input IS NOT NULL AND output IS NOT NULL")
    input_chars, output_chars = (
        F.length(lowercase(clean_text(F.col(side)))) for side in PAIR_COLUMNS
    )
    metrics = {
        "rows_in": F.lit(1),
        "missing_input": F.isnull("input"),
        "missing_output": F.expr("input IS NOT NULL AND output IS NULL"),
        "rows_out": is_complete,
        "chars_before": F.expr("length(input) + length(output)"),
        "chars_after": input_chars + output_chars,
    }
    row_metrics = combined.select(
        "origin",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )
    all_origins = create_small_dataframe(
        combined.sparkSession, [(OLD,), (NEW,)], "origin string"
    )
    return (
        row_metrics.unionByName(all_origins, allowMissingColumns=True)
        .groupBy("origin")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metrics))
    )


def cleaning_impact(combined: DataFrame) -> DataFrame:
    """Measure how many texts and characters each cleaning step changes, by origin and side."""
    texts = unpivot_pairs(drop_missing(combined), "origin")
    step_metrics = []
    for previous_col, step in pairwise(["text", *CLEANING_STEPS]):
        texts = texts.withColumn(step, CLEANING_STEPS[step](F.col(previous_col)))
        step_metrics.append(
            F.struct(
                F.lit(step).alias("step"),
                F.count("*").alias("texts"),
                F.expr(f"count_if({step} != {previous_col}) AS changed"),
                F.expr(f"sum(length({previous_col})) AS chars_before"),
                F.expr(f"sum(length({step})) AS chars_after"),
            )
        )
    totals = texts.groupBy("origin", "side").agg(F.array(*step_metrics).alias("steps"))
    return totals.select("origin", "side", F.inline("steps"))
