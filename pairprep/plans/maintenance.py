"""Jobs that update stored tables in place. Each is safe to interrupt and rerun at any point."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairprep.functions.missing import FETCH_FAILED
from pairprep.functions.times import utc_day
from pairprep.models.interface import EVALUATION_SETTINGS, Model, Settings
from pairprep.operators import corpus, pages
from pairprep.operators.generation import predict
from pairprep.operators.joins import salted_join, prefilter_by_keys
from pairprep.operators.predictions import current_predictions
from pairprep.session import task_count
from pairprep.sources.keyed_table import KeyedTable
from pairprep.storage import materialize, releases_scratch

ANSWERS_PER_TASK_AND_SLICE = 1_000
MAX_SLICES = 32


def article_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "article_id bigint, title string, link string, snippet string, content string, "
        "fetch_id bigint"
    )
    return KeyedTable(spark, path, schema, ("article_id",))


def corpus_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "origin string, row_id bigint, input string, output string, link string, snippet string, "
        "topic string, day date"
    )
    return KeyedTable(spark, path, schema, ("origin", "row_id"))


def prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "model string, example_id bigint, prediction string, source string"
    return KeyedTable(spark, path, schema, ("model", "example_id"))


@releases_scratch
def repair_failed_articles(
    articles: DataFrame, fetches: DataFrame, path: str
) -> DataFrame:
    """Backfill articles whose fetch failed with the text of their link's latest successful fetch.

    The table at ``path`` is initialized from ``articles``. Only repaired rows are upserted.
    """
    table = article_table(articles.sparkSession, path)
    if not table.exists():
        table.replace(articles)
    still_failed = table.read().where(F.col("content") == FETCH_FAILED)
    failed = materialize(still_failed.drop("content", "fetch_id"), "failed-articles")
    successful_fetches = fetches.where("error IS NULL AND html IS NOT NULL")
    candidates = prefilter_by_keys(
        successful_fetches, failed.selectExpr("link AS url"), ["url"]
    )
    texts = pages.page_texts(pages.latest_attempts(candidates)).select(
        F.col("url").alias("link"), "fetch_id", pages.article_content().alias("content")
    )
    table.upsert(salted_join(failed, texts, "link", ["article_id"], "inner", wide=True))
    return table.read()


def initialize_corpus(pairs: DataFrame, path: str) -> None:
    """Create the corpus table from the cleaned existing pairs, unless it already exists."""
    table = corpus_table(pairs.sparkSession, path)
    if not table.exists():
        table.replace(corpus.clean(corpus.combined_pairs(pairs)))


def append_articles(articles: DataFrame, path: str) -> None:
    """Clean a batch of articles and insert those not already in the corpus table."""
    dated_articles = articles.withColumn("day", utc_day(F.col("collected_at")))
    corpus_rows = corpus.combined_articles(dated_articles, carry=["day"])
    corpus_table(articles.sparkSession, path).insert_new(
        corpus_rows, finish=corpus.clean
    )


def corpus_growth(spark: SparkSession, path: str) -> DataFrame:
    """Report the rows added, characters added and cumulative corpus size per collection day."""
    daily_totals = (
        corpus_table(spark, path)
        .read()
        .groupBy("day")
        .agg(
            F.count("*").alias("added"),
            F.expr("sum(length(input) + length(output)) AS added_chars"),
        )
    )
    # The unpartitioned window has one row per day. Existing pairs have a null day and sort first.
    running_total = F.sum("added").over(Window.orderBy(F.asc_nulls_first("day")))
    return daily_totals.withColumn("corpus_rows", running_total).where(
        "day IS NOT NULL"
    )


@releases_scratch
def resume_generation(
    examples: DataFrame,
    logged_predictions: DataFrame,
    models: Mapping[str, Model],
    path: str,
    settings: Settings = EVALUATION_SETTINGS,
    slices: int | None = None,
) -> DataFrame:
    """Generate each model's missing predictions and upsert them into the table at ``path``.

    The table is initialized from the logged predictions. Pending examples are hash-partitioned by
    ID into ``slices`` that are committed separately, so an interruption loses at most one slice.
    By default, the slice count is chosen to keep all tasks busy, up to ``MAX_SLICES``.
    """
    spark = examples.sparkSession
    table = prediction_table(spark, path)
    inputs = examples.select("example_id", "input").where("input IS NOT NULL")
    if not table.exists():
        logged = current_predictions(
            logged_predictions.where(F.col("model").isin(*models))
        )
        matched = logged.join(inputs, "example_id", "left_semi")
        table.replace(matched.withColumn("source", F.lit("stored")))
    for name, model in models.items():
        completed = table.read().where(F.col("model") == name)
        pending = materialize(
            inputs.join(completed, "example_id", "left_anti"), "unanswered"
        )
        target_slices = math.ceil(
            pending.count() / task_count(spark) / ANSWERS_PER_TASK_AND_SLICE
        )
        num_slices = slices or min(target_slices, MAX_SLICES)
        for index in range(num_slices):
            slice_df = pending.where(
                F.pmod(F.xxhash64("example_id"), F.lit(num_slices)) == index
            )
            generated = predict(
                slice_df.repartition(task_count(spark)), name, model, settings
            )
            table.upsert(generated.withColumn("source", F.lit("generated")))
    return table.read()
