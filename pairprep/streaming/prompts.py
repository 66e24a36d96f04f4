"""Streaming jobs that answer prompts and aggregate request traffic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairprep.functions.vocabulary import Vocabulary
from pairprep.models.interface import INTERACTIVE_SETTINGS, Model, Settings
from pairprep.operators.generation import with_answers
from pairprep.operators.prompts import hourly_traffic, filter_valid_prompts
from pairprep.sources import layouts
from pairprep.sources.keyed_table import KeyedTable
from pairprep.streaming.feed import Feed
from pairprep.streaming.state import deduplicate_by_id, stateful_lookup_join


def answer_prompts(
    feed: Feed,
    path: str,
    models: Mapping[str, Model],
    settings: Settings = INTERACTIVE_SETTINGS,
) -> StreamingQuery:
    """Append every model's answer exactly once per request, even for late or duplicate requests.

    Inference runs only on the first occurrence of a prompt. Answers are cached in the feed's
    checkpoint for all later requests, so use a separate checkpoint for other models or settings.
    """
    digest = F.unhex(F.sha2("prompt", 256))
    requests = filter_valid_prompts(feed.read(layouts.PROMPT_REQUESTS)).withColumn(
        "digest", digest
    )
    new_prompts = deduplicate_by_id(requests.select("digest", "prompt"), "digest")
    new_requests = deduplicate_by_id(requests.drop("prompt"), "request_id")
    answers = with_answers(new_prompts, "prompt", models, settings)
    return feed.append_to(
        stateful_lookup_join(new_requests, answers, "digest").drop("digest"), path
    )


def traffic_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = (
        "hour_start timestamp, requests bigint, skipped bigint, answered bigint, "
        "prompt_tokens bigint"
    )
    return KeyedTable(spark, path, schema, ("hour_start",))


def track_traffic(feed: Feed, path: str, vocabulary: Vocabulary) -> StreamingQuery:
    """Maintain ``traffic_table``. Each micro-batch upserts only the hours whose totals changed."""

    def upsert_batch(changed_hours: DataFrame, _batch_id: int) -> None:
        table = traffic_table(feed.spark, path)
        table.upsert(changed_hours)
        feed.tidy(table)

    requests = deduplicate_by_id(feed.read(layouts.PROMPT_REQUESTS), "request_id")
    return feed.for_each_batch(
        hourly_traffic(requests, vocabulary), upsert_batch, mode="update"
    )
