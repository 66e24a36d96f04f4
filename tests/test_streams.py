"""Test each stream with out-of-order input, duplicates where applicable, and a simulated crash."""

from collections import Counter
from statistics import fmean

import pytest
from pairprep.queries.inference_sql import COMPARED_ANSWERS
from pairprep.sources.tables import read_table
from pairprep.streaming import collection, features, prompts, scores
from pairprep.streaming.feed import Feed
from tests.support import odd_tables, plain
from tests.support.compare import assert_same_rows
from tests.support.dataset import content, group_by


@pytest.fixture
def replay(spark, tmp_path):
    def run(table, start_stream, with_duplicates=True):
        rows = odd_tables.build_edge_case_rows()[table]
        source, checkpoint, output = (
            tmp_path / name for name in ("inbox", "checkpoint", "output")
        )
        source.mkdir()
        feed = Feed(spark, str(source), str(checkpoint))

        odd_tables.write_table(source / "first.parquet", table, rows[::-2])
        start_stream(feed, str(output)).awaitTermination()
        # Simulate a crash: deleting the commit record makes Spark reprocess the first batch.
        for name in ("0", ".0.crc"):
            (checkpoint / "commits" / name).unlink()
        odd_tables.write_table(
            source / "second.parquet", table, rows[-2::-2] + rows[:9] * with_duplicates
        )
        start_stream(feed, str(output)).awaitTermination()
        return str(output)

    return run


def expected_articles(data):
    return [
        (
            reply.reply_id,
            position,
            reply.keyword,
            *hit,
            content(data.latest_fetches.get(hit[1])),
        )
        for reply in data.once_each("search_replies", "reply_id")
        for position, hit in enumerate(plain.hits(reply.body)[:10])
    ]


def expected_article_store(data):
    fetches = data.latest_fetches.values()
    return [
        (fetch.url, fetch.fetch_id, fetch.fetched_at, content(fetch))
        for fetch in fetches
    ]


def expected_features(data):
    return [
        (row[1], *plain.features(*row[2:])) for row in data.corpus if row[0] == "new"
    ]


def expected_scores(data):
    return [
        (model, metric, len(pairs), fmean(pair.scores[metric][3] for pair in pairs))
        for model, pairs in group_by(
            data.scored.values(), lambda pair: pair.model
        ).items()
        for metric in plain.METRICS
    ]


def expected_traffic(data):
    requests_by_hour = group_by(
        data.once_each("prompt_requests", "request_id"),
        lambda request: request.received_at.replace(minute=0, second=0, microsecond=0),
    )
    rows = []
    for hour, requests in requests_by_hour.items():
        has_prompt = Counter(bool(request.input_text) for request in requests)
        token_count = sum(
            len(plain.encode(request.input_text or "")) for request in requests
        )
        rows.append(
            (hour, len(requests), has_prompt[False], has_prompt[True], token_count)
        )
    return rows


def test_collect_articles(spark, awkward, replay):
    pages_df = collection.current_page_texts(
        read_table(spark, awkward.path, "page_fetches")
    )
    path = replay(
        "search_replies",
        lambda feed, path: collection.collect_articles(feed, pages_df, path),
    )
    assert_same_rows(collection.read_articles(spark, path), expected_articles(awkward))


def test_update_article_store(spark, awkward, replay):
    path = replay("page_fetches", collection.update_article_store)
    assert_same_rows(
        collection.article_store(spark, path).read(), expected_article_store(awkward)
    )


def test_append_features(spark, awkward, replay, vocabulary):
    def start_stream(feed, path):
        return features.append_features(feed, path, vocabulary)

    path = replay("scraped_articles", start_stream, with_duplicates=False)
    assert_same_rows(spark.read.parquet(path), expected_features(awkward))


def test_track_scores(spark, awkward, replay):
    eval_df = read_table(spark, awkward.path, "eval_pairs")
    path = replay(
        "model_predictions", lambda feed, path: scores.track_scores(feed, eval_df, path)
    )
    assert_same_rows(scores.score_table(spark, path).read(), expected_scores(awkward))


def test_track_traffic(spark, awkward, replay, vocabulary):
    path = replay(
        "prompt_requests",
        lambda feed, path: prompts.track_traffic(feed, path, vocabulary),
    )
    assert_same_rows(
        prompts.traffic_table(spark, path).read(), expected_traffic(awkward)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
