"""Test that micro-batch cost scales with batch size, not stream history. All data is synthetic."""

import random
import uuid
from collections import Counter
from datetime import UTC, datetime, timedelta
from statistics import fmean

import pytest

from pairprep.models.interface import Model
from pairprep.session import create_small_dataframe
from pairprep.sources.lookup_table import LookupTable
from pairprep.streaming import collection, prompts, scores
from pairprep.streaming.feed import Feed
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.costs import costs_of
from tests.support.odd_tables import write_table

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)


@pytest.fixture
def deliver(tmp_path):
    """Return a writer that atomically adds one inbox file, so streams never read partial files."""
    (tmp_path / "inbox").mkdir()

    def write_to_inbox(table, rows):
        write_table(tmp_path / "arriving.parquet", table, rows)
        (tmp_path / "arriving.parquet").rename(
            tmp_path / "inbox" / f"{uuid.uuid4()}.parquet"
        )

    return write_to_inbox


def make_feed(spark, base_dir, **options):
    return Feed(spark, str(base_dir / "inbox"), str(base_dir / "checkpoint"), **options)


def test_score_stream_rows_read_stay_bounded_over_50_batches(
    spark, tmp_path, deliver, configure
):
    def generate_text():
        return " ".join(rng.choices("abcde", k=4))

    configure(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    rng = random.Random(0)
    predictions = []
    rows_read = []
    targets = {2**62 + i: generate_text() for i in range(600)}
    examples = create_small_dataframe(
        spark, list(targets.items()), "example_id bigint, output string"
    )
    feed = make_feed(spark, tmp_path, interval="0 seconds", expire_after=2)
    stream = scores.track_scores(feed, examples.coalesce(1), str(tmp_path / "scores"))
    for batch in range(50):
        indices = [
            *range(12 * batch, 12 * batch + 12),
            *rng.choices(range(12 * batch + 1), k=4),
        ]
        for i in indices:
            timestamp = NOON + timedelta(microseconds=rng.randrange(3))
            predictions.append(
                (len(predictions), 2**62 + i, "tuned", timestamp, generate_text())
            )
        with costs_of(spark) as costs:
            deliver("model_predictions", predictions[-20:])
            stream.processAllAvailable()
        rows_read.append(costs["rows_read"])
    state = stream.lastProgress["stateOperators"][0]
    stream.stop()

    assert 0 < max(rows_read[10:]) <= max(rows_read[:10]) + 20
    assert state["numRowsTotal"] == 600 and state["numRowsUpdated"] <= 16
    assert len(list((tmp_path / "scores" / "means").iterdir())) == 3
    latest = {
        row[1]: row[4] for row in sorted(predictions, key=lambda row: (row[3], row[0]))
    }
    rouge_scores = [
        plain.rouge(answer, targets[example]) for example, answer in latest.items()
    ]
    means = {
        metric: fmean(score[metric][3] for score in rouge_scores)
        for metric in plain.METRICS
    }
    expected = [("tuned", metric, 600, mean) for metric, mean in means.items()]
    assert_same_rows(scores.score_table(spark, tmp_path / "scores").read(), expected)


def test_inference_runs_once_per_prompt_across_batches_and_restarts(
    spark, tmp_path, deliver
):
    def generate(texts, **_settings):
        (tmp_path / f"seen-{uuid.uuid4()}").write_text("\n".join(texts))
        return [text.upper() for text in texts]

    prompt_texts = [
        f"rare {n % 701 % (n // 90 + 1)}" if n % 3 else "hot" for n in range(9_000)
    ]
    requests = [
        (request_id, NOON, text) for request_id, text in enumerate(prompt_texts)
    ]
    for start in (0, 3_000, 6_000):
        for offset in range(3):
            deliver("prompt_requests", requests[start + offset : start + 3_500 : 3])
        models = {"loud": Model(lambda: generate)}
        feed = make_feed(spark, tmp_path)
        prompts.answer_prompts(
            feed, str(tmp_path / "answers"), models
        ).awaitTermination()
        # Delete the first batch's commit log entry to simulate a failure and force a replay.
        for name in ("0", ".0.crc") if start == 0 else ():
            (tmp_path / "checkpoint" / "commits" / name).unlink()

    calls = [file.read_text().split("\n") for file in tmp_path.glob("seen-*")]
    prompt_counts = Counter(text for call in calls for text in call)
    assert prompt_counts == Counter({text: 1 for *_, text in requests})
    answers = spark.read.parquet(str(tmp_path / "answers"))
    assert_same_rows(answers, [(*request, request[2].upper()) for request in requests])


def test_small_batch_prunes_page_text_buckets(spark, tmp_path, deliver):
    fetches = spark.range(20_000).selectExpr(
        "id AS fetch_id",
        "'link ' || id AS url",
        "timestamp_seconds(0) AS fetched_at",
        "'<article>' || id || ' ' || sha2(string(id), 512) AS html",
        "string(NULL) AS error",
    )
    collection.current_page_texts(fetches, tmp_path / "texts")
    texts = LookupTable.open(spark, tmp_path / "texts")
    body = (
        '{"items": [{"link": "link 7"}, {"link": "link 19999"}, {"link": "other"}, {}]}'
    )
    deliver("search_replies", [(1, "keyword", NOON, 200, body)])
    with costs_of(spark) as costs:
        feed = make_feed(spark, tmp_path)
        collection.collect_articles(
            feed, texts, str(tmp_path / "articles")
        ).awaitTermination()

    assert len(list((tmp_path / "texts").glob("*/*.parquet"))) == texts.buckets > 40
    assert 0 < costs["rows_read"] < 20_000 * 4 / texts.buckets
    articles = collection.read_articles(spark, tmp_path / "articles")
    first_words = articles.selectExpr("hit_pos", "split_part(content, ' ', 1)")
    assert_same_rows(first_words, enumerate(["7", "19999", "Failed", "Failed"]))


def test_lookup_table_handles_different_key_types_and_empty_input(spark, tmp_path):
    df = spark.range(3_000).selectExpr("id", "md5(string(id)) AS value")
    keys_df = create_small_dataframe(spark, [(5,), (None,), (5,), (-1,)], "id int")
    assert_same_rows(
        LookupTable.write(df, "id").narrowed_to(keys_df), df.where("id = 5")
    )
    assert LookupTable.write(df.limit(0), "id").narrowed_to(keys_df).isEmpty()
    with pytest.raises(ValueError, match="no finished lookup table"):
        LookupTable.open(spark, tmp_path)
